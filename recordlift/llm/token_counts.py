"""Count the tokens a unigram tokenizer (Kudo, 2018) would produce, without materializing them."""

from __future__ import annotations

import heapq
import math
import re
from array import array
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame

from recordlift.llm.texts import make_text_udf

# SentencePiece's space marker, and the penalty it subtracts from the lowest piece score for unknown characters.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0
# SentencePiece resets a path's score to zero once its magnitude exceeds this value, to preserve precision.
RESET_SCORE = 100_000.0

WORD_CACHE_SIZE = 1 << 18
MAX_CACHED_WORD_LENGTH = 64

_WORD = re.compile(f"{SPACE_MARKER}+[^{SPACE_MARKER}]*|[^{SPACE_MARKER}]+")


def count_tokens(
    documents: DataFrame, model_path: str | Path, single_precision: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for each row, including duplicates. Null or empty ``text`` has 0 tokens."""
    return documents.select(
        "doc_id", token_count("text", model_path, single_precision).alias("n_tokens")
    )


def token_count(
    text: Column | str, model_path: str | Path, single_precision: bool = False
) -> Column:
    """Return the number of pieces in the best segmentation of the full text under a SentencePiece model.

    This equals the output length of a unigram encoder with the model's vocabulary, normalization and byte fallback.
    Other model types are also treated as unigram vocabularies, and user-defined symbols are scored like any other
    piece. The model file is read on the driver and serialized with the tasks, so executors need no local copy.

    Ties between paths depend on floating-point rounding. Scores are summed as doubles by default, as in ``tokenizers``.
    Set ``single_precision`` to match SentencePiece's own encoder; this mode is several times slower.
    """
    model_bytes = Path(model_path).read_bytes()
    counter_cls = SinglePrecisionCounter if single_precision else UnigramCounter

    def build_counter() -> Callable[[pa.Array], pa.Array]:
        sp = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        special_checks = (sp.is_unknown, sp.is_control, sp.is_unused, sp.is_byte)
        regular_ids = [
            piece_id
            for piece_id in range(len(sp))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = {
            sp.id_to_piece(piece_id): sp.get_score(piece_id) for piece_id in regular_ids
        }
        counter = counter_cls(
            scores, byte_fallback=sp.is_byte(sp.piece_to_id("<0x00>"))
        )
        return lambda texts: pa.array(
            [counter.count(sp.normalize(text)) for text in texts.to_pylist()],
            pa.int64(),
        )

    return make_text_udf(build_counter, "bigint")(text)


class UnigramCounter:
    """Token counter that runs Viterbi over vocabulary matches, tracking only the best score and its piece count.

    Ties and unknown characters follow the tokenizer's rules. Among equal-scoring paths to a position, the one with the
    longest final piece is chosen. An out-of-vocabulary character counts as one token per UTF-8 byte with
    ``byte_fallback``; otherwise, consecutive unknown characters count as a single token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._words_are_independent = SPACE_MARKER in scores and all(
            _WORD.fullmatch(piece) for piece in scores
        )
        self._matcher = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._matcher.add_word(piece, (len(piece), score))
        self._matcher.make_automaton()
        self._remembered = lru_cache(WORD_CACHE_SIZE)(self._best_count)

    def count(self, text: str) -> int:
        """Count the pieces in normalized text. Counts are cached per word if no piece spans a word boundary."""
        if not self._words_are_independent:
            return self._best_count(text)
        cached = self._remembered
        uncached = self._best_count
        return sum(
            [
                cached(w) if len(w) <= MAX_CACHED_WORD_LENGTH else uncached(w)
                for w in _WORD.findall(text)
            ]
        )

    def _matches(self, text: str) -> Iterator[tuple[int, tuple[int, float | None]]]:
        """Return ``(end, (length, score))`` for every piece in the text. Unknown characters have a score of None.

        Matches are ordered by inclusive end index, longest first, so updating only on a strictly better score
        implements the tie-breaking rule.
        """
        matches = self._matcher.iter(text)
        if self._characters.issuperset(text):
            return matches
        unknown_matches = (
            (index, (1, None))
            for index, char in enumerate(text)
            if char not in self._characters
        )
        return heapq.merge(matches, unknown_matches, key=itemgetter(0))

    def _unknown_pieces(self, char: str, follows_unknown: bool) -> int:
        return len(char.encode()) if self._byte_fallback else int(not follows_unknown)

    def _best_count(self, text: str) -> int:
        # Entry i covers text[:i + 1]. The extra entry at index -1 is a sentinel for the empty prefix.
        best_scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        unknown_ends = set()
        for end, (length, score) in self._matches(text):
            if score is not None:
                if (path_score := best_scores[end - length] + score) > best_scores[end]:
                    best_scores[end], counts[end] = path_score, counts[end - length] + 1
            elif (
                path_score := best_scores[end - 1] + self._unknown_score
            ) > best_scores[end]:
                increment = self._unknown_pieces(text[end], end - 1 in unknown_ends)
                best_scores[end], counts[end] = path_score, counts[end - 1] + increment
                unknown_ends.add(end)
        return counts[len(text) - 1]


class SinglePrecisionCounter(UnigramCounter):
    """Counter with SentencePiece's float32 rounding. Per-word counts depend on preceding text, so none are cached."""

    def count(self, text: str) -> int:
        best_scores = array("f", [-math.inf] * len(text) + [0.0])
        counts = [0] * (len(text) + 1)
        resets = {}
        path_score = array("f", [0.0])
        unknown_ends = set()
        (unknown_score,) = array("f", [self._unknown_score])
        for end, matches in groupby(self._matches(text), key=itemgetter(0)):
            prev_end, is_unknown = end, False
            for _, (length, score) in matches:
                # Apply the score resets spanned by a longer piece before comparing its path with a shorter piece's.
                for index in range(prev_end + 1, end - length + 1):
                    best_scores[end] -= resets.get(index, 0.0)
                prev_end = end - length
                path_score[0] = best_scores[prev_end] + (
                    unknown_score if score is None else score
                )
                if path_score[0] > best_scores[end]:
                    is_unknown = score is None
                    increment = (
                        self._unknown_pieces(text[end], prev_end in unknown_ends)
                        if is_unknown
                        else 1
                    )
                    best_scores[end], counts[end] = (
                        path_score[0],
                        counts[prev_end] + increment,
                    )
            if is_unknown:
                unknown_ends.add(end)
            if abs(best_scores[end]) > RESET_SCORE:
                resets[end], best_scores[end] = best_scores[end], 0.0
        return counts[len(text) - 1]
