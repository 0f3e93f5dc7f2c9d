"""Quality filtering by the divergence of a text's character and common-word distributions from its language's.

In any language, menus, symbol-heavy text, all-caps text and word lists differ from prose in these two histograms. The
reference distributions come from a corpus, so no word list is needed. Texts are scanned three times and never shuffled.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordlift.llm.texts import (
    WHITE_SPACE,
    TokenizedTexts,
    min_hashes,
    split_words,
    make_text_udf,
    text_slices,
    sanitize_text,
    window_hashes,
)
from recordlift.operators.keyed import join_lookup
from recordlift.storage import materialize, scratch_scope

CHARACTER_CLASSES = (
    "space",
    "line break",
    "lower",
    "upper",
    "caseless",
    "digit",
    "punctuation",
    "markup",
    "other",
)
MARKUP = "#*$%&|<>"
# Stripped from both ends of a word before the common-word lookup.
WORD_PUNCTUATION = ".,;:!?\"'()[]«»“”„‘’¿¡…"
REPEAT_WINDOW = 5
DUPLICATE_WINDOW = 5
# Total weight shared by a text and its duplicates. Weights are integers so that sums do not depend on row order.
FULL_WEIGHT = 1024

ASSESSMENT_SCHEMA = """struct<
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, char_distance double, word_distance double>"""


class DivergenceTolerance(NamedTuple):
    """Maximum distance between a histogram of ``n`` items and its reference. The check is skipped below ``min_items``.

    Sampling noise alone produces a divergence that decays as ``1 / n``, so the Jensen-Shannon distance threshold is
    ``sqrt(distance ** 2 + chance / n)``.
    """

    distance: float
    chance: float
    min_items: int

    def allows(self, distances: np.ndarray, sample_sizes: np.ndarray) -> np.ndarray:
        return (sample_sizes < self.min_items) | (
            distances**2 <= self.distance**2 + self.chance / np.maximum(sample_sizes, 1)
        )


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of
    them in repeated n-grams."""

    min_words: int = 10
    max_repeat_percent: int = 20
    characters: DivergenceTolerance = DivergenceTolerance(
        distance=0.22, chance=20.0, min_items=100
    )
    words: DivergenceTolerance = DivergenceTolerance(
        distance=0.18, chance=6.0, min_items=25
    )


class ReferenceDistribution(NamedTuple):
    """A language's character-class and common-word counts. The last bin of ``word_counts`` covers all other words."""

    character_counts: np.ndarray
    words: list[str]
    word_counts: np.ndarray


def build_reference_distributions(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    num_common_words: int = 16,
    min_language_words: int = 2000,
    max_languages: int = 1000,
    min_duplicate_fraction: float = 0.01,
) -> dict[str, ReferenceDistribution]:
    """Build a reference per ``lang`` from every ``text`` that passes the base rules. A null language maps to "".

    Duplicates are downweighted so they cannot dominate a reference. A group of exact or near duplicates that makes up
    at least ``min_duplicate_fraction`` of a language counts as one text, or as a thousandth of its row count if larger.

    A language needs ``min_language_words`` to get a reference. Only the references and duplicate group sizes are
    collected to the driver, and only for ``max_languages``. If most of a language is varied low-quality text, build the
    references from a cleaned corpus instead and pass them to ``assess_quality``.
    """
    texts = documents.select(
        sanitize_text("text").alias("text"), _normalize_language("lang").alias("lang")
    )
    duplicate_counts = _find_large_duplicate_groups(
        texts, min_duplicate_fraction, max_languages
    )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables = [
                _count_items(*batch[part].columns, rules, duplicate_counts)
                for part in text_slices(batch["text"])
            ]
            grouped = pa.concat_tables(tables).group_by(
                ["lang", "kind", "item"], use_threads=False
            )
            yield from grouped.aggregate([("n", "sum")]).select(
                ["lang", "kind", "item", "n_sum"]
            ).to_batches(1 << 16)

    partial_counts = texts.mapInArrow(
        count_batches, "lang string, kind string, item string, n_sum bigint"
    )
    counts = partial_counts.groupBy("lang", "kind", "item").agg(
        F.expr(f"sum(n_sum) div {FULL_WEIGHT} AS n")
    )
    rank = F.row_number().over(
        Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "item")
    )
    top_items = counts.withColumn("place", rank).where(
        F.col("place") <= max(num_common_words, len(CHARACTER_CLASSES))
    )
    language_stats = top_items.groupBy("lang").agg(
        F.expr("sum(n) FILTER (WHERE kind = 'total') AS total"),
        F.expr(
            "collect_list(struct(item, n)) FILTER (WHERE kind = 'class') AS classes"
        ),
        F.expr(
            f"sort_array(collect_list(struct(item, n)) FILTER (WHERE kind = 'word' AND place <= {num_common_words}))"
        ),
    )
    top_languages = language_stats.where(F.col("total") >= min_language_words).orderBy(
        F.desc("total"), "lang"
    )
    references = {}
    for language, total, classes, words in top_languages.take(max_languages):
        class_counts, word_counts = dict(classes), dict(words)
        references[language] = ReferenceDistribution(
            np.array([class_counts.get(name, 0) for name in CHARACTER_CLASSES]),
            list(word_counts),
            np.array([*word_counts.values(), total - sum(word_counts.values())]),
        )
    return references


def assess_quality(
    text: Column | str,
    language: Column | str,
    references: Mapping[str, ReferenceDistribution],
    rules: QualityRules = QualityRules(),
) -> Column:
    """Return a struct of a text's quality metrics and ``kept`` flag. A null text has no words and fails the base rules.

    ``word_chars`` counts code points in words, ``n_symbols`` markup characters, ``n_dup_lines`` non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` words in 5-grams that occur more than once.

    A text that passes the base rules is kept if both histograms are within tolerance of the same reference. Its own
    language is tried first, then the others, so a wrong or null label alone never rejects a text. Distances are
    reported against the matching reference, or the first one tried if none matches. A language too rare to have a
    reference cannot be scored against another's, so its texts get null distances and only the base rules apply.
    """

    def assess_slice(texts: pa.Array, languages: pa.Array) -> pa.Array:
        profile = _TextProfile(texts, rules)
        languages = languages.to_numpy(zero_copy_only=False)
        passes_divergence = np.array(
            [name not in references if name else not references for name in languages],
            bool,
        )
        distances = np.full((2, len(texts)), np.nan)
        primary_references = [
            (references[name], languages == name)
            for name in set(languages)
            if name in references
        ]
        for reference, eligible in primary_references + [
            (reference, ~profile.base_failed) for reference in references.values()
        ]:
            if (unmatched := eligible & ~passes_divergence).any():
                ref_distances, within_tolerance = profile.compare(reference)
                distances = np.where(
                    unmatched & (within_tolerance | np.isnan(distances[0])),
                    ref_distances,
                    distances,
                )
                passes_divergence |= unmatched & within_tolerance
        metrics = {
            "n_words": profile.n_words,
            "word_chars": profile.n_characters
            - profile.class_count("space")
            - profile.class_count("line break"),
            "n_symbols": profile.class_count("markup"),
            "n_dup_lines": np.array(
                [_count_duplicate_lines(text) for text in profile.texts], np.int64
            ),
            "n_repeat_words": profile.n_repeat_words,
            "base_failed": profile.base_failed,
            "kept": passes_divergence & ~profile.base_failed,
            "char_distance": distances[0],
            "word_distance": distances[1],
        }
        return pa.StructArray.from_arrays(
            [pa.array(values, from_pandas=True) for values in metrics.values()], metrics
        )

    return make_text_udf(lambda: assess_slice, ASSESSMENT_SCHEMA)(
        text, _normalize_language(language)
    )


def assess_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id`` and the ``assess_quality`` metrics for every row, including duplicates, using references built
    from the same corpus."""
    assessment = assess_quality(
        "text", "lang", build_reference_distributions(documents, rules), rules
    )
    return documents.select("doc_id", assessment.alias("assessment")).select(
        "doc_id", "assessment.*"
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``assess_documents`` marks as ``kept``, preserving all columns."""
    return documents.where(
        assess_quality(
            "text", "lang", build_reference_distributions(documents, rules), rules
        )["kept"]
    )


def jensen_shannon_distance(
    histograms: np.ndarray, reference: np.ndarray
) -> np.ndarray:
    """Return each histogram's distance to the reference counts, from 0 (identical distributions) to 1 (disjoint)."""
    p = histograms / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
    q = reference / reference.sum()
    return np.sqrt(
        np.clip(_entropy((p + q) / 2) - (_entropy(p) + _entropy(q)) / 2, 0, 1)
    )


class _TextProfile:
    """Word and character statistics for a slice of texts."""

    def __init__(self, texts: pa.Array, rules: QualityRules):
        self.rules = rules
        self.texts = texts.to_pylist()
        self.words = split_words(texts)
        self.n_words = np.bincount(self.words.rows, minlength=len(texts))
        self.n_characters = np.array([len(text) for text in self.texts], np.int64)
        self.n_repeat_words = self._count_repeated_words()
        is_repetitive = (
            100 * self.n_repeat_words > rules.max_repeat_percent * self.n_words
        )
        self.base_failed = (self.n_words < rules.min_words) | is_repetitive

    @cached_property
    def classes(self) -> np.ndarray:
        """The character-class histogram of each text."""
        code_points = np.frombuffer("".join(self.texts).encode("utf-32-le"), np.uint32)
        class_lookup = np.bincount(code_points)
        present = np.flatnonzero(class_lookup)
        class_lookup[present] = [
            CHARACTER_CLASSES.index(_classify_character(chr(code_point)))
            for code_point in present
        ]
        rows = np.repeat(np.arange(len(self.texts)), self.n_characters)
        return self._histograms(rows, class_lookup[code_points], len(CHARACTER_CLASSES))

    @cached_property
    def plain_vocabulary(self) -> pa.Array:
        return pc.utf8_lower(pc.utf8_trim(self.words.vocabulary, WORD_PUNCTUATION))

    def class_count(self, name: str) -> np.ndarray:
        return self.classes[:, CHARACTER_CLASSES.index(name)]

    def compare(
        self, reference: ReferenceDistribution
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's character and word distances to the reference, and whether both are within tolerance."""
        oov_bin = len(reference.words)
        bins = (
            pc.index_in(self.plain_vocabulary, pa.array(reference.words, pa.string()))
            .fill_null(oov_bin)
            .to_numpy()
        )
        word_histograms = self._histograms(
            self.words.rows, bins[self.words.codes], oov_bin + 1
        )
        char_distances = jensen_shannon_distance(
            self.classes, reference.character_counts
        )
        word_distances = jensen_shannon_distance(word_histograms, reference.word_counts)
        chars_pass = self.rules.characters.allows(char_distances, self.n_characters)
        return np.stack(
            [char_distances, word_distances]
        ), chars_pass & self.rules.words.allows(word_distances, self.n_words)

    def _histograms(
        self, rows: np.ndarray, bins: np.ndarray, num_bins: int
    ) -> np.ndarray:
        return np.bincount(
            rows * num_bins + bins, minlength=len(self.texts) * num_bins
        ).reshape(-1, num_bins)

    def _count_repeated_words(self) -> np.ndarray:
        """Count each text's words in repeated n-grams. Candidates are prefiltered by hash, then compared exactly."""
        _, codes, rows = self.words
        starts, hashes = window_hashes(codes + (rows << 32), rows, REPEAT_WINDOW)
        starts = starts[_duplicate_mask(hashes)]
        ngram_ids = rows[starts]
        for offset in range(REPEAT_WINDOW):
            ngram_ids = np.unique(
                (ngram_ids << 32) + codes[starts + offset], return_inverse=True
            )[1]
        is_repeated = np.zeros(len(codes), bool)
        starts = starts[_duplicate_mask(ngram_ids)]
        for offset in range(REPEAT_WINDOW):
            is_repeated[starts + offset] = True
        return np.bincount(rows[is_repeated], minlength=len(self.texts))


def _find_large_duplicate_groups(
    texts: DataFrame, min_fraction: float, max_languages: int
) -> dict[tuple[str, int], int]:
    """Return row counts by (``lang``, sketch) for duplicate groups with at least ``min_fraction`` of their language's
    bytes."""
    sketch_udf = make_text_udf(
        lambda: lambda batch: pa.array(
            _minhash_sketches(split_words(batch), len(batch))
        ),
        "bigint",
    )
    sketches = texts.select(
        "lang", sketch_udf("text").alias("sketch"), F.octet_length("text").alias("size")
    )
    groups = sketches.groupBy("lang", "sketch").agg(
        F.count("*").alias("copies"), F.sum("size").alias("size")
    )
    with scratch_scope(texts.sparkSession):
        groups = materialize(groups, "copy-groups")
        totals = groups.groupBy("lang").agg(F.sum("size").alias("total"))
        large_groups = join_lookup(groups.where("copies > 1"), totals, ["lang"]).where(
            F.col("size") >= min_fraction * F.col("total")
        )
        collected = large_groups.orderBy(F.desc("total"), "lang", "sketch").take(
            math.ceil(max_languages / min_fraction)
        )
    return {(group.lang, group.sketch): group.copies for group in collected}


def _minhash_sketches(words: TokenizedTexts, num_texts: int) -> np.ndarray:
    return min_hashes(words, num_texts, DUPLICATE_WINDOW, 1)[0]


def _count_items(
    texts: pa.Array,
    languages: pa.Array,
    rules: QualityRules,
    duplicate_counts: Mapping[tuple[str, int], int],
) -> pa.Table:
    """Return weighted counts (``lang``, ``kind``, ``item``, ``n``) of total words, character classes and each word."""
    profile = _TextProfile(texts, rules)
    _, codes, rows = profile.words
    weights = np.full(len(texts), FULL_WEIGHT)
    if duplicate_counts:
        group_keys = zip(
            languages.to_pylist(), _minhash_sketches(profile.words, len(texts)).tolist()
        )
        weights = np.maximum(
            weights // [duplicate_counts.get(key, 1) for key in group_keys], 1
        )
    languages = languages.dictionary_encode()
    language_ids = languages.indices.to_numpy().astype(np.int64)
    valid_rows = np.flatnonzero(~profile.base_failed)

    def build_table(
        kind: str, language_codes: np.ndarray, items: pa.Array, counts: np.ndarray
    ) -> pa.Table:
        columns = [
            languages.dictionary.take(language_codes),
            pa.repeat(kind, len(items)),
            items,
            counts,
        ]
        return pa.table(columns, ["lang", "kind", "item", "n"])

    text_counts = [
        ("class", name, profile.class_count(name) * weights)
        for name in CHARACTER_CLASSES
    ]
    text_counts.append(("total", "", profile.n_words * weights))
    tables = [
        build_table(
            kind,
            language_ids[valid_rows],
            pa.repeat(item, len(valid_rows)),
            n[valid_rows],
        )
        for kind, item, n in text_counts
    ]
    is_alphabetic = pc.match_substring_regex(
        profile.plain_vocabulary, r"^[\pL\pM]+$"
    ).to_numpy(zero_copy_only=False)
    word_mask = is_alphabetic[codes] & ~profile.base_failed[rows]
    (bucket_languages, bucket_weights), bucket_ids = np.unique(
        [language_ids, weights], axis=1, return_inverse=True
    )
    packed_keys, counts = np.unique(
        (bucket_ids.ravel()[rows[word_mask]] << 32) + codes[word_mask],
        return_counts=True,
    )
    words = profile.plain_vocabulary.take(packed_keys & 0xFFFFFFFF).cast(pa.string())
    tables.append(
        build_table(
            "word",
            bucket_languages[packed_keys >> 32],
            words,
            counts * bucket_weights[packed_keys >> 32],
        )
    )
    return pa.concat_tables(tables)


def _normalize_language(language: Column | str) -> Column:
    return F.concat_ws("", language)


def _classify_character(character: str) -> str:
    if character in WHITE_SPACE:
        return "space" if character in " \t" else "line break"
    if character in MARKUP:
        return "markup"
    category = unicodedata.category(character)
    fallback_class = {
        "L": "caseless",
        "M": "caseless",
        "N": "digit",
        "P": "punctuation",
    }.get(category[0], "other")
    return {"Ll": "lower", "Lu": "upper", "Lt": "upper"}.get(category, fallback_class)


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _entropy(probabilities: np.ndarray) -> np.ndarray:
    return -(
        probabilities * np.log2(np.where(probabilities > 0, probabilities, 1))
    ).sum(axis=-1)
