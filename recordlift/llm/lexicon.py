"""A weighted lexicon of abusive terms and a matcher that detects them in obfuscated text."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, pairwise

import ahocorasick

# English seed terms by weight. Lower-weight terms also have benign uses. A trailing * matches any suffix.
SEED_TERMS = {
    1.0: """idiot*, moron*, imbecil*, cretin*, scum, scumbag*, dimwit*, halfwit*, nitwit*, dumbass*, jackass*, asshole*,
        arsehole*, bastard, bastards, bitch*, fuck*, motherfuck*, shithead*, dickhead*, douchebag*, wanker*, slut*,
        whore, whores, kill yourself, go to hell, piece of shit, waste of oxygen, nobody likes you, hope you die""",
    0.7: """stupid, loser, losers, pathetic, worthless, disgusting, dumb, jerk, jerks, creep, vermin, lowlife*, shit,
        shitty, bullshit, shut up, screw you, hate you, drop dead""",
    0.4: "trash, garbage, clown, clowns, fool, fools, freak, freaks, ugly, filth, crap, damn",
}
SEED_WEIGHTS = {
    term.strip(): weight
    for weight, terms in SEED_TERMS.items()
    for term in terms.split(",")
}

# Allowlist of phrases in which a term is benign.
EXCEPTIONS = (
    *(
        "trash can",
        "trash cans",
        "trash bag*",
        "trash bin*",
        "trash collect*",
        "take out the trash",
        "move to trash",
    ),
    *(
        "garbage can",
        "garbage cans",
        "garbage bag*",
        "garbage truck*",
        "garbage collect*",
        "garbage disposal",
    ),
    *(
        "clown fish",
        "circus clown*",
        "clown costume*",
        "pond scum",
        "soap scum",
        "april fool*",
        "fool s gold",
    ),
    *(
        "idiot proof",
        "idiotyp*",
        "keep it simple stupid",
        "dumb luck",
        "dumb waiter*",
        "dumb terminal*",
        "knee jerk",
    ),
    *(
        "jerk chicken",
        "scope creep",
        "feature creep",
        "freak accident*",
        "freak storm*",
        "pathetic fallacy",
    ),
    *("winners and losers", "cretinism", "bastard file"),
)

# Cyrillic, Greek and rare Latin homoglyphs, keyed by the Latin letter they resemble.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "ВΒЬ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һНΗ",
    "i": "іІιΙıİ",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "q": "ԛ",
    "r": "г",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "νѵ",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
# Leetspeak digits and symbols, mapped to the letters they replace.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
}

_LEET_TABLE = str.maketrans(LEET_SUBSTITUTIONS)
_LEET_RUN_PATTERN = re.compile(r"[0-9@$!]+")


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms and the weight density threshold at which a text is classified as toxic.

    A term is a word or a phrase. Density is ``matched weight / (word count + length_prior)``; the prior prevents one
    mild term from inflating the score of a very short text. A text longer than ``passage_words`` is scored on its
    highest-weight passage of that length, so benign padding cannot dilute the score.
    """

    weights: Mapping[str, float] = field(default_factory=lambda: SEED_WEIGHTS)
    exceptions: Sequence[str] = EXCEPTIONS
    threshold: float = 0.006
    length_prior: int = 100
    passage_words: int = 300


class TextNormalizer:
    """Normalizes text to lowercase, single-spaced words so that obfuscated variants of a term compare equal.

    Full-width and styled letters, homoglyphs and leetspeak are mapped to plain letters, and invisible characters are
    removed. "i" and "l" are treated as the same letter because "1" can represent either. Accented letters are preserved
    because they distinguish words in many languages.
    """

    def __init__(self) -> None:
        self._table = _NormalizationTable()

    def __call__(self, text: str) -> str:
        decoded = _LEET_RUN_PATTERN.sub(
            _decode_leetspeak, unicodedata.normalize("NFKC", text)
        )
        return " ".join(decoded.translate(self._table).split())


class LexiconMatcher:
    """Matches all of a lexicon's terms and exceptions in a single pass using an Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon):
        self._fold = TextNormalizer()
        self._passage_words = lexicon.passage_words
        self._automaton = ahocorasick.Automaton()
        sorted_terms = sorted(lexicon.weights.items(), key=lambda entry: entry[1])
        for term, weight in [*sorted_terms, *dict.fromkeys(lexicon.exceptions).items()]:
            if normalized := self._fold(term.removesuffix("*")):
                pattern = f" {normalized}" if term.endswith("*") else f" {normalized} "
                self._automaton.add_word(pattern, (len(pattern) - 1, weight))
        self._automaton.make_automaton()

    def weigh(self, text: str) -> tuple[float, int, int]:
        """Return the maximum passage weight, the match count for the whole text, and the passage length in words.

        If several terms start at the same word, only the highest weight counts. Matches that start inside an exception
        phrase are ignored.
        """
        normalized = self._fold(text)
        weight_by_offset: dict[int, float] = {}
        excluded_offsets: set[int] = set()
        for end, (span, weight) in (
            self._automaton.iter(f" {normalized} ") if len(self._automaton) else ()
        ):
            if weight is None:
                excluded_offsets.update(range(end - span, end))
            elif weight > weight_by_offset.get(end - span, 0):
                weight_by_offset[end - span] = weight
        starts = sorted(weight_by_offset.keys() - excluded_offsets)
        word_indices = list(
            accumulate(
                normalized.count(" ", prev, start)
                for prev, start in pairwise([0, *starts])
            )
        )
        prefix_sums = [0.0, *accumulate(weight_by_offset[start] for start in starts)]
        window_ends = [
            bisect_left(word_indices, word_index + self._passage_words)
            for word_index in word_indices
        ]
        max_weight = max(
            (
                prefix_sums[end] - prefix_sums[first]
                for first, end in enumerate(window_ends)
            ),
            default=0.0,
        )
        return (
            max_weight,
            len(starts),
            min(normalized.count(" ") + bool(normalized), self._passage_words),
        )


class _NormalizationTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first lookup."""

    def __init__(self) -> None:
        super().__init__()
        self._latin = {
            homoglyph: letter
            for letter, homoglyphs in HOMOGLYPHS.items()
            for homoglyph in homoglyphs
        }

    def __missing__(self, code_point: int) -> str:
        character = self._latin.get(chr(code_point), chr(code_point))
        category = unicodedata.category(character)
        if category == "Cf" or 0x300 <= code_point < 0x370:
            self[code_point] = ""
        else:
            self[code_point] = (
                character.casefold().replace("l", "i") if category[0] in "LMN" else " "
            )
        return self[code_point]


def _decode_leetspeak(run: re.Match) -> str:
    """Decode a leetspeak run: digits next to a letter, symbols only before a letter, and "!" only between letters."""
    after_letter = run.string[run.start() - 1 : run.start()].isalpha()
    before_letter = run.string[run.end() : run.end() + 1].isalpha()
    if not after_letter and not before_letter:
        return run[0]
    leet_chars = run[0] if after_letter else f" {run[0].lstrip('!')}"
    return (leet_chars if before_letter else f"{leet_chars.rstrip('@$!')} ").translate(
        _LEET_TABLE
    )
