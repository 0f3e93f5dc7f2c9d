"""Detect license notices in text using prioritized signatures.

The scan uses only row-level SQL functions, so it runs in a single pass without a shuffle. Spark cannot return the
positions of all regex matches, so each word is prefixed with its index, as in ``<0>mit<1>license<2>``, and positions
are parsed from the matched text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlift.functions.binding import with_materialized_column, let_sql
from recordlift.llm.license_signatures import SIGNATURES, Signature
from recordlift.llm.texts import lower_ascii, sanitize_text

# Literal phrases mapped to labels. Every occurrence is reported; signatures never suppress them.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
BASE_CONFIDENCE = 0.5

# A word is a run of ASCII alphanumeric or non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_RULES_SCHEMA = "array<struct<priority int, label string, confidence double, keywords array<string>, regex string>>"


def scan_licenses(
    documents: DataFrame,
    signatures: Sequence[Signature] = SIGNATURES,
    base_phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Scan the full ``text`` of each row, including duplicate rows, for license notices.

    Null text is treated as empty, and matching is ASCII case-insensitive. A signature is only evaluated on texts that
    contain all of its keywords. Signature matches nested in a longer match are suppressed, so "CC BY-NC-SA" is not also
    reported as "CC BY-NC". If remaining matches overlap or have the same span, the earlier signature takes priority.

    The output columns are:

    * ``doc_id`` and ``n_words``
    * ``n_base`` and ``base_labels``: the count and labels of base phrase matches
    * ``first_word`` and ``last_word``: the zero-based start positions of the first and last base phrase match, or null
    * ``labels``: the union of base phrase and signature labels
    * ``score``: the highest confidence, or 0 if nothing matched
    * ``detections``: the signature matches with their word spans

    Labels are deduplicated, sorted and comma-separated.
    """
    rules = [
        _build_rule(priority, *signature)
        for priority, signature in enumerate(signatures)
    ]
    base_rules = [
        {
            "priority": 0,
            "label": label,
            "keywords": phrase.replace("licenc", "licens").split(),
            "regex": _to_indexed_regex(phrase),
        }
        for phrase, label in base_phrases.items()
    ]
    keywords = sorted(
        {keyword for rule in rules + base_rules for keyword in rule["keywords"]}
    )

    texts = documents.select("doc_id", sanitize_text("text").alias("text"))
    # Unicode lowercasing is much faster than ASCII-only lowercasing, preserves the word count, and misses no keywords.
    prefilter_words = F.regexp_extract_all(
        F.replace(F.lower("text"), F.lit("licenc"), F.lit("licens")), F.lit(_WORD), 0
    )
    texts = with_materialized_column(texts, "words", prefilter_words).withColumn(
        "n_words", F.size("words").cast("bigint")
    )
    texts = with_materialized_column(
        texts,
        "present",
        F.array_intersect("words", _literal(keywords, "array<string>")),
    )
    texts = with_materialized_column(texts, "rules", _filter_candidate_rules(rules))
    texts = with_materialized_column(
        texts, "base_rules", _filter_candidate_rules(base_rules)
    )
    texts = with_materialized_column(
        texts,
        "numbered",
        F.when(F.size("rules") + F.size("base_rules") > 0, _index_words("text")),
    )
    texts = with_materialized_column(texts, "base", F.expr(_matches("base_rules")))
    containment_sql = (
        "b.start <= a.start AND b.end >= a.end AND b.end - b.start > a.end - a.start"
    )
    outermost_sql = _suppress_overlaps_sql(_matches("rules"), containment_sql)
    detections_sql = _suppress_overlaps_sql(
        outermost_sql,
        "b.start <= a.end AND b.end >= a.start AND b.priority < a.priority",
    )
    return with_materialized_column(texts, "found", F.expr(detections_sql)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(base.label, found.label)), ',') AS labels",
        f"greatest(array_max(found.confidence), IF(size(base) > 0, {BASE_CONFIDENCE}D, 0D)) AS score",
        "transform(found, a -> struct(a.label, a.start AS first_word, a.end AS last_word)) AS detections",
    )


def expand_pattern(pattern: str) -> str:
    """Expand a signature pattern into a standard regular expression over lowercase, single-spaced words."""
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), pattern)
    return (
        lowercased.replace("licens", "licen[cs]")
        .replace("#", "(version |ver |v |v)?")
        .replace("_", r"[^<\x20]+")
    )


def extract_keywords(pattern: str) -> list[str]:
    return [word.lower() for word in re.findall(r"[0-9]*[A-Z][A-Z0-9]*", pattern)]


def _build_rule(priority: int, label: str, pattern: str, confidence: float) -> dict:
    match_criteria = {
        "keywords": extract_keywords(pattern),
        "regex": _to_indexed_regex(expand_pattern(pattern)),
    }
    if not match_criteria["keywords"]:
        raise ValueError(f"The signature '{pattern}' has no keyword in capitals")
    return {
        "priority": priority,
        "label": label,
        "confidence": confidence,
        **match_criteria,
    }


def _to_indexed_regex(pattern: str) -> str:
    """Convert a regex over space-separated words into one that matches whole index-prefixed words."""
    return f" (?:{pattern})(?=<)".replace(" ", "(?:<[0-9]++>)")


def _literal(value: list, data_type: str) -> Column:
    """Encode a large constant as a single JSON literal to keep the query plan small."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _filter_candidate_rules(rules: list[dict]) -> Column:
    """Return the rules whose keywords all appear in the ``present`` column."""

    def has_all_keywords(rule: Column) -> Column:
        return F.forall(
            rule["keywords"], lambda keyword: F.array_contains("present", keyword)
        )

    return F.when(
        F.size("present") > 0,
        F.filter(_literal(rules, _RULES_SCHEMA), has_all_keywords),
    ).otherwise(_literal([], _RULES_SCHEMA))


def _index_words(text_col: str) -> Column:
    words = F.array_append(
        F.regexp_extract_all(lower_ascii(text_col), F.lit(_WORD), 0), ""
    )
    return F.array_join(
        F.transform(
            words, lambda word, index: F.concat(F.lit("<"), index, F.lit(">"), word)
        ),
        "",
    )


def _matches(rules_col: str) -> str:
    """Build SQL for all rule matches in ``numbered``, with ``start`` and ``end`` word indices, sorted by ``start``."""
    start_sql = "bigint(substring(substring_index(matched, '>', 1), 2))"
    end_sql = "bigint(substring_index(substring_index(matched, '<', -1), '>', 1))"
    match_sql = f"struct({start_sql} AS start, {end_sql} AS end, rule.priority, rule.label, rule.confidence)"
    rule_matches_sql = f"transform(regexp_extract_all(numbered, rule.regex, 0), matched -> {match_sql})"
    return f"sort_array(flatten(transform({rules_col}, rule -> {rule_matches_sql})))"


def _suppress_overlaps_sql(matches_sql: str, condition_sql: str) -> str:
    """Build SQL that drops each match ``a`` for which an overlapping match ``b`` satisfies ``condition_sql``.

    The matches must be sorted. A rule matches at most once per word, so overlapping matches are at most ``reach`` array
    positions apart, where ``reach`` is the longest match length in words times the number of rules. Searching only that
    window keeps the cost linear, even for a text made up entirely of notices.
    """
    radius_sql = "int(array_max(transform(matches, a -> a.end - a.start + 1))) * size(array_distinct(matches.priority))"
    candidates_sql = "slice(matches, greatest(at + 1 - reach, 1), 2 * reach + 1)"
    filtered_sql = f"filter(matches, (a, at) -> NOT exists({candidates_sql}, b -> {condition_sql}))"
    return let_sql("matches", matches_sql, let_sql("reach", radius_sql, filtered_sql))
