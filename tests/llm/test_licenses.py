"""The license notices in this module are synthetic test data."""

import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from recordlift.llm import jobs
from recordlift.llm.license_signatures import SIGNATURES, Signature
from recordlift.llm.licenses import (
    BASE_PHRASES,
    expand_pattern,
    extract_keywords,
    scan_licenses,
)
from tests.helpers import get_query_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    with_conflicting_columns,
)

NOTICES = {
    "Licensed under CC BY-NC-SA 4.0.": "cc-by,cc-by-nc-sa",
    "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "GNU Lesser General Public Licence v2.1": "lgpl-2.1",
    "the GNU General Public License as published by the Free Software Foundation; either version 2": "gpl,gpl-2.0",
    "SPDX-License-Identifier: AGPL-3.0-or-later": "agpl-3.0",
    "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    "Released under the MIT License.": "mit",
    "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
    "Creative Commons Attribution-NonCommercial-NoDerivatives": "cc-by-nc-nd",
    " * Permission is hereby granted, free of\n * charge, to any person obtaining a copy of this software": "mit",
    "Copyright (c) 2021 Someone. ALL RIGHTS\nRESERVED": "copyright,reserved",
    "TOUS DROITS RÉSERVÉS": "reserved",
    "BSD-3-Clause or GPLv2": "bsd-3-clause,gpl-2.0",
    "Er kam mit einer Lizenz, and an Apache flew by the public library.": "",
    "acc by; cc bye; all rights reservedé; cc\u00a0by": "",
}


def scan_brute_force(text):
    """Compute the expected scan result by trying every signature and resolving overlapping matches pairwise."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    base_matches = [
        (start, label)
        for phrase, label in BASE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    normalized = f" {' '.join(words)} "
    matches = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) - 1,
            priority,
        )
        for priority, signature in enumerate(SIGNATURES)
        for match in re.finditer(
            f" (?:{expand_pattern(signature.pattern)})(?= )", normalized
        )
    ]
    matches = [
        a
        for a in matches
        if not any(b[0] <= a[0] and a[1] <= b[1] and a[:2] != b[:2] for b in matches)
    ]
    matches = sorted(
        a
        for a in matches
        if not any(b[0] <= a[1] and a[0] <= b[1] and b[2] < a[2] for b in matches)
    )
    starts = [start for start, _ in base_matches]
    base_labels = {label for _, label in base_matches}
    detections = [
        (SIGNATURES[priority].label, start, end) for start, end, priority in matches
    ]
    return (
        *(
            len(words),
            len(base_matches),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(sorted(base_labels)),
        ),
        ",".join(sorted(base_labels | {label for label, _, _ in detections})),
        max(
            [SIGNATURES[priority].confidence for _, _, priority in matches]
            + [0.5 * bool(base_matches)]
        ),
        detections,
    )


def run_license_scan(spark, texts, **options):
    df = with_conflicting_columns(documents(spark, texts))
    return scan_licenses(df, **options).orderBy("doc_id").collect()


@pytest.fixture(scope="module")
def examples():
    """Generate a few matching texts per signature, as (signature, text) pairs."""
    samples = []
    for signature in SIGNATURES:

        @settings(
            max_examples=3,
            derandomize=True,
            deadline=None,
            suppress_health_check=list(HealthCheck),
        )
        @given(
            st.from_regex(
                expand_pattern(signature.pattern.replace("_", "word")), fullmatch=True
            )
        )
        def collect_sample(text):
            samples.append((signature, text))

        collect_sample()
    return samples


def test_corpus_scan_matches_brute_force_without_udfs_or_shuffle(
    spark, corpus_dir, corpus
):
    notices_df = jobs.license_notices(spark, corpus_dir)
    assert {row.doc_id: row[1:] for row in notices_df.collect()} == {
        row.doc_id: scan_brute_force(row.text) for row in corpus
    }
    assert not re.search("Python|Arrow|Exchange", get_query_plan(notices_df))


def test_assigns_most_specific_label_to_common_notices(spark):
    assert [row.labels for row in run_license_scan(spark, NOTICES)] == list(
        NOTICES.values()
    )


def test_keyword_prefilter_has_no_false_negatives(examples):
    assert len(SIGNATURES) > 200
    for signature, text in examples:
        assert set(extract_keywords(signature.pattern)) <= set(
            text.replace("licenc", "licens").split()
        ), signature


def test_single_and_concatenated_signatures_match_brute_force(spark, examples):
    rng, texts = random.Random(0), [text for _, text in examples]
    texts += [", ".join(rng.sample(texts, 6)).title() for _ in range(150)]
    assert [row[1:] for row in run_license_scan(spark, texts)] == [
        scan_brute_force(text) for text in texts
    ]


def test_resolves_overlaps_by_containment_then_priority(spark):
    signatures = [
        Signature("inner", "B c", 1.0),
        Signature("left", "a B c", 0.9),
        Signature("right", "C d", 0.8),
    ]
    results = run_license_scan(
        spark, ["a b c", "b c d", "a b c d", "c d b c"], signatures=signatures
    )
    assert [row.labels for row in results] == ["left", "inner", "left", "inner,right"]


def test_handles_edge_case_and_duplicate_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *NOTICES,
        *NOTICES,
        "<0>cc<1>by<2> _cc_by_",
        "again and " * 40_000 + "cc by",
    ]
    assert [row[1:] for row in run_license_scan(spark, texts)] == [
        scan_brute_force(text) for text in texts
    ]


def test_detects_every_repeated_notice_in_long_text(spark):
    (result,) = run_license_scan(spark, ["CC BY-NC-SA. " * 30_000])
    assert (result.n_base, result.last_word, result.labels) == (
        30_000,
        119_996,
        "cc-by,cc-by-nc-sa",
    )
    assert len(result.detections) == 30_000


def test_empty_table(spark):
    assert run_license_scan(spark, []) == []
