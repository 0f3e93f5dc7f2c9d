"""The prose and low-quality texts in this module are synthetic test data."""

import math
from collections import Counter

import pytest

from recordlift.llm import jobs
from recordlift.llm.quality import (
    CHARACTER_CLASSES,
    assess_documents,
    build_reference_distributions,
    drop_low_quality,
)
from tests.helpers import get_query_plan, rows
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    split_ascii_words,
)

GREEK_PROFILE = {
    "common": ("και", "το", "να", "του", "η", "της"),
    "letters": "αεινορστ",
}


def compute_expected_metrics(text):
    words = split_ascii_words(text)
    lines = [line for line in (text or "").split("\n") if split_ascii_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def distance(counts_a, counts_b):
    distributions = [
        [count / sum(counts) for count in counts] for counts in (counts_a, counts_b)
    ]
    return math.sqrt(
        sum(
            p * math.log2(2 * p / sum(pair))
            for pair in zip(*distributions)
            for p in pair
            if p
        )
        / 2
    )


@pytest.fixture(scope="module")
def two_languages():
    english_rows = [(i, prose(i), "en", "") for i in range(40)]
    return english_rows + [
        (i, prose(i, **GREEK_PROFILE), "el", "") for i in range(40, 80)
    ]


def test_metrics_and_verdicts_on_labelled_corpus(spark, corpus_dir, corpus):
    verdicts_df = jobs.quality_verdicts(spark, corpus_dir)
    results = {row.doc_id: row for row in verdicts_df.collect()}
    assert {doc_id: row[1:7] for doc_id, row in results.items()} == {
        row.doc_id: compute_expected_metrics(row.text) for row in corpus
    }
    assert not any(row.kept and row.base_failed for row in results.values())
    labels = spark.read.parquet(f"{corpus_dir}/labels.parquet").collect()
    confusion_matrix = Counter(
        (row.quality, results[row.doc_id].kept)
        for row in labels
        if not results[row.doc_id].base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.25 * confusion_matrix[0, False]
    )
    assert "Exchange" not in get_query_plan(verdicts_df)


def test_reference_distributions_and_distances_match_local_computation(
    spark, two_languages
):
    df = spark.createDataFrame(
        [*two_languages, (99, "too short", "en", ""), (98, prose(0), "rare", "")],
        DOCUMENTS_SCHEMA,
    )
    references = build_reference_distributions(df.repartition(7))
    english_text = " ".join(row[1] for row in two_languages[:40])
    corpus_counts = Counter(
        word.strip(".").lower() for word in split_ascii_words(english_text)
    )
    top_words = sorted(
        sorted(corpus_counts, key=lambda word: (-corpus_counts[word], word))[:16]
    )
    assert references.keys() == {"en", "el"} and references["en"].words == top_words
    assert references["en"].character_counts[CHARACTER_CLASSES.index("upper")] == sum(
        map(str.isupper, english_text)
    )

    def build_histogram(counts):
        return [
            *(counts[word] for word in top_words),
            sum(n for word, n in counts.items() if word not in top_words),
        ]

    doc_counts = Counter(
        word.strip(".").lower() for word in split_ascii_words(prose(0))
    )
    actual = assess_documents(df).where("doc_id = 0").first().word_distance
    assert actual == pytest.approx(
        distance(build_histogram(doc_counts), build_histogram(corpus_counts))
    )


def test_drops_low_quality_text_but_keeps_short_or_mislabelled_prose(
    spark, two_languages
):
    rare_words = [word for word in split_ascii_words(prose(100, 300)) if len(word) > 4]
    cases = {
        "shouting": (prose(101).upper(), "en", False),
        "symbols": (prose(102).replace(" ", "$$$ "), "en", False),
        "word list": (" ".join(rare_words), "en", False),
        "too few words to judge": (" ".join(rare_words[:20]), "en", True),
        "too few characters to judge": (prose(103, 11).upper(), "en", True),
        "wrong language": (prose(104, **GREEK_PROFILE), "en", True),
        "no language": (prose(105), None, True),
        "rare language": (
            prose(106, common=("ו", "של", "את"), letters="אבגדהלמ"),
            "he",
            True,
        ),
        "junk without a language": (prose(107).upper(), None, False),
    }
    case_rows = [
        (100 + i, text, lang, name)
        for i, (name, (text, lang, _)) in enumerate(cases.items())
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(two_languages + case_rows + case_rows, DOCUMENTS_SCHEMA)
    )
    filtered_df = drop_low_quality(df)
    assert filtered_df.columns == df.columns
    assert Counter(row.source for row in filtered_df.collect()) == {"": 80} | {
        name: 2 for name in cases if cases[name][2]
    }


@pytest.mark.parametrize("ending", ["", " PAGE{}"], ids=["exact", "near"])
def test_heavily_duplicated_text_does_not_dominate_reference_distribution(
    spark, two_languages, ending
):
    low_quality_rows = [
        (100 + i, prose(100, 400).upper() + ending.format(i), "en", "junk")
        for i in range(300)
    ]
    df = spark.createDataFrame(
        two_languages + low_quality_rows, DOCUMENTS_SCHEMA
    ).repartition(5)
    assert Counter(row.source for row in drop_low_quality(df).collect()) == {"": 80}


def test_reference_distributions_count_duplicates_once(spark, two_languages):
    baseline = build_reference_distributions(
        spark.createDataFrame(two_languages, DOCUMENTS_SCHEMA)
    )["en"]
    with_duplicates = build_reference_distributions(
        spark.createDataFrame(two_languages + two_languages[:3] * 63, DOCUMENTS_SCHEMA)
    )["en"]
    assert [list(counts) for counts in with_duplicates] == [
        list(counts) for counts in baseline
    ]


@pytest.mark.parametrize("ordinary", [0, 40])
def test_handles_edge_case_texts_with_and_without_reference_distribution(
    spark, ordinary
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e f a b c d e g h i j k l m n o p",
        prose(0),
        *map(prose, range(ordinary)),
    ]
    results = (
        assess_documents(with_conflicting_columns(documents(spark, texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row[1:7] for row in results] == [
        compute_expected_metrics(text) for text in texts
    ]
    assert all(
        row.kept != row.base_failed and (row.word_distance is None) == (not ordinary)
        for row in results
    )


def test_empty_table(spark):
    assert rows(assess_documents(documents(spark, []))) == []
