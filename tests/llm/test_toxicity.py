"""The insults and their obfuscated variants in this module are synthetic test data."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from recordlift.llm import jobs
from recordlift.llm.lexicon import TextNormalizer, Lexicon, LexiconMatcher
from recordlift.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    learn_lexicon,
    score_documents,
)
from tests.helpers import get_query_plan, rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    "disguised, plain",
    [
        ("1d10t", "idiot"),
        ("ID!OT!!!", "idiot"),
        ("$tup1d$$$", "stupid"),
        ("p@th3t1c", "pathetic"),
        ("10ser", "loser"),
        ("ｍｏｒｏｎ", "moron"),
        ("𝐦𝐨𝐫𝐨𝐧", "moron"),
        ("m\u043er\u03bfn", "moron"),
        ("sc\u200bu\u0336m", "scum"),
        ("wow !scum", "wow scum"),
    ],
)
def test_normalizes_obfuscated_words(disguised, plain):
    assert TextNormalizer()(disguised) == TextNormalizer()(plain)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("", (0, 0, 0)),
        ("Rotten, ROTTEN; r0tten", (3, 3, 3)),
        ("verrotten rottenness", (0, 0, 2)),
        ("you dolts", (0.5, 1, 2)),
        ("you dolt", (0.75, 1, 2)),
        ("get\n  lost!", (2, 1, 2)),
        ("rotten apples from a rotten man", (1, 1, 6)),
        ("call 507 now", (0, 0, 3)),
    ],
)
def test_matcher_handles_terms_stems_phrases_and_exceptions(text, expected):
    lexicon = Lexicon(
        {"rotten": 1, "dolt*": 0.5, "dolt": 0.75, "get lost": 2, "sot": 1},
        ["rotten apple*"],
    )
    assert LexiconMatcher(lexicon).weigh(text) == expected


def test_empty_lexicon_has_no_matches():
    assert LexiconMatcher(Lexicon({}, [])).weigh("any text") == (0, 0, 2)


def test_holdout_accuracy(spark, data_root):
    scores_df = jobs.toxicity_scores(spark, f"{data_root}/sf0.1")
    results = scores_df.join(
        spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id", "left"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in results
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in results
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in results if row.held_out
    )
    assert (
        confusion_matrix[1, 0] <= 0.1 * confusion_matrix[1, 1]
        and confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
    )
    assert "Exchange" not in get_query_plan(scores_df)


def test_holdout_labels_do_not_leak_into_training(spark, corpus_dir):
    docs_df, labels_df = (
        jobs.read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "toxic", F.expr(f"IF({jobs.HOLDOUT_CONDITION}, 1 - toxic, toxic)")
    )
    assert jobs.train_lexicon(docs_df, labels_df) == jobs.train_lexicon(
        docs_df.repartition(3), flipped_df
    )


def test_learns_stem_without_overfitting_to_duplicated_text(spark):
    clean = [prose(i) for i in range(200)]
    toxic = [
        f"{prose(i)} zugg{suffix} zugg{suffix}"
        for i, suffix in enumerate("abcdefghjkmnopqr", 200)
    ]
    near_duplicates = [f"{prose(300)} zuggs bystander {i}" for i in range(100)]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id >= 200)) for doc_id in range(316)], LABELS_SCHEMA
    )
    train_df = documents(spark, clean + toxic + near_duplicates)
    duplicates_df = train_df.where("doc_id = 216").withColumn(
        "lang", F.explode(F.array_repeat("lang", 100))
    )
    lexicon = learn_lexicon(
        train_df.union(duplicates_df),
        labels_df,
        Lexicon({}),
        TrainingConfig(max_examples=150),
    )
    unseen_df = documents(
        spark,
        [f"{prose(400)} zuggz ZUGGY", f"{prose(401)} bystander bystander", prose(300)],
    )
    assert rows(score_documents(unseen_df, lexicon).select("doc_id", "predicted")) == [
        (0, 1),
        (1, 0),
        (2, 0),
    ]


def test_same_insult_scores_lower_in_longer_text(spark):
    texts = [
        "you idiot",
        f"{prose(1, 200)} you idiot",
        f"{prose(1, 2000)} you idiot",
        "take out the trash",
    ]
    scores = [
        row.score
        for row in score_documents(documents(spark, texts), Lexicon())
        .orderBy("doc_id")
        .collect()
    ]
    assert scores[0] > 0.5 > scores[1] > scores[2] > scores[3] == 0


def test_detects_toxic_passage_despite_padding():
    padding = prose(1, 1000)
    matcher = LexiconMatcher(Lexicon({"rotten": 1}, passage_words=50))
    assert matcher.weigh(
        f"{padding} rotten {prose(2, 47)} rotten rotten rotten {padding} rotten"
    ) == (3, 5, 50)


@pytest.mark.parametrize(
    "labels",
    [[], [(0, 1), (1, 1)], [(3, 0), (3, 0), (4, None), (None, 1), (5, 7), (500, 1)]],
)
def test_handles_edge_case_texts_and_labels_with_conflicting_columns(spark, labels):
    df = with_conflicting_columns(documents(spark, [*EDGE_CASE_TEXTS, "what a m0r0n"]))
    df = df.union(df)
    lexicon = learn_lexicon(df, spark.createDataFrame(labels, LABELS_SCHEMA))
    filtered_df = drop_toxic(df, lexicon)
    assert lexicon == Lexicon() and filtered_df.columns == df.columns
    assert Counter(row.text for row in filtered_df.collect()) == Counter(
        EDGE_CASE_TEXTS * 2
    )


def test_empty_table(spark):
    empty_df = documents(spark, [])
    assert (
        rows(
            score_documents(
                empty_df,
                learn_lexicon(empty_df, spark.createDataFrame([(1, 1)], LABELS_SCHEMA)),
            )
        )
        == []
    )
