import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from recordlift.llm import jobs
from recordlift.llm.mixing import (
    MixConfig,
    mix_documents,
    plan_mix,
    apportion_sainte_lague,
)
from tests.helpers import get_query_plan, rows, session_settings
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    split_ascii_words,
)


def compute_expected_targets(sizes, weights, budget, max_epochs):
    """Allocate the budget by weight, capping each source at ``max_epochs`` and redistributing the excess."""
    targets, remaining = {}, budget * sum(sizes.values())
    while uncapped := {
        source: weights[source] for source in sizes if source not in targets
    }:
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        limits = {source: max_epochs * sizes[source] for source in shares}
        capped = {
            source: limit for source, limit in limits.items() if shares[source] > limit
        }
        targets |= capped or shares
        remaining -= sum(capped.values())
    return targets


def assert_matches_targets(plan, input_rows, tolerance):
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source, *_ in input_rows:
        sizes[source] += len(split_ascii_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_expected_targets(
        sizes, dict(zip(sorted_sources, cycle([3, 1, 2]))), 1.5, 2
    )
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(split_ascii_words(row[1]))) for row in input_rows
    )
    for row in plan:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            targets[row.source]
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - targets[source]) <= tolerance for source in sizes
    )


@pytest.fixture(scope="module")
def uneven():
    sources = ["hot"] * 6 + ["Zeta", "alpha", "", None, "\uff5e", "😀"]
    regular_rows = [
        (i, prose(i, 5 + i % 90), "en", sources[i % 12]) for i in range(600)
    ]
    edge_cases = [
        (1000 + i, text, None, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [
        *regular_rows,
        *edge_cases,
        (None, "without an id", None, "alpha"),
        (2000, None, None, "wordless"),
    ]


def test_apportionment_matches_sequential_sainte_lague(spark):
    parties, expected = [], []
    for group in range(60):
        rng = random.Random(group)
        votes = [
            rng.choice([0, 1, 3, 9, 10, rng.randint(1, 5000)])
            for _ in range(rng.randint(1, 25))
        ]
        seats, allocated = rng.choice([0, 1, 2, 7, 40, 300]), [0] * len(votes)
        for _ in range(seats if any(votes) else 0):
            allocated[
                max(
                    range(len(votes)),
                    key=lambda party: Fraction(votes[party], 2 * allocated[party] + 1),
                )
            ] += 1
        parties += [(group, party, count, seats) for party, count in enumerate(votes)]
        expected += [(group, party, count) for party, count in enumerate(allocated)]
    df = spark.createDataFrame(
        parties, "group int, party int, votes bigint, seats bigint"
    )
    result_df = apportion_sainte_lague(
        df, ["group"], "party", "votes", "seats", "won"
    ).select("group", "party", "won")
    assert rows(result_df) == sorted(expected, key=repr)


def test_plan_meets_source_targets(spark, corpus_dir, corpus):
    plan_df = jobs.source_mix(spark, corpus_dir)
    assert_matches_targets(plan_df.collect(), corpus, tolerance=16)
    assert not {"Python", "Arrow", "Cartesian"} & set(get_query_plan(plan_df).split())


def test_handles_edge_case_rows_many_shards_and_conflicting_columns(spark, uneven):
    df = with_conflicting_columns(
        spark.createDataFrame(uneven + uneven[:50], DOCUMENTS_SCHEMA)
    )
    config = MixConfig((3, 1, 2), 1.5, block_words=4, shard_documents=40)
    plan = plan_mix(df, config).collect()
    assert_matches_targets(plan, uneven, tolerance=16)
    assert max(Counter((row.source, row.shard) for row in plan).values()) < 60
    assert (
        max(
            Counter(
                (row.source, row.shard)
                for row in plan
                if row.size and row.taken % row.size
            ).values()
        )
        == 1
    )
    assert rows(plan_mix(df.repartition(5), config)) == sorted(
        map(tuple, plan), key=repr
    )


def test_mix_samples_whole_documents_in_planned_amounts(spark, uneven):
    df = with_conflicting_columns(spark.createDataFrame(uneven[:600], DOCUMENTS_SCHEMA))
    weights = {"hot": 1, None: 1, "alpha": 0, "absent": 5}
    mixed_df, reseeded_df = (
        mix_documents(df, MixConfig(weights, budget=0.4, seed=seed)) for seed in (0, 1)
    )
    assert mixed_df.columns == df.columns and rows(mixed_df) != rows(reseeded_df)
    row_counts = Counter(tuple(row[:4]) for row in mixed_df.collect())
    assert row_counts.keys() <= set(uneven)
    assert {(row[3], count) for row, count in row_counts.items()} == {
        ("hot", 1),
        (None, 2),
    }
    total_words = sum(len(split_ascii_words(row[1])) for row in uneven[:600])
    assert sum(
        len(split_ascii_words(row[1])) for row in row_counts.elements()
    ) == pytest.approx(0.4 * total_words, abs=100)


@pytest.mark.parametrize(
    ("repeats", "broadcast_limit"), [(0, "10MB"), (50, "10MB"), (0, "-1")]
)
def test_per_shard_cutoff_produces_planned_document_counts(
    spark, uneven, repeats, broadcast_limit
):
    input_rows = [row for row in uneven if len(row[1] or "") < 1000]
    df = with_conflicting_columns(
        spark.createDataFrame(input_rows + input_rows[:repeats], DOCUMENTS_SCHEMA)
    )
    config = MixConfig((3, 1, 2), 0.9, block_words=4, shard_documents=25)
    planned_counts = {
        row.doc_id: int(row.taken / row.size + 0.5)
        for row in plan_mix(df, config).collect()
        if row.size
    }
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        mixed_df = mix_documents(df, config)
        assert ("Exchange hashpartitioning" in get_query_plan(mixed_df)) == (
            repeats > 0 or broadcast_limit == "-1"
        )
        assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
            planned_counts
        )
    assert set(planned_counts.values()) == {0, 1, 2}


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_has_zero_targets(spark, texts):
    assert rows(
        plan_mix(documents(spark, texts), jobs.TRAINING_MIX).select("target", "taken")
    ) == [(0, 0)] * len(texts)


@pytest.mark.parametrize(
    "settings",
    [{"weights": []}, {"weights": [1, -1]}, {"weights": [1], "block_words": 0}],
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        MixConfig(**settings)
