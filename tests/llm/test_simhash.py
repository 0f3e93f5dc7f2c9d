import random
from itertools import combinations

import pytest
import xxhash

from recordlift.llm import jobs
from recordlift.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tests.helpers import get_query_plan, rows, session_settings
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    prose,
    with_conflicting_columns,
    split_ascii_words,
)


def fingerprint(text):
    words = split_ascii_words(lower_ascii(text))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes))
        or "0",
        2,
    )


def components(nodes, edges):
    component = {node: {node} for node in nodes}
    for a, b in edges:
        if component[a] is not component[b]:
            component[a] |= component[b]
            component.update(dict.fromkeys(component[b], component[a]))
    return {node: min(members) for node, members in component.items()}


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_groups_match_brute_force(spark, tmp_path, corpus):
    texts = [row.text for row in corpus] + [
        f"{row.text} (edit {edit})" for row in corpus[:50] for edit in range(4)
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    component_ids = components(
        fingerprints, find_pairs_within_distance(fingerprints, 3)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]
    assert rows(jobs.near_duplicate_groups(spark, str(tmp_path))) == sorted(
        expected, key=repr
    )
    assert (
        len(set(component_ids.values()))
        < len(set(fingerprints.values()))
        < len(fingerprints)
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_edges_connect_exactly_the_fingerprints_within_hamming_distance(
    spark, distance
):
    rng = random.Random(distance)
    values = set()
    for centre in [0, 2**64 - 1, 2**63] + [rng.getrandbits(64) for _ in range(150)]:
        bits = rng.sample(range(63), 7) + [63]
        for _ in range(rng.choice([2, 2, 3, 12])):
            values.add(
                centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
            )
    fingerprints = {(value + 2**63) % 2**64 - 2**63: value for value in values}
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = rows(link_fingerprints(df, distance))
    assert len(edges) == len(set(edges))
    assert set(edges) <= {
        tuple(sorted(pair))
        for pair in find_pairs_within_distance(fingerprints, distance)
    }
    assert components(fingerprints, edges) == components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_variants_use_hash_join_without_sort_or_cartesian_product(spark):
    plan = get_query_plan(
        link_fingerprints(spark.range(10).selectExpr("id AS fingerprint"), 3)
    )
    assert "ShuffledHashJoin" in plan and "Sort" not in plan and "Cartesian" not in plan


def test_handles_edge_case_texts_and_conflicting_columns(spark):
    results = (
        group_near_duplicates(
            with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.fingerprint % 2**64 for row in results] == [
        fingerprint(text) for text in EDGE_CASE_TEXTS
    ]
    assert [row.component_id for row in results[:4]] == [0, 0, 0, 3]


def test_deduplication_keeps_one_row_per_group(spark):
    duplicate_text = prose(1)
    unique_text = prose(2)
    null_id_text = prose(3)
    input_rows = [
        (7, duplicate_text),
        (7, duplicate_text),
        (None, duplicate_text),
        (9, duplicate_text.upper()),
        (7, unique_text),
        *[(None, null_id_text)] * 2,
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(
            [(*row, None, None) for row in input_rows], DOCUMENTS_SCHEMA
        )
    )
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert rows(deduped_df.select("doc_id", "text")) == sorted(
        [(7, duplicate_text), (7, unique_text), (None, null_id_text)], key=repr
    )
    assert sorted(
        row.component_id or 0 for row in group_near_duplicates(df).collect()
    ) == [0, 0, 7, 7, 7, 7, 7]


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_shuffles_texts_only_when_dropped_keys_cannot_be_broadcast(
    spark, broadcast_limit
):
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        deduped_df = drop_near_duplicates(
            documents(spark, [prose(i % 4) for i in range(10)])
        )
        assert ("Exchange hashpartitioning" in get_query_plan(deduped_df)) == (
            broadcast_limit == "-1"
        )
        assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 1, 2, 3]


def test_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()
