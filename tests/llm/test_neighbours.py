import math

import numpy as np
import pytest

from recordlift.llm import jobs
from recordlift.llm.neighbours import build_index, compute_recall, search
from tests.helpers import assert_same_rows
from tests.llm.samples import with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def find_neighbours_brute_force(vectors, query_ids, k):
    neighbours = []
    for query_id in query_ids:
        query = vectors[query_id]
        candidate_ids = [
            vec_id
            for vec_id in vectors
            if vec_id != query_id and len(vectors[vec_id]) == len(query)
        ]
        distances = [
            (math.dist(query, vectors[vec_id]), vec_id) for vec_id in candidate_ids
        ]
        neighbours += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(sorted(distances)[:k], 1)
        ]
    return neighbours


@pytest.fixture(scope="module")
def grid(spark):
    """Generate points with small integer coordinates so that many distances tie. A third of them are identical."""
    points = np.random.default_rng(1).integers(1, 9, (900, 3)).astype(float)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    return vectors, spark.createDataFrame(list(vectors.items()), VECTORS_SCHEMA)


@pytest.mark.parametrize("leaf_vectors", [1, 16])
def test_search_is_exact_without_relaxation(grid, leaf_vectors):
    vectors, df = grid
    index = build_index(df, shard_vectors=250, leaf_vectors=leaf_vectors)
    result_df = search(index, df.where("vec_id % 10 = 0"), k=7, block_queries=40)
    assert index.rows.count() == len(vectors)
    assert_same_rows(
        result_df.collect(), find_neighbours_brute_force(vectors, range(0, 900, 10), 7)
    )


def test_higher_relaxation_lowers_recall(spark):
    df = spark.createDataFrame(
        list(enumerate(np.random.default_rng(2).normal(size=(2000, 6)).tolist())),
        VECTORS_SCHEMA,
    )
    index = build_index(df, leaf_vectors=16)
    exact, mild, strong = (
        search(index, df.where("vec_id < 80"), relaxation=factor)
        for factor in (1, 3, 30)
    )
    assert (
        1
        == compute_recall(exact, exact)
        > compute_recall(mild, exact)
        > compute_recall(strong, exact)
        > 0.1
    )


def test_recall_with_production_settings(spark, data_root):
    vectors = dict(
        jobs.read_table(spark, f"{data_root}/sf0.1", "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = {
        row[::2]
        for row in find_neighbours_brute_force(
            vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
        )
    }
    results = jobs.nearest_neighbours(spark, f"{data_root}/sf0.1").collect()
    assert len(results) == len(expected) and len(
        {row[::2] for row in results} & expected
    ) >= 0.95 * len(expected)
    distances = [
        math.dist(vectors[row.query_id], vectors[row.vec_id]) for row in results
    ]
    assert [row.score for row in results] == pytest.approx(distances, rel=1e-12)


def test_ignores_invalid_vectors_and_duplicate_ids(spark):
    valid = {
        1: [1.0, 0.0],
        2: [0.0, 2.0],
        3: [1.0, 0.0],
        4: [2.0**127, 1.0],
        5: [1.0, 1.0, 1.0],
        6: [2.0, 1.0, 1.0],
    }
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    input_rows = [
        *valid.items(),
        *valid.items(),
        (2, [5.0, 5.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid, 10),
        (20, [7.0]),
    ]
    df = with_conflicting_columns(spark.createDataFrame(input_rows, VECTORS_SCHEMA))
    assert_same_rows(
        search(build_index(df), df).collect(),
        find_neighbours_brute_force(valid, valid, 10),
    )


def test_empty_tables(spark, grid):
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    assert (
        search(build_index(empty_df), grid[1]).isEmpty()
        and search(build_index(grid[1]), empty_df).isEmpty()
    )
