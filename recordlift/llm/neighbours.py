"""Nearest neighbour search by Euclidean distance, with one vantage-point tree (Yianilos, 1993) per shard.

Each tree is stored implicitly in its shard's row order. A node is a contiguous range of rows: the vantage point, then
the half of the remaining rows within its ``radius``, then the half outside it. Small ranges are leaves.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordlift.storage import materialize

SHARD_VECTORS = 8192
BLOCK_QUERIES = 8192
LEAF_VECTORS = 128
VALUES_PER_STEP = 1 << 21
# Well above double-precision relative rounding error, so rounding never prunes a neighbour or a tie.
DISTANCE_TOLERANCE = 1e-9


class VectorIndex(NamedTuple):
    """A sharded VP-tree index. ``rows`` holds ``vec_id``, ``embedding`` and ``dimensions``, plus the tree layout in
    ``shard``, ``position`` and ``radius``."""

    rows: DataFrame
    shards: int
    leaf_vectors: int


def build_index(
    vectors: DataFrame,
    shard_vectors: int = SHARD_VECTORS,
    leaf_vectors: int = LEAF_VECTORS,
) -> VectorIndex:
    """Build and materialize an index over the valid rows of ``vectors`` (``vec_id``, ``embedding``).

    Rows are hash-partitioned by id into shards of about ``shard_vectors``, so clustered or duplicate vectors cause no
    skew. A row is dropped if its id is null, or its vector is null, empty, all zeros or has a null or non-finite
    component. Duplicate ids are deduplicated, keeping the lexicographically smallest vector.
    """
    num_shards = max(1, math.ceil(vectors.count() / shard_vectors))

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        order, radii = _build_vp_tree(_to_embedding_matrix(shard), leaf_vectors)
        ordered = shard.take(order).append_column(
            "position", pa.array(np.arange(len(order), dtype=np.int32))
        )
        return ordered.append_column("radius", pa.array(radii))

    sharded = _usable(vectors).withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.lit(num_shards)).cast("int")
    )
    schema = StructType(
        sharded.schema.fields + StructType.fromDDL("position int, radius double").fields
    )
    trees = sharded.groupBy("dimensions", "shard").applyInArrow(
        build_shard_tree, schema
    )
    return VectorIndex(materialize(trees, "trees"), num_shards, leaf_vectors)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    relaxation: float = 1.0,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Find the ``k`` nearest indexed vectors for each valid row of ``queries`` (``vec_id``, ``embedding``).

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the double-precision distance. Ties are broken
    by the smaller id. A query never matches its own id or vectors of a different dimension.

    By the triangle inequality, a query's distance to a subtree's boundary is a lower bound for every vector in it. The
    subtree is pruned if that bound times ``relaxation`` exceeds the current ``k``-th distance. A value of 1 gives an
    exact search; larger values are faster but may miss neighbours (see ``compute_recall``). Each task holds one shard
    and one block of queries.
    """
    if relaxation < 1 or k < 1:
        raise ValueError("k and relaxation must be at least 1")
    num_blocks = max(1, math.ceil(queries.count() / block_queries))
    leaf_vectors = index.leaf_vectors

    def search_shard(tree: pa.Table, block: pa.Table) -> pa.Table:
        query_ids = np.empty(0, np.int64)
        neighbour_ids = np.empty(0, np.int64)
        distances = np.empty(0)
        if len(tree) and len(block):
            query_ids, neighbour_ids, distances = _VPTreeSearch(
                tree.sort_by("position"), block, k, leaf_vectors
            ).run(relaxation)
        return pa.table(
            {"query_id": query_ids, "vec_id": neighbour_ids, "score": distances}
        )

    group_keys = ["dimensions", "shard", "block"]
    trees = index.rows.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    query_blocks = _usable(queries).withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
    )
    query_blocks = query_blocks.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(index.shards - 1)))
    )
    cogrouped = trees.groupBy(*group_keys).cogroup(query_blocks.groupBy(*group_keys))
    candidates = cogrouped.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of neighbours in ``exact`` (a search with relaxation 1) that are also in ``approximate``."""
    joined = exact.select("query_id", "vec_id").join(
        approximate, ["query_id", "vec_id"], "left"
    )
    return joined.agg(
        F.coalesce(F.avg(F.isnotnull("rank").cast("double")), F.lit(1.0))
    ).first()[0]


class _VPTreeSearch:
    """Vectorized k-NN search of one VP-tree for a block of queries."""

    def __init__(self, tree: pa.Table, block: pa.Table, k: int, leaf_vectors: int):
        self.ids = tree["vec_id"].to_numpy()
        self.vectors = _to_embedding_matrix(tree)
        self.radii = tree["radius"].to_numpy()
        self.query_ids = block["vec_id"].to_numpy()
        self.queries = _to_embedding_matrix(block)
        self.k, self.leaf_vectors = k, leaf_vectors
        # Per query: the search radius (an upper bound on the k-th nearest distance) and the current top k.
        self.reach = np.full(len(block), np.inf)
        self.distances = np.full((len(block), k), np.inf)
        self.found = np.zeros((len(block), k), np.int64)

    def run(self, relaxation: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, neighbour ids and distances. A first pass seeds each query's radius from its own leaf."""
        self._visit(0, len(self.ids), np.arange(len(self.queries)), None)
        self._visit(0, len(self.ids), np.arange(len(self.queries)), relaxation)
        query_idx, rank_idx = np.nonzero(np.isfinite(self.distances))
        return (
            self.query_ids[query_idx],
            self.found[query_idx, rank_idx],
            self.distances[query_idx, rank_idx],
        )

    def _visit(
        self, start: int, end: int, query_idx: np.ndarray, relaxation: float | None
    ) -> None:
        """Search a subtree for the given queries. Without ``relaxation``, only tighten radii and do not backtrack."""
        if start == end or not len(query_idx):
            return
        is_leaf = end - start <= self.leaf_vectors
        candidates = self._narrow(query_idx, start, end if is_leaf else start + 1)
        if relaxation:
            self._admit(*candidates)
        if is_leaf:
            return
        signed_distance = (
            _l2_norms(self.queries[query_idx] - self.vectors[start]) - self.radii[start]
        )
        middle = _split_index(start, end)
        for lower_bound, child in (
            (signed_distance, (start + 1, middle)),
            (-signed_distance, (middle, end)),
        ):
            threshold = (
                self.reach[query_idx] * (1 + DISTANCE_TOLERANCE) / relaxation
                + self.radii[start] * DISTANCE_TOLERANCE
                if relaxation
                else 0
            )
            self._visit(*child, query_idx[lower_bound <= threshold], relaxation)

    def _narrow(
        self, query_idx: np.ndarray, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tighten the search radii using one matrix product, and return the candidate (query, row) index pairs that
        may fall within them."""
        queries = self.queries[query_idx]
        vectors = self.vectors[start:end]
        sq_norms = (queries**2).sum(axis=1)[:, None] + (vectors**2).sum(axis=1)
        sq_distances = sq_norms - 2 * queries @ vectors.T
        not_self = self.query_ids[query_idx, None] != self.ids[start:end]
        if end - start >= self.k:
            sq_upper_bound = np.partition(
                np.where(
                    not_self, sq_distances + DISTANCE_TOLERANCE * sq_norms, np.inf
                ),
                self.k - 1,
            )[:, self.k - 1]
            self.reach[query_idx] = np.minimum(
                self.reach[query_idx], np.sqrt(sq_upper_bound)
            )
        query_offsets, row_offsets = np.nonzero(
            not_self
            & (
                sq_distances - DISTANCE_TOLERANCE * sq_norms
                <= self.reach[query_idx, None] ** 2
            )
        )
        return query_idx[query_offsets], start + row_offsets

    def _admit(self, query_idx: np.ndarray, row_idx: np.ndarray) -> None:
        """Compute exact distances for candidate (query, row) pairs and merge them into each query's top k."""
        batch_size = max(1, VALUES_PER_STEP // self.vectors.shape[1])
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(row_idx), batch_size)
        ):
            affected = np.unique(query_idx[batch])
            exact_distances = _l2_norms(
                self.queries[query_idx[batch]] - self.vectors[row_idx[batch]]
            )
            merged_query_idx = np.concatenate(
                [np.repeat(affected, self.k), query_idx[batch]]
            )
            distances = np.concatenate(
                [self.distances[affected].ravel(), exact_distances]
            )
            ids = np.concatenate(
                [self.found[affected].ravel(), self.ids[row_idx[batch]]]
            )
            order = np.lexsort([ids, distances, merged_query_idx])
            top_k = order[
                np.searchsorted(merged_query_idx[order], affected)[:, None]
                + np.arange(self.k)
            ]
            self.distances[affected], self.found[affected] = (
                distances[top_k],
                ids[top_k],
            )
            self.reach[affected] = np.minimum(
                self.reach[affected], self.distances[affected, -1]
            )


def _build_vp_tree(
    vectors: np.ndarray, leaf_vectors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices in tree order and node radii. A node's vantage point is the farthest from its parent's."""
    order = np.arange(len(vectors))
    radii = np.zeros(len(vectors))
    stack = [(0, len(vectors))]
    while stack:
        start, end = stack.pop()
        if end - start > leaf_vectors:
            vantage = order[end - 1]
            others = order[start : end - 1]
            distances = _l2_norms(vectors[others] - vectors[vantage])
            by_distance = np.argsort(distances, kind="stable")
            middle = _split_index(start, end)
            order[start:end] = np.append(vantage, others[by_distance])
            radii[start] = distances[by_distance[middle - start - 1]]
            stack += [(start + 1, middle), (middle, end)]
    return order, radii


def _usable(vectors: DataFrame) -> DataFrame:
    all_finite = "forall(embedding, x -> coalesce(abs(x) < double('Infinity'), false))"
    valid = (
        vectors.select("vec_id", "embedding")
        .dropna()
        .where(f"{all_finite} AND exists(embedding, x -> x != 0)")
    )
    deduplicated = valid.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )
    return deduplicated.withColumn("dimensions", F.size("embedding"))


def _split_index(start: int, end: int) -> int:
    return (start + 1 + end) // 2


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))
