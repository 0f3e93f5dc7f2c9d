"""Compute connected components for graphs of any size and topology."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlift.operators.keyed import get_max_group_size, join_lookup, map_groups
from recordlift.storage import materialize, scratch_scope

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, graph: str | None = None, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Assign a ``component`` label to each ``node`` in ``edges``, an edge list with integer endpoints ``a`` and ``b``.

    ``graph`` optionally names a column that identifies separate graphs, which must not share nodes.

    While a graph has more than ``edges_per_task`` edges, it is contracted: every node merges into the node with the
    lowest hash among itself and its neighbours. Each iteration removes a constant fraction of the nodes on average,
    regardless of topology (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Each
    remaining graph is solved with union-find in a single task. Every iteration is materialized, so losing an executor
    recomputes at most one iteration.
    """
    edges = edges.select((F.col(graph) if graph else F.lit(0)).alias("graph"), "a", "b")
    with scratch_scope(edges.sparkSession, keep_last=True):
        contractions = []
        while get_max_group_size(edges, ["graph"]) > edges_per_task:
            endpoints = edges.selectExpr("explode(array(a, b)) AS node", "a", "b")
            neighbours = endpoints.selectExpr(
                "node", "explode(array(a, b)) AS neighbour"
            )
            representative = F.min_by(
                "neighbour", F.xxhash64("neighbour", F.lit(len(contractions)))
            )
            contraction = materialize(
                neighbours.groupBy("node").agg(representative.alias("merged")),
                "contraction",
            )
            for endpoint in ("a", "b"):
                edges = join_lookup(
                    edges, contraction.withColumnRenamed("node", endpoint), [endpoint]
                ).drop(endpoint)
                edges = edges.withColumnRenamed("merged", endpoint)
            remaining_edges = edges.where("a != b").selectExpr(
                "graph", "least(a, b) AS a", "greatest(a, b) AS b"
            )
            edges = materialize(remaining_edges.distinct(), "edges")
            contractions.append(contraction)

        labels = map_groups(
            edges.repartition("graph"),
            ["graph"],
            _union_find,
            "node bigint, component bigint",
        )
        labels = materialize(labels, "components")
        for contraction in reversed(contractions):
            expanded = join_lookup(
                contraction, labels.withColumnRenamed("node", "merged"), ["merged"]
            )
            labels = materialize(
                expanded.selectExpr("node", "coalesce(component, merged) AS component"),
                "components",
            )
        return labels


def _union_find(
    _graph: tuple, edges: Iterator[tuple[int, int]]
) -> list[tuple[int, int]]:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in edges:
        parent[find_root(a)] = find_root(b)
    return [(node, find_root(node)) for node in parent]
