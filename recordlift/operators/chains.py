"""Traverse chains of links, such as paginated responses that each reference the next page."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlift.operators.keyed import (
    get_max_group_size,
    get_latest_rows,
    join_lookup,
    map_groups,
)
from recordlift.storage import run_in_parallel, materialize, scratch_scope

LINKS_PER_TASK = 250_000

_LINK_COLUMNS = ("node", "next_node", "is_start", "is_broken", "weight")


def follow_chains(
    links: DataFrame, keys: Sequence[str], links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Traverse each group's chain from its start node until reaching the end, a cycle or a missing link.

    ``links`` has one row per group and ``node``, with ``next_node`` (null for a terminal node), ``is_start``,
    ``is_broken`` (a terminal failure) and a bigint ``weight``. It is scanned more than once, so materialize it first.

    Returns the visited links with a 0-based ``step``, ``weight_before`` (the cumulative weight of preceding links),
    ``is_last`` and ``is_complete``, which is false for every link in a chain that is broken or has a missing link.

    Groups with at most ``links_per_task`` links are traversed in a single task. Larger groups are ranked by pointer
    doubling, which distributes a single chain across the cluster and takes log2(length) iterations.
    """
    links = links.select(
        *keys,
        *_LINK_COLUMNS,
        *[col for col in links.columns if col not in (*keys, *_LINK_COLUMNS)],
    )
    if get_max_group_size(links, keys) <= links_per_task:
        return _traverse_within_partitions(links, keys)
    large_groups = (
        links.groupBy(*keys)
        .count()
        .where(F.col("count") > links_per_task)
        .select(*keys)
    )
    small_chains = _traverse_within_partitions(
        join_lookup(links, large_groups, keys, "anti"), keys
    )
    return small_chains.unionByName(
        _traverse_by_pointer_doubling(
            materialize(join_lookup(links, large_groups, keys, "semi"), "links"), keys
        )
    )


def _traverse_within_partitions(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    def traverse_chain(group_key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        links_by_node = {link[0]: link for link in rows if link[0] is not None}
        current = next(
            (node for node, _, is_start, *_ in links_by_node.values() if is_start), None
        )
        path, is_broken = {}, False
        while current in links_by_node and current not in path:
            path[current] = links_by_node[current]
            _, current, _, is_broken, *_ = links_by_node[current]
        is_complete = not is_broken and (current is None or current in path)
        weight_before = 0
        for step, link in enumerate(path.values()):
            yield *group_key, *link, step, weight_before, step == len(
                path
            ) - 1, is_complete
            weight_before += link[_LINK_COLUMNS.index("weight")]

    added_columns = (
        "0L AS step",
        "0L AS weight_before",
        "true AS is_last",
        "true AS is_complete",
    )
    return map_groups(
        links.repartition(*keys),
        keys,
        traverse_chain,
        links.selectExpr("*", *added_columns).schema,
    )


def _traverse_by_pointer_doubling(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    nodes = links.selectExpr(*keys, "node AS next_node", "true AS is_stored")
    with scratch_scope(links.sparkSession, keep_last=True):
        ranks = _rank_nodes(
            links, join_lookup(links, nodes, [*keys, "next_node"], "semi"), keys
        )
        path = materialize(links.join(ranks, [*keys, "node"]), "path")
    # If the last link points to an existing node, that node was already visited, so the chain ends in a cycle.
    last_links = get_latest_rows(path, keys, ["step"]).join(
        nodes, [*keys, "next_node"], "left"
    )
    is_complete_expr = (
        "NOT is_broken AND (next_node IS NULL OR is_stored IS NOT NULL) AS is_complete"
    )
    joined = join_lookup(
        path, last_links.selectExpr(*keys, "step AS last_step", is_complete_expr), keys
    )
    return joined.withColumn("is_last", F.expr("step = last_step")).drop("last_step")


def _rank_nodes(
    links: DataFrame, inner_links: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Rank nodes by their distance from the chain's start, using pointer doubling.

    Loop invariant: ``visited`` holds each chain's first ``stride`` nodes and ``jumps`` points ``stride`` steps ahead.
    """
    node_keys = [*keys, "node"]
    visited = links.where("is_start").selectExpr(
        *node_keys, "0L AS step", "0L AS weight_before"
    )
    jumps = materialize(inner_links.select(*node_keys, "next_node", "weight"), "jumps")
    stride = 1
    while not visited.where(F.col("step") == stride - 1).isEmpty():
        frontier = visited.join(jumps, node_keys).selectExpr(
            *keys, "next_node", f"step + {stride}", "weight_before + weight"
        )
        first_visit_aggs = F.min("step").alias("step"), F.min_by(
            "weight_before", "step"
        ).alias("weight_before")
        visited = visited.union(frontier).groupBy(*node_keys).agg(*first_visit_aggs)

        next_jumps = jumps.selectExpr(
            *keys, "node AS next_node", "next_node AS beyond", "weight AS more_weight"
        )
        doubled = join_lookup(jumps, next_jumps, [*keys, "next_node"], "inner")
        jumps = doubled.selectExpr(
            *node_keys, "beyond AS next_node", "weight + more_weight AS weight"
        )

        writes = partial(materialize, visited, "reached"), partial(
            materialize, jumps, "jumps"
        )
        visited, jumps = run_in_parallel(links.sparkSession, *writes)
        stride *= 2
    return visited
