"""Entity resolution: group records that refer to the same entity even though their identifiers changed over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlift.operators.components import EDGES_PER_TASK, connected_components
from recordlift.operators.keyed import join_lookup
from recordlift.storage import materialize


def link_records(
    df: DataFrame,
    id_col: str,
    identifier_cols: Sequence[str],
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Group each job's records that are transitively linked by equal, non-empty values in ``identifier_cols``.

    ``id_col`` must be a unique integer column. The result contains ``id_col``, ``job_id``, ``group_id`` (the group's
    minimum ``id_col``), ``group_records`` and one ``distinct_<identifier>`` count per identifier.

    Records are never compared pairwise. Each identifier value is labeled with the id of the first record that
    contains it, and these labels are the graph's nodes. Only a record that connects different labels produces an
    edge, so the graph is far smaller than the table.
    """
    key_cols = ["job_id", *identifier_cols]
    keyed = df.selectExpr(
        id_col,
        "job_id",
        *[f"coalesce({name}, '') AS {name}" for name in identifier_cols],
    )
    combinations = (
        keyed.where(" OR ".join(f"{name} != ''" for name in identifier_cols))
        .groupBy(*key_cols)
        .agg(F.min(id_col).alias("first_record"), F.count("*").alias("records"))
    )
    combinations = materialize(combinations, "combinations")
    labeled = combinations
    label_cols = [f"first_{name}" for name in identifier_cols]
    for name, label_col in zip(identifier_cols, label_cols):
        by_value = combinations.where(f"{name} != ''").groupBy("job_id", name)
        labeled = join_lookup(
            labeled,
            by_value.agg(F.min("first_record").alias(label_col)),
            ["job_id", name],
        )
    labeled = materialize(
        labeled.withColumn("node", F.coalesce(*label_cols)), "identifiers"
    )

    edges = labeled.select(
        "job_id", F.col("node").alias("a"), F.explode(F.array(*label_cols)).alias("b")
    )
    components = connected_components(
        edges.where("a != b").distinct(), "job_id", edges_per_task
    )
    clustered = join_lookup(labeled, components, ["node"]).withColumn(
        "component", F.coalesce("component", "node")
    )
    group_stats = clustered.groupBy("component").agg(
        F.min("first_record").alias("group_id"),
        F.sum("records").alias("group_records"),
        *[
            F.expr(f"count_if(first_{name} = first_record) AS distinct_{name}")
            for name in identifier_cols
        ],
    )
    stats_by_combination = join_lookup(
        clustered.select(*key_cols, "component"), group_stats, ["component"]
    )
    return join_lookup(keyed, stats_by_combination, key_cols).selectExpr(
        id_col,
        "job_id",
        f"coalesce(group_id, {id_col}) AS group_id",
        "coalesce(group_records, 1) AS group_records",
        *[
            f"coalesce(distinct_{name}, 0) AS distinct_{name}"
            for name in identifier_cols
        ],
    )
