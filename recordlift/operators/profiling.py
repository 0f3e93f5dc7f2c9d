"""Profile a source before mapping it: field statistics, nested values, candidate key cardinality and samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from recordlift.functions.binding import let_sql
from recordlift.functions.json_values import (
    ARRAY_TYPE,
    JSON_TYPES,
    OBJECT_TYPE,
    json_type_of,
)
from recordlift.functions.values import is_empty, variant_as_text
from recordlift.operators.keyed import join_lookup
from recordlift.operators.records import Records
from recordlift.storage import materialize

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
SKETCH_BITS = 14


def profile_fields(records: Records) -> DataFrame:
    """Return present, absent, null and empty counts and the observed types for each job and top-level JSON field."""
    # Append a null-keyed sentinel entry to each record so that the same aggregation also counts each job's records.
    entries = records.passing().frame.selectExpr(
        "job_id", "inline(array_append(map_entries(fields), NULL))"
    )
    typed = entries.withColumns(
        {
            "kind": json_type_of("value"),
            "empty": is_empty(F.col("value"), VariantType()),
        }
    )
    type_counts = [
        F.expr(f"count_if(kind = '{json_type}') AS {json_type}_count")
        for json_type in JSON_TYPES
    ]
    field_stats = typed.groupBy("job_id", "key").agg(
        F.count("*").alias("present_count"),
        F.count_if("empty").alias("empty_count"),
        *type_counts,
    )
    field_stats = materialize(field_stats, "fields")
    job_totals = field_stats.where("key IS NULL").selectExpr(
        "job_id", "present_count AS records"
    )
    observed_types = ", ".join(
        f"IF({json_type}_count > 0, '{json_type}', NULL)" for json_type in JSON_TYPES
    )
    return join_lookup(
        field_stats.where("key IS NOT NULL"), job_totals, ["job_id"], "inner"
    ).selectExpr(
        "job_id",
        "key AS field_name",
        "present_count",
        "records - present_count AS absent_count",
        "null_count",
        "empty_count",
        f"array_compact(array({observed_types})) AS value_types",
    )


def flatten_json_leaves(records: Records) -> DataFrame:
    """Flatten JSON records to one row per leaf at any depth, with its JSON Pointer, type and text representation.

    Records are flattened without a shuffle. Only fields that hold an array or object need more than an
    explode.
    """
    metadata_cols = records.metadata
    entries = records.passing().frame.selectExpr(*metadata_cols, "explode(fields)")
    leaves_sql = f"IF(left(schema_of_variant(value), 3) IN ('ARR', 'OBJ'), {_build_leaves_sql('value')}, NULL)"
    leaves = entries.selectExpr("*", f"explode_outer({leaves_sql}) AS leaf").selectExpr(
        *metadata_cols,
        f"concat({_build_pointer_segment_sql('key')}, coalesce(leaf.path, '')) AS value_path",
        "coalesce(leaf.value, value) AS value",
    )
    return leaves.withColumns(
        {"value_type": json_type_of("value"), "value_text": variant_as_text("value")}
    ).drop("value")


def _build_leaves_sql(root: str) -> str:
    """Build SQL that collects a JSON value's leaves level by level. The node list starts with ``root``; each
    iteration replaces every open node with its children, or closes it if it has none.
    """

    def build_node_sql(path: str, value: str, is_open: bool = True) -> str:
        return f"named_struct('path', {path}, 'value', {value}, 'open', {is_open})"

    member_node = build_node_sql(
        f"concat(node.path, {_build_pointer_segment_sql('entry.key')})", "entry.value"
    )
    element_node = build_node_sql("concat(node.path, '/', string(at))", "element")
    children = f"""coalesce(transform(map_entries(try_variant_get(node.value, '$', '{OBJECT_TYPE}')), entry -> {member_node}),
                            transform(try_variant_get(node.value, '$', '{ARRAY_TYPE}'), (element, at) -> {element_node}))"""
    leaf_node = build_node_sql("node.path", "node.value", is_open=False)
    expanded = let_sql(
        "children", children, f"IF(size(children) > 0, children, array({leaf_node}))"
    )
    loop_sql = (
        f"flatten(transform(nodes, node -> IF(node.open, {expanded}, array(node))))"
    )
    # Three nested loops of ten iterations cover the Spark parser's 1,000-level limit, and short-circuit cheaply.
    for initial_nodes in ("nodes", "nodes", f"""array({build_node_sql("''", root)})"""):
        step_sql = (
            f"(nodes, turn) -> IF(array_contains(nodes.open, true), {loop_sql}, nodes)"
        )
        loop_sql = f"aggregate(sequence(1, 10), {initial_nodes}, {step_sql})"
    return loop_sql


def _build_pointer_segment_sql(key: str) -> str:
    return f"concat('/', replace(replace({key}, '~', '~0'), '/', '~1'))"


def estimate_key_cardinality(
    df: DataFrame, id_col: str, candidate_keys: Sequence[str]
) -> DataFrame:
    """Count records with and without a value, and estimate the distinct count, per job and candidate key column.

    Duplicate rows count once. Values are hashed first to keep the deduplication shuffle small.
    """
    hash_exprs = [
        f"IF({name} != '', xxhash64({name}), NULL) AS {name}" for name in candidate_keys
    ]
    stats_exprs = [
        f"""named_struct('field_name', '{name}', 'keyed_records', count({name}),
                         'keyless_records', count(*) - count({name}),
                         'distinct_estimate', hll_sketch_estimate(hll_sketch_agg({name}, {SKETCH_BITS})))"""
        for name in candidate_keys
    ]
    by_job = df.selectExpr(id_col, "job_id", *hash_exprs).distinct().groupBy("job_id")
    return by_job.agg(F.expr(f"array({', '.join(stats_exprs)}) AS figures")).selectExpr(
        "job_id", "inline(figures)"
    )


def sample_per_job(df: DataFrame, id_col: str, size: int, seed: int = 0) -> DataFrame:
    """Uniformly sample up to ``size`` distinct rows per job, numbered from 1 in ``sample_number``.

    The sample depends only on the ids and seed. Spark keeps the top ``size`` rows per job and task before the shuffle.
    """
    window = Window.partitionBy("job_id").orderBy(
        F.xxhash64(id_col, F.lit(seed)), id_col
    )
    return df.withColumn("sample_number", F.row_number().over(window)).where(
        F.col("sample_number") <= size
    )
