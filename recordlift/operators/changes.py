"""Detect changes across record versions, between source and target, and since the last sync."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlift.functions.json_values import (
    get_member,
    with_parsed_json,
    with_parsed_object,
)
from recordlift.functions.values import variant_as_text, variant_array_as_text
from recordlift.operators.keyed import get_latest_rows
from recordlift.operators.records import Records


def get_latest_per_key(
    records: DataFrame, key: str, row_id: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Return the record with the highest ``row_id`` per job and non-empty key, along with the key's row count
    (``copies``) and its number of distinct ``compare_cols`` combinations (``versions``).
    """
    keyed = records.where(F.col(key) != "")
    versions = keyed.groupBy("job_id", key, *compare_cols).agg(
        F.max(row_id).alias(row_id), F.count("*").alias("_rows")
    )
    return get_latest_rows(
        versions,
        ["job_id", key],
        [row_id],
        copies=F.sum("_rows"),
        versions=F.count("*"),
    ).drop("_rows")


def reconcile(
    source: DataFrame,
    source_id: str,
    target: DataFrame,
    target_id: str,
    key: str,
    compare_cols: Sequence[str],
) -> DataFrame:
    """Count the keys per job that are missing, extra, matching, mismatched or duplicated in the target.

    Each side is deduplicated to the row with the highest id per key before comparison.
    """

    def get_latest(df: DataFrame, row_id: str, side: str) -> DataFrame:
        latest_values = F.max_by(F.struct(*compare_cols), row_id).alias(side)
        return (
            df.where(F.col(key) != "")
            .groupBy("job_id", key)
            .agg(latest_values, F.count("*").alias(f"{side}_rows"))
        )

    joined = get_latest(source, source_id, "source").join(
        get_latest(target, target_id, "target"), ["job_id", key], "full"
    )
    return joined.groupBy("job_id").agg(
        F.expr("count(source) AS source_keys"),
        F.expr("count(target) AS target_keys"),
        F.expr("count_if(target IS NULL) AS missing_in_target"),
        F.expr("count_if(source IS NULL) AS only_in_target"),
        F.expr("count_if(source = target) AS matching"),
        F.expr("count_if(source != target) AS differing"),
        F.expr("count_if(target_rows > 1) AS doubled_in_target"),
    )


def detect_deltas(records: DataFrame, state: DataFrame, key_field: str) -> DataFrame:
    """Compare JSON records (``record_id``, ``job_id``, ``doc``) with the state saved by previous syncs.

    Returns one row per job and ``record_key`` on either side, with the latest ``record_id``, its ``doc``, the latest
    ``state_id`` and ``delta``: 'new', 'changed', 'unchanged' or 'gone'. Documents are compared as JSON values, so key
    order, whitespace, escaping and number formatting are ignored.
    """
    keys = ["job_id", "record_key"]
    parsed = with_parsed_object(records, "doc", "fields").withColumn(
        "record_key", variant_as_text(get_member("fields", key_field))
    )
    latest = get_latest_rows(
        parsed.select(*keys, "record_id", "doc").where("record_key != ''"),
        keys,
        ["record_id"],
    )
    saved_state = get_latest_rows(
        state.selectExpr(*keys, "state_id", "doc AS saved_doc"), keys, ["state_id"]
    )
    # Only reparse documents that exist on both sides and whose raw text differs.
    joined = latest.join(saved_state, keys, "full").selectExpr(
        "*",
        "IF(doc != saved_doc, doc, NULL) AS new_text",
        "IF(doc != saved_doc, saved_doc, NULL) AS old_text",
    )
    joined = with_parsed_json(
        with_parsed_json(joined, "new_text", "new_value"), "old_text", "old_value"
    )
    delta_expr = """CASE WHEN state_id IS NULL THEN 'new' WHEN record_id IS NULL THEN 'gone'
                    WHEN doc = saved_doc OR texts[0] = texts[1] THEN 'unchanged' ELSE 'changed' END AS delta"""
    normalized = joined.withColumn(
        "texts", variant_array_as_text(F.array("new_value", "old_value"))
    )
    return normalized.selectExpr(*keys, delta_expr, "record_id", "state_id", "doc")


def with_digests(records: Records, key_field: str) -> Records:
    """Add the metadata columns ``record_key`` and ``record_digest``. Records with equal fields get the same digest."""
    fields = records.fields
    digest = F.unhex(F.sha2(fields.text(), 256))
    return records.with_metadata(
        record_key=fields.get(key_field).text(), record_digest=digest
    )


def skip_unchanged(
    records: Records, key_field: str, order_by: Sequence[str], loaded: DataFrame
) -> Records:
    """Keep the latest passing record per key unless its digest matches ``loaded``. Failed records are always kept."""
    hashed = with_digests(records, key_field).frame
    keys = ["job_id", "record_key"]
    latest = get_latest_rows(hashed.where("stage IS NULL"), keys, order_by)
    joined = latest.join(
        loaded.selectExpr(*keys, "record_digest AS _loaded"), keys, "left"
    )
    changed = joined.where("record_digest IS DISTINCT FROM _loaded").drop("_loaded")
    return Records(changed.unionByName(hashed.where("stage IS NOT NULL")))
