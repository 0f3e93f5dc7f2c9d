"""The batch ledger, with one entry per committed batch, and the checkpoints, gaps and progress derived from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlift.functions.times import epoch_micros, utc_now
from recordlift.operators.batching import BATCH_KEYS
from recordlift.operators.keyed import get_latest_rows, join_lookup
from recordlift.operators.ordinals import BLOCK_BITS, add_running_totals
from recordlift.operators.records import EXTRACT, HALT, TRANSFORM
from recordlift.storage import materialize

ENTRY_COLUMNS = """batch_number bigint, last_offset bigint, success_count bigint, failed_count bigint,
                   rejected_count bigint, warned_count bigint, failed_record_ids array<string>, halt_error string,
                   saved_at timestamp_ntz, entry_id bigint"""
CHECKPOINT_COLUMNS = """last_offset bigint, last_batch bigint, batch_count bigint, total_processed bigint,
                        success_count bigint, failed_count bigint, updated_at timestamp_ntz"""

_MAX_RECORD_INDEX = 2**61


def build_ledger_entries(
    outcomes: DataFrame, record_id: str, group_keys: Sequence[str] = ("job_id",)
) -> DataFrame:
    """Aggregate record outcomes into one ledger entry per batch.

    ``failed_count`` includes the ``rejected_count`` records that failed before they could be sent, so a job's entries
    cover its records without gaps. ``halt_error`` is set on batches that were not delivered because the job halted.
    ``saved_at`` is the latest ``answered_at`` if available, otherwise the current time.
    """
    # Collect IDs only for records that were sent, since their number per batch is bounded.
    is_rejected = f"stage IN ('{EXTRACT}', '{TRANSFORM}')"
    load_failure = f"IF(NOT {is_rejected} AND {record_id} IS NOT NULL, struct(record_index, {record_id} AS id), NULL)"
    entries = outcomes.groupBy(*group_keys, "batch_number").agg(
        F.expr("max(record_index) + 1 AS last_offset"),
        F.expr("count_if(stage IS NULL) AS success_count"),
        F.expr("count(stage) AS failed_count"),
        F.expr(f"count_if({is_rejected}) AS rejected_count"),
        warned_count(outcomes).alias("warned_count"),
        F.expr(f"sort_array(collect_list({load_failure})).id AS failed_record_ids"),
        F.expr(f"max(IF(stage = '{HALT}', error, NULL)) AS halt_error"),
        F.coalesce(
            *([F.max("answered_at")] if "answered_at" in outcomes.columns else []),
            utc_now(),
        ).alias("saved_at"),
    )
    return entries.withColumn("entry_id", epoch_micros("saved_at"))


def warned_count(records: DataFrame) -> Column:
    """Return an aggregate expression counting records with unmapped fields reported by the 'warn' policy."""
    return F.count_if(
        F.expr("array_size(unmapped) > 0" if "unmapped" in records.columns else "false")
    )


def get_latest_entries(ledger: DataFrame, *columns: str) -> DataFrame:
    """Return the latest entry for each batch, so a recommitted batch is never counted twice."""
    return get_latest_rows(
        ledger.select(*BATCH_KEYS, "entry_id", *columns) if columns else ledger,
        BATCH_KEYS,
        ["entry_id"],
    )


def aggregate_entries(
    entries: DataFrame,
    group_keys: Sequence[str] = ("job_id",),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Aggregate entries and any ``earlier`` checkpoints into one checkpoint (offset, totals) per job or job range."""
    partials = entries.selectExpr(
        *group_keys,
        "last_offset",
        "batch_number AS last_batch",
        "1L AS batch_count",
        "success_count",
        "failed_count",
        "saved_at AS updated_at",
    )
    if earlier is not None:
        partials = partials.unionByName(earlier.select(*partials.columns))
    return partials.groupBy(*group_keys).agg(
        F.max("last_offset").alias("last_offset"),
        F.max("last_batch").alias("last_batch"),
        F.sum("batch_count").alias("batch_count"),
        F.expr("sum(success_count) + sum(failed_count) AS total_processed"),
        F.sum("success_count").alias("success_count"),
        F.sum("failed_count").alias("failed_count"),
        F.max("updated_at").alias("updated_at"),
    )


def aggregate_ledger(ledger: DataFrame) -> DataFrame:
    """Compute the checkpoint for each job in a ledger."""
    return aggregate_entries(
        get_latest_entries(
            ledger, "last_offset", "success_count", "failed_count", "saved_at"
        )
    )


def failed_ids(entries: DataFrame) -> DataFrame:
    """Explode non-null failed IDs into rows of ``job_id``, ``batch_number``, array ``position`` and ``failed_id``."""
    exploded = entries.selectExpr(
        *BATCH_KEYS, "posexplode(failed_record_ids) AS (position, failed_id)"
    )
    return exploded.where("failed_id IS NOT NULL")


def collect_failed_ids(entries: DataFrame) -> DataFrame:
    """Collect one ``failed_record_ids`` array, in batch order, for each job that has failed IDs.

    IDs are pre-aggregated in chunks, so a job's final task receives little more than the IDs themselves. That task
    must still hold them all in memory; use ``failed_ids`` if a job may have a very large number.
    """
    failures = entries.selectExpr(
        *BATCH_KEYS, "array_compact(failed_record_ids) AS ids"
    ).where("array_size(ids) > 0")
    chunks = failures.groupBy(
        "job_id", F.expr(f"shiftright(batch_number, {BLOCK_BITS}) AS piece")
    )
    chunks = chunks.agg(
        F.expr(
            "flatten(sort_array(collect_list(struct(batch_number, ids))).ids) AS ids"
        )
    )
    concat_ids_sql = (
        "flatten(sort_array(collect_list(struct(piece, ids))).ids) AS failed_record_ids"
    )
    return chunks.groupBy("job_id").agg(F.expr(concat_ids_sql))


def find_uncommitted_records(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the records whose ``record_index`` is not covered by any ledger entry, each with a ``reason``:
    'not_started', 'hole' (a later batch was committed first) or 'tail'.

    A range join would compare every record of a job with every entry, so this uses a sweep line instead. Each entry
    adds 1 at the start of its range and -1 at the end. A record is uncovered if the running total before it is 0.
    """
    entries = get_latest_entries(ledger, "last_offset", "success_count", "failed_count")
    ranges = entries.selectExpr(
        "job_id",
        "last_offset - success_count - failed_count AS begin",
        "last_offset AS end",
    )
    bounds = ranges.where("begin < end").selectExpr(
        "job_id", "stack(2, begin, 1, end, -1) AS (index, change)"
    )
    bounds = bounds.groupBy(
        "job_id",
        F.expr(f"2 * least(greatest(index, 0), {_MAX_RECORD_INDEX}) AS _position"),
    )
    points = records.withColumn("_position", F.expr("2 * record_index + 1"))
    sweep_events = materialize(
        points.unionByName(bounds.agg(F.sum("change").alias("_change")), True),
        "coverage",
    )
    coverage = add_running_totals(
        sweep_events, ["job_id"], ["_position"], _covering="_change"
    )
    uncommitted = coverage.where("record_index IS NOT NULL AND _covering = 0").select(
        *records.columns
    )
    max_offsets = entries.groupBy("job_id").agg(F.max("last_offset").alias("_reach"))
    reason = "CASE WHEN _reach IS NULL THEN 'not_started' WHEN record_index < _reach THEN 'hole' ELSE 'tail' END"
    return (
        join_lookup(uncommitted, max_offsets, ["job_id"])
        .withColumn("reason", F.expr(reason))
        .drop("_reach")
    )


def progress(totals: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute records processed, success rate, throughput and ETA per job. ``totals`` has ``job_id`` and ``total``."""
    committed = get_latest_entries(
        ledger, "success_count", "failed_count", "saved_at"
    ).groupBy("job_id")
    committed = committed.agg(
        F.sum("success_count").alias("success"),
        F.sum("failed_count").alias("failed"),
        ((epoch_micros("max(saved_at)") - epoch_micros("min(saved_at)")) / 1e6).alias(
            "elapsed_secs"
        ),
    )
    jobs = totals.join(committed, "job_id", "full").fillna(0)
    return jobs.selectExpr(
        "job_id",
        "total",
        "success + failed AS processed",
        "success",
        "failed",
        "greatest(total - processed, 0) AS remaining",
        f"{build_success_rate_sql('success', 'processed')} AS success_pct",
        "elapsed_secs",
        "try_divide(processed, elapsed_secs) AS records_per_sec",
        "CASE WHEN remaining = 0 THEN 0D WHEN records_per_sec > 0 THEN remaining / records_per_sec END AS eta_secs",
    )


def build_success_rate_sql(success_sql: str, processed_sql: str) -> str:
    """Build a SQL expression for the success percentage, which is 0 if nothing has been processed."""
    return f"coalesce(try_divide(100D * ({success_sql}), {processed_sql}), 0D)"
