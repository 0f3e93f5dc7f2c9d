"""Compute a run's progress, throughput and ETA from its plan and the ledger entries committed so far.

``plan`` has one row per job or range, with ``source_records``, the job's ``estimated_total`` if the source gave one,
the ``success_count`` and ``failed_count`` of previous runs, and the current run's ``started_at`` and ``planned_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlift.functions.times import epoch_micros
from recordlift.operators.ordinals import add_running_totals
from recordlift.tracking.ledger import build_success_rate_sql

_COUNT_COLUMNS = {
    "success": "success_count",
    "failed": "failed_count",
    "warned": "warned_count",
}


def summarize_by_job(plan: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the progress of each planned job as of its latest ledger entry."""
    sums = [F.sum(column).alias(name) for name, column in _COUNT_COLUMNS.items()]
    totals = entries.groupBy("job_id").agg(*sums, F.max("saved_at").alias("saved_at"))
    return _report(
        _aggregate_plan_by_job(plan).join(totals, "job_id", "left").fillna(0)
    )


def summarize_by_batch(plan: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per ledger entry with its ``batch_number``, ``sent_records`` and the job's cumulative metrics,
    including that batch."""
    preceding = add_running_totals(
        entries,
        ["job_id"],
        ["batch_number"],
        _aggregate_plan_by_job(plan),
        **_COUNT_COLUMNS,
    )
    cumulative = preceding.withColumns(
        {name: F.col(name) + F.col(column) for name, column in _COUNT_COLUMNS.items()}
    )
    return _report(
        cumulative,
        "batch_number",
        "success_count + failed_count - rejected_count AS sent_records",
    )


def _aggregate_plan_by_job(plan: DataFrame) -> DataFrame:
    return plan.groupBy("job_id", "started_at", "planned_at").agg(
        F.expr(
            "coalesce(max(estimated_total), sum(source_records)) AS estimated_total"
        ),
        F.expr("sum(success_count + failed_count) AS processed_earlier"),
    )


def _report(totals: DataFrame, *extra_exprs: str) -> DataFrame:
    elapsed = (
        epoch_micros("greatest(saved_at, planned_at)") - epoch_micros("started_at")
    ) / 1e6
    return totals.withColumn("elapsed_secs", elapsed).selectExpr(
        "job_id",
        *extra_exprs,
        "estimated_total",
        "success + failed AS processed",
        *_COUNT_COLUMNS,
        f"{build_success_rate_sql('success', 'processed')} AS success_pct",
        "elapsed_secs",
        "try_divide(processed, elapsed_secs) AS records_per_sec",
        "try_divide(greatest(estimated_total - processed_earlier - processed, 0), records_per_sec) AS eta_secs",
    )
