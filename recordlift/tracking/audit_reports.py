"""Reports over raw audit lines (``line_id``, ``log_file``, ``raw_line``). Malformed lines are ignored.

Events are ordered by ``line_id`` rather than timestamp, since clocks can move backwards.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlift.operators.ordinals import add_running_totals
from recordlift.sinks.responses import UNKNOWN_ERROR
from recordlift.storage import materialize
from recordlift.tracking.audit import parse_events
from recordlift.tracking.ledger import build_success_rate_sql

_BATCH_COUNT_SQL = "count_if(event_type = 'batch_complete') AS batch_count"
_LOADED_COUNT_SQL = (
    "coalesce(sum(IF(event_type = 'batch_complete', success_count, NULL)), 0) AS loaded"
)
_FAILURE_COUNT_SQL = "count_if(event_type = 'record_failure') AS failures"


def count_events_by_type(lines: DataFrame) -> DataFrame:
    """Count events and distinct jobs per UTC day and event type, with the first and last event time."""
    grouped = parse_events(lines).groupBy(
        F.to_date("event_time").alias("event_date"), "event_type"
    )
    return grouped.agg(
        F.count("*").alias("event_count"),
        F.count_distinct("job_id").alias("job_count"),
        F.min("event_time").alias("first_at"),
        F.max("event_time").alias("last_at"),
    )


def get_failures_since(lines: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the record failures and job errors after ``cutoff``, a UTC timestamp."""
    failures = parse_events(
        lines, ["record_failure", "job_error"], ["record_index", "record_id", "error"]
    )
    recent_failures = failures.where(
        f"event_time > TIMESTAMP_NTZ '{cutoff:%Y-%m-%d %H:%M:%S.%f}'"
    )
    return recent_failures.select(
        "line_id",
        "log_file",
        "job_id",
        "event_type",
        "event_time",
        "record_index",
        "record_id",
        "error",
    )


def summarize_failures_by_error(lines: DataFrame) -> DataFrame:
    """Aggregate record failures by error message: count, distinct jobs, first line ID and percentage of the total."""
    failures = parse_events(lines, ["record_failure"], ["error"])
    errors = failures.groupBy(
        F.coalesce("error", F.lit(UNKNOWN_ERROR)).alias("error")
    ).agg(
        F.count("*").alias("failure_count"),
        F.count_distinct("job_id").alias("job_count"),
        F.min("line_id").alias("first_line_id"),
    )
    errors = materialize(errors, "errors")
    return errors.withColumn(
        "share_pct",
        F.col("failure_count") * 100.0 / errors.agg(F.sum("failure_count")).scalar(),
    )


def failed_records(lines: DataFrame) -> DataFrame:
    """Return the failure count and latest failure for each job and record ID that failed at least once.

    ``still_failing`` is true if no success followed the latest failure.
    """
    outcomes = parse_events(
        lines, ["record_failure", "record_success"], ["record_id", "error"]
    )
    failure_line_id = "IF(event_type = 'record_failure', line_id, NULL)"
    records = (
        outcomes.where("record_id IS NOT NULL")
        .groupBy("job_id", "record_id")
        .agg(
            F.expr(f"count({failure_line_id}) AS failure_count"),
            F.expr(f"max({failure_line_id}) AS last_line_id"),
            F.expr(f"max_by(error, {failure_line_id}) AS last_error"),
            F.expr(f"max({failure_line_id}) = max(line_id) AS still_failing"),
        )
    )
    return records.where("failure_count > 0")


def build_run_history(lines: DataFrame) -> DataFrame:
    """Return one row per run with its outcome and load counts.

    A run consists of a job_start event and the job's events up to its next job_start.
    """
    event_types = [
        "job_start",
        "batch_complete",
        "record_failure",
        "job_complete",
        "job_error",
    ]
    fields = ["source_type", "success_count", "total_success", "total_failed"]
    events = materialize(
        parse_events(lines.drop("log_file"), event_types, fields), "events"
    )
    is_start = "event_type = 'job_start'"
    numbered_events = add_running_totals(
        events, ["job_id"], ["line_id"], earlier_starts=is_start
    )
    end_event = "struct(event_type, event_time, total_success, total_failed)"
    runs = numbered_events.groupBy(
        "job_id", F.expr(f"earlier_starts + int({is_start}) AS run_number")
    ).agg(
        F.expr(f"max(IF({is_start}, event_time, NULL)) AS started_at"),
        F.expr(f"bool_or({is_start} AND source_type <=> 'resume') AS resumed"),
        F.expr(
            f"max_by({end_event}, IF(event_type IN ('job_complete', 'job_error'), line_id, NULL)) AS ending"
        ),
        *map(F.expr, (_BATCH_COUNT_SQL, _LOADED_COUNT_SQL, _FAILURE_COUNT_SQL)),
    )
    return runs.where("run_number > 0").selectExpr(
        "job_id",
        "run_number",
        "started_at",
        "ending.event_time AS ended_at",
        "resumed",
        """CASE ending.event_type WHEN 'job_complete' THEN 'completed' WHEN 'job_error' THEN 'error'
                                  ELSE 'interrupted' END AS outcome""",
        "batch_count",
        "loaded",
        "failures",
        """IF(outcome = 'completed', ending.total_success <=> loaded AND ending.total_failed <=> failures, NULL)
           AS totals_agree""",
    )


def compute_hourly_metrics(events: DataFrame) -> DataFrame:
    """Aggregate parsed events into load and failure counts per job and UTC hour.

    Use ``add_hourly_figures`` to merge partial results.
    """
    hour = F.expr(
        "CAST(date(event_time) AS timestamp_ntz) + make_dt_interval(0, hour(event_time)) AS hour_start"
    )
    return events.groupBy("job_id", hour).agg(
        F.count("*").alias("event_count"),
        *map(F.expr, (_BATCH_COUNT_SQL, _LOADED_COUNT_SQL, _FAILURE_COUNT_SQL)),
        F.expr("count_if(event_type = 'job_error') AS job_errors"),
        F.max("event_time").alias("last_event_at"),
    )


def add_hourly_figures(figures: DataFrame) -> DataFrame:
    """Sum partial metrics by job and hour, and compute the success rate from the totals."""
    sums = [
        F.sum(name).alias(name)
        for name in ("event_count", "batch_count", "loaded", "failures", "job_errors")
    ]
    return figures.groupBy("job_id", "hour_start").agg(
        *sums,
        F.expr(
            f"{build_success_rate_sql('sum(loaded)', 'sum(loaded) + sum(failures)')} AS success_pct"
        ),
        F.max("last_event_at").alias("last_event_at"),
    )
