"""Jobs that write and query the audit trail."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlift.jobs.mapping import contact_source_spec
from recordlift.operators.keyed import deduplicate_rows
from recordlift.plans.migration import migrate
from recordlift.storage import OutputFolder, materialize
from recordlift.tables import read_table
from recordlift.tracking import audit_reports
from recordlift.tracking.audit import EVENT_FIELDS, parse_lines

DEFAULT_START_TIME = datetime(2025, 2, 1)

_LOSSLESS_TSV_OPTIONS = {
    "sep": "\t",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def audit_write_events(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load each job's contacts into a folder with record data auditing enabled, and return this run's audit events."""
    outputs = OutputFolder(spark, "audited-load", out)
    spec = {
        "job": {"id": "load-contacts", "name": "Load contacts with a full audit trail"},
        "source": contact_source_spec(spark, data_dir),
        "mapping": {
            "fields": [
                {"source": name, "target": name, "required": True}
                for name in ("name", "email")
            ]
        },
        "target": {
            "type": "folder",
            "path": outputs("target").path,
            "options": {"batch_size": 50},
        },
        "audit": {"include_record_data": True},
        "state_dir": outputs.path,
    }
    audit_trail = outputs("audit", "text")
    prior_commit_count = len(audit_trail.commits())
    migrate(spark, spec)
    lines = audit_trail.read(
        audit_trail.commits()[prior_commit_count:]
    ).withColumnRenamed("value", "raw_line")
    return parse_lines(lines, [*EVENT_FIELDS, "record_data"]).selectExpr(
        "job_id",
        "event_type",
        "coalesce(record_index, batch_number, 0) AS event_number",
        "error",
        "coalesce(success_count, total_success) AS success_count",
        "coalesce(failure_count, total_failed) AS failure_count",
        "record_data",
        "event_time AS logged_at",
    )


def audit_read_events(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Parse raw audit lines into the typed ``events`` output. Malformed lines go to the ``quarantine`` output."""
    parsed = materialize(
        deduplicate_rows(
            parse_lines(read_table(spark, data_dir, "audit_lines")), "line_id"
        ),
        "lines",
    )
    committed = OutputFolder(spark, "audit-events", out).commit(
        events=parsed.where("is_event").select(
            "line_id", "event_type", "job_id", "event_time", *EVENT_FIELDS
        ),
        quarantine=parsed.where("NOT is_event").select("log_file", "line_id"),
    )
    return committed["events"]


def audit_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type and day."""
    return audit_reports.count_events_by_type(
        read_table(spark, data_dir, "audit_lines")
    )


def audit_failures_since(
    spark: SparkSession, data_dir: str, start_time: datetime = DEFAULT_START_TIME
) -> DataFrame:
    """Return all record failures and job errors after ``start_time`` (UTC)."""
    return audit_reports.get_failures_since(
        read_table(spark, data_dir, "audit_lines"), start_time
    )


def audit_failures_by_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize record failures by error message to help prioritize fixes."""
    return audit_reports.summarize_failures_by_error(
        read_table(spark, data_dir, "audit_lines")
    )


def audit_failed_ids(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the IDs of failed records and whether they still need a retry.

    Also write them to the ``failed_ids`` text output as TSV lines of job ID, record ID and status, quoted as needed.
    """
    failed = materialize(
        audit_reports.failed_records(read_table(spark, data_dir, "audit_lines")),
        "failed-ids",
    )
    tsv_fields = F.struct(
        "job_id", "record_id", F.expr("IF(still_failing, 'failing', 'recovered')")
    )
    tsv_lines = failed.select(F.to_csv(tsv_fields, _LOSSLESS_TSV_OPTIONS))
    OutputFolder(spark, "failed-ids", out)("failed_ids", "text").commit(tsv_lines)
    return failed


def audit_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's run history, showing whether a run completed, failed, was interrupted or was resumed."""
    return audit_reports.build_run_history(read_table(spark, data_dir, "audit_lines"))
