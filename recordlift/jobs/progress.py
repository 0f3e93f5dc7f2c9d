"""Operational jobs for validating specs, tracking migration progress and finding remaining work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlift.operators.ordinals import add_running_totals
from recordlift.plans.spec_table import validate_specs
from recordlift.storage import OutputFolder
from recordlift.tables import read_distinct, read_table
from recordlift.tracking import ledger, status


def validate_job_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each job spec and report its first failed check, without reading sources or loading data."""
    return validate_specs(read_table(spark, data_dir, "job_specs")).selectExpr(
        "spec_id",
        "job_id",
        "failed_check IS NULL AS is_valid",
        "failed_check",
        "coalesce(array_size(mappings), 0) AS mapping_count",
        "message",
    )


def job_status_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all valid ``.json`` checkpoints in the checkpoint directory, newest first."""
    files = status.filter_json_files(read_table(spark, data_dir, "checkpoint_files"))
    return status.list_jobs(status.parse_checkpoints(files))


def job_status_detail(
    spark: SparkSession,
    data_dir: str,
    job_id: str | None = None,
    file_path: str | None = None,
) -> DataFrame:
    """Report progress, first failed IDs and next step per checkpoint file, optionally filtered by job ID or path."""
    return status.describe_jobs(
        status.parse_checkpoints(read_table(spark, data_dir, "checkpoint_files")),
        job_id,
        file_path,
    )


def checkpoint_from_ledger(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Aggregate the ledger into one checkpoint per job, including all failed IDs, and commit to ``checkpoints``."""
    entries = ledger.get_latest_entries(read_table(spark, data_dir, "batch_ledger"))
    checkpoints = (
        ledger.aggregate_entries(entries)
        .join(ledger.collect_failed_ids(entries), "job_id", "left")
        .selectExpr(
            "job_id",
            "last_offset",
            "batch_count",
            "total_processed",
            "success_count",
            "failed_count",
            "coalesce(failed_record_ids, array()) AS failed_record_ids",
            "updated_at",
        )
    )
    return OutputFolder(spark, "checkpoints", out)("checkpoints").commit(checkpoints)


def resume_uncommitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employee records not covered by a committed batch, including gaps left by out-of-order commits."""
    employees = read_distinct(spark, data_dir, "employee_rows").select(
        "row_id", "job_id", "email"
    )
    indexed = add_running_totals(employees, ["job_id"], ["row_id"], record_index="1")
    uncommitted = ledger.find_uncommitted_records(
        indexed, read_table(spark, data_dir, "batch_ledger")
    )
    return uncommitted.select("row_id", "job_id", "record_index", "email", "reason")


def run_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records processed, success rate, throughput and estimated time remaining for each job."""
    totals = (
        read_table(spark, data_dir, "employee_rows")
        .groupBy("job_id")
        .agg(F.count_distinct("row_id").alias("total"))
    )
    return ledger.progress(totals, read_table(spark, data_dir, "batch_ledger"))
