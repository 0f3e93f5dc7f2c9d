"""Jobs that process ``load_attempts``, the log of every attempt to send a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlift.operators.batching import BATCH_KEYS, DEFAULT_BATCH_SIZE
from recordlift.operators.keyed import get_latest_rows, join_lookup
from recordlift.operators.ordinals import add_running_totals
from recordlift.plans.spec_table import get_latest_specs, get_load_limits
from recordlift.sinks import responses
from recordlift.tables import read_distinct, read_table
from recordlift.tracking import request_log


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response, flag whether it is retryable, and extract the Retry-After delay for HTTP 429."""
    classified = read_distinct(spark, data_dir, "load_attempts").withColumn(
        "response_class", responses.response_class()
    )
    return classified.select(
        "attempt_id",
        "response_class",
        F.col("response_class").isin(*responses.RETRYABLE).alias("retryable"),
        responses.retry_after_secs().alias("retry_after_secs"),
    )


def retry_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retry decision and backoff delay for each failed request, based on its job's retry policy."""
    policies = get_latest_specs(read_table(spark, data_dir, "job_specs"), "retry")
    scheduled = responses.schedule_retries(
        read_distinct(spark, data_dir, "load_attempts"), policies
    )
    return scheduled.select("attempt_id", "decision", "base_delay_ms", "delay_ms")


def parse_load_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the record-level failures that the target reported in otherwise successful responses."""
    return responses.extract_reported_failures(
        read_distinct(spark, data_dir, "load_attempts"), ["attempt_id"]
    )


def batch_load_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each batch's load result from the response to its latest attempt."""
    attempts = read_table(spark, data_dir, "load_attempts").select(
        *BATCH_KEYS, "attempt_id", "record_count", "http_status", "body"
    )
    return responses.parse_load_results(
        get_latest_rows(attempts, BATCH_KEYS, ["attempt_id"]), BATCH_KEYS
    )


def failures_to_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each failure reported by the target back to its source record, file and line."""
    attempts = read_distinct(spark, data_dir, "load_attempts")
    reported = responses.extract_reported_failures(
        attempts, ["attempt_id", "job_id", "first_offset", "record_count"]
    )
    failures = reported.selectExpr(
        "attempt_id",
        "item_position",
        "job_id",
        "error",
        "IF(batch_index < record_count, try_add(first_offset, batch_index), NULL) AS record_index",
    )
    source_cols = ["row_id", "email", "source_file", "source_line"]
    employees = read_distinct(spark, data_dir, "employee_rows").select(
        "job_id", *source_cols
    )
    indexed_employees = add_running_totals(
        employees, ["job_id"], ["row_id"], record_index="1"
    )
    return join_lookup(failures, indexed_employees, ["job_id", "record_index"]).select(
        *failures.columns, *source_cols
    )


def adaptive_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's adaptive request rate after every response: 429s lower it, consecutive successes raise it."""
    limits = get_load_limits(read_table(spark, data_dir, "job_specs"))
    return request_log.replay_rates(
        read_distinct(spark, data_dir, "load_attempts"), limits
    )


def rate_limit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each job stayed within its rate limit in every one-second window, and count throttled requests."""
    limits = get_load_limits(read_table(spark, data_dir, "job_specs"))
    return request_log.compute_peak_rates(
        read_distinct(spark, data_dir, "load_attempts"), limits
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's latency percentiles, for tuning its timeout and batch size."""
    return request_log.summarize_latency(
        read_distinct(spark, data_dir, "load_attempts")
    )


def batch_latency_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit latency against batch size and predict each job's latency at the default batch size."""
    return request_log.fit_latency(
        read_distinct(spark, data_dir, "load_attempts"), DEFAULT_BATCH_SIZE
    )
