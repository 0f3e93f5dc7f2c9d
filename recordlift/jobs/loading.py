"""Jobs that batch records and load them into a target."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlift.jobs.files import select_landed_files
from recordlift.operators import batching
from recordlift.operators.batching import BATCH_KEYS
from recordlift.operators.keyed import get_latest_rows, join_lookup
from recordlift.operators.records import Records
from recordlift.operators.transforms import KeyCheck
from recordlift.plans.job_state import JobState
from recordlift.plans.migration import migrate
from recordlift.plans.spec import JobSpec
from recordlift.plans.spec_table import (
    get_load_limits,
    map_by_spec,
    filter_specs_with_mappings,
)
from recordlift.sinks import stand_ins
from recordlift.sinks.folder import to_json_lines
from recordlift.sinks.responses import RetryPolicy
from recordlift.sinks.sender import (
    SCHEDULE_COLUMNS,
    ApiTarget,
    build_schedule_aggregate,
    schedule_jobs,
    send_batches,
)
from recordlift.storage import OutputFolder, run_in_parallel, materialize
from recordlift.tables import read_distinct, read_table
from recordlift.tracking import ledger
from recordlift.tracking.request_log import with_rate_limit
from recordlift.transport import Transport, send_http

EMPLOYEE_FIELDS = ("department", "email", "full_name", "job_title", "start_date")

# Placeholder URL and token for mock API requests. Neither is valid for a real service.
MOCK_TARGET_URL = "https://target.invalid"
MOCK_TARGET_TOKEN = "rehearsal-token"


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each employee a batch number and index. Those without an email are rejected and leave no index gaps."""
    employees = KeyCheck("email")(_read_employees(spark, data_dir))
    batched = batching.assign_batches(employees, ["row_id"]).passing()
    return batched.frame.select(
        "row_id", "job_id", "record_index", "batch_number", "batch_index"
    )


def build_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON request body for each batch of employees."""
    batched = batching.assign_batches(_read_employees(spark, data_dir), ["row_id"])
    return batching.build_payloads(
        batched, first_row_id=F.min("row_id"), last_row_id=F.max("row_id")
    )


def throttled_send(
    spark: SparkSession, data_dir: str, target: ApiTarget | None = None
) -> DataFrame:
    """Send each batch once, respecting its job's rate limit. Defaults to a mock API with simulated delays.

    ``sent_ms`` is when the batch was sent, and ``earliest_ms`` is the earliest time the rate limit allowed.
    """
    limits = get_load_limits(read_table(spark, data_dir, "job_specs"))
    employees = _read_employees(spark, data_dir)
    target = target or ApiTarget(
        MOCK_TARGET_URL,
        MOCK_TARGET_TOKEN,
        transport=stand_ins.accept_all,
        real_time=False,
    )
    job_schedules = schedule_jobs(batching.count_batches(employees, limits), target)
    batched = batching.assign_batches(
        employees, ["row_id"], sizes=job_schedules, carry=SCHEDULE_COLUMNS
    )
    responses = send_batches(
        batching.build_payloads(batched, schedule=build_schedule_aggregate()), target
    )
    return with_rate_limit(responses, limits).selectExpr(
        *BATCH_KEYS,
        "record_count",
        "1000D * greatest(batch_number - rate_limit, 0) / rate_limit AS earliest_ms",
        "sent_ms[0] AS sent_ms",
    )


def migrate_with_retries(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load all employees into a mock API that replays ``load_attempts``, and return each batch's outcome.

    Failed requests are retried, an authentication failure stops the job, and every outcome is recorded.
    """
    spec = _build_employee_spec(spark, data_dir, _build_replay_target(spark, data_dir))
    result = migrate(
        spark, spec | {"state_dir": OutputFolder(spark, "load-with-retries", out).path}
    )
    return result.sink.answers().selectExpr(
        *BATCH_KEYS, "record_count", "tries", "http_status AS last_status", "outcome"
    )


def migrate_recover_load(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the same load as ``migrate_with_retries``, then recover it against a mock API that accepts every request.

    The second run uses only the saved state and the source, and sends exactly the records the first did not load.
    Returns each employee's ``first_outcome`` ('loaded', 'rejected' with the ``error``, 'batch_failed' or 'unsent') and
    the ``resume_batch`` it was resent in. If ``out`` is not set, state is stored in the default location under a name
    derived from ``data_dir``, so that a later process can find it.
    """
    job = {
        "id": f"recover-employees-{hashlib.sha256(data_dir.encode()).hexdigest()[:12]}",
        "name": "Recover a load",
    }
    spec = _build_employee_spec(
        spark, data_dir, _build_replay_target(spark, data_dir)
    ) | {"job": job, "state_dir": out}
    first_run = migrate(spark, spec)
    errors = first_run.state.quarantine.read_latest().select("row_id", "error")
    limits = get_load_limits(read_table(spark, data_dir, "job_specs"))
    healthy_target = _build_api_target(
        limits, transport=stand_ins.accept_all, real_time=False
    )
    recovery_run = migrate(spark, spec | {"target": healthy_target}, retry_failed=True)

    start_batches = (
        recovery_run.sink.answers()
        .groupBy("job_id")
        .agg(F.min("batch_number").alias("first_batch"))
    )
    resent = join_lookup(recovery_run.records.frame, start_batches, ["job_id"])
    resent = resent.selectExpr(
        "row_id", "batch_number - first_batch + 1 AS resume_batch"
    )
    first_outcomes = first_run.records.frame.select("row_id", *BATCH_KEYS).join(
        first_run.sink.answers(), list(BATCH_KEYS), "left"
    )
    return (
        first_outcomes.join(errors, "row_id", "left")
        .join(resent, "row_id", "left")
        .selectExpr(
            "row_id",
            "job_id",
            """CASE WHEN outcome IS NULL THEN 'unsent' WHEN outcome != 'accepted' THEN 'batch_failed'
                WHEN error IS NOT NULL THEN 'rejected' ELSE 'loaded' END AS first_outcome""",
            "IF(outcome = 'accepted', error, NULL) AS error",
            "resume_batch",
        )
    )


def migrate_with_progress(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the valid ``csv_files`` of every job that has a mapping into a mock API, and return progress reports.

    Each job has one report per full batch plus a final report. During the load, ``JobState.progress`` reads the same
    metrics from ``out``. Fields dropped under the 'warn' policy are written to the ``unmapped`` output.
    """
    spec_columns = ("mappings", "unmapped_fields", "filter_mode", "filter_fields")
    specs = materialize(
        filter_specs_with_mappings(
            get_load_limits(read_table(spark, data_dir, "job_specs"), *spec_columns)
        ),
        "specs",
    )
    files = join_lookup(
        select_landed_files(read_table(spark, data_dir, "csv_files")),
        specs,
        ["job_id"],
        "semi",
    )
    spec = {
        "job": {"id": "watched-imports", "name": "Import files and report progress"},
        "source": {"type": "csv", "files": files, "all_files": True, "estimate": True},
        "transform": [lambda records: map_by_spec(records, specs)],
        "target": _build_api_target(
            specs.drop(*spec_columns), transport=stand_ins.accept_all, real_time=False
        ),
        "state_dir": OutputFolder(spark, "watched-imports", out).path,
    }
    state = migrate(spark, spec).state
    batch_sizes = specs.select("job_id", "batch_size")
    final_progress = state.progress()
    metrics = final_progress.drop("job_id").columns
    full_batches = join_lookup(
        state.progress_by_batch(), batch_sizes, ["job_id"]
    ).where("sent_records = batch_size")
    final_number_expr = "success div batch_size + 1 AS report_number"
    final_progress = final_progress.join(batch_sizes, "job_id").selectExpr(
        "job_id", final_number_expr, *metrics
    )
    return full_batches.selectExpr(
        "job_id", "batch_number AS report_number", *metrics
    ).union(final_progress)


def live_api_load(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    base_url: str | None = None,
    secrets: Mapping[str, str] | None = None,
    transport: Transport = send_http,
    lanes: int = 4,
) -> DataFrame:
    """POST each job's employees to the API at ``base_url`` using ``lanes`` workers, and return a summary per job.

    App, entity, bearer token, batch size, rate limit and retry policy come from each job's spec; token placeholders are
    resolved from ``secrets``. If a job has no app, entity or token, its records fail without being sent. Without
    ``base_url`` this is a dry run: the same requests go to a mock API that accepts them, and delays are simulated.
    """
    specs = get_load_limits(
        read_table(spark, data_dir, "job_specs"),
        "target_app",
        "target_entity",
        "auth_token",
        "retry",
    )
    url = F.concat_ws(
        "/",
        F.lit((base_url or MOCK_TARGET_URL).rstrip("/") + "/api"),
        "target_app",
        "target_entity",
    )
    specs_with_target = specs.where(
        "target_app != '' AND target_entity != '' AND auth_token IS NOT NULL"
    )
    job_settings = specs_with_target.withColumn("url", url).withColumnRenamed(
        "auth_token", "token"
    )

    def require_target(records: Records) -> Records:
        flagged = join_lookup(
            records.frame,
            specs_with_target.selectExpr("job_id", "true AS addressed"),
            ["job_id"],
        )
        error = F.expr(
            "IF(addressed, NULL, 'The job has no spec with a target and a token')"
        )
        return Records(flagged).reject(error).drop("addressed")

    client_options = (
        {"transport": transport}
        if base_url
        else {"transport": stand_ins.accept_all, "real_time": False}
    )
    target = _build_api_target(
        job_settings, secrets=secrets, lanes=lanes, **client_options
    )
    spec = _build_employee_spec(spark, data_dir, target)
    spec |= {
        "transform": [require_target],
        "state_dir": OutputFolder(spark, "api-load", out).path,
    }
    return migrate(spark, spec).summary.select(
        "job_id", "batches", "processed", "success", "failed", "success_pct", "error"
    )


def migrate_resume(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Resume the interrupted migrations in ``batch_ledger``, writing remaining records to the ``target`` JSONL output.

    Each job resumes after its last committed offset and carries its totals forward. A job is refused if that offset is
    inconsistent with its source.
    """
    outputs = OutputFolder(spark, "resume", out)
    target = {"type": "folder", "path": outputs("target").path}
    state_config = {"checkpoint": {"keep": True}, "state_dir": outputs.path}
    spec = JobSpec.from_dict(
        _build_employee_spec(spark, data_dir, target) | state_config
    )
    JobState.of(spark, spec).adopt_ledger(read_table(spark, data_dir, "batch_ledger"))
    result = migrate(spark, spec, resume=True)
    first_sent = result.records.frame.groupBy("job_id").agg(
        F.min("row_id").alias("first_row_id")
    )
    return result.summary.join(first_sent, "job_id", "left").selectExpr(
        "job_id",
        "start AS outcome",
        "source_records",
        "resume_offset",
        "success AS sent_records",
        "batches AS sent_batches",
        "first_row_id",
        "total_success",
        "total_failed",
    )


def retry_failed_records(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the latest source record for each failed ID in the ledger to the ``target`` output, in batches.
    IDs not found in the source are written to the ``missing`` output."""
    entries = ledger.get_latest_entries(
        read_table(spark, data_dir, "batch_ledger"), "failed_record_ids"
    )
    failure_counts = (
        ledger.failed_ids(entries)
        .groupBy("job_id", F.col("failed_id").alias("email"))
        .count()
    )
    employees = read_table(spark, data_dir, "employee_rows").select(
        "job_id", "row_id", *EMPLOYEE_FIELDS
    )
    latest_employees = get_latest_rows(employees, ["job_id", "email"], ["row_id"])
    joined = materialize(
        failure_counts.join(latest_employees, ["job_id", "email"], "left"),
        "failed-records",
    )
    missing = joined.where("row_id IS NULL")
    retries = Records.from_table(
        joined.where("row_id IS NOT NULL"), ["job_id", "row_id", "count"]
    )
    batched = Records(
        materialize(batching.assign_batches(retries, ["row_id"]).frame, "retries")
    )

    outputs = OutputFolder(spark, "retry-failed", out)
    run_in_parallel(
        spark,
        lambda: outputs("target", "text").commit(
            to_json_lines(batching.build_payloads(batched), "payload")
        ),
        lambda: outputs("missing").commit(
            missing.selectExpr("job_id", "email AS record_key")
        ),
    )
    return (
        batched.to_table()
        .unionByName(missing, allowMissingColumns=True)
        .selectExpr(
            "job_id",
            "email AS record_key",
            "count AS times_failed",
            "row_id",
            "full_name",
            "batch_number AS retry_batch",
        )
    )


def _read_employees(spark: SparkSession, data_dir: str) -> Records:
    employees = read_distinct(spark, data_dir, "employee_rows").select(
        "row_id", "job_id", *EMPLOYEE_FIELDS
    )
    return Records.from_table(employees, ["row_id", "job_id"])


def _build_employee_spec(spark: SparkSession, data_dir: str, target: dict) -> dict:
    return {
        "job": {"id": "load-employees", "name": "Load employees"},
        "source": {
            "type": "table",
            "table": read_distinct(spark, data_dir, "employee_rows"),
            "job_column": "job_id",
            "order_by": "row_id",
            "metadata": ["row_id", "source_file", "source_line"],
        },
        "mapping": {
            "fields": [{"source": name, "target": name} for name in EMPLOYEE_FIELDS]
        },
        "target": target,
        "audit": {"id_field": "email"},
    }


def _build_replay_target(spark: SparkSession, data_dir: str) -> dict:
    """Build the config for a mock API target that replays the responses recorded in ``load_attempts``."""
    limits = get_load_limits(read_table(spark, data_dir, "job_specs"))
    responses = stand_ins.get_recorded_responses(
        read_table(spark, data_dir, "load_attempts"), RetryPolicy.max_attempts
    )
    return _build_api_target(limits, transport=stand_ins.replay, real_time=False) | {
        "context": responses
    }


def _build_api_target(job_settings: DataFrame, **options: object) -> dict:
    """Build an API target config that uses placeholders unless a job's settings provide a ``url`` and a ``token``."""
    return {
        "type": "api",
        "base_url": MOCK_TARGET_URL,
        "app": "hrm",
        "entity": "employees",
        "auth": {"token": MOCK_TARGET_TOKEN},
        "options": {
            "batch_sizes": job_settings.select("job_id", "batch_size"),
            **options,
        },
        "job_settings": job_settings,
    }
