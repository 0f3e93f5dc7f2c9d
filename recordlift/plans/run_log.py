"""Run tracking for migrations: ledger, quarantine, audit log, summary and checkpoints."""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlift.functions.times import utc_now
from recordlift.operators.keyed import join_lookup
from recordlift.operators.records import Records
from recordlift.operators.transforms import summarize_unmapped_warnings
from recordlift.plans.job_state import JobState, Run
from recordlift.plans.spec import JobSpec
from recordlift.storage import run_in_parallel, materialize
from recordlift.tracking import ledger
from recordlift.tracking.audit import build_event_line, build_event_lines

INVALID_CHECKPOINT_ERROR = (
    "Checkpoint does not fit the source: its offset lies outside the records"
)

# SQL predicate matching the summary rows of jobs that were not fully loaded.
HAS_REMAINING_WORK = "total_failed + rejected_inputs > 0 OR error IS NOT NULL"


class RunLog:
    """Tracks the progress and results of one run. The ledger is always written before the checkpoints derived from it.

    With ``reuse_open_run``, an interrupted run continues under its original ID so the sink can recover its progress.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: JobSpec,
        reuse_open_run: bool,
        retry_failed: bool,
    ):
        self.spark, self.spec = spark, spec
        self.state = JobState.of(spark, spec)
        last_run = self.state.last_run()
        open_run = self.state.open_run() if reuse_open_run else None
        run_kind = (
            "retry" if retry_failed else "load" if spec.checkpoint.enabled else "once"
        )
        self.run = open_run or Run.new(run_kind, last_run.number + 1 if last_run else 1)
        self.took_over = open_run is not None
        self._started = time.monotonic()
        self._started_at = utc_now()
        self._parts: DataFrame | None = None
        self._untouched: DataFrame | None = None

    def plan(
        self, plan_df: DataFrame, scope_keys: list[str], resume: bool
    ) -> DataFrame:
        """Persist this run's jobs or ranges. Their checkpoints replace the saved ones that match on ``scope_keys``."""
        checkpoints = self.state.saved_checkpoints(with_retired=True)
        if not resume and self.state.checkpoints.commits():
            # Clear stale checkpoints so a resume cannot use them if this run fails before recording any progress.
            self._save(checkpoints.join(plan_df, scope_keys, "anti"), "restart")
        timestamped_df = plan_df.withColumns(
            {"started_at": self._started_at, "planned_at": utc_now()}
        )
        self._parts = self.state.runs.commit(timestamped_df, self.run.id)
        self._untouched = checkpoints.join(
            self._parts.where("start != 'refused'"), scope_keys, "anti"
        )
        return self._parts

    def report_unmapped(self, records: Records) -> None:
        """Record the names of the unmapped fields that each job dropped under the 'warn' policy."""
        if "unmapped" in records.metadata:
            self.state.unmapped.commit(
                summarize_unmapped_warnings(records, "record_index"), self.run.id
            )

    def log_start(self) -> None:
        source_type = (
            "IF(bool_or(start = 'resumed'), 'resume', min(source_type)) AS source_type"
        )
        jobs = (
            self._parts.where("start != 'refused'")
            .groupBy("job_id")
            .agg(F.expr(source_type))
        )
        self._log(
            build_event_lines(
                jobs.withColumn("target_type", F.lit(self.spec.target["type"])),
                "job_start",
            )
        )

    def settle(self, outcomes: Records, store: bool = True) -> DataFrame:
        """Project outcomes to the tracking columns. Materializing avoids rerunning the sink's joins for each output."""
        audit_columns = {"_id": self._record_id(outcomes)}
        if self.spec.audit.include_record_data:
            audit_columns["_data"] = F.when(F.isnull("stage"), outcomes.fields.json())
        outcomes_df = outcomes.frame.withColumns(audit_columns).drop("fields")
        return materialize(outcomes_df, "outcomes") if store else outcomes_df

    def finish(self, outcomes_df: DataFrame, rejected_inputs: DataFrame) -> DataFrame:
        """Persist each record's outcome and each job's final status. Return the summary, one row per job."""
        entries = self._book(
            outcomes_df.unionByName(rejected_inputs, allowMissingColumns=True)
        )
        summary = self.state.summary.commit(self._summary(entries), self.run.id)
        job_statuses = summary.selectExpr("job_id", "error IS NULL AS finished")
        # Keep all checkpoints active while any job has work remaining, or a resume would restart the finished jobs.
        has_remaining_work = summary.selectExpr(
            f"bool_or({HAS_REMAINING_WORK})"
        ).scalar()
        is_retired = F.lit(False) if self.spec.checkpoint.keep else ~has_remaining_work
        checkpoints = join_lookup(
            self._checkpoints(entries), job_statuses, ["job_id"]
        ).withColumn("retired", is_retired)
        final_event = F.when(
            F.isnull("error"), build_event_line("job_complete")
        ).otherwise(build_event_line("job_error"))
        run_in_parallel(
            self.spark,
            lambda: self._log(
                _build_batch_events(entries), summary.select(final_event.alias("value"))
            ),
            lambda: self._save(self._untouched.unionByName(checkpoints), self.run.id),
        )
        return summary

    def abort(self, error: BaseException) -> None:
        """Log that the run aborted. Only the exception type is logged, since its message may contain sensitive data."""
        default_job = self.spark.range(1).select(
            F.lit(self.spec.job_id).alias("job_id")
        )
        jobs = default_job if self._parts is None else self._parts
        aborted_jobs = jobs.select(
            "job_id", F.lit(f"Run aborted by {type(error).__name__}").alias("error")
        ).distinct()
        self._log(build_event_lines(aborted_jobs, "job_error"))

    def _book(self, outcomes_df: DataFrame) -> DataFrame:
        """Write the ledger, quarantine, sync state and per-record audit events. Return the ledger entries."""
        run_number = {"run_number": F.lit(self.run.number).cast("bigint")}
        entries = ledger.build_ledger_entries(
            outcomes_df.where("record_index IS NOT NULL"), "_id", self.spec.part
        )
        failures = outcomes_df.where("stage IS NOT NULL").drop(
            "_id", "_data", "answered_at"
        )
        audit_df = outcomes_df.withColumn("record_id", F.col("_id"))
        record_data = F.col("_data") if self.spec.audit.include_record_data else None
        success_event = build_event_line("record_success", record_data)
        failure_event = build_event_line("record_failure")
        events = audit_df.select(
            F.when(F.isnull("stage"), success_event)
            .otherwise(failure_event)
            .alias("value")
        )
        committed_entries, *_ = run_in_parallel(
            self.spark,
            lambda: self.state.ledger.commit(
                entries.withColumns(run_number), self.run.id
            ),
            lambda: self.state.quarantine.commit(
                failures.withColumns(run_number), self.run.id
            ),
            lambda: self.state.note_loaded(outcomes_df.where("stage IS NULL")),
            lambda: self._log(events),
        )
        return committed_entries

    def _record_id(self, records: Records) -> Column:
        id_field = self.spec.audit.id_field or self.spec.sync.key_field
        if id_field:
            return records.fields.get(id_field).text()
        return F.expr(
            "string(record_id)" if "record_id" in records.metadata else "string(NULL)"
        )

    def _checkpoints(self, entries: DataFrame) -> DataFrame:
        # Exclude batches that never reached the target because the load halted, so that a resume sends them.
        previous_df = self._parts.where("start != 'refused'").withColumn(
            "updated_at", utc_now()
        )
        aggregated_df = ledger.aggregate_entries(
            entries.where("halt_error IS NULL"), self.spec.part, previous_df
        )
        run_exprs = (
            f"coalesce(first_run, {self.run.number}) AS first_run",
            f"{self.run.number}L AS last_run",
        )
        return aggregated_df.join(
            previous_df.selectExpr(
                *self.spec.part, "first_key", "first_offset", *run_exprs
            ),
            self.spec.part,
        )

    def _summary(self, entries: DataFrame) -> DataFrame:
        plan_totals = self._parts.groupBy("job_id").agg(
            F.expr("IF(bool_or(start = 'refused'), 'refused', max(start)) AS start"),
            F.sum("source_records").alias("source_records"),
            F.sum("rejected_inputs").alias("rejected_inputs"),
            F.max("last_offset").alias("resume_offset"),
            F.sum("success_count").alias("earlier_success"),
            F.sum("failed_count").alias("earlier_failed"),
        )
        run_totals = entries.groupBy("job_id").agg(
            F.expr(
                "count_if(success_count + failed_count > rejected_count) AS batches"
            ),
            F.sum("success_count").alias("success"),
            F.sum("failed_count").alias("failed"),
            F.max("halt_error").alias("halt_error"),
        )
        return (
            plan_totals.join(run_totals, "job_id", "left")
            .fillna(0)
            .selectExpr(
                "job_id",
                "start",
                "source_records",
                "rejected_inputs",
                "resume_offset",
                "batches",
                "success + failed AS processed",
                "success",
                "failed",
                f"{ledger.build_success_rate_sql('success', 'processed')} AS success_pct",
                "earlier_success + success AS total_success",
                "earlier_failed + failed AS total_failed",
                "total_success + total_failed AS total_processed",
                f"{int(time.monotonic() - self._started)}L AS duration_secs",
                f"IF(start = 'refused', '{INVALID_CHECKPOINT_ERROR}', halt_error) AS error",
            )
        )

    def _log(self, *event_dfs: DataFrame) -> None:
        if self.spec.audit.enabled:
            self.state.audit.commit(reduce(DataFrame.union, event_dfs))

    def _save(self, checkpoints: DataFrame, label: str) -> None:
        if self.spec.checkpoint.enabled:
            self.state.checkpoints.commit(checkpoints, label)


def _build_batch_events(entries: DataFrame) -> DataFrame:
    """Build a ``batch_complete`` event for each ledger entry with at least one record sent."""
    batch_counts = entries.withColumn(
        "failure_count", F.expr("failed_count - rejected_count")
    )
    return build_event_lines(
        batch_counts.where("success_count + failure_count > 0"), "batch_complete"
    )
