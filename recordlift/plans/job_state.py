"""Persisted job state, readable by any process, even while a run is in progress."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlift.errors import require
from recordlift.functions.times import format_timestamp, utc_now
from recordlift.operators.keyed import get_latest_rows, join_lookup
from recordlift.operators.records import HALT
from recordlift.plans.spec import JobSpec
from recordlift.sinks.api import read_journal_entries
from recordlift.storage import Output, list_subfolders
from recordlift.tracking import ledger, progress
from recordlift.tracking.status import MAX_DISPLAYED_IDS

LOCAL_STATE_DIR = ".recordlift"

# In addition to totals, a checkpoint stores the start of its source range and the range of runs whose failures are
# still unresolved.
_CHECKPOINT_SCHEMA = f"""{ledger.CHECKPOINT_COLUMNS}, finished boolean, retired boolean,
                  first_key bigint, first_offset bigint, first_run bigint, last_run bigint"""
_PLAN_SCHEMA = f"""job_id string, {ledger.CHECKPOINT_COLUMNS}, source_records bigint, estimated_total bigint,
            started_at timestamp_ntz, planned_at timestamp_ntz"""


class Run(NamedTuple):
    """A single job run. An interrupted run keeps its ID, and therefore its kind, when resumed.

    ``kind`` is 'load', 'retry' when resending failed records, or 'once' when running without checkpoints.
    """

    id: str

    @classmethod
    def new(cls, kind: str, number: int) -> Run:
        return cls(f"{kind}-{number}-{uuid.uuid4().hex[:12]}")

    @property
    def kind(self) -> str:
        return self.id.split("-")[0]

    @property
    def number(self) -> int:
        return int(self.id.split("-")[1])


def default_state_root(spark: SparkSession) -> str:
    """Where jobs without a ``state_dir`` keep their state: under ``spark.checkpoint.dir``, or on a single machine in
    the working directory. It is the same place for every process, and never a temporary one.
    """
    if checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None):
        return f"{checkpoint_dir.rstrip('/')}/recordlift/state"
    require(
        spark.sparkContext.master.startswith("local"),
        "Give the job a state_dir, or set spark.checkpoint.dir",
    )
    return str(Path(LOCAL_STATE_DIR).resolve())


class JobState:
    """The outputs in a job's state folder. ``part`` lists the checkpoint key columns, as in ``JobSpec``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        part: Sequence[str] = ("job_id",),
        audit: str | None = None,
        checkpoint_path: str | None = None,
        sync_state: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.part = list(part)
        self.sync_state = sync_state
        self.runs = Output(spark, f"{folder}/runs")
        self.ledger = Output(spark, f"{folder}/ledger")
        self.quarantine = Output(spark, f"{folder}/quarantine")
        self.unmapped = Output(spark, f"{folder}/unmapped")
        self.summary = Output(spark, f"{folder}/summary")
        self.audit = Output(spark, audit or f"{folder}/audit", "text")
        self.checkpoints = Output(spark, checkpoint_path or f"{folder}/checkpoints")
        self._part_columns = (
            "job_id string, range_number bigint"
            if "range_number" in part
            else "job_id string"
        )

    @classmethod
    def of(cls, spark: SparkSession, spec: JobSpec) -> JobState:
        folder = (
            spec.state_dir
            or f"{default_state_root(spark)}/job-{quote(spec.job_id, safe='')}"
        )
        return cls(
            spark,
            folder,
            spec.part,
            spec.audit.path,
            spec.checkpoint.path,
            spec.sync_state,
        )

    @classmethod
    def in_default_place(cls, spark: SparkSession) -> list[JobState]:
        """Return the state of every spec that has run without a ``state_dir``."""
        root = default_state_root(spark)
        return [cls(spark, f"{root}/{name}") for name in list_subfolders(spark, root)]

    def journal(self, run: Run) -> str:
        return f"{self.folder}/journal/{run.id}"

    def last_run(self) -> Run | None:
        return next(
            (Run(commit.label) for commit in reversed(self.runs.commits())), None
        )

    def open_run(self) -> Run | None:
        """Return the last run if it is still in progress or was interrupted."""
        run = self.last_run()
        final_output = self.checkpoints if run and run.kind != "once" else self.summary
        return (
            None
            if run is None
            or any(commit.label == run.id for commit in final_output.commits())
            else run
        )

    def saved_checkpoints(self, with_retired: bool = False) -> DataFrame:
        """Return the checkpoints to resume from. A run with no remaining work retires its checkpoints so that the next
        run starts from scratch."""
        checkpoints_df = self.checkpoints.read_latest(
            f"{self._part_columns}, {_CHECKPOINT_SCHEMA}"
        )
        return (
            checkpoints_df
            if with_retired
            else checkpoints_df.where("retired IS NOT TRUE")
        )

    def unsettled(self, checkpoints_df: DataFrame, with_failed: bool) -> DataFrame:
        """Return records before the checkpoint offsets that were not loaded: those left unsent by a halt, plus failed
        records if ``with_failed``. The result has the ``part`` columns, ``record_index`` and ``has_failed``.
        """
        batch_keys = ["job_id", "run_number", "batch_number"]
        schema = f"{self._part_columns}, record_index bigint, batch_number bigint, stage string, run_number bigint"
        unresolved_df = join_lookup(
            self.quarantine.read_all(schema), checkpoints_df, self.part, "inner"
        ).where(
            "run_number BETWEEN first_run AND last_run AND record_index < last_offset"
        )
        halted_df = (
            unresolved_df.where(F.col("stage") == HALT)
            .selectExpr(*batch_keys, "true AS halted")
            .distinct()
        )
        flagged_df = join_lookup(unresolved_df, halted_df, batch_keys).withColumn(
            "has_failed", F.isnull("halted")
        )
        pending_df = flagged_df.where(
            f"IF(has_failed, {with_failed}, run_number = last_run)"
        )
        return pending_df.groupBy(*self.part, "record_index").agg(
            F.max("has_failed").alias("has_failed")
        )

    def loaded_digests(self) -> DataFrame:
        """Return the sync state: the most recently loaded ``record_digest`` per job and ``record_key``."""
        schema = "job_id string, record_key string, record_digest binary, synced_at timestamp_ntz"
        return get_latest_rows(
            Output(self.spark, self.sync_state).read_all(schema),
            ["job_id", "record_key"],
            ["synced_at"],
        )

    def note_loaded(self, loaded_df: DataFrame) -> None:
        """Append digests to the sync state, if configured. Expects ``with_digests`` output, at most one row per key."""
        if self.sync_state:
            digests_df = loaded_df.select(
                "job_id", "record_key", "record_digest", utc_now().alias("synced_at")
            )
            Output(self.spark, self.sync_state).commit(digests_df)

    def adopt_ledger(self, entries_df: DataFrame) -> None:
        """Initialize checkpoints from the ledger of jobs started elsewhere, unless checkpoints already exist."""
        if not self.checkpoints.commits():
            self.checkpoints.commit(
                ledger.aggregate_ledger(entries_df).withColumn("finished", F.lit(False))
            )

    def progress(self) -> DataFrame:
        """Return the last run's progress per job: estimated total, records processed, warnings, throughput and ETA.

        Progress for an API target advances with each batch response. Other targets load a run's records all at once.
        """
        return progress.summarize_by_job(self._plan(), self._entries())

    def progress_by_batch(self) -> DataFrame:
        """Return the cumulative ``progress`` metrics after each batch of the last run."""
        return progress.summarize_by_batch(self._plan(), self._entries())

    def status(self) -> DataFrame:
        """Aggregate checkpoints to one row per job, as expected by ``list_jobs`` and ``describe_jobs``. For an open
        run, include the batches completed so far."""
        checkpoints_df = self.saved_checkpoints(with_retired=True)
        if self.open_run():
            plan_df = self._plan().withColumn("updated_at", F.col("planned_at"))
            running_df = ledger.aggregate_entries(
                self._entries(), earlier=plan_df
            ).withColumn("finished", F.lit(False))
            checkpoints_df = checkpoints_df.join(plan_df, "job_id", "anti").unionByName(
                running_df, allowMissingColumns=True
            )
        sum_exprs = [
            F.sum(name).alias(name)
            for name in ("total_processed", "success_count", "failed_count")
        ]
        jobs_df = checkpoints_df.groupBy("job_id").agg(
            *sum_exprs,
            F.max("last_offset").alias("last_offset"),
            F.min("first_run").alias("first_run"),
            F.bool_and("finished").alias("finished"),
            format_timestamp(F.max("updated_at")).alias("timestamp"),
        )
        ledger_df = self.ledger.read_all(
            f"job_id string, {ledger.ENTRY_COLUMNS}, run_number bigint"
        )
        active_entries_df = join_lookup(
            ledger_df, jobs_df.select("job_id", "first_run"), ["job_id"], "inner"
        )
        active_entries_df = active_entries_df.where(
            "run_number >= first_run AND halt_error IS NULL"
        )
        failed_ids_df = ledger.failed_ids(
            ledger.get_latest_entries(active_entries_df, "failed_record_ids")
        )
        rank_expr = "row_number() OVER (PARTITION BY job_id ORDER BY batch_number, position) AS rank"
        first_ids_by_job = (
            failed_ids_df.selectExpr("*", rank_expr)
            .where(f"rank <= {MAX_DISPLAYED_IDS}")
            .groupBy("job_id")
        )
        displayed_ids_df = first_ids_by_job.agg(
            F.expr(
                "sort_array(collect_list(struct(rank, failed_id))).failed_id AS shown_ids"
            )
        )
        status_df = jobs_df.join(displayed_ids_df, "job_id", "left").join(
            failed_ids_df.groupBy("job_id").count(), "job_id", "left"
        )
        return status_df.withColumns(
            {
                "file_path": F.concat(F.lit(f"{self.checkpoints.path}#"), "job_id"),
                "shown_ids": F.expr("coalesce(shown_ids, array())"),
                "id_count": F.expr("coalesce(count, 0)"),
            }
        )

    def _plan(self) -> DataFrame:
        """Read the last run's plan, including its starting checkpoints."""
        return self.runs.read_latest(_PLAN_SCHEMA)

    def _entries(self) -> DataFrame:
        """Read the last run's completed batches from its journal if the run is open, otherwise from the ledger."""
        if run := self.open_run():
            return read_journal_entries(self.spark, self.journal(run))
        return self.ledger.read_latest(f"job_id string, {ledger.ENTRY_COLUMNS}").where(
            "halt_error IS NULL"
        )
