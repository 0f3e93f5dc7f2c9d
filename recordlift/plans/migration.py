"""Run a job spec end to end: extract, transform, batch, load, and record the results."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordlift.errors import require
from recordlift.operators.batching import (
    assign_batches,
    batch_columns,
    build_payloads,
    number_records,
)
from recordlift.operators.changes import skip_unchanged
from recordlift.operators.keyed import join_lookup, quoted
from recordlift.operators.ordinals import add_running_totals
from recordlift.operators.records import (
    EXTRACT,
    IS_RECORD,
    REJECTED_INPUT,
    Records,
    Transformer,
)
from recordlift.operators.transforms import (
    FieldFilter,
    FieldMapper,
    KeyCheck,
    apply_chain,
    build_chain,
)
from recordlift.plans.connectors import SINKS, SOURCES, Extract, Source
from recordlift.plans.job_state import JobState
from recordlift.plans.run_log import HAS_REMAINING_WORK, RunLog
from recordlift.plans.spec import JobSpec
from recordlift.session import configure
from recordlift.sinks.base import Load, Sink
from recordlift.storage import run_in_parallel, materialize, scratch_scope

# When a range exhausts its batch numbers, they wrap around with this offset to avoid colliding with other ranges.
_WRAPAROUND_OFFSET = 10**12


@dataclass(frozen=True)
class Result:
    """The result of a completed run: per-job ``summary``, processed ``records``, sink, and persisted job state."""

    summary: DataFrame
    records: Records
    sink: Sink
    state: JobState


@dataclass(frozen=True)
class Preview:
    """The result of a dry run, which sends nothing and leaves the target, checkpoints and audit log unchanged."""

    rows: Records
    order: Sequence[str]
    spec: JobSpec

    def records(self) -> Records:
        records = Records(self.rows.frame.where(IS_RECORD))
        return assign_batches(
            records, self.order, self.spec.batch_size, self.spec.batch_sizes
        ).passing()

    def failures(self) -> DataFrame:
        return self.rows.failures().drop("defaulted")

    def payloads(self) -> DataFrame:
        return build_payloads(self.records())

    def summary(self) -> DataFrame:
        """Return per-job counts of unreadable, rejected and loadable records, and the number of batches needed."""
        job_counts = self.rows.frame.groupBy("job_id").agg(
            F.expr(f"count_if({IS_RECORD}) AS extracted"),
            F.expr(f"count_if(stage = '{EXTRACT}') AS unreadable"),
            F.expr("count_if(stage IS NULL) AS loadable"),
            F.expr("count_if(stage IS NULL AND defaulted) AS defaulted"),
        )
        if self.spec.batch_sizes is not None:
            job_counts = job_counts.join(self.spec.batch_sizes, "job_id", "left")
        return job_counts.withColumn(
            "size", F.expr(_build_batch_size_sql(self.spec))
        ).selectExpr(
            "job_id",
            "extracted",
            "unreadable",
            "extracted - unreadable - loadable AS rejected",
            "loadable",
            "defaulted",
            "(loadable + size - 1) div size AS batch_count",
            "IF(loadable = 0, 0, (loadable - 1) % size + 1) AS last_batch_size",
        )


@dataclass(frozen=True)
class Migration:
    """A job spec with its validated source, transformers and sink."""

    spec: JobSpec
    source: Source
    transformers: Sequence[Transformer]
    sink: Sink

    def preview(self, spark: SparkSession) -> Preview:
        extract = self.source(configure(spark))
        transformed_df = self._transform(extract, defaulted=F.lit(False))
        return Preview(
            Records(self._usable(transformed_df, extract)), extract.order, self.spec
        )

    def run(
        self,
        spark: SparkSession,
        resume: bool = False,
        only_range: int | None = None,
        retry_failed: bool = False,
    ) -> Result:
        """Run the migration (see ``migrate``). Scratch tables are cleaned up unless the result depends on them."""
        resume = resume or retry_failed
        require(
            only_range is None or self.spec.checkpoint.range_size,
            "only_range needs checkpoint.range_size",
        )
        require(
            not resume or self.spec.checkpoint.enabled,
            "Cannot resume a job whose checkpoints are disabled",
        )
        # Sync state already identifies the pending records, so a job that has it always resumes from it, not offsets.
        run_log = RunLog(
            configure(spark),
            self.spec,
            resume or bool(self.spec.sync_state),
            retry_failed,
        )
        with scratch_scope(spark) as retain_scope:
            try:
                result = self._run(
                    run_log,
                    resume and not self.spec.sync_state,
                    only_range,
                    retain_scope,
                )
            except Exception as error:
                run_log.abort(error)
                raise
        # An interrupted run must complete with its original batches before its failures are known and can be retried.
        if (
            retry_failed
            and run_log.took_over
            and not result.summary.where(HAS_REMAINING_WORK).isEmpty()
        ):
            return self.run(spark, only_range=only_range, retry_failed=True)
        return result

    def _run(
        self,
        run_log: RunLog,
        resume: bool,
        only_range: int | None,
        retain_scope: Callable[[], AbstractContextManager],
    ) -> Result:
        spark = run_log.spark
        state = run_log.state
        retry_failed = run_log.run.kind == "retry"
        self.sink.initialize(spark)
        extract = self.source(spark)
        checkpoints = (
            state.saved_checkpoints(with_retired=retry_failed)
            if resume
            else state.saved_checkpoints().limit(0)
        )
        if (
            offset_resume := resume
            and not retry_failed
            and self._can_cut_tails(extract, state, checkpoints)
        ):
            records, inputs, plan_df = self._cut_tails(run_log, extract, checkpoints)
        else:
            numbered_range = (
                self._number_one_range(extract, state, only_range)
                if only_range is not None
                else None
            )
            records, inputs = numbered_range or self._number(extract, state)
        if only_range is not None:
            records, inputs, checkpoints = (
                df.where(F.col("range_number") == only_range)
                for df in (records, inputs, checkpoints)
            )
        scope_keys = self.spec.part if resume or only_range is not None else ["job_id"]
        if resume and not offset_resume:
            records, unresolved_df = run_in_parallel(
                spark,
                lambda: materialize(records, "records"),
                lambda: materialize(
                    state.unsettled(checkpoints, retry_failed), "unsettled"
                ),
            )
            checkpoints = (
                self._without_retried(checkpoints, unresolved_df)
                if retry_failed
                else checkpoints
            )
            plan_df = run_log.plan(
                self._plan_parts(records, inputs, checkpoints, extract),
                scope_keys,
                resume,
            )
            records = self._left_to_do(records, plan_df, unresolved_df, retry_failed)
        with retain_scope():
            records = materialize(records, "pending")
        if not resume:
            plan_df = run_log.plan(
                self._plan_parts(records, inputs, checkpoints, extract),
                scope_keys,
                resume,
            )

        batched_df = records.withColumns(
            batch_columns("passed_before", _build_batch_size_sql(self.spec))
        )
        pending = Records(batched_df.drop("passed_before", "batch_size"))
        restarted_df = (
            plan_df.where("start = 'fresh' AND delivered")
            .select(*scope_keys)
            .distinct()
        )
        load = Load(
            pending,
            restarted_df,
            run_log.run.id,
            state.journal(run_log.run),
            retain_scope,
        )
        tasks = (
            run_log.log_start,
            lambda: run_log.report_unmapped(pending),
            lambda: self.sink.load(load),
        )
        *_, outcomes = run_in_parallel(spark, *tasks)
        self.sink.finalize(spark)
        summary = run_log.finish(
            run_log.settle(outcomes, store=outcomes is not pending),
            Records(inputs).failures(),
        )
        return Result(summary, pending, self.sink, state)

    def _transform(self, extract: Extract, **metadata: Column) -> DataFrame:
        records = extract.records.with_metadata(
            job_id=self._job_id(extract.records.frame), **metadata
        )
        records = apply_chain(records, self.transformers)
        # Parquet cannot store an empty struct.
        has_no_fields = records.fields.data_type == StructType()
        return (
            records.with_fields(F.create_map().cast("map<string,string>"))
            if has_no_fields
            else records
        ).frame

    def _job_id(self, df: DataFrame) -> Column:
        return F.coalesce(
            *(["job_id"] if "job_id" in df.columns else []), F.lit(self.spec.job_id)
        )

    def _needs_storing(self, extract: Extract) -> bool:
        """Return whether to materialize first. Numbering reads its input twice, which is only safe for projections."""
        is_projection = all(
            isinstance(step, (FieldMapper, FieldFilter, KeyCheck))
            for step in self.transformers
        )
        return extract.parsed or not is_projection

    def _prepare(self, extract: Extract, state: JobState) -> tuple[Records, DataFrame]:
        """Return the transformed records and the placeholder rows for rejected or empty inputs."""
        df = self._transform(extract)
        if self._needs_storing(extract):
            df = materialize(df, "transformed")
        df = self._usable(df, extract)
        records = Records(df.where(IS_RECORD))
        if self.spec.sync_state:
            changed = skip_unchanged(
                records, self.spec.sync.key_field, extract.order, state.loaded_digests()
            )
            records = Records(materialize(changed.frame, "changed"))
        return records, df.where(f"NOT ({IS_RECORD})")

    def _number(self, extract: Extract, state: JobState) -> tuple[DataFrame, DataFrame]:
        """Return the output of ``_prepare`` with record indexes and, if configured, range numbers."""
        prepared, inputs = self._prepare(extract, state)
        records = number_records(prepared, extract.order, self.spec.batch_sizes).frame
        if range_size := self.spec.checkpoint.range_size:
            records = records.withColumn(
                "range_number", F.expr(f"passed_before div {range_size} + 1")
            )
            inputs = inputs.withColumn("range_number", F.expr("1L"))
        return records, inputs

    def _number_one_range(
        self, extract: Extract, state: JobState, range_number: int
    ) -> tuple[DataFrame, DataFrame] | None:
        """Apply ``_number`` to one range, scanning only from its first key up to the next range's first key.
        Return None if the key bounds cannot be determined from the checkpoints."""
        if len(extract.order) > 1 or self.spec.sync_state:
            return None
        bounds = (
            state.saved_checkpoints(with_retired=True)
            .groupBy("job_id")
            .agg(
                F.expr(
                    f"max(IF(range_number = {range_number}, first_key, NULL)) AS _from"
                ),
                F.expr(
                    f"coalesce(max(IF(range_number = {range_number + 1}, first_key - 1, NULL)), {2**63 - 1}) AS _through"
                ),
                F.expr(
                    f"max(IF(range_number = {range_number}, first_offset, NULL)) AS _offset"
                ),
            )
        )
        min_key, max_key = (
            bounds.where("_from IS NOT NULL")
            .agg(F.min("_from"), F.max("_through"))
            .first()
        )
        if min_key is None:
            return None
        key = F.col(quoted(extract.order[0]))
        source_df = extract.records.frame
        pruned_df = source_df.where(key.between(min_key, max_key)).withColumn(
            "job_id", self._job_id(source_df)
        )
        range_df = join_lookup(pruned_df, bounds, ["job_id"], "inner").where(
            key.between(F.col("_from"), F.col("_through"))
        )
        records, inputs = self._number(
            replace(extract, records=Records(range_df.drop("_from", "_through"))), state
        )
        position_columns = {
            "record_index": F.expr("record_index + _offset"),
            "passed_before": F.col("passed_before")
            + (range_number - 1) * self.spec.checkpoint.range_size,
            "range_number": F.expr(f"{range_number}L"),
        }
        return records.withColumns(position_columns).drop("_offset"), inputs.drop(
            "_offset"
        )

    def _usable(self, df: DataFrame, extract: Extract) -> DataFrame:
        """Filter out rows that a full sync must not load, keeping rejected inputs for reporting.

        If each input is a complete snapshot, the latest valid one supersedes the others. If the inputs form a single
        dataset, any rejected input blocks the job, since loading the rest would overwrite the target with partial data.
        """
        is_rejected = f"stage <=> '{REJECTED_INPUT}'"
        if extract.latest_only:
            input_id = extract.order[0]
            is_candidate = f"({extract.latest_only}) AND NOT {is_rejected}"
            latest_inputs = (
                df.where(is_candidate)
                .groupBy("job_id")
                .agg(F.max(input_id).alias("_newest"))
            )
            joined_df = join_lookup(
                df, materialize(latest_inputs, "newest-inputs"), ["job_id"]
            )
            return joined_df.where(
                f"NOT ({is_candidate}) OR {input_id} = _newest"
            ).drop("_newest")
        if self.spec.sync.mode == "full" and len(extract.order) > 1:
            blocked_jobs = (
                df.where(is_rejected)
                .selectExpr("job_id", "true AS _stopped")
                .distinct()
            )
            joined_df = join_lookup(
                df, materialize(blocked_jobs, "stopped-jobs"), ["job_id"]
            )
            return joined_df.where(f"{is_rejected} OR _stopped IS NULL").drop(
                "_stopped"
            )
        return df

    def _can_cut_tails(
        self, extract: Extract, state: JobState, checkpoints: DataFrame
    ) -> bool:
        """Return whether only the records after each job's checkpoint are pending and reads are deterministic."""
        has_no_ranges = not self.spec.checkpoint.range_size
        return (
            has_no_ranges
            and self._needs_storing(extract)
            and state.unsettled(checkpoints, with_failed=False).isEmpty()
        )

    def _cut_tails(
        self, run_log: RunLog, extract: Extract, checkpoints: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the records after each job's checkpoint, the input placeholder rows, and the persisted plan.

        Positions match those of ``_left_to_do``. A job's remaining records keep their order, so their positions shift
        by a constant that is computed without reading any fields. The fields are then shuffled once, and never by job.
        """
        records, inputs = self._prepare(extract, run_log.state)
        inputs = materialize(inputs.drop("fields"), "inputs")
        # The plan only needs to know which records get an index and where each work unit starts (0 for a whole job).
        is_indexable = " AND ".join(
            f"{quoted(name)} IS NOT NULL" for name in ("job_id", *extract.order[:-1])
        )
        unnumbered_df = records.frame.withColumn(
            "record_index", F.expr(f"IF({is_indexable}, 0L, NULL)")
        )
        plan_df = run_log.plan(
            self._plan_parts(unnumbered_df, inputs, checkpoints, extract),
            self.spec.part,
            resume=True,
        )

        offsets = plan_df.where("start != 'refused' AND last_offset < end_offset")
        offsets = offsets.selectExpr(
            "job_id", "last_offset AS _offset", "last_batch AS _batches"
        )
        started_jobs = materialize(
            offsets.where("_offset > 0").drop("_batches"), "begun-jobs"
        )
        sort_keys_df = records.frame.select(
            "job_id", *map(quoted, extract.order), "stage"
        )
        sort_keys_df = materialize(
            join_lookup(sort_keys_df, started_jobs, ["job_id"], "inner"),
            "begun-records",
        )
        numbered_df = number_records(Records(sort_keys_df), extract.order).frame
        failed_counts = (
            numbered_df.where("record_index < _offset")
            .groupBy("job_id")
            .agg(F.count("stage").alias("_failed"))
        )
        offsets = offsets.join(failed_counts, "job_id", "left")
        if self.spec.batch_sizes is not None:
            offsets = offsets.join(self.spec.batch_sizes, "job_id", "left")
        pending_df = number_records(records, extract.order, offsets).frame.where(
            "record_index >= _offset"
        )
        position = F.expr(
            f"_batches * {_build_batch_size_sql(self.spec)} + passed_before - (_offset - coalesce(_failed, 0))"
        )
        return (
            pending_df.withColumn("passed_before", position).drop(
                "_offset", "_batches", "_failed"
            ),
            inputs,
            plan_df,
        )

    def _plan_parts(
        self,
        records: DataFrame,
        inputs: DataFrame,
        checkpoints: DataFrame,
        extract: Extract,
    ) -> DataFrame:
        """Return the size, checkpoint and ``start`` status ('fresh', 'resumed' or 'refused') of each job or range."""
        df = records.unionByName(inputs, allowMissingColumns=True)
        source_type = (
            F.col("source_type")
            if "source_type" in df.columns
            else F.lit(self.spec.source["type"])
        )
        # min() on a string column forces a sort-based aggregation, so defer it until the rows are pre-aggregated.
        stats_by_type = df.groupBy(
            *self.spec.part, source_type.alias("source_type")
        ).agg(
            F.expr("count(record_index) AS source_records"),
            F.min(quoted(extract.order[-1])).cast("bigint").alias("first_key"),
            F.expr("min(record_index) AS first_offset"),
            F.expr(f"count_if(stage = '{REJECTED_INPUT}') AS rejected_inputs"),
            F.expr(f"bool_or(stage IS DISTINCT FROM '{REJECTED_INPUT}') AS delivered"),
        )
        stats = stats_by_type.groupBy(*self.spec.part).agg(
            F.min("source_type").alias("source_type"),
            F.sum("source_records").alias("source_records"),
            F.min("first_key").alias("first_key"),
            F.min("first_offset").alias("first_offset"),
            (F.min("first_offset") + F.sum("source_records")).alias("end_offset"),
            F.sum("rejected_inputs").alias("rejected_inputs"),
            F.bool_or("delivered").alias("delivered"),
        )
        start_sql = """CASE WHEN last_offset IS NULL THEN 'fresh'
                        WHEN last_offset BETWEEN 0 AND coalesce(end_offset, 0) THEN 'resumed'
                        ELSE 'refused' END AS start"""
        plan_df = stats.join(
            checkpoints.drop("first_key", "first_offset"), self.spec.part, "full"
        ).selectExpr("*", start_sql)
        plan_df = plan_df.fillna(
            0, [name for name in plan_df.columns if name != "first_run"]
        )
        if (estimates := extract.estimates) is None:
            return plan_df
        by_job = estimates.groupBy(self._job_id(estimates).alias("job_id"))
        return plan_df.join(
            by_job.agg(F.sum("estimated_records").alias("estimated_total")),
            "job_id",
            "left",
        )

    def _without_retried(
        self, checkpoints: DataFrame, unresolved_df: DataFrame
    ) -> DataFrame:
        """Subtract the failures being retried from the checkpoints, since this run now tracks their outcomes."""
        retry_counts = (
            unresolved_df.where("has_failed").groupBy(*self.spec.part).count()
        )
        updates = {
            "failed_count": F.expr("failed_count - coalesce(count, 0)"),
            "first_run": F.expr("bigint(NULL)"),
        }
        return (
            checkpoints.join(retry_counts, self.spec.part, "left")
            .withColumns(updates)
            .drop("count")
        )

    def _left_to_do(
        self,
        records: DataFrame,
        plan_df: DataFrame,
        unresolved_df: DataFrame,
        is_retry: bool,
    ) -> DataFrame:
        """Return unresolved records and those after each checkpoint, positioned in new batches after its last batch."""
        unit_keys = self.spec.part
        batch_size_sql = _build_batch_size_sql(self.spec)
        offsets = plan_df.where("start != 'refused'").select(
            *unit_keys, "last_offset", "last_batch"
        )
        reprocess_df = unresolved_df.selectExpr(
            "job_id", "record_index", "true AS _again"
        )
        pending_df = join_lookup(records, offsets, unit_keys, "inner").join(
            reprocess_df, ["job_id", "record_index"], "left"
        )
        pending_df = pending_df.where("record_index >= last_offset OR _again").drop(
            "passed_before"
        )
        # Assigning positions reads the input twice. Materialize only retries: a resume may include nearly every record.
        pending_df = materialize(pending_df, "retried") if is_retry else pending_df
        positioned_df = add_running_totals(
            pending_df, unit_keys, ["record_index"], _place="stage IS NULL"
        )
        position = f"last_batch * {batch_size_sql} + _place"
        if range_size := self.spec.checkpoint.range_size:
            wrap_offset = f"{_WRAPAROUND_OFFSET} * {batch_size_sql}"
            position = f"greatest(last_batch * {batch_size_sql}, (range_number - 1) * {range_size}) + _place"
            position = f"{position} + IF(({position}) % ({wrap_offset}) >= range_number * {range_size}, {wrap_offset} - {range_size}, 0)"
        return positioned_df.withColumn("passed_before", F.expr(position)).select(
            *map(quoted, records.columns)
        )


def validate(spec: Mapping | JobSpec) -> Migration:
    """Fully validate a spec without reading or loading any data. Raise ``SpecError`` if it is invalid."""
    spec = spec if isinstance(spec, JobSpec) else JobSpec.from_dict(spec)
    source = SOURCES.create(spec.source.get("type"), spec)
    key_check = (
        [KeyCheck(spec.sync.key_field)] if spec.sync.mode == "incremental" else []
    )
    return Migration(
        spec,
        source,
        build_chain(spec.steps) + key_check,
        SINKS.create(spec.target.get("type"), spec),
    )


def read_records(spark: SparkSession, spec: Mapping) -> Records:
    """Read and transform records for callers that write the output themselves. The spec does not need a target."""
    job_spec = JobSpec.from_dict(spec)
    source = SOURCES.create(job_spec.source.get("type"), job_spec)
    transformers = build_chain(job_spec.steps)
    return apply_chain(source(configure(spark)).records, transformers)


def migrate(
    spark: SparkSession,
    spec: Mapping | JobSpec,
    resume: bool = False,
    dry_run: bool = False,
    only_range: int | None = None,
    retry_failed: bool = False,
) -> Result | Preview:
    """Validate and run a job spec.

    ``resume`` continues from each job's checkpoint, and rejects a job whose checkpoint is out of bounds for its source.
    ``retry_failed`` implies ``resume`` and also transforms and loads previously failed records again. Both identify
    records by position, so the source may be corrected or appended to but not reordered.
    ``dry_run`` returns a ``Preview`` instead of loading. ``only_range`` runs a single range of a job split into ranges.
    """
    migration = validate(spec)
    return (
        migration.preview(spark)
        if dry_run
        else migration.run(spark, resume, only_range, retry_failed)
    )


def _build_batch_size_sql(spec: JobSpec) -> str:
    return (
        str(spec.batch_size)
        if spec.batch_sizes is None
        else f"coalesce(batch_size, {spec.batch_size})"
    )
