"""Sync records into a stored table. Each run commits a new version, so an interrupted run leaves the old one intact."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordlift.operators.keyed import join_lookup, quoted
from recordlift.operators.records import LOAD, Records
from recordlift.operators.sync import (
    WORKING_COLUMNS,
    Sync,
    SyncStrategy,
    sync,
    sync_per_job,
)
from recordlift.sinks.base import Load, Sink
from recordlift.storage import Commit, Output, materialize

RESERVED_PREFIX = "_recordlift_"
MAX_CONSECUTIVE_CHANGE_COMMITS = 15

# The label of a changes-only commit, and the column metadata key that marks its merge keys.
_CHANGES = "changes"
_RECORD_KEY = ["job_id", "record_index"]


@dataclass
class TableSink(Sink):
    """Writes to the table at ``path``, which starts as ``initial`` or empty. After a run, ``table`` holds its contents.

    ``strategy`` is either a single strategy for all jobs or, for records whose fields are a map, a DataFrame of per-job
    strategies that is passed to ``sync_per_job`` along with ``carried``.

    Each row contains a record's fields, its metadata and ``sync_outcome``. Fields always keep their names. If another
    column, such as ``job_id``, conflicts with a field, that column gets ``RESERVED_PREFIX``.

    By default each commit is a full snapshot, which any Parquet reader can use. With ``changes_only``, a sync by key
    column or of a single range writes only the changed rows, and the table must be read with ``read_target``.
    """

    path: str
    strategy: SyncStrategy | DataFrame = SyncStrategy()
    initial: DataFrame | None = None
    changes_only: bool = False
    carried: tuple[str, str] | None = None
    table: DataFrame | None = field(default=None, init=False)

    def load(self, load: Load) -> Records:
        output = Output(load.records.frame.sparkSession, self.path)
        incoming = _to_sync_table(load.records.drop("batch_index", "unmapped"))
        # A run that was interrupted after committing restarts from the table's state before that run.
        commits = [commit for commit in output.commits() if commit.label != load.run_id]
        initial = (
            incoming.limit(0)
            if self.initial is None
            else _swap_conflicting_names(self.initial)
        )
        existing = (_read_merged_table(output, commits) if commits else initial).drop(
            "sync_outcome"
        )
        sync_plan = self._plan(
            existing.unionByName(incoming.limit(0), allowMissingColumns=True),
            incoming,
            load,
        )
        may_reject = (
            not isinstance(self.strategy, SyncStrategy) or self.strategy.name == "error"
        )
        sync_plan = sync_plan.stored() if may_reject else sync_plan
        merge_keys = self._replaced_unit(incoming, load) if self.changes_only else []
        if merge_keys and any(
            commit.label != _CHANGES
            for commit in commits[-MAX_CONSECUTIVE_CHANGE_COMMITS:]
        ):
            output.commit(
                _swap_conflicting_names(
                    _changes(sync_plan.target(), merge_keys, load.restarted)
                ),
                _CHANGES,
            )
            self.table = read_target(output.spark, self.path)
        else:
            self.table = output.commit(
                _swap_conflicting_names(sync_plan.target()), load.run_id
            )
        if not may_reject:
            return load.records
        rejections = materialize(
            sync_plan.failures().selectExpr(*_RECORD_KEY, "error AS _refusal"),
            "refusals",
        )
        flagged_records = Records(
            load.records.frame.join(rejections, _RECORD_KEY, "left")
        ).reject(F.col("_refusal"), LOAD)
        return flagged_records.drop("_refusal")

    def _plan(self, existing: DataFrame, incoming: DataFrame, load: Load) -> Sync:
        if isinstance(self.strategy, SyncStrategy):
            strategy = replace(self.strategy, key_field=self._key_column(incoming))
            return sync(existing, incoming, strategy, ["record_index"], load.restarted)
        restarted = load.restarted.selectExpr("job_id", "true AS restarted")
        strategies = self.strategy.join(restarted, "job_id", "left").withColumn(
            "strategy",
            F.expr("IF(strategy = 'full' AND restarted IS NULL, 'append', strategy)"),
        )
        return sync_per_job(
            existing,
            incoming,
            strategies,
            F.expr("fields[key_field]"),
            ["record_index"],
            self.carried,
        )

    def _key_column(self, incoming: DataFrame) -> str | None:
        prefixed_key = f"{RESERVED_PREFIX}{self.strategy.key_field}"
        return (
            prefixed_key
            if prefixed_key in incoming.columns
            else self.strategy.key_field
        )

    def _replaced_unit(self, incoming: DataFrame, load: Load) -> list[str]:
        """Return the merge keys that match exactly the rows this run replaces, or an empty list if there are none."""
        if not isinstance(self.strategy, SyncStrategy):
            return []
        if self.strategy.mode == "incremental":
            return (
                ["job_id", key]
                if (key := self._key_column(incoming)) in incoming.columns
                else []
            )
        merge_keys = load.restarted.columns
        return (
            merge_keys
            if "range_number" in merge_keys
            and join_lookup(incoming, load.restarted, merge_keys, "anti").isEmpty()
            else []
        )


def read_target(spark: SparkSession, path: str) -> DataFrame:
    """Read the current state of the table at ``path``, whether its runs wrote full snapshots or only changes."""
    output = Output(spark, path)
    return _swap_conflicting_names(_read_merged_table(output, output.commits()))


def _read_merged_table(output: Output, commits: list[Commit]) -> DataFrame:
    """Read the latest full snapshot and apply subsequent changes, using the sync column names."""
    latest = _swap_conflicting_names(output.read(commits[-1:]))
    if commits[-1].label != _CHANGES:
        return latest
    merge_keys = [
        column.name for column in latest.schema if column.metadata.get(_CHANGES)
    ]
    unchanged = join_lookup(
        _read_merged_table(output, commits[:-1]),
        latest.select(*map(quoted, merge_keys)).distinct(),
        merge_keys,
        "anti",
    )
    changed = latest.where("sync_outcome IS NOT NULL")
    return changed.unionByName(
        unchanged.withColumn("sync_outcome", F.lit("kept")), allowMissingColumns=True
    )


def _changes(
    target: DataFrame, merge_keys: list[str], restarted: DataFrame
) -> DataFrame:
    """Return the changed rows, plus a tombstone (null ``sync_outcome``) per replaced range, as it may now be empty."""
    changes = target.where("sync_outcome != 'kept'")
    changes = (
        changes.unionByName(restarted, allowMissingColumns=True)
        if merge_keys == restarted.columns
        else changes
    )
    tagged_columns = [
        F.col(quoted(name)).alias(name, metadata={_CHANGES: name in merge_keys})
        for name in target.columns
    ]
    return changes.select(tagged_columns)


def _to_sync_table(records: Records) -> DataFrame:
    """Convert the valid records to a table for syncing, prefixing any field whose name is reserved."""
    if not isinstance(records.fields.data_type, StructType):
        return records.to_table()
    reserved = {
        name.lower() for name in (*records.metadata, *WORKING_COLUMNS, "sync_outcome")
    }
    names = [
        RESERVED_PREFIX + name if name.lower() in reserved else name
        for name in records.fields.data_type.names
    ]
    return (
        records.passing()
        .frame.select(*map(quoted, records.metadata), "fields.*")
        .toDF(*records.metadata, *names)
    )


def _swap_conflicting_names(table: DataFrame) -> DataFrame:
    """Convert between stored and sync column names by swapping which column in each conflicting pair is prefixed."""
    base_names = [name.removeprefix(RESERVED_PREFIX) for name in table.columns]
    conflicts = {
        base.lower() for base, name in zip(base_names, table.columns) if base != name
    }
    conflicts.update(WORKING_COLUMNS)
    return table.toDF(
        *[
            RESERVED_PREFIX + name if name.lower() in conflicts else base
            for base, name in zip(base_names, table.columns)
        ]
    )
