"""Scheduled (daily or weekly) incremental sync over a growing table of largely overlapping exports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordlift.operators.keyed import (
    get_latest_rows,
    get_latest_per_version,
    join_lookup,
)
from recordlift.operators.sync import MISSING_KEY_ERROR, SyncStrategy, sync
from recordlift.storage import OutputFolder, materialize

_EXPORT_KEY = ["job_id", "exported_at"]
_LOADABLE_OUTCOMES = ("inserted", "updated", "unchanged")


@dataclass(frozen=True)
class ScheduledSync:
    """Upserts records by ``key`` when they are new or differ in the ``compared`` columns.

    Writes ``target``, ``quarantine`` and two sync state tables: ``exports`` (a report for each applied export) and
    ``seen`` (a per-key watermark of the latest applied export). This state ensures that later runs process only new
    exports, and that a late-arriving export cannot overwrite newer data.
    """

    outputs: OutputFolder
    key: str
    row_id: str
    compared: Sequence[str]

    def run(self, records: DataFrame, initial_target: DataFrame) -> DataFrame:
        """Apply the new exports in ``records`` in ``exported_at`` order and return their reports."""
        existing_df = self.outputs("target").latest_or(initial_target)
        applied_exports = self.outputs("exports").read_all(
            records.select(*_EXPORT_KEY).schema
        )
        watermarks = self.outputs("seen").read_latest(
            records.selectExpr(*self._job_key, "exported_at AS seen_at").schema
        )
        records = join_lookup(records, applied_exports, _EXPORT_KEY, "anti")
        has_key = F.coalesce(F.col(self.key) != "", F.lit(False))

        changes = materialize(
            self._changes(records.where(has_key), existing_df, watermarks), "changes"
        )
        upsert = SyncStrategy("incremental", self.key, "update")
        target_df = sync(
            existing_df,
            changes.where("_is_last_load"),
            upsert,
            ["exported_at"],
            is_held="_is_held",
        ).target()
        missing_key_df = (
            records.where(~has_key)
            .select(*_EXPORT_KEY, self.row_id, F.lit(MISSING_KEY_ERROR).alias("error"))
            .distinct()
        )
        committed = self.outputs.commit(
            target=target_df.select(*existing_df.columns), quarantine=missing_key_df
        )

        # Commit the state last. If the run fails before then, the next run reapplies the same exports idempotently.
        new_watermarks = changes.where("_is_newest").select(
            *self._job_key, F.col("exported_at").alias("seen_at")
        )
        if self.outputs("seen").commits():
            new_watermarks = (
                new_watermarks.union(watermarks)
                .groupBy(*self._job_key)
                .agg(F.max("seen_at").alias("seen_at"))
            )
        self.outputs("seen").commit(new_watermarks)
        return self.outputs("exports").commit(
            self._report(records, changes, committed["quarantine"])
        )

    @property
    def _job_key(self) -> list[str]:
        return ["job_id", self.key]

    def _changes(
        self, records: DataFrame, existing_df: DataFrame, watermarks: DataFrame
    ) -> DataFrame:
        """Return the latest record per key and export, with its ``change`` from the previous export or the target.

        All exports are compared in one pass. They are deduplicated first, so even a hot key has one row per export.
        While partitioned by key, rows are also flagged for the target and state updates: whether the key exists in
        the target, which row is the last insert or update, and which row is the latest.
        """
        values = F.struct(*self.compared)
        target_values = get_latest_rows(
            existing_df, self._job_key, [self.row_id]
        ).select(*self._job_key, values.alias("_held"))
        deduplicated_df = get_latest_per_version(
            records, self._job_key, "exported_at", [self.row_id]
        )
        key_window = Window.partitionBy(*self._job_key)
        history_window = key_window.orderBy("exported_at")
        lag_columns = {
            "_previous": F.lag(values).over(history_window),
            "_previous_at": F.lag("exported_at").over(history_window),
        }
        joined_df = (
            deduplicated_df.withColumns(lag_columns)
            .join(target_values, self._job_key, "left")
            .join(watermarks, self._job_key, "left")
        )
        comparison_df = joined_df.withColumn(
            "_before",
            F.expr("coalesce(IF(_previous_at < seen_at, NULL, _previous), _held)"),
        )
        change_type = (
            F.when(F.expr("exported_at < seen_at"), "superseded")
            .when(F.isnull("_before"), "inserted")
            .when(F.col("_before") == values, "unchanged")
            .otherwise("updated")
        )
        changes = comparison_df.select(
            *deduplicated_df.columns,
            change_type.alias("change"),
            F.isnotnull("_held").alias("_is_held"),
        )
        exported_at = F.col("exported_at")
        is_upsert = F.expr("change IN ('inserted', 'updated')")
        last_upsert_at = F.max(F.when(is_upsert, exported_at)).over(key_window)
        last_export_at = F.max(exported_at).over(key_window)
        flags = {
            "_is_last_load": is_upsert & exported_at.eqNullSafe(last_upsert_at),
            "_is_newest": exported_at.eqNullSafe(last_export_at),
        }
        return changes.withColumns(flags)

    def _report(
        self, records: DataFrame, changes: DataFrame, missing_key_df: DataFrame
    ) -> DataFrame:
        record_counts = records.groupBy(*_EXPORT_KEY).agg(
            F.count_distinct(self.row_id).alias("records")
        )
        outcomes = changes.select(*_EXPORT_KEY, "change").union(
            missing_key_df.selectExpr(*_EXPORT_KEY, "'no_key'")
        )
        count_exprs = [
            F.count_if(F.col("change") == name).alias(name)
            for name in (*_LOADABLE_OUTCOMES, "no_key")
        ]
        report_df = record_counts.join(
            outcomes.groupBy(*_EXPORT_KEY).agg(*count_exprs), _EXPORT_KEY, "left"
        ).fillna(0)
        superseded_sql = (
            "records - no_key - inserted - updated - unchanged AS superseded"
        )
        return report_df.selectExpr(
            *_EXPORT_KEY, *_LOADABLE_OUTCOMES, superseded_sql, "no_key"
        )
