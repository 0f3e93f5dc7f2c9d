"""Sync incoming records into an existing target, either as a full refresh or as an incremental merge by key.

Keys are scoped to a job and compared exactly; a null or empty key matches nothing. All columns added here are
prefixed with ``sync_`` to avoid collisions with the records' own columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlift.errors import require
from recordlift.functions.json_values import get_member
from recordlift.operators.keyed import (
    get_latest_rows,
    join_lookup,
    quoted,
    deduplicate_rows,
)
from recordlift.storage import materialize

MISSING_KEY_ERROR = "Record has no sync key"
DUPLICATE_KEY_ERROR = "Duplicate key: the target already holds this record"

# Temporary columns that a sync adds and later drops.
WORKING_COLUMNS = ("sync_strategy", "sync_key", "sync_held_by", "sync_winner")

_KEY = ["job_id", "sync_key"]
_HAS_KEY = "sync_key != ''"
_INCREMENTAL = "sync_strategy IN ('skip', 'update', 'error')"


@dataclass(frozen=True)
class SyncStrategy:
    """A 'full' sync replaces all of a job's rows. An 'incremental' sync inserts new keys, and ``on_conflict`` controls
    what happens when a key already exists: 'skip' the record, 'update' the target (upsert), or fail it with 'error'.
    """

    mode: str = "full"
    key_field: str | None = None
    on_conflict: str = "skip"

    def __post_init__(self) -> None:
        require(
            self.mode in ("full", "incremental"),
            "Sync mode must be full or incremental",
        )
        require(
            self.on_conflict in ("skip", "update", "error"),
            "Conflict rule must be skip, update or error",
        )
        require(
            self.mode == "full" or self.key_field, "Incremental sync requires key_field"
        )

    @property
    def name(self) -> str:
        return "full" if self.mode == "full" else self.on_conflict


@dataclass(frozen=True)
class Sync:
    """A sync plan whose views are lazy DataFrames. Build one with ``sync`` or ``sync_per_job``.

    Incoming records are deduplicated to the latest whole record per key (greatest by ``order``). ``decisions`` holds
    these with their ``sync_outcome`` ('inserted', 'updated', 'skipped' or 'conflict') and ``sync_held_by``, the
    minimum id of the target rows with that key.
    """

    existing: DataFrame
    incoming: DataFrame
    order: Sequence[str]
    decisions: DataFrame
    overwritten_keys: DataFrame

    def stored(self) -> Sync:
        """Return the same sync with its decisions materialized for reuse across views."""
        decisions = materialize(self.decisions, "decisions")
        overwritten_keys = decisions.where("sync_outcome = 'updated'").select(*_KEY)
        return Sync(
            self.existing, self.incoming, self.order, decisions, overwritten_keys
        )

    def target(self, dedup_col: str | None = None) -> DataFrame:
        """Return the target after the sync; ``sync_outcome`` marks each row as 'kept', 'inserted' or 'updated'.

        Duplicate incoming rows only affect a full sync. If there may be any, pass their id column as ``dedup_col``.
        """
        retained = join_lookup(
            self.existing.where("sync_strategy IS DISTINCT FROM 'full'"),
            self.overwritten_keys,
            _KEY,
            "anti",
        )
        full_load = self.incoming.where("sync_strategy = 'full'").withColumn(
            "sync_outcome", F.lit("inserted")
        )
        full_load = deduplicate_rows(full_load, dedup_col) if dedup_col else full_load
        upserts = self.decisions.where("sync_outcome IN ('inserted', 'updated')").drop(
            "sync_held_by"
        )
        retained = retained.withColumn("sync_outcome", F.lit("kept"))
        return (
            full_load.unionByName(upserts)
            .unionByName(retained, allowMissingColumns=True)
            .drop(*WORKING_COLUMNS)
        )

    def keyless(self) -> DataFrame:
        """Return ``job_id``, the order columns and ``error`` for incoming records with no key in an incremental sync."""
        keyless = self.incoming.where(f"{_INCREMENTAL} AND ({_HAS_KEY}) IS NOT TRUE")
        return keyless.select(
            "job_id", *self.order, F.lit(MISSING_KEY_ERROR).alias("error")
        ).distinct()

    def failures(self) -> DataFrame:
        """Return the ``keyless`` records, plus the latest records that fail on an existing key under the 'error' rule."""
        conflicts = self.decisions.where("sync_outcome = 'conflict'")
        return self.keyless().union(
            conflicts.select("job_id", *self.order, F.lit(DUPLICATE_KEY_ERROR))
        )

    def counts(self) -> DataFrame:
        """Count inserted, updated, skipped and failed records for each job with an incremental sync."""
        keyed = self.decisions.selectExpr(
            "job_id", "IF(sync_outcome = 'conflict', 'failed', sync_outcome) AS effect"
        )
        effects = keyed.union(self.keyless().selectExpr("job_id", "'failed'"))
        effect_names = ("inserted", "updated", "skipped", "failed")
        return effects.groupBy("job_id").agg(
            *[F.expr(f"count_if(effect = '{name}') AS {name}") for name in effect_names]
        )

    def outcomes(self, dedup_col: str | None = None) -> DataFrame:
        """Return every incoming record with its ``sync_outcome`` (its key's decision, 'no_key' or 'superseded')
        and its ``sync_error`` if it failed. Rows are deduplicated on ``dedup_col`` if given.
        """
        sort_key = f"struct({', '.join(self.order)})"
        decisions = self.decisions.selectExpr(
            *_KEY, f"{sort_key} AS sync_winner", "sync_outcome", "sync_held_by"
        )
        outcome_sql = f"""CASE WHEN sync_strategy = 'full' THEN 'inserted' WHEN sync_winner IS NULL THEN 'no_key'
                           WHEN sync_winner != {sort_key} THEN 'superseded' ELSE sync_outcome END"""
        error_sql = f"CASE sync_outcome WHEN 'no_key' THEN '{MISSING_KEY_ERROR}' WHEN 'conflict' THEN '{DUPLICATE_KEY_ERROR}' END"
        incoming = (
            deduplicate_rows(self.incoming, dedup_col) if dedup_col else self.incoming
        )
        records = join_lookup(incoming, decisions, _KEY).withColumn(
            "sync_outcome", F.expr(outcome_sql)
        )
        return records.withColumn("sync_error", F.expr(error_sql)).drop(
            "sync_strategy", "sync_key", "sync_winner"
        )


def sync(
    existing: DataFrame,
    incoming: DataFrame,
    strategy: SyncStrategy,
    order: Sequence[str],
    replace_scope: DataFrame | None = None,
    existing_id_col: str | None = None,
    is_held: str | None = None,
) -> Sync:
    """Plan a sync with one strategy for all jobs. The key field is a column, or else an entry of the ``fields`` map.

    A full sync deletes the rows that match ``replace_scope`` on all of its columns. It defaults to the jobs in
    ``incoming``; pass it explicitly to also clear a job that delivered no records.

    If ``incoming`` has one record per key and a column flagging whether that key exists in the target, pass its name as
    ``is_held``. This avoids shuffling both sides for the lookup, unless the target's ``existing_id_col`` is also needed.
    """
    if strategy.mode == "full":
        replace_scope = (
            incoming.select("job_id") if replace_scope is None else replace_scope
        )
        existing = join_lookup(
            existing,
            replace_scope.distinct().withColumn("sync_strategy", F.lit("full")),
            replace_scope.columns,
        )
        key = F.lit(None)
    else:
        is_column = strategy.key_field in incoming.columns
        require(
            is_column or "fields" in incoming.columns,
            f"The records have no key field '{strategy.key_field}'",
        )
        existing = existing.withColumn("sync_strategy", F.lit(strategy.name))
        key = (
            F.col(quoted(strategy.key_field))
            if is_column
            else get_member("fields", strategy.key_field)
        )
    incoming = incoming.withColumns(
        {"sync_strategy": F.lit(strategy.name), "sync_key": key.cast("string")}
    )
    return _plan(
        existing.withColumn("sync_key", key.cast("string")),
        incoming,
        order,
        existing_id_col,
        is_held,
    )


def sync_per_job(
    existing: DataFrame,
    incoming: DataFrame,
    strategies: DataFrame,
    key: Column,
    order: Sequence[str],
    precomputed_cols: tuple[str, str] | None = None,
) -> Sync:
    """Plan a sync for many jobs at once, each with its own strategy.

    ``strategies`` has one row per job: ``job_id``, ``key_field`` and ``strategy``, which is 'full', 'skip', 'update',
    'error' or 'append' (resume a full sync that started earlier). All other jobs are left unchanged. ``key``
    computes a row's key from its columns and ``key_field``.

    If the incoming records already contain their job's strategy and their key, pass these two column names as
    ``precomputed_cols``. This avoids joining all records by job in every view of the sync.
    """
    job_strategies = strategies.selectExpr(
        "job_id", "strategy AS sync_strategy", "key_field"
    )

    def with_strategy(df: DataFrame) -> DataFrame:
        joined = join_lookup(df, job_strategies, ["job_id"])
        return joined.withColumn("sync_key", F.when(F.expr(_INCREMENTAL), key)).drop(
            "key_field"
        )

    if precomputed_cols:
        incoming = incoming.withColumns(
            {
                "sync_strategy": incoming[precomputed_cols[0]],
                "sync_key": incoming[precomputed_cols[1]],
            }
        )
    else:
        incoming = with_strategy(incoming)
    incoming_strategy = F.expr("IF(sync_strategy = 'append', 'full', sync_strategy)")
    return _plan(
        with_strategy(existing),
        incoming.withColumn("sync_strategy", incoming_strategy),
        order,
    )


def _plan(
    existing: DataFrame,
    incoming: DataFrame,
    order: Sequence[str],
    existing_id_col: str | None = None,
    is_held: str | None = None,
) -> Sync:
    keyed = incoming.where(f"{_INCREMENTAL} AND {_HAS_KEY}")
    outcome_sql = """CASE WHEN sync_held_by IS NULL THEN 'inserted' WHEN sync_strategy = 'update' THEN 'updated'
                      WHEN sync_strategy = 'skip' THEN 'skipped' ELSE 'conflict' END AS sync_outcome"""
    if is_held and not existing_id_col:
        decisions = keyed.withColumn(
            "sync_held_by", F.when(F.col(is_held), 0)
        ).selectExpr("*", outcome_sql)
        return Sync(
            existing,
            incoming,
            order,
            decisions,
            decisions.where("sync_outcome = 'updated'").select(*_KEY),
        )
    # Aggregate both sides to one row per key before the join so that hot keys cause no skew.
    existing_keys = (
        existing.where(_HAS_KEY)
        .groupBy(*_KEY)
        .agg(F.min(existing_id_col or F.lit(0)).alias("sync_held_by"))
    )
    decisions = (
        get_latest_rows(keyed, _KEY, order)
        .join(existing_keys, _KEY, "left")
        .selectExpr("*", outcome_sql)
    )
    overwritten_keys = keyed.where("sync_strategy = 'update'").select(*_KEY).distinct()
    return Sync(existing, incoming, order, decisions, overwritten_keys)
