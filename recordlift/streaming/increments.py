"""Run a stream in micro-batches, with idempotent outputs that stay correct when a micro-batch is replayed."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from recordlift.storage import Commit, Output, OutputFolder, materialize, scratch_scope

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_micro_batches(
    stream: DataFrame,
    outputs: OutputFolder,
    process_batch: Callable[[DataFrame, int], object],
    interval: str | None = None,
    store: bool = True,
) -> StreamingQuery:
    """Call ``process_batch(df, batch_number)`` for each micro-batch, numbered from 1, checkpointing to ``outputs``.

    On restart Spark replays the unfinished micro-batch with the same number, so ``process_batch`` should write with
    ``commit_once``. By default this processes all available data and returns. With a trigger ``interval``, such as
    "1 minute", it returns while the query keeps running.

    Each micro-batch is materialized first. Parsing and state updates then happen exactly once, however many outputs
    are written or skipped, and ``process_batch`` runs with adaptive query execution, which is disabled in a stateful
    stream's own session. A stream that only reads columns can skip materialization with ``store=False``.
    """

    def run_batch(df: DataFrame, batch_id: int) -> None:
        with scratch_scope(outputs.spark):
            process_batch(
                materialize(df, "increment", outputs.spark) if store else df,
                batch_id + 1,
            )

    writer = stream.writeStream.foreachBatch(run_batch).option(
        "checkpointLocation", f"{outputs.path}/stream"
    )
    with _use_rocksdb_state_store(stream.sparkSession):
        query = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()
    if not interval:
        query.awaitTermination()
    return query


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily use the RocksDB state store unless a provider is already configured.

    Duplicates can arrive at any time, so deduplication state never expires and must be able to outgrow the heap.
    """
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


class MergedTable:
    """A merge-on-read table whose merge cost scales with the micro-batch size rather than the table's history.

    ``resolve`` reduces any mix of existing rows and changes to the current rows. A merge writes only the changes, and
    ``read`` resolves them against the latest snapshot. Every ``snapshot_every`` merges, the result is compacted into a
    new snapshot, and commits this instance wrote before the previous snapshot are deleted. Retaining the previous
    snapshot gives active readers time to finish.
    """

    def __init__(
        self,
        output: Output,
        schema: StructType | None,
        resolve: Callable[[DataFrame], DataFrame],
        snapshot_every: int = 16,
    ):
        self.snapshots = Output(output.spark, f"{output.path}/snapshots")
        self.changes = Output(output.spark, f"{output.path}/changes")
        self.schema = schema
        self.resolve = resolve
        self.snapshot_every = snapshot_every

    def start_with(self, df: DataFrame) -> None:
        """Write ``df`` as the initial snapshot unless the table already has a snapshot."""
        if not self.snapshots.commits():
            self.snapshots.commit_once(df, 0)

    def merge(self, changes: DataFrame, batch_number: int) -> None:
        """Merge a micro-batch idempotently. Batch numbers start at 1."""
        self.changes.commit_once(changes, batch_number)
        if batch_number % self.snapshot_every:
            return
        previous, has_previous = self.snapshots.step(batch_number - self.snapshot_every)
        deltas = [
            c
            for c, found in map(
                self.changes.step, range(previous.number + 1, batch_number + 1)
            )
            if found
        ]
        self.snapshots.commit_once(
            self._resolved([previous], deltas) if has_previous else self.read(),
            batch_number,
        )
        self.snapshots.withdraw(before=previous.number)
        self.changes.withdraw(before=previous.number + 1)

    def read(self) -> DataFrame:
        snapshot = self.snapshots.commits()[-1:]
        base_version = snapshot[0].number if snapshot else 0
        return self._resolved(
            snapshot,
            [
                commit
                for commit in self.changes.commits()
                if commit.number > base_version
            ],
        )

    def _resolved(self, snapshot: list[Commit], changes: list[Commit]) -> DataFrame:
        df = self.changes.read(snapshot + changes, self.schema)
        return self.resolve(df) if changes else df
