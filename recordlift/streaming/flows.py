"""Streaming migrations. Each stores its checkpoint and outputs in one folder and can be stopped at any point.

No watermarks are used: late rows are always processed, and micro-batch boundaries do not affect the result. See
``run_micro_batches`` for the ``every`` parameter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordlift.operators.batching import assign_batches, build_payloads
from recordlift.operators.keyed import get_latest_rows, join_lookup, quoted
from recordlift.operators.records import Records
from recordlift.operators.sync import MISSING_KEY_ERROR
from recordlift.sinks.folder import to_json_lines
from recordlift.sources.pages import REQUEST_KEY, locate_by_path
from recordlift.storage import Output, OutputFolder, run_in_parallel
from recordlift.streaming.increments import MergedTable, run_micro_batches
from recordlift.tracking.audit import parse_events
from recordlift.tracking.audit_reports import add_hourly_figures, compute_hourly_metrics

DELIVERED_BATCH_SCHEMA = "job_id string, batch_key string, record_count bigint"


def append_records(
    records: Records, outputs: OutputFolder, every: str | None = None
) -> Output:
    """Append a stream's valid records to the ``target`` output and its failures to ``quarantine``."""
    target = outputs("target")
    quarantine = outputs("quarantine")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_in_parallel(
            outputs.spark,
            lambda: target.commit_once(Records(batch_df).to_table(), batch_id),
            lambda: quarantine.commit_once(Records(batch_df).failures(), batch_id),
        )

    run_micro_batches(records.frame, outputs, append_batch, every)
    return target


def upsert_rows(
    stream_df: DataFrame,
    initial_df: DataFrame,
    key_col: str,
    version_cols: Sequence[str],
    outputs: OutputFolder,
    every: str | None = None,
) -> MergedTable:
    """Upsert a stream into a ``target`` table initialized from ``initial_df``, which has the same columns.

    For each job and key, the latest streamed row by ``version_cols`` is kept, regardless of arrival order. Rows of
    ``initial_df`` must have null in the first version column. Streamed rows without a key go to ``quarantine``.
    """
    merge_keys = ["job_id", key_col]
    target = _build_upsert_table(outputs, key_col, version_cols, stream_df.schema)
    quarantine = outputs("quarantine")
    target.start_with(
        initial_df.select(
            [
                F.col(quoted(field.name)).cast(field.dataType)
                for field in stream_df.schema
            ]
        )
    )
    has_key = F.coalesce(F.col(key_col) != "", F.lit(False))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        missing_key_df = (
            batch_df.where(~has_key)
            .select("job_id", *version_cols, F.lit(MISSING_KEY_ERROR).alias("error"))
            .distinct()
        )
        run_in_parallel(
            outputs.spark,
            lambda: target.merge(
                get_latest_rows(batch_df.where(has_key), merge_keys, version_cols),
                batch_id,
            ),
            lambda: quarantine.commit_once(missing_key_df, batch_id),
        )

    run_micro_batches(stream_df, outputs, merge_batch, every, store=False)
    return target


def read_upserted(
    outputs: OutputFolder, key_col: str, version_cols: Sequence[str]
) -> DataFrame:
    """Read the current state of the table maintained by ``upsert_rows``. The stream need not be running."""
    return _build_upsert_table(outputs, key_col, version_cols).read()


def deliver_batches(
    records: Records,
    row_id_col: str,
    batch_size: int,
    outputs: OutputFolder,
    every: str | None = None,
) -> Output:
    """Deliver a stream's valid records, batched per job, to the JSON Lines output ``target``.

    Each line has ``job_id``, ``batch_key``, ``record_count`` and ``payload``. Written batches are logged in ``ledger``.
    Failures go to ``quarantine``. Ordering by ``row_id_col`` makes batching deterministic on micro-batch replay.
    """
    target = outputs("target", "text")
    ledger = outputs("ledger")
    quarantine = outputs("quarantine")

    def deliver_records(valid_records: Records, batch_id: int) -> None:
        payloads_df = build_payloads(
            assign_batches(valid_records, [row_id_col], batch_size)
        )
        batch_key = F.concat_ws(
            "/", F.lit(f"increment-{batch_id}"), "batch_number", "job_id"
        ).alias("batch_key")
        lines_df = to_json_lines(
            payloads_df.select("job_id", batch_key, "record_count", "payload"),
            "payload",
        )
        written_df = target.commit_once(lines_df, batch_id).select(
            F.from_json("value", DELIVERED_BATCH_SCHEMA).alias("batch")
        )
        ledger.commit_once(written_df.select("batch.*"), batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_in_parallel(
            outputs.spark,
            lambda: deliver_records(Records(batch_df).passing(), batch_id),
            lambda: quarantine.commit_once(Records(batch_df).failures(), batch_id),
        )

    run_micro_batches(records.frame, outputs, process_batch, every)
    return outputs("target", "json")


def ingest_pages(
    pages: DataFrame, outputs: OutputFolder, every: str | None = None
) -> MergedTable:
    """Maintain the ``records`` table, which holds the latest valid page for each request and its ``elements``.

    Each page is one row, so a refetched page replaces all of its earlier records at once, even if it is empty. Bad
    pages go to ``quarantine`` and leave the table unchanged.
    """
    located_df = locate_by_path(pages).select(
        *REQUEST_KEY, "fetch_id", "job_id", "elements", "error"
    )
    target = MergedTable(outputs("records"), located_df.schema, _get_latest_pages)
    quarantine = outputs("quarantine")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_in_parallel(
            outputs.spark,
            lambda: target.merge(batch_df.where("error IS NULL"), batch_id),
            lambda: quarantine.commit_once(
                batch_df.where("error IS NOT NULL").drop("elements"), batch_id
            ),
        )

    run_micro_batches(located_df, outputs, merge_batch, every)
    return target


def read_current_pages(outputs: OutputFolder) -> DataFrame:
    """Read the current state of the table maintained by ``ingest_pages``. The stream need not be running."""
    return MergedTable(outputs("records"), None, _get_latest_pages).read()


def follow_audit(
    lines_df: DataFrame, outputs: OutputFolder, every: str | None = None
) -> MergedTable:
    """Maintain the ``progress`` table of hourly metrics per job from a stream of audit log lines."""
    events_df = parse_events(lines_df.drop("log_file"), members=["success_count"])

    def aggregate_metrics(df: DataFrame) -> DataFrame:
        return add_hourly_figures(compute_hourly_metrics(df))

    progress = MergedTable(
        outputs("progress"), aggregate_metrics(events_df).schema, add_hourly_figures
    )
    run_micro_batches(
        events_df,
        outputs,
        lambda batch_df, batch_id: progress.merge(
            aggregate_metrics(batch_df), batch_id
        ),
        every,
    )
    return progress


def read_hourly_progress(outputs: OutputFolder) -> DataFrame:
    """Read the current state of the table maintained by ``follow_audit``. The stream need not be running."""
    return MergedTable(outputs("progress"), None, add_hourly_figures).read()


def _build_upsert_table(
    outputs: OutputFolder,
    key_col: str,
    version_cols: Sequence[str],
    schema: StructType | None = None,
) -> MergedTable:
    merge_keys = ["job_id", key_col]

    def resolve_upserts(df: DataFrame) -> DataFrame:
        updates_df = df.where(F.isnotnull(version_cols[0]))
        unmatched_df = join_lookup(
            df.where(F.isnull(version_cols[0])),
            updates_df.select(*merge_keys).distinct(),
            merge_keys,
            "anti",
        )
        return (
            get_latest_rows(updates_df, merge_keys, version_cols)
            .unionByName(unmatched_df)
            .select(*df.columns)
        )

    return MergedTable(outputs("target"), schema, resolve_upserts)


def _get_latest_pages(pages: DataFrame) -> DataFrame:
    return get_latest_rows(pages, REQUEST_KEY, ["fetch_id"])
