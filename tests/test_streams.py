"""Tests that streaming results are unaffected by micro-batch boundaries or a failure partway through a micro-batch."""

import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from recordlift.jobs import streams
from recordlift.operators.keyed import get_latest_rows
from recordlift.operators.records import Records
from recordlift.operators.transforms import fields_as_text
from recordlift.storage import Output, OutputFolder
from recordlift.streaming import flows
from recordlift.streaming.increments import MergedTable
from tests.brute_force import basics, fields, sources, syncing, tracking
from tests.helpers import assert_same_rows, rows, stored

STREAM_CASES = [
    (streams.stream_csv_ingest, "csv_files", sources.stream_csv_ingest),
    (streams.stream_upsert, "employee_rows", syncing.stream_upsert),
    (streams.stream_batch_delivery, "contact_records", fields.stream_batch_delivery),
    (streams.stream_page_ingest, "api_pages", sources.stream_page_ingest),
    (streams.stream_audit_progress, "audit_lines", tracking.stream_audit_progress),
]


@pytest.mark.parametrize(
    ("job", "table", "model"), STREAM_CASES, ids=[table for _, table, _ in STREAM_CASES]
)
def test_stream_recovers_from_micro_batch_failure(
    spark, awkward_dir, tmp_path, out, monkeypatch, job, table, model
):
    source = pq.read_table(f"{awkward_dir}/{table}.parquet")
    shutil.copy(f"{awkward_dir}/target_employees.parquet", tmp_path)
    (tmp_path / f"{table}.parquet").mkdir()
    commit_once = Output.commit_once

    def write_input_file(part):
        pq.write_table(
            source.take(list(range(part, len(source), 3))),
            tmp_path / f"{table}.parquet/{part}.parquet",
        )

    def commit_then_fail(*args):
        commit_once(*args)
        raise ConnectionError

    write_input_file(0)
    job(spark, str(tmp_path), out)
    write_input_file(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Output, "commit_once", commit_then_fail)
        job(spark, str(tmp_path), out)
    write_input_file(2)
    assert_same_rows(
        job(spark, str(tmp_path), out).collect(), model(basics.Tables(awkward_dir))
    )

    success_markers = sorted(Path(out).rglob("_SUCCESS"))
    job(spark, str(tmp_path), out)
    assert sorted(Path(out).rglob("_SUCCESS")) == success_markers


def test_delivered_batches_are_full_contiguous_and_recorded_in_ledger(
    spark, awkward_dir, out
):
    batches = basics.group(
        streams.stream_batch_delivery(spark, awkward_dir, out).collect(),
        lambda row: row.batch_key,
    )
    for batch in batches.values():
        assert sorted(row.batch_index for row in batch) == list(range(len(batch)))
        assert len(batch) <= 50 and len(basics.group_by_job(batch)) == 1
    assert (
        max(
            Counter(
                batch[0].job_id for batch in batches.values() if len(batch) < 50
            ).values()
        )
        == 1
    )
    ledger_counts = dict(
        stored(spark, out, "ledger").select("batch_key", "record_count").collect()
    )
    assert ledger_counts == {key: len(batch) for key, batch in batches.items()}
    assert stored(spark, out, "quarantine").count() + sum(
        ledger_counts.values()
    ) == len(basics.Tables(awkward_dir).contact_records)


def test_merged_table_returns_latest_rows_before_and_after_snapshot(spark, out):
    def make_changes(version):
        return spark.range(version, version + 2).selectExpr(
            "id", f"{version} AS version"
        )

    table = MergedTable(
        Output(spark, out),
        make_changes(0).schema,
        lambda df: get_latest_rows(df, ["id"], ["version"]),
        2,
    )
    table.start_with(make_changes(0))
    for version in (1, 2, 2, 3):
        table.merge(make_changes(version), version)
        assert rows(table.read()) == [(n, min(n, version)) for n in range(version + 2)]
    assert len(table.snapshots.commits()) == 2


def test_merge_prunes_compacted_commits_without_listing_history(
    spark, out, monkeypatch
):
    table = MergedTable(
        Output(spark, out),
        spark.range(0).schema,
        lambda df: df.distinct(),
        snapshot_every=2,
    )
    table.start_with(spark.range(1))
    with monkeypatch.context() as patch:
        patch.delattr(Output, "commits")
        for commit_number in range(1, 10):
            table.merge(spark.range(commit_number + 1), commit_number)
    assert table.read().count() == 10
    assert [commit.number for commit in table.snapshots.commits()] == [6, 8]
    assert [commit.number for commit in table.changes.commits()] == [7, 8, 9]


def test_merged_tables_can_be_read_without_active_stream(spark, awkward_dir, tmp_path):
    upserts, pages, audit = (
        OutputFolder(spark, name, str(tmp_path / name))
        for name in ("upserts", "pages", "audit")
    )
    target_df = streams.stream_upsert(spark, awkward_dir, upserts.path)
    upserted_df = flows.read_upserted(upserts, "email", ["exported_at", "origin_id"])
    assert rows(upserted_df.select(target_df.columns)) == rows(target_df)
    progress_df = streams.stream_audit_progress(spark, awkward_dir, audit.path)
    assert rows(flows.read_hourly_progress(audit)) == rows(progress_df)
    num_records = streams.stream_page_ingest(spark, awkward_dir, pages.path).count()
    assert (
        flows.read_current_pages(pages)
        .selectExpr("sum(size(array_compact(elements)))")
        .first()[0]
        == num_records
    )


def test_running_stream_picks_up_new_files(spark, tmp_path, out):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    records = Records.from_json(spark.readStream.text(str(landing_dir)), "value")
    target = flows.append_records(
        fields_as_text(records),
        OutputFolder(spark, "live", out),
        every="100 milliseconds",
    )
    (query,) = spark.streams.active
    try:
        for file_number in (1, 2):
            (tmp_path / "next").write_text(f'{{"n": {file_number}}}\nnot JSON\n')
            (tmp_path / "next").rename(landing_dir / str(file_number))
            query.processAllAvailable()
            assert (
                target.read_all().count()
                == stored(spark, out, "quarantine").count()
                == file_number
            )
    finally:
        query.stop()
