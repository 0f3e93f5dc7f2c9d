"""Tests for the side outputs and rerun behaviour of the built-in jobs."""

import math
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from recordlift.jobs import (
    apis,
    attempts,
    auditing,
    files,
    loading,
    mapping,
    migrations,
    profiling,
    progress,
)
from tests.brute_force import basics
from tests.helpers import rows, stored


@pytest.fixture
def tables(awkward_dir):
    return basics.Tables(awkward_dir)


def test_employee_import_is_idempotent_and_excludes_private_columns(
    spark, data_root, out
):
    first_df, second_df = (
        migrations.migrate_employees_csv(spark, f"{data_root}/sf0.001", out)
        for _ in range(2)
    )
    assert rows(first_df.drop("action")) == rows(second_df.drop("action"))
    parsed_files = filter(
        None, map(basics.read_file, basics.Tables(f"{data_root}/sf0.001").csv_files)
    )
    hashes = {
        fields.get("Password Hash") for file in parsed_files for _, fields in file.good
    } - {None}
    output_dfs = [
        stored(spark, out, name)
        for name in ("target", "quarantine", "ledger", "checkpoints", "summary")
    ]
    output_text = repr(
        [df.collect() for df in (*output_dfs, stored(spark, out, "audit", "text"))]
    )
    assert hashes and not any(value in output_text for value in hashes)


def test_valid_and_quarantined_csv_counts_match_source(spark, awkward_dir, tables, out):
    files.csv_malformed_quarantine(spark, awkward_dir, out)
    parsed_files = [basics.read_file(file) for file in tables.csv_files]
    assert stored(spark, out, "records").count() == sum(
        len(file.good) for file in parsed_files if file
    )
    assert stored(spark, out, "quarantine").count() == sum(
        len(file.bad) if file else 1 for file in parsed_files
    )


def test_privacy_export_reports_malformed_documents_by_id_only(
    spark, awkward_dir, tables, out
):
    cleaned_count = mapping.privacy_export(spark, awkward_dir, out).count()
    lines = [
        basics.parse_json(row.value)
        for row in stored(spark, out, "export", "text").collect()
    ]
    assert len(lines) == cleaned_count and not any(
        set(line["clean_doc"]) & set(mapping.PRIVATE_FIELDS) for line in lines
    )
    malformed_df = stored(spark, out, "unreadable")
    assert (malformed_df.columns, malformed_df.count()) == (
        ["record_id", "job_id", "error"],
        len(tables.contact_records) - cleaned_count,
    )


def test_only_successful_batches_are_written(spark, awkward_dir, out):
    batches = mapping.transform_batch_atomic(spark, awkward_dir, out).collect()
    assert (
        stored(spark, out, "records").count()
        == sum(batch.output_count for batch in batches)
        > 0
    )


def test_failed_pulls_and_dropped_elements_are_reported(
    spark, awkward_dir, tables, out
):
    apis.api_cursor_paging(spark, awkward_dir, out)
    expected_failures = {
        pull[0]: pull[1]
        for pull in basics.trace_pulls(tables, "cursor")
        if pull[1] != "complete"
    }
    assert (
        dict(
            stored(spark, out, "failed_pulls")
            .where("error != ''")
            .select("pull_id", "outcome")
            .collect()
        )
        == expected_failures
    )
    record_count = apis.api_page_records(spark, awkward_dir, out).count()
    element_count = sum(
        len(basics.extract_page_array(page) or [])
        for page in tables.api_pages
        if page.paging != "none"
    )
    assert (
        stored(spark, out, "dropped").groupBy().sum("dropped_count").first()[0]
        == element_count - record_count
    )


def test_every_audit_line_is_parsed_or_quarantined(spark, awkward_dir, tables, out):
    events_df = auditing.audit_read_events(spark, awkward_dir, out)
    assert events_df.count() + stored(spark, out, "quarantine").count() == len(
        tables.audit_lines
    )
    assert (
        auditing.audit_failed_ids(spark, awkward_dir, out).count()
        == stored(spark, out, "failed_ids", "text").count()
    )


def test_retry_batches_contain_matched_records(spark, awkward_dir, out):
    report_df = loading.retry_failed_records(spark, awkward_dir, out)
    retried_df = stored(spark, out, "target", "json").selectExpr(
        "job_id", "explode(payload.records.email)", "batch_number"
    )
    assert rows(retried_df) == rows(
        report_df.where("row_id IS NOT NULL").select(
            "job_id", "record_key", "retry_batch"
        )
    )
    assert (
        stored(spark, out, "missing").count()
        == report_df.where("row_id IS NULL").count()
        > 0
    )


def test_jitter_varies_between_rows(spark, awkward_dir):
    delays = (
        attempts.retry_schedule(spark, awkward_dir).where("base_delay_ms > 0").collect()
    )
    factors = sorted(row.delay_ms / row.base_delay_ms for row in delays)
    assert 0.8 <= factors[0] < 0.9 and 1.1 < factors[-1] <= 1.2


def test_sample_is_unbiased(spark, data_root):
    jobs = basics.group_by_job(
        basics.Tables(f"{data_root}/sf0.01").employee_rows
    ).values()
    percent_ranks = {
        row.row_id: (rank + 0.5) / len(job_rows)
        for job_rows in jobs
        for rank, row in enumerate(job_rows)
    }
    sampled_ranks = [
        percent_ranks[row.row_id]
        for row in profiling.spot_check_sample(spark, f"{data_root}/sf0.01").collect()
    ]
    assert abs(sum(sampled_ranks) / len(sampled_ranks) - 0.5) <= 2 / math.sqrt(
        len(sampled_ranks)
    )


def test_checkpoint_lookup_by_job_id_or_path(spark, awkward_dir):
    assert {
        row.job_id
        for row in progress.job_status_detail(spark, awkward_dir, job_id="a").collect()
    } == {"a"}
    assert (
        progress.job_status_detail(
            spark, awkward_dir, file_path="checkpoints/1.json"
        ).count()
        == 1
    )
