"""Streaming jobs. Each processes the files currently available in its source table and returns the stored result.

Rerunning a job with the same ``out`` resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlift.jobs.apis import PAGED_CONDITION, map_contact_ids
from recordlift.jobs.files import select_landed_files
from recordlift.jobs.mapping import NAME_AND_EMAIL
from recordlift.jobs.migrations import CONTACT_BATCH_SIZE, EMPLOYEE_CSV_STEPS
from recordlift.jobs.syncing import from_source, from_target
from recordlift.operators.keyed import deduplicate_rows
from recordlift.operators.records import Records
from recordlift.operators.transforms import (
    FieldMapper,
    apply_chain,
    build_chain,
    fields_as_text,
)
from recordlift.sources.delimited import read_files
from recordlift.sources.pages import page_records
from recordlift.storage import OutputFolder
from recordlift.streaming import flows
from recordlift.tables import read_table, stream_table


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream employee CSV exports, appending mapped records to ``target`` and invalid records to ``quarantine``."""
    files = select_landed_files(
        stream_table(spark, data_dir, "csv_files"), "feed = 'employees'"
    )
    records = apply_chain(read_files(files), build_chain(EMPLOYEE_CSV_STEPS))
    target = flows.append_records(
        records, OutputFolder(spark, "csv-stream", out)
    ).read_all(records.to_table().schema)
    return target.select(
        "file_id", "source_line", "job_id", *records.fields.data_type.names
    )


def stream_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the employee stream into the target. A late-arriving export never overwrites a newer one."""
    employees = from_source(
        stream_table(spark, data_dir, "employee_rows"), "exported_at"
    )
    existing_employees = from_target(
        read_table(spark, data_dir, "target_employees"),
        "CAST(NULL AS timestamp_ntz) AS exported_at",
    )
    outputs = OutputFolder(spark, "upsert-stream", out)
    return flows.upsert_rows(
        employees, existing_employees, "email", ["exported_at", "origin_id"], outputs
    ).read()


def stream_batch_delivery(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Deliver each streamed contact exactly once, in size-limited batches, and return the target's records."""
    contacts = Records.from_json(
        deduplicate_rows(stream_table(spark, data_dir, "contact_records"), "record_id")
    )
    mapped = fields_as_text(FieldMapper(NAME_AND_EMAIL)(contacts))
    records = mapped.with_fields(mapped.fields.set({"record_id": F.col("record_id")}))
    target = flows.deliver_batches(
        records,
        "record_id",
        CONTACT_BATCH_SIZE,
        OutputFolder(spark, "delivery-stream", out),
    )
    record_ddl = records.fields.data_type.simpleString()
    batches = target.read_all(
        f"{flows.DELIVERED_BATCH_SCHEMA}, payload struct<records array<{record_ddl}>>"
    )
    delivered = batches.selectExpr(
        "job_id", "batch_key", "posexplode(payload.records) AS (batch_index, record)"
    )
    return delivered.select(
        "record.record_id",
        "job_id",
        "record.full_name",
        "record.email",
        "batch_key",
        "batch_index",
    )


def stream_page_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Parse paginated API responses into records as they arrive. A refetched page replaces its earlier records."""
    pages = stream_table(spark, data_dir, "api_pages").where(PAGED_CONDITION)
    latest_pages = flows.ingest_pages(
        pages, OutputFolder(spark, "page-stream", out)
    ).read()
    contacts = map_contact_ids(
        page_records(latest_pages, ["fetch_id", "pull_id", "job_id"])
    )
    return contacts.select(
        "fetch_id", "element_index", "pull_id", "job_id", "contact_id", "email"
    )


def stream_audit_progress(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream the audit logs and maintain hourly progress and failure metrics per job."""
    return flows.follow_audit(
        stream_table(spark, data_dir, "audit_lines"),
        OutputFolder(spark, "audit-stream", out),
    ).read()
