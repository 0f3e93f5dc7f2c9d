"""Input tables for the built-in jobs. Each is stored as Parquet at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordlift.operators.keyed import deduplicate_rows
from recordlift.session import configure

SCHEMAS = {
    "job_specs": """
        spec_id bigint, job_id string, job_name string, source_type string, source_location string,
        pagination struct<kind string, limit_param string, offset_param string, page_param string,
                          cursor_param string, response_path string, next_cursor_path string>,
        mappings array<struct<source_field string, target_field string, required boolean, default_value string>>,
        unmapped_fields string, missing_required string, filter_mode string, filter_fields array<string>,
        target_app string, target_entity string, auth_token string, batch_size int, rate_limit int,
        sync_mode string, key_field string, on_conflict string,
        retry struct<max_attempts int, strategy string, initial_delay_ms bigint, max_delay_ms bigint,
                     multiplier double>""",
    "csv_files": """
        file_id bigint, job_id string, feed string, file_path string, landed_at timestamp_ntz,
        sep string, quote_char string, has_header boolean, skip_rows int, charset string, file_bytes binary""",
    "api_pages": """
        fetch_id bigint, pull_id bigint, job_id string, fetched_at timestamp_ntz, paging string, page_limit int,
        response_path string, cursor_path string, req_offset bigint, req_page bigint, req_cursor string,
        http_status int, body string""",
    "employee_rows": """
        row_id bigint, job_id string, exported_at timestamp_ntz, source_file string, source_line bigint,
        full_name string, email string, department string, job_title string, start_date string,
        internal_id string, password_hash string, notes string""",
    "contact_records": "record_id bigint, job_id string, changed_at timestamp_ntz, doc string",
    "product_rows": """
        product_id bigint, job_id string, sku string, title string, price double, stock bigint, is_active boolean,
        tags array<string>, maker struct<brand string, site struct<city string, district int>>""",
    "target_employees": """
        target_id bigint, job_id string, full_name string, email string, department string, job_title string,
        start_date string, updated_at timestamp_ntz""",
    "sync_state": "state_id bigint, job_id string, record_key string, synced_at timestamp_ntz, doc string",
    "load_attempts": """
        attempt_id bigint, job_id string, batch_number bigint, attempt int, sent_at timestamp_ntz,
        first_offset bigint, record_count int, http_status int, retry_after string, latency_ms int, body string""",
    "batch_ledger": """
        entry_id bigint, job_id string, batch_number bigint, last_offset bigint, success_count bigint,
        failed_count bigint, failed_record_ids array<string>, saved_at timestamp_ntz""",
    "audit_lines": "line_id bigint, log_file string, raw_line string",
    "checkpoint_files": "file_path string, body string",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
}

# Tables with at-least-once delivery, mapped to the ID column used to deduplicate them.
DEDUPLICATION_KEYS = {
    "employee_rows": "row_id",
    "contact_records": "record_id",
    "load_attempts": "attempt_id",
    "batch_ledger": "entry_id",
    "audit_lines": "line_id",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as stored, including duplicate rows."""
    return (
        configure(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def read_distinct(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and deduplicate it by its key in ``DEDUPLICATION_KEYS``."""
    return deduplicate_rows(read_table(spark, data_dir, name), DEDUPLICATION_KEYS[name])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read a table as a stream that picks up files as they arrive."""
    reader = (
        configure(spark)
        .readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
    )
    # Use a glob so the path can match either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
