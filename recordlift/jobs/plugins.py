"""Example jobs that extend the library with a custom source, transformer and loader."""

from __future__ import annotations

import json
import string
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlift.errors import require
from recordlift.jobs.mapping import nullify_failed_fields
from recordlift.operators.records import Records
from recordlift.operators.transforms import (
    format_invalid_value_error,
    register_transformer,
)
from recordlift.plans.connectors import Extract, register_loader, register_source
from recordlift.plans.migration import migrate, read_records
from recordlift.sinks.loader import BatchLoader, BatchResult
from recordlift.storage import Output, OutputFolder, materialize
from recordlift.tables import read_distinct, read_table

RANGE_SIZE = 10_000

_EMAIL_PATTERN = r"\A[^@ ]+@[^@ ]+\z"
_DATE_PATTERN = r"\A(19|[2-9][0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}\z"


def read_orders(spark: SparkSession, settings: Mapping) -> Extract:
    """Read the ``orders`` table under ``path`` as a custom source, in ascending order of order key."""
    orders = read_table(spark, settings["path"], "orders").selectExpr(
        "*", "o_orderkey AS source_key"
    )
    return Extract(Records.from_table(orders, ["source_key"]), order=["source_key"])


def migrate_table_source(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    only_range: int | None = None,
) -> DataFrame:
    """Migrate the typed ``orders`` table in ranges, with one checkpoint per range.

    ``only_range`` reruns a single range, reading only its keys and writing only its rows. Use ``read_target`` to read
    the full table.
    """
    register_source("order_table", read_orders)
    outputs = OutputFolder(spark, "orders", out)
    mapping = [
        {"source": "o_orderkey", "target": "order_id", "required": True},
        {"source": "o_custkey", "target": "customer_id"},
        {"source": "o_totalprice", "target": "amount"},
        {"source": "o_orderdate", "target": "ordered_at"},
        {"source": "o_orderstatus", "target": "status", "default": "Unknown"},
    ]
    spec = {
        "job": {"id": "migrate-orders", "name": "Migrate the order history"},
        "source": {"type": "order_table", "path": data_dir},
        "mapping": {"fields": mapping},
        "target": {
            "type": "table",
            "path": outputs("target").path,
            "changes_only": True,
        },
        "checkpoint": {"range_size": RANGE_SIZE, "keep": True},
        "audit": {"enabled": False, "id_field": "order_id"},
        "state_dir": outputs.path,
    }
    orders = migrate(spark, spec, only_range=only_range).sink.table
    return orders.select(
        *[field["target"] for field in mapping],
        "record_index",
        "range_number",
        "batch_number",
    )


def clean_employee(records: Records) -> Records:
    """Trim and lowercase ``email``, cast ``start_date`` to a date, and reject invalid records.

    This custom transformer adds the metadata column ``invalid_field``, which names the field that failed validation.
    """
    start_date_sql = "string(fields.start_date)"
    cleaned = records.with_metadata(
        _email=F.translate(
            F.trim("fields.email"), string.ascii_uppercase, string.ascii_lowercase
        ),
        _day=F.expr(
            f"IF({start_date_sql} RLIKE r'{_DATE_PATTERN}', try_cast({start_date_sql} AS date), NULL)"
        ),
    )
    invalid_field_sql = f"""CASE WHEN (_email RLIKE r'{_EMAIL_PATTERN}') IS NOT TRUE THEN 'email'
                             WHEN {start_date_sql} != '' AND _day IS NULL THEN 'start_date' END"""
    error = F.when(
        F.col("invalid_field") == "email",
        format_invalid_value_error("email", "not an address"),
    )
    error = error.when(
        F.col("invalid_field") == "start_date",
        format_invalid_value_error("start_date", "not a day as YYYY-MM-DD"),
    )
    validated = cleaned.with_metadata(invalid_field=F.expr(invalid_field_sql)).reject(
        error
    )
    fields = validated.fields.set(
        {"email": F.col("_email"), "start_date": F.col("_day")}
    )
    return validated.with_fields(fields).drop("_email", "_day")


def custom_transformer(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Clean all employee records with a registered custom transformer, writing rejected records to ``failures``."""
    register_transformer("clean_employee", clean_employee)
    employees = read_distinct(spark, data_dir, "employee_rows")
    provenance_columns = ["source_file", "source_line"]
    spec = {
        "job": {"id": "clean-employees", "name": "Clean emails and start dates"},
        "source": {
            "type": "table",
            "table": employees,
            "job_column": "job_id",
            "order_by": "row_id",
            "metadata": ["row_id", *provenance_columns],
        },
        "mapping": {
            "fields": [
                {"source": name, "target": name} for name in ("email", "start_date")
            ]
        },
        "transform": [{"type": "clean_employee"}],
    }
    cleaned = Records(materialize(read_records(spark, spec).frame, "cleaned"))
    OutputFolder(spark, "clean-employees", out)("failures").commit(cleaned.failures())
    return nullify_failed_fields(cleaned).select(
        "row_id",
        "fields.email",
        "fields.start_date",
        "invalid_field",
        *provenance_columns,
    )


class CatalogLoader(BatchLoader):
    """Custom loader that writes each product with a SKU as a JSON line in the ``path`` directory.

    Batches only stage their lines. All lines are committed together in ``finalize``, so retries create no duplicates.
    """

    def validate(self) -> None:
        require(self.settings.get("path"), "The catalog loader needs a path")

    def initialize(self) -> None:
        self.encoder = json.JSONEncoder(ensure_ascii=False, separators=(",", ":"))

    def load_batch(
        self, job_id: str, batch_number: int, records: list[dict]
    ) -> BatchResult:
        rejected = {
            index: format_invalid_value_error("sku", "empty")
            for index, record in enumerate(records)
            if not record["sku"]
        }
        lines = [
            self.encoder.encode({"job_id": job_id, **record})
            for record in records
            if record["sku"]
        ]
        return BatchResult(rejected, lines)

    def finalize(self, receipts: DataFrame) -> None:
        Output(receipts.sparkSession, self.settings["path"], "text").commit(
            receipts.select("receipt")
        )


def custom_sink_lifecycle(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load all products with ``CatalogLoader`` and return load metrics and stored record counts per job."""
    register_loader("catalog", CatalogLoader)
    outputs = OutputFolder(spark, "catalog", out)
    products = read_table(spark, data_dir, "product_rows")
    spec = {
        "job": {"id": "load-catalog", "name": "Load the product catalog"},
        "source": {
            "type": "table",
            "table": products,
            "job_column": "job_id",
            "order_by": "product_id",
            "metadata": ["product_id"],
        },
        "mapping": {
            "fields": [
                {"source": name, "target": name} for name in products.columns[2:]
            ]
        },
        "target": {"type": "catalog", "path": outputs("target").path},
        "audit": {"enabled": False, "id_field": "sku"},
        "checkpoint": {"enabled": False},
        "state_dir": outputs.path,
    }
    load_metrics = (
        migrate(spark, spec)
        .sink.results.groupBy("job_id")
        .agg(
            F.count("*").alias("batch_count"),
            F.expr("count_if(size(rejected) = 0) AS complete_batches"),
            F.sum("total").alias("total"),
            F.expr("sum(total - size(rejected)) AS success"),
            F.expr("sum(size(rejected)) AS failed"),
        )
    )
    stored_counts = (
        outputs("target", "json").read_latest("job_id string").groupBy("job_id").count()
    )
    return load_metrics.join(stored_counts, "job_id", "left").selectExpr(
        *load_metrics.columns,
        "100D * success / total AS success_pct",
        "coalesce(count, 0) AS stored_records",
    )
