"""Jobs that check and serialize the typed values in ``product_rows``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlift.functions.binding import with_materialized_column
from recordlift.operators.records import Records
from recordlift.tables import read_table


def read_products(spark: SparkSession, data_dir: str) -> Records:
    return Records.from_table(
        read_table(spark, data_dir, "product_rows"), ["product_id", "job_id"]
    )


def value_emptiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the empty fields of each product. The same check determines where defaults apply."""
    products = read_products(spark, data_dir)
    fields = products.fields
    empty_flags = [
        fields.get(name).is_empty().alias(f"{name}_empty")
        for name in fields.data_type.names
    ]
    return products.frame.select("product_id", *empty_flags)


def value_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each product's numbers, booleans, arrays and objects to strings for string-only targets."""
    products = read_products(spark, data_dir)
    fields = products.fields
    text_columns = [
        fields.get(name).text().alias(f"{name}_text")
        for name in ("price", "stock", "is_active", "tags", "maker")
    ]
    return products.frame.select("product_id", *text_columns)


def record_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each product to its target JSON payload, then parse it back to show the round-trip values."""
    products = read_products(spark, data_dir)
    record_schema = products.fields.data_type
    serialized = products.frame.select(
        "product_id", products.fields.json().alias("record_json")
    )
    null_fields_sql = ", ".join(
        f"IF(read.{name} IS NULL, '{name}', NULL)"
        for name in sorted(record_schema.names)
    )
    return with_materialized_column(
        serialized, "read", F.from_json("record_json", record_schema)
    ).selectExpr(
        "product_id",
        "record_json",
        f"array_compact(array({null_fields_sql})) AS null_fields",
        "read.price AS price_read",
        "read.stock AS stock_read",
    )
