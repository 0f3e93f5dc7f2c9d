"""Jobs that read and validate the raw delimited files in ``csv_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlift.operators.records import EXTRACT
from recordlift.operators.transforms import FieldMap, FieldMapper
from recordlift.plans.spec_table import validate_headers, get_latest_specs
from recordlift.sources.delimited import validate_files, inspect_files, read_files
from recordlift.storage import OutputFolder, scratch_scope
from recordlift.tables import read_table

CATALOG_FIELDS = ("sku", "title", "price", "stock")


def select_landed_files(files: DataFrame, condition: str = "true") -> DataFrame:
    """Filter ``csv_files`` by a SQL condition, keeping ``file_id``, ``job_id`` and ``source_file`` as
    metadata."""
    return (
        files.where(condition)
        .drop("feed", "landed_at")
        .withColumnRenamed("file_path", "source_file")
    )


def csv_scan(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Parse files with a header into one row per record and field, including the source file and line.

    Unreadable files and malformed records are written to the ``quarantine`` output.
    """
    records = read_files(
        select_landed_files(
            read_table(spark, data_dir, "csv_files"), "has_header IS NOT FALSE"
        )
    ).stored()
    OutputFolder(spark, "csv-scan", out)("quarantine").commit(records.failures())
    explode_expr = "explode(fields) AS (field_name, field_value)"
    return records.to_table().selectExpr(
        "file_id", "source_line", explode_expr, "source_file"
    )


def csv_headerless_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse headerless files into one row per record and field, naming fields by position."""
    records = read_files(
        select_landed_files(
            read_table(spark, data_dir, "csv_files"), "has_header = false"
        )
    )
    return records.to_table().selectExpr(
        "file_id", "source_line", "explode(fields) AS (field_name, field_value)"
    )


def tsv_catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all TSV product catalogs into one table of string columns, resolving columns by name."""
    catalog_filter = (
        r"feed = 'products' AND startswith(sep, '\t') AND has_header IS NOT FALSE"
    )
    records = read_files(
        select_landed_files(read_table(spark, data_dir, "csv_files"), catalog_filter)
    )
    products = FieldMapper([FieldMap(name, name) for name in CATALOG_FIELDS])(records)
    return products.to_table().select(
        "file_id", "source_line", "job_id", *CATALOG_FIELDS
    )


def csv_malformed_quarantine(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Parse all files into the ``records`` and ``quarantine`` outputs, and return the malformed records with their
    cells."""
    with scratch_scope(spark):
        records = read_files(
            select_landed_files(read_table(spark, data_dir, "csv_files")),
            keep_cells=True,
        ).stored()
        committed = OutputFolder(spark, "csv-quarantine", out).commit(
            records=records.to_table().drop("expected_cells", "cells"),
            quarantine=records.failures(),
        )
    malformed = committed["quarantine"].where(F.col("stage") == EXTRACT)
    return malformed.selectExpr(
        "file_id",
        "source_line",
        "source_file",
        "expected_cells",
        "size(cells) AS found_cells",
        "cells",
    )


def csv_strict_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's outcome in strict (all-or-nothing) mode and the line number of its first malformed record."""
    return validate_files(
        select_landed_files(read_table(spark, data_dir, "csv_files"))
    ).selectExpr(
        "file_id",
        "job_id",
        "IF(error IS NOT NULL, 'unreadable', IF(first_bad_line IS NULL, 'ok', 'malformed')) AS outcome",
        "first_bad_line",
        "IF(outcome = 'ok', good_records, 0) AS extracted_records",
    )


def csv_row_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's file count, size and estimated record count, for progress reporting and capacity planning."""
    files = select_landed_files(read_table(spark, data_dir, "csv_files"))
    files_with_size = files.withColumn(
        "bytes", F.expr("coalesce(length(file_bytes), 0)")
    )
    files_by_job = inspect_files(files_with_size).groupBy("job_id")
    return files_by_job.agg(
        F.count("*").alias("file_count"),
        F.count("error").alias("unreadable_files"),
        F.sum("estimated_records").alias("estimated_records"),
        F.sum("bytes").alias("total_bytes"),
    )


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each readable file's header against its job's mapping for missing, unmapped and duplicate columns."""
    headers = inspect_files(
        select_landed_files(read_table(spark, data_dir, "csv_files"))
    ).where("error IS NULL")
    validated = validate_headers(
        headers, get_latest_specs(read_table(spark, data_dir, "job_specs"), "mappings")
    )
    return validated.select(
        "file_id",
        "missing_required",
        "missing_optional",
        "unmapped",
        "repeated",
        "can_load",
    )


def csv_header_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mapped fields that are missing from a header only because of differences in case or surrounding spaces.

    Names must match exactly, so this is the usual cause of "Missing required field". ``found_as`` lists the variants.
    """
    missing = csv_header_check(spark, data_dir).selectExpr(
        "*", "explode(concat(missing_required, missing_optional)) AS source_field"
    )
    hints = missing.selectExpr(
        "file_id",
        "source_field",
        "array_contains(missing_required, source_field) AS blocks_load",
        "filter(unmapped, name -> lower(trim(name)) = lower(trim(source_field))) AS found_as",
    )
    return hints.where("size(found_as) > 0")
