"""Jobs for profiling a source before migration and validating it afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlift.functions.json_values import find_limit_violations
from recordlift.jobs.mapping import read_contacts
from recordlift.operators.identities import link_records
from recordlift.operators.profiling import (
    estimate_key_cardinality,
    flatten_json_leaves,
    profile_fields,
    sample_per_job,
)
from recordlift.storage import OutputFolder
from recordlift.tables import read_distinct, read_table

SAMPLE_SIZE = 10


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the contact fields of each job to help choose mappings, required fields and defaults."""
    return profile_fields(read_contacts(spark, data_dir))


def json_nested_values(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Flatten each contact into leaf values with their paths and types, to discover nested fields to map.

    Documents that exceed the JSON parser's size or depth limits are listed in the ``unreadable`` output.
    """
    limit_violations = find_limit_violations(
        read_table(spark, data_dir, "contact_records"), "doc"
    )
    OutputFolder(spark, "nested-values", out)("unreadable").commit(limit_violations)
    return flatten_json_leaves(read_contacts(spark, data_dir)).select(
        "record_id", "value_path", "value_type", "value_text"
    )


def key_field_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each candidate employee key to help choose an incremental sync key."""
    return estimate_key_cardinality(
        read_table(spark, data_dir, "employee_rows"),
        "row_id",
        ["email", "internal_id", "full_name"],
    )


def link_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link employee records that refer to the same person across email or internal ID changes. Syncing on a single key
    would create duplicates for every group with more than one email."""
    groups = link_records(
        read_distinct(spark, data_dir, "employee_rows"),
        "row_id",
        ["email", "internal_id"],
    )
    return groups.selectExpr(
        "row_id",
        "job_id",
        "group_id",
        "group_records",
        "distinct_email AS group_emails",
    )


def spot_check_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible random sample of employees per job and check whether each email exists in the target."""
    employees = read_distinct(spark, data_dir, "employee_rows").select(
        "row_id", "job_id", "email"
    )
    record_counts = employees.groupBy("job_id").agg(F.count("*").alias("job_records"))
    sample = sample_per_job(employees, "row_id", SAMPLE_SIZE, seed).join(
        record_counts, "job_id", "left"
    )
    target_keys = (
        read_table(spark, data_dir, "target_employees")
        .where("email != ''")
        .selectExpr("job_id", "email", "true AS held")
    )
    return sample.join(target_keys.distinct(), ["job_id", "email"], "left").selectExpr(
        "job_id",
        "sample_number",
        "job_records",
        "row_id",
        "email",
        "held IS NOT NULL AS in_target",
    )
