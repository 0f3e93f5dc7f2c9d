"""Jobs that map, filter, validate and edit fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlift.operators.batching import BATCH_KEYS, assign_batches, fail_whole_batches
from recordlift.operators.keyed import join_lookup
from recordlift.operators.ordinals import add_running_totals
from recordlift.operators.records import Records
from recordlift.operators.transforms import (
    FieldCheck,
    FieldFilter,
    FieldMap,
    FieldMapper,
    apply_chain,
    fields_as_text,
    summarize_unmapped_warnings,
)
from recordlift.plans.spec_table import get_latest_specs
from recordlift.sinks.folder import to_json_lines
from recordlift.storage import OutputFolder, run_in_parallel, materialize
from recordlift.tables import read_distinct, read_table

NAME_AND_EMAIL = (
    FieldMap("name", "full_name", required=True),
    FieldMap("email", "email", required=True),
)
PRIVATE_FIELDS = ("password", "ssn", "credit_card")
ALLOWED_FIELDS = ("name", "email", "phone", "company", "fax")
ATOMIC_BATCH_SIZE = 10


def contact_source_spec(spark: SparkSession, data_dir: str) -> dict:
    """Build the ``source`` section of a job spec that reads ``contact_records`` for all jobs."""
    contacts = read_distinct(spark, data_dir, "contact_records")
    return {
        "type": "table",
        "table": contacts,
        "job_column": "job_id",
        "order_by": "record_id",
        "document": "doc",
    }


def read_contacts(spark: SparkSession, data_dir: str) -> Records:
    """Read ``contact_records`` as deduplicated, schemaless records."""
    return Records.from_json(read_distinct(spark, data_dir, "contact_records"))


def map_fields_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename, copy, default and override the columns of ``employee_rows``, preserving lineage metadata."""
    mapper = FieldMapper(
        [
            FieldMap("full_name", "display_name", required=True),
            FieldMap("email", "contact_email", required=True),
            FieldMap("internal_id", "login"),
            FieldMap("email", "login"),
            FieldMap("department", "unit", default="General"),
            FieldMap("country", "country", default="Unknown"),
            FieldMap("Job_Title", "job_role"),
        ]
    )
    employees = read_distinct(spark, data_dir, "employee_rows")
    mapped = mapper(
        Records.from_table(employees, ["row_id", "source_file", "source_line"])
    )
    return mapped.passing().frame.select(
        "row_id", "fields.*", "source_file", "source_line"
    )


def map_fields_json(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Map schemaless contacts to six string fields. Failed records are written to the ``failures`` output."""
    mapper = FieldMapper(
        [
            *NAME_AND_EMAIL,
            FieldMap("phone", "phone"),
            FieldMap("status", "status", default="active"),
            FieldMap("tags", "labels", default="none"),
            FieldMap("company.name", "company"),
        ]
    )
    mapped = Records(
        materialize(
            fields_as_text(mapper(read_contacts(spark, data_dir))).frame, "mapped"
        )
    )
    OutputFolder(spark, "map-json", out)("failures").commit(mapped.failures())
    return mapped.passing().frame.select("record_id", "job_id", "fields.*")


def map_required_failures(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write contacts that fail required-field validation to ``failures`` and return them with their per-job index."""
    mapper = FieldMapper(
        [
            *NAME_AND_EMAIL,
            FieldMap("status", "status", required=True, default="active"),
            FieldMap("id", "id", required=True),
        ]
    )
    indexed = add_running_totals(
        read_distinct(spark, data_dir, "contact_records"),
        ["job_id"],
        ["record_id"],
        record_index="1",
    )
    failures = (
        mapper(Records.from_json(indexed))
        .failures()
        .select("record_id", "job_id", "record_index", "stage", "error")
    )
    return OutputFolder(spark, "required-failures", out)("failures").commit(failures)


def map_unmapped_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each contact passes a mapping that rejects unmapped fields to prevent silent data loss."""
    optional_mappings = [
        FieldMap(name, name) for name in ("id", "phone", "company", "status")
    ]
    mapped = FieldMapper(
        [*NAME_AND_EMAIL, *optional_mappings], unmapped_fields="error"
    )(read_contacts(spark, data_dir).passing())
    return mapped.frame.selectExpr(
        "record_id", "job_id", "error IS NULL AS passed", "error"
    )


def map_unmapped_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each unmapped source field is dropped by jobs that use the 'warn' policy."""
    specs = get_latest_specs(
        read_table(spark, data_dir, "job_specs"), "unmapped_fields", "mappings"
    )
    warn_specs = specs.where("unmapped_fields = 'warn'").selectExpr(
        "job_id", "coalesce(mappings.source_field, array()) AS mapped"
    )
    contacts = Records.from_json(
        join_lookup(
            read_distinct(spark, data_dir, "contact_records"),
            warn_specs,
            ["job_id"],
            "inner",
        )
    )
    unmapped = F.array_except(F.map_keys("fields"), "mapped")
    return summarize_unmapped_warnings(
        contacts.with_metadata(unmapped=unmapped), "record_id"
    )


def map_nested_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map nested fields of each contact's company object using dotted paths."""
    mapper = FieldMapper(
        [
            FieldMap("company.name", "company", required=True, path=True),
            FieldMap("company.address.city", "city", default="Unknown", path=True),
            FieldMap("company.address.zone", "zone_code", path=True),
        ]
    )
    mapped = fields_as_text(mapper(read_contacts(spark, data_dir).passing()))
    return nullify_failed_fields(mapped).select("record_id", "fields.*", "error")


def keep_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the ``ALLOWED_FIELDS`` of each contact."""
    contacts = read_contacts(spark, data_dir).passing()
    filtered = FieldFilter("keep", ALLOWED_FIELDS)(
        contacts.with_metadata(field_count=F.size("fields"))
    )
    return filtered.frame.select(
        "record_id",
        "job_id",
        filtered.fields.names().alias("kept_fields"),
        F.expr("field_count - size(fields) AS dropped_count"),
        filtered.fields.json().alias("kept_doc"),
    )


def remove_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the sensitive columns from ``employee_rows``. Column pruning means they are never read."""
    employees = Records.from_table(
        read_distinct(spark, data_dir, "employee_rows"), ["row_id", "job_id"]
    )
    return FieldFilter(
        "remove", [*PRIVATE_FIELDS, "internal_id", "password_hash", "notes"]
    )(employees).to_table()


def privacy_export(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Remove ``PRIVATE_FIELDS`` from each contact and write the result to the ``export`` JSONL output.

    Unparseable documents cannot be redacted, so the ``unreadable`` output lists them by ID and omits their content.
    """
    contacts = read_contacts(spark, data_dir)
    annotated = contacts.with_metadata(
        removed_fields=contacts.fields.keep(PRIVATE_FIELDS).names()
    )
    redacted = FieldFilter("remove", PRIVATE_FIELDS)(annotated)
    serialized = redacted.frame.withColumns(
        {"kept_fields": redacted.fields.names(), "clean_doc": redacted.fields.json()}
    )
    materialized = materialize(serialized.drop("fields"), "cleaned")
    readable = materialized.where("stage IS NULL").drop("stage", "error")
    outputs = OutputFolder(spark, "privacy-export", out)
    run_in_parallel(
        spark,
        lambda: outputs("export", "text").commit(
            to_json_lines(readable.drop("removed_fields", "kept_fields"), "clean_doc")
        ),
        lambda: outputs("unreadable").commit(
            materialized.where("stage IS NOT NULL").select(
                "record_id", "job_id", "error"
            )
        ),
    )
    return readable


def record_field_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each contact as migrated: set ``status`` and ``source_job``, remove ``role``, and preserve other fields."""
    contacts = read_contacts(spark, data_dir).passing()
    fields = contacts.fields
    annotated = contacts.with_metadata(
        had_phone=fields.has("phone"), old_role=fields.get("role").text()
    )
    edited = annotated.with_fields(
        fields.remove(["role"]).set(
            {"status": F.lit("migrated"), "source_job": F.col("job_id")}
        )
    )
    return edited.frame.select(
        "record_id",
        "had_phone",
        "old_role",
        edited.fields.names().alias("field_names"),
        F.size("fields").alias("field_count"),
        edited.fields.json().alias("edited_doc"),
    )


def transform_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run filter, map, validate and filter steps on contacts. A record stops at its first error and reports the step."""
    steps = [
        FieldFilter("keep", ["name", "email", "phone"]),
        FieldMapper([*NAME_AND_EMAIL, FieldMap("phone", "phone", default="none")]),
        FieldCheck("email", pattern="@", reason="no @"),
        FieldFilter("remove", ["email"]),
    ]
    transformed = fields_as_text(
        apply_chain(
            read_contacts(spark, data_dir).passing(), steps, step_column="failed_stage"
        )
    )
    field_names = F.when(F.isnull("stage"), transformed.fields.names()).alias(
        "field_names"
    )
    return nullify_failed_fields(transformed).select(
        "record_id", "failed_stage", "error", field_names, "fields.*"
    )


def transform_batch_atomic(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Map contacts in atomic batches and return a summary per batch. Only batches with no failures are written to the
    ``records`` output."""
    documents = Records.from_table(
        read_distinct(spark, data_dir, "contact_records"), ["record_id", "job_id"]
    )
    batched = assign_batches(documents, ["record_id"], ATOMIC_BATCH_SIZE).to_table()
    mapped = fields_as_text(FieldMapper(NAME_AND_EMAIL)(Records.from_json(batched)))
    validated = Records(materialize(fail_whole_batches(mapped).frame, "batches"))
    OutputFolder(spark, "atomic-batches", out)("records").commit(
        validated.to_table().drop("failed_index")
    )
    return validated.frame.groupBy(*BATCH_KEYS).agg(
        F.count("*").alias("record_count"),
        F.expr("count_if(stage IS NULL) AS output_count"),
        F.expr(
            "max(IF(batch_index = failed_index, record_id, NULL)) AS failed_record_id"
        ),
        F.expr("max(IF(batch_index = failed_index, error, NULL)) AS error"),
    )


def nullify_failed_fields(records: Records) -> DataFrame:
    """Return all records, with ``fields`` set to null for those that failed."""
    return records.frame.withColumn("fields", F.expr("IF(stage IS NULL, fields, NULL)"))
