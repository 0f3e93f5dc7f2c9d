"""Run many differently configured jobs as one Spark job, with every setting taken from ``job_specs``."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordlift.jobs.apis import PAGED_CONDITION
from recordlift.jobs.files import select_landed_files
from recordlift.jobs.mapping import contact_source_spec
from recordlift.jobs.syncing import PROFILE
from recordlift.operators.keyed import get_latest_rows, join_lookup, deduplicate_rows
from recordlift.operators.records import Records, string_array
from recordlift.operators.sync import MISSING_KEY_ERROR
from recordlift.operators.transforms import fields_as_text
from recordlift.plans.connectors import Extract, register_source
from recordlift.plans.job_state import JobState
from recordlift.plans.migration import migrate
from recordlift.plans.spec import JobSpec
from recordlift.plans.spec_table import (
    validate_specs,
    get_latest_specs,
    map_by_spec,
    resolve_sync_strategies,
)
from recordlift.sources.delimited import read_files
from recordlift.sources.pages import locate_by_default, page_records
from recordlift.sources.paging import trace_pulls
from recordlift.storage import OutputFolder, run_in_parallel, materialize
from recordlift.tables import DEDUPLICATION_KEYS, read_table

# Maps each input table to the source types that read from it.
SOURCE_TABLES = {
    "csv_files": ("csv", "tsv"),
    "api_pages": ("restapi", "rest_api"),
    "contact_records": ("restapi", "rest_api"),
    "employee_rows": ("table",),
    "product_rows": ("table",),
}

_MIN_INPUT_ID = -(2**63)


def migrate_by_spec(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply each job's configured mapping, field policies and filter to its contacts, and return one row per field.

    In addition to the standard migration outputs, writes the fields dropped under the 'warn' policy to ``unmapped``.
    """
    outputs = OutputFolder(spark, "contacts-by-spec", out)
    spec_columns = ("mappings", "unmapped_fields", "filter_mode", "filter_fields")
    specs = get_latest_specs(read_table(spark, data_dir, "job_specs"), *spec_columns)
    spec = {
        "job": {
            "id": "contacts-by-spec",
            "name": "Migrate contacts by each job's spec",
        },
        "source": contact_source_spec(spark, data_dir),
        "transform": [lambda records: map_by_spec(records, specs), fields_as_text],
        "target": {"type": "table", "path": outputs("target").path},
        "state_dir": outputs.path,
    }
    target = migrate(spark, spec).sink.table
    fields = target.selectExpr(
        "record_id", "job_id", "explode(fields) AS (field_name, field_value)"
    )
    return fields.select("record_id", "field_name", "job_id", "field_value")


def migrate_all_jobs(
    spark: SparkSession, data_dir: str, out: str | None = None, resume: bool = True
) -> DataFrame:
    """Run every job that has a spec, each with its own source, mapping, filter, batch size and sync strategy.

    With ``resume``, jobs continue from the progress recorded in ``batch_ledger``. Returns one row per job, whose
    ``outcome`` is 'invalid' (spec failed validation), 'no_input', 'refused' (checkpoint inconsistent with the source),
    'completed' or 'completed_with_failures'.

    Inputs are skipped without parsing if their job cannot run or uses another source type. The ``left_out`` output
    counts them by job, table and reason, including for jobs without a spec; ``left_out_inputs`` is the total per job.
    """
    outputs = OutputFolder(spark, "all-jobs", out)
    validated = validate_specs(
        get_latest_specs(read_table(spark, data_dir, "job_specs"))
    ).drop("auth_token")
    unsupported_expr = (
        "IF(source_type = 'excel', 'Excel sources are not supported', NULL)"
    )
    validated = resolve_sync_strategies(validated, F.col("mappings.target_field"))
    specs = materialize(
        validated.withColumn(
            "problem", F.expr(f"coalesce(message, reason, {unsupported_expr})")
        ),
        "specs",
    )
    runnable_specs = specs.where("problem IS NULL")

    map_args = ", ".join(f"'{name}', {name}" for name in ("email", *PROFILE))
    initial_target = read_table(spark, data_dir, "target_employees").selectExpr(
        "job_id", f"map({map_args}) AS fields"
    )
    register_source("by_spec", _read_and_map)
    spec = JobSpec(
        job_id="all-jobs",
        name="Migrate all configured jobs",
        source={"type": "by_spec", "path": data_dir, "specs": runnable_specs},
        steps=[_require_keys],
        target={
            "type": "table",
            "path": outputs("target").path,
            "initial": initial_target,
            "strategies": runnable_specs,
            "carried": ("strategy", "record_id"),
        },
        batch_sizes=runnable_specs.select("job_id", "batch_size"),
        state_dir=outputs.path,
    )
    ledger_entries = join_lookup(
        read_table(spark, data_dir, "batch_ledger"), runnable_specs, ["job_id"], "semi"
    )
    JobState.of(spark, spec).adopt_ledger(ledger_entries)
    result, unread_counts = run_in_parallel(
        spark,
        lambda: migrate(spark, spec, resume=resume),
        lambda: outputs("left_out").commit(
            _count_unread_inputs(spark, data_dir, specs)
        ),
    )

    metrics = (
        "source_records",
        "rejected_inputs",
        "resume_offset",
        "batches",
        "success",
        "failed",
        "left_out_inputs",
    )
    unread_totals = unread_counts.groupBy("job_id").agg(
        F.sum("inputs").alias("left_out_inputs")
    )
    return (
        specs.join(result.summary, "job_id", "left")
        .join(unread_totals, "job_id", "left")
        .selectExpr(
            "job_id",
            "source_type",
            "strategy",
            """CASE WHEN problem IS NOT NULL THEN 'invalid' WHEN start IS NULL THEN 'no_input'
                WHEN start = 'refused' THEN 'refused' WHEN total_failed + rejected_inputs = 0 THEN 'completed'
                ELSE 'completed_with_failures' END AS outcome""",
            *[f"coalesce({name}, 0) AS {name}" for name in metrics],
            "coalesce(problem, error) AS message",
        )
    )


def _read_and_map(spark: SparkSession, settings: Mapping) -> Extract:
    """Read each job's records from the tables for its source type and apply its mapping, producing a map of strings.

    Each file, response or pull is one delivery, identified by ``input_id``; a full sync loads only the latest one.
    A job's rows from record tables are always included and sort first.
    """
    data_dir = settings["path"]
    specs = settings["specs"]

    def read_inputs(table_name: str) -> DataFrame:
        jobs = specs.where(
            F.col("source_type").isin(*SOURCE_TABLES[table_name])
        ).select("job_id")
        df = join_lookup(
            read_table(spark, data_dir, table_name), jobs, ["job_id"], "semi"
        )
        return (
            deduplicate_rows(df, DEDUPLICATION_KEYS[table_name])
            if table_name in DEDUPLICATION_KEYS
            else df
        )

    def union_and_map(*sources: Records) -> Records:
        return fields_as_text(
            map_by_spec(
                Records.union(*sources), specs, ["source_type", "strategy", "key_field"]
            )
        )

    def read_paged_pulls() -> Records:
        return _with_input_metadata(
            trace_pulls(
                read_inputs("api_pages").where(PAGED_CONDITION)
            ).records_and_failures(),
            "pull_id",
            "pull_index",
        )

    def read_other_json_sources() -> list[Records]:
        unpaged = locate_by_default(
            get_latest_rows(
                read_inputs("api_pages").where("paging = 'none'"),
                ["pull_id"],
                ["fetch_id"],
            )
        )
        return [
            _with_input_metadata(
                page_records(unpaged, ["job_id", "pull_id"]), "pull_id", "element_index"
            ),
            _with_table_metadata(
                Records.from_table(
                    read_inputs("product_rows"), ["job_id", "product_id"]
                ),
                2,
                "product_id",
            ),
            _with_table_metadata(
                Records.from_json(read_inputs("contact_records")), 3, "record_id"
            ),
        ]

    def read_and_map_text_sources() -> Records:
        employees = read_inputs("employee_rows").drop(
            "exported_at", "source_file", "source_line"
        )
        return union_and_map(
            _with_input_metadata(
                read_files(select_landed_files(read_inputs("csv_files")), strict=True),
                "file_id",
                "source_line",
            ),
            _with_table_metadata(
                Records.from_table(employees, ["job_id", "row_id"]), 1, "row_id"
            ),
        )

    # Tracing the pulls triggers its own Spark jobs, so plan the other sources concurrently.
    pulls, other_json, text_records = run_in_parallel(
        spark, read_paged_pulls, read_other_json_sources, read_and_map_text_sources
    )
    records = Records.union(text_records, union_and_map(pulls, *other_json))
    return Extract(
        records,
        ["input_id", "position"],
        True,
        latest_only="strategy = 'full' AND delivery",
    )


def _count_unread_inputs(
    spark: SparkSession, data_dir: str, specs: DataFrame
) -> DataFrame:
    """Count the ``inputs`` (files, responses or records) that no job reads, per job and table, with the ``reason``
    they are skipped."""
    input_dfs = []
    for table_name, source_types in SOURCE_TABLES.items():
        df = read_table(spark, data_dir, table_name)
        if table_name in DEDUPLICATION_KEYS:
            # Most rows belong to a job that reads them, so exclude those before deduplicating.
            consuming_jobs = (
                specs.where("problem IS NULL")
                .where(F.col("source_type").isin(*source_types))
                .select("job_id")
            )
            df = deduplicate_rows(
                join_lookup(df, consuming_jobs, ["job_id"], "anti"),
                DEDUPLICATION_KEYS[table_name],
            )
        input_dfs.append(
            df.select(
                "job_id",
                F.lit(table_name).alias("table"),
                string_array(source_types).alias("types"),
            )
        )
    counts = (
        reduce(DataFrame.union, input_dfs)
        .groupBy("job_id", "table", "types")
        .agg(F.count("*").alias("inputs"))
    )
    reason = """CASE WHEN strategy IS NULL THEN 'The job has no spec' WHEN problem IS NOT NULL THEN problem
                     WHEN NOT array_contains(types, source_type) THEN 'The job reads another type of source' END"""
    with_reason = counts.join(specs, "job_id", "left").selectExpr(
        "job_id", "table", "inputs", f"{reason} AS reason"
    )
    return with_reason.where("reason IS NOT NULL")


def _with_input_metadata(
    records: Records, input_id_col: str, position_col: str
) -> Records:
    """Add the common source metadata columns to records from files, responses or pulls."""
    return _select_common_columns(
        records,
        f"{input_id_col} AS input_id",
        f"{position_col} AS position",
        "true AS delivery",
    )


def _with_table_metadata(
    records: Records, table_number: int, row_id_col: str
) -> Records:
    """Add the common source metadata columns to records from a table."""
    if isinstance(records.fields.data_type, StructType):
        records = records.with_fields(records.fields.schemaless())
    input_id_expr = f"{_MIN_INPUT_ID + table_number}L AS input_id"
    return _select_common_columns(
        records, input_id_expr, f"{row_id_col} AS position", "false AS delivery"
    )


def _select_common_columns(records: Records, *metadata_exprs: str) -> Records:
    return Records(
        records.frame.selectExpr("job_id", *metadata_exprs, "fields", "stage", "error")
    )


def _require_keys(records: Records) -> Records:
    """Set ``record_id`` to the sync key and, for incremental syncs, reject records whose key is null or empty."""
    keyed = records.with_metadata(record_id=F.expr("fields[key_field]")).drop(
        "key_field"
    )
    return keyed.reject(
        F.when(
            F.expr("strategy != 'full' AND coalesce(record_id, '') = ''"),
            MISSING_KEY_ERROR,
        )
    )
