"""Operations on a table of job specs, so one Spark job can validate or run many differently configured jobs.

Specs are never collected to the driver: they are joined to the records and their settings are evaluated per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlift.functions.values import is_empty
from recordlift.operators.batching import DEFAULT_BATCH_SIZE
from recordlift.operators.keyed import get_latest_rows, join_lookup
from recordlift.operators.records import Records
from recordlift.operators.transforms import MISSING_FIELD, build_unmapped_error
from recordlift.sinks.pacing import DEFAULT_RATE_LIMIT
from recordlift.sources.paging import REQUIRED_PAGING_SETTINGS

SOURCE_TYPES = ("csv", "tsv", "excel", "table", "restapi", "rest_api")

_USABLE_MAPPINGS = "filter(mappings, mapping -> mapping.source_field IS NOT NULL AND mapping.target_field IS NOT NULL)"

# Validation rules in evaluation order: (column, required condition, error message). The messages are constants so
# they cannot leak an auth token.
_CHECKS = [
    ("job_id", "job_id != ''", "job.id cannot be empty"),
    ("job_name", "job_name != ''", "job.name cannot be empty"),
    ("mappings", "array_size(mappings) > 0", "At least one field mapping is required"),
    (
        "source_type",
        f"source_type IN {SOURCE_TYPES}",
        f"Source type must be one of {', '.join(SOURCE_TYPES)}",
    ),
    ("source_location", "source_location != ''", "Source path or URL cannot be empty"),
    *[
        ("pagination", f"pagination IS NULL OR ({condition})", message)
        for condition, message in [
            (
                "pagination.response_path != ''",
                "Pagination response_path cannot be empty",
            ),
            (
                "pagination.limit_param IS NOT NULL",
                "limit_param required for pagination",
            ),
            (
                f"pagination.kind IN {tuple(REQUIRED_PAGING_SETTINGS)}",
                "Pagination type must be offset, page or cursor",
            ),
            *[
                (
                    f"pagination.kind != '{kind}' OR pagination.{name} IS NOT NULL",
                    f"{name} required for {kind} pagination",
                )
                for kind, names in REQUIRED_PAGING_SETTINGS.items()
                for name in names
            ],
        ]
    ],
    ("target_app", "target_app != ''", "Target app cannot be empty"),
    ("target_entity", "target_entity != ''", "Target entity cannot be empty"),
    ("auth_token", "auth_token IS NOT NULL", "Access token is required"),
    ("batch_size", "coalesce(batch_size >= 1, true)", "Batch size must be > 0"),
    (
        "key_field",
        "key_field IS NOT NULL OR NOT sync_mode <=> 'incremental'",
        "Incremental sync requires key_field",
    ),
]


def validate_specs(specs: DataFrame) -> DataFrame:
    """Add ``failed_check`` and ``message`` for each spec's first failed check; both are null for a valid spec."""
    cases = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN named_struct('failed_check', '{column}', 'message', '{message}')"
        for column, condition, message in _CHECKS
    )
    return (
        specs.selectExpr("*", f"CASE {cases} END AS _failure")
        .select("*", "_failure.*")
        .drop("_failure")
    )


def get_latest_specs(specs: DataFrame, *columns: str) -> DataFrame:
    """Return the latest spec for each job, selecting only ``job_id`` and ``columns`` if any are given."""
    selected = specs.select("job_id", "spec_id", *columns) if columns else specs
    return get_latest_rows(
        selected.where("job_id IS NOT NULL"), ["job_id"], ["spec_id"]
    ).drop("spec_id")


def get_load_limits(specs: DataFrame, *columns: str) -> DataFrame:
    """Return each job's ``batch_size``, ``rate_limit`` and ``columns``, defaulting limits that are null or below 1."""
    return get_latest_specs(specs, "batch_size", "rate_limit", *columns).selectExpr(
        "job_id",
        f"IF(batch_size >= 1, batch_size, {DEFAULT_BATCH_SIZE}) AS batch_size",
        f"IF(rate_limit >= 1, rate_limit, {DEFAULT_RATE_LIMIT}) AS rate_limit",
        *columns,
    )


def filter_specs_with_mappings(specs: DataFrame) -> DataFrame:
    """Return the specs that have at least one mapping with both a source and a target field."""
    return specs.where(f"array_size({_USABLE_MAPPINGS}) > 0")


def resolve_sync_strategies(specs: DataFrame, key_fields: Column) -> DataFrame:
    """Add the ``strategy`` column expected by ``sync_per_job`` to each current spec. An incremental sync whose
    ``key_field`` is not in ``key_fields`` is marked 'refused', with a ``reason``."""
    is_incremental = F.expr("sync_mode <=> 'incremental'")
    key_error = F.when(
        F.isnull("key_field"), "Incremental sync requires key_field"
    ).when(
        ~F.coalesce(F.array_contains(key_fields, F.col("key_field")), F.lit(False)),
        F.format_string("The records have no key field '%s'", "key_field"),
    )
    strategy = """CASE WHEN NOT sync_mode <=> 'incremental' THEN 'full' WHEN reason IS NOT NULL THEN 'refused'
                       WHEN on_conflict IN ('update', 'error') THEN on_conflict ELSE 'skip' END AS strategy"""
    return specs.withColumn("reason", F.when(is_incremental, key_error)).selectExpr(
        "*", strategy
    )


def validate_headers(files: DataFrame, specs: DataFrame) -> DataFrame:
    """Validate each file's ``header`` against its job's ``mappings``, dropping files whose job has no spec.

    Adds the sorted arrays ``missing_required``, ``missing_optional``, ``unmapped`` and ``repeated``, plus ``can_load``.
    """
    required = "filter(mappings, mapping -> mapping.required AND mapping.default_value IS NULL)"
    sources = specs.selectExpr(
        "job_id",
        "coalesce(array_compact(mappings.source_field), array()) AS mapped",
        f"coalesce(array_compact({required}.source_field), array()) AS required",
    )
    return join_lookup(
        files.withColumn("names", F.sort_array("header")), sources, ["job_id"], "inner"
    ).selectExpr(
        *files.columns,
        "sort_array(array_except(required, names)) AS missing_required",
        "sort_array(array_except(mapped, concat(names, required))) AS missing_optional",
        "array_except(names, mapped) AS unmapped",
        "array_distinct(filter(names, (name, at) -> name = get(names, at - 1))) AS repeated",
        "size(missing_required) = 0 AS can_load",
    )


def map_by_spec(
    records: Records, specs: DataFrame, passthrough_cols: Sequence[str] = ()
) -> Records:
    """Apply each job's field mappings, policies and filter from ``specs`` to its schemaless records.

    Follows the same rules as ``FieldMapper`` and ``FieldFilter``. Fields reported by the 'warn' policy are listed in
    the ``unmapped`` metadata column, and the spec columns in ``passthrough_cols`` are also added as metadata. Mappings
    without a source or target are ignored. Records are rejected if their job has no spec or no mappings.
    """
    joined = join_lookup(
        records.frame, _build_mapping_plans(specs, passthrough_cols), ["job_id"]
    )
    unmapped = """IF(_plan.unmapped_fields IN ('warn', 'error'),
                     sort_array(array_except(map_keys(fields), _plan.sources)), NULL)"""
    missing_field = (
        "get(filter(_plan.required, source -> NOT map_contains_key(fields, source)), 0)"
    )
    error = F.coalesce(
        F.expr(
            "IF(array_size(_plan.sources) > 0, NULL, 'The job has no spec with a field mapping')"
        ),
        F.when(
            F.expr("_plan.unmapped_fields = 'error'"),
            build_unmapped_error(F.col("unmapped")),
        ),
        F.expr(f"concat('{MISSING_FIELD}', {missing_field})"),
    )

    value_type = records.fields.data_type.valueType

    def resolve_value(mapping: Column) -> Column:
        value = F.try_element_at("fields", mapping["source_field"])
        default = mapping["default_value"]
        return F.when(
            F.isnotnull(default) & is_empty(value, value_type), default.cast(value_type)
        ).otherwise(value)

    fields = F.map_from_arrays(
        "_plan.outputs.target_field", F.transform("_plan.outputs", resolve_value)
    )
    validated = (
        Records(joined.withColumn("unmapped", F.expr(unmapped))).reject(error).frame
    )
    mapped = validated.withColumns(
        {
            "fields": F.when(F.isnull("stage"), fields),
            "unmapped": F.expr("IF(_plan.unmapped_fields = 'warn', unmapped, NULL)"),
        }
    )
    return Records(mapped.drop("_plan"))


def _build_mapping_plans(
    specs: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Precompute the record-independent parts of the field mappings once per job."""
    is_last_for_target = "NOT array_contains(slice(usable.target_field, at + 2, size(usable)), mapping.target_field)"
    is_listed = "coalesce(array_contains(filter_fields, mapping.target_field), false)"
    passes_filter = f"CASE filter_mode WHEN 'keep' THEN {is_listed} WHEN 'remove' THEN NOT {is_listed} ELSE true END"
    plan = f"""named_struct(
        'unmapped_fields', unmapped_fields,
        'sources', usable.source_field,
        'required', filter(usable, mapping -> mapping.required AND mapping.default_value IS NULL).source_field,
        'outputs', filter(usable, (mapping, at) -> {is_last_for_target} AND {passes_filter})) AS _plan"""
    return specs.withColumn("usable", F.expr(_USABLE_MAPPINGS)).selectExpr(
        "job_id", *passthrough_cols, plan
    )
