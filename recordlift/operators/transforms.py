"""Record transformers: field mapping, filtering, validation, and transformer chains.

A transformer is any function from ``Records`` to ``Records``. The built-in ones only add projections, so a whole
chain runs inside the stage that reads the source.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, VariantType

from recordlift.errors import require
from recordlift.functions.json_values import as_string, with_parsed_object
from recordlift.functions.values import (
    as_text,
    constant_as_text,
    variant_map_as_text,
    variant_array_as_text,
)
from recordlift.operators.records import Records, Transformer, Value, string_array
from recordlift.operators.sync import MISSING_KEY_ERROR
from recordlift.registry import Registry

# Error message prefixes for rejected records.
MISSING_FIELD = "Missing required field: "
TRANSFORM_FAILED = "Transformation failed: "
UNMAPPED_FIELDS = "Transformation failed: Unmapped source fields: "


@dataclass(frozen=True)
class FieldMap:
    """Copy field ``source`` to ``target``.

    ``required`` rejects a record only if the field is missing, not if it is null or empty. A ``default`` replaces
    missing and empty values, so a mapping with a default never fails. With ``path``, ``source`` is a dot-separated
    path to a nested field; otherwise dots are part of the field name.
    """

    source: str
    target: str
    required: bool = False
    default: str | None = None
    path: bool = False

    @property
    def keys(self) -> list[str]:
        return self.source.split(".") if self.path else [self.source]

    def holder(self, fields: Value) -> Value:
        """Return the source field's parent: the record itself or a nested object."""
        return reduce(Value.get, self.keys[:-1], fields)

    def value(self, fields: Value) -> Value:
        return self.holder(fields).get(self.keys[-1])


@dataclass(frozen=True)
class FieldMapper:
    """Replace each record's fields with the mapped fields. If mappings share a target, the last takes precedence.

    ``unmapped_fields`` sets the policy for the other source fields: 'ignore' drops them, 'warn' also lists them
    in the metadata column ``unmapped``, and 'error' rejects the record before any required-field check. If the records
    have a metadata column ``defaulted``, it is set where a default was used.
    """

    mappings: Sequence[FieldMap]
    unmapped_fields: str = "ignore"

    def __post_init__(self) -> None:
        require(self.mappings, "At least one field mapping is required")
        require(
            self.unmapped_fields in ("ignore", "warn", "error"),
            "unmapped_fields must be ignore, warn or error",
        )

    @classmethod
    def from_settings(cls, settings: Mapping) -> FieldMapper:
        # Both policies quarantine the record and let the job continue.
        policy = settings.get("missing_required") or "error"
        require(
            policy in ("error", "skip_record"),
            "missing_required must be error or skip_record",
        )
        mappings = []
        for item in settings.get("fields") or []:
            source = item.get("source")
            target = item.get("target")
            default = item.get("default")
            require(
                source is not None and target is not None,
                "Each field mapping needs a source and a target",
            )
            default = constant_as_text(default)
            mappings.append(
                FieldMap(
                    source,
                    target,
                    bool(item.get("required")),
                    default,
                    bool(item.get("path")),
                )
            )
        return cls(mappings, settings.get("unmapped_fields") or "ignore")

    def __call__(self, records: Records) -> Records:
        fields = records.fields
        effective_mappings = {
            mapping.target: mapping for mapping in self.mappings
        }.values()
        errors = [
            F.when(
                ~mapping.holder(fields).has(mapping.keys[-1]),
                MISSING_FIELD + mapping.source,
            )
            for mapping in self.mappings
            if mapping.required and mapping.default is None
        ]
        if self.unmapped_fields != "ignore":
            unmapped = F.array_except(
                fields.names(),
                string_array([mapping.keys[0] for mapping in self.mappings]),
            )
            if self.unmapped_fields == "warn":
                records = records.with_metadata(unmapped=unmapped)
            else:
                errors.insert(0, build_unmapped_error(unmapped))
        if "defaulted" in records.metadata:
            default_flags = [
                mapping.value(fields).is_empty()
                for mapping in effective_mappings
                if mapping.default is not None
            ]
            records = records.with_metadata(
                defaulted=reduce(or_, default_flags, F.col("defaulted"))
            )
        if errors:
            records = records.reject(F.coalesce(*errors))
        names = [mapping.target for mapping in effective_mappings]
        values = [self._target(mapping, fields) for mapping in effective_mappings]
        if len({name.lower() for name in names}) == len(names):
            return records.with_fields(
                F.struct(*[value.alias(name) for name, value in zip(names, values)])
            )
        # Spark resolves struct fields case-insensitively, so fall back to a map, whose keys are case-sensitive.
        positional_records = records.with_fields(
            F.struct(
                *[value.alias(f"{index:09d}") for index, value in enumerate(values)]
            )
        )
        return positional_records.with_fields(
            F.map_from_arrays(
                string_array(names),
                F.map_values(positional_records.fields.schemaless()),
            )
        )

    @staticmethod
    def _target(mapping: FieldMap, fields: Value) -> Column:
        value = mapping.value(fields)
        return (
            value.column
            if mapping.default is None
            else value.or_default(mapping.default)
        )


@dataclass(frozen=True)
class FieldFilter:
    """Keep only the listed fields, or remove them. Fields missing from a record are ignored."""

    mode: str
    names: Sequence[str]

    def __post_init__(self) -> None:
        require(
            self.mode in ("keep", "remove"),
            "A field filter's mode must be keep or remove",
        )

    @classmethod
    def from_settings(cls, settings: Mapping) -> FieldFilter:
        return cls(settings.get("mode"), settings.get("fields") or [])

    def __call__(self, records: Records) -> Records:
        filter_fields = (
            records.fields.keep if self.mode == "keep" else records.fields.remove
        )
        return records.with_fields(filter_fields(self.names).column)


@dataclass(frozen=True)
class FieldCheck:
    """Reject a record unless ``field`` is a string containing a match for the regular expression ``pattern``."""

    field: str
    pattern: str
    reason: str

    @classmethod
    def from_settings(cls, settings: Mapping) -> FieldCheck:
        require(
            settings.get("field") and settings.get("pattern"),
            "A field check needs a field and a pattern",
        )
        return cls(
            settings["field"], settings["pattern"], settings.get("reason") or "no match"
        )

    def __call__(self, records: Records) -> Records:
        value = records.fields.get(self.field)
        text = (
            as_string(value.column)
            if isinstance(value.data_type, VariantType)
            else value.text()
        )
        matches = F.coalesce(text.rlike(self.pattern), F.lit(False))
        return records.reject(
            F.when(~matches, format_invalid_value_error(self.field, self.reason))
        )


@dataclass(frozen=True)
class KeyCheck:
    """Reject a record whose ``field`` is null or '', since an incremental sync could never match it."""

    field: str

    def __call__(self, records: Records) -> Records:
        key = Value(records.fields.get(self.field).text(), StringType())
        return records.reject(F.when(key.is_empty(), MISSING_KEY_ERROR))


def fields_as_text(records: Records) -> Records:
    """Convert every field to a string, for targets that accept only strings."""
    fields = records.fields
    if isinstance(fields.data_type, MapType):
        value_type = fields.data_type.valueType
        if isinstance(value_type, VariantType):
            return records.with_fields(variant_map_as_text(fields.column))
        return records.with_fields(
            F.transform_values(
                fields.column, lambda _, value: as_text(value, value_type)
            )
        )

    variant_names = [
        field.name
        for field in fields.data_type
        if isinstance(field.dataType, VariantType)
    ]
    df = records.frame
    if variant_names:
        df = df.withColumn(
            "_texts",
            variant_array_as_text(
                F.array(*[fields.get(name).column for name in variant_names])
            ),
        )
    string_columns = [
        (
            F.get("_texts", variant_names.index(name))
            if name in variant_names
            else fields.get(name).text()
        ).alias(name)
        for name in fields.data_type.names
    ]
    return Records(df.withColumn("fields", F.struct(*string_columns)).drop("_texts"))


def per_record(function: Callable[[dict], dict]) -> Transformer:
    """Wrap a Python function as a transformer. ``function`` takes a record's fields and returns new ones, or raises
    ``ValueError`` to reject the record. It runs in Python workers, so prefer column expressions where possible.
    """

    def transform_record(record_json: str | None) -> tuple[str | None, str | None]:
        try:
            return (
                record_json
                and json.dumps(
                    dict(function(json.loads(record_json))), allow_nan=False
                ),
                None,
            )
        except ValueError as error:
            return None, f"{TRANSFORM_FAILED}{error}"

    def transform_batch(json_strings: pa.Array) -> pa.Array:
        result_type = pa.struct({"fields": pa.string(), "error": pa.string()})
        return pa.array(map(transform_record, json_strings.to_pylist()), result_type)

    def transform(records: Records) -> Records:
        udf = F.arrow_udf(
            transform_batch, "fields string, error string"
        ).asNondeterministic()
        result_df = records.frame.withColumn(
            "_result", udf(F.when(F.isnull("stage"), records.fields.json()))
        )
        parsed_records = Records(
            with_parsed_object(result_df.drop("fields"), "_result.fields", "fields")
        )
        return parsed_records.reject(F.col("_result.error")).drop("_result")

    return transform


def apply_chain(
    records: Records,
    transformers: Sequence[Transformer],
    step_column: str | None = None,
) -> Records:
    """Apply transformers in order. ``step_column`` stores the 1-based index of the step that rejected a record."""
    if step_column:
        records = records.with_metadata(
            **{step_column: F.expr("IF(stage IS NULL, NULL, 0)")}
        )
    for step_number, transformer in enumerate(transformers, start=1):
        records = transformer(records)
        if step_column:
            failed_step = F.expr(
                f"coalesce({step_column}, IF(stage IS NULL, NULL, {step_number}))"
            )
            records = records.with_metadata(**{step_column: failed_step})
    return records


def format_invalid_value_error(field: str, reason: str) -> str:
    return f"Invalid field value for '{field}': {reason}"


def build_unmapped_error(unmapped: Column) -> Column:
    """Build the error message for a sorted array of unmapped field names, or null if the array is empty."""
    return F.when(
        F.size(unmapped) > 0,
        F.concat(F.lit(UNMAPPED_FIELDS), F.array_join(unmapped, ", ")),
    )


def summarize_unmapped_warnings(records: Records, id_column: str) -> DataFrame:
    """Return the record count and first row ID per job and field dropped under the 'warn' policy."""
    unmapped_df = records.frame.select(
        "job_id", id_column, F.explode("unmapped").alias("field_name")
    )
    return unmapped_df.groupBy("job_id", "field_name").agg(
        F.count("*").alias("record_count"), F.min(id_column).alias(f"first_{id_column}")
    )


TRANSFORMERS: Registry[Transformer] = Registry(
    "Transformer",
    {
        "field_mapper": FieldMapper.from_settings,
        "field_filter": FieldFilter.from_settings,
        "field_check": FieldCheck.from_settings,
        "as_text": lambda _settings: fields_as_text,
    },
)


def register_transformer(name: str, transformer: Transformer) -> None:
    """Register a transformer for job specs as ``{"type": name}``. If it has settings, use ``TRANSFORMERS.register``."""
    TRANSFORMERS.register(name, lambda _settings: transformer)


def build_chain(steps: Sequence[Mapping | Transformer]) -> list[Transformer]:
    """Build a transformer chain from ordered steps, each a transformer or a settings mapping with a ``type``."""
    return [
        step if callable(step) else TRANSFORMERS.create(step.get("type"), step)
        for step in steps
    ]
