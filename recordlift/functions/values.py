"""Emptiness checks, canonical text conversion and JSON serialization for any Spark type, including VARIANT."""

from __future__ import annotations

from decimal import Decimal
from json import dumps

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from recordlift.functions.binding import let, let_sql
from recordlift.functions.json_values import STRING_TOKEN, preserve_doubles_sql

_FLOAT_TYPES = (DoubleType, FloatType)
_COMPLEX_TYPES = (ArrayType, MapType, StructType)
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Matches Spark output that may not be canonical: exponents, numbers too long for a double, a trailing
# ".0", uppercase hex escapes, and characters that sort differently in UTF-16 than by code point.
_NEEDS_NORMALIZATION = r"[0-9]E|[0-9.]{17}|\.0(?![0-9])|\\u00|[\x{E000}-\x{FFFF}]"
_JSON_TOKEN = rf'{STRING_TOKEN}|[-0-9][-0-9.E]*+|[^-"0-9]++'


def is_empty(value: Column, data_type: DataType) -> Column:
    """Return true for null, '', [] and {}, and false for everything else, such as 0, false, ' ' and [null]."""
    if isinstance(data_type, StringType):
        return F.equal_null(F.coalesce(value, F.lit("")), F.lit(""))
    if isinstance(data_type, (ArrayType, MapType)):
        return F.isnull(value) | (F.size(value) == 0)
    if isinstance(data_type, StructType) and not data_type.fields:
        return F.lit(True)
    if isinstance(data_type, VariantType):
        is_empty_sql = """CASE type WHEN 'STRING' THEN string(value) = '' WHEN 'ARRAY<VOID>' THEN string(value) = '[]'
                               ELSE type IS NULL OR type IN ('VOID', 'OBJECT<>') END"""
        return let(
            "value", value, let_sql("type", "schema_of_variant(value)", is_empty_sql)
        )
    return F.isnull(value)


def as_text(value: Column, data_type: DataType) -> Column:
    """Convert a value to canonical text, so equal values match regardless of their original formatting.

    Strings and nulls are unchanged. Integers keep all their digits; other numbers become the shortest
    decimal that round-trips to the same double, without an exponent or trailing ".0". Arrays and objects
    become compact JSON with sorted keys.
    """
    if isinstance(data_type, StringType):
        return value
    if isinstance(data_type, VariantType):
        return variant_as_text(value)
    if isinstance(data_type, FloatType):
        return as_text(value.cast("string").cast("double"), DoubleType())
    if isinstance(data_type, DoubleType):
        return let(
            "number", value, f"IF(number IS NULL, NULL, {_format_double_sql('number')})"
        )
    if isinstance(data_type, _COMPLEX_TYPES):
        json = F.to_json(
            make_json_safe(value, data_type, sort_keys=True), _JSON_OPTIONS
        )
        if _contains_type(data_type, (*_FLOAT_TYPES, MapType, VariantType)):
            return variant_as_text(
                let("json", json, f"parse_json({preserve_doubles_sql('json')})")
            )
        return lower_case_escapes(json)
    return value.cast("string")


def constant_as_text(value: object) -> str | None:
    """Convert a Python value, such as a spec default, to the canonical text format of ``as_text``."""
    if isinstance(value, (bool, int, float, list, dict)):
        return _constant_to_json(value)
    return None if value is None else str(value)


def variant_as_text(value: Column | str) -> Column:
    """Convert a parsed JSON value to the canonical text format of ``as_text``."""
    return F.get(variant_array_as_text(F.array(value)), 0)


def variant_array_as_text(values: Column | str) -> Column:
    """Apply ``variant_as_text`` to each array element. This is cheaper to plan than one call per value."""
    return F.call_function("transform", values, _variant_to_text_lambda())


def variant_map_as_text(members: Column | str) -> Column:
    """Apply ``variant_as_text`` to each map value."""
    return F.call_function(
        "transform_values", members, _variant_to_text_lambda("(key, value)")
    )


def to_json(value: Column, data_type: DataType) -> Column:
    """Serialize a struct, map or array as compact JSON. Nulls are kept; NaN and infinite values become null."""
    return F.to_json(make_json_safe(value, data_type), _JSON_OPTIONS)


def lower_case_escapes(json: Column | str) -> Column:
    """Lowercase the hex digits of Unicode escapes in JSON text. Spark writes them in uppercase."""
    return let("json", json, _lower_case_escapes_sql("json"))


def make_json_safe(
    value: Column, data_type: DataType, sort_keys: bool = False
) -> Column:
    """Recursively replace NaN and infinity, which JSON cannot represent, with null. Optionally sort struct fields."""
    if not _contains_type(
        data_type, (*_FLOAT_TYPES, StructType) if sort_keys else _FLOAT_TYPES
    ):
        return value
    if isinstance(data_type, ArrayType):
        return F.transform(
            value,
            lambda element: make_json_safe(element, data_type.elementType, sort_keys),
        )
    if isinstance(data_type, MapType):
        return F.transform_values(
            value,
            lambda _, member: make_json_safe(member, data_type.valueType, sort_keys),
        )
    if isinstance(data_type, StructType):
        fields = (
            sorted(data_type, key=lambda field: field.name) if sort_keys else data_type
        )
        members = [
            make_json_safe(value[f.name], f.dataType, sort_keys).alias(f.name)
            for f in fields
        ]
        return F.when(F.isnotnull(value), F.struct(*members))
    return F.when(F.abs(value) < float("inf"), value)


def _constant_to_json(value: object) -> str:
    if isinstance(value, dict):
        members = sorted(
            (str(key), _constant_to_json(member)) for key, member in value.items()
        )
        return (
            "{"
            + ",".join(f"{_constant_to_json(key)}:{member}" for key, member in members)
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_constant_to_json, value)) + "]"
    if isinstance(value, float):
        return format(Decimal(repr(value)), "f").removesuffix(".0")
    return dumps(value, ensure_ascii=False, default=str)


def _contains_type(data_type: DataType, target_types: tuple[type, ...]) -> bool:
    if isinstance(data_type, target_types):
        return True
    if isinstance(data_type, StructType):
        return any(_contains_type(field.dataType, target_types) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _contains_type(data_type.elementType, target_types)
    return isinstance(data_type, MapType) and _contains_type(
        data_type.valueType, target_types
    )


def _variant_to_text_lambda(parameters: str = "value") -> Column:
    normalized = let_sql(
        "json",
        _normalize_numbers_sql(_sort_keys_sql("text")),
        _lower_case_escapes_sql("json"),
    )
    canonical_text = let_sql(
        "text",
        "string(value)",
        f"IF(text RLIKE r'{_NEEDS_NORMALIZATION}', {normalized}, text)",
    )
    is_simple_type = "schema_of_variant(value) IN ('STRING', 'BIGINT', 'BOOLEAN')"
    return F.expr(
        f"{parameters} -> IF({is_simple_type}, string(value), {canonical_text})"
    )


def _format_double_sql(number: str) -> str:
    # Before Java 19, casting to string doesn't always give the shortest form (2e23 becomes 1.9999999999999998E23),
    # so format with Jackson, which ships with Spark. Jackson prints at least two digits, which is one too many
    # for some of the smallest subnormal doubles (4.9E-324).
    one_digit = f"format_string('%.0E', {number})"
    shortest = f"""IF(abs({number}) < 1e-321 AND double({one_digit}) = {number}, {one_digit},
                      java_method('com.fasterxml.jackson.core.io.NumberOutput', 'toString', {number}, true))"""
    parts = """named_struct('digits', rtrim('0', translate(substring_index(printed, 'E', 1), '-.', '')),
                            'point', int(substring_index(printed, 'E', -1)) + 1)"""
    fixed_point = """CASE WHEN part.point <= 0 THEN concat('0.', repeat('0', -part.point), part.digits)
                          WHEN part.point >= length(part.digits) THEN rpad(part.digits, part.point, '0')
                          ELSE overlay(part.digits, '.', part.point + 1, 0) END"""
    text = f"""IF(contains(printed, 'E'),
                  concat(IF(startswith(printed, '-'), '-', ''), {let_sql("part", parts, fixed_point)}),
                  replace(regexp_replace(printed, r'\\.0$', ''), 'Infinity', 'inf'))"""
    return let_sql("printed", shortest, text)


def _normalize_numbers_sql(json: str) -> str:
    token = f"""IF(token RLIKE '^[-0-9]' AND try_cast(token AS bigint) IS NULL,
                   {_format_double_sql("double(token)")}, token)"""
    return f"array_join(transform(regexp_extract_all({json}, r'{_JSON_TOKEN}', 0), token -> {token}), '')"


def _sort_keys_sql(json: str) -> str:
    # VARIANT sorts keys by UTF-16 code unit. Prefix non-BMP characters with U+FFFF to get code point order.
    prefixed = rf"regexp_replace({json}, r'[\x{{FFFF}}-\x{{10FFFF}}]', '\uFFFF$0')"
    sorted_json = rf"regexp_replace(string(parse_json({preserve_doubles_sql(prefixed)})), r'\x{{FFFF}}(.)', '$1')"
    return rf"IF({json} RLIKE r'[\x{{E000}}-\x{{FFFF}}]', {sorted_json}, {json})"


def _lower_case_escapes_sql(json: str) -> str:
    tokens = rf"regexp_extract_all({json}, r'\\u.{{4}}|\\.|[^\\]++', 0)"
    lowercased = rf"array_join(transform({tokens}, piece -> IF(startswith(piece, r'\u'), lower(piece), piece)), '')"
    return rf"IF({json} RLIKE r'\\u00', {lowercased}, {json})"
