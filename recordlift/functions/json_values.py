"""Strict JSON parsing into VARIANT, and typed accessors for the parsed values.

A missing member is SQL NULL, while a member holding JSON null is a VARIANT null. Field mapping depends on
that difference: only a missing field fails a ``required`` check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlift.functions.binding import with_materialized_column, let, let_sql
from recordlift.session import configure

OBJECT_TYPE = "map<string,variant>"
ARRAY_TYPE = "array<variant>"
OBJECT_ARRAY_TYPE = f"array<{OBJECT_TYPE}>"

JSON_TYPES = ("array", "boolean", "null", "number", "object", "string")

STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'

LIMIT_ERROR_PREFIX = "JSON beyond the parser's limits: "

# Limits of Spark's JSON parser: string, key and number length in characters, nesting depth, and total size in bytes.
MAX_STRING_LENGTH = 20_000_000
MAX_KEY_LENGTH = 50_000
MAX_NUMBER_LENGTH = 1_000
MAX_NESTING_DEPTH = 999
MAX_VALUE_BYTES = 128 << 20

_NUMBER = r"[-0-9][-+.0-9eE]*+"
_LOSSY_NUMBER = r"(?:-0|-?[0-9]{16,}+)\.0++(?![0-9eE])"
_UP_TO_LOSSY_NUMBER = (
    rf'\G(?:[^-"0-9]++|{STRING_TOKEN}|(?!{_LOSSY_NUMBER}){_NUMBER})*+{_LOSSY_NUMBER}'
)
_TOKEN = rf"{STRING_TOKEN}(?:\s*+:)?|{_NUMBER}|[\[\]{{}}]"
# Pre-filter for text that may contain a number that would be misparsed or would overflow a double.
_EDGE_CASE_NUMBER = r"[0-9](?:\.0(?<=-0\.0|[0-9]{16}\.0)|[eE]\+?[0-9]{3}|[0-9]{199})"


def preserve_doubles_sql(text: str) -> str:
    """Build SQL that appends an exponent to -0.0 and to long numbers with a zero fraction in JSON text.

    Without an exponent Spark parses them as decimals, which drops the sign of -0.0 and gives the long numbers more
    precision than a double.
    """
    return f"regexp_replace({text}, r'{_UP_TO_LOSSY_NUMBER}', '$0e0')"


def with_parsed_json(
    df: DataFrame, json_col: str, output_col: str, target_type: str = "variant"
) -> DataFrame:
    """Parse ``json_col`` into ``output_col``, requiring exactly one JSON value (RFC 8259).

    The result is null for any other text, for a value that is not of ``target_type``, and where ``limit_error_sql``
    reports an error.
    """
    # Spark's parser stops after the first value and ignores trailing content. Parsing "[text,hash]" and finding
    # the hash as the second element proves that the text was exactly one value.
    checked_sql = f"IF({_has_double_overflow_sql(json_col)}, NULL, {preserve_doubles_sql(json_col)})"
    prepared_sql = (
        f"IF({json_col} RLIKE r'{_EDGE_CASE_NUMBER}', {checked_sql}, {json_col})"
    )
    pair_sql = f"try_parse_json(concat('[', {prepared_sql}, ',', string(xxhash64({json_col})), ']')) AS _pair"
    value_sql = f"""IF(try_variant_get(_pair, '$[1]', 'bigint') = xxhash64({json_col}),
                   try_variant_get(_pair, '$[0]', '{target_type}'), NULL)"""
    configure(df.sparkSession)
    return with_materialized_column(
        df.selectExpr("*", pair_sql), output_col, F.expr(value_sql)
    ).drop("_pair")


def limit_error_sql(text: str) -> str:
    """Build SQL for an error message naming the parser limit that the JSON text exceeds, or null if there is none.
    Intended for text that failed to parse."""
    depth_delta = "CASE WHEN token IN ('[', '{') THEN 1 WHEN token IN (']', '}') THEN -1 ELSE 0 END"
    depth = f"aggregate(tokens, 0, (depth, token) -> IF(depth > {MAX_NESTING_DEPTH}, depth, depth + {depth_delta}))"
    limits = {
        f"a string of over {MAX_STRING_LENGTH:,} characters": (
            f"exists(tokens, token -> length(token) - 2 > {MAX_STRING_LENGTH})"
        ),
        f"a key of over {MAX_KEY_LENGTH:,} characters": (
            f"exists(tokens, token -> endswith(token, ':') AND length(token) - 3 > {MAX_KEY_LENGTH})"
        ),
        f"a number of over {MAX_NUMBER_LENGTH:,} characters": (
            f"""exists(tokens, token -> NOT startswith(token, '"') AND length(token) > {MAX_NUMBER_LENGTH})"""
        ),
        "a number too large for a double": _has_double_overflow_sql(text),
        f"over {MAX_NESTING_DEPTH} levels of nesting": f"{depth} > {MAX_NESTING_DEPTH}",
        f"over {MAX_VALUE_BYTES >> 20} MB in all": f"octet_length({text}) > {MAX_VALUE_BYTES}",
    }
    cases = " ".join(
        f'WHEN {condition} THEN "{LIMIT_ERROR_PREFIX}{limit}"'
        for limit, condition in limits.items()
    )
    may_exceed_limit = f"octet_length({text}) > {MAX_NUMBER_LENGTH} OR {text} RLIKE r'{_EDGE_CASE_NUMBER}'"
    tokens = f"regexp_extract_all({text}, r'{_TOKEN}', 0)"
    return f"IF({may_exceed_limit}, {let_sql('tokens', tokens, f'CASE {cases} END')}, NULL)"


def find_limit_violations(df: DataFrame, json_col: str) -> DataFrame:
    """Return the rows where ``json_col`` exceeds a parser limit, replacing that column with ``error``."""
    candidates = with_materialized_column(
        df, "error", F.expr(limit_error_sql(json_col))
    ).where("error IS NOT NULL")
    return (
        with_parsed_json(candidates, json_col, "_value")
        .where("_value IS NULL")
        .drop(json_col, "_value")
    )


def with_parsed_object(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Parse the JSON object in ``json_col`` into the map column ``output_col``, which is null for any other input."""
    return with_parsed_json(df, json_col, output_col, OBJECT_TYPE)


def get_member(members: Column | str, key: str) -> Column:
    """Return the value for an exact key match, or null if the key is missing."""
    return F.try_element_at(members, F.lit(key))


def as_object(value: Column | str) -> Column:
    """Return a JSON object as a map, or null for any other value."""
    return F.try_variant_get(value, "$", OBJECT_TYPE)


def as_array(value: Column | str) -> Column:
    """Return the elements of a JSON array, or null for any other value."""
    return F.try_variant_get(value, "$", ARRAY_TYPE)


def as_string(value: Column | str) -> Column:
    """Return the content of a JSON string, or null for any other value, including numbers."""
    return _cast_if_type(value, "STRING")


def as_integer(value: Column | str) -> Column:
    """Return a JSON number as a bigint if it fits and has no fraction or exponent, otherwise null."""
    return _cast_if_type(value, "BIGINT")


def as_count(value: Column | str) -> Column:
    """Return a non-negative JSON integer, or null for any other value."""
    return let("number", as_integer(value), "IF(number >= 0, number, NULL)")


def json_type_of(value: Column | str) -> Column:
    """Return 'null', 'boolean', 'number', 'string', 'array' or 'object', or SQL NULL for a missing value."""
    json_type_sql = """CASE type WHEN 'VOI' THEN 'null' WHEN 'BOO' THEN 'boolean' WHEN 'STR' THEN 'string'
                        WHEN 'ARR' THEN 'array' WHEN 'OBJ' THEN 'object' ELSE IF(type IS NULL, NULL, 'number') END"""
    return let("type", F.substring(F.schema_of_variant(value), 1, 3), json_type_sql)


def get_value_at_path(root: Column | str, dotted_path: Column | str) -> Column:
    """Return the value at a dot-separated path of object keys. The path may vary per row."""
    lookup_lambda = F.expr(
        f"(value, key) -> try_variant_get(value, '$', '{OBJECT_TYPE}')[key]"
    )
    return F.call_function(
        "aggregate", F.split(dotted_path, r"\."), root, lookup_lambda
    )


def _has_double_overflow_sql(text: str) -> str:
    """SQL for whether a JSON text has a number, outside its strings, that is too large for a double."""
    numbers = f"array_remove(regexp_extract_all({text}, r'{STRING_TOKEN}|({_NUMBER})', 1), '')"
    return f"arrays_overlap(try_cast({numbers} AS array<double>), array(double('Infinity'), double('-Infinity')))"


def _cast_if_type(value: Column | str, type_name: str) -> Column:
    return F.when(
        F.equal_null(F.schema_of_variant(value), F.lit(type_name)),
        F.try_variant_get(value, "$", type_name),
    )
