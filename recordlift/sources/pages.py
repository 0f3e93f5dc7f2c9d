"""Extract records from stored API responses.

A page is a row with ``http_status`` and ``body``. Locating its record array adds ``elements``, which holds a map for
each object and null for any other element, and ``error``, which explains why a bad page has no array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlift.functions.binding import with_materialized_column, let, let_sql
from recordlift.functions.json_values import (
    OBJECT_TYPE,
    OBJECT_ARRAY_TYPE,
    limit_error_sql,
    get_value_at_path,
    with_parsed_json,
)
from recordlift.functions.values import variant_as_text
from recordlift.operators.keyed import join_lookup
from recordlift.operators.records import EMPTY_INPUT, REJECTED_INPUT, Records
from recordlift.storage import materialize

# Columns that identify the request a page was fetched for.
REQUEST_KEY = ("pull_id", "req_offset", "req_page", "req_cursor")

# JSON paths to try for the record array when no path is configured, in order of preference.
DEFAULT_ARRAY_PATHS = {
    "root": "$",
    "data": "$.data",
    "results": "$.results",
    "items": "$.items",
}

_PAGE_ERROR_SQL = """CASE WHEN http_status IS NULL THEN 'HTTP request failed'
                    WHEN http_status NOT BETWEEN 200 AND 299 THEN concat('HTTP error: ', string(http_status))
                    WHEN root IS NULL THEN coalesce(_exceeded, 'Failed to parse JSON response') END"""


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Replace ``body`` with its parsed value, ``root``; null unless the request succeeded and the body is JSON."""
    masked_df = pages_df.withColumn(
        "body", F.expr("IF(http_status BETWEEN 200 AND 299, body, NULL)")
    )
    limit_error = F.expr(f"IF(root IS NULL, {limit_error_sql('body')}, NULL)")
    return (
        with_parsed_json(masked_df, "body", "root")
        .withColumn("_exceeded", limit_error)
        .drop("body")
    )


def locate_by_path(pages_df: DataFrame, members: bool = True) -> DataFrame:
    """Extract the array at each page's ``response_path`` (dot-separated object keys; null or '' for the root).

    If ``members`` is false, the objects are not unpacked and ``elements`` can only be used to count them.
    """
    array_type = OBJECT_ARRAY_TYPE if members else "array<struct<_ variant>>"
    step_sql = let_sql(
        "members",
        f"try_variant_get(at.value, '$', '{OBJECT_TYPE}')",
        """named_struct('value', members[key], 'error', coalesce(at.error, CASE
               WHEN members IS NULL THEN concat("Cannot navigate path '", key, "' - not an object")
               WHEN members[key] IS NULL THEN concat("Path component '", key, "' not found in response") END))""",
    )
    keys_sql = r"IF(response_path != '', split(response_path, r'\.'), array())"
    finish_sql = f"named_struct('elements', try_variant_get(at.value, '$', '{array_type}'), 'error', at.error)"
    traversal_sql = f"aggregate({keys_sql}, named_struct('value', root, 'error', string(NULL)), (at, key) -> {step_sql}, at -> {finish_sql})"
    array_error_sql = """CASE WHEN _found.elements IS NOT NULL THEN NULL
                       WHEN response_path != '' THEN 'Final path value is not an array'
                       ELSE 'Response is not an array and no response_path specified' END"""
    located_df = with_materialized_column(
        parse_pages(pages_df), "_found", F.expr(traversal_sql)
    )
    error_sql = f"coalesce({_PAGE_ERROR_SQL}, _found.error, {array_error_sql}) AS error"
    return located_df.selectExpr("*", "_found.elements", error_sql).drop(
        "_found", "_exceeded"
    )


def locate_by_default(pages_df: DataFrame) -> DataFrame:
    """Extract the first array found at ``DEFAULT_ARRAY_PATHS``. ``outcome`` names the match or the failure reason."""
    candidates = [
        let_sql(
            "elements",
            f"try_variant_get(root, '{path}', '{OBJECT_ARRAY_TYPE}')",
            f"IF(elements IS NULL, NULL, named_struct('name', '{name}', 'elements', elements))",
        )
        for name, path in DEFAULT_ARRAY_PATHS.items()
    ]
    outcome_sql = f"""coalesce(_found.name, CASE
        WHEN (http_status BETWEEN 200 AND 299) IS NOT TRUE THEN 'http_error' WHEN root IS NULL THEN 'not_json'
        WHEN try_variant_get(root, '$', '{OBJECT_TYPE}') IS NULL THEN 'not_container' ELSE 'no_array' END) AS outcome"""
    error_sql = f"coalesce({_PAGE_ERROR_SQL}, IF(_found IS NULL, 'Could not find an array in the response', NULL)) AS error"
    located_df = with_materialized_column(
        parse_pages(pages_df), "_found", F.expr(f"coalesce({', '.join(candidates)})")
    )
    return located_df.selectExpr("*", "_found.elements", outcome_sql, error_sql).drop(
        "_found", "_exceeded"
    )


def with_next_cursor(parsed_df: DataFrame) -> DataFrame:
    """Add ``next_cursor``: the value at each parsed page's ``cursor_path`` as text; null unless a string or number."""
    cursor_sql = "IF(left(schema_of_variant(value), 3) IN ('STR', 'BIG', 'DEC', 'DOU'), value, NULL)"
    return parsed_df.withColumn(
        "next_cursor",
        variant_as_text(
            let("value", get_value_at_path("root", "cursor_path"), cursor_sql)
        ),
    )


def with_element_counts(located_df: DataFrame) -> DataFrame:
    """Add ``record_count`` (object elements) and ``dropped_count`` (other elements). Both are null for a bad page."""
    counts_df = located_df.withColumn(
        "record_count", F.expr("bigint(array_size(array_compact(elements)))")
    )
    return counts_df.withColumn(
        "dropped_count", F.expr("array_size(elements) - record_count")
    )


def page_records(located_df: DataFrame, metadata_cols: Sequence[str]) -> Records:
    """Explode pages into one record per object element, with a zero-based ``element_index`` (among all elements) and
    ``object_index`` (among objects). A bad page, or one without objects, produces a single status row.
    """
    objects_sql = "filter(transform(elements, (fields, at) -> struct(at, fields)), item -> item.fields IS NOT NULL)"
    exploded_df = located_df.selectExpr(
        *metadata_cols,
        "error",
        f"posexplode_outer({objects_sql}) AS (object_index, item)",
    )
    return Records(
        exploded_df.selectExpr(
            *metadata_cols,
            "bigint(item.at) AS element_index",
            "object_index",
            "item.fields",
            f"CASE WHEN error IS NOT NULL THEN '{REJECTED_INPUT}' WHEN item IS NULL THEN '{EMPTY_INPUT}' END AS stage",
            "IF(item IS NULL, coalesce(error, 'No records'), NULL) AS error",
        )
    )


def find_duplicate_records(pages_df: DataFrame, id_field: str) -> DataFrame:
    """Find duplicate IDs within each pull, using the latest response per request. Return each as ``record_key``
    with its number of ``copies``, its ``page_count`` and its number of distinct JSON values (``versions``).

    Canonicalizing records for comparison is expensive, so a first pass finds the duplicate IDs and a second pass reads
    only the pages that contain them.
    """
    element_cols = ["fetch_id", "element_index"]
    key_cols = ["pull_id", "record_key"]
    latest_fetches_df = pages_df.groupBy(*REQUEST_KEY).agg(
        F.max("fetch_id").alias("fetch_id")
    )
    records = page_records(locate_by_path(pages_df), ["pull_id", "fetch_id"]).passing()
    ids_df = records.frame.select(
        *element_cols,
        "pull_id",
        records.fields.get(id_field).text().alias("record_key"),
    )
    ids_df = materialize(
        ids_df.where("record_key != ''").join(latest_fetches_df, "fetch_id", "semi"),
        "record-ids",
    )
    duplicate_ids_df = join_lookup(
        ids_df, ids_df.groupBy(*key_cols).count().where("count > 1"), key_cols, "semi"
    )

    page_duplicates_df = duplicate_ids_df.groupBy("fetch_id").agg(
        F.collect_list(F.struct("element_index", "record_key")).alias("wanted")
    )
    duplicates_df = locate_by_path(
        pages_df.join(page_duplicates_df, "fetch_id")
    ).selectExpr(
        "pull_id",
        "fetch_id",
        "inline(transform(wanted, item -> struct(item.record_key, elements[item.element_index] AS fields)))",
    )
    hashed_df = duplicates_df.withColumn(
        "version", F.sha2(variant_as_text(F.to_variant_object("fields")), 256)
    )
    return hashed_df.groupBy(*key_cols).agg(
        F.count("*").alias("copies"),
        F.count_distinct("fetch_id").alias("page_count"),
        F.count_distinct("version").alias("versions"),
    )
