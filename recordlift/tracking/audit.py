"""Serialize and parse the audit trail: one JSON object per line, tagged by ``type``."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlift.functions.binding import with_materialized_column
from recordlift.functions.json_values import as_integer, as_string, with_parsed_json
from recordlift.functions.times import format_timestamp, parse_timestamp, utc_now
from recordlift.operators.keyed import deduplicate_rows

# The fields of each event type, in addition to type, job_id and timestamp.
EVENT_FIELDS_BY_TYPE = {
    "job_start": ("source_type", "target_type"),
    "record_success": ("record_index", "record_id"),
    "record_failure": ("record_index", "record_id", "error"),
    "batch_complete": ("batch_number", "success_count", "failure_count"),
    "job_complete": (
        "total_processed",
        "total_success",
        "total_failed",
        "duration_secs",
    ),
    "job_error": ("error",),
}
EVENT_FIELDS = tuple(
    dict.fromkeys(name for names in EVENT_FIELDS_BY_TYPE.values() for name in names)
)
TEXT_FIELDS = ("source_type", "target_type", "record_id", "error")


def build_event_lines(
    df: DataFrame, event_type: str, record_data: Column | None = None
) -> DataFrame:
    """Serialize each row to a ``value`` column with ``build_event_line``."""
    return df.select(build_event_line(event_type, record_data).alias("value"))


def build_event_line(event_type: str, record_data: Column | None = None) -> Column:
    """Build a JSON audit line from ``job_id`` and the columns matching the event type's fields.

    ``record_data`` is JSON text to log with the event. Records may contain sensitive data, so pass it only when
    explicitly requested.
    """
    timestamp = format_timestamp(utc_now()).alias("timestamp")
    fields = [
        F.lit(event_type).alias("type"),
        "job_id",
        timestamp,
        *EVENT_FIELDS_BY_TYPE[event_type],
    ]
    line = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    if record_data is not None:
        line = F.concat(
            F.regexp_replace(line, r"\}\z", ',"record_data":'), record_data, F.lit("}")
        )
    return line


def parse_lines(lines: DataFrame, members: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Replace ``raw_line`` with typed columns: ``event_type``, ``job_id``, ``event_time`` (UTC) and ``members``.

    ``is_event`` is true if the line is a JSON object with string type and job_id fields and a valid timestamp.
    Fields that are missing or have the wrong type, such as quoted numbers, are null.
    """
    metadata_cols = [name for name in lines.columns if name != "raw_line"]
    fields = ["type", "job_id", "timestamp", *members]
    parsed = with_parsed_json(
        lines,
        "raw_line",
        "line",
        f"struct<{', '.join(f'{name} variant' for name in fields)}>",
    )
    header = F.struct(
        as_string("line.type").alias("event_type"),
        as_string("line.job_id").alias("job_id"),
        parse_timestamp(as_string("line.timestamp")).alias("event_time"),
    )
    converters = dict.fromkeys(TEXT_FIELDS, as_string) | {"record_data": F.to_json}
    return with_materialized_column(parsed, "head", header).select(
        *metadata_cols,
        "head.*",
        *[
            converters.get(name, as_integer)(f"line.{name}").alias(name)
            for name in members
        ],
        F.expr(
            "head.event_type IS NOT NULL AND head.job_id IS NOT NULL AND head.event_time IS NOT NULL AS is_event"
        ),
    )


def parse_events(
    lines: DataFrame, event_types: Sequence[str] = (), members: Sequence[str] = ()
) -> DataFrame:
    """Return valid, deduplicated events with the fields in ``members``, optionally filtered by ``event_types``.

    Lines are parsed before deduplication, so only the columns that a report uses are shuffled.
    """
    predicate = F.col("is_event")
    if event_types:
        # Cheap pre-filter: a matching line must contain either the literal event type or a Unicode escape.
        lines = lines.where(
            " OR ".join(
                f"raw_line RLIKE r'{re.escape(text)}'"
                for text in (*event_types, "\\u00")
            )
        )
        predicate &= F.col("event_type").isin(*event_types)
    return deduplicate_rows(
        parse_lines(lines, members).where(predicate).drop("is_event"), "line_id"
    )
