"""Helpers for UTC timestamps stored as ``timestamp_ntz``, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordlift.functions.binding import let

_RFC_3339 = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])\z"
)


def utc_now() -> Column:
    """Return the current UTC time as a literal, so that a retried task writes the same value."""
    return F.expr(f"TIMESTAMP_NTZ '{datetime.now(timezone.utc):%Y-%m-%d %H:%M:%S.%f}'")


def parse_timestamp(text: Column | str) -> Column:
    """Parse an RFC 3339 string to UTC, truncated to microseconds. Return null for other formats and invalid dates."""
    local_ts = "try_cast(left(text, least(26, length(text) - IF(endswith(text, 'Z'), 1, 6))) AS timestamp_ntz)"
    offset_mins = """IF(endswith(text, 'Z'), 0, IF(substr(text, -6, 1) = '-', -1, 1)
                          * (int(substr(text, -5, 2)) * 60 + int(substr(text, -2))))"""
    return let(
        "text",
        text,
        f"IF(text RLIKE r'{_RFC_3339}', {local_ts} - make_dt_interval(0, 0, {offset_mins}), NULL)",
    )


def format_timestamp(timestamp: Column) -> Column:
    """Format a UTC timestamp as an RFC 3339 string."""
    return F.concat(F.translate(timestamp.cast("string"), " ", "T"), F.lit("Z"))


def from_epoch_micros(micros: str) -> Column:
    """Convert the SQL expression ``micros`` from microseconds since the Unix epoch to a UTC timestamp."""
    return F.expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + {micros} * INTERVAL 1 MICROSECOND"
    )


def epoch_micros(timestamp: str) -> Column:
    """Convert the SQL expression ``timestamp`` to microseconds since the Unix epoch."""
    return F.expr(
        f"bigint(CAST({timestamp} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS decimal(20, 6)) * 1000000)"
    )
