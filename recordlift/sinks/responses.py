"""Classify API responses, schedule retries and extract record-level failures.

Each rule is implemented twice, side by side: in Python for the sender, which must evaluate it between attempts, and as
a column expression for reports over the attempt log.
"""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlift.errors import require
from recordlift.functions.binding import with_materialized_column
from recordlift.functions.json_values import (
    OBJECT_ARRAY_TYPE,
    as_count,
    as_string,
    get_member,
    with_parsed_object,
)
from recordlift.operators.keyed import join_lookup
from recordlift.transport import Response

RATE_LIMITED = 429
AUTH_ERROR_STATUSES = (401, 403)
RETRYABLE = ("network", "rate_limit", "api_error")
SUCCEEDED = "http_status BETWEEN 200 AND 299"

JITTER = 0.2
UNKNOWN_ERROR = "Unknown error"

# Retry-After is parsed as an unsigned 64-bit number of seconds; HTTP dates are not supported.
_SECONDS_PATTERN = r"\s*\+?0*([0-9]{1,20})\s*"
_MAX_SECONDS = 2**64 - 1


def classify_status(status: int | None) -> str:
    """Classify an HTTP status as 'success', 'auth', or one of the ``RETRYABLE`` classes."""
    if status is None:
        return "network"
    if 200 <= status <= 299:
        return "success"
    if status in AUTH_ERROR_STATUSES:
        return "auth"
    return "rate_limit" if status == RATE_LIMITED else "api_error"


def response_class() -> Column:
    """Return the equivalent of ``classify_status`` as a column expression over ``http_status``."""
    return F.expr(
        f"""CASE WHEN http_status IS NULL THEN 'network' WHEN {SUCCEEDED} THEN 'success'
                 WHEN http_status IN {AUTH_ERROR_STATUSES} THEN 'auth'
                 WHEN http_status = {RATE_LIMITED} THEN 'rate_limit' ELSE 'api_error' END"""
    )


def parse_retry_after(response: Response) -> int | None:
    """Return the Retry-After delay in seconds for a 429 response with a valid header, otherwise None."""
    match = response.status == RATE_LIMITED and re.fullmatch(
        _SECONDS_PATTERN, response.retry_after or ""
    )
    return int(match[1]) if match and int(match[1]) <= _MAX_SECONDS else None


def retry_after_secs() -> Column:
    """Return the equivalent of ``parse_retry_after`` as an expression over ``http_status`` and ``retry_after``."""
    seconds = rf"try_cast(regexp_extract(retry_after, r'(?U)\A{_SECONDS_PATTERN}\z') AS decimal(20, 0))"
    return F.expr(
        f"IF(http_status = {RATE_LIMITED} AND {seconds} <= {_MAX_SECONDS}, {seconds}, NULL)"
    )


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of attempts per batch and the backoff between them."""

    max_attempts: int = 3
    strategy: str = "exponential"
    initial_delay_ms: int = 1000
    max_delay_ms: int = 30_000
    multiplier: float = 2.0

    def __post_init__(self) -> None:
        require(
            self.strategy in ("fixed", "exponential"),
            "Retry strategy must be fixed or exponential",
        )

    def delay_ms(self, attempt: int, response: Response) -> float:
        """Return the retry delay after the given failed ``attempt``. Jitter keeps workers from all retrying at once."""
        seconds = parse_retry_after(response)
        return (
            self._backoff_ms(attempt) if seconds is None else 1000 * seconds
        ) * random.uniform(1 - JITTER, 1 + JITTER)

    def _backoff_ms(self, attempt: int) -> float:
        try:
            factor = 1 if self.strategy == "fixed" else self.multiplier ** (attempt - 1)
        except OverflowError:
            return self.max_delay_ms
        return min(self.initial_delay_ms * factor, self.max_delay_ms)


def schedule_retries(attempts: DataFrame, policies: DataFrame) -> DataFrame:
    """Return failed attempts with the ``decision`` of their job's policy ('halt', 'give_up' or 'retry'). Retries also
    get ``base_delay_ms`` and ``delay_ms``. ``policies`` has ``job_id`` and ``retry``, a struct like ``RetryPolicy``.

    Jitter is derived from a hash of the attempt ID, so delays are deterministic when a partition is recomputed.
    """
    settings = {
        name: f"coalesce(retry.{name}, {default!r})"
        for name, default in vars(RetryPolicy()).items()
    }
    decision = f"""CASE WHEN http_status IN {AUTH_ERROR_STATUSES} THEN 'halt'
                        WHEN attempt >= {settings["max_attempts"]} THEN 'give_up' ELSE 'retry' END AS decision"""
    factor = f"IF({settings['strategy']} = 'fixed', 1D, pow({settings['multiplier']}, attempt - 1D))"
    backoff = F.expr(
        f"least(nanvl({settings['initial_delay_ms']} * {factor}, 0D), {settings['max_delay_ms']})"
    )
    jitter = f"1 + {JITTER}D * xxhash64(attempt_id) / pow(2, 63)"
    decisions = join_lookup(
        attempts.where(f"({SUCCEEDED}) IS NOT TRUE"), policies, ["job_id"]
    ).selectExpr("*", decision)
    base_delay = F.when(
        F.col("decision") == "retry",
        F.coalesce(retry_after_secs().cast("double") * 1000, backoff),
    )
    return decisions.withColumn("base_delay_ms", base_delay).selectExpr(
        "*", f"base_delay_ms * ({jitter}) AS delay_ms"
    )


def extract_reported_failures(
    responses: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return one row per record-level failure reported in a successful response, along with ``passthrough_cols``.

    A body may list every record under ``results``, where a string ``status`` other than 'success' marks a failure at
    that position, or only the failures under ``errors``, each with its ``index``. Any other body yields no rows.
    """
    items = _with_response_items(responses).selectExpr(
        *passthrough_cols,
        "listing.format",
        "posexplode(listing.items) AS (item_position, item)",
    )
    reported_index = F.coalesce(as_count(get_member("item", "index")), F.lit(0))
    return items.where(f"format = 'errors' OR {_failed('item')}").select(
        *passthrough_cols,
        "item_position",
        F.when(F.col("format") == "errors", reported_index)
        .otherwise(F.col("item_position"))
        .alias("batch_index"),
        as_string(get_member("item", "id")).alias("failed_id"),
        F.coalesce(as_string(get_member("item", "error")), F.lit(UNKNOWN_ERROR)).alias(
            "error"
        ),
    )


def parse_load_results(
    responses: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return each response's format and its success and failure counts. Requires a ``record_count`` column.

    The counts are reported by the target, so they may not add up to the total.
    """
    parsed = _with_response_items(responses).withColumn(
        "created", as_count(get_member("reply", "created"))
    )
    counts = parsed.selectExpr(
        *passthrough_cols,
        f"IF({SUCCEEDED}, coalesce(listing.format, 'other'), 'refused') AS response_format",
        "bigint(record_count) AS total",
        f"""CASE response_format WHEN 'refused' THEN total WHEN 'other' THEN 0 WHEN 'errors' THEN size(listing.items)
                                 ELSE size(filter(listing.items, item -> {_failed("item")})) END AS failed""",
        """CASE response_format WHEN 'results' THEN size(listing.items) - failed WHEN 'errors' THEN coalesce(created, 0)
                                ELSE total - failed END AS success""",
    )
    return counts.selectExpr(
        *passthrough_cols,
        "response_format",
        "total",
        "success",
        "failed",
        "IF(total = 0, 100D, 100D * success / total) AS success_pct",
        "failed = 0 AND success = total AS is_complete",
    )


def _with_response_items(responses: DataFrame) -> DataFrame:
    """Add ``reply`` (the parsed body) and ``listing`` (the ``format`` and ``items`` of its array, if present)."""
    masked = responses.withColumn("body", F.expr(f"IF({SUCCEEDED}, body, NULL)"))
    candidates = ", ".join(
        f"named_struct('format', '{key}', 'items', try_variant_get(reply['{key}'], '$', '{OBJECT_ARRAY_TYPE}'))"
        for key in ("results", "errors")
    )
    listing = F.expr(
        f"get(filter(array({candidates}), found -> found.items IS NOT NULL), 0)"
    )
    return with_materialized_column(
        with_parsed_object(masked, "body", "reply").drop("body"), "listing", listing
    )


def _failed(item: str) -> str:
    return f"(schema_of_variant({item}['status']) = 'STRING' AND string({item}['status']) != 'success')"
