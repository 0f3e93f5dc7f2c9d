"""Stub transports that simulate a target API, for dry runs without network access."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlift.operators.batching import BATCH_KEYS
from recordlift.operators.keyed import get_latest_rows
from recordlift.transport import Request, Response


def accept_all(_request: Request) -> Response:
    return Response(200)


def replay(request: Request) -> Response:
    """Return this attempt's recorded response, or 200 if it has none. Expects ``get_recorded_responses`` as context."""
    recorded = dict(request.context or ()).get(request.attempt)
    return Response(**recorded) if recorded else accept_all(request)


def get_recorded_responses(attempts: DataFrame, max_attempts: int) -> DataFrame:
    """For each batch in an attempt log, return the latest response to each of its first ``max_attempts`` attempts."""
    eligible_attempts = attempts.where(F.col("attempt").between(1, max_attempts))
    eligible_attempts = eligible_attempts.selectExpr(
        *BATCH_KEYS,
        "attempt",
        "attempt_id",
        "struct(http_status AS status, body, retry_after) AS answer",
    )
    responses_by_batch = get_latest_rows(
        eligible_attempts, [*BATCH_KEYS, "attempt"], ["attempt_id"]
    ).groupBy(*BATCH_KEYS)
    return responses_by_batch.agg(
        F.expr("map_from_entries(collect_list(struct(attempt, answer))) AS context")
    )
