"""Load records into a batch API and map each failure back to its record."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlift.functions.times import from_epoch_micros
from recordlift.operators.batching import BATCH_KEYS, build_payloads
from recordlift.operators.keyed import get_latest_rows, join_lookup
from recordlift.operators.records import HALT, LOAD, Records
from recordlift.sinks.base import Load, Sink
from recordlift.sinks.journal import read_journal
from recordlift.sinks.responses import extract_reported_failures
from recordlift.sinks.sender import (
    RESPONSE_SCHEMA,
    IS_COMPLETED,
    ApiTarget,
    send_batches,
)
from recordlift.tracking.ledger import warned_count


@dataclass
class ApiSink(Sink):
    """Batch API sink. See ``send_batches`` for the arguments; ``context`` is a table of optional per-batch context."""

    target: ApiTarget
    job_settings: DataFrame | None = None
    context: DataFrame | None = None
    _answers: DataFrame | None = field(default=None, init=False, repr=False)

    def load(self, load: Load) -> Records:
        metrics = F.struct(
            F.expr("max(record_index) + 1 AS last_offset"),
            F.expr("count(stage) AS rejected_count"),
        )
        metrics = metrics.withField("warned_count", warned_count(load.records.frame))
        payloads = build_payloads(
            load.records, with_failed=True, figures=metrics
        ).dropna(subset=BATCH_KEYS)
        payloads = (
            payloads
            if self.context is None
            else payloads.join(self.context, list(BATCH_KEYS), "left")
        )
        with load.lasting():
            self._answers = send_batches(
                payloads, self.target, self.job_settings, load.journal, load.run_id
            )
        return join_responses(load.records, self._answers)

    def answers(self) -> DataFrame:
        """Return the API responses, one row per batch sent. Available after a run."""
        return self._answers


def join_responses(records: Records, responses: DataFrame) -> Records:
    """Join records to their batch responses, rejecting those with a batch-level or record-level failure.

    For a halted job, only records up to the last batch with a response are returned. Any that no lane sent are marked
    as halted, like the batch that failed authentication, so a resumed run sends them. Adds ``answered_at``.
    """
    halts = responses.groupBy("job_id").agg(
        F.expr("min(IF(outcome = 'auth', http_status, NULL)) AS _refusal"),
        F.max("batch_number").alias("_reached"),
    )
    in_scope = join_lookup(
        records.frame, halts.where("_refusal IS NOT NULL"), ["job_id"]
    )
    in_scope = in_scope.where("_refusal IS NULL OR batch_number <= _reached")
    outcomes = _with_reported_failures(responses).selectExpr(
        *BATCH_KEYS,
        f"IF({IS_COMPLETED}, outcome, NULL) AS _outcome",
        "http_status AS _status",
        "_named",
        "answered_at",
    )
    auth_error = "IF(_outcome IS NULL, concat('Authentication failed with status ', string(_refusal)), NULL)"
    request_error = "coalesce(concat('API request failed with status ', string(_status)), 'Network error')"
    load_error = f"IF(_outcome = 'failed', {request_error}, _named[batch_index])"
    result = (
        Records(join_lookup(in_scope, outcomes, BATCH_KEYS))
        .reject(F.expr(auth_error), HALT)
        .reject(F.expr(load_error), LOAD)
    )
    return result.drop("_refusal", "_reached", "_outcome", "_status", "_named")


def read_journal_entries(spark: SparkSession, journal: str) -> DataFrame:
    """Read the completed batches of an unfinished load, with the metrics for their future ledger entries."""
    responses = get_latest_rows(
        read_journal(spark, journal, RESPONSE_SCHEMA).where(IS_COMPLETED),
        BATCH_KEYS,
        ["answered_micros"],
    )
    reported_failure_count = "coalesce(array_size(filter(map_keys(_named), index -> index < record_count)), 0)"
    return _with_reported_failures(responses).selectExpr(
        *BATCH_KEYS,
        "figures.*",
        f"IF(outcome = 'accepted', record_count - {reported_failure_count}, 0) AS success_count",
        "figures.rejected_count + record_count - success_count AS failed_count",
        "answered_at AS saved_at",
    )


def _with_reported_failures(responses: DataFrame) -> DataFrame:
    """Add ``answered_at`` and ``_named``, a map from each batch index to the first error reported for it."""
    grouped_failures = extract_reported_failures(responses, BATCH_KEYS).groupBy(
        *BATCH_KEYS, "batch_index"
    )
    first_errors = grouped_failures.agg(
        F.expr("min_by(error, item_position) AS error")
    ).groupBy(*BATCH_KEYS)
    error_maps = first_errors.agg(
        F.expr("map_from_entries(collect_list(struct(batch_index, error))) AS _named")
    )
    return responses.join(error_maps, list(BATCH_KEYS), "left").withColumn(
        "answered_at", from_epoch_micros("answered_micros")
    )
