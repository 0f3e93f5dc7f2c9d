"""POST batches to an API from multiple workers, with retries, a per-job rate limit and a halt on auth failure.

All batches are sent in a single Spark stage, whose tasks journal each response as it arrives. Delivery is at least
once: a retried task or a resumed run resends any batch whose response was not yet journaled. Resent batches carry the
same ``Idempotency-Key`` header, so the target can deduplicate them.
"""

from __future__ import annotations

import time
import uuid
from collections import deque
from collections.abc import Iterator, Mapping
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from dataclasses import dataclass, field, replace
from itertools import count
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordlift.errors import require
from recordlift.operators.batching import BATCH_KEYS
from recordlift.operators.keyed import (
    to_arrow_batches,
    get_lane_partition,
    join_lookup,
    iter_row_tuples,
    repartition_by_lane,
    deduplicate_rows,
)
from recordlift.placeholders import fill_placeholders
from recordlift.session import arrow_batch_bytes
from recordlift.sinks.journal import (
    SharedJobState,
    AtomicFileStore,
    TaskJournal,
    read_journal,
)
from recordlift.sinks.pacing import (
    DEFAULT_RATE_LIMIT,
    AdaptiveRate,
    LaneRateLimiter,
    VirtualClock,
    WallClock,
)
from recordlift.sinks.responses import RETRYABLE, RetryPolicy, classify_status
from recordlift.storage import (
    get_qualified_uri,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from recordlift.transport import DEFAULT_TIMEOUT_SECS, Request, Transport, send_http

METRICS_TYPE = "struct<last_offset bigint, rejected_count bigint, warned_count bigint>"
RESPONSE_SCHEMA = f"""job_id string, batch_number bigint, lane int, batch_key string, record_count bigint, figures {METRICS_TYPE},
              tries int, http_status int, outcome string, body string, sent_ms array<double>, rate_after int,
              answered_micros bigint"""
IS_COMPLETED = "outcome IN ('accepted', 'failed')"

# The columns that ``schedule_jobs`` adds to each job.
SCHEDULE_COLUMNS = ("rate_limit", "wave")

MAX_CONCURRENT_LANES = 64
LANES_PER_WAVE = 1024

# Per-task memory limits: batches queued in lanes, incoming Arrow batches, and buffered responses.
MAX_QUEUED_BYTES = 64 << 20
RECEIVED_BYTES = 2 << 20
RESPONSES_PER_BATCH = 256

_OUTCOMES = {"success": "accepted", "auth": "auth"}


@dataclass(frozen=True)
class ApiTarget:
    """Endpoint and delivery settings for the target API.

    Each job's batches are distributed round-robin across its ``lanes``, and each lane sends one request at a time, in
    order. A single-lane job therefore halts exactly at the batch that hit an auth failure. More lanes let several
    workers send to a slow target; they share the job's rate limit, and each makes at most one more request after
    another hits an auth failure. A task flushes its journal whenever it has ``save_every`` new responses.

    ``secrets`` resolves ``${NAME}`` placeholders in tokens. Disable ``real_time`` to skip all waits in dry runs.
    """

    url: str
    token: str = field(repr=False)
    rate_limit: int = DEFAULT_RATE_LIMIT
    timeout_secs: float = DEFAULT_TIMEOUT_SECS
    retry: RetryPolicy = RetryPolicy()
    transport: Transport = send_http
    real_time: bool = True
    secrets: Mapping[str, str] = field(default_factory=dict, repr=False)
    lanes: int = 1
    save_every: int = 1

    def __post_init__(self) -> None:
        require(self.rate_limit >= 1, "Rate limit must be > 0")
        require(self.lanes >= 1, "A job needs at least one lane")

    def for_job(self, settings: Mapping) -> ApiTarget:
        """Return a copy with any per-job ``url``, ``token``, ``rate_limit`` and ``retry`` overrides applied."""
        overrides = {
            name: settings[name]
            for name in ("url", "token", "rate_limit")
            if settings.get(name) is not None
        }
        overrides["token"] = fill_placeholders(
            overrides.get("token", self.token), self.secrets
        )
        retry = {
            name: value
            for name, value in (settings.get("retry") or {}).items()
            if value is not None
        }
        if retry.get("strategy") not in (None, "fixed"):
            retry["strategy"] = "exponential"
        return replace(self, **overrides, retry=replace(self.retry, **retry))

    def without_token(self, body: str | None) -> str | None:
        """Redact the token from a response body, so it is safe to store even if the target echoes the request."""
        return body.replace(self.token, "***") if body and self.token else body


def send_batches(
    payloads: DataFrame,
    target: ApiTarget,
    job_settings: DataFrame | None = None,
    journal: str | None = None,
    run_id: str = "",
) -> DataFrame:
    """Send ``payloads`` and return a materialized DataFrame with ``RESPONSE_SCHEMA``, one row per batch sent.

    ``outcome`` is 'accepted', 'failed' once retries are exhausted, 'auth', or 'halted' if another lane hit an auth
    failure between attempts. A job continues after 'failed' and halts after 'auth'. ``job_settings`` may override
    ``url``, ``token``, ``rate_limit`` or ``retry`` per job; these are joined at send time and never stored. An optional
    ``context`` column is passed as ``Request.context``, and an optional ``figures`` column is logged with the response.

    Instead of using ``job_settings``, payloads may include a ``schedule`` column from ``build_schedule_aggregate``.
    They are then assigned directly to lanes, which avoids joining all payloads by job.

    Batches recorded as accepted or failed in the ``journal`` directory, with the same ``run_id`` and content, are not
    resent. Their journaled responses are included in the result.
    """
    spark = payloads.sparkSession
    speculative = spark.conf.get("spark.speculation", "false") == "true"
    require(
        not (speculative and target.real_time),
        "Turn spark.speculation off: copied tasks would double the rate",
    )
    optional_columns = {"context": "string", "figures": METRICS_TYPE}
    missing_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in optional_columns.items()
        if name not in payloads.columns
    }
    batch_key = F.sha2(F.concat_ws("\n", F.lit(run_id), *BATCH_KEYS, "payload"), 256)
    keyed_payloads = payloads.withColumns(missing_columns | {"batch_key": batch_key})
    with scratch_scope(spark, keep_last=True):
        journal = journal or new_scratch_path(spark, "journal")
        keyed_payloads = materialize(keyed_payloads, "payloads")
        completed = read_journal(spark, journal, RESPONSE_SCHEMA).where(IS_COMPLETED)
        pending = _assign_lanes(
            keyed_payloads.join(completed, "batch_key", "anti"), target, job_settings
        )
        schema = StructType.fromDDL(RESPONSE_SCHEMA)
        task = _SendTask(
            target,
            get_qualified_uri(spark, journal),
            uuid.uuid4().hex,
            time.time(),
            to_arrow_schema(schema),
        )
        previous_responses = deduplicate_rows(completed, "batch_key").join(
            keyed_payloads, "batch_key", "semi"
        )
        with arrow_batch_bytes(spark, RECEIVED_BYTES):
            return materialize(
                pending.mapInArrow(task.run, schema).unionByName(previous_responses),
                "answers",
            )


def schedule_jobs(jobs: DataFrame, target: ApiTarget) -> DataFrame:
    """Add ``wave`` and ``rate_limit`` (defaulting to the target's) to each job. Requires a ``batches`` count column.

    A task keeps state for every lane it has started, so it processes jobs in waves of at most ``LANES_PER_WAVE``
    lanes. The longest-running jobs are scheduled first, so their rate limit waits overlap.
    """
    rate = F.coalesce(
        *(["rate_limit"] if "rate_limit" in jobs.columns else []),
        F.lit(target.rate_limit),
    )
    longest_first = Window.partitionBy(get_lane_partition(jobs, "job_id", 0)).orderBy(
        -F.col("batches") / rate, "job_id"
    )
    wave = F.ceil(
        F.row_number().over(longest_first) / max(LANES_PER_WAVE // target.lanes, 1)
    )
    return jobs.withColumns({"rate_limit": rate, "wave": wave})


def build_schedule_aggregate() -> Column:
    """Build an aggregate that propagates ``SCHEDULE_COLUMNS`` from records to batches numbered from 1."""
    return F.struct(
        F.expr("1L AS first"), *[F.first(name).alias(name) for name in SCHEDULE_COLUMNS]
    )


def _join_job_settings(
    payloads: DataFrame, target: ApiTarget, job_settings: DataFrame | None
) -> DataFrame:
    """Add a ``job`` struct with the job's ``first`` batch, schedule and settings, dropping payloads without a job."""
    if "schedule" in payloads.columns and job_settings is None:
        return payloads.where("job_id IS NOT NULL").withColumnRenamed("schedule", "job")
    jobs = payloads.groupBy("job_id").agg(
        F.min("batch_number").alias("first"), F.count("*").alias("batches")
    )
    jobs = schedule_jobs(
        jobs if job_settings is None else jobs.join(job_settings, "job_id", "left"),
        target,
    )
    return join_lookup(
        payloads, jobs.select("job_id", F.struct("*").alias("job")), ["job_id"], "inner"
    )


def _assign_lanes(
    payloads: DataFrame, target: ApiTarget, job_settings: DataFrame | None
) -> DataFrame:
    """Assign batches to lanes round-robin and repartition by lane. Each partition is sorted by wave and scheduled send
    time, so its jobs progress concurrently."""
    batches = _join_job_settings(payloads, target, job_settings)
    batch_offset = F.expr("batch_number - job.first")
    task_columns = {
        "lane": (batch_offset % target.lanes).cast("int"),
        # As a Python str, a payload containing a single emoji would use four bytes per character.
        "payload": F.col("payload").cast("binary"),
        "context_bytes": F.expr("coalesce(octet_length(string(context)), 0)"),
    }
    assigned = batches.withColumns(task_columns).select(*_Batch._fields)
    scheduled_time = batch_offset / F.col("job.rate_limit")
    return repartition_by_lane(assigned, "job_id").sortWithinPartitions(
        "job.wave", scheduled_time, "batch_number"
    )


class _Batch(NamedTuple):
    job_id: str
    batch_number: int
    lane: int
    batch_key: str
    record_count: int
    figures: dict | None
    payload: bytes
    context: object
    context_bytes: int
    job: dict


class _Lane:
    """Sequential sender for one lane of a job. The head of the ``waiting`` queue is the batch in flight."""

    def __init__(
        self,
        first: _Batch,
        target: ApiTarget,
        start_time: float,
        shared_state: SharedJobState | None,
    ):
        self.waiting: deque[_Batch] = deque()
        self._target = target.for_job(first.job)
        self._signals = shared_state
        self._halted = False
        self._rate = AdaptiveRate(self._target.rate_limit, self._target.rate_limit)
        clock = WallClock(start_time) if target.real_time else VirtualClock()
        self._pacer = LaneRateLimiter(clock, self._rate, first.lane, target.lanes)

    def send(self, batch: _Batch) -> dict | None:
        """Send a batch with retries and return its response row, or None if the job halted before the first attempt."""
        target, send_times = self._target, []
        headers = {
            "Authorization": f"Bearer {target.token}",
            "Content-Type": "application/json",
            "Idempotency-Key": batch.batch_key,
        }
        for attempt in count(1):
            if not self._take_turn():
                outcome = "halted"
                break
            send_times.append(self._pacer.clock.now())
            request = Request(
                "POST",
                target.url,
                headers,
                {},
                batch.payload.decode(),
                target.timeout_secs,
                attempt,
                batch.context,
            )
            response = target.transport(request)
            self._observe(response.status, attempt)
            if (
                classify_status(response.status) not in RETRYABLE
                or attempt >= target.retry.max_attempts
            ):
                outcome = _OUTCOMES.get(classify_status(response.status), "failed")
                break
            self._pacer.clock.wait_until(
                self._pacer.clock.now() + target.retry.delay_ms(attempt, response)
            )
        if not send_times:
            return None
        return {
            name: getattr(batch, name)
            for name in (*BATCH_KEYS, "lane", "batch_key", "record_count", "figures")
        } | {
            "tries": len(send_times),
            "http_status": response.status,
            "outcome": outcome,
            "body": target.without_token(response.body),
            "sent_ms": send_times,
            "rate_after": self._rate.rate,
            "answered_micros": time.time_ns() // 1000,
        }

    def _take_turn(self) -> bool:
        """Wait for the lane's next rate limit slot and return whether the job is still running."""
        if not self._halted:
            self._pacer.wait()
            self._halted = self._signals is not None and self._signals.is_halted()
        return not self._halted

    def _observe(self, status: int | None, attempt: int) -> None:
        self._halted = classify_status(status) == "auth"
        if self._signals is None:
            self._rate.observe(status, attempt)
        elif self._halted:
            self._signals.halt()
        else:
            self._signals.follow(self._rate)
            previous_rate = self._rate.rate
            if self._rate.observe(status, attempt) and self._rate.rate != previous_rate:
                self._signals.announce(self._rate)


@dataclass(frozen=True)
class _SendTask:
    """Runs one partition's lanes concurrently on an executor. ``sending`` identifies the stage in the journal."""

    target: ApiTarget
    journal_uri: str
    sending: str
    started: float
    schema: pa.Schema

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        responses = self._answers(map(_Batch._make, iter_row_tuples(batches)))
        rows = (
            tuple(response[name] for name in self.schema.names)
            for response in responses
        )
        return to_arrow_batches(rows, self.schema, RESPONSES_PER_BATCH)

    def _answers(self, batches: Iterator[_Batch]) -> Iterator[dict]:
        """Yield the responses journaled by earlier attempts of this task, then send the remaining batches."""
        store = AtomicFileStore(self.journal_uri)
        journal = TaskJournal(
            store,
            f"{self.sending}/{TaskContext.get().partitionId()}",
            self.target.save_every,
        )
        last_batch_by_lane = {}
        for response in journal.inherited():
            halted = response["outcome"] in ("auth", "halted")
            last_batch_by_lane[response["job_id"], response["lane"]] = (
                inf if halted else response["batch_number"]
            )
            yield response
        pending = (
            batch
            for batch in batches
            if batch.batch_number
            > last_batch_by_lane.get((batch.job_id, batch.lane), -inf)
        )
        try:
            for responses in self._side_by_side(pending, store):
                journal.note(responses)
                yield from responses
        finally:
            journal.save()

    def _side_by_side(
        self, batches: Iterator[_Batch], store: AtomicFileStore
    ) -> Iterator[list[dict]]:
        """Run lanes concurrently and yield responses as they arrive. A lane waits until its last response is consumed.

        Batches are prefetched only to find work for an idle thread, up to ``MAX_QUEUED_BYTES``.
        """
        lanes: dict[tuple[str, int], _Lane] = {}
        ready: deque[_Lane] = deque()
        running: dict[Future, _Lane] = {}
        queued_bytes, wave = 0, None
        with ThreadPoolExecutor(MAX_CONCURRENT_LANES) as pool:
            while True:
                while (
                    len(ready) + len(running) < MAX_CONCURRENT_LANES
                    and queued_bytes < MAX_QUEUED_BYTES
                ):
                    if (batch := next(batches, None)) is None:
                        break
                    if batch.job["wave"] != wave:
                        lanes, wave = {}, batch.job["wave"]
                    if (lane := lanes.get((batch.job_id, batch.lane))) is None:
                        shared_state = (
                            SharedJobState(store, self.sending, batch.job_id)
                            if self.target.lanes > 1
                            else None
                        )
                        lane = lanes[batch.job_id, batch.lane] = _Lane(
                            batch, self.target, self.started, shared_state
                        )
                    if not lane.waiting:
                        ready.append(lane)
                    lane.waiting.append(batch)
                    queued_bytes += _estimate_batch_bytes(batch)
                while ready:
                    lane = ready.popleft()
                    running[pool.submit(lane.send, lane.waiting[0])] = lane
                if not running:
                    return
                done = wait(running, return_when=FIRST_COMPLETED).done
                yield [
                    future.result()
                    for future in done
                    if not future.exception() and future.result()
                ]
                for future in done:
                    future.result()
                    lane = running.pop(future)
                    queued_bytes -= _estimate_batch_bytes(lane.waiting.popleft())
                    if lane.waiting:
                        ready.append(lane)


def _estimate_batch_bytes(batch: _Batch) -> int:
    """Estimate the memory used by a queued batch, including its settings."""
    return len(batch.payload) + batch.context_bytes + 1024
