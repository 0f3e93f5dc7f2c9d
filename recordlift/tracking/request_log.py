"""Request rate and latency reports over a log with one row per load attempt."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlift.functions.times import epoch_micros
from recordlift.operators.keyed import join_lookup, map_groups
from recordlift.operators.ordinals import assign_range_blocks
from recordlift.sinks.pacing import (
    DEFAULT_RATE_LIMIT,
    RECOVERY_PERCENT,
    SUCCESSES_TO_RECOVER,
    AdaptiveRate,
)
from recordlift.sinks.responses import RATE_LIMITED, SUCCEEDED, classify_status
from recordlift.transport import DEFAULT_TIMEOUT_SECS

# A percentile's rank is off by at most 1 / accuracy of the job's attempts.
PERCENTILE_ACCURACY = 2000

# The rate after a block of responses is precomputed for starting rates up to this value.
TABULATED_RATES = 1024

_BLOCK_KEY = ("job_id", "block")


def with_rate_limit(df: DataFrame, limits: DataFrame) -> DataFrame:
    """Add each job's ``rate_limit`` from ``limits``, falling back to the default."""
    return join_lookup(df, limits.select("job_id", "rate_limit"), ["job_id"]).fillna(
        DEFAULT_RATE_LIMIT, "rate_limit"
    )


def compute_peak_rates(attempts: DataFrame, limits: DataFrame) -> DataFrame:
    """Count each job's total and throttled requests, and compare its busiest one-second window with its rate limit.

    A sliding window that starts partway through a clock second ends at the same offset in the next. Each clock
    second can therefore be computed independently, with a running total of requests leaving and entering the window.
    """
    window_events = attempts.withColumn("micros", epoch_micros("sent_at")).selectExpr(
        "job_id",
        "pmod(micros, 1000000) AS fraction",
        f"""stack(2, micros, sent_at, 1, 0, int(http_status <=> {RATE_LIMITED}), micros - 1000000, NULL, 0, 1, 0)
            AS (moment, start, leaving, entering, throttled)""",
    )
    event_counts = window_events.groupBy(
        "job_id", F.expr("moment - fraction AS second"), "fraction"
    ).agg(
        F.max("start").alias("start"),
        *[F.sum(name).alias(name) for name in ("leaving", "entering", "throttled")],
    )
    window_prefix = "PARTITION BY job_id, second ORDER BY fraction ROWS BETWEEN UNBOUNDED PRECEDING AND"
    count_sql = f"""sum(leaving) OVER ({window_prefix} UNBOUNDED FOLLOWING)
                    + coalesce(sum(entering - leaving) OVER ({window_prefix} 1 PRECEDING), 0) AS in_window"""
    windows = event_counts.selectExpr("*", count_sql).where("leaving > 0")
    peaks = windows.groupBy("job_id").agg(
        F.sum("leaving").alias("requests"),
        F.sum("throttled").alias("throttled"),
        F.max("in_window").alias("peak_requests"),
        F.expr("min_by(start, struct(-in_window, start)) AS peak_start"),
    )
    return with_rate_limit(peaks, limits).selectExpr(
        "job_id",
        "rate_limit",
        *peaks.columns[1:],
        "peak_requests > rate_limit AS over_limit",
    )


def summarize_latency(
    attempts: DataFrame, timeout_ms: int = 1000 * DEFAULT_TIMEOUT_SECS
) -> DataFrame:
    """Summarize non-null latencies per job: attempt count, timeouts, maximum, and approximate p50, p95 and p99."""
    by_job = attempts.where("latency_ms IS NOT NULL").groupBy("job_id")
    summary = by_job.agg(
        F.count("*").alias("attempts"),
        F.expr(f"count_if(latency_ms >= {timeout_ms}) AS timeouts"),
        F.max("latency_ms").alias("max_ms"),
        F.expr(
            f"percentile_approx(latency_ms, array(0.5D, 0.95D, 0.99D), {PERCENTILE_ACCURACY}) AS at"
        ),
    )
    return summary.selectExpr(
        "*", "at[0] AS p50_ms", "at[1] AS p95_ms", "at[2] AS p99_ms"
    ).drop("at")


def fit_latency(attempts: DataFrame, batch_size: int) -> DataFrame:
    """Fit latency = base_ms + per_record_ms * record_count to the successful attempts by least squares, with one
    intercept per job and a shared slope, and predict the latency of a batch of ``batch_size`` records.

    The slope comes from a pooled within-job regression, so one aggregation by job is enough.
    """
    by_job = attempts.where(f"{SUCCEEDED} AND latency_ms IS NOT NULL").groupBy("job_id")
    moments = by_job.agg(
        F.count("*").alias("samples"),
        F.avg("record_count").alias("mean_size"),
        F.avg("latency_ms").alias("mean_ms"),
        F.regr_sxx("latency_ms", "record_count").alias("sxx"),
        F.regr_sxy("latency_ms", "record_count").alias("sxy"),
    )
    slope = moments.selectExpr("coalesce(try_divide(sum(sxy), sum(sxx)), 0D)").scalar()
    return moments.withColumn("per_record_ms", slope).selectExpr(
        "job_id",
        "samples",
        "mean_ms - per_record_ms * mean_size AS base_ms",
        "per_record_ms",
        f"base_ms + per_record_ms * {batch_size} AS predicted_ms",
    )


def replay_rates(
    attempts: DataFrame, limits: DataFrame, num_blocks: int | None = None
) -> DataFrame:
    """Compute each job's ``AdaptiveRate`` state after every attempt, ordered by ``sent_at`` and ``attempt_id``.

    Each state depends on the previous one. To avoid replaying a large job in a single task, the log is
    range-partitioned into evenly sized blocks. Every block except a job's last is summarized as a state transition
    function. Chaining these few transitions gives each block its initial state, and all blocks then replay in parallel.
    """
    responses = with_rate_limit(
        attempts.select("job_id", "sent_at", "attempt_id", "attempt", "http_status"),
        limits,
    )
    log = assign_range_blocks(
        responses, ["job_id", "sent_at", "attempt_id"], num_blocks
    )
    log = log.select(
        *_BLOCK_KEY, "place", "attempt_id", "rate_limit", "http_status", "attempt"
    )

    next_block = "lead(block) OVER (PARTITION BY job_id ORDER BY block) AS next_block"
    non_final_blocks = (
        log.select(*_BLOCK_KEY)
        .distinct()
        .selectExpr("*", next_block)
        .where("next_block IS NOT NULL")
    )
    transitions = map_groups(
        log.join(non_final_blocks, list(_BLOCK_KEY)).repartition(*_BLOCK_KEY),
        [*_BLOCK_KEY, "next_block", "rate_limit"],
        _summarize_block,
        """job_id string, block int, next_block int, rate_limit int, leading_successes bigint, streak int,
           rates array<int>, changes binary""",
        ["place"],
    )
    state_schema = "job_id string, block int, start_rate int, start_streak int"
    initial_states = map_groups(
        transitions.repartition("job_id"),
        ["job_id", "rate_limit"],
        _propagate_block_states,
        state_schema,
        ["block"],
    )
    return map_groups(
        log.join(initial_states, list(_BLOCK_KEY), "left").repartition(*_BLOCK_KEY),
        [*_BLOCK_KEY, "rate_limit", "start_rate", "start_streak"],
        _replay_block,
        "attempt_id bigint, job_id string, rate_after int, streak_after int",
        ["place"],
    )


def _summarize_block(key: tuple, answers: Iterator[tuple]) -> Iterator[tuple]:
    """Summarize a block of responses as a state transition.

    Before the block's first 429, only the number of successes matters. After it, the streak is known and the rate
    follows a fixed sequence of changes, which is applied to all tabulated starting rates at once.
    """
    limit = key[-1]
    leading_successes = 0
    changes = bytearray()
    state = AdaptiveRate(limit, limit)
    for _, _, status, attempt in answers:
        if changes or status == RATE_LIMITED:
            if change := state.observe(status, attempt):
                changes.append(change)
        else:
            leading_successes += classify_status(status) == "success"
    rates = np.arange(1, min(limit, TABULATED_RATES) + 1)
    for percent in changes:
        rates = np.minimum(np.maximum(rates * percent // 100, 1), limit)
    streak = state.streak if changes else None
    yield *key, leading_successes, streak, rates.tolist(), (
        bytes(changes) if limit > TABULATED_RATES else b""
    )


def _propagate_block_states(key: tuple, effects: Iterator[tuple]) -> Iterator[tuple]:
    job_id, limit = key
    state = AdaptiveRate(limit, limit)
    for _, next_block, leading_successes, streak, rates, changes in effects:
        recoveries, state.streak = divmod(
            state.streak + leading_successes, SUCCESSES_TO_RECOVER
        )
        for _ in range(recoveries):
            previous_rate = state.rate
            state.change(RECOVERY_PERCENT)
            if state.rate == previous_rate:
                break
        if state.rate <= len(rates):
            state.rate = rates[state.rate - 1]
        else:
            for percent in changes:
                state.change(percent)
        state.streak = state.streak if streak is None else streak
        yield job_id, next_block, state.rate, state.streak


def _replay_block(key: tuple, answers: Iterator[tuple]) -> Iterator[tuple]:
    job_id, _, limit, rate, streak = key
    state = AdaptiveRate(limit, rate or limit, streak or 0)
    for _, attempt_id, status, attempt in answers:
        state.observe(status, attempt)
        yield attempt_id, job_id, state.rate, state.streak
