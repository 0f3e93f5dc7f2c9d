"""Enforce a job's rate limit across its workers and adapt the request rate to the target's responses."""

from __future__ import annotations

import math
import time
from dataclasses import dataclass

from recordlift.sinks.responses import RATE_LIMITED

DEFAULT_RATE_LIMIT = 10
SUCCESSES_TO_RECOVER = 10

# The new rate as a percentage of the current one: after a 429 on the first attempt, after a 429 on a retry, and after
# a streak of successes.
INITIAL_BACKOFF_PERCENT = 50
REPEAT_BACKOFF_PERCENT = 75
RECOVERY_PERCENT = 110

_MAX_SLEEP_SECS = 3600


@dataclass
class AdaptiveRate:
    """Tracks an integer rate of 1 to ``limit`` requests per second, and the successes since the last adjustment."""

    limit: int
    rate: int
    streak: int = 0

    def observe(self, status: int | None, attempt: int) -> int | None:
        """Update the rate from a response status. Return the percentage applied, if any."""
        if status == RATE_LIMITED:
            self.streak = 0
            return self.change(
                INITIAL_BACKOFF_PERCENT if attempt == 1 else REPEAT_BACKOFF_PERCENT
            )
        if status is not None and 200 <= status <= 299:
            self.streak = (self.streak + 1) % SUCCESSES_TO_RECOVER
            if self.streak == 0:
                return self.change(RECOVERY_PERCENT)
        return None

    def adopt(self, rate: int) -> None:
        """Apply a rate set by another lane of the job, resetting the success streak if it is lower."""
        self.streak = 0 if rate < self.rate else self.streak
        self.rate = rate

    def change(self, percent: int) -> int:
        self.rate = min(max(self.rate * percent // 100, 1), self.limit)
        return percent


class WallClock:
    """Wall-clock time in milliseconds since ``start_time``, a ``time.time()`` value shared by all workers."""

    def __init__(self, start_time: float):
        self.started = start_time

    def now(self) -> float:
        return 1000 * (time.time() - self.started)

    def wait_until(self, deadline_ms: float) -> None:
        while (remaining_ms := deadline_ms - self.now()) > 0:
            time.sleep(min(remaining_ms / 1000, _MAX_SLEEP_SECS))


class VirtualClock:
    """A clock for simulations that advances instantly instead of sleeping."""

    def __init__(self) -> None:
        self.moment = 0.0

    def now(self) -> float:
        return self.moment

    def wait_until(self, deadline_ms: float) -> None:
        self.moment = max(self.moment, deadline_ms)


class LaneRateLimiter:
    """Rate limiter for one of a job's ``lanes`` (parallel senders).

    Time is divided into slots of 1 / limit seconds, and lane i may only use slots i, i + lanes, and so on. This keeps
    the job within its rate limit without coordination between workers, regardless of when they start or restart. At
    a reduced rate, a lane skips some of its slots.
    """

    def __init__(
        self, clock: WallClock | VirtualClock, rate: AdaptiveRate, lane: int, lanes: int
    ):
        self.clock = clock
        self.rate = rate
        self.lane = lane
        self.lanes = lanes
        self.due_ms = 0.0
        self._turn = -1

    def wait(self) -> float:
        """Wait for the lane's next slot and return the clock time in milliseconds."""
        self.due_ms = max(self.due_ms, self.clock.now())
        earliest_slot = self.due_ms * self.rate.limit / 1000
        self._turn = max(
            self._turn + 1, math.ceil((earliest_slot - self.lane) / self.lanes - 1e-6)
        )
        self.clock.wait_until(
            (self._turn * self.lanes + self.lane) * 1000 / self.rate.limit
        )
        self.due_ms += self.lanes * 1000 / self.rate.rate
        return self.clock.now()
