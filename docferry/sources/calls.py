"""Retry policies, backoff and rate limiting for tasks that call remote services."""

from __future__ import annotations

import itertools
import math
import random
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import TypeVar

from pyspark import TaskContext

Result = TypeVar("Result")

OK = 200
NOT_FOUND = 404
ALREADY_EXISTS = 409
THROTTLED = 429

# Column type for the attempts logged by ``RetryPolicy.run``.
CALLS_TYPE = (
    "array<struct<operation:string,attempt:int,started_at:timestamp,status:int,retry_after:int,"
    "duration_ms:bigint,size_bytes:bigint,wait_seconds:int>>"
)


class ServiceError(Exception):
    """Raised by clients when a request fails, with the HTTP status and any Retry-After delay in seconds."""

    def __init__(self, status: int | None, retry_after: float | None = None):
        super().__init__(status, retry_after)
        self.status = status
        self.retry_after = retry_after

    def __str__(self) -> str:
        return "no answer" if self.status is None else f"status {self.status}"


def format_error(error: Exception) -> str:
    return (
        str(error)
        if isinstance(error, ServiceError)
        else f"{type(error).__name__}: {error}"
    )


class Clock:
    """A wall clock that can be replaced with a fake to avoid real sleeps."""

    def now(self) -> float:
        return time.time()

    def sleep(self, seconds: float) -> None:
        time.sleep(seconds)


@dataclass(frozen=True)
class RetryPolicy:
    """Retries only the given statuses, with exponential backoff starting at one second.

    Attributes:
        jitter: The maximum random delay added to a backoff, in seconds, to avoid synchronized retries.
        obeys_hints: Whether a throttled call waits for exactly the service's Retry-After delay.
    """

    statuses: frozenset[int]
    retries: int
    jitter: float = 1.0
    obeys_hints: bool = False

    def run(
        self,
        func: Callable[[], Result],
        clock: Clock,
        log: list | None = None,
        operation: str = "",
    ) -> Result:
        """Call ``func`` with retries, returning its result or raising its last error. Record attempts in ``log``."""
        for attempt in itertools.count():
            start_time = clock.now()
            entry = {"operation": operation, "attempt": attempt}
            entry["started_at"] = datetime.fromtimestamp(start_time, timezone.utc)
            if log is not None:
                log.append(entry)
            try:
                result = func()
                entry["status"] = OK
                return result
            except ServiceError as error:
                entry |= {
                    "status": error.status,
                    "retry_after": error.retry_after and int(error.retry_after),
                }
                if attempt >= self.retries or error.status not in self.statuses:
                    raise
                delay, max_jitter = self._wait(attempt, error)
                entry["wait_seconds"] = int(delay)
            finally:
                entry["duration_ms"] = int((clock.now() - start_time) * 1000)
            clock.sleep(delay + max_jitter * random.random())

    def _wait(self, attempt: int, error: ServiceError) -> tuple[float, float]:
        """Return the backoff delay and maximum jitter, in seconds, for a zero-based attempt number."""
        if self.obeys_hints and error.status == THROTTLED:
            return 2**attempt if error.retry_after is None else error.retry_after, 0.0
        return 2**attempt, self.jitter


# Transient error statuses and retry limits for each service.
SOURCE_RETRY_POLICY = RetryPolicy(
    frozenset({429, 500, 502, 503, 504}), retries=4, obeys_hints=True
)
UPLOAD_RETRY_POLICY = RetryPolicy(frozenset({429, 500, 503, 504}), retries=4)
FOLDER_RETRY_POLICY = RetryPolicy(UPLOAD_RETRY_POLICY.statuses, retries=3, jitter=0.0)

SOURCE_CALL_INTERVAL_SECONDS = 0.2


class RateLimiter:
    """Spaces calls ``interval`` seconds apart across all tasks in a stage, without coordination.

    Time is divided into slots of that length, assigned to tasks round-robin. A task makes a call only at
    the start of one of its own slots. Accuracy is limited by clock skew between executors.
    """

    def __init__(
        self, interval: float, tasks: int, clock: Clock, task_no: int | None = None
    ):
        self._spacing = interval
        self._tasks = tasks
        self._clock = clock
        self._task_no = TaskContext.get().partitionId() if task_no is None else task_no
        self._last_slot = -1

    def wait_turn(self) -> None:
        if not self._spacing:
            return
        now = self._clock.now()
        slot = max(math.ceil(now / self._spacing), self._last_slot + 1)
        self._last_slot = slot + (self._task_no - slot) % self._tasks
        self._clock.sleep(max(self._last_slot * self._spacing - now, 0.0))
