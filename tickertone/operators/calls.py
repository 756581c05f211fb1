"""Distributed calls to a user-supplied function.

Exceptions and timeouts are recorded as row-level errors and never fail the job.
A row's call is not retried, although Spark repeats the calls of a task whose executor is lost.
"""

import threading
import time
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.session import ship_package
from tickertone.staging import workspace

_OUTCOME_TYPE = pa.struct([("reply", pa.string()), ("call_error", pa.string())])


@dataclass(frozen=True)
class CallPolicy:
    """Timeout, rate limit, concurrency and batching settings for calls.

    timeout_s: seconds after which a call counts as failed; None waits indefinitely.
    calls_per_second: global rate limit across all tasks; None disables it.
    threads: concurrent calls per task. Increase it for remote models.
    tasks: number of partitions to split the rows into; None uses one per cluster core.
    rows_per_call: maximum batch size for models that support batching. The function then takes and
        returns lists. A failed batch is retried row by row to isolate the bad rows.
    rows_per_instalment: replies persisted per write, which caps the calls lost if a job stops.
    """

    timeout_s: float | None = None
    calls_per_second: float | None = None
    threads: int = 1
    tasks: int | None = None
    rows_per_call: int | None = None
    rows_per_instalment: int = 100_000

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if value is not None and value <= 0:
                raise ValueError(f"{name} must be positive, not {value}")


def with_reply(
    df: DataFrame,
    output_col: str,
    request: Column | str,
    func: Callable,
    policy: CallPolicy,
) -> DataFrame:
    """Add the text from `func(request)` as `output_col`, plus `call_error`; exactly one is null.

    Every action on the result repeats the calls, so materialize it before reusing it.
    """
    ship_package(df.sparkSession)
    n_tasks = policy.tasks or df.sparkSession.sparkContext.defaultParallelism

    @F.arrow_udf("reply string, call_error string")
    def call_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        limiter = _RateLimiter(
            policy.calls_per_second, n_tasks, TaskContext.get().partitionId()
        )

        def execute_calls(requests: Sequence) -> list:
            return _CallExecutor(func, requests, policy, limiter).run()

        for batch in batches:
            if policy.rows_per_call:
                replies = _call_batched(
                    execute_calls, batch.to_pylist(), policy.rows_per_call
                )
            else:
                replies = execute_calls(batch.to_pylist())
            yield pa.array(map(_outcome, replies), _OUTCOME_TYPE)

    # Mark the UDF nondeterministic so Catalyst does not duplicate it into filters on its output.
    outcome = call_udf.asNondeterministic()(request)
    return (
        df.repartition(n_tasks)
        .withColumn("_outcome", outcome)
        .withColumns(
            {
                output_col: F.col("_outcome.reply"),
                "call_error": F.col("_outcome.call_error"),
            }
        )
        .drop("_outcome")
    )


def process_in_batches(
    df: DataFrame, policy: CallPolicy, process_batch: Callable[[DataFrame], Any]
) -> None:
    """Pass `df` in bounded batches to `process_batch`, which makes the calls and saves the results.

    The input is staged once, and each batch reads only its own files.
    """
    max_rows = policy.rows_per_instalment
    file_col = F.col("_metadata.file_name")
    with workspace(df.sparkSession, "pending-calls") as staging:
        pending_df = staging.store(df, maxRecordsPerFile=max_rows)
        batches, remaining_capacity = [], 0
        for file_name, n_rows in sorted(pending_df.groupBy(file_col).count().collect()):
            if n_rows > remaining_capacity:
                batches.append([])
                remaining_capacity = max_rows
            batches[-1].append(file_name)
            remaining_capacity -= n_rows
        for file_names in batches:
            process_batch(pending_df.filter(file_col.isin(file_names)))


def _call_batched(
    execute_calls: Callable[[list], list], requests: list, batch_size: int
) -> Iterator:
    batches = [list(batch) for batch in batched(requests, batch_size)]
    for batch, result in zip(batches, execute_calls(batches)):
        if isinstance(result, list) and len(result) == len(batch):
            yield from result
        elif len(batch) > 1:
            yield from _call_batched(execute_calls, batch, 1)
        else:
            yield (
                result
                if isinstance(result, BaseException)
                else TypeError("expected one reply")
            )


def _outcome(reply: Any) -> tuple[bytes | None, bytes | None]:
    # Model output truncated mid-character can contain a lone surrogate, which Arrow rejects.
    if isinstance(reply, str):
        return reply.encode(errors="replace"), None
    if not isinstance(reply, BaseException):
        reply = TypeError(f"expected a text as reply, got {type(reply).__name__}")
    return None, f"{type(reply).__name__}: {reply}".encode(errors="replace")


class _RateLimiter:
    """Limits a task to its share of the global call rate. Tasks stagger their first calls."""

    def __init__(self, calls_per_second: float | None, n_tasks: int, partition_id: int):
        interval = 1 / calls_per_second if calls_per_second else 0.0
        self._gap = interval * n_tasks
        self._next_call = time.monotonic() + interval * (partition_id % n_tasks)
        self._lock = threading.Lock()

    def wait(self) -> None:
        if self._gap:
            with self._lock:
                time.sleep(max(0.0, self._next_call - time.monotonic()))
                self._next_call = time.monotonic() + self._gap


class _CallExecutor:
    """Runs requests on worker threads and collects a reply or exception for each.

    A thread that times out cannot be stopped, so it is abandoned and replaced. The worker and the
    timeout monitor race to remove a call from `_started`; only the first records its result.
    """

    def __init__(
        self,
        func: Callable,
        requests: Sequence,
        policy: CallPolicy,
        limiter: _RateLimiter,
    ):
        self._call = func
        self._policy = policy
        self._pacer = limiter
        self._size = len(requests)
        self._waiting = deque(enumerate(requests))
        self._started: dict[int, float] = {}
        self._results: dict[int, Any] = {}
        self._finished = threading.Event()

    def run(self) -> list:
        for _ in range(min(self._policy.threads, self._size)):
            self._start_thread()
        timeout = self._policy.timeout_s
        while self._size and not self._finished.wait(timeout and timeout / 20):
            for index, start_time in self._started.copy().items():
                timed_out = time.monotonic() - start_time > timeout
                if timed_out and self._settle(
                    index, TimeoutError(f"no answer in {timeout:g} s")
                ):
                    self._start_thread()
        return [self._results[index] for index in range(self._size)]

    def _start_thread(self) -> None:
        threading.Thread(target=self._work, daemon=True).start()

    def _work(self) -> None:
        while True:
            try:
                index, request = self._waiting.popleft()
            except IndexError:
                return
            self._pacer.wait()
            self._started[index] = time.monotonic()
            try:
                result = self._call(request)
            except BaseException as error:
                result = error
            if not self._settle(index, result):
                return

    def _settle(self, index: int, result: Any) -> bool:
        if self._started.pop(index, None) is None:
            return False
        self._results[index] = result
        if len(self._results) == self._size:
            self._finished.set()
        return True
