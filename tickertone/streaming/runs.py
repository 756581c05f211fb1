"""Helpers for starting, stopping and replaying streaming queries."""

import signal
import threading
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickertone.functions.times import format_interval
from tickertone.session import overridden
from tickertone.sources.files import Folder
from tickertone.sources.stored import AppendTable

BatchWriter = Callable[[DataFrame, str], bool | None]

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_POLL_INTERVAL_S = 0.2


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries with a given checkpoint location and trigger interval.

    Without `every`, the query processes all available input and then stops. Each state partition
    writes files in every batch, so `state_partitions` defaults to one per core. The partition
    count cannot be changed after the first run.
    """

    checkpoint: Folder
    every: timedelta | None = None
    state_partitions: int | None = None

    def start(
        self, stream: DataFrame, writer: BatchWriter, mode: str = "append"
    ) -> StreamingQuery:
        """Pass each micro-batch to `writer`, with a load id that is stable across replays.

        The id is scoped to this checkpoint, so a fresh start is never mistaken for a replay.
        For stateful streams, `writer` must return False if it skips a replayed batch.
        """
        stream_id = self.checkpoint.remember(
            "stream.json", lambda: uuid.uuid4().hex[:12]
        )
        trigger = (
            {"processingTime": format_interval(self.every)}
            if self.every
            else {"availableNow": True}
        )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if writer(batch, f"{stream_id}-{batch_id}") is False:
                # The sink already has this batch, but it must be evaluated for state to advance.
                batch.write.format("noop").mode("append").save()

        return (
            stream.writeStream.outputMode(mode)
            .option("checkpointLocation", (self.checkpoint / "progress").path)
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )

    def start_stateful(
        self, stream: DataFrame, writer: BatchWriter, mode: str = "append"
    ) -> StreamingQuery:
        """Like `start`, but also set the number of state partitions for a stateful stream."""
        spark = stream.sparkSession
        n_partitions = self.state_partitions or spark.sparkContext.defaultParallelism
        with overridden(spark, {_SHUFFLE_PARTITIONS_KEY: str(n_partitions)}):
            return self.start(stream, writer, mode)


def stop_after_batch(query: StreamingQuery) -> None:
    """Stop a query once the in-flight micro-batch, if any, has been written."""

    def get_last_batch_id() -> int | None:
        progress = query.lastProgress
        return progress.batchId if progress else None

    initial_id = get_last_batch_id()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_last_batch_id() == initial_id
    ):
        query.awaitTermination(_POLL_INTERVAL_S)
    query.stop()


def run_until_signalled(query: StreamingQuery) -> None:
    """Wait for a query to terminate. On SIGINT or SIGTERM, stop it after pending writes finish."""
    stop_requested = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not query.awaitTermination(_POLL_INTERVAL_S):
            if stop_requested.is_set():
                stop_after_batch(query)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def replay(
    start_query: Callable[[], StreamingQuery],
    *feeds: tuple[AppendTable, Sequence[DataFrame]],
) -> StreamingQuery:
    """Replay historical data through a streaming job and return the last query.

    Each feed pairs a source table with the loads to append to it. After each round of appends,
    the job is started from its checkpoint and runs until it has caught up.
    """
    source_tables, histories = zip(*feeds)
    for loads in zip(*histories, strict=True):
        for table, load in zip(source_tables, loads):
            table.append(load)
        query = start_query()
        query.awaitTermination()
    return query
