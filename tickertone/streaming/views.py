"""Streaming views of the signal index. Each `start` takes a stream of index documents."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickertone.functions.times import to_micros, utc_day
from tickertone.plans import trends
from tickertone.plans.dashboard import SIGNAL_COLUMNS, get_valid_signals
from tickertone.session import cached
from tickertone.sources.files import Folder
from tickertone.sources.stored import (
    AppendTable,
    MergeOnReadTable,
    MergeTable,
    SnapshotTable,
)
from tickertone.streaming.runs import StreamRunner

_SIGNAL_SCHEMA = "signal_id bigint, ticker string, event_time timestamp, score double"


@dataclass(frozen=True)
class WindowView:
    """Score statistics per ticker and window, including arbitrarily late signals.

    The query is stateless. Each micro-batch appends partial aggregates for the panes (intervals of
    one `slide`) that its signals fall in. These are compacted into one row per pane every
    `recent_loads` batches, and panes are aggregated into windows at read time.
    """

    folder: Folder
    length: timedelta = timedelta(hours=1)
    slide: timedelta = timedelta(hours=1)
    recent_loads: int = 100

    def __post_init__(self) -> None:
        if self.length % self.slide:
            raise ValueError("the length of a window must be a multiple of its slide")

    @property
    def panes(self) -> MergeOnReadTable:
        return MergeOnReadTable(
            self.folder,
            "ticker string, start timestamp, n_signals bigint, score_sum double,"
            " min_score double, max_score double",
            slice_by=F.unix_date(utc_day("start")),
            reduce=trends.combine_panes,
        )

    def start(self, docs: DataFrame, run: StreamRunner) -> StreamingQuery:
        return run.start(
            get_valid_signals(docs).select("ticker", "event_time", "score"), self._take
        )

    def read(self) -> DataFrame:
        return trends.aggregate_windows(self.panes.read(), self.length, self.slide)

    def _take(self, signals: DataFrame, load_id: str) -> None:
        self.panes.append(trends.panes(signals, self.slide), load_id)
        self.panes.fold(self.recent_loads)


@dataclass(frozen=True)
class LatestSignalView:
    """The latest signal per watchlist ticker by event time; older signals never overwrite it."""

    folder: Folder
    watchlist: DataFrame

    @property
    def table(self) -> MergeTable:
        return MergeTable(
            self.folder,
            "ticker string, signal_id bigint, event_time timestamp, score double,"
            " reasoning string, n_signals bigint",
            slice_by=F.lit(0),
        )

    def start(self, docs: DataFrame, run: StreamRunner) -> StreamingQuery:
        reasoning = F.col("llm_reasoning").alias("reasoning")
        latest_signal = F.max(F.struct("event_time", "signal_id", "score", reasoning))
        latest_by_ticker = (
            get_valid_signals(docs)
            .join(self.watchlist, "ticker", "left_semi")
            .groupBy("ticker")
            .agg(latest_signal.alias("newest"), F.count("*").alias("n_signals"))
            .select("ticker", "newest.*", "n_signals")
        )
        return run.start_stateful(latest_by_ticker, self._take, mode="update")

    def _take(self, updates: DataFrame, load_id: str) -> bool:
        with cached(updates):
            return self.table.upsert(updates, ["ticker"], load_id)


@dataclass(frozen=True)
class SpikeAlerts:
    """Emits one alert per sentiment spike, for signals out of order by at most `lateness`.

    A signal is evaluated once the watermark passes it. Between batches, a snapshot table stores
    the pending signals and each ticker's lookback history. Unlike per-key operator state, this
    lets the batch rule distribute a hot ticker's signals across many tasks. Signals that arrive
    behind the watermark cannot be evaluated in event-time order and are written to `too_late`.
    """

    folder: Folder
    rule: trends.SpikeRule = trends.SpikeRule()
    lateness: timedelta = timedelta(minutes=10)

    @property
    def alerts(self) -> AppendTable:
        schema = f"{_SIGNAL_SCHEMA}, baseline double, n_history int, direction string"
        return AppendTable(self.folder / "alerts", schema)

    @property
    def too_late(self) -> AppendTable:
        return AppendTable(self.folder / "too_late", _SIGNAL_SCHEMA)

    @property
    def carried(self) -> SnapshotTable:
        return SnapshotTable(self.folder / "carried", _SIGNAL_SCHEMA)

    def start(self, docs: DataFrame, run: StreamRunner) -> StreamingQuery:
        return run.start(
            get_valid_signals(docs).select(*SIGNAL_COLUMNS, "indexed_at"), self._take
        )

    def finish(self) -> None:
        """Evaluate the signals that are still pending after the input has ended."""
        buffered_signals = self.carried.read()
        max_event_us = buffered_signals.agg(F.unix_micros(F.max("event_time"))).first()[
            0
        ]
        if max_event_us is not None:
            self._judge(buffered_signals, max_event_us + 1, f"finish-{max_event_us}")

    def _take(self, batch: DataFrame, load_id: str) -> None:
        if self.carried.versions.has(load_id):
            return
        event_us = F.unix_micros("event_time")
        watermark_us = self._judged_until()
        # Cap event time at arrival time so a future-dated post cannot make subsequent signals late.
        capped_event_us = F.least(event_us, F.unix_micros("indexed_at"))
        with cached(batch):
            min_event_us, max_event_us = batch.agg(
                F.min(event_us), F.max(capped_event_us)
            ).first()
            if max_event_us is None:
                return
            if min_event_us < watermark_us:
                self.too_late.append(batch.filter(event_us < watermark_us), load_id)
            on_time_signals = batch.filter(event_us >= watermark_us).drop("indexed_at")
            signals = self.carried.read().unionByName(on_time_signals)
            self._judge(signals, max_event_us - to_micros(self.lateness), load_id)

    def _judge(self, signals: DataFrame, watermark_us: int, load_id: str) -> None:
        event_us = F.unix_micros("event_time")
        prev_watermark_us = self._judged_until()
        watermark_us = max(watermark_us, prev_watermark_us)
        finalized = signals.filter(event_us < watermark_us)
        pending = signals.filter(event_us >= watermark_us)
        self.alerts.append(
            trends.detect_spikes(finalized, self.rule).filter(
                event_us >= prev_watermark_us
            ),
            load_id,
        )

        # Spark applies this per-ticker limit both before and after the shuffle.
        recency_window = Window.partitionBy("ticker").orderBy(
            F.desc("event_time"), F.desc("signal_id")
        )
        ranked = finalized.withColumn("age", F.row_number().over(recency_window))
        history = ranked.filter(F.col("age") <= self.rule.lookback).drop("age")
        self.carried.replace(
            history.unionByName(pending), load_id, {"judged_until_us": watermark_us}
        )

    def _judged_until(self) -> int:
        metadata = self.carried.notes()
        return metadata["judged_until_us"] if metadata else -(1 << 63)
