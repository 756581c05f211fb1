"""Batch and streaming queries for sentiment trends over time."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickertone.plans import trends
from tickertone.plans.dashboard import get_valid_signals
from tickertone.queries import sql_parts as sql
from tickertone.session import new_scratch_folder
from tickertone.sources.stored import AppendTable
from tickertone.sources.tables import read_table, split_into_loads
from tickertone.streaming.runs import StreamRunner, replay
from tickertone.streaming.views import LatestSignalView, SpikeAlerts, WindowView

# Schema of the index document columns that the streaming views read.
_STREAMED_DOC = """
    signal_id bigint, event_time timestamp, indexed_at timestamp, source string,
    llm_ticker string, sentiment_score float, llm_reasoning string
"""


def hourly_sentiment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly sentiment series per ticker for charting, forward-filling short gaps.

    A mean is forward-filled for up to 24 hours, and `age_hours` shows how stale it is.
    """
    return trends.build_hourly_series(_read_signals(spark, data_dir))


HOURLY_SENTIMENT_SERIES_SQL = f"""
WITH {sql.SIGNALS_CTE}, hours AS (
    SELECT ticker, hour_start AS active, count(*) AS n, avg(score) AS mean_score
    FROM signals GROUP BY ALL)
SELECT ticker, active + to_hours(age) AS hour_start, if(age = 0, n, 0) AS n_signals, mean_score,
    age::INT AS age_hours
FROM (SELECT *, unnest(range(25)) AS age FROM hours)
QUALIFY age = min(age) OVER (PARTITION BY ticker, hour_start)
"""


def sentiment_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ticker's trailing six-hour average sentiment to each signal.

    Both window bounds are inclusive, so signals with the same timestamp get the same average.
    """
    return trends.with_moving_average(_read_signals(spark, data_dir))


SENTIMENT_MOVING_AVG_SQL = f"""
WITH {sql.SIGNALS_CTE}
SELECT signal_id, ticker, event_time, score,
    count(*) OVER recent AS n_window, avg(score) OVER recent AS moving_avg
FROM signals
WINDOW recent AS (PARTITION BY ticker ORDER BY event_time RANGE INTERVAL 6 HOURS PRECEDING)
"""


def sentiment_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for every signal that deviates sharply from its ticker's recent sentiment.

    A spike differs by at least 0.75 from the mean of the previous 20 signals. At least five prior
    signals are required.
    """
    return trends.detect_spikes(_read_signals(spark, data_dir))


SENTIMENT_SPIKES_SQL = f"""
WITH {sql.SIGNALS_CTE}
SELECT signal_id, ticker, event_time, score, avg(score) OVER history AS baseline,
    (count(*) OVER history)::INT AS n_history, if(score > baseline, 'up', 'down') AS direction
FROM signals
WINDOW history AS (
    PARTITION BY ticker ORDER BY event_time, signal_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY n_history >= 5 AND abs(score - baseline) >= 0.75
"""


def decayed_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's end-of-day sentiment using exponential decay with a one-day half-life.

    `total_weight` indicates how much recent data supports the score.
    """
    return trends.compute_decayed_mean(_read_signals(spark, data_dir))


DECAYED_SENTIMENT_SQL = f"""
WITH {sql.SIGNALS_CTE}, days AS (SELECT ticker, day, count(*) AS n_signals FROM signals GROUP BY ALL),
weighted AS (
    SELECT d.*, score, pow(0.5, (epoch(d.day + 1) - epoch(event_time)) / 86400) AS weight
    FROM days d JOIN signals s ON s.ticker = d.ticker AND s.day <= d.day)
SELECT ticker, day, n_signals, sum(weight) AS total_weight,
    sum(weight * score) / sum(weight) AS decayed_score
FROM weighted GROUP BY ALL
"""


def top_sentiment_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top ten tickers by absolute sentiment change since their previous active day.

    An active day has at least three signals. The previous one must be at most seven days earlier.
    """
    return trends.rank_top_movers(_read_signals(spark, data_dir))


TOP_SENTIMENT_MOVERS_SQL = f"""
WITH {sql.SIGNALS_CTE}, days AS (
    SELECT ticker, day, avg(score) AS mean_score FROM signals GROUP BY ALL HAVING count(*) >= 3),
moves AS (
    SELECT *, lag(mean_score) OVER dates AS prev_mean_score, mean_score - prev_mean_score AS change
    FROM days WINDOW dates AS (PARTITION BY ticker ORDER BY day)
    QUALIFY day - lag(day) OVER dates <= 7)
SELECT day, (row_number() OVER by_move)::INT AS place, ticker, mean_score, prev_mean_score, change
FROM moves WINDOW by_move AS (PARTITION BY day ORDER BY round(abs(change), 9) DESC, ticker)
QUALIFY place <= 10
"""


def mention_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a ticker's mention volume surges.

    A surge has at least three signals and at least four times the previous 24 hours' hourly mean.
    """
    return trends.detect_volume_surges(_read_signals(spark, data_dir))


MENTION_SURGES_SQL = f"""
WITH {sql.SIGNALS_CTE}, hours AS (
    SELECT ticker, hour_start, count(*) AS n_signals, avg(score) AS mean_score,
        count(DISTINCT author) AS n_authors
    FROM signals GROUP BY ALL)
SELECT h.ticker, h.hour_start, h.n_signals, coalesce(sum(p.n_signals), 0)::BIGINT AS n_previous,
    h.mean_score, h.n_authors
FROM hours h LEFT JOIN hours p ON p.ticker = h.ticker
    AND p.hour_start < h.hour_start AND p.hour_start >= h.hour_start - INTERVAL 24 HOURS
GROUP BY ALL HAVING h.n_signals >= 3 AND 6 * h.n_signals >= n_previous
"""


def stream_ticker_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a streaming view of hourly sentiment per ticker.

    A late signal updates its event-time window, no matter how late it arrives.
    """
    view = WindowView(new_scratch_folder(spark, "hourly-view"))
    _replay_index(spark, data_dir, "indexed_at", view.start)
    return view.read().drop("window_end")


STREAM_TICKER_SENTIMENT_SQL = f"""
WITH {sql.SIGNALS_CTE}
SELECT ticker, hour_start AS window_start, count(*) AS n_signals, avg(score) AS mean_score,
    min(score) AS min_score, max(score) AS max_score
FROM signals GROUP BY ALL
"""


def stream_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a streaming average per ticker over a six-hour window that slides every hour."""
    view = WindowView(new_scratch_folder(spark, "moving-view"), timedelta(hours=6))
    _replay_index(spark, data_dir, "indexed_at", view.start)
    return view.read().selectExpr(
        "ticker", "window_start", "window_end", "n_signals", "mean_score AS moving_avg"
    )


STREAM_MOVING_AVG_SQL = f"""
WITH {sql.SIGNALS_CTE}
SELECT ticker, hour_start - to_hours(back) AS window_start,
    hour_start + to_hours(6 - back) AS window_end, count(*) AS n_signals, avg(score) AS moving_avg
FROM (SELECT *, unnest(range(6)) AS back FROM signals) GROUP BY ALL
"""


def stream_latest_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a streaming view of the latest signal for each watchlist ticker.

    Signals are ordered by event time, so a late signal is counted but never replaces a newer one.
    """
    view = LatestSignalView(
        new_scratch_folder(spark, "board"), read_table(spark, data_dir, "watchlist")
    )
    _replay_index(spark, data_dir, "indexed_at", view.start)
    return view.table.read()


STREAM_LATEST_SENTIMENT_SQL = f"""
WITH {sql.SIGNALS_CTE}
SELECT ticker, signal_id, event_time, score, llm_reasoning AS reasoning,
    count(*) OVER (PARTITION BY ticker) AS n_signals
FROM signals JOIN watchlist USING (ticker)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY event_time DESC, signal_id DESC) = 1
"""


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit streaming spike alerts exactly once, preserving per-ticker state across restarts.

    The alerts match `sentiment_spikes`. Each is delayed ten minutes to allow for out-of-order signals.
    """
    detector = SpikeAlerts(new_scratch_folder(spark, "spike-alerts"))
    _replay_index(spark, data_dir, "event_time", detector.start)
    detector.finish()
    return detector.alerts.read()


STREAM_SPIKE_ALERTS_SQL = SENTIMENT_SPIKES_SQL


def _read_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_signals(read_table(spark, data_dir, "signal_docs"))


def _replay_index(
    spark: SparkSession, data_dir: str, order: str, start: Callable[..., StreamingQuery]
) -> None:
    work_dir = new_scratch_folder(spark, "index-replay")
    source = AppendTable(work_dir / "inbox", _STREAMED_DOC)
    loads = split_into_loads(read_table(spark, data_dir, "signal_docs"), order)
    replay(
        partial(start, source.read_stream(), run=StreamRunner(work_dir / "checkpoint")),
        (source, loads),
    )
