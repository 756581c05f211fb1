"""Sentiment trends per ticker. All functions expect valid signals.

Windows partitioned only by ticker are limited to hourly or daily aggregates, whose size is bounded
by the date range. Signal-level windows use operators that spread a skewed ticker across tasks.
"""

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.numbers import floor_to
from tickertone.functions.times import (
    HOUR_S,
    MINUTE_US,
    format_interval,
    to_micros,
    utc_day,
    truncate_to_utc_hour,
)
from tickertone.operators.joins import join_salted_aggregate, join_lookup, salt_bit
from tickertone.operators.ordering import with_rolling_aggregates
from tickertone.operators.timeline import trailing_totals
from tickertone.plans.dashboard import SIGNAL_COLUMNS

# After this many half-lives, a double-precision weight underflows to zero.
_UNDERFLOW_HALF_LIVES = 1075


def aggregate_hourly(signals: DataFrame) -> DataFrame:
    """Compute the signal count and mean score per ticker and UTC hour."""
    grouped = signals.groupBy(
        "ticker", truncate_to_utc_hour("event_time").alias("hour_start")
    )
    return grouped.agg(
        F.count("*").alias("n_signals"), F.avg("score").alias("mean_score")
    )


def aggregate_daily(signals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the signal count, mean score and any extra aggregates per ticker and UTC day."""
    grouped = signals.groupBy("ticker", utc_day("event_time").alias("day"))
    return grouped.agg(
        F.count("*").alias("n_signals"), F.avg("score").alias("mean_score"), *extra_aggs
    )


def panes(signals: DataFrame, duration: timedelta) -> DataFrame:
    """Compute partial aggregates per ticker and time pane, mergeable with `combine_panes`."""
    start = F.timestamp_micros(
        floor_to(F.unix_micros("event_time"), to_micros(duration))
    )
    score_cols = (
        F.col("score").alias(name) for name in ("score_sum", "min_score", "max_score")
    )
    partials = signals.select(
        "ticker", start.alias("start"), F.lit(1).alias("n_signals"), *score_cols
    )
    return combine_panes(partials)


def combine_panes(totals: DataFrame, by: Column | str = "start") -> DataFrame:
    """Merge partial aggregates into one row per ticker and pane, or per ticker and coarser key."""
    return totals.groupBy("ticker", by).agg(
        F.sum("n_signals").alias("n_signals"),
        F.sum("score_sum").alias("score_sum"),
        F.min("min_score").alias("min_score"),
        F.max("max_score").alias("max_score"),
    )


def aggregate_windows(
    totals: DataFrame, duration: timedelta, slide: timedelta
) -> DataFrame:
    """Roll up panes into score statistics per ticker over tumbling or sliding windows.

    The pane duration must evenly divide both `duration` and `slide`.
    """
    return combine_panes(
        totals, F.window("start", format_interval(duration), format_interval(slide))
    ).selectExpr(
        "ticker",
        "window.start AS window_start",
        "window.end AS window_end",
        "n_signals",
        "score_sum / n_signals AS mean_score",
        "min_score",
        "max_score",
    )


def build_hourly_series(signals: DataFrame, max_fill_hours: int = 24) -> DataFrame:
    """Build an hourly mean score series per ticker, forward-filling up to `max_fill_hours`."""
    ticker_window = Window.partitionBy("ticker").orderBy("hour_start")
    start = F.unix_seconds("hour_start")
    age = F.col("age_hours")
    gap_hours = ((F.lead(start).over(ticker_window) - start) / HOUR_S - 1).cast("int")
    return (
        aggregate_hourly(signals)
        .withColumn("carried", F.least(gap_hours, F.lit(max_fill_hours)))
        .withColumn("age_hours", F.explode(F.sequence(F.lit(0), "carried")))
        .select(
            "ticker",
            F.timestamp_seconds(start + age * HOUR_S).alias("hour_start"),
            F.when(age == 0, F.col("n_signals")).otherwise(0).alias("n_signals"),
            "mean_score",
            "age_hours",
        )
    )


def with_moving_average(
    signals: DataFrame, span: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Add the ticker's mean score over the trailing `span` (bounds inclusive) to each signal."""
    timestamped = signals.select(
        *SIGNAL_COLUMNS, F.unix_micros("event_time").alias("at")
    )
    points = timestamped.withColumns(
        {"value": F.col("score"), "salt": salt_bit("signal_id")}
    )
    totals = trailing_totals(points, "ticker", to_micros(span), MINUTE_US, closed=True)
    return join_salted_aggregate(
        timestamped, totals, ["ticker", "at"], "signal_id"
    ).selectExpr(*SIGNAL_COLUMNS, "n AS n_window", "total / n AS moving_avg")


@dataclass(frozen=True)
class SpikeRule:
    """Spike detection settings.

    A spike deviates by at least `threshold` from the mean of the ticker's previous `lookback`
    scores, given at least `min_history` of them.
    """

    lookback: int = 20
    min_history: int = 5
    threshold: float = 0.75


def detect_spikes(signals: DataFrame, rule: SpikeRule = SpikeRule()) -> DataFrame:
    """Return signals whose score deviates sharply from the ticker's rolling baseline."""
    rolling_aggs = {"baseline": F.avg("score"), "n_history": F.count("*")}
    signals = signals.select(*SIGNAL_COLUMNS)
    with_baseline = with_rolling_aggregates(
        signals, "ticker", ["event_time", "signal_id"], rule.lookback, rolling_aggs
    )
    deviation = F.col("score") - F.col("baseline")
    n_history = F.col("n_history")
    alerts = with_baseline.filter(
        (n_history >= rule.min_history) & (F.abs(deviation) >= rule.threshold)
    )
    direction = F.when(deviation > 0, "up").otherwise("down")
    return alerts.withColumns(
        {"n_history": n_history.cast("int"), "direction": direction}
    )


def compute_decayed_mean(
    signals: DataFrame, half_life: timedelta = timedelta(days=1)
) -> DataFrame:
    """Compute each ticker's exponentially weighted mean score at the end of each active day.

    Signals are first decayed to the end of their own day and summed, then the daily sums are
    decayed across days.
    """
    half_life_days = half_life / timedelta(days=1)
    day_us = to_micros(timedelta(days=1))
    until_midnight_us = day_us - F.pmod(F.unix_micros("event_time"), F.lit(day_us))
    weight = F.pow(0.5, until_midnight_us / to_micros(half_life))
    daily_totals = aggregate_daily(
        signals,
        F.sum(weight).alias("weight"),
        F.sum(weight * F.col("score")).alias("weighted"),
    ).withColumn("day_no", F.unix_date("day"))

    lookback_days = math.ceil(_UNDERFLOW_HALF_LIVES * half_life_days)
    lookback_window = (
        Window.partitionBy("ticker").orderBy("day_no").rangeBetween(-lookback_days, 0)
    )
    history = F.collect_list(F.struct("day_no", "weight", "weighted")).over(
        lookback_window
    )

    def sum_with_decay(field: str) -> Column:
        def accumulate(acc: Column, entry: Column) -> Column:
            half_lives = (F.col("day_no") - entry["day_no"]) / half_life_days
            return acc + entry[field] * F.pow(0.5, half_lives)

        return F.aggregate("past", F.lit(0.0), accumulate)

    return (
        daily_totals.withColumn("past", history)
        .withColumns(
            {
                "total_weight": sum_with_decay("weight"),
                "total": sum_with_decay("weighted"),
            }
        )
        .selectExpr(
            "ticker",
            "day",
            "n_signals",
            "total_weight",
            "total / total_weight AS decayed_score",
        )
    )


def rank_top_movers(
    signals: DataFrame, top_n: int = 10, min_signals: int = 3, max_gap_days: int = 7
) -> DataFrame:
    """Rank each day's top tickers by absolute mean score change since their previous active day."""
    ticker_window = Window.partitionBy("ticker").orderBy("day")
    # Round so that floating-point summation order cannot break ties between equal changes.
    rank_window = Window.partitionBy("day").orderBy(
        F.round(F.abs("change"), 9).desc(), "ticker"
    )
    return (
        aggregate_daily(signals)
        .filter(F.col("n_signals") >= min_signals)
        .withColumn("prev_day", F.lag("day").over(ticker_window))
        .withColumn("prev_mean_score", F.lag("mean_score").over(ticker_window))
        .filter(F.datediff("day", "prev_day") <= max_gap_days)
        .withColumn("change", F.col("mean_score") - F.col("prev_mean_score"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("day", "place", "ticker", "mean_score", "prev_mean_score", "change")
    )


def detect_volume_surges(
    signals: DataFrame, factor: int = 4, min_signals: int = 3, lookback_hours: int = 24
) -> DataFrame:
    """Return hours in which a ticker's signal count is at least `factor` times its trailing mean.

    Surges are detected from counts first, so authors are shuffled only for the surge hours.
    """
    key_cols = ["ticker", "hour_start"]
    n_signals = F.col("n_signals")
    ticker_window = Window.partitionBy("ticker").orderBy(F.unix_seconds("hour_start"))
    n_previous = F.sum(n_signals).over(
        ticker_window.rangeBetween(-lookback_hours * HOUR_S, -1)
    )
    surges = (
        aggregate_hourly(signals)
        .withColumn("n_previous", F.coalesce(n_previous, F.lit(0)))
        .filter(n_signals >= min_signals)
        .filter(n_signals * lookback_hours >= F.col("n_previous") * factor)
        .select(*key_cols, "n_signals", "n_previous", "mean_score")
    )
    authors = signals.select(
        "ticker", truncate_to_utc_hour("event_time").alias("hour_start"), "author"
    )
    return (
        join_lookup(authors, surges, key_cols)
        .groupBy(surges.columns)
        .agg(F.count_distinct("author").alias("n_authors"))
    )
