"""Derive daily closes, price changes and quotes from polled price bars."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.market import is_valid_price, percent_change, trend_label
from tickertone.operators.joins import join_lookup
from tickertone.operators.reduce import last_row_per_key

FETCH_KEY = ["poll_seq", "ticker"]


def get_latest_fetches(df: DataFrame) -> DataFrame:
    """Return the distinct rows (bars or feed items) from each ticker's most recent fetch."""
    latest_polls = df.groupBy("ticker").agg(F.max("poll_seq").alias("poll_seq"))
    return join_lookup(df, latest_polls, FETCH_KEY, "left_semi").distinct()


def daily_closes(bars: DataFrame) -> DataFrame:
    """Return the latest valid bar per ticker and date, since later polls revise earlier ones.

    The result has one row per ticker and day, so window partitions over it stay small at any scale.
    """
    valid_bars = bars.filter(is_valid_price("close_price"))
    return valid_bars.groupBy("ticker", "trade_date").agg(
        F.max_by("close_price", "poll_seq").alias("close_price"),
        F.max("poll_seq").alias("poll_seq"),
        F.max_by("fetched_at", "poll_seq").alias("fetched_at"),
    )


def compute_daily_changes(bars: DataFrame) -> DataFrame:
    """Return each daily close with its previous close, next close and percent change."""
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date")
    closes = daily_closes(bars).select(
        "ticker",
        "trade_date",
        "close_price",
        F.lag("trade_date").over(ticker_window).alias("prev_date"),
        F.lag("close_price").over(ticker_window).alias("prev_close"),
        F.lead("trade_date").over(ticker_window).alias("next_date"),
        F.lead("close_price").over(ticker_window).alias("next_close"),
    )
    change = percent_change(F.col("prev_close"), F.col("close_price"))
    return closes.withColumn("change_pct", change)


def compute_daily_trends(bars: DataFrame) -> DataFrame:
    """Return each daily close with its percent change and the trend label used in headlines."""
    trend = trend_label("change_pct").alias("trend")
    return compute_daily_changes(bars).select(
        "ticker", "trade_date", "close_price", "change_pct", trend
    )


def get_last_two_closes(
    watchlist: DataFrame, bars: DataFrame, as_of: date
) -> DataFrame:
    """Return each watchlist ticker's last two closes as of a date; missing closes are null."""
    changes = compute_daily_changes(bars.filter(F.col("trade_date") <= as_of))
    latest = last_row_per_key(
        changes.drop("next_date", "next_close"), ["ticker"], ["trade_date"]
    )
    return watchlist.join(latest, "ticker", "left").select(
        "ticker",
        "prev_date",
        "prev_close",
        F.col("trade_date").alias("last_date"),
        F.col("close_price").alias("last_close"),
        "change_pct",
    )


def compute_change_per_fetch(bars: DataFrame) -> DataFrame:
    """Compute each fetch's percent change from first to last date; null with under two dates."""
    change = percent_change(
        F.min_by("close_price", "trade_date"), F.max_by("close_price", "trade_date")
    )
    has_multiple_dates = F.min("trade_date") < F.max("trade_date")
    return bars.groupBy(FETCH_KEY).agg(
        F.when(has_multiple_dates, change).alias("change_pct")
    )


def extract_quotes(bars: DataFrame) -> DataFrame:
    """Return each fetch's latest bar as a `quote` if its price is valid; `at` is the fetch time."""
    latest_bars = bars.groupBy(FETCH_KEY).agg(
        F.unix_micros(F.max_by("fetched_at", "trade_date")).alias("fetched_us"),
        F.max_by("close_price", "trade_date").alias("price"),
    )
    return latest_bars.filter(is_valid_price("price")).selectExpr(
        "ticker", "fetched_us AS at", "struct(fetched_us, poll_seq, price) AS quote"
    )
