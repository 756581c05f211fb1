"""Queries over price bars."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickertone.functions.market import trend_label
from tickertone.functions.numbers import finite_or_null
from tickertone.jobs.ingest import poll_prices
from tickertone.jobs.upkeep import DailyCloses, apply_loads
from tickertone.operators.calls import CallPolicy
from tickertone.plans import prices
from tickertone.queries import sql_parts as sql
from tickertone.session import new_scratch_folder
from tickertone.sources.recorded import build_recorded_fetcher
from tickertone.sources.tables import read_table, split_into_loads


def poll_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll prices for the watchlist and return the current trends used to enrich news posts.

    The fetcher replays each ticker's latest recorded bars. A failed fetch leaves only the affected
    ticker without a trend.
    """
    work_dir = new_scratch_folder(spark, "poll-prices")
    watchlist = read_table(spark, data_dir, "watchlist")
    bars = prices.get_latest_fetches(read_table(spark, data_dir, "price_bars"))
    fetcher = build_recorded_fetcher(bars, work_dir / "recorded")
    landing = poll_prices(
        watchlist, fetcher, work_dir / "landing", poll_seq=0, policy=CallPolicy()
    )
    return watchlist.join(
        prices.compute_change_per_fetch(landing.read()), "ticker", "left"
    ).select(
        "ticker",
        finite_or_null("change_pct").alias("change_pct"),
        trend_label("change_pct").alias("trend"),
    )


POLL_PRICE_TRENDS_SQL = f"""
WITH latest AS (
    SELECT * FROM price_bars QUALIFY poll_seq = max(poll_seq) OVER (PARTITION BY ticker)),
fetches AS (
    SELECT ticker, list(close_price ORDER BY trade_date) AS prices,
        (prices[-1] - prices[1]) / prices[1] * 100 AS change
    FROM latest GROUP BY ticker HAVING count(DISTINCT trade_date) > 1)
SELECT ticker, CASE WHEN isfinite(change) THEN change END AS change_pct,
    {sql.trend("change")} AS trend
FROM watchlist LEFT JOIN fetches USING (ticker)
"""


def recent_price_history(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 11, 15)
) -> DataFrame:
    """Return each watchlist ticker's last two daily closes as of a date, and the percent change."""
    return prices.get_last_two_closes(
        read_table(spark, data_dir, "watchlist"),
        read_table(spark, data_dir, "price_bars"),
        as_of,
    )


RECENT_PRICE_HISTORY_SQL = f"""
WITH {sql.CLOSES_CTE}, latest AS (
    SELECT * FROM closes
    WHERE trade_date <= DATE '2024-11-15' AND (next_date IS NULL OR next_date > DATE '2024-11-15'))
SELECT ticker, prev_date, prev_close, trade_date AS last_date, close_price AS last_close, change_pct
FROM watchlist LEFT JOIN latest USING (ticker)
"""


def daily_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's day-over-day price change and trend label.

    A day's close is the last positive, finite price fetched for it. Days without one are skipped.
    """
    return prices.compute_daily_trends(read_table(spark, data_dir, "price_bars"))


DAILY_PRICE_TRENDS_SQL = f"""
WITH {sql.CLOSES_CTE}
SELECT ticker, trade_date, close_price, change_pct, {sql.trend("change_pct")} AS trend FROM closes
"""


def upsert_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert price bars into the daily closes table, with later fetches overwriting earlier ones.

    Bars without a positive, finite price are rejected and never overwrite an existing close.
    """
    closes = DailyCloses(new_scratch_folder(spark, "daily-closes"))
    apply_loads(
        closes,
        split_into_loads(read_table(spark, data_dir, "price_bars"), "poll_seq", 2),
    )
    return closes.read()


UPSERT_DAILY_CLOSES_SQL = f"""
WITH {sql.CLOSES_CTE} SELECT ticker, trade_date, close_price, poll_seq, fetched_at FROM closes
"""
