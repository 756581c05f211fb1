"""Evaluate valid sentiment signals against market prices and news."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.market import (
    context_direction,
    context_move,
    headline_prefix,
    headline_ticker,
    percent_change,
)
from tickertone.functions.times import MINUTE_US, to_micros
from tickertone.operators.joins import join_salted_aggregate, salt_bit
from tickertone.operators.reduce import union_all
from tickertone.operators.timeline import as_of_join, trailing_totals
from tickertone.plans import prices, trends
from tickertone.session import checkpoint

MAX_DAYS_TO_NEXT_CLOSE = 4


def daily_sentiment_returns(signals: DataFrame, bars: DataFrame) -> DataFrame:
    """Join daily sentiment to each close followed by another within `MAX_DAYS_TO_NEXT_CLOSE`.

    `next_date`, `return_pct` and `went_up` describe the forward return to that next close. All
    other columns are known by the end of `trade_date`.
    """
    daily_sentiment = trends.aggregate_daily(
        signals, F.avg(F.signum("score")).alias("net_bullish")
    )
    close = F.col("close_price")
    next_close = F.col("next_close")
    return (
        prices.compute_daily_changes(bars)
        .filter(F.datediff("next_date", "trade_date") <= MAX_DAYS_TO_NEXT_CLOSE)
        .join(
            daily_sentiment.withColumnRenamed("day", "trade_date"),
            ["ticker", "trade_date"],
        )
        .select(
            "ticker",
            "trade_date",
            "mean_score",
            "net_bullish",
            F.log("n_signals").alias("log_signals"),
            "change_pct",
            "next_date",
            percent_change(close, next_close).alias("return_pct"),
            (next_close > close).alias("went_up"),
        )
    )


def return_correlation(
    signals: DataFrame, bars: DataFrame, min_pairs: int = 3
) -> DataFrame:
    """Compute each ticker's correlation between daily sentiment and the next-close return."""
    sentiment = F.col("mean_score")
    returns = F.col("return_pct")
    # F.corr raises in ANSI mode when either column is constant.
    stddev_product = F.stddev_pop(sentiment) * F.stddev_pop(returns)
    pearson = F.try_divide(F.covar_pop(sentiment, returns), stddev_product)
    both_vary = (F.min(sentiment) < F.max(sentiment)) & (
        F.min(returns) < F.max(returns)
    )
    return (
        daily_sentiment_returns(signals, bars)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg(sentiment).alias("mean_sentiment"),
            F.avg(returns).alias("mean_return_pct"),
            F.when((F.count("*") >= min_pairs) & both_vary, pearson).alias(
                "correlation"
            ),
        )
    )


def backtest_by_source(
    signals: DataFrame,
    bars: DataFrame,
    min_strength: float = 0.5,
    holding_period: timedelta = timedelta(hours=24),
    max_quote_age: timedelta = timedelta(hours=72),
) -> DataFrame:
    """Backtest each source's strong signals over a fixed holding period."""
    side = F.signum("score").alias("side")
    trades = (
        signals.filter(F.abs("score") >= min_strength)
        .groupBy("source", "ticker", F.unix_micros("event_time").alias("at"), side)
        .agg(F.count("*").alias("n"))
    )
    trades = checkpoint(trades)
    quotes = checkpoint(prices.extract_quotes(bars))
    priced = _with_entry_and_exit(
        trades, quotes, to_micros(holding_period), to_micros(max_quote_age)
    )

    n = F.col("n")
    change_pct = percent_change(F.col("entry.price"), F.col("exit.price"))
    gain_pct = F.when(
        F.col("entry.poll_seq") != F.col("exit.poll_seq"), change_pct * F.col("side")
    )
    n_priced = F.sum(F.when(gain_pct.isNotNull(), n).otherwise(0))
    return priced.groupBy("source").agg(
        F.sum(n).alias("n_signals"),
        n_priced.alias("n_priced"),
        F.sum(F.when(gain_pct > 0, n).otherwise(0)).alias("n_hits"),
        F.try_divide(F.sum(gain_pct * n), n_priced).alias("mean_gain_pct"),
    )


def _with_entry_and_exit(
    trades: DataFrame, quotes: DataFrame, holding_us: int, max_age_us: int
) -> DataFrame:
    """Add the latest quote as of each trade's entry and exit times, or null if it is stale.

    Exit quotes are shifted back by the holding period, so a single as-of join finds both.
    """
    at = F.col("at")
    offsets = {"entry": 0, "exit": holding_us}
    legs = (
        quotes.select("ticker", (at - offset).alias("at"), F.col("quote").alias(leg))
        for leg, offset in offsets.items()
    )

    def null_if_stale(leg: str) -> Column:
        quote = F.col(leg)["value"]
        return F.when(at + offsets[leg] - quote["fetched_us"] <= max_age_us, quote)

    joined = as_of_join(trades, union_all(*legs), "ticker", [MINUTE_US])
    return joined.withColumns({leg: null_if_stale(leg) for leg in offsets})


def sentiment_by_price_trend(signals: DataFrame) -> DataFrame:
    """Aggregate sentiment on each ticker's own headlines by the price trend in their text."""
    context, score = F.col("context"), F.col("score")
    is_contrarian = ((context == "up") & (score < 0)) | (
        (context == "down") & (score > 0)
    )
    return (
        signals.filter(F.startswith("text", headline_prefix("ticker")))
        .withColumn("context", context_direction("text"))
        .groupBy("ticker", "context")
        .agg(
            F.count("*").alias("n_signals"),
            F.avg(score).alias("mean_score"),
            F.avg(context_move("text")).alias("mean_move_pct"),
            F.count_if(is_contrarian).alias("n_contrary"),
        )
        .filter(context.isNotNull())
    )


def daily_headline_sentiment(indexed_posts: DataFrame) -> DataFrame:
    """Compute the mean score and price trend counts of indexed headlines per ticker and day."""
    direction = context_direction("text")
    is_scored = F.col("status") != "format_error"
    return (
        indexed_posts.filter(F.isnotnull("event_date"))
        .groupBy(
            headline_ticker("text").alias("ticker"), F.col("event_date").alias("day")
        )
        .agg(
            F.count("*").alias("n_posts"),
            F.avg(F.when(is_scored, F.col("sentiment_score"))).alias("mean_score"),
            F.count_if(direction == "up").alias("n_up"),
            F.count_if(direction == "down").alias("n_down"),
        )
    )


def around_news(
    articles: DataFrame,
    signals: DataFrame,
    window_duration: timedelta = timedelta(hours=6),
) -> DataFrame:
    """For each article, aggregate its ticker's signals in the windows before and after its fetch.

    The fetch time itself falls in the later window. Both windows are computed from running totals,
    which avoids a range join between articles and signals.
    """
    at = F.col("at")
    n = F.col("n")
    window_us = to_micros(window_duration)
    pre_fetch_us = F.unix_micros("fetched_at") - 1
    articles = checkpoint(
        articles.select("uuid", "ticker", "fetched_at", pre_fetch_us.alias("at"))
    )
    window_ends = F.explode(F.array(at, at + window_us))
    events = union_all(
        signals.selectExpr("ticker", "unix_micros(event_time) AS at", "score AS value"),
        articles.select(
            "ticker", window_ends.alias("at"), salt_bit("uuid").alias("salt")
        ),
    )
    # A window is "before" for articles fetched at its end and "after" for those at its start.
    sides = F.posexplode(F.array(at, at - window_us)).alias("side", "at")
    totals = trailing_totals(events, "ticker", window_us, MINUTE_US)
    windows = totals.select("ticker", sides, "n", "total", "salts")
    metrics = [
        F.max(F.when(F.col("side") == side_index, value)).alias(f"{metric}_{side}")
        for metric, value in [("n", n), ("mean", F.try_divide("total", n))]
        for side_index, side in enumerate(["before", "after"])
    ]
    window_stats = windows.groupBy("ticker", "at").agg(
        *metrics, F.bit_or("salts").alias("salts")
    )
    return join_salted_aggregate(
        articles, window_stats, ["ticker", "at"], "uuid"
    ).select(
        "uuid",
        "ticker",
        "fetched_at",
        "n_before",
        "n_after",
        "mean_before",
        "mean_after",
    )
