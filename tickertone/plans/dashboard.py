"""Aggregations and search queries over the signal index.

`docs` are the raw index documents. `signals` are the output of `get_valid_signals`.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.market import is_valid_price
from tickertone.functions.numbers import floor_div
from tickertone.functions.text import WORD_PATTERN, extract_first_cashtag
from tickertone.functions.times import SECOND_US, to_micros, utc_day
from tickertone.functions.verdicts import is_placeholder_ticker
from tickertone.operators.joins import join_lookup
from tickertone.operators.ordering import with_running_max
from tickertone.operators.parsing import with_column_evaluated_once
from tickertone.operators.reduce import sketch_salt, union_all
from tickertone.plans import news

SIGNAL_COLUMNS = ("signal_id", "ticker", "event_time", "score")
UNKNOWN_SOURCE = "unknown"

# 2^14 HyperLogLog registers estimate a distinct count within about 0.8%, using at most 16 KB.
SKETCH_PRECISION = 14

_WHOLE_WORD_TEMPLATE = "(?<![a-z]){}(?![a-z])"
_UNTAGGED_WORD_PATTERN = f"(?<![a-z$]){WORD_PATTERN}"


def get_valid_signals(docs: DataFrame) -> DataFrame:
    """Keep documents with an event time and a valid verdict, adding `ticker` and `score`.

    Failed calls are stored with a score of 0 and would otherwise bias every mean toward neutral.
    """
    return docs.filter(
        F.col("event_time").isNotNull()
        & F.col("sentiment_score").between(-1, 1)
        & ~is_placeholder_ticker(F.col("llm_ticker"))
    ).withColumns(
        {
            "ticker": F.col("llm_ticker"),
            "score": F.col("sentiment_score").cast("double"),
            "source": F.coalesce("source", F.lit(UNKNOWN_SOURCE)),
        }
    )


def score_statistics(count_alias: str = "n_signals") -> list[Column]:
    """Return aggregate expressions for the row count and the mean, minimum and maximum score."""
    return [
        F.count("*").alias(count_alias),
        F.avg("score").alias("mean_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    ]


def ticker_summary(signals: DataFrame) -> DataFrame:
    """Return overall score statistics and the latest score for each ticker."""
    # A numeric ordering key allows hash aggregation, whereas a struct would require a sort.
    event_us = F.unix_micros("event_time").cast("decimal(19,0)")
    order_key = event_us * F.lit(Decimal(1 << 64)) + F.col("signal_id")
    return signals.groupBy("ticker").agg(
        *score_statistics(),
        F.max("event_time").alias("latest_time"),
        F.max_by("score", order_key).alias("latest_score"),
    )


def daily_post_sentiment(scored: DataFrame) -> DataFrame:
    """Compute score statistics by first cashtag and day for posts with a valid score in [-1, 1]."""
    valid_posts = scored.filter(
        (F.col("status") != "format_error") & F.col("sentiment").between(-1, 1)
    )
    grouped = valid_posts.withColumnRenamed("sentiment", "score").groupBy(
        extract_first_cashtag("text").alias("ticker"),
        utc_day("event_time").alias("day"),
    )
    return grouped.agg(*score_statistics("n_posts"))


def drilldown(signals: DataFrame) -> DataFrame:
    """Roll up metrics for the whole market (depth 0) and by ticker (1), day (2) and source (3)."""
    dimensions = ["ticker", "day", "source"]
    metrics = (
        signals.withColumn("day", utc_day("event_time"))
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
            F.count("*").alias("n_signals"),
            F.count_distinct("post_no").alias("n_posts"),
            F.count_if(F.col("score") > 0).alias("n_bullish"),
            F.count_if(F.col("score") < 0).alias("n_bearish"),
            F.avg("score").alias("mean_score"),
        )
    )
    return metrics.select("depth", *metrics.drop("depth").columns)


def score_percentiles(signals: DataFrame, sketch_size: int = 2000) -> DataFrame:
    """Estimate p5, p50 and p95 scores per ticker, with rank error up to about 3 / `sketch_size`."""
    sketch = F.expr(f"kll_sketch_agg_double(score, {sketch_size}) AS sketch")
    merge_sql = f"kll_merge_agg_double(sketch, {sketch_size})"
    percentiles = F.expr(
        f"kll_sketch_get_quantile_double({merge_sql}, array(0.05D, 0.5D, 0.95D))"
    )
    return (
        signals.groupBy("ticker", sketch_salt())
        .agg(F.count("*").alias("n_signals"), sketch)
        .groupBy("ticker")
        .agg(F.sum("n_signals").alias("n_signals"), percentiles.alias("p"))
        .selectExpr("ticker", "n_signals", "p[0] AS p05", "p[1] AS p50", "p[2] AS p95")
    )


def author_sketches(signals: DataFrame) -> DataFrame:
    """Count signals and build a mergeable HyperLogLog sketch of authors per ticker and month."""
    # The sketch ignores empty strings, so add a prefix to count an empty name as an author.
    author = F.concat(F.lit("@"), "author")
    month = F.trunc(utc_day("event_time"), "month")
    partial_sketches = signals.groupBy(
        "ticker", month.alias("month"), sketch_salt()
    ).agg(
        F.count("*").alias("n_signals"),
        F.hll_sketch_agg(author, SKETCH_PRECISION).alias("authors"),
    )
    return partial_sketches.groupBy("ticker", "month").agg(
        F.sum("n_signals").alias("n_signals"),
        F.hll_union_agg("authors").alias("authors"),
    )


def author_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors per ticker from the sketches, by month and overall (`all`)."""
    periods = F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("ticker", "period")
        .agg(
            F.sum("n_signals").alias("n_signals"),
            F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("approx_authors"),
        )
    )


@dataclass(frozen=True)
class SignalSearch:
    """Search criteria: whole words to match or exclude in text and reasoning, and a score range."""

    any_of: Sequence[str] = ()
    none_of: Sequence[str] = ()
    min_score: float = -1.0
    max_score: float = 1.0

    def __post_init__(self) -> None:
        for word in (*self.any_of, *self.none_of):
            if not re.fullmatch(WORD_PATTERN, word.lower()):
                raise ValueError(
                    f"a search word has only the letters a to z, unlike {word!r}"
                )


def search(signals: DataFrame, query: SignalSearch) -> DataFrame:
    """Return the signals matching `query`, with the number of search term matches in `n_hits`."""
    content = F.col("content")

    def count_matches(words: Sequence[str]) -> Column:
        # The much cheaper substring check skips the regex for most rows.
        counts = (
            F.when(
                content.contains(word),
                F.regexp_count(content, F.lit(_WHOLE_WORD_TEMPLATE.format(word))),
            )
            for word in sorted({word.lower() for word in words})
        )
        return sum((count.otherwise(0) for count in counts), F.lit(0))

    matches = signals.filter(F.col("score").between(query.min_score, query.max_score))
    matches = with_column_evaluated_once(
        matches, "content", F.lower(F.concat_ws(" ", "text", "llm_reasoning"))
    )
    matches = with_column_evaluated_once(matches, "n_hits", count_matches(query.any_of))
    if query.any_of:
        matches = matches.filter(F.col("n_hits") > 0)
    return matches.filter(count_matches(query.none_of) == 0).select(
        *SIGNAL_COLUMNS, "n_hits", "text"
    )


def driver_terms(
    signals: DataFrame, top_n: int = 10, min_signals: int = 3
) -> DataFrame:
    """Rank the words most overrepresented in each ticker's bullish and bearish signals.

    The weight is the JLH score (f - b) * f / b, where f and b are the fractions of signals that
    contain the word in that direction and for the ticker overall. Cashtags are excluded.
    """
    group_filters = {
        "bullish": F.col("score") > 0,
        "bearish": F.col("score") < 0,
        "all": F.lit(True),
    }
    counts = F.struct(
        *(
            F.count_if(condition).alias(name)
            for name, condition in group_filters.items()
        )
    )
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(_UNTAGGED_WORD_PATTERN), 0)
    )
    by_word = signals.withColumn("word", F.explode(words)).groupBy("ticker", "word")
    ticker_totals = signals.groupBy("ticker").agg(counts.alias("size"))
    word_stats = join_lookup(
        by_word.agg(counts.alias("n")), ticker_totals, ["ticker"]
    ).selectExpr(
        "ticker",
        "word",
        "n.all AS n_ticker",
        "n.all / size.all AS base",
        """stack(2, 'bullish', n.bullish, size.bullish, 'bearish', n.bearish, size.bearish)
            AS (direction, n_group, group_size)""",
    )
    group_rate = F.try_divide("n_group", "group_size")
    base_rate = F.col("base")
    rank_window = Window.partitionBy("ticker", "direction").orderBy(
        -F.round("weight", 9), "word"
    )
    return (
        word_stats.filter((F.col("n_group") >= min_signals) & (group_rate > base_rate))
        .withColumn("weight", (group_rate - base_rate) * group_rate / base_rate)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("ticker", "direction", "place", "word", "n_group", "n_ticker", "weight")
    )


def coverage(
    watchlist: DataFrame, feed: DataFrame, bars: DataFrame, signals: DataFrame
) -> DataFrame:
    """Report watchlist membership and news, price and signal coverage for tickers in any input."""
    feed_entries = feed.select("ticker", "uuid").distinct()
    valid_price_date = F.when(is_valid_price("close_price"), F.col("trade_date"))
    combined = union_all(
        watchlist.selectExpr("ticker", "true AS watched"),
        feed_entries.select("ticker", news.has_article_id().alias("is_article")),
        bars.select("ticker", valid_price_date.alias("trade_date")).distinct(),
        signals.select("ticker", "event_time"),
    )
    return combined.groupBy("ticker").agg(
        (F.count("watched") > 0).alias("watched"),
        F.count_if("is_article").alias("n_articles"),
        F.count("trade_date").alias("n_price_days"),
        F.count("event_time").alias("n_signals"),
        F.max("event_time").alias("last_signal_time"),
    )


def lateness_audit(docs: DataFrame) -> DataFrame:
    """Report how far documents lag the running maximum event time, by arrival day."""
    arrivals = docs.select(
        "indexed_at", "signal_id", F.unix_micros("event_time").alias("event_us")
    )
    arrivals_with_max = with_running_max(
        arrivals, ["indexed_at", "signal_id"], "event_us", "newest_us"
    )
    lag_us = F.col("newest_us") - F.col("event_us")
    return arrivals_with_max.groupBy(utc_day("indexed_at").alias("day")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("event_us").isNull()).alias("n_untimed"),
        F.count_if(lag_us > to_micros(timedelta(minutes=10))).alias("n_over_10m"),
        F.count_if(lag_us > to_micros(timedelta(hours=1))).alias("n_over_1h"),
        F.count_if(lag_us > to_micros(timedelta(days=1))).alias("n_over_1d"),
        floor_div(F.max(lag_us), SECOND_US).alias("max_behind_s"),
    )
