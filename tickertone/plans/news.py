"""Transform the polled news feed into articles and headline posts.

A feed item is one row of the feed. An article is all items that share a `uuid`, across tickers.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.market import format_headline, trend_label
from tickertone.functions.numbers import floor_div, floor_to
from tickertone.functions.times import to_micros, utc_day
from tickertone.operators.joins import (
    join_salted_aggregate,
    join_lookup,
    join_aggregate,
    prefilter_history,
    salt_bit,
)
from tickertone.operators.ordering import with_row_index
from tickertone.operators.reduce import first_row_per_key, union_all
from tickertone.plans import prices

FEED_ITEM_KEY = ["poll_seq", "ticker", "item_pos"]

# Headline post defaults: source, author when the publisher is missing, article id prefix length.
NEWS_SOURCE = "Yahoo Finance"
DEFAULT_AUTHOR = "Financial Reporter"
POST_ID_LENGTH = 8


def has_article_id() -> Column:
    return F.col("uuid") != ""


def filter_has_article_id(feed: DataFrame) -> DataFrame:
    """Keep feed items whose article id is neither null nor empty."""
    return feed.filter(has_article_id())


def filter_by_watchlist(feed: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Keep items with an article id and a watchlist ticker, adding its polling order as `pos`."""
    return filter_has_article_id(feed).join(watchlist, "ticker")


def get_first_seen_articles(feed: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return each watchlist article's first occurrence, by poll, watchlist and feed order."""
    return first_row_per_key(
        filter_by_watchlist(feed, watchlist), ["uuid"], ["poll_seq", "pos", "item_pos"]
    )


def headline_posts(
    articles: DataFrame, bars: DataFrame, source: str = NEWS_SOURCE
) -> DataFrame:
    """Build one post per article, with the price trend from the same fetch in its text."""
    enriched = join_aggregate(
        articles, prices.compute_change_per_fetch(bars), prices.FETCH_KEY, "left"
    )
    return enriched.select(
        "uuid",
        _post_id(),
        F.coalesce("publish_time", F.unix_seconds("fetched_at")).alias("epoch_s"),
        F.lit(source).alias("source"),
        format_headline("ticker", "title", trend_label("change_pct")).alias("text"),
        F.coalesce("publisher", F.lit(DEFAULT_AUTHOR)).alias("author"),
        "fetched_at",
    )


def split_latest_day(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into earlier rows and rows from the latest UTC day of `fetched_at`."""
    max_fetched_us = F.unix_micros(F.max("fetched_at"))
    day_start_us = (
        feed.agg(floor_to(max_fetched_us, to_micros(timedelta(days=1)))).first()[0] or 0
    )
    is_new = F.col("fetched_at") >= F.timestamp_micros(F.lit(day_start_us))
    return feed.filter(~is_new), feed.filter(is_new)


def find_new_articles(
    batch: DataFrame, history: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Return the first occurrence of each article that is in the batch but not in the history.

    Both inputs are filtered to watchlist tickers before they are compared.
    """
    seen_ids = (
        filter_by_watchlist(prefilter_history(history, batch, "uuid"), watchlist)
        .select("uuid")
        .distinct()
    )
    return get_first_seen_articles(batch, watchlist).join(seen_ids, "uuid", "left_anti")


def with_as_of_price_change(feed: DataFrame, bars: DataFrame) -> DataFrame:
    """Join each distinct feed item to the latest completed daily change as of its fetch time.

    The change is looked up once per ticker and day, so window partitions hold one row per day.
    """
    feed_items = feed.select(*FEED_ITEM_KEY, "uuid", utc_day("fetched_at").alias("day"))
    closes = prices.compute_daily_changes(bars).select(
        "ticker",
        F.date_add("trade_date", 1).alias("day"),
        F.struct(F.col("trade_date").alias("context_date"), "change_pct").alias(
            "context"
        ),
    )
    latest_context = F.max(F.max("context")).over(
        Window.partitionBy("ticker").orderBy("day")
    )
    ticker_days = union_all(feed_items.select("ticker", "day").distinct(), closes)
    daily_context = ticker_days.groupBy("ticker", "day").agg(
        latest_context.alias("context")
    )
    joined = join_lookup(feed_items.distinct(), daily_context, ["ticker", "day"])
    return joined.select(*FEED_ITEM_KEY, "uuid", "context.*")


def find_post_id_collisions(feed: DataFrame) -> DataFrame:
    """Return articles whose truncated id collides with that of another article."""
    articles = (
        filter_has_article_id(feed).select("uuid").distinct().select("uuid", _post_id())
    )
    id_counts = articles.groupBy("post_id").agg(
        F.count("*").alias("n_articles"), F.bit_or(salt_bit("uuid")).alias("salts")
    )
    collisions = join_salted_aggregate(
        articles, id_counts.filter(F.col("n_articles") > 1), ["post_id"], "uuid"
    )
    return collisions.select("uuid", "post_id", "n_articles")


def build_publisher_report(feed: DataFrame) -> DataFrame:
    """Report missing-field counts and exact publish-to-fetch delay percentiles per publisher."""
    feed_items = filter_has_article_id(feed).select(
        "uuid",
        *FEED_ITEM_KEY,
        F.coalesce("publisher", F.lit(DEFAULT_AUTHOR)).alias("publisher"),
        (F.coalesce("title", F.lit("")) == "").alias("untitled"),
        F.col("publish_time").isNull().alias("untimed"),
        F.try_subtract(F.unix_seconds("fetched_at"), "publish_time").alias("delay"),
    )
    articles = first_row_per_key(feed_items, ["uuid"], FEED_ITEM_KEY).drop(
        *FEED_ITEM_KEY
    )
    # A global sort avoids skew by ranking a dominant publisher's delays across many tasks.
    ranked = with_row_index(articles, ["publisher", "delay", "uuid"])
    delay = F.col("delay")

    def get_percentile_position(percentile: int) -> Column:
        rank = floor_div(F.count_if(delay >= 0) * percentile + 99, 100)
        return F.min(F.when(delay >= 0, F.col("position"))) + rank - 1

    def get_delay_at(position_col: str) -> Column:
        return F.max(F.when(F.col("position") == F.col(position_col), delay))

    report = ranked.groupBy("publisher").agg(
        F.count("*").alias("n_articles"),
        F.count_if("untitled").alias("n_untitled"),
        F.count_if("untimed").alias("n_untimed"),
        F.count_if(delay < 0).alias("n_ahead"),
        get_percentile_position(50).alias("median_at"),
        get_percentile_position(95).alias("p95_at"),
    )
    return (
        join_lookup(ranked, report, ["publisher"])
        .groupBy(report.drop("median_at", "p95_at").columns)
        .agg(
            get_delay_at("median_at").alias("median_delay_s"),
            get_delay_at("p95_at").alias("p95_delay_s"),
        )
    )


def _post_id() -> Column:
    return F.substring("uuid", 1, POST_ID_LENGTH).alias("post_id")
