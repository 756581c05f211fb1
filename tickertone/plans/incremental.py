"""Aggregates that can be updated incrementally, one batch at a time.

Each has a combine step that is applied to the union of stored and new rows, so a merge never needs
to reread earlier batches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.times import utc_day
from tickertone.functions.verdicts import ERROR_TICKER
from tickertone.operators.joins import join_aggregate


def to_registry_entries(feed_items: DataFrame) -> DataFrame:
    """Map each already deduplicated feed item to a partial article registry entry."""
    return feed_items.select(
        "uuid",
        F.col("fetched_at").alias("first_seen"),
        F.col("fetched_at").alias("last_seen"),
        F.lit(1).cast("long").alias("n_sightings"),
        F.array("ticker").alias("tickers"),
        F.struct("poll_seq", "ticker", "item_pos", "title").alias("latest"),
    )


def combine_register_entries(entries: DataFrame) -> DataFrame:
    """Merge entries per article. The ticker set is bounded by market size, not feed volume."""
    newest_first = F.struct(
        F.bitwise_not("latest.poll_seq"), "latest.ticker", "latest.item_pos"
    )
    per_ticker = entries.select("*", F.posexplode("tickers").alias("place", "ticker"))
    return per_ticker.groupBy("uuid").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum(F.when(F.col("place") == 0, F.col("n_sightings"))).alias("n_sightings"),
        F.collect_set("ticker").alias("tickers"),
        F.min_by("latest", newest_first).alias("latest"),
    )


def surviving_writes(docs: DataFrame) -> DataFrame:
    """Return each post's latest successful write, deduplicated to one document per ticker.

    A write is the set of documents sharing `post_no` and `indexed_at`; it failed if all are errors.
    If every write for a post failed, the latest one is kept. Documents are selected using only the
    key columns, so the text is shuffled only once.
    """
    write_key = ["post_no", "indexed_at"]
    succeeded_at = F.when(
        ~F.col("llm_ticker").eqNullSafe(ERROR_TICKER), F.col("indexed_at")
    )
    latest_writes = docs.groupBy("post_no").agg(
        F.coalesce(F.max(succeeded_at), F.max("indexed_at")).alias("indexed_at")
    )
    per_ticker = docs.groupBy(*write_key, "llm_ticker").agg(
        F.max("signal_id").alias("signal_id")
    )
    retained_ids = join_aggregate(per_ticker, latest_writes, write_key, "left_semi")
    return docs.join(retained_ids, "signal_id", "left_semi").dropDuplicates(
        ["signal_id"]
    )


def daily_contributions(signals: DataFrame) -> DataFrame:
    """Map each valid signal to a row of partial daily totals."""
    day = utc_day("event_time")
    return signals.select(
        "ticker",
        day.alias("day"),
        F.lit(1).alias("n_signals"),
        F.col("score").alias("score_sum"),
        (utc_day("indexed_at") > day).cast("int").alias("n_late"),
        F.col("indexed_at").alias("last_indexed_at"),
    )


def combine_daily_totals(totals: DataFrame) -> DataFrame:
    """Merge partial totals into one row per ticker and day."""
    sums = (F.sum(name).alias(name) for name in ("n_signals", "score_sum", "n_late"))
    return totals.groupBy("ticker", "day").agg(
        *sums, F.max("last_indexed_at").alias("last_indexed_at")
    )
