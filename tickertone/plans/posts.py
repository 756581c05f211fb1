"""Decode, encode and filter the five-field posts in topic messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone import schemas
from tickertone.functions.json_values import JsonMember
from tickertone.functions.text import (
    extract_all_cashtags,
    distinct_cashtags,
    has_cashtag,
)
from tickertone.functions.times import from_epoch_seconds
from tickertone.operators.parsing import with_json_object
from tickertone.operators.reduce import sketch_salt

POST_COLUMNS = ("post_id", "epoch_s", "source", "text", "author")


def decode(messages: DataFrame) -> DataFrame:
    """Parse each payload into typed post columns, adding `event_time`, `corrupt` and `has_text`.

    If a payload is not exactly one UTF-8 JSON object, the message is marked corrupt and its post
    fields are null. A timestamp that is not a JSON integer becomes null without affecting the other
    columns. `payload` is kept only for corrupt messages.
    """
    payload_text = F.try_validate_utf8(F.col("payload").cast("string"))
    post_id, timestamp, source, text, author = (
        JsonMember("_post", name) for name in schemas.POST_FIELDS
    )
    post_struct = F.struct(
        F.isnull("_post").alias("corrupt"),
        post_id.as_text().alias("post_id"),
        timestamp.as_integer().alias("epoch_s"),
        source.as_text().alias("source"),
        text.as_text().alias("text"),
        author.as_text().alias("author"),
        text.is_string().alias("has_text"),
    )
    derived_cols = {
        "event_time": from_epoch_seconds(F.col("epoch_s")),
        "payload": F.when(F.col("corrupt"), F.col("payload")),
    }
    parsed = with_json_object(messages, "_post", payload_text, schemas.POST_FIELDS)
    return parsed.select(*messages.columns, F.inline(F.array(post_struct))).withColumns(
        derived_cols
    )


def encode(posts: DataFrame) -> DataFrame:
    """Serialize each post to a UTF-8 JSON `payload` with all five fields, including nulls."""
    post_fields = posts.select(*POST_COLUMNS).withColumnRenamed("epoch_s", "timestamp")
    payload_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return post_fields.select(payload_json.cast("binary").alias("payload"))


def is_tagged() -> Column:
    """Check whether a decoded message's text has a cashtag, making it eligible for scoring."""
    return (F.col("has_text") & has_cashtag("text")).eqNullSafe(True)


def filter_cashtag_posts(decoded: DataFrame) -> DataFrame:
    """Filter decoded messages to posts that contain a cashtag."""
    return decoded.filter(is_tagged()).drop("payload", "corrupt", "has_text")


def cashtag_posts(messages: DataFrame) -> DataFrame:
    """Decode raw messages and return the posts that contain a cashtag."""
    return filter_cashtag_posts(decode(messages))


def deduplicate_posts(messages: DataFrame) -> DataFrame:
    """Decode messages, drop corrupt ones and deduplicate on all five post fields."""
    return decode(messages).filter(~F.col("corrupt")).select(*POST_COLUMNS).distinct()


def with_tickers(posts: DataFrame) -> DataFrame:
    """Add the first cashtag, the cashtag count and a comma-separated list of distinct cashtags."""
    cashtags = extract_all_cashtags("text")
    return posts.withColumns(
        {
            "ticker": F.get(cashtags, 0),
            "n_cashtags": F.size(cashtags),
            "tickers": F.array_join(F.array_distinct(cashtags), ","),
        }
    )


def find_frequent_cashtags(posts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find every cashtag with at least `min_share` of all mentions, using a fixed-size sketch.

    A frequent-items sketch with m counters has an error below 3.5 / m of the total. The sketch is
    sized to keep that error under 5% of `min_share`, and the threshold is 90% of `min_share`.
    """
    n_counters = round(100 / min_share)
    threshold = 0.9 * min_share
    mentions = posts.select(F.explode(distinct_cashtags("text")).alias("ticker"))
    sketch = F.expr(f"approx_top_k_accumulate(ticker, {n_counters}) AS sketch")
    merged_sketch = f"approx_top_k_combine(sketch, {n_counters})"
    top_k = F.expr(
        f"approx_top_k_estimate({merged_sketch}, {round(2 / min_share)}) AS top"
    )
    return (
        mentions.groupBy(sketch_salt())
        .agg(sketch, F.count("*").alias("total"))
        .groupBy(F.lit("all"))
        .agg(top_k, F.sum("total").alias("total"))
        .select(F.inline("top"), "total")
        .toDF("ticker", "approx_mentions", "total_mentions")
        .filter(F.col("approx_mentions") >= threshold * F.col("total_mentions"))
    )
