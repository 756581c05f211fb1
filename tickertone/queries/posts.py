"""Queries over the post topic that do not require a model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickertone.functions.times import utc_day
from tickertone.jobs.signals import quarantine_corrupt, republish
from tickertone.plans import posts
from tickertone.queries import sql_parts as sql
from tickertone.schemas import POST_MESSAGES
from tickertone.session import new_scratch_folder
from tickertone.sources.stored import AppendTable
from tickertone.sources.tables import read_table, split_into_loads
from tickertone.sources.topics import FolderTopic, StartingOffsets
from tickertone.staging import store_result
from tickertone.streaming.runs import StreamRunner, replay


def decode_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw messages into typed posts, flagging and quarantining corrupt messages.

    The quarantine keeps the original bytes so that messages can be replayed once the producer
    issue has been diagnosed.
    """
    decoded = store_result(
        posts.decode(read_table(spark, data_dir, "post_messages")), "decoded"
    )
    quarantine_corrupt(decoded, new_scratch_folder(spark, "corrupt-messages"))
    return decoded.select(
        "msg_id",
        "corrupt",
        "post_id",
        "epoch_s",
        "event_time",
        "source",
        "text",
        "author",
    )


DECODE_POSTS_SQL = (
    f"WITH {sql.POSTS_CTE} SELECT * EXCLUDE (appended_at, has_text) FROM posts"
)


def filter_cashtag_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to posts with a cashtag and extract their tickers. Only these need a model call."""
    cashtag_posts = posts.with_tickers(
        posts.cashtag_posts(read_table(spark, data_dir, "post_messages"))
    )
    return cashtag_posts.select("msg_id", "ticker", "n_cashtags", "tickers", "text")


FILTER_CASHTAG_POSTS_SQL = f"""
WITH {sql.POSTS_CTE}
SELECT msg_id, {sql.first_cashtag("text")} AS ticker,
    len(regexp_extract_all(text, {sql.CASHTAG}))::INT AS n_cashtags,
    array_to_string({sql.distinct_cashtags("text")}, ',') AS tickers, text
FROM tagged
"""


def republish_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish deduplicated posts to a new topic as normalized messages, and read them back.

    Deduplication uses all five fields, since `post_id` alone is not unique.
    """
    topic = FolderTopic(new_scratch_folder(spark, "republished"))
    republish(read_table(spark, data_dir, "post_messages"), topic)
    n_fields = F.size(F.json_object_keys(F.col("payload").cast("string")))
    messages = topic.read().withColumn("n_members", n_fields)
    return posts.decode(messages).select(*posts.POST_COLUMNS, "n_members")


REPUBLISH_POSTS_SQL = f"""
WITH {sql.POSTS_CTE}
SELECT DISTINCT post_id, epoch_s, source, text, author, 5 AS n_members FROM posts WHERE NOT corrupt
"""


def approx_top_cashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most mentioned cashtags in the raw topic with bounded memory.

    A cashtag is counted at most once per message. Every cashtag with at least 1% of all mentions
    is reported.
    """
    messages = read_table(spark, data_dir, "post_messages")
    return posts.find_frequent_cashtags(posts.cashtag_posts(messages))


def stream_topic_from_latest(
    spark: SparkSession, data_dir: str, start_at: StartingOffsets = "latest"
) -> DataFrame:
    """Consume the topic, skipping the backlog on first start and resuming from the checkpoint.

    The backlog is the first day's messages. The rest arrive between runs of the subscriber.
    """
    work_dir = new_scratch_folder(spark, "subscription")
    topic = FolderTopic(work_dir / "topic")
    runner = StreamRunner(work_dir / "checkpoint")
    sink = AppendTable(work_dir / "delivered", POST_MESSAGES)

    def start_query() -> StreamingQuery:
        return runner.start(topic.subscribe(runner.checkpoint, start_at), sink.append)

    messages = read_table(spark, data_dir, "post_messages")
    day = utc_day("appended_at")
    is_backlog = day == F.lit(messages.agg(F.min(day)).first()[0])
    incremental_loads = split_into_loads(messages.filter(~is_backlog), "appended_at", 2)
    replay(
        start_query, (topic.messages, [messages.filter(is_backlog), *incremental_loads])
    )
    payload_size = F.octet_length("payload").alias("payload_bytes")
    return sink.read().select("msg_id", "appended_at", payload_size)


STREAM_TOPIC_FROM_LATEST_SQL = f"""
SELECT msg_id, appended_at, octet_length(payload)::INT AS payload_bytes FROM post_messages
WHERE {sql.utc_day("appended_at")} > (SELECT {sql.utc_day("min(appended_at)")} FROM post_messages)
"""
