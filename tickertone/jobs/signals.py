"""Jobs that score stored messages and write the results to the signal index."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone import schemas
from tickertone.functions.market import extract_headline
from tickertone.jobs.ingest import NewsIngest
from tickertone.models.interfaces import Scorer
from tickertone.models.settings import SCORER_POLICY
from tickertone.operators.calls import CallPolicy
from tickertone.plans import completions, dashboard, market, posts, scoring
from tickertone.plans.completions import Generator
from tickertone.sources.files import Folder
from tickertone.sources.index import FolderIndex, Index
from tickertone.sources.replies import ReplyCache
from tickertone.sources.stored import AppendTable
from tickertone.sources.topics import FolderTopic, Topic
from tickertone.staging import workspace


def quarantine_corrupt(decoded: DataFrame, quarantine: Folder) -> AppendTable:
    """Quarantine each undecodable message once, preserving its original bytes."""
    table = AppendTable(quarantine, schemas.POST_MESSAGES)
    table.append_missing(decoded.filter("corrupt"), "msg_id")
    return table


def republish(messages: DataFrame, topic: Topic) -> None:
    """Deduplicate the posts in `messages` and publish them with only the five post fields."""
    topic.publish(posts.encode(posts.deduplicate_posts(messages)))


def daily_sentiment(
    messages: DataFrame, scorer: Scorer, policy: CallPolicy = SCORER_POLICY
) -> DataFrame:
    """Score cashtag posts that have an event time and aggregate them by ticker and day."""
    timestamped = posts.cashtag_posts(messages).filter(F.isnotnull("event_time"))
    scored = scoring.score(timestamped.select("event_time", "text"), scorer, policy)
    return dashboard.daily_post_sentiment(scored)


def backfill_index(
    messages: DataFrame, replies: DataFrame, index: Index, quarantine: Folder
) -> None:
    """Index one signal per company from recorded model output. A rerun adds no duplicates."""
    with _unindexed_posts(messages, index, quarantine) as new_posts:
        index.append(completions.recorded_signals(new_posts, replies))


def score_messages(
    messages: DataFrame, generator: Generator, index: Index, work_dir: Folder
) -> None:
    """Prompt the model with every cashtag post and index the signals.

    Raw output is cached before parsing, so reruns do not repeat successful calls and the index can
    be rebuilt from `<work_dir>/model_replies` without the model. A rerun after an outage retries
    the failed calls, and the resulting signals supersede the failure records.
    """
    cache = ReplyCache(work_dir / "model_replies", schemas.MODEL_REPLIES, ("msg_id",))
    with _unindexed_posts(messages, index, work_dir / "quarantine") as new_posts:
        cache.fill(
            new_posts.select("msg_id", "text"),
            generator.complete_texts,
            generator.policy,
        )
        replies = cache.attempts.read_for(new_posts, "msg_id")
        index.append(completions.recorded_signals(new_posts, replies))


@contextmanager
def _unindexed_posts(
    messages: DataFrame, index: Index, quarantine: Folder
) -> Iterator[DataFrame]:
    """Yield unindexed cashtag posts, decoding each message once and quarantining corrupt ones."""
    with workspace(messages.sparkSession, "decoded") as staging:
        decoded = posts.decode(index.without_indexed(messages))
        decoded = staging.store(decoded.filter(F.col("corrupt") | posts.is_tagged()))
        quarantine_corrupt(decoded, quarantine)
        yield decoded.filter(~F.col("corrupt")).drop("payload")


def store_completions(
    texts: DataFrame, generator: Generator, output: Folder
) -> ReplyCache:
    """Store the model's raw output or error for each non-blank text that has no completion yet."""
    cache = ReplyCache(
        output, "text_id bigint, completion string, call_error string", ("text_id",)
    )
    non_blank_texts = completions.filter_non_blank(texts).select("text_id", "text")
    cache.fill(non_blank_texts, generator.complete_texts, generator.policy)
    return cache


def news_to_sentiment(
    feed: DataFrame,
    bars: DataFrame,
    watchlist: DataFrame,
    scorer: Scorer,
    work_dir: Folder,
    policy: CallPolicy = SCORER_POLICY,
) -> DataFrame:
    """Compute daily sentiment per ticker from news, via `<work_dir>/topic` and `<work_dir>/index`.

    Headlines are scored without their price trend, so the result can compare sentiment to trend.
    """
    topic = FolderTopic(work_dir / "topic")
    index = FolderIndex(work_dir / "index")
    NewsIngest(topic, work_dir / "outbox").run(feed, bars, watchlist)
    headlines = posts.decode(index.without_indexed(topic.read())).drop("payload")
    scored = scoring.score(headlines, scorer, policy, extract_headline("text"))
    index.append(scoring.to_single_signal_posts(scored))
    return market.daily_headline_sentiment(index.read())
