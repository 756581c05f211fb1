"""Commands for ingesting news, scoring it, and maintaining the signal index and its views."""

from datetime import timedelta
from functools import partial
from pkgutil import resolve_name
from typing import Literal

from pyspark.sql import SparkSession

from tickertone.cli.reports import write_or_show
from tickertone.functions.chat import STUDENT_INSTRUCTION
from tickertone.jobs import signals, upkeep
from tickertone.jobs.ingest import FETCH_POLICY, NewsIngest, Provider
from tickertone.models.linear import StudentScorer
from tickertone.models.settings import configured_backend, configured_policy
from tickertone.plans import completions, scoring
from tickertone.plans.completions import Generator
from tickertone.session import get_settings_by_prefix
from tickertone.sources.files import Folder
from tickertone.sources.index import FolderIndex, open_index
from tickertone.sources.tables import read_table_stream, read_as
from tickertone.sources.topics import StartingOffsets, open_topic, read_messages
from tickertone.streaming import views
from tickertone.streaming.news import POLLING_INTERVAL, start_ingest, start_polling
from tickertone.streaming.runs import StreamRunner, run_until_signalled
from tickertone.streaming.signals import (
    MessageLedger,
    UnscoredPostMonitor,
    start_indexing,
)

POLLING_S = POLLING_INTERVAL.total_seconds()
TRIGGER_S = 10.0

_MAINTAINED_TABLES = {
    "closes": (upkeep.DailyCloses, "price_bars"),
    "articles": (upkeep.SeenArticles, "news_feed"),
    "clean-index": (upkeep.CleanIndex, "signal_docs"),
    "index-copy": (upkeep.RepairableIndex, "signal_docs"),
    "daily-sentiment": (upkeep.DailySentiment, "signal_docs"),
}


def poll(
    spark: SparkSession,
    watchlist: str,
    news_fetcher: str,
    price_fetcher: str,
    landing: str,
    every: float = POLLING_S,
    topic: str | None = None,
) -> None:
    """Poll news and prices for every ticker on the watchlist.

    With --topic, new articles are published immediately after each poll. If the provider uses a
    different name for a column, map it with spark.tickertone.provider.field.<column>.
    """
    provider = Provider(
        resolve_name(news_fetcher),
        resolve_name(price_fetcher),
        get_settings_by_prefix(spark, "provider.field"),
        configured_policy(spark, "provider", FETCH_POLICY),
    )
    folder = Folder(spark, landing)

    def poll_once() -> None:
        watchlist_df = read_as(spark, watchlist, "watchlist")
        if topic:
            NewsIngest(open_topic(spark, topic), folder / "outbox").poll(
                provider, watchlist_df, folder
            )
        else:
            provider.sweep(watchlist_df, folder)

    if every:
        run_until_signalled(
            start_polling(poll_once, folder / "checkpoint", timedelta(seconds=every))
        )
    else:
        poll_once()


def ingest(
    spark: SparkSession, feed: str, prices: str, watchlist: str, topic: str, outbox: str
) -> None:
    """Publish each article about a watchlist ticker once, as a post with its price trend."""
    NewsIngest(open_topic(spark, topic), Folder(spark, outbox)).run(
        read_as(spark, feed, "news_feed"),
        read_as(spark, prices, "price_bars"),
        read_as(spark, watchlist, "watchlist"),
    )


def stream_ingest(
    spark: SparkSession,
    feed: str,
    prices: str,
    watchlist: str,
    topic: str,
    outbox: str,
    checkpoint: str,
    every: float = POLLING_S,
) -> None:
    """Publish new articles as they land. On SIGINT or SIGTERM, finish pending writes and stop."""
    query = start_ingest(
        read_table_stream(Folder(spark, feed), "news_feed"),
        partial(read_as, spark, prices, "price_bars"),
        partial(read_as, spark, watchlist, "watchlist"),
        NewsIngest(open_topic(spark, topic), Folder(spark, outbox)),
        Folder(spark, checkpoint),
        timedelta(seconds=every),
    )
    run_until_signalled(query)


def stream_index(
    spark: SparkSession,
    topic: str,
    index: str,
    checkpoint: str,
    backend: Literal["scorer", "model", "student"] = "scorer",
    start: StartingOffsets = "latest",
    every: float = TRIGGER_S,
    quarantine: str | None = None,
    per_company: bool = False,
    instruction: str = STUDENT_INSTRUCTION,
    model_folder: str | None = None,
) -> None:
    """Score a topic's cashtag posts as they arrive and append the results to the signal index.

    scorer:  call spark.tickertone.scorer for one verdict per post, or a list with --per-company.
    model:   prompt spark.tickertone.model and index each company it rates.
    student: use the scorer that train-student saved in --model-folder, for one verdict per post.
    """
    if backend == "scorer":
        scorer = configured_backend(spark, "scorer")
        plan = scoring.live_service_signals if per_company else scoring.live_verdicts
        to_signals = partial(plan, scorer=scorer.call, policy=scorer.policy)
    elif backend == "model":
        generator = Generator.of(
            configured_backend(spark, "model"), instruction=instruction
        )
        to_signals = partial(completions.live_signals, generator=generator)
    elif model_folder and not per_company:
        student = StudentScorer.load(Folder(spark, model_folder))
        to_signals = partial(scoring.student_verdicts, student=student)
    else:
        raise SystemExit(
            "the student needs --model-folder and cannot score --per-company"
        )
    runner = _create_stream_run(spark, checkpoint, every)
    target_index = open_index(spark, index)
    messages_df = open_topic(spark, topic).subscribe(runner.checkpoint, start)
    quarantine_folder = Folder(spark, quarantine) if quarantine else None
    run_until_signalled(
        start_indexing(messages_df, to_signals, target_index, runner, quarantine_folder)
    )


def stream_outcomes(
    spark: SparkSession,
    topic: str,
    index: str,
    output: str,
    checkpoint: str,
    start: StartingOffsets = "latest",
    every: float = TRIGGER_S,
    instruction: str = STUDENT_INSTRUCTION,
) -> None:
    """Index a topic with spark.tickertone.model, and record where every message ended.

    The record has the raw completion, its chain of thought or error, and a corrupt message's bytes.
    """
    generator = Generator.of(
        configured_backend(spark, "model"), instruction=instruction
    )
    runner = _create_stream_run(spark, checkpoint, every)
    ledger = MessageLedger(Folder(spark, output))
    messages_df = open_topic(spark, topic).subscribe(runner.checkpoint, start)
    target_index = open_index(spark, index)
    run_until_signalled(
        ledger.start(messages_df, generator.complete_texts, target_index, runner)
    )


def compact_index(spark: SparkSession, index: str) -> None:
    """Compact an index folder's loads by date. Safe to run while a stream is writing to it."""
    FolderIndex(Folder(spark, index)).compact()


def score(
    spark: SparkSession,
    messages: str,
    index: str,
    work: str,
    instruction: str = STUDENT_INSTRUCTION,
    max_tokens: int = Generator.max_tokens,
    temperature: float = Generator.temperature,
) -> None:
    """Prompt spark.tickertone.model with every stored cashtag post, and index the signals."""
    model = configured_backend(spark, "model")
    signals.score_messages(
        read_messages(spark, messages),
        Generator(model.call, model.policy, max_tokens, temperature, instruction),
        open_index(spark, index),
        Folder(spark, work),
    )


def backfill(
    spark: SparkSession, messages: str, replies: str, index: str, quarantine: str
) -> None:
    """Rebuild the signal index from stored messages and recorded model output."""
    signals.backfill_index(
        read_messages(spark, messages),
        read_as(spark, replies, "model_replies"),
        open_index(spark, index),
        Folder(spark, quarantine),
    )


def news_to_sentiment(
    spark: SparkSession,
    feed: str,
    prices: str,
    watchlist: str,
    work: str,
    output: str | None = None,
) -> None:
    """Run news through topic, spark.tickertone.scorer and index to daily sentiment."""
    scorer = configured_backend(spark, "scorer")
    daily_sentiment_df = signals.news_to_sentiment(
        read_as(spark, feed, "news_feed"),
        read_as(spark, prices, "price_bars"),
        read_as(spark, watchlist, "watchlist"),
        scorer.call,
        Folder(spark, work),
        scorer.policy,
    )
    write_or_show(daily_sentiment_df, output)


def stream_view(
    spark: SparkSession,
    view: Literal["windows", "latest", "spikes"],
    docs: str,
    output: str,
    checkpoint: str,
    every: float = TRIGGER_S,
    lateness: float | None = None,
    watchlist: str | None = None,
) -> None:
    """Maintain a streaming view of the signal index.

    Window aggregates include all late signals; display them with `windows`. Spike alerts wait
    --lateness minutes (default 10) for late data. The `latest` view requires --watchlist.
    """
    folder = Folder(spark, output)
    runner = _create_stream_run(spark, checkpoint, every)
    lateness_kwargs = (
        {} if lateness is None else {"lateness": timedelta(minutes=lateness)}
    )
    if view == "latest":
        if not watchlist:
            raise SystemExit("the view `latest` needs --watchlist")
        job = views.LatestSignalView(folder, read_as(spark, watchlist, "watchlist"))
    elif view == "spikes":
        job = views.SpikeAlerts(folder, **lateness_kwargs)
    else:
        job = views.WindowView(folder)
    run_until_signalled(
        job.start(read_table_stream(Folder(spark, docs), "signal_docs"), runner)
    )


def windows(
    spark: SparkSession, table: str, hours: int = 1, output: str | None = None
) -> None:
    """Show or export hourly scores, or a moving average, from a `stream-view` output table."""
    write_or_show(
        views.WindowView(Folder(spark, table), timedelta(hours=hours)).read(), output
    )


def watch_scoring(
    spark: SparkSession,
    topic: str,
    calls: str,
    output: str,
    checkpoint: str,
    start: StartingOffsets = "latest",
    every: float = TRIGGER_S,
    lateness: float = 10.0,
    state_partitions: int | None = None,
) -> None:
    """Flag each cashtag post that gets no scoring service response within ten minutes."""
    runner = StreamRunner(
        Folder(spark, checkpoint), timedelta(seconds=every), state_partitions
    )
    messages_df = open_topic(spark, topic).subscribe(runner.checkpoint, start)
    responses_df = read_table_stream(Folder(spark, calls), "service_responses")
    monitor = UnscoredPostMonitor(
        Folder(spark, output), lateness=timedelta(minutes=lateness)
    )
    run_until_signalled(monitor.start(messages_df, responses_df, runner))


def merge(
    spark: SparkSession,
    kind: Literal["closes", "articles", "clean-index", "index-copy", "daily-sentiment"],
    load: str,
    load_id: str,
    table: str,
    output: str | None = None,
) -> None:
    """Merge one incremental load into a table, then show or export the table."""
    table_cls, input_table = _MAINTAINED_TABLES[kind]
    target_table = table_cls(Folder(spark, table))
    target_table.apply(read_as(spark, load, input_table), load_id)
    write_or_show(target_table.read(), output)


def repair(
    spark: SparkSession,
    table: str,
    output: str | None = None,
    whole_verdict: bool = False,
) -> None:
    """Score the failed documents of an `index-copy` table again with spark.tickertone.scorer."""
    index = upkeep.RepairableIndex(Folder(spark, table))
    scorer = configured_backend(spark, "scorer")
    index.repair(scorer.call, scorer.policy, whole_verdict)
    write_or_show(index.read(), output)


def _create_stream_run(
    spark: SparkSession, checkpoint: str, interval_s: float
) -> StreamRunner:
    return StreamRunner(Folder(spark, checkpoint), timedelta(seconds=interval_s))
