"""Streaming jobs for the news feed."""

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickertone.jobs.ingest import NewsIngest
from tickertone.operators.joins import prefilter_history
from tickertone.plans import news
from tickertone.sources.files import Folder
from tickertone.sources.stored import AppendTable
from tickertone.streaming.dedup import (
    deduplicate_unbounded,
    deduplicate_within_watermark,
)
from tickertone.streaming.late import LateRowStore
from tickertone.streaming.runs import StreamRunner

POLLING_INTERVAL = timedelta(seconds=60)


def start_polling(
    poll: Callable[[], None], checkpoint: Folder, every: timedelta = POLLING_INTERVAL
) -> StreamingQuery:
    """Call `poll` on every trigger. A slow poll delays the next one instead of overlapping it."""
    ticks = (
        checkpoint.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return StreamRunner(checkpoint, every).start(ticks, lambda tick, load_id: poll())


def start_ingest(
    feed: DataFrame,
    read_bars: Callable[[], DataFrame],
    read_watchlist: Callable[[], DataFrame],
    ingest: NewsIngest,
    checkpoint: Folder,
    every: timedelta | None = POLLING_INTERVAL,
) -> StreamingQuery:
    """Publish new articles from a feed that arrives in complete polling cycles.

    Prices and the watchlist are reloaded for every micro-batch. Seen ids are shared with the batch
    job, so this stream can follow a backfill without publishing duplicates.
    """

    def publish(batch: DataFrame, load_id: str) -> None:
        ingest.run(
            batch,
            prefilter_history(read_bars(), batch, "poll_seq"),
            read_watchlist(),
            load_id,
        )

    return StreamRunner(checkpoint, every).start(feed, publish)


def start_dedup(
    feed: DataFrame,
    emitted: AppendTable,
    run: StreamRunner,
    horizon: timedelta | None = None,
) -> StreamingQuery:
    """Append deduplicated articles to `emitted`, expiring ids after `horizon` if it is set.

    The horizon uses fetch time, so articles with an old publication time are not dropped.
    Rows arriving more than `horizon` late cannot be deduplicated and go to the `too_late` table.
    """
    articles = news.filter_has_article_id(feed)
    if horizon is None:
        return run.start_stateful(
            deduplicate_unbounded(articles, "uuid"), emitted.append
        )
    deduplicated = deduplicate_within_watermark(articles, "uuid", "fetched_at", horizon)
    return LateRowStore(too_late(emitted), ["fetched_at"], horizon).start(
        articles, deduplicated, emitted, run
    )


def too_late(emitted: AppendTable) -> AppendTable:
    """Return the late-row table for the stream that writes to `emitted`."""
    return replace(emitted, folder=emitted.folder / "_too_late")
