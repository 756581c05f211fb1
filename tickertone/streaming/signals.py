"""Streaming jobs that score the post topic and monitor for missed scoring deadlines."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickertone.functions.times import format_interval
from tickertone.operators.reduce import union_all
from tickertone.plans import completions, posts, service
from tickertone.plans.completions import Complete
from tickertone.schemas import POST_MESSAGES
from tickertone.session import cached
from tickertone.sources.files import Folder
from tickertone.sources.index import Index
from tickertone.sources.stored import AppendTable
from tickertone.streaming.dedup import deduplicate_within_watermark
from tickertone.streaming.late import LateRowStore
from tickertone.streaming.runs import StreamRunner

_CALL_COLUMNS = ("msg_id", "called_at", "elapsed_ms", "status_code")


def start_indexing(
    messages: DataFrame,
    to_signals: Callable[[DataFrame], DataFrame],
    index: Index,
    run: StreamRunner,
    quarantine: Folder | None = None,
) -> StreamingQuery:
    """Score each micro-batch of messages and append the results to the index.

    `to_signals` is a transformation such as `scoring.live_verdicts` or `completions.live_signals`.
    Messages that fail to decode are written to `quarantine`, if provided.
    """

    def write_batch(batch: DataFrame, load_id: str) -> None:
        if quarantine:
            corrupt_messages = posts.decode(batch).filter("corrupt")
            AppendTable(quarantine, POST_MESSAGES).append(corrupt_messages, load_id)
        index.append(to_signals(batch), load_id)

    return run.start(messages, write_batch)


@dataclass(frozen=True)
class MessageLedger:
    """Indexes a model's signals and records the outcome of every message in the topic.

    `outcomes` has one row per message: its final status, the raw completion with its chain of
    thought or error, and the raw bytes if it is corrupt. The index is populated from those rows,
    so a restart between the two writes repeats no model calls and the two stay consistent.
    """

    folder: Folder

    @property
    def outcomes(self) -> AppendTable:
        schema = f"""
            {POST_MESSAGES}, outcome string, n_signals int, chain_of_thought string, error string,
            completion string, post_id string, event_time timestamp, source string, author string,
            text string
        """
        return AppendTable(self.folder, schema)

    def start(
        self, messages: DataFrame, complete: Complete, index: Index, run: StreamRunner
    ) -> StreamingQuery:
        """Start the query, calling `complete` (e.g. `Generator.complete_texts`) on cashtag posts."""

        def write_batch(batch: DataFrame, load_id: str) -> None:
            with cached(posts.decode(batch)) as decoded:
                self.outcomes.append(
                    completions.message_outcomes(decoded, complete), load_id
                )
            batch_outcomes = self.outcomes.read_load(self.outcomes.loads.latest())
            model_outcomes = batch_outcomes.filter(
                ~F.col("outcome").isin("corrupt", "no_cashtag")
            )
            index.append(
                completions.company_signals(completions.with_signals(model_outcomes)),
                load_id,
            )

        return run.start(messages, write_batch)


@dataclass(frozen=True)
class UnscoredPostMonitor:
    """Flags each cashtag post that had no successful scoring call by the deadline.

    Either stream may be out of order by up to `lateness`. A post is evicted from the join state
    once its deadline has passed on both streams, so state stays bounded. Messages and calls that
    exceed `lateness` are recorded in `too_late`, since their flags may be missing or wrong.
    """

    folder: Folder
    deadline: timedelta = service.SCORING_DEADLINE
    lateness: timedelta = timedelta(minutes=10)

    @property
    def flags(self) -> AppendTable:
        return AppendTable(
            self.folder,
            "msg_id bigint, appended_at timestamp, called_at timestamp, reason string",
        )

    @property
    def too_late(self) -> AppendTable:
        schema = "msg_id bigint, appended_at timestamp, called_at timestamp"
        return AppendTable(self.folder / "_too_late", schema)

    def start(
        self, messages: DataFrame, responses: DataFrame, run: StreamRunner
    ) -> StreamingQuery:
        """Join the two streams and append unscored posts to `flags`."""
        arrivals = _get_post_arrivals(messages).withWatermark(
            "appended_at", format_interval(self.lateness)
        )
        calls = deduplicate_within_watermark(
            responses.select(*_CALL_COLUMNS), "msg_id", "called_at", self.lateness
        )
        unscored_posts = service.find_unscored_posts(arrivals, calls, self.deadline)
        inputs = messages.select("msg_id", "appended_at"), responses.select(
            "msg_id", "called_at"
        )
        late_row_store = LateRowStore(
            self.too_late, ["appended_at", "called_at"], self.lateness
        )
        return late_row_store.start(union_all(*inputs), unscored_posts, self.flags, run)

    def finish(
        self, finished_query: StreamingQuery, messages: DataFrame, responses: DataFrame
    ) -> None:
        """Evaluate the posts still pending in the join state after the inputs permanently end.

        `messages` and `responses` are those inputs as batch DataFrames; only their last few
        minutes are read.
        """
        watermark = datetime.fromisoformat(
            finished_query.lastProgress.eventTime["watermark"]
        )
        cutoff = watermark - self.deadline - timedelta(seconds=1)
        pending_posts = _get_post_arrivals(
            messages.filter(F.col("appended_at") >= cutoff)
        )
        calls = (
            responses.filter(F.col("called_at") >= cutoff)
            .select(*_CALL_COLUMNS)
            .distinct()
        )
        self.flags.append_missing(
            service.find_unscored_posts(pending_posts, calls, self.deadline), "msg_id"
        )


def _get_post_arrivals(messages: DataFrame) -> DataFrame:
    return posts.cashtag_posts(messages).select("msg_id", "appended_at")
