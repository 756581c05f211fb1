"""Tests for streaming crash recovery, restarts and late data. All posts are synthetic."""

import os
import signal
import threading
import time
from datetime import timedelta
from functools import partial
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests.doubles import Spy
from tests.support import (
    at,
    make_signal_doc,
    create_df,
    make_message,
    make_news_row,
    values,
)
from tickertone.models.stand_ins import WordListModel, WordListScorer
from tickertone.plans import scoring, trends
from tickertone.plans.completions import Generator
from tickertone.plans.dashboard import get_valid_signals
from tickertone.schemas import NEWS_FEED, POST_MESSAGES, SERVICE_RESPONSES, SIGNAL_DOCS
from tickertone.session import overridden
from tickertone.sources.index import FolderIndex
from tickertone.sources.stored import AppendTable
from tickertone.sources.topics import FolderTopic
from tickertone.streaming.news import start_dedup, start_polling, too_late
from tickertone.streaming.runs import StreamRunner, replay, run_until_signalled
from tickertone.streaming.signals import (
    MessageLedger,
    UnscoredPostMonitor,
    start_indexing,
)
from tickertone.streaming.views import SpikeAlerts, WindowView


class CrashingRun(StreamRunner):
    """Stream runner that fails after writing a batch but before committing it to the checkpoint."""

    def start(self, stream, write, mode="append"):
        def write_and_crash(batch_df, load_id):
            write(batch_df, load_id)
            raise RuntimeError("crash")

        return super().start(stream, write_and_crash, mode)


def run_stream_loads(
    folder, schema: str, start_query, *loads: list, crash_first: bool = False
):
    """Process each load with `start_query(stream, run=...)`, restarting the query each time."""
    source = AppendTable(folder / "inbox", schema)
    checkpoint = folder / "checkpoint"
    for load_index, load in enumerate(loads):
        source.append(create_df(folder.spark, schema, load))
        if crash_first and load_index == 0:
            with pytest.raises(StreamingQueryException, match="crash"):
                start_query(
                    source.read_stream(), run=CrashingRun(checkpoint)
                ).awaitTermination()
        query = start_query(source.read_stream(), run=StreamRunner(checkpoint))
        query.awaitTermination()
    return query


def test_replayed_batch_is_scored_and_indexed_once(spark, folder, tmp_path):
    scorer = Spy(WordListScorer(10), tmp_path)
    index = FolderIndex(folder / "index")
    score_posts = partial(scoring.live_verdicts, scorer=scorer)
    quarantine = folder / "quarantine"
    start_query = partial(
        start_indexing, to_signals=score_posts, index=index, quarantine=quarantine
    )
    first_load = [
        make_message(1, "$AAA wins"),
        make_message(2, "no cashtag"),
        (3, at(), b"{"),
    ]
    run_stream_loads(
        folder,
        POST_MESSAGES,
        start_query,
        first_load,
        [make_message(4, "$AAA is too long")],
        crash_first=True,
    )
    assert values(index.read(), "msg_id", "llm_ticker") == [(1, "AAA"), (4, "ERROR")]
    assert scorer.noted() == ["$AAA wins", "$AAA is too long"]
    assert values(spark.read.parquet(index.folder.path), "@timestamp") == [(at(),)] * 2
    assert values(spark.read.parquet(quarantine.path), "payload") == [(b"{",)]


def test_crash_between_ledger_and_index_writes_does_not_repeat_model_calls(
    folder, tmp_path, monkeypatch
):
    model = Spy(WordListModel(10), tmp_path)
    index = FolderIndex(folder / "index")
    ledger = MessageLedger(folder / "ledger")
    start_query = partial(
        ledger.start, complete=Generator(model).complete_texts, index=index
    )
    first_load = [
        make_message(1, "$AAA wins"),
        make_message(2, "no cashtag"),
        (3, at(), b"{"),
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(FolderIndex, "append")
        run_stream_loads(folder, POST_MESSAGES, start_query, first_load)
    run_stream_loads(
        folder, POST_MESSAGES, start_query, [make_message(4, "$AAA is too long")]
    )
    assert len(model.noted()) == 2
    assert values(ledger.outcomes.read(), "msg_id", "outcome", "payload") == [
        (1, "answered", None),
        (2, "no_cashtag", None),
        (3, "corrupt", b"{"),
        (4, "backend_error", None),
    ]
    assert values(
        index.read(), "msg_id", "llm_ticker", "chain_of_thought", "error"
    ) == [
        (1, "AAA", "counted", None),
        (4, None, None, "ValueError: the text is longer than 10 characters"),
    ]


def test_window_view_is_idempotent_and_handles_late_rows_without_state(folder):
    view = WindowView(folder / "view", recent_loads=2)
    first_load = [
        make_signal_doc(1, 1.0),
        make_signal_doc(2, 1.0, event_time=at(days=40)),
    ]
    late_loads = [make_signal_doc(3, 0.0)], [
        make_signal_doc(4, 0.0),
        make_signal_doc(5, 1.0),
    ]
    query = run_stream_loads(
        folder, SIGNAL_DOCS, view.start, first_load, *late_loads, crash_first=True
    )
    windows = values(view.read(), "window_start", "n_signals", "mean_score")
    assert windows == [(at(), 4, 0.5), (at(days=40), 1, 1.0)]
    assert values(view.panes.read_recent(), "n_signals") == [(2,)]
    assert not query.lastProgress.stateOperators


def test_dedup_state_survives_crash_and_expires_after_horizon(folder):
    emitted = AppendTable(folder / "emitted", NEWS_FEED)
    start_query = partial(start_dedup, emitted=emitted, horizon=timedelta(hours=10))
    loads = (
        [make_news_row("a", 0)] * 3,
        [make_news_row("a", 9), make_news_row("b", 30)],
        [make_news_row("a", 31)],
    )
    run_stream_loads(
        folder,
        NEWS_FEED,
        start_query,
        *loads,
        [make_news_row("late", 2)],
        crash_first=True
    )
    assert values(emitted.read(), "uuid", "poll_seq") == [
        ("a", 0),
        ("a", 31),
        ("b", 30),
    ]
    assert values(too_late(emitted).read(), "uuid") == [("late",)]


def test_spike_alerts_match_batch_results_for_out_of_order_events(spark, folder):
    rng = Random(2)
    docs = [
        make_signal_doc(
            signal_id,
            rng.randint(-8, 8) / 8,
            llm_ticker=rng.choice(["HOT", "HOT", "HOT", "RARE"]),
            event_time=at(days=9000) if signal_id == 0 else at(minutes=signal_id // 3),
            indexed_at=at(minutes=signal_id // 3 + rng.uniform(0, 10)),
        )
        for signal_id in range(240)
    ]
    arrivals = sorted(docs, key=lambda doc: doc["indexed_at"])
    loads = (
        arrivals[:100],
        arrivals[100:104],
        [*arrivals[104:], make_signal_doc(999, 1.0)],
    )
    monitor = SpikeAlerts(folder / "watch")
    run_stream_loads(folder, SIGNAL_DOCS, monitor.start, *loads, crash_first=True)
    for _ in range(2):
        monitor.finish()
    expected = values(
        trends.detect_spikes(get_valid_signals(create_df(spark, SIGNAL_DOCS, docs)))
    )
    assert len(expected) > 20
    assert values(monitor.alerts.read()) == expected
    assert values(monitor.too_late.read(), "signal_id") == [(999,)]


def test_response_in_later_batch_is_matched_to_its_post(spark, folder):
    topic = FolderTopic(folder / "topic")
    calls = AppendTable(folder / "calls", SERVICE_RESPONSES)
    monitor = UnscoredPostMonitor(folder / "flags")
    runner = StreamRunner(folder / "checkpoint")
    posts = [make_message(1, "$AAA"), make_message(2, "$AAA")], [
        make_message(3, "$AAA", at(hours=5))
    ]
    responses = [(0, at(), 5, 200)], [
        (1, at(minutes=10), 5, 200),
        (9, at(hours=5), 5, 200),
    ]
    posts, responses = [*posts, [make_message(4, "$AAA")]], [
        *responses,
        [(2, at(), 5, 200)],
    ]
    query = replay(
        partial(
            monitor.start, topic.messages.read_stream(), calls.read_stream(), runner
        ),
        (topic.messages, [create_df(spark, POST_MESSAGES, load) for load in posts]),
        (calls, [create_df(spark, SERVICE_RESPONSES, load) for load in responses]),
    )
    assert values(monitor.flags.read(), "msg_id", "reason") == [(2, "no_call")]
    assert values(monitor.too_late.read()) == [(2, None, at()), (4, at(), None)]
    monitor.finish(query, topic.read(), calls.read())
    assert values(monitor.flags.read(), "msg_id", "reason") == [
        (2, "no_call"),
        (3, "no_call"),
    ]


@pytest.mark.parametrize(("start", "first_delivered"), [("latest", 1), ("earliest", 0)])
def test_starting_offset_applies_only_to_first_run(
    spark, folder, start, first_delivered
):
    topic = FolderTopic(folder / "topic")
    runner = StreamRunner(folder / "checkpoint")
    sink = AppendTable(folder / "delivered", POST_MESSAGES)
    payloads = [(b"a",), (b"b",)]
    for payload in payloads:
        topic.publish(create_df(spark, "payload binary", [payload]))
        runner.start(
            topic.subscribe(runner.checkpoint, start), sink.append
        ).awaitTermination()
    assert values(sink.read(), "payload") == payloads[first_delivered:]


@pytest.mark.parametrize("partitions", [None, 3])
def test_state_partitions_use_configured_count_or_default_parallelism(
    spark, folder, partitions
):
    source, emitted = (
        AppendTable(folder / name, NEWS_FEED) for name in ("inbox", "emitted")
    )
    runner = StreamRunner(folder / "checkpoint", state_partitions=partitions)
    start_query = partial(start_dedup, source.read_stream(), emitted, runner)
    with overridden(spark, {"spark.sql.shuffle.partitions": "5000"}):
        query = replay(
            start_query,
            (source, [create_df(spark, NEWS_FEED, [make_news_row("a", 0)])]),
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
    (state,) = query.lastProgress.stateOperators
    assert state.numShufflePartitions == (
        partitions or spark.sparkContext.defaultParallelism
    )


def test_first_run_skips_backlog_of_plain_parquet_files(spark, folder):
    topic = FolderTopic(folder / "topic")
    runner = StreamRunner(folder / "checkpoint")
    sink = AppendTable(folder / "delivered", POST_MESSAGES)
    for msg_id in (1, 2):
        messages_df = create_df(spark, POST_MESSAGES, [make_message(msg_id, "$AAA")])
        messages_df.write.mode("append").parquet(topic.folder.path)
        runner.start(topic.subscribe(runner.checkpoint), sink.append).awaitTermination()
    assert values(sink.read(), "msg_id") == [(2,)]


def test_polling_runs_on_every_trigger(folder):
    polls = threading.Semaphore(0)
    query = start_polling(polls.release, folder, timedelta(seconds=0.2))
    try:
        assert all(polls.acquire(timeout=60) for _ in range(3))
    finally:
        query.stop()


def test_sigterm_stops_polling_after_current_poll_completes(folder):
    poll_results = []
    default_handler = signal.getsignal(signal.SIGTERM)

    def poll() -> None:
        while signal.getsignal(signal.SIGTERM) is default_handler:
            time.sleep(0.01)
        os.kill(os.getpid(), signal.SIGTERM)
        time.sleep(1)
        poll_results.append(folder.spark.range(5).count())

    query = start_polling(poll, folder, timedelta(days=7))
    run_until_signalled(query)
    assert poll_results == [5]
    assert query.lastProgress.batchId == 0
    assert not query.isActive
