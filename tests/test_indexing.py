"""Tests for batch jobs that call a model and populate the signal index. All posts are synthetic."""

from pathlib import Path

import pytest

from tests.doubles import Spy, unreachable
from tests.support import at, create_df, make_message, make_news_row, values
from tickertone.jobs import signals
from tickertone.models.stand_ins import WordListModel, WordListScorer
from tickertone.operators.calls import CallPolicy
from tickertone.plans import posts, scoring
from tickertone.plans.completions import Generator
from tickertone.sources.index import FolderIndex
from tickertone.sources.stored import AppendTable

MESSAGES = [
    make_message(1, "$AAA beats $BBB"),
    make_message(2, "no cashtag"),
    (3, at(), b"\xff broken"),
]


def test_rerun_scores_and_indexes_only_new_messages(spark, folder, tmp_path):
    model = Spy(WordListModel(), tmp_path)
    index = FolderIndex(folder / "index")
    for rows in (MESSAGES, [*MESSAGES, make_message(4, "$CCC weak")]):
        signals.score_messages(
            create_df(spark, "post_messages", rows), Generator(model), index, folder
        )

    assert model.noted()[1:] == [
        "<|im_start|>system\nRate each company.<|im_end|>\n"
        "<|im_start|>user\nInput: $CCC weak<|im_end|>\n<|im_start|>assistant\n"
    ]
    assert (model.noted("max_tokens"), model.noted("temperature")) == (
        [300] * 2,
        [0.1] * 2,
    )
    indexed_rows = values(index.read_signals(), "msg_id", "ticker", "sentiment")
    assert indexed_rows == [(1, "AAA", 0.25), (1, "BBB", 0.25), (4, "CCC", -0.25)]
    assert [post_no for _, post_no in values(index.read(), "signal_id", "post_no")] == [
        1,
        1,
        4,
    ]
    assert {Path(f).parent.name for f in index.read().inputFiles()} == {
        "event_date=2024-10-01"
    }
    quarantined_df = spark.read.parquet((folder / "quarantine").path)
    assert values(quarantined_df, "msg_id", "payload") == [(3, b"\xff broken")]


def test_scorer_response_can_be_signal_list_or_envelope(spark):
    signal = {"ticker": "AAA", "sentiment": 1, "reasoning": "r"}
    responses = {
        "$ONE": signal,
        "$LIST": [signal, {}],
        "$WRAP": {"chain_of_thought": "c", "signals": [signal]},
        "$BAD": {"signals": [], "error": "the model wrote no JSON"},
    }
    messages_df = create_df(
        spark,
        "post_messages",
        [make_message(*m) for m in enumerate([*responses, "$DOWN"])],
    )
    signals_df = scoring.live_service_signals(messages_df, lambda text: responses[text])
    assert values(signals_df, "msg_id", "signal_pos", "status") == [
        (0, 0, "ok"),
        (1, 0, "ok"),
        (1, 1, "defaulted"),
        (2, 0, "ok"),
        (3, -1, "format_error"),
        (4, -1, "backend_error"),
    ]


def test_duplicate_texts_are_scored_once(spark, tmp_path):
    scorer = Spy(WordListScorer(), tmp_path)
    rows = [make_message(n, "$AAA wins") for n in range(50)] + [
        make_message(50, "$AAA WINS")
    ]
    posts_df = posts.cashtag_posts(create_df(spark, "post_messages", rows))
    scored_df = scoring.score_distinct_texts(posts_df, scorer)
    assert scored_df.count() == 51
    assert set(values(scored_df, "scored_msg_id", "n_copies")) == {(0, 50), (50, 1)}
    assert sorted(scorer.noted()) == ["$AAA WINS", "$AAA wins"]


def test_interrupted_job_resumes_after_last_stored_batch(
    spark, folder, tmp_path, monkeypatch
):
    texts_df = create_df(
        spark, "corpus_texts", [(n, "train", f"text {n}") for n in range(30)]
    )
    model = Spy(WordListModel(), tmp_path)
    generator = Generator(model, CallPolicy(rows_per_instalment=10))
    append = AppendTable.append

    def append_and_interrupt(table, df):
        append(table, df)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(AppendTable, "append", append_and_interrupt)
        signals.store_completions(texts_df, generator, folder / "completions")
    assert 0 < len(model.noted()) <= 10
    completions_table = signals.store_completions(
        texts_df, generator, folder / "completions"
    )
    assert completions_table.read().count() == len(model.noted()) == 30


def test_daily_mean_excludes_failed_calls(spark):
    messages_df = create_df(
        spark,
        "post_messages",
        [make_message(1, "$AAA wins"), make_message(2, "$AAA " + "x" * 20)],
    )
    daily_df = signals.daily_sentiment(messages_df, WordListScorer(max_chars=10))
    assert values(daily_df, "ticker", "n_posts", "mean_score") == [("AAA", 1, 0.25)]


@pytest.mark.parametrize("answer", [{}, {"ticker": "OTHER"}, {"ticker": "ERROR"}])
def test_daily_sentiment_groups_by_first_cashtag_not_scorer_ticker(spark, answer):
    messages_df = create_df(
        spark,
        "post_messages",
        [make_message(1, "$AAA or $BBB"), make_message(2, "$ERROR")],
    )
    daily_df = signals.daily_sentiment(
        messages_df, lambda text: {**answer, "sentiment": 0.5}
    )
    assert values(daily_df, "ticker", "mean_score") == [("AAA", 0.5), ("ERROR", 0.5)]


def test_headline_is_scored_without_price_trend(spark, folder, tmp_path):
    scorer = Spy(lambda text: {"ticker": "OTHER", "sentiment": -1}, tmp_path)
    feed = create_df(spark, "news_feed", [make_news_row("a", 0, title="wins")])
    bars = create_df(spark, "price_bars", [])
    watchlist = create_df(spark, "watchlist", [("AAA", 0)])
    daily_df = signals.news_to_sentiment(feed, bars, watchlist, scorer, folder)
    assert values(daily_df, "ticker", "mean_score") == [("AAA", -1)]
    assert scorer.noted() == ["AAA - wins"]


def test_failed_posts_are_rescored_once_after_model_recovers(spark, folder, tmp_path):
    messages_df = create_df(spark, "post_messages", MESSAGES)
    index = FolderIndex(folder / "index")
    for _ in range(2):
        signals.score_messages(messages_df, Generator(unreachable), index, folder)
    expected_failure = "backend_error", "ConnectionError: the model is down"
    assert values(index.read(), "status", "error") == [expected_failure]

    model = Spy(WordListModel(), tmp_path)
    for _ in range(2):
        signals.score_messages(messages_df, Generator(model), index, folder)
        index.compact()
    assert len(model.noted()) == 1
    indexed_rows = values(index.read(), "llm_ticker", "chain_of_thought", "error")
    assert indexed_rows == [("AAA", "counted", None), ("BBB", "counted", None)]


def test_successful_retry_supersedes_stored_failure(spark, folder):
    texts_df = create_df(
        spark, "corpus_texts", [(1, "train", "short"), (2, "train", "far too long")]
    )
    for model in (unreachable, WordListModel(max_chars=5)):
        stored_df = signals.store_completions(texts_df, Generator(model), folder).read()
    assert values(stored_df, "text_id", "completion") == [
        (1, "<think>counted</think>[]"),
        (2, None),
    ]
