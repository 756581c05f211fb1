"""Tests that table merges are idempotent and independent of load order. All rows are synthetic."""

import math
from datetime import date

import pytest

from tests.doubles import Spy
from tests.support import at, make_signal_doc, create_df, make_news_row, values
from tickertone.jobs import upkeep
from tickertone.models.stand_ins import WordListScorer
from tickertone.sources.stored import MergeTable

parametrize_load_order = pytest.mark.parametrize("order", [(0, 1, 0), (1, 0)])


def apply(spark, target, table: str, loads: list[list], order: tuple[int, ...]):
    upkeep.apply_loads(target, [create_df(spark, table, loads[i]) for i in order])
    return target.read()


@parametrize_load_order
def test_daily_close_uses_latest_valid_bar(spark, folder, order):
    def make_bar(poll_seq: int, close: float) -> tuple:
        return poll_seq, "AAA", date(2024, 10, 1), at(), close

    closes = upkeep.DailyCloses(folder)
    loads = [
        [make_bar(1, 10.0)],
        [make_bar(2, 11.0), make_bar(3, math.nan), make_bar(4, 0.0)],
    ]
    assert values(apply(spark, closes, "price_bars", loads, order), "close_price") == [
        (11.0,)
    ]
    assert values(closes.invalid_bars.read(), "poll_seq") == [(3,), (4,)]


@parametrize_load_order
def test_overlapping_loads_count_each_feed_row_once(spark, folder, order):
    duplicate_row = make_news_row("a", poll_seq=500, title="middle")
    loads = [
        [make_news_row("a", poll_seq=1, title="first"), duplicate_row, duplicate_row],
        [
            duplicate_row,
            make_news_row("a", 900, "BBB", title="loses the tie"),
            make_news_row("a", 900, item_pos=5),
        ],
    ]
    seen_articles_df = apply(
        spark, upkeep.SeenArticles(folder), "news_feed", loads, order
    )
    assert values(seen_articles_df) == [("a", at(hours=1), at(hours=900), 4, 2, None)]


@parametrize_load_order
def test_clean_index_prefers_latest_successful_write_per_post(spark, folder, order):
    def make_post_docs(
        hour: int, post_no: int, tickers: dict[int, str | None]
    ) -> list[dict]:
        shared_fields = {"post_no": post_no, "indexed_at": at(hours=hour)}
        return [
            make_signal_doc(n, llm_ticker=ticker, **shared_fields)
            for n, ticker in tickers.items()
        ]

    loads = [
        make_post_docs(1, 7, {1: "AAA", 2: "GONE"})
        + make_post_docs(3, 7, {3: "ERROR"})
        + make_post_docs(1, 8, {4: "ERROR"}),
        make_post_docs(2, 7, {5: "AAA", 6: "AAA", 7: None, 8: None})
        + make_post_docs(2, 8, {9: "ERROR"}),
    ]
    index_df = apply(spark, upkeep.CleanIndex(folder), "signal_docs", loads, order)
    assert values(index_df, "signal_id") == [(6,), (8,), (9,)]


def test_rerun_merges_late_signal_into_daily_sentiment_without_double_counting(
    spark, folder
):
    loads = [
        [make_signal_doc(1, 1.0)],
        [make_signal_doc(2, 0.0, indexed_at=at(days=30))],
    ]
    summary = upkeep.DailySentiment(folder)
    apply(spark, summary, "signal_docs", loads, (0,))
    daily_df = apply(spark, summary, "signal_docs", loads, (0, 1))
    assert values(daily_df) == [("AAA", date(2024, 10, 1), 2, 0.5, 1, at(days=30))]


ROWS = {
    "price_bars": [
        (n, "AAA", date(2024, 10, 1 + n // 2), at(), n % 3) for n in range(9)
    ],
    "news_feed": [make_news_row(f"article-{n % 2}", n) for n in range(9)],
    "signal_docs": [
        make_signal_doc(n, n / 8, indexed_at=at(days=n // 2)) for n in range(9)
    ],
}


@pytest.mark.parametrize(
    ("kind", "table"),
    [
        (upkeep.DailyCloses, "price_bars"),
        (upkeep.SeenArticles, "news_feed"),
        (upkeep.CleanIndex, "signal_docs"),
        (upkeep.DailySentiment, "signal_docs"),
    ],
)
def test_incremental_loads_match_full_load_despite_replays_crashes_and_overlaps(
    spark, folder, monkeypatch, kind, table
):
    full_target = kind(folder / "whole")
    incremental_target = kind(folder / "pieced")
    rows = ROWS[table]
    loads = [rows[:3], rows[3:5], rows[4:7], rows[2:6], rows[6:]]
    apply(spark, incremental_target, table, loads, (0, 0, 1))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(MergeTable, "_replace")
        apply(spark, incremental_target, table, loads, (2,))
    for load_index in (3, 4):
        apply(spark, incremental_target, table, loads, (load_index,))
    assert values(incremental_target.read()) == values(
        apply(spark, full_target, table, [rows], (0,))
    )


@pytest.mark.parametrize(
    ("whole_verdict", "expected"),
    [(False, ("BBB", "No reasoning provided.")), (True, ("OTHER", "why"))],
)
def test_repair_uses_only_score_unless_whole_verdict_is_set(
    spark, folder, whole_verdict, expected
):
    index = upkeep.RepairableIndex(folder)
    index.apply(
        create_df(
            spark, "signal_docs", [make_signal_doc(1, llm_ticker="ERROR", text="$BBB")]
        ),
        "copy",
    )
    prediction = {"ticker": "OTHER", "sentiment": 1, "reasoning": "why"}
    for _ in range(2):
        index.repair(lambda text: prediction, whole_verdict=whole_verdict)
    actual = values(index.read(), "sentiment_score", "llm_ticker", "llm_reasoning")
    assert actual == [(1, *expected)]


def test_repair_rescores_only_failed_documents(spark, folder, tmp_path):
    docs = [
        make_signal_doc(1, 0.0, llm_ticker="ERROR", text="$BBB wins"),
        make_signal_doc(2, 0.0, llm_ticker="UNKNOWN", text="no cashtag"),
        make_signal_doc(3, 0.0, llm_ticker="ERROR", text="$BBB fails once more"),
        make_signal_doc(4, 1.0, text="$AAA weak"),
    ]
    index = upkeep.RepairableIndex(folder / "index")
    scorer = Spy(WordListScorer(10), tmp_path)
    index.apply(create_df(spark, "signal_docs", docs), "copy")
    index.repair(scorer)
    assert (index.table.versions.count(), index.repairs.read().count()) == (1, 1)
    assert sorted(scorer.noted()) == ["$BBB fails once more", "$BBB wins"]
    assert values(
        index.read(), "signal_id", "llm_ticker", "sentiment_score", "repaired"
    ) == [
        (1, "BBB", 0.25, True),
        (2, "UNKNOWN", 0.0, False),
        (3, "ERROR", 0.0, False),
        (4, "AAA", 1.0, False),
    ]
