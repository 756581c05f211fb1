"""Tests for polling and publishing news. All tickers and headlines are synthetic."""

import json
import math
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.doubles import Spy, list_news
from tests.support import at, create_df, make_news_row, values
from tickertone.jobs.ingest import NewsIngest, Provider, poll_news, poll_prices
from tickertone.sources.stored import MergeTable
from tickertone.sources.topics import FolderTopic


@pytest.fixture
def watchlist(spark):
    return create_df(
        spark, "watchlist", [("BBB", 0), ("AAA", 1), ("DOWN", 2), ("QUIET", 3)]
    )


@pytest.fixture
def ingest(folder):
    return NewsIngest(FolderTopic(folder / "topic"), folder / "outbox")


def published(ingest: NewsIngest) -> list[dict]:
    return [
        json.loads(payload) for (payload,) in values(ingest.topic.read(), "payload")
    ]


def test_poll_fetches_each_ticker_once_and_records_failures(
    watchlist, folder, tmp_path
):
    fetcher = Spy(list_news, tmp_path)
    for _ in range(2):
        news_df = poll_news(watchlist, fetcher, folder / "landing", poll_seq=4).read()
    assert sorted(fetcher.noted()) == ["AAA", "BBB", "DOWN", "QUIET"]
    assert values(
        news_df.where("ticker != 'BBB'"), "ticker", "item_pos", "uuid", "call_error"
    ) == [
        ("AAA", 0, "AAA-article", None),
        ("AAA", 1, "shared-article", None),
        ("DOWN", -1, None, "ConnectionError: the provider is down"),
        ("QUIET", -1, None, None),
    ]


def test_poll_coerces_client_numeric_and_date_types(spark, folder):
    articles = [{"publish_time": time} for time in (np.int64(7), 7.9, "7", "soon")]
    prices = (100, Decimal("100.00"), np.float32(100), math.nan)
    bars = [
        {"trade_date": pd.Timestamp(at()), "close_price": price} for price in prices
    ]
    watchlist = create_df(spark, "watchlist", [("AAA", 0)])
    news_df = poll_news(watchlist, lambda ticker: articles, folder / "news", 0).read()
    assert values(news_df, "item_pos", "publish_time") == [
        (0, 7),
        (1, 7),
        (2, 7),
        (3, None),
    ]
    prices_df = poll_prices(watchlist, lambda ticker: bars, folder / "prices", 0).read()
    assert values(prices_df, "trade_date") == [(date(2024, 10, 1),)] * 4
    assert prices_df.where("close_price = 100").count() == 3


def test_publishes_first_occurrence_of_article(spark, watchlist, ingest):
    feed = [
        make_news_row("article-1", poll_seq=0, ticker="UNWATCHED"),
        make_news_row(
            "article-1", poll_seq=1, ticker="AAA", title="second by watchlist order"
        ),
        make_news_row("article-1", poll_seq=1, ticker="BBB", item_pos=9),
        make_news_row("", poll_seq=1, item_pos=1),
        make_news_row(None, poll_seq=1, item_pos=2),
    ]
    bars = [
        (1, "BBB", date(2024, 10, day), at(), close)
        for day, close in [(1, 100), (2, 99.999)]
    ]
    ingest.run(
        create_df(spark, "news_feed", feed),
        create_df(spark, "price_bars", bars),
        watchlist,
    )
    assert published(ingest) == [
        {
            "post_id": "article-",
            "timestamp": at(hours=1).timestamp(),
            "source": "Yahoo Finance",
            "text": "$BBB -  | Current Market Context: Down 0.00% today",
            "author": "Financial Reporter",
        }
    ]


@pytest.mark.parametrize("publishes_first", [False, True])
def test_publishes_exactly_once_after_interruption(
    spark, watchlist, ingest, monkeypatch, publishes_first
):
    def run_ingest(uuids: str) -> None:
        feed = create_df(
            spark, "news_feed", [make_news_row(uuid, ord(uuid)) for uuid in uuids]
        )
        ingest.run(feed, create_df(spark, "price_bars", []), watchlist)

    def interrupt_publish(*args) -> None:
        if publishes_first:
            publish(*args)
        raise KeyboardInterrupt

    publish = FolderTopic.publish
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(FolderTopic, "publish", interrupt_publish)
        run_ingest("ab")
    run_ingest("bc")
    assert [post["post_id"] for post in published(ingest)] == ["a", "b", "c"]


def test_provider_fields_are_mapped_to_schema(spark, watchlist, ingest, folder):
    def fetch_prices(ticker: str) -> list[dict]:
        closes = {"AAA": [100, 101]}[ticker]
        return [
            {"Date": date(2024, 10, day), "Close": x} for day, x in enumerate(closes, 1)
        ]

    def fetch_news(ticker: str) -> list[dict]:
        return (
            [{"uuid": ticker, "provider.time": 7}] if ticker in ("AAA", "BBB") else []
        )

    field_mapping = {
        "publish_time": "provider.time",
        "close_price": "Close",
        "trade_date": "Date",
    }
    ingest.poll(
        Provider(fetch_news, fetch_prices, field_mapping), watchlist, folder / "landing"
    )
    assert values(ingest.published(), "epoch_s", "text") == [
        (7, "$AAA -  | Current Market Context: Up 1.00% today"),
        (7, "$BBB -  | Current Market Context: Trend unavailable"),
    ]
    bars = spark.read.parquet((folder / "landing" / "price_bars").path)
    assert bars.where("call_error LIKE 'KeyError%'").count() == 3
    with pytest.raises(ValueError, match="closing"):
        Provider(fetch_news, fetch_prices, {"closing": "Close"})


def test_old_id_lookup_reads_only_matching_buckets(
    spark, watchlist, ingest, monkeypatch
):
    ingest, bars = replace(ingest, recent_loads=2), create_df(spark, "price_bars", [])
    bucket_counts = []
    read_slices_of = MergeTable.read_slices_of

    def read_and_count_buckets(table, keys_df):
        result_df = read_slices_of(table, keys_df)
        bucket_counts.append(
            len({Path(file).parent for file in result_df.inputFiles()})
        )
        return result_df

    monkeypatch.setattr(MergeTable, "read_slices_of", read_and_count_buckets)
    for poll_seq, uuids in enumerate(["abcdefgh", "hi", "abj", "abjk"]):
        feed = [make_news_row(uuid, poll_seq, item_pos=ord(uuid)) for uuid in uuids]
        ingest.run(create_df(spark, "news_feed", feed), bars, watchlist)
    assert "".join(post["post_id"] for post in published(ingest)) == "abcdefghijk"
    assert bucket_counts == [2, 0]
