"""Poll news and price providers and publish each new article as a post."""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone import schemas
from tickertone.models.interfaces import NewsFetcher, PriceFetcher
from tickertone.operators import bloom
from tickertone.operators.calls import CallPolicy, with_reply
from tickertone.operators.joins import prefilter_history
from tickertone.operators.reduce import union_all
from tickertone.plans import news, posts
from tickertone.session import checkpoint
from tickertone.sources.files import Folder
from tickertone.sources.stored import AppendTable, MergeOnReadTable, SnapshotTable
from tickertone.sources.topics import Topic

FETCH_POLICY = CallPolicy(timeout_s=30)

_ARTICLE_FIELDS = {
    "item_pos": "int",
    "uuid": "string",
    "title": "string",
    "publish_time": "bigint",
    "publisher": "string",
}
_BAR_FIELDS = {"trade_date": "date", "close_price": "double"}
_PRICES_SCHEMA = f"{schemas.PRICE_BARS}, call_error string"
_LISTING_SCHEMA = f"{schemas.NEWS_FEED}, watch_pos int, call_error string"
_OUTBOX_SCHEMA = """
    uuid string, post_id string, epoch_s bigint, source string, text string, author string,
    fetched_at timestamp
"""
_DELIVERED_MARKER = "_delivered"


def poll_news(
    watchlist: DataFrame,
    fetcher: NewsFetcher,
    landing: Folder,
    poll_seq: int,
    policy: CallPolicy = FETCH_POLICY,
    field_names: Mapping[str, str] | None = None,
    fetched_at: datetime | None = None,
) -> AppendTable:
    """Fetch news once per watchlist ticker and append the results as `news_feed` rows.

    A failed or empty fetch produces one placeholder row with `item_pos` -1 and no article, which
    ingestion ignores. A poll that is already committed is not fetched again. `field_names` maps
    column names to provider field names where they differ. `fetched_at` defaults to now.
    """
    feed = _fetch(
        watchlist, fetcher, _fields(_ARTICLE_FIELDS, field_names), policy
    ).withColumns(
        {
            "item_pos": F.coalesce("item_pos", "place", F.lit(-1)),
            "watch_pos": F.col("pos"),
        }
    )
    table = AppendTable(landing, _LISTING_SCHEMA)
    table.append(_with_poll_metadata(feed, poll_seq, fetched_at), f"sweep-{poll_seq}")
    return table


def poll_prices(
    watchlist: DataFrame,
    fetcher: PriceFetcher,
    landing: Folder,
    poll_seq: int,
    policy: CallPolicy = FETCH_POLICY,
    field_names: Mapping[str, str] | None = None,
    fetched_at: datetime | None = None,
) -> AppendTable:
    """Fetch prices and append them as `price_bars` rows. See `poll_news` for the arguments.

    A failed fetch produces a row with `call_error` and no date, so the ticker has no price trend.
    """
    bars = _fetch(watchlist, fetcher, _fields(_BAR_FIELDS, field_names), policy)
    bars = bars.filter(F.isnotnull("trade_date") | F.isnotnull("call_error"))
    table = AppendTable(landing, _PRICES_SCHEMA)
    table.append(_with_poll_metadata(bars, poll_seq, fetched_at), f"sweep-{poll_seq}")
    return table


@dataclass(frozen=True)
class Provider:
    """A data provider's news and price fetchers, field name mapping and call policy."""

    news: NewsFetcher
    prices: PriceFetcher
    field_names: Mapping[str, str] = field(default_factory=dict)
    policy: CallPolicy = FETCH_POLICY

    def __post_init__(self) -> None:
        if (
            unknown := self.field_names.keys()
            - _ARTICLE_FIELDS.keys()
            - _BAR_FIELDS.keys()
        ):
            raise ValueError(
                f"there are no columns {sorted(unknown)} that a provider could fill"
            )

    def sweep(
        self, watchlist: DataFrame, landing: Folder, fetched_at: datetime | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Poll once into `<landing>/news_feed` and `<landing>/price_bars`; return the new rows.

        Prices are written first, so readers that see a poll's news also see its price trends.
        """
        poll_seq = AppendTable(landing / "news_feed", _LISTING_SCHEMA).loads.count()
        poll_args = poll_seq, self.policy, self.field_names, fetched_at
        bars = poll_prices(watchlist, self.prices, landing / "price_bars", *poll_args)
        feed = poll_news(watchlist, self.news, landing / "news_feed", *poll_args)
        return feed.read_load(feed.loads.latest()), bars.read_load(bars.loads.latest())


def _fields(
    column_types: Mapping[str, str], field_names: Mapping[str, str] | None
) -> list[Column]:
    """Extract typed columns from `item`. Variants accept any number format the client returns."""
    source_names = {
        column: (field_names or {}).get(column, column) for column in column_types
    }
    return [
        F.try_variant_get("item", f'$["{source_names[column]}"]', data_type).alias(
            column
        )
        for column, data_type in column_types.items()
    ]


def _fetch(
    watchlist: DataFrame, fetcher: Callable, fields: list[Column], policy: CallPolicy
) -> DataFrame:
    def fetch_as_json(ticker: str) -> str:
        return json.dumps(list(fetcher(ticker)), default=str)

    items = F.from_json("listing", "array<variant>")
    return (
        with_reply(watchlist, "listing", "ticker", fetch_as_json, policy)
        .select("*", F.posexplode_outer(items).alias("place", "item"))
        .select("ticker", "pos", "call_error", "place", *fields)
    )


def _with_poll_metadata(
    df: DataFrame, poll_seq: int, fetched_at: datetime | None
) -> DataFrame:
    timestamp = F.lit(fetched_at) if fetched_at else F.current_timestamp()
    return df.withColumns(
        {"poll_seq": F.lit(poll_seq).cast("long"), "fetched_at": timestamp}
    )


@dataclass(frozen=True)
class NewsIngest:
    """Publishes each watchlist article once, even across repeated runs on overlapping feeds.

    New posts are committed to an outbox, which also tracks seen ids, and published from there.
    A crash between the two steps loses no data: the next run starts by delivering any pending
    posts.

    Each outbox load also records previously seen articles that reappeared in the feed, so recent
    loads catch nearly all duplicates. Only the remaining ids are looked up in the older history,
    which is compacted into hash buckets every `recent_loads` loads.
    """

    topic: Topic
    outbox_folder: Folder
    recent_loads: int = 240

    @property
    def outbox(self) -> AppendTable:
        return AppendTable(self.outbox_folder, _OUTBOX_SCHEMA)

    @property
    def seen_ids(self) -> MergeOnReadTable:
        return MergeOnReadTable(
            self.outbox_folder,
            "uuid string",
            slice_by=F.xxhash64("uuid"),
            reduce=DataFrame.distinct,
        )

    def published(self) -> DataFrame:
        """Return all posts so far, each with its article's `uuid` and fetch time."""
        return self.outbox.read().filter(F.isnotnull("text"))

    def run(
        self,
        feed: DataFrame,
        bars: DataFrame,
        watchlist: DataFrame,
        load_id: str | None = None,
    ) -> None:
        """Publish the feed's watchlist articles that have not been published before."""
        self._deliver()
        articles = news.get_first_seen_articles(feed, watchlist)
        seen = (
            self.seen_among(feed)
            if self.outbox.loads.latest()
            else self.seen_ids.read()
        )
        new_posts = news.headline_posts(articles.join(seen, "uuid", "left_anti"), bars)
        self.outbox.append(union_all(new_posts, seen), load_id)
        self._deliver()
        self.seen_ids.fold(self.recent_loads)

    def poll(
        self,
        provider: Provider,
        watchlist: DataFrame,
        landing: Folder,
        fetched_at: datetime | None = None,
    ) -> None:
        """Poll once and publish the new articles. Each call's result is stored in `landing`."""
        self.run(*provider.sweep(watchlist, landing, fetched_at), watchlist)

    def seen_among(self, feed: DataFrame) -> DataFrame:
        """Return the feed's distinct `uuid` values that have already been published."""
        seen_ids = self.seen_ids
        feed_ids = checkpoint(feed.select("uuid").distinct())
        known_ids = prefilter_history(
            seen_ids.read_recent(), feed_ids, "uuid"
        ).distinct()
        if seen_ids.folded.versions.latest():
            unmatched = checkpoint(feed_ids.join(known_ids, "uuid", "left_anti"))
            known_ids = known_ids.union(
                prefilter_history(
                    seen_ids.folded.read_slices_of(unmatched), unmatched, "uuid"
                )
            )
        return checkpoint(feed_ids.join(known_ids, "uuid", "left_semi"))

    def _deliver(self) -> None:
        load = self.outbox.loads.latest()
        if load and not load.contains(_DELIVERED_MARKER):
            payloads = posts.encode(
                self.outbox.read_load(load).filter(F.isnotnull("text"))
            )
            self.topic.publish(payloads, load.name.replace("=", "-"))
            load.write_bytes(_DELIVERED_MARKER, b"")


@dataclass(frozen=True)
class ArticleBloomFilter:
    """A persisted Bloom filter of article ids that uses two bytes per id instead of the full id."""

    folder: Folder

    def rebuild(self, history: DataFrame) -> None:
        """Rebuild the filter from all article ids in `history`, resizing it to fit."""
        articles = news.filter_has_article_id(history)
        n_words = bloom.words_needed(
            articles.agg(F.approx_count_distinct("uuid")).first()[0]
        )
        self._table.replace(
            bloom.build_filter(articles, "uuid", n_words), notes={"words": n_words}
        )

    def check(self, feed: DataFrame) -> DataFrame:
        """Return each distinct `uuid` with a `maybe_seen` flag, which has no false negatives."""
        n_words = (self._table.notes() or {"words": 1})["words"]
        ids = news.filter_has_article_id(feed).select("uuid").distinct()
        return bloom.with_membership(
            ids, "uuid", self._table.read(), n_words, "maybe_seen"
        )

    @property
    def _table(self) -> SnapshotTable:
        return SnapshotTable(self.folder, bloom.WORDS_SCHEMA)
