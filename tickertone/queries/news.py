"""Queries over the news feed."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.jobs.ingest import NewsIngest, Provider, ArticleBloomFilter, poll_news
from tickertone.jobs.signals import news_to_sentiment
from tickertone.jobs.upkeep import SeenArticles, apply_loads
from tickertone.models.interfaces import Scorer
from tickertone.models.stand_ins import WordListScorer
from tickertone.operators.calls import CallPolicy
from tickertone.plans import news, prices
from tickertone.queries import sql_parts as sql
from tickertone.schemas import NEWS_FEED
from tickertone.session import new_scratch_folder
from tickertone.sources.recorded import build_recorded_fetcher
from tickertone.sources.stored import AppendTable
from tickertone.sources.tables import read_table, split_into_loads
from tickertone.sources.topics import FolderTopic
from tickertone.streaming.news import start_dedup, start_ingest
from tickertone.streaming.runs import StreamRunner, replay

_INGEST_TABLES = ("news_feed", "price_bars", "watchlist")

SWEEP_TIMES = tuple(
    datetime(2024, *day, tzinfo=UTC) for day in [(11, 14), (11, 15), (12, 1)]
)

# Maps table column names to a widely used provider's field names, where the two differ.
PROVIDER_FIELDS = {"publish_time": "providerPublishTime", "close_price": "Close"}


def poll_news_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll news for the watchlist, isolating failures per ticker.

    The fetcher replays each ticker's latest recorded listing and fails for tickers without one.
    """
    work_dir = new_scratch_folder(spark, "poll")
    listings = prices.get_latest_fetches(read_table(spark, data_dir, "news_feed"))
    fetcher = build_recorded_fetcher(listings, work_dir / "recorded")
    watchlist = read_table(spark, data_dir, "watchlist")
    landing = poll_news(
        watchlist, fetcher, work_dir / "landing", poll_seq=0, policy=CallPolicy()
    )
    article_columns = ["uuid", "title", "publish_time", "publisher"]
    failed = F.isnotnull("call_error").alias("failed")
    return landing.read().select(
        "ticker", "item_pos", "watch_pos", *article_columns, failed
    )


POLL_NEWS_FEED_SQL = """
WITH listings AS (
    SELECT DISTINCT * FROM news_feed QUALIFY poll_seq = max(poll_seq) OVER (PARTITION BY ticker))
SELECT ticker, coalesce(listings.item_pos, -1) AS item_pos, pos AS watch_pos,
    uuid, title, publish_time, publisher, poll_seq IS NULL AS failed
FROM watchlist LEFT JOIN listings USING (ticker)
"""


def ingest_news_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each watchlist article once, as a post enriched with its ticker's price trend.

    The provider repeats articles across polls and tickers, so only the first occurrence is kept.
    The trend comes from the same fetch, so the model sees the market context at that time.
    """
    work_dir = new_scratch_folder(spark, "ingest")
    ingest = NewsIngest(FolderTopic(work_dir / "topic"), work_dir / "outbox")
    ingest.run(*(read_table(spark, data_dir, name) for name in _INGEST_TABLES))
    return ingest.published().drop("fetched_at")


_TRENDED_ARTICLES = f"""{sql.ARTICLES_CTE},
fetches AS (
    SELECT poll_seq, ticker, list(close_price ORDER BY trade_date) AS prices,
        (prices[-1] - prices[1]) / prices[1] * 100 AS change
    FROM price_bars GROUP BY poll_seq, ticker HAVING count(DISTINCT trade_date) > 1),
trended AS (
    SELECT *, coalesce(publish_time, floor(epoch(fetched_at))::BIGINT) AS epoch_s
    FROM articles LEFT JOIN fetches USING (poll_seq, ticker))"""

INGEST_NEWS_TO_TOPIC_SQL = f"""
WITH {_TRENDED_ARTICLES}
SELECT uuid, left(uuid, 8) AS post_id, epoch_s, 'Yahoo Finance' AS source,
    concat('$', ticker, ' - ', title, ' | Current Market Context: ', {sql.trend("change")}) AS text,
    coalesce(publisher, 'Financial Reporter') AS author
FROM trended
"""


def stream_news_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed as a stream of polls, publishing each article once across restarts.

    The output matches `ingest_news_to_topic` regardless of micro-batch boundaries.
    """
    work_dir = new_scratch_folder(spark, "ingest-stream")
    landing = AppendTable(work_dir / "landing", NEWS_FEED)
    ingest = NewsIngest(FolderTopic(work_dir / "topic"), work_dir / "outbox")
    start_query = partial(
        start_ingest,
        landing.read_stream(),
        partial(read_table, spark, data_dir, "price_bars"),
        partial(read_table, spark, data_dir, "watchlist"),
        ingest,
        work_dir / "checkpoint",
        every=None,
    )
    replay(
        start_query,
        (
            landing,
            split_into_loads(read_table(spark, data_dir, "news_feed"), "poll_seq"),
        ),
    )
    return ingest.published().drop("fetched_at")


STREAM_NEWS_INGEST_SQL = INGEST_NEWS_TO_TOPIC_SQL


def poll_provider_to_topic(
    spark: SparkSession,
    data_dir: str,
    sweep_times: Sequence[datetime] = SWEEP_TIMES,
    field_names: Mapping[str, str] = PROVIDER_FIELDS,
    provider: Provider | None = None,
) -> DataFrame:
    """Run the live producer: poll a provider for prices and news, and publish each new article.

    Without a `provider`, each poll replays the latest data fetched before its poll time, using
    the provider's `field_names`. The producer is restarted for every poll.
    """
    work_dir = new_scratch_folder(spark, "producer")
    watchlist = read_table(spark, data_dir, "watchlist")
    create_ingest = partial(
        NewsIngest, FolderTopic(work_dir / "topic"), work_dir / "outbox"
    )

    def build_recorded_provider(poll_time: datetime) -> Provider:
        fetchers = []
        for table in ("news_feed", "price_bars"):
            history = read_table(spark, data_dir, table).filter(
                F.col("fetched_at") < poll_time
            )
            recording_dir = new_scratch_folder(spark, "recorded")
            fetchers.append(
                build_recorded_fetcher(
                    prices.get_latest_fetches(history), recording_dir, field_names
                )
            )
        return Provider(*fetchers, field_names)

    for poll_time in sorted(sweep_times):
        create_ingest().poll(
            provider or build_recorded_provider(poll_time),
            watchlist,
            work_dir / "landing",
            poll_time,
        )
    published = create_ingest().published().withColumnRenamed("fetched_at", "swept_at")
    return published.select("uuid", "swept_at", "post_id", "epoch_s", "author", "text")


def _sweep_snapshot_cte(table: str) -> str:
    return f"""{table} AS (
    SELECT fetched.* REPLACE (epoch_us(swept_at) AS poll_seq, swept_at AS fetched_at)
    FROM main.{table} fetched JOIN sweeps ON fetched.fetched_at < swept_at
    QUALIFY fetched.poll_seq = max(fetched.poll_seq) OVER (PARTITION BY ticker, swept_at))"""


POLL_PROVIDER_TO_TOPIC_SQL = f"""
WITH sweeps AS (
    SELECT (unnest(['2024-11-14', '2024-11-15', '2024-12-01']) || ' 00:00:00+00')::TIMESTAMPTZ
        AS swept_at),
{_sweep_snapshot_cte("news_feed")}, {_sweep_snapshot_cte("price_bars")}, {_TRENDED_ARTICLES}
SELECT uuid, fetched_at AS swept_at, left(uuid, 8) AS post_id, epoch_s,
    coalesce(publisher, 'Financial Reporter') AS author,
    concat('$', ticker, ' - ', title, ' | Current Market Context: ', {sql.trend("change")}) AS text
FROM trended
"""


def news_to_ticker_sentiment(
    spark: SparkSession, data_dir: str, scorer: Scorer = WordListScorer()
) -> DataFrame:
    """Publish, score and index polled news, then aggregate daily sentiment with market context.

    Posts are grouped by publication date. `n_up` and `n_down` count the posts with an upward or
    downward price trend attached.
    """
    feed, bars, watchlist = (
        read_table(spark, data_dir, name) for name in _INGEST_TABLES
    )
    work_dir = new_scratch_folder(spark, "news-sentiment")
    return news_to_sentiment(feed, bars, watchlist, scorer, work_dir)


NEWS_TO_TICKER_SENTIMENT_SQL = f"""
WITH {_TRENDED_ARTICLES}
SELECT ticker, DATE '1970-01-01' + (epoch_s // 86400)::INT AS day, count(*) AS n_posts,
    avg({sql.lexicon_score("concat(ticker, ' - ', title)")}) AS mean_score,
    count(*) FILTER (isfinite(change) AND change >= 0) AS n_up,
    count(*) FILTER (isfinite(change) AND change < 0) AS n_down
FROM trended WHERE epoch_s BETWEEN 0 AND 253402300799 GROUP BY ALL
"""


def exclude_seen_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest day's watchlist articles that were not seen on any earlier day."""
    history, latest_load = news.split_latest_day(
        read_table(spark, data_dir, "news_feed")
    )
    new_articles = news.find_new_articles(
        latest_load, history, read_table(spark, data_dir, "watchlist")
    )
    return new_articles.select("uuid", *news.FEED_ITEM_KEY, "title")


EXCLUDE_SEEN_ARTICLES_SQL = f"""
WITH sightings AS (
    SELECT *, {sql.utc_day("fetched_at")}
        = (SELECT {sql.utc_day("max(fetched_at)")} FROM news_feed) AS is_new
    FROM news_feed JOIN watchlist USING (ticker) WHERE uuid <> '')
SELECT uuid, poll_seq, ticker, item_pos, title FROM sightings
QUALIFY bool_and(is_new) OVER (PARTITION BY uuid)
    AND row_number() OVER (PARTITION BY uuid ORDER BY poll_seq, pos, item_pos) = 1
"""


def approx_seen_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the latest day's article ids against a persisted Bloom filter of all earlier ids.

    There are no false negatives. The false positive rate is about 0.5%.
    """
    history, latest_load = news.split_latest_day(
        read_table(spark, data_dir, "news_feed")
    )
    bloom_filter = ArticleBloomFilter(new_scratch_folder(spark, "seen-filter"))
    bloom_filter.rebuild(history)
    return bloom_filter.check(latest_load)


def merge_seen_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge each load into a persistent table of seen article ids."""
    seen_articles = SeenArticles(new_scratch_folder(spark, "seen-articles"))
    apply_loads(
        seen_articles,
        split_into_loads(read_table(spark, data_dir, "news_feed"), "poll_seq", 2),
    )
    return seen_articles.read()


MERGE_SEEN_ARTICLES_SQL = """
SELECT uuid, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    count(*) AS n_sightings, count(DISTINCT ticker) AS n_tickers,
    first(title ORDER BY poll_seq DESC, ticker, item_pos) AS latest_title
FROM (SELECT DISTINCT * FROM news_feed WHERE uuid <> '') GROUP BY uuid
"""


def stream_dedup_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed stream by article id, preserving state across restarts."""
    return _run_dedup_stream(spark, data_dir, None).select(
        "uuid", *news.FEED_ITEM_KEY, "title"
    )


def stream_dedup_within_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate articles with state that expires after a week, and count output rows per id."""
    emitted = _run_dedup_stream(spark, data_dir, timedelta(days=7))
    return emitted.groupBy("uuid").agg(F.count("*").alias("n_emitted"))


def _run_dedup_stream(
    spark: SparkSession, data_dir: str, horizon: timedelta | None
) -> DataFrame:
    work_dir = new_scratch_folder(spark, "dedup-stream")
    landing, sink = (
        AppendTable(work_dir / name, NEWS_FEED) for name in ("landing", "emitted")
    )
    start_query = partial(
        start_dedup,
        landing.read_stream(),
        sink,
        StreamRunner(work_dir / "checkpoint"),
        horizon,
    )
    loads = split_into_loads(read_table(spark, data_dir, "news_feed"), "fetched_at")
    replay(start_query, (landing, loads))
    return sink.read()


def asof_market_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each feed item to the latest daily price change completed by its fetch time.

    A close is only available from the following midnight, which avoids look-ahead bias on replay.
    """
    return news.with_as_of_price_change(
        read_table(spark, data_dir, "news_feed"),
        read_table(spark, data_dir, "price_bars"),
    )


ASOF_MARKET_CONTEXT_SQL = f"""
WITH {sql.CLOSES_CTE},
sightings AS (SELECT DISTINCT *, {sql.utc_day("fetched_at")} AS day FROM news_feed)
SELECT s.poll_seq, s.ticker, item_pos, uuid, trade_date AS context_date, change_pct
FROM sightings s ASOF LEFT JOIN closes c ON s.ticker = c.ticker AND s.day > c.trade_date
"""


def publisher_feed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report article completeness and ingestion delay per publisher.

    Delay is measured from publication to first fetch. Articles with a negative delay are counted
    but excluded from the percentiles.
    """
    return news.build_publisher_report(read_table(spark, data_dir, "news_feed"))


PUBLISHER_FEED_REPORT_SQL = """
WITH articles AS (
    SELECT *, floor(epoch(fetched_at))::BIGINT - publish_time AS delay
    FROM news_feed WHERE uuid <> ''
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY poll_seq, ticker, item_pos) = 1),
publishers AS (
    SELECT coalesce(publisher, 'Financial Reporter') AS publisher, count(*) AS n_articles,
        count(*) FILTER (coalesce(title, '') = '') AS n_untitled,
        count(*) FILTER (publish_time IS NULL) AS n_untimed, count(*) FILTER (delay < 0) AS n_ahead,
        list(delay ORDER BY delay) FILTER (delay >= 0) AS delays
    FROM articles GROUP BY 1)
SELECT * EXCLUDE (delays), delays[(len(delays) + 1) // 2] AS median_delay_s,
    delays[(95 * len(delays) + 99) // 100] AS p95_delay_s
FROM publishers
"""


def post_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct articles whose post ids (the first eight characters of the UUID) collide."""
    return news.find_post_id_collisions(read_table(spark, data_dir, "news_feed"))


POST_ID_COLLISIONS_SQL = """
SELECT uuid, left(uuid, 8) AS post_id, count(*) OVER (PARTITION BY post_id) AS n_articles
FROM (SELECT DISTINCT uuid FROM news_feed WHERE uuid <> '') QUALIFY n_articles > 1
"""
