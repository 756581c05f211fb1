"""Queries that relate signals to prices, to news and to each other."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickertone.jobs.learning import train_forecaster
from tickertone.plans import market, mentions, news
from tickertone.plans.dashboard import get_valid_signals
from tickertone.queries import sql_parts as sql
from tickertone.session import new_scratch_folder
from tickertone.sources.tables import read_table


def sentiment_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each ticker's daily sentiment with its return to the next close.

    The next close must be within four days. The correlation is null unless there are at least
    three days of data and both series have nonzero variance.
    """
    bars = read_table(spark, data_dir, "price_bars")
    return market.return_correlation(_read_signals(spark, data_dir), bars)


SENTIMENT_RETURN_CORRELATION_SQL = f"""
WITH {sql.SIGNALS_CTE}, {sql.CLOSES_CTE}, pairs AS (
    SELECT c.ticker, day, (next_close - close_price) / close_price * 100 AS gain, avg(score) AS mood
    FROM closes c JOIN signals s ON s.ticker = c.ticker AND s.day = c.trade_date
    WHERE next_date - trade_date <= 4 GROUP BY ALL)
SELECT ticker, count(*) AS n_pairs, avg(mood) AS mean_sentiment, avg(gain) AS mean_return_pct,
    CASE WHEN count(*) >= 3 AND count(DISTINCT mood) > 1 AND count(DISTINCT gain) > 1
        THEN corr(mood, gain) END AS correlation
FROM pairs GROUP BY ticker
"""


def backtest_signals_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each source's strong signals against the 24-hour forward return.

    A score of 0.5 or more goes long, and a score of -0.5 or less goes short. A trade is priced
    only if it has distinct entry and exit quotes, neither more than 72 hours stale.
    """
    bars = read_table(spark, data_dir, "price_bars")
    return market.backtest_by_source(_read_signals(spark, data_dir), bars)


BACKTEST_SIGNALS_BY_SOURCE_SQL = f"""
WITH {sql.SIGNALS_CTE}, newest AS (
    SELECT * FROM price_bars
    QUALIFY row_number() OVER (PARTITION BY poll_seq, ticker ORDER BY trade_date DESC) = 1),
quotes AS (
    SELECT * FROM newest WHERE close_price > 0 AND isfinite(close_price)
    QUALIFY row_number() OVER (PARTITION BY ticker, fetched_at ORDER BY poll_seq DESC) = 1),
strong AS (
    SELECT *, event_time + INTERVAL 24 HOURS AS sold_at FROM signals WHERE abs(score) >= 0.5),
trades AS (
    SELECT source, CASE WHEN a.poll_seq <> b.poll_seq
        AND a.fetched_at >= event_time - INTERVAL 72 HOURS
        AND b.fetched_at >= sold_at - INTERVAL 72 HOURS
        THEN (b.close_price - a.close_price) / a.close_price * 100 * sign(score) END AS gain
    FROM strong s
    ASOF LEFT JOIN quotes a ON s.ticker = a.ticker AND s.event_time >= a.fetched_at
    ASOF LEFT JOIN quotes b ON s.ticker = b.ticker AND s.sold_at >= b.fetched_at)
SELECT source, count(*) AS n_signals, count(gain) AS n_priced, count(*) FILTER (gain > 0) AS n_hits,
    avg(gain) AS mean_gain_pct
FROM trades GROUP BY source
"""


def forecast_price_direction(
    spark: SparkSession, data_dir: str, test_from: date = date(2024, 11, 11)
) -> DataFrame:
    """Train on past sentiment to predict whether the next close is higher, and test on later days.

    Training uses only price moves completed before `test_from`, to prevent data leakage.
    """
    bars = read_table(spark, data_dir, "price_bars")
    model_dir = new_scratch_folder(spark, "forecaster")
    trained = train_forecaster(
        _read_signals(spark, data_dir), bars, test_from, model_dir
    )
    return trained.predictions.select(
        "ticker", "trade_date", "mean_score", "went_up", "prob_up"
    )


def sentiment_by_market_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate headline sentiment by ticker and the price trend attached to the headline.

    A low `n_contrary` suggests that the model is scoring the trend rather than the news.
    """
    return market.sentiment_by_price_trend(_read_signals(spark, data_dir))


SENTIMENT_BY_MARKET_CONTEXT_SQL = rf"""
WITH {sql.SIGNALS_CTE}, headlines AS (
    SELECT *, regexp_extract(text,
        ' \| Current Market Context: ((Up|Down) [0-9]+\.[0-9][0-9]% today|Trend unavailable)$', 1
    ) AS trend
    FROM signals WHERE starts_with(text, '$' || ticker || ' - ') AND trend <> '')
SELECT ticker,
    CASE trend[1] WHEN 'U' THEN 'up' WHEN 'D' THEN 'down' ELSE 'unavailable' END AS context,
    count(*) AS n_signals, avg(score) AS mean_score,
    avg(try_cast(regexp_extract(trend, '[0-9.]+') AS DOUBLE)) AS mean_move_pct,
    count(*) FILTER (trend[1] = 'U' AND score < 0 OR trend[1] = 'D' AND score > 0) AS n_contrary
FROM headlines GROUP BY ALL
"""


def sentiment_around_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ticker sentiment in the six hours before and after each article is first fetched."""
    articles = news.get_first_seen_articles(
        read_table(spark, data_dir, "news_feed").select(
            *news.FEED_ITEM_KEY, "uuid", "fetched_at"
        ),
        read_table(spark, data_dir, "watchlist"),
    )
    return market.around_news(articles, _read_signals(spark, data_dir))


SENTIMENT_AROUND_NEWS_SQL = f"""
WITH {sql.SIGNALS_CTE}, {sql.ARTICLES_CTE}
SELECT uuid, a.ticker, fetched_at,
    count(*) FILTER (event_time < fetched_at) AS n_before,
    count(*) FILTER (event_time >= fetched_at) AS n_after,
    avg(score) FILTER (event_time < fetched_at) AS mean_before,
    avg(score) FILTER (event_time >= fetched_at) AS mean_after
FROM articles a LEFT JOIN signals s ON s.ticker = a.ticker
    AND event_time >= fetched_at - INTERVAL 6 HOURS AND event_time < fetched_at + INTERVAL 6 HOURS
GROUP BY ALL
"""


def co_mentioned_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-mentioned ticker pairs and count how often their scores have opposite signs.

    Replayed posts are deduplicated, keeping the last indexed score for each ticker.
    """
    return mentions.co_mentions(_read_signals(spark, data_dir))


_PAIRS = f"""{sql.SIGNALS_CTE},
verdicts AS (SELECT post_no, ticker, arg_max(score, signal_id) AS score FROM signals GROUP BY ALL),
pairs AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n_posts,
        count(*) FILTER (sign(a.score) * sign(b.score) = -1) AS n_opposed,
        avg(a.score) AS mean_score_a, avg(b.score) AS mean_score_b
    FROM verdicts a JOIN verdicts b ON a.post_no = b.post_no AND a.ticker < b.ticker
    GROUP BY ALL)"""

CO_MENTIONED_TICKERS_SQL = f"WITH {_PAIRS} SELECT * FROM pairs"


def ticker_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find peer groups as the connected components of the ticker co-mention graph.

    Two tickers are linked if they share at least two posts and these make up at least 10% of the
    less-mentioned ticker's posts. Each group is named after its alphabetically first ticker.
    """
    return mentions.peer_groups(_read_signals(spark, data_dir))


TICKER_PEER_GROUPS_SQL = f"""
WITH RECURSIVE {_PAIRS},
tickers AS (SELECT ticker, count(*) AS posts FROM verdicts GROUP BY ticker),
links AS MATERIALIZED (
    SELECT unnest([ticker_a, ticker_b]) AS ticker, unnest([ticker_b, ticker_a]) AS peer
    FROM pairs JOIN tickers a ON a.ticker = ticker_a JOIN tickers b ON b.ticker = ticker_b
    WHERE n_posts >= 2 AND n_posts * 10 >= least(a.posts, b.posts)),
reached AS (
    SELECT ticker, ticker AS peer FROM tickers
    UNION
    SELECT r.ticker, l.peer FROM reached r JOIN links l ON l.ticker = r.peer)
SELECT ticker, min(peer) AS peer_group, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.ticker = reached.ticker) AS n_links
FROM reached GROUP BY ticker
"""


def ticker_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers by their centrality in the co-mention graph.

    Uses PageRank with shared post counts as edge weights. The scores sum to 1.
    """
    return mentions.centrality(_read_signals(spark, data_dir))


def _read_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_signals(read_table(spark, data_dir, "signal_docs"))
