"""Queries that summarize, search and maintain the signal index."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.jobs.upkeep import (
    CleanIndex,
    DailySentiment,
    RepairableIndex,
    apply_loads,
)
from tickertone.models.interfaces import Scorer
from tickertone.models.stand_ins import WordListScorer
from tickertone.plans import dashboard
from tickertone.plans.dashboard import SignalSearch, get_valid_signals
from tickertone.queries import sql_parts as sql
from tickertone.session import new_scratch_folder
from tickertone.sources.stored import AppendTable
from tickertone.sources.tables import read_table, split_into_loads

BAD_NEWS = SignalSearch(
    any_of=("lawsuit", "downgrade"), none_of=("despite",), max_score=-0.5
)


def ticker_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall and latest sentiment for each ticker."""
    return dashboard.ticker_summary(
        get_valid_signals(read_table(spark, data_dir, "signal_docs"))
    )


TICKER_SENTIMENT_SQL = f"""
WITH {sql.SIGNALS_CTE}
SELECT ticker, count(*) AS n_signals, avg(score) AS mean_score, min(score) AS min_score,
    max(score) AS max_score, max(event_time) AS latest_time,
    last(score ORDER BY event_time, signal_id) AS latest_score
FROM signals GROUP BY ticker
"""


def sentiment_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sentiment metrics by ticker, day and source, including a market-wide total.

    `depth` is the number of dimensions a row is grouped by. Signal counts are additive across
    rows; post counts are not, since one post can rate several companies.
    """
    return dashboard.drilldown(
        get_valid_signals(read_table(spark, data_dir, "signal_docs"))
    )


SENTIMENT_DRILLDOWN_SQL = f"""
WITH {sql.SIGNALS_CTE}
SELECT (3 - grouping(ticker) - grouping(day) - grouping(source))::INT AS depth, ticker, day, source,
    count(*) AS n_signals, count(DISTINCT post_no) AS n_posts,
    count(*) FILTER (score > 0) AS n_bullish, count(*) FILTER (score < 0) AS n_bearish,
    avg(score) AS mean_score
FROM signals GROUP BY ROLLUP (ticker, day, source) HAVING count(*) > 0
"""


def search_signals(
    spark: SparkSession, data_dir: str, search: SignalSearch = BAD_NEWS
) -> DataFrame:
    """Search the index by keyword and score range to find the posts behind a sentiment change."""
    return dashboard.search(
        get_valid_signals(read_table(spark, data_dir, "signal_docs")), search
    )


SEARCH_SIGNALS_SQL = f"""
WITH {sql.SIGNALS_CTE}
SELECT signal_id, ticker, event_time, score,
    {sql.count_words("content", "'lawsuit', 'downgrade'")}::INT AS n_hits, text
FROM (SELECT *, concat_ws(' ', text, llm_reasoning) AS content FROM signals)
WHERE score <= -0.5 AND n_hits > 0 AND {sql.count_words("content", "'despite'")} = 0
"""


def sentiment_driver_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most significant terms in each ticker's bullish and bearish signals.

    A term qualifies if it appears in at least three of the group's signals and has a higher
    relative frequency there than across all of the ticker's signals.
    """
    return dashboard.driver_terms(
        get_valid_signals(read_table(spark, data_dir, "signal_docs"))
    )


SENTIMENT_DRIVER_TERMS_SQL = f"""
WITH {sql.SIGNALS_CTE},
sized AS (
    SELECT ticker, text,
        CASE WHEN score > 0 THEN 'bullish' WHEN score < 0 THEN 'bearish' END AS direction,
        count(*) OVER (PARTITION BY ticker) AS ticker_size,
        count(*) OVER (PARTITION BY ticker, sign(score)) AS group_size
    FROM signals),
counted AS (
    SELECT ticker, direction, word, count(*) AS n_group,
        (sum(count(*)) OVER (PARTITION BY ticker, word))::BIGINT AS n_ticker,
        n_group / min(group_size) AS f, n_ticker / min(ticker_size) AS b
    FROM (SELECT *, unnest(list_distinct({sql.tokenize("text", "[$]?[a-z]+")})) AS word FROM sized)
    WHERE word NOT LIKE '$%' GROUP BY ticker, direction, word)
SELECT ticker, direction,
    (row_number() OVER (PARTITION BY ticker, direction ORDER BY round(weight, 9) DESC, word))::INT
        AS place,
    word, n_group, n_ticker, weight
FROM (SELECT *, (f - b) * f / b AS weight FROM counted)
WHERE direction IS NOT NULL AND n_group >= 3 AND f > b QUALIFY place <= 10
"""


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ticker's watchlist status and its news, price and signal coverage.

    Watched tickers without signals are coverage gaps. Unwatched tickers with many signals are
    candidates for the watchlist.
    """
    return dashboard.coverage(
        read_table(spark, data_dir, "watchlist"),
        read_table(spark, data_dir, "news_feed"),
        read_table(spark, data_dir, "price_bars"),
        get_valid_signals(read_table(spark, data_dir, "signal_docs")),
    )


WATCHLIST_COVERAGE_SQL = f"""
WITH {sql.SIGNALS_CTE},
listed AS (SELECT ticker, count(DISTINCT nullif(uuid, '')) AS n FROM news_feed GROUP BY ticker),
priced AS (
    SELECT ticker,
        count(DISTINCT trade_date) FILTER (close_price > 0 AND isfinite(close_price)) AS n
    FROM price_bars GROUP BY ticker),
rated AS (SELECT ticker, count(*) AS n, max(event_time) AS latest FROM signals GROUP BY ticker)
SELECT ticker, pos IS NOT NULL AS watched, coalesce(listed.n, 0) AS n_articles,
    coalesce(priced.n, 0) AS n_price_days, coalesce(rated.n, 0) AS n_signals,
    latest AS last_signal_time
FROM watchlist FULL JOIN listed USING (ticker) FULL JOIN priced USING (ticker)
    FULL JOIN rated USING (ticker)
"""


def approx_sentiment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate sentiment quantiles per ticker, for percentile bands."""
    return dashboard.score_percentiles(
        get_valid_signals(read_table(spark, data_dir, "signal_docs"))
    )


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors per ticker, monthly and overall, from stored sketches.

    This distinguishes broad sentiment from a few high-volume accounts. An author active in several
    months is counted once in the overall estimate.
    """
    sketches = AppendTable(
        new_scratch_folder(spark, "author-sketches"),
        "ticker string, month date, n_signals bigint, authors binary",
    )
    sketches.append(
        dashboard.author_sketches(
            get_valid_signals(read_table(spark, data_dir, "signal_docs"))
        )
    )
    return dashboard.author_estimates(sketches.read())


def late_signal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late signals arrive, to help choose a watermark delay for streaming views.

    A document's lateness is the gap between its event time and the maximum event time indexed so
    far, which is how a watermark measures it.
    """
    return dashboard.lateness_audit(read_table(spark, data_dir, "signal_docs"))


LATE_SIGNAL_AUDIT_SQL = f"""
WITH arrivals AS (
    SELECT *, epoch_us(max(event_time) OVER (ORDER BY indexed_at, signal_id))
        - epoch_us(event_time) AS behind_us
    FROM signal_docs)
SELECT {sql.utc_day("indexed_at")} AS day, count(*) AS n_rows,
    count(*) FILTER (event_time IS NULL) AS n_untimed,
    count(*) FILTER (behind_us > 600e6) AS n_over_10m,
    count(*) FILTER (behind_us > 3600e6) AS n_over_1h,
    count(*) FILTER (behind_us > 86400e6) AS n_over_1d, max(behind_us) // 1000000 AS max_behind_s
FROM arrivals GROUP BY ALL
"""


def upsert_signal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert index writes into a table so that a replayed post replaces its earlier signals.

    A replay in which every call failed does not overwrite a successful write.
    """
    index = CleanIndex(new_scratch_folder(spark, "clean-index"))
    apply_loads(index, _split_index_loads(spark, data_dir))
    return index.read().drop("source", "author", "text")


UPSERT_SIGNAL_INDEX_SQL = """
WITH kept AS (
    SELECT post_no, indexed_at FROM signal_docs GROUP BY post_no, indexed_at
    QUALIFY row_number() OVER (PARTITION BY post_no
        ORDER BY bool_and(llm_ticker IS NOT DISTINCT FROM 'ERROR'), indexed_at DESC) = 1)
SELECT signal_id, post_no, event_time, indexed_at, llm_ticker, sentiment_score, llm_reasoning
FROM signal_docs JOIN kept USING (post_no, indexed_at)
QUALIFY signal_id = max(signal_id) OVER (PARTITION BY post_no, llm_ticker)
"""


def rescore_failed_signals(
    spark: SparkSession, data_dir: str, scorer: Scorer = WordListScorer()
) -> DataFrame:
    """Repair a copy of the index by rescoring documents that failed or fell back to defaults."""
    index = RepairableIndex(new_scratch_folder(spark, "repaired-index"))
    index.apply(read_table(spark, data_dir, "signal_docs"), "copy")
    index.repair(scorer)
    return index.read().select(
        "signal_id", "llm_ticker", "sentiment_score", "llm_reasoning", "repaired"
    )


RESCORE_FAILED_SIGNALS_SQL = f"""
SELECT signal_id, if(broken, {sql.first_cashtag("text")}, llm_ticker) AS llm_ticker,
    if(broken, {sql.lexicon_score("text")}::FLOAT, sentiment_score) AS sentiment_score,
    if(broken, 'No reasoning provided.', llm_reasoning) AS llm_reasoning, broken AS repaired
FROM (
    SELECT *, coalesce(llm_ticker, '') IN ('ERROR', 'UNKNOWN')
        AND regexp_matches(text, {sql.CASHTAG}) AS broken
    FROM signal_docs)
"""


def refresh_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the daily sentiment table, updating past days for late signals.

    The table stores sums and counts, so a load never has to rescan earlier signals.
    """
    summary = DailySentiment(new_scratch_folder(spark, "daily-sentiment"))
    apply_loads(summary, _split_index_loads(spark, data_dir))
    return summary.read()


REFRESH_DAILY_SENTIMENT_SQL = f"""
WITH {sql.SIGNALS_CTE}
SELECT ticker, day, count(*) AS n_signals, avg(score) AS mean_score,
    count(*) FILTER ({sql.utc_day("indexed_at")} > day) AS n_late,
    max(indexed_at) AS last_indexed_at
FROM signals GROUP BY ticker, day
"""


def _split_index_loads(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_into_loads(read_table(spark, data_dir, "signal_docs"), "indexed_at", 2)
