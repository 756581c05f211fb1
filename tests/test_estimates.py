"""Tests for sketches and other queries with no single expected output, using exact baselines."""

from collections import Counter, defaultdict

import numpy as np

from tests.support import collect_sql_rows, values
from tickertone.plans.dashboard import author_estimates, author_sketches
from tickertone.plans.posts import find_frequent_cashtags
from tickertone.queries import dashboard, distillation, monitoring, news, posts, scoring
from tickertone.queries import sql_parts as sql
from tickertone.session import overridden


def group_by_key(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    return groups


def assert_quantiles(
    estimated: list[tuple], exact: dict, quantiles: list[float], rank_error: float
):
    assert {key: n for key, n, *_ in estimated} == {
        key: len(v) for key, v in exact.items()
    }
    for key, n, *estimates in estimated:
        samples = np.array(exact[key])
        for q, estimate in zip(quantiles, estimates, strict=True):
            assert samples.min() <= estimate <= samples.max()
            assert (samples < estimate).sum() <= (q + rank_error) * n + 1
            assert (samples <= estimate).sum() >= (q - rank_error) * n - 1


def test_sentiment_quantiles_are_within_rank_error_bound(spark, data_dir):
    scores = collect_sql_rows(
        data_dir, f"WITH {sql.SIGNALS_CTE} SELECT ticker, score FROM signals"
    )
    estimated = values(dashboard.approx_sentiment_quantiles(spark, data_dir))
    assert_quantiles(estimated, group_by_key(scores), [0.05, 0.5, 0.95], 0.01)


def test_latency_percentiles_are_within_rank_error_bound(spark, data_dir):
    query = f"""
        SELECT {sql.utc_day("appended_at")},
            (epoch_us(called_at) - epoch_us(appended_at)) / 1000 + elapsed_ms AS latency
        FROM (SELECT DISTINCT * FROM service_responses) JOIN post_messages USING (msg_id)
        WHERE status_code = 200 AND elapsed_ms IS NOT NULL"""
    estimated = values(monitoring.approx_scoring_latency(spark, data_dir))
    assert_quantiles(
        estimated,
        group_by_key(collect_sql_rows(data_dir, query)),
        [0.5, 0.95, 0.99],
        0.002,
    )


def test_approx_distinct_authors_is_within_tolerance(spark, data_dir):
    query = f"""
        WITH {sql.SIGNALS_CTE} SELECT ticker, period, count(*), count(DISTINCT author)
        FROM (SELECT *, unnest([strftime(day, '%Y-%m'), 'all']) AS period FROM signals)
        GROUP BY ALL"""
    estimated = values(dashboard.approx_distinct_authors(spark, data_dir))
    for estimate, exact in zip(
        estimated, collect_sql_rows(data_dir, query), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert abs(estimate[3] - exact[3]) <= max(2, 0.05 * exact[3])


def test_overall_count_deduplicates_authors_across_months(spark):
    signals_df = spark.range(400_000).selectExpr(
        "'AAA' AS ticker",
        "timestamp_seconds(id * 20) AS event_time",
        "id % 100000 AS author",
    )
    overall = (
        author_estimates(author_sketches(signals_df)).filter("period = 'all'").first()
    )
    assert abs(overall.approx_authors - 100_000) <= 3000


def test_top_cashtags_apply_one_percent_frequency_threshold(spark, data_dir):
    cashtag_posts = collect_sql_rows(data_dir, posts.FILTER_CASHTAG_POSTS_SQL)
    exact = Counter(ticker for row in cashtag_posts for ticker in row[3].split(","))
    estimated = values(posts.approx_top_cashtags(spark, data_dir))
    total = exact.total()
    assert {row[0] for row in estimated} >= {
        t for t, n in exact.items() if n >= 0.01 * total
    }
    for ticker, estimate, n_mentions in estimated:
        assert n_mentions == total
        assert exact[ticker] >= 0.008 * total
        assert abs(estimate - exact[ticker]) <= 0.002 * total


def test_top_cashtags_stay_accurate_beyond_sketch_capacity(spark):
    rare_tag = "translate(string(id % 100000), '0123456789', 'ABCDEFGHIJ')"
    tag = f"CASE WHEN id % 100 = 0 THEN 'TOP' WHEN id % 130 = 1 THEN 'LOW' ELSE {rare_tag} END"
    texts_df = spark.range(300_000).selectExpr(f"'$' || {tag} AS text")
    ((ticker, estimate, total),) = values(find_frequent_cashtags(texts_df))
    assert (ticker, total) == ("TOP", 300_000)
    assert abs(estimate - 3000) <= 0.002 * total


def test_seen_articles_filter_has_no_false_negatives(spark, data_dir):
    query = f"""
        WITH dated AS (SELECT *, {sql.utc_day("fetched_at")} AS day FROM news_feed)
        SELECT uuid, min(day) < max(day) FROM dated WHERE uuid <> ''
        GROUP BY uuid HAVING max(day) = (SELECT max(day) FROM dated)"""
    seen = dict(collect_sql_rows(data_dir, query))
    approx_seen = dict(values(news.approx_seen_articles(spark, data_dir)))
    assert approx_seen.keys() == seen.keys()
    assert all(approx_seen[uuid] for uuid in seen if seen[uuid])
    false_positive_flags = [approx_seen[uuid] for uuid in seen if not seen[uuid]]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 3


def test_dedup_stream_emits_one_source_row_per_article(spark, data_dir):
    query = (
        "SELECT uuid, poll_seq, ticker, item_pos, title FROM news_feed WHERE uuid <> ''"
    )
    source_rows = set(collect_sql_rows(data_dir, query))
    emitted = values(news.stream_dedup_articles(spark, data_dir))
    assert [row[0] for row in emitted] == sorted({row[0] for row in source_rows})
    assert set(emitted) <= source_rows


def test_article_is_emitted_at_most_once_per_dedup_horizon(spark, data_dir):
    query = """
        SELECT uuid, 1 + (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) // 604800000000
        FROM news_feed WHERE uuid <> '' GROUP BY uuid"""
    max_counts = dict(collect_sql_rows(data_dir, query))
    emitted_counts = dict(values(news.stream_dedup_within_horizon(spark, data_dir)))
    assert emitted_counts.keys() == max_counts.keys()
    assert all(1 <= n <= max_counts[uuid] for uuid, n in emitted_counts.items())


def test_batch_scoring_matches_streaming_signals(spark, data_dir, caplog):
    scored_df = scoring.score_topic_with_language_model(spark, data_dir)
    stream_signals = collect_sql_rows(data_dir, scoring.STREAM_COMPANY_SIGNALS_SQL)
    assert values(scored_df.drop("reasoning", "status", "model")) == stream_signals
    assert set(values(scored_df, "model")) == {("stand-in",)}
    assert "word-list stand-in" in caplog.text


def test_topic_scoring_uses_model_from_session_config(spark, data_dir):
    model = "tests.doubles:gloomy_model"
    with overridden(spark, {"spark.tickertone.model": model}):
        scored_df = scoring.score_topic_with_language_model(spark, data_dir)
    cashtag_posts = collect_sql_rows(data_dir, posts.FILTER_CASHTAG_POSTS_SQL)
    expected = [(msg_id, "DOOM", model) for msg_id, *_ in cashtag_posts]
    assert values(scored_df, "msg_id", "ticker", "model") == expected


def test_augmentation_covers_every_non_blank_text(spark, data_dir):
    settings = {
        "teacher": "tests.doubles:obedient_teacher",
        "teacher.callsPerSecond": "10000",
    }
    with overridden(
        spark, {f"spark.tickertone.{key}": value for key, value in settings.items()}
    ):
        audit_df = distillation.augment_corpus_with_teacher_model(spark, data_dir)
    non_blank_ids = [
        row[:1] for row in collect_sql_rows(data_dir, scoring.RENDER_PROMPTS_SQL)
    ]
    assert values(audit_df, "text_id") == non_blank_ids
    assert set(values(audit_df.filter("added_tickers != ''"), "n_companies")) == {(1,)}
