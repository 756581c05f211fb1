"""Queries that monitor the output and reliability of the model and the scoring service."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickertone.plans import completions, posts, service
from tickertone.queries import sql_parts as sql
from tickertone.schemas import SERVICE_RESPONSES
from tickertone.session import new_scratch_folder
from tickertone.sources.stored import AppendTable
from tickertone.sources.tables import read_table, split_into_loads
from tickertone.sources.topics import FolderTopic
from tickertone.streaming.runs import StreamRunner, replay
from tickertone.streaming.signals import UnscoredPostMonitor


def analyze_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw model output into a chain of thought and signals, or report a format error.

    The text outside the think blocks must be strict JSON. Otherwise, it is included in the error.
    """
    return completions.analyses(read_table(spark, data_dir, "model_replies"))


ANALYZE_COMPLETIONS_SQL = f"""
WITH {sql.REPLIES_CTE}
SELECT msg_id, 200 AS status,
    if(reasoned, {sql.strip(f"regexp_extract(completion, {sql.THINK_BLOCK}, 1)")},
        'No reasoning generated.') AS chain_of_thought,
    if(parsed IS NULL, '[]', remainder) AS signals_json,
    CASE json_type(parsed) WHEN 'ARRAY' THEN json_array_length(parsed) WHEN 'OBJECT' THEN 1
        ELSE 0 END::INT AS n_signals,
    CASE WHEN parsed IS NULL THEN 'LLM Format Error. Raw output: ' || remainder END AS error
FROM replies WHERE completion IS NOT NULL
UNION ALL
SELECT msg_id, 500, NULL, NULL, NULL, call_error FROM replies WHERE completion IS NULL
"""


def completion_format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per day how often the served model's output matches the expected format."""
    return completions.format_report(
        read_table(spark, data_dir, "post_messages"),
        read_table(spark, data_dir, "model_replies"),
    )


COMPLETION_FORMAT_REPORT_SQL = f"""
WITH {sql.REPLIES_CTE}
SELECT {sql.utc_day("appended_at")} AS day,
    CASE WHEN completion IS NULL THEN 'backend_error' WHEN objects IS NULL THEN 'format_error'
        WHEN len(objects) = 0 THEN 'empty' ELSE 'ok' END AS outcome,
    count(*) AS n_replies, count(*) FILTER (NOT reasoned) AS n_without_reasoning,
    coalesce(sum(len(objects)), 0)::BIGINT AS n_signals
FROM replies JOIN post_messages USING (msg_id) GROUP BY ALL
"""


def cashtag_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the tickers returned by the model with the cashtags in each post.

    `n_tagged_only` counts tickers the model missed, and `n_named_only` counts tickers it added.
    """
    decoded = posts.decode(read_table(spark, data_dir, "post_messages"))
    return completions.cashtag_agreement(
        decoded, read_table(spark, data_dir, "model_replies")
    )


CASHTAG_MODEL_AGREEMENT_SQL = f"""
WITH {sql.POSTS_CTE}, {sql.REPLIES_CTE},
answered AS (
    SELECT * FROM posts JOIN replies USING (msg_id) WHERE has_text AND objects IS NOT NULL),
tags AS (SELECT msg_id, unnest({sql.distinct_cashtags("text")}) AS ticker FROM answered),
names AS (
    SELECT DISTINCT msg_id, {sql.json_string("signal", "$.ticker")} AS ticker
    FROM (SELECT msg_id, unnest(objects) AS signal FROM answered) WHERE ticker IS NOT NULL)
SELECT ticker, count(*) FILTER (tags.msg_id = names.msg_id) AS n_both,
    count(*) FILTER (names.msg_id IS NULL) AS n_tagged_only,
    count(*) FILTER (tags.msg_id IS NULL) AS n_named_only
FROM tags FULL JOIN names USING (msg_id, ticker) GROUP BY ticker
"""


def explode_service_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode service responses into one row per company signal, regardless of payload shape."""
    return service.service_signals(read_table(spark, data_dir, "service_responses"))


EXPLODE_SERVICE_SIGNALS_SQL = f"""
WITH bodies AS (
    SELECT DISTINCT msg_id, {sql.strict_json("body")} AS parsed,
        if(json_exists(parsed, '$.signals'), parsed -> '$.signals', parsed) AS content
    FROM service_responses WHERE status_code = 200),
listed AS (
    SELECT msg_id, (generate_subscripts(objects, 1) - 1)::INT AS signal_pos,
        unnest(objects) AS signal
    FROM (SELECT msg_id, {sql.object_list("content")} AS objects FROM bodies))
SELECT * EXCLUDE (signal) FROM ({sql.verdicts("listed")})
"""


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the served model with a candidate replacement on the same posts.

    For each ticker, counts the posts scored by one or both models. For posts scored by both, counts
    the scores that differ by more than 0.5 or have opposite signs, and reports the candidate's mean
    score shift.
    """
    return service.model_comparison(
        read_table(spark, data_dir, "service_responses"),
        read_table(spark, data_dir, "model_replies"),
    )


COMPARE_MODEL_VERSIONS_SQL = f"""
WITH {sql.REPLIES_CTE},
answers AS (
    SELECT msg_id, is_served, {sql.object_list("content")} AS objects
    FROM (
        SELECT *, if(json_exists(parsed, '$.signals'), parsed -> '$.signals', parsed) AS content
        FROM (
            SELECT DISTINCT msg_id, true AS is_served, {sql.strict_json("body")} AS parsed
            FROM service_responses WHERE status_code = 200
            UNION ALL SELECT msg_id, false, parsed FROM replies))
    WHERE objects IS NOT NULL QUALIFY count(*) OVER (PARTITION BY msg_id) = 2),
rated AS (
    SELECT *, {sql.json_string("signal", "$.ticker")} AS ticker,
        {sql.json_number("signal", "$.sentiment")} AS score
    FROM (
        SELECT msg_id, is_served, generate_subscripts(objects, 1) AS place,
            unnest(objects) AS signal
        FROM answers)),
pairs AS (
    SELECT ticker, arg_min(score, place) FILTER (is_served) AS served,
        arg_min(score, place) FILTER (NOT is_served) AS candidate
    FROM rated WHERE ticker IS NOT NULL AND score BETWEEN -1 AND 1 GROUP BY msg_id, ticker)
SELECT ticker, count(candidate - served) AS n_both,
    count(*) FILTER (candidate IS NULL) AS n_served_only,
    count(*) FILTER (served IS NULL) AS n_candidate_only,
    count(*) FILTER (abs(candidate - served) > 0.5) AS n_apart,
    count(*) FILTER (sign(served) * sign(candidate) < 0) AS n_flipped,
    round(avg(candidate - served), 12) AS mean_shift
FROM pairs GROUP BY ticker
"""


def scoring_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly scoring timeouts and errors, and the latency of successful calls.

    A call that took over ten seconds counts as a timeout, even if it returned a response.
    """
    return service.compute_service_health(
        read_table(spark, data_dir, "service_responses")
    )


SCORING_SERVICE_HEALTH_SQL = f"""
WITH calls AS (
    SELECT DISTINCT *, CASE WHEN status_code IS NULL OR elapsed_ms > 10000 THEN 'timeout'
        WHEN status_code <> 200 THEN 'http_error'
        WHEN json_type({sql.strict_json("body")}) = 'OBJECT' THEN 'answered'
        ELSE 'bad_body' END AS outcome
    FROM service_responses)
SELECT {sql.utc_hour("called_at")} AS hour_start, count(*) AS n_calls,
    count(*) FILTER (outcome = 'timeout') AS n_timeout,
    count(*) FILTER (outcome = 'http_error') AS n_http_error,
    count(*) FILTER (outcome = 'bad_body') AS n_bad_body,
    count(*) FILTER (outcome = 'answered') AS n_answered,
    count(*) FILTER (outcome = 'answered' AND elapsed_ms < 100) AS n_fast,
    avg(elapsed_ms) FILTER (outcome = 'answered') AS mean_ms
FROM calls GROUP BY ALL
"""


def approx_scoring_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of end-to-end latency, from a post's arrival to its score.

    Latency includes the queueing delay before the call, which grows when the stream lags.
    """
    return service.compute_latency_percentiles(
        read_table(spark, data_dir, "post_messages"),
        read_table(spark, data_dir, "service_responses"),
    )


def stream_unscored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag posts not scored within ten minutes, using a stream-stream join with the scoring calls.

    The reason is `no_call`, `timeout` or `http_error`.
    """
    work_dir = new_scratch_folder(spark, "unscored-stream")
    topic = FolderTopic(work_dir / "topic")
    runner = StreamRunner(work_dir / "checkpoint")
    calls = AppendTable(work_dir / "calls", SERVICE_RESPONSES)
    monitor = UnscoredPostMonitor(work_dir / "flags")
    post_loads = split_into_loads(
        read_table(spark, data_dir, "post_messages"), "appended_at"
    )
    call_loads = split_into_loads(
        read_table(spark, data_dir, "service_responses"), "called_at"
    )
    messages = topic.subscribe(runner.checkpoint, "earliest")
    start_query = partial(monitor.start, messages, calls.read_stream(), runner)
    finished_query = replay(
        start_query, (topic.messages, post_loads), (calls, call_loads)
    )
    monitor.finish(finished_query, topic.read(), calls.read())
    return monitor.flags.read()


STREAM_UNSCORED_POSTS_SQL = f"""
WITH {sql.POSTS_CTE}
SELECT DISTINCT t.msg_id, appended_at, called_at,
    CASE WHEN called_at IS NULL THEN 'no_call'
        WHEN status_code IS NULL OR elapsed_ms > 10000 THEN 'timeout'
        WHEN status_code <> 200 THEN 'http_error' END AS reason
FROM tagged t LEFT JOIN service_responses r
    ON t.msg_id = r.msg_id AND called_at BETWEEN appended_at AND appended_at + INTERVAL 10 MINUTES
WHERE reason IS NOT NULL
"""
