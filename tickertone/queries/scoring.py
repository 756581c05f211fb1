"""Queries that score texts and populate the signal index."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickertone.functions.chat import STUDENT_INSTRUCTION
from tickertone.jobs import signals
from tickertone.models.interfaces import Scorer
from tickertone.models.linear import StudentScorer
from tickertone.models.settings import STUB_BACKEND, configured_backend
from tickertone.models.stand_ins import WordListModel, WordListScorer
from tickertone.operators.joins import prefilter_history
from tickertone.plans import completions, posts, scoring, service
from tickertone.plans.completions import Generator
from tickertone.plans.distillation import filter_split, with_teacher_target
from tickertone.queries import sql_parts as sql
from tickertone.session import new_scratch_folder
from tickertone.sources.index import FolderIndex
from tickertone.sources.tables import read_table, split_into_loads
from tickertone.sources.topics import FolderTopic
from tickertone.streaming.runs import StreamRunner, replay
from tickertone.streaming.signals import MessageLedger, start_indexing

_COMPANY_SIGNAL = (
    "msg_id",
    "signal_pos",
    "post_id",
    "event_time",
    "ticker",
    "sentiment",
)


def daily_sentiment_from_topic(
    spark: SparkSession, data_dir: str, scorer: Scorer = WordListScorer()
) -> DataFrame:
    """Compute the daily average sentiment per ticker from raw messages.

    Only posts with a cashtag and an event time are scored. Posts are grouped by their first cashtag
    and event date. Failed scorer calls are excluded.
    """
    return signals.daily_sentiment(read_table(spark, data_dir, "post_messages"), scorer)


DAILY_SENTIMENT_FROM_TOPIC_SQL = f"""
WITH {sql.POSTS_CTE}
SELECT {sql.first_cashtag("text")} AS ticker, {sql.utc_day("event_time")} AS day,
    count(*) AS n_posts, avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score
FROM (SELECT *, {sql.lexicon_score("text")} AS score FROM tagged WHERE event_time IS NOT NULL)
GROUP BY ALL
"""


def score_texts(
    spark: SparkSession, data_dir: str, scorer: Scorer = WordListScorer(max_chars=2000)
) -> DataFrame:
    """Score every corpus text, using fallback values for failed calls instead of failing the job.

    The fallbacks are `ERROR`, 0 and `API Failure`. Calls have a ten-second timeout and no retries.
    """
    scored_df = scoring.score(read_table(spark, data_dir, "corpus_texts"), scorer)
    return scored_df.select("text_id", "ticker", "sentiment", "reasoning")


SCORE_TEXTS_SQL = f"""
SELECT text_id,
    if(fits, coalesce(nullif({sql.first_cashtag("text")}, ''), 'UNKNOWN'), 'ERROR') AS ticker,
    if(fits, {sql.lexicon_score("text")}, 0) AS sentiment,
    if(fits, 'No reasoning provided.', 'API Failure') AS reasoning
FROM (SELECT *, length(text) <= 2000 AS fits FROM corpus_texts)
"""


def score_distinct_texts_once(
    spark: SparkSession, data_dir: str, scorer: Scorer = WordListScorer()
) -> DataFrame:
    """Score each distinct post text once and reuse the result for duplicates to reduce calls."""
    cashtag_posts_df = posts.cashtag_posts(read_table(spark, data_dir, "post_messages"))
    scored_df = scoring.score_distinct_texts(cashtag_posts_df, scorer)
    return scored_df.select(
        "msg_id", "scored_msg_id", "n_copies", "ticker", "sentiment"
    )


SCORE_DISTINCT_TEXTS_ONCE_SQL = f"""
WITH {sql.POSTS_CTE}
SELECT msg_id, min(msg_id) OVER copies AS scored_msg_id, count(*) OVER copies AS n_copies,
    {sql.first_cashtag("text")} AS ticker, {sql.lexicon_score("text")} AS sentiment
FROM tagged WINDOW copies AS (PARTITION BY text)
"""


def render_prompts(
    spark: SparkSession, data_dir: str, instruction: str = STUDENT_INSTRUCTION
) -> DataFrame:
    """Render every non-blank text as a chat prompt, with and without a system turn.

    Texts are not escaped, so `has_marker` flags those that contain chat turn delimiters.
    """
    texts_df = completions.filter_non_blank(read_table(spark, data_dir, "corpus_texts"))
    prompts_df = completions.with_prompts(texts_df, instruction)
    return prompts_df.select("text_id", "prompt", "bare_prompt", "has_marker")


RENDER_PROMPTS_SQL = f"""
SELECT text_id,
    '<|im_start|>system\nRate each company.<|im_end|>\n<|im_start|>user\nInput: ' || text
        || '<|im_end|>\n<|im_start|>assistant\n' AS prompt,
    '<|im_start|>user\n' || text || '<|im_end|>\n<|im_start|>assistant\n' AS bare_prompt,
    contains(text, '<|im_start|>') OR contains(text, '<|im_end|>') AS has_marker
FROM corpus_texts WHERE {sql.has_content("text")}
"""


def generate_completions(
    spark: SparkSession,
    data_dir: str,
    generator: Generator = Generator(WordListModel(max_chars=2000)),
) -> DataFrame:
    """Prompt a model with every non-blank text and store its raw output or error."""
    corpus_df = read_table(spark, data_dir, "corpus_texts")
    table = signals.store_completions(
        corpus_df, generator, new_scratch_folder(spark, "completions")
    )
    return table.read().select(
        "text_id", "completion", F.isnotnull("call_error").alias("failed")
    )


GENERATE_COMPLETIONS_SQL = f"""
SELECT text_id,
    CASE WHEN length(text) <= 2000
        THEN '<think>counted</think>' || {sql.lexicon_signals_json("text")} END AS completion,
    length(text) > 2000 AS failed
FROM corpus_texts WHERE {sql.has_content("text")}
"""


def backfill_company_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the index from stored messages and model output, with a status for every failure.

    Each post produces one row per company that the model rated. A post with no signals produces a
    placeholder row at position -1 with status `backend_error`, `format_error` or `empty`.
    """
    work_dir = new_scratch_folder(spark, "backfill")
    index = FolderIndex(work_dir / "index")
    signals.backfill_index(
        read_table(spark, data_dir, "post_messages"),
        read_table(spark, data_dir, "model_replies"),
        index,
        work_dir / "quarantine",
    )
    return index.read_signals().select(*_COMPANY_SIGNAL, "reasoning", "status")


BACKFILL_COMPANY_SIGNALS_SQL = f"""
WITH {sql.POSTS_CTE}, {sql.REPLIES_CTE},
answered AS (SELECT * FROM tagged LEFT JOIN replies USING (msg_id)),
listed AS (
    SELECT msg_id, (generate_subscripts(objects, 1) - 1)::INT AS signal_pos, post_id, event_time,
        unnest(objects) AS signal
    FROM answered)
SELECT * EXCLUDE (signal) FROM ({sql.verdicts("listed")})
UNION ALL
SELECT msg_id, -1, post_id, event_time, NULL, NULL, NULL,
    CASE WHEN completion IS NULL THEN 'backend_error' WHEN objects IS NULL THEN 'format_error'
        ELSE 'empty' END
FROM answered WHERE coalesce(len(objects), 0) = 0
"""


def score_topic_with_language_model(
    spark: SparkSession, data_dir: str, instruction: str = STUDENT_INSTRUCTION
) -> DataFrame:
    """Score every cashtag post with the session's language model and index the signals.

    The model is configured by `spark.tickertone.model` and defaults to the stub backend. The
    `model` column records which one was used.
    """
    work_dir = new_scratch_folder(spark, "scoring")
    backend = configured_backend(spark, "model", STUB_BACKEND)
    index = FolderIndex(work_dir / "index")
    messages_df = read_table(spark, data_dir, "post_messages")
    signals.score_messages(
        messages_df, Generator.of(backend, instruction=instruction), index, work_dir
    )
    model_col = F.lit(backend.name).alias("model")
    return index.read_signals().select(
        *_COMPANY_SIGNAL, "reasoning", "status", model_col
    )


def score_topic_with_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the student model on teacher responses, then score and index every cashtag post.

    Use this when the post volume is too high for language model inference.
    """
    train_df = filter_split(read_table(spark, data_dir, "corpus_texts"), "train")
    labeled_df = with_teacher_target(
        train_df, read_table(spark, data_dir, "teacher_replies")
    )
    student = StudentScorer.train(labeled_df.filter(F.isnotnull("target")))
    index = FolderIndex(new_scratch_folder(spark, "student-index"))
    index.append(
        scoring.student_verdicts(read_table(spark, data_dir, "post_messages"), student)
    )
    return index.read().select("msg_id", "event_time", "llm_ticker", "sentiment_score")


def stream_posts_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream cashtag posts into the signal index with their scoring service results.

    Results come from recorded service responses. Missing, timed-out or malformed responses are
    indexed with fallback values, so an outage never stops the stream.
    """
    responses_df = read_table(spark, data_dir, "service_responses")
    score_posts = partial(service.recorded_verdicts, responses=responses_df)
    index = _replay_into_index(spark, data_dir, score_posts)
    return index.read().select(
        "msg_id",
        "event_time",
        "source",
        "text",
        "llm_ticker",
        "sentiment_score",
        "llm_reasoning",
    )


STREAM_POSTS_TO_INDEX_SQL = f"""
WITH {sql.POSTS_CTE},
answers AS (
    SELECT DISTINCT msg_id, {sql.strict_json("body")} AS signal FROM service_responses
    WHERE status_code = 200 AND coalesce(elapsed_ms, 0) <= 10000 AND json_type(signal) = 'OBJECT')
SELECT msg_id, event_time, source, text, ticker AS llm_ticker,
    sentiment::FLOAT AS sentiment_score, reasoning AS llm_reasoning
FROM ({sql.verdicts("tagged LEFT JOIN answers USING (msg_id)")})
"""


def stream_company_signals(
    spark: SparkSession,
    data_dir: str,
    generator: Generator = Generator(WordListModel()),
) -> DataFrame:
    """Stream posts through a model and parse its responses into one signal per company."""
    to_signals = partial(completions.live_signals, generator=generator)
    return (
        _replay_into_index(spark, data_dir, to_signals)
        .read_signals()
        .select(*_COMPANY_SIGNAL)
    )


STREAM_COMPANY_SIGNALS_SQL = f"""
WITH {sql.POSTS_CTE}
SELECT msg_id, (generate_subscripts(tags, 1) - 1)::INT AS signal_pos, post_id, event_time,
    unnest(tags) AS ticker, {sql.lexicon_score("text")} AS sentiment
FROM (SELECT *, {sql.distinct_cashtags("text")} AS tags FROM tagged)
"""


def stream_message_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the outcome of every streamed message, with the model's chain of thought and error text.

    The outcome is `corrupt`, `no_cashtag`, `backend_error`, `format_error` or `answered`. Model
    output is replayed from recorded responses, and the same stream populates the index.
    """
    replies_df = read_table(spark, data_dir, "model_replies")

    def join_completions(posts_df: DataFrame) -> DataFrame:
        return completions.with_recorded_completions(
            posts_df, prefilter_history(replies_df, posts_df, "msg_id")
        )

    ledger = MessageLedger(new_scratch_folder(spark, "message-outcomes"))
    _replay_into_index(spark, data_dir, join_completions, ledger.start)
    outcomes_df = ledger.outcomes.read()
    return outcomes_df.select(
        "msg_id", "outcome", "n_signals", "chain_of_thought", "error"
    )


STREAM_MESSAGE_OUTCOMES_SQL = f"""
WITH {sql.POSTS_CTE}, {sql.REPLIES_CTE}
SELECT msg_id,
    CASE WHEN corrupt THEN 'corrupt'
        WHEN (has_text AND regexp_matches(text, {sql.CASHTAG})) IS NOT TRUE THEN 'no_cashtag'
        WHEN completion IS NULL THEN 'backend_error' WHEN objects IS NULL THEN 'format_error'
        ELSE 'answered' END AS outcome,
    if(outcome = 'answered', len(objects), 0)::INT AS n_signals,
    CASE WHEN outcome IN ('format_error', 'answered') THEN
        if(reasoned, {sql.strip(f"regexp_extract(completion, {sql.THINK_BLOCK}, 1)")},
            'No reasoning generated.') END AS chain_of_thought,
    CASE outcome WHEN 'backend_error' THEN coalesce(call_error, 'no reply')
        WHEN 'format_error' THEN 'LLM Format Error. Raw output: ' || remainder END AS error
FROM posts LEFT JOIN replies USING (msg_id)
"""


def _replay_into_index(
    spark: SparkSession,
    data_dir: str,
    plan: Callable[[DataFrame], DataFrame],
    start: Callable[..., StreamingQuery] = start_indexing,
) -> FolderIndex:
    work_dir = new_scratch_folder(spark, "index-stream")
    topic = FolderTopic(work_dir / "topic")
    runner = StreamRunner(work_dir / "checkpoint")
    index = FolderIndex(work_dir / "index")
    messages_df = topic.subscribe(runner.checkpoint, "earliest")
    loads = split_into_loads(
        read_table(spark, data_dir, "post_messages"), "appended_at"
    )
    replay(partial(start, messages_df, plan, index, runner), (topic.messages, loads))
    return index
