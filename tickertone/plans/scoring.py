"""Score text sentiment by calling a scorer or applying the trained student model."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone import schemas
from tickertone.functions.text import extract_first_cashtag, has_cashtag
from tickertone.functions.verdicts import (
    NO_REASONING,
    UNKNOWN_TICKER,
    is_placeholder_ticker,
)
from tickertone.models.interfaces import Scorer
from tickertone.models.linear import StudentScorer
from tickertone.models.settings import SCORER_POLICY
from tickertone.operators.calls import CallPolicy, with_reply
from tickertone.operators.joins import join_salted_aggregate, salt_bit
from tickertone.operators.parsing import with_json_object
from tickertone.plans.completions import (
    FORMAT_ERROR,
    company_signals,
    unpack_verdict,
    with_unwrapped_signals,
)
from tickertone.plans.posts import cashtag_posts
from tickertone.session import checkpoint

_to_json = json.JSONEncoder(default=float).encode


def with_verdict(df: DataFrame, body: Column | str) -> DataFrame:
    """Parse `body` into verdict columns; anything but one JSON object gives the error verdict."""
    return unpack_verdict(
        with_json_object(df, "_signal", body, schemas.SIGNAL_FIELDS), "_signal"
    )


def score(
    df: DataFrame,
    scorer: Scorer,
    policy: CallPolicy = SCORER_POLICY,
    text: Column | str = "text",
) -> DataFrame:
    """Score each row's `text` and add the verdict columns and `call_error`."""
    return with_verdict(
        _with_scorer_response(df, "_body", scorer, policy, text), "_body"
    ).drop("_body")


def _with_scorer_response(
    df: DataFrame,
    output_col: str,
    scorer: Scorer,
    policy: CallPolicy,
    text: Column | str = "text",
) -> DataFrame:
    """Add the scorer's response as JSON, so live and recorded calls share the same parsing."""

    def call_scorer(request: str | list[str] | None) -> str | list[str]:
        response = scorer(request)
        return (
            list(map(_to_json, response))
            if policy.rows_per_call
            else _to_json(response)
        )

    return with_reply(df, output_col, text, call_scorer, policy)


def score_distinct_texts(
    posts: DataFrame, scorer: Scorer, policy: CallPolicy = SCORER_POLICY
) -> DataFrame:
    """Score each distinct text once and join the verdict back to all messages with that text.

    The join key is a hash of the text, so the text itself is shuffled only before scoring.
    """
    texts = posts.groupBy("text").agg(
        F.min("msg_id").alias("scored_msg_id"),
        F.count("*").alias("n_copies"),
        F.bit_or(salt_bit("msg_id")).alias("salts"),
    )
    digest = F.unhex(F.sha2("text", 256))
    verdicts = checkpoint(
        score(texts, scorer, policy).withColumn("digest", digest).drop("text")
    )
    message_digests = posts.select("msg_id", digest.alias("digest"))
    return join_salted_aggregate(message_digests, verdicts, ["digest"], "msg_id").drop(
        "digest"
    )


def find_repairable_docs(docs: DataFrame) -> DataFrame:
    """Return `signal_id` and `text` of documents with a cashtag and an error or default ticker."""
    repairable_docs = docs.filter(
        is_placeholder_ticker(F.col("llm_ticker")) & has_cashtag("text")
    )
    return repairable_docs.select("signal_id", "text")


def repairs(
    docs: DataFrame,
    scorer: Scorer,
    policy: CallPolicy = SCORER_POLICY,
    use_full_verdict: bool = False,
) -> DataFrame:
    """Rescore documents from `find_repairable_docs`, dropping those whose call fails again.

    The new score is assigned to the text's first cashtag. With `use_full_verdict`, the scorer's own
    ticker and reasoning are used when present.
    """
    rescored = score(docs, scorer, policy)
    ticker = extract_first_cashtag("text")
    reasoning = F.lit(NO_REASONING)
    if use_full_verdict:
        ticker = F.coalesce(F.nullif("ticker", F.lit(UNKNOWN_TICKER)), ticker)
        reasoning = F.col("reasoning")
    return rescored.filter(F.col("status") != "format_error").select(
        "signal_id",
        ticker.alias("llm_ticker"),
        F.col("sentiment").cast("float").alias("sentiment_score"),
        reasoning.alias("llm_reasoning"),
    )


def live_verdicts(
    messages: DataFrame, scorer: Scorer, policy: CallPolicy = SCORER_POLICY
) -> DataFrame:
    """Call the scorer on each cashtag post and return one signal per post."""
    return to_single_signal_posts(score(cashtag_posts(messages), scorer, policy))


def live_service_signals(
    messages: DataFrame, scorer: Scorer, policy: CallPolicy = SCORER_POLICY
) -> DataFrame:
    """Return the company signals for each cashtag post, using a scorer that may return several.

    A response is a single signal, a list, or an envelope with `signals`. An envelope that reports
    an `error` is treated as a format error.
    """
    responses = _with_scorer_response(
        cashtag_posts(messages), "completion", scorer, policy
    )
    parse_error = F.when(
        F.isnull("signals"), F.concat(F.lit(FORMAT_ERROR), "completion")
    )
    result_cols = {
        "signals": F.when(F.isnull("error"), F.col("signals")),
        "error": F.coalesce("call_error", "error", parse_error),
    }
    return company_signals(
        with_unwrapped_signals(responses, "completion").withColumns(result_cols)
    )


def student_verdicts(messages: DataFrame, student: StudentScorer) -> DataFrame:
    """Predict one signal per cashtag post with the student model, without external calls."""
    scored = student.predict(cashtag_posts(messages)).withColumnRenamed(
        "predicted", "sentiment"
    )
    verdict_cols = {
        "ticker": extract_first_cashtag("text"),
        "reasoning": F.lit(NO_REASONING),
    }
    return to_single_signal_posts(
        scored.withColumns({**verdict_cols, "status": F.lit("ok")})
    )


def to_single_signal_posts(scored: DataFrame) -> DataFrame:
    """Convert posts with one verdict each to the schema expected for indexing."""
    return scored.withColumn("signal_pos", F.lit(0)).withColumnRenamed(
        "call_error", "error"
    )
