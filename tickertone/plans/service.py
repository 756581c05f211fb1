"""Parse recorded scoring service responses and compute health and latency metrics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone import schemas
from tickertone.functions.chat import without_thoughts
from tickertone.functions.times import utc_day, truncate_to_utc_hour
from tickertone.functions.verdicts import first_score, extract_ratings
from tickertone.operators.joins import prefilter_history
from tickertone.operators.parsing import with_column_evaluated_once, with_json_object
from tickertone.plans.completions import unpack_verdict, with_unwrapped_signals
from tickertone.plans.posts import cashtag_posts
from tickertone.plans.scoring import to_single_signal_posts, with_verdict

TIMEOUT_MS = 10_000
FAST_MS = 100
SCORING_DEADLINE = timedelta(minutes=10)


def call_failure_reason() -> Column:
    """Return a recorded call's failure reason: `timeout`, `http_error`, or null on success."""
    status = F.col("status_code")
    timed_out = status.isNull() | (F.col("elapsed_ms") > TIMEOUT_MS)
    return F.when(timed_out, "timeout").when(status != 200, "http_error")


def recorded_verdicts(messages: DataFrame, responses: DataFrame) -> DataFrame:
    """Build one signal per cashtag post from its recorded call; a missing call counts as failed."""
    body = F.when(call_failure_reason().isNull(), F.col("body")).alias("body")
    calls = prefilter_history(responses, messages, "msg_id")
    results = calls.select(
        "msg_id", body, call_failure_reason().alias("call_error")
    ).distinct()
    joined = cashtag_posts(messages).join(results, "msg_id", "left")
    return to_single_signal_posts(with_verdict(joined, "body").drop("body"))


def service_signals(responses: DataFrame) -> DataFrame:
    """Explode each response (an object, a list, or an envelope around either) into signal rows."""
    bodies = (
        responses.filter(F.col("status_code") == 200)
        .select("msg_id", "body")
        .distinct()
    )
    parsed = with_unwrapped_signals(bodies, "body")
    exploded = parsed.select(
        "msg_id", F.posexplode("signals").alias("signal_pos", "signal")
    )
    return unpack_verdict(exploded, "signal")


def model_comparison(
    responses: DataFrame, replies: DataFrame, tolerance: float = 0.5
) -> DataFrame:
    """Compare the coverage and scores of the served and candidate models for each ticker.

    Only messages for which both models returned well-formed signals are included. A response's
    score for a ticker is the first one that is a JSON number between -1 and 1.
    """
    successful = responses.filter(F.col("status_code") == 200)
    cleaned_replies = with_column_evaluated_once(
        replies, "body", without_thoughts("completion")
    )
    paired = _extract_scores(successful, "served").join(
        _extract_scores(cleaned_replies, "candidate"), "msg_id"
    )
    tickers = F.explode(F.array_union("served.ticker", "candidate.ticker"))
    scores = (
        first_score(model, F.col("ticker")).alias(model)
        for model in ("served", "candidate")
    )
    served = F.col("served")
    candidate = F.col("candidate")
    score_diff = candidate - served
    return (
        paired.withColumn("ticker", tickers)
        .select("ticker", *scores)
        .groupBy("ticker")
        .agg(
            F.count(score_diff).alias("n_both"),
            F.count_if(candidate.isNull()).alias("n_served_only"),
            F.count_if(served.isNull()).alias("n_candidate_only"),
            F.count_if(F.abs(score_diff) > tolerance).alias("n_apart"),
            F.count_if(F.signum(served) * F.signum(candidate) < 0).alias("n_flipped"),
            F.round(F.avg(score_diff), 12).alias("mean_shift"),
        )
    )


def _extract_scores(df: DataFrame, output_col: str) -> DataFrame:
    def is_valid(rating: Column) -> Column:
        return rating["ticker"].isNotNull() & rating["sentiment"].between(-1, 1)

    parsed = with_unwrapped_signals(df, "body").filter(F.isnotnull("signals"))
    return parsed.select(
        "msg_id", F.filter(extract_ratings("signals"), is_valid).alias(output_col)
    ).distinct()


def compute_service_health(responses: DataFrame) -> DataFrame:
    """Compute hourly call counts by outcome and the latency of successful calls."""
    body_outcome = F.when(F.isnotnull("body"), "answered").otherwise("bad_body")
    calls = with_json_object(responses, "body", "body", schemas.SIGNAL_FIELDS).select(
        "msg_id",
        truncate_to_utc_hour("called_at").alias("hour_start"),
        "elapsed_ms",
        F.coalesce(call_failure_reason(), body_outcome).alias("outcome"),
    )
    outcome = F.col("outcome")
    success_latency_ms = F.when(outcome == "answered", F.col("elapsed_ms"))
    outcome_counts = [
        F.count_if(outcome == name).alias(f"n_{name}")
        for name in ("timeout", "http_error", "bad_body", "answered")
    ]
    return (
        calls.distinct()
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("n_calls"),
            *outcome_counts,
            F.count_if(success_latency_ms < FAST_MS).alias("n_fast"),
            F.avg(success_latency_ms).alias("mean_ms"),
        )
    )


def compute_latency_percentiles(
    messages: DataFrame, responses: DataFrame, accuracy: int = 5000
) -> DataFrame:
    """Estimate daily arrival-to-score latency percentiles, with rank error up to 1 / `accuracy`."""
    successful = responses.filter(
        (F.col("status_code") == 200) & F.col("elapsed_ms").isNotNull()
    )
    calls = successful.select("msg_id", "called_at", "elapsed_ms").dropDuplicates(
        ["msg_id"]
    )
    queued_ms = (F.unix_micros("called_at") - F.unix_micros("appended_at")) / 1000
    percentiles = F.percentile_approx(
        queued_ms + F.col("elapsed_ms"), [0.5, 0.95, 0.99], accuracy
    )
    return (
        calls.join(messages, "msg_id")
        .groupBy(utc_day("appended_at").alias("day"))
        .agg(F.count("*").alias("n_calls"), percentiles.alias("ms"))
        .selectExpr(
            "day", "n_calls", "ms[0] AS p50_ms", "ms[1] AS p95_ms", "ms[2] AS p99_ms"
        )
    )


def find_unscored_posts(
    posts: DataFrame, calls: DataFrame, deadline: timedelta = SCORING_DEADLINE
) -> DataFrame:
    """Return posts with no successful call by the deadline, along with the failure reason.

    `calls` must already be deduplicated.
    """
    calls = calls.withColumnRenamed("msg_id", "called_for")
    appended_at = F.col("appended_at")
    called_at = F.col("called_at")
    within_deadline = (called_at >= appended_at) & (
        called_at <= appended_at + F.lit(deadline)
    )
    reason = F.when(called_at.isNull(), "no_call").otherwise(call_failure_reason())
    return (
        posts.join(
            calls, (F.col("msg_id") == F.col("called_for")) & within_deadline, "left"
        )
        .select("msg_id", "appended_at", "called_at", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )
