"""Run language model inference and parse the completions into signals."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone import schemas
from tickertone.functions import chat
from tickertone.functions.json_values import JsonMember
from tickertone.functions.text import distinct_cashtags, has_content
from tickertone.functions.times import utc_day
from tickertone.functions.verdicts import BACKEND_ERROR, verdict_columns
from tickertone.models.interfaces import LanguageModel
from tickertone.models.settings import MODEL_POLICY, Backend
from tickertone.operators.calls import CallPolicy, with_reply
from tickertone.operators.parsing import (
    array_length,
    is_json,
    starts_with_brackets,
    with_column_evaluated_once,
    with_json_object,
    with_json_objects,
)
from tickertone.operators.reduce import union_all
from tickertone.plans.posts import cashtag_posts, is_tagged, filter_cashtag_posts

# Fallback messages for a missing think block or reply, and the prefix for unparsable output.
NO_REASONING_MESSAGE = "No reasoning generated."
NO_REPLY = "no reply"
FORMAT_ERROR = "LLM Format Error. Raw output: "

# A transformation that adds `completion` and `call_error` to posts.
type Complete = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Generator:
    """A language model with its call policy, sampling parameters and system instruction."""

    model: LanguageModel
    policy: CallPolicy = MODEL_POLICY
    max_tokens: int = 300
    temperature: float = 0.1
    instruction: str = chat.STUDENT_INSTRUCTION

    @classmethod
    def of(cls, backend: Backend, **kwargs: Any) -> Self:
        return cls(backend.call, backend.policy, **kwargs)

    def complete_texts(self, df: DataFrame) -> DataFrame:
        """Send each `text` as a chat prompt and add `completion` and `call_error`."""
        return self.complete_prompts(df, chat.render_prompt("text", self.instruction))

    def complete_prompts(self, df: DataFrame, prompt: Column | str) -> DataFrame:
        """Send each pre-rendered prompt and add `completion` and `call_error`."""
        call_model = partial(
            self.model, max_tokens=self.max_tokens, temperature=self.temperature
        )
        return with_reply(df, "completion", prompt, call_model, self.policy)


def filter_non_blank(texts: DataFrame) -> DataFrame:
    """Return the rows whose `text` contains a non-whitespace character."""
    return texts.filter(has_content("text"))


def with_prompts(
    texts: DataFrame, instruction: str = chat.STUDENT_INSTRUCTION
) -> DataFrame:
    """Add prompts with and without a system turn, and flag turn markers that would corrupt them."""
    return texts.withColumns(
        {
            "prompt": chat.render_prompt("text", instruction),
            "bare_prompt": chat.render_bare_prompt("text"),
            "has_marker": chat.has_turn_marker("text"),
        }
    )


def analyses(replies: DataFrame) -> DataFrame:
    """Return each reply's chain of thought and signals or error, with an HTTP-style `status`."""
    fallback_count = F.when(
        starts_with_brackets("remainder", "["), array_length("remainder")
    ).otherwise(0)
    n_signals = F.coalesce(
        F.array_size("signals"), F.when(is_json("remainder"), fallback_count)
    )
    counted = with_column_evaluated_once(
        with_signals(replies.distinct()), "n_signals", n_signals
    )
    has_completion = F.isnotnull("completion")
    is_valid = F.isnotnull("n_signals")
    return counted.select(
        "msg_id",
        F.when(has_completion, 200).otherwise(500).alias("status"),
        _chain_of_thought().alias("chain_of_thought"),
        F.when(is_valid, F.col("remainder"))
        .when(has_completion, "[]")
        .alias("signals_json"),
        F.when(has_completion, F.zeroifnull("n_signals")).alias("n_signals"),
        F.when(~has_completion, F.col("call_error"))
        .when(~is_valid, _format_error())
        .alias("error"),
    )


def with_signals(df: DataFrame, completion: Column | str = "completion") -> DataFrame:
    """Strip think blocks into `remainder` and parse it as `signals` (null if malformed)."""
    df = with_column_evaluated_once(df, "remainder", chat.without_thoughts(completion))
    return with_json_objects(df, "signals", "remainder", schemas.SIGNAL_FIELDS)


def with_unwrapped_signals(df: DataFrame, answer_col: str) -> DataFrame:
    """Parse `signals` from the answer's `signals` field, or from the whole answer if it has none.

    A JSON envelope with that field may also provide `chain_of_thought` and `error`.
    """
    may_have_signals_key = F.col(answer_col).contains("signals") | F.col(
        answer_col
    ).contains(r"\u00")
    parsed = with_json_object(
        df,
        "envelope",
        F.when(may_have_signals_key, F.col(answer_col)),
        schemas.ENVELOPE_FIELDS,
    )
    member = JsonMember("envelope", "signals")
    signals_json = F.when(~member.is_present(), F.col(answer_col)).when(
        ~member.is_string(), member.as_text()
    )
    metadata_cols = {
        name: JsonMember("envelope", name).as_text()
        for name in ("chain_of_thought", "error")
    }
    unwrapped = parsed.withColumns({"signals": signals_json, **metadata_cols}).drop(
        "envelope"
    )
    return with_json_objects(unwrapped, "signals", "signals", schemas.SIGNAL_FIELDS)


def with_analysis(completions: DataFrame) -> DataFrame:
    """Add `signals` and `chain_of_thought`, plus `error` for missing or malformed completions."""
    error = F.when(F.isnull("completion"), F.coalesce("call_error", F.lit(NO_REPLY)))
    error = error.when(F.isnull("signals"), _format_error())
    metadata_cols = {"chain_of_thought": _chain_of_thought(), "error": error}
    return with_signals(completions).withColumns(metadata_cols).drop("remainder")


def with_recorded_completions(posts: DataFrame, replies: DataFrame) -> DataFrame:
    """Left join `completion` and `call_error`, keeping a completion even if another call failed."""
    agg_exprs = (F.max(name).alias(name) for name in ("completion", "call_error"))
    return posts.join(replies.groupBy("msg_id").agg(*agg_exprs), "msg_id", "left")


def message_outcomes(decoded: DataFrame, complete: Complete) -> DataFrame:
    """Return every decoded message with its final `outcome` and any analysis results.

    The outcome is `corrupt`, `no_cashtag`, `backend_error`, `format_error` or `answered`.
    """
    analysed = with_analysis(complete(filter_cashtag_posts(decoded))).withColumns(
        {
            "outcome": _failure_reason().otherwise("answered"),
            "n_signals": F.array_size("signals"),
        }
    )
    skip_reason = F.when(F.col("corrupt"), "corrupt").otherwise("no_cashtag")
    skipped = decoded.filter(~is_tagged()).withColumn("outcome", skip_reason)
    return union_all(analysed.drop("signals"), skipped).fillna({"n_signals": 0})


def unpack_verdict(df: DataFrame, signal_col: str) -> DataFrame:
    """Flatten a parsed signal column into `ticker`, `sentiment`, `reasoning` and `status`."""
    scored = with_column_evaluated_once(
        df, "_score", JsonMember(signal_col, "sentiment").as_lenient_number()
    )
    verdict_cols = verdict_columns(F.col(signal_col), F.col("_score"))
    return scored.withColumns(verdict_cols).drop(signal_col, "_score")


def company_signals(analysed: DataFrame) -> DataFrame:
    """Explode the `signals` parsed from each `completion` into one row per signal.

    A completion without signals still produces one row, with `signal_pos` -1, null verdict columns
    and the reason in `status`, so that failures can be counted.
    """
    exploded = analysed.withColumn("_outcome", _outcome()).select(
        "*", F.posexplode_outer("signals").alias("signal_pos", "_signal")
    )
    is_signal = F.isnotnull("signal_pos")
    verdict_cols = {
        name: F.when(is_signal, F.col(name))
        for name in ("ticker", "sentiment", "reasoning")
    }
    return (
        unpack_verdict(exploded, "_signal")
        .withColumns(verdict_cols)
        .withColumn(
            "status", F.when(is_signal, F.col("status")).otherwise(F.col("_outcome"))
        )
        .fillna({"signal_pos": -1})
        .drop("completion", "signals", "_outcome")
    )


def live_signals(messages: DataFrame, generator: Generator) -> DataFrame:
    """Run the model on each cashtag post and return the company signals."""
    return company_signals(
        with_analysis(generator.complete_texts(cashtag_posts(messages)))
    )


def recorded_signals(posts: DataFrame, replies: DataFrame) -> DataFrame:
    """Extract company signals from recorded replies, treating a missing reply as a failure."""
    return company_signals(with_analysis(with_recorded_completions(posts, replies)))


def format_report(messages: DataFrame, replies: DataFrame) -> DataFrame:
    """Count replies, replies without reasoning, and signals by arrival day and outcome."""
    outcomes = with_signals(replies).select(
        "msg_id",
        _outcome().alias("outcome"),
        (~chat.has_think_block("completion")).alias("unreasoned"),
        F.coalesce(F.array_size("signals"), F.lit(0)).alias("n_signals"),
    )
    return (
        outcomes.dropDuplicates(["msg_id"])
        .join(messages, "msg_id")
        .groupBy(utc_day("appended_at").alias("day"), "outcome")
        .agg(
            F.count("*").alias("n_replies"),
            F.count_if("unreasoned").alias("n_without_reasoning"),
            F.sum("n_signals").alias("n_signals"),
        )
    )


def cashtag_agreement(posts: DataFrame, replies: DataFrame) -> DataFrame:
    """Count how often each ticker appears in a post's cashtags, the model's output, or both."""
    cashtags = posts.filter("has_text").select(
        "msg_id", distinct_cashtags("text").alias("tagged")
    )
    tickers = F.transform(
        "signals", lambda signal: JsonMember(signal, "ticker").as_string()
    )
    predictions = (
        with_signals(replies)
        .filter(F.col("signals").isNotNull())
        .select("msg_id", F.array_compact(tickers).alias("named"))
        .dropDuplicates(["msg_id"])
    )
    is_tagged = F.array_contains("tagged", F.col("ticker"))
    is_predicted = F.array_contains("named", F.col("ticker"))
    return (
        cashtags.join(predictions, "msg_id")
        .withColumn("ticker", F.explode(F.array_union("tagged", "named")))
        .groupBy("ticker")
        .agg(
            F.count_if(is_tagged & is_predicted).alias("n_both"),
            F.count_if(~is_predicted).alias("n_tagged_only"),
            F.count_if(~is_tagged).alias("n_named_only"),
        )
    )


def _failure_reason() -> Column:
    return F.when(F.isnull("completion"), BACKEND_ERROR).when(
        F.isnull("signals"), "format_error"
    )


def _outcome() -> Column:
    return _failure_reason().when(F.size("signals") == 0, "empty").otherwise("ok")


def _chain_of_thought() -> Column:
    reasoning = F.coalesce(
        chat.first_thought("completion"), F.lit(NO_REASONING_MESSAGE)
    )
    return F.when(F.isnotnull("completion"), reasoning)


def _format_error() -> Column:
    return F.concat(F.lit(FORMAT_ERROR), "remainder")
