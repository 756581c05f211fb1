"""Expressions for a model's per-company verdict: ticker, sentiment and reasoning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertone.functions.json_values import JsonMember
from tickertone.schemas import SIGNAL_FIELDS

# Placeholder values written to the index for missing fields and failed calls.
UNKNOWN_TICKER = "UNKNOWN"
NO_REASONING = "No reasoning provided."
ERROR_TICKER = "ERROR"
FAILURE_REASONING = "API Failure"

# Status assigned to a post when the model backend is unreachable.
BACKEND_ERROR = "backend_error"


def verdict_columns(signal: Column, score: Column) -> dict[str, Column]:
    """Build `ticker`, `sentiment`, `reasoning` and `status` from a signal and its parsed `score`.

    A null signal or unparseable sentiment gets the failure placeholders and status `format_error`.
    Missing fields get their defaults and status `defaulted`. Scores outside [-1, 1] are kept,
    with status `out_of_range`. Everything else is `ok`.
    """
    ticker, sentiment, reasoning = (JsonMember(signal, name) for name in SIGNAL_FIELDS)
    is_malformed = signal.isNull() | (sentiment.is_present() & score.isNull())
    is_complete = ticker.is_present() & sentiment.is_present() & reasoning.is_present()

    def get_text_or_default(
        member: JsonMember, on_failure: str, default: str
    ) -> Column:
        fallback = F.when(is_malformed, on_failure).when(~member.is_present(), default)
        return fallback.otherwise(member.as_text())

    return {
        "ticker": get_text_or_default(ticker, ERROR_TICKER, UNKNOWN_TICKER),
        "sentiment": F.coalesce(score, F.lit(0.0)),
        "reasoning": get_text_or_default(reasoning, FAILURE_REASONING, NO_REASONING),
        "status": (
            F.when(is_malformed, "format_error")
            .when(~is_complete, "defaulted")
            .when(F.abs(score) > 1, "out_of_range")
            .otherwise("ok")
        ),
    }


def is_placeholder_ticker(ticker: Column) -> Column:
    """Check whether the ticker is a placeholder for a failed call or a missing ticker."""
    return ticker.isin(ERROR_TICKER, UNKNOWN_TICKER)


def extract_ratings(signals: Column | str) -> Column:
    """Extract each signal's string `ticker` and numeric `sentiment`; other types become null."""

    def to_rating(signal: Column) -> Column:
        return F.struct(
            JsonMember(signal, "ticker").as_string().alias("ticker"),
            JsonMember(signal, "sentiment").as_number().alias("sentiment"),
        )

    return F.transform(signals, to_rating)


def first_score(ratings_col: str, ticker: Column) -> Column:
    """Return the ticker's first sentiment in an `extract_ratings` column, or null if absent."""
    position = F.array_position(f"{ratings_col}.ticker", ticker).cast("int")
    return F.get(f"{ratings_col}.sentiment", position - 1)
