"""Expressions for price changes and the market context appended to headlines for the model."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertone.functions.numbers import finite_or_null, format_two_decimals
from tickertone.functions.text import before_marker

# Headline post format: `$TICKER - title | Current Market Context: Up 1.25% today`.
TITLE_SEPARATOR = " - "
CONTEXT_SEPARATOR = " | Current Market Context: "
NO_TREND = "Trend unavailable"
CONTEXT_SUFFIX_PATTERN = (
    re.escape(CONTEXT_SEPARATOR)
    + rf"(?:(Up|Down) ([0-9]+\.[0-9]{{2}})% today|{NO_TREND})\z"
)


def is_valid_price(price: Column | str) -> Column:
    """Check whether the price is positive and finite. The result is never null."""
    return F.coalesce(finite_or_null(price) > 0, F.lit(False))


def percent_change(first_price: Column, last_price: Column) -> Column:
    """Compute the percentage change from the first price, or null if that price is zero."""
    return F.try_divide(last_price - first_price, first_price) * 100


def trend_label(change_pct: Column | str) -> Column:
    """`Up 1.25% today`, `Down 0.40% today`, or `Trend unavailable` without a finite change."""
    change = finite_or_null(change_pct)
    magnitude = format_two_decimals(F.abs(change))
    direction = F.when(change >= 0, "Up ").otherwise("Down ")
    return F.coalesce(F.concat(direction, magnitude, F.lit("% today")), F.lit(NO_TREND))


def format_headline(ticker: Column | str, title: Column | str, trend: Column) -> Column:
    """Build the text of a headline post. It starts with a cashtag, so it is always scored."""
    return F.concat(
        headline_prefix(ticker),
        F.coalesce(title, F.lit("")),
        F.lit(CONTEXT_SEPARATOR),
        trend,
    )


def headline_prefix(ticker: Column | str) -> Column:
    """Build the `$TICKER - ` prefix of a headline post."""
    return F.concat(F.lit("$"), ticker, F.lit(TITLE_SEPARATOR))


def headline_ticker(text: Column | str) -> Column:
    """Extract a headline post's full ticker, even one the cashtag pattern truncates (`BRK.B`)."""
    return F.substr(before_marker(text, TITLE_SEPARATOR), F.lit(2))


def extract_headline(text: Column | str) -> Column:
    """Extract `TICKER - title` from a post by removing the dollar sign and market context."""
    return F.substr(F.regexp_replace(text, CONTEXT_SUFFIX_PATTERN, ""), F.lit(2))


def context_direction(text: Column | str) -> Column:
    """Return `up`, `down` or `unavailable` from the market context suffix, or null if absent."""
    label = F.regexp_extract(text, CONTEXT_SUFFIX_PATTERN, 1)
    direction = (
        F.when(label == "Up", "up")
        .when(label == "Down", "down")
        .otherwise("unavailable")
    )
    return F.when(F.regexp_like(text, F.lit(CONTEXT_SUFFIX_PATTERN)), direction)


def context_move(text: Column | str) -> Column:
    """Extract the absolute percentage change from the market context, or null if absent."""
    return F.regexp_extract(text, CONTEXT_SUFFIX_PATTERN, 2).try_cast("double")
