"""Tests comparing column expressions with plain Python. All texts and chat turns are synthetic."""

import math
import sys
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import at, evaluate
from tickertone.functions import chat, market, numbers, text, times
from tickertone.session import overridden


def test_cashtag_extraction_ignores_word_boundaries(spark):
    cases = {
        "$AMD and $NVDA, $AMD": ["AMD", "NVDA"],
        "$ABCDEFG": ["ABCDE"],
        "$BRK.B x$Aapl": ["BRK", "A"],
        "$aapl $100 ＄ＡＢ": [],
    }
    assert evaluate(spark, text.distinct_cashtags, "string", cases) == list(
        cases.values()
    )


def test_strip_removes_exactly_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    whitespace = {c for c in map(chr, range(sys.maxunicode)) if c.isspace()} - set(
        separators
    )
    assert set(text.WHITE_SPACE) == whitespace
    padding = "".join(whitespace)
    inputs = [f"{padding}a b{padding}", padding, "\u200b", None]
    assert evaluate(spark, text.strip, "string", inputs) == ["a b", "", "\u200b", None]
    assert evaluate(spark, text.has_content, "string", inputs) == [
        True,
        False,
        True,
        None,
    ]


def test_trend_label_rounds_like_python(spark):
    rng = Random(1)
    changes = [0.0, -0.001, 2.675, 0.125, 0.375, 1234567.891, 1e15, 2.0**70, -1e300]
    changes += [rng.randrange(-99_999, 99_999) / 1000 for _ in range(3000)]
    changes += [rng.random() * 10 ** rng.randrange(-8, 25) for _ in range(3000)]
    changes += [0.005, 0.015, 0.0049999999999999, 5e-324]
    expected = [f"{'Up' if x >= 0 else 'Down'} {abs(x):.2f}% today" for x in changes]
    assert evaluate(spark, market.trend_label, "double", changes) == expected


def test_trend_is_unavailable_for_null_or_non_finite_change(spark):
    labels = evaluate(
        spark, market.trend_label, "double", [None, math.nan, math.inf, -math.inf]
    )
    assert set(labels) == {"Trend unavailable"}


def test_headline_round_trips_ticker_and_context(spark):
    def round_trip(change):
        title = F.lit("A - B | Current Market Context: Up 9.99% today")
        headline = market.format_headline(
            F.lit("BRK.B"), title, market.trend_label(change)
        )
        extractors = (
            market.headline_ticker,
            market.context_direction,
            market.context_move,
        )
        return F.struct(*(extract(headline) for extract in extractors))

    assert evaluate(spark, round_trip, "double", [1.25, -0.5, None]) == [
        ("BRK.B", "up", 1.25),
        ("BRK.B", "down", 0.5),
        ("BRK.B", "unavailable", None),
    ]


def test_floor_div_is_exact_across_int64_range(spark):
    inputs = [-(1 << 63), -1001, -1000, -1, 0, 999, 1000, (1 << 63) - 1]
    quotients = evaluate(
        spark, lambda value: numbers.floor_div(value, 1000), "bigint", inputs
    )
    assert quotients == [value // 1000 for value in inputs]


def test_utc_day_and_hour_ignore_session_time_zone(spark):
    instants = [at(microseconds=-1), at()]
    with overridden(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        days = evaluate(spark, times.utc_day, "timestamp", instants)
        hours = evaluate(
            spark,
            lambda t: F.unix_seconds(times.truncate_to_utc_hour(t)),
            "timestamp",
            instants,
        )
    assert days == [date(2024, 9, 30), date(2024, 10, 1)]
    assert hours == [at(hours=-1).timestamp(), at().timestamp()]


def test_only_closed_think_blocks_are_parsed(spark):
    cases = {
        "<think> a\nb </think> [1] <think>c</think>": ("a\nb", "[1]"),
        "<think></think>[]": ("", "[]"),
        "<think>open []": (None, "<think>open []"),
        "<THINK>a</THINK>": (None, "<THINK>a</THINK>"),
    }

    def parse_completion(completion):
        return F.struct(
            chat.first_thought(completion), chat.without_thoughts(completion)
        )

    assert evaluate(spark, parse_completion, "string", cases) == list(cases.values())


def test_repeated_unclosed_think_tags_are_parsed_quickly(spark):
    unclosed = "<think>" * 300_000
    completions = [unclosed, f"<think>a</think>{unclosed}"]
    assert evaluate(spark, chat.without_thoughts, "string", completions) == [
        unclosed,
        unclosed,
    ]
    assert evaluate(spark, chat.first_thought, "string", completions) == [None, "a"]


@pytest.mark.parametrize("content", ["$AAA beats", "", " two\nlines "])
def test_training_example_starts_with_serving_prompt(spark, content):
    def render_and_parse(column):
        example = chat.render_example(column, F.lit("[]"), "Rate.")
        prompt = chat.render_prompt(column, "Rate.")
        return F.struct(
            chat.CHATML.prompt(example) == prompt, chat.CHATML.answer(example)
        )

    assert evaluate(spark, render_and_parse, "string", [content]) == [(True, "[]\n")]
