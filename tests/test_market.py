"""Time window boundary tests. Signal times are whole seconds; fetch times can be fractional."""

from datetime import date

import pytest

from tests.support import at, make_signal_doc, create_df, make_news_row, values
from tickertone.plans import market, trends
from tickertone.plans.dashboard import get_valid_signals


def create_signals_df(spark, *hours: int):
    docs = [
        make_signal_doc(n, 1.0, event_time=at(hours=hour))
        for n, hour in enumerate(hours)
    ]
    return get_valid_signals(create_df(spark, "signal_docs", docs))


def test_moving_average_includes_both_bounds_and_tied_timestamps(spark):
    moving_avg_df = trends.with_moving_average(create_signals_df(spark, -1, 0, 6, 6))
    assert values(moving_avg_df, "signal_id", "n_window") == [
        (0, 1),
        (1, 2),
        (2, 3),
        (3, 3),
    ]


def test_news_windows_use_microsecond_precision(spark):
    articles = [
        make_news_row(str(n), 0, fetched_at=at(microseconds=n)) for n in (-1, 0, 1)
    ]
    signals_df = create_signals_df(spark, -6, 0, 0, 6, 6, 6, 6)
    result_df = market.around_news(create_df(spark, "news_feed", articles), signals_df)
    assert values(result_df, "uuid", "n_before", "n_after") == [
        ("-1", 1, 2),
        ("0", 1, 2),
        ("1", 2, 4),
    ]


@pytest.mark.parametrize(
    ("hours", "microseconds", "gain"),
    [(-72, -1, None), (-72, 0, 50.0), (0, 0, 50.0), (0, 1, None)],
)
def test_entry_quote_is_at_most_72_hours_old(spark, hours, microseconds, gain):
    bars = [
        (
            1,
            "AAA",
            date(2024, 9, 27),
            at(hours=hours, microseconds=microseconds),
            100.0,
        ),
        (2, "AAA", date(2024, 10, 1), at(hours=24), 150.0),
        (3, "AAA", date(2024, 10, 1), at(hours=24, microseconds=-1), 999.0),
    ]
    backtest_df = market.backtest_by_source(
        create_signals_df(spark, 0), create_df(spark, "price_bars", bars)
    )
    assert values(backtest_df, "mean_gain_pct") == [(gain,)]
