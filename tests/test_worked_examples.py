"""Tests that compare query output on small synthetic tables with hand-calculated results."""

import json
from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    START,
    assert_same_table,
    at,
    make_signal_doc,
    create_df,
    make_header_example,
    run_queries_concurrently,
)
from tickertone.queries import catalog

EPOCH = int(START.timestamp())
OCT_1, OCT_2, OCT_3 = (date(2024, 10, day) for day in (1, 2, 3))
FIRST, SECOND = at(hours=36), at(hours=60)
FIRST_S = EPOCH + 36 * 3600
SECOND_S = EPOCH + 60 * 3600
NOV_14 = datetime(2024, 11, 14, tzinfo=UTC)

NO_REASON = "No reasoning provided."
NO_THOUGHT = "No reasoning generated."
REPORTER = "Financial Reporter"
CONTEXT = " | Current Market Context: "
WEAK = f"$BBB - weak{CONTEXT}Trend unavailable"
UNTITLED = f"$AAA - {CONTEXT}Down 20.00% today"
TWO_SIGNALS = (
    '[{"ticker":"AAA","sentiment":0.5,"reasoning":"r"},'
    '{"ticker":"BBB","sentiment":2,"reasoning":"r"}]'
)
REPEATED_MEMBER = '{"ticker":"AAA","sentiment":0,"sentiment":0.25}'
ENVELOPE = '{"signals":[{"ticker":"AAA","sentiment":-1,"reasoning":"r"}]}'
FORMAT_ERROR = "LLM Format Error. Raw output: [1,]"
COUNTED = "<think>counted</think>"
RATED = '[{"ticker":"AAA","sentiment":0.25}]'
FILLER = "w " * 2046


def prompt(text: str) -> str:
    system_turn = "<|im_start|>system\nRate each company.<|im_end|>\n"
    return system_turn + bare_prompt(f"Input: {text}")


def bare_prompt(text: str) -> str:
    return f"<|im_start|>user\n{text}<|im_end|>\n<|im_start|>assistant\n"


def post(msg_id: int, **fields) -> tuple:
    return msg_id, at(minutes=msg_id), json.dumps(fields).encode()


HEADER_LINE = make_header_example("$AAA wins", 1)
HEADER_CHAT = json.loads(HEADER_LINE)["text"]
TRUTH = '[{"ticker":"AAA","sentiment":-0.5}]'
CHATML_CHAT = f"{prompt('$AAA wins')}{TRUTH}<|im_end|>\n"

# Loss history of an overfitting run: (iteration, training loss, validation loss).
LOSSES = [
    (1, None, 3.722),
    (10, 2.094, None),
    (200, 0.730, 1.243),
    (400, 0.378, 1.545),
    (600, 0.222, 1.837),
    (800, 0.124, 2.053),
    (1000, 0.087, 2.122),
]

TABLES = {
    "watchlist": [("BBB", 0), ("AAA", 1), ("ZZZ", 2)],
    "news_feed": [
        (1, "AAA", 0, FIRST, "article-1", "beats", FIRST_S - 600, "Wire"),
        (1, "BBB", 0, FIRST, "article-1", "weak", FIRST_S - 600, "Wire"),
        (1, "AAA", 1, FIRST, "", "no id"),
        (2, "AAA", 0, SECOND, "article-1", "again", FIRST_S - 600, "Wire"),
        (2, "AAA", 1, SECOND, "article-2"),
        (2, "CCC", 0, SECOND, "unwatched", "wins", SECOND_S + 60, "Wire"),
    ],
    "price_bars": [
        (1, "AAA", OCT_1, FIRST, 100.0),
        (1, "AAA", OCT_2, FIRST, 110.0),
        (1, "BBB", OCT_2, FIRST, 50.0),
        (2, "AAA", OCT_2, SECOND, 125.0),
        (2, "AAA", OCT_3, SECOND, 100.0),
    ],
    "post_messages": [
        post(
            1,
            post_id="p",
            timestamp=EPOCH,
            source="forum",
            text="$AAA beats $BBB",
            author="a",
        ),
        post(2, timestamp=EPOCH, text="$AAA weak, weak"),
        post(3, timestamp="1", text={"b": 1, "a": "$AAA"}),
        (4, at(minutes=4), b'{"text":'),
        post(5, timestamp=EPOCH, text="$ERROR wins"),
    ],
    "service_responses": [
        (1, at(minutes=1), 50, 200, '{"ticker":700.0,"sentiment":0,"sentiment":"0.5"}'),
        (2, at(minutes=2), 20_000, 200, ENVELOPE),
        (5, at(minutes=5), 50, 503, "busy"),
    ],
    "model_replies": [
        (1, f"<think> both </think>{TWO_SIGNALS}"),
        (2, REPEATED_MEMBER),
        (3, None, "timeout"),
        (5, "[1,]"),
    ],
    "signal_docs": [
        *(
            make_signal_doc(1 + n, 0.25, event_time=at(hours=n), text="$AAA strong")
            for n in range(5)
        ),
        make_signal_doc(
            6,
            -0.5,
            event_time=at(hours=7),
            indexed_at=at(days=1),
            text="Lawsuit, LAWSUIT",
        ),
        make_signal_doc(7, 0.0, llm_ticker="ERROR", text="$CCC wins"),
        make_signal_doc(8, 1.0, llm_ticker="BBB"),
        make_signal_doc(9, 0.0, llm_ticker="BBB"),
    ],
    "corpus_texts": [(4, "train", "$AAA wins"), (2, "train", " "), (3, "valid", None)],
    "teacher_replies": [
        (10, 4, None, "rate limit"),
        (11, 4, "[Augmented Text] $AAA wins, $BBB too <think>t</think>[]"),
        (12, 2, "No."),
    ],
    "example_lines": [
        (1, "train", '{"text":"a b c"}'),
        (2, "train", json.dumps({"text": FILLER})),
        (3, "train", '{"text":"d e"}'),
        (4, "train", "cut"),
        (5, "valid", HEADER_LINE),
        (6, "valid", json.dumps({"text": CHATML_CHAT})),
    ],
    "student_replies": [
        (5, 200, '{"sentiment":0.25}'),
        (5, 400, '{"sentiment":0.5}'),
        (6, 200, "[]"),
        (6, 600, "x"),
    ],
    "training_log": [(1, step, at(seconds=step), *losses) for step, *losses in LOSSES],
}

PUBLISHED = [
    ("article-1", "article-", FIRST_S - 600, "Yahoo Finance", WEAK, "Wire"),
    ("article-2", "article-", SECOND_S, "Yahoo Finance", UNTITLED, REPORTER),
]
SPIKES = [(6, "AAA", at(hours=7), -0.5, 0.25, 5, "down")]

# (signal count, mean score) for AAA per six-hour sliding window, from five hours before midnight.
WINDOWS = [(n, 0.25) for n in (1, 2, 3, 4, 5, 5, 4)] + [
    (4, 0.0625),
    (3, 0),
    (2, -0.125),
]
WINDOWS += [(1, -0.5)] * 3

# Decay weights at the next midnight: AAA's first five signals combined, and its last signal.
EARLY = sum(0.5 ** (age / 24) for age in range(20, 25))
LATE = 0.5 ** (17 / 24)

EXPECTED = {
    "poll_news_feed": [
        ("AAA", 0, 1, "article-1", "again", FIRST_S - 600, "Wire", False),
        ("AAA", 1, 1, "article-2", None, None, None, False),
        ("BBB", 0, 0, "article-1", "weak", FIRST_S - 600, "Wire", False),
        ("ZZZ", -1, 2, None, None, None, None, True),
    ],
    "ingest_news_to_topic": PUBLISHED,
    "stream_news_ingest": PUBLISHED,
    "poll_provider_to_topic": [
        ("article-1", NOV_14, "article-", FIRST_S - 600, "Wire", WEAK),
        ("article-2", NOV_14, "article-", 1_731_542_400, REPORTER, UNTITLED),
    ],
    "news_to_ticker_sentiment": [
        ("AAA", OCT_3, 1, 0, 0, 1),
        ("BBB", OCT_2, 1, -0.25, 0, 0),
    ],
    "exclude_seen_articles": [("article-2", 2, "AAA", 1, None)],
    "stream_dedup_within_horizon": [
        ("article-1", 1),
        ("article-2", 1),
        ("unwatched", 1),
    ],
    "asof_market_context": [
        (1, "AAA", 0, "article-1", OCT_1, None),
        (1, "AAA", 1, "", OCT_1, None),
        (1, "BBB", 0, "article-1", None, None),
        (2, "AAA", 0, "article-1", OCT_2, 25),
        (2, "AAA", 1, "article-2", OCT_2, 25),
        (2, "CCC", 0, "unwatched", None, None),
    ],
    "publisher_feed_report": [
        ("Wire", 2, 0, 0, 1, 600, 600),
        (REPORTER, 1, 1, 1, 0, None, None),
    ],
    "recent_price_history": [
        ("AAA", OCT_2, 125, OCT_3, 100, -20),
        ("BBB", None, None, OCT_2, 50, None),
        ("ZZZ", None, None, None, None, None),
    ],
    "daily_price_trends": [
        ("AAA", OCT_1, 100, None, "Trend unavailable"),
        ("AAA", OCT_2, 125, 25, "Up 25.00% today"),
        ("AAA", OCT_3, 100, -20, "Down 20.00% today"),
        ("BBB", OCT_2, 50, None, "Trend unavailable"),
    ],
    "decode_posts": [
        (1, False, "p", EPOCH, START, "forum", "$AAA beats $BBB", "a"),
        (2, False, None, EPOCH, START, None, "$AAA weak, weak", None),
        (3, False, None, None, None, None, '{"b":1,"a":"$AAA"}', None),
        (4, True, None, None, None, None, None, None),
        (5, False, None, EPOCH, START, None, "$ERROR wins", None),
    ],
    "filter_cashtag_posts": [
        (1, "AAA", 2, "AAA,BBB", "$AAA beats $BBB"),
        (2, "AAA", 1, "AAA", "$AAA weak, weak"),
        (5, "ERROR", 1, "ERROR", "$ERROR wins"),
    ],
    "republish_posts": [
        ("p", EPOCH, "forum", "$AAA beats $BBB", "a", 5),
        (None, EPOCH, None, "$AAA weak, weak", None, 5),
        (None, None, None, '{"b":1,"a":"$AAA"}', None, 5),
        (None, EPOCH, None, "$ERROR wins", None, 5),
    ],
    "daily_sentiment_from_topic": [
        ("AAA", OCT_1, 2, -0.125, -0.5, 0.25),
        ("ERROR", OCT_1, 1, 0.25, 0.25, 0.25),
    ],
    "score_texts": [
        (2, "UNKNOWN", 0, NO_REASON),
        (3, "ERROR", 0, "API Failure"),
        (4, "AAA", 0.25, NO_REASON),
    ],
    "render_prompts": [(4, prompt("$AAA wins"), bare_prompt("$AAA wins"), False)],
    "generate_completions": [(4, COUNTED + RATED, False)],
    "analyze_completions": [
        (1, 200, "both", TWO_SIGNALS, 2, None),
        (2, 200, NO_THOUGHT, REPEATED_MEMBER, 1, None),
        (3, 500, None, None, None, "timeout"),
        (5, 200, NO_THOUGHT, "[]", 0, FORMAT_ERROR),
    ],
    "backfill_company_signals": [
        (1, 0, "p", START, "AAA", 0.5, "r", "ok"),
        (1, 1, "p", START, "BBB", 2, "r", "out_of_range"),
        (2, 0, None, START, "AAA", 0.25, NO_REASON, "defaulted"),
        (5, -1, None, START, None, None, None, "format_error"),
    ],
    "stream_posts_to_index": [
        (1, START, "forum", "$AAA beats $BBB", "700.0", 0.5, NO_REASON),
        (2, START, None, "$AAA weak, weak", "ERROR", 0, "API Failure"),
        (5, START, None, "$ERROR wins", "ERROR", 0, "API Failure"),
    ],
    "stream_company_signals": [
        (1, 0, "p", START, "AAA", 0.25),
        (1, 1, "p", START, "BBB", 0.25),
        (2, 0, None, START, "AAA", -0.5),
        (5, 0, None, START, "ERROR", 0.25),
    ],
    "stream_message_outcomes": [
        (1, "answered", 2, "both", None),
        (2, "answered", 1, NO_THOUGHT, None),
        (3, "no_cashtag", 0, None, None),
        (4, "corrupt", 0, None, None),
        (5, "format_error", 0, NO_THOUGHT, FORMAT_ERROR),
    ],
    "explode_service_signals": [
        (1, 0, "700.0", 0.5, NO_REASON, "defaulted"),
        (2, 0, "AAA", -1, "r", "ok"),
    ],
    "compare_model_versions": [("AAA", 1, 0, 1, 1, 1, 1.25)],
    "ticker_sentiment": [
        ("AAA", 6, 0.125, -0.5, 0.25, at(hours=7), -0.5),
        ("BBB", 2, 0.5, 0, 1, START, 0),
    ],
    "refresh_daily_sentiment": [
        ("AAA", OCT_1, 6, 0.125, 1, at(days=1)),
        ("BBB", OCT_1, 2, 0.5, 0, START),
    ],
    "search_signals": [(6, "AAA", at(hours=7), -0.5, 2, "Lawsuit, LAWSUIT")],
    "sentiment_driver_terms": [("AAA", "bullish", 1, "strong", 5, 5, 0.2)],
    "sentiment_moving_avg": [
        *((n, "AAA", at(hours=n - 1), 0.25, n, 0.25) for n in range(1, 6)),
        (6, "AAA", at(hours=7), -0.5, 5, 0.1),
        (8, "BBB", START, 1, 2, 0.5),
        (9, "BBB", START, 0, 2, 0.5),
    ],
    "sentiment_spikes": SPIKES,
    "stream_spike_alerts": SPIKES,
    "decayed_sentiment": [
        ("AAA", OCT_1, 6, EARLY + LATE, (EARLY / 4 - LATE / 2) / (EARLY + LATE)),
        ("BBB", OCT_1, 2, 1, 0.5),
    ],
    "stream_ticker_sentiment": [
        *(("AAA", at(hours=n), 1, 0.25, 0.25, 0.25) for n in range(5)),
        ("AAA", at(hours=7), 1, -0.5, -0.5, -0.5),
        ("BBB", START, 2, 0.5, 0, 1),
    ],
    "stream_moving_avg": [
        *(
            ("AAA", at(hours=n), at(hours=n + 6), *stats)
            for n, stats in enumerate(WINDOWS, -5)
        ),
        *(("BBB", at(hours=n), at(hours=n + 6), 2, 0.5) for n in range(-5, 1)),
    ],
    "take_first_texts": [(2, 0, " "), (4, 1, "$AAA wins")],
    "teacher_label_corpus": [
        (2, None, True),
        (4, f"[Augmented Text]\n$AAA wins\n{COUNTED}\n{RATED}", False),
    ],
    "validate_teacher_replies": [
        (10, 4, "call_failed", None, None),
        (11, 4, "kept", "$AAA wins, $BBB too", "<think>t</think>[]"),
        (12, 2, "no_think", None, None),
    ],
    "distillation_report": [
        *(("train", outcome, 1, 1) for outcome in ("call_failed", "kept", "no_think")),
        ("valid", "not_started", 0, 1),
    ],
    "distill_training_set": [
        (4, 11, f"{prompt('$AAA wins, $BBB too')}<think>t</think>[]<|im_end|>\n")
    ],
    "build_training_set": [(4, f"{prompt('$AAA wins')}{COUNTED}\n{RATED}<|im_end|>\n")],
    "load_example_files": [
        (1, "train", "ok", "a b c", 1),
        (2, "train", "ok", FILLER, 1),
        (3, "train", "ok", "d e", 1),
        (4, "train", "invalid_json", None, None),
        (5, "valid", "ok", HEADER_CHAT, 2),
        (6, "valid", "ok", CHATML_CHAT, 1),
    ],
    "append_and_replace_examples": [
        *(("train", n, text, 2) for n, text in enumerate(["a b c", FILLER, "d e"], 1)),
        ("valid", 5, HEADER_CHAT, 1),
        ("valid", 6, CHATML_CHAT, 1),
    ],
    "release_trainer_dataset": [("valid", 0, 6, CHATML_CHAT)],
    "split_prompt_answer": [
        *((n, "none", None, None, 0) for n in (1, 2, 3)),
        (5, "header", HEADER_CHAT.partition("{")[0], '{"sentiment":1}', 1),
        (6, "chatml", prompt("$AAA wins"), f"{TRUTH}\n", 1),
    ],
    "count_example_tokens": [
        (*row, False) for row in [(1, 3), (2, 2046), (3, 2), (5, 3), (6, 10)]
    ],
    "pack_training_set": [(0, 1, 1, 3, "a b c\n"), (1, 2, 2, 2048, f"{FILLER}\nd e\n")],
    "assign_pack_blocks": [
        (1, 0, 0, 3, 0, False),
        (2, 0, 1, 2046, 0, False),
        (3, 0, 1, 2, 2046, False),
    ],
    "packing_report": [
        (512, 3, 2051, 3, 1, 517 / 1536),
        (1024, 3, 2051, 3, 1, 1029 / 3072),
        (2048, 3, 2051, 2, 0, 2051 / 4096),
        (4096, 3, 2051, 1, 0, 2051 / 4096),
    ],
    "mine_hard_negatives": [(5, "sentiment_error", 1, 0.25, HEADER_CHAT)],
    "mine_multi_ticker_negatives": [(6, "missing_ticker", CHATML_CHAT)],
    "evaluate_and_mine": [
        (5, "header", "sentiment_error", HEADER_CHAT),
        (6, "chatml", "sentiment_error", CHATML_CHAT),
    ],
    "reinject_hard_negatives": [
        *(
            (n, "train", False, text)
            for n, text in enumerate(["a b c", FILLER, "d e"], 1)
        ),
        (5, "train", True, HEADER_CHAT),
        (6, "valid", False, CHATML_CHAT),
    ],
    "prediction_errors": [
        (5, 200, 1, True, 0.25, 0.75),
        (5, 400, 1, True, 0.5, 0.5),
        (5, 600, 1, False, None, None),
    ],
    "evaluation_report": [(200, 1, 0, 0, 1, 0, 0.75), (400, 1, 0, 0, 0, 1, 0.5)],
    "loss_curve": [
        (1, 1, 2.094, 3.722, 1.628, None, False),
        (1, 200, 0.730, 1.243, 0.513, -2.479, False),
        (1, 400, 0.378, 1.545, 1.167, 0.302, True),
        (1, 600, 0.222, 1.837, 1.615, 0.292, True),
        (1, 800, 0.124, 2.053, 1.929, 0.216, True),
        (1, 1000, 0.087, 2.122, 2.035, 0.069, True),
    ],
    "best_checkpoint": [(1, 200, 1.243, 1000, 2.122, True)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict:
    input_dir = tmp_path_factory.mktemp("worked")
    queries = catalog()
    for name, rows in TABLES.items():
        pq.write_table(
            create_df(spark, name, rows).toArrow(), input_dir / f"{name}.parquet"
        )
    return run_queries_concurrently(
        spark, {name: (queries[name].run, str(input_dir)) for name in EXPECTED}
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_expected_result(results, name):
    actual = results[name].result()
    expected_rows = [
        dict(zip(actual.column_names, row, strict=True)) for row in EXPECTED[name]
    ]
    assert_same_table(actual, pa.Table.from_pylist(expected_rows, actual.schema))
