"""Tests for physical plan properties that determine query scalability."""

import re
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import get_executed_plan, explain_plan
from tickertone.plans import (
    completions,
    distillation,
    examples,
    posts,
    scoring,
    service,
)
from tickertone.queries import catalog
from tickertone.session import overridden
from tickertone.sources.tables import read_table

QUERIES = catalog()

# Maximum number of shuffles per query when none of its tables is small enough to broadcast.
MAX_SHUFFLES = {
    "filter_cashtag_posts": 0,
    "render_prompts": 0,
    "teacher_requests": 0,
    "split_prompt_answer": 0,
    "count_example_tokens": 0,
    "search_signals": 0,
    "analyze_completions": 1,
    "explode_service_signals": 1,
    "ticker_sentiment": 1,
    "sentiment_by_market_context": 1,
    "assign_pack_blocks": 1,
    "approx_sentiment_quantiles": 2,
    "packing_report": 2,
    "best_checkpoint": 2,
    "daily_price_trends": 2,
    "decayed_sentiment": 2,
    "hourly_sentiment_series": 2,
    "scoring_service_health": 2,
    "sentiment_drilldown": 2,
    "approx_scoring_latency": 3,
    "cashtag_model_agreement": 3,
    "completion_format_report": 3,
    "top_sentiment_movers": 3,
    "compare_model_versions": 5,
    "sentiment_moving_avg": 7,
}


@pytest.fixture
def plan(spark, data_root):
    def explain(name: str, tables_dir: str = str(data_root / "sf0.01")) -> str:
        return explain_plan(QUERIES[name].run(spark, tables_dir))

    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield explain


def assert_native_and_distributed(plan_text: str, max_shuffles: int) -> None:
    assert len(re.findall(r"\(\d+\) Exchange", plan_text)) <= max_shuffles
    assert not re.search("Python|Pandas|SinglePartition|Cartesian|Broadcast", plan_text)


@pytest.mark.parametrize("name", MAX_SHUFFLES)
def test_query_is_jvm_native_and_distributed_within_shuffle_limit(plan, name):
    assert_native_and_distributed(plan(name), MAX_SHUFFLES[name])


def test_moving_average_scans_table_twice_regardless_of_timestamps(
    spark, data_dir, data_root
):
    for tables_dir in (data_dir, str(data_root / "sf0.01")):
        assert (
            get_executed_plan(
                QUERIES["sentiment_moving_avg"].run(spark, tables_dir)
            ).count("FileScan")
            == 2
        )


def test_latest_score_per_ticker_avoids_sort(plan):
    assert "Sort" not in plan("ticker_sentiment")


def test_backtest_materializes_quotes_and_trades(plan):
    plan_text = plan("backtest_signals_by_source")
    assert "Scan parquet" not in plan_text
    assert_native_and_distributed(plan_text, 5)


@pytest.mark.parametrize(
    "name",
    ["decode_posts", "backfill_company_signals", "score_topic_with_language_model"],
)
def test_multi_output_job_decodes_each_message_once(plan, data_root, monkeypatch, name):
    write_plans = []
    original_init = DataFrameWriter.__init__

    def capture_write_plan(writer, df) -> None:
        write_plans.append(explain_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_write_plan)
    plans = plan(name, str(data_root / "sf0.001")) + "".join(write_plans)
    assert plans.count("post_messages.parquet") == 1


def test_mention_surges_filters_authors_before_shuffle(plan):
    operators = re.findall(
        r"\(\d+\) (Exchange|BroadcastHashJoin)", plan("mention_surges")
    )
    assert operators == ["BroadcastHashJoin", "Exchange", "Exchange"]


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("ticker_sentiment")
    assert (
        "LessThanOrEqual(sentiment_score,1.0)"
        in re.search("PushedFilters.*", plan_text)[0]
    )
    columns = re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan_text)[1])
    assert columns == ["signal_id", "event_time", "llm_ticker", "sentiment_score"]


def test_split_filter_is_pushed_down_to_scan(plan):
    assert (
        "EqualTo(split_name,train)"
        in re.search("PushedFilters.*", plan("packing_report"))[0]
    )


def test_messages_are_parsed_once_and_filtered_before_single_udf_call(plan):
    plan_text = plan("daily_sentiment_from_topic")
    before_udf, _ = re.split(r"\(\d+\) ArrowEvalPython", plan_text)
    assert before_udf.count("from_json(") == 1
    assert "[A-Z]{1,5}" in before_udf


@pytest.mark.parametrize(
    ("build", "tables"),
    [
        (posts.cashtag_posts, "post_messages"),
        (partial(scoring.live_verdicts, scorer=dict), "post_messages"),
        (partial(scoring.live_service_signals, scorer=dict), "post_messages"),
        (completions.analyses, "model_replies"),
        (completions.recorded_signals, "post_messages model_replies"),
        (service.service_signals, "service_responses"),
        (service.model_comparison, "service_responses model_replies"),
        (distillation.judge_replies, "teacher_replies"),
        (examples.parse_lines, "example_lines"),
    ],
)
def test_selecting_any_single_parsed_column_yields_valid_plan(
    spark, data_dir, build, tables
):
    """Catalyst can lose a column when it prunes a struct that passes through a generator."""
    df = build(*(read_table(spark, data_dir, table) for table in tables.split()))
    for column in [*df.columns, F.count("*")]:
        invalid_nodes = re.findall(
            r"(?m)^[ :+-]*!.*", explain_plan(df.select(column), "simple")
        )
        assert not invalid_nodes
