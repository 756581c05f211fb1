"""Check ordered scans, time series operators and joins against brute force on skewed data."""

from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import NO_COALESCE_CONF, get_executed_plan, create_df, values
from tickertone.operators import bloom, joins
from tickertone.operators.ordering import (
    with_row_index,
    with_rolling_aggregates,
    with_running_max,
)
from tickertone.operators.reduce import first_row_per_key, last_row_per_key
from tickertone.operators.timeline import as_of_join, trailing_totals
from tickertone.session import overridden

POINT_SCHEMA = "id bigint, key string, at bigint, value bigint"


def generate_points(seed: int, n_rows: int = 400) -> list[tuple]:
    rng = Random(seed)
    return [
        (
            id_,
            rng.choice(["hot", "hot", "hot", "b", f"rare{id_ % 40}"]),
            rng.choice([0, rng.randrange(-60, 60), rng.randrange(-900, 900)]),
            rng.choice([None, *range(-5, 400, 9)]),
        )
        for id_ in rng.sample(range(-n_rows, n_rows), n_rows)
    ]


def sort_by_time(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: (row[2], row[0]))


@pytest.fixture(autouse=True)
def many_ranges(spark):
    with overridden(spark, NO_COALESCE_CONF):
        yield


def test_row_index_is_contiguous_across_partitions(spark):
    rows = generate_points(1)
    indexed_df = with_row_index(create_df(spark, POINT_SCHEMA, rows), ["at", "id"])
    assert indexed_df.rdd.getNumPartitions() > 4
    expected = [(index, row[0]) for index, row in enumerate(sort_by_time(rows))]
    assert values(indexed_df, "position", "id") == expected


def test_running_max_propagates_across_all_null_partitions(spark):
    rows = [
        (id_, key, at, None if -20 < at < 20 else value)
        for id_, key, at, value in generate_points(2)
    ]
    sorted_rows = sort_by_time(rows)
    maxima = accumulate(
        (row[3] for row in sorted_rows),
        lambda *pair: max({*pair} - {None}, default=None),
    )
    result_df = with_running_max(
        create_df(spark, POINT_SCHEMA, rows), ["at", "id"], "value", "so_far"
    )
    assert dict(values(result_df, "id", "so_far")) == {
        row[0]: m for row, m in zip(sorted_rows, maxima)
    }


@pytest.mark.parametrize("segment_rows", [1, 7, 10_000])
def test_rolling_aggregates_span_segments_but_not_keys(spark, segment_rows):
    rows = generate_points(3)
    expected = {}
    ids_by_key = {}
    for id_, key, _, _ in sort_by_time(rows):
        expected[id_] = ids_by_key.setdefault(key, [])[-5:]
        ids_by_key[key].append(id_)
    aggs = {"before": F.collect_list("id")}
    result_df = with_rolling_aggregates(
        create_df(spark, POINT_SCHEMA, rows), "key", ["at", "id"], 5, aggs, segment_rows
    )
    assert values(result_df, "id", "before") == sorted(expected.items())


@pytest.mark.parametrize("stretches", [[1], [16], [4, 64], [10_000]])
def test_as_of_join_matches_latest_fact_with_unbounded_lookback(spark, stretches):
    rows = generate_points(4)
    facts = generate_points(5, 80)

    def get_latest_fact(key, at):
        candidates = [
            (t, value) for _, k, t, value in facts if k == key and value is not None
        ]
        return max((fact for fact in candidates if fact[0] <= at), default=(None, None))

    probes_df = create_df(spark, POINT_SCHEMA, rows).drop("value")
    joined_df = as_of_join(
        probes_df, create_df(spark, POINT_SCHEMA, facts).drop("id"), "key", stretches
    )
    expected = [(id_, *get_latest_fact(key, at)) for id_, key, at, _ in sorted(rows)]
    assert values(joined_df, "id", "value.at", "value.value") == expected


@pytest.mark.parametrize("closed", [False, True])
@pytest.mark.parametrize(
    ("span", "stretch"), [(1, 1), (25, 25), (25, 5), (10_000, 10_000)]
)
def test_trailing_totals_respect_window_bounds(spark, span, stretch, closed):
    rows = generate_points(6)

    def compute_expected_totals(key, at):
        window_values = [
            v for _, k, t, v in rows if k == key and at - span - closed < t <= at
        ]
        return len(window_values) - window_values.count(None), sum(
            filter(None, window_values)
        )

    query_points = sorted({(key, at) for id_, key, at, _ in rows if id_ > 0})
    salted_df = create_df(spark, POINT_SCHEMA, rows).withColumn(
        "salt", F.when(F.col("id") > 0, 4)
    )
    totals_df = trailing_totals(salted_df, "key", span, stretch, closed)
    assert values(totals_df) == [
        (*point, *compute_expected_totals(*point), 4) for point in query_points
    ]


def test_trailing_totals_spread_burst_across_partitions_without_float_drift(spark):
    burst_df = spark.range(20_001).selectExpr(
        "'hot' AS key",
        "if(id = 0, 1000000000, id) AS at",
        "1 / (id + 3) AS value",
        "1L AS salt",
    )
    totals_df = trailing_totals(burst_df, "key", span=1_000_000, stretch=100)
    rows = values(totals_df.select("at", "n", "total", F.spark_partition_id()))
    assert rows[-1][1:3] == (1, 1 / 3)
    assert max(Counter(row[3] for row in rows).values()) < 7000


def test_first_and_last_row_per_key_preserve_nulls(spark):
    df = create_df(
        spark, POINT_SCHEMA, [(1, "k", 5, None), (2, "k", 5, 7), (3, "k", 9, None)]
    )
    assert values(first_row_per_key(df, ["key"], ["at", "id"])) == [(1, "k", 5, None)]
    assert values(last_row_per_key(df, ["key"], ["at", "id"])) == [(3, "k", 9, None)]


@pytest.mark.parametrize(("limit", "is_broadcast"), [(3, True), (2, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    history_df = spark.range(2_000_000)
    lookup_df = create_df(spark, "id bigint", [(10,), (12,), (19,)])
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = joins.join_lookup(history_df, lookup_df, ["id"])
        assert ("Broadcast" in get_executed_plan(joined_df)) == is_broadcast
    assert values(joined_df) == values(lookup_df)


def test_non_broadcast_lookup_spreads_hot_and_null_keys_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    skewed_df = spark.range(30_000).selectExpr("id", "nullif(id % 2, 1) AS key")
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, shuffle_join_conf):
        joined_df = joins.join_lookup(
            skewed_df, create_df(spark, "key long, n int", [(0, 7)]), ["key"], "left"
        )
        lookup_values, partition_ids = zip(
            *values(joined_df.select("n", F.spark_partition_id()))
        )
    assert Counter(lookup_values) == {7: 15_000, None: 15_000}
    assert max(Counter(partition_ids).values()) < 7500


@pytest.mark.parametrize(("max_words", "max_passing"), [(1000, 3000), (2, 200_000)])
def test_prefilter_history_keeps_all_matching_rows(
    spark, monkeypatch, max_words, max_passing
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", max_words)
    load_df = spark.range(50_000).selectExpr("int(id % 1000 * 200) AS id")
    filtered_rows = values(
        joins.prefilter_history(spark.range(2_000_000), load_df, "id")
    )
    assert set(filtered_rows) >= set(zip(range(0, 200_000, 200)))
    assert len(filtered_rows) <= max_passing


def test_aggregate_join_uses_aqe_skew_handling(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    skewed_df = spark.range(100_000, numPartitions=8).selectExpr(
        "id", "if(id % 4 = 0, id % 99, 0) key"
    )
    with overridden(spark, skew_join_conf):
        joined_df = joins.join_aggregate(
            skewed_df, skewed_df.groupBy("key").count(), ["key"]
        )
        assert "skew=true" in get_executed_plan(
            joined_df.agg(F.sum(F.col("id") * F.col("count")))
        )


def test_salted_aggregate_join_splits_hot_key_without_aqe(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id < 20000, 0, id) AS key")
    agg_df = skewed_df.groupBy("key").agg(
        F.count("*").alias("n"), F.bit_or(joins.salt_bit("id")).alias("salts")
    )
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, shuffle_join_conf):
        joined_df = joins.join_salted_aggregate(skewed_df, agg_df, ["key"], "id")
        ids, group_sizes, partition_ids = zip(
            *values(joined_df.select("id", "n", F.spark_partition_id()))
        )
    assert ids == tuple(range(30_000))
    assert group_sizes == (20_000,) * 20_000 + (1,) * 10_000
    assert max(Counter(partition_ids).values()) < 7500


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    n_words = bloom.words_needed(20_000)
    bloom_filter = bloom.build_filter(spark.range(20_000), "id", n_words)
    membership_df = bloom.with_membership(
        spark.range(40_000), "id", bloom_filter, n_words, "maybe"
    )
    hits = dict(
        membership_df.groupBy(F.col("id") < 20_000).agg(F.count_if("maybe")).collect()
    )
    assert hits[True] == 20_000
    assert hits[False] < 200
