"""Per-key time series operators: as-of joins and trailing window totals.

Timestamps are integers in the `at` column. Rows are reduced to a few per key and timestamp, and each
window partition covers one time bucket. Partition size is therefore bounded by the number of
distinct timestamps in a bucket, regardless of key skew or bursts of events.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.numbers import floor_to
from tickertone.operators.reduce import union_all


def as_of_join(
    df: DataFrame, facts: DataFrame, key: str, bucket_sizes: Sequence[int]
) -> DataFrame:
    """Join each row to its key's latest facts at or before its timestamp, with unbounded lookback.

    Each column of `facts` other than `key` and `at` is looked up independently, ignoring nulls, and
    added as a struct of the fact's `at` and `value`. Timestamp ties resolve to the greatest value.
    `bucket_sizes` lists the time bucket sizes from finest to coarsest.
    """
    timestamped_cols = {
        name: F.when(F.isnotnull(name), F.struct("at", F.col(name).alias("value")))
        for name in facts.drop(key, "at").columns
    }
    return _with_running_max_facts(
        df, facts.withColumns(timestamped_cols), key, bucket_sizes
    )


def _with_running_max_facts(
    df: DataFrame, facts: DataFrame, key: str, bucket_sizes: Sequence[int]
) -> DataFrame:
    """Forward-fill facts onto rows using a sorted union instead of a join.

    Each bucket's initial facts come from the same lookup, applied recursively to the bucket starts.
    """
    fact_cols = facts.drop(key, "at").columns
    bucket_start = F.lit(0)
    if bucket_sizes:
        bucket_start = floor_to(F.col("at"), bucket_sizes[0])
        buckets = df.select(key, bucket_start.alias("at")).distinct()
        by_bucket_end = facts.groupBy(key, (bucket_start + bucket_sizes[0]).alias("at"))
        latest_facts = by_bucket_end.agg(
            *(F.max(name).alias(name) for name in fact_cols)
        )
        facts = facts.unionByName(
            _with_running_max_facts(buckets, latest_facts, key, bucket_sizes[1:])
        )
    window = Window.partitionBy(key, "_stretch").orderBy("at")
    return (
        union_all(df.withColumn("_is_row", F.lit(True)), facts)
        .withColumn("_stretch", bucket_start)
        .withColumns({name: F.max(name).over(window) for name in fact_cols})
        .filter("_is_row")
        .drop("_is_row", "_stretch")
    )


def trailing_totals(
    points: DataFrame, key: str, span: int, stretch: int, closed: bool = False
) -> DataFrame:
    """Compute the trailing count `n` and sum `total`, for `join_salted_aggregate` on `key` and `at`.

    Totals are returned only at points with a non-null `salt`; others just contribute their `value`.
    The window covers `(at - span, at]` per key, or `[at - span, at]` if `closed`.

    The bucket size `stretch` is reduced to a divisor of `span`. Each window then consists of a
    partial first bucket, zero or more full buckets, and a partial last bucket, which is seeded with
    the totals of the full buckets.
    """
    stretch = math.gcd(span, stretch)
    timestamp_totals = points.groupBy(key, "at").agg(
        F.count("value").alias("n"),
        F.sum("value").alias("total"),
        F.bit_or("salt").alias("salts"),
    )
    bucket_totals = timestamp_totals.groupBy(
        key, floor_to(F.col("at"), stretch).alias("at")
    ).agg(
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.bit_or("salts").alias("salts"),
    )
    full_bucket_totals = _edge_totals(
        _replicate_to_later_bucket(bucket_totals),
        key,
        span,
        span,
        with_start=False,
        with_end=False,
    )
    initial_totals = full_bucket_totals.drop("salts").withColumn("_own", F.lit(True))
    combined_totals = union_all(
        _replicate_to_later_bucket(timestamp_totals), initial_totals
    )
    return _edge_totals(
        combined_totals, key, span, stretch, with_start=closed, with_end=True
    )


def _replicate_to_later_bucket(df: DataFrame) -> DataFrame:
    """Emit each row for its own bucket and, if it has values, a copy for the bucket one span later."""
    return df.withColumn("_own", F.explode(F.lit([True, False]))).filter(
        "_own OR n > 0"
    )


def _edge_totals(
    df: DataFrame, key: str, span: int, stretch: int, with_start: bool, with_end: bool
) -> DataFrame:
    """Sum the partial buckets at both ends of each trailing window.

    Each bucket also holds replicas of the rows from one span earlier. An ascending running sum
    covers its own rows and a descending one covers the replicas, so the cost is linear regardless
    of how many rows a window contains.
    """
    is_original = F.col("_own")
    offset = F.col("_offset")
    bucket_start = floor_to(F.col("at"), stretch)
    bucketed_df = df.withColumns(
        {
            "_stretch": F.when(is_original, bucket_start).otherwise(
                bucket_start + span
            ),
            "_offset": F.col("at") - bucket_start,
        }
    )
    window = Window.partitionBy(key, "_stretch")
    frame_start = Window.unboundedPreceding
    asc_window = window.orderBy(offset).rangeBetween(frame_start, 0 if with_end else -1)
    desc_window = window.orderBy(offset.desc()).rangeBetween(
        frame_start, 0 if with_start else -1
    )

    def sum_partial_buckets(name: str) -> Column:
        original_sum = F.sum(F.when(is_original, F.col(name))).over(asc_window)
        replica_sum = F.sum(F.when(~is_original, F.col(name))).over(desc_window)
        return F.coalesce(original_sum, F.lit(0)) + F.coalesce(replica_sum, F.lit(0))

    return (
        bucketed_df.withColumns(
            {"n": sum_partial_buckets("n"), "total": sum_partial_buckets("total")}
        )
        .filter(is_original & F.isnotnull("salts"))
        .select(key, "at", "n", "total", "salts")
    )
