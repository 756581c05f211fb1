"""Deduplication, sketch salting and union helpers.

Deduplication uses aggregation, so hot keys are reduced map-side before the shuffle.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_SALT_BUCKETS = 1024


def first_row_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`."""
    return _select_row_per_key(df, key, order_by, F.min_by)


def last_row_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_by`."""
    return _select_row_per_key(df, key, order_by, F.max_by)


def sketch_salt() -> Column:
    """Return a salt column to group by, so that sketches are merged in two stages.

    Every task builds a sketch per group. Without salting, a single task would have to merge
    gigabytes of sketches for a hot key.
    """
    return (F.spark_partition_id() % SKETCH_SALT_BUCKETS).alias("lane")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def _select_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_struct = F.struct(*(name for name in df.columns if name not in key))
    deduped_df = df.groupBy(*key).agg(
        agg_func(value_struct, F.struct(*order_by)).alias("_row")
    )
    return deduped_df.select(
        *(name if name in key else f"_row.{name}" for name in df.columns)
    )
