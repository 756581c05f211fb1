"""Globally ordered scans that avoid moving the whole table into a single partition.

The table is range-partitioned and sorted. Each partition is scanned independently, then adjusted
by a single prefix aggregate of the preceding partitions.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.numbers import floor_div
from tickertone.session import checkpoint

SEGMENT_ROWS = 8192

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_MASK = (1 << 33) - 1


def with_row_index(
    df: DataFrame, order_by: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Add a global zero-based row index ordered by `order_by`, which must be unique per row."""
    local_index = F.monotonically_increasing_id().bitwiseAND(_ROW_MASK)
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({"_range": F.spark_partition_id(), output_col: local_index})
    )
    offset = _fold_preceding_partitions(
        _collect_partition_aggregates(partitioned_df, F.count("*")), sum
    )
    return partitioned_df.withColumn(
        output_col, F.col(output_col) + F.coalesce(offset, F.lit(0))
    ).drop("_range")


def with_running_max(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the global running maximum of the integer `value_col`, including the current row."""
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = checkpoint(partitioned_df)
    maxima = _collect_partition_aggregates(partitioned_df, F.max(value_col))
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.repartitionById(len(maxima), "_range")
        .withColumn(
            output_col,
            F.greatest(
                F.max(value_col).over(window), _fold_preceding_partitions(maxima, max)
            ),
        )
        .drop("_range")
    )


def with_rolling_aggregates(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    n_rows: int,
    aggregates: dict[str, Column],
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Add aggregates over up to `n_rows` preceding rows per key, excluding the current row.

    The sorted table is split into equal-sized segments, each overlapping the previous one by
    `n_rows` rows. This limits every window partition to one segment, regardless of key skew.
    """
    segment_rows = max(segment_rows, n_rows)
    position = F.col("_position")
    primary_segment = floor_div(position, segment_rows)
    segments = F.sequence(primary_segment, floor_div(position + n_rows, segment_rows))
    window = (
        Window.partitionBy("_segment", key).orderBy(position).rowsBetween(-n_rows, -1)
    )
    return (
        with_row_index(df, [key, *order_by], "_position")
        .withColumn("_segment", F.explode(segments))
        .withColumns(
            {name: agg_expr.over(window) for name, agg_expr in aggregates.items()}
        )
        .filter(F.col("_segment") == primary_segment)
        .drop("_position", "_segment")
    )


def _collect_partition_aggregates(
    partitioned_df: DataFrame, agg_expr: Column
) -> list[int | None]:
    """Collect one aggregate per partition, in order. No other data is sent to the driver."""
    by_partition = dict(partitioned_df.groupBy("_range").agg(agg_expr).collect())
    return [
        by_partition.get(partition_id)
        for partition_id in range(max(by_partition, default=0) + 1)
    ]


def _fold_preceding_partitions(
    partition_values: list[int | None], agg_func: Callable[[list[int]], int]
) -> Column:
    """Aggregate the values of the partitions preceding each row's own; null if there are none."""
    prefixes: list[int | None] = [None]
    for partition_value in partition_values:
        non_null = [
            value for value in (prefixes[-1], partition_value) if value is not None
        ]
        prefixes.append(agg_func(non_null) if non_null else None)
    # A single JSON literal keeps the query plan small even with thousands of partitions.
    return F.get(F.from_json(F.lit(json.dumps(prefixes)), "array<bigint>"), "_range")
