"""Deduplication for streams with skewed keys."""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickertone.functions.times import format_interval
from tickertone.session import ship_package


def deduplicate_unbounded(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate by `key`, keeping state for every key indefinitely."""
    return _deduplicate_arrow_batches(stream, key).dropDuplicates([key])


def deduplicate_within_watermark(
    stream: DataFrame, key: str, time_column: str, horizon: timedelta
) -> DataFrame:
    """Deduplicate by `key` within `horizon`, evicting a key once the watermark passes its horizon.

    `horizon` is also the watermark delay: rows that far behind the latest event time are dropped.
    """
    watermarked = _deduplicate_arrow_batches(stream, key).withWatermark(
        time_column, format_interval(horizon)
    )
    return watermarked.dropDuplicatesWithinWatermark([key])


def _deduplicate_arrow_batches(stream: DataFrame, key: str) -> DataFrame:
    """Keep only the first row per key in each Arrow batch.

    Spark's streaming deduplication has no map-side step: it shuffles every row for a key to one
    task. This removes almost all duplicates of a hot key before the shuffle.
    """
    ship_package(stream.sparkSession)

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream.mapInArrow(deduplicate, stream.schema)
