"""Helpers for processing Arrow batches in Spark tasks and for offset-based ragged arrays."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickertone.session import ship_package

# A task's working arrays take roughly 20x the memory of the text it is processing.
TEXT_BYTES_PER_BATCH = 4 << 20

# A batch sent to Python is buffered twice off-heap in the JVM and once in the worker.
SMALL_BATCHES = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(TEXT_BYTES_PER_BATCH)
}

# Arrays with this many elements fit in the CPU cache.
_CACHE_BLOCK_SIZE = 1 << 14

type Batches = Iterable[pa.RecordBatch]
type BatchFunction = Callable[[Batches], Iterable[Sequence]]
type GroupFunction = Callable[..., Iterable[Sequence]]


def map_batches(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Apply `func` to each partition. It must yield the columns of `schema` one batch at a time."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Like `map_batches`, but split batches on row boundaries into a few megabytes of `text`."""
    return map_batches(df, lambda batches: func(_split_by_text_size(batches)), schema)


def map_groups(groups: GroupedData, func: GroupFunction, schema: str) -> DataFrame:
    """Like `map_batches`, but apply `func` to each group's Arrow table."""
    arrow_func = _wrap_table_function(func, schema)
    return groups.applyInArrow(lambda table: arrow_func(table), schema)


def map_cogroups(
    left: GroupedData, right: GroupedData, func: GroupFunction, schema: str
) -> DataFrame:
    """Like `map_groups`, but apply `func` to each pair of tables that share a grouping key."""
    arrow_func = _wrap_table_function(func, schema)
    return left.cogroup(right).applyInArrow(
        lambda lhs, rhs: arrow_func(lhs, rhs), schema
    )


def iter_rows(batches: Batches) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def cache_sized_slices(length: int) -> Iterator[slice]:
    """Yield consecutive cache-sized slices, so repeated passes are fast and use little memory."""
    return (
        slice(start, start + _CACHE_BLOCK_SIZE)
        for start in range(0, length, _CACHE_BLOCK_SIZE)
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def offsets_after_drop(offsets: np.ndarray, drop_mask: np.ndarray) -> np.ndarray:
    """Return the list offsets after removing the elements flagged in `drop_mask`."""
    return offsets - np.searchsorted(np.flatnonzero(drop_mask), offsets)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    run_starts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate([[0], run_starts, [len(values)]])
        if len(values)
        else np.zeros(1, np.int64)
    )


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast integers to the smallest signed dtype that can hold them."""
    signed_bound = min(int(values.min(initial=0)), ~int(values.max(initial=0)))
    return values.astype(np.min_scalar_type(signed_bound), copy=False)


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted integers and their original indices.

    Each index is packed into its sort key's low bits, as a plain sort is far faster than `argsort`.
    """
    if not len(values):
        return values, np.zeros(0, np.int64)
    min_value = int(values.min())
    index_bits = len(values).bit_length()
    sort_keys = values.astype(np.uint64)
    sort_keys -= np.uint64(min_value % 2**64)
    sort_keys >>= max((int(values.max()) - min_value).bit_length() + index_bits - 64, 0)
    sort_keys <<= index_bits
    sort_keys |= np.arange(len(values), dtype=np.uint64)
    sort_keys.sort()
    sort_keys &= (1 << index_bits) - 1
    order = sort_keys.view(np.int64)
    result = values.take(order)
    if (result[1:] >= result[:-1]).all():
        return result, order
    # Sort again: some values differ only in the bits dropped to make room for the indices.
    fixup_order = np.argsort(result, kind="stable")
    return result.take(fixup_order), order.take(fixup_order)


def unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique integers and the index of each input value among them."""
    values, order = sort_with_indices(values)
    is_first = np.ones(len(values), bool)
    inverse = np.empty(len(values), np.int32)
    is_first[1:] = values[1:] != values[:-1]
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return values.compress(is_first), inverse


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list offsets. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_offsets(lengths)


def as_strings(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from UTF-8 bytes and `offsets` without copying the bytes."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def from_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of an array of non-null strings."""
    texts = texts.cast(pa.string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def compress_ids(ids: np.ndarray) -> bytes:
    """Compress 32-bit ids for an intermediate table, grouping bytes by significance first."""
    return zstandard.compress(
        ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def decompress_ids(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        4, -1
    )
    return np.stack(byte_planes, axis=1).view("<u4").ravel()


def _wrap_table_function(func: GroupFunction, schema: str) -> Callable[..., pa.Table]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(*tables: pa.Table) -> pa.Table:
        batches = [
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(*tables)
        ]
        pa.default_memory_pool().release_unused()
        return pa.Table.from_batches(batches, arrow_schema)

    return process_group


def _split_by_text_size(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        for start, end in pairwise(run_offsets(byte_offsets // TEXT_BYTES_PER_BATCH)):
            yield batch[start:end]
