"""Aggregate and look up small entries at a scale where one Spark row per entry is too expensive.

An entry has a few integer keys and a few values. It is sharded by the hash of all its keys, which
avoids hot keys. Each task shuffles its entries for a shard as a single row of varints, and Spark
groups these rows by shard. `section` distinguishes different kinds of entries.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from struct import Struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm.batches import (
    Batches,
    as_lists,
    as_strings,
    sort_with_indices,
    cache_sized_slices,
    iter_rows,
    from_strings,
    map_batches,
    map_cogroups,
    narrowed,
    lengths_to_offsets,
    run_offsets,
)
from tickertone.staging import bucketed_result

# Approximate number of entries a task holds in memory at once. The shard count grows with the data.
ENTRIES_PER_SHARD = 1_000_000
# Each task serves several shards in sequence, as one shard does not justify the task overhead.
SHARDS_PER_BUCKET = 3

ENTRIES_SCHEMA = "section int, shard int, keys array<binary>, numbers array<binary>"
LOOKUP_REQUEST_SCHEMA = "asker long, section int, shard int, hashes binary"
_LOOKUP_RESPONSE_SCHEMA = "asker long, section int, shard int, numbers array<binary>"

# SplitMix64 constants (Steele et al., 2014): odd, with well-distributed bits.
_SEED = 0x9E3779B97F4A7C15
_COLUMN_MIX = 0xBF58476D1CE4E5B9
_LAST_MIX = 0x94D049BB133111EB

# Header for a key column's byte planes: the minimum value and the number of planes.
_PLANES_HEADER = Struct("<qB")

type Columns = Sequence[np.ndarray]


@dataclass(frozen=True)
class PackedCounts:
    """A sharded table of counts.

    `entries` has one row per section and shard. `widths` is the number of value columns per section.
    """

    entries: DataFrame
    n_shards: int
    widths: tuple[int, ...]

    def answers(self, requests: DataFrame) -> DataFrame:
        """Look up the values for each request built by `questions`. Unknown hashes return zeros."""
        widths = self.widths

        def lookup_shard(entries: pa.Table, shard_requests: pa.Table) -> Iterator[list]:
            for section in pc.unique(shard_requests["section"]).to_pylist():
                rows = _filter_section(shard_requests, section)
                data, offsets = _to_byte_buffer(rows["hashes"])
                values = lookup_counts(
                    entries, section, widths[section], data.view(np.uint64)
                )
                id_columns = (
                    rows[name].to_numpy() for name in ("asker", "section", "shard")
                )
                yield [*id_columns, _encode_columns(values, offsets // 8)]

        return map_cogroups(
            self.entries.groupBy("shard"),
            requests.groupBy("shard"),
            lookup_shard,
            _LOOKUP_RESPONSE_SCHEMA,
        )


def get_shard_count(spark: SparkSession, n_entries: int) -> int:
    return max(
        spark.sparkContext.defaultParallelism, -(-n_entries // ENTRIES_PER_SHARD)
    )


def shard_table(
    spark: SparkSession, label: str, n_shards: int
) -> AbstractContextManager[Callable[[DataFrame], DataFrame]]:
    """Return a `bucketed_result` for rows built by `encode_shard_row`."""
    n_buckets = max(
        spark.sparkContext.defaultParallelism, n_shards // SHARDS_PER_BUCKET
    )
    return bucketed_result(spark, label, "shard", n_buckets)


def hashes_of(keys: Columns) -> np.ndarray:
    """Compute a 64-bit hash per entry. A column of length one is broadcast to all entries."""
    hashes = np.empty(np.broadcast(*keys).size, np.uint64)
    for chunk in cache_sized_slices(len(hashes)):
        state = np.full(1, _SEED, np.uint64)
        for column in keys:
            values = column if len(column) == 1 else column[chunk]
            state = state ^ values.astype(np.int64, copy=False).view(np.uint64)
            state *= _COLUMN_MIX
            state ^= state >> 31
        np.multiply(state, _LAST_MIX, out=hashes[chunk])
    return hashes


def sum_by_key(
    keys: Columns, values: Iterable[np.ndarray]
) -> tuple[np.ndarray, list, list]:
    """Group entries by key and return their hashes, keys and sums in ascending hash order."""
    hashes, order = sort_with_indices(hashes_of(keys))
    run_ends = run_offsets(hashes)[1:] - 1
    hashes = hashes.take(run_ends)
    unique_indices = order.take(run_ends)

    def sum_column(column: np.ndarray) -> np.ndarray:
        if not column.any():
            return np.zeros(len(run_ends), np.int8)
        totals = column.take(order).astype(np.int64, copy=False)
        totals = np.cumsum(totals, out=totals).take(run_ends)
        totals[1:] -= totals[:-1]
        return narrowed(totals)

    return (
        hashes,
        [column.take(unique_indices) for column in keys],
        list(map(sum_column, values)),
    )


def partition_entries(
    section: int, keys: Columns, values: Columns, n_shards: int
) -> list:
    """Pre-aggregate a task's entries into `ENTRIES_SCHEMA` columns, one row per non-empty shard."""
    hashes, keys, values = sum_by_key(keys, values)
    shards, offsets = _shard_offsets(hashes, n_shards)
    return [
        [section] * len(shards),
        shards,
        _encode_columns(keys, offsets),
        _encode_columns(values, offsets),
    ]


def partition_entry_rows(
    df: DataFrame,
    section: int,
    keys: Sequence[str],
    value_cols: Sequence[str],
    n_shards: int,
) -> DataFrame:
    """Apply `partition_entries` to a DataFrame with one row per entry."""

    def partition_batches(batches: Batches) -> Iterator[list]:
        def flush() -> list:
            columns = [
                column.to_numpy() for column in pa.Table.from_batches(buffer).columns
            ]
            buffer.clear()
            return partition_entries(
                section, columns[: len(keys)], columns[len(keys) :], n_shards
            )

        buffer = []
        for batch in batches:
            buffer.append(batch)
            if 2 * sum(map(len, buffer)) >= ENTRIES_PER_SHARD:
                yield flush()
        if buffer:
            yield flush()

    long_df = df.select(*(F.col(name).cast("long") for name in (*keys, *value_cols)))
    return map_batches(long_df, partition_batches, ENTRIES_SCHEMA)


def merge_shard_counts(rows: pa.Table) -> tuple[list, list]:
    """Merge the partial sums that `partition_entries` produced for one shard."""
    return sum_by_key(
        list(_decode_columns(rows["keys"])), _decode_columns(rows["numbers"])
    )[1:]


def encode_shard_row(rows: pa.Table, keys: Columns, values: Columns) -> list:
    """Encode `keys` and `values` as the stored row for the shard of `rows`.

    Keys are stored as byte planes, which decode faster. The last key is sorted and delta-encoded.
    Each key column is offset by its minimum, since one negative key would fill all eight planes.
    """
    last_key, order = sort_with_indices(keys[-1])
    planes = [_encode_byte_planes(column.take(order)) for column in keys[:-1]]
    planes.append(_encode_byte_planes(last_key, differences=True))
    values = _encode_columns(
        [column.take(order) for column in values], lengths_to_offsets([len(order)])
    )
    id_columns = ([rows[name][0].as_py()] for name in ("section", "shard"))
    return [*id_columns, [planes], values]


def decode_shard_row(
    row: pa.Table | pa.RecordBatch,
) -> tuple[list, Iterator[np.ndarray]]:
    """Decode a row from `encode_shard_row` into key columns and lazily decoded value columns."""
    chunks = (list(map(narrowed, chunk)) for chunk in _iter_key_chunks(row))
    return list(map(np.concatenate, zip(*chunks))), _decode_columns(row["numbers"])


def questions(
    requester_id: int, section: int, hashes: np.ndarray, n_shards: int
) -> list:
    """Build `LOOKUP_REQUEST_SCHEMA` columns, one row per target shard. `hashes` must be ascending."""
    shards, offsets = _shard_offsets(hashes, n_shards)
    shard_hashes = as_strings(hashes.view(np.uint8), 8 * offsets).view(pa.binary())
    return [[requester_id] * len(shards), [section] * len(shards), shards, shard_hashes]


def decode_responses(responses: pa.Table) -> list[np.ndarray]:
    """Decode one requester's values for one section, in the order of the requested hashes."""
    return list(_decode_columns(responses.sort_by("shard")["numbers"]))


def lookup_counts(
    rows: pa.Table, section: int, width: int, hashes: np.ndarray
) -> list[np.ndarray]:
    """Return the values for `hashes`, from stored entries or responses to exactly these hashes."""
    if "asker" in rows.column_names:
        return decode_responses(_filter_section(rows, section))
    counts = [np.zeros(len(hashes), np.int64) for _ in range(width)]
    # A bitmap over the requested hashes' middle bits filters out most entries before indexing.
    is_requested = np.zeros(8 << len(hashes).bit_length(), bool)

    def get_slots(hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) >> 16 & len(is_requested) - 1

    is_requested[get_slots(hashes)] = True
    for row in iter_rows(rows.to_batches()):
        if row["section"][0].as_py() != section:
            continue
        masks, candidate_hashes = [], []
        for chunk_hashes in map(hashes_of, _iter_key_chunks(row)):
            masks.append(is_requested.take(get_slots(chunk_hashes)))
            candidate_hashes.append(chunk_hashes.compress(masks[-1]))
        candidate_indices = np.flatnonzero(np.concatenate(masks))
        match_indices = _find_hash_indices(np.concatenate(candidate_hashes), hashes)
        hits = np.flatnonzero(match_indices >= 0)
        entry_indices = candidate_indices[match_indices[hits]]
        for i, column in enumerate(counts):
            column[hits] = _zigzag_decode(
                _decode_unsigned_varints(pc.list_element(row["numbers"], i))[
                    entry_indices
                ]
            )
    return counts


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode lists of 64-bit integers as zigzag varints (7 bits per byte, sign in the lowest bit)."""
    values = narrowed(values)
    remaining = (values << 1 ^ values >> 8 * values.itemsize - 1).view(
        f"u{values.itemsize}"
    )
    n_bits = int(remaining.max(initial=0)).bit_length()
    if n_bits <= 7:
        return as_strings(remaining, offsets).view(pa.binary())
    sizes = np.ones(len(remaining), np.uint8)
    for bits in range(7, n_bits, 7):
        sizes += remaining >= 1 << bits
    starts = lengths_to_offsets(sizes)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(remaining):
        has_more = remaining > 127
        data[positions] = remaining.astype(np.uint8) | has_more.view(np.uint8) * 128
        pending = np.flatnonzero(has_more)
        remaining = remaining[pending] >> 7
        positions = positions[pending] + 1
    return as_strings(data, starts[offsets]).view(pa.binary())


def decode_varints(encoded: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode `encode_varints` output into one flat array, with a dtype only as wide as needed."""
    return _zigzag_decode(_decode_unsigned_varints(encoded))


def _find_hash_indices(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return each hash's index in `known`, or -1. Most resolve with one probe on their low bits."""
    table = np.full(2 << len(known).bit_length(), -1, np.int32)
    slots = known.view(np.int64) & len(table) - 1
    known_indices = np.arange(len(known), dtype=np.int32)
    table[slots] = known_indices
    indices = table.take(hashes.view(np.int64) & len(table) - 1)
    evicted = np.flatnonzero(table.take(slots) != known_indices)
    if len(known):
        collisions = np.flatnonzero((indices >= 0) & (known.take(indices) != hashes))
        evicted_matches = pc.index_in(
            hashes.take(collisions), pa.array(known.take(evicted))
        )
        indices[collisions] = np.append(evicted, -1).take(
            evicted_matches.fill_null(-1).to_numpy()
        )
    return indices


def _decode_unsigned_varints(encoded: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode varints without zigzag decoding, widening the dtype only as needed."""
    data = _to_byte_buffer(encoded)[0]
    has_more = data > 127
    nonfinal = np.flatnonzero(has_more)
    if not len(nonfinal):
        return data
    values = (
        data[~has_more] if 16 * len(nonfinal) < len(data) else data.compress(~has_more)
    )
    last_nonfinal = np.flatnonzero(~has_more[1:].take(nonfinal))
    positions = nonfinal.take(last_nonfinal)
    pending, bits = positions - last_nonfinal, 7
    while len(pending):
        bits = min(bits + 7, 64)
        values = values.astype(np.min_scalar_type((1 << bits) - 1), copy=False)
        values[pending] = values.take(pending) << 7 | data.take(positions) & 127
        positions -= 1
        still_pending = np.flatnonzero(has_more.take(positions))
        pending = pending.take(still_pending)
        positions = positions.take(still_pending)
    return values


def _zigzag_decode(values: np.ndarray) -> np.ndarray:
    return (values >> 1 ^ -(values & 1)).view(f"i{values.itemsize}")


def _encode_byte_planes(values: np.ndarray, differences: bool = False) -> bytes:
    """Encode a header and as many byte planes as the widest value needs, least significant first."""
    min_value = int(values.min())
    residuals = np.subtract(values, min_value, dtype=np.int64)
    residuals = (np.diff(residuals, prepend=0) if differences else residuals).view(
        np.uint64
    )
    width = max(1, -(-int(residuals.max()).bit_length() // 8))
    planes = ((residuals >> 8 * i).astype(np.uint8) for i in range(width))
    return b"".join([_PLANES_HEADER.pack(min_value, width), *planes])


def _iter_key_chunks(row: pa.Table | pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    bases, columns = [], []
    for buffer in (column.as_buffer() for column in row["keys"][0].values):
        min_value, width = _PLANES_HEADER.unpack_from(buffer)
        bases.append(min_value)
        columns.append(
            np.frombuffer(buffer, np.uint8)[_PLANES_HEADER.size :].reshape(width, -1)
        )
    for chunk in cache_sized_slices(columns[0].shape[1]):
        *keys, deltas = (_decode_byte_planes(planes[:, chunk]) for planes in columns)
        keys = [key + base for key, base in zip([*keys, np.cumsum(deltas)], bases)]
        bases[-1] = keys[-1][-1]
        yield keys


def _decode_byte_planes(planes: np.ndarray) -> np.ndarray:
    values = planes[-1].astype(np.uint32 if len(planes) <= 4 else np.uint64)
    for plane in planes[-2::-1]:
        values <<= 8
        values |= plane
    return values.astype(np.int64)


def _filter_section(rows: pa.Table, section: int) -> pa.Table:
    return rows.filter(pc.equal(rows["section"], section))


def _shard_offsets(hashes: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition ascending hashes, returning the non-empty shards and their offsets."""
    lower_bounds = (
        (np.arange(n_shards, dtype=np.uint64) << 32) + (n_shards - 1)
    ) // n_shards << 32
    offsets = np.append(np.searchsorted(hashes, lower_bounds), len(hashes))
    shards = np.flatnonzero(np.diff(offsets))
    return shards.astype(np.int32), np.append(offsets[shards], len(hashes))


def _to_byte_buffer(array: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    combined = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    return from_strings(combined.cast(pa.binary()).view(pa.string()))


def _encode_columns(columns: Columns, offsets: np.ndarray) -> pa.ListArray:
    encoded = pa.concat_arrays([encode_varints(column, offsets) for column in columns])
    row_major_order = np.arange(len(encoded)).reshape(len(columns), -1).T.ravel()
    return as_lists(
        encoded.take(row_major_order), np.arange(len(offsets)) * len(columns)
    )


def _decode_columns(rows: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    return (decode_varints(pc.list_element(rows, i)) for i in range(len(rows[0])))
