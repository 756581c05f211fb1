"""Tests for packed counts against a dictionary, and for lossless encoding round trips."""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tickertone.llm import packed_counts as counts
from tickertone.llm.batches import sort_with_indices, unique_with_inverse

LONGS = (
    st.integers(-(2**63), 2**63 - 1) | st.integers(-70, 70) | st.integers(-9000, 9000)
)
COLUMN_NAMES = ["section", "shard", "keys", "numbers"]


@settings(deadline=None, database=None)
@given(st.lists(LONGS), st.lists(LONGS))
def test_varints_round_trip_for_full_and_sliced_arrays(first, second):
    offsets = np.array([0, len(first), len(first + second)])
    encoded = counts.encode_varints(np.array(first + second, np.int64), offsets)
    assert counts.decode_varints(encoded).tolist() == first + second
    assert counts.decode_varints(encoded[1:]).tolist() == second


def test_shards_sum_counts_and_stay_balanced_with_hot_key():
    rng = np.random.default_rng(0)
    key_pool = rng.integers(-(2**63), 2**63 - 1, 200_000)
    keys = [np.full(300_000, -7), rng.choice(key_pool, 300_000)]
    ones = np.ones(150_000, np.int64)
    batches = zip(*(np.split(column, 2) for column in keys))
    partitioned = pa.concat_tables(
        pa.table(counts.partition_entries(2, batch, [ones], 3), COLUMN_NAMES)
        for batch in batches
    )
    groups = [
        partitioned.filter(partitioned["shard"].to_numpy() == shard)
        for shard in range(3)
    ]
    shards = [
        pa.table(
            counts.encode_shard_row(group, *counts.merge_shard_counts(group)),
            COLUMN_NAMES,
        )
        for group in groups
    ]
    sizes = [len(counts.decode_shard_row(shard)[0][0]) for shard in shards]
    assert max(sizes) < 1.05 * min(sizes)

    hashes = counts.hashes_of([np.array([-7]), key_pool])
    (actual,) = counts.lookup_counts(pa.concat_tables(shards), 2, 1, hashes)
    expected = Counter(keys[1].tolist())
    assert actual.tolist() == [expected[key] for key in key_pool.tolist()]


@settings(deadline=None, database=None)
@given(st.lists(LONGS), st.sampled_from([np.int8, np.int32, np.int64, np.uint64]))
def test_sort_is_exact_when_values_differ_only_in_low_bits(numbers, dtype):
    values = np.array(numbers, np.int64).astype(dtype)
    sorted_values, indices = sort_with_indices(values)
    assert indices.tolist() == np.argsort(values, kind="stable").tolist()
    assert sorted_values.tolist() == sorted(values.tolist())
    distinct, inverse = unique_with_inverse(values)
    assert distinct.tolist() == sorted(set(values.tolist()))
    assert distinct[inverse].tolist() == values.tolist()


def make_small_entries(n_entries: int) -> pa.Table:
    """Build one shard's rows, with three signed 16-bit keys and five small counts per entry."""
    rng = np.random.default_rng(0)
    keys = rng.integers(-100, 30_000, (3, n_entries))
    return pa.table(
        counts.partition_entries(2, keys, rng.integers(0, 4, (5, n_entries)), 1),
        COLUMN_NAMES,
    )


def test_negative_keys_do_not_inflate_encoded_shard():
    entries = make_small_entries(50_000)
    keys, values = counts.merge_shard_counts(entries)
    shard = pa.table(counts.encode_shard_row(entries, keys, values), COLUMN_NAMES)
    assert sum(map(len, shard["keys"][0].as_py())) < 6 * 50_000
    decoded_keys, decoded_values = counts.decode_shard_row(shard)
    assert sorted(zip(*decoded_keys, *decoded_values)) == sorted(zip(*keys, *values))


def test_merging_small_counts_has_low_peak_memory():
    entries = make_small_entries(300_000)
    tracemalloc.start()
    try:
        counts.merge_shard_counts(entries)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 100 * 300_000
