"""Check distributed packing against a sequential next-fit reference implementation."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import NO_COALESCE_CONF, create_df, values
from tickertone.operators.packing import pack_sequence, pack_shards
from tickertone.session import overridden

ITEM_SCHEMA = "example_id bigint, n_tokens bigint"

SEQUENCES = {
    "exact fits": [6, 4, 1, 9, 0, 10, 0, 0],
    "oversized first and last": [12, 0, 3, 11],
    "never forgets its start": [3] + [5] * 90,
    "only empty items": [0] * 40,
    "mixed": Random(3).choices([0, 0, 1, 2, 3, 5, 9, 10, 11, 500], k=300),
    "nothing": [],
}


def next_fit(sizes: list[int], max_tokens: int) -> list[int]:
    assignments, block_no, used_tokens = [], -1, None
    for size in sizes:
        if used_tokens is None or used_tokens + size > max_tokens:
            block_no, used_tokens = block_no + 1, 0
        used_tokens += size
        assignments.append(block_no)
    return assignments


@pytest.mark.parametrize("name", SEQUENCES)
def test_pack_sequence_matches_sequential_next_fit(spark, name):
    sizes = SEQUENCES[name]
    items_df = create_df(
        spark, ITEM_SCHEMA, [(7 * n - 100, size) for n, size in enumerate(sizes)][::-1]
    )
    with overridden(spark, NO_COALESCE_CONF):
        assignments = values(pack_sequence(items_df, 10, segment_rows=3, fan_in=6))
    assert [block_no for _, _, block_no in assignments] == next_fit(sizes, 10)


def test_shards_are_packed_independently_for_each_token_limit(spark):
    items = list(enumerate(SEQUENCES["mixed"], -100))
    expected = [
        (limit, example_id, example_id // 50, block_no)
        for limit in (4, 10)
        for shard in (items[start : start + 50] for start in range(0, 300, 50))
        for (example_id, _), block_no in zip(
            shard, next_fit([size for _, size in shard], limit)
        )
    ]
    blocks_df = pack_shards(
        create_df(spark, ITEM_SCHEMA, items), [4, 10], shard_size=50
    )
    assignments_df = blocks_df.select("*", F.inline("items"))
    assert (
        values(assignments_df, "max_tokens", "example_id", "shard", "block_no")
        == expected
    )


def test_token_limit_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        pack_sequence(create_df(spark, ITEM_SCHEMA, []), 0)
