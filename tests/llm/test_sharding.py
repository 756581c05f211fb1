"""Tests for the invariants of rendezvous hashing."""

import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_prose
from tests.support import NO_COALESCE_CONF, explain_plan, values
from tickertone.llm import queries
from tickertone.llm.sharding import (
    assign_shards,
    get_shard_moves,
    shard_for_key,
    write_shards,
)
from tickertone.session import overridden

N_KEYS = 40_000


def test_shard_sizes_are_proportional_to_weights(spark):
    counts_df = (
        spark.range(N_KEYS).groupBy(shard_for_key(F.col("id"), [1, 0, 2, 5])).count()
    )
    expected = {0: N_KEYS / 8, 2: N_KEYS / 4, 3: N_KEYS * 5 / 8}
    assert dict(counts_df.collect()) == pytest.approx(expected, rel=0.05)


@pytest.mark.parametrize(
    ("new_weights", "column", "shard", "share"),
    [
        ([1, 1, 1, 1, 1], "new_shard", 4, 1 / 5),
        ([1, 0, 1, 1], "shard", 1, 1 / 4),
        ([1, 1, 3, 1], "new_shard", 2, 1 / 4),
    ],
)
def test_rebalancing_moves_minimal_keys(spark, new_weights, column, shard, share):
    move_counts_df = (
        get_shard_moves(spark.range(N_KEYS), [1] * 4, new_weights, "id")
        .groupBy(column)
        .count()
    )
    assert dict(move_counts_df.collect()) == pytest.approx(
        {shard: share * N_KEYS}, rel=0.05
    )


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        shard_for_key(F.col("id"), weights)


def test_shard_files_have_contiguous_slots_with_hot_key(spark, tmp_path):
    rows = [
        *((n, "a") for n in range(200)),
        *[(7, "hot")] * 100,
        (None, None),
        (None, "b"),
    ]
    with overridden(spark, NO_COALESCE_CONF):
        write_shards(
            create_documents_df(spark, rows), str(tmp_path / "shards"), [1, 1, 1]
        )
    shards = [
        pq.read_table(sorted(tmp_path.glob(f"shards/shard={n}/part-*")))
        for n in range(3)
    ]
    assert all(shard["slot"].to_pylist() == list(range(len(shard))) for shard in shards)
    id_counts_by_shard = [Counter(shard["doc_id"].to_pylist()) for shard in shards]
    assert sum(id_counts_by_shard, Counter()) == Counter(doc_id for doc_id, _ in rows)
    assert sorted(id_counts[7] for id_counts in id_counts_by_shard) == [0, 0, 101]
    assert set(shards[0]["position"].to_pylist()) == {"extra"}
    assert assign_shards(create_documents_df(spark, []), [1]).collect() == []


def test_query_checksums_all_texts_without_python_udfs(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, generate_prose(0, 100_000), *["copy"] * 300]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    sharded_df = queries.rendezvous_shards(spark, str(tmp_path))
    encoded_texts = [(text or "").encode() for text in texts]
    expected = [
        (n, len(data) + 1, zlib.crc32(data), "key")
        for n, data in enumerate(encoded_texts)
    ]
    assert values(sharded_df, "doc_id", "size", "text_crc32", "law") == expected
    assert set(values(sharded_df.where("shard != grown_shard"), "grown_shard")) == {
        (16,)
    }
    assert not re.search(
        "Python|Pandas|Arrow|SinglePartition", explain_plan(sharded_df)
    )
