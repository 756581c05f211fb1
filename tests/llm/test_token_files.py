"""Tests for token files against whole-text tokenization, and for lossless encoding round trips."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_prose
from tests.support import NO_COALESCE_CONF, values
from tickertone.llm import queries
from tickertone.llm.batches import TEXT_BYTES_PER_BATCH, map_batches
from tickertone.llm.token_files import (
    decode_numbers,
    encode_numbers,
    read_token_files,
    write_token_files,
)
from tickertone.session import overridden

ORDERED_ROWS = [
    (None, "no id"),
    *enumerate(EDGE_CASE_TEXTS, -3),
    (20, "the same id"),
    *[(20, "twice")] * 2,
    (21, generate_prose(0, 30_000)),
    *((n, generate_prose(n, n % 50, "de")) for n in range(100, 300)),
]


def encode_whole_texts(
    tokenizer_path: Path, texts: list[str | None]
) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    tokenizer.encode_special_tokens = True
    encoded = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 0], "<u4") for encoding in encoded]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 65_535, 65_536, 2**24])
    )
)
def test_numbers_round_trip_with_minimal_byte_width(numbers):
    control, data = encode_numbers(np.array(numbers, np.uint32))
    assert decode_numbers(control, data, len(numbers)).tolist() == numbers
    assert len(control) == -(-len(numbers) // 4)
    assert (
        len(data)
        == sum(max(1, -(-n.bit_length() // 8)) for n in numbers) + -len(numbers) % 4
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_writes_all_rows_in_order_and_ranks_tokens_by_frequency(spark, tmp_path, name):
    tokenizer_path = queries.tokenizer_file(name)
    output_dir = tmp_path / "tokens"
    with overridden(spark, NO_COALESCE_CONF):
        write_token_files(
            create_documents_df(spark, ORDERED_ROWS[::-1]),
            str(output_dir),
            tokenizer_path,
        )
    doc_ids, texts = zip(*ORDERED_ROWS)
    encoded = encode_whole_texts(tokenizer_path, texts)
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (*row_key, len(ids), ids.tobytes())
        for *row_key, ids in zip(offsets, doc_ids, encoded)
    ]
    tokens_df = read_token_files(spark, str(output_dir))
    assert values(tokens_df, "start", "doc_id", "n_tokens", "ids") == expected

    counts = np.bincount(np.concatenate(encoded))
    ranks = pq.read_table(output_dir / "ranks")
    assert counts[ranks["token"]].tolist() == sorted(counts[counts > 0], reverse=True)
    block_offsets = pq.read_table(sorted(output_dir.glob("blocks/part-*")))[
        "start"
    ].to_pylist()
    assert len(block_offsets) > 4
    assert block_offsets == sorted(block_offsets)


def test_query_returns_checksum_per_document(spark, data_root):
    docs = pq.read_table(data_root / "sf0.001" / "documents.parquet").sort_by("doc_id")
    tokenizer_path = queries.tokenizer_file("byte_bpe_50k.json")
    checksums = map(
        zlib.crc32, encode_whole_texts(tokenizer_path, docs["text"].to_pylist())
    )
    digests_df = queries.token_file_digests(spark, str(data_root / "sf0.001"))
    assert values(digests_df, "doc_id", "ids_crc32") == list(
        zip(docs["doc_id"].to_pylist(), checksums)
    )


def test_limits_text_batch_size_sent_to_workers(spark, tmp_path, monkeypatch):
    def map_with_size_check(df, func, schema):
        def check_batch_sizes(batches):
            for batch in batches:
                if batch.nbytes > 2 * TEXT_BYTES_PER_BATCH:
                    raise MemoryError(batch.nbytes)
                yield batch

        return map_batches(df, lambda batches: func(check_batch_sizes(batches)), schema)

    monkeypatch.setattr("tickertone.llm.token_files.map_texts", map_with_size_check)
    docs_df = spark.range(150).selectExpr(
        "id AS doc_id", "repeat('some words ', 10000) AS text"
    )
    with overridden(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_files(
            docs_df, str(tmp_path), queries.tokenizer_file("byte_bpe_50k.json")
        )
    assert read_token_files(spark, str(tmp_path)).count() == 150


def test_empty_input_writes_empty_files(spark, tmp_path):
    tokenizer_path = queries.tokenizer_file("byte_bpe_50k.json")
    write_token_files(create_documents_df(spark, []), str(tmp_path), tokenizer_path)
    assert read_token_files(spark, str(tmp_path)).collect() == []
