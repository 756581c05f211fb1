"""Token files store a corpus as one sequence of token ids, at about 1.5 bytes per token.

Ids are replaced by their frequency rank in the corpus, most frequent first, and ranks are encoded
with Stream VByte (Lemire et al., 2018): one to four data bytes each, with the lengths of four ranks
in one control byte. Control bytes are stored separately, so decoding is a table lookup.

A set of token files is a directory with two Parquet tables:

- `ranks`: each `rank` with its `token` and `count`.
- `blocks`: groups of consecutive whole documents, with their token offset (`start`), their
  `doc_ids` and `lengths`, and the uncompressed streams `control` and `data`. Reading the files in
  name order yields the blocks in order.
"""

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickertone.llm.batches import (
    SMALL_BATCHES,
    Batches,
    compress_ids,
    decompress_ids,
    iter_rows,
    from_lists,
    map_batches,
    map_texts,
    lengths_to_offsets,
)
from tickertone.llm.chunks import ChunkEncoder, to_id_lists
from tickertone.llm.tables import select_texts
from tickertone.session import checkpoint, overridden
from tickertone.staging import LARGE_ROW_PARQUET_OPTIONS, SHUFFLE_CLEANUP_SETTINGS

_DOCUMENTS_SCHEMA = "start long, doc_ids array<long>, lengths array<long>"
_BLOCKS_SCHEMA = f"{_DOCUMENTS_SCHEMA}, control binary, data binary"
_RANKS_SCHEMA = "rank long, token long, count long"

# For each control byte, a mask of which of the 16 bytes of its four integers are stored.
_STORED_BYTE_MASKS = np.array(
    [
        [byte % 4 <= control >> byte // 4 * 2 & 3 for byte in range(16)]
        for control in range(256)
    ]
)

# Limits memory use: each `tokenizers` result takes about 1 KB.
_INPUTS_PER_CALL = 4096


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str | Path, end_id: int = 0
) -> None:
    """Tokenize each text, append `end_id`, and write the ids to a new directory in `doc_id` order.

    `tokenizer_file` is a `tokenizers` JSON file and is read only on the driver. Special token
    strings are encoded as ordinary text, and null text is treated as empty. Every row is written:
    null ids sort first, and rows with the same id are ordered by text.
    """
    spark = docs.sparkSession
    ordered = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    tokenize = partial(_tokenize, Path(tokenizer_file).read_text("utf-8"), end_id)
    schema = f"{_DOCUMENTS_SCHEMA}, n_ids long, ids binary, token array<long>, count array<long>"
    # This setting is captured when the DataFrame is created, not when it is executed.
    with overridden(spark, SHUFFLE_CLEANUP_SETTINGS):
        blocks = map_texts(ordered, tokenize, schema).withColumn(
            "part", F.spark_partition_id()
        )
    with overridden(spark, SMALL_BATCHES):
        blocks = checkpoint(blocks)

    # Safe to collect: one row per vocabulary token and one count per partition.
    counts = blocks.select(F.inline(F.arrays_zip("token", "count")))
    ranks = counts.groupBy("token").agg(F.sum("count").alias("count")).toArrow()
    ranks = ranks.sort_by([("count", "descending"), ("token", "ascending")])
    ranks = ranks.add_column(0, "rank", pa.array(np.arange(len(ranks))))
    sizes = dict(blocks.groupBy("part").sum("n_ids").collect())
    part_starts = lengths_to_offsets(
        [sizes.get(part, 0) for part in range(max(sizes, default=0))]
    )

    spark.createDataFrame(ranks, _RANKS_SCHEMA).coalesce(1).write.parquet(
        f"{path}/ranks"
    )
    encode_blocks = partial(
        _encode_ranked_blocks, ranks["token"].to_numpy(), part_starts
    )
    encoded = map_batches(blocks.drop("token", "count"), encode_blocks, _BLOCKS_SCHEMA)
    with overridden(spark, SMALL_BATCHES):
        encoded.write.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(
            f"{path}/blocks", compression="none"
        )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start`, `n_tokens` and `ids` (little-endian uint32 bytes)."""
    ranks = (
        spark.read.schema(_RANKS_SCHEMA)
        .parquet(f"{path}/ranks")
        .toArrow()
        .sort_by("rank")
    )
    decode_blocks = partial(_decode_blocks, ranks["token"].to_numpy().astype("<u4"))
    blocks = spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{path}/blocks")
    return map_batches(
        blocks, decode_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )


def encode_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Encode 32-bit integers, zero-padded to a multiple of four, as control and data streams."""
    quads = np.pad(numbers.astype("<u4", copy=False), (0, -len(numbers) % 4)).reshape(
        -1, 4
    )
    len_codes = sum((quads >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = (
        len_codes[:, 0]
        | len_codes[:, 1] << 2
        | len_codes[:, 2] << 4
        | len_codes[:, 3] << 6
    )
    data = (
        quads.view(np.uint8)
        .ravel()
        .compress(_STORED_BYTE_MASKS.take(control, axis=0).ravel())
    )
    return control.tobytes(), data.tobytes()


def decode_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode the first `count` integers from Stream VByte control and data streams."""
    byte_mask = _STORED_BYTE_MASKS.take(np.frombuffer(control, np.uint8), axis=0)
    decoded_bytes = np.zeros(byte_mask.size, np.uint8)
    decoded_bytes[np.flatnonzero(byte_mask)] = np.frombuffer(data, np.uint8)
    return decoded_bytes.view("<u4")[:count]


def _tokenize(tokenizer_json: str, end_id: int, batches: Batches) -> Iterator[list]:
    """Yield one block per batch, with its token counts and `start` offset within the partition."""
    encode, start = _get_encoder(tokenizer_json), 0
    for batch in batches:
        ids, offsets = from_lists(encode(batch["text"]))
        ids = np.insert(ids, offsets[1:], end_id)
        counts = np.bincount(ids)
        tokens = np.flatnonzero(counts)
        doc_metadata = start, batch["doc_id"].to_pylist(), np.diff(offsets) + 1
        block = *doc_metadata, len(ids), compress_ids(ids), tokens, counts[tokens]
        yield [[value] for value in block]
        start += len(ids)


def _encode_ranked_blocks(
    tokens: np.ndarray, part_starts: np.ndarray, batches: Batches
) -> Iterator[tuple]:
    rank_by_token = np.zeros(tokens.max(initial=0) + 1, np.uint32)
    rank_by_token[tokens] = np.arange(len(tokens))
    for block in iter_rows(batches):
        control, data = encode_numbers(
            rank_by_token.take(decompress_ids(block["ids"][0].as_py()))
        )
        start = part_starts[block["part"].to_numpy()] + block["start"].to_numpy()
        yield start, block["doc_ids"], block["lengths"], [control], [data]


def _decode_blocks(tokens: np.ndarray, batches: Batches) -> Iterator[tuple]:
    for block in iter_rows(batches):
        start, control, data = (
            block[name][0].as_py() for name in ("start", "control", "data")
        )
        lengths = block["lengths"].flatten().to_numpy()
        offsets = lengths_to_offsets(lengths)
        ids = tokens.take(decode_numbers(control, data, offsets[-1]))
        ids_per_doc = [segment.tobytes() for segment in np.split(ids, offsets[1:-1])]
        yield block["doc_ids"].flatten(), start + offsets[:-1], lengths, ids_per_doc


@lru_cache(1)
def _get_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.ListArray]:
    """Return the encoder, created once per worker so that later tasks reuse its cache."""
    # A task has one core, but `tokenizers` would allocate a thread and its memory per host core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for batch in batched(texts, _INPUTS_PER_CALL)
            for encoding in tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        ]

    if _supports_chunked_encoding(json.loads(tokenizer_json)):
        return ChunkEncoder(encode)
    return lambda texts: to_id_lists(encode(texts.to_pylist()))


def _supports_chunked_encoding(tokenizer_config: dict) -> bool:
    """Check whether encoding a text chunk by chunk gives the same ids as encoding it whole."""
    pre_tokenizer = tokenizer_config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not tokenizer_config.get("normalizer")
        and all(token["special"] for token in tokenizer_config.get("added_tokens", []))
    )
