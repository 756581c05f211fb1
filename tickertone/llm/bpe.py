"""Byte-level BPE as a monoid: encodings of adjacent spans are merged by tree reduction.

A token sequence is the encoding of its bytes if and only if every adjacent pair, encoded on its
own, yields the same pair (Berglund and van der Merwe, 2023). Two encodings can therefore be merged
by re-encoding a window around their boundary. Once the window's outermost tokens are unchanged,
every pair outside it remains valid and the result is final.
"""

import base64
import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.batches import (
    Batches,
    as_lists,
    from_lists,
    map_batches,
    map_texts,
    lengths_to_offsets,
    parent_indices,
)
from tickertone.llm.chunks import SPLIT_PATTERN, ChunkEncoder
from tickertone.llm.tables import select_texts

_LEAF_BYTES = 6
_DECODE_FAN_IN = 64
_MAX_CACHED_WINDOWS = 1 << 17
_MAX_CACHED_WINDOW_BYTES = 24

type Tokens = tuple[int, ...]


@dataclass(frozen=True)
class BytePairCodec:
    """Encodes and decodes documents using a rank file with one base64 token and rank per line.

    There are no special tokens. Each input row produces one output row, regardless of its id.
    Null texts and null id lists are treated as empty.
    """

    rank_file: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str | Path) -> "BytePairCodec":
        """Read a local rank file. Its contents are serialized to the executors with each task."""
        return cls(Path(path).read_bytes())

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return each `doc_id` with its token `ids`."""
        return map_texts(
            select_texts(docs), self._encode, "doc_id long, ids array<int>"
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Return each `doc_id` with its `decoded` bytes. An unknown token id fails the job."""

        def decode_batches(batches: Batches) -> Iterator[tuple]:
            vocab = _get_vocabulary(self.rank_file)
            return ((batch["doc_id"], vocab.decode(batch["ids"])) for batch in batches)

        rows = encoded.select(F.col("doc_id").cast("long"), "ids")
        return map_batches(rows, decode_batches, "doc_id long, decoded binary")

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in a single pass, returning `doc_id`, `ids` and `decoded`."""

        def run(batches: Batches) -> Iterator[tuple]:
            vocab = _get_vocabulary(self.rank_file)
            return (
                (doc_ids, ids, vocab.decode(ids))
                for doc_ids, ids in self._encode(batches)
            )

        return map_texts(
            select_texts(docs), run, "doc_id long, ids array<int>, decoded binary"
        )

    def _encode(self, batches: Batches) -> Iterator[tuple[pa.Array, pa.ListArray]]:
        vocab = _get_vocabulary(self.rank_file)
        return ((batch["doc_id"], vocab.encode(batch["text"])) for batch in batches)


class Vocabulary:
    """Encodes and decodes within a task, using tree reductions over a token rank table."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._spellings: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token_bytes, rank in ranks.items():
            self._spellings[rank] = token_bytes
        self._table = pa.array(self._spellings, pa.binary())
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._remembered = lru_cache(_MAX_CACHED_WINDOWS)(self._merge_by_rank)
        self.encode = ChunkEncoder(lambda chunks: list(map(self._encode_chunk, chunks)))

    def reduce(self, data: bytes) -> Tokens:
        """Recursively encode both halves of `data` and merge the results."""
        if len(data) <= _LEAF_BYTES:
            return self._remembered(data)
        middle = len(data) // 2
        return self.join(self.reduce(data[:middle]), self.reduce(data[middle:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Merge two adjacent encodings by re-encoding a window around their boundary.

        The window doubles on a side whenever that side's outermost token changes.
        """
        n_left = n_right = 1
        while True:
            window = left[-n_left:] + right[:n_right]
            data = b"".join([self._spellings[token] for token in window])
            is_cacheable = len(data) <= _MAX_CACHED_WINDOW_BYTES
            reencoded = (
                self._remembered(data) if is_cacheable else self._merge_by_rank(data)
            )
            if n_left < len(left) and reencoded[0] != window[0]:
                n_left *= 2
            elif n_right < len(right) and reencoded[-1] != window[-1]:
                n_right *= 2
            else:
                return left[:-n_left] + reencoded + right[n_right:]

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Look up each token's bytes and concatenate them per list by tree reduction."""
        tokens, offsets = from_lists(ids)
        parts = self._table.take(tokens)
        if parts.null_count:
            raise ValueError("an id is not in the vocabulary")
        while (np.diff(offsets) > _DECODE_FAN_IN).any():
            next_offsets = lengths_to_offsets(-(-np.diff(offsets) // _DECODE_FAN_IN))
            rows = parent_indices(next_offsets)
            starts = (
                offsets[rows]
                + (np.arange(len(rows)) - next_offsets[rows]) * _DECODE_FAN_IN
            )
            parts = pc.binary_join(as_lists(parts, np.append(starts, len(parts))), b"")
            offsets = next_offsets
        return pc.binary_join(as_lists(parts, offsets), b"")

    def _encode_chunk(self, chunk: str) -> list[int]:
        ids = []
        for piece in map(str.encode, self._split(chunk)):
            ids += (self._ranks[piece],) if piece in self._ranks else self.reduce(piece)
        return ids

    def _merge_by_rank(self, data: bytes) -> Tokens:
        """Apply standard BPE to a leaf or window: merge the lowest-rank pair, leftmost first."""
        ranks, size = self._ranks, len(data)
        end_by_start = {start: start + 1 for start in range(size)}
        start_by_end = {start + 1: start for start in range(size)}
        merge_heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int | None, end: int | None) -> None:
            if start is not None and end is not None and data[start:end] in ranks:
                heapq.heappush(merge_heap, (ranks[data[start:end]], start, end))

        for start in range(size - 1):
            push_candidate(start, start + 2)
        while merge_heap:
            _, start, end = heapq.heappop(merge_heap)
            middle = end_by_start.get(start)
            if end_by_start.get(middle) == end:
                del end_by_start[middle], start_by_end[middle]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start_by_end.get(start), end)
                push_candidate(start, end_by_start.get(end))
        return tuple([ranks[data[start:end]] for start, end in end_by_start.items()])


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    entries = (line.split() for line in rank_file.splitlines() if line)
    return {base64.b64decode(token_b64): int(rank) for token_b64, rank in entries}


@lru_cache(1)
def _get_vocabulary(rank_file: bytes) -> Vocabulary:
    """Return one vocabulary per worker, so later tasks reuse its encoding caches."""
    return Vocabulary(parse_ranks(rank_file))
