"""Tokenize each distinct word once, for byte-level tokenizers that split by `SPLIT_PATTERN`."""

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickertone.llm.batches import (
    as_lists,
    as_strings,
    from_strings,
    lengths_to_offsets,
)
from tickertone.llm.words import Words

# The standard pre-tokenization pattern for byte-level BPE. Tokens never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_CACHE_BYTES = 32 << 20

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_NON_SPACE_LEAD = bytes(
    byte > 0x20 and byte not in _MULTIBYTE_SPACE_LEAD_BYTES for byte in range(256)
)

type EncodeChunks = Callable[[list[str]], Sequence[Sequence[int]]]


def _ascii_class(byte: int) -> int:
    """Return 1 for a letter or digit, 2 for a symbol, 3 for whitespace, and 0 otherwise."""
    if bytes([byte]).isspace():
        return 3
    return 1 if bytes([byte]).isalnum() else 2 if 0x20 < byte < 0x7F else 0


_ASCII_CLASSES = bytes(map(_ascii_class, range(256)))


def split_into_chunks(texts: pa.Array) -> Words:
    """Split texts at positions that are `SPLIT_PATTERN` match boundaries in any context.

    These occur where `_ascii_class` increases between two adjacent ASCII characters, and before
    the last space of a run.
    """
    data, offsets = from_strings(texts)
    content = data.tobytes()
    classes = np.frombuffer(content.translate(_ASCII_CLASSES), np.uint8)
    is_non_space_lead = np.frombuffer(content.translate(_IS_NON_SPACE_LEAD), bool)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (classes[1:] > classes[:-1]) & (classes[:-1] > 0)
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & is_non_space_lead[1:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words.of(as_strings(data, boundaries), np.searchsorted(boundaries, offsets))


def to_id_lists(encoded: Sequence[Sequence[int]]) -> pa.ListArray:
    ids = np.fromiter(chain.from_iterable(encoded), np.int32)
    return as_lists(ids, lengths_to_offsets(list(map(len, encoded))))


class ChunkEncoder:
    """Encodes texts chunk by chunk, with a size-bounded cache shared across batches."""

    def __init__(self, encode_chunks: EncodeChunks, max_bytes: int = MAX_CACHE_BYTES):
        self._encode_chunks = encode_chunks
        self._max_bytes = max_bytes
        self._memory = pa.array([], pa.string()), to_id_lists([])

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        chunks = split_into_chunks(texts)
        ids_per_chunk = self._ids_of(chunks.distinct).take(chunks.codes)
        return as_lists(
            ids_per_chunk.values, ids_per_chunk.offsets.to_numpy()[chunks.offsets]
        )

    def _ids_of(self, distinct_chunks: pa.StringArray) -> pa.ListArray:
        cached, ids = self._memory
        input_indices = pc.index_in(cached, distinct_chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = distinct_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached) + np.arange(len(misses))
        new_ids = to_id_lists(
            self._encode_chunks(misses.to_numpy(zero_copy_only=False).tolist())
        )
        cached = pa.concat_arrays([cached, misses])
        ids = pa.concat_arrays([ids, new_ids])
        result = ids.take(cache_indices)
        while len(cached) and cached.nbytes + ids.nbytes > self._max_bytes:
            # Frequent chunks tend to appear early, so evict the newer half of the cache.
            cached, ids = cached[: len(cached) // 2], ids[: len(cached) // 2]
        self._memory = cached, ids
        return result
