"""Vectorized word splitting and word n-gram hashing for batches of texts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickertone.llm.batches import (
    as_strings,
    from_strings,
    lengths_to_offsets,
    offsets_after_drop,
)

_SPACE_FOR_ASCII_SYMBOLS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)

# 2**64 divided by the golden ratio: an odd constant with well-distributed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, so per-word work runs once, on `distinct`."""

    distinct: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.StringArray, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, in text order."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        return hashes.take(self.codes)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, dropping empty strings."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = Words.of(word_lists.values, word_lists.offsets.to_numpy())
    is_empty = words.codes == pc.index(words.distinct, "").as_py()
    return Words(
        words.distinct,
        words.codes[~is_empty],
        offsets_after_drop(words.offsets, is_empty),
    )


def normalize_texts(texts: pa.Array) -> pa.StringArray:
    """Lowercase the texts and replace each symbol and punctuation mark with a space."""
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    data, offsets = from_strings(lowercased)
    normalized = data.tobytes().translate(_SPACE_FOR_ASCII_SYMBOLS)
    return as_strings(np.frombuffer(normalized, np.uint8), offsets)


def shingles(words: Words, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every shingle of `n_words` words, in order, and per-text offsets.

    A shorter text yields one shingle of all its words, and a text without words yields none.
    """
    word_hashes = words.hashes()
    lengths = np.diff(words.offsets)
    starts = words.offsets[:-1]
    hashes = np.zeros(len(word_hashes), np.uint64)
    full_text_hashes = np.zeros(len(lengths), np.uint64)
    for step in range(min(n_words, len(word_hashes))):
        hashes[: len(word_hashes) - step] += word_hashes[step:]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
        is_last_word = lengths == step + 1
        full_text_hashes[is_last_word] = hashes[starts[is_last_word]]
    is_short = (lengths > 0) & (lengths < n_words)
    hashes[starts[is_short]] = full_text_hashes[is_short]
    counts = np.maximum(lengths - n_words + 1, is_short)
    offsets = lengths_to_offsets(counts)
    return (
        hashes[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)],
        offsets,
    )


def shingle_sets(words: Words, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Like `shingles`, but sort and deduplicate each text's hashes."""
    hashes, offsets = shingles(words, n_words)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].view(np.int64).sort()
    is_duplicate = np.zeros(len(hashes) + 1, bool)
    is_duplicate[1:-1] = hashes[1:] == hashes[:-1]
    is_duplicate[offsets] = False
    return hashes[~is_duplicate[:-1]].view(np.int64), offsets_after_drop(
        offsets, is_duplicate
    )
