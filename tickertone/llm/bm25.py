"""A BM25 inverted index, searched with block-max WAND (Ding and Suel, 2011).

Term weights are normalized to sum to 1 per entry. A score is therefore the IDF-weighted fraction
of the entry that a query matches, so a single threshold works for entries of any length.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from operator import attrgetter

import numpy as np

from tickertone.llm.batches import (
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    segment_sums,
)

K1 = 1.2
B = 0.75
POSTINGS_PER_BLOCK = 32


class Bm25Index:
    """An inverted index built from parallel arrays of 64-bit term hashes and entry ids."""

    def __init__(
        self, hashes: np.ndarray, entries: np.ndarray, block: int = POSTINGS_PER_BLOCK
    ):
        self.hashes, terms = np.unique(hashes, return_inverse=True)
        lengths = np.bincount(entries)
        postings, term_freq = np.unique(
            terms * len(lengths) + entries, return_counts=True
        )
        terms, self.entries = np.divmod(postings, len(lengths))
        self.offsets = run_offsets(terms)

        doc_freq = np.diff(self.offsets)
        idf = np.log1p((len(lengths) - doc_freq + 0.5) / (doc_freq + 0.5))[terms]
        length_norm = K1 * (1 - B + B * lengths / lengths.mean())[self.entries]
        weights = idf * term_freq * (K1 + 1) / (term_freq + length_norm)
        self.weights = weights / np.bincount(self.entries, weights)[self.entries]
        self.term_max = np.maximum.reduceat(self.weights, self.offsets[:-1])

        self.block = block
        self.first_block = lengths_to_offsets(-(-doc_freq // block))
        is_block_start = (np.arange(len(terms)) - self.offsets[terms]) % block == 0
        self.block_max = np.maximum.reduceat(
            self.weights, np.flatnonzero(is_block_start)
        )

        self._sieve_shift = np.uint64(64 - (16 * len(self.hashes)).bit_length())
        self._sieve = np.zeros(1 << 64 - int(self._sieve_shift), bool)
        self._sieve[self.hashes >> self._sieve_shift] = True

    def find_terms(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and term ids of the hashes found in the index."""
        positions = np.flatnonzero(
            self._sieve.take((hashes >> self._sieve_shift).view(np.int64))
        )
        terms = self.hashes.searchsorted(hashes[positions])
        is_indexed = self.hashes.take(terms, mode="clip") == hashes[positions]
        return positions[is_indexed], terms[is_indexed]

    def search_all(
        self, terms: np.ndarray, offsets: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query, entry, score) for every hit at or above its query's threshold.

        Each query is a list of distinct terms. The first WAND step, which prunes queries with no
        pivot, is vectorized across all queries.
        """
        has_pivot = (
            segment_sums(self.term_max[terms], offsets, np.float64) >= thresholds
        )
        for query in np.flatnonzero(has_pivot).tolist():
            query_terms = terms[offsets[query] : offsets[query + 1]].tolist()
            yield from (
                (query, *hit)
                for hit in self.search(query_terms, thresholds.item(query))
            )

    def search(
        self, terms: Iterable[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield (entry, score) for every entry that scores at least `threshold`."""
        cursors = [_PostingsCursor(self, term) for term in terms]
        while (pivot := _find_pivot(cursors, threshold)) < math.inf:
            leading = [cursor for cursor in cursors if cursor.entry <= pivot]
            block_ends, block_maxima = zip(
                *(cursor.block_at(pivot) for cursor in leading)
            )
            if sum(block_maxima) < threshold:
                entries_after_pivot = (
                    cursor.entry for cursor in cursors[len(leading) :]
                )
                target = min(min(block_ends), next(entries_after_pivot, math.inf))
            elif leading[0].entry < pivot:
                target = pivot
            else:
                target = pivot + 1
                if (score := sum(cursor.weight for cursor in leading)) >= threshold:
                    yield pivot, score
            for cursor in leading:
                cursor.advance(target)


def split_evenly(offsets: np.ndarray, max_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Split each list into the fewest near-equal parts of at most `max_length` elements.

    Return the part index of each element and the list index of each part.
    """
    lengths = np.diff(offsets)
    parents = parent_indices(offsets)
    n_parts = -(-lengths // max_length)
    part_offsets = lengths_to_offsets(n_parts)
    local_part = (
        (np.arange(len(parents)) - offsets[parents])
        * n_parts[parents]
        // lengths[parents]
    )
    return part_offsets[parents] + local_part, parent_indices(part_offsets)


class _PostingsCursor:
    """A cursor over one term's postings list. Once exhausted, `entry` is infinity."""

    def __init__(self, index: Bm25Index, term: int):
        self._index = index
        self._first_block = index.first_block.item(term)
        self._start = self._place = index.offsets.item(term)
        self._end = index.offsets.item(term + 1)
        self.bound = index.term_max.item(term)
        self.entry = index.entries.item(self._place)

    @property
    def weight(self) -> float:
        return self._index.weights.item(self._place)

    def advance(self, target: float) -> None:
        self._place = self._seek(target)
        self.entry = (
            self._index.entries.item(self._place)
            if self._place < self._end
            else math.inf
        )

    def block_at(self, entry: int) -> tuple[float, float]:
        """Return the exclusive end entry and max weight of the block that would contain `entry`."""
        index, position = self._index, self._seek(entry)
        if position == self._end:
            return math.inf, 0.0
        block = (position - self._start) // index.block
        last = min(self._start + (block + 1) * index.block, self._end) - 1
        return index.entries.item(last) + 1, index.block_max.item(
            self._first_block + block
        )

    def _seek(self, target: float) -> int:
        if self.entry >= target:
            return self._place
        return bisect_left(self._index.entries, target, self._place + 1, self._end)


def _find_pivot(cursors: list[_PostingsCursor], threshold: float) -> float:
    """Sort the cursors in place and return the WAND pivot, or infinity if there is none.

    The pivot is the first entry at which the cumulative score upper bound reaches `threshold`.
    """
    cursors.sort(key=attrgetter("entry"))
    upper_bound = 0.0
    for cursor in cursors:
        upper_bound += cursor.bound
        if upper_bound >= threshold:
            return cursor.entry
    return math.inf
