"""Interpolated modified Kneser-Ney models (Chen and Goodman, 1998), stored as a count table.

Multiple models share the table, identified by the integer `model`. It stores every n-gram with its
integer counts, which take far less space than probabilities, and n-grams are looked up by 64-bit
hash. The table is bucketed by shard, so no machine has to hold a full model, and scoring never
shuffles it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.batches import (
    Batches,
    cache_sized_slices,
    unique_with_inverse,
    iter_rows,
    map_batches,
    map_groups,
    run_offsets,
)
from tickertone.llm.packed_counts import (
    ENTRIES_SCHEMA,
    Columns,
    PackedCounts,
    partition_entries,
    partition_entry_rows,
    merge_shard_counts,
    hashes_of,
    lookup_counts,
    decode_shard_row,
    encode_shard_row,
    shard_table,
    get_shard_count,
)

# Discounts for counts of 1, 2 and 3+, used when a corpus is too small or uniform to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Discounts are estimated from the number of n-grams with each of these counts (counts of counts).
_SMALL_COUNTS = (1, 2, 3, 4)
_CONTEXT_WIDTH = 4


@dataclass(frozen=True)
class KneserNey(PackedCounts):
    """N-gram counts keyed by model and tokens, with one section of `entries` per n-gram length.

    An n-gram's first value is its count. Lower-order n-grams are also contexts, so they also store
    the total count of their continuations and how many of those have a count of 1, 2 and 3+.
    The empty n-gram's count is the vocabulary size, and its values end with the counts of counts
    for each length.
    """

    @classmethod
    def estimate(
        cls, occurrences: DataFrame, order: int, vocabulary_sizes: Sequence[int]
    ) -> "KneserNey":
        """Estimate models from the `model`, `token_columns` and `count` of highest-order n-grams.

        An n-gram's count may be split across multiple rows.
        """
        n_shards = get_shard_count(occurrences.sparkSession, occurrences.count())
        keys = "model", *token_columns(order)
        partitioned_counts = partition_entry_rows(
            occurrences, order, keys, ["count"], n_shards
        )
        return cls.from_dealt(partitioned_counts, order, vocabulary_sizes, n_shards)

    @classmethod
    def from_dealt(
        cls,
        partitioned_counts: DataFrame,
        order: int,
        vocabulary_sizes: Sequence[int],
        n_shards: int,
    ) -> "KneserNey":
        """Like `estimate`, but for counts already sharded with `partition_entries`."""
        spark = partitioned_counts.sparkSession
        sizes = np.array(vocabulary_sizes, np.int64)

        def merge_shard(rows: pa.Table) -> Iterator[list]:
            (model, *tokens), (count, *stats) = merge_shard_counts(rows)
            yield encode_shard_row(
                rows, [model, *tokens], [count if tokens else sizes[model], *stats]
            )

        def aggregate_counts(partial_counts: DataFrame) -> DataFrame:
            return map_groups(
                partial_counts.groupBy("shard"), merge_shard, ENTRIES_SCHEMA
            )

        to_lower_order = partial(_lower_order_ngrams, n_shards)
        to_zero_order = partial(_zero_order_ngrams, order, n_shards)
        with shard_table(spark, "ngrams", n_shards) as append:
            entries = append(aggregate_counts(partitioned_counts))
            for length in range(order, 1, -1):
                higher_order = entries.filter(F.col("section") == length)
                entries = append(
                    aggregate_counts(
                        map_batches(higher_order, to_lower_order, ENTRIES_SCHEMA)
                    )
                )
            entries = append(
                aggregate_counts(map_batches(entries, to_zero_order, ENTRIES_SCHEMA))
            )
        return cls(entries, n_shards, _section_widths(order))


def token_columns(order: int) -> list[str]:
    return [f"token_{position}" for position in range(order)]


def lookup_hashes(model: int, ngrams: Columns) -> Iterator[np.ndarray]:
    """Yield the hashes that `surprisals` looks up in each section.

    `ngrams` has one array per token column.
    """
    for length in range(len(ngrams) + 1):
        hashes = np.sort(_hash_ngrams(model, ngrams, length)[0])
        yield hashes[run_offsets(hashes)[:-1]]


def surprisals(
    model: int, ngrams: Columns, entries: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return each last token's negative log probability in nats, with full counts and held out.

    `entries` holds either the whole model or its lookup results for `lookup_hashes`.
    """
    order, n_ngrams = len(ngrams), len(ngrams[0])

    def lookup_section(length: int) -> tuple[np.ndarray, Columns, np.ndarray]:
        hashes, context_indices = _hash_ngrams(model, ngrams, length)
        unique_hashes, inverse = unique_with_inverse(hashes)
        count, *stats = lookup_counts(
            entries, length, _section_widths(order)[length], unique_hashes
        )
        return (
            count.take(inverse[: len(context_indices)]),
            stats,
            inverse.take(context_indices),
        )

    (vocabulary_size,), context_stats, context_indices = lookup_section(0)
    stats_by_order = []
    for length, counts_of_counts in enumerate(
        np.reshape(context_stats[_CONTEXT_WIDTH:], (order, -1)).tolist(), 1
    ):
        discounts = np.array([0, *_discounts(counts_of_counts)])
        total = context_stats[0].take(context_indices)
        backoff_mass = sum(discounts[k] * context_stats[k] for k in (1, 2, 3)).take(
            context_indices
        )
        count, context_stats, context_indices = lookup_section(length)
        stats_by_order.append(
            (discounts, np.broadcast_arrays(count, backoff_mass, total))
        )
    nats, held_out_nats = np.empty((2, n_ngrams))
    for chunk in cache_sized_slices(n_ngrams):
        chunk_stats = [
            (discounts, *(x[chunk] for x in columns))
            for discounts, columns in stats_by_order
        ]
        nats[chunk], held_out_nats[chunk] = _surprisals_from_counts(
            int(vocabulary_size), chunk_stats
        )
    return nats, held_out_nats


def _surprisals_from_counts(
    vocabulary_size: int, stats_by_order: Sequence[Columns]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute surprisals from each order's discounts, counts, backoff mass and context totals."""
    order = len(stats_by_order)
    nats = np.zeros(len(stats_by_order[0][1]))
    prob = np.full(len(nats), 1 / vocabulary_size)
    levels = []
    for length, (discounts, count, backoff_mass, total) in enumerate(stats_by_order, 1):
        count, total = count.astype(np.int64), total.astype(np.float64)
        levels.append((discounts, (count, backoff_mass, total, prob)))
        prob = _interpolate(
            count - discounts.take(count, mode="clip"), backoff_mass, total, prob
        )
        nats += _to_nats(
            _interpolate(
                0, backoff_mass, total, 1 / vocabulary_size if length == 1 else 1
            )
        )
        seen = np.flatnonzero(count > 0)
        nats[seen] = _to_nats(prob[seen])
    held_out_prob = 1 / vocabulary_size
    for length, (discounts, columns) in enumerate(levels, 1):
        count, backoff_mass, total, lower_order_prob = (
            column[seen] for column in columns
        )
        remaining_count = (count - 1) * (length < order)
        discount, remaining_discount = (
            discounts.take(n, mode="clip") for n in (count, remaining_count)
        )
        # The lower-order continuation count decreases only if this n-gram's count drops to zero.
        lower_order_prob = np.where(
            remaining_count == 0, held_out_prob, lower_order_prob
        )
        backoff_mass += remaining_discount - discount
        held_out_prob = _interpolate(
            remaining_count - remaining_discount,
            backoff_mass,
            total - count + remaining_count,
            lower_order_prob,
        )
    held_out_nats = nats.copy()
    held_out_nats[seen] = _to_nats(held_out_prob)
    return nats, held_out_nats


def _section_widths(order: int) -> tuple[int, ...]:
    lower_order_width = 1 + _CONTEXT_WIDTH
    return (
        lower_order_width + order * len(_SMALL_COUNTS),
        *[lower_order_width] * (order - 1),
        1,
    )


def _hash_ngrams(
    model: int, ngrams: Columns, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each n-gram's last `length` tokens, followed by any extra contexts of that length.

    Also return the index of each last token's context in those hashes. A context is usually the
    suffix of the previous n-gram.
    """
    start = len(ngrams) - length
    models = np.array([model], np.int64)
    suffix_hashes = hashes_of([models, *ngrams[start:]])
    context_indices = np.arange(-1, len(suffix_hashes) - 1)
    if not start:
        return suffix_hashes, context_indices
    needs_extra_hash = context_indices < 0
    for context_column, suffix_column in zip(ngrams[start - 1 :], ngrams[start:]):
        needs_extra_hash[1:] |= context_column[1:] != suffix_column[:-1]
    extra_indices = np.flatnonzero(needs_extra_hash)
    context_indices[extra_indices] = len(suffix_hashes) + np.arange(len(extra_indices))
    context_hashes = hashes_of(
        [models, *(column[extra_indices] for column in ngrams[start - 1 : -1])]
    )
    return np.concatenate([suffix_hashes, context_hashes]), context_indices


def _interpolate(
    discounted_count: np.ndarray | float,
    backoff_mass: np.ndarray,
    total: np.ndarray,
    lower_order_prob: np.ndarray | float,
) -> np.ndarray:
    """Interpolate with the lower-order probability, backing off fully for unseen contexts."""
    unseen = total == 0
    return (discounted_count + (backoff_mass + unseen) * lower_order_prob) / (
        total + unseen
    )


def _to_nats(probs: np.ndarray) -> np.ndarray:
    return -np.log(probs).astype(np.float32)


def _discounts(counts_of_counts: Sequence[int]) -> Sequence[float]:
    """Estimate the three discounts from the counts of counts."""
    n = dict(zip(_SMALL_COUNTS, counts_of_counts))
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    base = n[1] / (n[1] + 2 * n[2])
    estimates = [k - (k + 1) * base * (n[k + 1] / n[k]) for k in (1, 2, 3)]
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _context_contributions(count: np.ndarray) -> list[np.ndarray]:
    """Return each n-gram's contribution to its context's statistics."""
    return [np.zeros(len(count), bool), count, count == 1, count == 2, count > 2]


def _lower_order_ngrams(n_shards: int, batches: Batches) -> Iterator[list]:
    for row in iter_rows(batches):
        (model, *tokens), value_columns = decode_shard_row(row)
        count = next(value_columns)
        # An n-gram with a zero count was seen only as a context.
        model, *tokens, count = (
            column[count > 0] for column in (model, *tokens, count)
        )
        length = len(tokens) - 1
        yield partition_entries(
            length, [model, *tokens[:-1]], _context_contributions(count), n_shards
        )
        # Continuation count: a lower-order n-gram counts once per distinct preceding token.
        increments = [
            np.ones(len(count), bool),
            *np.zeros((_CONTEXT_WIDTH, len(count)), bool),
        ]
        yield partition_entries(length, [model, *tokens[1:]], increments, n_shards)


def _zero_order_ngrams(order: int, n_shards: int, batches: Batches) -> Iterator[list]:
    for row in iter_rows(batches):
        (model, *tokens), value_columns = decode_shard_row(row)
        count, models = next(value_columns), np.flatnonzero(np.bincount(model))
        stats = np.zeros((_section_widths(order)[0], len(models)), np.int64)
        offset = 1 + _CONTEXT_WIDTH + (len(tokens) - 1) * len(_SMALL_COUNTS)
        count_masks = enumerate((count == k for k in _SMALL_COUNTS), offset)
        for index, column in (
            *count_masks,
            *enumerate(_context_contributions(count) if len(tokens) == 1 else []),
        ):
            stats[index] = np.bincount(model, column)[models]
        yield partition_entries(0, [models], stats, n_shards)
