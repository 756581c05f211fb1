"""Joins for large tables: size-checked broadcasts and skew-aware shuffle joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.operators import bloom
from tickertone.session import checkpoint

# Broadcast tables contain only keys and a few numeric columns, so this is tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

# Caps the Bloom filter at 16 MB, enough for eight million keys. False positives rise beyond that.
MAX_FILTER_WORDS = 1 << 21

# One salt per bit of a long.
_N_SALTS = 64


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if `n_rows` is within the limit; otherwise return `df` unchanged."""
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table that is derived from large tables but usually small, e.g. a row per ticker.

    The planner would overestimate its size and shuffle `df`, so it is materialized and counted
    first. Falls back to a salted join if it is too large to broadcast.
    """
    lookup_df = checkpoint(lookup_df)
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), list(key), how)
    row_struct = F.struct(*df.columns)
    salts_df = df.groupBy(*key).agg(F.bit_or(salt_bit(row_struct)).alias("salts"))
    return join_salted_aggregate(
        df, lookup_df.join(salts_df, list(key)), key, row_struct, how
    )


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join an aggregate so that adaptive query execution (AQE) can split skewed keys in `df`.

    AQE splits a skewed join only if both sides come directly from a shuffle. An aggregate is
    already partitioned by its key and would not be shuffled again, so it is rebalanced first.
    """
    return df.join(agg_df.hint("rebalance"), list(key), how)


def salt_bit(row_id: Column | str) -> Column:
    """Return a bitmask with only the bit for the row's salt set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), _salt(row_id))


def join_salted_aggregate(
    df: DataFrame,
    agg_df: DataFrame,
    key: Sequence[str],
    row_id: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join each row to its group's aggregate, salting the join to spread hot keys across tasks.

    `agg_df` must have a `salts` column: the `bit_or` of `salt_bit(row_id)` over the group. Each
    aggregate row is replicated only for the salts that occur, so small groups add no overhead.
    """
    replicated_df = (
        agg_df.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(_N_SALTS - 1))))
        .filter(F.getbit("salts", "_salt") == 1)
        .drop("salts")
    )
    return (
        df.withColumn("_salt", _salt(row_id))
        .join(replicated_df, [*key, "_salt"], how)
        .drop("_salt")
    )


def prefilter_history(history: DataFrame, load: DataFrame, key: str) -> DataFrame:
    """Filter `history` to rows whose `key` might be in `load`, without dropping any true match.

    This keeps an incremental load's shuffle from growing with the history. The load's key range is
    pushed down to the `history` scan, and a Bloom filter of its keys prunes the rows that are read.
    """
    keys_df = load.select(F.col(key).cast(history.schema[key].dataType))
    n_keys, min_key, max_key = keys_df.agg(
        F.approx_count_distinct(key), F.min(key), F.max(key)
    ).first()
    in_range_df = history.filter(F.col(key).between(F.lit(min_key), F.lit(max_key)))
    return (
        with_key_membership(in_range_df, keys_df, key, n_keys, "_wanted")
        .filter("_wanted")
        .drop("_wanted")
    )


def with_key_membership(
    df: DataFrame, keys_df: DataFrame, key: str, n_keys: int, name: str
) -> DataFrame:
    """Flag rows whose `key` might be in `keys_df`. There are no false negatives.

    Uses a broadcast Bloom filter sized for `n_keys` distinct keys.
    """
    n_words = min(bloom.words_needed(n_keys), MAX_FILTER_WORDS)
    filter_df = F.broadcast(bloom.build_filter(keys_df, key, n_words))
    return bloom.with_membership(df, key, filter_df, n_words, name)


def _salt(row_id: Column | str) -> Column:
    # Avoid pmod: it is nullable, and the null check would prevent exchange reuse between the sides.
    return F.xxhash64(row_id).bitwiseAND(_N_SALTS - 1).cast("int")
