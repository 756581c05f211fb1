"""A Bloom filter stored as a DataFrame, so that both building and probing are distributed.

Each ID sets a few bits of a single 64-bit word (a blocked Bloom filter; Putze, Sanders and
Singler, 2007). Building aggregates by word index, and probing joins on it.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS_SCHEMA = "word bigint, bits bigint"

# Allocating 16 bits per ID and setting 5 gives a false positive rate of about 0.5%.
IDS_PER_WORD = 4
BITS_PER_ID = 5


def words_needed(n_ids: int) -> int:
    """Return the filter size, in 64-bit words, for `n_ids` distinct IDs."""
    return n_ids // IDS_PER_WORD + 1


def build_filter(df: DataFrame, column: str, n_words: int) -> DataFrame:
    """Build a Bloom filter over the values of `column` and return its non-zero words."""
    grouped = df.groupBy(_word_index(column, n_words).alias("word"))
    return grouped.agg(F.bit_or(_bit_mask(column)).alias("bits"))


def with_membership(
    df: DataFrame, column: str, filter_df: DataFrame, n_words: int, output_col: str
) -> DataFrame:
    """Flag rows whose value might be in the filter. There are no false negatives."""
    # Testing one bit at a time short-circuits for most absent values, which avoids rehashing them.
    might_contain = reduce(
        and_, (F.getbit("bits", pos) == 1 for pos in _bit_positions(column))
    )
    return (
        df.withColumn("word", _word_index(column, n_words))
        .join(filter_df, "word", "left")
        .withColumn(output_col, F.coalesce(might_contain, F.lit(False)))
        .drop("word", "bits")
    )


def _word_index(column: str, n_words: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(n_words))


def _bit_positions(column: str) -> list[Column]:
    digest = F.xxhash64(F.lit("bits"), column)
    return [
        F.shiftright(digest, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_ID)
    ]


def _bit_mask(column: str) -> Column:
    mask = F.lit(0).cast("long")
    for pos in _bit_positions(column):
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), pos))
    return mask
