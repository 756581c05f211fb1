"""Assign records to shards with weighted rendezvous hashing, entirely in the JVM.

For each shard, the record's key is hashed to an exponentially distributed score whose rate is the
shard's weight, and the shard with the lowest score is chosen (Thaler and Ravishankar, 1998;
Schindelhauer and Schomaker, 2005). Shards therefore receive keys in proportion to their weights.
Adding, removing or reweighting a shard moves records only into or out of that shard.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.operators.ordering import with_row_index


def shard_for_key(key: Column, weights: Sequence[float]) -> Column:
    """Return the key's shard as an index into `weights`. A weight of 0 disables a shard.

    Keys are hashed as strings, so their data type may change. Null is a valid key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be above 0"
        )

    def select_shard(key_hash: Column) -> Column:
        def score_shard(weight: Column, shard: Column) -> Column:
            uniform = (
                F.shiftrightunsigned(F.xxhash64(key_hash, shard), 12) + 0.5
            ) / 2.0**52
            return F.try_divide(-F.log(uniform), weight)

        shard_scores = F.transform(
            F.lit([float(weight) for weight in weights]), score_shard
        )
        return _let(
            shard_scores,
            lambda scores: F.array_position(scores, F.array_min(scores)) - 1,
        )

    return _let(F.xxhash64(key.cast("string")), select_shard).cast("int")


def assign_shards(
    df: DataFrame, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Set the columns `shard` and `slot`, the zero-based row index within the shard in key order.

    Rows with the same key share a shard but get distinct slots; null keys sort first. Numbering
    does not require moving a whole shard into a single task.
    """
    sharded = df.select(
        F.struct("*").alias("row"),
        shard_for_key(F.col(key), weights).alias("shard"),
        F.col(key).alias("key"),
        F.monotonically_increasing_id().alias("arrival"),
    )
    sharded = with_row_index(sharded, ["shard", "key", "arrival"])
    offsets = sharded.groupBy("shard").agg(F.min("position").alias("start"))
    row = F.col("row").withField("shard", F.col("shard"))
    row = row.withField("slot", F.col("position") - F.col("start"))
    # The offsets have one row per shard, so they are small enough to broadcast.
    return (
        sharded.join(F.broadcast(offsets), "shard")
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(
    df: DataFrame, path: str, weights: Sequence[float], key: str = "doc_id"
) -> None:
    """Write Parquet partitions `shard=<n>`. Reading files in name order gives slot order."""
    sorted_df = assign_shards(df, weights, key).sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path)


def get_shard_moves(
    df: DataFrame,
    weights: Sequence[float],
    new_weights: Sequence[float],
    key: str = "doc_id",
) -> DataFrame:
    """Return the key, `shard` and `new_shard` of each row that `new_weights` would reassign."""
    before = shard_for_key(F.col(key), weights)
    after = shard_for_key(F.col(key), new_weights)
    return df.select(key, before.alias("shard"), after.alias("new_shard")).filter(
        before != after
    )


def _let(value: Column, body) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.transform(F.array(value), body)[0]
