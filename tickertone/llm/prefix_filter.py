"""Prefix filtering for set similarity joins.

Each set has a `need`, its share of the required overlap. Two sets match if their overlap is at
least the sum of their shares. With elements ordered by ascending frequency, the rarest element
that matching sets share lies in a prefix of both, because all other shared elements follow it
(Chaudhuri et al., 2006; Xiao et al., 2008). Boilerplate is frequent, so it falls outside these
prefixes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Subtracted from every `need`, so that rounding never excludes a pair exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-4


def join_counts(df: DataFrame, counts: DataFrame, join_key: str) -> DataFrame:
    """Join an aggregate without sorting `df`, while allowing Spark to split skewed keys.

    Adaptive execution splits a skewed join only if both sides come straight from a shuffle.
    """
    return df.join(counts.hint("rebalance").hint("shuffle_hash"), join_key)


def meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, threshold_pct: int
) -> Column:
    """Check whether two sets sharing `overlap` elements meet the Jaccard similarity threshold."""
    return (
        overlap.cast("long") * (100 + threshold_pct)
        >= (size.cast("long") + other_size) * threshold_pct
    )


def required_overlap_share(size: Column, threshold_pct: int) -> Column:
    """Return one set's share of the overlap that `meets_jaccard_threshold` requires."""
    return size * (threshold_pct / (100 + threshold_pct)) - _ROUNDING_TOLERANCE


def shared_postings(sets: DataFrame) -> DataFrame:
    """Explode `elements` into postings, keeping each `element` that occurs in more than one set.

    The other columns are preserved and must uniquely identify a set. `room` is the length of the
    set's suffix starting at this element, in frequency order, and `tail` is that suffix's fingerprint.
    """
    set_cols = sets.drop("elements").columns
    postings = sets.select(*set_cols, F.explode("elements").alias("element"))
    shared_counts = postings.groupBy("element").count().filter("count > 1")
    frequency_window = Window.partitionBy(set_cols).orderBy(F.desc("count"), "element")
    running_window = frequency_window.rowsBetween(Window.unboundedPreceding, 0)
    return join_counts(postings, shared_counts, "element").select(
        *postings.columns,
        F.row_number().over(running_window).alias("room"),
        F.bit_xor("element").over(running_window).alias("tail"),
    )


def unresolved_postings(postings: DataFrame) -> DataFrame:
    """Return the postings that could still match sets in different components (`root` values).

    `outsider` flags postings outside their element's largest component. Every missing edge has a
    flagged endpoint, so members of the largest component are never compared with each other.
    """
    multi_component_elements = (
        postings.groupBy("element", "root")
        .agg(F.count("*").alias("members"), F.min("need").alias("least_need"))
        .groupBy("element")
        .agg(
            F.max(F.struct("members", "root"))["root"].alias("largest"),
            F.min("least_need").alias("least_need"),
            F.count("*").alias("components"),
        )
        .filter("components > 1")
    )
    return (
        join_counts(postings, multi_component_elements, "element")
        .filter("room >= need + least_need")
        .select(
            *postings.columns, (F.col("root") != F.col("largest")).alias("outsider")
        )
    )


def generate_candidate_pairs(postings: DataFrame) -> DataFrame:
    """Generate enough candidate pairs (`a`, `b`) from `unresolved_postings` to preserve connectivity.

    Sets with the same suffix at an element have the same overlap with any set for which that is the
    first shared element. The one with the smallest `need` therefore represents them all, however
    many variants of a text there are.
    """
    representatives = postings.groupBy("element", "tail", "room", "outsider").agg(
        F.min(F.struct("need", "id", "root")).alias("other")
    )
    targets = representatives.select(
        "element", "other", F.col("room").alias("other_room")
    )
    return (
        join_counts(postings.filter("outsider"), targets, "element")
        .filter("root != other.root AND least(room, other_room) >= need + other.need")
        .selectExpr("id AS a", "other.id AS b")
    )
