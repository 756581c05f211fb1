"""Graph algorithms on edge DataFrames: co-occurrence, connected components and PageRank."""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.operators.joins import join_aggregate
from tickertone.session import checkpoint

MEMBERS_PER_BUCKET = 64
STEPS_PER_CHECKPOINT = 8


def co_membership_edges(
    members: DataFrame,
    group_col: str,
    member_col: str,
    members_per_lane: int = MEMBERS_PER_BUCKET,
) -> DataFrame:
    """Return the member pairs within each group as structs `a` and `b`, smaller member first.

    `members` has one row per group and member, so none of the generated edges is redundant.
    Single-member groups are filtered out before the self-join, and large groups are split into
    buckets to spread them across tasks.
    """
    sized_members = (
        members.withColumn("_size", F.count("*").over(Window.partitionBy(group_col)))
        .filter(F.col("_size") > 1)
        .withColumn("_lanes", F.ceil(F.col("_size") / members_per_lane))
    )
    member_struct = F.struct(*members.drop(group_col).columns)
    member_bucket = F.pmod(F.xxhash64(member_col), "_lanes")
    all_buckets = F.explode(F.sequence(F.lit(0), F.col("_lanes") - 1))
    left = sized_members.select(
        group_col, member_bucket.alias("_lane"), member_struct.alias("a")
    )
    right = sized_members.select(
        group_col, all_buckets.alias("_lane"), member_struct.alias("b")
    )
    joined = left.join(right, [group_col, "_lane"])
    return joined.filter(F.col("a")[member_col] < F.col("b")[member_col]).select(
        "a", "b"
    )


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its connected component.

    Edges are undirected, with `a < b`. Root nodes are omitted from the result. Large-star and
    small-star steps alternate (Kiveris et al., 2014), so the number of iterations is logarithmic
    in the length of a chain.
    """
    edges = checkpoint(edges.select("a", "b").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.select(F.col("b").alias("node"), F.col("a").alias("root"))


def weighted_pagerank(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Compute `strength` and `rank` per `node` from undirected edges `a`, `b` with a `weight`.

    Iterates until the L1 change in ranks in one step is below `tolerance`. A random walk on an
    undirected graph has real eigenvalues, which allows Chebyshev acceleration (Golub and Varga,
    1961): at a damping factor of 0.85 it takes under a third of the steps of power iteration.
    """
    if not 0 <= damping < 1 or tolerance < 1e-13:
        raise ValueError(
            "damping lies from 0 to below 1, and tolerance is at least 1e-13"
        )
    arcs = checkpoint(
        edges.selectExpr("stack(2, a, b, b, a) AS (node, target)", "weight")
    )
    nodes = checkpoint(arcs.groupBy("node").agg(F.sum("weight").alias("strength")))
    uniform_rank = 1 / max(nodes.count(), 1)
    transitions = arcs.join(nodes, "node").selectExpr(
        "node", "target", "weight / strength AS share"
    )
    # Zero-weight self-loops give each node access to its last two ranks without an extra join.
    self_loops = nodes.selectExpr("node", "node AS target", "0D AS share")
    links = checkpoint(transitions.unionByName(self_loops))

    incoming_rank = F.sum(F.col("share") * F.col("rank"))
    is_self_loop = F.col("node") == F.col("target")
    current_rank = F.max(F.when(is_self_loop, F.col("rank")))
    previous_rank = F.max(F.when(is_self_loop, F.col("previous")))
    correction = (1 - damping) * uniform_rank + damping * incoming_rank - previous_rank

    ranks = nodes.select(
        "node", F.lit(uniform_rank).alias("rank"), F.lit(uniform_rank).alias("previous")
    )
    factors = _chebyshev_factors(damping)
    delta = float("inf")
    while delta >= tolerance:
        for factor in islice(factors, STEPS_PER_CHECKPOINT):
            ranks = (
                links.join(ranks.hint("shuffle_hash"), "node")
                .groupBy("target")
                .agg(previous_rank + factor * correction, current_rank)
                .toDF("node", "rank", "previous")
            )
        ranks = checkpoint(ranks)
        delta = ranks.selectExpr("sum(abs(rank - previous))").first()[0] or 0.0
    return nodes.join(ranks, "node").select("node", "strength", "rank")


def _chebyshev_factors(damping: float) -> Iterator[float]:
    yield 1.0
    factor = 2.0
    while True:
        factor = 1 / (1 - damping**2 * factor / 4)
        yield factor


def _smallest_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(F.col("b").alias(key_col)).agg(F.min("a").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to its smallest neighbour."""
    joined = join_aggregate(edges, _smallest_neighbours(edges, "a"), ["a"], "left")
    return joined.select(F.coalesce("smallest", "a").alias("a"), "b")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    joined = join_aggregate(edges, _smallest_neighbours(edges, "b"), ["b"])
    return joined.selectExpr("smallest AS a", "if(a = smallest, b, a) AS b").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.select(F.posexplode(F.array("a", "b")).alias("is_larger", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.expr("max(is_larger) = 1 AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
