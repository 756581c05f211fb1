"""Build and analyze the ticker co-mention graph. Every function expects valid signals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.operators.graph import (
    co_membership_edges,
    component_roots,
    weighted_pagerank,
)
from tickertone.operators.joins import join_aggregate
from tickertone.session import checkpoint


def co_mentions(signals: DataFrame) -> DataFrame:
    """For each ticker pair, count the posts that score both and those with opposing sentiment."""
    post_scores = signals.groupBy("post_no", "ticker").agg(
        F.max_by("score", "signal_id").alias("score")
    )
    return (
        co_membership_edges(post_scores, "post_no", "ticker")
        .groupBy(
            F.col("a.ticker").alias("ticker_a"), F.col("b.ticker").alias("ticker_b")
        )
        .agg(
            F.count("*").alias("n_posts"),
            F.count_if(F.col("a.score") * F.col("b.score") < 0).alias("n_opposed"),
            F.avg("a.score").alias("mean_score_a"),
            F.avg("b.score").alias("mean_score_b"),
        )
    )


def centrality(
    signals: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each co-mentioned ticker's PageRank, weighting edges by shared post count."""
    ranks = weighted_pagerank(_co_mention_edges(signals), damping, tolerance)
    return ranks.toDF("ticker", "strength", "centrality")


def peer_groups(
    signals: DataFrame, min_posts: int = 2, overlap_divisor: int = 10
) -> DataFrame:
    """Assign every ticker to its connected component in the co-mention graph.

    Two tickers have an edge if they share at least `min_posts` posts, and these make up at least
    1 / `overlap_divisor` of the less mentioned ticker's posts.
    """
    tickers = checkpoint(
        signals.groupBy("ticker").agg(F.count_distinct("post_no").alias("posts"))
    )
    n_shared_posts = F.col("weight")
    edges = checkpoint(
        _co_mention_edges(signals)
        .filter(n_shared_posts >= min_posts)
        .join(tickers.toDF("a", "posts_a"), "a")
        .join(tickers.toDF("b", "posts_b"), "b")
        .filter(n_shared_posts * overlap_divisor >= F.least("posts_a", "posts_b"))
        .select("a", "b")
    )
    degrees = (
        edges.select(F.explode(F.array("a", "b")).alias("ticker"))
        .groupBy("ticker")
        .count()
    )
    members = tickers.join(
        component_roots(edges).toDF("ticker", "root"), "ticker", "left"
    ).select("ticker", F.coalesce("root", "ticker").alias("peer_group"))
    group_sizes = members.groupBy("peer_group").agg(F.count("*").alias("group_size"))
    return (
        join_aggregate(members, group_sizes, ["peer_group"])
        .join(degrees, "ticker", "left")
        .selectExpr(
            "ticker", "peer_group", "group_size", "coalesce(count, 0) AS n_links"
        )
    )


def _co_mention_edges(signals: DataFrame) -> DataFrame:
    return co_mentions(signals).selectExpr(
        "ticker_a AS a", "ticker_b AS b", "n_posts AS weight"
    )
