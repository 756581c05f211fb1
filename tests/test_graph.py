"""Tests comparing co-occurrence, connected components and PageRank with reference solutions."""

from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from tests.support import create_df, collect_sql_rows, values
from tickertone.operators.graph import (
    co_membership_edges,
    component_roots,
    weighted_pagerank,
)
from tickertone.queries import market


def solve_pagerank(edges: list[tuple]) -> dict:
    """Return each node's weighted degree and PageRank, solving the linear system directly."""
    nodes = sorted({node for a, b, _ in edges for node in (a, b)})
    index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[index[a], index[b]] = weights[index[b], index[a]] = weight
    strengths = weights.sum(axis=0)
    coefficients = np.eye(len(nodes)) - 0.85 * weights / strengths
    ranks = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    return {
        node: (strengths[i], pytest.approx(ranks[i], rel=1e-7))
        for node, i in index.items()
    }


def test_large_group_emits_each_pair_once(spark):
    rows = [("wide", n) for n in range(30)] + [("two", 1), ("two", 99), ("alone", 5)]
    pairs_df = co_membership_edges(
        create_df(spark, "post string, n int", rows), "post", "n", members_per_lane=4
    )
    expected = sorted([*combinations(range(30), 2), (1, 99)])
    assert values(pairs_df.selectExpr("a.n AS a", "b.n AS b")) == expected


def test_connected_components_handle_long_chains(spark):
    nodes = Random(5).sample(range(1000), 130)
    chain = nodes[:100]
    ring = nodes[100:110]
    star = nodes[110:]
    edges = [
        *pairwise(chain),
        *pairwise(ring + ring[:1]),
        *((star[0], n) for n in star[1:]),
    ]
    roots_df = component_roots(create_df(spark, "a int, b int", map(sorted, edges)))
    expected = [
        (n, min(comp)) for comp in (chain, ring, star) for n in comp if n != min(comp)
    ]
    assert values(roots_df) == sorted(expected)


def test_pagerank_converges_on_disconnected_star_and_path(spark):
    edges = [(0, leaf, leaf) for leaf in range(1, 9)] + [
        (n, n + 1, 1) for n in range(20, 40)
    ]
    ranks = weighted_pagerank(
        create_df(spark, "a int, b int, weight bigint", edges), 0.85, 1e-9
    )
    assert {row[0]: row[1:] for row in values(ranks)} == solve_pagerank(edges)


def test_ticker_centrality_matches_reference_pagerank(spark, data_dir):
    edges = [
        row[:3] for row in collect_sql_rows(data_dir, market.CO_MENTIONED_TICKERS_SQL)
    ]
    ranks = values(market.ticker_centrality(spark, data_dir))
    assert {row[0]: row[1:] for row in ranks} == solve_pagerank(edges)
