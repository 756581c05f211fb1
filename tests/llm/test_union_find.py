"""Tests for union-find against brute-force connected components."""

from random import Random

from tests.llm.corpus import brute_force_components
from tests.support import create_df, values
from tickertone.llm.union_find import union_find
from tickertone.staging import workspace


def test_root_is_smallest_node_for_chains_stars_and_incremental_edges(spark):
    chain = Random(1).sample(range(-20, 20), 40)
    initial_edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 160)),
        (900, 900),
    ]
    new_edges = [(130, chain[7]), (900, 901), (900, 901)]
    with workspace(spark, "test") as staging:
        roots_df = union_find(
            create_df(spark, "a long, b long", initial_edges), staging
        )
        actual = values(
            union_find(create_df(spark, "a long, b long", new_edges), staging, roots_df)
        )
    edges = {frozenset(edge) for edge in initial_edges + new_edges}
    expected = brute_force_components(
        set().union(*edges), lambda *pair: frozenset(pair) in edges
    )
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
