"""Tests for projection forest nearest-neighbour search against a brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import CONFLICTING_COLUMNS
from tests.support import create_df, values
from tickertone.llm.neighbours import ForestSearch
from tickertone.llm.projection_forest import ProjectionForest
from tickertone.llm.tables import TABLE_SCHEMAS


def create_embeddings_df(spark, rows):
    return create_df(spark, TABLE_SCHEMAS["embeddings"], rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit(0))
    )


def unit_vectors(n_vectors: int, cluster_spread: float) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 32))[rng.integers(40, size=n_vectors)]
    vectors = centres + cluster_spread * rng.normal(size=centres.shape)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("cluster_spread", [0.4, 50])
def test_high_recall_and_exact_scores_across_shards_and_blocks(spark, cluster_spread):
    vectors = unit_vectors(4000, cluster_spread)
    embeddings_df = create_embeddings_df(
        spark, enumerate((vectors * np.arange(1, 4001)[:, None]).tolist())
    )
    search = ForestSearch(vectors_per_shard=2000, queries_per_block=100)
    actual = values(
        search.nearest(embeddings_df.filter("vec_id % 20 = 0"), embeddings_df)
    )
    similarities = vectors @ vectors.T - 9 * np.eye(4000)
    true_neighbours = {
        (q, v) for q in range(0, 4000, 20) for v in np.argsort(-similarities[q])[:5]
    }
    assert [row[:2] for row in actual] == [
        (q, r) for q in range(0, 4000, 20) for r in range(1, 6)
    ]
    assert len(true_neighbours & {(q, v) for q, _, v, _ in actual}) >= 0.9 * len(
        true_neighbours
    )
    assert all(abs(score - similarities[q, v]) < 1e-12 for q, _, v, score in actual)


def test_clustered_vectors_yield_small_candidate_set():
    vectors = unit_vectors(4000, 0.4)
    forest = ProjectionForest(vectors, 16, 32, np.random.default_rng(0))
    n_leaves = forest.leaves_for_recall(0.96, 5, np.arange(100))
    assert len(forest.candidates(vectors[777], n_leaves, 6)) < 400


def test_breaks_ties_by_smallest_id_among_many_duplicates(spark):
    embeddings_df = create_embeddings_df(
        spark, [(n, [1.0, 2.0] if n else [-1.0, 0.0]) for n in range(3000)]
    )
    neighbours_df = ForestSearch(vectors_per_shard=1000).nearest(
        embeddings_df.filter("vec_id = 3"), embeddings_df
    )
    assert values(neighbours_df, "rank", "vec_id") == list(
        enumerate([1, 2, 4, 5, 6], 1)
    )


def test_ignores_invalid_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [1e300, 0.0]),
        (2, [0.0, 1e-300]),
    ]
    embeddings_df = create_embeddings_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 3), (None, [1.0, 0.0])]
    )
    actual = values(
        ForestSearch().nearest(
            embeddings_df.filter("vec_id NOT IN (1, 2)"), embeddings_df
        )
    )
    assert actual == [(0, 1, 1, 1.0), (0, 2, 2, 0.0)]
    assert (
        ForestSearch().nearest(embeddings_df, create_embeddings_df(spark, [])).collect()
        == []
    )
    assert (
        ForestSearch().nearest(create_embeddings_df(spark, []), embeddings_df).collect()
        == []
    )
