"""Approximate nearest neighbours by cosine similarity, using sharded random-projection forests."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickertone.llm.batches import run_offsets
from tickertone.llm.projection_forest import ProjectionForest
from tickertone.session import ship_package

_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Well above the floating-point difference between two ways of computing a cosine similarity.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ForestSearch:
    """Finds the `k` nearest vectors for each query. Both inputs have `vec_id` and `embedding`.

    Vectors are hash-partitioned by id into shards, and queries into blocks. Each task builds the
    forest for one shard, finds the nearest leaves for each query in one block, and ranks their
    points exactly.

    The number of leaves to search is tuned per shard, so that `n_probes` of its own vectors reach
    `recall` against brute force. Clustered data needs few leaves, and unclustered data needs many.

    A query never matches its own id or a vector of a different dimension. A row is ignored if its
    id is null, or its vector is null, zero, or has a null or non-finite component. Rows with the
    same id and dimension are deduplicated, keeping the lexicographically smallest vector.
    """

    k: int = 5
    recall: float = 0.96
    n_trees: int = 16
    leaf_size: int = 32
    n_probes: int = 100
    vectors_per_shard: int = 16_384
    queries_per_block: int = 16_384
    seed: int = 0

    def nearest(self, queries: DataFrame, vectors: DataFrame) -> DataFrame:
        """Return `query_id`, one-based `rank`, `vec_id` and the exact `score` of each neighbour.

        Ties are broken by the smaller id.
        """
        ship_package(vectors.sparkSession)
        queries = _get_valid_vectors(queries)
        vectors = _get_valid_vectors(vectors)
        n_blocks = math.ceil(queries.count() / self.queries_per_block) or 1
        n_shards = math.ceil(vectors.count() / self.vectors_per_shard) or 1
        queries = queries.withColumns(
            {
                "shard": _explode_partition_ids(n_shards),
                "block": _hash_partition_id(n_blocks),
            }
        )
        vectors = vectors.withColumns(
            {
                "shard": _hash_partition_id(n_shards),
                "block": _explode_partition_ids(n_blocks),
            }
        )
        group_keys = "length", "shard", "block"
        candidates = (
            queries.groupBy(*group_keys)
            .cogroup(vectors.groupBy(*group_keys))
            .applyInArrow(
                lambda block, shard: self._search(block, shard),
                from_arrow_schema(_NEIGHBOURS_SCHEMA),
            )
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window).alias("rank")
        ranked = candidates.select("query_id", rank, "vec_id", "score")
        return ranked.where(F.col("rank") <= self.k)

    def _search(self, block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return _NEIGHBOURS_SCHEMA.empty_table()
        queries = _DistinctVectors(block)
        points = _DistinctVectors(shard)
        rng = np.random.default_rng(self.seed)
        forest = ProjectionForest(
            points.units, self.n_trees, max(self.leaf_size, 2), rng
        )
        probes = rng.permutation(len(points.units))[: self.n_probes]
        n_leaves = forest.leaves_for_recall(self.recall, self.k, probes)
        rows = []
        for vector, unit_vector, query_ids in zip(
            queries.vectors, queries.units, queries.ids
        ):
            candidates = forest.candidates(unit_vector, n_leaves, self.k + 1)
            top_hits = points.best_of(candidates, vector, self.k + 1)
            for query_id in query_ids.tolist():
                rows += [(query_id, *hit) for hit in top_hits if hit[0] != query_id][
                    : self.k
                ]
        return (
            pa.table(list(map(list, zip(*rows))), _NEIGHBOURS_SCHEMA)
            if rows
            else _NEIGHBOURS_SCHEMA.empty_table()
        )


class _DistinctVectors:
    """The distinct vectors of a table, each with its ids in ascending order."""

    def __init__(self, table: pa.Table):
        vectors = (
            table["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
        vectors, inverse = np.unique(vectors, axis=0, return_inverse=True)
        ids = table["vec_id"].to_numpy()
        order = np.lexsort((ids, inverse))
        self.ids = np.split(ids[order], run_offsets(inverse[order])[1:-1])
        # Scaling by a power of two preserves cosine similarity and keeps squares from overflowing.
        self.vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt((self.vectors**2).sum(axis=1))
        self.units = self.vectors / self.norms[:, None]

    def best_of(
        self, candidates: np.ndarray, query: np.ndarray, n: int
    ) -> list[tuple[int, float]]:
        """Return the top `n` (id, cosine) pairs. Equal vectors get the same score in every task."""
        norm = np.sqrt((query**2).sum())
        cosines = self.units.take(candidates, axis=0) @ (query / norm)
        top_indices = candidates[
            cosines >= np.sort(cosines)[-n:][0] - _ROUNDING_TOLERANCE
        ]
        scores = (self.vectors[top_indices] * query).sum(axis=1) / (
            self.norms[top_indices] * norm
        )
        hits = [
            (vec_id, score)
            for index, score in zip(top_indices, scores.tolist())
            for vec_id in self.ids[index][:n].tolist()
        ]
        return sorted(hits, key=lambda hit: (-hit[1], hit[0]))[:n]


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists(vector, lambda component: component != 0)
    return (
        df.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy(
            F.col("vec_id").cast("long").alias("vec_id"), F.size(vector).alias("length")
        )
        .agg(F.min(vector).alias("embedding"))
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.hash("vec_id"), F.lit(n_partitions))


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))
