"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical texts.
2. Prune texts that have too many shingles unique to them to reach the similarity threshold.
3. Partition the rest into tiles of bounded size, co-locating likely matches. Each task indexes a
   tile's count vectors in an R-tree, probes it, and verifies the candidate pairs.
4. Probe the relevant tiles with texts that, per the prefix filter, may still link two components.

Every link comes from an R-tree search. Connected components skip pairs that are already connected,
so a cluster of near-duplicates takes time linear in its size and is never left split.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.batches import (
    Batches,
    as_lists,
    from_lists,
    map_batches,
    map_texts,
    parent_indices,
)
from tickertone.llm.count_tree import CountTree
from tickertone.llm.prefix_filter import (
    required_overlap_share,
    join_counts,
    shared_postings,
    unresolved_postings,
)
from tickertone.llm.tables import select_texts, exclude_doc_ids
from tickertone.llm.union_find import union_find, with_root
from tickertone.llm.words import shingle_sets, split_words
from tickertone.operators.joins import prefilter_history, with_key_membership
from tickertone.staging import Workspace, store_result, workspace

# Oversampling factor, relative to the minimum number of shingles needed to prune a text.
_PROBE_MARGIN = 1.6

# The filters shuffle a short key instead of the full shingle hash, from a key space that grows
# with the corpus. Each shingle takes at least two bytes of text, so collisions are rare. They can
# only add candidates, which are verified against the full hashes.
_KEYS_PER_BYTE = 8

# Fixed overhead added to each text's shingle count, to limit the number of short texts per tile.
_TILE_COST_PER_TEXT = 256

type _Link = tuple[int, int, float]
type _Search = Callable[[_Tile, _TileRecord], Iterable[_Link]]


class _TileRecord(NamedTuple):
    """A shingle set assigned to a tile, as an indexed member or, if `guest` is true, as a probe."""

    tile: int
    guest: bool
    root: int
    elements: np.ndarray


@dataclass(frozen=True)
class JaccardJoin:
    """Links two documents if `100 * intersection >= percent * union` for their shingle sets.

    Texts are ASCII-lowercased and split on ASCII whitespace. Shingles are compared as 64-bit
    hashes. A text with fewer than `shingle_words` words has one shingle; a null or blank text has
    none and never matches. Rows with a null id are ignored. Rows that share an id are treated as
    one document, represented by the text with the smallest MD5 digest.
    """

    percent: int = 75
    shingle_words: int = 5
    shingles_per_tile: int = 500_000

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each `doc_id` with `n_shingles` and `component_id`, the smallest connected id."""
        with workspace(docs.sparkSession, "jaccard-join") as work:
            id_map, counts, sets = self._linkable_sets(docs, work)
            rows = join_counts(
                id_map, with_root(counts, self._roots(sets, work), "id"), "id"
            )
            component = F.when(F.col("size") > 0, F.col("root")).otherwise(
                F.col("doc_id")
            )
            columns = F.col("size").alias("n_shingles"), component.alias("component_id")
            return store_result(rows.select("doc_id", *columns), "components")

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return every link `a < b` between distinct texts, with its `similarity`.

        Each text is identified by its smallest `doc_id`. A cluster of n near-duplicates can produce
        n^2 / 2 links, so use `components` if only the clusters are needed.
        """
        with workspace(docs.sparkSession, "jaccard-join") as work:
            *_, sets = self._linkable_sets(docs, work)
            postings, _ = self._tiled_postings(sets, work)
            assignments = _union_tile_assignments(
                postings, _find_probe_tiles(postings, postings)
            ).withColumn("root", F.col("id"))
            return store_result(
                self._links(assignments, sets, _Tile.all_links), "pairs"
            )

    def keep_first(self, docs: DataFrame) -> DataFrame:
        """Deduplicate `docs`, keeping rows with their component's smallest id or a null id."""
        return exclude_doc_ids(
            docs, self.components(docs).filter("doc_id != component_id")
        )

    def _linkable_sets(self, docs: DataFrame, work: Workspace) -> tuple[DataFrame, ...]:
        """Return the `doc_id` to text `id` mapping, shingle counts, and candidate shingle sets."""
        id_map, texts, n_bytes = _deduplicate_texts(docs, work)
        n_keys = _KEYS_PER_BYTE * n_bytes + 1
        counts = work.store(self._tally(texts, n_keys))
        size = F.col("size")
        max_overlap = F.col("size") - F.col("n_private")
        candidates = counts.filter(
            (size > 0) & (100 * max_overlap >= self.percent * size)
        )
        texts = prefilter_history(texts, candidates, "id")
        texts = texts.join(candidates.hint("shuffle_hash"), "id", "left_semi")
        sets = map_texts(texts, self._sets, "id long, elements array<long>")
        keys = F.transform("elements", lambda element: F.pmod(element, F.lit(n_keys)))
        return id_map, counts, work.store(sets).withColumn("keys", keys)

    def _tally(self, texts: DataFrame, n_keys: int) -> DataFrame:
        """Return each text's `size` and a lower bound on the number of shingles unique to it.

        Only shingles in one hash range are sampled. This may fail to prune a text with no matches,
        but never prunes one that has a match.
        """
        sample_fraction = _PROBE_MARGIN * (100 - self.percent) / 100

        def emit_postings(batches: Batches) -> Iterator[tuple]:
            for ids, sets in self._sets(batches):
                elements, offsets = from_lists(sets)
                is_sampled = elements < (sample_fraction - 0.5) * 2.0**64
                parent_ids = ids.take(parent_indices(offsets)[is_sampled])
                yield parent_ids, elements[is_sampled] % n_keys, pa.nulls(
                    len(parent_ids)
                )
                # Emit each text's size in an extra row with a unique grouping key.
                yield ids, ids, np.diff(offsets)

        return (
            map_texts(texts, emit_postings, "id long, element long, size long")
            .groupBy("element", "size")
            .agg(F.min("id").alias("id"), F.count("*").alias("n_owners"))
            .filter("n_owners = 1")
            .groupBy("id")
            .agg(
                F.max("size").alias("size"),
                F.count_if(F.isnull("size")).alias("n_private"),
            )
        )

    def _sets(self, batches: Batches) -> Iterator[tuple[pa.Array, pa.ListArray]]:
        for batch in batches:
            words = split_words(pc.ascii_lower(batch["text"]))
            yield batch["id"], as_lists(*shingle_sets(words, self.shingle_words))

    def _tiled_postings(
        self, sets: DataFrame, work: Workspace
    ) -> tuple[DataFrame, DataFrame]:
        """Return the postings of shared prefix elements, and the tile assignments.

        The `first` column is the smallest id whose prefix contains the element.
        """
        size = F.size("elements").cast("long").alias("size")
        postings = shared_postings(
            sets.select("id", size, F.col("keys").alias("elements"))
        )
        in_prefix = F.col("room").cast("long") * 100 >= F.col("size") * self.percent
        postings = work.store(postings.filter(in_prefix).drop("tail"))
        doc_freq = postings.groupBy("element").agg(
            F.min("id").alias("first"), F.count("*").alias("n")
        )
        postings = work.store(
            join_counts(postings, doc_freq.filter("n > 1"), "element").drop("n")
        )
        tiles = work.store(self._tiles(postings))
        return work.store(postings.join(tiles, "id")), tiles

    def _roots(self, sets: DataFrame, work: Workspace) -> DataFrame:
        postings, tiles = self._tiled_postings(sets, work)

        # Each element's lowest-id set probes every tile containing it, to connect large clusters.
        probes = postings.filter("first != id").selectExpr("tile", "first AS id")
        assignments = _union_tile_assignments(
            tiles, probes.unionByName(tiles)
        ).withColumn("root", F.col("id"))
        roots = union_find(self._links(assignments, sets, _Tile.new_links), work)

        postings = postings.withColumn(
            "need", required_overlap_share(F.col("size"), self.percent)
        )
        postings = work.store(unresolved_postings(with_root(postings, roots, "id")))
        assignments = _union_tile_assignments(
            postings, _find_probe_tiles(postings.filter("outsider"), postings)
        )
        sets = prefilter_history(sets, postings, "id")
        links = self._links(with_root(assignments, roots, "id"), sets, _Tile.new_links)
        return union_find(links, work, roots)

    def _tiles(self, postings: DataFrame) -> DataFrame:
        """Assign each `id` a `tile`, keyed by the smallest id it shares a prefix element with.

        Oversized groups are salted across multiple tiles.
        """
        cost = F.first("size") + _TILE_COST_PER_TEXT
        keyed = postings.groupBy("id").agg(
            F.min("first").alias("home"), cost.alias("cost")
        )
        n_salts = F.ceil(F.sum("cost") / self.shingles_per_tile)
        keyed = join_counts(
            keyed, keyed.groupBy("home").agg(n_salts.alias("lanes")), "home"
        )
        return keyed.select(
            "id", F.xxhash64("home", F.pmod(F.hash("id"), "lanes")).alias("tile")
        )

    def _links(
        self, assignments: DataFrame, sets: DataFrame, search: _Search
    ) -> DataFrame:
        """Find links `a`, `b` between roots. Tile members are buffered; probes are streamed."""
        records = assignments.join(sets, "id").select(*_TileRecord._fields)
        records = records.repartition("tile").sortWithinPartitions("tile", "guest")
        schema = "a long, b long, similarity double"
        return map_batches(records, partial(self._search_tiles, search), schema)

    def _search_tiles(self, search: _Search, batches: Batches) -> Iterator[Iterable]:
        links = []
        for (_, is_probe), records in groupby(
            _iter_tile_records(batches), attrgetter("tile", "guest")
        ):
            if not is_probe:
                tile = _Tile(list(records), self.percent)
                continue
            for probe in records:
                links += search(tile, probe)
                if len(links) >= 10_000:
                    yield map(list, zip(*links))
                    links = []
        if links:
            yield map(list, zip(*links))


class _Tile:
    """An index of shingle sets, each labelled with a node of its known connected component."""

    def __init__(self, members: list[_TileRecord], percent: int):
        self._sets = [member.elements for member in members]
        self._labels = np.array([member.root for member in members])
        self._tree = CountTree(self._sets)
        self._percent = percent

    def new_links(self, probe: _TileRecord) -> Iterator[_Link]:
        """Yield one link from `probe` to each other matching component, merging their labels."""
        labels, label = self._labels, probe.root
        candidates = self._tree.candidates(
            probe.elements, self._percent, labels != label
        )
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            if similarity := self._similarity(probe.elements, self._sets[candidate]):
                other_label = int(labels[candidate])
                yield label, other_label, similarity
                label, merged_label = sorted((label, other_label))
                labels[labels == merged_label] = label
                candidates = candidates[labels[candidates] != label]

    def all_links(self, probe: _TileRecord) -> Iterator[_Link]:
        """Yield a link from `probe` to every similar set in this tile with a larger label."""
        mask = self._labels > probe.root
        for candidate in self._tree.candidates(probe.elements, self._percent, mask):
            if similarity := self._similarity(probe.elements, self._sets[candidate]):
                yield probe.root, int(self._labels[candidate]), similarity

    def _similarity(self, first: np.ndarray, second: np.ndarray) -> float | None:
        """Return the exact Jaccard similarity of two sorted sets, or None if below threshold."""
        overlap = np.count_nonzero(
            second.take(second.searchsorted(first), mode="clip") == first
        )
        union = len(first) + len(second) - overlap
        return overlap / union if 100 * overlap >= self._percent * union else None


def _deduplicate_texts(
    docs: DataFrame, work: Workspace
) -> tuple[DataFrame, DataFrame, int]:
    """Return the `doc_id` to text `id` mapping, the distinct texts, and their total size in bytes.

    A text's `id` is its smallest `doc_id`. Rows that duplicate neither an id nor an earlier text
    are stored without a shuffle. A Bloom filter of the remaining ids flags possible duplicates,
    and only those texts are shuffled.
    """
    hashed = (
        select_texts(docs)
        .filter(F.col("doc_id").isNotNull())
        .withColumn("digest", F.md5("text"))
    )
    digest = F.min("digest").alias("digest")
    n_rows = F.count("*").alias("n_rows")
    by_id = hashed.withColumn("length", F.octet_length("text")).groupBy("doc_id")
    digests = work.store(by_id.agg(digest, n_rows, F.max("length").alias("length")))
    min_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("id"))
    is_duplicate = F.expr("doc_id != id OR n_rows > 1")
    id_map, n_dups = work.store_counted(
        join_counts(digests, min_ids, "digest"), is_duplicate
    )
    n_bytes = id_map.filter("doc_id = id").agg(F.sum("length")).first()[0] or 0

    def flag_possible_duplicates(df: DataFrame) -> DataFrame:
        return with_key_membership(
            df, id_map.filter(is_duplicate), "doc_id", n_dups, "in_doubt"
        )

    non_duplicates = (
        flag_possible_duplicates(hashed).filter("NOT in_doubt").drop("in_doubt")
    )
    canonical_keys = work.store(
        flag_possible_duplicates(id_map).filter("doc_id = id AND in_doubt")
    )
    deduplicated = (
        prefilter_history(hashed, canonical_keys, "doc_id")
        .join(canonical_keys.hint("shuffle_hash"), ["doc_id", "digest"], "left_semi")
        .dropDuplicates(["doc_id", "digest"])
    )
    texts = non_duplicates.unionByName(deduplicated).select(
        F.col("doc_id").alias("id"), "text"
    )
    return id_map.select("doc_id", "id"), work.store(texts), n_bytes


def _find_probe_tiles(probes: DataFrame, members: DataFrame) -> DataFrame:
    """Pair each probe `id` with every `tile` where a member shares one of its prefix elements."""
    tiles = members.select("element", "tile").distinct()
    return join_counts(probes.select("element", "id"), tiles, "element")


def _union_tile_assignments(members: DataFrame, probes: DataFrame) -> DataFrame:
    members = members.select("tile", "id", F.lit(False).alias("guest"))
    return members.union(probes.select("tile", "id", F.lit(True))).distinct()


def _iter_tile_records(batches: Batches) -> Iterator[_TileRecord]:
    for batch in batches:
        elements, offsets = from_lists(batch["elements"])
        columns = (batch[name].to_pylist() for name in ("tile", "guest", "root"))
        yield from map(_TileRecord, *columns, np.split(elements, offsets[1:-1]))
