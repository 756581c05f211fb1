"""Remove exact and near-duplicate lines across a corpus. Runs entirely in the JVM.

Lines get MinHash signatures over character shingles and are bucketed by LSH band. Each line is
compared with its bucket's most frequent line, the leader, by exact Jaccard similarity. Two other
lines in a bucket (followers) can add an edge only if their diffs overlap, where a diff is the
symmetric difference between a line's shingles and the leader's. Diffs are compared pairwise in
small groups, and a prefix filter finds the remaining pairs in large ones. No pair in a bucket is
missed, and no large bucket is expanded into all its pairs. Union-find then merges the verified
edges into connected components.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.prefix_filter import (
    meets_jaccard_threshold,
    required_overlap_share,
    join_counts,
    generate_candidate_pairs,
    shared_postings,
    unresolved_postings,
)
from tickertone.llm.tables import select_texts
from tickertone.llm.union_find import union_find, with_root
from tickertone.operators.joins import prefilter_history, with_key_membership
from tickertone.operators.parsing import with_column_evaluated_once
from tickertone.operators.reduce import union_all
from tickertone.staging import Workspace, store_result, workspace

# With this many hashes per signature bin, one bin in 55 stays empty.
_HASHES_PER_BIN = 4
# A line with more empty bins gets additional hashes, until one bin in nine million stays empty.
_MAX_EMPTY_BINS = 2
_HASHES_TO_FILL_BIN = 16
_HASH_BITS = 32
# Up to this many followers per leader, pairwise comparison is cheaper than exploding the diffs.
_MAX_PAIRWISE_CANDIDATES = 32
# A chunk ends at a nearby space if there is one, so repeated text splits into identical chunks.
_CHUNK_PATTERN = ".{1,16}[^ ]{0,16}"
_WHITESPACE = " \t\r\f\v"


@dataclass(frozen=True)
class LineDedup:
    """Finds lines that are exact or near duplicates of an earlier line in the corpus.

    Texts are split on line feeds, and lines are lowercased and trimmed for comparison. Two lines
    are linked if their sets of `shingle_chars`-character shingles have a Jaccard similarity of at
    least `percent`; a shorter line is a single shingle. Each connected component keeps the line
    with the smallest `doc_id`, with ties broken by position.

    The default banding recalls 98% of the pairs at the threshold, and 99.97% at similarity 0.9.

    Blank lines, null texts and rows with a null id are left unchanged. Rows with the same id and
    text count as one document, and the same lines are removed from each.
    """

    percent: int = 80
    shingle_chars: int = 8
    bands: int = 8
    rows_per_band: int = 4

    def redundant_lines(self, docs: DataFrame) -> DataFrame:
        """Return the `doc_id`, `text_hash` and zero-based `line_no` of each line to remove.

        `kept_doc_id` and `kept_line_no` identify the retained line that it duplicates.
        """
        with workspace(docs.sparkSession, "line-dedup") as staging:
            signatures = self._signatures(docs, staging)
            buckets = self._buckets(signatures, staging)
            exact_duplicates = staging.store(
                signatures.filter("copies > 1").select("id")
            )
            occurrences = staging.store(
                _candidate_occurrences(docs, buckets, exact_duplicates)
            )
            texts = staging.store(occurrences.select("id", "line").dropna().distinct())
            roots = _duplicate_line_roots(
                exact_duplicates, self._components(buckets, texts, staging)
            )
            members = staging.store(join_counts(occurrences.drop("line"), roots, "id"))
            position = F.struct("doc_id", "text_hash", "line_no")
            first_occurrences = members.groupBy("root").agg(
                F.min(position).alias("kept")
            )
            duplicates = join_counts(members, first_occurrences, "root").filter(
                position != F.col("kept")
            )
            kept_columns = (
                F.col("kept")[name].alias(f"kept_{name}")
                for name in ("doc_id", "line_no")
            )
            return store_result(
                duplicates.select("doc_id", "text_hash", "line_no", *kept_columns),
                "lines",
            )

    def shortened(self, docs: DataFrame) -> DataFrame:
        """Return each row as the struct `row`, with its deduplicated `text` and `removed_lines`."""
        removals = (
            self.redundant_lines(docs)
            .groupBy("doc_id", "text_hash")
            .agg(F.sort_array(F.collect_set("line_no")).alias("removed_lines"))
        )
        rows = docs.select(
            F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash")
        ).join(removals.hint("shuffle_hash"), ["doc_id", "text_hash"], "left")
        removed_lines = F.coalesce("removed_lines", F.array()).alias("removed_lines")
        lines = F.when(F.col("removed_lines").isNotNull(), F.split("row.text", "\n"))
        rows = rows.select("row", removed_lines, lines.alias("lines"))
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
        )
        text = F.array_join(
            F.transform(retained_indices, lambda index: F.get("lines", index)), "\n"
        )
        text = F.when(F.size("removed_lines") > 0, text).otherwise(F.col("row.text"))
        return rows.select("row", text.alias("text"), "removed_lines")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate lines from `docs`, and drop documents that become blank as a result.

        The `n_chars` column is recomputed if present.
        """
        is_emptied = (F.size("removed_lines") > 0) & ~F.col("text").rlike(r"\S")
        row = F.col("row").withField("text", F.col("text"))
        if "n_chars" in docs.columns:
            row = row.withField(
                "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
            )
        deduplicated = with_column_evaluated_once(
            self.shortened(docs), "text", F.col("text")
        ).filter(~is_emptied)
        return deduplicated.select(row.alias("row")).select("row.*")

    def _buckets(self, signatures: DataFrame, staging: Workspace) -> DataFrame:
        """Return one row per line and shared `band`, with the `count` of lines in that bucket."""
        band = F.explode(F.array(*self._band_names())).alias("band")
        banded = signatures.select("id", "copies", "doc_id", band)
        shared_bands = staging.store(banded.groupBy("band").count().filter("count > 1"))
        return staging.store(
            join_counts(
                prefilter_history(banded, shared_bands, "band"), shared_bands, "band"
            )
        )

    def _components(
        self, buckets: DataFrame, texts: DataFrame, staging: Workspace
    ) -> DataFrame:
        diff = F.concat("added", "lost")
        size = F.col("size")
        overlap_share = (
            required_overlap_share(size, self.percent) + (F.size(diff) - size) / 2
        )
        follower_columns = {
            "need": overlap_share,
            "elements": F.when(F.col("crowded"), diff),
        }
        comparisons = self._compared(_bucket_candidates(buckets), texts).withColumns(
            follower_columns
        )
        comparisons = staging.store(comparisons.drop("added", "lost"))
        edges = union_all(
            comparisons.filter("similar"),
            *self._remaining_links(comparisons, texts, staging),
        )
        return union_find(edges, staging)

    def _signatures(self, docs: DataFrame, staging: Workspace) -> DataFrame:
        """Compute the LSH bands of each distinct line, with its `copies` and smallest `doc_id`.

        The first pass estimates a line's shingle count from its length. A line left with a few
        empty bins gets twice as many hashes. A repetitive line has too few shingles for that to
        fill them, so it is sketched again from its distinct shingles. Additional hashes never
        change a filled bin, so signatures from all passes are comparable.
        """
        lines = _explode_lines(docs).withColumn("copies", F.lit(1))
        first_pass = self._sketched_by_length(lines, _HASHES_PER_BIN)
        has_null_band = reduce(or_, map(F.isnull, self._band_names()))
        is_sparse = (F.col("n_empty") > _MAX_EMPTY_BINS) | has_null_band
        first_pass = staging.store(first_pass.withColumn("sparse", is_sparse))

        sparse = staging.store(
            first_pass.filter("sparse").select("id", "copies", "doc_id", "n_empty")
        )
        lines = staging.store(_lookup_line_texts(docs, sparse).join(sparse, "id"))
        nearly_full = lines.filter(F.col("n_empty") <= self.bands)
        second_pass = self._sketched_by_length(nearly_full, 2 * _HASHES_PER_BIN)
        second_pass = staging.store(second_pass.filter("n_empty = 0"))

        source = F.col("source")
        remaining_lines = lines.join(second_pass, "id", "left_anti")
        shingle_sets = with_column_evaluated_once(
            remaining_lines, "source", self._shingle_set("line")
        )
        rounds_per_bin = _HASHES_TO_FILL_BIN / F.size(source)
        third_pass = staging.store(
            self._sketched(shingle_sets, source, F.col("part"), rounds_per_bin)
        )
        return (
            first_pass.filter("NOT sparse")
            .drop("sparse")
            .union(second_pass)
            .union(third_pass)
        )

    def _sketched_by_length(self, lines: DataFrame, hashes_per_bin: int) -> DataFrame:
        source = F.col("source")
        encoded_lines = lines.withColumn("source", _encode_utf32(F.lower("line")))
        shingle = F.substring(source, F.col("part"), 4 * self.shingle_chars)
        rounds_per_bin = hashes_per_bin / ((self._last_start(source) + 3) / 4)
        return self._sketched(
            encoded_lines, self._starts(source), shingle, rounds_per_bin
        )

    def _sketched(
        self, lines: DataFrame, parts: Column, shingle: Column, rounds_per_bin: Column
    ) -> DataFrame:
        """Compute bands and `n_empty` bins by fast similarity sketching (Dahlgaard et al., 2017).

        Each `part` in the `parts` of a line's `source` yields one `shingle`. The first hash of
        each row always passes the filter, in order to sum `copies` and find the smallest `doc_id`.

        A single hash determines both a shingle's signature bin and its value. Only small values
        can be minima, so most hashes of a long line are filtered out. A short line is hashed in
        additional rounds, each with larger values, until it has the same number of hashes.
        """
        n_bins = self.bands * self.rows_per_band
        # These go through generators, so they are evaluated once per line instead of per shingle.
        bound = F.ceil(rounds_per_bin * n_bins * (1 << _HASH_BITS))
        bases = F.sequence(
            F.lit(0).cast("long"), F.col("bound") - 1, F.lit(1 << _HASH_BITS)
        )
        # Catalyst treats this seed as nondeterministic, so it does not rehash in the filter below.
        digest = F.xxhash64(F.col("base") + 0 * F.spark_partition_id(), shingle)
        hashed = (
            with_column_evaluated_once(lines, "bound", bound)
            .withColumn("base", F.explode(bases))
            .select("*", F.posexplode(parts).alias("part_no", "part"))
            .select(
                "id",
                "copies",
                "doc_id",
                "base",
                "bound",
                "part_no",
                digest.alias("hash"),
            )
        )
        value = F.col("base").bitwiseOR(F.shiftrightunsigned("hash", 64 - _HASH_BITS))
        is_below_bound = value < F.col("bound")
        is_first_hash = F.expr("part_no = 0 AND base = 0")
        bin_index = F.when(is_below_bound, F.col("hash").bitwiseAND(0xFFFFFF) % n_bins)
        candidates = hashed.filter(is_below_bound | is_first_hash)
        candidates = candidates.withColumns(
            {"opens": is_first_hash, "place": bin_index, "value": value}
        )
        copies = F.expr("sum(copies) FILTER (WHERE opens) AS copies")
        doc_id = F.expr("min(doc_id) FILTER (WHERE opens) AS doc_id")
        # FILTER skips the aggregate update entirely, which is ten times as fast as a conditional.
        minima = [
            F.expr(f"min(value) FILTER (WHERE place = {n})") for n in range(n_bins)
        ]
        bands = (
            _band_hash(n, minima[n :: self.bands]).alias(name)
            for n, name in enumerate(self._band_names())
        )
        return candidates.groupBy("id").agg(
            copies, doc_id, *bands, _count_empty_bins(minima).alias("n_empty")
        )

    def _band_names(self) -> list[str]:
        return [f"band_{index}" for index in range(self.bands)]

    def _remaining_links(
        self, comparisons: DataFrame, texts: DataFrame, staging: Workspace
    ) -> tuple[DataFrame, DataFrame]:
        """Return the additional edges among each leader's followers, for small and large groups.

        Two followers differ in the shingles that appear in exactly one of their diffs from the
        leader. They are therefore similar if and only if their diffs overlap enough.
        """
        roots = (
            comparisons.filter("similar")
            .groupBy(F.col("b").alias("node"))
            .agg(F.max(F.struct("copies", "a"))["a"].alias("root"))
        )
        multi_follower_pairs = comparisons.filter("crowded")
        followers = multi_follower_pairs.selectExpr(
            "b AS id", "a", "similar", "need", "elements"
        )
        min_share_if_unresolved = F.when(
            F.min("root") != F.max("root"), F.min("need")
        ).alias("least_need")
        is_small_group = (F.count("*") <= _MAX_PAIRWISE_CANDIDATES).alias("few")
        unresolved_groups = (
            with_root(followers.drop("elements"), roots, "id")
            .groupBy("a")
            .agg(
                min_share_if_unresolved,
                is_small_group,
                F.every("similar").alias("united"),
            )
            .filter("least_need IS NOT NULL AND NOT united")
        )
        followers = staging.store(
            join_counts(followers, unresolved_groups.drop("united"), "a")
        )
        large_groups = with_root(
            followers.filter("NOT few").drop("few", "similar"), roots, "id"
        )
        small_groups = followers.filter("few").withColumn(
            "root", F.expr("if(similar, a, id)")
        )
        verified_edges = self._compared(
            _prefix_filter_large_groups(large_groups, staging), texts
        ).filter("similar")
        return _link_small_groups(small_groups), verified_edges

    def _compared(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Flag whether lines `a` and `b` are `similar` by exact Jaccard similarity.

        `size` is the shingle count of `b`, and `added` and `lost` are its diff from `a`.
        Shingles in the common prefix or suffix are hashed once and cannot be part of the diff.
        """
        rows = pairs
        for side in "ab":
            rows = rows.join(texts.toDF(side, f"of_{side}"), side)
        encoded_lines = (
            F.array(_encode_utf32(F.lower(line))) for line in ("of_a", "of_b")
        )
        rows = rows.select(
            *pairs.columns, F.inline(F.zip_with(*encoded_lines, self._shingles))
        )
        # array_distinct keeps first occurrences in order, so only new shingles follow a sentinel.
        sentinels = [F.lit(index).cast("long") for index in range(2)]
        segments = (
            "opening",
            "closing",
            F.array(sentinels[0]),
            "in_b",
            F.array(sentinels[1]),
            "in_a",
        )
        rows = with_column_evaluated_once(
            rows, "marked", F.array_distinct(F.concat(*segments))
        )
        first_pos, second_pos = (
            F.array_position("marked", sentinel).cast("int") for sentinel in sentinels
        )
        comparison = F.struct(
            (second_pos - len(sentinels)).alias("size"),
            F.array_except(
                F.slice("marked", first_pos + 1, second_pos - first_pos - 1), "in_a"
            ).alias("added"),
            F.slice("marked", second_pos + 1, F.size("marked")).alias("lost"),
        )
        overlap = F.col("size") - F.size("added")
        is_similar = meets_jaccard_threshold(
            overlap, F.col("size"), overlap + F.size("lost"), self.percent
        )
        rows = rows.select(*pairs.columns, F.inline(F.array(comparison)))
        return rows.withColumn("similar", is_similar)

    def _shingles(self, a: Column, b: Column) -> Column:
        """Return the 64-bit shingle hashes of two lines, split into segments.

        `opening` and `closing` hold the common prefix and suffix; `in_a` and `in_b` hold the rest.
        """
        width = 4 * self.shingle_chars
        last_a = self._last_start(a)
        last_b = self._last_start(b)

        def hash_shingles(encoded_line: Column, first: Column, last: Column) -> Column:
            starts = F.when(first <= last, F.sequence(first, last, F.lit(4))).otherwise(
                F.array()
            )
            return F.transform(
                starts,
                lambda start: F.xxhash64(F.substring(encoded_line, start, width)),
            )

        def build_segments(prefix_bytes: Column, suffix_bytes: Column) -> Column:
            return F.struct(
                hash_shingles(b, F.lit(1), prefix_bytes).alias("opening"),
                hash_shingles(b, last_b - suffix_bytes + 4, last_b).alias("closing"),
                hash_shingles(a, prefix_bytes + 1, last_a - suffix_bytes).alias("in_a"),
                hash_shingles(b, prefix_bytes + 1, last_b - suffix_bytes).alias("in_b"),
            )

        affix_spans = (
            _common_affix_bytes(a, b, from_end) - width + 4
            for from_end in (False, True)
        )
        return F.zip_with(
            *(F.array(F.greatest(span, F.lit(0))) for span in affix_spans),
            build_segments,
        )[0]

    def _shingle_set(self, line: str) -> Column:
        """Return distinct shingles as strings, which hash like binary but deduplicate faster."""

        def extract_shingles(encoded_chunk: Column) -> Column:
            width = 4 * self.shingle_chars
            starts = self._starts(encoded_chunk)
            return F.transform(
                starts,
                lambda start: F.substring(encoded_chunk, start, width).cast("string"),
            )

        chunks = F.transform(self._distinct_pieces(line), _encode_utf32)
        return F.array_distinct(F.flatten(F.transform(chunks, extract_shingles)))

    def _distinct_pieces(self, line: str) -> Column:
        """Split a lowercased line into distinct chunks that overlap so each shingle fits in one."""
        overlap = f".{{{self.shingle_chars - 1}}}"
        pattern = f"(?s)(?=({_CHUNK_PATTERN}{overlap}|^.+))(?:{_CHUNK_PATTERN}(?={overlap})|.+)"
        return F.array_distinct(F.regexp_extract_all(F.lower(line), F.lit(pattern), 1))

    def _starts(self, encoded_line: Column) -> Column:
        return F.sequence(F.lit(1), self._last_start(encoded_line), F.lit(4))

    def _last_start(self, encoded_line: Column) -> Column:
        return F.greatest(F.length(encoded_line) - 4 * self.shingle_chars + 1, F.lit(1))


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its position and its content hash as `id`."""
    valid_docs = select_texts(docs).filter(F.col("doc_id").isNotNull())
    hashed = with_column_evaluated_once(valid_docs, "text_hash", F.xxhash64("text"))
    numbered = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    lines = hashed.select("doc_id", "text_hash", numbered)
    trimmed = with_column_evaluated_once(lines, "line", _trim_line(F.col("line")))
    return with_column_evaluated_once(
        trimmed.filter(F.col("line") != ""), "id", F.xxhash64("line")
    )


def _trim_line(line: Column) -> Column:
    """Trim a line only if it starts or ends with whitespace, as trimming scans the whole line."""
    is_padded = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _WHITESPACE)
    )
    return F.when(is_padded, F.btrim(line, F.lit(_WHITESPACE))).otherwise(line)


def _lookup_line_texts(docs: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Look up the `line` for each `id`, from a single `doc_id` so frequent lines cause no skew.

    Other lines are filtered out during the scan, so the corpus is not shuffled.
    """
    lookup_keys = lookup_keys.select("doc_id", "id")
    key_hash = F.xxhash64("doc_id", "id")
    lines = with_column_evaluated_once(_explode_lines(docs), "place", key_hash)
    lines = prefilter_history(
        lines, lookup_keys.select(key_hash.alias("place")), "place"
    )
    distinct_keys = lookup_keys.distinct().hint("shuffle_hash")
    return (
        lines.join(distinct_keys, ["doc_id", "id"], "left_semi")
        .select("id", "line")
        .distinct()
    )


def _candidate_occurrences(
    docs: DataFrame, buckets: DataFrame, exact_duplicates: DataFrame
) -> DataFrame:
    """Return all occurrences of exact duplicates and bucketed lines, plus a few false positives.

    `line` is null in most rows, but is populated at least once for each line in a bucket.
    """
    ids = buckets.select("id").union(exact_duplicates.select("id"))
    key_hash = F.xxhash64("doc_id", "id")
    lines = prefilter_history(_explode_lines(docs), ids, "id").withColumn(
        "place", key_hash
    )
    lookup_keys = buckets.select(key_hash.alias("place"))
    (n_keys,) = lookup_keys.agg(F.approx_count_distinct("place")).first()
    lines = with_key_membership(lines, lookup_keys, "place", n_keys, "wanted")
    return lines.withColumn("line", F.when(F.col("wanted"), F.col("line"))).drop(
        "place", "wanted"
    )


def _duplicate_line_roots(exact_duplicates: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the component `root` of each line `id` that has exact or near duplicates."""
    near_duplicates = roots.select(
        F.explode(F.array("node", "root")).alias("id"), "root"
    )
    exact_duplicates = exact_duplicates.select("id", F.col("id").alias("root"))
    return (
        near_duplicates.union(exact_duplicates)
        .groupBy("id")
        .agg(F.min("root").alias("root"))
    )


def _bucket_candidates(buckets: DataFrame) -> DataFrame:
    """Pair each leader `a` and its `copies` with every other line `b` in its buckets.

    `crowded` is true if `b` shares one of these buckets with a third line.
    """
    leaders = buckets.groupBy("band").agg(
        F.max(F.struct("copies", "id")).alias("leader")
    )
    return (
        join_counts(buckets, leaders, "band")
        .selectExpr("leader.id AS a", "leader.copies", "id AS b", "count")
        .filter("a != b")
        .groupBy("a", "copies", "b")
        .agg((F.max("count") > 2).alias("crowded"))
    )


def _link_small_groups(followers: DataFrame) -> DataFrame:
    """Return all pairs of a leader's followers with different roots and enough diff overlap."""
    left, right = (
        followers.select("a", F.struct("*").alias(side)) for side in ("x", "y")
    )
    required_overlap = F.col("x.need") + F.col("y.need")
    passes_size_filter = (
        F.least(F.size("x.elements"), F.size("y.elements")) >= required_overlap
    )
    is_similar = (
        F.size(F.array_intersect("x.elements", "y.elements")) >= required_overlap
    )
    has_different_roots = F.col("x.root") < F.col("y.root")
    pairs = left.join(right, "a").filter(
        has_different_roots & passes_size_filter & is_similar
    )
    return pairs.selectExpr("x.id AS a", "y.id AS b")


def _prefix_filter_large_groups(followers: DataFrame, staging: Workspace) -> DataFrame:
    """Return the candidate pairs of a leader's followers whose diffs pass a prefix filter."""
    leader_scoped_elements = F.transform(
        "elements", lambda element: F.xxhash64("a", element)
    )
    postings = shared_postings(
        staging.store(followers.withColumn("elements", leader_scoped_elements))
    )
    postings = staging.store(
        postings.filter("room >= need + least_need").drop("a", "least_need")
    )
    pairs = generate_candidate_pairs(staging.store(unresolved_postings(postings)))
    return pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _common_affix_bytes(a: Column, b: Column, from_end: bool) -> Column:
    """Find the byte length of the common prefix or suffix of two UTF-32 lines by binary search."""

    def extend_match(length: Column, step: Column) -> Column:
        extended_length = length + step
        start = -extended_length if from_end else length + 1
        in_bounds = extended_length <= F.least(F.length(a), F.length(b))
        is_match = F.substring(a, start, step) == F.substring(b, start, step)
        return F.when(in_bounds & is_match, extended_length).otherwise(length)

    return F.aggregate(
        F.lit([1 << power for power in range(30, 1, -1)]), F.lit(0), extend_match
    )


def _encode_utf32(line: Column) -> Column:
    """Encode a line as fixed-width UTF-32, which allows random access to its shingles."""
    return F.encode(line, "UTF-32")


def _band_hash(band_index: int, minima: list[Column]) -> Column:
    """Hash a band, or return null if more than one bin is empty, as it is not selective enough."""
    return F.when(
        _count_empty_bins(minima) <= 1, F.xxhash64(F.lit(band_index), *minima)
    )


def _count_empty_bins(minima: list[Column]) -> Column:
    return sum(minimum.isNull().cast("int") for minimum in minima)
