"""Detect training documents that contain benchmark items.

Items are indexed with BM25. Each document passage is run as a query, and each retrieved item is
verified by how much of its question and answer the document covers. Terms are word trigrams,
because an unrelated passage shares most of an item's common words but few of its phrases.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.batches import Batches, map_texts, lengths_to_offsets, run_offsets
from tickertone.llm.bm25 import Bm25Index, split_evenly
from tickertone.llm.tables import select_texts, exclude_doc_ids
from tickertone.llm.words import Words, normalize_texts, shingles, split_words
from tickertone.staging import store_result

TERM_WORDS = 3

# Passages are two strides long and start one stride apart, so any indexed part fits within one.
_STRIDE_TERMS = 64
_PART_TERMS = 48

_MATCHES_SCHEMA = (
    "doc_id long, item_id long, bm25 double, matched_words int, "
    "question_overlap double, answer_overlap double"
)


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's `text` into `answer` (the last sentence or line) and `question` (the rest).

    A single sentence becomes the question, with an empty answer.
    """
    text = F.coalesce("text", F.lit(""))
    offset = F.nullif(
        F.length(F.regexp_extract(text, r"(?s)^.*(?:[.?!]\s|\n)(?=\S)", 0)), F.lit(0)
    )
    offset = F.coalesce(offset, F.length(text))
    qa_cols = F.left(text, offset).alias("question"), F.substr(text, offset + 1).alias(
        "answer"
    )
    return benchmark.select("item_id", *qa_cols)


@dataclass(frozen=True)
class Decontaminator:
    """Matches documents against benchmark items with columns `item_id`, `question` and `answer`.

    Matching ignores case and punctuation. An item is retrieved if a passage scores at least
    `min_bm25` against it, or against one part of a long item. An item word is covered if it is in
    a trigram shared with a retrieved passage. A match must cover `min_overlap` of the question or
    the answer and, in total, either that fraction of the item or `sure_words` words.
    A run of `sure_words` consecutive covered words matches regardless of score and overlap.

    A match needs at least `min_words` covered words, so shorter items never match. Null texts,
    questions and answers are treated as empty, and an empty field has a null overlap. Items are
    deduplicated. Each document row is matched independently, regardless of its id.

    Each index holds about `chars_per_index` characters of items, which bounds the broadcast size.
    Larger benchmarks are sharded, with separate term statistics and one document scan per shard.
    """

    min_bm25: float = 0.2
    min_overlap: float = 0.5
    min_words: int = 5
    sure_words: int = 13
    chars_per_index: int = 16 << 20

    def matches(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return matching (`doc_id`, `item_id`) pairs with their best `bm25` score and overlaps."""
        spark = docs.sparkSession
        qa_cols = (
            F.coalesce(col, F.lit("")).alias(col) for col in ("question", "answer")
        )
        items = items.select(F.col("item_id").cast("long"), *qa_cols)
        n_chars = (
            items.agg(F.sum(F.length("question") + F.length("answer"))).first()[0] or 0
        )
        n_shards = math.ceil(n_chars / self.chars_per_index)
        results = []
        for shard_id in range(n_shards):
            shard = items.filter(
                F.pmod(F.xxhash64(*items.columns), n_shards) == shard_id
            )
            if indexed := _IndexedItems.of(shard.distinct().toArrow()):
                items_bc = spark.sparkContext.broadcast(indexed)
                rows = map_texts(
                    select_texts(docs), partial(self._scan, items_bc), _MATCHES_SCHEMA
                )
                results.append(store_result(rows, "benchmark-matches"))
                items_bc.destroy()
        return reduce(
            DataFrame.union, results or [spark.createDataFrame([], _MATCHES_SCHEMA)]
        )

    def keep_clean(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Drop rows whose `doc_id` has a benchmark match. Rows with a null id are kept."""
        return exclude_doc_ids(docs, self.matches(docs, items))

    def _scan(self, items_bc: Broadcast, batches: Batches) -> Iterator[list]:
        items = items_bc.value
        for batch in batches:
            retrieved = items.retrieve(batch["text"], self.min_bm25, self.sure_words)
            rows = [
                (batch["doc_id"][doc].as_py(), items.ids[item], score, *overlaps)
                for doc, item, score, terms in retrieved
                if (overlaps := self._verify(score, *items.covered(item, terms)))
            ]
            if rows:
                yield list(map(list, zip(*rows)))

    def _verify(
        self, score: float, question: np.ndarray, answer: np.ndarray
    ) -> tuple | None:
        """Return the covered word count and both overlaps for a match, or None otherwise."""
        n_covered = int(question.sum() + answer.sum())
        min_covered = min(
            self.sure_words, self.min_overlap * (len(question) + len(answer))
        )
        overlaps = [
            float(mask.mean()) if len(mask) else None for mask in (question, answer)
        ]
        has_min_overlap = max(overlap or 0 for overlap in overlaps) >= self.min_overlap
        meets_thresholds = (
            score >= self.min_bm25 and has_min_overlap and n_covered >= min_covered
        )
        gaps = np.flatnonzero(~np.concatenate([[False], question, answer, [False]]))
        has_long_run = np.diff(gaps).max() - 1 >= self.sure_words
        is_match = (meets_thresholds or has_long_run) and n_covered >= self.min_words
        return (n_covered, *overlaps) if is_match else None


@dataclass(frozen=True)
class _IndexedItems:
    """A BM25 index over item parts, together with each item's ordered terms."""

    ids: list[int | None]
    index: Bm25Index
    item_of_entry: np.ndarray
    terms: np.ndarray
    offsets: np.ndarray
    n_words: np.ndarray
    n_question_words: np.ndarray

    @classmethod
    def of(cls, items: pa.Table) -> "_IndexedItems | None":
        """Build the index, or return None if the items contain no words."""
        qa_cols = [
            items[col].cast(pa.string()).combine_chunks()
            for col in ("question", "answer")
        ]
        words = _tokenize_words(pc.binary_join_element_wise(*qa_cols, " "))
        hashes, offsets = shingles(words, TERM_WORDS)
        if not len(hashes):
            return None
        entries, item_of_entry = split_evenly(offsets, _PART_TERMS)
        index = Bm25Index(hashes, entries)
        lengths = np.diff(words.offsets), np.diff(_tokenize_words(qa_cols[0]).offsets)
        terms = index.find_terms(hashes)[1]
        return cls(
            items["item_id"].to_pylist(), index, item_of_entry, terms, offsets, *lengths
        )

    def retrieve(
        self, texts: pa.Array, threshold: float, min_run_words: int
    ) -> Iterator[tuple]:
        """Yield (text index, item index, best score, passage terms) for each candidate pair.

        A run of `min_run_words` words can score low or span two parts of an item, so passages
        whose indexed terms form such a run are searched without a threshold.
        """
        hashes, offsets = shingles(_tokenize_words(texts), TERM_WORDS)
        positions, terms = self.index.find_terms(hashes)
        doc_indices = offsets.searchsorted(positions, "right") - 1
        passage_offsets = lengths_to_offsets(np.diff(offsets) // _STRIDE_TERMS + 1)
        stride = (positions - offsets[doc_indices]) // _STRIDE_TERMS
        passages = passage_offsets[doc_indices] + np.stack(
            [stride, np.maximum(stride - 1, 0)]
        )
        runs = np.diff(run_offsets(positions - np.arange(len(positions))))
        run_passages = passages[
            :, np.repeat(runs + TERM_WORDS - 1 >= min_run_words, runs)
        ]
        n_terms = len(self.index.hashes)
        passages, terms = np.divmod(np.unique(passages * n_terms + terms), n_terms)
        query_offsets = run_offsets(passages)
        doc_of_query = (
            passage_offsets.searchsorted(passages[query_offsets[:-1]], "right") - 1
        )
        thresholds = np.where(
            np.isin(passages[query_offsets[:-1]], run_passages), 0.0, threshold
        )

        hits = defaultdict(list)
        for query, entry, score in self.index.search_all(
            terms, query_offsets, thresholds
        ):
            pair = doc_of_query.item(query), self.item_of_entry.item(entry)
            hits[pair].append(
                (score, terms[query_offsets[query] : query_offsets[query + 1]])
            )
        for pair, pair_hits in hits.items():
            scores, passage_terms = zip(*pair_hits)
            yield *pair, max(scores), np.concatenate(passage_terms)

    def covered(self, item: int, terms: np.ndarray) -> list[np.ndarray]:
        """Return boolean masks of the item's question and answer words covered by `terms`."""
        is_matched = np.isin(
            self.terms[self.offsets[item] : self.offsets[item + 1]], terms
        )
        is_covered = np.convolve(is_matched, np.ones(TERM_WORDS, bool))[
            : self.n_words[item]
        ]
        return np.split(is_covered, [self.n_question_words[item]])


def _tokenize_words(texts: pa.Array) -> Words:
    """Tokenize into alphanumeric runs, or single characters for scripts written without spaces."""
    unspaced_chars = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
    return split_words(
        pc.replace_substring_regex(normalize_texts(texts), unspaced_chars, r" \0 ")
    )
