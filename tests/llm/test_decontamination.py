"""Tests for BM25 retrieval against exhaustive scoring, and decontamination of synthetic data."""

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    mutate_text,
    generate_prose,
)
from tests.support import create_df, values
from tickertone.llm.bm25 import Bm25Index
from tickertone.llm.decontamination import Decontaminator, split_items

ITEM_SCHEMA = "item_id long, question string, answer string"
QUESTION = generate_prose(1, 30)
ANSWER = generate_prose(2, 10)
LONG_QUESTION = [f"term{i}" for i in range(500)]
ITEMS = [
    *[(1, QUESTION, ANSWER)] * 2,
    (2, " ".join(LONG_QUESTION), None),
    (3, "数据没有空格也没有换行", "没有"),
    (4, "of the", None),
    (None, None, None),
    *((n, generate_prose(n, 25), generate_prose(1000 + n, 5)) for n in range(10, 60)),
]
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(10, f"{generate_prose(100)} {QUESTION} {ANSWER} {generate_prose(101)}")] * 2,
    (11, f"{generate_prose(102, 90_000)}\n{QUESTION.upper().replace(' ', ' - ')}"),
    (12, mutate_text(f"{QUESTION} {ANSWER}", 0, 4)),
    (13, " ".join([generate_prose(103), *LONG_QUESTION[:400]])),
    (14, f"{generate_prose(104)} {generate_prose(1, 6)}"),
    (15, " ".join(sorted(QUESTION.split()))),
    (None, QUESTION),
    *((n, generate_prose(n)) for n in range(200, 300)),
]


@pytest.mark.parametrize("block", [1, 4, 32])
@pytest.mark.parametrize("threshold", [0.05, 0.31, 0.83])
def test_block_max_wand_finds_all_entries_above_threshold(block, threshold):
    rng = np.random.default_rng(block)
    hashes = rng.integers(1 << 63, size=80, dtype=np.uint64)
    terms = rng.zipf(1.3, 3000) % 80
    entries = np.sort(np.arange(3000) ** 2 // 30_000)
    index = Bm25Index(hashes[terms], entries, block)
    term_freqs = np.zeros((300, 80))
    np.add.at(term_freqs, (entries, terms), 1)
    doc_freqs = (term_freqs > 0).sum(axis=0)
    lengths = term_freqs.sum(axis=1, keepdims=True)
    weights = np.log(1 + (300 - doc_freqs + 0.5) / (doc_freqs + 0.5)) * term_freqs * 2.2
    weights /= term_freqs + 1.2 * (0.25 + 0.75 * lengths / lengths.mean())
    for n_terms in range(1, 80, 3):
        query = rng.permutation(80)[:n_terms]
        scores = weights[:, query].sum(axis=1) / weights.sum(axis=1)
        expected = {
            entry: score for entry, score in enumerate(scores) if score >= threshold
        }
        actual = dict(
            index.search(index.find_terms(hashes[query])[1].tolist(), threshold)
        )
        assert actual == pytest.approx(expected)


@pytest.mark.parametrize("chars_per_index", [1 << 20, 6000])
def test_detects_injected_items_without_false_positives(spark, chars_per_index):
    decontaminator = Decontaminator(chars_per_index=chars_per_index)
    matches_df = decontaminator.matches(
        create_documents_df(spark, ROWS), create_df(spark, ITEM_SCHEMA, ITEMS)
    )
    expected_pairs = [(None, 1), (5, 3), (10, 1), (10, 1), (11, 1), (12, 1), (13, 2)]
    assert values(matches_df, "doc_id", "item_id") == expected_pairs
    overlaps = {
        row.doc_id: (row.question_overlap, row.answer_overlap)
        for row in matches_df.collect()
    }
    assert [overlaps[doc_id] for doc_id in (10, 11, 13)] == [
        (1, 1),
        (1, 0),
        (0.8, None),
    ]


def test_detects_items_across_passage_boundaries(spark):
    rows = [
        (n, f"{generate_prose(7, n)} {QUESTION} {ANSWER} {generate_prose(8, n % 3)}")
        for n in range(200)
    ]
    matches_df = Decontaminator().matches(
        create_documents_df(spark, rows), create_df(spark, ITEM_SCHEMA, ITEMS)
    )
    assert values(matches_df, "doc_id", "matched_words") == [
        (n, 40) for n in range(200)
    ]


def test_long_exact_span_matches_regardless_of_overlap_ratio(spark):
    spans = [(start, n) for n in (12, 13, 20, 240) for start in range(0, 260, 2)]
    rows = [
        (
            1000 * n + start,
            " ".join(
                [
                    generate_prose(7, start),
                    *LONG_QUESTION[start : start + n],
                    generate_prose(8),
                ]
            ),
        )
        for start, n in spans
    ]
    matches_df = Decontaminator().matches(
        create_documents_df(spark, rows), create_df(spark, ITEM_SCHEMA, ITEMS)
    )
    expected = [(1000 * n + start, 2, n) for start, n in spans if n >= 13]
    assert sorted(values(matches_df, "doc_id", "item_id", "matched_words")) == expected


def test_preserves_clean_documents_and_handles_empty_inputs(spark):
    docs_df = create_documents_df(spark, ROWS)
    items_df = create_df(spark, ITEM_SCHEMA, ITEMS)
    decontaminator = Decontaminator()
    expected_df = docs_df.filter("doc_id IS NULL OR doc_id NOT IN (5, 10, 11, 12, 13)")
    assert values(decontaminator.keep_clean(docs_df, items_df)) == values(expected_df)
    assert decontaminator.keep_clean(docs_df, items_df.limit(0)).count() == len(ROWS)
    assert (
        decontaminator.matches(create_documents_df(spark, []), items_df).collect() == []
    )


def test_split_items_uses_last_sentence_as_answer(spark):
    items_df = create_df(
        spark, "item_id long, text string", enumerate(["A. Why? So.", "One. ", None])
    )
    assert values(split_items(items_df)) == [
        (0, "A. Why? ", "So."),
        (1, "One. ", ""),
        (2, "", ""),
    ]
