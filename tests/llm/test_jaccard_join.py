"""Tests for the Jaccard join against a brute-force all-pairs comparison."""

import re
from hashlib import md5
from itertools import combinations

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_concurrently,
    create_documents_df,
    mutate_text,
    is_similar,
    generate_prose,
    brute_force_components,
)
from tests.support import NO_BROADCAST_CONF, create_df, get_shuffle_metrics
from tickertone.llm import jaccard_join, queries
from tickertone.llm.count_tree import CountTree
from tickertone.llm.jaccard_join import JaccardJoin
from tickertone.operators import joins
from tickertone.session import overridden
from tickertone.staging import Workspace

WORDS = generate_prose(1, 400).split()
LONG = generate_prose(2, 60_000)
BOILERPLATE = generate_prose(3, 100)
TEXTS = [
    *EDGE_CASE_TEXTS * 2,
    "a b c d e f g",
    "a b c d e f g h",
    "a b c d e f x",
    "Two  WORDS",
    "two\twords\n",
    "ÄÖ",
    "äö",
    LONG,
    mutate_text(LONG, 0, 200),
    *(" ".join(WORDS[start : start + 100]) for start in range(0, 300, 12)),
    *(mutate_text(generate_prose(4), seed, seed % 8) for seed in range(150)),
    *(f"{BOILERPLATE} {generate_prose(seed, seed % 30)}" for seed in range(100, 160)),
    *[generate_prose(5)] * 130,
]
TEXTS_BY_ID = {i * 37 % 1009 - 500: text for i, text in enumerate(TEXTS)}
ROWS = [
    *TEXTS_BY_ID.items(),
    *list(TEXTS_BY_ID.items())[::50],
    (None, generate_prose(5)),
]

# Use a small tile size so that each near-duplicate group spans many tiles.
JOIN = JaccardJoin(shingles_per_tile=3000)


def shingles(text: str | None) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


SHINGLE_SETS = {doc_id: shingles(text) for doc_id, text in TEXTS_BY_ID.items()}


def are_linked(a: int, b: int) -> bool:
    sizes = sorted((len(SHINGLE_SETS[a]), len(SHINGLE_SETS[b])))
    return 2 * sizes[0] >= sizes[1] and is_similar(SHINGLE_SETS[a], SHINGLE_SETS[b], 75)


@pytest.fixture(scope="module")
def results(spark, data_root):
    return collect_concurrently(
        spark,
        components=lambda session: JOIN.components(create_documents_df(session, ROWS)),
        pairs=lambda session: JOIN.pairs(create_documents_df(session, ROWS)),
        kept=lambda session: JOIN.keep_first(
            create_documents_df(session, [(2, "a"), (1, "A"), (None, "a")])
        ),
        empty=lambda session: JOIN.components(create_documents_df(session, [])),
        sample=lambda session: queries.jaccard_components(
            session, str(data_root / "sf0.01")
        ),
    )


def test_components_match_brute_force(results):
    roots = brute_force_components(SHINGLE_SETS, are_linked)
    expected = sorted(
        (doc_id, len(SHINGLE_SETS[doc_id]), root) for doc_id, root in roots.items()
    )
    assert sorted(tuple(row.values()) for row in results["components"]) == expected


def test_pairs_match_brute_force_over_distinct_texts(results):
    canonical_ids = sorted(
        {
            text: doc_id for doc_id, text in sorted(TEXTS_BY_ID.items(), reverse=True)
        }.values()
    )
    expected = [
        (
            a,
            b,
            len(SHINGLE_SETS[a] & SHINGLE_SETS[b])
            / len(SHINGLE_SETS[a] | SHINGLE_SETS[b]),
        )
        for a, b in combinations(canonical_ids, 2)
        if are_linked(a, b)
    ]
    assert min(similarity for *_, similarity in expected) == 0.75
    assert sorted(tuple(row.values()) for row in results["pairs"]) == expected


def test_keep_first_preserves_min_id_and_null_id_rows(results):
    assert {row["doc_id"] for row in results["kept"]} == {1, None}
    assert {row[name] for row in results["kept"] for name in CONFLICTING_COLUMNS} == {
        "extra"
    }


def test_empty_input_has_no_components(results):
    assert results["empty"] == []


@pytest.mark.parametrize("filter_words", [1, joins.MAX_FILTER_WORDS])
def test_handles_duplicate_ids_and_edge_cases_regardless_of_filter_saturation(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", filter_words)
    selected_text, other_text = sorted(
        [generate_prose(6), generate_prose(7)],
        key=lambda text: md5(text.encode()).digest(),
    )
    texts = [
        selected_text,
        other_text,
        selected_text,
        f"{other_text} so",
        None,
        "",
        " ",
        generate_prose(8),
        *[generate_prose(9)] * 60,
    ]
    rows = [
        *enumerate(texts),
        (0, other_text),
        (4, None),
        (7, generate_prose(8)),
        (None, other_text),
        (None, None),
    ]
    actual = collect_concurrently(
        spark, all=lambda session: JOIN.components(create_documents_df(session, rows))
    )["all"]
    roots = [0, 1, 0, 1, 4, 5, 6, 7, *[8] * 60]
    expected = [
        (doc_id, len(shingles(texts[doc_id])), root)
        for doc_id, root in enumerate(roots)
    ]
    assert sorted(tuple(row.values()) for row in actual) == expected


@pytest.fixture(scope="module")
def shuffles(spark):
    """Return shuffle metrics for joining 300 unrelated texts, 100 exact and 10 near duplicates."""

    def store_with_metrics(workspace, df):
        metrics.extend(get_shuffle_metrics(df))
        return original_store(workspace, df)

    original_store, metrics = Workspace.store, []
    texts = [generate_prose(seed) for seed in range(300)]
    texts += texts[:100] + [f"{text} so" for text in texts[::30]]
    with pytest.MonkeyPatch.context() as patch, overridden(spark, NO_BROADCAST_CONF):
        patch.setattr(Workspace, "store", store_with_metrics)
        components_df = JaccardJoin().components(
            create_df(spark, "doc_id long, text string", enumerate(texts))
        )
    assert components_df.filter("doc_id != component_id").count() == 110
    return metrics


def test_text_shuffle_is_mostly_limited_to_near_duplicates(shuffles):
    assert (
        20
        <= sum(shuffle.n_rows for shuffle in shuffles if "text" in shuffle.columns)
        < 40
    )


def test_shuffle_bytes_per_shingle_are_below_hash_plus_int_id_size(shuffles):
    posting_shuffles = [shuffle for shuffle in shuffles if "element" in shuffle.columns]
    assert sum(shuffle.n_bytes for shuffle in posting_shuffles) < (8 + 4) * sum(
        shuffle.n_rows for shuffle in posting_shuffles
    )


def test_shingle_key_collisions_do_not_change_components(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_KEYS_PER_BYTE", 0)
    rows = [row for row in list(TEXTS_BY_ID.items())[:60] if row[1] != LONG]
    actual = collect_concurrently(
        spark, all=lambda session: JOIN.components(create_documents_df(session, rows))
    )["all"]
    roots = {row["doc_id"]: row["component_id"] for row in actual}
    assert roots == brute_force_components(dict(rows), are_linked)


def test_query_matches_reference_sql(results, data_root):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_root}/sf0.01/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.JACCARD_COMPONENTS_SQL).fetchall()
    assert sorted(tuple(row.values()) for row in results["sample"]) == sorted(expected)


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(-9, 9), min_size=1), min_size=1, max_size=90),
    st.data(),
)
def test_count_tree_never_prunes_similar_sets(sets, data):
    query = data.draw(st.sampled_from(sets))
    threshold_pct = data.draw(st.integers(30, 100))
    tree = CountTree([np.array(list(elements)) for elements in sets])
    candidates = tree.candidates(
        np.array(list(query)), threshold_pct, np.ones(len(sets), bool)
    )
    assert set(candidates) >= {
        n for n, other in enumerate(sets) if is_similar(query, other, threshold_pct)
    }


def test_count_tree_prunes_unrelated_sets():
    sets = list(np.random.default_rng(0).integers(1 << 62, size=(200, 300)))
    assert CountTree(sets).candidates(sets[17], 75, np.ones(200, bool)).tolist() == [17]
