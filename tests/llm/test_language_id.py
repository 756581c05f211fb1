"""Tests for cross-parsing against naive substring search, and for predictions on held-out texts."""

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import SYLLABLES, create_documents_df, generate_prose
from tests.support import values
from tickertone.llm import queries
from tickertone.llm.batches import lengths_to_offsets
from tickertone.llm.language_id import LanguageIdentifier
from tickertone.llm.suffix_automaton import PhraseParser, SuffixAutomaton

BYTES = st.text("abc ", max_size=60).map(str.encode)


def count_phrases(text: bytes, reference: bytes) -> int:
    n_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        n_phrases, start = n_phrases + 1, end
    return n_phrases


@settings(deadline=None, database=None)
@given(BYTES.filter(bool), st.lists(BYTES, min_size=1, max_size=5), st.integers(1, 60))
def test_phrase_counts_equal_greedy_longest_match_counts(reference, texts, n_repeats):
    texts = [text * n_repeats for text in texts]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets(list(map(len, texts)))
    actual = PhraseParser(SuffixAutomaton.of(reference)).count_phrases(data, offsets)
    assert actual.tolist() == [count_phrases(text, reference) for text in texts]


def test_classifies_unseen_and_edge_case_texts_despite_class_imbalance(spark):
    class_sizes = {"en": 300, "de": 20, "ru": 3}
    train_rows = [
        (n, generate_prose(n, 100, lang), lang)
        for lang in class_sizes
        for n in range(class_sizes[lang])
    ]
    noise_rows = [
        (1, None, "xx"),
        (2, "123", "xx"),
        (3, generate_prose(3), None),
        *[train_rows[0]] * 200,
    ]
    identifier = LanguageIdentifier.fit(
        create_documents_df(spark, train_rows + noise_rows)
    )
    expected = {
        generate_prose(n, 15, lang): lang
        for n in range(1000, 1030)
        for lang in SYLLABLES
    }
    expected |= {None: "und", "": "und", "12 + 3 \U0001f680": "und"}
    expected[f"{generate_prose(1, 20_000)} {generate_prose(1, 60_000, 'de')}"] = "de"
    test_rows = [(n or None, text, "misleading") for n, text in enumerate(expected)]
    predictions = values(
        identifier.predict(create_documents_df(spark, test_rows)),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [lang for _, lang, _ in predictions] == list(expected.values())
    assert all(
        score == 0 if lang == "und" else 0 < score <= 1
        for _, lang, score in predictions
    )


def test_fit_samples_beyond_document_prefixes(spark):
    # Synthetic header that exceeds the per-language `reference_bytes` limit.
    header = "0123456789 " * 400
    train_rows = [
        (n, header + generate_prose(n, 1500, lang), lang)
        for lang in SYLLABLES
        for n in range(32)
    ]
    identifier = LanguageIdentifier.fit(
        create_documents_df(spark, train_rows), reference_bytes=4096
    )
    test_rows = [
        (n, generate_prose(1000 + n, 40, lang), lang)
        for n, lang in enumerate(SYLLABLES)
    ]
    predictions = values(
        identifier.predict(create_documents_df(spark, test_rows)), "doc_id", "lang_pred"
    )
    assert predictions == list(enumerate(SYLLABLES))


def test_ties_break_alphabetically_and_untrained_model_predicts_und(spark):
    duplicates_df = create_documents_df(spark, [(1, "same", "b"), (1, "same", "a")])
    empty_df = create_documents_df(spark, [])
    tied_model = LanguageIdentifier.fit(duplicates_df)
    untrained_model = LanguageIdentifier.fit(empty_df)
    assert (
        values(tied_model.predict(duplicates_df), "lang_pred", "score")
        == [("a", 0)] * 2
    )
    assert (
        values(untrained_model.predict(duplicates_df), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert tied_model.predict(empty_df).collect() == []


def test_held_out_accuracy_exceeds_98_percent(spark, data_root):
    docs = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pydict()
    labels_by_id = dict(zip(docs["doc_id"], docs["lang"]))
    predictions_df = queries.language_predictions(
        spark, str(data_root / "sf0.01")
    ).filter("held_out")
    is_correct = [
        labels_by_id[doc_id] == lang
        for doc_id, lang in values(predictions_df, "doc_id", "lang_pred")
    ]
    assert len(is_correct) > 150
    assert np.mean(is_correct) > 0.98
