"""Tests for Kneser-Ney tables against a recursive reference, and for filtering held-out data."""

import math
from collections import Counter
from itertools import product
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import CONFLICTING_COLUMNS, create_documents_df, generate_prose
from tests.support import create_df, explain_plan, values
from tickertone.llm import queries
from tickertone.llm.kneser_ney import FALLBACK_DISCOUNTS, KneserNey, surprisals
from tickertone.llm.packed_counts import LOOKUP_REQUEST_SCHEMA
from tickertone.llm.quality import PerplexityModel, QualityFilter
from tickertone.llm.tables import read_corpus_table
from tickertone.llm.word_classes import START, get_word_shapes

TRUSTED_ROWS = [
    (n, generate_prose(n, 150, lang), lang) for lang in ("en", "de") for n in range(40)
]


class ReferenceKneserNey:
    """Unvectorized reference implementation of interpolated modified Kneser-Ney over trigrams."""

    def __init__(self, trigrams: Counter, vocab_size: int):
        self._n_tokens = vocab_size
        self._counts = {3: trigrams}
        for order in (2, 1):
            self._counts[order] = Counter(
                ngram[1:] for ngram in self._counts[order + 1]
            )

    def chance(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / self._n_tokens
        counts = self._counts[len(ngram)]
        lower_order_prob = self.chance(ngram[1:])
        successor_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return lower_order_prob
        discounts = [0, *self._discounts(Counter(counts.values()))]
        backoff_mass = sum(discounts[min(count, 3)] for count in successor_counts)
        return (
            counts[ngram]
            - discounts[min(counts[ngram], 3)]
            + backoff_mass * lower_order_prob
        ) / sum(successor_counts)

    @staticmethod
    def _discounts(n: Counter) -> tuple:
        if not all(n[k] for k in (1, 2, 3, 4)):
            return FALLBACK_DISCOUNTS
        discounts = [
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
        ]
        return tuple(discounts) if min(discounts) > 0 else FALLBACK_DISCOUNTS


def extract_trigrams(tokens: list) -> list[tuple]:
    padded = [START, START, *tokens]
    return list(zip(padded, padded[1:], padded[2:]))


@pytest.fixture(scope="module")
def model(spark) -> PerplexityModel:
    return PerplexityModel.fit(
        create_documents_df(
            spark, [*TRUSTED_ROWS, (None, None, "en"), (0, "few", "xx")]
        )
    )


def test_probabilities_match_reference_and_sum_to_one(spark):
    tokens = Random(0).choices(
        range(1, 30), [1 / rank**1.5 for rank in range(1, 30)], k=1500
    )
    counts = Counter(extract_trigrams(tokens))
    schema = "model int, token_0 long, token_1 long, token_2 long, count long"
    rows = [(0, *ngram, count) for ngram, count in counts.items()]
    tables = KneserNey.estimate(create_df(spark, schema, rows), 3, [31])
    query_ngrams = list(product([1, 9, 31], [2, 31], range(1, 32)))
    actual = np.exp(
        -surprisals(0, list(np.array(query_ngrams).T), tables.entries.toArrow())[0]
    ).tolist()
    assert actual == pytest.approx(
        list(map(ReferenceKneserNey(counts, 31).chance, query_ngrams)), rel=1e-5
    )
    assert sum(actual) == pytest.approx(6, rel=1e-5)


def test_log_perplexity_is_mean_surprisal_over_full_text(spark, model):
    trusted_texts = [text for _, text, lang in TRUSTED_ROWS if lang == "de"]
    text = generate_prose(999, 300, "de")

    def get_shape(word: str) -> tuple:
        return "shape", get_word_shapes(pa.array([word]))[0].as_py()

    word_counts = Counter(" ".join(trusted_texts).split())
    vocab = {word for word in word_counts if word_counts[word] > 1}
    shapes = {
        shape
        for shape, n in Counter(map(get_shape, word_counts.keys() - vocab)).items()
        if n > 1
    }

    def to_token(previous_word: str | None, word: str) -> str | tuple:
        if word == previous_word:
            return ("repeat",)
        return (
            word
            if word in vocab
            else get_shape(word) if get_shape(word) in shapes else ("unknown",)
        )

    def to_trigrams(text: str) -> list[tuple]:
        return extract_trigrams(
            list(map(to_token, [None, *text.split()], text.split()))
        )

    counts = Counter(
        ngram for trusted_text in trusted_texts for ngram in to_trigrams(trusted_text)
    )
    reference = ReferenceKneserNey(counts, len(vocab) + len(shapes) + 2)
    nats = math.log1p(len(word_counts) - len(vocab)) * sum(
        ngram[-1] not in vocab for ngram in to_trigrams(text)
    )
    nats -= sum(math.log(reference.chance(ngram)) for ngram in to_trigrams(text))
    scored_row = model.score(create_documents_df(spark, [(1, text, "de")])).first()
    assert (scored_row.n_words, scored_row.log_perplexity) == (
        300,
        pytest.approx(nats / 300, rel=1e-5),
    )


def test_model_size_is_under_eight_bytes_per_trusted_word(spark):
    trusted_df = create_documents_df(
        spark, [(n, generate_prose(n, 5000), "en") for n in range(60)]
    )
    files = PerplexityModel.fit(trusted_df).counts.entries.inputFiles()
    assert (
        0
        < sum(Path(urlparse(file).path).stat().st_size for file in files)
        < 8 * 300_000
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_lookup_shuffles_only_requests_and_reads_packed_rows(spark, model):
    requests_df = create_df(spark, LOOKUP_REQUEST_SCHEMA, [(0, 0, 0, bytes(8))])
    for table in (model.counts, model.vocabulary):
        assert table.entries.count() <= len(table.widths) * table.n_shards
        assert (
            explain_plan(table.answers(requests_df), "simple").count(
                "Exchange hashpartitioning"
            )
            == 1
        )


def test_batched_scoring_matches_single_pass(spark, model, monkeypatch):
    rows = [
        (n, generate_prose(n, 100, lang), lang)
        for lang in ("en", "de")
        for n in range(30, 50)
    ]
    edge_case_rows = [
        rows[0],
        (None, generate_prose(1), "en"),
        (1, None, "en"),
        (2, "no model", None),
    ]
    docs_df = create_documents_df(spark, rows + edge_case_rows)
    single_pass_df = model.score(docs_df)
    monkeypatch.setattr("tickertone.llm.quality.MIN_INSTALMENT_BYTES", 12_000)
    batched_df = model.score(docs_df)
    assert len({Path(file).parent for file in batched_df.inputFiles()}) == 3
    assert Counter(batched_df.collect()) == Counter(single_pass_df.collect())
    assert batched_df.count() == len(rows + edge_case_rows)


def test_keeps_unseen_clean_text_and_drops_junk(spark, model):
    lengths = {n: 20 + n % 200 for n in range(100, 400)} | {400: 150_000}
    clean_rows = [
        (n, generate_prose(n, lengths[n], lang), lang)
        for n in lengths
        for lang in ("en", "de")
    ]
    unscored_rows = [(1, "$$$ ###", "xx"), (2, "$$$ ###", None), (None, "", "en")]
    expected_rows = [*clean_rows, *[clean_rows[0]] * 300, *unscored_rows]
    # Synthetic junk: a navigation menu, symbols, all caps, one repeated word, and blank or null text.
    corrupted_texts = [
        generate_prose(7).replace(" ", " | "),
        generate_prose(8).replace(" ", "%%% "),
        generate_prose(9).upper(),
    ]
    junk_rows = [
        (n, text, "en")
        for n, text in enumerate([*corrupted_texts, "the " * 99, " \n", None], 10)
    ]
    filtered_df = QualityFilter(model).keep_good(
        create_documents_df(spark, expected_rows + junk_rows)
    )
    assert values(filtered_df, "doc_id") == values(
        create_documents_df(spark, expected_rows), "doc_id"
    )
    assert set(filtered_df.select(CONFLICTING_COLUMNS).first()) == {"extra"}


def test_drops_documents_with_gibberish_content_words(spark):
    def generate_text(seed: int, letters: str) -> str:
        rng = Random(seed)
        stems = ("".join(rng.choices(letters, k=3)) for _ in range(50))
        return " ".join(f"{rng.choice(['the', 'of', 'a'])} {s}ing {s}er" for s in stems)

    # Synthetic texts in which each of the 2,000 content words has a frequency well below 0.1%.
    clean_rows = [(n, generate_text(n, "aeioulmnst"), "en") for n in range(300)]
    gibberish_rows = [
        (n, generate_text(n, "bcfgjkqvxz"), "en") for n in range(300, 305)
    ]
    quality_filter = QualityFilter(
        PerplexityModel.fit(create_documents_df(spark, clean_rows[:120]))
    )
    filtered_df = quality_filter.keep_good(
        create_documents_df(spark, clean_rows + gibberish_rows)
    )
    assert values(filtered_df, "doc_id") == [(n,) for n in range(300)]


def test_drops_junk_despite_duplicates_in_trusted_sample(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels_df = read_corpus_table(spark, data_dir, "labels")
    predictions_df = queries.perplexity_quality(spark, data_dir)
    labelled_rows = values(predictions_df.join(labels_df, "doc_id"), "quality", "keep")
    assert np.mean([keep for quality, keep in labelled_rows if quality == 1]) > 0.99
    assert np.mean([keep for quality, keep in labelled_rows if quality == 0]) < 0.02


def test_empty_training_set_keeps_documents_unscored(spark):
    quality_filter = QualityFilter(PerplexityModel.fit(create_documents_df(spark, [])))
    predictions_df = quality_filter.verdicts(
        create_documents_df(spark, [(1, "$$$", "en")])
    )
    assert values(predictions_df, "perplexity", "keep") == [(None, True)]
    assert quality_filter.verdicts(create_documents_df(spark, [])).collect() == []


def test_maps_words_to_shapes():
    words = pa.array(["Größe,", "NASA", "3.14", "数据", "a%%", "\U0001f680"])
    assert get_word_shapes(words).to_pylist() == ["Aa,", "A", "0.0", "a", "a%%", "~"]
