"""Language identification by cross-parsing.

A text is split into the longest phrases that occur in a language's reference text. Encoding a
phrase takes log2(reference length) bits, so the total bits per byte estimate the cross entropy.
The language with the lowest cross entropy is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.llm.batches import Batches, from_strings, map_texts, offsets_after_drop
from tickertone.llm.suffix_automaton import PhraseParser, SuffixAutomaton
from tickertone.llm.tables import select_texts
from tickertone.llm.words import normalize_texts
from tickertone.session import checkpoint, ship_package

UNDETERMINED = "und"

# Together with the reference size limit, this caps the model at a few hundred megabytes.
MAX_LANGUAGES = 256

_EDGE_COLUMNS = "sources", "labels", "targets"
_PARSER_CACHE_SIZE = 4


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one suffix automaton and reference text length per language."""

    languages: list[str]
    automata: list[SuffixAutomaton]
    n_bytes: list[int]

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        sample_size: int = 256,
        reference_bytes: int = 1 << 16,
    ) -> "LanguageIdentifier":
        """Fit on the rows whose `lang` is not null and whose `text` contains a letter.

        For each language, `sample_size` distinct texts are sampled by hash. They contribute
        equally to a reference of at most `reference_bytes`. A text that exceeds its byte budget
        is sliced at a hash-derived offset, so that headers are not overrepresented.
        """
        ship_package(labelled_docs.sparkSession)
        valid_docs = labelled_docs.filter(
            F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
        )
        valid_docs = valid_docs.select("lang", "text", F.xxhash64("text").alias("draw"))
        rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        sample_keys = (
            valid_docs.select("lang", "draw").distinct().withColumn("place", rank)
        )
        sample_keys = checkpoint(sample_keys.filter(F.col("place") <= sample_size))
        if sample_keys.filter("place = 1").count() > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
        edge_schema = ", ".join(f"{name} array<int>" for name in _EDGE_COLUMNS)
        max_offset = F.greatest(F.length("text") - reference_bytes, F.lit(0))
        excerpt = F.substring(
            "text", F.pmod("draw", max_offset + 1).cast("int") + 1, reference_bytes
        )
        automata_table = (
            valid_docs.join(F.broadcast(sample_keys), ["lang", "draw"])
            .select("lang", "draw", excerpt.alias("text"))
            .distinct()
            .groupBy("lang")
            .applyInArrow(
                lambda sample: _build_automaton_row(sample, reference_bytes),
                f"lang string, n_bytes long, {edge_schema}",
            )
            .toArrow()
            .sort_by("lang")
        )
        automata = [
            SuffixAutomaton(*(column.values.to_numpy() for column in row))
            for row in zip(*(automata_table[name] for name in _EDGE_COLUMNS))
        ]
        return cls(
            automata_table["lang"].to_pylist(),
            automata,
            automata_table["n_bytes"].to_pylist(),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang_pred`, `score` and the best language's `bits_per_byte` per row.

        The whole text is parsed, lowercased and without punctuation. The score is the relative
        entropy reduction over the second-best language, or 1 if there is none. Ties are broken
        alphabetically. The result is `und` with a score of 0 if the text is null or has no
        letters, or if the model has no languages.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        schema = "doc_id long, lang_pred string, score double, bits_per_byte double"
        return map_texts(
            select_texts(docs),
            lambda batches: broadcast_model.value.classify(batches),
            schema,
        )

    def classify(self, batches: Batches) -> Iterator[tuple]:
        """Classify the batches of one partition for `predict`."""
        get_parser = lru_cache(_PARSER_CACHE_SIZE)(
            lambda lang_index: PhraseParser(self.automata[lang_index])
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        for batch in batches:
            data, offsets = _normalize_texts(batch["text"])
            # Two sentinel rows cover a missing best and second-best language.
            entropy = np.full((len(labels) + 1, len(batch)), np.inf)
            for lang_index, n_bytes in enumerate(self.n_bytes):
                bits = get_parser(lang_index).count_phrases(data, offsets) * np.log2(
                    n_bytes + 256
                )
                entropy[lang_index] = bits / np.maximum(np.diff(offsets), 1)
            best, second_best = np.sort(entropy, axis=0)[:2]
            has_letter = pc.match_substring_regex(batch["text"], r"\pL")
            is_determined = has_letter.to_numpy(zero_copy_only=False) & np.isfinite(
                best
            )
            predictions = labels.take(
                np.where(is_determined, entropy.argmin(axis=0), len(self.languages))
            )
            score = 1 - np.divide(
                best,
                second_best,
                out=np.ones(len(batch)),
                where=is_determined & (second_best > 0),
            )
            yield batch["doc_id"], predictions, score, pa.array(
                best, mask=~is_determined
            )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of the lowercased, single-spaced words, and the offsets of the texts."""
    data, offsets = from_strings(normalize_texts(texts))
    is_space = data == ord(" ")
    is_repeated_space = np.zeros(len(data) + 1, bool)
    is_repeated_space[1:-1] = is_space[1:] & is_space[:-1]
    is_repeated_space[offsets] = False
    return data[~is_repeated_space[:-1]], offsets_after_drop(offsets, is_repeated_space)


def _build_automaton_row(sample: pa.Table, reference_bytes: int) -> pa.Table:
    sample = sample.sort_by("draw")
    data, offsets = _normalize_texts(sample["text"].combine_chunks())
    texts = (b" " + text.tobytes() for text in np.split(data, offsets[1:-1]))
    texts_by_length = sorted(
        zip(texts, sample["draw"].to_pylist()), key=lambda pair: len(pair[0])
    )
    reference = b""
    for n_processed, (text, text_hash) in enumerate(texts_by_length):
        byte_budget = (reference_bytes - len(reference)) // (
            len(texts_by_length) - n_processed
        )
        start = text_hash % (max(len(text) - byte_budget, 0) + 1)
        reference += text[start : start + byte_budget]
    automaton = SuffixAutomaton.of(reference)
    edges = {
        name: [np.ascontiguousarray(getattr(automaton, name))] for name in _EDGE_COLUMNS
    }
    return pa.table({"lang": sample["lang"][:1], "n_bytes": [len(reference)], **edges})
