"""Filter documents by their perplexity under a per-language n-gram model of trusted text.

The model and its vocabulary are stored in sharded tables. Documents are grouped into blocks, and
each block looks up its distinct words and then its distinct n-grams in those shards (Brants et al.,
2007). Lookup requests are several times larger than the texts, so a corpus is scored in batches.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.batches import (
    SMALL_BATCHES,
    Batches,
    as_lists,
    sort_with_indices,
    compress_ids,
    decompress_ids,
    iter_rows,
    map_batches,
    map_cogroups,
    map_groups,
    map_texts,
    lengths_to_offsets,
    segment_sums,
)
from tickertone.llm.kneser_ney import KneserNey, surprisals, lookup_hashes
from tickertone.llm.packed_counts import (
    ENTRIES_SCHEMA,
    LOOKUP_REQUEST_SCHEMA,
    PackedCounts,
    decode_responses,
    partition_entries,
    partition_entry_rows,
    merge_shard_counts,
    hashes_of,
    encode_varints,
    questions,
    encode_shard_row,
    shard_table,
    get_shard_count,
    decode_varints,
)
from tickertone.llm.tables import select_texts, exclude_doc_ids
from tickertone.llm.word_classes import (
    FIRST_WORD,
    UNKNOWN,
    ngrams,
    get_word_shapes,
    map_words_to_tokens,
)
from tickertone.llm.words import Words, split_words
from tickertone.operators.reduce import union_all
from tickertone.session import overridden
from tickertone.staging import Workspace, store_result, workspace

# Only a few statistics per language are collected to the driver and sent to the tasks.
MAX_LANGUAGES = 1024

# Words seen only once are treated as out-of-vocabulary, which trains the model on word shapes.
MIN_TOKEN_COUNT = 2
TOKENS_PER_BLOCK = 600_000

# Default number of scoring batches. Fewer are used if they would be small, and more if a model
# shard would receive too many lookups at once. Each batch rereads the input and the model.
N_BATCHES = 8
MIN_INSTALMENT_BYTES = 64 << 20
MAX_BATCH_BYTES_PER_SHARD = 8 << 20

_TEXT_BYTES_PER_TASK = 32 << 20
_NO_MODEL = -1
_TEXTS_SCHEMA = "lang string, doc_ids array<long>, lengths array<long>"
_WORD_BLOCK_SCHEMA = (
    f"{_TEXTS_SCHEMA}, codes binary, form array<long>, shape array<int>, n array<long>"
)
_TOKEN_BLOCK_SCHEMA = f"{_TEXTS_SCHEMA}, block long, tokens binary"
_SCORES_SCHEMA = "doc_id long, lang string, model int, n_words long, log_perplexity double, held_out double"


@dataclass(frozen=True)
class PerplexityModel:
    """A Kneser-Ney model for each language that has enough trusted text.

    `vocabulary` maps each form (a language-specific hash of a word or word shape) to its token ID.
    """

    vocabulary: PackedCounts
    scorer: "_Scorer"
    counts: KneserNey

    @classmethod
    def fit(
        cls, trusted: DataFrame, order: int = 3, min_words: int = 1000
    ) -> "PerplexityModel":
        """Fit the model on all `trusted` texts. A null `lang` is treated as a separate language.

        Every word that occurs more than once in its language gets a token, with no vocabulary size
        limit and no n-gram pruning. A language needs at least `min_words` words to get a model.
        """
        spark = trusted.sparkSession
        with overridden(spark, SMALL_BATCHES), workspace(spark, "trusted") as staging:
            with workspace(spark, "words") as word_staging:
                blocks = _store_word_blocks(trusted, word_staging)
                vocabulary, languages = _build_vocabulary(blocks, min_words)
                blocks = _tokenize_blocks(blocks, vocabulary, staging)
            scorer = _Scorer(order, languages)
            n_words = sum(language.n_words for language in languages.values())
            n_shards = get_shard_count(spark, n_words)
            partial_counts = map_batches(
                blocks, partial(scorer.occurrences, n_shards), ENTRIES_SCHEMA
            )
            vocab_sizes = [language.n_tokens for language in languages.values()]
            counts = KneserNey.from_dealt(partial_counts, order, vocab_sizes, n_shards)
        return cls(vocabulary, scorer, counts)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang`, `model`, `n_words` and per-word `log_perplexity` for each row.

        The score is null if the text has no words or its language has no model. `held_out` is the
        leave-one-out score: each n-gram in turn is excluded from the model, so that trusted texts
        and their duplicates score like unseen ones.
        """
        return union_all(
            *map(self._scored, _split_into_batches(docs, self.counts.n_shards))
        )

    def _scored(self, docs: DataFrame) -> DataFrame:
        scorer = self.scorer
        counts = self.counts
        spark = docs.sparkSession
        with overridden(spark, SMALL_BATCHES), workspace(
            spark, "perplexity"
        ) as staging:
            with workspace(spark, "words") as word_staging:
                blocks = _tokenize_blocks(
                    _store_word_blocks(docs, word_staging), self.vocabulary, staging
                )
            requests = map_batches(
                blocks,
                partial(scorer.questions, counts.n_shards),
                LOOKUP_REQUEST_SCHEMA,
            )
            responses = counts.answers(requests).groupBy("asker")
            scores = map_cogroups(
                blocks.groupBy("block"), responses, scorer.score, _SCORES_SCHEMA
            )
            return store_result(scores, "perplexities")


@dataclass(frozen=True)
class QualityFilter:
    """Rejects documents whose perplexity is a high outlier for their language.

    The threshold comes from two quantiles of the language's deduplicated log perplexities:
    `median + spreads * (median - low)`, where `low` is the value at `low_quantile`. Low-quality text
    only adds to the upper tail, so a clean corpus loses nothing and a noisy one does not inflate
    its own threshold. Texts under `steady_words` words have noisier scores and get a wider margin.
    All perplexities here are leave-one-out, since the model overfits the trusted texts.

    Each row is evaluated individually. Null or blank texts are rejected. Other documents are kept
    by default if their language has no model or fewer than `min_documents` distinct scores.
    """

    model: PerplexityModel
    low_quantile: float = 0.05
    spreads: float = 3.5
    steady_words: int = 60
    min_documents: int = 10

    def verdicts(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang`, `n_words`, `perplexity`, `max_perplexity` and `keep` per row."""
        scores = self.model.score(docs)
        # Rounding bounds the number of distinct values that the exact percentile has to track.
        quantiles = F.percentile(F.round("held_out", 3), [self.low_quantile, 0.5])
        language_stats = (
            scores.select("model", "held_out")
            .dropna()
            .distinct()
            .groupBy("model")
            .agg(
                quantiles[0].alias("low"),
                quantiles[1].alias("median"),
                F.count("*").alias("n"),
            )
            .filter(F.col("n") >= self.min_documents)
        )
        noise_factor = F.sqrt(
            F.greatest(F.try_divide(F.lit(self.steady_words), "n_words"), F.lit(1.0))
        )
        threshold = F.col("median") + self.spreads * noise_factor * (
            F.col("median") - F.col("low")
        )
        keep = F.coalesce(F.col("held_out") <= threshold, F.col("n_words") > 0)
        return scores.join(F.broadcast(language_stats), "model", "left").select(
            "doc_id",
            "lang",
            "n_words",
            F.exp("held_out").alias("perplexity"),
            F.exp(threshold).alias("max_perplexity"),
            keep.alias("keep"),
        )

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Drop all rows that share a `doc_id` with a rejected row. Rows with a null ID are kept."""
        return exclude_doc_ids(docs, self.verdicts(docs).filter("NOT keep"))


@dataclass(frozen=True)
class _LanguageModelInfo:
    """Metadata for one language's model.

    `model` is its ID and `n_tokens` the number of tokens it can predict. `spelling_cost` is the cost
    in nats of identifying a word given its shape. `n_words` is the word count of its trusted text.
    """

    model: int
    n_tokens: int
    spelling_cost: float
    n_words: int


@dataclass(frozen=True)
class _Scorer:
    """The part of the model that is serialized to the executors to process token blocks."""

    order: int
    languages: dict[str | None, _LanguageModelInfo]

    def occurrences(self, n_shards: int, batches: Batches) -> Iterator[list]:
        """Yield each block's n-gram counts, partitioned by model shard."""
        for model_id, block in self._modelled(batches):
            grams = self._ngrams(block)
            model_ids = np.full(len(grams[0]), model_id, np.int16)
            ones = np.ones(len(grams[0]), bool)
            yield partition_entries(self.order, [model_ids, *grams], [ones], n_shards)

    def questions(self, n_shards: int, batches: Batches) -> Iterator[list]:
        """Yield each block's lookup requests, partitioned by model shard."""
        for model_id, block in self._modelled(batches):
            for section, hashes in enumerate(
                lookup_hashes(model_id, self._ngrams(block))
            ):
                yield questions(block["block"][0].as_py(), section, hashes, n_shards)

    def score(self, block: pa.Table, answers: pa.Table) -> Iterator[list]:
        """Score the documents in one block using the responses to its lookup requests."""
        lang = block["lang"][0]
        lengths = block["lengths"][0].values.to_numpy()
        language = self.languages.get(
            lang.as_py(), _LanguageModelInfo(_NO_MODEL, 0, 0.0, 0)
        )
        means = [pa.nulls(len(lengths), pa.float64())] * 2
        if len(answers) and lengths.any():
            grams = self._ngrams(block)
            offsets = lengths_to_offsets(lengths)
            spelling_costs = language.spelling_cost * (grams[-1] < FIRST_WORD)
            surprisal_columns = surprisals(language.model, grams, answers)
            sums = (
                segment_sums(nats + spelling_costs, offsets, float)
                for nats in surprisal_columns
            )
            means = [
                pa.array(nats / np.maximum(lengths, 1), mask=lengths == 0)
                for nats in sums
            ]
        model_id = pa.scalar(language.model, pa.int32())
        constants = (pa.repeat(value, len(lengths)) for value in (lang, model_id))
        yield [block["doc_ids"][0].values, *constants, lengths, *means]

    def _modelled(self, batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
        for block in iter_rows(batches):
            if language := self.languages.get(block["lang"][0].as_py()):
                yield language.model, block

    def _ngrams(self, block: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
        offsets = lengths_to_offsets(block["lengths"][0].values.to_numpy())
        return ngrams(decode_varints(block["tokens"]), offsets, self.order)


def _split_into_batches(docs: DataFrame, n_shards: int) -> list[DataFrame]:
    """Split `docs` by hash into batches of roughly equal size."""
    texts = select_texts(docs, "lang")
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_batches = max(
        min(N_BATCHES, math.ceil(n_bytes / MIN_INSTALMENT_BYTES)),
        math.ceil(n_bytes / (n_shards * MAX_BATCH_BYTES_PER_SHARD)),
    )
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_cores, n_bytes // (n_batches * _TEXT_BYTES_PER_TASK))
    batch_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_batches))
    return [texts.filter(batch_id == i).coalesce(n_tasks) for i in range(n_batches)]


def _split_by_language(batches: Batches) -> Iterator[tuple[str | None, pa.RecordBatch]]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode(null_encoding="encode")
        for index, lang in enumerate(languages.dictionary.to_pylist()):
            yield lang, batch.filter(pc.equal(languages.indices, index))


def _store_word_blocks(docs: DataFrame, staging: Workspace) -> DataFrame:
    blocks = map_texts(
        select_texts(docs, "lang"), _iter_word_blocks, _WORD_BLOCK_SCHEMA
    )
    return staging.store(blocks.withColumn("block", F.monotonically_increasing_id()))


def _iter_word_blocks(batches: Batches) -> Iterator[list]:
    """Yield blocks of same-language documents, dictionary-encoded as `codes` into their word forms.

    The forms of both words and shapes are sorted in vocabulary response order. `shape` holds the
    index of each word's shape within those forms.
    """
    buffers, n_tokens = defaultdict(list), Counter()
    for lang, rows in _split_by_language(batches):
        words = split_words(rows["text"])
        buffers[lang].append((rows["doc_id"], words))
        n_tokens[lang] += len(words.codes) + len(rows)
        # Full blocks mean fewer duplicate lookups, so rare languages may stay buffered for longer.
        while (
            n_tokens[lang] >= TOKENS_PER_BLOCK
            or n_tokens.total() >= 3 * TOKENS_PER_BLOCK
        ):
            largest_lang = max(n_tokens, key=n_tokens.get)
            del n_tokens[largest_lang]
            yield _build_word_block(largest_lang, buffers.pop(largest_lang))
    yield from map(_build_word_block, buffers, buffers.values())


def _build_word_block(lang: str | None, parts: list[tuple]) -> list:
    doc_ids, texts = zip(*parts)
    part_offsets = lengths_to_offsets([len(words.distinct) for words in texts])
    merged = Words.of(
        pa.concat_arrays([words.distinct for words in texts]), part_offsets
    )
    codes = np.concatenate(
        [
            merged.codes[offset + words.codes]
            for offset, words in zip(part_offsets, texts)
        ]
    )
    word_indices = np.arange(len(merged.distinct))
    bounds = lengths_to_offsets([len(merged.distinct)])
    word_hashes = Words(merged.distinct, word_indices, bounds).hashes()
    shapes = Words.of(get_word_shapes(merged.distinct), bounds)
    shape_indices = np.arange(len(shapes.distinct))
    # Invert the shape hashes so that the shape `a` does not collide with the word `a`.
    forms = np.concatenate(
        [word_hashes, ~Words(shapes.distinct, shape_indices, bounds).hashes()]
    )
    forms = (forms ^ np.uint64(xxhash.xxh3_64_intdigest(repr(lang).encode()))).view(
        np.int64
    )
    _, order = sort_with_indices(hashes_of([forms]))
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    columns = (
        pa.concat_arrays(doc_ids),
        np.concatenate([np.diff(words.offsets) for words in texts]),
        forms[order],
        ranks[len(word_indices) + np.concatenate([shapes.codes, shape_indices])][order],
        np.bincount(codes, minlength=len(forms))[order],
    )
    doc_ids, lengths, *forms = (as_lists(x, [0, len(x)]) for x in columns)
    return [[lang], doc_ids, lengths, [compress_ids(ranks[codes])], *forms]


def _tokenize_blocks(
    blocks: DataFrame, vocabulary: PackedCounts, staging: Workspace
) -> DataFrame:
    """Convert word blocks to token blocks by looking up their forms in the vocabulary."""
    build_requests = partial(_build_vocabulary_requests, vocabulary.n_shards)
    responses = vocabulary.answers(
        map_batches(
            blocks.select("block", "form"), build_requests, LOOKUP_REQUEST_SCHEMA
        )
    )
    grouped_blocks = blocks.drop("form", "n").groupBy("block")
    return staging.store(
        map_cogroups(
            grouped_blocks,
            responses.groupBy("asker"),
            _build_token_block,
            _TOKEN_BLOCK_SCHEMA,
        )
    )


def _build_vocabulary_requests(n_shards: int, batches: Batches) -> Iterator[list]:
    for block in iter_rows(batches):
        hashes = hashes_of([block["form"][0].values.to_numpy()])
        yield questions(block["block"][0].as_py(), 0, hashes, n_shards)


def _build_token_block(block: pa.Table, answers: pa.Table) -> Iterator[list]:
    # Lookups return 0 for unknown forms, and no form is assigned that token ID.
    form_tokens = (
        decode_responses(answers)[0] if len(answers) else np.zeros(0, np.int64)
    )
    shape_tokens = form_tokens[block["shape"][0].values.to_numpy()]
    token_lookup = np.select(
        [form_tokens != 0, shape_tokens != 0], [form_tokens, shape_tokens], UNKNOWN
    )
    offsets = lengths_to_offsets(block["lengths"][0].values.to_numpy())
    tokens = map_words_to_tokens(
        token_lookup, decompress_ids(block["codes"][0].as_py()), offsets
    )
    metadata = (
        block[name].combine_chunks() for name in ("lang", "doc_ids", "lengths", "block")
    )
    yield [*metadata, encode_varints(tokens, offsets[[0, -1]])]


def _build_vocabulary(blocks: DataFrame, min_words: int) -> tuple[PackedCounts, dict]:
    """Build the vocabulary table and the metadata for languages with at least `min_words` words."""
    total_count = F.sum("n").alias("n")
    spark = blocks.sparkSession
    shapes = F.transform("shape", lambda index: F.col("form")[index]).alias("shape")
    words = blocks.select("lang", F.col("form").alias("word"), shapes, "n")
    words = words.select("lang", F.inline(F.arrays_zip("word", "shape", "n"))).filter(
        "n > 0"
    )
    words = words.groupBy("lang", "word", "shape").agg(total_count)
    is_known = F.col("n") >= MIN_TOKEN_COUNT
    is_word = F.col("is_word")
    form = F.when(is_known, F.col("word")).otherwise(F.col("shape")).alias("form")
    forms = words.groupBy("lang", is_known.alias("is_word"), form)
    n_rare = F.sum(F.when(is_word, 0).otherwise(F.col("n_distinct"))).alias("n_rare")
    with workspace(spark, "forms") as staging:
        forms = staging.store(forms.agg(total_count, F.count("*").alias("n_distinct")))
        totals = forms.groupBy("lang").agg(
            total_count, F.count_if(is_known).alias("n_known"), n_rare
        )
        totals = staging.store(totals)
        eligible_languages = totals.filter(F.col("n") >= min_words)
        if eligible_languages.count() > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
        # The start token is never predicted.
        languages = {
            row["lang"]: _LanguageModelInfo(
                model_id,
                FIRST_WORD - 1 + row["n_known"],
                math.log1p(row["n_rare"]),
                row["n"],
            )
            for model_id, row in enumerate(
                eligible_languages.toArrow().sort_by("lang").to_pylist()
            )
        }
        n_shards = get_shard_count(
            spark, (totals.agg(total_count).first()["n"] or 0) // MIN_TOKEN_COUNT
        )
        return _assign_token_ids(forms.filter(is_known), n_shards), languages


def _assign_token_ids(forms: DataFrame, n_shards: int) -> PackedCounts:
    """Assign a token ID to each form. Frequent forms get small IDs, which encode in fewer bytes."""

    def assign_ids_in_shard(rows: pa.Table) -> Iterator[list]:
        keys, (is_word, counts) = merge_shard_counts(rows)
        ids = (
            np.argsort(np.argsort(-counts, kind="stable")) * n_shards
            + rows["shard"][0].as_py()
        )
        yield encode_shard_row(
            rows, keys, [np.where(is_word, FIRST_WORD + ids, -1 - ids)]
        )

    partial_counts = partition_entry_rows(
        forms, 0, ["form"], ["is_word", "n"], n_shards
    )
    with shard_table(forms.sparkSession, "vocabulary", n_shards) as append:
        entries = append(
            map_groups(
                partial_counts.groupBy("shard"), assign_ids_in_shard, ENTRIES_SCHEMA
            )
        )
    return PackedCounts(entries, n_shards, (1,))
