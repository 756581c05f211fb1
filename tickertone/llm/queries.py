"""Queries that apply each corpus operator to a whole table, as functions of `(spark, data_dir)`.

Queries that tokenize load their vocabulary from `TOKENIZER_DIR`. Where a result can be expressed
in SQL, a DuckDB reference statement accompanies the query, and the tests compare the two.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm.bpe import BytePairCodec
from tickertone.llm.decontamination import Decontaminator, split_items
from tickertone.llm.jaccard_join import JaccardJoin
from tickertone.llm.language_id import LanguageIdentifier
from tickertone.llm.line_dedup import LineDedup
from tickertone.llm.neighbours import ForestSearch
from tickertone.llm.quality import PerplexityModel, QualityFilter
from tickertone.llm.secret_scan import RULES, SecretScan
from tickertone.llm.sharding import assign_shards, shard_for_key
from tickertone.llm.tables import read_corpus_table, select_texts
from tickertone.llm.token_files import read_token_files, write_token_files
from tickertone.operators.joins import broadcast_if_small
from tickertone.session import new_scratch_folder

N_SHARDS = 16


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_items(read_corpus_table(spark, data_dir, "benchmark"))


def load_byte_pair_codec(folder: str | None = None) -> BytePairCodec:
    return BytePairCodec.load(tokenizer_file("byte_bpe_50k.tiktoken", folder))


def train_quality_filter(spark: SparkSession, data_dir: str) -> QualityFilter:
    """Train a quality filter on all documents that are labelled good and not labelled toxic."""
    labels = read_corpus_table(spark, data_dir, "labels")
    trusted_ids = labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select(
        "doc_id"
    )
    trusted_ids = broadcast_if_small(trusted_ids, trusted_ids.count())
    trusted_docs = _read_documents(spark, data_dir).join(
        trusted_ids, "doc_id", "left_semi"
    )
    return QualityFilter(PerplexityModel.fit(trusted_docs))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, with their question and answer coverage."""
    return Decontaminator().matches(
        _read_documents(spark, data_dir), read_benchmark_items(spark, data_dir)
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back token files, returning each document's location and checksum."""
    path = new_scratch_folder(spark, "token-files").path
    write_token_files(
        _read_documents(spark, data_dir), path, tokenizer_file("byte_bpe_50k.json")
    )
    return (
        read_token_files(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    deduplicated = LineDedup().shortened(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    n_removed = F.size("removed_lines").alias("n_removed")
    return deduplicated.select("row.doc_id", "text", n_removed, "removed_lines")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine for each vector whose ID is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return ForestSearch(k=5).nearest(vectors.filter("vec_id % 50 = 0"), vectors)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by five-word shingles at Jaccard similarity >= 0.75."""
    return JaccardJoin().components(_read_documents(spark, data_dir))


JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (s) GROUP BY 1, 2),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 75 * (x.n + y.n - shared.n)),
reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY 1, 2"""


def rendezvous_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 equal-weight shards, and report its shard with 17."""
    digests = select_texts(_read_documents(spark, data_dir)).select(
        "doc_id",
        (F.octet_length("text").cast("long") + 1).alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )
    shard_after_resize = shard_for_key(F.col("doc_id"), [1] * (N_SHARDS + 1)).alias(
        "grown_shard"
    )
    assignments = assign_shards(digests, [1] * N_SHARDS)
    return assignments.select(
        *digests.columns, F.lit("key").alias("law"), "shard", "slot", shard_after_resize
    )


def secret_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts of likely live secrets and examples.

    Each source is treated as an owner, and each of its distinct texts as a repository. Widely copied
    secrets count as examples. `base_sha256` hashes the spans from rules that always report, and
    `spans` also includes those supported by ownership evidence.
    """
    base_kinds = [rule.kind for rule in RULES if rule.certain]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def count_findings(field: str, value: str) -> Column:
        return F.size(filter_findings(field, value)).cast("long").alias(f"n_{value}")

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    scan_results = SecretScan().by_document(_read_documents(spark, data_dir))
    return scan_results.select(
        "doc_id",
        *(count_findings("kind", kind) for kind in base_kinds),
        F.sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
        *(
            count_findings("verdict", verdict)
            for verdict in ("live", "example", "placeholder")
        ),
        format_spans(filter_findings("verdict", "live")).alias("live_spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text with byte-level BPE, and hash the token IDs and decoded text."""
    round_tripped = load_byte_pair_codec().round_trip(_read_documents(spark, data_dir))
    return round_tripped.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and `keep` flag, using a model of the trusted documents."""
    return train_quality_filter(spark, data_dir).verdicts(
        _read_documents(spark, data_dir)
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on an 80% training split."""
    docs = _read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
