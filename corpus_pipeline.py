"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate and encode.

    spark-submit --conf spark.checkpoint.dir=… corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes `(spark, docs, data_dir)`, and all but the last preserve the input columns.
Documents are keyed by `doc_id`: rows with the same id are kept or dropped together, and rows with a
null id pass through unfiltered. Empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm.batches import SMALL_BATCHES
from tickertone.llm.decontamination import Decontaminator
from tickertone.llm.jaccard_join import JaccardJoin
from tickertone.llm.line_dedup import LineDedup
from tickertone.llm.queries import (
    read_benchmark_items,
    load_byte_pair_codec,
    train_quality_filter,
)
from tickertone.llm.tables import read_corpus_table
from tickertone.session import build_session, overridden
from tickertone.staging import store_result, workspace


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop null, blank and low-likelihood texts, using a model trained on trusted documents."""
    return train_quality_filter(spark, data_dir).keep_good(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first line of each near-duplicate group and drop documents with no lines left."""
    return LineDedup().apply(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate group. Texts without words are never grouped."""
    return JaccardJoin().keep_first(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null texts never match."""
    return Decontaminator().keep_clean(docs, read_benchmark_items(spark, data_dir))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's token `ids` and decoded-text SHA-256. Null text is treated as empty."""
    encoded_df = load_byte_pair_codec().round_trip(docs)
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    digest = F.sha2("decoded", 256).alias("decoded_sha256")
    with overridden(spark, SMALL_BATCHES):
        return store_result(encoded_df.select("doc_id", n_tokens, "ids", digest), "bpe")


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_duplicates", dedup_documents),
    ("decontamination", decontaminate),
    ("bpe", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, data_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with workspace(spark, "corpus-pipeline") as staging:
        for _, stage in filter_stages:
            docs = staging.store(stage(spark, docs, data_dir))
        return final_stage(spark, docs, data_dir)


if __name__ == "__main__":
    data_dir, output = sys.argv[1:]
    run(build_session(), data_dir).write.parquet(output)
