"""Schemas and helpers for reading the corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<double>",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `doc_id`, `text` and `extra_cols`, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), *extra_cols)


def exclude_doc_ids(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Drop rows of `docs` whose `doc_id` is in `excluded_docs`. Rows with a null id are kept."""
    excluded_ids = excluded_docs.select(F.col("doc_id").alias("unwanted")).hint(
        "shuffle_hash"
    )
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["unwanted"], "left_anti"
    )
