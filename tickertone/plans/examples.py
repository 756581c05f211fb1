"""Parse chat examples from JSONL, assign dataset splits, and pack examples into blocks."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone import schemas
from tickertone.functions.chat import CHATML, HEADER, Dialect, to_serving_format
from tickertone.functions.json_values import JsonMember
from tickertone.functions.numbers import floor_div
from tickertone.models.tokens import Tokenizer, whitespace_tokenizer
from tickertone.operators.packing import pack_shards
from tickertone.operators.parsing import (
    is_json,
    with_column_evaluated_once,
    with_json_object,
)

MAX_TOKENS = 2048
SHARD_SIZE = 1000
MAX_BLOCKS_PER_TASK = 16_384


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's `text`, `n_members`, and `status`: `ok`, `no_text` or `invalid_json`."""
    is_object = F.isnotnull("_record")
    status = F.when(F.isnotnull("text"), "ok").when(
        is_object | is_json("raw_line"), "no_text"
    )
    n_members = F.when(
        is_object, F.size(F.array_distinct(F.json_object_keys("raw_line")))
    )
    records = with_json_object(lines, "_record", "raw_line", schemas.EXAMPLE_FIELDS)
    return (
        with_column_evaluated_once(
            records, "text", JsonMember("_record", "text").as_string()
        )
        .withColumns(
            {"status": status.otherwise("invalid_json"), "n_members": n_members}
        )
        .drop("_record")
    )


def get_valid_examples(lines: DataFrame) -> DataFrame:
    """Return the lines that contain a valid example, with the parsed `text`."""
    return parse_lines(lines).filter(F.isnotnull("text")).drop("status", "n_members")


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines unchanged, with a rejection `reason`."""
    rejected = parse_lines(lines).filter(F.isnull("text"))
    return rejected.select(*lines.columns, F.col("status").alias("reason"))


def with_turns(examples: DataFrame) -> DataFrame:
    """Add each example's `dialect`, `prompt`, `answer` and opening marker count (`n_openers`)."""

    def split_turns(dialect: Dialect) -> Column:
        removed_bytes = F.octet_length("text") - F.octet_length(
            F.replace("text", F.lit(dialect.opener))
        )
        turns = F.struct(
            F.lit(dialect.name).alias("dialect"),
            dialect.prompt("text").alias("prompt"),
            dialect.answer("text").alias("answer"),
            (removed_bytes / len(dialect.opener)).cast("int").alias("n_openers"),
        )
        return F.when(F.contains("text", F.lit(dialect.opener)), turns)

    return (
        examples.withColumn(
            "_turns", F.coalesce(split_turns(HEADER), split_turns(CHATML))
        )
        .select(*examples.columns, "_turns.*")
        .fillna({"dialect": "none", "n_openers": 0})
    )


def for_serving(lines: DataFrame, instruction: str) -> DataFrame:
    """Convert each example's `text` to the serving format, or return `raw_line` and a `reason`."""
    converted = with_column_evaluated_once(
        parse_lines(lines), "text", to_serving_format("text", instruction)
    )
    reason = F.when(F.col("status") != "ok", F.col("status")).when(
        F.isnull("text"), "irregular"
    )
    rejected_line = F.when(F.isnull("text"), F.col("raw_line")).alias("raw_line")
    return converted.select(
        "example_id", "split_name", "text", reason.alias("reason"), rejected_line
    )


def with_new_split(examples: DataFrame, n_buckets: int = 6) -> DataFrame:
    """Assign `new_split` by text hash, so duplicates share a split and reruns are deterministic."""
    is_validation = F.pmod(F.xxhash64("text"), F.lit(n_buckets)) == 0
    return examples.withColumn(
        "new_split", F.when(is_validation, "valid").otherwise("train")
    )


def with_token_counts(
    df: DataFrame, tokenizer: Tokenizer = whitespace_tokenizer
) -> DataFrame:
    """Add the token count of each `text` as `n_tokens`."""
    return df.withColumn("n_tokens", tokenizer(F.col("text")).cast("long"))


def is_oversized(max_tokens: int = MAX_TOKENS) -> Column:
    """Return whether an example's `n_tokens` exceeds the block token limit."""
    return (F.col("n_tokens") > max_tokens).alias("oversized")


def packed_blocks(
    examples: DataFrame, assignments: DataFrame, n_blocks: int
) -> DataFrame:
    """Concatenate example texts into the blocks assigned by `pack_sequence`, in block order.

    Block numbers are contiguous, so they can be range-partitioned without a sampling pass.
    Texts are concatenated per shard first, since a block can hold any number of empty examples.
    """
    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    blocks_per_task = min(n_blocks // parallelism + 1, MAX_BLOCKS_PER_TASK)
    concatenated_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("example_id", "text")))["text"], ""
    )
    size_exprs = (F.sum(name).alias(name) for name in ("n_examples", "n_tokens"))
    agg_exprs = (
        F.min("example_id").alias("example_id"),
        *size_exprs,
        concatenated_text.alias("text"),
    )
    return (
        examples.selectExpr("example_id", r"text || '\n' AS text", "1 AS n_examples")
        .join(assignments, "example_id")
        .withColumn("task", floor_div(F.col("block_no"), blocks_per_task).cast("int"))
        .repartitionById(max(1, math.ceil(n_blocks / blocks_per_task)), "task")
        .groupBy("task", "block_no", floor_div(F.col("example_id"), SHARD_SIZE))
        .agg(*agg_exprs)
        .groupBy("task", "block_no")
        .agg(*agg_exprs)
        .selectExpr(
            "block_no",
            "example_id AS first_example_id",
            "n_examples",
            "n_tokens",
            "text",
        )
        .sortWithinPartitions("block_no")
    )


def packed_shards(
    examples: DataFrame, max_tokens: int = MAX_TOKENS, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Pack examples into blocks by `n_tokens` within each id shard, using a single shuffle."""
    items = examples.select("example_id", "n_tokens", "text")
    return pack_shards(items, [max_tokens], shard_size).select(
        "shard", "block_no", *_block_content_columns()
    )


def block_assignments(
    examples: DataFrame, max_tokens: int = MAX_TOKENS, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Pack examples by `n_tokens` and return each one's shard, block and in-block token offset."""
    blocks = pack_shards(
        examples.select("example_id", "n_tokens"), [max_tokens], shard_size
    )
    block_window = Window.partitionBy("shard", "block_no").orderBy("example_id")
    offset = F.sum("n_tokens").over(block_window) - F.col("n_tokens")
    return blocks.select("shard", "block_no", F.inline("items")).select(
        "example_id",
        "shard",
        "block_no",
        "n_tokens",
        offset.alias("token_offset"),
        is_oversized(max_tokens),
    )


def packing_density(
    examples: DataFrame,
    token_limits: Sequence[int] = (512, 1024, 2048, 4096),
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Report example, token and block counts and the mean fill ratio for each token limit."""
    blocks = pack_shards(
        examples.select("example_id", "n_tokens"), list(token_limits), shard_size
    )
    n_tokens = F.col("n_tokens")
    limit = F.col("max_tokens")
    return (
        blocks.select(limit, *_block_size_columns())
        .groupBy(limit)
        .agg(
            F.sum("n_examples").alias("n_examples"),
            F.sum(n_tokens).alias("n_tokens"),
            F.count("*").alias("n_blocks"),
            F.count_if(n_tokens > limit).alias("n_oversized"),
            F.avg(F.least(n_tokens, limit) / limit).alias("fill"),
        )
    )


def _block_size_columns() -> list[Column]:
    n_tokens = F.aggregate(
        "items.n_tokens", F.lit(0).cast("long"), lambda total, n: total + n
    )
    return [
        F.size("items").cast("long").alias("n_examples"),
        n_tokens.alias("n_tokens"),
    ]


def _block_content_columns() -> list[Column]:
    return [
        *_block_size_columns(),
        F.concat(F.array_join("items.text", "\n"), F.lit("\n")).alias("text"),
    ]
