"""Jobs for validating, splitting and packing example files, and for mining hard negatives.

Input DataFrames use the `example_lines` schema; `sources.jsonl.read_lines` creates them from
JSON Lines files.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone import schemas
from tickertone.functions.chat import STUDENT_INSTRUCTION
from tickertone.models.tokens import Tokenizer, whitespace_tokenizer
from tickertone.operators.packing import pack_sequence
from tickertone.plans import evaluation, examples
from tickertone.plans.completions import Generator
from tickertone.plans.distillation import filter_split
from tickertone.plans.evaluation import (
    ALL_RUBRICS,
    SHIPPED_ITERATION,
    TOLERANCE,
    Rubric,
)
from tickertone.session import checkpoint
from tickertone.sources.commits import Commits
from tickertone.sources.files import Folder
from tickertone.sources.jsonl import replace_lines
from tickertone.sources.manifests import write_manifest
from tickertone.sources.replies import ReplyCache
from tickertone.sources.stored import SnapshotTable
from tickertone.staging import workspace

logger = logging.getLogger(__name__)

SPLITS = ("train", "valid")

_PACKED_BLOCK_SCHEMA = """
    block_no bigint, first_example_id bigint, n_examples bigint, n_tokens bigint, text string
"""


class UnreadableLineError(ValueError):
    """Raised in strict mode when a line of an example file is not a valid example."""


@dataclass(frozen=True)
class PackingResult:
    """The packed dataset with its example and block counts."""

    dataset: SnapshotTable
    n_examples: int
    n_blocks: int


@dataclass(frozen=True)
class MiningResult:
    """The mined hard negatives with counts of tested and failed examples."""

    hard_negatives: DataFrame
    n_tested: int
    n_mined: int


def quarantine_table(output: Folder) -> SnapshotTable:
    """Return the table under `output` that holds raw rejected lines and their rejection reasons."""
    return SnapshotTable(
        output / "quarantine", f"{schemas.EXAMPLE_LINES}, reason string"
    )


def quarantine_invalid_lines(
    lines_df: DataFrame, output: Folder, strict: bool = False
) -> None:
    """Quarantine lines that are not valid examples or, if `strict`, raise on the first one."""
    rejected_df = examples.get_rejected_lines(lines_df)
    if not strict:
        quarantine_table(output).replace(rejected_df)
    elif line := rejected_df.orderBy("example_id").first():
        raise UnreadableLineError(
            f"line {line.example_id} of {line.split_name}: {line.reason}"
        )


def write_splits(assigned_df: DataFrame, output: Folder) -> None:
    """Overwrite `<output>/train` and `<output>/valid`, routing each line by its `new_split`."""
    for name in SPLITS:
        split_df = assigned_df.filter(F.col("new_split") == name)
        replace_lines(split_df, output / name, order=("split_name", "example_id"))


def resplit(lines_df: DataFrame, output: Folder, valid_one_in: int = 6) -> DataFrame:
    """Reassign all examples to splits so that no text leaks between training and validation."""
    assigned_df = checkpoint(
        examples.with_new_split(examples.get_valid_examples(lines_df), valid_one_in)
    )
    write_splits(assigned_df, output)
    return assigned_df


def pack(
    lines_df: DataFrame,
    output: Folder,
    tokenizer: Tokenizer = whitespace_tokenizer,
    max_tokens: int = examples.MAX_TOKENS,
    strict: bool = False,
    instruction: str | None = None,
) -> PackingResult:
    """Pack examples in order into blocks of `max_tokens` and overwrite `<output>/packed`.

    The first pass keeps only token counts and invalid lines. Blocks are assigned from the counts,
    and a second pass adds each text to its block, so no text is tokenized twice.
    `<output>/manifest.json` lists the files and records the examples' `instruction`, if given.
    """
    counted_df = examples.with_token_counts(examples.parse_lines(lines_df), tokenizer)
    is_invalid = F.col("status") != "ok"
    invalid_line = F.when(is_invalid, F.col("raw_line")).alias("raw_line")
    sizes_df = checkpoint(
        counted_df.select(
            "example_id", "split_name", "status", "n_tokens", invalid_line
        )
    )
    quarantine_invalid_lines(sizes_df.filter(is_invalid), output, strict)

    assignments_df = checkpoint(pack_sequence(sizes_df.filter(~is_invalid), max_tokens))
    n_examples, last_block = assignments_df.agg(F.count("*"), F.max("block_no")).first()
    n_blocks = last_block + 1 if n_examples else 0
    dataset = SnapshotTable(output / "packed", _PACKED_BLOCK_SCHEMA, "json")
    dataset.replace(
        examples.packed_blocks(
            examples.get_valid_examples(lines_df), assignments_df, n_blocks
        )
    )
    write_manifest(output, {"train": dataset.versions.latest()}, instruction)
    logger.info("packed %d examples into %d blocks", n_examples, n_blocks)
    return PackingResult(dataset, n_examples, n_blocks)


def release(
    lines_df: DataFrame, output: Folder, instruction: str = STUDENT_INSTRUCTION
) -> None:
    """Publish the `train` and `valid` examples for training, in the serving prompt format.

    Every chat is converted to ChatML with `instruction` as its system prompt. Invalid lines and
    chats with an unexpected turn structure are quarantined. `<output>/manifest.json` is written
    last, so an interrupted run leaves the previous release intact.
    """
    versions = Commits(output, "version")
    in_release = F.col("split_name").isin(*SPLITS)
    with workspace(
        lines_df.sparkSession, "release"
    ) as scratch, versions.add() as staging:
        serving_df = scratch.store(
            examples.for_serving(lines_df.filter(in_release), instruction)
        )
        quarantine_table(output).replace(serving_df.filter(F.isnotnull("reason")))
        for name in SPLITS:
            split_df = (
                filter_split(serving_df, name)
                .filter(F.isnull("reason"))
                .orderBy("example_id")
            )
            split_df.select("example_id", "text").write.json((staging / name).path)
    write_manifest(
        output, {name: versions.latest() / name for name in SPLITS}, instruction
    )


def student_replies_table(folder: Folder) -> ReplyCache:
    """Return a `student_replies` cache keyed by example, iteration and prompt digest."""
    schema = f"{schemas.STUDENT_REPLIES}, call_error string, prompt_digest bigint"
    return ReplyCache(folder, schema, ("example_id", "iteration", "prompt_digest"))


def run_validation_inference(
    lines_df: DataFrame,
    student: Generator,
    output: Folder,
    iteration: int = SHIPPED_ITERATION,
    rubrics: Sequence[Rubric] = ALL_RUBRICS,
) -> ReplyCache:
    """Run a served model checkpoint on each gradable example, in its dialect and at temperature 0.

    Replies are cached: an example is resent only if its call failed or its prompt has changed.
    """
    cache = student_replies_table(output)
    for rubric, rubric_df in evaluation.split_by_rubric(
        examples.get_valid_examples(lines_df), rubrics
    ):
        generator = replace(student, max_tokens=rubric.max_tokens, temperature=0.0)
        requests_df = rubric_df.filter(F.isnotnull("truth")).select(
            "example_id",
            F.lit(iteration).alias("iteration"),
            rubric.prompt_digest().alias("prompt_digest"),
            rubric.dialect.prompt("text").alias("prompt"),
        )
        cache.fill(
            requests_df,
            partial(generator.complete_prompts, prompt="prompt"),
            student.policy,
        )
    return cache


def mine(
    lines_df: DataFrame,
    replies_df: DataFrame,
    output: Folder,
    iteration: int = SHIPPED_ITERATION,
    rubrics: Sequence[Rubric] = ALL_RUBRICS,
    tolerance: float = TOLERANCE,
) -> MiningResult:
    """Overwrite `<output>/hard_negatives` with the raw lines on which a model checkpoint fails."""
    parsed_df = examples.parse_lines(lines_df)
    graded_df = checkpoint(
        evaluation.grade_checkpoint(
            parsed_df, replies_df, iteration, rubrics, tolerance
        )
    )
    reason = F.when(F.isnull("text"), F.col("status")).otherwise("no_truth")
    quarantine_table(output).replace(
        graded_df.filter("NOT gradable").withColumn("reason", reason)
    )

    hard_negatives_df = graded_df.filter(F.isnotnull("failure"))
    replace_lines(hard_negatives_df, output / "hard_negatives")
    n_tested, n_mined = graded_df.agg(F.count_if("tested"), F.count("failure")).first()
    logger.info("tested %d examples and mined %d hard negatives", n_tested, n_mined)
    return MiningResult(hard_negatives_df, n_tested, n_mined)


def reinject(
    lines_df: DataFrame,
    replies_df: DataFrame,
    output: Folder,
    iteration: int = SHIPPED_ITERATION,
    rubrics: Sequence[Rubric] = ALL_RUBRICS,
) -> DataFrame:
    """Write the next version of both splits, with a checkpoint's hard negatives moved to training.

    The output is always rebuilt from the original splits, so reruns are idempotent.
    """
    original_df = examples.get_valid_examples(lines_df)
    train_df = filter_split(original_df, "train")
    validation_df = filter_split(original_df, "valid")
    graded_df = evaluation.grade_checkpoint(
        validation_df, replies_df, iteration, rubrics
    )
    reassigned_df = checkpoint(evaluation.with_hard_examples_moved(train_df, graded_df))
    write_splits(reassigned_df, output)
    return reassigned_df
