"""Label a corpus with a teacher model and build the student's training files."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone import schemas
from tickertone.functions.chat import STUDENT_INSTRUCTION, TEACHER_INSTRUCTION
from tickertone.models.interfaces import Teacher
from tickertone.models.settings import TEACHER_POLICY
from tickertone.models.tokens import Tokenizer, whitespace_tokenizer
from tickertone.operators.calls import CallPolicy, process_in_batches
from tickertone.plans import completions, distillation, examples
from tickertone.plans.distillation import TEACHER_TEMPERATURE, filter_split
from tickertone.session import cached
from tickertone.sources.files import Folder
from tickertone.sources.manifests import write_manifest
from tickertone.sources.stored import AppendTable, SnapshotTable

logger = logging.getLogger(__name__)

AUGMENTATION_INSTRUCTION = (
    "You label market commentary. Reply in three parts and with nothing else. "
    "One: the line [Augmented Text] and then the input; if it names a single company, extend it by "
    "a plausible sentence on how a competitor compares. "
    "Two: your reasoning about each company, between <think> and </think>. "
    "Three: a JSON array with one object per company, each with the members ticker, "
    "sentiment (a number from -1 to 1) and reasoning (one short sentence)."
)

_DISTILLED_RECORD_SCHEMA = "text_id bigint, reply_id bigint, text string"


@dataclass(frozen=True)
class DistillationResult:
    """The training example dataset, with counts of the split's processed and skipped replies."""

    dataset: AppendTable
    n_processed: int
    n_skipped: dict[str, int]


def label_texts(
    texts: DataFrame,
    teacher: Teacher,
    output: Folder,
    policy: CallPolicy = TEACHER_POLICY,
    temperature: float = TEACHER_TEMPERATURE,
    instruction: Column | str = TEACHER_INSTRUCTION,
) -> AppendTable:
    """Append the teacher's reply or error for each text to a `teacher_replies` table.

    Texts that already have a stored reply with a think tag are skipped.
    """
    table = AppendTable(output, schemas.TEACHER_REPLIES)

    def label_batch(batch: DataFrame) -> None:
        requests = distillation.with_messages(batch, instruction)
        replies = distillation.ask_teacher(requests, teacher, policy, temperature)
        table.append_numbered(replies, "reply_id")

    already_labeled = table.read().filter(distillation.skip_reason().isNull())
    process_in_batches(
        texts.join(already_labeled, "text_id", "left_anti"), policy, label_batch
    )
    return table


def augment_texts(
    texts: DataFrame,
    teacher: Teacher,
    output: Folder,
    policy: CallPolicy = TEACHER_POLICY,
    temperature: float = TEACHER_TEMPERATURE,
) -> AppendTable:
    """Have the teacher extend and score each non-blank text using the detailed augmentation prompt.

    Single-company texts are sent with a competitor drawn from the input texts, which keeps the
    teacher from inventing companies.
    """
    with_competitors = distillation.with_competitor(
        completions.filter_non_blank(texts).select("text_id", "text")
    )
    instruction = distillation.suggesting_competitor(AUGMENTATION_INSTRUCTION)
    return label_texts(
        with_competitors, teacher, output, policy, temperature, instruction
    )


def write_pending(
    corpus: DataFrame, replies: DataFrame, output: Folder, split_name: str = "train"
) -> SnapshotTable:
    """Write the texts that still need teacher labels as the corpus for the next run."""
    table = SnapshotTable(
        output,
        "text_id bigint, split_name string, text string,"
        " n_attempts bigint, reason string, last_error string",
    )
    pending = distillation.pending_texts(filter_split(corpus, split_name), replies)
    table.replace(pending.withColumn("split_name", F.lit(split_name)))
    return table


def write_replies_by_verdict(replies: DataFrame, output: Folder) -> SnapshotTable:
    """Write replies in one pass, partitioned by whether they are valid for training.

    Valid replies go to `verdict=kept`. The rest go to `verdict=rejected` with their full response
    and the rejection reason in `outcome`.
    """
    schema = f"{schemas.TEACHER_REPLIES}, outcome string, input string, answer string"
    table = SnapshotTable(output, f"{schema}, verdict string", partition_by="verdict")
    is_rejected = F.col("outcome") != "kept"
    verdict_columns = {
        "verdict": F.when(is_rejected, "rejected").otherwise("kept"),
        "response": F.when(is_rejected, F.col("response")),
    }
    table.replace(distillation.judge_replies(replies).withColumns(verdict_columns))
    return table


def distill(
    corpus: DataFrame,
    replies: DataFrame,
    output: Folder,
    split_name: str = "train",
    instruction: str = STUDENT_INSTRUCTION,
    strict: bool = False,
) -> DistillationResult:
    """Append a chat example to `<output>/examples` for each text that does not have one yet.

    Failed replies and those without a think tag are recorded in `<output>/skipped` with the reason.
    If `strict`, so are replies with an empty text or an invalid answer.
    """
    split_texts = filter_split(corpus, split_name)
    dataset = _example_dataset(output)
    skipped = AppendTable(
        output / "skipped",
        "reply_id bigint, text_id bigint, reason string, call_error string",
    )
    split_replies = replies.join(split_texts, "text_id", "left_semi")
    with cached(distillation.with_rejection_reason(split_replies, strict)) as validated:
        skipped.append_missing(validated.filter(F.isnotnull("reason")), "reply_id")
        dataset.append_missing(
            distillation.training_examples(validated, instruction), "text_id"
        )
        counts_by_reason = dict(validated.groupBy("reason").count().collect())

    n_processed = sum(counts_by_reason.values())
    counts_by_reason.pop(None, None)
    logger.info("processed %d replies and skipped %s", n_processed, counts_by_reason)
    return DistillationResult(dataset, n_processed, counts_by_reason)


def distill_and_pack(
    corpus: DataFrame,
    replies: DataFrame,
    output: Folder,
    tokenizer: Tokenizer = whitespace_tokenizer,
    max_tokens: int = examples.MAX_TOKENS,
    instruction: str = STUDENT_INSTRUCTION,
) -> SnapshotTable:
    """Distill the training split and pack it by shard into `<output>/packed`.

    Each output folder holds a single build, and completed stages are skipped on rerun.
    `<output>/manifest.json` lists the packed files.
    """
    if (
        stored_instruction := output.remember("_instruction.json", lambda: instruction)
    ) != instruction:
        raise ValueError(
            f"{output.path} holds a build under the instruction {stored_instruction!r}"
        )
    dataset = _example_dataset(output)
    packed = SnapshotTable(
        output / "packed",
        "shard bigint, block_no bigint, n_examples bigint, n_tokens bigint, text string",
        "json",
    )
    if not dataset.loads.latest():
        distill(corpus, replies, output, instruction=instruction)
    if not packed.versions.latest():
        chat_examples = dataset.read().withColumnRenamed("text_id", "example_id")
        with_counts = examples.with_token_counts(chat_examples, tokenizer)
        packed.replace(examples.packed_shards(with_counts, max_tokens))
    write_manifest(output, {"train": packed.versions.latest()}, instruction)
    return packed


def _example_dataset(output: Folder) -> AppendTable:
    return AppendTable(output / "examples", _DISTILLED_RECORD_SCHEMA, "json")
