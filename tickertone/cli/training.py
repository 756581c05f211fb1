"""Commands for preparing and refining the student model's training data."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tickertone.functions.chat import STUDENT_INSTRUCTION
from tickertone.jobs import datasets, learning, teaching
from tickertone.models.settings import configured_backend
from tickertone.models.tokens import Tokenizer, file_tokenizer, whitespace_tokenizer
from tickertone.plans.completions import Generator
from tickertone.plans.distillation import TEACHER_TEMPERATURE, first_texts, filter_split
from tickertone.plans.evaluation import SHIPPED_ITERATION, TOLERANCE
from tickertone.plans.examples import MAX_TOKENS
from tickertone.sources.files import Folder
from tickertone.sources.jsonl import read_lines
from tickertone.sources.manifests import MANIFEST_FILE
from tickertone.sources.tables import read_as

Report = dict[str, Any]


def label(
    spark: SparkSession,
    corpus: str,
    output: str,
    split: str = "train",
    first: int | None = None,
    temperature: float = TEACHER_TEMPERATURE,
    augment: bool = False,
) -> Report:
    """Send the texts of a split to spark.tickertone.teacher and store its replies.

    A rerun sends only the texts that have no usable reply in the output yet.
    """
    teacher = configured_backend(spark, "teacher")
    corpus_df = read_as(spark, corpus, "corpus_texts")
    texts_df = (
        filter_split(corpus_df, split)
        if first is None
        else first_texts(corpus_df, split, first)
    )
    label_fn = teaching.augment_texts if augment else teaching.label_texts
    replies_df = label_fn(
        texts_df, teacher.call, Folder(spark, output), teacher.policy, temperature
    ).read()
    return (
        replies_df.selectExpr("count(*) AS replies", "count(call_error) AS failed")
        .first()
        .asDict()
    )


def distill(
    spark: SparkSession,
    corpus: str,
    replies: str,
    output: str,
    split: str = "train",
    instruction: str = STUDENT_INSTRUCTION,
    strict: bool = False,
) -> Report:
    """Append a chat example to <output>/examples for each text that has a teacher reply.

    With --strict, also skip replies with an empty text or an invalid answer.
    """
    result = teaching.distill(
        read_as(spark, corpus, "corpus_texts"),
        read_as(spark, replies, "teacher_replies"),
        Folder(spark, output),
        split,
        instruction,
        strict,
    )
    return {"processed": result.n_processed, "skipped": result.n_skipped}


def distill_and_pack(
    spark: SparkSession,
    corpus: str,
    replies: str,
    output: str,
    tokenizer: str | None = None,
    max_tokens: int = MAX_TOKENS,
    instruction: str = STUDENT_INSTRUCTION,
) -> Report:
    """Distill the training split and pack it by shard. A rerun reuses completed stages."""
    packed_table = teaching.distill_and_pack(
        read_as(spark, corpus, "corpus_texts"),
        read_as(spark, replies, "teacher_replies"),
        Folder(spark, output),
        _load_tokenizer(tokenizer),
        max_tokens,
        instruction,
    )
    return {"packed": packed_table.versions.latest().path}


def check_examples(
    spark: SparkSession, examples: str, output: str, strict: bool = False
) -> Report:
    """Quarantine lines that are not valid chat examples. With --strict, fail on the first one."""
    folder = Folder(spark, output)
    datasets.quarantine_invalid_lines(
        read_lines(Folder(spark, examples), examples), folder, strict
    )
    return {
        "quarantined": 0 if strict else datasets.quarantine_table(folder).read().count()
    }


def resplit(
    spark: SparkSession, examples: str, output: str, valid_one_in: int = 6
) -> Report:
    """Split examples into <output>/train and <output>/valid, with no text appearing in both."""
    lines_df = read_lines(Folder(spark, examples), examples)
    assigned_df = datasets.resplit(lines_df, Folder(spark, output), valid_one_in)
    return dict(assigned_df.groupBy("new_split").count().collect())


def release(
    spark: SparkSession,
    train: str,
    valid: str,
    output: str,
    instruction: str = STUDENT_INSTRUCTION,
) -> Report:
    """Rewrite both files under the serving instruction, and list them in <output>/manifest.json."""
    folder = Folder(spark, output)
    datasets.release(_read_splits(spark, train, valid), folder, instruction)
    n_quarantined = datasets.quarantine_table(folder).read().count()
    return {"manifest": (folder / MANIFEST_FILE).path, "quarantined": n_quarantined}


def pack(
    spark: SparkSession,
    train: str,
    output: str,
    tokenizer: str | None = None,
    max_tokens: int = MAX_TOKENS,
    strict: bool = False,
    instruction: str | None = None,
) -> Report:
    """Pack training examples into blocks, preserving their order, and overwrite <output>/packed.

    Invalid lines go to <output>/quarantine, or fail the job if --strict is set.
    <output>/manifest.json lists the packed files.
    """
    lines_df = read_lines(Folder(spark, train), "train")
    folder = Folder(spark, output)
    result = datasets.pack(
        lines_df, folder, _load_tokenizer(tokenizer), max_tokens, strict, instruction
    )
    path = result.dataset.versions.latest().path
    return {"examples": result.n_examples, "blocks": result.n_blocks, "packed": path}


def mine(
    spark: SparkSession,
    valid: str,
    output: str,
    replies: str | None = None,
    iteration: int = SHIPPED_ITERATION,
    tolerance: float = TOLERANCE,
) -> Report:
    """Overwrite <output>/hard_negatives with the validation examples a model checkpoint fails.

    Recorded --replies identify each example by its zero-based line number. Without --replies,
    call spark.tickertone.model and cache its replies in <output>/student_replies.
    """
    lines_df = read_lines(Folder(spark, valid), "valid")
    folder = Folder(spark, output)
    if replies is None:
        student = Generator.of(configured_backend(spark, "model"))
        cache = datasets.run_validation_inference(
            lines_df, student, folder / "student_replies", iteration
        )
        replies_df = cache.attempts.read()
    else:
        replies_df = _read_student_replies(spark, replies)
    result = datasets.mine(lines_df, replies_df, folder, iteration, tolerance=tolerance)
    return {"tested": result.n_tested, "mined": result.n_mined}


def reinject(
    spark: SparkSession,
    train: str,
    valid: str,
    replies: str,
    output: str,
    iteration: int = SHIPPED_ITERATION,
) -> Report:
    """Write new <output>/train and <output>/valid splits, with hard negatives moved to training."""
    lines_df = _read_splits(spark, train, valid)
    replies_df = _read_student_replies(spark, replies)
    reassigned_df = datasets.reinject(
        lines_df, replies_df, Folder(spark, output), iteration
    )
    return {"moved": reassigned_df.filter("is_hard").count()}


def train_student(
    spark: SparkSession, corpus: str, replies: str, model_folder: str
) -> Report:
    """Train a lightweight student scorer on the teacher's scores and report its error metrics."""
    corpus_df = read_as(spark, corpus, "corpus_texts")
    replies_df = read_as(spark, replies, "teacher_replies")
    return learning.train_student(
        corpus_df, replies_df, Folder(spark, model_folder)
    ).metrics


def improve_student(
    spark: SparkSession, corpus: str, replies: str, output: str, cycles: int = 3
) -> Report:
    """Train the student scorer, move mispredicted validation texts into training, and repeat."""
    corpus_df = read_as(spark, corpus, "corpus_texts")
    replies_df = read_as(spark, replies, "teacher_replies")
    history_df = learning.improve_student(
        corpus_df, replies_df, Folder(spark, output), cycles
    )
    return {"mined": history_df.filter("mined").count()}


def _read_splits(spark: SparkSession, train: str, valid: str) -> DataFrame:
    train_df = read_lines(Folder(spark, train), "train")
    return train_df.unionByName(read_lines(Folder(spark, valid), "valid"))


def _read_student_replies(spark: SparkSession, path: str) -> DataFrame:
    """Read a `student_replies` table, including prompt digests if `mine` wrote it."""
    attempts = datasets.student_replies_table(Folder(spark, path)).attempts
    return (
        attempts.read()
        if attempts.loads.latest()
        else read_as(spark, path, "student_replies")
    )


def _load_tokenizer(path: str | None) -> Tokenizer:
    return file_tokenizer(path) if path else whitespace_tokenizer
