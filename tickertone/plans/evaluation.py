"""Evaluate student predictions against validation examples and mine hard negatives.

Header examples have a single ground-truth sentiment. ChatML examples have one per company.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.chat import CHATML, HEADER, Dialect
from tickertone.functions.json_values import JsonMember
from tickertone.functions.text import strip
from tickertone.functions.verdicts import first_score, extract_ratings
from tickertone.operators.parsing import (
    is_json,
    with_column_evaluated_once,
    with_json_object,
)
from tickertone.operators.reduce import union_all
from tickertone.plans.completions import with_signals

TOLERANCE = 0.5
SHIPPED_ITERATION = 200

Reader = Callable[[DataFrame, str, Column], DataFrame]


@dataclass(frozen=True)
class Rubric:
    """Parsing and comparison rules for one answer format.

    `read` adds `is_json` and parses the scores into the named column (null on a schema mismatch).
    `mismatch` compares a parsed `predicted` with `truth` and returns the failure reason or null.
    `max_tokens` is a token budget large enough for the student to answer in this format.
    """

    dialect: Dialect
    read: Reader
    mismatch: Callable[[float], Column]
    max_tokens: int

    def with_truth(self, examples: DataFrame) -> DataFrame:
        """Add `truth`, null if the example uses another dialect or its answer is malformed."""
        return self.read(examples, "truth", self.dialect.answer("text")).drop("is_json")

    def predictions(self, replies: DataFrame) -> DataFrame:
        """Parse non-null completions into distinct predictions per example and checkpoint."""
        completions = replies.filter(F.isnotnull("completion"))
        parsed = self.read(completions, "predicted", strip("completion"))
        digest_cols = ["prompt_digest"] if "prompt_digest" in replies.columns else []
        return parsed.select(
            "example_id", "iteration", "is_json", "predicted", *digest_cols
        ).distinct()

    def prompt_digest(self) -> Column:
        """Hash the prompt to detect stale replies to an earlier example with the same id."""
        return F.xxhash64(self.dialect.prompt("text"))

    def grade(
        self, examples: DataFrame, replies: DataFrame, tolerance: float
    ) -> DataFrame:
        """Add `predicted`, `gradable`, `tested` and `failure` to examples with a `truth` column."""
        predictions = self.predictions(replies).withColumnRenamed(
            "example_id", "answers_id"
        )
        join_condition = F.col("example_id") == F.col("answers_id")
        if "prompt_digest" in replies.columns:
            join_condition &= F.col("prompt_digest") == self.prompt_digest()
        grade_cols = {
            "dialect": F.lit(self.dialect.name),
            "gradable": F.isnotnull("truth"),
            "tested": is_tested(),
            "failure": self.failure(tolerance),
        }
        graded = examples.join(predictions, join_condition, "left").withColumns(
            grade_cols
        )
        return graded.select(*examples.columns, "predicted", *grade_cols)

    def failure(self, tolerance: float = TOLERANCE) -> Column:
        """Return the failure reason, or null on a pass or a missing ground truth or prediction."""
        parse_error = F.when(~F.col("is_json"), "invalid_json").when(
            F.isnull("predicted"), "bad_shape"
        )
        return F.when(is_tested(), parse_error.otherwise(self.mismatch(tolerance)))


def is_tested() -> Column:
    """Return whether an example has both a ground truth and a model answer."""
    return F.isnotnull("truth") & F.isnotnull("is_json")


def _read_sentiment(rows: DataFrame, name: str, answer: Column) -> DataFrame:
    parsed = with_json_object(
        rows.withColumn("_answer", answer), name, "_answer", ["sentiment"]
    )
    output_cols = {
        "is_json": F.isnotnull(name) | is_json("_answer"),
        name: JsonMember(name, "sentiment").as_number(),
    }
    return parsed.withColumns(output_cols).drop("_answer")


def _sentiment_mismatch(tolerance: float) -> Column:
    return F.when(_absolute_error() > tolerance, "sentiment_error")


def _read_ratings(rows: DataFrame, name: str, answer: Column) -> DataFrame:
    def is_complete(rating: Column) -> Column:
        return rating["ticker"].isNotNull() & rating["sentiment"].isNotNull()

    parsed = with_column_evaluated_once(
        with_signals(rows, answer), name, extract_ratings("signals")
    )
    output_cols = {
        "is_json": F.isnotnull(name) | is_json("remainder"),
        name: F.when(F.forall(name, is_complete), F.col(name)),
    }
    return parsed.withColumns(output_cols).drop("signals", "remainder")


def _ratings_mismatch(tolerance: float) -> Column:
    def exceeds_tolerance(ticker: Column) -> Column:
        return (
            F.abs(first_score("predicted", ticker) - first_score("truth", ticker))
            > tolerance
        )

    has_missing_ticker = F.size(F.array_except("truth.ticker", "predicted.ticker")) > 0
    has_sentiment_error = F.exists("truth.ticker", exceeds_tolerance)
    return F.when(has_missing_ticker, "missing_ticker").when(
        has_sentiment_error, "sentiment_error"
    )


SENTIMENT_RUBRIC = Rubric(HEADER, _read_sentiment, _sentiment_mismatch, max_tokens=150)
PER_COMPANY_RUBRIC = Rubric(CHATML, _read_ratings, _ratings_mismatch, max_tokens=300)
ALL_RUBRICS = (SENTIMENT_RUBRIC, PER_COMPANY_RUBRIC)


def split_by_rubric(
    examples: DataFrame, rubrics: Sequence[Rubric]
) -> Iterator[tuple[Rubric, DataFrame]]:
    """Yield (rubric, examples), assigning each example to the first rubric that parses its `truth`.

    Examples that no rubric can parse are assigned to the last one, with a null `truth`.
    """
    *leading_rubrics, last_rubric = rubrics
    for rubric in leading_rubrics:
        parsed = rubric.with_truth(examples)
        yield rubric, parsed.filter(F.isnotnull("truth"))
        examples = parsed.filter(F.isnull("truth")).drop("truth")
    yield last_rubric, last_rubric.with_truth(examples)


def grade_checkpoint(
    examples: DataFrame,
    replies: DataFrame,
    iteration: int = SHIPPED_ITERATION,
    rubrics: Sequence[Rubric] = ALL_RUBRICS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Evaluate one checkpoint, adding `gradable`, `tested` and `failure` to every example.

    With a single rubric, the result also includes that rubric's `truth` and `predicted`.
    """
    replies = replies.filter(F.col("iteration") == iteration)
    graded_dfs = [
        rubric.grade(subset, replies, tolerance)
        for rubric, subset in split_by_rubric(examples, rubrics)
    ]
    if len(graded_dfs) == 1:
        return graded_dfs[0]
    return union_all(*(df.drop("truth", "predicted") for df in graded_dfs))


def errors_by_checkpoint(examples: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the ground truth and prediction per example and checkpoint, even if unanswered.

    Checkpoints are collected into one small array, which scales with training length, not the data.
    """
    checkpoints = (
        replies.select("iteration").distinct().agg(F.collect_list("iteration")).scalar()
    )
    return (
        _get_ground_truth(examples)
        .withColumn("checkpoints", checkpoints)
        .withColumn("iteration", F.explode("checkpoints"))
        .join(
            SENTIMENT_RUBRIC.predictions(replies), ["example_id", "iteration"], "left"
        )
        .select(
            "example_id",
            "iteration",
            "truth",
            is_tested().alias("answered"),
            "predicted",
            _absolute_error().alias("abs_error"),
        )
    )


def checkpoint_report(examples: DataFrame, replies: DataFrame) -> DataFrame:
    """Report examples tested, failures by reason, and mean absolute error per checkpoint."""
    failure_counts = [
        F.count_if(F.col("failure") == reason).alias(f"n_{reason}")
        for reason in ("invalid_json", "bad_shape", "sentiment_error")
    ]
    return (
        _grade_all_checkpoints(examples, replies)
        .groupBy("iteration")
        .agg(
            F.count("*").alias("n_tested"),
            *failure_counts,
            F.count_if(F.isnull("failure")).alias("n_passed"),
            F.avg(_absolute_error()).alias("mean_abs_error"),
        )
    )


def regressions(examples: DataFrame, replies: DataFrame) -> DataFrame:
    """Return examples that fail at their latest tested checkpoint but passed at an earlier one."""
    passed_iteration = F.when(F.isnull("failure"), F.col("iteration"))
    return (
        _grade_all_checkpoints(examples, replies)
        .groupBy("example_id")
        .agg(
            F.max("iteration").alias("last_iteration"),
            F.max(passed_iteration).alias("last_passed_iteration"),
            F.count("*").alias("n_tested"),
            F.count(passed_iteration).alias("n_passed"),
        )
        .filter(F.col("last_passed_iteration") < F.col("last_iteration"))
    )


def with_hard_examples_moved(training: DataFrame, graded: DataFrame) -> DataFrame:
    """Union both splits, flagging validation failures as `is_hard` with `new_split` = `train`."""
    validation = graded.select(
        *training.columns, F.isnotnull("failure").alias("is_hard")
    )
    new_split = F.when(F.col("is_hard"), "train").otherwise(F.col("split_name"))
    combined = training.withColumn("is_hard", F.lit(False)).unionByName(validation)
    return combined.withColumn("new_split", new_split)


def _get_ground_truth(examples: DataFrame) -> DataFrame:
    labelled = SENTIMENT_RUBRIC.with_truth(examples).filter(F.isnotnull("truth"))
    return labelled.select("example_id", "truth")


def _grade_all_checkpoints(examples: DataFrame, replies: DataFrame) -> DataFrame:
    tested = _get_ground_truth(examples).join(
        SENTIMENT_RUBRIC.predictions(replies), "example_id"
    )
    return tested.withColumn("failure", SENTIMENT_RUBRIC.failure())


def _absolute_error() -> Column:
    return F.abs(F.col("predicted") - F.col("truth"))
