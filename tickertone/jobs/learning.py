"""Train small models on the cluster. Each model is saved, then reloaded for prediction."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.models.linear import (
    LABELS,
    DirectionForecaster,
    Fitting,
    SentimentClassifier,
    StudentScorer,
)
from tickertone.plans import distillation, market
from tickertone.plans.distillation import filter_split
from tickertone.plans.evaluation import TOLERANCE
from tickertone.session import checkpoint
from tickertone.sources.files import Folder
from tickertone.sources.stored import SnapshotTable

logger = logging.getLogger(__name__)

_LABELED_TEXT_SCHEMA = "text_id bigint, text string, target double"
_PREDICTION_SCHEMA = f"{_LABELED_TEXT_SCHEMA}, predicted double, mined boolean"


@dataclass(frozen=True)
class TrainingResult:
    """A model's predictions on held-out rows and its metrics, including a `converged` flag."""

    predictions: DataFrame
    metrics: dict[str, float | None]


def train_student(
    corpus: DataFrame,
    replies: DataFrame,
    model_folder: Folder,
    fit_config: Fitting = Fitting(),
) -> TrainingResult:
    """Fit the student to the teacher's training-split scores and score the validation split."""
    texts = checkpoint(distillation.with_teacher_target(corpus, replies))
    model = StudentScorer.train(
        filter_split(texts, "train").filter(F.isnotnull("target")), fit_config
    )
    model.save(model_folder)
    scored = StudentScorer.load(model_folder).predict(texts)
    abs_error = F.abs(F.col("predicted") - F.col("target"))
    mae_columns = (
        F.avg(F.when(F.col("split_name") == name, abs_error)).alias(
            f"{name}_mean_abs_error"
        )
        for name in ("train", "valid")
    )
    return _build_training_result(
        filter_split(scored, "valid"), scored.agg(*mae_columns), model.converged
    )


def train_classifier(
    corpus: DataFrame, model_folder: Folder, fit_config: Fitting = Fitting()
) -> TrainingResult:
    """Fit a classifier to the training split's human labels and classify the validation split."""
    texts = corpus.filter(F.isnotnull("text"))
    labeled = filter_split(texts, "train").filter(F.col("human_label").isin(*LABELS))
    model = SentimentClassifier.train(labeled, fit_config)
    model.save(model_folder)
    scored = SentimentClassifier.load(model_folder).predict(
        filter_split(texts, "valid")
    )
    accuracy = scored.selectExpr("avg(int(predicted_label = human_label)) AS accuracy")
    return _build_training_result(scored, accuracy, model.converged)


def train_forecaster(
    signals: DataFrame,
    bars: DataFrame,
    test_start: date,
    model_folder: Folder,
    fit_config: Fitting = Fitting(),
) -> TrainingResult:
    """Fit next-close direction on moves completed before `test_start`; test from that date on."""
    samples = checkpoint(market.daily_sentiment_returns(signals, bars))
    model = DirectionForecaster.train(
        samples.filter(F.col("next_date") < test_start), fit_config
    )
    model.save(model_folder)
    test_samples = samples.filter(F.col("trade_date") >= test_start)
    scored = DirectionForecaster.load(model_folder).predict(test_samples)
    accuracy = scored.selectExpr("avg(int((prob_up > 0.5) = went_up)) AS accuracy")
    return _build_training_result(scored, accuracy, model.converged)


def improve_student(
    corpus: DataFrame,
    replies: DataFrame,
    output: Folder,
    n_cycles: int = 3,
    tolerance: float = TOLERANCE,
    fit_config: Fitting = Fitting(),
) -> DataFrame:
    """Retrain with hard negative mining, moving mispredicted validation texts into training.

    Each cycle writes its hard negatives and its predictions, which the next cycle starts from.
    A rerun resumes at the first unfinished cycle. Returns the predictions of all cycles.
    """
    labeled = distillation.with_teacher_target(corpus, replies).filter(
        F.isnotnull("target")
    )
    texts = checkpoint(labeled)
    columns = ["text_id", "text", "target"]
    training, validation = (
        filter_split(texts, name).select(columns) for name in ("train", "valid")
    )
    exceeds_tolerance = F.abs(F.col("predicted") - F.col("target")) > tolerance
    history = []
    for cycle in range(1, n_cycles + 1):
        name = f"cycle-{cycle}"
        predictions = SnapshotTable(output / name / "predictions", _PREDICTION_SCHEMA)
        hard_negatives = SnapshotTable(
            output / name / "hard_negatives", _LABELED_TEXT_SCHEMA, "json"
        )
        if not predictions.versions.has(name):
            student = StudentScorer.train(training, fit_config)
            predictions.replace(
                student.predict(validation).withColumn("mined", exceeds_tolerance), name
            )
        scored = predictions.read()
        hard_negatives.replace(scored.filter("mined"), name)
        training = training.unionByName(hard_negatives.read())
        validation = scored.filter(~F.col("mined")).select(columns)
        history.append(scored.withColumn("round_no", F.lit(cycle)))
    return reduce(DataFrame.unionByName, history)


def _build_training_result(
    predictions: DataFrame, metrics_df: DataFrame, converged: bool
) -> TrainingResult:
    metrics = {**metrics_df.first().asDict(), "converged": converged}
    logger.info("model quality: %s", metrics)
    return TrainingResult(predictions, metrics)
