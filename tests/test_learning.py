"""Model tests: holdout quality, data leakage and reproducibility. Inline replies are synthetic."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import create_df, read_dataset_lines, values
from tickertone.jobs import learning
from tickertone.models.linear import (
    PRICE_FEATURES,
    DirectionForecaster,
    Fitting,
    StudentScorer,
)
from tickertone.plans.distillation import with_teacher_target
from tickertone.queries import distillation, market, monitoring, posts, scoring
from tickertone.sources.tables import read_table


@pytest.fixture(scope="module")
def corpus(spark, data_dir):
    return read_table(spark, data_dir, "corpus_texts")


@pytest.fixture(scope="module")
def replies(spark, data_dir):
    return read_table(spark, data_dir, "teacher_replies")


@pytest.fixture(scope="module")
def mean_target(corpus, replies) -> float:
    train_df = with_teacher_target(corpus, replies).where("split_name = 'train'")
    return train_df.agg(F.avg("target")).first()[0]


def relative_mae(predictions_df, baseline: float) -> float:
    """Return the mean absolute error relative to that of a constant baseline."""
    model_mae, baseline_mae = (
        F.avg(F.abs(F.col("target") - pred)) for pred in (F.col("predicted"), baseline)
    )
    return predictions_df.agg(model_mae / baseline_mae).first()[0]


def test_student_beats_mean_baseline_without_validation_leakage(
    spark, data_dir, folder, corpus, replies, mean_target
):
    scored_df = distillation.train_student_scorer(spark, data_dir)
    assert relative_mae(scored_df, mean_target) <= 0.8
    n_texts = corpus.where("split_name = 'valid' AND text IS NOT NULL").count()
    assert (
        scored_df.where("predicted BETWEEN -1 AND 1").count()
        == scored_df.count()
        == n_texts
    )

    train_replies_df = replies.join(
        corpus.where("split_name = 'train'"), "text_id", "left_semi"
    )
    retrained = learning.train_student(corpus.repartition(5), train_replies_df, folder)
    assert values(retrained.predictions, "text_id", "predicted") == values(
        scored_df.drop("target")
    )
    assert retrained.metrics["train_mean_abs_error"] > 0
    assert retrained.metrics["converged"]


def test_training_reports_non_convergence_at_max_iterations(
    folder, corpus, replies, caplog
):
    config = Fitting(max_iterations=2, n_text_features=512)
    assert not learning.train_student(corpus, replies, folder, config).metrics[
        "converged"
    ]
    assert "has not converged" in caplog.text


def test_hard_negative_mining_removes_mined_texts_from_validation_and_resumes(
    spark, data_dir, folder, corpus, replies, mean_target, monkeypatch
):
    history_df = distillation.hard_negative_rounds(spark, data_dir)
    assert relative_mae(history_df.where("round_no = 1"), mean_target) <= 0.8
    rows = history_df.collect()
    assert all(row.mined == (abs(row.predicted - row.target) > 0.5) for row in rows)
    for cycle in (1, 2):
        unmined_ids = {
            row.text_id for row in rows if row.round_no == cycle and not row.mined
        }
        assert unmined_ids == {row.text_id for row in rows if row.round_no == cycle + 1}

    learning.improve_student(corpus, replies, folder, n_cycles=2)
    train_calls = []
    original_train = StudentScorer.train
    monkeypatch.setattr(
        StudentScorer,
        "train",
        lambda *args: train_calls.append(1) or original_train(*args),
    )
    resumed_df = learning.improve_student(corpus, replies, folder, n_cycles=3)
    assert len(train_calls) == 1
    assert values(resumed_df, *history_df.columns) == values(history_df)
    n_mined = history_df.where("round_no = 1 AND mined").count()
    assert len(read_dataset_lines(folder / "cycle-1" / "hard_negatives")) == n_mined > 0


def test_student_correlates_with_service_on_unseen_posts(spark, data_root):
    sample_dir = str(data_root / "sf0.01")
    scored_df = scoring.score_topic_with_student(spark, sample_dir)
    cashtag_df = posts.filter_cashtag_posts(spark, sample_dir)
    assert values(scored_df, "msg_id", "llm_ticker") == values(
        cashtag_df, "msg_id", "ticker"
    )
    service_df = monitoring.explode_service_signals(spark, sample_dir)
    joined_df = scored_df.join(
        service_df.where("status = 'ok' AND signal_pos = 0"), "msg_id"
    )
    assert joined_df.corr("sentiment_score", "sentiment") > 0.5


def test_classifier_beats_majority_class_baseline(spark, data_root):
    sample_dir = str(data_root / "sf0.01")
    train_df = read_table(spark, sample_dir, "corpus_texts").where(
        "split_name = 'train'"
    )
    majority_label = train_df.agg(F.mode("human_label")).first()[0]
    result = distillation.classify_corpus_sentiment(spark, sample_dir).toPandas()
    assert result["confidence"].between(1 / 3, 1).all()
    labels = result["human_label"].dropna()
    accuracy = (result["predicted_label"][labels.index] == labels).mean()
    assert accuracy >= (labels == majority_label).mean() + 0.15


def test_forecast_auc_beats_chance_on_holdout_dates(spark, data_root):
    result = market.forecast_price_direction(spark, str(data_root / "sf0.1")).toPandas()
    assert str(result["trade_date"].min()) == "2024-11-11"
    up_scores, down_scores = (
        result["prob_up"][result["went_up"] == label].to_numpy()
        for label in (True, False)
    )
    assert (np.sign(up_scores[:, None] - down_scores).mean() + 1) / 2 >= 0.55


def test_forecast_is_robust_to_extreme_prices(spark):
    schema = (
        ", ".join(f"{name} double" for name in PRICE_FEATURES) + ", went_up boolean"
    )
    rows = [(1, 1, 0, math.inf, True), (1, 1, 0, None, True), (-1, -1, 0, 1e300, False)]
    train_df = create_df(spark, schema, rows)
    forecasts = DirectionForecaster.train(train_df).predict(train_df).collect()
    assert all(abs(row.prob_up - row.went_up) < 0.5 for row in forecasts)


@pytest.mark.parametrize(
    "training", [[], [(1, "train", "up", 1)], [(1, "train", "", 0)]]
)
def test_classifier_handles_empty_or_single_row_training_set(spark, folder, training):
    texts_df = create_df(spark, "corpus_texts", [*training, (2, "valid", "", None)])
    (row,) = learning.train_classifier(texts_df, folder).predictions.collect()
    assert row.predicted_label in (0, 1, 2)
    assert 1 / 3 <= row.confidence <= 1


@pytest.mark.parametrize(("n_replies", "expected"), [(0, 0.0), (1, 0.5)])
def test_student_handles_empty_or_single_row_training_set(
    spark, folder, n_replies, expected
):
    texts_df = create_df(
        spark, "corpus_texts", [(1, "train", "up"), (2, "valid", "down")]
    )
    replies_df = create_df(
        spark, "teacher_replies", [(1, 1, '</think>[{"sentiment":0.5}]')] * n_replies
    )
    predictions_df = learning.train_student(texts_df, replies_df, folder).predictions
    assert values(predictions_df, "predicted") == [(expected,)]
