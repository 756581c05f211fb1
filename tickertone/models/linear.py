"""Small linear models, trained and applied with Spark ML.

Predictions are rounded to hide floating-point noise from the order in which gradients are summed.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.numbers import finite_or_null
from tickertone.functions.text import CASHTAG_PATTERN, extract_words
from tickertone.session import checkpoint
from tickertone.sources.commits import Commits
from tickertone.sources.files import Folder

logger = logging.getLogger(__name__)

# Bearish, bullish and neutral.
LABELS = (0, 1, 2)

DECIMALS = 6

PRICE_FEATURES = ("mean_score", "net_bullish", "log_signals", "change_pct")


@dataclass(frozen=True)
class Fitting:
    """Model training settings.

    tolerance: training converges once an iteration's relative loss improvement is below this.
    max_iterations: training stops with a warning if it has not converged by this iteration.
    n_text_features: the dimension of the hashed word feature space.
    """

    tolerance: float = 1e-4
    max_iterations: int = 200
    n_text_features: int = 1 << 15


def with_text_features(df: DataFrame, n_features: int) -> DataFrame:
    """Add the hashed words of `text` as `features`.

    Targets refer to the first company, so words after a second cashtag get separate features.
    Cashtags are excluded so that the model learns language rather than tickers.
    """
    clauses = F.split("text", CASHTAG_PATTERN, 3)
    head = F.concat_ws(" ", F.slice(clauses, 1, 2))
    tail = F.regexp_replace(
        F.coalesce(F.get(clauses, 2), F.lit("")), CASHTAG_PATTERN, " "
    )
    terms = F.concat(
        extract_words(head),
        F.transform(extract_words(tail), lambda word: F.concat(word, F.lit("+"))),
    )
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="features", numFeatures=n_features, binary=True
    )
    return hashing_tf.transform(df.withColumn("_terms", terms)).drop("_terms")


def _with_price_features(df: DataFrame) -> DataFrame:
    """Add `features`, asinh-scaled so that one bad price cannot dominate the other examples."""
    scaled = {
        f"_{name}": F.asinh(F.zeroifnull(finite_or_null(name)))
        for name in PRICE_FEATURES
    }
    assembler = VectorAssembler(inputCols=list(scaled), outputCol="features")
    return assembler.transform(df.withColumns(scaled))


def _clip(value: Column, bound: float) -> Column:
    return F.greatest(F.lit(-bound), F.least(F.lit(bound), value))


@dataclass(frozen=True)
class _LinearModel:
    """Base wrapper for a Spark ML model. `converged` is set by training and is None once loaded."""

    model: Model
    converged: bool | None = None
    model_class: ClassVar[type]

    @classmethod
    def _fit(cls, estimator: Estimator, train_df: DataFrame, config: Fitting) -> Self:
        model = (
            estimator.setTol(config.tolerance)
            .setMaxIter(config.max_iterations)
            .fit(train_df)
        )
        converged = model.summary.totalIterations < config.max_iterations
        if not converged:
            logger.warning(
                "%s has not converged in %d steps", cls.__name__, config.max_iterations
            )
        return cls(model, converged)

    def save(self, folder: Folder) -> None:
        """Save the model as the latest version in `folder`."""
        with Commits(folder, "version").add() as staging:
            self.model.save(staging.path)

    @classmethod
    def load(cls, folder: Folder) -> Self:
        latest = Commits(folder, "version").latest()
        if latest is None:
            raise FileNotFoundError(f"no model has been saved in {folder.path}")
        return cls(cls.model_class.load(latest.path))


def _training_set(
    df: DataFrame, label_col: str, neutral_labels: Sequence[float]
) -> DataFrame:
    """Select features and labels, checkpointed so that training iterations do not recompute them.

    If `df` is empty, pair `neutral_labels` with zero vectors so that predictions are neutral.
    """
    train_df = checkpoint(
        df.select("features", F.col(label_col).cast("double").alias("label"))
    )
    if not train_df.isEmpty():
        return train_df
    logger.warning(
        "no row has a %s to learn from, so all predictions will be neutral", label_col
    )
    zeros = Vectors.sparse(
        train_df.schema["features"].metadata["ml_attr"]["num_attrs"], {}
    )
    return train_df.sparkSession.createDataFrame(
        [(zeros, float(y)) for y in neutral_labels], train_df.schema
    )


class StudentScorer(_LinearModel):
    """Ridge regression that predicts a sentiment score in [-1, 1] from `text`."""

    model_class = LinearRegressionModel

    @classmethod
    def train(cls, df: DataFrame, config: Fitting = Fitting()) -> Self:
        train_df = _training_set(
            with_text_features(df, config.n_text_features), "target", [0]
        )
        return cls._fit(
            LinearRegression(solver="l-bfgs", regParam=0.02), train_df, config
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the sentiment score as `predicted`."""
        clipped = _clip(F.round("prediction", DECIMALS), 1.0)
        scored_df = self.model.transform(with_text_features(df, self.model.numFeatures))
        return scored_df.select(*df.columns, clipped.alias("predicted"))


class SentimentClassifier(_LinearModel):
    """Multinomial logistic regression that predicts `human_label` from `text`."""

    model_class = LogisticRegressionModel

    @classmethod
    def train(cls, df: DataFrame, config: Fitting = Fitting()) -> Self:
        features_df = with_text_features(df, config.n_text_features)
        estimator = LogisticRegression(family="multinomial", regParam=0.02)
        return cls._fit(
            estimator, _training_set(features_df, "human_label", LABELS), config
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_label`, and its probability as `confidence`."""
        probability = F.round(
            F.array_max(vector_to_array(F.col("probability"))), DECIMALS
        )
        return self.model.transform(
            with_text_features(df, self.model.numFeatures)
        ).select(
            *df.columns,
            F.col("prediction").cast("int").alias("predicted_label", metadata={}),
            F.greatest(probability, F.lit(1 / len(LABELS))).alias("confidence"),
        )


class DirectionForecaster(_LinearModel):
    """Logistic regression that predicts `went_up` from `PRICE_FEATURES`."""

    model_class = LogisticRegressionModel

    @classmethod
    def train(cls, df: DataFrame, config: Fitting = Fitting()) -> Self:
        train_df = _training_set(_with_price_features(df), "went_up", [0, 1])
        return cls._fit(
            LogisticRegression(family="binomial", regParam=0.05), train_df, config
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the probability of a price increase as `prob_up`."""
        prob_up = F.round(vector_to_array(F.col("probability"))[1], DECIMALS)
        scored_df = self.model.transform(_with_price_features(df))
        return scored_df.select(*df.columns, prob_up.alias("prob_up"))
