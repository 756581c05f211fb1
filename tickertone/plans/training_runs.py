"""Compute loss curves and select the best checkpoints from fine-tuning logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.numbers import finite_or_null
from tickertone.operators.joins import join_lookup
from tickertone.operators.timeline import as_of_join
from tickertone.session import checkpoint

# Roughly the square root of the iteration range, which bounds partition size at both window levels.
ITERATION_BUCKET_SIZES = [50_000]


def get_latest_losses(training_log: DataFrame) -> DataFrame:
    """Return the latest logged losses per run and iteration; NaN and infinity become null."""
    return training_log.groupBy("run_id", "iteration").agg(
        finite_or_null(F.max_by("train_loss", "logged_at")).alias("train_loss"),
        finite_or_null(F.max_by("val_loss", "logged_at")).alias("val_loss"),
    )


def find_best_checkpoints(losses: DataFrame) -> DataFrame:
    """Find each run's earliest iteration with the lowest validation loss.

    A run is flagged as `overfit` if its final validation loss is higher than that minimum.
    """
    best = F.min(F.struct("val_loss", "iteration"))
    last_loss = F.max_by("val_loss", "iteration")
    return (
        losses.filter(F.isnotnull("val_loss"))
        .groupBy("run_id")
        .agg(
            best["iteration"].alias("iteration"),
            best["val_loss"].alias("val_loss"),
            F.max("iteration").alias("last_iteration"),
            last_loss.alias("last_val_loss"),
            (last_loss > best["val_loss"]).alias("overfit"),
        )
    )


def compute_loss_curves(losses: DataFrame) -> DataFrame:
    """Return each validation step's losses, generalization gap and change in validation loss.

    A run validates before logging any training loss, so missing training losses are backfilled
    from the next logged value.
    """
    iteration = F.col("iteration").cast("long")
    val_loss = F.col("val_loss")
    reversed_losses = checkpoint(losses.withColumn("at", -iteration))
    val_losses = reversed_losses.filter(val_loss.isNotNull()).drop("train_loss")
    train_losses = reversed_losses.select("run_id", "at", "train_loss")
    backfilled = checkpoint(
        as_of_join(val_losses, train_losses, "run_id", ITERATION_BUCKET_SIZES)
    )

    lagged = backfilled.select(
        "run_id", (iteration + 1).alias("at"), val_loss.alias("previous")
    )
    curve = as_of_join(
        backfilled.withColumn("at", iteration), lagged, "run_id", ITERATION_BUCKET_SIZES
    )
    best = find_best_checkpoints(backfilled).selectExpr(
        "run_id", "iteration AS best_iteration"
    )
    return join_lookup(curve, best, ["run_id"]).select(
        "run_id",
        "iteration",
        F.col("train_loss.value").alias("train_loss"),
        "val_loss",
        (val_loss - F.col("train_loss.value")).alias("gap"),
        (val_loss - F.col("previous.value")).alias("val_delta"),
        (iteration > F.col("best_iteration")).alias("past_best"),
    )
