"""Compute training metrics from the model outputs logged for each sample and epoch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixverdict.functions import scores
from pixverdict.functions.columns import all_finite
from pixverdict.operators import ordered
from pixverdict.operators.partitioning import join_skewed
from pixverdict.schemas import JOB

EPOCH_KEY = [JOB, "epoch"]
PATIENCE = 3
MIN_IMPROVEMENT = 1e-9


def is_valid_step() -> Column:
    """Check whether a step's logits are all finite and its label is a valid index into them."""
    return F.coalesce(
        all_finite("logits") & F.col("label").between(0, F.array_size("logits") - 1),
        F.lit(False),
    )


def job_metrics(
    loss: str = "loss", accuracy: str = "accuracy", epochs: str = "epochs"
) -> Column:
    """Build the job table's ``metrics`` struct."""
    return F.struct(
        F.col(loss).alias("loss"),
        F.col(accuracy).alias("accuracy"),
        F.col(epochs).alias("epochs"),
    )


def compute_epoch_metrics(steps: DataFrame) -> DataFrame:
    """Compute each epoch's loss and accuracy over its valid steps; both are 0 if there are none.

    The loss is the unweighted mean of the per-batch mean losses, so a partial last batch counts as much as a full one.
    """
    is_valid = F.col("usable")
    batch_metrics = (
        steps.withColumn("usable", is_valid_step())
        .groupBy(*EPOCH_KEY, "batch")
        .agg(
            F.count_if(is_valid).alias("n_samples"),
            F.count_if(~is_valid).alias("n_unusable"),
            F.count_if(is_valid & (scores.argmax("logits") == F.col("label"))).alias(
                "n_correct"
            ),
            F.avg(F.when(is_valid, scores.cross_entropy("logits", "label"))).alias(
                "loss"
            ),
        )
    )
    return batch_metrics.groupBy(*EPOCH_KEY).agg(
        F.sum("n_samples").alias("n_samples"),
        F.sum("n_unusable").alias("n_unusable"),
        F.count("loss").alias("n_batches"),
        F.coalesce(F.avg("loss"), F.lit(0.0)).alias("loss"),
        (F.sum("n_correct") / F.greatest(F.sum("n_samples"), F.lit(1))).alias(
            "accuracy"
        ),
    )


def get_last_epoch_steps(steps: DataFrame) -> DataFrame:
    """Return the steps of each job's last epoch, including invalid steps."""
    return join_skewed(
        steps,
        steps.groupBy(JOB).agg(F.max("epoch").alias("epoch")),
        EPOCH_KEY,
        "left_semi",
    )


def final_metrics(jobs: DataFrame, steps: DataFrame) -> DataFrame:
    """Return each job's metrics from its last logged epoch (not its best), or nulls if it logged no steps."""
    last_metrics = compute_epoch_metrics(get_last_epoch_steps(steps)).select(
        JOB, F.col("epoch").alias("last_epoch"), "loss", "accuracy"
    )
    return jobs.select(JOB, "epochs").join(last_metrics, JOB, "left")


def compute_classification_report(steps: DataFrame) -> DataFrame:
    """Compute precision and recall per job and epoch for each class that occurs as a label or a prediction."""
    confusion_matrix = (
        steps.filter(is_valid_step())
        .groupBy(
            *EPOCH_KEY,
            F.col("label").try_cast("int").alias("truth"),
            scores.argmax("logits").alias("prediction"),
        )
        .count()
    )
    is_true_class, is_predicted_class = (
        F.col(name) == F.col("class_index") for name in ("truth", "prediction")
    )

    def count_steps_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        confusion_matrix.withColumn(
            "class_index", F.explode(F.array_distinct(F.array("truth", "prediction")))
        )
        .groupBy(JOB, "class_index", "epoch")
        .agg(
            count_steps_where(is_true_class).alias("n_true"),
            count_steps_where(is_predicted_class).alias("n_predicted"),
            count_steps_where(is_true_class & is_predicted_class).alias("n_correct"),
        )
        .withColumn("class_precision", F.try_divide("n_correct", "n_predicted"))
        .withColumn("class_recall", F.try_divide("n_correct", "n_true"))
    )


def compute_auc_by_epoch(steps: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC per epoch, using a cumulative count of real samples to avoid pairwise comparisons."""
    # Adding zero normalises -0.0 to 0.0; the two sort as equal but hash differently.
    score = F.get("logits", 1) - F.get("logits", 0) + 0.0
    valid_steps = steps.filter(
        F.col("label").isin(0, 1) & (F.array_size("logits") >= 2) & all_finite("logits")
    )
    score_counts = valid_steps.groupBy(*EPOCH_KEY, score.alias("score")).agg(
        F.count_if(F.col("label") == 0).alias("n_real"),
        F.count_if(F.col("label") == 1).alias("n_fake"),
    )
    ranked = ordered.running(
        score_counts, EPOCH_KEY, ["score"], reals_so_far=ordered.total("n_real")
    )
    mann_whitney_u = F.sum(
        F.col("n_fake") * (F.col("reals_so_far") - F.col("n_real") / 2)
    )
    return ranked.groupBy(*EPOCH_KEY).agg(
        F.sum("n_real").alias("n_real"),
        F.sum("n_fake").alias("n_fake"),
        F.try_divide(
            mann_whitney_u, F.sum("n_real").cast("double") * F.sum("n_fake")
        ).alias("auc"),
    )


def find_early_stopping_points(
    epoch_metrics: DataFrame, patience: int = PATIENCE
) -> DataFrame:
    """Find where each job would have stopped after ``patience`` consecutive epochs without a new best loss.

    ``epoch_metrics`` has one row per job and epoch, so window size depends on the epoch count, not the dataset size.
    """
    job_window = Window.partitionBy(JOB)
    epoch_window = job_window.orderBy("epoch")
    previous_best_loss = F.min("loss").over(
        epoch_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    has_plateaued = ~F.max("improves").over(
        epoch_window.rowsBetween(1 - patience, Window.currentRow)
    )
    improves_before_stop = F.col("improves") & F.coalesce(
        F.col("epoch") < F.col("stop_epoch"), F.lit(True)
    )
    best_epoch = F.when(improves_before_stop, F.col("epoch"))
    return (
        epoch_metrics.withColumn(
            "improves",
            F.coalesce(
                F.col("loss") < previous_best_loss - MIN_IMPROVEMENT, F.lit(True)
            ),
        )
        .withColumn("out_of_patience", has_plateaued)
        .withColumn(
            "stop_epoch",
            F.min(F.when(F.col("out_of_patience"), F.col("epoch"))).over(job_window),
        )
        .groupBy(JOB)
        .agg(
            F.count("*").alias("n_epochs"),
            F.min("stop_epoch").alias("stop_epoch"),
            F.max(best_epoch).alias("best_epoch"),
            F.max_by("loss", best_epoch).alias("best_loss"),
            F.count_if(F.col("epoch") > F.col("stop_epoch")).alias("epochs_saved"),
        )
    )
