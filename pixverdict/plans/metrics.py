"""Jobs that evaluate the model outputs logged during training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixverdict.functions import scores
from pixverdict.operators import metrics as ops
from pixverdict.operators.updates import merge_changes
from pixverdict.schemas import JOB
from pixverdict.sources.tables import read_table
from pixverdict.sources.workspace import Workspace


def _read_train_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_steps")


def classify_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each step's logits to class probabilities and a REAL or FAKE verdict."""
    has_valid_logits = (F.array_size("logits") > 0) & F.forall(
        "logits", lambda logit: logit.isNotNull()
    )
    steps = (
        _read_train_steps(spark, data_dir)
        .filter(has_valid_logits)
        .withColumn("probabilities", scores.softmax("logits"))
    )
    return steps.select(
        "step_id",
        scores.argmax("logits").alias("pred_index"),
        scores.verdict("logits").alias("verdict"),
        F.get("probabilities", 0).alias("p_real"),
        F.get("probabilities", 1).alias("p_fake"),
        F.array_max("probabilities").alias("p_max"),
    )


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the loss and accuracy of every epoch of every job."""
    return ops.compute_epoch_metrics(_read_train_steps(spark, data_dir))


def final_job_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the metrics of each job's last logged epoch, and merge them into the job table."""
    workspace = Workspace(spark, data_dir, out_dir)
    jobs = workspace.table("training_jobs")
    with workspace.transaction() as tx:
        tx.replace(
            "final_metrics", ops.final_metrics(jobs, workspace.table("train_steps"))
        )
        jobs_with_metrics = tx.written("final_metrics").filter(
            F.col("last_epoch").isNotNull()
        )
        changes = jobs_with_metrics.select(JOB, ops.job_metrics().alias("metrics"))
        tx.replace("training_jobs", merge_changes(jobs, changes, JOB))
    return workspace.read("final_metrics")


def last_epoch_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class metrics for each job's last epoch, showing false negatives (missed fakes) and false positives."""
    return ops.compute_classification_report(
        ops.get_last_epoch_steps(_read_train_steps(spark, data_dir))
    )


def epoch_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC per epoch: how well fakes are ranked above real images, independent of the threshold."""
    return ops.compute_auc_by_epoch(_read_train_steps(spark, data_dir))


def early_stopping_points(
    spark: SparkSession, data_dir: str, patience: int = ops.PATIENCE
) -> DataFrame:
    """Show where early stopping would have ended each run, and how many epochs that would have saved."""
    return ops.find_early_stopping_points(
        ops.compute_epoch_metrics(_read_train_steps(spark, data_dir)).filter(
            F.col("n_samples") > 0
        ),
        patience,
    )
