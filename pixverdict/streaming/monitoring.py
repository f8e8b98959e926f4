"""Streaming jobs that keep dashboard tables up to date.

Aggregates are kept in Spark's state store, and each micro-batch writes only the groups it changed. All late rows
are included unless ``max_lateness`` sets a watermark to bound the state.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixverdict.functions.scores import failed, is_memory_error
from pixverdict.operators.partitioning import filter_by_range
from pixverdict.operators.results import compute_hourly_health, with_scoring_time
from pixverdict.sources.store import Transaction
from pixverdict.sources.workspace import Workspace
from pixverdict.streaming.runner import DRAIN, Feed, with_optional_watermark, run_stream

ALERT_WINDOW = "30 minutes"
ALERT_SLIDE = "10 minutes"
ALERT_ERRORS = 2
MAX_CLOCK_LEAD = timedelta(hours=1)


def model_health_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = DRAIN,
    max_lateness: str | None = None,
) -> DataFrame:
    """Count the images that fail, are classified as fake or arrive late, per model and scoring hour.

    All results are included by default. Setting ``max_lateness`` drops results behind the watermark, as well as those
    whose scoring timestamp is more than an hour ahead of their arrival time.
    """
    workspace = Workspace(spark, data_dir, out_dir)

    def upsert_health(hourly_health: DataFrame, tx: Transaction) -> None:
        tx.upsert("model_health", hourly_health, ["model_name", "hour_start"])

    results = with_scoring_time(feed.open(workspace, "inference_results"))
    if max_lateness:
        # Guard against clock skew: one scorer far ahead would advance the watermark and make all others look late.
        results = results.filter(
            F.col("scored_at") <= F.col("received_at") + MAX_CLOCK_LEAD
        )
    run_stream(
        workspace,
        "health",
        compute_hourly_health(
            with_optional_watermark(results, "scored_at", max_lateness)
        ),
        upsert_health,
        feed,
        "update",
    )
    return workspace.read("model_health")


def memory_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = DRAIN,
    max_lateness: str | None = None,
    min_errors: int = ALERT_ERRORS,
) -> DataFrame:
    """Alert on each 30-minute sliding window in which a model had at least ``min_errors`` out-of-memory errors."""
    workspace = Workspace(spark, data_dir, out_dir)
    window_cols = ["model_name", "window_start", "window_end"]
    # Streaming aggregations do not support distinct counts, so state is kept per task and rolled up per window below.
    errors_by_task = (
        with_optional_watermark(
            feed.open(workspace, "inference_results"), "received_at", max_lateness
        )
        .filter(failed() & is_memory_error())
        .groupBy(
            "model_name", F.window("received_at", ALERT_WINDOW, ALERT_SLIDE), "task_id"
        )
        .count()
        .select("model_name", "window.start", "window.end", "task_id", "count")
        .toDF(*window_cols, "task_id", "n_errors")
    )

    def upsert_alerts(batch: DataFrame, tx: Transaction) -> None:
        tx.upsert("memory_errors", batch, [*window_cols, "task_id"])
        affected = filter_by_range(
            tx.read("memory_errors"), tx.written("memory_errors"), "window_start"
        )
        errors_by_window = affected.groupBy(*window_cols).agg(
            F.sum("n_errors").alias("n_errors"), F.count("task_id").alias("n_tasks")
        )
        tx.upsert(
            "memory_alerts",
            errors_by_window.filter(F.col("n_errors") >= min_errors),
            window_cols,
        )

    run_stream(
        workspace, "memory_alerts", errors_by_task, upsert_alerts, feed, "update"
    )
    return workspace.read("memory_alerts")


def status_board_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed: Feed = DRAIN
) -> DataFrame:
    """Maintain the ``status_board`` table of task and job counts by tenant and current status.

    Each micro-batch applies its status changes as incremental deltas instead of recomputing the counts.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    entity_cols = ["entity", "entity_id"]
    group_cols = ["entity", "tenant_id", "status"]
    updates = feed.open(workspace, "status_updates")
    latest_statuses = updates.groupBy(*entity_cols).agg(
        F.max_by("status", "update_id").alias("new_status")
    )

    def read_statuses(table: str, entity_type: str, id_col: str) -> DataFrame:
        return (
            workspace.table(table)
            .select(F.lit(entity_type), id_col, "tenant_id", "status")
            .toDF(*entity_cols, *group_cols[1:])
        )

    def apply_status_changes(batch: DataFrame, tx: Transaction) -> None:
        tx.replace("status_news", batch)
        if "status_board" not in tx:
            initial = read_statuses("scoring_tasks", "task", "task_id").union(
                read_statuses("training_jobs", "job", "training_job_id")
            )
            tx.replace("current_statuses", initial)
            tx.replace(
                "status_board",
                initial.groupBy(*group_cols).agg(F.count("*").alias("n_entities")),
            )
        matched = tx.read("current_statuses").join(
            tx.written("status_news"), entity_cols
        )
        changed = matched.filter(F.col("status") != F.col("new_status"))
        updated = changed.withColumn("status", F.col("new_status")).drop("new_status")
        deltas = changed.select(*group_cols, F.lit(-1)).union(
            updated.select(*group_cols, F.lit(1))
        )
        counts = (
            tx.read("status_board")
            .union(deltas)
            .groupBy(*group_cols)
            .agg(F.sum("n_entities").alias("n_entities"))
        )
        tx.upsert("current_statuses", updated, entity_cols)
        tx.replace("status_board", counts.filter(F.col("n_entities") > 0))

    run_stream(
        workspace, "status_board", latest_statuses, apply_status_changes, feed, "update"
    )
    return workspace.read("status_board")
