"""Compute the progress of scoring tasks from their results.

Every result counts, including failures and duplicates, and the required count is the task's ``num_image``. A task
without results is never complete, even if its ``num_image`` is zero.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixverdict.functions import keys
from pixverdict.functions.columns import ColumnOrName, col, first_matching_case
from pixverdict.functions.scores import is_predicted_fake, failed, is_successful
from pixverdict.functions.times import to_micros, micros_between
from pixverdict.operators import ordered
from pixverdict.operators.partitioning import join_skewed, hash_join_skewed

# How long a task's result count is retained after its last result.
STATE_TTL = timedelta(days=3)


def required_result_count() -> Column:
    """Return the number of results needed to complete a task: ``num_image``, but at least one."""
    return F.greatest("num_image", F.lit(1))


def is_task_complete(result_count: ColumnOrName) -> Column:
    return col(result_count) >= required_result_count()


def status_for_count(result_count: ColumnOrName, default_status: Column) -> Column:
    """Return a task's status after ``result_count`` results, or ``default_status`` if it has none."""
    return first_matching_case(
        COMPLETED=is_task_complete(result_count), RUNNING=col(result_count) > 0
    ).otherwise(default_status)


def result_url_if_complete(is_complete: Column) -> Column:
    """Return the manifest URL for a complete task, otherwise the stored ``result_url``."""
    return F.when(is_complete, keys.result_url("task_id")).otherwise(
        F.col("result_url")
    )


def progress(tasks: DataFrame, results: DataFrame) -> DataFrame:
    """Add result counts to each task, and derive its ``status`` and ``result_url`` from them."""
    result_counts = results.groupBy("task_id").agg(
        F.count("*").alias("n_results"),
        F.count_if(is_successful()).alias("n_success"),
        F.count_if(failed()).alias("n_failed"),
        F.count_if(is_predicted_fake()).alias("n_fake"),
    )
    tasks_with_counts = tasks.join(result_counts, "task_id", "left").fillna(
        0, result_counts.columns[1:]
    )
    return tasks_with_counts.withColumns(
        {
            "status": status_for_count("n_results", F.col("status")),
            "result_url": result_url_if_complete(is_task_complete("n_results")),
        }
    )


def manifest_entries(tasks: DataFrame, results: DataFrame) -> DataFrame:
    """Return all results of complete tasks, with the expected (``announced``) and actual (``n_results``) counts."""
    result_counts = results.groupBy("task_id").agg(F.count("*").alias("n_results"))
    completed_tasks = tasks.join(result_counts, "task_id").filter(
        is_task_complete("n_results")
    )
    task_counts = completed_tasks.select(
        "task_id", F.col("num_image").alias("announced"), "n_results"
    )
    return hash_join_skewed(results, task_counts, "task_id")


def compute_distinct_file_progress(tasks: DataFrame, results: DataFrame) -> DataFrame:
    """Compute task progress with results deduplicated by file name, keeping the first of each."""
    file_stats = results.groupBy("task_id", "filename").agg(
        F.count("*").alias("n_results"), F.min_by(failed(), "seq").alias("first_failed")
    )
    task_counts = file_stats.groupBy("task_id").agg(
        F.sum("n_results").alias("n_results"),
        F.count("*").alias("n_files"),
        F.count_if("first_failed").alias("n_failed"),
    )
    return task_counts.join(tasks.select("task_id", "num_image"), "task_id").select(
        *task_counts.columns,
        status_for_count("n_files", F.lit(None)).alias("status"),
        (is_task_complete("n_results") & ~is_task_complete("n_files")).alias(
            "completed_early"
        ),
    )


def find_orphan_results(results: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return the results that match no known task, with a ``reason`` column."""
    reason = first_matching_case(no_task_id=F.col("task_id").isNull()).otherwise(
        "unknown_task"
    )
    return results.join(tasks.select("task_id"), "task_id", "left_anti").withColumn(
        "reason", reason
    )


def _number_results(tasks: DataFrame, results: DataFrame) -> DataFrame:
    task_results = results.filter(F.col("task_id").isNotNull()).select(
        "task_id", "seq", "received_at"
    )
    return join_skewed(
        ordered.add_row_numbers(task_results, ["task_id"], ["seq"], "result_number"),
        tasks,
        "task_id",
    )


def compute_status_transitions(tasks: DataFrame, results: DataFrame) -> DataFrame:
    """Emit RUNNING for a task's first result, and COMPLETED for every result at or beyond the required count."""
    transitions = F.array(
        F.when(F.col("result_number") == 1, "RUNNING"),
        F.when(is_task_complete("result_number"), "COMPLETED"),
    )
    return (
        _number_results(tasks.select("task_id", "num_image"), results)
        .withColumn("new_status", F.explode(transitions))
        .filter(F.col("new_status").isNotNull())
        .select(
            "seq",
            "new_status",
            "task_id",
            "result_number",
            F.col("received_at").alias("changed_at"),
            F.when(
                F.col("new_status") == "COMPLETED", keys.result_url("task_id")
            ).alias("result_url"),
        )
    )


def compute_turnaround(tasks: DataFrame, results: DataFrame) -> DataFrame:
    """Compute each task's first-result and completion times, and their latency since task creation."""

    def get_received_at(result_number: Column | int) -> Column:
        return F.max(
            F.when(F.col("result_number") == result_number, F.col("received_at"))
        )

    return (
        _number_results(tasks.select("task_id", "num_image", "created_at"), results)
        .groupBy("task_id", "created_at")
        .agg(
            get_received_at(1).alias("first_result_at"),
            get_received_at(required_result_count()).alias("completed_at"),
            F.count_if(F.col("result_number") > required_result_count()).alias(
                "n_surplus"
            ),
        )
        .select(
            "task_id",
            "first_result_at",
            "completed_at",
            micros_between("created_at", "first_result_at").alias("wait_us"),
            micros_between("created_at", "completed_at").alias("total_us"),
            "n_surplus",
        )
    )


def find_stalled_tasks(
    tasks: DataFrame, results: DataFrame, now: Column, ttl: timedelta = STATE_TTL
) -> DataFrame:
    """Return the incomplete tasks that have been inactive for longer than the state TTL."""
    result_stats = results.groupBy("task_id").agg(
        F.count("*").alias("n_results"), F.max("received_at").alias("last_result")
    )
    return (
        tasks.filter(F.col("status") != "COMPLETED")
        .join(result_stats, "task_id", "left")
        .fillna(0, "n_results")
        .withColumn("n_missing", required_result_count() - F.col("n_results"))
        .withColumn(
            "last_activity", F.greatest("created_at", "updated_at", "last_result")
        )
        .filter(
            (F.col("n_missing") > 0)
            & (micros_between("last_activity", now) > to_micros(ttl))
        )
        .select(
            "task_id", "tenant_id", "status", "n_results", "n_missing", "last_activity"
        )
    )


def compute_progress_as_of(
    lookups: DataFrame, tasks: DataFrame, results: DataFrame
) -> DataFrame:
    """For each lookup of a known task, compute the task's progress as of ``called_at``.

    Lookups and results are unioned into one timeline per task to avoid joining every lookup to every result.
    """
    lookup_events = lookups.filter(F.col("task_id").isNotNull()).select(
        "task_id",
        F.col("called_at").alias("at"),
        F.lit(True).alias("is_lookup"),
        F.col("call_id").alias("id"),
    )
    result_events = join_skewed(
        results, lookup_events.select("task_id").distinct(), "task_id", "left_semi"
    ).select(
        "task_id",
        F.col("received_at").alias("at"),
        F.lit(False).alias("is_lookup"),
        F.col("seq").alias("id"),
    )
    is_result = ~F.col("is_lookup")
    timeline = ordered.running(
        lookup_events.unionByName(result_events),
        ["task_id"],
        ["at", "is_lookup", "id"],
        n_results=ordered.total(is_result.cast("int")),
        last_result_at=ordered.running_max(F.when(is_result, F.col("at"))),
    )
    return (
        timeline.filter("is_lookup")
        .join(tasks.select("task_id", "num_image"), "task_id")
        .withColumn("progress", status_for_count("n_results", F.lit("WAITING")))
        .select(
            F.col("id").alias("call_id"),
            "task_id",
            "n_results",
            "last_result_at",
            "progress",
        )
    )


def build_result_lists(results: DataFrame, ttl: timedelta = STATE_TTL) -> DataFrame:
    """Return each live result with its ``position`` in its task's list, plus the list's length and expiry time."""
    expires_at = F.timestamp_micros(
        F.unix_micros(F.max("received_at")) + to_micros(ttl)
    )
    list_stats = results.groupBy("task_id").agg(
        F.count("*").alias("n_results"), expires_at.alias("expires_at")
    )
    entries = results.select("seq", "task_id", "filename", "status", "received_at")
    numbered_entries = ordered.add_row_numbers(
        entries, ["task_id"], ["received_at", "seq"], "position"
    )
    return join_skewed(numbered_entries, list_stats, "task_id").select(
        "seq",
        "task_id",
        "position",
        "filename",
        "status",
        "received_at",
        "n_results",
        "expires_at",
    )
