"""Sessionisation of task results: an inactivity gap of more than three days starts a new session.

Each session is one row with its bounds, totals and daily result counts. Sessions can therefore be merged regardless
of the order in which results arrive, and a hot task is pre-aggregated to a few rows before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixverdict.functions.scores import failed
from pixverdict.functions.times import to_micros, micros_between, utc_date
from pixverdict.operators.partitioning import join_skewed
from pixverdict.operators.tasks import (
    STATE_TTL,
    is_task_complete,
    required_result_count,
    status_for_count,
    result_url_if_complete,
)

STATE_TTL_US = to_micros(STATE_TTL)
# Daily delta columns. n_lists is the number of result lists created minus the number expired.
DAILY_COUNTS = ("n_received", "n_completed", "n_freed", "n_lost", "n_lists")


def expiry() -> Column:
    """Return the last epoch microsecond at which a new result still extends the session."""
    return F.unix_micros("session_end") + STATE_TTL_US


def has_expired(now_us: int) -> Column:
    return expiry() < now_us


def is_complete() -> Column:
    """Return whether a session has the result count required by its task's ``num_image``. False for unknown tasks."""
    return F.col("num_image").isNotNull() & is_task_complete("n_results")


def build_daily_sessions(results: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate results into one session per task and UTC day, including any ``extra_aggs``."""
    by_day = results.filter(F.col("task_id").isNotNull()).groupBy(
        "task_id", utc_date("received_at").alias("day")
    )
    daily_sessions = by_day.agg(
        F.min("received_at").alias("session_start"),
        F.max("received_at").alias("session_end"),
        F.count("*").alias("n_results"),
        F.count_if(failed()).alias("n_failed"),
        *extra_aggs,
    )
    return daily_sessions.withColumn("arrivals", F.create_map("day", "n_results")).drop(
        "day"
    )


def merge_sessions(sessions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge each task's sessions that are at most ``STATE_TTL`` apart, summing their ``n_*`` count columns.

    A task has at most two input rows per calendar day, so its window partition stays small even for a hot key.
    """

    def merge_counts(a: Column, b: Column) -> Column:
        return F.map_zip_with(a, b, lambda _, x, y: F.coalesce(x + y, x, y))

    task_window = Window.partitionBy("task_id").orderBy("session_start", "session_end")
    prev_max_end = F.max("session_end").over(
        task_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "after_gap", micros_between(prev_max_end, "session_start") > STATE_TTL_US
        )
        .withColumn("session", F.count_if("after_gap").over(task_window))
        .groupBy("task_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(
                F.sum(name).alias(name)
                for name in sessions.columns
                if name.startswith("n_")
            ),
            F.aggregate(
                F.collect_list("arrivals"),
                F.create_map().cast("map<date,bigint>"),
                merge_counts,
            ).alias("arrivals"),
            *extra_aggs,
        )
        .drop("session")
    )


def drop_superseded_sessions(sessions: DataFrame) -> DataFrame:
    """Drop sessions that were merged into a larger session by late-arriving results."""
    task_window = Window.partitionBy("task_id").orderBy(
        "session_start", F.desc("n_results")
    )
    prev_max_end = F.max("session_end").over(
        task_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn("inside", prev_max_end >= F.col("session_end"))
        .filter("inside IS NOT TRUE")
        .drop("inside")
    )


def results_in(results: DataFrame, sessions: DataFrame, **columns: Column) -> DataFrame:
    """Return the results that fall within their task's session, adding ``columns`` computed from either input.

    ``sessions`` must contain at most one session per task.
    """
    duplicate_cols = (set(results.columns) & set(sessions.columns)) - {"task_id"}
    joined = join_skewed(results, sessions.drop(*duplicate_cols), "task_id")
    session_results = joined.filter(
        F.col("received_at").between(F.col("session_start"), F.col("session_end"))
    )
    return session_results.select(
        *results.columns, *(value.alias(name) for name, value in columns.items())
    )


def compute_task_states(tasks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute each task's progress, restarting the result count with every session."""
    last_complete_count = F.max_by(
        "n_results", F.when(is_task_complete("n_results"), F.col("session_start"))
    )
    return (
        sessions.drop("num_image")
        .join(tasks.select("task_id", "num_image", "result_url"), "task_id")
        .groupBy("task_id", "num_image", "result_url")
        .agg(
            F.count("*").alias("n_runs"),
            F.max_by("n_results", "session_start").alias("last_count"),
            last_complete_count.alias("manifest_size"),
            F.max("session_end").alias("updated_at"),
        )
        .withColumn("status", status_for_count("last_count", F.lit(None)))
        .withColumn(
            "result_url", result_url_if_complete(F.col("manifest_size").isNotNull())
        )
        .select(
            "task_id",
            "n_runs",
            "last_count",
            "status",
            "manifest_size",
            "result_url",
            "updated_at",
        )
    )


def compute_daily_count_deltas(
    sessions: DataFrame, now_us: int, sign: int = 1
) -> DataFrame:
    """Compute the daily count deltas for these sessions' result lists as of ``now_us``; ``sign=-1`` retracts them."""

    def build_delta(day: Column, **counts: Column | int) -> Column:
        values = (
            (F.lit(sign) * counts.get(name, 0)).cast("bigint").alias(name)
            for name in DAILY_COUNTS
        )
        return F.struct(day.alias("state_date"), *values)

    def sum_until_complete(acc: Column, day: Column) -> Column:
        next_acc = F.struct(
            day["key"].alias("key"), (acc["value"] + day["value"]).alias("value")
        )
        return F.when(acc["value"] < required_result_count(), next_acc).otherwise(acc)

    daily_arrivals = F.array_sort(F.map_entries("arrivals"))
    n_results = F.col("n_results")
    initial_acc = F.struct(F.lit(None), F.lit(0)).cast("struct<key:date,value:bigint>")
    expiry_date = F.when(has_expired(now_us), utc_date(F.timestamp_micros(expiry())))
    lifecycle_deltas = F.array(
        build_delta(utc_date("session_start"), n_lists=1),
        build_delta(
            F.when(
                is_complete(),
                F.aggregate(daily_arrivals, initial_acc, sum_until_complete)["key"],
            ),
            n_completed=1,
        ),
        build_delta(
            expiry_date,
            n_freed=n_results,
            n_lost=F.when(is_complete(), 0).otherwise(n_results),
            n_lists=-1,
        ),
    )
    arrival_deltas = F.transform(
        daily_arrivals, lambda day: build_delta(day["key"], n_received=day["value"])
    )
    return sessions.select(F.inline(F.concat(arrival_deltas, lifecycle_deltas))).filter(
        F.col("state_date").isNotNull()
    )


def daily_account(deltas: DataFrame) -> DataFrame:
    """Sum the deltas for each day with activity, adding end-of-day totals of live lists and retained results."""
    daily_totals = deltas.groupBy("state_date").agg(
        *(F.sum(name).alias(name) for name in DAILY_COUNTS)
    )
    # An unpartitioned window is safe here: there is only one row per calendar day.
    running_window = Window.orderBy("state_date")
    running_aggs = {
        "n_live_tasks": F.sum("n_lists"),
        "n_held": F.sum(F.col("n_received") - F.col("n_freed")),
    }
    return daily_totals.filter("n_received + n_freed > 0").withColumns(
        {name: running_aggs[name].over(running_window) for name in running_aggs}
    )
