"""Apply partial updates to the task and job tables, and derive status history from the update log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixverdict.operators import ordered
from pixverdict.operators.partitioning import join_skewed
from pixverdict.schemas import RecordSchema

FINAL_STATUSES = ("COMPLETED", "FAILED")


def merge_changes(
    target: DataFrame, changes: DataFrame, key_col: str, how: str = "left"
) -> DataFrame:
    """Overwrite columns of ``target`` with the non-null values of ``changes``, which must have one row per key.

    Unmatched keys are not inserted. Columns found only in ``changes`` are appended. ``how="inner"`` returns only the
    matched rows.
    """
    shared_cols = [
        name for name in changes.columns if name in target.columns and name != key_col
    ]
    joined = target.join(
        changes.withColumnsRenamed({name: f"_new_{name}" for name in shared_cols}),
        key_col,
        how,
    )
    merged = joined.withColumns(
        {name: F.coalesce(f"_new_{name}", name) for name in shared_cols}
    )
    return merged.drop(*(f"_new_{name}" for name in shared_cols))


def get_last_non_null_values(
    updates: DataFrame, key_col: str, order_col: str
) -> DataFrame:
    """Aggregate an update log to one row per key, with each column's last non-null value and ``n_updates``."""
    value_cols = [name for name in updates.columns if name not in (key_col, order_col)]
    latest_values = (
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col(order_col))).alias(name)
        for name in value_cols
    )
    return updates.groupBy(key_col).agg(
        *latest_values, F.count_distinct(order_col).alias("n_updates")
    )


def apply_updates(
    target: DataFrame, updates: DataFrame, key_col: str, order_col: str = "update_id"
) -> DataFrame:
    """Apply an update log in which null means "unchanged". The last write wins, and duplicate rows apply once."""
    return merge_changes(
        target, get_last_non_null_values(updates, key_col, order_col), key_col
    ).fillna(0, "n_updates")


def task_updates(status_updates: DataFrame) -> DataFrame:
    """Select the task updates from the log, using the task table's column names."""
    return status_updates.filter(F.col("entity") == "task").select(
        F.col("entity_id").alias("task_id"),
        "update_id",
        "status",
        "result_url",
        F.col("changed_at").alias("updated_at"),
    )


def job_updates(status_updates: DataFrame) -> DataFrame:
    """Select the job updates from the log. ``error_msg`` is set to null if it is empty or the update has metrics."""
    return status_updates.filter(F.col("entity") == "job").select(
        F.col("entity_id").alias("training_job_id"),
        "update_id",
        "status",
        "metrics",
        F.when(F.col("metrics").isNull(), F.nullif("error_msg", F.lit(""))).alias(
            "error_msg"
        ),
        F.col("changed_at").alias("updated_at"),
    )


def entity_hash() -> Column:
    """Hash updates by task or job. Other entities' updates never supersede each other, so salt them by update id."""
    return F.xxhash64(
        "entity",
        "entity_id",
        F.when(~F.col("entity").isin("task", "job"), F.col("update_id")),
    )


def get_effective_updates(status_updates: DataFrame) -> DataFrame:
    """Compact the log: keep the latest update to each field of a task or job, and all updates of other entities."""

    def get_latest_update_ids(updates: DataFrame) -> DataFrame:
        key_col, order_col, *value_cols = updates.columns
        latest_ids = F.array(
            [
                F.max(F.when(F.col(name).isNotNull(), F.col(order_col)))
                for name in value_cols
            ]
        )
        return (
            updates.groupBy(key_col)
            .agg(latest_ids.alias("lasts"))
            .select(F.explode(F.array_distinct("lasts")).alias(order_col))
        )

    effective_ids = get_latest_update_ids(task_updates(status_updates)).union(
        get_latest_update_ids(job_updates(status_updates))
    )
    is_task_or_job = F.col("entity").isin("task", "job")
    effective_updates = status_updates.filter(is_task_or_job).join(
        effective_ids, "update_id", "left_semi"
    )
    return effective_updates.unionByName(
        status_updates.filter(~is_task_or_job)
    ).dropDuplicates(["update_id"])


def compute_status_periods(status_updates: DataFrame) -> DataFrame:
    """Collapse each task's or job's consecutive updates with the same status into one period (SCD Type 2)."""
    entity_cols = ["entity", "entity_id"]
    updates = status_updates.select(
        *entity_cols, "update_id", "status", "changed_at"
    ).distinct()
    window = ordered.BlockedWindow(updates, entity_cols, ["update_id"])
    updates_with_previous = window.running(
        updates,
        previous=ordered.running_max(F.struct("update_id", "status"), "before"),
        n_later=ordered.total(F.lit(1), "after"),
    )
    period_starts = updates_with_previous.filter(
        ~F.col("status").eqNullSafe(F.col("previous.status"))
    ).fillna(0, "n_later")
    periods = window.running(
        period_starts,
        period_number=ordered.total(F.lit(1)),
        following=ordered.least(
            F.struct("update_id", "changed_at", "n_later"), "after"
        ),
    )
    return periods.select(
        *entity_cols,
        "period_number",
        "status",
        F.col("changed_at").alias("valid_from"),
        F.col("following.changed_at").alias("valid_to"),
        (F.col("n_later") - F.coalesce("following.n_later", F.lit(-1))).alias(
            "n_updates"
        ),
        F.coalesce(F.col("previous.status").isin(*FINAL_STATUSES), F.lit(False)).alias(
            "reopened"
        ),
    )


def flag_repeated_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Set ``problem`` to ``repeated_key`` on all valid rows that share a key, since the correct one is ambiguous."""
    is_valid = F.col("problem").isNull()
    duplicate_keys = (
        df.filter(is_valid).groupBy(key_col).count().filter(F.col("count") > 1)
    )
    problem = F.when(is_valid & F.col("count").isNotNull(), "repeated_key").otherwise(
        F.col("problem")
    )
    return (
        join_skewed(df, duplicate_keys, key_col, "left")
        .withColumn("problem", problem)
        .drop("count")
    )


def profile_columns(df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Count the rows, nulls, empty strings and exact distinct values per column. The key column must be unique."""

    def build_column_stats(name: str, data_type: str) -> Column:
        distinct_count = F.count(name) if name == schema.key else F.count_distinct(name)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(F.col(name).isNull()).alias("n_null"),
            F.count_if(
                F.col(name) == "" if data_type == "string" else F.lit(False)
            ).alias("n_empty"),
            distinct_count.alias("n_distinct"),
        )

    column_stats = F.array(
        *(
            build_column_stats(name, data_type)
            for name, data_type in schema.fields.items()
        )
    )
    return df.agg(column_stats.alias("columns")).select(F.inline("columns"))
