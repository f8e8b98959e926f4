"""Size-balanced partitioning for small rows that reference large payloads, such as image locations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixverdict.operators.partitioning import MAX_TASKS, TASK_BYTES
from pixverdict.runtime import get_setting
from pixverdict.sources.scratch import Scratch

# Fixed per-row overhead, added to the payload size.
ROW_BYTES = 2048
# The running sum is computed per hash bucket ("lane"): target rows per bucket and maximum number of buckets.
LANE_ROWS, MAX_LANES = 250_000, 65_536


def partition_by_size(
    df: DataFrame,
    n_bytes: Column,
    sort_cols: Sequence[str],
    locality_key: Column,
    scratch: Scratch,
    task_bytes: int | None = None,
) -> DataFrame:
    """Repartition by a running sum of ``n_bytes`` and sort each partition by ``sort_cols``.

    A partition's size differs from the mean by less than its largest row. There is at least one partition per core,
    unless ``task_bytes`` is given. Rows with the same ``locality_key`` stay adjacent; each key should have at most a
    few thousand rows. Keys are hashed into buckets and only the bucket totals are collected to the driver, so no
    sampling is needed.
    """
    spark, weight = scratch.spark, F.col("_weight")
    weighted_df = df.withColumns(
        {
            "_weight": n_bytes.cast("bigint") + ROW_BYTES,
            "_stretch": F.xxhash64(locality_key),
        }
    )
    weighted_df, stats = scratch.measure(
        weighted_df, n_rows=F.count("*"), total=F.sum(weight)
    )
    total = stats["total"] or 1
    min_tasks = (
        1 if task_bytes else min(spark.sparkContext.defaultParallelism, stats["n_rows"])
    )
    n_tasks = min(
        max(
            -(-total // (task_bytes or get_setting(spark, "taskBytes", TASK_BYTES))),
            min_tasks,
        ),
        MAX_TASKS,
    )
    n_buckets = min(
        stats["n_rows"] // get_setting(spark, "laneRows", LANE_ROWS) + 1, MAX_LANES
    )
    bucketed_df = weighted_df.withColumn(
        "_lane", F.pmod("_stretch", F.lit(n_buckets)).cast("int")
    )
    bucket_totals = (
        dict(bucketed_df.groupBy("_lane").agg(F.sum(weight)).collect())
        if n_buckets > 1
        else {}
    )
    offsets = list(
        accumulate(
            (bucket_totals.get(bucket_id, 0) for bucket_id in range(n_buckets)),
            initial=0,
        )
    )
    window = (
        Window.partitionBy("_lane")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sum = F.get(
        F.from_json(F.lit(str(offsets)), "array<bigint>"), "_lane"
    ) + F.sum(weight).over(window)
    assigned_df = bucketed_df.withColumn(
        "_task", ((running_sum - weight / 2) / total * n_tasks).cast("int")
    )
    return (
        assigned_df.repartitionById(n_tasks, "_task")
        .sortWithinPartitions(*sort_cols)
        .select(*df.columns)
    )
