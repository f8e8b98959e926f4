"""Validation and reporting for result records."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixverdict.functions import scores
from pixverdict.functions.columns import all_finite
from pixverdict.functions.times import event_time, to_micros, micros_between, utc_date
from pixverdict.operators.ordered import rows_per_block
from pixverdict.operators.partitioning import SORTED_TASK_BYTES, estimate_task_count
from pixverdict.operators.messages import IMAGE_KEY

PROBABILITY_TOLERANCE = 1e-4
# 2**14 registers give a standard error of 0.8%.
SKETCH_BITS = 14


def record_validation_errors() -> Column:
    """Return an array of validation error codes for a result record, empty if the record is valid."""
    logits = F.col("result.logits")
    probabilities = F.col("result.probabilities")
    matches = F.zip_with(
        probabilities,
        scores.softmax(logits),
        lambda p, q: F.abs(p - q) <= PROBABILITY_TOLERANCE,
    )
    has_valid_scores = all_finite(logits) & F.forall(matches, lambda is_match: is_match)
    has_valid_label = F.col("result.label").eqNullSafe(scores.verdict(probabilities))
    field_checks = {
        "no_task_id": F.col("task_id").isNull(),
        "no_filename": F.col("filename").isNull(),
        "bad_status": F.col("status").isNull()
        | ~(scores.is_successful() | scores.failed()),
        "no_result": scores.is_successful() & F.col("result").isNull(),
        "no_error": scores.failed() & (F.coalesce("error_msg", F.lit("")) == ""),
    }
    score_error = F.when(
        has_valid_scores, F.when(~has_valid_label, "wrong_label")
    ).otherwise("bad_scores")
    field_errors = (F.when(condition, name) for name, condition in field_checks.items())
    return F.array_compact(
        F.array(*field_errors, F.when(F.col("result").isNotNull(), score_error))
    )


def get_latest_verdicts(results: DataFrame) -> DataFrame:
    """Return the latest result per image by ``seq``, even if it is a failure that follows a success."""
    verdict = F.struct(
        "seq",
        "status",
        "result.label",
        scores.fake_probability().alias("p_fake"),
        "received_at",
    )
    latest = (
        results.dropna(subset=IMAGE_KEY)
        .groupBy(*IMAGE_KEY)
        .agg(F.max_by(verdict, "seq").alias("verdict"))
    )
    return latest.select(*IMAGE_KEY, "verdict.*")


def filter_newer_verdicts(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming verdicts that are for a new image or have a higher ``seq`` than the stored verdict."""
    stored_seqs = stored.select(*IMAGE_KEY, F.col("seq").alias("stored_seq"))
    is_newer = F.col("stored_seq").isNull() | (F.col("seq") > F.col("stored_seq"))
    return (
        incoming.join(stored_seqs, IMAGE_KEY, "left")
        .filter(is_newer)
        .drop("stored_seq")
    )


def get_top_fakes(results: DataFrame, tasks: DataFrame, top_n: int) -> DataFrame:
    """Return each tenant's ``top_n`` images by fake probability, breaking ties by earliest ``seq``."""
    image_scores = (
        results.filter(scores.is_successful())
        .select(*IMAGE_KEY, "seq", scores.fake_probability().alias("p_fake"))
        .dropna()
        .groupBy(*IMAGE_KEY)
        .agg(
            F.max("p_fake").alias("p_fake"),
            F.min_by("seq", F.struct(-F.col("p_fake"), "seq")).alias("seq"),
        )
    )
    # Spark also applies the rank limit before the shuffle, so each task shuffles only a few rows of a large tenant.
    position = F.row_number().over(
        Window.partitionBy("tenant_id").orderBy(F.desc("p_fake"), "seq")
    )
    return (
        image_scores.join(tasks.select("task_id", "tenant_id"), "task_id")
        .select("tenant_id", position.alias("position"), *IMAGE_KEY, "seq", "p_fake")
        .filter(F.col("position") <= top_n)
    )


def compute_usage_rollup(results: DataFrame, tasks: DataFrame) -> DataFrame:
    """Aggregate usage by tenant, model and day, with subtotals.

    Each task has one tenant and one model, so grains coarser than a day count it only on its first day. This gives
    exact distinct counts from plain sums.
    """
    task_days = results.groupBy(
        "task_id", utc_date("received_at").alias("result_date")
    ).agg(
        F.count("*").alias("n_results"),
        F.count_if(scores.failed()).alias("n_failed"),
        F.count_if(scores.is_predicted_fake()).alias("n_fake"),
        F.count_if(scores.is_successful()).alias("n_success"),
    )
    grain = ["tenant_id", "model_id", "result_date"]
    count_cols = task_days.columns[2:]
    is_first_day = F.col("result_date") == F.min("result_date").over(
        Window.partitionBy("task_id")
    )
    daily_usage = (
        task_days.withColumn("first_day", is_first_day)
        .join(tasks.select("task_id", "tenant_id", "model_id"), "task_id")
        .groupBy(*grain)
        .agg(
            *(F.sum(c).alias(c) for c in count_cols),
            F.count("*").alias("active"),
            F.count_if("first_day").alias("new"),
        )
    )
    totals = daily_usage.rollup(*grain).agg(
        *(F.sum(c).alias(c) for c in [*count_cols, "active", "new"]),
        F.bit_count(F.grouping_id()).alias("level"),
    )
    return totals.select(
        F.get(F.lit(["day", "model", "tenant", "all"]), "level").alias("grain"),
        *grain,
        "n_results",
        "n_failed",
        "n_fake",
        F.when(F.col("level") == 0, F.col("active"))
        .otherwise(F.col("new"))
        .alias("n_tasks"),
        F.try_divide("n_fake", "n_success").alias("fake_share"),
    )


def with_scoring_time(results: DataFrame) -> DataFrame:
    """Add the scorer's timestamp as ``scored_at``, dropping results where it is missing or implausible."""
    return results.withColumn("scored_at", event_time("timestamp")).filter(
        F.col("scored_at").isNotNull()
    )


def compute_hourly_health(
    results: DataFrame, late_after: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Count failures, fakes and late arrivals per model and hour of ``scored_at``. Supports streaming input."""
    hourly_metrics = results.groupBy(
        "model_name", F.window("scored_at", "1 hour").alias("hour_start")
    ).agg(
        F.count("*").alias("n_results"),
        F.count_if(scores.failed()).alias("n_failed"),
        F.count_if(scores.is_predicted_fake()).alias("n_fake"),
        F.count_if(
            micros_between("scored_at", "received_at") > to_micros(late_after)
        ).alias("n_late"),
        F.avg(F.when(scores.is_successful(), scores.fake_probability())).alias(
            "mean_p_fake"
        ),
    )
    return hourly_metrics.withColumn("hour_start", F.col("hour_start.start"))


def approx_quantiles_by(
    df: DataFrame,
    keys: list[str],
    value: Column,
    quantiles: Mapping[str, float],
    error: float,
) -> DataFrame:
    """Compute each group's exact non-null count and named approximate quantiles, within relative rank ``error``."""
    estimates = F.percentile_approx("value", list(quantiles.values()), round(1 / error))
    return (
        df.select(*keys, value.alias("value"))
        .filter(F.col("value").isNotNull())
        .groupBy(*keys)
        .agg(F.count("*").alias("n_results"), estimates.alias("estimates"))
        .select(
            *keys,
            "n_results",
            *(F.col("estimates")[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def estimate_rolling_distinct_images(
    results: DataFrame, tasks: DataFrame, days: int
) -> DataFrame:
    """Count results and estimate distinct images over the trailing ``days``, for each tenant and day with results.

    Results are scanned once into daily HyperLogLog sketches; only the sketches are replicated for each window.
    """
    daily_sketches = (
        results.dropna(subset=IMAGE_KEY)
        .groupBy("task_id", utc_date("received_at").alias("day"))
        .agg(
            F.count("*").alias("n_results"),
            F.hll_sketch_agg(F.xxhash64(*IMAGE_KEY), SKETCH_BITS).alias("images"),
        )
    )
    merge_aggs = [
        F.sum("n_results").alias("n_results"),
        F.hll_union_agg("images").alias("images"),
    ]
    return (
        daily_sketches.join(tasks.select("task_id", "tenant_id"), "task_id")
        .groupBy("tenant_id", "day")
        .agg(*merge_aggs)
        .withColumn(
            "result_date",
            F.explode(F.array(*(F.date_add("day", offset) for offset in range(days)))),
        )
        .groupBy("tenant_id", "result_date")
        .agg(*merge_aggs, F.max("day").alias("last_day"))
        .filter(F.col("last_day") == F.col("result_date"))
        .select(
            "tenant_id",
            "result_date",
            "n_results",
            F.hll_sketch_estimate("images").alias("n_images"),
        )
    )


def find_heavy_hitter_tasks(results: DataFrame, min_share: float) -> DataFrame:
    """Return the tasks that account for at least ``min_share`` of all results with a non-null ``task_id``."""
    counts = (
        results.filter(F.col("task_id").isNotNull())
        .groupBy("task_id")
        .agg(F.count("*").alias("n_results"))
    )
    n_total = counts.agg(F.sum("n_results")).scalar()
    return counts.withColumn("n_total", n_total).filter(
        F.col("n_results") >= min_share * F.col("n_total")
    )


def summarise_manifests(entries: DataFrame) -> DataFrame:
    """Aggregate rows of ``task_id``, ``num_image``, ``position`` and ``entry`` into one row per manifest.

    Aggregation runs in three stages: by file within blocks of positions, by filename hash bucket, then by manifest.
    Each stage's partition count scales with the table size, so no partition holds an entire large manifest or grows
    with the table.
    """
    manifest_keys = ["task_id", "num_image"]
    n_partitions = estimate_task_count(entries, SORTED_TASK_BYTES)

    def sum_columns(*names: str) -> list[Column]:
        return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names]

    fields = (f"entry.{name}" for name in ("filename", "status", "result", "timestamp"))
    entry_metrics = entries.select(*manifest_keys, "position", *fields).select(
        *manifest_keys,
        "position",
        "filename",
        F.expr(f"position div {rows_per_block(entries)}").alias("stretch"),
        scores.failed().alias("failed"),
        scores.is_predicted_fake().alias("fake"),
        F.when(scores.is_successful(), scores.fake_probability()).alias("p_fake"),
        event_time("timestamp").alias("last_event_time"),
    )
    max_aggs = [F.max(name).alias(name) for name in ("last_event_time", "position")]
    file_stats = (
        entry_metrics.repartition(n_partitions, "task_id", "stretch")
        .groupBy(*manifest_keys, "stretch", "filename")
        .agg(
            F.count("position").alias("n_results"),
            F.count_if("failed").alias("n_failed"),
            F.count_if("fake").alias("n_fake"),
            F.count("p_fake").alias("n_scores"),
            F.sum("p_fake").alias("p_fake"),
            *max_aggs,
        )
    )
    bucket_window = Window.partitionBy(*manifest_keys, "share").orderBy("filename")
    is_new_file = F.col("filename").isNotNull() & ~F.col("filename").eqNullSafe(
        F.lag("filename").over(bucket_window)
    )
    bucket_stats = (
        file_stats.withColumn(
            "share", F.pmod(F.xxhash64("filename"), F.lit(n_partitions))
        )
        .repartition(n_partitions, "task_id", "share")
        .withColumn("is_new_file", is_new_file)
        .groupBy(*manifest_keys, "share")
        .agg(
            *sum_columns("n_results", "n_failed", "n_fake", "n_scores", "p_fake"),
            F.count_if("is_new_file").alias("n_files"),
            F.max_by("filename", "position").alias("last_filename"),
            *max_aggs,
        )
    )
    return (
        bucket_stats.repartition(n_partitions, "task_id")
        .groupBy(*manifest_keys)
        .agg(
            *sum_columns("n_results", "n_files", "n_failed", "n_fake"),
            F.try_divide(F.sum("p_fake"), F.sum("n_scores")).alias("mean_p_fake"),
            F.max("last_event_time").alias("last_event_time"),
            F.max_by("last_filename", "position").alias("last_filename"),
        )
    )
