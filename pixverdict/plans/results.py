"""Jobs that validate and report on scoring results."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixverdict.functions import scores
from pixverdict.functions.times import event_time, micros_between, utc_date
from pixverdict.operators import results as ops
from pixverdict.operators.messages import IMAGE_KEY
from pixverdict.operators.partitioning import compute_once, repartition_for_light_work
from pixverdict.sources.store import Store
from pixverdict.sources.tables import read_table
from pixverdict.sources.workspace import Workspace


def _read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inference_results")


def _read_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_tasks")


def flag_memory_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List failed results, flagging those that indicate a model out-of-memory error."""
    failures = (
        _read_results(spark, data_dir)
        .filter(scores.failed())
        .withColumn("memory_error", scores.is_memory_error())
    )
    return failures.select(
        "seq", "task_id", "model_name", "error_stage", "memory_error"
    )


def validate_result_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine results that are malformed or inconsistent with their logits, and return one row per validation error.

    Valid and invalid records are written in a single pass to the ``quarantined=false`` and ``quarantined=true``
    partitions of ``checked_results``.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    results = repartition_for_light_work(workspace.table("inference_results"), "seq")
    checked = compute_once(results, problems=ops.record_validation_errors())
    with workspace.transaction() as tx:
        tx.replace(
            "checked_results",
            checked.withColumn("quarantined", F.array_size("problems") > 0),
            ["quarantined"],
        )
    quarantined = workspace.read("checked_results").filter("quarantined")
    return quarantined.select("seq", F.explode("problems").alias("problem"), "task_id")


def merge_verdicts(store: Store, batches: Iterable[DataFrame]) -> DataFrame:
    """Upsert batches of results into ``image_verdicts``, one commit per batch, and return the table.

    Only new or changed verdicts are written. The merge is idempotent, and batches may arrive out of order.
    """
    for results in batches:
        verdicts = ops.get_latest_verdicts(results)
        if "image_verdicts" in store:
            verdicts = ops.filter_newer_verdicts(verdicts, store.read("image_verdicts"))
        with store.transaction() as tx:
            tx.upsert("image_verdicts", verdicts, IMAGE_KEY)
    return store.read("image_verdicts")


def upsert_image_verdicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest verdict for each image from the input results into the ``image_verdicts`` output table."""
    workspace = Workspace(spark, data_dir, out_dir)
    return merge_verdicts(workspace, [workspace.table("inference_results")])


def top_fake_images(
    spark: SparkSession, data_dir: str, per_tenant: int = 10
) -> DataFrame:
    """Return each tenant's top images by fake probability, for review."""
    return ops.get_top_fakes(
        _read_results(spark, data_dir), _read_tasks(spark, data_dir), per_tenant
    )


def tenant_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scored images by tenant, model and day, with subtotals and a grand total."""
    return ops.compute_usage_rollup(
        _read_results(spark, data_dir), _read_tasks(spark, data_dir)
    )


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-model percentiles (up to p99.9) of the lag in seconds between scoring and result arrival."""
    lag_seconds = micros_between(event_time("timestamp"), "received_at") / 1e6
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}
    return ops.approx_quantiles_by(
        _read_results(spark, data_dir),
        ["model_name"],
        lag_seconds,
        quantiles,
        error=0.0001,
    )


def approx_daily_fake_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily fake-probability quantiles per model. A shift in the distribution suggests input drift."""
    successes = (
        _read_results(spark, data_dir)
        .filter(scores.is_successful())
        .withColumn("result_date", utc_date("received_at"))
    )
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    return ops.approx_quantiles_by(
        successes,
        ["model_name", "result_date"],
        scores.fake_probability(),
        quantiles,
        error=0.005,
    )


def approx_weekly_distinct_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct scored images per tenant over a rolling seven-day window, ignoring redeliveries."""
    return ops.estimate_rolling_distinct_images(
        _read_results(spark, data_dir), _read_tasks(spark, data_dir), days=7
    )


def approx_heavy_tasks(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find heavy-hitter tasks on the result topic, each accounting for at least ``share`` of all results."""
    return ops.find_heavy_hitter_tasks(_read_results(spark, data_dir), share)
