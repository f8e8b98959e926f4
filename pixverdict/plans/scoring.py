"""Jobs that classify images.

Jobs use the catalog's served models by default. Pass ``models``, keyed by model name, to use custom models instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixverdict.models.base import Model
from pixverdict.operators import intake, messages, scoring
from pixverdict.operators.objects import get_task_inputs
from pixverdict.operators.tasks import manifest_entries, progress
from pixverdict.operators.updates import merge_changes
from pixverdict.plans.tasks import publish_manifests
from pixverdict.schemas import JOB
from pixverdict.sources.model_store import load_served_models
from pixverdict.sources.scratch import scratch_tables
from pixverdict.sources.tables import read_table
from pixverdict.sources.topics import publish
from pixverdict.sources.workspace import Workspace, open_objects


def score_uploads_to_manifests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models: Mapping[str, Model] | None = None,
    objects_dir: str | None = None,
) -> DataFrame:
    """Process completed uploads end to end: publish requests, score them, write manifests and update task statuses.

    Everything is committed in one transaction, and uploads processed by an earlier run are skipped. Returns the counts
    for each task with at least one request.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    models = (
        load_served_models(workspace.table("model_catalog"))
        if models is None
        else models
    )
    tasks = workspace.table("scoring_tasks")
    calls = workspace.unseen(workspace.table("api_calls"), "scored_uploads", "call_id")
    with scratch_tables(spark) as scratch, workspace.transaction() as tx:
        tx.append("scored_uploads", intake.process_uploads(calls, tasks))
        responses = tx.written("scored_uploads")
        tx.append("quarantine/scored_uploads", intake.filter_rejected(responses))
        uploads = intake.queued(responses)
        publish(tx, messages.build_upload_messages(uploads))
        requests = uploads.withColumnsRenamed(
            {"call_id": "seq", "model_id": "model_name"}
        )
        tx.append(
            "upload_results",
            scoring.score_requests(requests, workspace.objects(objects_dir), models),
        )
        results = tx.read("upload_results")
        affected_tasks = merge_changes(
            tasks, intake.build_queued_task_updates(responses), "task_id", "inner"
        )
        changes = progress(affected_tasks, results).select(
            "task_id", "status", "result_url"
        )
        tx.replace("scoring_tasks", merge_changes(tasks, changes, "task_id"))
        publish_manifests(
            workspace, tx, scratch, manifest_entries(affected_tasks, results), ["seq"]
        )
    request_counts = (
        intake.queued(workspace.read("scored_uploads"))
        .groupBy("task_id")
        .agg(F.count("*").alias("n_requests"))
    )
    tasks_with_requests = workspace.read("scoring_tasks").join(
        request_counts, "task_id"
    )
    return progress(tasks_with_requests, workspace.read("upload_results")).select(
        "task_id",
        "tenant_id",
        "n_requests",
        "n_results",
        "n_failed",
        "n_fake",
        "status",
        "result_url",
    )


def score_stored_inputs(
    spark: SparkSession,
    data_dir: str,
    models: Mapping[str, Model] | None = None,
    objects_dir: str | None = None,
) -> DataFrame:
    """Backfill scores for every stored task input using its task's model, even if scoring was never requested."""
    models = (
        load_served_models(read_table(spark, data_dir, "model_catalog"))
        if models is None
        else models
    )
    tasks = read_table(spark, data_dir, "scoring_tasks").filter(
        F.col("model_id").isin(list(models))
    )
    objects = open_objects(spark, data_dir, objects_dir)
    inputs = objects.load(
        get_task_inputs(objects.listing(), tasks.select("task_id", "model_id")),
        "task_id",
        "model_id",
    )
    scored = scoring.score_content(inputs, models, F.array("model_id"))
    return scored.select("object_key", "task_id", "model_name", "status", "result.*")


def evaluate_served_models(
    spark: SparkSession,
    data_dir: str,
    models: Mapping[str, Model] | None = None,
    objects_dir: str | None = None,
) -> DataFrame:
    """Evaluate every model on each job's prepared images to check for a suitable model before training a new one."""
    models = (
        load_served_models(read_table(spark, data_dir, "model_catalog"))
        if models is None
        else models
    )
    jobs = read_table(spark, data_dir, "training_jobs").select(JOB, "tenant_id")
    objects = open_objects(spark, data_dir, objects_dir)
    labeled_images = objects.load(objects.prepared(jobs), JOB, "label")
    return scoring.evaluate(
        scoring.score_content(labeled_images, models, F.lit(list(models))), JOB
    )
