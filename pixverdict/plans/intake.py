"""Jobs that process logged API calls.

Each response is committed atomically with the resulting status change and event. Calls that already have a response
are skipped, so the jobs are idempotent: a log can be replayed, or reprocessed after new calls are appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixverdict.functions.columns import null_unless
from pixverdict.operators import intake
from pixverdict.operators.outbox import (
    LAST_ID_WATERMARK,
    build_outbox_events,
    find_unpublished_events,
)
from pixverdict.operators.updates import apply_updates, merge_changes
from pixverdict.schemas import JOB, REQUEST_SCHEMAS
from pixverdict.sources.store import Transaction
from pixverdict.sources.tables import read_table
from pixverdict.sources.workspace import Workspace


def _log_responses(
    workspace: Workspace, tx: Transaction, **responses: DataFrame
) -> list[DataFrame]:
    """Append new responses to their log tables, quarantine the rejections, and return each table's new responses."""
    for table_name, df in responses.items():
        tx.append(table_name, workspace.unseen(df, table_name, "call_id"))
    new_responses = [tx.written(table_name) for table_name in responses]
    for table_name, df in zip(responses, new_responses):
        tx.append(f"quarantine/{table_name}", intake.filter_rejected(df))
    return new_responses


def _process_new_completions(workspace: Workspace) -> DataFrame:
    """Return the unprocessed completion calls. Only these count when determining a job's first completion."""
    calls = intake.filter_calls_by_route(
        workspace.table("api_calls"), "archive_complete"
    )
    return workspace.unseen(calls, "archive_completions", "call_id")


def _emit_events(
    workspace: Workspace, tx: Transaction, responses: DataFrame, entity_id_col: str
) -> None:
    outbox = workspace.table_or_empty("outbox_events")
    purge_watermark = workspace.marks.get(LAST_ID_WATERMARK, 0)
    tx.append(
        "outbox_events",
        build_outbox_events(
            intake.queued(responses), outbox, entity_id_col, purge_watermark
        ),
        fold=False,
    )


def _apply_job_calls(
    jobs: DataFrame, completions: DataFrame, urls: DataFrame | None = None
) -> DataFrame:
    return apply_updates(
        jobs, intake.build_job_update_log(completions, urls), JOB, "call_id"
    ).drop("n_updates")


def intake_task_calls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, id_digits: int = 12
) -> DataFrame:
    """Register new scoring tasks and enqueue their completed uploads, updating the task table and the outbox.

    Returns every task with the number of events emitted for its uploads. With twelve hex digits, an id collision
    becomes likely at about 20 million tasks. A colliding call is rejected; increase ``id_digits`` to allow more tasks.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    calls = workspace.table("api_calls")
    tasks = workspace.table("scoring_tasks")
    with workspace.transaction() as tx:
        workspace.take_over(tx, "outbox_events")
        creations, uploads = _log_responses(
            workspace,
            tx,
            task_creations=intake.process_task_creations(calls, tasks, id_digits),
            uploads=intake.process_uploads(calls, tasks),
        )
        updated_tasks = merge_changes(
            tasks, intake.build_queued_task_updates(uploads), "task_id"
        )
        tx.replace(
            "scoring_tasks", updated_tasks.unionByName(intake.register_tasks(creations))
        )
        _emit_events(workspace, tx, uploads, "task_id")
    event_counts = (
        intake.queued(workspace.read("uploads"))
        .groupBy("task_id")
        .agg(F.count("*").alias("n_events"))
    )
    return (
        workspace.read("scoring_tasks")
        .drop("meta")
        .join(event_counts, "task_id", "left")
        .fillna(0, "n_events")
    )


def intake_job_calls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, id_digits: int = 12
) -> DataFrame:
    """Register new training jobs, attach archives to existing jobs and enqueue each for preprocessing once.

    Returns every job, with an ``enqueued`` flag and the archive path from its latest event.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    calls = workspace.table("api_calls")
    jobs = workspace.table("training_jobs")
    outbox = workspace.table_or_empty("outbox_events")
    url_responses = intake.process_archive_urls(calls, jobs)
    completion_responses = intake.process_archive_completions(
        _process_new_completions(workspace), jobs, outbox, url_responses
    )
    with workspace.transaction() as tx:
        workspace.take_over(tx, "outbox_events")
        creations, urls, completions = _log_responses(
            workspace,
            tx,
            job_creations=intake.process_job_creations(calls, jobs, id_digits),
            archive_urls=url_responses,
            archive_completions=completion_responses,
        )
        updated_jobs = _apply_job_calls(jobs, completions, urls)
        tx.replace(
            "training_jobs", updated_jobs.unionByName(intake.register_jobs(creations))
        )
        _emit_events(workspace, tx, completions, JOB)
    latest_zip_path = F.from_json(
        F.max_by("payload", "call_id"), REQUEST_SCHEMAS["preprocess"].ddl
    )["zip_path"]
    events_by_job = intake.queued(workspace.read("archive_completions")).groupBy(JOB)
    return (
        workspace.read("training_jobs")
        .select(
            JOB, "tenant_id", "status", *intake.JOB_SETTINGS, "zip_path", "updated_at"
        )
        .join(
            events_by_job.agg(
                F.lit(True).alias("enqueued"), latest_zip_path.alias("event_zip_path")
            ),
            JOB,
            "left",
        )
        .fillna(False, "enqueued")
    )


def enqueue_inference(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """For each completed upload of a known task, emit an outbox event for that task's model.

    Returns each upload's outcome, with its decoded event payload.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    tasks = workspace.table("scoring_tasks")
    with workspace.transaction() as tx:
        workspace.take_over(tx, "outbox_events")
        (uploads,) = _log_responses(
            workspace,
            tx,
            uploads=intake.process_uploads(workspace.table("api_calls"), tasks),
        )
        tx.replace(
            "scoring_tasks",
            merge_changes(tasks, intake.build_queued_task_updates(uploads), "task_id"),
        )
        _emit_events(workspace, tx, uploads, "task_id")
    logged_responses = workspace.read("uploads").withColumn(
        "event", F.from_json("payload", REQUEST_SCHEMAS["inference"].ddl)
    )
    return logged_responses.select(
        "call_id",
        "outcome",
        "type",
        *null_unless(F.col("type").isNotNull(), "model_id"),
        "event.*",
    )


def enqueue_preprocess(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enqueue preprocessing for each completed archive upload, unless an unpublished request is already pending.

    Returns each call's outcome, with its decoded event payload.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    jobs = workspace.table("training_jobs")
    pending_events = find_unpublished_events(
        workspace.table("outbox_events"), workspace.messages()
    )
    completion_responses = intake.process_archive_completions(
        _process_new_completions(workspace), jobs, pending_events
    )
    with workspace.transaction() as tx:
        workspace.take_over(tx, "outbox_events")
        (completions,) = _log_responses(
            workspace, tx, archive_completions=completion_responses
        )
        tx.replace("training_jobs", _apply_job_calls(jobs, completions))
        _emit_events(workspace, tx, completions, JOB)
    event = F.from_json("payload", REQUEST_SCHEMAS["preprocess"].ddl)
    logged_responses = workspace.read("archive_completions").withColumn("event", event)
    return logged_responses.select(
        "call_id",
        JOB,
        "outcome",
        *(f"event.{name}" for name in ("zip_path", *intake.JOB_SETTINGS)),
    )


def issue_upload_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an object key to each requested upload, and report whether the file was uploaded and confirmed."""
    return intake.resolve_upload_keys(
        read_table(spark, data_dir, "api_calls"),
        read_table(spark, data_dir, "image_objects"),
    )


def lookup_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all task lookups against the task table, flagging unknown ids."""
    calls, tasks = (
        read_table(spark, data_dir, name) for name in ("api_calls", "scoring_tasks")
    )
    return intake.process_task_lookups(calls, tasks)


def lookup_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all job and job-status lookups against the job table, flagging unknown ids."""
    calls, jobs = (
        read_table(spark, data_dir, name) for name in ("api_calls", "training_jobs")
    )
    return intake.process_job_lookups(calls, jobs)
