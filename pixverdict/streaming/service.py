"""End-to-end pipelines that share one output directory: each stage consumes the previous stage's output.

Each run processes all pending input and returns. Later runs are incremental and process only new input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixverdict.operators.training import build_finished_job_updates
from pixverdict.plans.intake import intake_job_calls, intake_task_calls
from pixverdict.runtime import new_scratch_path
from pixverdict.schemas import JOB
from pixverdict.sources.topics import stream_published
from pixverdict.sources.workspace import Workspace
from pixverdict.streaming.messaging import relay_outbox_stream
from pixverdict.streaming.runner import Feed
from pixverdict.streaming.tasks import track_tasks_stream
from pixverdict.streaming.workers import (
    prepare_request_stream,
    score_request_stream,
    train_request_stream,
)


def run_scoring_service(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest task API calls, relay the outbox, score the requests and track their tasks. Return the task states."""
    out_dir = out_dir or new_scratch_path(spark, "output")
    intake_task_calls(spark, data_dir, out_dir)
    relay_outbox_stream(spark, data_dir, out_dir)
    stream_config = Feed(source=stream_published(spark, out_dir))
    score_request_stream(spark, data_dir, out_dir, stream_config)
    return track_tasks_stream(spark, data_dir, out_dir, stream_config).drop(
        "updated_at"
    )


def run_training_service(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest job API calls, relay the outbox, prepare archives and train. Return one row per preparation request."""
    out_dir = out_dir or new_scratch_path(spark, "output")
    intake_job_calls(spark, data_dir, out_dir)
    relay_outbox_stream(spark, data_dir, out_dir)
    stream_config = Feed(source=stream_published(spark, out_dir))
    prepared = prepare_request_stream(
        spark, data_dir, out_dir, stream_config
    ).withColumnRenamed("outcome", "preparation")
    trained = train_request_stream(spark, data_dir, out_dir, stream_config)
    _finalize_jobs(Workspace(spark, data_dir, out_dir))
    return prepared.select("msg_id", JOB, "preparation", "n_real", "n_fake").join(
        trained.select(
            "msg_id", F.col("outcome").alias("training"), "loss", "accuracy"
        ),
        "msg_id",
        "left",
    )


def _finalize_jobs(workspace: Workspace) -> None:
    """Update each job with the training outcome of its latest request, applying each outcome only once."""
    latest_requests = (
        workspace.read("prepared_requests")
        .groupBy(JOB)
        .agg(F.max("msg_id").alias("msg_id"))
    )
    finished_runs = workspace.unseen(
        workspace.read("trained_requests").join(latest_requests, [JOB, "msg_id"]),
        "settled_runs",
        "msg_id",
    )
    with workspace.transaction() as tx:
        tx.append("settled_runs", finished_runs.select("msg_id"))
        workspace.update(tx, "training_jobs", build_finished_job_updates(finished_runs))
