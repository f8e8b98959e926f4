"""Jobs that track the progress and completion of scoring tasks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixverdict.functions.keys import RESULT_BUCKET, manifest_key
from pixverdict.operators import sessions
from pixverdict.operators import tasks as ops
from pixverdict.operators.intake import filter_calls_by_route
from pixverdict.operators.results import summarise_manifests
from pixverdict.sources.expiring import ExpiringLog
from pixverdict.sources.files import Bucket
from pixverdict.sources.manifest_documents import list_manifests, read_documents
from pixverdict.sources.manifests import read_manifests, write_manifests
from pixverdict.sources.scratch import Scratch, scratch_tables
from pixverdict.sources.store import Store, Transaction
from pixverdict.sources.tables import read_table
from pixverdict.sources.workspace import Workspace

LIVE_RESULTS_TABLE = "live_results"


def _read_tasks_and_results(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "scoring_tasks"), read_table(
        spark, data_dir, "inference_results"
    )


def task_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's completion status and its counts of successful, failed and fake images."""
    return ops.progress(*_read_tasks_and_results(spark, data_dir)).select(
        "task_id",
        "tenant_id",
        "num_image",
        "n_results",
        "n_success",
        "n_failed",
        "n_fake",
        "status",
        "result_url",
    )


def task_progress_distinct_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct files per task to identify tasks that completed only because of duplicate results."""
    return ops.compute_distinct_file_progress(*_read_tasks_and_results(spark, data_dir))


def task_progress_at_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct task progress as of each ``get_task`` API call."""
    lookups = filter_calls_by_route(
        read_table(spark, data_dir, "api_calls"), "get_task"
    )
    return ops.compute_progress_as_of(
        lookups, *_read_tasks_and_results(spark, data_dir)
    )


def task_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive task status transitions by replaying results in arrival order."""
    return ops.compute_status_transitions(*_read_tasks_and_results(spark, data_dir))


def task_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each task's time to first result and time to completion."""
    return ops.compute_turnaround(*_read_tasks_and_results(spark, data_dir))


def stalled_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incomplete tasks idle for over three days, as of the latest result received across all tasks."""
    tasks, results = _read_tasks_and_results(spark, data_dir)
    return ops.find_stalled_tasks(
        tasks, results, now=results.agg(F.max("received_at")).scalar()
    )


def orphan_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """List results that have no matching task and therefore never appear in a manifest."""
    tasks, results = _read_tasks_and_results(spark, data_dir)
    orphans = ops.find_orphan_results(results, tasks)
    return orphans.select(
        "seq", "reason", "task_id", "model_name", "filename", "status", "received_at"
    )


def add_live_results(store: Store, batches: Iterable[DataFrame]) -> DataFrame:
    """Append batches of results to ``live_results`` in arrival order and return the retained results by task.

    Each batch is one commit, which also evicts the results of tasks that have been idle for over three days at that
    point. Existing partitions are rewritten only if they contain expired results. Replaying a batch is a no-op.
    Partitions that are both written and superseded during this call are deleted.
    """
    arrival_key = F.struct(F.unix_micros("received_at"), "seq")
    log = ExpiringLog(store, LIVE_RESULTS_TABLE, "task_id")
    for results in batches:
        if watermark := store.marks.get(LIVE_RESULTS_TABLE):
            results = results.filter(
                arrival_key
                > F.struct(*(F.lit(part).cast("bigint") for part in watermark))
            )
        watermark = results.agg(F.max(arrival_key)).first()[0] or watermark
        now_micros = watermark[0] if watermark else 0
        all_results = log.read(like=results).unionByName(results)
        with scratch_tables(store.spark) as scratch, store.transaction() as tx:
            active_sessions = scratch.keep(
                sessions.merge_sessions(
                    sessions.build_daily_sessions(all_results)
                ).filter(~sessions.has_expired(now_micros))
            )
            filter_active = partial(
                sessions.results_in, sessions=active_sessions, due=sessions.expiry()
            )
            log.add(
                tx, results, filter_active, log.spoilt_by(now_micros, filter_active)
            )
            tx.marks[LIVE_RESULTS_TABLE] = watermark
        store.free_own_superseded()
    return ops.build_result_lists(store.read(LIVE_RESULTS_TABLE))


def expire_result_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new input results to the per-task result lists in the output and evict lists idle for over three days."""
    workspace = Workspace(spark, data_dir, out_dir)
    return add_live_results(workspace, [workspace.table("inference_results")])


def publish_manifests(
    workspace: Workspace,
    tx: Transaction,
    scratch: Scratch,
    entries: DataFrame,
    order_by: Sequence[str],
) -> DataFrame:
    """Write each manifest to its task's ``result_url``, upsert its metadata into ``manifests``, and return those rows."""
    written = write_manifests(
        entries, order_by, workspace.bucket(RESULT_BUCKET), scratch
    )
    tx.upsert("manifests", written, ["task_id"])
    return written


def publish_completed_tasks(
    workspace: Workspace, tasks: DataFrame, results: DataFrame
) -> None:
    """Publish manifests in a single commit for the ``tasks`` that have enough ``results`` to be complete."""
    with scratch_tables(workspace.spark) as scratch, workspace.transaction() as tx:
        publish_manifests(
            workspace, tx, scratch, ops.manifest_entries(tasks, results), ["seq"]
        )


def load_manifests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load manifests from the store at ``data_dir`` into ``manifest_entries`` and return a summary per task.

    Only new or modified documents are read, and each atomically replaces all entries for its task. Incomplete or
    malformed documents go to ``quarantine/manifest_documents``, and their tasks keep their existing entries.
    An empty manifest is stored as a single row with a null ``position``.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    bucket = Bucket.at(spark, data_dir)
    with scratch_tables(spark) as scratch:
        documents = list_manifests(bucket, scratch)
        if "manifest_documents" in workspace:
            documents = documents.join(
                workspace.read("manifest_documents"), documents.columns, "left_anti"
            )
        changed_documents, metrics = scratch.measure(
            documents, n_documents=F.count("*")
        )
        if metrics["n_documents"] or "manifest_entries" not in workspace:
            entries, rejects = read_documents(changed_documents, bucket, scratch)
            with workspace.transaction() as tx:
                tx.upsert("manifest_entries", entries, ["task_id"])
                tx.upsert("manifest_documents", changed_documents, ["object_key"])
                tx.append(
                    "quarantine/manifest_documents",
                    changed_documents.join(rejects, "object_key"),
                )
    return summarise_manifests(workspace.read_grouped("manifest_entries"))


def write_task_manifests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one JSON manifest per completed task, with results in arrival order, and return the entries read back."""
    workspace = Workspace(spark, data_dir, out_dir)
    publish_completed_tasks(
        workspace,
        workspace.table("scoring_tasks"),
        workspace.table("inference_results"),
    )
    return read_manifests(
        workspace.read("manifests"), workspace.bucket(RESULT_BUCKET)
    ).select(
        "task_id",
        "position",
        manifest_key("task_id").alias("manifest_key"),
        "num_image",
        "entry.filename",
        "entry.status",
        "entry.result.label",
        "entry.error_msg",
    )
