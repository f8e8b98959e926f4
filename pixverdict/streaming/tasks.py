"""Streaming jobs that track task progress as results arrive. A task's count resets after three days of inactivity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixverdict.operators import sessions as ops
from pixverdict.operators.partitioning import repartition_for_light_work
from pixverdict.sources.scratch import scratch_tables
from pixverdict.sources.store import Transaction
from pixverdict.sources.workspace import Workspace
from pixverdict.streaming.result_state import (
    ACCOUNT,
    NO_TIME,
    SessionTables,
    WorkerBatch,
    extended,
)
from pixverdict.streaming.runner import DRAIN, Feed, run_stream


def result_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = DRAIN,
    max_lateness: str | None = None,
) -> DataFrame:
    """Sessionize each task's results, closing a session after a gap of more than three days.

    State is stored in ``open_sessions``, one row per active task; other sessions move to ``closed_sessions``. A late
    result can still reopen and merge closed sessions, unless it is more than ``max_lateness`` (e.g. ``"7 days"``)
    behind the latest event time of earlier batches.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    tables = SessionTables(workspace, "sessions")

    def update_sessions(batch: DataFrame, tx: Transaction) -> None:
        if max_lateness and tables.clock != NO_TIME:
            batch = batch.filter(
                f"received_at >= timestamp_micros({tables.clock}) - INTERVAL '{max_lateness}'"
            )
        max_event_time_expr = F.greatest(
            F.max(F.unix_micros("session_end")), F.lit(tables.clock)
        )
        with scratch_tables(spark) as scratch:
            daily_sessions = scratch.keep(ops.build_daily_sessions(batch))
            min_event_time, max_event_time = daily_sessions.agg(
                F.min(F.unix_micros("session_start")), max_event_time_expr
            ).first()
            tables.save(
                tx,
                extended(
                    tables.within_reach(daily_sessions, min_event_time), daily_sessions
                ),
                max_event_time,
            )
            tx.wait()

    run_stream(
        workspace,
        "sessions",
        feed.open(workspace, "inference_results"),
        update_sessions,
        feed,
        frees_state=True,
    )
    return tables.all().drop("arrivals")


def _run_worker(workspace: Workspace, feed: Feed) -> None:
    def process_batch(batch: DataFrame, tx: Transaction) -> None:
        source = workspace.table("inference_results") if feed.source is None else None
        with scratch_tables(workspace.spark) as scratch:
            WorkerBatch(workspace, tx, scratch, source).take(
                repartition_for_light_work(batch, "seq")
            )
            tx.wait()

    run_stream(
        workspace,
        "track",
        feed.open(workspace, "inference_results"),
        process_batch,
        feed,
        frees_state=True,
    )


def track_tasks_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed: Feed = DRAIN
) -> DataFrame:
    """Run the result worker: count results, complete tasks and write each task's last complete session as a manifest.

    A task's results are evicted after three days of inactivity, and no result list is held in memory. The final state
    is independent of how the input files are batched or ordered. Returns the state of each task that has a result.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    _run_worker(workspace, feed)
    return ops.compute_task_states(
        workspace.read("scoring_tasks"), SessionTables(workspace, "lists").all()
    )


def run_result_worker(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed: Feed = DRAIN
) -> DataFrame:
    """Run the result worker and return counts of received, evicted, lost and retained results per UTC day.

    A result list is evicted three days after its last result, and its results count as lost if it never completed. The
    worker maintains these counts in the ``daily_account`` table as it runs.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    _run_worker(workspace, feed)
    return workspace.read(ACCOUNT).drop("n_lists")
