"""Jobs that load and update the task, job and outbox tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixverdict.functions.columns import ColumnOrName
from pixverdict.operators import updates
from pixverdict.operators.partitioning import join_skewed
from pixverdict.schemas import TABLE_SCHEMAS
from pixverdict.sources.hashed import HashPartitionedTable
from pixverdict.sources.scratch import scratch_tables
from pixverdict.sources.store import Store
from pixverdict.sources.tables import read_export, read_table
from pixverdict.sources.workspace import Workspace

STATE_TABLES = ("scoring_tasks", "outbox_events", "training_jobs")
COMPACTED_TABLE = "compacted_updates"


def load_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the three state tables from their JSON Lines exports at ``<data_dir>/<table>`` and profile their columns.

    Records that cannot be parsed, lack a required value or have a duplicate primary key are quarantined.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    with scratch_tables(spark) as scratch, workspace.transaction() as tx:
        for name in STATE_TABLES:
            parsed = scratch.keep(read_export(spark, f"{data_dir}/{name}", name))
            checked = updates.flag_repeated_keys(parsed, TABLE_SCHEMAS[name].key)
            tx.replace(
                name,
                checked.filter(F.col("problem").isNull()).select(
                    *TABLE_SCHEMAS[name].fields
                ),
            )
            tx.replace(
                f"quarantine/{name}", checked.filter(F.col("problem").isNotNull())
            )
    profiles = (
        updates.profile_columns(workspace.read(name), TABLE_SCHEMAS[name]).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in STATE_TABLES
    )
    return reduce(DataFrame.unionByName, profiles)


def _apply_log(workspace: Workspace, table: str, update_log: DataFrame) -> DataFrame:
    """Apply the log only to keys with unapplied updates, so that a replay does not overwrite later changes."""
    key = TABLE_SCHEMAS[table].key
    applied_table = f"{table}_updates"
    new_updates = workspace.unseen(update_log, applied_table, "update_id")
    updates_to_apply = update_log
    if applied_table in workspace:
        updates_to_apply = join_skewed(
            update_log, new_updates.select(key).distinct(), key, "left_semi"
        )
    with workspace.transaction() as tx:
        workspace.update(
            tx,
            table,
            updates.get_last_non_null_values(updates_to_apply, key, "update_id").drop(
                "n_updates"
            ),
        )
        tx.append(applied_table, new_updates.select("update_id"))
    update_counts = update_log.groupBy(key).agg(
        F.count_distinct("update_id").alias("n_updates")
    )
    return workspace.read(table).join(update_counts, key, "left").fillna(0, "n_updates")


def apply_task_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the update log into the task table, using last-write-wins by ``update_id`` rather than by timestamp."""
    workspace = Workspace(spark, data_dir, out_dir)
    tasks = _apply_log(
        workspace,
        "scoring_tasks",
        updates.task_updates(workspace.table("status_updates")),
    )
    return tasks.select(
        "task_id", "tenant_id", "status", "result_url", "updated_at", "n_updates"
    )


def _metric_columns() -> list[ColumnOrName]:
    return [
        "metrics.loss",
        "metrics.accuracy",
        F.col("metrics.epochs").alias("metric_epochs"),
    ]


def apply_job_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the update log into the job table. Omitted fields are preserved, so a success does not clear an old error."""
    workspace = Workspace(spark, data_dir, out_dir)
    jobs = _apply_log(
        workspace,
        "training_jobs",
        updates.job_updates(workspace.table("status_updates")),
    )
    return jobs.select(
        "training_job_id",
        "status",
        *_metric_columns(),
        "error_msg",
        "updated_at",
        "n_updates",
    )


def append_compacted(store: Store, batches: Iterable[DataFrame]) -> DataFrame:
    """Merge batches of updates into ``compacted_updates``, one commit per batch, and return the compacted log.

    The merge is idempotent, and batches may arrive out of order. Each batch rewrites only the partitions containing its
    tasks and jobs. Partitions that are both written and superseded during this call are deleted.
    """
    compacted = HashPartitionedTable(
        store, COMPACTED_TABLE, updates.entity_hash(), sort_by="entity_id"
    )
    for batch in batches:
        with store.transaction() as tx:
            compacted.merge(
                tx,
                batch,
                lambda existing, incoming: updates.get_effective_updates(
                    existing.unionByName(incoming)
                ),
            )
        store.free_own_superseded()
    has_metrics = F.col("metrics").isNotNull().alias("has_metrics")
    return store.read(COMPACTED_TABLE).select(
        "update_id",
        "entity",
        "entity_id",
        "status",
        "result_url",
        has_metrics,
        *_metric_columns(),
        "error_msg",
        "changed_at",
    )


def compact_status_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the input updates into the output log and compact it, keeping only updates that determine a current value."""
    workspace = Workspace(spark, data_dir, out_dir)
    return append_compacted(workspace, [workspace.table("status_updates")])


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the update log into status validity intervals for each task and job."""
    return updates.compute_status_periods(read_table(spark, data_dir, "status_updates"))
