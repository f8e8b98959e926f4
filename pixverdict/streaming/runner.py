"""Write a stream to a workspace with exactly-once semantics.

Spark's checkpoint records the input of each micro-batch. The batch ID is committed atomically with the batch's
writes, so a batch that Spark replays after a crash is detected and skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pixverdict.operators.messages import decode_results
from pixverdict.operators.partitioning import run
from pixverdict.schemas import TABLE_SCHEMAS
from pixverdict.sources.store import Transaction
from pixverdict.sources.tables import empty_table
from pixverdict.sources.topics import get_publisher_dir, trigger
from pixverdict.sources.workspace import FOLLOW_MARK, Workspace


@dataclass(frozen=True)
class Feed:
    """Source and trigger settings for a streaming job.

    ``files_per_batch`` limits the micro-batch size. With a trigger interval in ``every``, such as ``"5 seconds"``, the
    job polls until stopped. ``source`` is a streaming DataFrame to read instead of the input table. A message stream
    from Kafka or another job can also be used as the source of inference results. A job that consumes another job's
    output directory also sees the images preprocessed there.
    """

    files_per_batch: int = 256
    every: str | None = None
    source: DataFrame | None = None

    def open(self, workspace: Workspace, table: str) -> DataFrame:
        if self.source is None:
            return workspace.stream(table, self.files_per_batch)
        if publisher_dir := get_publisher_dir(self.source):
            workspace.marks[FOLLOW_MARK] = publisher_dir
        if table == "inference_results" and "msg_value" in self.source.columns:
            return decode_results(self.source)
        return self.source.select(*TABLE_SCHEMAS[table].fields)


DRAIN = Feed()


def run_stream(
    workspace: Workspace,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, Transaction], None],
    config: Feed,
    output_mode: str = "append",
    frees_state: bool = False,
    announce: Callable[[DataFrame, Transaction], None] | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch of ``stream`` and a transaction for its writes.

    Writes made by ``announce`` are committed first, so they are visible while the batch is processed. With
    ``frees_state``, data written during this call is deleted from storage once a later batch supersedes it.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if announce:
            with workspace.transaction() as tx:
                announce(batch, tx)
        with workspace.transaction() as tx:
            process_batch(batch, tx)
            tx.marks[name] = batch_id
        if frees_state:
            workspace.free_own_superseded()

    def commit_if_new(batch: DataFrame, batch_id: int) -> None:
        if batch_id > workspace.marks.get(name, -1):
            commit_batch(batch, batch_id)
        else:
            # The output is already committed, but Spark's state store only advances if the batch is evaluated.
            run(batch)

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(commit_if_new)
        .trigger(**trigger(config.every))
    )
    query = writer.start(checkpointLocation=f"{workspace.root}/_checkpoints/{name}")
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if name not in workspace.marks:
        # No data has arrived yet, so commit an empty batch to create the job's tables.
        commit_batch(empty_table(workspace.spark, stream.schema.toDDL()), -1)


def with_optional_watermark(
    stream: DataFrame, event_time_col: str, max_lateness: str | None
) -> DataFrame:
    """Add a watermark so Spark can drop state and rows older than ``max_lateness`` (e.g. ``"7 days"``), if set."""
    return (
        stream.withWatermark(event_time_col, max_lateness) if max_lateness else stream
    )


def ingest_new_rows(
    workspace: Workspace,
    tx: Transaction,
    inbox_table: str,
    batch: DataFrame,
    key_cols: list[str],
    parse: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Deduplicate a batch against ``inbox_table``, then parse, append and return the new rows.

    Duplicates are combined before the shuffle, and only the part of the table within the batch's ID range is read.
    No state is kept in memory, and duplicates are detected however late they arrive.
    """
    tx.append(
        inbox_table,
        parse(workspace.unseen(batch.dropDuplicates(key_cols), inbox_table, *key_cols)),
    )
    return tx.written(inbox_table)
