"""A unified view of a job's input and output directories."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixverdict.operators.partitioning import filter_by_range
from pixverdict.operators.updates import merge_changes
from pixverdict.runtime import new_scratch_path
from pixverdict.schemas import TABLE_SCHEMAS
from pixverdict.sources.files import Bucket, Folder
from pixverdict.sources.image_store import INDEX, overlay
from pixverdict.sources.objects import ObjectStore
from pixverdict.sources.packs import ObjectIndex
from pixverdict.sources.store import Store, Transaction
from pixverdict.sources.tables import (
    INPUT_MARK,
    empty_table,
    has_table,
    read_table,
    stream_files,
    stream_table,
)
from pixverdict.sources.topics import PUBLISHED

# Commit metadata key that records the upstream directory whose messages an output directory's streams consume.
FOLLOW_MARK = "followed_folder"


def _resolve_lineage(store: Store, visited: set[str]) -> list[Store]:
    """Return all upstream stores (inputs and message publishers) in dependency order, followed by ``store``."""
    visited.add(Folder(store.spark, store.root).uri)
    ancestors = []
    for metadata_key in (INPUT_MARK, FOLLOW_MARK):
        if (
            upstream_dir := store.marks.get(metadata_key)
        ) and upstream_dir not in visited:
            ancestors += _resolve_lineage(Store(store.spark, upstream_dir), visited)
    return [*ancestors, store]


def _open_object_store(
    store: Store, table_dir: str, objects_dir: str | None
) -> ObjectStore:
    spark = store.spark
    image_stores = [
        candidate for candidate in _resolve_lineage(store, set()) if INDEX in candidate
    ]

    def apply_overlays(listing: DataFrame, wanted: DataFrame | None) -> DataFrame:
        return reduce(partial(overlay, wanted=wanted), image_stores, listing)

    return replace(
        _open(spark, table_dir, "image_objects", objects_dir),
        overlay=apply_overlays if image_stores else None,
    )


def _open(
    spark: SparkSession, table_dir: str, table: str, objects_dir: str | None
) -> ObjectStore:
    if not objects_dir:
        return ObjectStore(spark, read_table(spark, table_dir, table))
    index = ObjectIndex(Store(spark, objects_dir))
    return (
        ObjectStore(spark, index=index)
        if index.exists()
        else ObjectStore(spark, bucket=Bucket.at(spark, objects_dir))
    )


def open_objects(
    spark: SparkSession, data_dir: str, objects_dir: str | None = None
) -> ObjectStore:
    """Open the image table, or the files or packs in ``objects_dir``, overlaid with images preprocessed by jobs."""
    return _open_object_store(Store(spark, data_dir), data_dir, objects_dir)


def open_archives(
    spark: SparkSession, data_dir: str, archives_dir: str | None = None
) -> ObjectStore:
    """Open the archive table, or the zip files under ``archives_dir``, which may be of any size."""
    return _open(spark, data_dir, "zip_archives", archives_dir)


class Workspace(Store):
    """A job's output tables, layered over its input tables.

    The input is read-only. Once a job writes a new version of an input table, such as the task table,
    that version takes precedence for every later job with the same output directory.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        super().__init__(spark, out_dir or new_scratch_path(spark, "output"))
        self.data_dir = data_dir
        self.marks[INPUT_MARK] = Folder(spark, data_dir).uri
        self.progress_dir = f"{self.root}/_progress"
        self._indexes: dict[str, ObjectIndex] = {}

    def table(self, name: str) -> DataFrame:
        """Return the current version of a service table."""
        return (
            self.read(name)
            if name in self
            else read_table(self.spark, self.data_dir, name)
        )

    def table_or_empty(self, name: str) -> DataFrame:
        """Return the current table, or an empty DataFrame if it does not exist yet, as in a new installation."""
        if name in self or has_table(self.spark, self.data_dir, name):
            return self.table(name)
        return empty_table(self.spark, TABLE_SCHEMAS[name].ddl)

    def live_table(self, name: str) -> DataFrame:
        """Return the task or job table, including rows added to the input since it was copied to the output."""
        input_df = read_table(self.spark, self.data_dir, name)
        if name not in self:
            return input_df
        output_df = self.read(name)
        key = TABLE_SCHEMAS[name].key
        return output_df.unionByName(
            input_df.join(output_df.select(key), key, "left_anti")
        )

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Stream the current version of an append-only table. Rows are redelivered if the table is rewritten."""
        if name not in self:
            return stream_table(self.spark, self.data_dir, name, files_per_batch)
        committed_dirs = [
            f"write={write_id}" for write_id in self.tables[name]["writes"]
        ]
        df = stream_files(
            self.spark, f"{self.root}/{name}/write=*", name, files_per_batch
        )
        return df.filter(
            F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2)).isin(
                committed_dirs
            )
        )

    def messages(self) -> DataFrame:
        """Return the union of input messages and messages published to this workspace."""
        stored = self.table("topic_messages")
        return (
            stored.unionByName(self.read(PUBLISHED).select(*stored.columns))
            if PUBLISHED in self
            else stored
        )

    def objects(self, objects_dir: str | None = None) -> ObjectStore:
        """Open this job's images like ``open_objects``, including those preprocessed by upstream jobs."""
        return _open_object_store(
            self, self.root if "image_objects" in self else self.data_dir, objects_dir
        )

    def archives(self, archives_dir: str | None = None) -> ObjectStore:
        return open_archives(self.spark, self.data_dir, archives_dir)

    def index_of(self, table: str) -> ObjectIndex:
        """Return the index that this workspace's streams maintain for an input object table."""
        if table not in self._indexes:
            self._indexes[table] = ObjectIndex(
                Store(self.spark, f"{self.root}/_indexes/{table}")
            )
        return self._indexes[table]

    def take_over(self, tx: Transaction, name: str) -> None:
        """Copy an input table to the output before its first append or update (copy-on-write)."""
        if name not in tx:
            tx.replace(name, self.table_or_empty(name))

    def update(
        self,
        tx: Transaction,
        name: str,
        changes: DataFrame,
        current: DataFrame | None = None,
    ) -> None:
        """Merge ``changes`` into a table. The first call writes the full table; later calls upsert only changed rows.

        If the affected rows have already been looked up, pass them as ``current`` to avoid a table scan.
        """
        table_schema = TABLE_SCHEMAS[name]
        target = (
            self.live_table(name) if current is None or name not in self else current
        )
        merged = merge_changes(
            target, changes, table_schema.key, "inner" if name in self else "left"
        )
        tx.upsert(name, merged.select(*table_schema.fields), [table_schema.key])

    def unseen(self, df: DataFrame, log_table: str, *key_cols: str) -> DataFrame:
        """Return the rows whose key is not yet in output table ``log_table``, making input replays idempotent."""
        if log_table not in self:
            return df
        existing_keys = filter_by_range(self.read(log_table), df, key_cols[0]).select(
            *key_cols
        )
        return df.join(existing_keys, list(key_cols), "left_anti").select(*df.columns)

    def bucket(self, name: str) -> Bucket:
        """Return the bucket for output objects that clients fetch by key, such as manifests and weights."""
        return Bucket.at(self.spark, f"{self.root}/{name}")
