"""Object store backed by an ``(object_key, content)`` table, pack files, or a file tree that tasks access directly.

With any backend, jobs join on keys only and then *load* the remaining rows: each task reads the content of its own
rows directly from storage. Object content is therefore never shuffled, and only requested objects are read.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pixverdict.functions.keys import is_valid_file_path, job_folder
from pixverdict.operators.objects import prepared_images
from pixverdict.operators.partitioning import (
    TASK_BYTES,
    repartition_work_items,
    input_bytes,
    map_rows,
    foreach_partition,
    is_input_smaller_than,
    repartition_if_small,
)
from pixverdict.runtime import get_setting
from pixverdict.schemas import JOB, RecordSchema
from pixverdict.sources.cells import CELL_LOCATION_TYPE, CellReader, place
from pixverdict.sources.files import Bucket, staging_beside, store_settings
from pixverdict.sources.packing import partition_by_size
from pixverdict.sources.packs import ObjectIndex
from pixverdict.sources.scratch import (
    Scratch,
    create_persistent_scratch,
    scratch_tables,
    stored,
)
from pixverdict.sources.tables import empty_table

# ``place`` is null for objects stored as standalone files.
LISTING = RecordSchema.of(
    object_key="string!",
    n_bytes="bigint",
    modified_at="timestamp",
    place=CELL_LOCATION_TYPE,
)

# After finding this many entries, a listing task returns its unvisited folders and files for redistribution.
LISTING_BUDGET = 200_000
FIRST_LISTING_BUDGET = 500
# Number of adjacent rows in a file or archive that are kept together when partitioning by size.
ROWS_PER_RANGE = 1024
# Assumed size of a file that is fetched without being listed first.
DEFAULT_OBJECT_BYTES = 1 << 18


@dataclass(frozen=True)
class ObjectReader:
    """Executor-side reader for objects whose location has been resolved."""

    cells: CellReader
    bucket: Bucket | None

    def open(self, key: str, cell: dict | None) -> pa.NativeFile:
        return self.cells.open(**cell) if cell else self.bucket.open(key)

    def with_content(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        """Replace the location in each ``(key, ..., place)`` row with the object's content. Skip missing files."""

        def fetch(row: tuple) -> bytes | None:
            return None if row[-1] else self.bucket.get(row[0])

        for (*row, cell), content in (
            self.bucket.each(fetch, rows)
            if self.bucket
            else ((row, None) for row in rows)
        ):
            if cell or content is not None:
                yield *row, self.cells.read(**cell) if cell else content


@dataclass(frozen=True)
class ObjectStore:
    """Read access to objects in a Parquet ``table``, a ``bucket``, or the pack files of an ``index``.

    With a table, ``index`` is only used for key lookups. ``overlay`` applies updates to a listing, either for all keys
    or for those in a second DataFrame. ``scratch`` stages object locations while partitioning by size; without it, the
    staged data is never cleaned up.
    """

    spark: SparkSession
    table: DataFrame | None = None
    bucket: Bucket | None = None
    overlay: Callable[[DataFrame, DataFrame | None], DataFrame] | None = None
    index: ObjectIndex | None = None
    scratch: Scratch | None = None

    def using(self, scratch: Scratch) -> ObjectStore:
        return replace(self, scratch=scratch)

    def indexed(self, index: ObjectIndex) -> ObjectStore:
        """Index a table-backed store to speed up frequent small fetches. Other stores are returned unchanged."""
        if self.table is None:
            return self
        with scratch_tables(self.spark) as scratch:
            index.cover(self.table, scratch)
        return replace(self, index=index)

    def listing(self, folders: DataFrame | None = None) -> DataFrame:
        """List all objects, or at least those under each given ``folder``, using the ``LISTING`` schema."""
        if self.table is not None:
            size = F.octet_length("content").cast("bigint").alias("n_bytes")
            return self._overlaid(
                self.table.select("object_key", size, "modified_at", place())
            )
        if self.index:
            return self._overlaid(self.index.listing().select(*LISTING.fields))
        with scratch_tables(self.spark) as scratch:
            return self._overlaid(
                _with_null_place(
                    stored(list_objects(self.bucket, scratch, folders).distinct())
                )
            )

    def prepared(self, jobs: DataFrame) -> DataFrame:
        """List the prepared images of the given jobs, with ``label`` and the job columns."""
        folder = F.concat(job_folder("tenant_id", JOB), F.lit("/cropped"))
        return prepared_images(
            self.listing(
                jobs.filter(is_valid_file_path(folder)).select(folder.alias("folder"))
            ),
            jobs,
        )

    def locate(self, wanted: DataFrame) -> DataFrame:
        """Add ``place`` to rows whose ``object_key`` may exist. File existence is only checked at load time."""
        if self.index:
            listing_df = self._overlaid(
                self.index.around(wanted).select(*LISTING.fields), wanted
            )
            return wanted.join(
                listing_df.select("object_key", "place", "n_bytes"), "object_key"
            )
        if self.bucket is None:
            return wanted.join(
                self.listing().select("object_key", "place"), "object_key"
            )
        overlay_df = self._overlaid(empty_table(self.spark, LISTING.ddl), wanted)
        return wanted.join(
            overlay_df.select("object_key", "place"), "object_key", "left"
        )

    def load(
        self, located_df: DataFrame, *columns: str, task_bytes: int | None = None
    ) -> DataFrame:
        """Return ``object_key``, the given columns and the loaded ``content``, in partitions of similar size."""
        selected_df = located_df.select("object_key", *columns)
        reader = self.opener()
        partitioned_df = self.share_objects(located_df, selected_df.columns, task_bytes)
        ddl = selected_df.schema.toNullable().add("content", "binary").toDDL()
        return map_rows(partitioned_df, reader.with_content, ddl)

    def fetch(self, wanted: DataFrame) -> DataFrame:
        """Return the rows of ``wanted`` whose ``object_key`` exists, with ``content`` added."""
        return self.load(self.locate(wanted), *wanted.drop("object_key").columns)

    def everything(self) -> DataFrame:
        """Return ``object_key`` and ``content`` for all objects."""
        if self.table is None or self.overlay:
            return self.load(self.listing())
        return repartition_if_small(
            self.table.select("object_key", "content"), "object_key"
        )

    def modification_times(self, wanted: DataFrame) -> DataFrame:
        """Return ``object_key`` and ``modified_at`` for the objects in ``wanted`` that exist, and possibly others."""
        if (bucket := self.bucket) is None:
            return self.listing().select("object_key", "modified_at")

        def fetch_mtimes(rows: Iterator[tuple]) -> Iterator[tuple]:
            file_infos = bucket.each(lambda row: bucket.describe(*row), rows)
            return ((key, info.mtime) for (key,), info in file_infos if info.is_file)

        keys = wanted.select("object_key").dropna().distinct()
        return map_rows(
            repartition_work_items(keys, "object_key"),
            fetch_mtimes,
            "object_key string, modified_at timestamp",
        )

    def opener(self) -> ObjectReader:
        return ObjectReader(CellReader(store_settings(self.spark)), self.bucket)

    def share_objects(
        self, located_df: DataFrame, columns: list[str], task_bytes: int | None = None
    ) -> DataFrame:
        """Select ``columns`` and ``place``, and repartition by object size, using ``n_bytes`` where available."""

        def estimate_size() -> Column:
            if self.table is not None and self.index is None:
                # Use the mean size, since exact sizes would require reading the content.
                return F.lit(
                    (input_bytes(self.table) or 0) // max(self.table.count(), 1)
                )
            return (
                F.col("n_bytes")
                if "n_bytes" in located_df.columns
                else F.lit(DEFAULT_OBJECT_BYTES)
            )

        range_id = F.coalesce(
            F.expr(f"place.row div {ROWS_PER_RANGE}"), F.xxhash64("object_key")
        )
        sort_cols = ["place", "object_key"]
        locality_key = F.struct("place.file", range_id)
        return self.share_out(
            located_df,
            [*columns, "place"],
            estimate_size,
            sort_cols,
            locality_key,
            task_bytes,
        )

    def share_out(
        self,
        rows: DataFrame,
        columns: list[str],
        n_bytes: Callable[[], Column],
        sort_cols: list[str],
        locality_key: Column,
        task_bytes: int | None = None,
    ) -> DataFrame:
        """Balance partitions by bytes to read and sort each in storage order; see ``partition_by_size``.

        Inputs smaller than one task's target size skip size estimation and are hash-partitioned across the cores.
        """
        limit = get_setting(self.spark, "taskBytes", TASK_BYTES)
        # Unless they come from a bucket or pack files, the rows were read from the same files that store their content.
        sources = (
            [rows, self.table]
            if self.table is not None
            else [] if self.bucket or self.index else [rows]
        )
        if sources and all(is_input_smaller_than(source, limit) for source in sources):
            n_tasks = 1 if task_bytes else self.spark.sparkContext.defaultParallelism
            return (
                rows.select(*columns)
                .repartition(n_tasks, *sort_cols)
                .sortWithinPartitions(*sort_cols)
            )
        sized_df = rows.select(
            *columns, F.coalesce(n_bytes(), F.lit(0)).alias("_bytes")
        )
        scratch = self.scratch or create_persistent_scratch(self.spark)
        return partition_by_size(
            sized_df, F.col("_bytes"), sort_cols, locality_key, scratch, task_bytes
        ).drop("_bytes")

    def _overlaid(
        self, listing_df: DataFrame, wanted: DataFrame | None = None
    ) -> DataFrame:
        return self.overlay(listing_df, wanted) if self.overlay else listing_df


def _with_null_place(listing_df: DataFrame) -> DataFrame:
    return listing_df.withColumn("place", F.lit(None).cast(CELL_LOCATION_TYPE))


def load_content(located_df: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Replace ``place`` with ``content`` for objects stored in any Parquet table."""
    store = ObjectStore(located_df.sparkSession, scratch=scratch)
    return store.load(located_df, *located_df.drop("object_key", "place").columns)


def write_objects(objects: DataFrame, bucket: Bucket) -> None:
    """Write each row's ``content`` to the file at its ``object_key``, which must be a valid file path."""
    with staging_beside(objects.sparkSession, bucket) as staging:

        def write_partition(rows: Iterator[tuple]) -> None:
            deque(bucket.each(lambda row: bucket.put(*row, staging), rows), maxlen=0)

        foreach_partition(
            repartition_if_small(objects.select("object_key", "content"), "object_key"),
            write_partition,
        )


def try_write_objects(objects: DataFrame, bucket: Bucket) -> DataFrame:
    """Write objects whose keys may be invalid. Return the keys the store rejected, each with a ``reason``."""
    with staging_beside(
        objects.sparkSession, Bucket(f"{bucket.uri}/objects", bucket.settings)
    ) as staging:

        def try_write(rows: Iterator[tuple]) -> Iterator[tuple]:
            results = bucket.each(lambda row: bucket.offer(*row, staging), rows)
            return ((key, reason) for (key, _), reason in results if reason)

        return stored(
            map_rows(
                objects.select("object_key", "content"),
                try_write,
                "object_key string, reason string",
            )
        )


def list_objects(
    bucket: Bucket, scratch: Scratch, folders: DataFrame | None = None
) -> DataFrame:
    """List ``object_key``, ``n_bytes`` and ``modified_at`` for all files, or those under each given ``folder``.

    Executors traverse the tree in multiple passes. Each task stops at its entry budget and its unvisited folders are
    redistributed, which prevents one large tenant from causing skew. Large flat folders on a mounted store are split
    up too: once over budget, the task only streams file names, and the next pass fetches their metadata in parallel.
    """
    if folders is None:
        budget = FIRST_LISTING_BUDGET
        folders = scratch.spark.range(1, numPartitions=1).select(F.lit(""))
    else:
        prefixes = folders.select(F.concat("folder", F.lit("/")).alias("object_key"))
        budget = LISTING_BUDGET
        folders = repartition_work_items(prefixes, "object_key")
    listings = []
    while True:
        observation = Observation()
        entries = _walk(folders, bucket, budget).observe(
            observation, F.count_if("unvisited").alias("folders")
        )
        listings.append(scratch.keep(entries))
        if not observation.get["folders"]:
            return (
                reduce(DataFrame.unionByName, listings)
                .filter(~F.col("unvisited"))
                .drop("unvisited")
            )
        folders = repartition_work_items(
            listings[-1].filter("unvisited").select("object_key"), "object_key"
        )
        budget = LISTING_BUDGET


def _walk(folders: DataFrame, bucket: Bucket, budget: int) -> DataFrame:
    """Run one listing pass starting from each row's key. Folder keys are empty or end in a slash."""

    def stat_file(key: str) -> Iterator[tuple]:
        if metadata := bucket.size_and_time(key):
            yield key, *metadata, False

    def walk(rows: Iterator[tuple]) -> Iterator[tuple]:
        n_entries = 0
        for (start_key,) in rows:
            if start_key and not start_key.endswith("/"):
                yield from stat_file(start_key)
                continue
            pending = deque([start_key])
            while pending and n_entries < budget:
                folder = pending.popleft()
                for entry in bucket.children(folder):
                    n_entries += 1
                    key = folder + entry.name + ("" if entry.is_file else "/")
                    if entry.is_file and entry.n_bytes is not None:
                        yield key, entry.n_bytes, entry.modified_at, False
                    elif n_entries > budget:
                        yield key, None, None, True
                    elif entry.is_file:
                        yield from stat_file(key)
                    else:
                        pending.append(key)
            yield from ((folder, None, None, True) for folder in pending)

    return map_rows(
        folders,
        walk,
        "object_key string, n_bytes bigint, modified_at timestamp, unvisited boolean",
    )
