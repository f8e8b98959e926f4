"""Persistent index that maps object keys to locations in small blocks, to minimize read amplification.

A *pack* is a Parquet file of objects. Each of its row groups is a *block*, the unit that must be read to fetch an
object. The index is a hash-partitioned table sorted by key hash, so a lookup reads one page of one partition per key.
Packs are immutable and become visible only once the index references them.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixverdict.operators.partitioning import MIB, input_bytes, map_rows
from pixverdict.sources.cells import CELL_LOCATION_TYPE, CellReader, RowGroup, place
from pixverdict.sources.files import Bucket
from pixverdict.sources.hashed import HashPartitionedTable
from pixverdict.sources.scratch import Scratch
from pixverdict.sources.store import Store, Transaction
from pixverdict.sources.tables import small_table

INDEX, COVERED = "object_index", "covered_files"
# Maximum bytes and objects per block. An object over the byte limit gets its own block.
BLOCK_BYTES, BLOCK_OBJECTS = MIB // 2, 4096
PACK_BYTES = 128 * MIB
# Source row groups up to this size are indexed in place as blocks.
SHORT_GROUP_BYTES = 4 * MIB

_OBJECTS_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "content": pa.binary(),
    }
)
_ENTRIES_SCHEMA = "object_key string, modified_at timestamp, n_bytes long, file string, row long, block int, block_bytes long"
_PACKS_PREFIX = "packs/"


def _iter_blocks(objects: Iterable[tuple]) -> Iterator[tuple[list[tuple], int]]:
    block, block_bytes = [], 0
    for key, modified_at, content in objects:
        if block and (
            block_bytes + len(content or b"") > BLOCK_BYTES
            or len(block) == BLOCK_OBJECTS
        ):
            yield block, block_bytes
            block, block_bytes = [], 0
        block.append((key, modified_at, content or b""))
        block_bytes += len(content or b"")
    if block:
        yield block, block_bytes


def _write_pack(objects: Iterable[tuple], root: Bucket) -> Iterator[tuple]:
    """Write objects to a new pack and yield their index entries. Each task attempt writes to a unique file."""
    blocks = _iter_blocks(objects)
    file = f"{_PACKS_PREFIX}{uuid.uuid4().hex}.parquet"
    n_rows = 0
    if (first_block := next(blocks, None)) is None:
        return
    write_options = {"use_dictionary": False, "write_statistics": False}
    with root.create(file) as sink, pq.ParquetWriter(
        sink, _OBJECTS_SCHEMA, **write_options
    ) as writer:
        for block_index, (block, block_bytes) in enumerate(
            chain([first_block], blocks)
        ):
            writer.write_batch(
                pa.record_batch(list(zip(*block)), schema=_OBJECTS_SCHEMA)
            )
            for row_index, (key, modified_at, content) in enumerate(block, n_rows):
                yield key, modified_at, len(
                    content
                ), file, row_index, block_index, block_bytes
            n_rows += len(block)


def _is_oversized_row_group(group: RowGroup) -> bool:
    return group.n_bytes > SHORT_GROUP_BYTES and group.n_rows > 1


def _upsert_entries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one index entry per key, preferring ``new`` over ``old`` and then the latest ``modified_at``."""
    key_cols = ["key_hash", "object_key"]
    entry = F.struct("is_new", *new.drop(*key_cols).columns)
    union_df = old.withColumn("is_new", F.lit(False)).unionByName(
        new.withColumn("is_new", F.lit(True))
    )
    return (
        union_df.groupBy(*key_cols)
        .agg(F.max(entry).alias("entry"))
        .select(*key_cols, "entry.*")
        .drop("is_new")
    )


@dataclass(frozen=True)
class ObjectIndex:
    """An object index and its pack files, stored under the root of ``store``."""

    store: Store

    def exists(self) -> bool:
        return INDEX in self.store

    def listing(self) -> DataFrame:
        """List each ``object_key`` with ``n_bytes``, ``modified_at``, ``place``, ``block_id`` and ``block_bytes``."""
        return self._placed(self.store.read(INDEX))

    def around(self, wanted: DataFrame) -> DataFrame:
        """Return a pruned listing that includes every existing key in ``wanted``, and possibly others."""
        return self._placed(
            self._table.around(
                wanted.select(F.xxhash64("object_key").alias("key_hash"))
            )
        )

    def lacking(self, listing: DataFrame) -> DataFrame:
        """Return the objects in ``listing`` that are missing from the index or newer than their indexed version."""
        if not self.exists():
            return listing
        indexed_df = self.around(listing).select(
            "object_key", F.col("modified_at").alias("held")
        )
        return (
            listing.join(indexed_df, "object_key", "left")
            .filter("held IS NULL OR held < modified_at")
            .drop("held")
        )

    def add(self, objects: DataFrame, scratch: Scratch) -> None:
        """Write ``(object_key, modified_at, content)`` rows to one pack per partition and index them in one commit."""
        root = self._root
        entries = map_rows(
            objects.select(*_OBJECTS_SCHEMA.names),
            lambda rows: _write_pack(rows, root),
            _ENTRIES_SCHEMA,
        )
        entries, stats = scratch.measure(entries, n_objects=F.count("*"))
        if stats["n_objects"] or not self.exists():
            with self.store.transaction() as tx:
                self._enter(tx, entries)

    def cover(self, table: DataFrame, scratch: Scratch) -> None:
        """Build or refresh the index for a Parquet table of objects. This is a no-op if its files are unchanged.

        New files are read once. Objects in small row groups are indexed in place without reading their content, using
        the row group's mean object size; the rest are rewritten to packs. If a file was removed or changed size, the
        index is rebuilt.
        """
        files = sorted(table.inputFiles())
        root = self._root
        fingerprint = hashlib.sha256(
            repr((files, input_bytes(table))).encode()
        ).hexdigest()
        if self.store.marks.get(COVERED) == fingerprint:
            return
        indexed_files = (
            {file for file, in self.store.read(COVERED).collect()}
            if COVERED in self.store
            else set()
        )
        is_incremental = bool(indexed_files) and indexed_files < set(files)
        source_df = table
        if is_incremental:
            new_paths = [
                file.partition(":")[2].lstrip("/")
                for file in files
                if file not in indexed_files
            ]
            source_df = table.filter(
                F.regexp_replace("_metadata.file_path", "^[^:]*:/*", "").isin(new_paths)
            )

        def build_entries(objects: Iterator[tuple]) -> Iterator[tuple]:
            reader = CellReader(root.settings)
            with_groups = (
                (key, modified_at, cell, reader.group_of(**cell))
                for key, modified_at, cell in objects
            )
            for is_oversized, rows in groupby(
                with_groups, lambda row: _is_oversized_row_group(row[-1])
            ):
                if is_oversized:
                    yield from _write_pack(
                        (
                            (key, mtime, reader.read(**cell))
                            for key, mtime, cell, _ in rows
                        ),
                        root,
                    )
                    continue
                for key, mtime, cell, group in rows:
                    yield key, mtime, group.n_bytes // group.n_rows, *cell.values(), group.number, group.n_bytes

        with self.store.transaction() as tx:
            tx.replace(
                COVERED,
                small_table(scratch.spark, list(zip(files)), "file string").coalesce(1),
            )
            entries = map_rows(
                source_df.select("object_key", "modified_at", place()),
                build_entries,
                _ENTRIES_SCHEMA,
            )
            self._enter(tx, scratch.keep(entries), anew=not is_incremental)
            tx.marks[COVERED] = fingerprint
        self.store.free_own_superseded()

    @property
    def _root(self) -> Bucket:
        return Bucket.at(self.store.spark, self.store.root)

    @property
    def _table(self) -> HashPartitionedTable:
        return HashPartitionedTable(
            self.store, INDEX, F.col("key_hash"), sort_by="key_hash"
        )

    def _enter(self, tx: Transaction, entries: DataFrame, anew: bool = False) -> None:
        self._table.merge(
            tx,
            entries.withColumn("key_hash", F.xxhash64("object_key")),
            _upsert_entries,
            anew,
        )

    def _placed(self, entries: DataFrame) -> DataFrame:
        """Resolve index entries to absolute locations. Stored pack paths are relative so the store can be moved."""
        root = F.when(
            F.col("file").startswith(_PACKS_PREFIX),
            quote(f"{self._root.uri}/", safe=":/"),
        ).otherwise("")
        location = (
            F.struct(F.concat(root, "file"), "row")
            .cast(CELL_LOCATION_TYPE)
            .alias("place")
        )
        block_id = F.concat_ws("#", "file", "block").alias("block_id")
        return entries.select(
            "object_key", "n_bytes", "modified_at", location, block_id, "block_bytes"
        )
