"""Output tables with atomic multi-table commits.

Every write goes to a new Parquet folder, ``<root>/<table>/write=<id>``. A versioned JSON manifest in
``<root>/_commits`` then lists the folders that make up each table. Readers use the latest version, so they see a job's
changes only after it commits. Nothing is overwritten, and a job never deletes data written by another run.
Each root supports a single writer at a time. For tables written by ``swap``, the manifest lists partition folders
(*pieces*) instead, ``<id>/partition=<n>``, so that one partition can be replaced without rewriting the others.
"""

from __future__ import annotations

import json
import secrets
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pixverdict.functions import codec
from pixverdict.sources.files import Folder
from pixverdict.sources.scratch import WRITE_OPTIONS

COMMITS, PARTITION = "_commits", "partition"
# Number of small writes compacted into one, which keeps reads fast for tables written by long-running streams.
FOLD_WRITES = 16
# Disable dictionary encoding, since reading any single page would require loading the entire dictionary.
SMALL_PAGES = {
    "parquet.page.row.count.limit": "1024",
    "parquet.enable.dictionary": "false",
}
SHORT_ROW_GROUPS = {
    "parquet.block.row.count.limit": "64",
    "parquet.enable.dictionary": "false",
}
SMALL_ROW_GROUPS = {"parquet.block.size": str(2 << 20)}
FAST_ZSTD = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
# Encoded images use a distinct column name on disk, so that other readers do not mistake them for raw pixels.
PACKED_IMAGE = "packed_image"


def count_writes_to_compact(n_appends: int) -> int:
    """Return how many recent writes to compact. Compaction cascades at multiples of each power of ``FOLD_WRITES``."""
    if not n_appends or n_appends % FOLD_WRITES:
        return 1
    return FOLD_WRITES - 1 + count_writes_to_compact(n_appends // FOLD_WRITES)


def write_of(piece: int | str) -> int:
    return int(str(piece).partition("/")[0])


def parse_partition_id(piece: str) -> int:
    return int(piece.rpartition("=")[2])


def _with_file(rows: DataFrame) -> DataFrame:
    return rows.withColumn("file", F.substring_index("_metadata.file_path", "/", -2))


def _unpack_images(rows: DataFrame) -> DataFrame:
    if PACKED_IMAGE not in rows.columns:
        return rows
    codec.register_codec(rows.sparkSession)
    return rows.withColumnRenamed(PACKED_IMAGE, "image").withColumn(
        "image", codec.unpack_image("image")
    )


class _Snapshot:
    """A view of the tables as of a single commit."""

    def __init__(self, spark: SparkSession, root: str, tables: dict, marks: dict):
        self.spark = spark
        self.root = root
        self.tables = tables
        self.marks = marks

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def read(self, table: str, with_file: bool = False) -> DataFrame:
        """Read the table's current rows. ``with_file`` adds each row's source ``file``, for use with ``read_files``."""
        return self._newest(table, self.writes(table), with_file)

    def read_grouped(self, table: str) -> DataFrame:
        """Read the current rows of a table with any number of rows per key, using a hash join to avoid sorting them."""
        return self._newest(table, self.writes(table), streamed=True)

    def writes(self, table: str) -> list:
        """Return the write IDs or partition folders that make up a table, oldest first."""
        return self.tables[table]["writes"] if table in self else []

    def read_pieces(self, table: str, partition_paths: Sequence[str]) -> DataFrame:
        """Read the given partition folders of a table, including the ``partition`` column."""
        return self._scan(table, partition_paths, False).drop("write")

    def read_files(self, table: str, files: Sequence[str]) -> DataFrame:
        """Read the given files of an unpartitioned table, adding each row's source ``file``."""
        paths = (f"{self.root}/{table}/{file}" for file in files)
        return _unpack_images(
            _with_file(self.spark.read.schema(self._schema(table)).parquet(*paths))
        )

    def _newest(
        self,
        table: str,
        writes: Sequence,
        with_file: bool = False,
        streamed: bool = False,
    ) -> DataFrame:
        key = self.tables[table]["key"]
        df = self._scan(table, writes, with_file)
        if key and len(writes) > 1:
            updates = self._scan(table, writes[1:], False).groupBy(
                *(F.col(name).alias(f"_{name}") for name in key)
            )
            keys_match = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in key]
            is_superseded = [*keys_match, F.col("write") < F.col("_newest")]
            latest_df = updates.agg(F.max("write").alias("_newest"))
            df = df.join(
                latest_df.hint("shuffle_hash") if streamed else latest_df,
                is_superseded,
                "left_anti",
            )
        return df.drop("write", PARTITION)

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(self.tables[table]["schema"])

    def _scan(self, table: str, writes: Sequence[int], with_file: bool) -> DataFrame:
        reader = self.spark.read.schema(self._schema(table).add("write", "long"))
        df = reader.option("basePath", f"{self.root}/{table}").parquet(
            *(self._folder(table, w) for w in writes)
        )
        return _unpack_images(_with_file(df) if with_file else df)

    def _folder(self, table: str, write: int | str) -> str:
        return f"{self.root}/{table}/write={write}"


class Transaction(_Snapshot):
    """A set of writes committed atomically. Writes run concurrently; reading a table waits for its pending writes.

    ``marks`` holds small metadata values, such as the last completed micro-batch, that are committed with the tables.
    """

    def __init__(self, store: Store, pool: ThreadPoolExecutor):
        super().__init__(store.spark, store.root, dict(store.tables), dict(store.marks))
        self._version = store.version + 1
        self._pool = pool
        self._running: dict[int, Future] = {}
        self._write_options: dict[str, dict[str, str]] = {}
        self._swapped: set[str] = set()
        self.added: dict[str, list[int]] = {}

    def replace(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Replace the table's contents with ``rows``."""
        self._write(table, rows, [], (), partition_by)

    def replace_images(self, table: str, rows: DataFrame) -> None:
        """Replace the table's contents, encoding the ``image`` column losslessly. Reads decode it transparently.

        Row groups are kept small to bound the scan batch size, since a batch never spans row groups.
        """
        codec.register_codec(rows.sparkSession)
        self._write_options[table] = SHORT_ROW_GROUPS | FAST_ZSTD
        self.replace(
            table,
            rows.withColumn("image", codec.pack("image")).withColumnRenamed(
                "image", PACKED_IMAGE
            ),
        )

    def append(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        fold: bool = True,
    ) -> None:
        """Append rows, periodically compacting earlier appends. Pass ``fold=False`` if file paths must stay stable."""
        metadata = self.tables.get(table, {})
        key = metadata.get("key", ())
        n_appends = metadata.get("appends", 0)
        if (
            fold
            and not key
            and (n_to_compact := count_writes_to_compact(n_appends)) > 1
        ):
            writes = self.writes(table)
            # Keep rows clustered by their original write to preserve file skipping in scans for recent IDs.
            compacted_df = (
                self._scan(table, writes[-n_to_compact:], False)
                .hint("rebalance", "write")
                .drop("write")
            )
            self._write(table, compacted_df, writes[:-n_to_compact], key, partition_by)
        self._write(table, rows, self.writes(table), key, partition_by)
        self.tables[table]["appends"] = n_appends + 1

    def append_objects(self, table: str, rows: DataFrame) -> None:
        """Append objects in small row groups, since fetching ``content`` by location reads an entire row group."""
        self._write_options[table] = SMALL_ROW_GROUPS
        self.append(table, rows, fold=False)

    def upsert(self, table: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Upsert ``rows``, replacing all existing rows that have a matching key.

        Upserts use the same tiered compaction as appends, so full table rewrites become less frequent over time.
        """
        writes = self.writes(table)
        n_appends = self.tables.get(table, {}).get("appends", 0)
        if (n_to_compact := count_writes_to_compact(n_appends)) > 1:
            self._write(
                table,
                self._newest(table, writes[-n_to_compact:]).hint("rebalance"),
                writes[:-n_to_compact],
                key,
                (),
            )
        self._write(table, rows, self.writes(table), key, ())
        self.tables[table]["appends"] = n_appends + 1

    def swap(
        self, table: str, partition_paths: Sequence[str], rows: DataFrame, sort_by: str
    ) -> None:
        """Replace ``partition_paths`` with ``rows``, partitioned by ``partition``. Read the table only after commit.

        Rows are sorted by ``sort_by`` and written in small pages, so that selective scans can skip most pages.
        """
        replaced, self._write_options[table] = set(partition_paths), SMALL_PAGES
        retained = [path for path in self.writes(table) if path not in replaced]
        clustered_df = rows.hint("rebalance", PARTITION).sortWithinPartitions(
            PARTITION, sort_by
        )
        self._write(table, clustered_df, retained, (), [PARTITION])
        self._swapped.add(table)

    def meanwhile(self, func: Callable, *args) -> Future:
        """Submit ``func`` to run concurrently with the writes."""
        return self._pool.submit(inheritable_thread_target(self.spark)(func), *args)

    def written(self, table: str, with_file: bool = False) -> DataFrame:
        """Read back the rows of the latest write to ``table``."""
        return self._scan(table, self.writes(table)[-1:], with_file).drop("write")

    def wait(self) -> None:
        for write in self._running.values():
            write.result()
        while self._swapped:
            table = self._swapped.pop()
            write = self.writes(table).pop()
            names = Folder(self.spark, self._folder(table, write)).names()
            self.writes(table).extend(
                f"{write}/{name}"
                for name in sorted(names)
                if name.startswith(PARTITION)
            )

    def _scan(self, table: str, writes: Sequence[int], with_file: bool) -> DataFrame:
        for write_id in self._running.keys() & set(writes):
            self._running[write_id].result()
        return super()._scan(table, writes, with_file)

    def _write(
        self,
        table: str,
        rows: DataFrame,
        kept: list[int],
        key: Sequence[str],
        partition_by: Sequence[str],
    ) -> None:
        # Write IDs increase monotonically. The random suffix avoids collisions with aborted attempts.
        write_id = int(
            f"{self._version}{len(self._running):02d}{secrets.randbelow(10**8):08d}"
        )
        writer = rows.write.options(
            **WRITE_OPTIONS, **self._write_options.get(table, {})
        ).partitionBy(*partition_by)
        self._running[write_id] = self.meanwhile(
            writer.parquet, self._folder(table, write_id)
        )
        self.added.setdefault(table, []).append(write_id)
        self.tables[table] = {
            "schema": rows.schema.jsonValue(),
            "key": list(key),
            "writes": [*kept, write_id],
        }


class Store(_Snapshot):
    """The committed tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._commits = Folder(spark, f"{root}/{COMMITS}")
        self._own_writes: set[tuple[str, int | str]] = set()
        self.version = self._commits.last_number(".json")
        commit = (
            json.loads(self._commits.read(f"{self.version}.json"))
            if self.version
            else {}
        )
        super().__init__(
            spark, str(root), commit.get("tables", {}), commit.get("marks", {})
        )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically on exit. Nothing is committed if the block raises."""
        with ThreadPoolExecutor(max_workers=8) as pool:
            tx = Transaction(self, pool)
            yield tx
            tx.wait()
        commit = json.dumps({"tables": tx.tables, "marks": tx.marks, "added": tx.added})
        self._commits.create(f"{self.version + 1}.json", commit.encode())
        self.version, self.tables, self.marks = self.version + 1, tx.tables, tx.marks
        for table, added_ids in tx.added.items():
            pieces = (
                piece for piece in self.writes(table) if write_of(piece) in added_ids
            )
            self._own_writes |= {(table, write) for write in (*added_ids, *pieces)}

    def free_own_superseded(self) -> None:
        """Delete the writes and partition folders that this instance committed and has since superseded."""
        for table, write in self._own_writes - self._in_use():
            Folder(self.spark, self._folder(table, write)).remove()
            self._own_writes.remove((table, write))

    def unused_folders(self) -> list[str]:
        """List the data folders that no table references. They should only be deleted while no job is running."""
        in_use, unused = self._in_use(), []
        for table in self.tables:
            names = Folder(self.spark, f"{self.root}/{table}").names()
            for write in (
                int(name.removeprefix("write="))
                for name in names
                if name.startswith("write=")
            ):
                candidates = [write]
                if (table, write) in in_use and write not in self.writes(table):
                    candidates = [
                        f"{write}/{name}"
                        for name in Folder(
                            self.spark, self._folder(table, write)
                        ).names()
                    ]
                unused += [
                    self._folder(table, piece)
                    for piece in candidates
                    if (table, piece) not in in_use
                ]
        return unused

    def _in_use(self) -> set[tuple[str, int | str]]:
        referenced = {
            (table, piece) for table in self.tables for piece in self.writes(table)
        }
        return referenced | {(table, write_of(piece)) for table, piece in referenced}
