"""Read zip archives as rows. Members are extracted in memory, so their paths never reach a file system.

An archive is first validated and listed. Joins then carry references to its members, and each task extracts the ones
it processes. This avoids shuffling image bytes and spreads a large archive across many tasks.

A compressed label file can only be read sequentially, but parsing costs far more than decompression. The task that
validates a large one therefore only splits it into sections, which are then parsed in parallel.
"""

from __future__ import annotations

import hashlib
import io
import json
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, starmap
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixverdict.operators.partitioning import MAX_TASKS, MIB, join_skewed, map_rows
from pixverdict.runtime import get_setting
from pixverdict.sources.cells import CELL_LOCATION_TYPE
from pixverdict.sources.json_stream import JsonStream, split_object
from pixverdict.sources.objects import ROWS_PER_RANGE, ObjectStore
from pixverdict.sources.scratch import Scratch, create_persistent_scratch

LABEL_FILE = "labels.json"
# A zip file in a bucket is validated in entry ranges of roughly this size.
RUN_BYTES = 256 * MIB
# The chunk size for storing members, and the maximum size that fits in a single row.
MEMBER_PIECE_BYTES = 64 * MIB
MAX_CELL_BYTES = 2047 * MIB
# Label file bytes per task and per section. Sections are small because Spark reads thousands of rows at a time.
LABEL_TASK_BYTES = 4 * MIB
LABEL_SECTION_BYTES = 16 << 10
# Each section's label numbers start at a multiple of this, which exceeds the number of labels that fit in a row.
_LABELS_PER_SECTION = 1 << 30

_MEMBER_TYPE = (
    f"struct<place:{CELL_LOCATION_TYPE},archive_key:string,entry:int,size:bigint>"
)
_LISTING_SCHEMA = (
    "archive_key string, readable boolean, labels_valid boolean, filename string, label string, label_number bigint, "
    f"member_path string, n_bytes bigint, member {_MEMBER_TYPE}, label_section binary"
)
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    RuntimeError,
    ValueError,
    OverflowError,
)


class _ListingRow(NamedTuple):
    archive_key: str
    readable: bool = True
    labels_valid: bool | None = None
    filename: str | None = None
    label: str | None = None
    label_number: int | None = None
    member_path: str | None = None
    n_bytes: int | None = None
    member: tuple | None = None
    label_section: bytes | None = None


def _open_zip(source: pa.NativeFile) -> zipfile.ZipFile:
    """Open a zip file, fetching a small one in a single request and reading a large one on demand."""
    return zipfile.ZipFile(
        io.BytesIO(source.read()) if source.size() <= MIB else source
    )


def _pieces(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo, chunk_bytes: int
) -> Iterator[bytes]:
    with archive.open(entry) as stream:
        try:
            yield from iter(lambda: stream.read(chunk_bytes), b"")
        except OSError as error:
            # The bzip2 decoder reports corrupt input this way. Any other OSError is a storage error and fails the task.
            if str(error) == "Invalid data stream":
                raise zipfile.BadZipFile(str(error)) from error
            raise


def check_entries(
    source: pa.NativeFile, start: int = 0, end: int | None = None
) -> list[tuple] | None:
    """Return the path, size and index of each member in an entry range, or None if a read or checksum fails.

    Entries are read in chunks, regardless of their size.
    """
    try:
        archive, members = _open_zip(source), []
        last_entry_by_path = {
            entry.orig_filename: entry for entry in archive.infolist()
        }
        for entry_index, entry in enumerate(archive.infolist()[start:end], start):
            if not 0 <= entry.header_offset < source.size():
                return None
            path, size = entry.orig_filename, sum(
                map(len, _pieces(archive, entry, MIB))
            )
            if last_entry_by_path[path] is entry and not path.endswith("/"):
                members.append((path, size, entry_index))
    except _CORRUPT_ARCHIVE_ERRORS:
        return None
    return members


def parse_labels(chunks: Iterable[bytes]) -> Iterator[tuple[str, str]]:
    """Stream the (name, label) pairs of a label file. Non-string labels are returned as raw JSON text.

    Raises ``ValueError``, possibly only at the end of iteration, unless the file is a single UTF-8 JSON object.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is no JSON")

    def sanitize_utf8(text: str) -> str:
        return text.encode(errors="replace").decode()

    document = JsonStream(
        chunks, json.JSONDecoder(parse_constant=reject_constant, parse_int=float)
    )
    for name in document.members():
        label, raw_json = document.value()
        yield sanitize_utf8(name), sanitize_utf8(
            label if isinstance(label, str) else raw_json
        )
    document.finish()


def _parse_label_rows(
    key: str, first_number: int, text: bytes
) -> Iterator[_ListingRow]:
    """Yield a status row for a label file or section, followed by one row per label if it is valid."""
    try:
        labels = list(parse_labels([text]))
    except ValueError:
        yield _ListingRow(key, labels_valid=False)
        return
    yield _ListingRow(key, labels_valid=True)
    for label_number, (name, label) in enumerate(labels, first_number):
        yield _ListingRow(key, filename=name, label=label, label_number=label_number)


def _read_label_rows(
    key: str, archive: zipfile.ZipFile, entry_index: int, task_bytes: int
) -> Iterator[_ListingRow]:
    """Return the label file's parsed rows, or its unparsed sections if it is larger than ``task_bytes``."""
    entry = archive.infolist()[entry_index]
    section_bytes = min(task_bytes, LABEL_SECTION_BYTES)
    chunks = _pieces(archive, entry, section_bytes)
    if entry.file_size <= task_bytes:
        return _parse_label_rows(key, 0, b"".join(chunks))
    sections = enumerate(split_object(chunks, section_bytes))
    return (
        _ListingRow(key, label_number=index * _LABELS_PER_SECTION, label_section=text)
        for index, text in sections
    )


def _split_entry_ranges(locations: DataFrame, archives: ObjectStore) -> DataFrame:
    """Split each zip file into entry ranges by its central directory. A zip in a table cell is read as one range."""
    partitioned = archives.share_objects(locations, ["object_key"])
    if archives.bucket is None:
        return partitioned.withColumns(
            {"start": F.lit(0), "end": F.lit(None).cast("int")}
        )
    target_bytes = get_setting(locations.sparkSession, "archivePieceBytes", RUN_BYTES)
    opener = archives.opener()

    def iter_entry_ranges(source: pa.NativeFile) -> Iterator[tuple[int, int, int]]:
        try:
            sizes = [entry.file_size for entry in _open_zip(source).infolist()]
        except _CORRUPT_ARCHIVE_ERRORS:
            # Emit one empty range. The task that receives it also fails to open the file and reports the failure.
            sizes = []
        start, range_bytes = 0, 0
        for index, size in enumerate(sizes):
            if range_bytes >= target_bytes:
                yield start, index, range_bytes
                start, range_bytes = index, 0
            range_bytes += size
        yield start, len(sizes), range_bytes

    def split_archives(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, location in rows:
            if opener.bucket.has(key):
                with opener.open(key, location) as source:
                    yield from (
                        (key, location, *entry_range)
                        for entry_range in iter_entry_ranges(source)
                    )

    ranges = map_rows(
        partitioned,
        split_archives,
        f"object_key string, place {CELL_LOCATION_TYPE}, start int, end int, n_bytes bigint",
    )
    key_cols = ["object_key", "start"]
    return archives.share_out(
        ranges,
        ranges.columns[:-1],
        lambda: F.col("n_bytes"),
        key_cols,
        F.struct(*key_cols),
    )


def check_archives(locations: DataFrame, archives: ObjectStore) -> DataFrame:
    """Return the rows of ``list_members``, but with one row per unparsed ``label_section`` for large label files."""
    opener = archives.opener()
    label_task_bytes = get_setting(
        locations.sparkSession, "labelTaskBytes", LABEL_TASK_BYTES
    )

    def check_ranges(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, location, start, end in rows:
            with opener.open(key, location) as source:
                members = check_entries(source, start, end)
                yield _ListingRow(key, readable=members is not None)
                for path, size, entry_index in members or ():
                    name, member = path.rpartition("/")[2], (
                        location,
                        key,
                        entry_index,
                        size,
                    )
                    yield _ListingRow(
                        key,
                        filename=name,
                        member_path=path,
                        n_bytes=size,
                        member=member,
                    )
                    if path == LABEL_FILE:
                        source.seek(0)
                        yield from _read_label_rows(
                            key, _open_zip(source), entry_index, label_task_bytes
                        )

    return map_rows(
        _split_entry_ranges(locations, archives), check_ranges, _LISTING_SCHEMA
    )


def parse_sections(listing: DataFrame, total_bytes: int) -> DataFrame:
    """Parse each ``label_section`` into status and label rows, spreading ``total_bytes`` evenly across tasks."""
    spark = listing.sparkSession
    n_tasks = max(
        total_bytes // get_setting(spark, "labelTaskBytes", LABEL_TASK_BYTES),
        spark.sparkContext.defaultParallelism,
    )
    sections = listing.filter(F.col("label_section").isNotNull()).select(
        "archive_key", "label_number", "label_section"
    )
    partitioned = sections.repartition(
        min(n_tasks, MAX_TASKS), "archive_key", "label_number"
    )
    return map_rows(
        partitioned,
        lambda rows: chain.from_iterable(starmap(_parse_label_rows, rows)),
        _LISTING_SCHEMA,
    )


def _collapse_failed_archives(df: DataFrame, valid_col: str) -> DataFrame:
    """Reduce each archive with a false ``valid_col`` to one failing row, leaving other archives unchanged."""
    failed = df.filter(~F.col(valid_col)).dropDuplicates(["archive_key"])
    return join_skewed(
        df, failed.select("archive_key"), "archive_key", "left_anti"
    ).unionByName(failed)


def list_members(locations: DataFrame, archives: ObjectStore) -> DataFrame:
    """List the contents of the archives at ``locations`` as a materialized table with three kinds of rows.

    Member rows have a ``member_path``, the base name as ``filename``, and a ``member`` reference for extraction;
    duplicate paths keep the last entry. Label rows have a ``filename``, ``label`` and ``label_number``. Status rows
    have no ``filename`` and report whether the archive is ``readable`` or its label file is valid. If one entry range
    of a large file is corrupt, the others still list their members. An invalid label file produces no label rows.
    """
    scratch = archives.scratch or create_persistent_scratch(archives.spark)
    listing, metrics = scratch.measure(
        check_archives(locations, archives), unparsed=F.sum(F.length("label_section"))
    )
    if metrics["unparsed"]:
        parsed = _collapse_failed_archives(
            scratch.keep(parse_sections(listing, metrics["unparsed"])), "labels_valid"
        )
        # Identify section rows by these columns to avoid reading the section bytes again.
        is_section = F.col("filename").isNull() & F.col("label_number").isNotNull()
        listing = listing.filter(~is_section).unionByName(parsed)
    return listing.drop("label_section")


def list_all_members(archives: ObjectStore) -> DataFrame:
    """Run ``list_members`` on all archives, reducing each corrupt archive to one status row with no members."""
    return _collapse_failed_archives(
        list_members(archives.listing(), archives), "readable"
    )


def _map_members(
    df: DataFrame,
    archives: ObjectStore,
    read_fn: Callable[..., Iterable[tuple]],
    ddl: str,
) -> DataFrame:
    """Replace ``member`` with the output of ``read_fn(archive, entry)``, or ``read_fn(None, None)`` if it is null."""
    opener = archives.opener()
    passthrough = df.drop("member")

    def extract(rows: Iterator[tuple]) -> Iterator[tuple]:
        for archive_ref, archive_rows in groupby(
            rows, lambda row: row[-1] and (row[-1]["archive_key"], row[-1]["place"])
        ):
            archive = archive_ref and _open_zip(opener.open(*archive_ref))
            for *row, member in archive_rows:
                yield from (
                    (*row, *values)
                    for values in read_fn(
                        archive, member and archive.infolist()[member["entry"]]
                    )
                )

    range_key = F.struct(
        "member.archive_key", F.expr(f"member.entry div {ROWS_PER_RANGE}")
    )
    partitioned = archives.share_out(
        df,
        [*passthrough.columns, "member"],
        lambda: F.col("member.size"),
        ["member"],
        range_key,
    )
    return map_rows(
        partitioned,
        extract,
        f"{passthrough.schema.toNullable().toDDL()}, {ddl}".lstrip(","),
    )


def extract_members(df: DataFrame, archives: ObjectStore) -> DataFrame:
    """Replace ``member`` with its ``content``, which is null if the member is null or too large for a row."""

    def read_content(
        archive: zipfile.ZipFile | None, entry: zipfile.ZipInfo | None
    ) -> Iterator[tuple]:
        yield (
            (
                archive.read(entry)
                if entry and entry.file_size <= MAX_CELL_BYTES
                else None
            ),
        )

    return _map_members(df, archives, read_content, "content binary")


def extract_member_chunks(df: DataFrame, archives: ObjectStore) -> DataFrame:
    """Split a ``member`` of any size into ``content`` chunks indexed by ``piece``. The last has the member's ``sha256``."""
    chunk_bytes = get_setting(df.sparkSession, "memberPieceBytes", MEMBER_PIECE_BYTES)

    def read_chunks(
        archive: zipfile.ZipFile, entry: zipfile.ZipInfo
    ) -> Iterator[tuple]:
        chunks = _pieces(archive, entry, chunk_bytes)
        index = 0
        digest = hashlib.sha256(pending_chunk := next(chunks, b""))
        for index, chunk in enumerate(chunks, 1):
            yield index - 1, pending_chunk, None
            digest.update(pending_chunk := chunk)
        yield index, pending_chunk, digest.hexdigest()

    return _map_members(
        df, archives, read_chunks, "piece int, content binary, sha256 string"
    )
