"""Read and validate untrusted manifests, which may be malformed, arbitrarily formatted or concurrently replaced.

Large documents in this library's format (one result per line) are validated and read in parallel by byte range.
Any other document is streamed by a single task. Neither path loads a whole document into memory.
"""

from __future__ import annotations

import io
import json
from collections.abc import Callable, Generator, Iterator
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixverdict.operators.partitioning import (
    MIB,
    compute_once,
    join_skewed,
    hash_join_skewed,
    map_rows,
)
from pixverdict.runtime import get_setting
from pixverdict.schemas import RESULT_SCHEMA
from pixverdict.sources.files import Bucket
from pixverdict.sources.json_stream import JsonStream
from pixverdict.sources.manifests import (
    FOOTER,
    MANIFEST_FOLDER,
    READ_BYTES,
    SEPARATOR,
    manifest_keys,
)
from pixverdict.sources.objects import list_objects
from pixverdict.sources.packing import partition_by_size
from pixverdict.sources.scratch import Scratch

# Each range yields one row per entry, then a status row with null text that holds the header or the error.
_READ_SCHEMA = (
    "object_key string, start bigint, number bigint, text binary, "
    "header struct<task_id:string,num_image:int,version:bigint>, problem string"
)

# Yields the text of each entry, and returns the document's other fields with the version that was read.
_Entries = Generator[bytes, None, tuple[dict, int | None]]


def list_manifests(bucket: Bucket, scratch: Scratch) -> DataFrame:
    """List the ``object_key``, ``n_bytes`` and ``modified_at`` of every object in the manifest directory."""
    listing = list_objects(
        Bucket.at(scratch.spark, f"{bucket.uri}/{MANIFEST_FOLDER}"), scratch
    )
    return listing.withColumn(
        "object_key", F.concat(F.lit(f"{MANIFEST_FOLDER}/"), "object_key")
    )


def _check(condition: object, message: str) -> None:
    if not condition:
        raise ValueError(message)


def _read_all_entries(bucket: Bucket, key: str, start: int) -> _Entries:
    with bucket.open(key) as source:
        document = JsonStream(
            iter(partial(source.read, min(source.size() + 1, MIB)), b"")
        )
        fields = {}
        for name in document.members():
            _check(name != "results" or name not in fields, "results is repeated")
            fields[name] = [] if name == "results" else document.value()[0]
            for entry, text in document.elements() if name == "results" else ():
                _check(isinstance(entry, dict), "a result is no object")
                yield text.encode()
        document.finish()
    return fields, None


def _read_entries_in_range(bucket: Bucket, key: str, start: int, step: int) -> _Entries:
    """Yield entries whose line starts in the byte range. Even valid JSON in another layout raises ``ValueError``."""
    version = bucket.describe(key).mtime_ns
    with io.BufferedReader(bucket.open(key), min(step, MIB)) as source:
        header = source.readline(MIB)
        _check(header.endswith(b', "results": [\n'), "no header line")
        end = source.seek(-len(FOOTER), io.SEEK_END) + 1
        _check(source.read() == FOOTER, "no closing line")
        source.seek(max(start, len(header)) - 1)
        offset = source.tell() + len(source.readline(step + 1))
        while offset < min(start + step, end):
            offset += len(line := source.readline(step + MIB))
            text = line.removesuffix(SEPARATOR if offset < end else b"\n")
            _check(
                text != line and isinstance(json.loads(text.decode()), dict),
                "a line is no result",
            )
            yield text
    _check(bucket.describe(key).mtime_ns == version, "replaced while being read")
    return json.loads(header + FOOTER), hash((version, end))


def _read(
    ranges: DataFrame, read_entries: Callable[[str, int], _Entries], scratch: Scratch
) -> DataFrame:
    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, start in rows:
            entries = read_entries(key, start)
            n_entries = 0
            header = None
            error_message = None
            try:
                while True:
                    yield key, start, n_entries + 1, next(entries), None, None
                    n_entries += 1
            except StopIteration as stop:
                header, error_message = _parse_header(key, *stop.value)
            except (ValueError, RecursionError, FileNotFoundError) as error:
                error_message = f"no whole JSON manifest: {error}"
            yield key, start, n_entries, None, header, error_message

    partitioned_df = partition_by_size(
        ranges,
        F.col("n_bytes"),
        ["object_key", "start"],
        F.xxhash64("object_key", "start"),
        scratch,
    )
    return scratch.keep(
        map_rows(
            partitioned_df.select("object_key", "start"), read_partition, _READ_SCHEMA
        )
    )


def _parse_header(
    key: str, fields: dict, version: int | None
) -> tuple[tuple | None, str | None]:
    task_id = fields.get("task_id")
    num_image = fields.get("num_image")
    if not (
        isinstance(task_id, str)
        and type(num_image) is int
        and num_image in range(-(2**31), 2**31)
    ):
        return None, "it lacks task_id or num_image"
    if "results" not in fields:
        return None, "it lacks results"
    if key not in manifest_keys(task_id := task_id.encode(errors="replace").decode()):
        return None, "it lies under another task's key"
    return (task_id, num_image, version), None


def _read_in_ranges(
    large_files: DataFrame, bucket: Bucket, step: int, scratch: Scratch
) -> DataFrame:
    """Read documents by byte range, keeping only those whose ranges are all valid and from the same version."""
    starts = F.explode(F.sequence(F.lit(0), F.col("n_bytes") - 1, F.lit(step))).alias(
        "start"
    )
    ranges = large_files.select("object_key", starts, F.lit(step).alias("n_bytes"))
    raw_df = _read(ranges, partial(_read_entries_in_range, bucket, step=step), scratch)
    is_valid = (F.count("problem") == 0) & (F.min("header") == F.max("header"))
    valid_df = (
        raw_df.filter(F.col("text").isNull())
        .groupBy("object_key")
        .agg(is_valid.alias("whole"))
        .filter("whole")
    )
    return join_skewed(raw_df, scratch.keep(valid_df), "object_key", "left_semi")


def read_documents(
    listing: DataFrame, bucket: Bucket, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the entries of the valid manifests in ``listing``, and the ``problem`` for each invalid document.

    Each entry has its manifest's ``task_id`` and ``num_image``, a 1-based ``position`` and the parsed ``entry``, in
    which values that do not match the schema are null. An empty manifest yields one row with null ``position`` and
    ``entry``.
    """
    step = get_setting(scratch.spark, "manifestReadBytes", READ_BYTES)
    is_status = F.col("text").isNull()
    large_files = listing.filter(F.col("n_bytes") > step)
    ranged_df = None
    if not large_files.isEmpty():
        ranged_df = _read_in_ranges(large_files, bucket, step, scratch)
        listing = listing.join(
            ranged_df.filter(is_status).select("object_key"), "object_key", "left_anti"
        )
    raw_df = _read(
        listing.withColumn("start", F.lit(0)),
        partial(_read_all_entries, bucket),
        scratch,
    )
    raw_df = raw_df if ranged_df is None else raw_df.unionByName(ranged_df)
    status_df = raw_df.filter(is_status)
    document_window = Window.partitionBy("object_key")
    n_preceding = (
        F.sum("number").over(document_window.orderBy("start")) - F.col("number")
    ).alias("before")
    is_empty = (
        (F.sum("number").over(document_window) == 0) & (F.col("start") == 0)
    ).alias("is_empty")
    ranges = status_df.filter(F.col("problem").isNull()).select(
        "object_key", "start", "header.*", n_preceding, is_empty
    )
    joined_df = hash_join_skewed(raw_df, ranges, ["object_key", "start"]).filter(
        ~is_status | F.col("is_empty")
    )
    position = F.when(~is_status, F.col("before") + F.col("number")).alias("position")
    entry = F.from_json(F.col("text").cast("string"), RESULT_SCHEMA.ddl)
    entries = compute_once(
        joined_df.select("task_id", "num_image", position, "text"), entry=entry
    ).drop("text")
    return entries, status_df.select("object_key", "problem").dropna()
