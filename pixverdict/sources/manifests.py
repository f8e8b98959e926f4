"""Task manifests: one JSON document per completed task, of any size.

A manifest has a header line followed by one result per line. Results are streamed to storage in order, so no Spark
task holds a manifest in memory, and very large manifests are split into sections that are written in parallel.
Appending to a manifest copies its existing prefix without re-encoding it, then adds the new lines.
Reads are likewise parallelized by byte range.
"""

from __future__ import annotations

import hashlib
import io
import json
import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixverdict.functions.keys import MANIFEST_FILE, RESULT_BUCKET, manifest_key
from pixverdict.functions.payloads import encode_payload
from pixverdict.operators.ordered import BlockedWindow, rows_per_block
from pixverdict.operators.partitioning import (
    MIB,
    SORTED_TASK_BYTES,
    compute_once,
    repartition_work_items,
    map_rows,
    foreach_partition,
    estimate_task_count,
)
from pixverdict.runtime import get_setting
from pixverdict.schemas import RESULT_SCHEMA
from pixverdict.sources.files import Bucket, staging_beside
from pixverdict.sources.scratch import Scratch

READ_BYTES = 64 * MIB
MANIFEST_FOLDER = "results"
SEPARATOR, FOOTER = b",\n", b"\n]}\n"

# A part is a byte range of a staged file or, if draft is null, of the existing manifest.
# A row with an object_key is a complete manifest.
_PARTS_SCHEMA = "task_id string, object_key string, section int, draft string, start bigint, n_bytes bigint"


def manifest_keys(task_id: str) -> list[str]:
    """Return a task's candidate manifest keys: its ``result_url`` key, then a hashed fallback used if that is rejected.

    The primary key is omitted if it could conflict with another task's manifest path.
    """
    is_safe = MANIFEST_FILE not in task_id.split("/")[1:] and not re.fullmatch(
        "~[0-9a-f]{64}", task_id
    )
    names = [task_id] * is_safe + [f"~{hashlib.sha256(task_id.encode()).hexdigest()}"]
    return [f"{MANIFEST_FOLDER}/{name}/{MANIFEST_FILE}" for name in names]


def find_manifest(bucket: Bucket, task_id: str) -> str | None:
    return next(filter(bucket.has, manifest_keys(task_id)), None)


def resolve_result_url(bucket: Bucket, url: str) -> str | None:
    """Resolve a ``result_url`` to the stored manifest's key, which may be the fallback key."""
    return find_manifest(
        bucket,
        url.removeprefix(f"{RESULT_BUCKET}/{MANIFEST_FOLDER}/").rpartition("/")[0],
    )


def entry_bytes() -> Column:
    """Return the number of bytes a result adds to a manifest."""
    return F.octet_length(encode_payload(*RESULT_SCHEMA.fields)) + len(SEPARATOR)


def _encode_header(task_id: str, num_image: int) -> bytes:
    document = json.dumps({"task_id": task_id, "num_image": num_image, "results": []})
    return document.removesuffix("]}").encode() + b"\n"


def write_manifests(
    entries: DataFrame, order_by: Sequence[str], bucket: Bucket, scratch: Scratch
) -> DataFrame:
    """Write or replace manifests, each atomically, and return their ``task_id``, ``object_key`` and ``n_bytes``.

    ``entries`` holds result records, with ``announced`` (the task's ``num_image``) and ``n_results`` (the task's row
    count in ``entries``). If a task has ``base_bytes``, its entries are appended to the existing manifest, truncated
    to the entries it had at that size; if that prefix no longer exists, the task is skipped. ``key_refused`` flags
    manifests written to a fallback key.
    """
    blocked_window = BlockedWindow(
        entries.filter(F.col("n_results") > rows_per_block(entries)),
        ["task_id"],
        order_by,
    )
    base_bytes = F.col("base_bytes") if "base_bytes" in entries.columns else F.lit(None)
    lines = (
        entries.withColumns(
            {
                "section": blocked_window.block,
                "reused": F.coalesce(base_bytes - len(FOOTER), F.lit(0)),
            }
        )
        .repartition(
            estimate_task_count(entries, SORTED_TASK_BYTES), "task_id", "section"
        )
        .sortWithinPartitions("task_id", *order_by)
        .withColumn("line", encode_payload(*RESULT_SCHEMA.fields).cast("binary"))
        .select("task_id", "announced", "n_results", "reused", "section", "line")
    )
    with staging_beside(scratch.spark, bucket) as staging:
        parts, metrics = scratch.measure(
            _write_sections(lines, bucket, staging), drafts=F.count("draft")
        )
        committed_df = parts.filter(F.col("object_key").isNotNull()).select(
            "task_id", "object_key", "n_bytes"
        )
        if metrics["drafts"]:
            pending_parts = parts.filter(F.col("object_key").isNull()).distinct()
            committed_df = committed_df.unionByName(
                scratch.keep(_concatenate_parts(pending_parts, bucket, staging))
            )
    return committed_df.withColumn(
        "key_refused", F.col("object_key") != manifest_key("task_id")
    )


def _commit_manifest(
    task_id: str, staged_key: str, bucket: Bucket, staging: Bucket
) -> str:
    *primary_keys, fallback_key = manifest_keys(task_id)
    if primary_keys and not bucket.offer_draft(primary_keys[0], staging, staged_key):
        return primary_keys[0]
    bucket.adopt(fallback_key, staging, staged_key)
    return fallback_key


def _write_sections(lines: DataFrame, bucket: Bucket, staging: Bucket) -> DataFrame:
    """Write each section of a task's lines. Complete manifests are committed; partial ones remain in staging.

    A small reused prefix is copied inline. A large one is emitted as byte ranges to be copied in parallel.
    """
    step = get_setting(lines.sparkSession, "manifestReadBytes", READ_BYTES)
    block_rows = rows_per_block(lines)

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (task_id, num_image, n_results, reused_bytes, section), results in groupby(
            rows, key=lambda row: row[:-1]
        ):
            existing_key = reused_bytes and find_manifest(bucket, task_id)
            if reused_bytes and not (
                existing_key and bucket.describe(existing_key).size > reused_bytes
            ):
                continue
            defer_copy = reused_bytes > (step if n_results <= block_rows else 0)
            prefix = (
                bucket.chunks(existing_key, 0, 0 if defer_copy else reused_bytes)
                if reused_bytes
                else [_encode_header(task_id, num_image)]
            )
            staged_key, count, size = uuid.uuid4().hex, 0, 0
            with staging.create(staged_key) as sink:
                start = sum(map(sink.write, prefix)) + sink.write(
                    SEPARATOR if reused_bytes else b""
                )
                for count, line in enumerate((row[-1] for row in results), 1):
                    size += sink.write(SEPARATOR + line if count > 1 else line)
                sink.write(FOOTER)
            if count == n_results and not defer_copy:
                yield task_id, _commit_manifest(
                    task_id, staged_key, bucket, staging
                ), 0, None, 0, start + size + len(FOOTER)
            else:
                yield task_id, None, section, staged_key, start, size
                yield from (
                    (task_id, None, -1, None, offset, min(step, reused_bytes - offset))
                    for offset in range(0, reused_bytes, step)
                )

    return map_rows(lines, write_partition, _PARTS_SCHEMA)


def _concatenate_parts(parts: DataFrame, bucket: Bucket, staging: Bucket) -> DataFrame:
    """Concatenate each multipart manifest into one file, and return its ``object_key`` and ``n_bytes``.

    On a mounted file system, parts are copied to their offsets in parallel. Other stores only support writing a
    file as a single stream, so parts are appended sequentially.
    """
    window = Window.partitionBy("task_id").orderBy("section", "start")
    is_staged = F.col("draft").isNotNull()
    prefix_bytes = F.when(
        is_staged & F.lag("draft").over(window).isNull(), F.col("start")
    ).otherwise(0)
    trailer = (
        F.when(F.lead("section").over(window).isNull(), FOOTER)
        .when(is_staged, SEPARATOR)
        .otherwise(b"")
    )
    ranges = parts.withColumns(
        {
            "start": F.col("start") - prefix_bytes,
            "n_bytes": F.col("n_bytes") + prefix_bytes,
            "trailer": trailer,
        }
    )
    size = F.col("n_bytes") + F.octet_length("trailer")
    offset = (F.sum(size).over(window) - size).alias("offset")
    copy_plan = ranges.select("task_id", offset, "draft", "start", "n_bytes", "trailer")

    def get_merged_key(task_id: str) -> str:
        return uuid.uuid5(uuid.NAMESPACE_URL, task_id).hex

    def resolve_source(task_id: str, staged_key: str | None) -> tuple[Bucket, str]:
        return (
            (staging, staged_key)
            if staged_key
            else (bucket, find_manifest(bucket, task_id))
        )

    def copy_parts_to_offsets(rows: Iterator[tuple]) -> None:
        for task_id, offset, staged_key, start, n_bytes, trailer in rows:
            source, key = resolve_source(task_id, staged_key)
            with staging.update(get_merged_key(task_id), offset) as sink:
                source.copy_into(sink, key, start, n_bytes)
                sink.write(trailer)

    def append_parts(manifest_parts: list[tuple]) -> str:
        with staging.create(merged_key := uuid.uuid4().hex) as sink:
            for task_id, _, staged_key, start, n_bytes, trailer in manifest_parts:
                source, key = resolve_source(task_id, staged_key)
                sink.writelines(source.chunks(key, start, n_bytes))
                sink.write(trailer)
        return merged_key

    def commit_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for task_id, group in groupby(rows, key=lambda row: row[0]):
            manifest_parts = list(group)
            merged_key, (_, offset, *_, n_bytes, _) = (
                get_merged_key(task_id)
                if bucket.is_mounted
                else append_parts(manifest_parts)
            ), manifest_parts[-1]
            # An earlier attempt of this Spark task may have moved the file already.
            key = (
                _commit_manifest(task_id, merged_key, bucket, staging)
                if staging.has(merged_key)
                else find_manifest(bucket, task_id)
            )
            yield task_id, key, offset + n_bytes + len(FOOTER)

    if bucket.is_mounted:
        foreach_partition(
            repartition_work_items(copy_plan, "task_id", "offset"),
            copy_parts_to_offsets,
        )
    by_manifest = repartition_work_items(copy_plan, "task_id").sortWithinPartitions(
        "task_id", "offset"
    )
    return map_rows(
        by_manifest,
        commit_partition,
        "task_id string, object_key string, n_bytes bigint",
    )


def _read_entries_in_range(
    bucket: Bucket, key: str, start: int, end: int
) -> Iterator[tuple[dict, bytes]]:
    """Yield the manifest header and raw text for each entry whose line starts in the given byte range."""
    with io.BufferedReader(bucket.open(key), min(end - start, MIB)) as source:
        header = json.loads(source.readline() + FOOTER)
        if start > source.tell():
            source.seek(start - 1)
            source.readline()
        offset = source.tell()
        while offset < end and (line := source.readline()).startswith(b"{"):
            offset += len(line)
            yield header, line.rstrip(SEPARATOR)


def read_manifests(listing: DataFrame, bucket: Bucket) -> DataFrame:
    """Return one row per entry of the manifests in ``listing``, which must have ``object_key`` and ``n_bytes``.

    The output columns are the manifest's ``task_id`` and ``num_image``, a 1-based ``position`` and the ``entry``.
    """
    step = get_setting(listing.sparkSession, "manifestReadBytes", READ_BYTES)
    starts = F.explode(F.sequence(F.lit(0), F.col("n_bytes") - 1, F.lit(step))).alias(
        "start"
    )
    ranges = repartition_work_items(
        listing.select("object_key", starts, "n_bytes"), "object_key", "start"
    )

    def count_entries(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, start, size in rows:
            is_last = start + step >= size
            yield key, start, size, (
                0
                if is_last
                else sum(
                    1 for _ in _read_entries_in_range(bucket, key, start, start + step)
                )
            )

    def read_entries(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, start, size, n_preceding in rows:
            for number, (header, text) in enumerate(
                _read_entries_in_range(bucket, key, start, min(start + step, size)), 1
            ):
                yield header["task_id"], header["num_image"], n_preceding + number, text

    # Only manifests that span multiple ranges are read twice; the first pass finds each range's starting position.
    is_large = F.col("n_bytes") > step
    counts = map_rows(
        ranges.filter(is_large),
        count_entries,
        "object_key string, start bigint, n_bytes bigint, n bigint",
    )
    n_preceding = F.sum("n").over(
        Window.partitionBy("object_key").orderBy("start")
    ) - F.col("n")
    large_file_ranges = repartition_work_items(
        counts.withColumn("n", n_preceding), "object_key", "start"
    )
    all_ranges = (
        ranges.filter(~is_large)
        .withColumn("n", F.lit(0))
        .unionByName(large_file_ranges)
    )
    lines = map_rows(
        all_ranges,
        read_entries,
        "task_id string, num_image int, position bigint, text binary",
    )
    return compute_once(
        lines, entry=F.from_json(F.col("text").cast("string"), RESULT_SCHEMA.ddl)
    ).drop("text")
