"""Write WARC archives with duplicate payloads stored as revisit records, and read archives that may be corrupt."""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO, NamedTuple

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixverdict.llm.rows import ensure_min_partitions, repeat_rows, sanitize_text
from pixverdict.llm.warc_format import (
    BLANK_LINE,
    GZIP_WINDOW_BITS,
    Gap,
    Record,
    read_run,
    search_gap,
    sound_runs,
)
from pixverdict.operators.partitioning import (
    MAX_TASKS,
    MIB,
    compute_once,
    join_skewed,
    map_rows,
    foreach_partition,
)
from pixverdict.runtime import get_setting
from pixverdict.sources.files import Bucket, Folder, staging_beside
from pixverdict.sources.objects import list_objects
from pixverdict.sources.scratch import Scratch, scratch_tables, stored

# A revisit record saves no space for payloads smaller than this.
MIN_REVISIT_BYTES = 100
SPLIT_BYTES = 64 * MIB
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DEFAULT_URL = "about:blank"


def _record_id(*columns: str) -> Column:
    digest = F.md5(F.to_json(F.struct(*columns)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_captures(pages: DataFrame) -> DataFrame:
    """Return each page's ``payload``, ``digest`` and the ``capture`` that revisits refer to. Captures sort by page ID."""
    payload = sanitize_text("html").cast("binary")
    url = F.coalesce("url", F.lit(DEFAULT_URL))
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    # A header line ending in a WARC version string would be parsed as a truncated record.
    url = F.regexp_replace(url, r"(?<=WARC/1)\.(?=[01]\z)", "%2E")
    hashed_pages = pages.select(
        "page_id",
        url.alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    capture = F.struct(
        "page_id", "url", _record_id("page_id", "url", "digest").alias("record_id")
    )
    return hashed_pages.select(capture.alias("capture"), "payload", "digest")


def _with_unique_ids(
    captures: DataFrame, pages: DataFrame, scratch: Scratch
) -> DataFrame:
    """Assign a unique record ID to each duplicate row. Only rows that share a ``page_id`` are compared."""
    id_counts = pages.groupBy(F.struct("page_id").alias("page")).count()
    duplicate_ids, metrics = scratch.measure(
        id_counts.filter("count > 1"), n=F.count("*")
    )
    if not metrics["n"]:
        return captures
    joined = join_skewed(
        captures.withColumn("page", F.struct("capture.page_id")),
        duplicate_ids,
        "page",
        "left",
    )
    row_counts = joined.filter("count > 1").groupBy(*captures.columns).count()
    rekeyed_capture = F.col("capture").withField(
        "record_id", _record_id("capture.record_id", "repeat")
    )
    unique_capture = F.when(F.col("repeat") > 0, rekeyed_capture).otherwise(
        F.col("capture")
    )
    duplicates = repeat_rows(row_counts, "count", "repeat").withColumn(
        "capture", unique_capture
    )
    return (
        joined.filter("count IS NULL")
        .select(*captures.columns)
        .unionByName(duplicates.select(*captures.columns))
    )


def _find_original_captures(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the first capture of each duplicated payload of at least ``min_revisit_bytes``."""
    first_capture = F.min(
        F.when(F.col("capture.page_id").isNotNull(), F.col("capture"))
    )
    by_digest = (
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .select("digest", "capture")
        .groupBy("digest")
    )
    return (
        by_digest.agg(first_capture.alias("original"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
        .drop("n")
    )


def _serialize_records(captures: DataFrame, date: str) -> DataFrame:
    is_revisit = F.col("original").isNotNull() & ~F.col("capture.page_id").eqNullSafe(
        F.col("original.page_id")
    )
    block = F.when(is_revisit, F.lit(HTTP_HEAD)).otherwise(
        F.concat(F.lit(HTTP_HEAD), "payload")
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("capture.record_id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("capture.url"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Block-Digest": F.concat(F.lit("sha256:"), F.sha2("block", 256)),
        "Page-ID": F.col("capture.page_id"),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.length("block"),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines).cast("binary")
    record = F.concat(header, F.lit(BLANK_LINE), "block", F.lit(BLANK_LINE))
    return compute_once(captures, block=block).select(record.alias("record"))


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    compress: bool = True,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one WARC 1.1 record per row to a new ``folder``, with one file per task and one gzip member per record.

    The payload is the UTF-8 encoded ``html``, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: rows with the lowest ``page_id`` become response records, and the rest
    become revisit records that refer to one of them. If none has an ID, all become responses. ``page_id`` is written
    to the ``Page-ID`` header. A null ``url`` is written as ``about:blank``, and whitespace in URLs is percent-encoded.

    Each file is committed atomically, and a retried task overwrites its own output. Duplicate rows get unique record
    IDs, and long pages are never truncated. Other columns are ignored, and empty input produces no files.
    """
    spark = pages.sparkSession
    if Folder(spark, folder).exists():
        raise FileExistsError(f"{folder} exists already")
    bucket = Bucket.at(spark, folder)
    suffix = ".warc.gz" if compress else ".warc"
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    with scratch_tables(spark) as scratch, staging_beside(spark, bucket) as staging:

        def write_partition(rows: Iterator[tuple]) -> None:
            if first_row := next(rows, None):
                with staging.create(temp_name := uuid.uuid4().hex) as sink:
                    for (record,) in chain([first_row], rows):
                        sink.write(
                            zlib.compress(record, wbits=GZIP_WINDOW_BITS)
                            if compress
                            else record
                        )
                bucket.adopt(
                    f"pages-{TaskContext.get().partitionId():05d}{suffix}",
                    staging,
                    temp_name,
                )

        captures = _build_captures(
            ensure_min_partitions(pages.select("page_id", "url", "html"))
        )
        originals = scratch.keep(_find_original_captures(captures, min_revisit_bytes))
        captures = _with_unique_ids(captures, pages, scratch)
        foreach_partition(
            _serialize_records(
                join_skewed(captures, originals, "digest", "left"), date
            ),
            write_partition,
        )


class WarcReadResult(NamedTuple):
    """The result of reading WARC files. Every byte, raw or decompressed, belongs to a record or to exactly one gap."""

    # path, offset, record_type, record_id, url, refers_to, fields (keyed by lowercase name), payload
    records: DataFrame
    # path, and the fields of ``Gap``: start, end, reason, inner_start, inner_end
    gaps: DataFrame


def _map_ranges(
    ranges: DataFrame, bucket: Bucket, step: Callable[..., Iterable[tuple]], ddl: str
) -> DataFrame:
    """Apply ``step(file, start, end)`` to each byte range and prepend the file's ``path`` to each output row."""

    def read_ranges(rows: Iterator[tuple]) -> Iterator[tuple]:
        for path, file_ranges in groupby(rows, itemgetter(0)):
            with io.BufferedReader(bucket.open(path), MIB) as source:
                yield from (
                    (path, *result)
                    for _, start, end in file_ranges
                    for result in step(source, start, end)
                )

    sorted_ranges = ranges.select("path", "start", "end").sortWithinPartitions(
        "path", "start"
    )
    return map_rows(sorted_ranges, read_ranges, f"path string, {ddl}")


def _record_to_row(offset: int, record: Record) -> tuple:
    header_values = map(
        record.fields.get,
        ("warc-type", "warc-record-id", "warc-target-uri", "warc-refers-to"),
    )
    return offset, *header_values, list(record.fields.items()), record.payload


def _read_run(source: BinaryIO, start: int, end: int) -> Iterator[tuple]:
    return (_record_to_row(*result) for result in read_run(source, start, end))


def _recover_records(source: BinaryIO, start: int, end: int) -> Iterator[tuple]:
    return (
        _record_to_row(*result)
        for result in search_gap(source, start, end)
        if not isinstance(result, Gap)
    )


def _find_remaining_gaps(source: BinaryIO, start: int, end: int) -> Iterator[Gap]:
    return (
        result for result in search_gap(source, start, end) if isinstance(result, Gap)
    )


def read_warc(spark: SparkSession, folder: str) -> WarcReadResult:
    """Read every valid record from the ``.warc`` and ``.warc.gz`` files under ``folder``, and report the rest as gaps.

    A record is valid if its gzip checksum, version line, header, length and block digest are all valid. Files are
    divided into splits, and each task finds the contiguous runs of valid records that start in its split. A split may
    start inside a record that embeds other records, so each run is trimmed to remove overlap with earlier runs. Ranges
    not covered by any run are scanned for gzip members that mix valid and corrupt records; gaps within those members
    are reported by decompressed offset. Each member is read by a single task.

    A truncated member yields the records before the truncation point. A corrupt member is scanned as far as it can be
    decompressed and yields the records verified by their block digest, excluding the one in which decompression fails.
    As in an uncompressed file, no checksum covers the headers of these records. They can be identified by an
    ``offset`` equal to the start of a ``bad_gzip_member`` gap.
    """
    bucket = Bucket.at(spark, folder)
    split_bytes = get_setting(spark, "warcSplitBytes", SPLIT_BYTES)
    with scratch_tables(spark) as scratch:
        listing = list_objects(bucket, scratch).select(
            F.col("object_key").alias("path"), "n_bytes"
        )
        files = scratch.keep(
            listing.filter(
                F.col("path").rlike(r"\.warc(\.gz)?\z") & (F.col("n_bytes") > 0)
            )
        )
        total_bytes = files.agg(F.sum("n_bytes")).first()[0] or 0
        n_tasks = min(
            max(total_bytes // split_bytes, 2 * spark.sparkContext.defaultParallelism),
            MAX_TASKS,
        )
        splits = files.withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), F.col("n_bytes") - 1, F.lit(split_bytes))),
        )
        splits = splits.withColumn(
            "end", F.least(F.col("start") + split_bytes, "n_bytes")
        ).repartition(n_tasks)
        eof_markers = files.selectExpr("path", "n_bytes AS start", "n_bytes AS end")
        runs = _map_ranges(
            splits, bucket, sound_runs, "start long, end long"
        ).unionByName(eof_markers)
        preceding_window = (
            Window.partitionBy("path")
            .orderBy("start")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        runs = stored(
            runs.withColumn(
                "reach", F.coalesce(F.max("end").over(preceding_window), F.lit(0))
            )
        )
    trimmed = (
        runs.withColumn("start", F.greatest("start", "reach"))
        .filter("start < end")
        .repartition(n_tasks)
    )
    uncovered = (
        runs.filter("reach < start")
        .selectExpr("path", "reach AS start", "start AS end")
        .repartition(n_tasks)
    )
    record_ddl = (
        "offset long, record_type string, record_id string, url string, refers_to string, "
        "fields map<string,string>, payload binary"
    )
    gap_ddl = "start long, end long, reason string, inner_start long, inner_end long"
    recovered = _map_ranges(uncovered, bucket, _recover_records, record_ddl)
    return WarcReadResult(
        _map_ranges(trimmed, bucket, _read_run, record_ddl).unionByName(recovered),
        _map_ranges(uncovered, bucket, _find_remaining_gaps, gap_ddl),
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct holding ``columns`` from the response that each revisit refers to.

    The struct is null for other record types and for revisits whose response is missing.
    """
    responses = records.filter(F.col("record_type") == "response")
    originals = responses.select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit)
    referenced = originals.join(
        revisits.select("refers_to").distinct(), "refers_to", "left_semi"
    )
    resolved = join_skewed(
        revisits,
        referenced.dropDuplicates(["refers_to"]).hint("merge"),
        "refers_to",
        "left",
    )
    return records.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)
