"""Tests for WARC reading, writing and recovery, using synthetic and deliberately corrupted archives."""

import base64
import gzip
import hashlib
import io
import random
import re
import zlib
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from pixverdict.llm import warc_format
from pixverdict.llm.jobs import archive_pages
from pixverdict.llm.warc import read_warc, resolve_revisits, write_warc
from pixverdict.llm.warc_format import Gap, search_gap, sound_runs
from pixverdict.sources.files import Bucket
from pixverdict.sources.tables import small_table
from tests.compare import assert_same_rows, collect_rows, read_job_sql
from tests.llm.corpus import (
    generate_prose,
    run_sql,
    with_clashing_columns,
    write_folder,
)

EDGE_CASE_PAGES = [
    (5, "http://a/5", "é" * 50),
    (3, "http://a/3", "é" * 50),
    (3, "http://a/3", "é" * 50),
    (None, None, "é" * 50),
    (7, "http://a/ 7\r\nWARC-Type: revisit", "x" * 99),
    (8, "http://a/WARC/1.1", "x" * 99),
    (9, "", None),
    (None, "v", "y" * 200),
    (None, "w", "y" * 200),
    (11, "http://a/" + "b" * 100_000, generate_prose(0, 400_000)),
    (10, "u", ""),
    (12, "http://a/12", "\r\n\r\nWARC/1.1\r\n\r\n\x00"),
]


def pages(spark, rows=EDGE_CASE_PAGES):
    return with_clashing_columns(
        small_table(spark, rows, "page_id long, url string, html string")
    )


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def record(block: bytes, length: int | None = None) -> bytes:
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    header = (
        "WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x>\r\nWARC-Date: 2025-03-01T00:00:00Z\r\n"
        f"X-Note: folded\r\n\tover\r\nWARC-Block-Digest: sha1:{digest}\r\n"
        f"Content-Length: {length or len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def test_archive_pages_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        archive_pages(spark, data_dir), run_sql(read_job_sql(archive_pages), data_dir)
    )


def reference_report(rows: list[dict]) -> list[dict]:
    report, first_id_by_payload = [], {}
    for row in sorted(rows, key=lambda row: row["page_id"]):
        page_id = row["page_id"]
        payload = (row["html"] or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        fields = dict(
            zip(
                ("record_type", "refers_to"),
                ("response", None) if first_id == page_id else ("revisit", first_id),
            )
        )
        report.append(
            dict(
                page_id=page_id,
                payload_bytes=len(payload),
                payload_digest=sha256(payload),
                **fields,
            )
        )
    return report


def reference_records(content: bytes):
    """Yield each record's header fields and block, parsing strictly according to the WARC format."""
    stream = io.BytesIO(content)
    while version := stream.readline():
        fields = dict(
            line.decode().rstrip("\r\n").split(": ", 1)
            for line in iter(stream.readline, b"\r\n")
        )
        yield fields, stream.read(int(fields["Content-Length"]))
        assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")


def test_report_and_archives_match_reference_implementation(spark, tmp_path, out_dir):
    rng = random.Random(0)
    bodies = [
        None,
        "",
        "x" * 99,
        "é" * 50,
        *(f"<p>{generate_prose(n, n)}</p>" for n in range(60)),
    ]
    input_pages = pages(
        spark,
        [
            (page, f"http://a/{page}", rng.choice(bodies))
            for page in rng.sample(range(999), 200)
        ],
    )
    rows = collect_rows(input_pages.select("page_id", "html"))
    assert_same_rows(
        archive_pages(spark, write_folder(tmp_path, pages=input_pages), out_dir),
        reference_report(rows),
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes())
        for path in Path(out_dir, "archives").iterdir()
    )
    records = {
        fields["WARC-Record-ID"]: (fields, block)
        for fields, block in reference_records(decompressed)
    }
    assert all(
        fields["WARC-Block-Digest"] == f"sha256:{sha256(block)}"
        for fields, block in records.values()
    )
    assert any(fields["WARC-Type"] == "revisit" for fields, _ in records.values())
    restored = {
        int(fields["Page-ID"]): records[fields.get("WARC-Refers-To", record_id)][1]
        .partition(b"\r\n\r\n")[2]
        .decode()
        for record_id, (fields, _) in records.items()
    }
    assert restored == {row["page_id"]: row["html"] or "" for row in rows}


def test_edge_case_pages_round_trip_with_revisit_records(spark, tmp_path, out_dir):
    folder = write_folder(tmp_path, pages=pages(spark))
    report = archive_pages(spark, folder, out_dir)
    assert_same_rows(report, run_sql(read_job_sql(archive_pages), folder))
    revisits = report.filter("record_type = 'revisit'").select(
        "page_id", "refers_to", "payload_bytes"
    )
    assert set(revisits.collect()) == {(5, 3, 100), (None, 3, 100)}
    assert spark.read.parquet(f"{out_dir}/gaps").isEmpty()
    decompressed = b"".join(
        gzip.decompress(path.read_bytes())
        for path in Path(out_dir, "archives").iterdir()
    )
    assert decompressed.count(b"\r\nWARC-Record-ID: <urn:uuid:") == len(EDGE_CASE_PAGES)
    assert len(set(re.findall(rb"WARC-Record-ID: (<.*>)", decompressed))) == len(
        EDGE_CASE_PAGES
    )


def test_uncompressed_archives_round_trip_and_reject_overwrite(spark, tuned, out_dir):
    tuned({"spark.pixverdict.warcSplitBytes": 100_000})
    write_warc(pages(spark), out_dir, compress=False)
    resolved = resolve_revisits(read_warc(spark, out_dir).records, "payload").collect()
    payloads = sorted(bytes((row.original or row).payload) for row in resolved)
    assert payloads == sorted((html or "").encode() for _, _, html in EDGE_CASE_PAGES)
    with pytest.raises(FileExistsError):
        write_warc(pages(spark), out_dir)


def test_task_retry_after_write_does_not_duplicate_records(
    spark, data_dir, monkeypatch
):
    class FlakyBucket(Bucket):
        def adopt(self, key, staging, draft):
            super().adopt(key, staging, draft)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("made-up loss of an executor")

    monkeypatch.setattr(Bucket, "at", FlakyBucket.at)
    assert_same_rows(
        archive_pages(spark, data_dir), run_sql(read_job_sql(archive_pages), data_dir)
    )


@pytest.mark.parametrize("split_bytes", [97, 1 << 20])
def test_recovers_records_after_corruption_and_reports_gaps(
    spark, tuned, tmp_path, split_bytes
):
    tuned({"spark.pixverdict.warcSplitBytes": split_bytes})
    member = gzip.compress(record(b"lost"))
    corrupt_by_reason = {
        "no_version_line": b"noise WARC/1.0\r\n noise",
        "bad_gzip_member": member[:-8] + b"\0\0\0\0" + member[-4:],
        "wrong_length": record(b"lost", length=40),
        "wrong_digest": record(b"lost").replace(b"lost", b"LOST"),
        "bad_header": record(b"lost")[:25],
        "truncated": record(b"lost", length=10**15),
    }
    nested_payload = b"see " + record(b"quoted") * 3
    parts = [(record(nested_payload), nested_payload)]
    for index, (reason, corrupt) in enumerate(corrupt_by_reason.items()):
        valid = record(reason.encode())
        parts += [
            (corrupt, reason),
            (gzip.compress(valid) if index % 2 else valid, reason.encode()),
        ]
    parts.append((member[:-10], "truncated"))
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl" / "a.warc").write_bytes(
        b"".join(content for content, _ in parts)
    )
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(record(b"1") + record(b"2")))
    (tmp_path / "empty.warc").touch()
    (tmp_path / "notes.txt").write_text("no archive")

    records, gaps = read_warc(spark, str(tmp_path))
    ends = list(accumulate(len(content) for content, _ in parts))
    spans = [
        ("crawl/a.warc", start, end, expected)
        for start, end, (_, expected) in zip([0, *ends], ends, parts)
    ]
    valid = [
        (path, start, expected)
        for path, start, _, expected in spans
        if isinstance(expected, bytes)
    ]
    actual = sorted(
        (row.path, row.offset, bytes(row.payload)) for row in records.collect()
    )
    assert actual == [*valid, ("whole.warc.gz", 0, b"1"), ("whole.warc.gz", 0, b"2")]
    assert sorted(map(tuple, gaps.collect())) == [
        (*span, None, None) for span in spans if isinstance(span[3], str)
    ]
    assert records.first().fields["x-note"] == "folded over"


def test_skips_only_the_corrupt_record_in_a_gzip_member(spark, tuned, tmp_path):
    tuned({"spark.pixverdict.warcSplitBytes": 500})
    raw_records = [
        record(b"page %d" % n, length=999 if n == 40 else None) for n in range(100)
    ]
    member = gzip.compress(b"".join(raw_records))
    start = sum(map(len, raw_records[:40]))
    (tmp_path / "a.warc.gz").write_bytes(
        b"noise" + member + gzip.compress(record(b"last"))
    )
    records, gaps = read_warc(spark, str(tmp_path))
    expected = [(5, b"page %d" % n) for n in range(100) if n != 40] + [
        (5 + len(member), b"last")
    ]
    assert sorted(
        (row.offset, bytes(row.payload)) for row in records.collect()
    ) == sorted(expected)
    inner_gap = Gap(
        5, 5 + len(member), "wrong_length", start, start + len(raw_records[40])
    )
    assert sorted(tuple(row)[1:] for row in gaps.collect()) == [
        Gap(0, 5, "no_version_line"),
        inner_gap,
    ]


@given(
    st.lists(st.sampled_from([None, None, 3, 700, 10**12]), min_size=1, max_size=9),
    st.integers(1, 4000),
)
def test_gzip_member_scan_is_independent_of_page_size(lengths, page_bytes):
    blocks = [bytes([65 + n]) * (1000 + 1500 * n) for n in range(len(lengths))]
    member = gzip.compress(uncompressed := b"".join(map(record, blocks, lengths)))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(warc_format, "_PAGE_BYTES", 50 + page_bytes)
        results = list(search_gap(io.BytesIO(member), 0, len(member)))
    recovered = [item[1].block for item in results if not isinstance(item, Gap)]
    assert recovered == [block for block, length in zip(blocks, lengths) if not length]
    skipped = b"".join(
        uncompressed[item.inner_start : item.inner_end]
        for item in results
        if isinstance(item, Gap)
    )
    assert skipped == b"".join(
        record(block, length) for block, length in zip(blocks, lengths) if length
    )


@given(st.booleans(), st.integers(0, 1500), st.integers(1, 300), st.binary(max_size=40))
def test_recovers_all_records_outside_the_corrupt_range(
    compress, start, length, replacement
):
    raw_records = [record(bytes([65 + n]) * (20 + 7 * n)) for n in range(8)]
    raw_records = (
        [gzip.compress(raw, mtime=0) for raw in raw_records]
        if compress
        else raw_records
    )
    original = b"".join(raw_records)
    ends = list(accumulate(map(len, raw_records)))
    corrupt = original[:start] + replacement + original[start + length :]
    recovered = b"".join(
        corrupt[slice(*span)]
        for span in sound_runs(io.BytesIO(corrupt), 0, len(corrupt))
    )
    assert all(
        raw in recovered
        for raw, end in zip(raw_records, ends)
        if end <= start or end - len(raw) >= start + length
    )


def scan_records(content: bytes) -> tuple[list[bytes], list[Gap]]:
    results = list(search_gap(io.BytesIO(content), 0, len(content)))
    gaps = [item for item in results if isinstance(item, Gap)]
    return [item[1].block for item in results if not isinstance(item, Gap)], gaps


def without_digest(raw_record: bytes) -> bytes:
    return re.sub(rb"WARC-Block-Digest: .*\n", b"", raw_record)


@settings(deadline=None)
@given(st.integers(4, 9_000), st.integers(50, 4_000))
def test_truncated_gzip_member_yields_all_complete_records(cutoff, page_bytes):
    blocks = [random.Random(n).randbytes(500).hex().encode() for n in range(20)]
    raw_records = [without_digest(record(block)) for block in blocks]
    truncated = gzip.compress(b"".join(raw_records))[:cutoff]
    decompressed_size = len(zlib.decompressobj(31).decompress(truncated))
    ends = [
        end for end in accumulate(map(len, raw_records)) if end <= decompressed_size
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(warc_format, "_PAGE_BYTES", page_bytes)
        assert scan_records(truncated) == (
            blocks[: len(ends)],
            [Gap(0, cutoff, "truncated", max(ends, default=None))],
        )


def test_corrupt_gzip_member_yields_only_digest_verified_records():
    raw_records = [record(b"page %d" % n) for n in range(10)]
    raw_records[6] = without_digest(raw_records[6])
    member = (
        gzip.compress(b"".join(raw_records), compresslevel=0)
        .replace(b"page 3", b"PAGE 3")
        .replace(b"page 6", b"PAGE 6")
    )
    blocks, gaps = scan_records(member)
    assert blocks == [b"page %d" % n for n in (0, 1, 2, 4, 5, 7, 8)]
    offsets = [0, *accumulate(map(len, raw_records))]
    expected = [
        ("wrong_digest", offsets[3], offsets[4]),
        ("no_digest", offsets[6], offsets[7]),
        ("bad_gzip_member", offsets[9], None),
    ]
    assert [gap[2:] for gap in gaps[:3]] == expected and gaps[-1].end == len(member)


@settings(deadline=None)
@given(st.integers(10, 4_000), st.integers(0, 7))
def test_bit_flip_never_yields_corrupt_blocks_or_drops_earlier_records(offset, bit):
    blocks = [random.Random(n).randbytes(300).hex().encode() for n in range(12)]
    compressor = zlib.compressobj(wbits=31)
    parts = [
        compressor.compress(record(block)) + compressor.flush(zlib.Z_SYNC_FLUSH)
        for block in blocks
    ]
    member = bytearray(b"".join(parts) + compressor.flush())
    member[offset] ^= 1 << bit
    recovered, gaps = scan_records(bytes(member))
    n_intact = sum(end <= offset for end in accumulate(map(len, parts))) - 1
    assert set(blocks[: max(n_intact, 0)]) <= set(recovered) <= set(blocks) and (
        gaps or recovered == blocks
    )


def test_resumed_download_loses_only_the_truncated_record(spark, tuned, tmp_path):
    tuned({"spark.pixverdict.warcSplitBytes": 500})
    raw_records = [record(b"page %d" % n) for n in range(60)]
    compressor = zlib.compressobj(wbits=31)
    truncated = compressor.compress(b"".join(raw_records)[:-9]) + compressor.flush(
        zlib.Z_SYNC_FLUSH
    )
    malformed = gzip.compress(record(b"page 60") + b"noise")
    (tmp_path / "a.warc.gz").write_bytes(
        truncated + malformed + gzip.compress(record(b"page 61"))
    )
    records, gaps = read_warc(spark, str(tmp_path))
    assert sorted(int(row.payload[5:]) for row in records.collect()) == [
        *range(59),
        60,
        61,
    ]
    noise_offset = len(record(b"page 60"))
    assert sorted(tuple(row)[1:] for row in gaps.collect()) == [
        Gap(0, len(truncated), "truncated", sum(map(len, raw_records[:59]))),
        Gap(
            len(truncated),
            len(truncated + malformed),
            "no_version_line",
            noise_offset,
            noise_offset + 5,
        ),
    ]
