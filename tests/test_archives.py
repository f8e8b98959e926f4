import hashlib

import pyarrow as pa
import pytest

from pixverdict.operators.archives import index_archives
from pixverdict.plans import archives
from pixverdict.sources import archives as zips
from pixverdict.sources.files import Bucket
from pixverdict.sources.objects import ObjectStore
from pixverdict.sources.store import Store
from tests import brute
from tests.builders import read_rows, write_tables, build_zip
from tests.compare import assert_same_rows


def read_archive_members(folder) -> dict:
    return {
        row["object_key"]: brute.members(row["content"])
        for row in read_rows(folder, "zip_archives")
    }


def as_rows(df, rows) -> list[dict]:
    return [dict(zip(df.columns, row, strict=True)) for row in rows]


def test_extracts_members_and_quarantines_corrupt_archives(spark, any_dir, out_dir):
    corrupt = [
        key for key, files in read_archive_members(any_dir).items() if files is None
    ]
    expected = [(key, None, False, None, None) for key in corrupt] + [
        (key, path, True, len(data), hashlib.sha256(data).hexdigest())
        for key, files in read_archive_members(any_dir).items()
        for path, data in (files or {}).items()
    ]
    report = archives.explode_archives(spark, any_dir, out_dir)
    assert_same_rows(report, as_rows(report, expected))
    assert_same_rows(
        Store(spark, out_dir).read("quarantine/archives"),
        [dict(archive_key=key) for key in corrupt],
    )


def test_large_member_is_stored_in_chunks(spark, tmp_path, out_dir, tuned):
    tuned({"spark.pixverdict.memberPieceBytes": 4})
    content = build_zip(("a", b"old"), ("b", b""), ("a", b"0123456789"))
    folder = write_tables(
        tmp_path / "in", zip_archives=[dict(object_key="z", content=content)]
    )
    report = archives.explode_archives(spark, folder, out_dir).select(
        "member_path", "n_bytes", "sha256"
    )
    digests = [hashlib.sha256(data).hexdigest() for data in (b"0123456789", b"")]
    assert sorted(report.collect()) == [("a", 10, digests[0]), ("b", 0, digests[1])]
    chunks = (
        Store(spark, out_dir)
        .read("archive_members")
        .select("member_path", "piece", "content")
    )
    assert sorted(chunks.collect()) == [
        ("a", 0, b"0123"),
        ("a", 1, b"4567"),
        ("a", 2, b"89"),
        ("b", 0, b""),
    ]


def test_check_entries_does_not_raise_on_corrupt_archives():
    content = build_zip(("labels.json", {"a.png": "real"}), ("a.png", b"0123456789"))
    for index in range(len(content)):
        for corrupt in (
            content[:index],
            content[:index] + b"\xff" + content[index + 1 :],
        ):
            zips.check_entries(pa.BufferReader(corrupt))


def test_parse_labels_preserves_raw_json_for_non_string_values():
    raw_json = rb' {"a": "x", "a": 1e2, "b": 1.50, "c": [1, {"d": null}], "\u00e9": "\ud800", "f": null} '
    expected = {"a": "1e2", "b": "1.50", "c": '[1, {"d": null}]', "é": "?", "f": "null"}
    assert dict(zips.parse_labels([raw_json])) == expected
    # These inputs are all deliberately malformed.
    malformed = [
        b"",
        b"{",
        b"[}",
        b'{"a": NaN}',
        b'{"a": 1,}',
        b'{"a": }',
        b"{} {}",
        b"\xef\xbb\xbf{}",
        b"{'a': 1}",
    ]
    for content in malformed:
        with pytest.raises(ValueError):
            dict(zips.parse_labels([content]))


def test_read_label_files_returns_labels_or_error_reason(spark, any_dir):
    expected = []
    for key, files in read_archive_members(any_dir).items():
        labels = brute.read_labels(files)
        label_rows = (
            [(None, None, labels)]
            if isinstance(labels, str)
            else [(*entry, None) for entry in labels.items()]
        )
        expected += [(key, *row) for row in label_rows]
    report = archives.read_label_files(spark, any_dir)
    assert_same_rows(report, as_rows(report, expected))


def test_images_are_labelled_by_basename(spark, any_dir):
    expected = [
        (key, path, brute.base(path), label, source, len(files[source]))
        for key, files in read_archive_members(any_dir).items()
        for path, label, source in brute.items(files)
    ]
    report = archives.label_archive_images(spark, any_dir)
    assert_same_rows(report, as_rows(report, expected))


def test_label_coverage_counts_entries_skipped_by_preprocessing(spark, any_dir):
    expected = []
    for key, files in read_archive_members(any_dir).items():
        labels = brute.read_labels(files)
        if isinstance(labels, dict):
            images, items = brute.image_paths(files), brute.items(files)
            counts = (
                len(images),
                len(images) - len(items),
                len(items) - len({source for _, _, source in items}),
                sum(label not in ("real", "fake") for _, label, _ in items),
                len(set(labels) - set(map(brute.base, images))),
                sum(
                    path not in images and brute.base(path) in labels for path in files
                ),
            )
            expected.append((key, *counts))
    report = archives.archive_label_coverage(spark, any_dir)
    assert_same_rows(report, as_rows(report, expected))


def test_large_zip_is_extracted_in_chunks_and_rejected_if_any_is_corrupt(
    spark, tmp_path, tuned
):
    tuned({"spark.pixverdict.archivePieceBytes": 300_000})
    files = {f"{index}.png": bytes([index]) * 100_000 for index in range(20)}
    valid_zip = build_zip(
        ("0.png", b"replaced"),
        *files.items(),
        ("labels.json", dict.fromkeys(files, "real")),
    )
    (tmp_path / "sound.zip").write_bytes(valid_zip)
    (tmp_path / "flawed.zip").write_bytes(
        valid_zip.replace(bytes([9]) * 100, bytes(100), 1)
    )
    keys = spark.sql(
        "SELECT explode(array('sound.zip', 'flawed.zip', 'absent.zip')) AS object_key"
    )
    uploads = ObjectStore(spark, bucket=Bucket.at(spark, tmp_path))
    members = zips.list_members(uploads.locate(keys), uploads)
    valid_members = members.filter("archive_key = 'sound.zip'")
    assert (
        valid_members.filter("filename IS NULL AND labels_valid IS NULL").count() == 7
    )
    images = valid_members.filter("member_path LIKE '%.png'").select(
        "member_path", "member"
    )
    assert dict(zips.extract_members(images, uploads).collect()) == files
    problems = index_archives(members).select("archive_key", "problem").dropna()
    assert dict(problems.collect()) == {"flawed.zip": "bad_archive"}
