"""Test splitting a large label file or flat folder across tasks. Inputs are synthetic, some deliberately malformed."""

import json
import os
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from pixverdict.plans.archives import read_label_files
from pixverdict.plans.preparation import prepare_datasets
from pixverdict.sources import objects
from pixverdict.sources.archives import check_archives, parse_labels, parse_sections
from pixverdict.sources.files import Bucket
from pixverdict.sources.json_stream import split_object
from pixverdict.sources.scratch import scratch_tables
from tests.builders import noise_pixels, png, write_tables, build_zip
from tests.compare import assert_same_rows

TRICKY_TEXT = st.text('\\",{}[]: aé😀', max_size=6)
VALUES = st.recursive(
    st.none() | st.integers() | TRICKY_TEXT,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(TRICKY_TEXT, inner, max_size=3),
    max_leaves=6,
)


def try_parse_labels(texts) -> list | None:
    try:
        return [entry for text in texts for entry in parse_labels([text])]
    except ValueError:
        return None


def split_into_sections(text: bytes, n_bytes: int) -> list[bytes]:
    return list(
        split_object(
            (
                text[offset : offset + n_bytes]
                for offset in range(0, len(text), n_bytes)
            ),
            n_bytes,
        )
    )


@settings(max_examples=400, deadline=None)
@given(
    st.dictionaries(TRICKY_TEXT, VALUES),
    st.integers(1, 40),
    st.integers(0, 120),
    st.integers(0, 2),
    TRICKY_TEXT,
)
def test_split_parse_matches_full_parse_for_valid_and_corrupt_json(
    labels, n_bytes, offset, n_deleted, replacement
):
    valid_json = json.dumps(labels, ensure_ascii=False).encode()
    assert [
        name for name, _ in try_parse_labels(split_into_sections(valid_json, n_bytes))
    ] == list(labels)
    corrupt_json = (
        valid_json[:offset] + replacement.encode() + valid_json[offset + n_deleted :]
    )
    assert try_parse_labels(
        split_into_sections(corrupt_json, n_bytes)
    ) == try_parse_labels([corrupt_json])


@pytest.mark.parametrize(
    "text",
    [
        b"",
        b'{,"a":1}',
        b'{"a":1,}',
        b'{"a":1, ,"b":2}',
        b'["a","b"]',
        b'{"a":1},{"b":2}',
        b'{"a":1,"b":2',
    ],
)
def test_malformed_file_is_rejected_at_every_split_size(text):
    assert all(
        try_parse_labels(split_into_sections(text, n_bytes)) is None
        for n_bytes in range(1, 20)
    )


def test_oversized_member_is_not_split_and_later_sections_stay_near_target_size():
    text = json.dumps(
        {"long": ["a,b"] * 50_000, **{f"{n}.png": "real" for n in range(50_000)}}
    ).encode()
    first, *rest = split_into_sections(text, 1_000)
    assert len(json.loads(first)["long"]) == 50_000 and max(map(len, rest)) < 1_100


def test_large_label_file_is_parsed_in_balanced_partitions(spark, tmp_path, tuned):
    tuned({"spark.pixverdict.labelTaskBytes": 400_000})
    (tmp_path / "a.zip").write_bytes(
        build_zip(("labels.json", {f"{n:012d}.png": "real" for n in range(150_000)}))
    )
    uploads = objects.ObjectStore(spark, bucket=Bucket.at(spark, tmp_path))
    checked_df = check_archives(uploads.listing(), uploads)
    n_parsed, n_bytes = checked_df.agg(
        F.count("label"), F.sum(F.length("label_section"))
    ).first()
    labels_df = parse_sections(checked_df, n_bytes).filter("label = 'real'")
    row_counts = [
        n for _, n in labels_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        n_parsed == 0
        and sum(row_counts) == 150_000
        and len(row_counts) == 10
        and max(row_counts) < 25_000
    )


def test_keeps_last_duplicate_label_across_sections_and_isolates_malformed_files(
    spark, tmp_path, tuned
):
    entries = ", ".join(
        f'"{n % 70}.png": "{"real" if n < 100 else "fake"}"' for n in range(140)
    )
    images = [(f"{n}.png", png(noise_pixels(4, 4))) for n in (0, 69)]
    bodies = dict(
        sound=entries,
        flawed=f'{entries}, "x": NaN, {entries}',
        small='"0.png": 1',
        blank=" " * 900,
    )
    contents = {
        key: build_zip(("labels.json", f"{{{body}}}".encode()), *images)
        for key, body in bodies.items()
    }
    input_dir = write_tables(
        tmp_path,
        zip_archives=[
            dict(object_key=key, content=content) for key, content in contents.items()
        ],
        training_jobs=[dict(training_job_id=key, zip_path=key) for key in contents],
    )
    tuned({"spark.pixverdict.labelTaskBytes": 500})
    expected = [
        ("sound", f"{n}.png", "real" if n < 30 else "fake", None) for n in range(70)
    ]
    expected += [("flawed", None, None, "bad_labels"), ("small", "0.png", "1", None)]
    report = read_label_files(spark, input_dir)
    assert_same_rows(report, [dict(zip(report.columns, row)) for row in expected])
    prepared_df = prepare_datasets(spark, input_dir).filter("training_job_id = 'sound'")
    assert prepared_df.select("outcome", "n_real", "n_fake").first() == ("passed", 1, 1)


def listing(spark, bucket: Bucket) -> list[tuple]:
    with scratch_tables(spark) as scratch:
        objects_df = objects.list_objects(bucket, scratch)
        return objects_df.select(
            "object_key", "n_bytes", F.unix_seconds("modified_at")
        ).collect()


def test_entries_beyond_listing_budget_are_listed_exactly_once(
    spark, tmp_path, monkeypatch, any_store
):
    monkeypatch.setattr(objects, "FIRST_LISTING_BUDGET", 5)
    monkeypatch.setattr(objects, "LISTING_BUDGET", 20)
    expected = [
        ((f"{n}", f"flat/{n}", f"flat/{n}/inner")[n % 3], n, 1_000_000 + n)
        for n in range(300)
    ]
    for key, n_bytes, mtime in expected:
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_bytes(bytes(n_bytes))
        os.utime(tmp_path / key, (mtime, mtime))
    assert sorted(listing(spark, Bucket.at(spark, tmp_path))) == sorted(expected)


def test_flat_folder_metadata_lookups_are_distributed_across_tasks(spark, tmp_path):
    class TaskIdReportingBucket(Bucket):
        """Bucket that returns the calling task's attempt ID in place of the file size."""

        def size_and_time(self, key):
            return TaskContext.get().taskAttemptId(), super().size_and_time(key)[1]

    for i in range(8_000):
        (tmp_path / str(i)).touch()
    files_per_task = Counter(
        task_id
        for _, task_id, _ in listing(spark, TaskIdReportingBucket.at(spark, tmp_path))
    )
    expected_per_task = max(
        8_000 / spark.sparkContext.defaultParallelism, objects.FIRST_LISTING_BUDGET
    )
    assert (
        files_per_task.total() == 8_000
        and max(files_per_task.values()) < 1.5 * expected_per_task
    )


def test_file_deleted_during_listing_is_skipped(spark, tmp_path):
    class StaleListingBucket(Bucket):
        def children(self, folder):
            for entry in super().children(folder):
                yield from (entry, entry._replace(name="gone"))

    (tmp_path / "here").touch()
    assert [
        key for key, *_ in listing(spark, StaleListingBucket.at(spark, tmp_path))
    ] == ["here"]
