import hashlib
import json
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from pixverdict.plans import preparation
from pixverdict.runtime import get_shared_folder
from pixverdict.schemas import TABLE_SCHEMAS
from pixverdict.sources.files import Bucket
from pixverdict.sources.image_store import read_images
from pixverdict.sources.objects import write_objects
from pixverdict.sources.store import Store
from pixverdict.sources.tables import read_table
from pixverdict.sources.topics import read_topic
from pixverdict.streaming.workers import prepare_request_stream
from tests import brute
from tests.builders import (
    PNG_SIGNATURE,
    add_rows,
    message,
    noise_pixels,
    png,
    write_tables,
    build_zip,
)
from tests.compare import assert_same_rows, collect_by_key, collect_rows

JOB = "training_job_id"


def test_images_are_cropped_to_largest_face(spark, any_dir):
    reference = brute.Preparation(any_dir)
    expected = []
    for job_id, *job_args in reference.orders():
        prefix = f"tenants/{reference.jobs[job_id]['tenant_id']}/training-jobs/{job_id}/cropped"
        for path, label, data, crop in reference.crops(job_id, *job_args):
            if isinstance(crop, str):
                expected.append((job_id, path, label, crop, None, None, None, None))
            else:
                digest = (
                    hashlib.sha256(crop.tobytes()).hexdigest()
                    if data.startswith(PNG_SIGNATURE)
                    else None
                )
                key = f"{prefix}/{label}/{brute.base(path)}"
                expected.append(
                    (job_id, path, label, None, key, *crop.shape[:2], digest)
                )
    report = preparation.crop_archive_images(spark, any_dir)
    assert_same_rows(report, [dict(zip(report.columns, row)) for row in expected])


def test_datasets_are_counted_validated_and_stored(spark, any_dir, out_dir):
    reference = brute.Preparation(any_dir)
    summaries = {spec: reference.summary(*spec) for spec in reference.orders()}
    report = preparation.prepare_datasets(spark, any_dir, out_dir)
    assert_same_rows(
        report, [{JOB: spec[0], **summary} for spec, summary in summaries.items()]
    )

    store = Store(spark, out_dir)
    passed = [
        spec for spec, summary in summaries.items() if summary["outcome"] == "passed"
    ]
    stored = collect_by_key(read_images(store), JOB, "label", "name")
    assert set(stored) == {
        (spec[0], *item) for spec in passed for item in reference.kept(*spec)
    }
    assert all(row["content"].startswith(b"\xff\xd8") for row in stored.values())
    items = [
        (spec[0], *item)
        for spec in passed
        for item in reference.kept(*spec)
        if item[0] in ("real", "fake")
    ]
    prepared_keys_df = (
        store.read("prepared_keys").dropna().select("object_key", "n_images")
    )
    assert dict(prepared_keys_df.collect()) == Counter(
        stored[item]["object_key"] for item in items
    )
    jobs = collect_by_key(store.read("training_jobs"), JOB)
    for (job_id, _, _), summary in summaries.items():
        assert jobs[job_id]["status"] == summary["status"]
        assert (jobs[job_id]["error_msg"] == reference.jobs[job_id]["error_msg"]) == (
            summary["outcome"] == "passed"
        )
    assert not list(Path(get_shared_folder(spark)).glob("*scratch*"))


@pytest.mark.parametrize("piece_bytes", [200, 10**9], ids=["in pieces", "whole"])
def test_archives_read_from_directory_produce_same_datasets(
    spark, any_dir, tmp_path, out_dir, tuned, piece_bytes
):
    tuned({"spark.pixverdict.archivePieceBytes": piece_bytes})
    write_objects(
        read_table(spark, any_dir, "zip_archives"),
        Bucket.at(spark, tmp_path / "uploads"),
    )
    reference = brute.Preparation(any_dir)
    report = preparation.prepare_datasets(
        spark, any_dir, out_dir, archives_dir=str(tmp_path / "uploads")
    )
    assert_same_rows(
        report,
        [{JOB: spec[0], **reference.summary(*spec)} for spec in reference.orders()],
    )
    passed = [
        spec
        for spec in reference.orders()
        if reference.summary(*spec)["outcome"] == "passed"
    ]
    stored = collect_by_key(read_images(Store(spark, out_dir)), JOB, "label", "name")
    assert set(stored) == {
        (spec[0], *item) for spec in passed for item in reference.kept(*spec)
    }


def write_two_jobs(input_dir, **filenames_by_job: list[str]) -> str:
    """Write jobs and archives of the given images, all labelled real. Files prefixed with "bad" cannot be decoded."""

    def build_archive(filenames: list[str]) -> bytes:
        files = [
            (name, b"text" if name.startswith("bad") else png(noise_pixels(6, 9)))
            for name in filenames
        ]
        return build_zip(("labels.json", dict.fromkeys(filenames, "real")), *files)

    return write_tables(
        input_dir,
        training_jobs=[
            {JOB: job, "zip_path": job, "face_based": job == "faces"}
            for job in ("one", "two", "faces")
        ],
        zip_archives=[
            dict(object_key=key, content=build_archive(names))
            for key, names in filenames_by_job.items()
        ],
    )


def stored_names(spark, out_dir) -> set:
    return set(collect_by_key(read_images(Store(spark, out_dir)), JOB, "name"))


def test_rerun_overwrites_images_of_reprocessed_jobs_only(spark, tmp_path, out_dir):
    preparation.prepare_datasets(
        spark,
        write_two_jobs(tmp_path / "a", one=["a.png", "b.png"], two=["c.png"]),
        out_dir,
    )
    preparation.prepare_datasets(
        spark, write_two_jobs(tmp_path / "b", one=["d.png"]), out_dir
    )
    assert stored_names(spark, out_dir) == {("one", "d.png"), ("two", "c.png")}
    preparation.prepare_datasets(
        spark, write_two_jobs(tmp_path / "c", two=["c.png", "bad.png"]), out_dir
    )
    assert stored_names(spark, out_dir) == {("one", "d.png")}


def test_preparation_supports_custom_detector(spark, tmp_path, out_dir):
    input_dir = write_two_jobs(tmp_path / "in", faces=["a.png"], one=["b.png"])
    preparation.prepare_datasets(
        spark,
        input_dir,
        out_dir,
        detector=lambda: lambda pixels: np.array([[1, 1, 4, 3.5]]),
    )
    stored = collect_by_key(read_images(Store(spark, out_dir)), "name")
    pixels = brute.decode_all(row["content"] for row in stored.values())
    shapes = {name: pixels[row["content"]].shape for name, row in stored.items()}
    assert shapes == {"a.png": (2, 3, 3), "b.png": (6, 9, 3)}


def test_colour_threshold_detector_returns_bounding_box_of_matching_pixels(
    spark, any_dir, out_dir
):
    reference = brute.Preparation(any_dir)
    expected = {}
    for job_id, zip_path, face_based in reference.orders():
        for path, _, data, _ in (
            reference.crops(job_id, zip_path, False) if face_based else ()
        ):
            if (pixels := reference.pixels[data]) is not None:
                ys, xs = np.nonzero(pixels[:, :, 0].astype(int) - pixels[:, :, 2] >= 40)
                box = (
                    (xs.min(), ys.min(), xs.max() + 1, ys.max() + 1)
                    if len(xs)
                    else (None,) * 4
                )
                expected[job_id, brute.base(path)] = (
                    job_id,
                    brute.base(path),
                    *pixels.shape[:2],
                    *box,
                )
    report = collect_by_key(
        preparation.detect_boxes(spark, any_dir, out_dir), JOB, "filename"
    )
    assert {key: tuple(row.values()) for key, row in report.items()} == expected
    boxes_df = Store(spark, out_dir).read("face_boxes")
    assert dict(boxes_df.dtypes) == TABLE_SCHEMAS["face_boxes"].fields
    assert len(collect_by_key(boxes_df, "detection_id")) == len(expected)


def test_detector_exception_yields_null_box_without_failing_job(spark, tmp_path):
    (row,) = collect_rows(
        preparation.detect_boxes(
            spark, write_two_jobs(tmp_path, faces=["a.png"]), detector=lambda: int
        )
    )
    assert (row["height"], row["x1"]) == (6, None)


def test_stream_processes_each_preparation_request(spark, any_dir, out_dir):
    reference = brute.Preparation(any_dir)
    expected = []
    for msg_id, request in brute.read_requests(any_dir, "preprocess-topic").items():
        if (job_id := request.get(JOB)) is None:
            continue
        summary = dict(outcome="no_archive", status="FAILED")
        if job_id not in reference.jobs:
            summary = dict(outcome="unknown_job", status=None)
        elif {"zip_path", "architecture", "epochs", "batch_size", "lr"} - set(request):
            summary["outcome"] = "bad_request"
        elif request["zip_path"] in reference.archives:
            summary = reference.summary(
                job_id, request["zip_path"], request.get("face_based", False)
            )
        counts = (
            (summary["n_real"], summary["n_fake"])
            if summary["outcome"] == "passed"
            else (None, None)
        )
        tenant_id = reference.jobs.get(job_id, {}).get("tenant_id")
        expected.append(
            (msg_id, job_id, tenant_id, summary["outcome"], summary["status"], *counts)
        )
    report = prepare_request_stream(spark, any_dir, out_dir)
    assert_same_rows(report, [dict(zip(report.columns, row)) for row in expected])

    store = Store(spark, out_dir)
    sent = {
        row["msg_id"]: json.loads(row["msg_value"])
        for row in collect_rows(read_topic(store, "train-topic"))
    }
    key_counts = {
        msg_id: (len(request["real_keys"]), len(request["fake_keys"]))
        for msg_id, request in sent.items()
    }
    assert key_counts == {row[0]: row[5:] for row in expected if row[3] == "passed"}
    requested_keys = {
        key
        for request in sent.values()
        for key in request["real_keys"] + request["fake_keys"]
    }
    assert requested_keys <= set(collect_by_key(read_images(store), "object_key"))
    jobs = collect_by_key(store.read("training_jobs"), JOB)
    for job_id, status in {
        row[1]: row[4] for row in sorted(expected) if row[4]
    }.items():
        assert jobs[job_id]["status"] == status


def test_late_request_adds_images_without_overwriting_newer_status(
    spark, tmp_path, out_dir
):
    input_dir = write_two_jobs(tmp_path / "in", first=["a.png"], second=["b.png"])
    settings = dict(
        training_job_id="one", architecture="net", epochs=1, batch_size=1, lr=0.1
    )
    for batch in ({2: "first", 3: "gone"}, {1: "second", 2: "first"}):
        rows = [
            message("preprocess-topic", msg_id, zip_path=path, **settings)
            for msg_id, path in batch.items()
        ]
        add_rows(input_dir, "topic_messages", rows)
        report = prepare_request_stream(spark, input_dir, out_dir)
    assert dict(report.select("msg_id", "outcome").collect()) == {
        1: "passed",
        2: "passed",
        3: "no_archive",
    }
    assert stored_names(spark, out_dir) == {("one", "a.png"), ("one", "b.png")}
    job = collect_by_key(Store(spark, out_dir).read("training_jobs"), JOB)["one"]
    assert (job["status"], job["error_msg"]) == ("FAILED", "no such archive: gone")
