"""Tests that jobs read and write object directories the same way as tables. All hosts and credentials are fake."""

import pickle
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pixverdict.plans import archives, objects, preparation, scoring, training
from pixverdict.sources.files import Bucket, configure_s3_bucket, store_settings
from pixverdict.sources.objects import write_objects
from pixverdict.sources.store import Store
from pixverdict.sources.tables import read_table
from pixverdict.streaming.workers import score_request_stream
from tests.builders import (
    arrow_table,
    message,
    prepared_objects,
    tinted_image,
    write_tables,
    build_zip,
)
from tests.compare import assert_same_rows, collect_by_key, collect_rows

JOB = "training_job_id"
LABELS = {f"{n}.png": ("real", "fake")[n % 2] for n in range(8)}
CATALOG = [
    dict(architecture="net", weights=[0.01] * 192 + [0.0] * 192, bias=[0.0, 1.0])
]


def build_archive(labels: dict) -> bytes:
    return build_zip(
        ("labels.json", labels),
        *((name, tinted_image(label, 1)) for name, label in labels.items()),
    )


@pytest.fixture(scope="module")
def both_forms(spark, tmp_path_factory) -> dict:
    """Write the same images and archives as both tables and directory trees, and return their paths."""
    root = tmp_path_factory.mktemp("a b%20c")
    box = dict(x1=1.0, y1=2.0, x2=6.0, y2=5.0)
    tables = dict(
        scoring_tasks=[dict(task_id="t")],
        training_jobs=[{JOB: "j", "zip_path": "up/j.zip", "face_based": True}],
        face_boxes=[{JOB: "j", "filename": name, "boxes": [box]} for name in LABELS],
        model_catalog=CATALOG,
    )
    images = [
        *prepared_objects("j", 6),
        dict(
            object_key="tenants/acme/tasks/t/input/_a", content=tinted_image("real", 0)
        ),
    ]
    uploads = [
        dict(object_key="up/j.zip", content=build_archive(LABELS)),
        dict(object_key="broken", content=b"PK"),
    ]
    paths = dict(
        whole=write_tables(
            root / "whole", image_objects=images, zip_archives=uploads, **tables
        )
    )
    for option, table in dict(
        objects_dir="image_objects", archives_dir="zip_archives"
    ).items():
        paths[option] = str(root / option)
        write_objects(
            read_table(spark, paths["whole"], table), Bucket.at(spark, paths[option])
        )
    return paths | dict(bare=write_tables(root / "bare", **tables))


FOLDER_OPTIONS = {
    objects.list_labeled_images: "objects_dir",
    scoring.score_stored_inputs: "objects_dir",
    scoring.evaluate_served_models: "objects_dir",
    training.train_one_large_classifier: "objects_dir",
    archives.explode_archives: "archives_dir",
    archives.read_label_files: "archives_dir",
    archives.label_archive_images: "archives_dir",
    archives.archive_label_coverage: "archives_dir",
    preparation.detect_boxes: "archives_dir",
    preparation.crop_archive_images: "archives_dir",
}


@pytest.mark.parametrize("job", FOLDER_OPTIONS, ids=lambda job: job.__name__)
def test_directory_and_table_sources_return_same_rows(spark, both_forms, job):
    option = FOLDER_OPTIONS[job]
    expected = collect_rows(job(spark, both_forms["whole"]))
    assert expected
    assert_same_rows(
        job(spark, both_forms["bare"], **{option: both_forms[option]}), expected
    )


def test_separate_training_run_reads_images_prepared_in_store(spark, tmp_path, out_dir):
    store_dir = tmp_path / "store"
    store_dir.mkdir()
    (store_dir / "j.zip").write_bytes(
        build_archive(LABELS | {".x.png": "Real ", "out.png": "../.."})
    )
    (store_dir / "k.zip").write_bytes(b"PK")
    input_dir = write_tables(
        tmp_path / "in",
        training_jobs=[
            {JOB: job, "zip_path": f"{job}.zip"} for job in ("j", "k", "gone")
        ],
        api_calls=[{"route": "start_training", JOB: "j"}],
        model_catalog=CATALOG,
    )
    expected = {
        f"tenants/acme/training-jobs/j/cropped/{label}/{name}": label
        for name, label in LABELS.items()
    }
    expected["tenants/acme/training-jobs/j/cropped/Real /.x.png"] = None
    for _ in range(2):
        report_df = preparation.prepare_in_store(
            spark, input_dir, str(store_dir), out_dir
        )
        assert {
            key: row["label"]
            for key, row in collect_by_key(report_df, "object_key").items()
        } == expected
    files = {
        str(path.relative_to(store_dir))
        for path in store_dir.rglob("*")
        if path.is_file()
    }
    assert files == {"j.zip", "k.zip", *expected}
    output_store = Store(spark, out_dir)
    assert output_store.read("quarantine/failed_preparations").select(
        JOB, "outcome"
    ).collect() == [("k", "bad_archive")]
    skipped_df = (
        output_store.read("quarantine/skipped_items")
        .select("filename", "skip_reason")
        .dropna()
    )
    assert skipped_df.collect() == [("out.png", "bad_key")]
    trained_df = training.train_prepared_jobs(
        spark, input_dir, objects_dir=str(store_dir)
    )
    assert trained_df.select("outcome", "n_real", "n_fake").collect() == [
        ("trained", 4, 4)
    ]


def test_micro_batch_reads_only_row_groups_with_requested_images(spark, tmp_path):
    images = [
        dict(object_key=f"{n % 7}/{n}", content=tinted_image("real", n))
        for n in range(100)
    ]
    requests = [
        message("input-topic-net", n, input_key=images[n]["object_key"])
        for n in (31, 38, 72)
    ]
    input_dir = write_tables(tmp_path, topic_messages=requests, model_catalog=CATALOG)
    path = Path(input_dir, "image_objects.parquet", "images.parquet")
    pq.write_table(
        arrow_table("image_objects", images),
        path,
        row_group_size=10,
        use_dictionary=False,
    )
    metadata = pq.read_metadata(path)
    with path.open("r+b") as file:
        # Corrupt the images in all other row groups so that reading them fails the test.
        for chunk in (
            metadata.row_group(i).column(1) for i in range(10) if i not in (3, 7)
        ):
            file.seek(chunk.data_page_offset)
            file.write(bytes(chunk.total_compressed_size))
    assert [row.status for row in score_request_stream(spark, input_dir).collect()] == [
        "SUCCESS"
    ] * 3


def test_session_endpoint_and_credentials_propagate_to_tasks(spark):
    configure_s3_bucket(
        spark,
        "s3a://uploads/root",
        "http://store.invalid:9000",
        ("made-up-key", "made-up-secret"),
    )
    bucket = pickle.loads(
        pickle.dumps(Bucket("s3a://uploads/root", store_settings(spark)))
    )
    options = bucket.filesystem.__reduce__()[1][0]
    expected = dict(
        endpoint_override="store.invalid:9000",
        scheme="http",
        secret_key="made-up-secret",
    )
    assert expected.items() <= options.items()
    assert bucket.path("a b") == "uploads/root/a b" and "made-up" not in repr(bucket)
