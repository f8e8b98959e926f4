"""Round-trip tests for manifests, object directories, exports and the image store."""

import hashlib
import json
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from pixverdict.operators.objects import filter_valid_file_keys
from pixverdict.plans import objects, state, tasks
from pixverdict.schemas import RESULT_SCHEMA
from pixverdict.sources import objects as object_source
from pixverdict.sources.files import Bucket
from pixverdict.sources.image_store import read_job_images
from pixverdict.sources.store import Store
from pixverdict.sources.tables import conform_to_schema, read_table, write_export
from tests.builders import prepared_objects, write_tables
from tests.compare import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    run_sql,
    read_job_sql,
)


def test_manifest_written_and_read_in_parallel_is_single_json_document(
    spark, tmp_path, tuned, any_store
):
    tuned({"spark.pixverdict.blockRows": 10, "spark.pixverdict.manifestReadBytes": 997})
    results = [
        dict(seq=-n, task_id="hot" if n % 10 else f"t{n}", filename=f"ü{n}\n")
        for n in range(400)
    ]
    task_rows = [
        dict(task_id="hot"),
        dict(task_id="t10", num_image=1),
        dict(task_id="t20"),
    ]
    input_dir = write_tables(
        tmp_path / "in", scoring_tasks=task_rows, inference_results=results
    )
    output_dir = tmp_path / "out"
    report_df = tasks.write_task_manifests(spark, input_dir, str(output_dir))
    assert_same_rows(
        report_df, run_sql(read_job_sql(tasks.write_task_manifests), input_dir)
    )
    files = {
        path.parent.name: path
        for path in (output_dir / "scores").rglob("*")
        if path.is_file()
    }
    assert set(files) == {"hot", "t10"} and not list(output_dir.glob("_staging*"))
    manifest = json.loads(files["hot"].read_bytes())
    assert (manifest["task_id"], manifest["num_image"]) == ("hot", 2)
    assert [entry["filename"] for entry in manifest["results"]] == [
        f"ü{n}\n" for n in range(399, 0, -1) if n % 10
    ]
    assert all(
        list(entry) == list(RESULT_SCHEMA.fields) for entry in manifest["results"]
    )
    sizes = {
        name: row["n_bytes"]
        for name, row in collect_by_key(
            Store(spark, output_dir).read("manifests"), "task_id"
        ).items()
    }
    assert sizes == {name: path.stat().st_size for name, path in files.items()}


def test_manifests_are_complete_when_tasks_fail_after_write(
    spark, data_dir, tuned, monkeypatch
):
    class FlakyBucket(Bucket):
        def adopt(self, key, staging, draft):
            super().adopt(key, staging, draft)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("made-up loss of an executor")

    monkeypatch.setattr(Bucket, "at", FlakyBucket.at)
    tuned({"spark.pixverdict.blockRows": 20})
    expected = run_sql(read_job_sql(tasks.write_task_manifests), data_dir)
    assert_same_rows(tasks.write_task_manifests(spark, data_dir), expected)


def test_rerun_overwrites_manifest(spark, tmp_path, out_dir):
    for count in (5, 2):
        tables = dict(
            scoring_tasks=[dict(task_id="t")],
            inference_results=[dict(task_id="t")] * count,
        )
        assert (
            tasks.write_task_manifests(
                spark, write_tables(tmp_path / str(count), **tables), out_dir
            ).count()
            == count
        )
    assert (
        len(
            json.loads(Path(out_dir, "scores/results/t/result.json").read_bytes())[
                "results"
            ]
        )
        == 2
    )


def test_objects_round_trip_through_directory_tree(
    spark, tmp_path, out_dir, monkeypatch, any_store
):
    monkeypatch.setattr(object_source, "FIRST_LISTING_BUDGET", 1)
    monkeypatch.setattr(object_source, "LISTING_BUDGET", 2)
    valid_keys = [
        "_a/.b",
        "_SUCCESS",
        ".x.crc",
        "a b/c:d%20[e]{f}*",
        '"\n/\u00e9',
        '"\n/e\u0301',
        "x.gz",
        "1/2/3/4/5",
    ]
    valid_keys += ["n" * 255]
    invalid_keys = [
        "",
        "/root",
        "a//b",
        "../up",
        "a/./b",
        "nul\0",
        "n" * 256,
        "1/2",
        "dir/",
    ]
    rows = [
        dict(object_key=key, content=key.encode()[8:])
        for key in valid_keys + invalid_keys
    ]
    objects_df = read_table(
        spark, write_tables(tmp_path / "in", image_objects=rows), "image_objects"
    )
    object_source.write_objects(
        filter_valid_file_keys(objects_df), Bucket.at(spark, tmp_path / "tree")
    )
    expected = [
        dict(
            object_key=key,
            n_bytes=len(content),
            sha256=hashlib.sha256(content).hexdigest(),
        )
        for key, content in map(dict.values, rows[: len(valid_keys)])
    ]
    assert_same_rows(
        objects.ingest_folder(spark, str(tmp_path / "tree"), out_dir), expected
    )


def test_flat_directory_over_listing_budget_is_read_in_parallel(
    spark, tmp_path, monkeypatch, any_store
):
    monkeypatch.setattr(object_source, "FIRST_LISTING_BUDGET", 10)
    for i in range(9_000):
        (tmp_path / str(i)).touch()
    objects_df = object_source.ObjectStore(
        spark, bucket=Bucket.at(spark, tmp_path)
    ).everything()
    rows_per_partition = [
        n for _, n in objects_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(rows_per_partition) == 9_000
        and max(rows_per_partition) < 2 * 9_000 / spark.sparkContext.defaultParallelism
    )


def test_incremental_ingest_reads_only_new_or_changed_files(spark, tmp_path, out_dir):
    source_dir = tmp_path / "tree"
    source_dir.mkdir()
    for files in (dict(same=b"1", changed=b"1"), dict(changed=b"22", new=b"333")):
        for name, content in files.items():
            (source_dir / name).write_bytes(content)
        report = collect_by_key(
            objects.ingest_folder(spark, str(source_dir), out_dir), "object_key"
        )
    assert {key: row["n_bytes"] for key, row in report.items()} == dict(
        same=1, changed=2, new=3
    )
    assert spark.read.parquet(f"{out_dir}/image_objects").count() == 4


def test_bucket_rejects_path_traversal(spark, tmp_path):
    for key in ("../x", "/etc/x", "a/../../x"):
        with pytest.raises(ValueError, match="outside"):
            Bucket.at(spark, tmp_path).path(key)


def test_images_are_overwritten_and_read_per_job(spark, tmp_path, out_dir):
    jobs = [dict(training_job_id=name) for name in ("a", "b")]
    runs = dict(
        both=prepared_objects("a", 4) + prepared_objects("b", 3),
        one=prepared_objects("a", 1),
    )
    for name, images in runs.items():
        input_dir = write_tables(
            tmp_path / name, training_jobs=jobs, image_objects=images
        )
        objects.store_labeled_images(spark, input_dir, out_dir)
    job_a_df, job_b_df, unknown_job_df = (
        read_job_images(Store(spark, out_dir), job) for job in ("a", "b", "c")
    )
    assert_same_rows(job_a_df.select("object_key", "content"), prepared_objects("a", 1))
    assert_same_rows(job_b_df.select("object_key", "content"), prepared_objects("b", 3))
    assert (
        not set(job_a_df.inputFiles()) & set(job_b_df.inputFiles())
        and unknown_job_df.isEmpty()
    )


def test_exports_round_trip_without_data_loss(spark, any_dir, tmp_path, out_dir):
    for name in state.STATE_TABLES:
        write_export(read_table(spark, any_dir, name), str(tmp_path / name))
    report = collect_by_key(
        state.load_exports(spark, str(tmp_path), out_dir), "table_name", "column_name"
    )
    for name in state.STATE_TABLES:
        source_rows = collect_rows(read_table(spark, any_dir, name))
        assert_same_rows(Store(spark, out_dir).read(name), source_rows)
        for column in source_rows[0]:
            values = [row[column] for row in source_rows]
            distinct = {repr(value) for value in values if value is not None}
            expected_stats = [
                len(values),
                values.count(None),
                values.count(""),
                len(distinct),
            ]
            assert list(report[name, column].values())[2:] == expected_stats


def test_database_rows_are_cast_to_declared_schema(spark, odd_dir):
    jobs_df = read_table(spark, odd_dir, "training_jobs")
    db_df = jobs_df.withColumns(
        {
            "metrics": F.to_json("metrics"),
            "epochs": F.col("epochs").cast("decimal(9, 0)"),
        }
    )
    assert conform_to_schema(db_df, "training_jobs").dtypes == jobs_df.dtypes
    assert_same_rows(conform_to_schema(db_df, "training_jobs"), jobs_df)


def test_invalid_export_lines_are_quarantined(spark, tmp_path, out_dir):
    def make_line(outbox_id, **overrides) -> str:
        return json.dumps(
            dict(outbox_id=outbox_id, task_id="t", model_id="m", type="x", payload="")
            | overrides
        )

    # Every line except the first is intentionally invalid.
    lines = [
        make_line(1),
        make_line(1, type=None),
        make_line(2),
        make_line(2),
        make_line(3)[:-1],
        make_line(4) + "}",
        "[]",
    ]
    lines += [make_line(5, created_at="soon")]
    for name in state.STATE_TABLES:
        (tmp_path / name).write_text(
            "\n".join(lines) if name == "outbox_events" else "\n"
        )
    state.load_exports(spark, str(tmp_path), out_dir)
    store = Store(spark, out_dir)
    assert [row.outbox_id for row in store.read("outbox_events").collect()] == [1]
    problem_counts_df = (
        store.read("quarantine/outbox_events").groupBy("problem").agg(F.count("*"))
    )
    assert dict(problem_counts_df.collect()) == dict(
        missing_required=1, repeated_key=2, unparsable=4
    )
