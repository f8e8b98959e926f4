"""Tests that cost scales with the bytes and rows processed, not total table size. All inputs are synthetic."""

import json
import tracemalloc
import zipfile
from collections import deque
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pixverdict.operators import preparation
from pixverdict.operators.partitioning import MIB
from pixverdict.plans import state, tasks
from pixverdict.sources import archives, topics
from pixverdict.sources.packing import ROW_BYTES, partition_by_size
from pixverdict.sources.scratch import create_persistent_scratch
from pixverdict.sources.store import Store
from pixverdict.sources.workspace import open_archives
from pixverdict.streaming.workers import prepare_request_stream
from tests.builders import at, message, tinted_image, write_tables, build_zip
from tests.compare import assert_same_rows, collect_by_key, run_sql, read_job_sql

JOB = "training_job_id"


def bytes_per_task(df, size_col) -> list[int]:
    sizes_df = df.select(
        F.spark_partition_id().alias("task"), size_col.alias("n_bytes")
    )
    return [size for _, size in sizes_df.groupBy("task").sum("n_bytes").collect()]


@pytest.mark.parametrize("lane_rows", [100, 10**6])
def test_partition_by_size_balances_skewed_rows(spark, tuned, lane_rows):
    tuned({"spark.pixverdict.laneRows": lane_rows})
    skewed_df = spark.range(5000).select(
        "id", F.when(F.col("id") < 300, 3 * MIB).otherwise(F.col("id")).alias("n_bytes")
    )
    partitioned_df = partition_by_size(
        skewed_df,
        F.col("n_bytes"),
        ["id"],
        F.expr("id div 50"),
        create_persistent_scratch(spark),
    )
    sizes = bytes_per_task(partitioned_df, F.col("n_bytes") + ROW_BYTES)
    assert len(sizes) == 29 and all(
        abs(size - sum(sizes) / 29) <= 3 * MIB + ROW_BYTES for size in sizes
    )
    assert_same_rows(partitioned_df, skewed_df)


def test_1000_mib_of_archive_members_is_evenly_partitioned(spark, tmp_path):
    for name, n_members in dict(large=900, middle=90, small=10).items():
        with zipfile.ZipFile(
            tmp_path / f"{name}.zip", "w", zipfile.ZIP_DEFLATED, compresslevel=1
        ) as archive:
            for number in range(n_members):
                archive.writestr(f"{number}.png", bytes(MIB))
    store = open_archives(spark, str(tmp_path), str(tmp_path))
    members_df = archives.extract_members(
        archives.list_all_members(store).select("member").dropna(), store
    )
    assert (
        "rangepartitioning"
        not in members_df._jdf.queryExecution().executedPlan().toString()
    )
    sizes_mib = bytes_per_task(members_df, F.octet_length("content") / MIB)
    assert (
        len(sizes_mib) == 32 and sum(sizes_mib) == 1000 and set(sizes_mib) == {31, 32}
    )


def bytes_written_by(job, spark, input_dir: str, output_dir: Path) -> int:
    existing_files = set(output_dir.rglob("*.parquet"))
    job(spark, input_dir, str(output_dir))
    return sum(
        path.stat().st_size
        for path in set(output_dir.rglob("*.parquet")) - existing_files
    )


def update(number: int) -> dict:
    return dict(update_id=number, entity_id=f"t{number % 10**6}", status="RUNNING")


def result(number: int) -> dict:
    return dict(
        seq=number, task_id=f"t{number % 1000}", received_at=at(seconds=number / 10)
    )


@pytest.mark.parametrize(
    ("job", "table", "row"),
    [
        (state.compact_status_log, "status_updates", update),
        (tasks.expire_result_state, "inference_results", result),
    ],
)
def test_incremental_write_size_does_not_scale_with_log_size(
    spark, tmp_path, tuned, job, table, row
):
    tuned({"spark.pixverdict.partitionRows": 250})
    new_rows = [row(10**6 + n) for n in range(10)]
    bytes_written = []
    for size in (2000, 20_000):
        log_rows = [row(n) for n in range(size)]
        output_dir = tmp_path / f"out{size}"
        job(
            spark,
            write_tables(tmp_path / f"log{size}", **{table: log_rows}),
            str(output_dir),
        )
        bytes_written.append(
            bytes_written_by(
                job,
                spark,
                write_tables(tmp_path / f"ten{size}", **{table: new_rows}),
                output_dir,
            )
        )
    assert bytes_written[1] < 1.6 * bytes_written[0]
    full_input_dir = write_tables(tmp_path / "whole", **{table: log_rows + new_rows})
    assert_same_rows(
        job(spark, str(tmp_path / f"ten{size}"), str(output_dir)),
        run_sql(read_job_sql(job), full_input_dir),
    )


def test_compacted_log_is_repartitioned_as_it_grows(spark, tmp_path, out_dir, tuned):
    tuned({"spark.pixverdict.partitionRows": 50})
    log_rows, partition_counts = [], []
    for start, stop in ((0, 60), (10**6, 10**6 + 400)):
        log_rows += (new_rows := [update(n) for n in range(start, stop)])
        report_df = state.compact_status_log(
            spark, write_tables(tmp_path / str(start), status_updates=new_rows), out_dir
        )
        partition_counts.append(
            len(Store(spark, out_dir).writes(state.COMPACTED_TABLE))
        )
    full_input_dir = write_tables(tmp_path / "whole", status_updates=log_rows)
    assert_same_rows(
        report_df, run_sql(read_job_sql(state.compact_status_log), full_input_dir)
    )
    assert 1 < partition_counts[0] < partition_counts[1] / 2


def test_parse_labels_uses_bounded_memory():
    lines = (
        b"".join(b'"%d-%d.png": "real",' % (line, n) for n in range(1000))
        for line in range(100)
    )
    tracemalloc.start()
    last_entry = deque(
        enumerate(
            archives.parse_labels(
                chunk for part in ([b"{"], lines, [b'"z": 1}']) for chunk in part
            )
        ),
        maxlen=1,
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert list(last_entry) == [(10**5, ("z", "1"))] and peak_bytes < MIB / 2


def test_chunked_key_lists_are_merged_and_only_oversized_request_fails(
    spark, tmp_path, out_dir, tuned, monkeypatch
):
    def record_statuses_and_stage(*args):
        observed_statuses.extend(
            row.status for row in Store(spark, out_dir).read("training_jobs").collect()
        )
        return original_stage_orders(*args)

    def build_expected_message(job: str) -> str:
        prefix = f"tenants/acme/training-jobs/{job}/cropped"
        names = sorted([*labels[job], "0.png"])
        key_lists = {
            f"{label}_keys": [
                f"{prefix}/{label}/{name}"
                for name in names
                if labels[job][name] == label
            ]
            for label in ("real", "fake")
        }
        return json.dumps(
            {JOB: job, **settings, **key_lists},
            separators=(",", ":"),
            ensure_ascii=False,
        )

    tuned({"spark.pixverdict.blockRows": 4})
    observed_statuses = []
    original_stage_orders = preparation.stage_orders
    image = tinted_image("real", 0)
    monkeypatch.setattr(preparation, "stage_orders", record_statuses_and_stage)
    labels_at_limit = {
        f"{n}.png": ("real", "fake", "other")[n % 3] for n in range(150)
    } | {'"é] .png': "fake"}
    labels = dict(
        tiny={"0.png": "fake"},
        full=labels_at_limit,
        over=labels_at_limit | {"x.png": "real"},
    )
    settings = dict(architecture="net", epochs=1, batch_size=4, lr=0.01)
    members = {
        job: [
            ("labels.json", job_labels),
            *((n, image) for n in [*job_labels, "a/0.png"]),
        ]
        for job, job_labels in labels.items()
    }
    input_dir = write_tables(
        tmp_path / "in",
        training_jobs=[{JOB: job} for job in labels],
        topic_messages=[
            message("preprocess-topic", n, **{JOB: job}, zip_path=job, **settings)
            for n, job in enumerate(labels)
        ],
        zip_archives=[
            dict(object_key=job, content=build_zip(*job_members))
            for job, job_members in members.items()
        ],
    )
    report_df = prepare_request_stream(
        spark,
        input_dir,
        out_dir,
        max_message_bytes=len(build_expected_message("full").encode()),
    )
    assert dict(report_df.select(JOB, "outcome").collect()) == dict(
        tiny="passed", full="passed", over="request_too_large"
    )
    store = Store(spark, out_dir)
    sent = topics.read_topic(store, "train-topic").orderBy("msg_id").collect()
    assert [row.msg_value for row in sent] == [
        build_expected_message("tiny"),
        build_expected_message("full"),
    ]
    assert (
        observed_statuses == ["RUNNING"] * 3
        and collect_by_key(store.read("training_jobs"), JOB)["over"]["status"]
        == "FAILED"
    )
