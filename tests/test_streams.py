"""Test that streaming results are independent of micro-batch boundaries, input order and restarts."""

import json
import shutil
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pixverdict.schemas import TABLE_SCHEMAS
from pixverdict.sources import topics
from pixverdict.sources.files import Folder
from pixverdict.sources.store import Store
from pixverdict.streaming import messaging, monitoring, service, tasks, workers
from pixverdict.streaming.runner import Feed
from tests import brute
from tests.builders import (
    add_rows,
    at,
    message,
    read_rows,
    tinted_image,
    write_tables,
    build_zip,
)
from tests.compare import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    run_sql,
    read_job_sql,
)

STREAMED_TABLES = {
    messaging.relay_outbox_stream: ["outbox_events"],
    messaging.validate_messages_stream: ["topic_messages"],
    messaging.match_results_stream: ["topic_messages", "inference_results"],
    monitoring.model_health_stream: ["inference_results"],
    monitoring.memory_alerts_stream: ["inference_results"],
    monitoring.status_board_stream: ["status_updates"],
    tasks.result_sessions_stream: ["inference_results"],
    tasks.track_tasks_stream: ["inference_results"],
    tasks.run_result_worker: ["inference_results"],
}


@pytest.fixture
def roughly(spark, data_dir, tmp_path, out_dir, monkeypatch):
    """Run a job on three shuffled input batches, injecting one failure just after a commit and one just before."""

    def make_failing_create(after_commit: bool):
        def create(folder, name, content):
            if after_commit:
                original_create(folder, name, content)
            raise ConnectionError("made-up outage")

        return create

    def run(job, streamed_tables: list[str]):
        input_dir = tmp_path / "in"
        input_dir.mkdir()
        for name in TABLE_SCHEMAS.keys() - streamed_tables:
            shutil.copyfile(f"{data_dir}/{name}.parquet", input_dir / f"{name}.parquet")
        for i, fault in enumerate(
            [
                make_failing_create(after_commit=True),
                make_failing_create(after_commit=False),
                None,
            ]
        ):
            for name in streamed_tables:
                rows = pq.read_table(f"{data_dir}/{name}.parquet")
                add_rows(
                    input_dir,
                    name,
                    rows.take(np.random.default_rng(0).permutation(len(rows))[i::3]),
                )
            if fault:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="made-up outage"
                ):
                    patch.setattr(Folder, "create", fault)
                    job(spark, str(input_dir), out_dir)
        return job(spark, str(input_dir), out_dir, Feed(files_per_batch=1))

    original_create = Folder.create
    return run


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_with_reordering_and_failures_matches_reference_sql(
    roughly, data_dir, job
):
    assert_same_rows(
        roughly(job, STREAMED_TABLES[job]), run_sql(read_job_sql(job), data_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        workers.score_request_stream,
        workers.prepare_request_stream,
        workers.train_request_stream,
    ],
)
def test_worker_with_reordering_and_failures_matches_uninterrupted_run(
    spark, roughly, data_dir, job
):
    assert_same_rows(roughly(job, ["topic_messages"]), job(spark, data_dir))


def test_deduplication_keeps_one_delivery_per_event(roughly, data_dir):
    deliveries = {
        (
            row["topic"],
            row["msg_key"] or f"#{row['msg_id']}",
            row["msg_id"],
            row["msg_value"],
            row["published_at"],
        )
        for row in read_rows(data_dir, "topic_messages")
    }
    deduped = collect_by_key(
        roughly(messaging.dedupe_requests_stream, ["topic_messages"]),
        "topic",
        "event_key",
    )
    assert set(deduped) == {delivery[:2] for delivery in deliveries}
    assert {tuple(row.values()) for row in deduped.values()} <= deliveries


@pytest.mark.parametrize(
    ("job", "count", "per_result"),
    [
        (monitoring.model_health_stream, "n_results", 1),
        (monitoring.memory_alerts_stream, "n_errors", 3),
        (tasks.result_sessions_stream, "n_results", 1),
    ],
)
def test_watermark_drops_only_rows_beyond_max_lateness(
    spark, tmp_path, out_dir, job, count, per_result
):
    failure = dict(task_id="t", status="FAILED", error_stage="model", error_msg="oom")
    for days in ([0, 20], [0, 19]):
        rows = [
            dict(
                received_at=at(days=day), timestamp=at(days=day).timestamp(), **failure
            )
            for day in days * 2
        ]
        add_rows(tmp_path / "in", "inference_results", rows)
        report = job(spark, str(tmp_path / "in"), out_dir, max_lateness="7 days")
    assert sum(row[count] for row in collect_rows(report)) == 6 * per_result


def test_watermark_expires_deduplication_state(spark, tmp_path, out_dir):
    for deliveries in (dict(old=0, recent=20), dict(old=21, recent=21)):
        rows = [
            dict(topic="t", msg_key=key, published_at=at(days=day))
            for key, day in deliveries.items()
        ]
        add_rows(tmp_path / "in", "topic_messages", rows)
        deduped_df = messaging.dedupe_requests_stream(
            spark, str(tmp_path / "in"), out_dir, max_lateness="7 days"
        )
    assert sorted(row["event_key"] for row in collect_rows(deduped_df)) == [
        "old",
        "old",
        "recent",
    ]


def test_late_result_does_not_change_match_for_later_request(spark, tmp_path, out_dir):
    request = message("input-topic-net", 1, task_id="t", input_key="a.png") | dict(
        published_at=at(minutes=9)
    )
    input_dir = write_tables(tmp_path / "in", topic_messages=[request])
    for minute in (15, 0):
        add_rows(
            input_dir,
            "inference_results",
            [dict(seq=minute, task_id="t", received_at=at(minutes=minute))],
        )
        assert (
            messaging.match_results_stream(spark, input_dir, out_dir).first().result_seq
            == 15
        )


def test_read_topic_prunes_other_topic_partitions(spark, odd_dir, out_dir):
    messaging.relay_outbox_stream(spark, odd_dir, out_dir)
    store = Store(spark, out_dir)
    for path in Path(out_dir).rglob("topic_folder=preprocess-topic/*.parquet"):
        # Corrupt the file so the test fails if this partition is read.
        path.write_bytes(b"not parquet")
    assert [
        row.msg_key for row in topics.read_topic(store, "input-topic-Net/ü ").collect()
    ] == ["-5"]
    assert [
        row.outbox_id for row in store.read("quarantine/outbox_events").collect()
    ] == [78]


def test_task_manifest_reflects_latest_complete_session(spark, tmp_path, out_dir):
    input_dir = write_tables(
        tmp_path / "in", scoring_tasks=[dict(task_id="t"), dict(task_id="other")]
    )
    steps = [
        ([0, 1], "COMPLETED", [0, 1]),
        ([6], "RUNNING", [0, 1]),
        ([3], "COMPLETED", [0, 1, 3, 6]),
        ([21, 20], "COMPLETED", [20, 21]),
    ]
    for days, expected_status, expected_files in steps:
        rows = [
            dict(
                seq=100 - day, task_id="t", filename=str(day), received_at=at(days=day)
            )
            for day in days
        ]
        add_rows(
            input_dir, "inference_results", [*rows, dict(seq=-days[0], task_id="gone")]
        )
        tasks.track_tasks_stream(spark, input_dir, out_dir)
        stored_tasks = collect_by_key(
            Store(spark, out_dir).read("scoring_tasks"), "task_id"
        )
        manifest = json.loads(
            Path(out_dir, stored_tasks["t"]["result_url"]).read_bytes()
        )
        assert (stored_tasks["t"]["status"], stored_tasks["other"]["status"]) == (
            expected_status,
            "QUEUED",
        )
        assert [
            int(entry["filename"]) for entry in manifest["results"]
        ] == expected_files
    assert Store(spark, out_dir).read("quarantine/tracked_results").count() == len(
        steps
    )


def test_tracker_picks_up_newly_registered_tasks(spark, tmp_path, out_dir):
    input_dir = write_tables(tmp_path / "in")
    for seq, task_id in enumerate(["early", "late"]):
        add_rows(input_dir, "scoring_tasks", [dict(task_id=task_id)])
        add_rows(input_dir, "inference_results", [dict(seq=seq, task_id=task_id)])
        tasks.track_tasks_stream(spark, input_dir, out_dir)
    statuses = Store(spark, out_dir).read("scoring_tasks").select("task_id", "status")
    assert sorted(map(tuple, statuses.collect())) == [
        ("early", "RUNNING"),
        ("late", "RUNNING"),
    ]


def test_api_calls_produce_manifests_and_models_end_to_end(spark, tmp_path, out_dir):
    labels = {f"{n}.png": ("real", "fake")[n % 2] for n in range(8)}
    archive = build_zip(
        ("labels.json", labels),
        *((name, tinted_image(label, 1)) for name, label in labels.items()),
    )
    input_dir = write_tables(
        tmp_path / "in",
        scoring_tasks=[dict(task_id="t")],
        training_jobs=[dict(training_job_id="j")],
        api_calls=[
            *(
                dict(route="upload_complete", task_id="t", object_key=key)
                for key in ("a.png", "gone.png")
            ),
            *(
                dict(route=route, training_job_id="j")
                for route in ("archive_url", "archive_complete")
            ),
        ],
        image_objects=[dict(object_key="a.png", content=tinted_image("fake", 0))],
        zip_archives=[
            dict(
                object_key="tenants/acme/training-jobs/j/input/upload.zip",
                content=archive,
            )
        ],
        model_catalog=[dict(architecture="net", weights=[0.0] * 384, bias=[0.0, 1.0])],
    )
    for _ in range(2):
        (task,) = collect_rows(service.run_scoring_service(spark, input_dir, out_dir))
        (job,) = collect_rows(service.run_training_service(spark, input_dir, out_dir))
        assert (task["status"], task["manifest_size"]) == ("COMPLETED", 2)
        assert (job["training"], job["n_real"], job["n_fake"], job["accuracy"]) == (
            "trained",
            4,
            4,
            1.0,
        )
    (stored_job,) = collect_rows(Store(spark, out_dir).read("training_jobs"))
    assert (
        stored_job["status"] == "COMPLETED"
        and Path(out_dir, stored_job["result_url"]).is_file()
    )
    manifest = json.loads(Path(out_dir, task["result_url"]).read_bytes())
    assert [entry["status"] for entry in manifest["results"]] == ["SUCCESS", "FAILED"]


def test_scoring_service_processes_all_pending_events_and_uploads(spark, data_dir):
    served_models = brute.served(data_dir)
    request_counts = Counter()
    stored_tasks = {
        task["task_id"]: task for task in read_rows(data_dir, "scoring_tasks")
    }
    for event in read_rows(data_dir, "outbox_events"):
        if event["type"] == "inference-request" and event["model_id"] in served_models:
            request = brute.parse_typed_fields(event["payload"])
            request_counts[request.get("task_id")] += "input_key" in request
    for call in read_rows(data_dir, "api_calls"):
        if (
            call["route"] == "upload_complete"
            and stored_tasks.get(call["task_id"], {}).get("model_id") in served_models
        ):
            request_counts[call["task_id"]] += call["object_key"] is not None
    result_counts = dict(
        service.run_scoring_service(spark, data_dir)
        .select("task_id", "last_count")
        .collect()
    )
    assert result_counts == {
        task: count
        for task, count in request_counts.items()
        if count and task in stored_tasks
    }


def test_polling_stream_ingests_new_files(spark, tmp_path, out_dir):
    def wait_for_published(count: int) -> None:
        deadline = time.monotonic() + 120
        while (
            topics.PUBLISHED not in (store := Store(spark, out_dir))
            or store.read(topics.PUBLISHED).count() < count
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    input_dir = write_tables(tmp_path / "in", outbox_events=[dict(outbox_id=1)])
    add_rows(tmp_path / "later", "outbox_events", [dict(outbox_id=2)])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            messaging.relay_outbox_stream,
            spark,
            input_dir,
            out_dir,
            Feed(every="100 milliseconds"),
        )
        try:
            wait_for_published(1)
            next(tmp_path.glob("later/*/*.parquet")).rename(
                Path(input_dir, "outbox_events.parquet/later.parquet")
            )
            wait_for_published(2)
        finally:
            for query in spark.streams.active:
                query.stop()
        assert future.result().count() == 2


def test_kafka_records_round_trip_through_messages(spark):
    records = spark.sql(
        """SELECT binary(k) AS key, binary(v) AS value, 'a' AS topic, partition, bigint(o) AS offset, now() AS timestamp
           FROM VALUES ('1', '{}', 0, 7), (NULL, 'ü', 1, 7), ('3', NULL, 0, 8) AS t(k, v, partition, o)"""
    )
    messages = topics.from_kafka(records)
    assert (
        dict(messages.dtypes) == TABLE_SCHEMAS["topic_messages"].fields
        and len(collect_by_key(messages, "msg_id")) == 3
    )
    kafka_rows = topics.to_kafka(messages.orderBy("msg_id")).collect()
    assert list(map(tuple, kafka_rows)) == [
        ("a", "1", "{}"),
        ("a", None, "ü"),
        ("a", "3", None),
    ]
