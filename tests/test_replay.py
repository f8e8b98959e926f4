"""Output and idempotency tests for jobs that modify tables."""

import hashlib
import json

import pytest
from pyspark.sql import functions as F

from pixverdict.operators import updates
from pixverdict.plans import intake, messaging, metrics, results, state, tasks
from pixverdict.schemas import TABLE_SCHEMAS
from pixverdict.sources.store import Store
from pixverdict.sources.tables import read_table
from pixverdict.sources.topics import PUBLISHED
from pixverdict.streaming.messaging import relay_outbox_stream
from tests.builders import add_rows, at, read_rows, write_tables
from tests.compare import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    run_sql,
    read_job_sql,
)

JOBS = [
    intake.intake_task_calls,
    intake.intake_job_calls,
    intake.enqueue_inference,
    intake.enqueue_preprocess,
    messaging.pending_outbox,
    messaging.publish_result_messages,
    messaging.requeue_unanswered_requests,
    metrics.final_job_metrics,
    results.upsert_image_verdicts,
    state.apply_task_updates,
    state.apply_job_updates,
    state.compact_status_log,
    tasks.expire_result_state,
]


def read_all_tables(spark, out_dir) -> dict:
    store = Store(spark, out_dir)
    return {name: store.read(name) for name in store.tables}


@pytest.mark.parametrize("job", JOBS)
def test_job_is_idempotent(spark, odd_dir, out_dir, job):
    first_run_rows = collect_rows(job(spark, odd_dir, out_dir))
    tables_before = read_all_tables(spark, out_dir)
    assert_same_rows(job(spark, odd_dir, out_dir), first_run_rows)
    for name, table in read_all_tables(spark, out_dir).items():
        assert_same_rows(table, tables_before[name])
        assert name not in TABLE_SCHEMAS or table.dtypes == list(
            TABLE_SCHEMAS[name].fields.items()
        )


def test_each_accepted_upload_appends_one_outbox_event_with_new_id(
    spark, data_dir, out_dir
):
    n_events = (
        intake.intake_task_calls(spark, data_dir, out_dir)
        .agg(F.sum("n_events"))
        .first()[0]
    )
    existing_events = {
        event["outbox_id"]: event for event in read_rows(data_dir, "outbox_events")
    }
    outbox = collect_by_key(Store(spark, out_dir).read("outbox_events"), "outbox_id")
    assert {
        key: event for key, event in outbox.items() if key <= max(existing_events)
    } == existing_events
    new_events = [event for key, event in outbox.items() if key > max(existing_events)]
    assert len(new_events) == n_events > 0
    assert all(
        list(json.loads(event["payload"])) == ["task_id", "input_key", "num_image"]
        for event in new_events
    )


def test_task_creation_is_rejected_on_id_collision(spark, tmp_path, out_dir):
    hash_prefixes = {
        call_id: hashlib.sha256(str(call_id).encode()).hexdigest()[0]
        for call_id in range(1, 30)
    }
    calls = [
        dict(route="create_task", tenant_id="a", model_id="m", num_image=call_id)
        for call_id in hash_prefixes
    ]
    existing_tasks = [dict(task_id=f"task-{hash_prefixes[1]}", num_image=0)]
    input_dir = write_tables(
        tmp_path / "in", api_calls=calls, scoring_tasks=existing_tasks
    )
    tasks_by_id = collect_by_key(
        intake.intake_task_calls(spark, input_dir, out_dir, id_digits=1), "task_id"
    )
    expected = {f"task-{hash_prefixes[n]}": n for n in reversed(hash_prefixes)} | {
        f"task-{hash_prefixes[1]}": 0
    }
    assert {
        task_id: task["num_image"] for task_id, task in tasks_by_id.items()
    } == expected
    rejected = collect_rows(Store(spark, out_dir).read("quarantine/task_creations"))
    assert [row["outcome"] for row in rejected] == ["id_taken"] * (
        len(hash_prefixes) - len(expected) + 1
    )


def test_job_created_in_earlier_run_is_enqueued_once(spark, tmp_path, out_dir):
    create = dict(
        route="create_job",
        tenant_id="a",
        architecture="n",
        epochs=1,
        batch_size=1,
        lr=0.1,
        face_based=True,
    )
    input_dir = write_tables(tmp_path / "in", api_calls=[create])
    job = intake.intake_job_calls(spark, input_dir, out_dir).first().training_job_id
    for calls in ({2: "archive_url", 3: "archive_complete"}, {4: "archive_complete"}):
        add_rows(
            input_dir,
            "api_calls",
            [
                dict(call_id=n, route=route, training_job_id=job)
                for n, route in calls.items()
            ],
        )
        (row,) = collect_rows(intake.intake_job_calls(spark, input_dir, out_dir))
    assert (row["status"], row["event_zip_path"]) == (
        "QUEUED",
        f"tenants/a/training-jobs/{job}/input/upload.zip",
    )
    assert Store(spark, out_dir).read("outbox_events").count() == 1


def test_job_can_be_requeued_after_request_is_published(spark, tmp_path, out_dir):
    input_dir = write_tables(tmp_path / "in", training_jobs=[dict(training_job_id="j")])
    for ids in ([1, 2], [3, 4]):
        add_rows(
            input_dir,
            "api_calls",
            [
                dict(call_id=n, route="archive_complete", training_job_id="j")
                for n in ids
            ],
        )
        report = intake.enqueue_preprocess(spark, input_dir, out_dir)
        relay_outbox_stream(spark, input_dir, out_dir)
    assert [row.outcome for row in report.orderBy("call_id").collect()] == [
        "queued",
        "already_queued",
    ] * 2


def test_replayed_update_log_does_not_overwrite_newer_changes(spark, odd_dir, out_dir):
    for job in (
        state.apply_task_updates,
        intake.enqueue_inference,
        state.apply_task_updates,
    ):
        report = job(spark, odd_dir, out_dir)
    assert collect_by_key(report, "task_id")["t1"]["status"] == "QUEUED"


def test_output_dir_used_as_input_exposes_latest_table_versions(
    spark, odd_dir, out_dir
):
    def get_task_status(input_dir: str) -> str:
        return (
            intake.lookup_tasks(spark, input_dir)
            .filter("task_id = 't1'")
            .first()
            .status
        )

    state.apply_task_updates(spark, odd_dir, out_dir)
    assert (get_task_status(odd_dir), get_task_status(out_dir)) == ("QUEUED", "RUNNING")


def test_outbox_id_is_not_reused_after_purge(spark, tmp_path, out_dir):
    input_dir = write_tables(tmp_path / "in", scoring_tasks=[dict(task_id="t")])
    for call_id in (1, 2):
        add_rows(
            input_dir,
            "api_calls",
            [
                dict(
                    call_id=call_id,
                    route="upload_complete",
                    task_id="t",
                    object_key="a",
                )
            ],
        )
        intake.intake_task_calls(spark, input_dir, out_dir)
        assert (
            len(
                collect_by_key(
                    relay_outbox_stream(spark, input_dir, out_dir), "msg_key"
                )
            )
            == call_id
        )
        assert messaging.pending_outbox(spark, input_dir, out_dir).isEmpty()


def test_unanswered_requests_are_requeued_with_new_ids(spark, data_dir, out_dir):
    report = collect_by_key(
        messaging.requeue_unanswered_requests(spark, data_dir, out_dir),
        "topic",
        "task_id",
        "input_key",
    )
    published = collect_by_key(Store(spark, out_dir).read(PUBLISHED), "msg_id")
    assert published.keys().isdisjoint(
        message["msg_id"] for message in read_rows(data_dir, "topic_messages")
    )
    request_keys = [
        (row["topic"], *list(json.loads(row["msg_value"]).values())[:2])
        for row in published.values()
    ]
    assert sorted(request_keys) == sorted(report)


def test_verdict_merge_handles_out_of_order_and_duplicate_batches(
    spark, data_dir, out_dir
):
    results_df = read_table(spark, data_dir, "inference_results")
    batches = [
        results_df.filter(F.pmod(F.hash("seq"), F.lit(3)) == bucket)
        for bucket in (2, 0, 2, 1)
    ]
    expected = run_sql(read_job_sql(results.upsert_image_verdicts), data_dir)
    assert_same_rows(results.merge_verdicts(Store(spark, out_dir), batches), expected)


def test_valid_and_quarantined_results_cover_all_input_rows(spark, odd_dir, out_dir):
    invalid_seqs = {
        row["seq"]
        for row in collect_rows(
            results.validate_result_records(spark, odd_dir, out_dir)
        )
    }
    checked = collect_by_key(Store(spark, out_dir).read("checked_results"), "seq")
    expected = {
        row["seq"]: row["seq"] in invalid_seqs
        for row in read_rows(odd_dir, "inference_results")
    }
    assert {seq: row["quarantined"] for seq, row in checked.items()} == expected


def test_incremental_compaction_matches_full_log_and_removes_old_versions(
    spark, data_dir, out_dir
):
    log_df = read_table(spark, data_dir, "status_updates")
    store = Store(spark, out_dir)
    batches = [
        log_df.filter(F.pmod(F.hash("update_id"), F.lit(3)) == bucket)
        for bucket in (2, 0, 2, 1)
    ]
    assert_same_rows(
        state.append_compacted(store, batches),
        run_sql(read_job_sql(state.compact_status_log), data_dir),
    )
    compacted_df = store.read(state.COMPACTED_TABLE)
    assert (
        compacted_df.dtypes == log_df.dtypes
        and compacted_df.count() < log_df.count()
        and store.unused_folders() == []
    )
    for table, select_updates in (
        ("scoring_tasks", updates.task_updates),
        ("training_jobs", updates.job_updates),
    ):
        target_df, key = read_table(spark, data_dir, table), TABLE_SCHEMAS[table].key
        merged_dfs = (
            updates.apply_updates(target_df, select_updates(df), key)
            for df in (compacted_df, log_df)
        )
        assert_same_rows(*(merged_df.drop("n_updates") for merged_df in merged_dfs))


def test_result_state_is_deleted_only_after_three_day_ttl_is_exceeded(
    spark, tmp_path, out_dir
):
    times = [
        ("idle", at()),
        ("back", at()),
        ("kept", at(microseconds=1)),
        ("back", at(hours=72, microseconds=1)),
    ]
    result_rows = [
        dict(task_id=task_id, received_at=timestamp) for task_id, timestamp in times
    ]
    results_df = read_table(
        spark,
        write_tables(tmp_path / "in", inference_results=result_rows),
        "inference_results",
    )
    live_df = tasks.add_live_results(
        Store(spark, out_dir), [results_df.filter(f"seq {op} 3.5") for op in "<><"]
    )
    assert sorted(live_df.select("seq", "position", "n_results").collect()) == [
        (3, 1, 1),
        (4, 1, 1),
    ]
    assert spark.read.parquet(f"{out_dir}/{tasks.LIVE_RESULTS_TABLE}").count() == 2


def test_previous_run_output_is_reported_as_unused_but_not_deleted(
    spark, odd_dir, out_dir
):
    for _ in range(2):
        state.compact_status_log(spark, odd_dir, out_dir)
    (unused_dir,) = Store(spark, out_dir).unused_folders()
    assert not spark.read.parquet(unused_dir).isEmpty()
