"""Report tests using small handwritten inputs and manually calculated expected rows."""

import math
from datetime import date

import pytest

from pixverdict.plans import (
    intake,
    messaging,
    metrics,
    objects,
    preparation,
    results,
    state,
    tasks,
    training,
)
from tests.builders import at, message, verdict, write_tables
from tests.compare import assert_same_rows

JOB = "training_job_id"
MINUTE_US = 60_000_000


def assert_report_rows(report, *expected_rows: tuple) -> None:
    assert_same_rows(
        report, [dict(zip(report.columns, row, strict=True)) for row in expected_rows]
    )


def url(task_id: str) -> str:
    return f"scores/results/{task_id}/result.json"


@pytest.fixture(scope="module")
def scored(spark, tmp_path_factory) -> str:
    """Write tasks and results: ``two`` completes via a duplicate, ``zero`` expects none, ``three`` is missing one."""
    task_rows = [
        dict(task_id="two", num_image=2),
        dict(task_id="zero", num_image=0, tenant_id="zeta", created_at=None),
        dict(task_id="three", num_image=3, model_id="other", result_url="old"),
        dict(task_id="silent", num_image=0, status="PENDING"),
    ]
    result_rows = [
        dict(task_id="two", status="FAILED", received_at=at(minutes=5)),
        dict(task_id="zero", status="FAILED", received_at=at(minutes=6)),
        dict(task_id="two", result=verdict("FAKE"), received_at=at(minutes=2)),
        dict(
            task_id="three",
            result=verdict("fake"),
            filename=None,
            received_at=at(minutes=7),
        ),
        dict(task_id="two", result=verdict("REAL"), received_at=at(days=1)),
        dict(
            task_id="three",
            status="success",
            filename="A.png",
            received_at=at(minutes=8),
        ),
        dict(task_id="Two"),
        dict(task_id=None),
    ]
    return write_tables(
        tmp_path_factory.mktemp("scored"),
        scoring_tasks=task_rows,
        inference_results=result_rows,
    )


def test_task_progress(spark, scored):
    assert_report_rows(
        tasks.task_progress(spark, scored),
        ("two", "acme", 2, 3, 2, 1, 1, "COMPLETED", url("two")),
        ("zero", "zeta", 0, 1, 0, 1, 0, "COMPLETED", url("zero")),
        ("three", "acme", 3, 2, 1, 0, 0, "RUNNING", "old"),
        ("silent", "acme", 0, 0, 0, 0, 0, "PENDING", None),
    )


def test_task_transitions(spark, scored):
    assert_report_rows(
        tasks.task_transitions(spark, scored),
        (1, "RUNNING", "two", 1, at(minutes=5), None),
        (2, "RUNNING", "zero", 1, at(minutes=6), None),
        (2, "COMPLETED", "zero", 1, at(minutes=6), url("zero")),
        (3, "COMPLETED", "two", 2, at(minutes=2), url("two")),
        (4, "RUNNING", "three", 1, at(minutes=7), None),
        (5, "COMPLETED", "two", 3, at(days=1), url("two")),
    )


def test_task_turnaround(spark, scored):
    assert_report_rows(
        tasks.task_turnaround(spark, scored),
        ("two", at(minutes=5), at(minutes=2), 5 * MINUTE_US, 2 * MINUTE_US, 1),
        ("zero", at(minutes=6), at(minutes=6), None, None, 0),
        ("three", at(minutes=7), None, 7 * MINUTE_US, None, 0),
    )


def test_task_progress_by_distinct_files(spark, scored):
    assert_report_rows(
        tasks.task_progress_distinct_files(spark, scored),
        ("two", 3, 1, 1, "RUNNING", True),
        ("zero", 1, 1, 1, "COMPLETED", False),
        ("three", 2, 2, 0, "RUNNING", False),
    )


def test_tenant_usage_rollup(spark, scored):
    first_day = date(2025, 3, 1)
    second_day = date(2025, 3, 2)
    assert_report_rows(
        results.tenant_usage_rollup(spark, scored),
        ("day", "acme", "net", first_day, 2, 1, 1, 1, 1.0),
        ("day", "acme", "net", second_day, 1, 0, 0, 1, 0.0),
        ("day", "acme", "other", first_day, 2, 0, 0, 1, 0.0),
        ("day", "zeta", "net", first_day, 1, 1, 0, 1, None),
        ("model", "acme", "net", None, 3, 1, 1, 1, 0.5),
        ("model", "acme", "other", None, 2, 0, 0, 1, 0.0),
        ("model", "zeta", "net", None, 1, 1, 0, 1, None),
        ("tenant", "acme", None, None, 5, 1, 1, 2, 1 / 3),
        ("tenant", "zeta", None, None, 1, 1, 0, 1, None),
        ("all", None, None, None, 6, 2, 1, 3, 1 / 3),
    )


def test_task_is_stalled_only_after_more_than_72_hours(spark, tmp_path):
    before_cutoff = at(microseconds=-1)
    task_rows = [
        dict(task_id="exactly"),
        dict(task_id="over", num_image=0, created_at=before_cutoff),
        dict(task_id="half done", created_at=None),
        dict(task_id="touched", created_at=before_cutoff, updated_at=at(hours=1)),
        dict(task_id="done", status="COMPLETED", created_at=before_cutoff),
        dict(task_id="timeless", created_at=None),
    ]
    result_rows = [
        dict(task_id="half done", received_at=before_cutoff),
        dict(task_id=None, received_at=at(hours=72)),
    ]
    assert_report_rows(
        tasks.stalled_tasks(
            spark,
            write_tables(
                tmp_path, scoring_tasks=task_rows, inference_results=result_rows
            ),
        ),
        ("over", "acme", "QUEUED", 0, 1, before_cutoff),
        ("half done", "acme", "QUEUED", 1, 1, before_cutoff),
    )


def step(loss: float, **fields) -> dict:
    """Build a training step row labelled real with the given cross-entropy loss."""
    return dict(logits=[0.0, math.log(math.expm1(loss))], label=0) | fields


def test_epoch_loss_is_mean_of_batch_means(spark, tmp_path):
    steps = [step(1), step(1), step(4, batch=1), step(1, batch=2, label=2)]
    steps += [
        dict(epoch=1, logits=[1000.0, 1000.0], label=0),
        dict(epoch=2, logits=[math.nan, 0.0], label=0),
    ]
    assert_report_rows(
        metrics.epoch_metrics(spark, write_tables(tmp_path, train_steps=steps)),
        ("j", 0, 3, 1, 2, 2.5, 0.0),
        ("j", 1, 1, 0, 1, math.log(2), 1.0),
        ("j", 2, 0, 1, 0, 0.0, 0.0),
    )


def test_auc_counts_ties_as_half(spark, tmp_path):
    steps = [
        dict(logits=[1.0, score], label=label)
        for score, label in [(1, 0), (2, 0), (2, 1), (3, 1), (9, None)]
    ]
    input_dir = write_tables(tmp_path, train_steps=[*steps, step(1, epoch=1)])
    assert_report_rows(
        metrics.epoch_auc(spark, input_dir), ("j", 0, 2, 2, 0.875), ("j", 1, 1, 0, None)
    )


def test_early_stopping_after_three_epochs_without_improvement(spark, tmp_path):
    curves = dict(stops=[3, 2, 2, 5, 2, 1], goes=[3, 4, 4, 2])
    steps = [
        step(loss, epoch=2 * n, **{JOB: job})
        for job, losses in curves.items()
        for n, loss in enumerate(losses)
    ]
    report = metrics.early_stopping_points(
        spark, write_tables(tmp_path, train_steps=steps)
    )
    assert_report_rows(report, ("stops", 6, 8, 2, 2.0, 1), ("goes", 4, None, 6, 2.0, 0))


def test_status_history(spark, tmp_path):
    log = [
        (1, "RUNNING", 1),
        (2, "RUNNING", 2),
        (2, "RUNNING", 2),
        (3, "FAILED", 9),
        (4, "RUNNING", 5),
    ]
    updates = [
        dict(update_id=n, entity_id="t", status=status, changed_at=at(hours=hour))
        for n, status, hour in log
    ]
    assert_report_rows(
        state.status_history(spark, write_tables(tmp_path, status_updates=updates)),
        ("task", "t", 1, "RUNNING", at(hours=1), at(hours=9), 2, False),
        ("task", "t", 2, "FAILED", at(hours=9), at(hours=5), 1, False),
        ("task", "t", 3, "RUNNING", at(hours=5), None, 1, True),
    )


def test_hourly_backlog(spark, tmp_path):
    request_specs = [
        (1, "in/a.png", 10),
        (1, "in/a.png", 10),
        (2, "in/a.png", 50),
        (3, "in/b.png", 55),
    ]
    requests = [
        message("input-topic-net", msg_id, task_id="t", input_key=key)
        | dict(published_at=at(minutes=minute))
        for msg_id, key, minute in request_specs
    ]
    result_rows = [
        dict(task_id="t", received_at=at(minutes=130)),
        dict(task_id="t", filename="b.png"),
    ]
    assert_report_rows(
        messaging.model_backlog_hourly(
            spark,
            write_tables(
                tmp_path, topic_messages=requests, inference_results=result_rows
            ),
        ),
        ("input-topic-net", at(), 3, 0, 3, None),
        ("input-topic-net", at(hours=2), 0, 2, 1, 120 * MINUTE_US),
    )


def test_job_lookups(spark, tmp_path):
    job = {
        JOB: "j",
        "run_id": "",
        "zip_path": "",
        "metrics": dict(loss=0.5, accuracy=0.75, epochs=3),
    }
    calls = [
        ("get_job", "j"),
        ("job_status", "j"),
        ("get_job", "J"),
        ("job_status", None),
        ("health", "j"),
    ]
    input_dir = write_tables(
        tmp_path,
        training_jobs=[job],
        api_calls=[{"route": route, JOB: key} for route, key in calls],
    )
    assert_report_rows(
        intake.lookup_jobs(spark, input_dir),
        (
            1,
            "get_job",
            "j",
            True,
            "QUEUED",
            0.5,
            0.75,
            3,
            "",
            "acme",
            "net",
            2,
            4,
            0.01,
            False,
            "",
            *[None] * 4,
        ),
        (2, "job_status", "j", True, "QUEUED", 0.5, 0.75, 3, *[None] * 12),
        (3, "get_job", "J", False, *[None] * 16),
        (4, "job_status", None, False, *[None] * 16),
    )


def test_upload_is_confirmed_only_by_later_call(spark, tmp_path):
    key = "tenants/a/tasks/t/input/ x.png"
    upload_call = dict(route="upload_url", tenant_id="a", task_id="t")
    complete_call = dict(route="upload_complete", task_id="t", object_key=key)
    first, *later = (
        upload_call | dict(filename=name)
        for name in (" x.png", " x.png", "x.png", None)
    )
    input_dir = write_tables(
        tmp_path,
        api_calls=[first, complete_call, *later],
        image_objects=[dict(object_key=key)],
    )
    assert_report_rows(
        intake.issue_upload_keys(spark, input_dir),
        (1, "t", key, True, True),
        (3, "t", key, True, False),
        (4, "t", "tenants/a/tasks/t/input/x.png", False, False),
    )


def test_storage_by_tenant(spark, tmp_path):
    sizes = {
        "tasks/t/input/x": 3,
        "tasks//input/y/z": 5,
        "training-jobs/j/tmp/x": 0,
        "training-jobs/j/Cropped/x": 7,
    }
    images = [
        dict(object_key=f"tenants/a/{key}", content=bytes(n), modified_at=at(days=n))
        for key, n in sizes.items()
    ]
    zips = [
        dict(object_key=key, content=b"PK")
        for key in ("tenants//training-jobs/j/input/upload.zip", "tenants/a")
    ]
    assert_report_rows(
        objects.storage_by_tenant(
            spark, write_tables(tmp_path, image_objects=images, zip_archives=zips)
        ),
        ("a", "task_input", 2, 8, 5, at(days=5)),
        ("a", "staged", 1, 0, 0, at()),
        ("a", "other", 1, 7, 7, at(days=7)),
        ("", "archive", 1, 2, 2, at()),
        (None, "other", 1, 2, 2, at()),
    )


def test_memory_errors_are_matched_by_substring_at_model_stage(spark, tmp_path):
    errors = [
        ("model", "cannot ZOOM"),
        ("model", "bad\nAllocate"),
        ("fetch", "oom"),
        ("model", None),
        (None, "oom"),
    ]
    failed_rows = [
        dict(status="FAILED", error_stage=stage, error_msg=text)
        for stage, text in errors
    ]
    input_dir = write_tables(
        tmp_path,
        inference_results=[*failed_rows, dict(error_stage="model", error_msg="oom")],
    )
    flags = [
        (1, "model", True),
        (2, "model", True),
        (3, "fetch", False),
        (4, "model", False),
        (5, None, False),
    ]
    assert_report_rows(
        results.flag_memory_errors(spark, input_dir),
        *((seq, None, "net", *rest) for seq, *rest in flags),
    )


def test_heavy_hitter_threshold_is_half_a_percent_of_results(spark, tmp_path):
    task_ids = (
        ["heavy"] * 5 + ["light"] * 3 + [None] * 50 + [str(n) for n in range(992)]
    )
    input_dir = write_tables(
        tmp_path, inference_results=[dict(task_id=task_id) for task_id in task_ids]
    )
    assert_report_rows(results.approx_heavy_tasks(spark, input_dir), ("heavy", 5, 1000))


def test_architecture_validation_reports_first_failed_check(spark, tmp_path):
    catalog = [
        dict(architecture="net", num_classes=3),
        dict(architecture="a", has_config=False, has_model=False),
        dict(architecture="b", has_model=False),
        dict(architecture="c", config_name=None, supported=False),
        dict(architecture="d", config_name="d", supported=False),
    ]
    failure_reasons = dict(
        Net="no_config", a="no_config", b="no_model", c="name_mismatch", d="unsupported"
    )
    jobs = [{JOB: name, "architecture": name} for name in ("net", *failure_reasons)]
    assert_report_rows(
        training.validate_architectures(
            spark, write_tables(tmp_path, training_jobs=jobs, model_catalog=catalog)
        ),
        ("net", "net", "ok", 3, "QUEUED"),
        *(
            (name, name, reason, None, "FAILED")
            for name, reason in failure_reasons.items()
        ),
    )


def test_training_items_preserve_duplicates_nulls_and_order(spark, tmp_path):
    valid = message(
        "train-topic",
        1,
        training_job_id="j",
        real_keys=["b", None, "b"],
        fake_keys=["real/b"],
    )
    wrong_type = message(
        "train-topic", 2, training_job_id="j", real_keys=["a", 1], fake_keys=[]
    )
    assert_report_rows(
        training.training_items(
            spark, write_tables(tmp_path, topic_messages=[valid, valid, wrong_type])
        ),
        (1, 0, "j", "b", "real", 0),
        (1, 1, "j", None, "real", 0),
        (1, 2, "j", "b", "real", 0),
        (1, 3, "j", "real/b", "fake", 1),
    )


def test_classify_logits_handles_tied_large_and_non_finite_values(spark, tmp_path):
    logits = [
        [0.0, math.log(3)],
        [1000.0, 1000.0],
        [0.0, 0.0, math.log(2)],
        [5.0],
        [-math.inf, 2.0],
    ]
    logits += [[0.0, math.nan], [0.0, math.inf], None, [], [1.0, None]]
    steps = [
        dict(step_id=step_id, logits=values) for step_id, values in enumerate(logits)
    ]
    assert_report_rows(
        metrics.classify_logits(spark, write_tables(tmp_path, train_steps=steps)),
        (0, 1, "FAKE", 0.25, 0.75, 0.75),
        (1, 0, "REAL", 0.5, 0.5, 0.5),
        (2, 2, "REAL", 0.25, 0.25, 0.5),
        (3, 0, "REAL", 1.0, None, 1.0),
        (4, 1, "FAKE", 0.0, 1.0, 1.0),
        (5, 0, "REAL", None, None, None),
        (6, 0, "REAL", None, None, None),
    )


def test_largest_box_is_selected_before_clamping(spark, tmp_path):
    def make_box(*coords: float | None) -> dict:
        return dict(zip(("x1", "y1", "x2", "y2"), coords))

    boxes_per_image = [
        [
            None,
            make_box(0, 0, math.inf, 9),
            make_box(0, None, 9, 9),
            make_box(1.9, 2.9, 4.9, 5.9),
        ],
        [make_box(0, 0, 2, 3), make_box(1, 1, 4, 3)],
        [make_box(0, 0, 9, 9), make_box(-3.5, -0.5, 1e30, 99)],
        [make_box(1, 1, 5, 5), make_box(30, 0, 50, 9)],
        [make_box(1, 1, 3, 3), make_box(8, 8, 2, 2)],
        [make_box(0, 0, math.nan, 1)],
        [],
        None,
    ]
    detections = [
        dict(detection_id=i, width=20, height=10, boxes=boxes)
        for i, boxes in enumerate(boxes_per_image)
    ]
    assert_report_rows(
        preparation.largest_face_box(
            spark, write_tables(tmp_path, face_boxes=detections)
        ),
        (0, "crop", 3, 1, 2, 4, 5),
        (1, "crop", 0, 0, 0, 2, 3),
        (2, "crop", 1, 0, 0, 20, 10),
        (3, "empty_crop", 1, 20, 0, 20, 9),
        (4, "empty_crop", 1, 8, 8, 2, 2),
        *((detection_id, "no_face", *[None] * 5) for detection_id in (5, 6, 7)),
    )
