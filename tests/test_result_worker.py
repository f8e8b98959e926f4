"""Test that the result worker evicts state and reuses manifests without data loss. All results are synthetic."""

import json
import random
from itertools import count, pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pixverdict.operators.tasks import STATE_TTL
from pixverdict.sources import manifests
from pixverdict.sources.files import Folder
from pixverdict.sources.store import Store
from pixverdict.sources.tables import stream_table
from pixverdict.streaming import tasks
from pixverdict.streaming.result_state import HELD, WorkerBatch
from pixverdict.streaming.runner import Feed
from tests.builders import add_batches, add_rows, at, write_tables
from tests.compare import assert_same_rows, collect_rows, run_sql, read_job_sql

ONE_FILE_PER_BATCH = Feed(files_per_batch=1)
SEQ = count(1)


def result(task_id: str, **time_offset) -> dict:
    seq = next(SEQ)
    return dict(
        seq=seq, task_id=task_id, filename=f"ü{seq}", received_at=at(**time_offset)
    )


def read_manifest_filenames(out_dir: str, task_id: str) -> list[str] | None:
    path = Path(out_dir, "scores/results", task_id, "result.json")
    return (
        [entry["filename"] for entry in json.loads(path.read_bytes())["results"]]
        if path.exists()
        else None
    )


def last_complete_list(
    results: list[dict], task_id: str, n_required: int
) -> list[str] | None:
    rows = sorted(
        (row for row in results if row["task_id"] == task_id),
        key=lambda row: (row["received_at"], row["seq"]),
    )
    gaps = [
        i
        for i, (prev, curr) in enumerate(pairwise(rows), 1)
        if curr["received_at"] - prev["received_at"] > STATE_TTL
    ]
    complete = [
        rows[start:end]
        for start, end in pairwise([0, *gaps, len(rows)])
        if end - start >= max(n_required, 1)
    ]
    return [row["filename"] for row in complete[-1]] if complete else None


@pytest.fixture
def encoded(monkeypatch) -> list[int]:
    """Record the number of results each micro-batch encodes for manifests."""
    counts, write = [], manifests._write_sections
    monkeypatch.setattr(
        manifests,
        "_write_sections",
        lambda df, *args: counts.append(df.count()) or write(df, *args),
    )
    return counts


def test_state_size_and_encoding_stay_bounded_over_ten_ttl_periods(
    spark, tmp_path, out_dir, encoded, monkeypatch
):
    def cleanup_and_record_size(store: Store) -> None:
        cleanup(store)
        files = (
            file
            for table in (HELD, "open_lists")
            for file in Path(out_dir, table).rglob("*.parquet")
        )
        sizes.append(sum(file.stat().st_size for file in files))

    active_ids = [f"busy{n}" for n in range(100)]
    days = range(0, 33, 3)
    sizes = []
    cleanup = Store.free_own_superseded
    monkeypatch.setattr(Store, "free_own_superseded", cleanup_and_record_size)
    monkeypatch.delattr(WorkerBatch, "_restored")
    task_ids = {
        day: active_ids + [f"brief{day}-{n}" for n in range(50)] for day in days
    }
    batches = [
        [
            result(task_id, days=day, hours=hour)
            for hour in range(5)
            for task_id in task_ids[day]
        ]
        for day in days
    ]
    input_dir = write_tables(
        tmp_path / "in", scoring_tasks=[dict(task_id=task_id) for task_id in active_ids]
    )
    add_batches(input_dir, "inference_results", batches)
    report = tasks.run_result_worker(spark, input_dir, out_dir, ONE_FILE_PER_BATCH)
    assert_same_rows(report, run_sql(read_job_sql(tasks.run_result_worker), input_dir))
    sizes_per_period = sizes[-10:]
    assert encoded[1:] == [500] * len(days) and max(sizes_per_period) < 1.1 * min(
        sizes_per_period
    )
    assert read_manifest_filenames(out_dir, "busy7") == last_complete_list(
        sum(batches, []), "busy7", 2
    )
    assert Store(spark, out_dir).unused_folders() == []


def test_only_unexpired_state_is_retained_on_disk(spark, tmp_path, out_dir):
    batches = [
        [
            result("idle"),
            result("renewed"),
            result("edge", hours=2),
            result("done"),
            result("done"),
        ],
        [result("renewed", hours=72)],
        [result(None, hours=74)],
    ]
    input_dir = write_tables(
        tmp_path / "in", scoring_tasks=[dict(task_id="done"), dict(task_id="idle")]
    )
    add_batches(input_dir, "inference_results", batches)
    report = (
        tasks.run_result_worker(spark, input_dir, out_dir, ONE_FILE_PER_BATCH)
        .orderBy("state_date")
        .drop("state_date")
    )
    assert report.collect() == [(5, 1, 0, 0, 4, 5), (1, 0, 3, 1, 2, 3)]
    state_df = spark.read.option("recursiveFileLookup", True).parquet(
        f"{out_dir}/{HELD}"
    )
    assert sorted(row.task_id for row in state_df.collect()) == [
        "edge",
        "renewed",
        "renewed",
    ]
    store = Store(spark, out_dir)
    statuses = store.read("scoring_tasks").select("task_id", "status")
    assert dict(statuses.collect()) == dict(done="COMPLETED", idle="RUNNING")
    assert len(read_manifest_filenames(out_dir, "done")) == 2
    assert (
        store.read("quarantine/tracked_results").filter("reason = 'no_task_id'").count()
        == 1
    )


@pytest.mark.parametrize("disorder_hours", [30, 400])
def test_report_and_manifests_are_correct_after_out_of_order_input_and_crash(
    spark, tmp_path, out_dir, tuned, monkeypatch, disorder_hours
):
    def crash_once(folder, name, content):
        if name == "4.json" and not crashed:
            crashed.append(name)
            raise ConnectionError("made-up outage")
        original_create(folder, name, content)

    tuned({"spark.pixverdict.blockRows": 3, "spark.pixverdict.manifestReadBytes": 700})
    rng = random.Random(disorder_hours)
    crashed = []
    original_create = Folder.create
    required_counts = {f"t{n}": rng.choice([0, 2, 3, 6, 1000]) for n in range(60)} | {
        "hot": 40
    }
    task_ids = rng.choices([*required_counts, "unknown"], k=700) + ["hot"] * 300
    results = [result(task_id, hours=rng.randrange(0, 600, 6)) for task_id in task_ids]
    results.sort(
        key=lambda row: row["received_at"].timestamp()
        + 3600 * rng.uniform(0, disorder_hours)
    )
    task_rows = [
        dict(task_id=task_id, num_image=n) for task_id, n in required_counts.items()
    ]
    input_dir = write_tables(
        tmp_path / "in", scoring_tasks=task_rows, inference_results=results[:200]
    )
    add_batches(
        input_dir,
        "inference_results",
        [results[start : start + 200] for start in range(200, 1000, 200)],
    )
    monkeypatch.setattr(Folder, "create", crash_once)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        tasks.run_result_worker(spark, input_dir, out_dir, ONE_FILE_PER_BATCH)
    for job in (tasks.run_result_worker, tasks.track_tasks_stream):
        assert_same_rows(
            job(spark, input_dir, out_dir, ONE_FILE_PER_BATCH),
            run_sql(read_job_sql(job), input_dir),
        )
    expected = {
        task_id: last_complete_list(results, task_id, n)
        for task_id, n in required_counts.items()
    }
    assert {
        task_id: read_manifest_filenames(out_dir, task_id)
        for task_id in required_counts
    } == expected


def test_hot_key_manifest_is_encoded_incrementally(
    spark, tmp_path, out_dir, tuned, encoded, any_store
):
    tuned(
        {"spark.pixverdict.blockRows": 50, "spark.pixverdict.manifestReadBytes": 20_000}
    )
    first_batch = [result("hot", seconds=n) for n in range(1000)]
    later_batches = [[result("hot", seconds=999)], [result("hot", seconds=997.5)]]
    input_dir = write_tables(
        tmp_path / "in",
        scoring_tasks=[dict(task_id="hot")],
        inference_results=first_batch,
    )
    add_batches(input_dir, "inference_results", later_batches)
    tasks.track_tasks_stream(spark, input_dir, out_dir, ONE_FILE_PER_BATCH)
    assert encoded == [1000, 1, 4]
    assert read_manifest_filenames(out_dir, "hot") == last_complete_list(
        sum(later_batches, first_batch), "hot", 2
    )


def test_truncated_manifest_is_reported_and_rebuilt(spark, tmp_path, out_dir):
    results = [result("t", hours=n) for n in range(4)]
    input_dir = write_tables(
        tmp_path / "in",
        scoring_tasks=[dict(task_id="t")],
        inference_results=results[:2],
    )
    tasks.track_tasks_stream(spark, input_dir, out_dir)
    # Simulate a truncated manifest.
    Path(out_dir, "scores/results/t/result.json").write_text("{")
    add_batches(input_dir, "inference_results", [results[2:3], results[3:]])
    tasks.track_tasks_stream(spark, input_dir, out_dir, ONE_FILE_PER_BATCH)
    assert [
        row["task_id"]
        for row in collect_rows(
            Store(spark, out_dir).read("quarantine/unpublished_lists")
        )
    ] == ["t"]
    assert read_manifest_filenames(out_dir, "t") == last_complete_list(results, "t", 2)


def test_topic_source_counts_late_records_from_arrival_and_ignores_duplicates(
    spark, tmp_path, out_dir
):
    recent_row = result("t", days=20)
    late_row = result("t")
    input_dir = write_tables(tmp_path / "in", scoring_tasks=[dict(task_id="t")])
    for batch in ([recent_row], [late_row, recent_row]):
        add_rows(tmp_path / "topic", "inference_results", batch)
        config = Feed(
            source=stream_table(spark, str(tmp_path / "topic"), "inference_results", 1)
        )
        report = tasks.track_tasks_stream(spark, input_dir, out_dir, config)
    assert report.select("n_runs", "last_count", "status").collect() == [
        (1, 2, "COMPLETED")
    ]
    assert read_manifest_filenames(out_dir, "t") == [
        recent_row["filename"],
        late_row["filename"],
    ]
