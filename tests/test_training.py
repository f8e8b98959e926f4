import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixverdict.models.base import unpack_arrays
from pixverdict.models.descent import ResumableTrainingRun
from pixverdict.models.linear import LinearTrainer
from pixverdict.operators import fitting, head
from pixverdict.operators.scoring import score_content
from pixverdict.plans import training
from pixverdict.sources.files import Bucket
from pixverdict.sources.model_store import read_weights, load_stored_model
from pixverdict.sources.objects import write_objects
from pixverdict.sources.scratch import scratch_tables
from pixverdict.sources.store import Store
from pixverdict.sources.tables import read_table
from pixverdict.streaming.workers import train_request_stream
from tests import brute
from tests.builders import prepared_objects, read_rows, write_tables
from tests.compare import assert_same_rows, collect_by_key, collect_rows

JOB = "training_job_id"
STATUS = dict(
    trained="COMPLETED",
    bad_architecture="FAILED",
    bad_settings="FAILED",
    bad_image="FAILED",
)


def expected_outcome(input_dir: str, settings: dict, images: list) -> str:
    catalog = read_rows(input_dir, "model_catalog")
    usable_models = [
        m for m in catalog if m["has_config"] and m["has_model"] and m["supported"]
    ]
    if not images:
        return "no_images"
    if not any(
        m["architecture"] == m["config_name"] == settings["architecture"]
        for m in usable_models
    ):
        return "bad_architecture"
    if settings["batch_size"] < 1 or settings["lr"] < 0:
        return "bad_settings"
    return "bad_image" if any(image is None for image in images) else "trained"


def assert_learns(runs: list[tuple[dict, dict]], has_long_runs: bool = True) -> None:
    """Assert that runs have metrics if and only if they trained, and check the mean accuracy of long runs."""
    accuracies = []
    for row, job in runs:
        has_metrics = row["outcome"] == "trained" and job["epochs"] > 0
        assert (row["loss"] is not None) == (row["accuracy"] is not None) == has_metrics
        if has_metrics and 0.001 <= job["lr"] <= 0.01 and job["epochs"] >= 3:
            n_samples = row["n_real"] + row["n_fake"]
            if (
                n_samples >= 60
                and -(-n_samples // job["batch_size"]) * job["epochs"] >= 40
            ):
                accuracies.append(row["accuracy"])
    assert bool(accuracies) == has_long_runs
    assert not accuracies or np.mean(accuracies) >= 0.8


def test_requested_jobs_are_trained_or_rejected(spark, any_dir, data_dir, out_dir):
    jobs = {job[JOB]: job for job in read_rows(any_dir, "training_jobs")}
    requested_ids = [
        call[JOB]
        for call in read_rows(any_dir, "api_calls")
        if call["route"] == "start_training"
    ]
    pixels = brute.stored_pixels(any_dir)
    prepared = brute.prepared(any_dir)
    report = collect_by_key(training.train_prepared_jobs(spark, any_dir, out_dir), JOB)
    store = Store(spark, out_dir)
    merged = collect_by_key(store.read("training_jobs"), JOB)
    assert set(report) == set(requested_ids) & set(jobs)
    assert store.read("quarantine/training_calls").count() == sum(
        job_id not in jobs for job_id in requested_ids
    )
    for job_id, row in report.items():
        job, labels = jobs[job_id], [label for _, label in prepared[job_id]]
        outcome = expected_outcome(
            any_dir, job, [pixels[key] for key, _ in prepared[job_id]]
        )
        status = STATUS.get(outcome, job["status"])
        assert list(row.values())[1:5] == [
            outcome,
            status,
            labels.count(0),
            labels.count(1),
        ]
        assert (merged[job_id] == job) == (outcome == "no_images")
        if row["loss"] is not None:
            assert merged[job_id]["metrics"] == dict(
                loss=row["loss"], accuracy=row["accuracy"], epochs=job["epochs"]
            )
            assert Bucket.at(spark, out_dir).has(merged[job_id]["result_url"])
    assert_learns(
        [(row, jobs[job_id]) for job_id, row in report.items()], any_dir == data_dir
    )
    epochs = {
        (job_id, epoch)
        for job_id, row in report.items()
        if row["loss"]
        for epoch in range(jobs[job_id]["epochs"])
    }
    assert set(collect_by_key(store.read("epoch_reports"), JOB, "epoch")) == epochs


def test_each_train_request_is_trained_or_rejected(spark, any_dir, data_dir):
    pixels = brute.stored_pixels(any_dir)
    requests = {
        n: request
        for n, request in brute.read_requests(any_dir, "train-topic").items()
        if JOB in request
    }
    report = collect_by_key(train_request_stream(spark, any_dir), "msg_id")
    assert set(report) == set(requests)
    for msg_id, request in requests.items():
        key_lists = [request.get(field) for field in ("real_keys", "fake_keys")]
        key_lists = [
            keys if all(isinstance(key, str | None) for key in keys or ()) else None
            for keys in key_lists
        ]
        outcome = "bad_request"
        if len(request) == 8 and None not in key_lists:
            outcome = expected_outcome(
                any_dir,
                request,
                [pixels.get(key) for keys in key_lists for key in keys],
            )
        key_counts = [None if keys is None else len(keys) for keys in key_lists]
        assert list(report[msg_id].values())[1:5] == [
            request[JOB],
            outcome,
            *key_counts,
        ]
    assert_learns(
        [(report[msg_id], request) for msg_id, request in requests.items()],
        any_dir == data_dir,
    )


def test_archives_to_models_trains_jobs_and_is_idempotent(spark, data_dir, out_dir):
    reference = brute.Preparation(data_dir)
    report = collect_by_key(training.archives_to_models(spark, data_dir, out_dir), JOB)
    assert set(report) == {job_id for job_id, _, _ in reference.orders()}
    for request in reference.orders():
        expected = [reference.summary(*request)["outcome"], "FAILED", 0, 0]
        if expected[0] == "passed":
            labels = [
                label
                for label, _ in set(reference.kept(*request))
                if label in ("real", "fake")
            ]
            outcome = expected_outcome(data_dir, reference.jobs[request[0]], labels)
            expected = [
                outcome,
                STATUS.get(outcome, "RUNNING"),
                labels.count("real"),
                labels.count("fake"),
            ]
        assert list(report[request[0]].values())[1:5] == expected
    assert_learns([(row, reference.jobs[job_id]) for job_id, row in report.items()])

    def snapshot_outputs() -> tuple:
        model_mtimes = {
            path: path.stat().st_mtime_ns
            for path in Path(out_dir, "models").rglob("*.npz")
        }
        return model_mtimes, Store(spark, out_dir).read("prepared_images").count()

    before = snapshot_outputs()
    assert (
        collect_by_key(training.archives_to_models(spark, data_dir, out_dir), JOB)
        == report
    )
    assert snapshot_outputs() == before


def test_training_in_listed_order_matches_single_machine_loss_curve(spark, any_dir):
    features = brute.stored_features(any_dir)
    prepared = brute.prepared(any_dir)
    expected = {}
    for job in read_rows(any_dir, "training_jobs"):
        inputs, batch_size = [features[key] for key, _ in prepared[job[JOB]]], job[
            "batch_size"
        ]
        if (
            inputs
            and all(x is not None for x in inputs)
            and batch_size >= 1
            and job["lr"] >= 0
        ):
            labels = np.array([label for _, label in prepared[job[JOB]]])
            for epoch, loss in enumerate(
                brute.train_with_adam(
                    np.array(inputs), labels, 2, job["epochs"], batch_size, job["lr"]
                )[1]
            ):
                expected[job[JOB], epoch] = [
                    len(inputs),
                    -(-len(inputs) // batch_size),
                    pytest.approx(loss, 0.01, 0.01),
                ]
    report = collect_by_key(
        training.train_in_listed_order(spark, any_dir), JOB, "epoch"
    )
    assert {key: list(row.values())[2:] for key, row in report.items()} == expected


@pytest.fixture(scope="module")
def three_jobs(spark, tmp_path_factory) -> str:
    image_counts = dict(large=40, wide=20, small=6)
    return write_tables(
        tmp_path_factory.mktemp("jobs"),
        training_jobs=[
            {JOB: "large", "batch_size": 7},
            {JOB: "wide", "batch_size": 64, "epochs": 1},
            {JOB: "small"},
        ],
        api_calls=[{"route": "start_training", JOB: job_id} for job_id in image_counts],
        image_objects=[
            row
            for job_id, n in image_counts.items()
            for row in prepared_objects(job_id, n, seed=n * 10)
        ],
        model_catalog=[dict(architecture="net")],
    )


def test_sequential_training_across_shards_matches_single_shard(spark, three_jobs):
    sharded_df = training.train_in_listed_order(
        spark, three_jobs, trainer=LinearTrainer(shard_rows=16)
    )
    assert_same_rows(sharded_df, training.train_in_listed_order(spark, three_jobs))


def saved_weights(out_dir) -> dict[str, np.ndarray]:
    model_paths = Path(out_dir, "models").rglob("*.npz")
    return {
        str(path.relative_to(out_dir)): unpack_arrays(path.read_bytes())["weight"]
        for path in model_paths
    }


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (training.train_prepared_jobs, {}),
        (training.train_one_large_classifier, dict(epochs=2, workers=3)),
    ],
    ids=["batches larger than a shard", "several workers"],
)
def test_weights_are_independent_of_shard_size(
    spark, three_jobs, tmp_path, job, options
):
    shard_sizes = (16, 4096)
    reports = [
        job(spark, three_jobs, str(tmp_path / str(n)), LinearTrainer(n), **options)
        for n in shard_sizes
    ]
    assert_same_rows(*reports)
    actual, expected = (saved_weights(tmp_path / str(n)) for n in shard_sizes)
    assert expected and actual == {
        path: pytest.approx(weights, abs=1e-9) for path, weights in expected.items()
    }


def test_training_from_image_files_matches_training_from_table(
    spark, three_jobs, tmp_path
):
    write_objects(
        read_table(spark, three_jobs, "image_objects"),
        Bucket.at(spark, tmp_path / "tree"),
    )
    from_files_df = training.train_prepared_jobs(
        spark, three_jobs, objects_dir=str(tmp_path / "tree")
    )
    assert_same_rows(from_files_df, training.train_prepared_jobs(spark, three_jobs))


def fail_once_at_epoch(monkeypatch, failing_epoch: int) -> list[int]:
    """Patch DistributedFitter to fail once at the given epoch, and return a list that records each epoch started."""
    started_epochs = []
    original = fitting.DistributedFitter._epoch

    def run_flaky_epoch(self, epoch, *args):
        started_epochs.append(epoch)
        if epoch == failing_epoch and started_epochs.count(failing_epoch) == 1:
            raise ConnectionError("made-up outage")
        return original(self, epoch, *args)

    monkeypatch.setattr(fitting.DistributedFitter, "_epoch", run_flaky_epoch)
    return started_epochs


def test_resumed_distributed_run_matches_uninterrupted_run(
    spark, three_jobs, tmp_path, monkeypatch, tuned
):
    def train(run_name: str) -> tuple:
        run_dir = tmp_path / run_name
        trainer = LinearTrainer(shard_rows=14)
        report = training.train_one_large_classifier(
            spark, three_jobs, str(run_dir), trainer, epochs=3
        )
        return (
            collect_rows(report),
            unpack_arrays((run_dir / "models/all-jobs/model.npz").read_bytes())[
                "weight"
            ].tolist(),
        )

    monkeypatch.setattr(fitting, "MAX_FAN_IN", 2)
    baseline = train("unbroken")
    assert [row["n_samples"] for row in baseline[0]] == [66] * 3
    assert [path.name for path in tmp_path.glob("unbroken/_progress/*/states/*")] == [
        "3"
    ]
    started_epochs = fail_once_at_epoch(monkeypatch, 2)
    tuned({"spark.sql.shuffle.partitions": 3})
    with pytest.raises(ConnectionError):
        train("stopped")
    assert train("stopped") == baseline
    assert started_epochs == [0, 1, 2, 2]


def test_spark_job_count_is_independent_of_shard_count(spark, three_jobs):
    job_counts, sc = [], spark.sparkContext
    for shard_rows in (30, 3):
        sc.setJobGroup(f"shards of {shard_rows}", "")
        training.train_one_large_classifier(
            spark, three_jobs, None, LinearTrainer(shard_rows), epochs=2, workers=1
        )
        job_counts.append(
            len(sc.statusTracker().getJobIdsForGroup(f"shards of {shard_rows}"))
        )
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_counts[1] == pytest.approx(job_counts[0], abs=2)


def test_crashed_worker_resumes_after_last_completed_shard(
    spark, three_jobs, tmp_path, tuned
):
    class CrashingTrainer(LinearTrainer):
        def forward(self, weights, inputs):
            with (tmp_path / "seen").open("ab", buffering=0) as counter_file:
                counter_file.write(bytes(len(inputs)))
                if counter_file.tell() - len(inputs) < 100 <= counter_file.tell():
                    os._exit(1)
            return super().forward(weights, inputs)

    tuned({"spark.pixverdict.trainSaveSeconds": 0})
    for run_name, trainer in dict(
        killed=CrashingTrainer(6), unbroken=LinearTrainer(6)
    ).items():
        training.train_one_large_classifier(
            spark, three_jobs, str(tmp_path / run_name), trainer, epochs=2, workers=1
        )
    (resumed,), (baseline,) = (
        saved_weights(tmp_path / run_name).values()
        for run_name in ("killed", "unbroken")
    )
    assert (
        np.array_equal(resumed, baseline)
        and 2 * 66 < (tmp_path / "seen").stat().st_size <= 2 * 66 + 6
    )


def test_restart_does_not_retrain_completed_jobs(
    spark, three_jobs, out_dir, monkeypatch
):
    def read_statuses() -> dict:
        return {
            job_id: row["status"]
            for job_id, row in collect_by_key(
                Store(spark, out_dir).read("training_jobs"), JOB
            ).items()
        }

    fail_once_at_epoch(monkeypatch, 1)
    trainer = LinearTrainer(shard_rows=25)
    with pytest.raises(ConnectionError):
        training.train_prepared_jobs(spark, three_jobs, out_dir, trainer)
    assert read_statuses() == dict(
        large="TRAINING", wide="COMPLETED", small="COMPLETED"
    )
    model_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(out_dir, "models").rglob("*.npz")
    }
    training.train_prepared_jobs(spark, three_jobs, out_dir, trainer)
    assert set(read_statuses().values()) == {"COMPLETED"}
    assert len(model_mtimes) == 2 and all(
        path.stat().st_mtime_ns == mtime for path, mtime in model_mtimes.items()
    )
    assert (
        len(collect_by_key(Store(spark, out_dir).read("epoch_reports"), JOB, "epoch"))
        == 5
    )


@pytest.mark.parametrize("shard_rows", [25, 100])
def test_custom_trainer_error_fails_only_affected_job(spark, three_jobs, shard_rows):
    class FailingTrainer(LinearTrainer):
        def forward(self, weights, inputs):
            if len(inputs) == 7:
                raise ValueError("no batches of seven")
            return super().forward(weights, inputs)

    report = collect_by_key(
        training.train_prepared_jobs(
            spark, three_jobs, trainer=FailingTrainer(shard_rows)
        ),
        JOB,
    )
    statuses = {job_id: row["status"] for job_id, row in report.items()}
    assert statuses == dict(large="FAILED", wide="COMPLETED", small="COMPLETED")


@pytest.mark.parametrize("workers", [1, 8])
def test_large_classifier_learns_with_one_or_many_workers(spark, data_dir, workers):
    features = brute.stored_features(data_dir)
    n_samples = sum(
        features[key] is not None
        for samples in brute.prepared(data_dir).values()
        for key, _ in samples
    )
    report = collect_by_key(
        training.train_one_large_classifier(spark, data_dir, workers=workers), "epoch"
    )
    assert {epoch: row["n_samples"] for epoch, row in report.items()} == dict.fromkeys(
        range(5), n_samples
    )
    assert report[4]["loss"] < report[0]["loss"] and report[4]["accuracy"] >= 0.8


def test_empty_input_reports_zero_metrics_for_every_epoch(spark, empty_dir):
    expected = [
        dict(epoch=epoch, n_samples=0, loss=0.0, accuracy=0.0) for epoch in range(5)
    ]
    assert_same_rows(training.train_one_large_classifier(spark, empty_dir), expected)


def test_saved_weights_reproduce_every_score(spark, data_dir, out_dir):
    features = {
        key: x for key, x in brute.stored_features(data_dir).items() if x is not None
    }
    labels = {
        key: ("real", "fake")[label]
        for samples in brute.prepared(data_dir).values()
        for key, label in samples
    }
    report = collect_by_key(
        training.train_save_and_score(spark, data_dir, out_dir), "object_key"
    )
    model_keys_df = spark.range(1).select(
        F.lit("models/all-jobs/model.npz").alias("object_key")
    )
    params = collect_by_key(
        read_weights(model_keys_df, Bucket.at(spark, out_dir)), "name"
    )
    weight, bias = (
        np.reshape(params[name]["values"], params[name]["shape"])
        for name in ("weight", "bias")
    )
    assert set(report) == set(features)
    for key, row in report.items():
        assert row["p_fake"] == pytest.approx(
            brute.softmax(weight @ features[key] + bias)[1], abs=1e-3
        )
        assert (row["true_label"], row["label"]) == (
            labels.get(key),
            "FAKE" if row["p_fake"] > 0.5 else "REAL",
        )
    assert (
        np.mean(
            [
                row["label"].lower() == row["true_label"]
                for row in report.values()
                if row["true_label"]
            ]
        )
        >= 0.85
    )


def test_build_train_requests_writes_one_row_per_job_and_ordered_keys(
    spark, three_jobs, out_dir, tuned
):
    tuned({"spark.pixverdict.blockRows": 4})
    training.build_train_requests(spark, three_jobs, out_dir)
    store = Store(spark, out_dir)
    counts = {
        job_id: (row["n_real"], row["n_fake"])
        for job_id, row in collect_by_key(store.read("train_requests"), JOB).items()
    }
    assert counts == dict(large=(20, 20), wide=(10, 10), small=(3, 3))
    keys_df = (
        store.read("train_request_keys")
        .filter(F.col(JOB) == "large")
        .select("position", "object_key")
    )
    assert sorted(keys_df.collect()) == list(
        enumerate(key for key, _ in brute.prepared(three_jobs)["large"])
    )


def test_classifier_head_matches_full_batch_adam(spark, data_dir):
    rows = read_rows(data_dir, "embeddings")
    inputs = np.array([row["embedding"] for row in rows])
    labels = np.array([row["label"] for row in rows])
    expected_weights, _ = brute.train_with_adam(
        inputs, labels, 10, 20, len(rows), 0.001
    )
    report = collect_by_key(
        training.fit_classifier_head(spark, data_dir), "class_index", "feature_index"
    )
    # A class with exactly a tenth of the samples starts with a bias gradient of pure rounding error, about 1e-16,
    # which Adam multiplies by lr / epsilon.
    fitted_weights = {key: row["weight"] for key, row in report.items()}
    assert fitted_weights == pytest.approx(
        dict(np.ndenumerate(expected_weights)), abs=1e-11
    )


def test_classifier_head_ignores_invalid_samples(spark, tmp_path):
    samples = [
        (None, 0),
        ([1.0], 0),
        ([1.0, None], 0),
        ([1.0, float("nan")], 0),
        ([1.0, 1.0], None),
        ([1.0, 1.0], 2),
    ]
    input_dir = write_tables(
        tmp_path,
        embeddings=[dict(embedding=vector, label=label) for vector, label in samples],
    )
    assert [
        row["weight"]
        for row in collect_rows(
            training.fit_classifier_head(spark, input_dir, None, 2, 2)
        )
    ] == [0.0] * 6


def test_classifier_head_is_bitwise_identical_after_repartition_and_resume(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(head, "MAX_FAN_IN", 3)
    samples_df = read_table(spark, data_dir, "embeddings").toDF(
        "sample_id", "features", "label"
    )

    def fit(df, n_updates: int, run_name: str) -> np.ndarray:
        with scratch_tables(spark) as scratch:
            return head.fit_head(
                df,
                64,
                10,
                n_updates,
                0.001,
                scratch,
                str(tmp_path / run_name),
                block_rows=70,
            )

    fit(samples_df.repartition(7), 2, "stopped")
    assert np.array_equal(
        fit(samples_df.orderBy(F.desc("label")), 3, "stopped"),
        fit(samples_df, 3, "unbroken"),
    )


def test_run_resumed_from_mid_batch_checkpoint_matches_reference():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(10, 192))
    labels = rng.integers(0, 2, 10)
    initial_run = ResumableTrainingRun(LinearTrainer(), 2, 4, 0.01)
    initial_run.feed(inputs[:5], labels[:5])
    resumed_run = ResumableTrainingRun(
        LinearTrainer(), 2, 4, 0.01, saved=initial_run.save()
    )
    resumed_run.feed(inputs[5:], labels[5:])
    resumed_run.end_epoch()
    expected_weights, (expected_loss,) = brute.train_with_adam(
        inputs, labels, 2, 1, 4, 0.01
    )
    assert resumed_run.weights["weight"] == pytest.approx(expected_weights[:, :-1])
    assert resumed_run.reports()[0][:4] == (0, 10, 3, pytest.approx(expected_loss))


def test_saved_model_classifies_held_out_images(spark, tmp_path, out_dir):
    input_dir = write_tables(
        tmp_path / "in",
        training_jobs=[{JOB: "j", "epochs": 5, "batch_size": 8, "lr": 0.003}],
        api_calls=[{"route": "start_training", JOB: "j"}],
        image_objects=prepared_objects("j", 160)
        + prepared_objects("held-out", 60, seed=1000),
        model_catalog=[dict(architecture="net")],
    )
    training.train_prepared_jobs(spark, input_dir, out_dir)
    held_out_df = read_table(spark, input_dir, "image_objects").filter(
        F.col("object_key").contains("held-out")
    )
    model_url = Store(spark, out_dir).read("training_jobs").first().result_url
    model = load_stored_model(Bucket.at(spark, out_dir), model_url, LinearTrainer())
    scored_rows = collect_rows(
        score_content(held_out_df, {"own": model}, F.lit(["own"]))
    )
    assert (
        np.mean(
            [
                f"/{row['result']['label'].lower()}/" in row["object_key"]
                for row in scored_rows
            ]
        )
        >= 0.9
    )
