import json
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixverdict.models.base import Model, pack_arrays
from pixverdict.models.linear import LINEAR
from pixverdict.plans import scoring
from pixverdict.sources.files import Bucket
from pixverdict.sources.model_store import (
    make_onnx_loader,
    load_served_models,
    load_stored_models,
)
from pixverdict.sources.store import Store
from pixverdict.sources.tables import read_table
from pixverdict.sources.topics import PUBLISHED, read_topic
from pixverdict.streaming.workers import score_request_stream
from tests import brute
from tests.builders import (
    add_rows,
    message,
    noise_pixels,
    onnx_channel_means,
    png,
    read_rows,
    write_tables,
)
from tests.compare import assert_same_rows, collect_by_key, collect_rows

TOLERANCE = 0.002


def is_fake(logits) -> bool:
    return int(np.argmax(logits)) == 1


def test_stored_inputs_are_scored_with_their_task_model(spark, any_dir):
    features = brute.stored_features(any_dir)
    models = brute.served(any_dir)
    model_by_task = {
        task["task_id"]: task["model_id"]
        for task in read_rows(any_dir, "scoring_tasks")
    }
    key_parts = {key: key.split("/") for key in features}
    task_by_key = {
        key: p[3]
        for key, p in key_parts.items()
        if len(p) > 5 and p[0:5:2] == ["tenants", "tasks", "input"]
    }
    report = collect_by_key(scoring.score_stored_inputs(spark, any_dir), "object_key")
    assert set(report) == {
        key for key, task in task_by_key.items() if model_by_task.get(task) in models
    }
    for key, row in report.items():
        assert (row["task_id"], row["model_name"]) == (
            task_by_key[key],
            model_by_task[task_by_key[key]],
        )
        if features[key] is None:
            assert list(row.values())[3:] == ["FAILED", None, None, None]
        else:
            assert row["logits"] == pytest.approx(
                models[row["model_name"]](features[key]).tolist(), abs=TOLERANCE
            )
            assert row["probabilities"] == pytest.approx(
                brute.softmax(np.array(row["logits"])).tolist()
            )
            assert (row["status"], row["label"]) == (
                "SUCCESS",
                "FAKE" if is_fake(row["logits"]) else "REAL",
            )


def test_every_model_is_evaluated_on_every_job(spark, any_dir):
    features = brute.stored_features(any_dir)
    report = collect_by_key(
        scoring.evaluate_served_models(spark, any_dir), "training_job_id", "model_name"
    )
    for job, samples in brute.prepared(any_dir).items():
        valid_samples = [
            (features[key], label)
            for key, label in samples
            if features[key] is not None
        ]
        for name, model in brute.served(any_dir).items() if valid_samples else ():
            row = report.pop((job, name))
            labels = [label for _, label in valid_samples]
            flagged = [label for x, label in valid_samples if is_fake(model(x))]
            assert list(row.values())[2:6] == [
                labels.count(0),
                labels.count(1),
                flagged.count(1),
                flagged.count(0),
            ]
            losses = [
                -np.log(brute.softmax(model(x))[label]) for x, label in valid_samples
            ]
            assert row["loss"] == pytest.approx(np.mean(losses), abs=TOLERANCE)
    assert not report


def test_each_request_on_a_served_topic_produces_one_record(spark, any_dir, out_dir):
    features = brute.stored_features(any_dir)
    models = brute.served(any_dir)
    requests = brute.read_requests(any_dir, "input-topic-")
    served = {
        n: request
        for n, request in requests.items()
        if request["topic"].removeprefix("input-topic-") in models
    }
    report = collect_by_key(score_request_stream(spark, any_dir, out_dir), "msg_id")
    store = Store(spark, out_dir)
    published = collect_by_key(read_topic(store, "inference-result-topic"), "msg_id")
    assert (
        set(report)
        == set(published)
        == {n for n, request in served.items() if "input_key" in request}
    )
    assert set(
        collect_by_key(store.read("quarantine/inference_requests"), "msg_id")
    ) == set(served) - set(report)
    for msg_id, row in report.items():
        request, record = served[msg_id], json.loads(published[msg_id]["msg_value"])
        key = request["input_key"]
        error_stage = (
            "fetch"
            if key not in features
            else "decode" if features[key] is None else None
        )
        assert (row["task_id"], row["num_image"]) == (
            request.get("task_id"),
            request.get("num_image"),
        )
        assert (row["filename"], row["error_stage"]) == (brute.base(key), error_stage)
        assert (
            row["status"]
            == record["status"]
            == ("FAILED" if error_stage else "SUCCESS")
        )
        assert (
            bool(record["error_msg"]) == (record["result"] is None) == bool(error_stage)
        )
        if not error_stage:
            logits = models[row["model_name"]](features[key])
            assert record["result"]["logits"] == pytest.approx(
                logits.tolist(), abs=TOLERANCE
            )
            assert list(row.values())[-3:] == pytest.approx(
                [*logits[:2], brute.softmax(logits)[1]], abs=TOLERANCE
            )


def test_scoring_uploads_writes_manifests_and_is_idempotent(spark, any_dir, out_dir):
    features = brute.stored_features(any_dir)
    models = brute.served(any_dir)
    tasks = {task["task_id"]: task for task in read_rows(any_dir, "scoring_tasks")}
    uploads = defaultdict(list)
    for call in sorted(
        read_rows(any_dir, "api_calls"), key=lambda call: call["call_id"]
    ):
        if (
            call["route"] == "upload_complete"
            and call["object_key"] is not None
            and call["task_id"] in tasks
        ):
            uploads[call["task_id"]].append(call["object_key"])
    expected = []
    for task_id, keys in uploads.items():
        task, model = tasks[task_id], models.get(tasks[task_id]["model_id"])
        inputs = [features.get(key) for key in keys if model]
        status = (
            "QUEUED"
            if not inputs
            else "COMPLETED" if len(inputs) >= task["num_image"] else "RUNNING"
        )
        url = (
            f"scores/results/{task_id}/result.json"
            if status == "COMPLETED"
            else task["result_url"]
        )
        predictions = [is_fake(model(x)) for x in inputs if x is not None]
        counts = (
            len(keys),
            len(inputs),
            len(inputs) - len(predictions),
            sum(predictions),
        )
        expected.append((task_id, task["tenant_id"], *counts, status, url))
    for _ in range(2):
        report = scoring.score_uploads_to_manifests(spark, any_dir, out_dir)
        assert_same_rows(report, [dict(zip(report.columns, row)) for row in expected])
    store = Store(spark, out_dir)
    assert store.read(PUBLISHED).count() == sum(map(len, uploads.values()))
    merged = collect_by_key(store.read("scoring_tasks"), "task_id")
    for task_id, *_, status, url in expected:
        assert merged.pop(task_id) == tasks[task_id] | dict(
            status=status, result_url=url
        )
        if status == "COMPLETED":
            manifest = json.loads((Path(out_dir) / url).read_bytes())
            assert [entry["filename"] for entry in manifest["results"]] == list(
                map(brute.base, uploads[task_id])
            )
    assert all(row == tasks[task_id] for task_id, row in merged.items())


def test_task_completes_across_multiple_runs(spark, tmp_path, out_dir):
    catalog = [dict(architecture="net", weights=[0.0] * 384, bias=[0.0, 1.0])]
    input_dir = write_tables(
        tmp_path / "in", scoring_tasks=[dict(task_id="t")], model_catalog=catalog
    )
    objects_dir = tmp_path / "objects"
    objects_dir.mkdir()
    (objects_dir / "_a.png").write_bytes(png(noise_pixels(3, 3)))
    progress = []
    for call_id, key in enumerate(["_a.png", "../in"]):
        add_rows(
            input_dir,
            "api_calls",
            [
                dict(
                    call_id=call_id,
                    route="upload_complete",
                    task_id="t",
                    object_key=key,
                )
            ],
        )
        (row,) = collect_rows(
            scoring.score_uploads_to_manifests(
                spark, input_dir, out_dir, objects_dir=str(objects_dir)
            )
        )
        progress.append(
            (row["n_results"], row["n_failed"], row["n_fake"], row["status"])
        )
    assert progress == [(1, 0, 1, "RUNNING"), (2, 1, 1, "COMPLETED")]


def test_only_models_with_complete_finite_weights_are_served(spark, tmp_path):
    valid_weights = [0.0] * 384
    cases = dict(
        sound=(valid_weights, [0, 0]),
        one_class=(valid_weights[:192], [0]),
        short=(valid_weights[1:], [0, 0]),
        gap=([None, *valid_weights[1:]], [0, 0]),
        infinite=(valid_weights, [0, float("inf")]),
        absent=(None, None),
    )
    rows = [
        dict(architecture=name, weights=weights, bias=bias)
        for name, (weights, bias) in cases.items()
    ]
    catalog = read_table(
        spark, write_tables(tmp_path, model_catalog=rows), "model_catalog"
    )
    assert list(load_served_models(catalog)) == ["sound"]


def test_oversized_catalog_is_served_from_files(spark, odd_dir, monkeypatch):
    expected = collect_rows(scoring.score_stored_inputs(spark, odd_dir))
    monkeypatch.setattr("pixverdict.sources.model_store.MAX_SERVED_MODELS", 0)
    assert_same_rows(scoring.score_stored_inputs(spark, odd_dir), expected)


@pytest.fixture
def plain_colours(spark, tmp_path) -> str:
    colours = dict(red=(255, 0, 0), green=(0, 255, 0), blue=(0, 0, 255))
    keys = {name: f"tenants/acme/tasks/t/input/{name}" for name in colours}
    return write_tables(
        tmp_path / "in",
        scoring_tasks=[dict(task_id="t")],
        image_objects=[
            dict(object_key=keys[name], content=png([[rgb] * 4] * 4))
            for name, rgb in colours.items()
        ],
        topic_messages=[
            message(f"input-topic-{model}", len(model), input_key=keys["red"])
            for model in ("net", "x")
        ],
    )


def by_colour(report) -> dict:
    return {
        brute.base(key): row
        for key, row in collect_by_key(report, "object_key").items()
    }


def test_custom_model_applies_pre_and_postprocessing_and_isolates_image_failures(
    spark, plain_colours
):
    def predict(batch):
        if batch[:, 2].any():
            raise RuntimeError("out of memory")
        return batch[:, :2]

    def label_as_fake(logits):
        return F.struct(
            F.lit("FAKE").alias("label"),
            logits.alias("logits"),
            logits.alias("probabilities"),
        )

    model = Model(
        lambda: predict,
        preprocess=lambda pixels: pixels[0, 0] / 255,
        postprocess=label_as_fake,
    )
    report = by_colour(
        scoring.score_stored_inputs(spark, plain_colours, {"net": model}).coalesce(1)
    )
    assert (
        report["red"]["label"],
        report["red"]["logits"],
        report["green"]["logits"],
    ) == ("FAKE", [1, 0], [0, 1])
    assert report["blue"]["status"] == "FAILED"


def test_onnx_model_can_be_served(spark, tmp_path, plain_colours):
    (tmp_path / "means.onnx").write_bytes(onnx_channel_means())
    models = {"net": Model(make_onnx_loader(spark, tmp_path / "means.onnx"))}
    report = by_colour(scoring.score_stored_inputs(spark, plain_colours, models))
    assert {name: row["label"] for name, row in report.items()} == dict(
        red="REAL", green="FAKE", blue="REAL"
    )
    assert report["green"]["logits"] == pytest.approx([-1, 1, -1])


def test_stored_model_is_loaded_by_topic_name(spark, tmp_path, plain_colours):
    (tmp_path / "models" / "net").mkdir(parents=True)
    weights = LINEAR.initial_weights(2) | {"bias": np.array([1.0, 3.0])}
    (tmp_path / "models" / "net" / "model.npz").write_bytes(pack_arrays(weights))
    models = load_stored_models(Bucket.at(spark, tmp_path / "models"), LINEAR)
    (row,) = collect_rows(score_request_stream(spark, plain_colours, models=models))
    assert (row["model_name"], row["logit_0"], row["logit_1"]) == ("net", 1, 3)
