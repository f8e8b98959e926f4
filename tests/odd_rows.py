"""Small synthetic test tables in which nearly every row is an edge case."""

import json

from tests.builders import (
    at,
    message,
    noise_pixels,
    png,
    prepared_objects,
    verdict,
    write_tables,
    build_zip,
)

NAN, INF = float("nan"), float("inf")
LONG_ID = "t" * 300
EDGE_CASE_TASK_IDS = ["", "..", "a/b", "a", "a/result.json", "~a", "tâche\n1", LONG_ID]


def _tasks() -> list[dict]:
    return [
        dict(task_id="t1", result_url="old"),
        dict(task_id="T1", num_image=0, tenant_id="Acme", created_at=None),
        dict(
            task_id="t1 ",
            num_image=-3,
            status="COMPLETED",
            model_id="Net",
            result_url="",
        ),
        dict(task_id="huge", num_image=2**31 - 1, updated_at=at(days=1)),
        dict(task_id="idle", num_image=0, meta='{"a": "\\n"}'),
        dict(task_id="timeless", created_at=None),
        *(
            dict(task_id=task_id, num_image=1, tenant_id="")
            for task_id in EDGE_CASE_TASK_IDS
        ),
    ]


def _results() -> list[dict]:
    fake_verdict = verdict("FAKE", (0.0, 1.0), (0.268941, 0.731059))
    model_failure = dict(status="FAILED", error_stage="model")
    rows = [
        dict(task_id="t1", result=fake_verdict, timestamp=at().timestamp() + 0.0005),
        dict(
            task_id="t1",
            result=fake_verdict,
            received_at=at(hours=72),
            timestamp=at(hours=71).timestamp(),
        ),
        dict(
            task_id="t1",
            filename=None,
            received_at=at(hours=144, microseconds=1),
            timestamp=NAN,
            **model_failure,
        ),
        dict(
            task_id="t1",
            filename="b.png",
            received_at=at(seconds=600),
            result=verdict(None),
            timestamp=-1.0,
        ),
        dict(
            task_id="T1",
            status=None,
            model_name=None,
            timestamp=1e11,
            received_at=at(days=20),
        ),
        dict(task_id="t1 ", error_msg="no\nROOM", model_name=None, **model_failure),
        dict(
            task_id=None,
            error_msg="cannot Allocate",
            model_name=None,
            received_at=at(minutes=29),
            **model_failure,
        ),
        dict(task_id="gone", error_msg="memory", status="FAILED", error_stage="fetch"),
        dict(
            task_id="huge",
            status="success",
            result=verdict("FAKE", (1.0, NAN), (NAN, NAN)),
        ),
        dict(
            task_id="huge",
            filename="c",
            result=verdict("FAKE", (1000.0, 1000.0), (0.5, 0.5)),
        ),
        dict(task_id="huge", filename="d", result=verdict("REAL", (), ())),
        dict(
            task_id="huge",
            filename="e",
            result=verdict("REAL", (0.0, None), (1.0, 0.0)),
        ),
        dict(task_id="huge", filename="f", result=verdict("REAL", (0.0,), (1.0, 0.0))),
        dict(
            task_id="huge",
            filename="g",
            result=verdict("REAL", (0.0, -INF), (1.0, 1.5)),
        ),
        dict(
            task_id="huge",
            filename="h",
            result=verdict(None, None, None),
            status="FAILED",
            error_msg="",
        ),
        *(
            dict(task_id=task_id, filename='"ü \\', result=verdict("REAL", (INF, NAN)))
            for task_id in EDGE_CASE_TASK_IDS
        ),
    ]
    return [
        dict(seq=(-1) ** index * index * 10**15, **row)
        for index, row in enumerate(rows)
    ]


def _jobs() -> list[dict]:
    null_metrics = dict(loss=None, accuracy=None, epochs=None)
    return [
        dict(
            training_job_id="j",
            zip_path="z/faces.zip",
            face_based=True,
            run_id="",
            error_msg="old",
        ),
        dict(
            training_job_id="J",
            zip_path="z/faces.zip",
            metrics=null_metrics,
            status="RUNNING",
            epochs=0,
        ),
        dict(
            training_job_id="k/cropped",
            tenant_id="a/b",
            zip_path="",
            metrics=dict(loss=1.0, accuracy=0.5, epochs=3),
        ),
        dict(
            training_job_id="",
            tenant_id="",
            zip_path="z/empty.zip",
            architecture="Net",
            face_based=True,
        ),
        dict(
            training_job_id="half",
            zip_path="z/half.zip",
            architecture="unnamed",
            lr=-0.5,
        ),
        *(
            dict(training_job_id=name, zip_path=f"z/{name}.zip")
            for name in ("crc", "junk", "nested", "list", "latin")
        ),
    ]


def _calls() -> list[dict]:
    job_params = dict(
        tenant_id="",
        architecture="x",
        epochs=0,
        batch_size=0,
        lr=1e-300,
        face_based=False,
    )
    return [
        dict(route="create_task", tenant_id="", model_id="", num_image=-1),
        dict(route="create_task", tenant_id="acme", model_id=None, num_image=1),
        dict(route="create_job", **job_params),
        dict(route="create_job", **job_params | dict(face_based=None)),
        dict(
            route="upload_complete",
            task_id="t1",
            object_key="tenants/x/tasks/t1/input/a.png",
        ),
        dict(route="upload_url", tenant_id="x", task_id="t1", filename="a.png"),
        dict(route="upload_url", tenant_id="x", task_id="t1", filename="..b.tar.gz"),
        dict(route="upload_url", tenant_id=None, task_id="t1", filename="a.png"),
        dict(
            route="upload_complete",
            task_id="t1",
            object_key="tenants/x/tasks/t1/input/..b.tar.gz",
        ),
        dict(route="upload_complete", task_id="t1 ", object_key="dir.d/.hidden"),
        dict(route="upload_complete", task_id="a/b", object_key=""),
        dict(route="upload_complete", task_id=None, object_key="empty."),
        dict(route="upload_complete", task_id="t1", object_key=None),
        dict(route="upload_complete", task_id="gone", object_key="empty."),
        *(
            dict(route="get_task", task_id=task_id)
            for task_id in ("t1", "T1", "gone", None, "")
        ),
        dict(route="get_task", task_id="t1", called_at=at(microseconds=-1)),
        dict(route="get_task", task_id="t1", called_at=at(hours=72)),
        dict(route="archive_complete", training_job_id="j", called_at=at(days=3)),
        dict(
            route="archive_url",
            training_job_id="j",
            tenant_id="other",
            called_at=at(days=2),
        ),
        dict(route="archive_url", training_job_id="", called_at=at(days=2)),
        *(
            dict(route=route, training_job_id=job_id)
            for route in ("archive_complete", "get_job", "job_status", "start_training")
            for job_id in ("j", "J", "", "k/cropped", "half", "gone", None, "j")
        ),
        dict(route="GET_TASK", task_id="t1"),
    ]


def _messages() -> list[dict]:
    request = dict(
        task_id="t1", input_key="tenants/x/tasks/t1/input/a.png", num_image=2
    )
    job_params = dict(
        training_job_id="j", architecture="net", epochs=1, batch_size=2, lr=1
    )
    malformed = [
        None,
        "",
        "null",
        "[{}]",
        '{"task_id": "t1"} x',
        "{'task_id': 't1'}",
        '{"task_id": "t1", "input_key": "a',
    ]
    rows = [
        message("input-topic-net", 1, **request),
        message("input-topic-net", 1, **request),
        message(
            "input-topic-net", 2, **request | dict(input_key="x/b.png", num_image="2")
        ),
        message("input-topic-Net ", 3, **request | dict(num_image=2**31))
        | dict(published_at=at(microseconds=1)),
        message("input-topic-", 4, **request | dict(task_id="t1 ", num_image=2.5)),
        message("input-topic-net", 5, **request | dict(task_id=7)),
        message(
            "input-topic-net", 6, **request | dict(input_key="lost/", num_image=True)
        ),
        message("Train-topic", 7, **job_params),
        message(
            "train-topic", 8, **job_params, real_keys=["a", None, "a"], fake_keys=["a"]
        ),
        message("train-topic", 9, **job_params, real_keys=[], fake_keys=[]),
        message("train-topic", 10, **job_params, real_keys=["a", 1], fake_keys=["b"]),
        message(
            "preprocess-topic",
            11,
            **job_params,
            zip_path="z/faces.zip",
            face_based="yes",
        ),
        message(
            "preprocess-topic",
            12,
            **job_params,
            zip_path="z/faces.zip",
            face_based=True,
        ),
        message(
            "preprocess-topic", 13, **job_params | dict(lr="1"), zip_path="z/faces.zip"
        ),
        message(
            "preprocess-topic",
            14,
            **job_params | dict(training_job_id="J"),
            zip_path="z/gone.zip",
        ),
        message("preprocess-topic", 15, **job_params | dict(training_job_id="gone")),
    ]
    return rows + [
        dict(msg_id=-n, topic="input-topic-net", msg_value=payload)
        for n, payload in enumerate(malformed)
    ]


def _updates() -> list[dict]:
    job_key = dict(entity="job", entity_id="k/cropped")
    rows = [
        dict(update_id=3, entity_id="t1", status="RUNNING", changed_at=at(days=-1)),
        dict(update_id=1, entity_id="t1", status="COMPLETED", result_url="new"),
        dict(update_id=2, entity_id="t1", status="COMPLETED", result_url=""),
        dict(update_id=4, entity_id="j", status="FAILED"),
        dict(update_id=5, status="FAILED", error_msg="first", **job_key),
        dict(
            update_id=6,
            status="COMPLETED",
            error_msg="ignored",
            metrics=dict(loss=None),
            **job_key,
        ),
        dict(
            update_id=7, status="FAILED", error_msg="", result_url="ignored", **job_key
        ),
        dict(update_id=8, entity="Job", entity_id="j", status="FAILED"),
    ]
    return rows + rows[:2]


def _objects() -> list[dict]:
    image = png(noise_pixels(5, 7))
    orphan_keys = [
        "",
        "tenants/x",
        "tenants//",
        "tenants/x/tasks/t1",
        "tenants//tasks//input/",
        "tenants/acme/tasks/gone/x",
    ]
    job_subpaths = [
        "tmp/a",
        "tmp",
        "cropped/real",
        "cropped/Real/a",
        "cropped//a",
        "cropped/ü \n/a/cropped/real/b",
    ]
    return [
        dict(object_key="tenants/x/tasks/t1/input/a.png", content=image),
        dict(object_key="tenants/acme/tasks/t1/input/cut/off.png", content=image[:-1]),
        dict(object_key="tenants/acme/training-jobs/J/tmp/a"),
        dict(object_key="tenants//training-jobs//cropped/fake/", content=image),
        dict(object_key="empty.", content=b""),
        dict(object_key="z/half.zip"),
        *(dict(object_key=key) for key in orphan_keys),
        *(
            dict(object_key=f"tenants/acme/training-jobs/j/{subpath}")
            for subpath in job_subpaths
        ),
        *prepared_objects("j", 5),
        *prepared_objects("J", 1),
        *prepared_objects("j", 2, tenant="other"),
        *prepared_objects("k/cropped", 3, tenant="a/b"),
        dict(object_key="tenants/a/b/training-jobs/k/cropped/cropped/fake/.broken"),
    ]


def _archives() -> list[dict]:
    small = png(noise_pixels(8, 8))
    large = png(noise_pixels(12, 20, 1))
    labels = '{"a.png": "fake", "a.png": "real", "b.jpg": 1, "c.jpeg": "fake", "D.JPG": "real", "\\u00e9.png": null, '
    labels += '"unused.png": "real", ".png": true, "labels.json": "real", "": ""}'
    face_members = [
        ("labels.json", "{}"),
        ("labels.json", labels),
        ("a.png", b"text"),
        ("z/a.png", large),
        ("d/", b""),
    ]
    face_members += [
        ("../b.jpg", small),
        ("c.jpeg", small),
        ("D.JPG", small),
        ("é.png", small),
    ]
    face_members += [(".png", small), ("x.png", b"")]
    valid_zip = build_zip(("labels.json", {"a.png": "real"}), ("a.png", b"0123456789"))
    contents = dict(
        faces=build_zip(*face_members),
        half=build_zip(
            ("labels.json", {"a.png": "real", "b.png": "fake"}),
            ("a.png", small),
            ("b.png", small[:40]),
        ),
        empty=build_zip(("labels.json", " {} ")),
        bare=build_zip(),
        crc=valid_zip.replace(b"0123456789", b"0123456780"),
        junk=b"",
        nested=build_zip(("d/labels.json", {"a.png": "real"}), ("d/a.png", small)),
        list=build_zip(("labels.json", '[{"a.png": "real"}]')),
        trailing=build_zip(("labels.json", '{"a.png": "real"}, {"b.png": "real"}')),
        latin=build_zip(
            (
                "labels.json",
                json.dumps({"é.png": "real"}, ensure_ascii=False).encode("latin-1"),
            )
        ),
    )
    return [
        dict(object_key=f"z/{name}.zip", content=content)
        for name, content in contents.items()
    ]


def _boxes() -> list[dict]:
    detections = [
        ("a.png", [(0, 0, 1, 1)]),
        ("a.png", [None, (0, 0, NAN, 9), (-1.5, 1.9, 1e30, 5.9), (0, 0, None, 1)]),
        ("b.jpg", [(0, 0, 2, 3), (5, 5, 8, 7)]),
        ("c.jpeg", [(9, 9, 20, 20), (0, 0, 4, 4)]),
        ("é.png", [(7.9, 0, 8, 1)]),
        ("reversed", [(0, 0, 2, 2), (6, 6, 1, 1)]),
        ("none", None),
        ("empty", []),
    ]
    return [
        dict(training_job_id="j", filename=name, boxes=boxes)
        for name, boxes in detections
    ]


def _steps() -> list[dict]:
    invalid = [
        (None, 0),
        ([], 0),
        ([0.0, NAN], 1),
        ([INF, 0.0], 0),
        ([0.0, None], 0),
        ([-INF, 0.0], 1),
        ([-INF], 0),
    ]
    invalid += [([0.0, 1.0], None), ([0.0, 1.0], -1), ([0.0, 1.0], 2**40)]
    valid = [
        ([0.0, 0.0], 1),
        ([0.0, -0.0], 0),
        ([1000.0, 1001.0], 1),
        ([0.0, 1.0, 2.0], 0),
        ([3.0], 0),
    ]
    margins = [3.0, 2.0, 2.0, 2.5, 2.0, 1.0, 4.0]
    return [
        *(
            dict(logits=logits, label=label, batch=n % 2)
            for n, (logits, label) in enumerate(invalid + valid)
        ),
        dict(training_job_id="J", logits=[0.0, 1.0], label=0),
        dict(training_job_id="J", epoch=5, logits=None, label=0),
        *(
            dict(training_job_id="gone", epoch=2 * n, logits=[0.0, margin], label=0)
            for n, margin in enumerate(margins)
        ),
    ]


def write_edge_case_tables(folder) -> str:
    weights = [((index * 37) % 19 - 9) / 40 for index in range(384)]
    return write_tables(
        folder,
        scoring_tasks=_tasks(),
        training_jobs=_jobs(),
        api_calls=_calls(),
        outbox_events=[
            dict(outbox_id=1, type="preprocess-request", task_id="J"),
            dict(
                outbox_id=900,
                type="preprocess-request",
                task_id="half",
                created_at=at(days=1),
            ),
            dict(
                outbox_id=-5,
                model_id="Net/ü ",
                created_at=at(days=1),
                payload="not json",
            ),
            dict(outbox_id=77, model_id="m" * 400, created_at=at(microseconds=1)),
            dict(outbox_id=78, type="inference-request ", created_at=at()),
        ],
        topic_messages=_messages(),
        inference_results=_results(),
        status_updates=_updates(),
        image_objects=_objects(),
        zip_archives=_archives(),
        face_boxes=_boxes(),
        train_steps=_steps(),
        model_catalog=[
            dict(architecture="net", weights=weights, bias=[0.5, -0.5]),
            dict(architecture="unnamed", config_name=None),
        ],
    )
