import json
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pixverdict.functions import boxes, keys, scores, times
from pixverdict.functions.payloads import decode_payload, decode_row, encode_payload
from pixverdict.schemas import BOXES_TYPE
from tests import brute
from tests.builders import at


@pytest.fixture(scope="module")
def apply(spark):
    def evaluate(column_fn, values: list, data_type: str) -> list:
        array_col = F.from_json(F.lit(json.dumps(values)), f"array<{data_type}>")
        result_df = (
            spark.range(1)
            .select(F.explode(array_col).alias("x"))
            .select(column_fn(F.col("x")).alias("y"))
        )
        return result_df.toArrow()["y"].to_pylist()

    return evaluate


def test_classify_returns_fake_only_if_argmax_is_class_one(apply):
    logits = [[0, 0], [0, 1], [1000, 1001], [0, 1, 2], [0, math.nan], [0, math.inf]]
    results = apply(scores.classify, logits, "array<double>")
    assert [result["label"] for result in results] == [
        "REAL",
        "FAKE",
        "FAKE",
        "REAL",
        "REAL",
        "REAL",
    ]
    assert (
        results[1]["probabilities"]
        == results[2]["probabilities"]
        == pytest.approx([0.268941, 0.731059], abs=1e-6)
    )
    assert results[4]["probabilities"] is results[5]["probabilities"] is None


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.floats(-1e6, 1e6), min_size=1, max_size=6), min_size=10, max_size=30
    )
)
def test_softmax_matches_numpy(apply, logits):
    for row_logits, result in zip(
        logits, apply(scores.softmax, logits, "array<double>")
    ):
        assert result == pytest.approx(brute.softmax(np.array(row_logits)).tolist())


def test_cross_entropy_is_shift_invariant(apply):
    losses = apply(
        lambda x: scores.cross_entropy(x, F.lit(0)),
        [[0, 1], [1e15, 1e15 + 1], [0, 800]],
        "array<double>",
    )
    assert losses == pytest.approx([math.log(1 + math.e), math.log(1 + math.e), 800])


def test_class_index_is_zero_only_for_exact_real_label(apply):
    assert apply(scores.class_index, ["real", "fake", "Real", None], "string") == [
        0,
        1,
        1,
        1,
    ]


def test_extension_and_base_name(apply):
    names = ["a/b.tar.gz", "a.d/b", "a/.hidden", "..a.B", "a.", ""]
    assert apply(keys.extension, names, "string") == [
        ".gz",
        ".bin",
        ".bin",
        ".B",
        ".",
        ".bin",
    ]
    assert apply(keys.base_name, ["a/b/c", "c", "a/"], "string") == ["c", "c", ""]


def test_is_image_name_matches_only_lowercase_extensions(apply):
    names = ["a.jpg", "d/b.jpeg", ".png", "c.JPG", "e.gif", "png", "a.png/b"]
    assert apply(keys.is_image_name, names, "string") == [
        True,
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_object_keys_match_layout_and_parse_to_expected_kind(apply):
    job, name = F.lit("j"), F.lit("f")
    cases = {
        "task_input": (
            lambda t: keys.task_input_key(t, job, name),
            "tenants/t/tasks/j/input/f",
        ),
        "archive": (
            lambda t: keys.archive_key(t, job),
            "tenants/t/training-jobs/j/input/upload.zip",
        ),
        "staged": (
            lambda t: keys.staged_key(t, job, name),
            "tenants/t/training-jobs/j/tmp/f",
        ),
        "prepared": (
            lambda t: keys.prepared_key(t, job, name, name),
            "tenants/t/training-jobs/j/cropped/f/f",
        ),
        "other": (
            lambda t: keys.weights_key(t, job),
            "tenants/t/training-jobs/j/model/model.npz",
        ),
    }
    for kind, (build_key, expected) in cases.items():
        assert apply(build_key, ["t", None], "string") == [expected, None]
        assert apply(lambda key: keys.parse_key(key)["kind"], [expected], "string") == [
            kind
        ]


def test_event_time_rounds_to_milliseconds_and_nulls_invalid_values(apply):
    timestamps = [at(microseconds=1600).timestamp(), -1, 1e12, math.nan, None]
    assert apply(times.event_time, timestamps, "double") == [
        at(milliseconds=2),
        None,
        None,
        None,
        None,
    ]
    assert apply(
        lambda x: times.epoch_seconds(times.event_time(x)), [1.5], "double"
    ) == [1.5]


def test_first_largest_box_is_selected_and_clamped(apply):
    detections = [
        [(0, 0, 2, 3), (5, 5, 8, 7)],
        [(-1.5, 1.9, 20.2, 5.9)],
        [(9, 9, 20, 20), (0, 0, 4, 4)],
        [],
    ]
    values = [
        [dict(zip(boxes.CORNERS, box)) for box in image_boxes]
        for image_boxes in detections
    ]
    clamped = apply(
        lambda x: boxes.clamp_box(boxes.largest_box(x), F.lit(8), F.lit(8)),
        values,
        BOXES_TYPE,
    )
    assert [box and tuple(box.values()) for box in clamped] == [
        (0, 0, 2, 3),
        (0, 1, 8, 5),
        (8, 8, 8, 8),
        None,
    ]


FIELDS = {
    "s": "string",
    "n": "int",
    "x": "double",
    "b": "boolean",
    "keys": "array<string>",
}


def test_decode_payload_does_not_coerce_types(apply):
    cases = {
        '{"s": "a", "n": 1, "x": 2, "b": true, "keys": ["k", null]}': dict(
            s="a", n=1, x=2.0, b=True, keys=["k", None]
        ),
        '{"s": 1, "n": "1", "x": "2", "b": 1, "keys": [1]}': {},
        '{"s": {"s": "a"}, "n": 1.0, "x": true, "b": "true", "keys": "k"}': {},
        '{"n": 2147483648, "x": 1e-3, "keys": []}': dict(x=0.001, keys=[]),
        '{"n": 1e2, "x": 0.1, "keys": [["k"]]}': dict(x=0.1),
        ' {"s": "first", "s": "l\\u00e4st\\n", "n": 1, "n": null, "extra": [{}]}\n': dict(
            s="läst\n"
        ),
        '{"s": {"a": 1, "a": 2}, "n": 5, "b": false}': dict(n=5, b=False),
        '{"_end": 1, "S": "case"}': {},
    }
    decoded = apply(lambda x: decode_payload(x, FIELDS), list(cases), "string")
    assert decoded == [dict.fromkeys(FIELDS) | fields for fields in cases.values()]


def test_decode_payload_requires_single_valid_json_object(apply):
    # All of these payloads are intentionally invalid.
    payloads = [
        None,
        "",
        "3",
        "null",
        '[{"s": "a"}]',
        '{"s": "a"',
        '{"s": "a"} x',
        '{"s": "a"}]',
        '{"s": "a"}, {}',
    ]
    payloads += [
        '{"s": "a"}, {"_end": "0"}] ',
        "{'s': 'a'}",
        '{"x": NaN}',
        '{"keys": [1,, 2], "s": "a"}',
        '{"s": "\\q"}',
    ]
    payloads += [
        '{"s": "a",}',
        '{"s": "line\nbreak"}',
        '﻿{"s": "a"}',
        '{"n": 01}',
        "{\"s\": 'a'}",
    ]
    assert apply(lambda x: decode_payload(x, FIELDS), payloads, "string") == [
        None
    ] * len(payloads)


def test_encoded_payload_keeps_null_fields(apply):
    assert apply(encode_payload, [None, 'a"b'], "string") == [
        '{"x":null}',
        '{"x":"a\\"b"}',
    ]


def test_decode_row_accepts_infinity_only_when_quoted(apply):
    lines = ['{"lr": "Infinity"}', '{"lr": Infinity}', '{"lr": 1, "extra": NaN}']
    assert apply(lambda x: decode_row(x, {"lr": "double"})["lr"], lines, "string") == [
        float("inf"),
        None,
        None,
    ]
