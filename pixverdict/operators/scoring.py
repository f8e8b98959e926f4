"""Scoring: fetch, decode, preprocess and classify images. A failure at any stage affects only that request."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixverdict.functions.columns import first_matching_case
from pixverdict.functions.images import map_batches, pixel_arrays
from pixverdict.functions.keys import base_name
from pixverdict.functions.scores import (
    argmax,
    class_index,
    classify,
    cross_entropy,
    fake_probability,
)
from pixverdict.functions.times import epoch_seconds
from pixverdict.models.base import Model, try_call
from pixverdict.operators.images import decode_content
from pixverdict.operators.messages import model_from_topic
from pixverdict.operators.partitioning import join_skewed
from pixverdict.schemas import TABLE_SCHEMAS
from pixverdict.sources.objects import ObjectStore

PREDICT_BATCH_SIZE = 64
_SCORES_TYPE = "array<struct<model_name:string,logits:array<double>,error_stage:string,error_msg:string>>"


def _predict(
    network: Callable, inputs: list[np.ndarray]
) -> list[tuple[list[float] | None, str | None]]:
    """Return logits or an error for each input. A failed batch is retried one input at a time to isolate failures."""

    def predict_batch() -> list[list[float]]:
        return (
            np.asarray(network(np.stack(inputs)), np.float64)
            .reshape(len(inputs), -1)
            .tolist()
        )

    logits, error = try_call(predict_batch)
    if error is None:
        return [(row, None) for row in logits]
    return (
        [(None, error)]
        if len(inputs) == 1
        else [_predict(network, [sample])[0] for sample in inputs]
    )


def _model_outputs(models: Mapping[str, Model]) -> Column:
    """Score ``image`` with each model in ``model_names``. Models with the same preprocessing reuse its output."""
    model_fns = {name: (model.load, model.preprocess) for name, model in models.items()}

    def setup() -> Callable:
        load_network = cache(lambda name: model_fns[name][0]())

        def score_batch(rows: pa.StructArray, return_type: pa.DataType) -> pa.Array:
            pixels = pixel_arrays(rows.field("image"))
            preprocess_row = cache(
                lambda preprocess, row: try_call(preprocess, pixels[row])
            )
            scores = [[] for _ in pixels]
            batches = defaultdict(dict)
            for row, names in enumerate(rows.field("model_names").to_pylist()):
                for name in names:
                    model_input, error = (
                        (None, None)
                        if pixels[row] is None
                        else preprocess_row(model_fns[name][1], row)
                    )
                    if model_input is None:
                        scores[row].append((name, None, "decode", error))
                    else:
                        batches[name][row] = model_input
            for name, batch in batches.items():
                for row, (logits, error) in zip(
                    batch, _predict(load_network(name), list(batch.values()))
                ):
                    scores[row].append((name, logits, error and "model", error))
            return pa.array(scores, return_type)

        return score_batch

    return map_batches(
        F.struct("image", "model_names"), setup, _SCORES_TYPE, PREDICT_BATCH_SIZE
    )


def score_content(
    objects: DataFrame, models: Mapping[str, Model], model_names: Column
) -> DataFrame:
    """Decode each row's ``content`` once and score it with every model in the ``model_names`` array.

    Replaces ``content`` with ``model_name``, ``status``, ``result``, ``error_stage`` and ``error_msg``.
    """
    passthrough_cols = [
        name for name in objects.columns if name not in ("content", "model_names")
    ]
    decoded = decode_content(
        objects.withColumn("model_names", model_names.cast("array<string>"))
    )
    scored = decoded.withColumn("scores", _model_outputs(models)).select(
        *passthrough_cols, "error", F.inline_outer("scores")
    )
    result = classify("logits")
    for name, model in models.items():
        if model.postprocess is not classify:
            result = F.when(
                F.col("model_name") == name, model.postprocess(F.col("logits"))
            ).otherwise(result)
    is_success = F.col("error_stage").isNull()
    return scored.filter(F.col("model_name").isNotNull()).select(
        *passthrough_cols,
        "model_name",
        first_matching_case(SUCCESS=is_success).otherwise("FAILED").alias("status"),
        F.when(is_success, result).alias("result"),
        "error_stage",
        F.coalesce("error_msg", "error").alias("error_msg"),
    )


def to_scoring_requests(parsed: DataFrame) -> DataFrame:
    """Convert parsed inference messages with an ``input_key`` to scoring requests, taking the model from the topic."""
    return parsed.filter(F.col("input_key").isNotNull()).select(
        F.col("msg_id").alias("seq"),
        "task_id",
        model_from_topic().alias("model_name"),
        F.col("input_key").alias("object_key"),
        "num_image",
    )


def score_requests(
    requests: DataFrame, object_store: ObjectStore, models: Mapping[str, Model]
) -> DataFrame:
    """Score the requests for any of ``models``, returning one row each in the ``inference_results`` schema.

    Requests must have ``seq``, ``task_id``, ``model_name``, ``object_key`` and ``num_image``. Each image is fetched
    and scored once regardless of duplicate requests, and only its scores are shuffled to join back to them.
    """
    supported_requests = requests.filter(F.col("model_name").isin(list(models)))
    models_by_object = supported_requests.groupBy("object_key").agg(
        F.collect_set("model_name").alias("model_names")
    )
    scores = score_content(
        object_store.fetch(models_by_object), models, F.col("model_names")
    )
    is_missing = F.col("status").isNull()
    records = join_skewed(
        supported_requests, scores, ["object_key", "model_name"], "left"
    ).withColumns(
        {
            "filename": base_name("object_key"),
            "status": F.coalesce("status", F.lit("FAILED")),
            "error_stage": F.when(is_missing, "fetch").otherwise(F.col("error_stage")),
            "error_msg": F.coalesce(
                "error_msg",
                F.when(is_missing, F.concat(F.lit("no such object: "), "object_key")),
            ),
            "timestamp": epoch_seconds(F.current_timestamp()),
            "received_at": F.current_timestamp(),
        }
    )
    return records.select(*TABLE_SCHEMAS["inference_results"].fields)


def flatten_results(results: DataFrame) -> DataFrame:
    """Flatten the results of scored messages into top-level columns for readability."""
    return results.select(
        F.col("seq").alias("msg_id"),
        "task_id",
        "model_name",
        "filename",
        "num_image",
        "status",
        "error_stage",
        "result.label",
        F.get("result.logits", 0).alias("logit_0"),
        F.get("result.logits", 1).alias("logit_1"),
        fake_probability().alias("p_fake"),
    )


def evaluate(scored: DataFrame, *keys: str) -> DataFrame:
    """Evaluate successfully scored images against their ground-truth ``label``, grouped by ``keys`` and model."""
    is_fake = F.col("label") == "fake"
    is_predicted_fake = argmax("result.logits") == 1
    return (
        scored.filter(F.col("status") == "SUCCESS")
        .groupBy(*keys, "model_name")
        .agg(
            F.count_if(~is_fake).alias("n_real"),
            F.count_if(is_fake).alias("n_fake"),
            F.count_if(is_fake & is_predicted_fake).alias("n_caught"),
            F.count_if(~is_fake & is_predicted_fake).alias("n_false_alarms"),
            F.avg(cross_entropy("result.logits", class_index("label"))).alias("loss"),
        )
    )
