"""Load and save models, using either the serving weights in the catalog or weight files read by each task."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixverdict.functions.columns import all_finite
from pixverdict.functions.keys import WEIGHTS_FILE
from pixverdict.functions.pixels import N_CELLS
from pixverdict.models.base import Model, Trainer, Weights, pack_arrays, unpack_arrays
from pixverdict.models.linear import LINEAR
from pixverdict.operators.partitioning import map_rows
from pixverdict.runtime import new_scratch_path
from pixverdict.sources.files import Bucket
from pixverdict.sources.objects import ObjectStore, write_objects

# Upper bound on the weights serialized into task closures: 256 x 64 x 192 values, about 25 MB.
MAX_SERVED_MODELS, MAX_SERVED_CLASSES = 256, 64


def build_trained_model(trainer: Trainer, load_weights: Callable[[], Weights]) -> Model:
    """Build an inference model from a trainer and a function that loads its weights."""
    return Model(lambda: partial(trainer.predict, load_weights()), trainer.preprocess)


def load_served_models(catalog: DataFrame) -> dict[str, Model]:
    """Load the catalog models that have complete, finite weights for at least two classes.

    A small catalog's weights are serialized with the tasks. Otherwise, tasks load them from the shared folder.
    """
    n_classes = F.array_size("bias")
    is_valid = (
        (n_classes >= 2)
        & (F.array_size("weights") == n_classes * N_CELLS)
        & all_finite("weights")
        & all_finite("bias")
    )
    valid_df = catalog.filter(is_valid)
    inline_params = F.when(n_classes <= MAX_SERVED_CLASSES, F.struct("weights", "bias"))
    rows = (
        valid_df.select("architecture", inline_params)
        .limit(MAX_SERVED_MODELS + 1)
        .collect()
    )
    if len(rows) > MAX_SERVED_MODELS or any(params is None for _, params in rows):
        return _serve_from_files(valid_df)
    return {
        name: build_trained_model(LINEAR, partial(_linear_weights, *params))
        for name, params in rows
    }


def _linear_weights(weights: list[float], bias: list[float]) -> Weights:
    return {"weight": np.reshape(weights, (-1, N_CELLS)), "bias": np.array(bias)}


def _serve_from_files(models: DataFrame) -> dict[str, Model]:
    def serialize(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((key, pack_arrays(_linear_weights(*params))) for key, *params in rows)

    spark = models.sparkSession
    df = models.withColumn("key", F.sha2("architecture", 256))
    bucket = Bucket.at(spark, f"{new_scratch_path(spark, 'catalog')}/models")
    save_weights(
        map_rows(
            df.select("key", "weights", "bias"),
            serialize,
            "weights_key string, weights binary",
        ),
        bucket,
    )
    return {
        name: load_stored_model(bucket, key, LINEAR)
        for name, key in df.select("architecture", "key").collect()
    }


def save_weights(models: DataFrame, bucket: Bucket) -> None:
    """Write each row's serialized ``weights`` to ``weights_key``, atomically replacing any existing file."""
    trained_df = models.filter(F.col("weights").isNotNull())
    write_objects(
        trained_df.select(
            F.col("weights_key").alias("object_key"), F.col("weights").alias("content")
        ),
        bucket,
    )


def load_stored_model(bucket: Bucket, key: str, trainer: Trainer) -> Model:
    """Build a model from saved weights. Each task reads the file directly, so its size does not affect the driver."""
    return build_trained_model(trainer, lambda: unpack_arrays(bucket.read(key)))


def load_stored_models(bucket: Bucket, trainer: Trainer) -> dict[str, Model]:
    """Return the models stored as ``<name>/model.npz``, keyed by name."""
    keys = {entry.name: f"{entry.name}/{WEIGHTS_FILE}" for entry in bucket.children("")}
    return {
        name: load_stored_model(bucket, key, trainer)
        for name, key in keys.items()
        if bucket.has(key)
    }


def read_weights(keys: DataFrame, bucket: Bucket) -> DataFrame:
    """Read the weight file at each ``object_key`` into one row per array, with ``name``, ``shape`` and ``values``."""

    def deserialize(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, content in rows:
            for name, values in unpack_arrays(content).items():
                yield key, name, values.shape, values.astype(np.float64).ravel()

    files_df = ObjectStore(keys.sparkSession, bucket=bucket).fetch(
        keys.select("object_key")
    )
    return map_rows(
        files_df,
        deserialize,
        "object_key string, name string, shape array<int>, values array<double>",
    )


def make_onnx_loader(
    spark: SparkSession, path: str
) -> Callable[[], Callable[[np.ndarray], np.ndarray]]:
    """Create a ``Model.load`` function for an ONNX file with a single float32 input."""
    folder, file_name = posixpath.split(str(path))
    bucket = Bucket.at(spark, folder or ".")

    def load() -> Callable[[np.ndarray], np.ndarray]:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        # Use a single thread, since Spark already runs one task per core.
        options.intra_op_num_threads = options.inter_op_num_threads = 1
        providers = [
            p
            for p in onnxruntime.get_available_providers()
            if p.startswith(("CUDA", "CPU"))
        ]
        session = onnxruntime.InferenceSession(
            bucket.read(file_name), options, providers=providers
        )
        input_name = session.get_inputs()[0].name
        return lambda inputs: session.run(
            None, {input_name: inputs.astype(np.float32, copy=False)}
        )[0]

    return load
