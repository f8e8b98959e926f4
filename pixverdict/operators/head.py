"""Fit a linear classifier head on feature vectors with full-batch Adam.

Samples are hash-partitioned into blocks once. Each step then sums the per-block gradients in a fixed order, so the
weights are bitwise reproducible regardless of the input's row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixverdict.functions.images import map_batches
from pixverdict.models.base import pack_arrays, unpack_arrays
from pixverdict.models.descent import adam_update, cross_entropy, init_optimiser_state
from pixverdict.operators.fitting import MAX_FAN_IN, SHARD_STATE_SCHEMA, combine_shards
from pixverdict.operators.partitioning import map_rows, estimate_task_count
from pixverdict.sources.files import Folder
from pixverdict.sources.scratch import Scratch

BLOCK_ROWS = 8192


def _pack_blocks(samples: DataFrame, n_blocks: int) -> DataFrame:
    def to_bytes(lists: pa.ListArray, data_type: pa.DataType) -> pa.Array:
        return pa.array([row.values.to_numpy().tobytes() for row in lists], data_type)

    sample = F.struct("sample_id", "label", "features").cast(
        "struct<id:bigint,label:int,features:array<float>>"
    )
    grouped = (
        samples.withColumn("shard", F.pmod(F.xxhash64("sample_id"), F.lit(n_blocks)))
        .repartition(min(n_blocks, estimate_task_count(samples)), "shard")
        .groupBy("shard")
        .agg(F.sort_array(F.collect_list(sample)).alias("samples"))
    )
    packed = {
        "labels": F.col("samples.label"),
        "features": F.flatten("samples.features"),
    }
    return grouped.select(
        "shard",
        *(
            map_batches(c, lambda: to_bytes, "binary", 1).alias(n)
            for n, c in packed.items()
        ),
    )


def _sum_gradients(blocks: DataFrame, n_blocks: int, weights: np.ndarray) -> np.ndarray:
    def compute_gradients(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, labels, features in rows:
            inputs = (
                np.frombuffer(features, np.float32)
                .reshape(-1, weights.shape[1] - 1)
                .astype(np.float64)
            )
            _, logit_grad = cross_entropy(
                inputs @ weights[:, :-1].T + weights[:, -1],
                np.frombuffer(labels, np.int32),
            )
            yield "head", shard, np.column_stack(
                [logit_grad.T @ inputs, logit_grad.sum(axis=0)]
            ).tobytes(), None

    def sum_buffers(buffers: Sequence[bytes]) -> bytes:
        return sum(np.frombuffer(buffer) for buffer in buffers).tobytes()

    gradients = map_rows(blocks, compute_gradients, SHARD_STATE_SCHEMA)
    partial_sums = (
        combine_shards(gradients, n_blocks, sum_buffers, MAX_FAN_IN, down_to=MAX_FAN_IN)
        .select("shard", "state")
        .collect()
    )
    return np.frombuffer(
        sum_buffers([state for _, state in sorted(partial_sums)])
    ).reshape(weights.shape)


def fit_head(
    samples: DataFrame,
    n_features: int,
    n_classes: int,
    n_steps: int,
    lr: float,
    scratch: Scratch,
    checkpoint_dir: str,
    block_rows: int = BLOCK_ROWS,
) -> np.ndarray:
    """Fit the head and return its weights, one row per class with the bias last.

    ``samples`` must have ``sample_id``, ``features`` and ``label`` columns. The optimiser state is checkpointed to
    ``checkpoint_dir`` after each step, so a rerun on the same samples resumes from the checkpoint.
    """
    state = init_optimiser_state(np.zeros((n_classes, n_features + 1)))
    content_hash = F.bit_xor(F.xxhash64("sample_id", "features", "label"))
    n_samples, digest = samples.agg(
        F.count("*"), F.hex(F.xxhash64(content_hash, F.lit(n_classes), F.lit(lr)))
    ).first()
    if not n_samples:
        return state["weights"]
    checkpoints = Folder(samples.sparkSession, f"{checkpoint_dir}/{digest}")
    completed_steps = min(checkpoints.last_number(".npz"), n_steps)
    if completed_steps:
        state = unpack_arrays(checkpoints.read(f"{completed_steps}.npz"))
    if completed_steps < n_steps:
        n_blocks = -(-n_samples // block_rows)
        blocks = scratch.keep(_pack_blocks(samples, n_blocks))
        for step in range(completed_steps + 1, n_steps + 1):
            adam_update(
                state,
                _sum_gradients(blocks, n_blocks, state["weights"]) / n_samples,
                lr,
            )
            checkpoints.create(f"{step}.npz", pack_arrays(state))
    return state["weights"]
