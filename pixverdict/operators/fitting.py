"""Fit many classifiers in parallel, each on a dataset of any size.

A *run* is one classifier to fit. Its samples are put in a fixed order, shuffled or as listed, and assigned round-robin
to its *workers*. Each worker runs mini-batch Adam over its samples, and worker states are averaged after every epoch.
With one worker (the default), this is plain Adam. The worker count is set by the caller, never derived from the data.

Each worker runs as one task per epoch. It reads its samples one *shard* at a time, so shard size bounds memory use
without affecting the result. It checkpoints periodically, even mid-batch, and a retried task resumes from the latest
checkpoint. A run with one worker and one shard completes all its epochs in a single task.

Checkpoints are files in a shared directory that tasks read directly. No model is broadcast, and an interrupted job
can resume on any cluster and produce the same weights as an uninterrupted one.
"""

from __future__ import annotations

import hashlib
import math
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixverdict.functions.columns import ColumnOrName
from pixverdict.functions.images import map_pixels
from pixverdict.models.base import Trainer, try_call, pack_arrays
from pixverdict.models.descent import ResumableTrainingRun, average
from pixverdict.operators.ordered import add_row_numbers
from pixverdict.operators.partitioning import (
    MAX_TASKS,
    MIB,
    join_skewed,
    map_rows,
    foreach_partition,
    estimate_task_count,
)
from pixverdict.runtime import get_setting
from pixverdict.sources.cells import CellReader, place
from pixverdict.sources.files import Bucket, Folder, staging_beside
from pixverdict.sources.scratch import Scratch
from pixverdict.sources.tables import small_table

RUN_ID = "run_id"
HYPERPARAMETER_COLUMNS = ["epochs", "num_classes", "batch_size", "lr"]
SHARD_STATE_SCHEMA = f"{RUN_ID} string, shard bigint, state binary, error string"
# Limits on the total size and the number of worker states that one task may combine.
COMBINE_BYTES, MAX_FAN_IN = 256 * MIB, 256
# Minimum time between a worker's checkpoints, checked after each shard.
CHECKPOINT_INTERVAL_SECONDS = 30
# Input bytes per shard for large runs, or one batch if that is larger. Reading a shard takes several times this memory.
SHARD_BYTES = 2 * MIB
# Write each shard as its own row group so it can be read independently.
_SHARD_OPTIONS = {
    "parquet.block.row.count.limit": "1",
    "parquet.enable.dictionary": "false",
}

_EPOCH_REPORTS_TYPE = "array<struct<epoch:int,n_samples:bigint,n_batches:bigint,loss:double,accuracy:double>>"
_RUNS_SCHEMA = f"{RUN_ID} string, n_samples bigint, epochs int, num_classes int, batch_size int, lr double"
_FIT_RESULT_SCHEMA = (
    f"{RUN_ID} string, weights binary, reports {_EPOCH_REPORTS_TYPE}, error string"
)


def to_model_input(image: ColumnOrName, trainer: Trainer) -> Column:
    """Preprocess an image into the trainer's input as float32 bytes; null if it is missing or preprocessing fails."""

    def encode_input(pixels: np.ndarray) -> bytes:
        return (
            np.asarray(trainer.preprocess(pixels), np.float32)
            .reshape(trainer.input_shape)
            .tobytes()
        )

    return map_pixels(
        image,
        lambda: lambda pixels: try_call(encode_input, pixels)[0],
        "binary",
        rows=64,
    )


def combine_shards(
    states: DataFrame,
    n_shards: int,
    combine: Callable[[Sequence[bytes]], bytes],
    fan_in: int,
    down_to: int = 1,
) -> DataFrame:
    """Tree-reduce each run's shard states, always in shard order, until at most ``down_to`` remain."""

    def reduce_groups(rows: Iterator[tuple]) -> Iterator[tuple]:
        for run, group, group_states, error in rows:
            yield run, group, None if error else combine(group_states), error

    while n_shards > down_to:
        groups = states.groupBy(
            RUN_ID, F.floor(F.col("shard") / fan_in).alias("group")
        ).agg(
            F.sort_array(F.collect_list(F.struct("shard", "state")))["state"].alias(
                "members"
            ),
            F.min("error").alias("error"),
        )
        states = map_rows(groups, reduce_groups, SHARD_STATE_SCHEMA)
        n_shards = -(-n_shards // fan_in)
    return states


def _repartition_round_robin(
    rows: DataFrame, offset: Column, n_tasks: int
) -> DataFrame:
    """Assign each run's rows to consecutive partitions by ``offset``. Hash partitioning would cause stragglers."""
    partition_id = F.pmod(F.hash(RUN_ID).cast("bigint") + offset, F.lit(n_tasks)).cast(
        "int"
    )
    return rows.withColumn("task", partition_id).repartitionById(n_tasks, "task")


class _WorkerSpec(NamedTuple):
    """A worker's identifiers and hyperparameters, which are the leading columns of the packed samples."""

    run_id: str
    worker: int
    epochs: int
    num_classes: int
    batch_size: int
    lr: float


@dataclass(frozen=True)
class _CheckpointStore:
    """Stores each run's state or fatal error after every epoch, and its workers' mid-epoch checkpoints."""

    bucket: Bucket

    def load(self, run: str, epochs: int) -> tuple[bytes | None, str | None]:
        if not epochs:
            return None, None
        if (state := self.bucket.get(self._key(run, epochs, "npz"))) is not None:
            return state, None
        return None, self.bucket.read(self._key(run, epochs, "error")).decode()

    def save(self, states: DataFrame, epochs: int, staging: Bucket) -> None:
        def write_partition(rows: Iterator[tuple]) -> None:
            for run, _, state, error in rows:
                self.bucket.put(
                    self._key(run, epochs, "error" if error else "npz"),
                    state or error.encode(),
                    staging,
                )

        foreach_partition(states, write_partition)

    def load_midway(
        self, worker: _WorkerSpec, epochs: int
    ) -> tuple[int, bytes | None, str | None]:
        """Return a worker's (completed shard count, state, run error) for the epoch after ``epochs``."""
        saved = self.bucket.get(
            self._key(worker.run_id, epochs + 1, f"{worker.worker}.midway")
        )
        return (
            (int.from_bytes(saved[:8]), saved[8:], None)
            if saved
            else (0, *self.load(worker.run_id, epochs))
        )

    def save_midway(
        self,
        worker: _WorkerSpec,
        epochs: int,
        shards_done: int,
        state: bytes,
        staging: Bucket,
    ) -> None:
        key = self._key(worker.run_id, epochs + 1, f"{worker.worker}.midway")
        self.bucket.put(key, shards_done.to_bytes(8) + state, staging)

    @staticmethod
    def _key(run: str, epochs: int, suffix: str) -> str:
        return f"{epochs}/{hashlib.sha256(run.encode()).hexdigest()}.{suffix}"


@dataclass(frozen=True)
class DistributedFitter:
    """Fits ``trainer`` for every run on ``workers`` workers, each using the run's ``batch_size``.

    ``runs`` has ``run_id``, ``n_samples`` and the hyperparameters. ``samples`` has ``run_id``, ``sample_id`` (unique
    per run; defines the unshuffled order), ``label`` and ``input``. The result has one row per run with at least one
    sample and epoch: its serialized ``weights`` and per-epoch ``reports``, or the ``error`` its trainer raised.
    """

    trainer: Trainer
    shuffle: bool = True
    seed: int = 0
    workers: int = 1

    def __post_init__(self):
        if self.workers < 1 or self.trainer.shard_rows < 1:
            raise ValueError("workers and shard_rows must be at least 1")

    @property
    def identity(self) -> str:
        """A fingerprint of the configuration that affects the weights. Checkpoints are reused only if it matches."""
        attributes = getattr(self.trainer, "__dict__", {})
        settings = {
            name: value
            for name, value in attributes.items()
            if isinstance(value, int | float | str | tuple)
        }
        return repr(
            (
                type(self.trainer).__qualname__,
                settings,
                self.shuffle,
                self.seed,
                self.workers,
            )
        )

    def is_large(self) -> Column:
        """Return a predicate for runs that must be trained one epoch at a time rather than in a single task."""
        limit = self.trainer.shard_rows if self.workers == 1 else 0
        return (F.col("n_samples") > limit) & (F.col("epochs") > 0)

    def fit(
        self, runs: DataFrame, samples: DataFrame, scratch: Scratch, checkpoint_dir: str
    ) -> DataFrame:
        small = self.fit_small(runs, samples)
        large = self.fit_large(runs, samples, scratch, checkpoint_dir)
        return small if large is None else small.unionByName(large)

    def fit_one(
        self,
        samples: DataFrame,
        epochs: int,
        batch_size: int,
        lr: float,
        scratch: Scratch,
        checkpoint_dir: str,
    ) -> DataFrame:
        """Fit one binary classifier on all ``samples``, raising on error. With no samples, return it untrained."""
        spark, (run_id, n_samples) = (
            samples.sparkSession,
            samples.agg(F.max(RUN_ID), F.count("*")).first(),
        )
        if not n_samples or epochs <= 0:
            return self._untrained(spark, run_id, epochs)
        run = small_table(
            spark, [(run_id, n_samples, epochs, 2, batch_size, lr)], _RUNS_SCHEMA
        )
        fitted = self.fit_large(
            run, samples, scratch, checkpoint_dir
        ) or self.fit_small(run, samples)
        return scratch.keep(
            fitted.filter(
                F.assert_true(F.col("error").isNull(), F.col("error")).isNull()
            )
        )

    def fit_small(self, runs: DataFrame, samples: DataFrame) -> DataFrame:
        """Fit all single-shard runs in one pass."""

        def fit_run(worker: _WorkerSpec, shard: dict) -> tuple:
            training = self._descent(worker, None)
            samples = self._unpack(shard)
            for _ in range(worker.epochs):
                training.feed(*samples)
                training.end_epoch()
            return pack_arrays(training.weights), training.reports()

        def fit_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            for *worker, _, shard in rows:
                fitted, error = try_call(fit_run, _WorkerSpec(*worker), shard)
                yield worker[0], *(fitted or (None, None)), error

        small_runs = runs.filter(~self.is_large() & (F.col("epochs") > 0)).select(
            RUN_ID, *HYPERPARAMETER_COLUMNS
        )
        single_shard = {"worker": F.lit(0), "shard": F.lit(0)}
        return map_rows(
            self._pack(self._drawn(samples, small_runs).withColumns(single_shard)),
            fit_partition,
            _FIT_RESULT_SCHEMA,
        )

    def fit_large(
        self, runs: DataFrame, samples: DataFrame, scratch: Scratch, checkpoint_dir: str
    ) -> DataFrame | None:
        """Fit the large runs, or return None if there are none. Resume from ``checkpoint_dir`` if the input matches."""
        samples_per_worker = F.greatest(
            F.expr(f"n_samples div {self.workers}"), F.lit(1)
        )
        max_rows = get_setting(scratch.spark, "trainShardBytes", SHARD_BYTES) // (
            4 * math.prod(self.trainer.input_shape)
        )
        shard_rows = F.least(
            F.lit(self.trainer.shard_rows),
            F.greatest(F.lit(max(max_rows, 1)), "batch_size"),
        )
        n_shards = F.ceil(samples_per_worker / shard_rows).alias("n_shards")
        large_runs = runs.filter(self.is_large()).select(
            RUN_ID, "n_samples", n_shards, *HYPERPARAMETER_COLUMNS
        )
        # Safe to collect: there are few distinct epoch counts, since k of them require at least k epochs of training.
        n_runs_by_epochs = dict(large_runs.groupBy("epochs").count().collect())
        if not n_runs_by_epochs:
            return None
        packed = self._pack(self._assign_shards(self._drawn(samples, large_runs)))
        shards = scratch.keep(
            packed.withColumn("digest", F.xxhash64("*")), **_SHARD_OPTIONS
        )
        digest = shards.agg(
            F.hex(F.xxhash64(F.bit_xor("digest"), F.lit(self.identity)))
        ).first()[0]
        locations = scratch.keep(shards.select(*_WorkerSpec._fields, "shard", place()))
        n_tasks = min(
            max(
                sum(n_runs_by_epochs.values()) * self.workers,
                estimate_task_count(locations),
            ),
            MAX_TASKS,
        )
        job_dir = Folder(scratch.spark, f"{checkpoint_dir}/{digest}")
        store = _CheckpointStore(Bucket.at(scratch.spark, f"{job_dir.uri}/states"))
        start_epoch = job_dir.last_number(".done")
        # An interrupted call may have partially written the next epoch's directory.
        last_existing_epoch = start_epoch + job_dir.has(f"states/{start_epoch + 1}")
        with staging_beside(scratch.spark, store.bucket) as staging:
            for epochs_done in range(start_epoch, max(n_runs_by_epochs)):
                store.save(
                    self._epoch(epochs_done, locations, n_tasks, store, staging),
                    epochs_done + 1,
                    staging,
                )
                job_dir.create(f"{epochs_done + 1}.done", b"")
                if (
                    epochs_done > last_existing_epoch
                    and epochs_done not in n_runs_by_epochs
                ):
                    # Safe to delete: this call wrote these checkpoints, and no run still needs them.
                    Folder(scratch.spark, f"{store.bucket.uri}/{epochs_done}").remove()
        return self._final_states(large_runs, store)

    def _drawn(self, samples: DataFrame, runs: DataFrame) -> DataFrame:
        """Join samples to their runs and add the ``draw`` sort key. Ties are broken by ``sample_id``."""
        sort_key = (
            F.xxhash64("sample_id", F.lit(self.seed)) if self.shuffle else F.lit(0)
        )
        return join_skewed(samples, runs, RUN_ID).withColumn("draw", sort_key)

    def _assign_shards(self, samples: DataFrame) -> DataFrame:
        numbered = add_row_numbers(samples, [RUN_ID], ["draw", "sample_id"], "number")
        worker = (F.col("number") - 1) % self.workers
        shard = F.expr("(number - 1) * n_shards div n_samples")
        return numbered.withColumns({"worker": worker, "shard": shard})

    def _pack(self, samples: DataFrame) -> DataFrame:
        """Aggregate samples into one row per shard, each holding at most ``trainer.shard_rows + 1`` samples."""
        shard_keys = [*_WorkerSpec._fields, "shard"]
        n_tasks = max(estimate_task_count(samples), self.workers)
        content = F.struct(
            F.col("samples.label").alias("labels"),
            F.col("samples.input").alias("inputs"),
        )
        return (
            _repartition_round_robin(
                samples, F.col("shard") * self.workers + F.col("worker"), n_tasks
            )
            .groupBy("task", *shard_keys)
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("draw", "sample_id", "label", "input"))
                ).alias("samples")
            )
            .select(*shard_keys, content.alias("content"))
        )

    def _unpack(self, shard: dict) -> tuple[np.ndarray, np.ndarray]:
        inputs = np.frombuffer(b"".join(shard["inputs"]), np.float32)
        return inputs.reshape(-1, *self.trainer.input_shape), np.array(shard["labels"])

    def _descent(
        self, worker: _WorkerSpec, state: bytes | None
    ) -> ResumableTrainingRun:
        return ResumableTrainingRun(
            self.trainer, worker.num_classes, worker.batch_size, worker.lr, state
        )

    def _epoch(
        self,
        done: int,
        locations: DataFrame,
        n_tasks: int,
        saved: _CheckpointStore,
        staging: Bucket,
    ) -> DataFrame:
        """Train one more epoch for the runs that need more than ``done`` epochs, and return their states."""
        checkpoint_interval = get_setting(
            locations.sparkSession, "trainSaveSeconds", CHECKPOINT_INTERVAL_SECONDS
        )

        def train_worker(
            worker: _WorkerSpec, shards: list[dict]
        ) -> tuple[bytes | None, str | None]:
            shards_done, state, error = saved.load_midway(worker, done)
            training, error = (
                (None, error) if error else try_call(self._descent, worker, state)
            )
            reader = CellReader(saved.bucket.settings)
            saved_at = time.monotonic()
            while shards_done < len(shards) and not error:
                error = try_call(
                    training.feed, *self._unpack(reader.read(**shards[shards_done]))
                )[1]
                shards_done += 1
                if not error and time.monotonic() - saved_at >= checkpoint_interval:
                    saved.save_midway(
                        worker, done, shards_done, training.save(), staging
                    )
                    saved_at = time.monotonic()
            if error:
                return None, error
            training.end_epoch()
            return training.save(), None

        def train_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            for worker, worker_rows in groupby(
                rows, lambda row: _WorkerSpec(*row[:-1])
            ):
                yield worker.run_id, worker.worker, *train_worker(
                    worker, [row[-1] for row in worker_rows]
                )

        pending = _repartition_round_robin(
            locations.filter(F.col("epochs") > done), F.col("worker"), n_tasks
        )
        sorted_shards = pending.sortWithinPartitions(RUN_ID, "worker", "shard").select(
            *_WorkerSpec._fields, "place"
        )
        states = map_rows(sorted_shards, train_partition, SHARD_STATE_SCHEMA)
        return (
            states
            if self.workers == 1
            else combine_shards(states, self.workers, average, self._fan_in())
        )

    def _fan_in(self) -> int:
        state_bytes = len(
            ResumableTrainingRun(self.trainer, num_classes=2, batch_size=1, lr=0).save()
        )
        return min(max(COMBINE_BYTES // state_bytes, 2), MAX_FAN_IN)

    def _final_states(self, runs: DataFrame, saved: _CheckpointStore) -> DataFrame:
        def load_results(rows: Iterator[tuple]) -> Iterator[tuple]:
            for run, epochs, *hyperparameters in rows:
                state, error = saved.load(run, epochs)
                training = (
                    None
                    if error
                    else ResumableTrainingRun(self.trainer, *hyperparameters, state)
                )
                yield run, training and pack_arrays(
                    training.weights
                ), training and training.reports(), error

        return map_rows(
            runs.select(RUN_ID, *HYPERPARAMETER_COLUMNS),
            load_results,
            _FIT_RESULT_SCHEMA,
        )

    def _untrained(self, spark: SparkSession, run: str, epochs: int) -> DataFrame:
        reports = [(epoch, 0, 0, 0.0, 0.0) for epoch in range(epochs)]
        return small_table(
            spark,
            [(run, pack_arrays(self.trainer.initial_weights(2)), reports, None)],
            _FIT_RESULT_SCHEMA,
        )
