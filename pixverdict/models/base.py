"""Interfaces for scoring, training and detection with user-supplied networks."""

from __future__ import annotations

import io
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.sql import Column

from pixverdict.functions.pixels import to_tensor
from pixverdict.functions.scores import classify

Weights = Mapping[str, np.ndarray]

# A factory called once per task. The returned function maps (row, column, channel) pixels to (x1, y1, x2, y2) boxes.
Detector = Callable[[], Callable[[np.ndarray], Sequence[Sequence[float]]]]


@dataclass(frozen=True)
class Model:
    """A classifier used for scoring.

    ``load`` is called once per task and returns a function that maps a batch of inputs to a batch of logits.
    ``preprocess`` converts (row, column, channel) pixels to one model input. ``postprocess`` builds the column
    expression that converts logits to the result: label, logits and probabilities.
    """

    load: Callable[[], Callable[[np.ndarray], np.ndarray]]
    preprocess: Callable[[np.ndarray], np.ndarray] = to_tensor
    postprocess: Callable[[Column], Column] = classify


class Trainer(Protocol):
    """A trainable network. The library handles batching, the loss, Adam updates and averaging across workers.

    ``input_shape`` is the shape of one input, and ``shard_rows`` is the number of inputs a worker may hold at a time.
    """

    input_shape: tuple[int, ...]
    shard_rows: int

    def preprocess(self, pixels: np.ndarray) -> np.ndarray:
        """Convert (row, column, channel) pixels to one model input."""

    def initial_weights(self, num_classes: int) -> Weights:
        """Return the initial weights, which must be the same on every call."""

    def forward(
        self, weights: Weights, inputs: np.ndarray
    ) -> tuple[np.ndarray, Callable[[np.ndarray], Weights]]:
        """Return a batch's training logits and a backward function that maps logit gradients to weight gradients.

        Weights without a gradient, such as running statistics, may be updated in place.
        """

    def predict(self, weights: Weights, inputs: np.ndarray) -> np.ndarray:
        """Return a batch's logits at inference time."""


def pack_arrays(arrays: Weights) -> bytes:
    """Serialize arrays with their names and shapes to NumPy's ``.npz`` format."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def unpack_arrays(packed: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(packed), allow_pickle=False) as arrays:
        return dict(arrays)


def try_call(function: Callable, *args) -> tuple[object, str | None]:
    """Call user code and return ``(result, None)`` on success or ``(None, error_message)`` on failure.

    ``MemoryError`` does not indicate bad input, so it is re-raised to fail the task and let Spark retry it.
    """
    try:
        return function(*args), None
    except MemoryError:
        raise
    except Exception as error:
        return None, f"{type(error).__name__}: {error}"
