"""The default classifier: a linear model over an image's cell means."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from pixverdict.functions.pixels import N_CELLS, cell_means
from pixverdict.models.base import Weights


@dataclass(frozen=True)
class LinearTrainer:
    """Softmax regression on the 192 cell means, with zero-initialized weights."""

    shard_rows: int = 32_768

    input_shape = (N_CELLS,)
    preprocess = staticmethod(cell_means)

    def initial_weights(self, num_classes: int) -> Weights:
        return {
            "weight": np.zeros((num_classes, N_CELLS)),
            "bias": np.zeros(num_classes),
        }

    def forward(
        self, weights: Weights, inputs: np.ndarray
    ) -> tuple[np.ndarray, Callable[[np.ndarray], Weights]]:
        return self.predict(weights, inputs), lambda grad: {
            "weight": grad.T @ inputs,
            "bias": grad.sum(axis=0),
        }

    def predict(self, weights: Weights, inputs: np.ndarray) -> np.ndarray:
        return inputs @ weights["weight"].T + weights["bias"]


LINEAR = LinearTrainer()
