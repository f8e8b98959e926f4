"""Per-worker training on a shard: mini-batch Adam (Kingma and Ba, 2015) with cross-entropy loss."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from pixverdict.models.base import Trainer, pack_arrays, unpack_arrays

BETA1, BETA2, EPSILON = 0.9, 0.999, 1e-8

# Column indices of the history array, which has one row per epoch.
SAMPLES, BATCHES, LOSS_SUM, CORRECT = range(4)


def init_optimiser_state(weights: np.ndarray) -> dict[str, np.ndarray]:
    """Return the initial Adam state: the flat weights, with moments and step count set to zero."""
    moments = {"first": np.zeros_like(weights), "second": np.zeros_like(weights)}
    return {"weights": weights, **moments, "steps": np.zeros(())}


def adam_update(state: dict[str, np.ndarray], gradient: np.ndarray, lr: float) -> None:
    """Apply one Adam step in place, with bias correction and epsilon added outside the square root."""
    state["steps"] += 1
    steps = float(state["steps"])
    state["first"] += (1 - BETA1) * (gradient - state["first"])
    state["second"] += (1 - BETA2) * (gradient * gradient - state["second"])
    scale = np.sqrt(state["second"] / (1 - BETA2**steps)) + EPSILON
    state["weights"] -= lr / (1 - BETA1**steps) * state["first"] / scale


def cross_entropy(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the summed loss of a batch and its gradient with respect to the logits."""
    target_indices = np.arange(len(labels)), labels
    shifted = logits - logits.max(axis=1, keepdims=True)
    grad = np.exp(shifted)
    sum_exp = grad.sum(axis=1, keepdims=True)
    grad /= sum_exp
    grad[target_indices] -= 1
    return float(np.log(sum_exp).sum() - shifted[target_indices].sum()), grad


class ResumableTrainingRun:
    """A training run that can be checkpointed after any sample, even mid-batch, and resumed by another worker."""

    def __init__(
        self,
        trainer: Trainer,
        num_classes: int,
        batch_size: int,
        lr: float,
        saved: bytes | None = None,
    ):
        self.trainer = trainer
        self.batch_size = batch_size
        self.lr = lr
        initial = trainer.initial_weights(num_classes)
        if saved is None:
            self.state = init_optimiser_state(
                np.concatenate([values.ravel() for values in initial.values()])
            )
            self.state |= {
                "history": np.zeros((0, 4)),
                "tally": np.zeros(4),
                "open_batch": np.zeros(4),
            }
            self.state["open_gradient"] = np.zeros_like(self.state["weights"])
        else:
            self.state = unpack_arrays(saved)
        ends = np.cumsum([values.size for values in initial.values()])
        self.weights, self._gradients = (
            {
                name: part.reshape(initial[name].shape)
                for name, part in zip(initial, np.split(self.state[key], ends))
            }
            for key in ("weights", "open_gradient")
        )

    @property
    def epoch(self) -> int:
        return len(self.state["history"])

    def feed(self, inputs: np.ndarray, labels: np.ndarray) -> None:
        """Train on the next samples of the epoch. Loss and accuracy are measured before each update."""
        batch_stats, offset = self.state["open_batch"], 0
        while offset < len(labels):
            batch_slice = slice(
                offset, offset + self.batch_size - int(batch_stats[SAMPLES])
            )
            logits, backward = self.trainer.forward(self.weights, inputs[batch_slice])
            loss, grad_logits = cross_entropy(logits, labels[batch_slice])
            for name, gradient in backward(grad_logits).items():
                self._gradients[name] += gradient
            batch_stats += (
                len(logits),
                0,
                loss,
                np.count_nonzero(logits.argmax(axis=1) == labels[batch_slice]),
            )
            offset = batch_slice.stop
            if batch_stats[SAMPLES] == self.batch_size:
                self._close_batch()

    def end_epoch(self) -> None:
        if self.state["open_batch"][SAMPLES]:
            self._close_batch()
        self.state["history"] = np.vstack([self.state["history"], self.state["tally"]])
        self.state["tally"][:] = 0

    def reports(self) -> list[tuple[int, int, int, float, float]]:
        """Return (epoch, sample count, batch count, mean batch loss, accuracy) for each completed epoch."""
        return [
            (
                epoch,
                int(samples),
                int(batches),
                loss_sum / max(batches, 1),
                correct / max(samples, 1),
            )
            for epoch, (samples, batches, loss_sum, correct) in enumerate(
                self.state["history"].tolist()
            )
        ]

    def save(self) -> bytes:
        return pack_arrays(self.state)

    def _close_batch(self) -> None:
        stats = self.state["open_batch"]
        gradient = self.state["open_gradient"]
        adam_update(self.state, gradient / int(stats[SAMPLES]), self.lr)
        self.state["tally"] += (
            stats[SAMPLES],
            1,
            stats[LOSS_SUM] / stats[SAMPLES],
            stats[CORRECT],
        )
        stats[:], gradient[:] = 0, 0


def average(saved: Sequence[bytes]) -> bytes:
    """Average worker states after an epoch, weighted by sample count (McDonald, Hall and Mann, 2010)."""
    states = [unpack_arrays(state) for state in saved]
    epoch_stats = np.array([state["history"][-1] for state in states])
    sample_fractions = (
        epoch_stats[:, SAMPLES] / epoch_stats[:, SAMPLES].sum()
    ).tolist()
    combined = states[0] | {
        name: np.asarray(
            sum(
                fraction * state[name]
                for fraction, state in zip(sample_fractions, states)
            )
        )
        for name in ("weights", "first", "second", "steps")
    }
    combined["history"][-1] = epoch_stats.sum(axis=0)
    return pack_arrays(combined)
