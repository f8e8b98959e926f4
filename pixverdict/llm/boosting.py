"""Gradient-boosted trees (Friedman, 2001), fitted on a bounded sample and evaluated as a Spark expression."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from pixverdict.functions.columns import let
from pixverdict.llm.logistic import sigmoid

N_TREES, DEPTH, LEARNING_RATE = 60, 4, 0.3
# L2 regularisation added to a leaf's Hessian sum, so leaves with few examples stay near zero.
LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree. Node n routes to 2n + 2 if its feature exceeds its split threshold, else to 2n + 1."""

    features: list[int]
    cuts: list[float]
    leaves: list[float]

    def predict(self, examples: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(examples), int)
        for _ in range(DEPTH):
            nodes = _route_to_children(examples, nodes, self.features, self.cuts)
        return np.take(self.leaves, nodes - len(self.cuts))


def _route_to_children(
    examples: np.ndarray, nodes: np.ndarray, features: list[int], splits: list[float]
) -> np.ndarray:
    return (
        2 * nodes
        + 1
        + (
            examples[np.arange(len(examples)), np.take(features, nodes)]
            > np.take(splits, nodes)
        )
    )


@dataclass(frozen=True)
class BoostedTrees:
    trees: list[Tree]

    @classmethod
    def fit(cls, examples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Fit with Newton boosting on the log loss, growing each tree level by level from feature histograms."""
        columns = [np.unique(column, return_inverse=True) for column in examples.T]
        n_bins = max(len(values) for values, _ in columns)
        bins = np.column_stack(
            [bin_ids + n_bins * feature for feature, (_, bin_ids) in enumerate(columns)]
        )

        def grow_tree(gradients: np.ndarray, hessians: np.ndarray) -> Tree:
            features, splits, nodes = [], [], np.zeros(len(examples), int)
            for n_nodes in 2 ** np.arange(DEPTH):
                shape = (n_nodes, len(columns), n_bins)
                flat_idx = (
                    (nodes - len(splits))[:, None] * len(columns) * n_bins + bins
                ).ravel()
                grad_sum, hess_sum = (
                    np.bincount(
                        flat_idx, np.repeat(values, len(columns)), np.prod(shape)
                    )
                    .reshape(shape)
                    .cumsum(axis=2)
                    for values in (gradients, hessians)
                )
                gains = grad_sum**2 / (hess_sum + LEAF_L2_PENALTY)
                gains += (grad_sum[..., -1:] - grad_sum) ** 2 / (
                    hess_sum[..., -1:] - hess_sum + LEAF_L2_PENALTY
                )
                for feature, bin_id in zip(
                    *np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), n_bins)
                ):
                    features.append(int(feature))
                    splits.append(float(columns[feature][0][bin_id]))
                nodes = _route_to_children(examples, nodes, features, splits)
            grad_sum, hess_sum = (
                np.bincount(nodes - len(splits), values, 2**DEPTH)
                for values in (gradients, hessians)
            )
            return Tree(
                features,
                splits,
                (-LEARNING_RATE * grad_sum / (hess_sum + LEAF_L2_PENALTY))
                .round(4)
                .tolist(),
            )

        trees, margins = [], np.zeros(len(labels))
        for _ in range(N_TREES if len(labels) else 0):
            probabilities = sigmoid(margins)
            trees.append(
                grow_tree(probabilities - labels, probabilities * (1 - probabilities))
            )
            margins += trees[-1].predict(examples)
        return cls(trees)

    def predict(self, examples: np.ndarray) -> np.ndarray:
        """Return the log odds for each example."""
        return sum(
            (tree.predict(examples) for tree in self.trees), np.zeros(len(examples))
        )

    def margin(self, example: Column) -> Column:
        """Return log odds for an array of doubles. The trees are one literal, so more trees do not grow the plan."""
        ddl = "array<struct<features:array<int>, cuts:array<double>, leaves:array<double>>>"
        trees = F.from_json(
            F.lit(json.dumps([asdict(tree) for tree in self.trees])), ddl
        )

        def score(tree: Column, values: Column) -> Column:
            def get_child(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (values[tree["features"][node]] > tree["cuts"][node]).cast("int")
                )

            return tree["leaves"][
                F.aggregate(F.lit([0] * DEPTH), F.lit(0), get_child)
                - F.size(tree["cuts"])
            ]

        return let(
            example,
            lambda values: F.aggregate(
                trees, F.lit(0.0), lambda acc, tree: acc + score(tree, values)
            ),
        )
