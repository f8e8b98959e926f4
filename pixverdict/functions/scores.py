"""Expressions over model outputs and result records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pixverdict.functions.columns import ColumnOrName, col, is_finite, let

# Error message keywords that indicate the model ran out of memory.
MEMORY_ERROR_KEYWORDS = ("memory", "oom", "allocate")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _shifted_exp(logits: ColumnOrName) -> Column:
    return let(
        F.array_max(logits),
        lambda max_logit: F.transform(logits, lambda logit: F.exp(logit - max_logit)),
    )


def softmax(logits: ColumnOrName) -> Column:
    """Compute a numerically stable softmax. Returns null if any logit is NaN or the maximum is infinite."""

    def normalize(weights: Column) -> Column:
        return let(
            _array_sum(weights),
            lambda total: F.transform(weights, lambda weight: weight / total),
        )

    return F.when(is_finite(F.array_max(logits)), let(_shifted_exp(logits), normalize))


def argmax(scores: ColumnOrName) -> Column:
    """Return the zero-based index of the first maximum, or 0 if any score is NaN or the maximum is infinite."""
    max_score = F.array_max(scores)
    return (
        F.when(is_finite(max_score), F.array_position(scores, max_score) - 1)
        .otherwise(0)
        .cast("int")
    )


def verdict(scores: ColumnOrName) -> Column:
    """Return ``FAKE`` if the argmax is class 1. A tie with class 0, or any other class, returns ``REAL``."""
    return F.when(argmax(scores) == 1, "FAKE").otherwise("REAL")


def classify(logits: ColumnOrName) -> Column:
    """Build the ``result`` struct for a scored image: label, logits and probabilities."""
    return F.struct(
        verdict(logits).alias("label"),
        col(logits).alias("logits"),
        softmax(logits).alias("probabilities"),
    )


def cross_entropy(logits: ColumnOrName, label: ColumnOrName) -> Column:
    """Compute numerically stable per-sample cross-entropy in nats. ``label`` is a zero-based index into the logits."""
    margin = F.array_max(logits) - F.get(logits, col(label).try_cast("int"))
    return F.log(_array_sum(_shifted_exp(logits))) + margin


def class_index(label: ColumnOrName) -> Column:
    """Encode a label as 0 if it is exactly ``real``, otherwise 1."""
    return F.when(col(label) == "real", 0).otherwise(1).cast("bigint")


def fake_probability(result: ColumnOrName = "result") -> Column:
    """Return the result's probability for class 1 (fake), or null if it is outside [0, 1]."""
    probability = F.get(col(result)["probabilities"], 1)
    return F.when(probability.between(0, 1), probability)


def is_successful() -> Column:
    return F.col("status") == "SUCCESS"


def failed() -> Column:
    return F.col("status") == "FAILED"


def is_predicted_fake() -> Column:
    """Check whether a result is successful and labelled ``FAKE``."""
    return is_successful() & (F.col("result.label") == "FAKE")


def is_memory_error(
    stage: ColumnOrName = "error_stage", message: ColumnOrName = "error_msg"
) -> Column:
    """Check whether a model-stage error contains an out-of-memory keyword (case-insensitive substring match)."""
    has_memory_keyword = col(message).rlike(f"(?i){'|'.join(MEMORY_ERROR_KEYWORDS)}")
    return F.coalesce((col(stage) == "model") & has_memory_keyword, F.lit(False))
