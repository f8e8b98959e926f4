"""Document quality scoring with a Bradley-Terry model trained on pairwise preferences.

A document's utility is linear in its features, and the probability that it is preferred to another is the sigmoid of
the utility difference. Utilities are only defined up to a constant, so the quality threshold is a corpus quantile.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixverdict.llm.logistic import fit_logistic
from pixverdict.llm.rows import (
    clean_labels,
    sample_labels,
    join_sample_texts,
    select_texts,
)
from pixverdict.llm.words import map_texts
from pixverdict.operators.partitioning import join_skewed
from pixverdict.sources.scratch import checkpoint, scratch_tables

MAX_PAIRS = 40_000
# Number of opposite-class documents each labelled document is paired with.
PAIRS_PER_DOCUMENT = 8
L2_PENALTY = 1e-3
# Bin width and clipping bound of the exact-count utility histogram used to compute quantiles.
UTILITY_STEP, UTILITY_BOUND = 0.001, 100.0

_PUNCTUATION = ".,;:'\"()-"
_CHARACTER_SETS = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "punctuation": _PUNCTUATION,
    "exclamations": "!?",
    "symbols": "".join(c for c in string.punctuation if c not in _PUNCTUATION + "!?"),
}


def extract_text_features(text: str) -> dict[str, float]:
    """Extract quality features that apply to any space-delimited language. Nearly all range from 0 to 1."""
    words, encoded = text.split(), text.encode()
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    counts = Counter(words)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    n_chars = max(len(text), 1)
    char_features = {
        name: math.sqrt(
            (len(encoded) - len(encoded.translate(None, chars.encode()))) / n_chars
        )
        for name, chars in _CHARACTER_SETS.items()
    }
    return {
        **char_features,
        "length": math.log1p(len(words)) / 10,
        "fragment": max(0.0, 1 - len(words) / 50),
        "word_length": min(n_chars / n_words / 20, 1.0),
        "short_words": sum(
            n for word, n in counts.items() if len(word) <= 3 and word.isalpha()
        )
        / n_words,
        "distinct_words": len(counts) / n_words,
        "top_word": max(counts.values(), default=0) / n_words,
        "repeated_triples": (
            max(len(words) - 2, 0) - len(set(zip(words, words[1:], words[2:])))
        )
        / n_words,
        "repeated_lines": (len(lines) - len(set(lines))) / n_lines,
        "finished_lines": sum(line[-1] in '.?"。' for line in lines) / n_lines,
    }


FEATURE_NAMES = tuple(extract_text_features(""))


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.array(
        [list(extract_text_features(text).values()) for text in texts.to_pylist()]
    )


@dataclass(frozen=True)
class QualityRanker:
    """Linear ranking model with one weight per feature in ``FEATURE_NAMES``."""

    weights: np.ndarray

    def utility(self, text: Column | str = "text") -> Column:
        """Compute the utility (higher is better). Identical texts tie exactly, and null is treated as empty."""
        return map_texts(
            lambda texts: pa.array((_feature_matrix(texts) * self.weights).sum(axis=1)),
            text,
            "double",
        )


def preferences_from_labels(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Build at most ``max_pairs`` ``(winner, loser)`` pairs, where the winner has label 1 and the loser label 0.

    A bounded sample of each class is ranked by hash, and each document is paired with only the next few documents of
    the opposite class.
    """
    sample = sample_labels(labels, max(max_pairs // PAIRS_PER_DOCUMENT, 1))
    rank = (
        F.row_number().over(
            Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
        )
        - 1
    )
    ranked = checkpoint(sample.withColumn("place", rank))
    n_negative, n_positive = ranked.agg(
        *(F.count_if(F.col("label") == label) for label in (0, 1))
    ).first()
    pair_ids = labels.sparkSession.range(
        (
            PAIRS_PER_DOCUMENT * max(n_negative, n_positive)
            if n_negative and n_positive
            else 0
        ),
        numPartitions=1,
    )
    base_rank = F.expr(f"id div {PAIRS_PER_DOCUMENT}")
    offset = F.col("id") % PAIRS_PER_DOCUMENT
    pair_ranks = pair_ids.select(
        (base_rank % n_positive).alias("good"),
        ((base_rank + offset) % n_negative).alias("bad"),
    )
    winners = ranked.filter("label = 1").selectExpr("place AS good", "doc_id AS winner")
    losers = ranked.filter("label = 0").selectExpr("place AS bad", "doc_id AS loser")
    return (
        pair_ranks.join(F.broadcast(winners), "good")
        .join(F.broadcast(losers), "bad")
        .select("winner", "loser")
    )


def fit_ranker(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> QualityRanker:
    """Minimise the logistic loss on the feature differences of ``(winner, loser)`` pairs of document ids.

    The model is fitted on a sample of at most ``max_pairs`` pairs. Duplicate and conflicting pairs each count as an
    observation. Pairs with an unknown document id are ignored. With no pairs, all documents get the same utility.
    """

    def extract_feature_vectors(texts: pa.Array) -> pa.Array:
        return pa.array(list(_feature_matrix(texts)), pa.list_(pa.float64()))

    with scratch_tables(docs.sparkSession) as scratch:
        non_null_pairs = preferences.select("winner", "loser").dropna()
        pairs = scratch.keep(
            non_null_pairs.orderBy(
                F.xxhash64("winner", "loser"), "winner", "loser"
            ).limit(max_pairs)
        )
        paired_docs = join_sample_texts(
            docs,
            pairs.select(
                F.explode(F.array("winner", "loser")).alias("doc_id")
            ).distinct(),
        )
        features = dict(
            paired_docs.select(
                "doc_id", map_texts(extract_feature_vectors, "text", "array<double>")
            ).collect()
        )
        valid_pairs = sorted(
            (winner, loser)
            for winner, loser in pairs.collect()
            if winner in features and loser in features
        )
    differences = np.array(
        [
            np.subtract(features[winner], features[loser])
            for winner, loser in valid_pairs
        ]
    )
    return QualityRanker(
        fit_logistic(
            differences.reshape(-1, len(FEATURE_NAMES)),
            np.ones(len(valid_pairs)),
            L2_PENALTY,
        )
    )


def _utility_bin() -> Column:
    clipped = F.greatest(
        F.least("utility", F.lit(UTILITY_BOUND)), F.lit(-UTILITY_BOUND)
    )
    return F.floor(clipped / UTILITY_STEP).alias("step")


def utility_quantile(utilities: DataFrame, fraction: float) -> float:
    """Return the highest threshold with at most ``fraction`` of the rows below it, midway between the adjacent rows."""
    histogram = np.array(
        sorted(utilities.groupBy(_utility_bin()).count().collect())
    ).reshape(-1, 2)
    if not len(histogram):
        return 0.0
    bins, counts = histogram.T
    n_below = np.searchsorted(
        np.cumsum(counts), fraction * counts.sum() * (1 + 1e-12), side="right"
    )
    last_below, first_above = np.concatenate([[bins[0] - 1], bins, [bins[-1] + 1]])[
        n_below : n_below + 2
    ]
    return float(last_below + 1 + first_above) / 2 * UTILITY_STEP


def find_best_drop_fraction(utilities: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of all rows to drop that minimises label errors, taking the middle candidate on ties."""
    labelled = join_skewed(utilities, clean_labels(labels), "doc_id", "left")
    counts = labelled.groupBy(_utility_bin()).agg(
        F.count("*"), *(F.count_if(F.col("label") == label) for label in (0, 1))
    )
    cum_total, cum_negative, cum_positive = np.cumsum(
        [(0, 0, 0), *(row[1:] for row in sorted(counts.collect()))], axis=0
    ).T
    errors = cum_positive + cum_negative[-1] - cum_negative
    best_indices = np.flatnonzero(errors == errors.min())
    return (
        float(cum_total[best_indices[(len(best_indices) - 1) // 2]] / cum_total[-1])
        if cum_negative[-1] and cum_positive[-1]
        else 0.0
    )


def score_quality(
    docs: DataFrame, ranker: QualityRanker, drop: float | DataFrame
) -> DataFrame:
    """Score each row and return its ``doc_id``, ``utility``, ``score`` and ``kept``.

    ``drop`` is the fraction of the corpus to reject, or a ``(doc_id, label)`` DataFrame used to tune that fraction;
    single-class labels reject nothing. ``score`` is the probability of being preferred to a document at that quantile,
    so rows scoring at least 0.5 are kept. Rows tied at the quantile, such as duplicates, are all kept. Null text is
    scored as empty, long texts are not truncated, other columns are ignored, and empty input gives empty output.
    """
    utilities = checkpoint(
        select_texts(docs, "doc_id").select("doc_id", ranker.utility().alias("utility"))
    )
    drop_fraction = (
        find_best_drop_fraction(utilities, drop)
        if isinstance(drop, DataFrame)
        else drop
    )
    score = 1 / (
        1 + F.exp(utility_quantile(utilities, drop_fraction) - F.col("utility"))
    )
    return utilities.withColumns({"score": score, "kept": score >= 0.5})
