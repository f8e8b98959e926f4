"""Detect and redact PII using only built-in Spark expressions and no shuffle.

High-recall patterns generate overlapping candidate spans. Candidates that pass a strict rule for their kind are always
accepted. The rest are scored by boosted trees on format and context features, and accepted if their calibrated
probability meets the threshold for their kind.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixverdict.functions.columns import let
from pixverdict.llm.boosting import BoostedTrees
from pixverdict.llm.logistic import fit_logistic, sigmoid
from pixverdict.llm.pii_candidates import (
    PII_KINDS,
    find_candidates,
    features,
    is_confirmed_by_rule,
    running,
)
from pixverdict.llm.rows import ensure_min_partitions, select_texts, sanitize_text
from pixverdict.operators.partitioning import compute_once

# One in this many texts is held out from training for calibration.
CALIBRATION_FOLDS = 3
CALIBRATION_L2_PENALTY = 1e-3
UNREACHABLE_THRESHOLD = 2.0


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees, a linear margin-to-log-odds calibration, and a probability threshold for each of ``PII_KINDS``."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: list[float]

    def probability(self, candidate: Column) -> Column:
        return 1 / (
            1
            + F.exp(
                -self.slope * self.trees.margin(features(candidate)) - self.intercept
            )
        )


RULES_ONLY_MODEL = PiiModel(
    BoostedTrees([]), 0.0, 0.0, [UNREACHABLE_THRESHOLD] * len(PII_KINDS)
)


def _threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest probability threshold, at least 0.5, that achieves the target ``precision``."""
    order = np.argsort(-probabilities)[: np.sum(probabilities >= 0.5)]
    sorted_probs = probabilities[order]
    meets_precision = np.cumsum(labels[order]) >= precision * np.arange(
        1, len(order) + 1
    )
    cutoffs = np.flatnonzero(meets_precision & (np.diff(sorted_probs, append=0) < 0))
    if not len(cutoffs):
        return UNREACHABLE_THRESHOLD
    return (
        0.5
        if cutoffs[-1] == len(order) - 1
        else float(sorted_probs[cutoffs[-1] : cutoffs[-1] + 2].mean())
    )


def fit_pii(
    annotated: DataFrame, precision: float = 0.98, max_candidates: int = 50_000
) -> PiiModel:
    """Train a PII model on rows of ``text`` and ground-truth ``spans`` of ``(kind, start, end)``.

    The model is fitted on a sample of at most ``max_candidates`` labelled candidates. A third is held out for
    calibration (Platt, 1999) and for choosing per-kind thresholds that achieve ``precision``. A kind with no such
    threshold falls back to its strict rule, as do all kinds if there is no training data.
    """
    candidate = F.col("found")
    same_kind_spans = F.filter(
        "spans", lambda span: span["kind"] == F.lit(list(PII_KINDS))[candidate["kind"]]
    )

    def any_span_matches(predicate: Callable[[Column], Column]) -> Column:
        return F.coalesce(F.exists(same_kind_spans, predicate), F.lit(False))

    is_exact = any_span_matches(
        lambda span: (span["start"] == candidate["start"])
        & (span["end"] == candidate["end"])
    )
    # A partial match inside a ground-truth span is neither a positive nor a negative example.
    is_within = any_span_matches(
        lambda span: (span["start"] <= candidate["start"])
        & (span["end"] >= candidate["end"])
    )
    texts = compute_once(annotated.select("text", "spans"), text=sanitize_text())
    candidates = texts.withColumn("draw", F.xxhash64("text")).withColumn(
        "found", F.explode(find_candidates(F.col("text")))
    )
    key_cols = ["draw", "found.generator", "found.start", "found.kind"]
    labelled = candidates.filter(is_exact | ~is_within).select(
        *key_cols, is_exact.alias("y"), features(candidate).alias("x")
    )
    rows = (
        labelled.orderBy("draw", "generator", "start").limit(max_candidates).collect()
    )
    if not rows:
        return RULES_ONLY_MODEL
    text_hashes, _, _, kinds, labels, examples = map(np.array, zip(*rows))
    held_out = text_hashes % CALIBRATION_FOLDS == 0
    trees = BoostedTrees.fit(examples[~held_out], labels[~held_out])
    kinds, labels, margins = (
        kinds[held_out],
        labels[held_out],
        trees.predict(examples[held_out]),
    )
    slope, intercept = fit_logistic(
        np.column_stack([margins, np.ones_like(margins)]),
        labels,
        CALIBRATION_L2_PENALTY,
    )
    probs = sigmoid(slope * margins + intercept)
    thresholds = [
        _threshold_for_precision(probs[kinds == kind], labels[kinds == kind], precision)
        for kind in range(len(PII_KINDS))
    ]
    return PiiModel(trees, float(slope), float(intercept), thresholds)


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of span end offsets, where element ``i`` covers the first ``i`` spans."""
    return running(F.array_prepend(spans["end"], 0), F.greatest)


def _with_spans(texts: DataFrame, model: PiiModel) -> DataFrame:
    def score_candidate(candidate: Column) -> Column:
        def build_span(is_confirmed: Column) -> Column:
            # Sorting by these fields puts each span after all spans that contain it.
            sort_keys = [
                candidate["start"].alias("start"),
                (-candidate["end"]).alias("shortness"),
                (~is_confirmed).alias("learned"),
            ]
            probability = F.when(is_confirmed, 1.0).otherwise(
                model.probability(candidate)
            )
            return F.struct(
                *sort_keys,
                candidate["kind"].alias("kind"),
                candidate["end"].alias("end"),
                probability.alias("chance"),
            )

        return let(is_confirmed_by_rule(candidate), build_span)

    def is_accepted(span: Column) -> Column:
        return ~span["learned"] | (
            span["chance"] >= F.lit(model.thresholds)[span["kind"]]
        )

    def drop_covered_spans(max_ends: Column) -> Column:
        return F.filter(
            "spans", lambda span, i: ~span["learned"] | (span["end"] > max_ends[i])
        )

    def compare_spans(a: Column, b: Column) -> Column:
        return F.when(a["start"] == b["start"], a["kind"] - b["kind"]).otherwise(
            a["start"] - b["start"]
        )

    def format_span(span: Column) -> Column:
        return F.struct(
            F.lit(list(PII_KINDS))[span["kind"]].alias("kind"),
            *(span[field].alias(field) for field in ("start", "end", "learned")),
            span["chance"].alias("probability"),
        )

    steps = (
        find_candidates(F.col("text")),
        F.sort_array(F.filter(F.transform("spans", score_candidate), is_accepted)),
        F.transform(
            F.array_sort(
                let(_running_max_end(F.col("spans")), drop_covered_spans), compare_spans
            ),
            format_span,
        ),
    )
    for step in steps:
        texts = compute_once(texts, spans=step)
    return texts


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` of ``(kind, start, end, learned, probability)``.

    Spans are sorted by start, then kind. Offsets are zero-based code point positions with an exclusive end. Spans that
    pass a strict rule are always returned, even if they overlap; a ``learned`` span is dropped if another span covers
    it. Null or empty texts have no spans. Duplicate rows and rows with a null id each produce an output row, other
    columns are ignored, and empty input gives empty output.
    """
    return _with_spans(select_texts(docs, "doc_id"), model).drop("text")


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``. Overlapping spans merge into one marker with the first span's kind."""

    def replace_spans(code_points: Column, max_ends: Column) -> Column:
        # UTF-32 is fixed-width, so slicing needs no scan from the start. The decoder strips a leading byte order mark.
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = F.substring(code_points, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), byte_slice), "UTF-32")

        def build_redacted_chunk(span: Column, i: Column) -> Column:
            marker = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(slice_text(max_ends[i], span["start"]), marker),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(spans, build_redacted_chunk), ""), suffix
        )

    redacted = let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(
            _running_max_end(spans), lambda max_ends: replace_spans(utf32, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted)


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace PII spans with markers such as ``[EMAIL]`` and ``[PHONE]``, and update ``n_chars`` if present.

    Rows with no PII or a null text are unchanged. Duplicate rows are preserved, other columns pass through regardless
    of their names, and empty input gives empty output.
    """
    aliases = {name: f"column_{i}" for i, name in enumerate(docs.columns)}
    rows = (
        ensure_min_partitions(docs)
        .toDF(*aliases.values())
        .withColumn("text", sanitize_text(aliases["text"]))
    )
    redacted = compute_once(
        _with_spans(rows, model), text=_redact_spans(F.col("text"), F.col("spans"))
    )
    updates = {"text": F.col("text"), "n_chars": F.length("text")}
    merged = redacted.withColumns(
        {
            aliases[name]: F.coalesce(updates[name], aliases[name])
            for name in updates
            if name in aliases
        }
    )
    return merged.select(*aliases.values()).toDF(*aliases)
