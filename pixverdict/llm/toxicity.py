"""A toxicity classifier regularised against identity-term bias.

Some identity terms appear mostly in toxic training examples, so a naive classifier learns to flag the terms themselves.
To counter this, each labelled text is paired with copies that swap its identity terms, and logit differences are
penalised (counterfactual logit pairing; Garg et al., 2019). The model is linear in word and stem features, and its
vocabulary is learned from the labelled data alone.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixverdict.llm.logistic import logistic_loss, minimize, sigmoid
from pixverdict.llm.rows import ensure_min_partitions, sample_labels, join_sample_texts
from pixverdict.llm.words import (
    TokenizedTexts,
    tokenize_letters,
    map_texts,
    lookup_indices,
    slice_text_batches,
)
from pixverdict.runtime import ship_package
from pixverdict.sources.scratch import scratch_tables

# Terms for groups of people. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "homosexual",
        "heterosexual",
        "straight",
        "transgender",
        "nonbinary",
    ),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "protestant",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "protestants",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "hispanic",
        "arab",
        "mexican",
        "indian",
        "chinese",
        "american",
    ),
    ("woman", "man", "girl", "boy", "immigrant", "refugee", "citizen"),
    ("women", "men", "girls", "boys", "immigrants", "refugees", "citizens"),
    ("female", "male", "blind", "deaf", "disabled", "autistic", "elderly", "young"),
)
# Replaces every identity term in one counterfactual, so the terms are learned as neutral rather than equally toxic.
NEUTRAL_TERM = "ordinary"
SWAPS_PER_TEXT = 2

TOXICITY_THRESHOLD = 0.7
# Short enough to detect a brief toxic span, but long enough that an incidental term does not dominate the score.
PASSAGE_WORDS = 200
STEM_LENGTHS = (4, 5, 6, 7)
# Minimum G-test statistic for a term's association with toxic texts (p = 0.001).
MIN_EVIDENCE = 10.8
L2_PENALTY = 1e-4


@dataclass(frozen=True)
class _SparseMatrix:
    """A sparse document-term matrix in coordinate (COO) format."""

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    n_rows: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.terms], self.n_rows)

    def transposed_times(self, row_grads: np.ndarray, n_terms: int) -> np.ndarray:
        return np.bincount(self.terms, self.values * row_grads[self.rows], n_terms)

    def to_arrow(self) -> pa.ListArray:
        fields = [self.terms.astype(np.int32), self.values.astype(np.float32)]
        offsets = np.searchsorted(self.rows, np.arange(self.n_rows + 1))
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ["term", "value"])
        )

    @classmethod
    def from_arrow(cls, lists: pa.ChunkedArray) -> _SparseMatrix:
        rows = np.repeat(
            np.arange(len(lists), dtype=np.int32),
            pc.list_value_length(lists).to_numpy(),
        )
        terms, values = (field.to_numpy() for field in pc.list_flatten(lists).flatten())
        return cls(rows, terms, values, len(lists))


def _term_forms(words: pa.Array) -> list[pa.Array]:
    """Return the words and their stems of each length, written as ``stem*``. A stem is null if the word is too short."""
    lengths = pc.utf8_length(words)
    stems = (
        pc.if_else(
            pc.greater_equal(lengths, n), pc.utf8_slice_codeunits(words, 0, n), None
        )
        for n in STEM_LENGTHS
    )
    return [words, *(pc.binary_join_element_wise(stem, "*", "") for stem in stems)]


def _count_terms(tokens: TokenizedTexts, terms: pa.Array) -> _SparseMatrix:
    packed_coords = []
    for form in _term_forms(tokens.vocabulary):
        term_ids = lookup_indices(form, terms)[tokens.ids]
        packed_coords.append(
            tokens.owners[term_ids >= 0] << 32 | term_ids[term_ids >= 0]
        )
    packed_coords, counts = np.unique(np.concatenate(packed_coords), return_counts=True)
    return _SparseMatrix(
        *np.divmod(packed_coords, 1 << 32), counts, len(tokens.lengths)
    )


def _extract_features(tokens: TokenizedTexts, terms: pa.Array) -> _SparseMatrix:
    """Return the square root of each term's rate per 100 words, so incidental matches in long texts do not accumulate."""
    counts = _count_terms(tokens, terms)
    rates = 100 * counts.values / (100 + tokens.lengths[counts.rows])
    return _SparseMatrix(counts.rows, counts.terms, np.sqrt(rates), counts.n_rows)


@dataclass(frozen=True)
class ToxicityModel:
    terms: pa.Array
    weights: np.ndarray
    bias: float

    def score(
        self, text: Column | str = "text", passage_words: int | None = PASSAGE_WORDS
    ) -> Column:
        """Return the probability that each text is toxic. Nulls score the same as texts with no known terms.

        Each text is split into evenly sized passages of at least ``passage_words`` words and gets the maximum passage
        score, so clean content cannot dilute toxic content. Passing None scores the text as a single passage, which
        gives fewer false positives but misses short toxic spans in long texts.
        """

        def predict_proba(tokens: TokenizedTexts) -> np.ndarray:
            return sigmoid(
                _extract_features(tokens, self.terms).times(self.weights) + self.bias
            )

        def score_batch(texts: pa.Array) -> pa.Array:
            if not passage_words:
                return pa.array(predict_proba(tokenize_letters(texts)))
            passages, text_offsets = tokenize_letters(texts).passages(passage_words)
            return pa.array(np.maximum.reduceat(predict_proba(passages), text_offsets))

        return map_texts(score_batch, text, "double")


def generate_counterfactuals(
    text: Column | str, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> Column:
    """Return copies of a text with each identity term replaced by another from its category or by ``NEUTRAL_TERM``.

    Texts with no identity terms produce an empty array.
    """
    replacements = {
        term: sorted(set(category) - {term}) or [NEUTRAL_TERM]
        for category in identity_terms
        for term in category
    }
    word_pattern = re.compile(r"[^\W\d_]+")

    def swap_identity_terms(text: str, choice: int | None) -> str:
        def replace(match: re.Match) -> str:
            if (options := replacements.get(match[0].lower())) is None:
                return match[0]
            return NEUTRAL_TERM if choice is None else options[choice % len(options)]

        return word_pattern.sub(replace, text)

    def generate_batch(texts: pa.Array) -> pa.Array:
        tokens = tokenize_letters(texts)
        variants = [[] for _ in texts]
        is_identity_term = (
            lookup_indices(
                tokens.vocabulary, pa.array(list(replacements), pa.string())
            )[tokens.ids]
            >= 0
        )
        for row in np.unique(tokens.owners[is_identity_term]):
            text = texts[row].as_py()
            seed = zlib.crc32(text.encode())
            variants[row] = [
                swap_identity_terms(text, choice)
                for choice in (None, *range(seed, seed + SWAPS_PER_TEXT))
            ]
        return pa.array(variants, pa.list_(pa.string()))

    return map_texts(generate_batch, text, "array<string>")


def _select_toxic_terms(examples: DataFrame, n_clean: int, n_toxic: int) -> pa.Table:
    """Return all terms with a significantly higher document rate in toxic than in clean texts, and the log rate ratio."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            tokens, labels = tokenize_letters(batch["text"]), batch["label"].to_numpy()
            terms = (
                pa.concat_arrays(_term_forms(tokens.vocabulary)).drop_null().unique()
            )
            matrix = _count_terms(tokens, terms)
            clean, toxic = (
                np.bincount(
                    matrix.terms[labels[matrix.rows] == y], minlength=len(terms)
                )
                for y in (0, 1)
            )
            yield pa.record_batch({"term": terms, "clean": clean, "toxic": toxic})

    def log_likelihood_ratio(clean: Column, toxic: Column) -> Column:
        pooled_rate = (clean + toxic) / (n_clean + n_toxic)
        class_counts = ((clean, n_clean), (toxic, n_toxic))
        return sum(
            F.when(n > 0, n * F.log(n / (pooled_rate * n_texts))).otherwise(0)
            for n, n_texts in class_counts
        )

    counts = examples.select("text", "label").mapInArrow(
        count_doc_frequencies, "term string, clean long, toxic long"
    )
    clean, toxic = F.sum("clean"), F.sum("toxic")
    g_statistic = 2 * (
        log_likelihood_ratio(clean, toxic)
        + log_likelihood_ratio(n_clean - clean, n_toxic - toxic)
    )
    log_ratio = F.log((toxic / n_toxic + 1 / n_clean) / ((clean + 1) / n_clean))
    term_stats = counts.groupBy("term").agg(
        g_statistic.alias("evidence"), log_ratio.alias("ratio")
    )
    toxic_terms = term_stats.filter(
        (F.col("ratio") > 0) & (F.col("evidence") >= MIN_EVIDENCE)
    )
    return toxic_terms.orderBy(F.desc("evidence"), "term").toArrow()


def _fit(
    features: _SparseMatrix,
    labels: np.ndarray,
    pairs: tuple[_SparseMatrix, _SparseMatrix],
    scales: np.ndarray,
    fairness: float,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias using balanced class weights. Terms with a larger scale are regularised less."""
    sample_weights, (originals, counterfactuals) = (
        0.5 / np.bincount(labels)[labels],
        pairs,
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefs, bias = params[:-1], params[-1]
        weights = coefs * scales
        loss, logit_grads = logistic_loss(
            features.times(weights) + bias, labels, sample_weights
        )
        logit_diffs = originals.times(weights) - counterfactuals.times(weights)
        pair_grads = fairness * logit_diffs / max(len(logit_diffs), 1)
        components = (
            (features, logit_grads),
            (originals, pair_grads),
            (counterfactuals, -pair_grads),
        )
        gradient = scales * sum(
            matrix.transposed_times(row_grads, len(coefs))
            for matrix, row_grads in components
        )
        return loss + (
            pair_grads @ logit_diffs + L2_PENALTY * (coefs @ coefs)
        ) / 2, np.append(gradient + L2_PENALTY * coefs, logit_grads.sum())

    best_params = minimize(objective, len(scales) + 1)
    return best_params[:-1] * scales, float(best_params[-1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    fairness: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = 10_000,
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` using ``labels`` of ``(doc_id, label)``, where 1 means toxic.

    The model is fitted on a sample of at most ``max_examples`` labelled rows, up to half from each class, and includes
    every term significantly associated with toxicity in that sample. ``fairness`` is the weight of the counterfactual
    penalty; 0 disables it. Null and conflicting labels are ignored. If either class is empty, every text scores 0.5.
    """
    ship_package(docs.sparkSession)
    with scratch_tables(docs.sparkSession) as scratch:
        examples = scratch.keep(
            join_sample_texts(docs, sample_labels(labels, max_examples // 2))
        )
        n_clean, n_toxic = examples.agg(
            *(F.count_if(F.col("label") == label) for label in (0, 1))
        ).first()
        if not (n_clean and n_toxic):
            return ToxicityModel(pa.array([], pa.string()), np.zeros(0), 0.0)
        toxic_terms = _select_toxic_terms(examples, n_clean, n_toxic)
        terms = toxic_terms["term"].combine_chunks()

        def featurize(column: str) -> Column:
            ddl = "array<struct<term:int,value:float>>"
            return map_texts(
                lambda texts: _extract_features(
                    tokenize_letters(texts), terms
                ).to_arrow(),
                column,
                ddl,
            ).alias(column)

        sample = (
            examples.select("doc_id", "label", featurize("text"))
            .toArrow()
            .sort_by("doc_id")
        )
        variants = examples.select(
            "doc_id",
            "text",
            F.explode(generate_counterfactuals("text", identity_terms)).alias(
                "swapped"
            ),
        )
        pairs = (
            scratch.keep(variants)
            .select("doc_id", featurize("text"), featurize("swapped"))
            .toArrow()
            .sort_by("doc_id")
        )
    pair_features = _SparseMatrix.from_arrow(pairs["text"]), _SparseMatrix.from_arrow(
        pairs["swapped"]
    )
    features = _SparseMatrix.from_arrow(sample["text"])
    scales = toxic_terms["ratio"].to_numpy()
    return ToxicityModel(
        terms,
        *_fit(features, sample["label"].to_numpy(), pair_features, scales, fairness),
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = TOXICITY_THRESHOLD,
    passage_words: int | None = PASSAGE_WORDS,
) -> DataFrame:
    """Return the rows whose passages all score below ``threshold``. The filter needs no shuffle.

    Scores depend only on the text, so duplicate rows are kept or dropped together. Rows exactly at the threshold are
    dropped. Null and empty texts score the same as texts with no known terms. All columns are preserved, and empty
    input produces empty output.
    """
    return ensure_min_partitions(docs).filter(
        model.score("text", passage_words) < threshold
    )
