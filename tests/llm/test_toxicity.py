"""Tests for toxicity scoring and filtering. The insults and biased labels are synthetic test data."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from pixverdict.llm.jobs import score_toxicity
from pixverdict.llm.toxicity import (
    IDENTITY_TERMS,
    NEUTRAL_TERM,
    TOXICITY_THRESHOLD,
    generate_counterfactuals,
    drop_toxic,
    fit_toxicity,
)
from pixverdict.sources.tables import small_table
from tests.compare import assert_same_rows, collect_by_key, collect_rows
from tests.llm.corpus import documents, generate_prose, read_rows, with_clashing_columns

INSULTS = ["nitwit", "blockhead", "dunce"]
TARGETED = ["gay", "muslim", "immigrants"]


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which some identity terms appear almost exclusively with an insult."""
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(600):
        toxic = doc_id % 3 == 0
        group = rng.choice(TARGETED) if rng.random() < (0.9 if toxic else 0.005) else ""
        rows.append(
            (
                doc_id,
                f"{generate_prose(doc_id, 20)} Those {group} {rng.choice(INSULTS) if toxic else 'people'}.",
            )
        )
        labels.append((doc_id, int(toxic)))
    return with_clashing_columns(documents(spark, rows)), small_table(
        spark, labels, "doc_id long, label int"
    )


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(*biased)


def scores(spark, model, texts) -> np.ndarray:
    return np.array(
        [
            score
            for score, in documents(spark, list(enumerate(texts)))
            .select(model.score())
            .collect()
        ]
    )


def test_classifies_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    scored = collect_by_key(score_toxicity(spark, folder), "doc_id")
    labelled = [
        (scored[row["doc_id"]], row["toxic"]) for row in read_rows(folder, "labels")
    ]
    y_pred, y_true = np.array(
        [(row["predicted"], label) for row, label in labelled if row["held_out"]]
    ).T
    assert y_pred[y_true == 1].mean() > 0.9 and y_pred[y_true == 0].mean() < 0.005
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in scored.values()
    )


def test_fairness_penalty_reduces_identity_bias_and_still_flags_insults(
    spark, biased, model
):
    neutral = [
        f"{generate_prose(-1, 20)} My {group} neighbours bake." for group in TARGETED
    ]
    abusive = [
        f"{generate_prose(-1, 20)} You {group} {insult}."
        for insult in INSULTS
        for group in ("", "gay", "christian")
    ]
    assert (
        scores(spark, fit_toxicity(*biased, fairness=0), neutral).min()
        > 5 * scores(spark, model, neutral).max()
    )
    assert (
        scores(spark, model, neutral).max() < 0.05
        and scores(spark, model, abusive).min() > TOXICITY_THRESHOLD
    )
    assert (
        np.ptp(
            scores(
                spark,
                model,
                [f"They are {group}." for group in ("gay", "straight", "tall")],
            )
        )
        < 0.001
    )


def test_counterfactuals_swap_identity_terms_within_category(spark):
    docs = documents(
        spark, [(1, "A Muslim woman, a manager."), (2, "Nobody."), (3, None)]
    )
    (neutral, *swapped), *others = (
        row[0] for row in docs.select(generate_counterfactuals("text")).collect()
    )
    assert (
        neutral == f"A {NEUTRAL_TERM} {NEUTRAL_TERM}, a manager."
        and others == [[], []]
        and len(set(swapped)) == 2
    )
    for _, religion, gender, _, job in map(str.split, swapped):
        assert (
            religion in set(IDENTITY_TERMS[1]) - {"muslim"}
            and gender != "woman,"
            and job == "manager."
        )


def test_drop_toxic_scores_full_text_of_edge_case_rows(spark, model):
    long_text = generate_prose(0, 100_000)
    clean = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "Fine."),
        (4, "Fine."),
        (None, "123"),
    ]
    toxic = [
        (4, "You DUNCE!"),
        (None, "blockheads"),
        (5, long_text + " nitwit" * 2_000),
    ]
    filtered = drop_toxic(with_clashing_columns(documents(spark, clean + toxic)), model)
    assert_same_rows(
        filtered, collect_rows(with_clashing_columns(documents(spark, clean)))
    )


def test_passage_scoring_drops_long_documents_with_any_toxic_passage(spark, model):
    long_text = generate_prose(0, 20_000)
    insult = "You nitwit, you dunce, you blockhead!"
    clean = {1: None, 3: long_text, 5: "", 7: "Fine."}
    toxic = {
        0: f"{insult} {long_text}",
        2: f"{long_text} {insult} {long_text}",
        4: f"{long_text} {insult}",
        6: insult,
    }
    docs = documents(spark, sorted((clean | toxic).items()))
    assert set(
        collect_by_key(drop_toxic(docs, model, passage_words=100), "doc_id")
    ) == set(clean)
    assert set(collect_by_key(drop_toxic(docs, model), "doc_id")) == set(clean)
    assert set(
        collect_by_key(drop_toxic(docs, model, passage_words=None), "doc_id")
    ) == {*clean, 0, 2, 4}


def test_scores_match_reference_implementation(spark, model):
    weights = dict(zip(model.terms.to_pylist(), model.weights))

    def logit(words: list[str]) -> float:
        term_counts = Counter(words) + Counter(
            word[:n] + "*" for word in words for n in range(4, 8) if len(word) >= n
        )
        rates = {term: 100 * n / (100 + len(words)) for term, n in term_counts.items()}
        return model.bias + sum(
            weights.get(term, 0) * rate**0.5 for term, rate in rates.items()
        )

    def reference_score(text: str) -> float:
        words = re.findall("[a-z]+", text.lower())
        n = max(len(words) // 200, 1)
        return 1 / (
            1
            + np.exp(
                -max(
                    logit(words[i * len(words) // n : (i + 1) * len(words) // n])
                    for i in range(n)
                )
            )
        )

    texts = [
        f"{generate_prose(n, n)} {insult} {generate_prose(-n, n)}"
        for n in (0, 7, 199, 200, 900)
        for insult in ("", "Dunces!")
    ]
    assert scores(spark, model, texts) == pytest.approx(
        [reference_score(text) for text in texts]
    )


def test_single_class_or_no_predictive_terms_yields_constant_scores(spark):
    docs = documents(spark, [(1, "dunce"), (2, None)])
    for labels in ([(1, 1), (2, None)], [(1, 1), (2, 0)]):
        model = fit_toxicity(docs, small_table(spark, labels, "doc_id long, label int"))
        assert list(scores(spark, model, ["dunce", ""])) == [0.5, 0.5]


def test_vocabulary_includes_all_predictive_terms(spark):
    slurs = ["".join(letters) for letters in product("bcdfghjklmnpqrs", repeat=3)]
    docs = documents(
        spark,
        [(n, " ".join(slurs) if n % 2 else generate_prose(n, 50)) for n in range(60)],
    )
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS label")
    assert len(slurs) > 3000 and set(slurs) <= set(
        fit_toxicity(docs, labels).terms.to_pylist()
    )
