from collections import Counter

import numpy as np
import pytest

from pixverdict.llm.jobs import rank_quality
from pixverdict.llm.quality_ranker import (
    L2_PENALTY,
    fit_ranker,
    preferences_from_labels,
    score_quality,
    extract_text_features,
    utility_quantile,
)
from pixverdict.sources.tables import small_table
from tests.compare import collect_by_key, collect_rows
from tests.llm.corpus import documents, generate_prose, read_rows, with_clashing_columns

PAIR_SCHEMA = "winner long, loser long"


def spoilt(seed: int, noise_level: int) -> str:
    """Generate prose with ``noise_level`` of every ten words replaced by symbols."""
    return " ".join(
        "$$$" if i % 10 < noise_level else word
        for i, word in enumerate(generate_prose(seed, 200).split())
    )


@pytest.fixture(scope="module")
def ranker(spark):
    docs_df = with_clashing_columns(
        documents(spark, [(n, spoilt(n, n % 5)) for n in range(100)])
    )
    preferences = [(n, n + 1) for n in range(99) if n % 5 < 4] + [
        (1, 0),
        (0, 1),
        (None, 3),
        (3, 999),
    ]
    return fit_ranker(docs_df, small_table(spark, preferences, PAIR_SCHEMA))


def test_classifies_held_out_documents_by_quality(spark, data_dir):
    scored = collect_by_key(rank_quality(spark, data_dir), "doc_id")
    labelled = [
        (scored[row["doc_id"]], row["quality"]) for row in read_rows(data_dir, "labels")
    ]
    predicted, labels = np.array(
        [(row["predicted"], label) for row, label in labelled if row["held_out"]]
    ).T
    assert predicted[labels == 1].mean() > 0.98 and predicted[labels == 0].mean() < 0.1
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in scored.values()
    )


def test_recovers_full_ranking_from_adjacent_pairs_and_applies_quantile_threshold(
    spark, ranker
):
    docs_df = documents(spark, [(n, spoilt(1000 + n, n % 5)) for n in range(50)])
    scored = sorted(
        collect_rows(score_quality(docs_df, ranker, 0.4)), key=lambda row: -row["score"]
    )
    assert [row["doc_id"] % 5 for row in scored] == sorted(n % 5 for n in range(50))
    assert [row["kept"] for row in scored] == [True] * 30 + [False] * 20


@pytest.mark.parametrize(
    ("share", "n_below"), [(0, 0), (0.2, 1), (0.5, 1), (0.8, 4), (1, 5)]
)
def test_ties_at_the_quantile_are_kept(spark, share, n_below):
    values = [-3.0, 1.0, 1.0, 1.0, 2.5]
    threshold = utility_quantile(
        small_table(spark, [(value,) for value in values], "utility double"), share
    )
    assert sum(value < threshold for value in values) == n_below


def test_preference_pairs_are_bounded_and_cover_all_documents(spark):
    labels_df = small_table(
        spark, [(n, int(n >= 20)) for n in range(120)], "doc_id long, label int"
    )
    winners, losers = zip(*preferences_from_labels(labels_df).collect())
    assert Counter(winners) == dict.fromkeys(range(20, 120), 8) and set(losers) == set(
        range(20)
    )
    assert preferences_from_labels(labels_df, max_pairs=80).count() == 80
    assert preferences_from_labels(labels_df.filter("label = 1")).count() == 0


def test_scores_every_edge_case_row(spark, ranker):
    rows = [
        (1, None),
        (2, ""),
        (None, generate_prose(0, 200_000)),
        (3, "$$$ " * 50),
        (3, "$$$ " * 50),
    ]
    scored = collect_rows(
        score_quality(with_clashing_columns(documents(spark, rows)), ranker, 0.4)
    )
    score_by_id = {row["doc_id"]: row["score"] for row in scored}
    assert (
        len(scored) == 5
        and score_by_id[1] == score_by_id[2]
        and score_by_id[3] < 0.5 < score_by_id[None]
    )


def test_all_documents_tie_and_are_kept_without_preferences(spark):
    docs_df = documents(spark, [(1, "a"), (2, "$$$")])
    scored = collect_rows(
        score_quality(
            docs_df, fit_ranker(docs_df, small_table(spark, [], PAIR_SCHEMA)), 0.5
        )
    )
    assert [(row["utility"], row["kept"]) for row in scored] == [(0, True)] * 2


def reference_weights(differences: np.ndarray) -> np.ndarray:
    """Fit L2-regularized maximum-likelihood weights using Newton's method."""
    weights = np.zeros(differences.shape[1])
    for _ in range(30):
        residuals = 1 / (1 + np.exp(differences @ weights))
        gradient = L2_PENALTY * weights - residuals @ differences / len(residuals)
        hessian = L2_PENALTY * np.eye(len(weights)) + (
            differences.T * residuals * (1 - residuals)
        ) @ differences / len(residuals)
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def test_utilities_scores_and_threshold_match_reference(spark):
    texts = [spoilt(n, n % 6) for n in range(60)]
    pairs = np.random.default_rng(0).integers(60, size=(300, 2)).tolist()
    # Add label noise: every tenth pair prefers the lower-quality text.
    preferences = [
        tuple(sorted(pair, key=lambda n: n % 6, reverse=i % 10 == 0))
        for i, pair in enumerate(pairs)
    ]
    features = np.array([list(extract_text_features(text).values()) for text in texts])
    utilities = features @ reference_weights(
        np.array([features[winner] - features[loser] for winner, loser in preferences])
    )
    threshold = np.sort(utilities)[19:21].mean()

    docs_df = documents(spark, list(enumerate(texts)))
    scored = collect_by_key(
        score_quality(
            docs_df,
            fit_ranker(docs_df, small_table(spark, preferences, PAIR_SCHEMA)),
            1 / 3,
        ),
        "doc_id",
    )
    for n, utility in enumerate(utilities):
        expected = (utility, 1 / (1 + np.exp(threshold - utility)))
        assert (scored[n]["utility"], scored[n]["score"]) == pytest.approx(
            expected, abs=1e-3
        )
        assert scored[n]["kept"] == (utility > threshold)
