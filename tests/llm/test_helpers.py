import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pixverdict.llm import rows
from pixverdict.llm.logistic import fit_logistic, sigmoid
from pixverdict.llm.words import (
    PLAIN_WORD,
    TokenizedTexts,
    bounded_slices,
    tokenize_letters,
    tokenize_plain,
)
from pixverdict.sources.tables import small_table


def as_lists(tokenized: TokenizedTexts) -> list[list[str]]:
    tokens = tokenized.vocabulary.take(tokenized.ids).to_pylist()
    return [
        tokens[start:end] for start, end in zip(tokenized.bounds, tokenized.bounds[1:])
    ]


@pytest.fixture(scope="module", autouse=True)
def loaded_arrow():
    """Warm up Arrow: its first array imports pandas, which must not count against a Hypothesis deadline."""
    pa.array([0])


@given(st.lists(st.text()))
def test_tokenize_plain_matches_regex(texts):
    expected = [
        re.findall(PLAIN_WORD, text.encode().lower().decode()) for text in texts
    ]
    assert as_lists(tokenize_plain(pa.array(texts, pa.string()))) == expected


def test_tokenize_letters_lowercases_unicode_text():
    texts = pa.array(["ÉTÉ—été, l'été 42x", "", "«Привет» МИР!", "😀 …"])
    assert as_lists(tokenize_letters(texts)) == [
        ["été", "été", "l", "été", "x"],
        [],
        ["привет", "мир"],
        [],
    ]


@given(st.lists(st.integers(0, 30)), st.integers(1, 40))
def test_bounded_slices_cover_input_and_split_at_limit(sizes, limit):
    chunks = [
        sizes[chunk_slice]
        for chunk_slice in bounded_slices(np.array(sizes, int), limit)
    ]
    assert [size for chunk in chunks for size in chunk] == sizes
    assert all(chunk and sum(chunk[:-1]) < limit for chunk in chunks)


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    features = rng.normal(size=(20_000, 3))
    assert fit_logistic(
        features, rng.random(20_000) < sigmoid(features @ true_weights), 1e-6
    ) == pytest.approx(true_weights, abs=0.1)


def test_rows_are_repeated_across_chunks(spark):
    df = small_table(
        spark,
        [("a", 0), ("b", 2), ("c", 2 * rows.REPEAT_CHUNK_SIZE + 1)],
        "name string, times long",
    )
    repeated = rows.repeat_rows(df, "times", "number").toArrow()
    assert sorted(repeated["number"].to_pylist()) == sorted(
        [0, 1, *range(2 * rows.REPEAT_CHUNK_SIZE + 1)]
    )


def test_drops_invalid_or_conflicting_labels_and_caps_sample_size(spark):
    raw_labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 7),
        *((n, 0) for n in range(10, 20)),
    ]
    labels = small_table(spark, raw_labels, "doc_id long, label int")
    assert dict(rows.clean_labels(labels).collect()) == {
        1: 1,
        **dict.fromkeys(range(10, 20), 0),
    }
    assert sorted(row.label for row in rows.sample_labels(labels, 3).collect()) == [
        0,
        0,
        0,
        1,
    ]
