"""All texts in this module are synthetic test data."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pixverdict.llm import crowds
from pixverdict.llm.jobs import group_similar_documents
from pixverdict.llm.minhash import TensoredBands, find_similar_groups
from pixverdict.llm.shingle_sets import ShingleSets
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import documents, generate_prose, read_rows, with_clashing_columns


def reference_shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def reference_groups(rows, width: int) -> list[dict]:
    """Build the expected near-duplicate report by brute-force pairwise comparison."""
    sets = [reference_shingles(text, width) for _, text in rows]
    labels = np.arange(len(rows))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if (
            a
            and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
            and 9 * len(a & b) >= 4 * (len(a) + len(b))
        ):
            labels[labels == labels[j]] = labels[i]
    report = []
    for (doc_id, _), shingles, label in zip(rows, sets, labels):
        min_id = min(
            (
                rows[n][0]
                for n in np.flatnonzero(labels == label)
                if rows[n][0] is not None
            ),
            default=None,
        )
        report.append(
            dict(
                doc_id=doc_id,
                n_shingles=len(shingles),
                component_id=min_id,
                kept=min_id == doc_id,
            )
        )
    return report


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"w{rng.getrandbits(40)}"
    return " ".join(words)


def number_sequence_text(start: int, stop: int) -> str:
    return " ".join(map(str, range(start, stop)))


@given(st.lists(st.text("aAbé \n\x1c\xa0", max_size=30), min_size=1), st.integers(1, 4))
def test_shingle_sets_are_exact_and_parity_lower_bounds_symmetric_difference(
    texts, width
):
    sets = ShingleSets.of(pa.array(texts), width)
    expected = [reference_shingles(text, width) for text in texts]
    assert sets.sizes.tolist() == list(map(len, expected))
    non_empty = np.flatnonzero(sets.sizes)
    parities = sets.parities()
    for i in non_empty:
        assert sets.shared(i, non_empty).tolist() == [
            len(expected[i] & expected[j]) for j in non_empty
        ]
        assert all(
            np.bitwise_count(parities[i] ^ parities).sum(axis=1)
            <= [len(expected[i] ^ other) for other in expected]
        )


@pytest.mark.parametrize("shift", [10, 30, 50])
def test_lsh_collision_rate_matches_theory(shift):
    bands = TensoredBands(halves=6)
    starts = range(0, 4_000_000, 1000)
    left, right = (
        bands.half_keys(
            ShingleSets.of(
                pa.array(
                    number_sequence_text(n + offset, n + offset + 90) for n in starts
                ),
                1,
            )
        )
        for offset in (0, shift)
    )
    collides = (
        (left == right).reshape(len(starts), 2, bands.halves).any(axis=2).all(axis=1)
    )
    assert 1 - collides.mean() == pytest.approx(
        bands.miss_rate((90 - shift) / (90 + shift)), abs=0.02
    )
    assert TensoredBands().miss_rate(0.8) < 1e-5


def test_job_matches_brute_force_groups(spark, data_dir):
    expected = reference_groups(
        [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")], 2
    )
    assert_same_rows(group_similar_documents(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("width", "chunk_shingles"), [(2, 1500), (5, crowds.CHUNK_SHINGLES)]
)
def test_dense_clusters_near_similarity_threshold_match_reference(
    spark, tuned, width, chunk_shingles
):
    tuned({"spark.pixverdict.chunkShingles": chunk_shingles})
    rng = random.Random(width)
    texts = [number_sequence_text(0, 40 * width)]
    for _ in range(250):
        texts.append(apply_random_edits(rng.choice(texts[:40]), rng.randint(1, 7), rng))
    texts += [
        f"{generate_prose(0, 100)} {generate_prose(n, rng.randint(5, 30))}"
        for n in range(1, 80)
    ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    expected = reference_groups(rows, width)
    assert 30 < sum(row["kept"] for row in expected) < 250
    assert_same_rows(find_similar_groups(documents(spark, rows), width), expected)


def test_find_similar_groups_handles_edge_cases(spark):
    long_text = generate_prose(0, 300_000)
    rows = [
        *[(1, None), (2, ""), (3, " \n"), (None, "")],
        *[
            (4, "One"),
            (5, "\tone "),
            (6, "one one"),
            (7, "one one one"),
            (8, "É"),
            (9, "é"),
        ],
        *[
            (10, number_sequence_text(0, 10)),
            (None, number_sequence_text(1, 11)),
            (12, number_sequence_text(2, 12)),
            (13, number_sequence_text(4, 14)),
        ],
        *[
            (14, long_text),
            (15, f"{long_text} The end."),
            (16, long_text[: len(long_text) // 2]),
            (14, "same id"),
            (None, "no id"),
        ],
    ] * 2
    report = collect_rows(
        find_similar_groups(with_clashing_columns(documents(spark, rows)), 2)
    )
    assert_same_rows(report, reference_groups(rows, 2))
    assert {
        (row["doc_id"], row["component_id"]) for row in report if not row["kept"]
    } == {(5, 4), (7, 6), (None, 10), (12, 10), (15, 14)}


def test_large_near_duplicate_group_takes_linear_work(spark, tuned, monkeypatch):
    tuned({"spark.pixverdict.chunkShingles": 10_000})
    rng = random.Random(0)
    n_copies = 3000
    tile_row_counts = []
    original_tiles = crowds._tiles
    monkeypatch.setattr(
        crowds,
        "_tiles",
        lambda members: tile_row_counts.append(original_tiles(members).count())
        or original_tiles(members),
    )
    rows = [
        (n, apply_random_edits(number_sequence_text(0, 120), 2, rng))
        for n in range(n_copies)
    ]
    report_df = find_similar_groups(documents(spark, rows * 2), 2)
    assert report_df.agg(F.max("component_id"), F.count("*")).first() == (
        0,
        2 * n_copies,
    )
    assert sum(tile_row_counts) < 1.2 * n_copies
