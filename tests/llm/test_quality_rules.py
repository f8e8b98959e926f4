import math
import random
import re
import unicodedata
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixverdict.llm.jobs import check_quality_rules
from pixverdict.llm.quality_rules import (
    apply_quality_rules,
    js_distance,
    evaluate_profiles,
    profile_documents,
)
from tests.compare import collect_by_key, collect_rows
from tests.llm.corpus import (
    documents,
    physical_plan,
    generate_prose,
    read_rows,
    with_clashing_columns,
)


def reference_counts(text: str | None) -> dict:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def words_of(doc: dict) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", doc["text"] or "")


def class_of(character: str) -> int:
    """Return the character class index: uppercase, digit, punctuation, other letter, whitespace or other."""
    category = unicodedata.category(character)
    is_punctuation = character in ".,;:?'\"¿¡…、。，" or category in (
        "Pd",
        "Ps",
        "Pe",
        "Pi",
        "Pf",
    )
    class_matches = [
        category in ("Lu", "Lt"),
        category[0] == "N",
        is_punctuation,
        category[0] in "LM",
    ]
    return [*class_matches, character in " \t\n\v\f\r", True].index(True)


def class_shares(text: str) -> np.ndarray:
    char_counts = Counter(text)
    return np.bincount(
        [*map(class_of, char_counts)], [*char_counts.values()], minlength=6
    ) / len(text)


def word_shares(word_counts: Counter, common_words: list[str]) -> np.ndarray:
    counts = [word_counts[word] for word in common_words]
    return np.array([*counts, word_counts.total() - sum(counts)]) / word_counts.total()


def reference_js_distance(p: np.ndarray, q: np.ndarray) -> float:
    def entropy(probs: np.ndarray) -> float:
        return -sum(prob * math.log2(prob) for prob in probs if prob)

    return math.sqrt(max(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2, 0))


def reference_language_profiles(docs: list[dict]):
    for lang in {doc["lang"] or "und" for doc in docs}:
        lang_docs = [doc for doc in docs if (doc["lang"] or "und") == lang]
        doc_freq = Counter(
            word for doc in lang_docs for word in set(words_of(doc)) if word.isalpha()
        )
        common_words = sorted(doc_freq, key=lambda word: (-doc_freq[word], word))[:20]
        if (
            len(
                valid_docs := [
                    doc
                    for doc in lang_docs
                    if not reference_counts(doc["text"])["base_failed"]
                ]
            )
            >= 10
        ):
            medians = np.median(
                [class_shares(doc["text"]) for doc in valid_docs], axis=0
            )
            word_counts = Counter(word for doc in valid_docs for word in words_of(doc))
            yield lang, medians / medians.sum(), common_words, word_shares(
                word_counts, common_words
            )


def reference_verdict(doc: dict, profiles: list[tuple]) -> dict:
    word_counts = Counter(words_of(doc))
    class_probs = class_shares(doc["text"])
    distances = {
        lang: (
            reference_js_distance(class_probs, ref_class_probs),
            reference_js_distance(
                word_shares(word_counts, common_words), ref_word_probs
            ),
        )
        for lang, ref_class_probs, common_words, ref_word_probs in profiles
    }
    nearest = min(sorted(distances), key=lambda lang: sum(distances[lang]))
    char_distance = distances[nearest][0]
    word_distance = distances[nearest][1] if word_counts.total() >= 50 else None
    noise = 1 / (8 * math.log(2) * word_counts.total())
    within_tolerance = (
        char_distance**2 <= 0.2**2 + 5 * noise
        and (word_distance or 0) ** 2 <= 0.2**2 + 20 * noise
    )
    is_valid = within_tolerance and not reference_counts(doc["text"])["base_failed"]
    return {
        "reference": nearest,
        "character_distance": char_distance,
        "word_distance": word_distance,
        "kept": bool(is_valid),
    }


@pytest.fixture(scope="module")
def found(spark, data_dir) -> dict:
    return collect_by_key(check_quality_rules(spark, data_dir), "doc_id")


def test_distances_and_filter_decisions_match_reference(found, data_dir):
    docs = read_rows(data_dir, "documents")
    profiles = list(reference_language_profiles(docs))
    for doc in filter(words_of, docs):
        expected = reference_verdict(doc, profiles)
        assert {name: found[doc["doc_id"]][name] for name in expected} == pytest.approx(
            expected, abs=1e-3
        )


def test_job_matches_reference_counts_and_rejects_low_quality_text(found, data_dir):
    for doc in read_rows(data_dir, "documents"):
        assert reference_counts(doc["text"]).items() <= found[doc["doc_id"]].items()
    assert not any(row["kept"] for row in found.values() if row["base_failed"])
    labelled = [
        (found[row["doc_id"]], row["quality"]) for row in read_rows(data_dir, "labels")
    ]
    predicted, labels = np.array(
        [(row["kept"], label) for row, label in labelled if not row["base_failed"]]
    ).T
    assert predicted[labels == 1].mean() > 0.98 and predicted[labels == 0].mean() < 0.1


def test_edge_case_counts_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b ", "\n", "\r\n", "\x0b", " ", "😀", "<|>"]
    block = " ".join(f"w{n}" for n in range(9))
    texts = [
        None,
        "",
        " \n \n",
        "a " * 8,
        "a " * 9,
        generate_prose(0, 100_000) + generate_prose(0, 48),
        "x\n" * 30_000,
    ]
    texts += [f"{block} {' '.join(map(str, range(n)))} {block}" for n in (41, 42)]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(0, 120))) for _ in range(300)
    ]
    rows = [(n, text, rng.choice(["en", None])) for n, text in enumerate(texts)]
    actual = collect_rows(
        apply_quality_rules(
            with_clashing_columns(documents(spark, [*rows, rows[3], (None, "")]))
        )
    )
    assert len(actual) == len(texts) + 2
    for row in actual:
        assert reference_counts(texts[row["doc_id"] or 0]).items() <= row.items()


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    word_a = "plumless"
    word_b = "buckeroo"
    suffix = "b c d e f g h"
    assert zlib.crc32(word_a.encode()) == zlib.crc32(word_b.encode())
    docs_df = documents(
        spark,
        [
            (1, f"{word_a} {suffix} {word_b} {suffix}"),
            (2, f"{word_a} {suffix} {word_b} {suffix} z {word_a} {suffix}"),
        ],
    )
    assert dict(
        profile_documents(docs_df, set()).select("doc_id", "n_repeat_words").collect()
    ) == {1: 0, 2: 16}


def test_each_histogram_rejects_outliers_when_a_third_of_corpus_is_low_quality(spark):
    def generate_german(seed: int) -> str:
        return generate_prose(seed, 200, "sch ein ung ver ach", "der die und ist zu")

    cases = {
        -1: (generate_german(-1), "en"),
        -2: (generate_prose(-2, 300).upper(), "en"),
        -3: (generate_prose(-3, 300, common="cheap pills online buy now"), "en"),
        -4: (generate_prose(-4, 40, common="cheap pills online buy now"), None),
    }
    corpus = [(n, generate_prose(n, 200), "en") for n in range(40)] + [
        (100 + n, generate_german(n), "de") for n in range(40)
    ]
    corpus += [(200, generate_prose(0, 200).replace(" ", "### "), "en")] * 20 + [
        (n, *case) for n, case in cases.items()
    ]
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_rows(apply_quality_rules(documents(spark, corpus)))
    }
    assert {n for n, row in rows_by_id.items() if not row["kept"]} == {200, -2, -3}
    assert (
        rows_by_id[-1]["reference"] == "de"
        and rows_by_id[-3]["character_distance"] < 0.1
    )
    assert rows_by_id[-4]["word_distance"] is None


@pytest.mark.parametrize("size", [9, 10])
def test_rejects_low_quality_text_in_small_corpus(spark, size):
    corpus = [(n, generate_prose(n, 200)) for n in range(1, size)] + [
        (0, generate_prose(0, 200).replace(" ", "### "))
    ]
    assert apply_quality_rules(documents(spark, corpus)).where("NOT kept").select(
        "doc_id"
    ).collect() == [(0,)]


def test_js_distance_matches_known_values(spark):
    cases = [([2, 6], [0.25, 0.75]), ([8, 0], [0.0, 1.0]), ([8, 0], [0.5, 0.5])]
    distances_df = spark.range(1).select(
        *(js_distance(F.lit(counts), F.lit(8), F.lit(q)) for counts, q in cases)
    )
    assert list(distances_df.first()) == pytest.approx([0, 1, 0.557923], abs=1e-6)


def test_falls_back_to_base_rules_without_reference_profiles_and_uses_no_python_udfs(
    spark,
):
    result_df = evaluate_profiles(
        profile_documents(
            documents(spark, [(1, generate_prose(0, 20)), (2, generate_prose(0, 19))]),
            set(),
        ),
        [],
    )
    assert dict(result_df.select("doc_id", "kept").collect()) == {1: True, 2: False}
    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))
