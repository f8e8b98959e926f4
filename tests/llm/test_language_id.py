import math
import re
from collections import Counter

import numpy as np
import pytest

from pixverdict.llm.jobs import predict_languages
from pixverdict.llm.language_id import fit_language_model, identify_languages
from tests.compare import collect_by_key
from tests.llm.corpus import documents, generate_prose, read_rows, with_clashing_columns

# Synthetic languages, each defined by its syllables and common words.
STYLES = {
    "aa": ("ba do ki lu me", "the of"),
    "bb": ("sch ein ung ki lu", "der of"),
    "cc": ("да не ко ма", "и на"),
}
TRAINING = [
    (generate_prose(lang, 400 - 100 * n, *style), lang)
    for n, (lang, style) in enumerate(STYLES.items())
]


def features(word: str, level: int) -> list[str]:
    """Return the whole word at level 5, or its character n-grams at lower levels."""
    padded = f" {word} " if level > 1 else word
    return (
        [word]
        if level == 5
        else [padded[start : start + level] for start in range(len(padded) - level + 1)]
    )


def tokenize(text: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", text.lower())


COUNTS = {
    level: {
        lang: Counter(f for word in tokenize(text) for f in features(word, level))
        for text, lang in TRAINING
    }
    for level in (5, 4, 3, 2, 1)
}


def reference_prediction(text: str | None) -> tuple[str, float]:
    words = tokenize(text or "")
    totals = dict.fromkeys(STYLES, 0)
    for word, frequency in Counter(words).items():
        for level, counts_by_lang in COUNTS.items():
            ngrams, max_total = features(word, level), max(
                counts.total() for counts in counts_by_lang.values()
            )
            if any(
                ngram in counts
                for ngram in ngrams
                for counts in counts_by_lang.values()
            ):
                for lang, counts in counts_by_lang.items():
                    scale = max_total / counts.total() * 10
                    log_scores = [
                        round(1000 * math.log(counts[ngram] * scale))
                        for ngram in ngrams
                        if ngram in counts
                    ]
                    totals[lang] += frequency * (sum(log_scores) // len(ngrams))
                break
    if not words:
        return "und", 0.0
    best = max(totals, key=totals.get)
    return best, 1 / sum(
        math.exp((total - totals[best]) / 1000 / len(words) ** 0.5)
        for total in totals.values()
    )


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    rows = [(1, *example) for example in TRAINING] + [
        (2, "zzz", None),
        (3, None, "dd"),
        (4, "123", "dd"),
    ]
    return fit_language_model(
        with_clashing_columns(documents(spark, rows)),
        str(tmp_path_factory.mktemp("languages")),
    )


def test_predicts_language_of_held_out_documents(spark, data_dir):
    predictions = collect_by_key(predict_languages(spark, data_dir), "doc_id")
    pairs = [
        (predictions[doc["doc_id"]], doc["lang"])
        for doc in read_rows(data_dir, "documents")
    ]
    assert (
        np.mean([row["lang_pred"] == lang for row, lang in pairs if row["held_out"]])
        > 0.98
    )
    assert all(0 < row["score"] <= 1 for row in predictions.values())


@pytest.mark.parametrize("cells", [0, 90, 2_000_000])
def test_backoff_matches_reference_for_any_broadcast_limit(spark, tuned, model, cells):
    tuned({"spark.pixverdict.languageCells": cells})
    texts = [
        None,
        "",
        "12 ?!",
        "DER",
        "of",
        "kiluki",
        "einungscheinung",
        "xxмxx",
        "zzz",
        "漢字",
        "sch" * 30_000,
    ]
    texts += [
        generate_prose(n, 1 + n, *style) for n in range(5) for style in STYLES.values()
    ]
    texts.append(
        generate_prose(0, 20_000, *STYLES["aa"])
        + generate_prose(0, 40_000, *STYLES["cc"])
    )
    rows = [*enumerate(texts), (3, "DER"), (None, None)]
    predictions = identify_languages(
        with_clashing_columns(documents(spark, rows)), model
    ).collect()
    assert model.languages == ["aa", "bb", "cc"] and len(predictions) == len(rows)
    for doc_id, lang, score in predictions:
        assert (lang, pytest.approx(score)) == reference_prediction(texts[doc_id or 0])
    lang_by_id = {doc_id: lang for doc_id, lang, _ in predictions}
    assert [lang_by_id[n] for n in (2, 6, 7, 9, len(texts) - 1)] == [
        "und",
        "bb",
        "cc",
        "aa",
        "cc",
    ]
