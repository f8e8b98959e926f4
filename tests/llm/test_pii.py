"""All addresses and numbers in this module are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixverdict.llm.boosting import BoostedTrees
from pixverdict.llm.jobs import find_personal_data
from pixverdict.llm.pii import RULES_ONLY_MODEL, find_pii, fit_pii, redact_pii
from pixverdict.llm.pii_examples import N_SENTENCES, generate_example_sentences
from pixverdict.sources.tables import small_table
from tests.compare import assert_same_rows, collect_by_key, collect_rows
from tests.llm.corpus import (
    documents,
    physical_plan,
    read_rows,
    with_clashing_columns,
    write_folder,
)


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn_check(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(digits(value)[::-1])
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(digits(value)) <= 19 and passes_luhn_check(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def reference_spans(text: str) -> list[str]:
    matches = [
        (m, kind)
        for kind, (pattern, is_valid) in RULES.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return [
        f"{kind}:{m.start()}:{m.end()}"
        for m, kind in sorted(matches, key=lambda pair: pair[0].start())
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii(generate_example_sentences(spark))


def test_job_spans_match_reference_rules(spark, data_dir, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"@@..--+ +_()\né😀﻿",
        "a",
        "b.c",
        "1",
        "25",
        "256",
        "007",
        "1.2.3",
        "4111111111111111",
        "555 0100 ",
    ]
    texts = [row["text"] for row in read_rows(data_dir, "documents")] + [
        None,
        "",
        "a@b.c+d@e.f",
        "9" * 30 + ".1.1.1",
    ]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    input_dir = write_folder(
        tmp_path,
        documents=with_clashing_columns(documents(spark, list(enumerate(texts)))),
    )
    report_df = find_personal_data(spark, input_dir)
    assert not re.search("Python|Arrow|Pandas", physical_plan(report_df))
    rows_by_id = collect_by_key(report_df, "doc_id")
    for doc_id, text in enumerate(texts):
        row, expected = rows_by_id[doc_id], reference_spans(text or "")
        assert [
            span for span in row["spans"].split(",") if span in expected
        ] == expected, text
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        ), text
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind in RULES
        )


REDACTIONS = {
    "Write to jo.roe@example.org, or jo [at] example [dot] org.": "Write to [EMAIL], or [EMAIL].",
    "Please call 2025550143 today.": "Please call [PHONE] today.",
    "It was (202) 555-0143.": "It was [PHONE].",
    "Card number: 4111 1111 1111 1112": "Card number: [CARD]",
    "+1 (202) 555-0143 4111111111111111 192.0.2.7": "[PHONE] [CARD] [IP]",
    "From 2001:db8:85a3::8a2e:370:7334 with SSN 900-12-3456": "From [IP] with SSN [SSN]",
    "﻿😀 +4222222222222 é": "﻿😀 [PHONE] é",
    "Phone: 5551234567 or 5559876543": "Phone: [PHONE] or [PHONE]",
    "Phone: 555-0143, 5559876543": "Phone: [PHONE], [PHONE]",
    "SSN: "
    + "123456789, " * 30
    + "and 987654321": "SSN: "
    + "[SSN], " * 30
    + "and [SSN]",
    "Pay to GB82 WEST 1234 5698 7654 32 now.": "Pay to [IBAN] now.",
    f'token = "{"0123456789abcdef" * 2}" and password=tr0ub4dor.': 'token = "[SECRET]" and password=[SECRET].',
}
NON_PII_TEXTS = [
    "Order 2025550143 ships on 2025-03-14 at 10:30:55.",
    "Invoice no. 4111111111111112 comes to 1299.95 in version 3.11.2.",
    "Meet me at noon. Look at example.org for 1914-1918.",
    "Order 2025550143, 2025550144 or 2025550145 calls ad::bad::add.",
    f"Fixed in commit {'0123456789abcdef' * 2}. The key: patience.",
    "",
    None,
]


def test_redaction_uses_context_and_preserves_other_columns(spark, model):
    docs_df, expected_df = (
        with_clashing_columns(
            documents(spark, [(None, text) for text in [*texts, *NON_PII_TEXTS] * 2])
        )
        for texts in (REDACTIONS, REDACTIONS.values())
    )
    assert_same_rows(redact_pii(docs_df, model), expected_df)


def test_meets_precision_and_recall_targets_on_held_out_sentences(spark, model):
    sentences = collect_rows(generate_example_sentences(spark, N_SENTENCES + 2_000))[
        N_SENTENCES:
    ]
    docs_df = documents(
        spark, [(n, sentence["text"]) for n, sentence in enumerate(sentences)]
    )
    expected = {
        (n, *span.values())
        for n, sentence in enumerate(sentences)
        for span in sentence["spans"]
    }

    def detect_spans(pii_model) -> set:
        return {
            (row.doc_id, *span[:3])
            for row in find_pii(docs_df, pii_model).collect()
            for span in row.spans
        }

    model_spans = detect_spans(model)
    rule_spans = detect_spans(RULES_ONLY_MODEL)
    assert (
        rule_spans <= model_spans
        and len(rule_spans & expected) < 0.5 * len(expected)
        and len(model_spans & expected) > 0.95 * len(expected)
    )
    assert len((model_spans - rule_spans) & expected) > 0.97 * len(
        model_spans - rule_spans
    )


def test_detects_every_pii_type_injected_into_corpus_text(spark, data_dir, model):
    rng = random.Random(1)

    def fill_mask(mask: str) -> str:
        return re.sub(
            "[#%]",
            lambda m: rng.choice("0123456789" if m[0] == "#" else "0123456789abcdef"),
            mask,
        )

    def build_spanish_iban(account: str) -> str:
        return f"ES{98 - int(account + '142800') % 97:02d}{account}"

    generators = {
        "email": lambda: ("", fill_mask("ann## [at] example [dot] net")),
        "ip": lambda: ("", fill_mask("2001:db8:%%%%::%%%:%%%%")),
        "card": lambda: ("debit ", fill_mask("4###-####-####-####")),
        "phone": lambda: (fill_mask("cell 202555#### or "), fill_mask("303555####")),
        "ssn": lambda: (fill_mask("taxpayers 9########; "), fill_mask("9########")),
        "iban": lambda: ("", build_spanish_iban(fill_mask("#" * 20))),
        "secret": lambda: ("client_secret=", fill_mask("%" * 48)),
    }
    texts = []
    injected_spans = {kind: set() for kind in generators}
    for row in read_rows(data_dir, "documents")[:100]:
        for kind, generate in generators.items():
            words, (context, value) = row["text"].split(" "), generate()
            prefix = " ".join(
                [*words[: (insert_at := rng.randrange(len(words)))], context]
            )
            injected_spans[kind].add(
                (len(texts), kind, len(prefix), len(prefix) + len(value))
            )
            texts.append(" ".join([prefix + value, *words[insert_at:]]))
    report = find_pii(documents(spark, list(enumerate(texts))), model).collect()
    detected_spans = {(row.doc_id, *span[:3]) for row in report for span in row.spans}
    recall = {
        kind: len(spans & detected_spans) / len(spans)
        for kind, spans in injected_spans.items()
    }
    assert min(recall.values()) >= 0.95, recall


def test_redaction_scales_to_long_repetitive_text_and_many_spans(spark, model):
    runs = [
        "a" * 500_000,
        "1" * 200_000,
        "1 " * 50_000,
        "a." * 100_000,
        "+1" + "(" * 100_000,
        "key=" + "." * 99_999,
    ]
    cases = {
        **dict(zip(runs, runs)),
        "x@y" + ".z" * 100_000: "[EMAIL]",
        "é a@b.co " * 30_000: "é [EMAIL] " * 30_000,
    }
    redacted = collect_by_key(
        redact_pii(documents(spark, list(enumerate(cases))), model), "doc_id"
    )
    assert [
        redacted[n]["text"] == expected for n, expected in enumerate(cases.values())
    ] == [True] * len(cases)


def test_fit_without_examples_returns_rules_only_model(spark):
    assert fit_pii(generate_example_sentences(spark, 0)) == RULES_ONLY_MODEL


def test_boosted_trees_learn_interaction_and_spark_margins_match_numpy(spark):
    examples = np.random.default_rng(0).integers(0, 6, (600, 3)).astype(float)
    labels = (examples[:, 0] > 2) != (examples[:, 1] > 1)
    trees = BoostedTrees.fit(examples[:400], labels[:400])
    assert ((trees.predict(examples[400:]) > 0) == labels[400:]).all()
    examples_df = small_table(
        spark, [(example,) for example in examples.tolist()], "example array<double>"
    )
    margins = [
        margin
        for margin, in examples_df.select(
            trees.margin(F.col("example")).alias("margin")
        ).collect()
    ]
    assert margins == pytest.approx(trees.predict(examples))
