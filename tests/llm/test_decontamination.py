import hashlib
import random
import re

import pytest

from pixverdict.llm import positional_index
from pixverdict.llm.decontamination import measure_contamination, drop_contaminated
from pixverdict.llm.jobs import find_benchmark_overlap
from pixverdict.llm.positional_index import PositionalIndex
from pixverdict.sources.scratch import scratch_tables
from pixverdict.sources.tables import small_table
from tests.compare import assert_same_rows, collect_rows, read_job_sql
from tests.llm.corpus import (
    documents,
    generate_prose,
    run_sql,
    read_rows,
    with_clashing_columns,
    write_folder,
)

TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (2, TWELVE_WORDS),
    (10, "Four, FIVE!"),
    (10, "four five"),
    (3, "?!"),
    (4, None),
    (None, "Été"),
    (5, "ha " * 30),
]
EDGE_CASE_ROWS = [
    (1, f"Zero {TWELVE_WORDS.upper()}."),
    (2, "one two three four"),
    (3, "five six seven eight nine ten"),
    (4, None),
    (5, ""),
    (6, "été"),
    (7, "Été"),
    (7, "Été"),
    (7, "a clean twin"),
    (None, "four-five"),
    (8, "ha " * 9),
    (9, "ha " * 2_000),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_clashing_columns(small_table(spark, items, "item_id long, text string"))


def test_benchmark_overlap_matches_reference_sql(spark, data_dir):
    actual = collect_rows(find_benchmark_overlap(spark, data_dir))
    assert_same_rows(actual, run_sql(read_job_sql(find_benchmark_overlap), data_dir))
    assert any(row["contaminated"] for row in actual)


def test_benchmark_overlap_handles_edge_cases(spark, tmp_path):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    input_dir = write_folder(tmp_path, documents=docs, benchmark=benchmark(spark))
    actual = collect_rows(find_benchmark_overlap(spark, input_dir))
    assert_same_rows(actual, run_sql(read_job_sql(find_benchmark_overlap), input_dir))
    contaminated = {
        (row["doc_id"], row["n_words"], row["n_hit"], row["n_items"])
        for row in actual
        if row["contaminated"]
    }
    assert contaminated == {
        (1, 13, 12, 2),
        (7, 1, 1, 0),
        (None, 2, 2, 1),
        (9, 2_000, 2_000, 1),
    }


def test_drops_only_contaminated_rows(spark):
    docs = with_clashing_columns(
        documents(
            spark,
            [*EDGE_CASE_ROWS, (20, f"{generate_prose(0, 300_000)} {TWELVE_WORDS}")],
        )
    )
    clean_rows = [
        row
        for row in collect_rows(docs)
        if row["doc_id"] in (2, 3, 4, 5, 6, 8) or row["text"] == "a clean twin"
    ]
    assert_same_rows(drop_contaminated(docs, benchmark(spark)), clean_rows)


def test_empty_benchmark_reports_no_contamination(spark):
    report = measure_contamination(
        documents(spark, [(1, TWELVE_WORDS), (2, None)]), benchmark(spark, [])
    )
    assert sorted(map(tuple, report.collect())) == [(1, 12, 0, []), (2, 0, 0, [])]


def occurrences(words: list[str], phrase: list[str], slop: int):
    for start in (position for position, word in enumerate(words) if word == phrase[0]):
        remaining = list(phrase)
        for end, word in enumerate(
            words[start : start + len(phrase) + slop], start + 1
        ):
            remaining = remaining[word == remaining[0] :]
            if not remaining:
                yield start, end
                break


@pytest.mark.parametrize("slop", [0, 2])
def test_persisted_index_matches_full_scan_across_segments_and_blocks(
    spark, tuned, out_dir, slop
):
    tuned(
        {"spark.pixverdict.segmentBytes": 300, "spark.pixverdict.phraseBlockBytes": 100}
    )
    rng = random.Random(slop)
    texts = [
        rng.choices("abcde", [9, 5, 3, 1, 0.2], k=rng.randint(0, 40))
        for _ in range(120)
    ]
    phrases = {
        " ".join(rng.choices("abcdez", [5, 5, 3, 2, 1, 0.3], k=rng.randint(1, 6)))
        for _ in range(40)
    }
    PositionalIndex.build(
        documents(spark, list(enumerate(map(" ".join, texts)))), out_dir
    )
    index = PositionalIndex.open(spark, out_dir)
    with scratch_tables(spark) as scratch:
        queries = small_table(
            spark,
            [(phrase,) for phrase in (*phrases, "", "...", None)],
            "phrase string",
        )
        matches = index.find(queries, scratch, slop).join(index.documents(), "number")
        matches = sorted(
            map(tuple, matches.select("doc_id", "phrase", "start", "end").collect())
        )
    scans = (
        (doc_id, phrase, occurrences(text, phrase.split(), slop))
        for doc_id, text in enumerate(texts)
        for phrase in phrases
    )
    assert matches == sorted(
        (doc_id, phrase, *span) for doc_id, phrase, spans in scans for span in spans
    )


def reference_overlap(docs: list[dict], items: list[dict]) -> list[dict]:
    def tokenize(text: str) -> tuple[bytes, ...]:
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    item_ids_by_ngram, report = {}, []
    for item in items:
        words = tokenize(item["text"])
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + 10], set()).add(
                str(item["item_id"])
            )
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc in docs:
        words, hit_positions, item_ids = tokenize(doc["text"]), set(), set()
        for start, end in (
            (start, start + n)
            for n in ngram_lengths
            for start in range(len(words) - n + 1)
        ):
            if words[start:end] in item_ids_by_ngram:
                hit_positions = hit_positions | set(range(start, end))
                item_ids = item_ids | item_ids_by_ngram[words[start:end]]
        counts = {
            "n_words": len(words),
            "n_hit": len(hit_positions),
            "n_items": len(item_ids),
        }
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        report.append(
            {
                "doc_id": doc["doc_id"],
                **counts,
                "items_sha256": digest,
                "contaminated": bool(hit_positions),
            }
        )
    return report


def test_multiple_blocks_run_in_single_pass_and_match_reference(
    spark, tuned, data_dir, monkeypatch
):
    tuned({"spark.pixverdict.phraseBlockBytes": 20_000})
    monkeypatch.setattr(positional_index, "MAX_BROADCAST_BYTES", 0)
    grouped_data_cls = type(spark.range(1).groupBy())
    calls = []
    original_apply = grouped_data_cls.applyInArrow
    monkeypatch.setattr(
        grouped_data_cls,
        "applyInArrow",
        lambda *args: calls.append(1) or original_apply(*args),
    )
    expected = reference_overlap(
        read_rows(data_dir, "documents"), read_rows(data_dir, "benchmark")
    )
    assert_same_rows(find_benchmark_overlap(spark, data_dir), expected)
    assert len(calls) == 1
