"""The insults and addresses injected in this module are synthetic test data."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pixverdict.llm import jobs
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    generate_prose,
    read_rows,
    with_clashing_columns,
    write_folder,
)

TABLES = ("documents", "labels", "benchmark", "pages")
LEARNING_JOBS = [jobs.score_toxicity, jobs.rank_quality, jobs.predict_languages]


def read_tables(spark, input_dir) -> dict:
    return {
        name: jobs.read_corpus_table(spark, str(input_dir), name) for name in TABLES
    }


def test_each_stage_affects_only_its_target_documents(
    spark, data_dir, tmp_path, out_dir
):
    long_text = generate_prose(0, 30_000)
    injected = {
        -1: f"{generate_prose(1, 30)} You stupid, worthless idiot.",
        -2: long_text + " The end.",
        -3: long_text,
        -4: f"{generate_prose(4, 50)} {read_rows(data_dir, 'benchmark')[0]['text']}",
        -5: f"{generate_prose(5, 50)} Ask jo.roe@example.org.",
        -6: None,
        -7: "",
        None: generate_prose(8, 50),
    }
    tables = read_tables(spark, data_dir)
    injected_df = documents(
        spark, [(n, text, None, None) for n, text in injected.items()] * 2
    )
    docs_df = with_clashing_columns(tables["documents"].unionByName(injected_df))
    input_dir = write_folder(tmp_path, **tables | {"documents": docs_df})
    mixed_rows = collect_rows(
        corpus_pipeline.run(spark, input_dir, out_dir, keep_stages=True)
    )

    staged_run = corpus_pipeline.get_staged_run(spark, input_dir, out_dir)
    stage_rows = {
        name: collect_rows(staged_run.result(name))
        for name, _ in corpus_pipeline.STAGES
    }
    assert all(list(rows[0]) == docs_df.columns for rows in stage_rows.values())
    injected_counts = {
        name: Counter(row["doc_id"] for row in rows if row["doc_id"] in injected)
        for name, rows in stage_rows.items()
    }
    assert injected_counts["toxicity"] == dict.fromkeys(injected.keys() - {-1}, 2)
    assert injected_counts["near_duplicates"] == dict.fromkeys(
        [-3, -4, -5, -7, None], 1
    )
    assert (
        injected_counts["decontamination"]
        == injected_counts["pii"]
        == dict.fromkeys([-3, -5, -7, None], 1)
    )
    texts = {row["doc_id"]: row["text"] for row in stage_rows["pii"]}
    assert (
        texts[-5].endswith("Ask [EMAIL].")
        and texts[-3] == long_text
        and not any("@" in text for text in texts.values())
    )
    assert all(
        row["n_chars"] == len(row["text"]) and row["score"] == "own score"
        for row in mixed_rows
    )
    assert (
        len(stage_rows["pii"])
        == len(stage_rows["decontamination"])
        > 0.75 * docs_df.count()
    )
    words_before, words_after = (
        sum(len(row["text"].split()) for row in rows)
        for rows in (stage_rows["pii"], mixed_rows)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.04)
    assert set(Counter(row["doc_id"] for row in mixed_rows).values()) == {1, 2}


@pytest.fixture(scope="module")
def nothing(spark, data_dir, tmp_path_factory) -> str:
    empty_tables = {
        name: df.limit(0) for name, df in read_tables(spark, data_dir).items()
    }
    return write_folder(tmp_path_factory.mktemp("nothing"), **empty_tables)


@pytest.mark.parametrize(
    "job", [*jobs.JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_input_returns_no_rows(spark, nothing, job):
    assert job(spark, nothing).collect() == []


@pytest.mark.parametrize("job", LEARNING_JOBS, ids=lambda job: job.__name__)
def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path, job):
    tables = read_tables(spark, data_root / "sf0.001")
    held_out = jobs.is_held_out()
    flipped_labels = {
        name: F.when(held_out, 1 - F.col(name)).otherwise(F.col(name))
        for name in ("quality", "toxic")
    }
    doc_overrides = {
        "lang": F.when(held_out, "xx").otherwise(F.col("lang")),
        "source": F.lit("other"),
    }
    modified_tables = dict(
        labels=tables["labels"].withColumns(flipped_labels),
        documents=tables["documents"].withColumns(doc_overrides),
    )
    report = collect_rows(job(spark, str(data_root / "sf0.001")))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in report
    )
    assert_same_rows(job(spark, write_folder(tmp_path, **modified_tables)), report)
