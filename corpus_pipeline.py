"""Build a training mix from raw documents, removing toxic content, near duplicates, benchmark text and PII.

Each stage takes the Spark session, the previous stage's output, and the input table directory, from which it reads
labels or the benchmark. It preserves the input schema, including extra columns. Null and empty texts are treated as
having no words, long texts are never truncated, IDs may be null or duplicated, and empty input produces empty
output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixverdict.llm.decontamination import drop_contaminated
from pixverdict.llm.jobs import (
    DEFAULT_SOURCE_WEIGHTS,
    read_corpus_table,
    train_toxicity,
)
from pixverdict.llm.mixing import assign_round_robin_weights, mix_sources
from pixverdict.llm.pii import fit_pii, redact_pii
from pixverdict.llm.pii_examples import generate_example_sentences
from pixverdict.llm.simhash import drop_near_duplicates
from pixverdict.llm.stages import StagedRun, compute_input_version
from pixverdict.llm.toxicity import drop_toxic
from pixverdict.runtime import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labels in ``sf_dir``. No-op without labels."""
    return drop_toxic(docs, train_toxicity(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. No rows are dropped."""
    return redact_pii(docs, fit_pii(generate_example_sentences(spark)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights by word count, emitting each row at most twice. Drops empty texts."""
    return mix_sources(docs, assign_round_robin_weights(docs, DEFAULT_SOURCE_WEIGHTS))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", redact_personal_data),
    ("mixing", mix_to_weights),
]


def get_staged_run(spark: SparkSession, sf_dir: str, out_dir: str) -> StagedRun:
    """Return the staged run in ``out_dir`` for the current version of the input tables."""
    tables = (
        read_corpus_table(spark, sf_dir, name)
        for name in ("documents", "labels", "benchmark")
    )
    return StagedRun(spark, STAGES, out_dir, compute_input_version(tables))


def run(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    keep_stages: bool = False,
) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``. Each stage writes under ``out_dir`` for the next to read.

    A rerun with the same directory and input resumes after the last completed stage. Only the final table is retained
    unless ``keep_stages`` is set.
    """
    staged_run = get_staged_run(
        spark, sf_dir, out_dir or new_scratch_path(spark, "corpus")
    )
    return staged_run.run(
        read_corpus_table(spark, sf_dir, "documents"), sf_dir, keep_stages
    )
