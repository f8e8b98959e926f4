"""Jobs that run each operator on the tables in a data directory and return a report.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each as ``<name>.parquet``. Jobs that train a model
exclude a fixed third of the documents and flag them as ``held_out``, so their reports can be used for evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixverdict.llm import toxicity
from pixverdict.llm.collocations import find_collocations
from pixverdict.llm.decontamination import measure_contamination
from pixverdict.llm.html_text import extract_pages
from pixverdict.llm.language_id import fit_language_model, identify_languages
from pixverdict.llm.merkle import Manifest, build_manifest, proof_digest
from pixverdict.llm.minhash import find_similar_groups
from pixverdict.llm.mixing import assign_round_robin_weights, plan_mix
from pixverdict.llm.pii import find_pii, fit_pii
from pixverdict.llm.pii_examples import generate_example_sentences
from pixverdict.llm.quality_ranker import (
    fit_ranker,
    preferences_from_labels,
    score_quality,
)
from pixverdict.llm.quality_rules import apply_quality_rules
from pixverdict.llm.rows import select_texts
from pixverdict.llm.simhash import find_near_duplicate_groups
from pixverdict.llm.warc import read_warc, resolve_revisits, write_warc
from pixverdict.runtime import new_scratch_path
from pixverdict.sources.scratch import stored
from pixverdict.sources.tables import table_path

DEFAULT_SOURCE_WEIGHTS = (3, 1, 2)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return whether a document is in the holdout set, based only on its ID. Null IDs are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Return ``(doc_id, label)`` for the training split, taking the label from ``label_col``."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def train_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    documents = read_corpus_table(spark, data_dir, "documents")
    return toxicity.fit_toxicity(
        documents, read_training_labels(spark, data_dir, "toxic")
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def find_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, with a count and digest of the matched items."""
    report = measure_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the labels and predict each document's toxicity probability."""
    score = train_toxicity(spark, data_dir).score().alias("score")
    documents = select_texts(read_corpus_table(spark, data_dir, "documents"), "doc_id")
    scored = documents.select("doc_id", is_held_out().alias("held_out"), score)
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    )


def rank_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a ranker trained to prefer documents labelled good over those labelled bad."""
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_training_labels(spark, data_dir, "quality")
    scored = score_quality(
        documents, fit_ranker(documents, preferences_from_labels(labels)), labels
    )
    predicted = F.col("kept").cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "utility"
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the strict rule-based matches."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("spans", lambda span: ~span["learned"])
    return find_pii(
        read_corpus_table(spark, data_dir, "documents"),
        fit_pii(generate_example_sentences(spark)),
    ).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back and report on each page.

    The WARC files go to ``archives`` in the output directory, and the log of unreadable bytes to ``gaps``.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    out_dir = out_dir or new_scratch_path(spark, "warc")
    write_warc(pages, f"{out_dir}/archives")
    records, gaps = read_warc(spark, f"{out_dir}/archives")
    gaps.write.parquet(f"{out_dir}/gaps")
    metadata = {
        "page_id": F.col("fields")["page-id"].cast(pages.schema["page_id"].dataType),
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    summaries = stored(
        records.withColumns(metadata).select(
            "record_type", "record_id", "refers_to", *metadata
        )
    )
    return resolve_revisits(summaries, *metadata).select(
        "page_id",
        *(
            F.coalesce(f"original.{name}", name).alias(name)
            for name in ("payload_bytes", "payload_digest")
        ),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def check_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics and whether it passes the length, repetition and outlier filters."""
    report = apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return report.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "reference",
        "character_distance",
        "word_distance",
    )


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    extracted = extract_pages(read_corpus_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def predict_languages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a model on the training split, save it to the output directory and predict each document's language."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(
        documents.filter(~is_held_out()),
        out_dir or new_scratch_path(spark, "languages"),
    )
    return identify_languages(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document, with source weights 3, 1 and 2 assigned round-robin."""
    documents = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(
        documents, assign_round_robin_weights(documents, DEFAULT_SOURCE_WEIGHTS)
    )
    n_sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-scoring collocations of two to four words in each language."""
    return find_collocations(read_corpus_table(spark, data_dir, "documents"))


def group_similar_documents(
    spark: SparkSession, data_dir: str, shingle_words: int = 2
) -> DataFrame:
    """Cluster documents by word-shingle Jaccard similarity (at least 0.8) and label each with its group's minimum ID."""
    return find_similar_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words
    )


def write_corpus_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus's Merkle manifest to the output directory and return each document's digests."""
    manifest = build_manifest(
        read_corpus_table(spark, data_dir, "documents"),
        out_dir or new_scratch_path(spark, "merkle"),
    )
    return manifest.proofs().select(
        "doc_id", "leaf", "subroot", "root", proof_digest().alias("proof_sha256")
    )


def verify_corpus(spark: SparkSession, data_dir: str, manifest_dir: str) -> DataFrame:
    """Verify the corpus against a manifest and return the missing, changed and unlisted documents."""
    manifest = Manifest.load(spark, manifest_dir)
    documents = read_corpus_table(spark, data_dir, "documents")
    problem = (
        F.when(F.col("folded_root").isNull(), "missing")
        .otherwise("changed")
        .alias("problem")
    )
    failed = (
        manifest.verify(documents)
        .filter(~F.col("verified"))
        .select("doc_id", "leaf", problem)
    )
    return failed.unionByName(
        manifest.unlisted(documents).withColumn("problem", F.lit("unlisted"))
    )


JOBS = (
    archive_pages,
    extract_main_text,
    predict_languages,
    check_quality_rules,
    rank_quality,
    score_toxicity,
    group_near_duplicates,
    group_similar_documents,
    find_benchmark_overlap,
    find_personal_data,
    plan_source_mix,
    mine_collocations,
    write_corpus_manifest,
)
