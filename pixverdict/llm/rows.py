"""Helpers for row keys, row replication and label sampling that do not rely on unique ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pixverdict.operators.partitioning import MIB, repartition_if_small

# Minimum input size that justifies a separate task.
TEXT_TASK_BYTES = 4 * MIB
# Maximum length of the arrays exploded to repeat a row.
REPEAT_CHUNK_SIZE = 65_536
# Sanity limit, set above the number of spoken languages.
MAX_LANGUAGES = 10_000


def sanitize_text(column: Column | str = "text") -> Column:
    """Convert the text to valid UTF-8 and replace null with an empty string."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition an input that has too few splits. Large inputs are not shuffled."""
    return repartition_if_small(df, task_bytes=TEXT_TASK_BYTES)


def select_texts(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select only ``columns`` and the full sanitized ``text``."""
    return ensure_min_partitions(docs.select(*columns, sanitize_text().alias("text")))


def row_key() -> Column:
    """Build a ``key`` column shared only by identical rows. Keys sort by ``doc_id``, nulls last."""
    digest = F.xxhash64(F.to_json(F.struct("*")))
    return F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", digest.alias("digest")
    ).alias("key")


def pack_rows_with_key(docs: DataFrame) -> DataFrame:
    """Return each row's ``key``, with its columns nested in a ``row`` struct to avoid name collisions."""
    keyed = docs.select(row_key(), F.struct("*").alias("row"))
    # Stored keys are read back as nullable. Without this cast, a join would add its own and shuffle the rows again.
    return keyed.withColumn(
        "key", F.col("key").cast(keyed.schema.toNullable()["key"].dataType)
    )


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 0 in the new column ``index_col``."""
    last_index = F.col(count_col) - 1
    chunk_starts = F.explode(F.sequence(F.lit(0), last_index, F.lit(REPEAT_CHUNK_SIZE)))
    copy_indices = F.explode(
        F.sequence(
            index_col, F.least(F.col(index_col) + REPEAT_CHUNK_SIZE - 1, last_index)
        )
    )
    return (
        df.filter(last_index >= 0)
        .withColumn(index_col, chunk_starts)
        .withColumn(index_col, copy_indices)
    )


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` of 0 or 1 per ``doc_id``, dropping other values, null ids and ids with conflicting labels."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    return mean_labels.filter(F.col("label").isin(0, 1)).withColumn(
        "label", F.col("label").cast("int")
    )


def sample_labels(labels: DataFrame, max_per_class: int) -> DataFrame:
    """Deterministically sample at most ``max_per_class`` labels from each class."""
    cleaned = clean_labels(labels)
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    negative, positive = (
        cleaned.filter(F.col("label") == label).orderBy(*sort_keys).limit(max_per_class)
        for label in (0, 1)
    )
    return negative.unionByName(positive)


def join_sample_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Join ``text`` onto a bounded sample by ``doc_id``, taking the minimum text if an id has several."""
    joined = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    return joined.groupBy(*sample.columns).agg(F.min("text").alias("text"))


def collect_languages(per_language: DataFrame) -> list[Row]:
    """Collect a table with one row per ``lang`` in sorted order. Raise ValueError above ``MAX_LANGUAGES`` rows."""
    rows = per_language.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it cannot be naming languages"
        )
    return rows
