"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pixverdict.llm.components import connected_components
from pixverdict.llm.gray_index import FINGERPRINT_BITS, GrayIndex
from pixverdict.llm.rows import row_key, select_texts
from pixverdict.llm.selection import take_rows
from pixverdict.llm.words import map_texts
from pixverdict.operators.partitioning import join_skewed
from pixverdict.sources.scratch import Scratch, checkpoint, scratch_tables

SHINGLE_WORDS, MAX_DISTANCE = 4, 4
HASH_SEED = 42
# Maximum number of shingles per batch, so that the per-bit vote counts fit in uint16.
VOTE_BATCH_SIZE = 65_535


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_scores = np.zeros(FINGERPRINT_BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, VOTE_BATCH_SIZE), np.uint64)):
        set_bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_scores += 2 * set_bit_counts.astype(np.int64) - len(batch)
    return np.packbits(bit_scores > 0).view(np.int64).item()


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash as a long: the bits set in more than half of the word shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle yields one shingle.
    Null text or text with no words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array([_simhash(text, shingle_words) for text in encoded], pa.int64())

    return map_texts(fingerprint_batch, text, "long")


def _compute_fingerprints(texts: DataFrame, shingle_words: int) -> DataFrame:
    return texts.select("key", fingerprint("text", shingle_words).alias("fingerprint"))


def _min_key_per_component(
    fingerprints: DataFrame, max_distance: int, scratch: Scratch
) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``first``, the minimum ``key`` in its connected component.

    Exact duplicates share a fingerprint, so they collapse into one node starting at the first partial aggregation.
    """
    nodes = scratch.keep(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    edges = GrayIndex.build(nodes.select("fingerprint"), max_distance, scratch).links()
    components = connected_components(edges, scratch).withColumnRenamed(
        "node", "fingerprint"
    )
    labelled_nodes = nodes.join(components, "fingerprint", "left").withColumn(
        "leader", F.coalesce("leader", "fingerprint")
    )
    labelled_nodes = scratch.keep(labelled_nodes)
    min_keys = labelled_nodes.groupBy("leader").agg(F.min("first").alias("first"))
    return join_skewed(labelled_nodes.drop("first"), min_keys, "leader").drop("leader")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near duplicates and return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the minimum ``doc_id``
    in the row's connected component. Texts with no words are matched like any other. Rows with a null id still connect
    other rows, and a component with only null ids gets a null ``component_id``. Sharing an id does not connect rows.
    Duplicate rows are preserved, long texts are not truncated, other columns are ignored, and empty input gives empty
    output.
    """
    with scratch_tables(docs.sparkSession) as scratch:
        fingerprints = scratch.keep(
            _compute_fingerprints(
                select_texts(docs, F.col("doc_id").alias("key")), shingle_words
            )
        )
        grouped = join_skewed(
            fingerprints,
            _min_key_per_component(fingerprints, max_distance, scratch),
            "fingerprint",
        )
        return checkpoint(
            grouped.selectExpr("key AS doc_id", "fingerprint", "first AS component_id")
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest ``doc_id``, nulls last.

    Ties are broken by a hash of all columns, and identical rows are deduplicated. Null and empty texts form one group,
    all columns are preserved, and empty input gives empty output.
    """
    with scratch_tables(docs.sparkSession) as scratch:
        groups = _min_key_per_component(
            _compute_fingerprints(select_texts(docs, row_key()), shingle_words),
            max_distance,
            scratch,
        )
        representative_keys = checkpoint(
            groups.select(F.col("first").alias("key")).distinct()
        )
    return take_rows(docs, representative_keys.withColumn("copies", F.lit(1)))
