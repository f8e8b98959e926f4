"""A persistent positional inverted index of a corpus, with exact phrase and proximity search.

The corpus is split into segments of a few megabytes, with one posting list per term and segment. This keeps posting
lists short even for the most frequent terms, and lets segments be searched independently.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pixverdict.llm.rows import select_texts
from pixverdict.llm.words import (
    TokenizedTexts,
    bounded_slices,
    lookup_indices,
    tokenize_plain,
    concat_ranges,
    slice_text_batches,
)
from pixverdict.operators.partitioning import MIB
from pixverdict.runtime import get_setting, ship_package
from pixverdict.sources.files import Bucket
from pixverdict.sources.scratch import Scratch

# Bytes of text per segment, and bytes of phrase text that a task holds in memory at a time.
SEGMENT_BYTES = 8 * MIB
PHRASE_BLOCK_BYTES = 32 * MIB
CANDIDATE_BATCH_SIZE = 1 << 19
# Broadcast threshold for the query terms, including per-entry hash table overhead.
MAX_BROADCAST_BYTES = 64 * MIB
BYTES_PER_ENTRY = 64
# Sentinel term for rows that hold a document's start and end positions. Tokens are never empty, so it cannot collide.
DOCUMENT_TERM = ""
# Positions are ascending, so they are delta-encoded.
DELTA_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}

_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def _build_segment_rows(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield a segment's document rows, then its term rows. Token positions count from 0 across the whole segment."""

    def build_batch(
        terms: pa.Array, lengths: np.ndarray, positions: np.ndarray, doc: pa.Array
    ) -> pa.RecordBatch:
        position_lists = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(lengths)), positions.astype(np.int32)
        )
        segment = pa.repeat(docs["doc"].field("number")[0], len(terms))
        return pa.record_batch(
            {"segment": segment, "term": terms, "positions": position_lists, "doc": doc}
        )

    tokens = tokenize_plain(docs["text"])
    doc_bounds = np.column_stack([tokens.bounds[:-1], tokens.bounds[1:]]).ravel()
    yield build_batch(
        pa.repeat(DOCUMENT_TERM, len(docs)),
        np.full(len(docs), 2),
        doc_bounds,
        docs["doc"],
    )
    term_positions = (
        np.sort(
            tokens.ids.astype(np.int64) << _POSITION_BITS | np.arange(len(tokens.ids))
        )
        & _POSITION_MASK
    )
    yield build_batch(
        tokens.vocabulary,
        np.bincount(tokens.ids),
        term_positions,
        pa.nulls(len(tokens.vocabulary), docs["doc"].type),
    )


class _PostingLists:
    """A segment's posting lists, packed into one sorted array of (term index, position) keys."""

    def __init__(self, lists: pa.ListArray):
        self.lengths = pc.list_value_length(lists).to_numpy().astype(np.int64)
        self._starts = np.cumsum(self.lengths) - self.lengths
        keys = (
            np.repeat(np.arange(len(lists)) << _POSITION_BITS, self.lengths)
            | lists.flatten().to_numpy()
        )
        self._keys = np.append(keys, len(lists) << _POSITION_BITS)

    def positions(self, terms: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of the given terms."""
        return (
            self._keys[concat_ranges(self._starts[terms], self.lengths[terms])]
            & _POSITION_MASK
        )

    def seek(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position, or ``_POSITION_MASK`` if none exists."""
        base_keys = terms.astype(np.int64) << _POSITION_BITS
        return np.minimum(
            self._keys[np.searchsorted(self._keys, base_keys | positions)] - base_keys,
            _POSITION_MASK,
        )


def _intersect_postings(
    postings: _PostingLists, terms: np.ndarray, lengths: np.ndarray, slop: int
) -> np.ndarray:
    """Return matches as rows of phrase index, start and end, given the phrases' concatenated terms and lengths."""
    phrase_offsets = np.cumsum(lengths) - lengths
    phrase_ids = np.repeat(np.arange(len(lengths)), lengths)
    frequency_order = np.lexsort((postings.lengths[terms], phrase_ids))

    rarest = frequency_order[phrase_offsets]
    phrase = np.repeat(np.arange(len(lengths)), postings.lengths[terms[rarest]])
    latest_start = postings.positions(terms[rarest]) - (rarest - phrase_offsets)[phrase]
    candidate_starts = np.maximum(latest_start[:, None] - np.arange(slop + 1), 0)
    phrase, start = np.divmod(
        np.unique(phrase[:, None] << _POSITION_BITS | candidate_starts),
        1 << _POSITION_BITS,
    )

    for rank in range(1, lengths.max()):
        token_index = frequency_order[
            phrase_offsets[phrase] + np.minimum(rank, lengths[phrase] - 1)
        ]
        min_position = start + token_index - phrase_offsets[phrase]
        within_slop = (
            postings.seek(terms[token_index], min_position) <= min_position + slop
        )
        phrase = phrase[within_slop]
        start = start[within_slop]

    # Every term is within the slop of its expected position. Seek the terms in phrase order to find the match end.
    end = start.copy()
    for offset in range(lengths[phrase].max(initial=0)):
        active = offset < lengths[phrase]
        end[active] = np.minimum(
            postings.seek(terms[phrase_offsets[phrase[active]] + offset], end[active])
            + 1,
            _POSITION_MASK,
        )
    is_match = (postings.seek(terms[phrase_offsets[phrase]], start) == start) & (
        end - start <= lengths[phrase] + slop
    )
    return np.stack([phrase, start, end])[:, is_match]


def _search_segment(
    rows: pa.Table, blocks: _PhraseBlocks, slop: int
) -> Iterator[pa.RecordBatch]:
    is_document = pc.equal(rows["term"], DOCUMENT_TERM)
    docs = rows.filter(is_document)
    rows = rows.filter(pc.invert(is_document))
    doc_bounds = docs["positions"].combine_chunks().flatten().to_numpy().reshape(-1, 2)
    doc_order = np.lexsort(doc_bounds.T)
    doc_bounds = doc_bounds[doc_order]
    doc_numbers = pc.struct_field(docs["doc"], "number").to_numpy()[doc_order]

    postings = _PostingLists(rows["positions"].combine_chunks())
    for phrases, tokens in blocks:
        terms = lookup_indices(tokens.vocabulary, rows["term"].combine_chunks())[
            tokens.ids
        ]
        nonempty_ids = np.flatnonzero(tokens.lengths)
        n_candidates = np.minimum.reduceat(
            np.append(postings.lengths, 0)[terms], tokens.bounds[nonempty_ids]
        ) * (slop + 1)
        candidate_ids = nonempty_ids[n_candidates > 0]
        for batch_slice in bounded_slices(
            n_candidates[n_candidates > 0], CANDIDATE_BATCH_SIZE
        ):
            batch_ids = candidate_ids[batch_slice]
            lengths = tokens.lengths[batch_ids]
            phrase, start, end = _intersect_postings(
                postings,
                terms[concat_ranges(tokens.bounds[batch_ids], lengths)],
                lengths,
                slop,
            )
            doc_index = np.searchsorted(doc_bounds[:, 1], start, side="right")
            doc_start, doc_end = doc_bounds[doc_index].T
            matches = [
                doc_numbers[doc_index],
                phrases.take(batch_ids[phrase]),
                start - doc_start,
                end - doc_start,
            ]
            yield pa.record_batch(matches, ["number", "phrase", "start", "end"]).filter(
                end <= doc_end
            )


class _PhraseBlocks:
    """Distinct phrases stored as size-bounded Parquet files in shared scratch storage, read by tasks one at a time."""

    def __init__(self, phrases: DataFrame, scratch: Scratch):
        spark = phrases.sparkSession
        folder = f"{scratch.folder}/{uuid.uuid4().hex}"
        n_bytes = phrases.agg(F.sum(F.octet_length("text"))).first()[0] or 1
        n_blocks = math.ceil(
            n_bytes / get_setting(spark, "phraseBlockBytes", PHRASE_BLOCK_BYTES)
        )
        phrases.repartition(n_blocks, "text").write.parquet(folder)
        self._bucket = Bucket.at(spark, folder)
        self._held = {}
        self._names = [
            entry.name
            for entry in self._bucket.children("")
            if entry.name.endswith(".parquet")
        ]

    def __iter__(self) -> Iterator[tuple[pa.Array, TokenizedTexts]]:
        """Yield each block's phrases and their tokens, starting with the cached block."""
        for name in sorted(self._names, key=lambda name: name not in self._held):
            if name not in self._held:
                with self._bucket.open(name) as source:
                    phrases = (
                        pq.ParquetFile(source)
                        .read(use_threads=False)["text"]
                        .combine_chunks()
                    )
                self._held = {name: (phrases, tokenize_plain(phrases))}
            yield self._held[name]


def _extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({"term": tokenize_plain(batch["text"]).vocabulary})
        for batch in slice_text_batches(batches)
    )


@dataclass(frozen=True)
class PositionalIndex:
    """A Parquet table of ``(segment, term, positions)``, built once and reused for any phrase query."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> PositionalIndex:
        """Index every ``PLAIN_WORD`` of every row into the new directory ``path``, in one pass without a shuffle."""
        spark = docs.sparkSession
        ship_package(spark)
        segment_bytes = get_setting(spark, "segmentBytes", SEGMENT_BYTES)
        # Each task writes document numbers with its postings, so they stay consistent even if a retry reorders rows.
        doc = F.struct(F.monotonically_increasing_id().alias("number"), "doc_id")
        numbered = select_texts(docs, "doc_id").select(doc.alias("doc"), "text")
        schema = StructType.fromDDL("segment long, term string, positions array<int>")
        schema.add("doc", numbered.schema.toNullable()["doc"].dataType)

        def build_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment in slice_text_batches(batches, segment_bytes):
                yield from _build_segment_rows(segment)

        numbered.mapInArrow(build_postings, schema).write.options(
            **DELTA_ENCODING_OPTIONS
        ).parquet(path)
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return each indexed row's unique ``number``, its ``doc_id`` and ``n_words``."""
        rows = self.postings.filter(F.col("doc.number").isNotNull())
        return rows.selectExpr(
            "doc.number", "doc.doc_id", "bigint(positions[1] - positions[0]) AS n_words"
        )

    def find(self, phrases: DataFrame, scratch: Scratch, slop: int = 0) -> DataFrame:
        """Return all matches of each ``phrase``, with the document ``number`` and ``start`` and ``end`` word offsets.

        ``slop`` allows up to that many extra words between the phrase's words, and each start is reported with its
        nearest end. The postings are scanned and shuffled once regardless of the number of phrases: each segment's task
        reads the phrases block by block from shared scratch storage, so they are never collected to the driver.
        """
        ship_package(phrases.sparkSession)
        distinct_phrases = scratch.keep(
            phrases.select(F.col("phrase").alias("text")).dropna().distinct()
        )
        blocks = _PhraseBlocks(distinct_phrases, scratch)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from _search_segment(pa.Table.from_batches(batches), blocks, slop)

        segments = self._postings_for(distinct_phrases, scratch).groupBy("segment")
        return scratch.keep(
            segments.applyInArrow(
                search, "number long, phrase string, start long, end long"
            )
        )

    def _postings_for(self, phrases: DataFrame, scratch: Scratch) -> DataFrame:
        """Return document rows and postings for the query terms, or all rows if the terms are too big to broadcast."""
        sentinel = scratch.spark.range(1).select(F.lit(DOCUMENT_TERM).alias("term"))
        terms = (
            phrases.mapInArrow(_extract_terms, "term string").union(sentinel).distinct()
        )
        query_terms, metrics = scratch.measure(
            terms, n_bytes=F.sum(F.octet_length("term") + BYTES_PER_ENTRY)
        )
        if metrics["n_bytes"] > MAX_BROADCAST_BYTES:
            return self.postings
        return self.postings.join(F.broadcast(query_terms), "term", "left_semi")
