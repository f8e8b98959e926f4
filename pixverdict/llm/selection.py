"""Apply per-row selection decisions to a stored table without shuffling its texts.

Only keys and row positions are joined. Each row's copy count is then written to small files in shared storage, one per
block of rows in an input file, and each scan task looks up the blocks it reads. Nothing is broadcast.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixverdict.llm.rows import pack_rows_with_key, repeat_rows, row_key
from pixverdict.operators.partitioning import compute_once, foreach_partition
from pixverdict.runtime import new_scratch_path
from pixverdict.sources.files import Bucket, staging_beside

BLOCK_ROWS = 65_536


def _with_row_positions(docs: DataFrame) -> DataFrame | None:
    """Return each ``row`` with its ``key``, ``block`` and ``slot``, or None if any lacks a unique Parquet position."""
    try:
        metadata = docs.metadataColumn("_metadata")
        slot = metadata["row_index"] % BLOCK_ROWS
        block = F.concat_ws(
            "-", F.md5(metadata["file_path"]), metadata["row_index"] - slot
        )
        with_positions = docs.select(
            row_key(),
            F.struct("*").alias("row"),
            block.alias("block"),
            slot.alias("slot"),
        )
    except AnalysisException:
        return None
    return (
        with_positions
        if with_positions.groupBy("block", "slot")
        .count()
        .filter("count > 1 OR slot IS NULL")
        .isEmpty()
        else None
    )


def _write_blocks(copy_counts: DataFrame) -> Bucket:
    """Write one file per ``block`` with ``copies`` indexed by ``slot``. Task retries are idempotent."""
    spark = copy_counts.sparkSession
    bucket = Bucket.at(spark, new_scratch_path(spark, "selection"))
    with staging_beside(spark, bucket) as staging:

        def write_partition(rows: Iterator[tuple]) -> None:
            for block, block_rows in groupby(rows, itemgetter(0)):
                _, slots, copies = zip(*block_rows)
                counts = np.zeros(BLOCK_ROWS, "<i8")
                counts[list(slots)] = copies
                bucket.put(block, zlib.compress(counts.tobytes(), 1), staging)

        foreach_partition(
            copy_counts.select("block", "slot", "copies")
            .repartition("block")
            .sortWithinPartitions("block"),
            write_partition,
        )
    return bucket


def _lookup_copy_counts(bucket: Bucket) -> Column:
    def lookup_batch(blocks: pa.Array, slots: pa.Array) -> pa.Array:
        encoded_blocks = blocks.dictionary_encode()
        copies = np.zeros(len(slots), np.int64)
        for block_index, block in enumerate(encoded_blocks.dictionary.to_pylist()):
            mask = encoded_blocks.indices.to_numpy() == block_index
            copies[mask] = np.frombuffer(zlib.decompress(bucket.read(block)), "<i8")[
                slots.to_numpy()[mask]
            ]
        return pa.array(copies)

    return F.arrow_udf(lookup_batch, "long")("block", "slot")


def take_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return each distinct row of ``docs``, with all columns, repeated according to the ``(key, copies)`` decisions.

    ``key`` is the row's ``row_key`` and must be unique in ``decisions``. Rows without a decision are dropped. Input not
    read directly from Parquet has no row positions and falls back to a shuffle join.
    """
    if (with_positions := _with_row_positions(docs)) is None:
        with_copies = (
            pack_rows_with_key(docs).dropDuplicates(["key"]).join(decisions, "key")
        )
    else:
        first_positions = with_positions.groupBy("key").agg(
            F.min(F.struct("block", "slot")).alias("place")
        )
        copy_counts = first_positions.join(decisions, "key").select("place.*", "copies")
        # Write a file for every block so that a missing file raises an error instead of silently dropping rows.
        blocks = with_positions.select("block").distinct()
        filled_counts = blocks.join(copy_counts, "block", "left").fillna(
            0, ["slot", "copies"]
        )
        lookup_result = with_positions.select(
            "row", _lookup_copy_counts(_write_blocks(filled_counts)).alias("copies")
        )
        with_copies = compute_once(lookup_result, copies=F.col("copies"))
    return repeat_rows(with_copies, "copies", "copy").select("row.*")
