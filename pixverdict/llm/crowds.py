"""Exact Jaccard matching within candidate buckets (the ``crowd`` column), without materializing all pairs.

Each bucket is split into chunks of bounded size, and each pair of chunks forms a *tile* processed by one task. Members
of the bucket's *core* need not be compared with each other, so a bucket that is nearly all core takes linear work.
Tiles are prefiltered by set size and parity bits, with no false negatives. Texts are joined only to members that still
have a candidate match, and each tile emits only the edges needed to connect its matching members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixverdict.llm.shingle_sets import PARITY_BITS, ShingleSets
from pixverdict.llm.words import bounded_slices
from pixverdict.operators.partitioning import MIB, join_skewed, estimate_task_count
from pixverdict.runtime import get_setting

# Shingle budget per chunk, and a per-member overhead that also bounds the number of members in a chunk.
CHUNK_SHINGLES, MEMBER_SHINGLES = 1 << 18, 128
TILE_TASK_BYTES = 8 * MIB


def _tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every ``tile`` that contains its chunk. Non-core chunks are numbered first."""
    limit = get_setting(members.sparkSession, "chunkShingles", CHUNK_SHINGLES)
    in_core = F.col("in_core")
    weight = F.least(F.col("n_shingles") + MEMBER_SHINGLES, F.lit(limit))
    n_rest, n_core = (
        F.ceil(F.sum(F.when(cond, weight).otherwise(0)) / limit)
        for cond in (~in_core, in_core)
    )
    chunk_counts = (
        members.groupBy("crowd")
        .agg(n_rest.alias("n_rest"), n_core.alias("n_core"))
        .filter("n_rest > 0")
    )
    node_hash = F.xxhash64("node")
    n_chunks = F.col("n_rest") + F.col("n_core")
    chunk = F.when(in_core, F.col("n_rest") + F.pmod(node_hash, "n_core")).otherwise(
        F.pmod(node_hash, "n_rest")
    )
    paired_chunks = F.sequence(
        F.lit(0), F.when(in_core, F.col("n_rest")).otherwise(n_chunks) - 1
    )
    return (
        join_skewed(members, chunk_counts, "crowd")
        .withColumns({"chunk": chunk, "other": F.explode(paired_chunks)})
        .filter((F.col("chunk") != F.col("other")) | (n_chunks == 1))
        .withColumn(
            "tile",
            F.xxhash64(
                "crowd", F.least("chunk", "other"), F.greatest("chunk", "other")
            ),
        )
        .select("tile", "in_core", "node", "group", "n_shingles", "parities")
    )


def _map_tiles(
    rows: DataFrame, step: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``step`` to batches of complete tiles, with core members sorted last within each tile."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            for row_slice in bounded_slices(
                batch["n_shingles"].to_numpy(), CHUNK_SHINGLES
            ):
                combined = pa.concat_batches([*pending, batch[row_slice]])
                tile_ids = combined["tile"].to_numpy()
                if last_tile_start := int(np.searchsorted(tile_ids, tile_ids[-1])):
                    yield step(combined[:last_tile_start])
                pending = [combined[last_tile_start:]]
        yield from map(step, pending)

    partitioned = rows.repartition(estimate_task_count(rows, TILE_TASK_BYTES), "tile")
    return partitioned.sortWithinPartitions("tile", "in_core").mapInArrow(
        process_partition, schema
    )


@dataclass(frozen=True)
class JaccardVerifier:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``percent``."""

    shingle_words: int
    percent: int

    def screen(self, members: DataFrame) -> DataFrame:
        """Assign bucket members to tiles and drop those with no candidate match in their tile.

        Each input row is a ``node`` in a bucket (``crowd``), with ``in_core``, ``n_shingles``, ``parities`` and the
        ``group`` of nodes it is already known to be connected to.
        """
        tiles = _tiles(members)
        return _map_tiles(tiles, self._screen, tiles.schema.toNullable().toDDL())

    def links(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        """Return edges ``(a, b)`` between groups of similar members per tile. ``texts`` has each node's ``text``."""
        # Force a sort-merge join: compression can make the texts look small enough to broadcast.
        return _map_tiles(
            join_skewed(tiles, texts.hint("merge"), "node"),
            self._confirm,
            "a long, b long",
        )

    def _is_close(self, n_different: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return (100 + self.percent) * n_different <= (100 - self.percent) * size_sums

    def _possible_partners(
        self, tiles: pa.RecordBatch, groups: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each non-core row with its candidate matches among later rows in the same tile but other groups."""
        sizes = tiles["n_shingles"].to_numpy()
        tile_ids = tiles["tile"].to_numpy()
        parities = np.frombuffer(
            b"".join(tiles["parities"].to_pylist()), np.uint64
        ).reshape(-1, PARITY_BITS // 64)
        parities = np.ascontiguousarray(parities.T)
        tile_ends = np.searchsorted(tile_ids, tile_ids, "right")
        for row in np.flatnonzero(
            ~tiles["in_core"].to_numpy(zero_copy_only=False)
        ).tolist():
            later = slice(row + 1, tile_ends[row])
            hamming = np.bitwise_count(parities[:, later] ^ parities[:, row, None]).sum(
                axis=0, dtype=np.uint16
            )
            lower_bound = np.maximum(hamming, np.abs(sizes[later] - sizes[row]))
            is_candidate = self._is_close(lower_bound, sizes[later] + sizes[row]) & (
                groups[later] != groups[row]
            )
            if is_candidate.any():
                yield row, np.flatnonzero(is_candidate) + later.start

    def _screen(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        has_candidate = np.zeros(len(tiles), bool)
        for row, candidates in self._possible_partners(
            tiles, tiles["group"].to_numpy()
        ):
            has_candidate[row] = has_candidate[candidates] = True
        return tiles.filter(has_candidate)

    def _confirm(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        sets = ShingleSets.of(tiles["text"], self.shingle_words)
        sizes = tiles["n_shingles"].to_numpy()
        groups = tiles["group"].to_numpy().copy()
        edges = []
        for row, candidates in self._possible_partners(tiles, groups):
            size_sums = sizes[candidates] + sizes[row]
            matched = np.unique(
                groups[
                    candidates[
                        self._is_close(
                            size_sums - 2 * sets.shared(row, candidates), size_sums
                        )
                    ]
                ]
            )
            edges += [(groups[row], group) for group in matched]
            groups[np.isin(groups, matched)] = groups[row]
        return pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
        )
