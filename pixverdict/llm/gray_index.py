"""An exact Hamming-distance self-join of 64-bit fingerprints, using a hierarchical index in Gray code order.

Neighbours in Gray code order differ in few bits, so a run of them shares most of its leading bits. Each index node
represents one such run and stores a ``mask`` of the shared bit positions and their ``pattern`` (Tang et al., 2015).
The lower bound on the distance between two nodes tightens as the tree is descended, and a node pair is pruned along
with its subtrees once the bound exceeds a threshold.

The threshold grows with depth. Split the bits into a ring of d + 1 segments. If two fingerprints differ in at most d
bits, there is a starting segment from which the first k segments contain fewer than k differences, for every k (Qin and
Xiao, 2018). The index therefore has one tree per rotation, in which each page is compared with only a few other pages.

The upper levels are traversed with Spark joins. The levels within a pair of pages are traversed inside a task, and the
page size is fixed no matter how densely the fingerprints cluster.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, groupby, islice

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixverdict.llm.components import compute_star_edges
from pixverdict.operators.partitioning import join_skewed, map_rows
from pixverdict.runtime import get_setting
from pixverdict.sources.scratch import Scratch

FINGERPRINT_BITS = 64
# Fingerprints per page, children per node above the page level, and children per node within a page.
PAGE_SIZE, FANOUT, PAGE_FANOUT = 1024, 64, 4


def _segment_start(segment: int, max_distance: int) -> int:
    return FINGERPRINT_BITS * segment // (max_distance + 1)


def build_prefix_masks(rotation: int, max_distance: int) -> list[int]:
    """Return signed masks for the first segment, the first two, and so on. Mask k (0-based) allows k differing bits."""
    ends = (
        _segment_start(rotation + n_segments, max_distance)
        for n_segments in range(1, max_distance + 2)
    )
    return [
        -1 << (FINGERPRINT_BITS - end + _segment_start(rotation, max_distance))
        for end in ends
    ]


def sort_by_gray_code(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return every ``rotation`` of each fingerprint as ``bits``, sorted by rotation and Gray code rank."""
    shifts = [
        _segment_start(rotation, max_distance) for rotation in range(max_distance + 1)
    ]
    rotated = [
        F.shiftleft("fingerprint", n).bitwiseOR(
            F.shiftrightunsigned("fingerprint", FINGERPRINT_BITS - n)
        )
        for n in shifts
    ]
    ranked = fingerprints.select(
        F.posexplode(F.array(rotated)).alias("rotation", "bits")
    )
    ranked = ranked.withColumn("rank", F.col("bits"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        )
    sort_keys = ["rotation", F.col("rank") < 0, "rank"]
    return (
        ranked.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("rotation", "bits")
    )


def _merge_node_patterns(
    masks: np.ndarray, patterns: np.ndarray, fanout: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the parent mask and pattern for each run of ``fanout`` nodes."""
    starts = np.arange(0, len(masks), fanout)
    ones = np.bitwise_and.reduceat(patterns, starts)
    zeros = np.bitwise_and.reduceat(masks & ~patterns, starts)
    return ones | zeros, ones


def _build_page_levels(
    page: np.ndarray, depth: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build the node masks and patterns for each level of a page, from the top level down to the fingerprints."""
    levels = [(np.full_like(page, -1), page)]
    while len(levels) < depth:
        levels.append(_merge_node_patterns(*levels[-1], PAGE_FANOUT))
    return levels[::-1]


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, prefix_masks: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse two page trees in lockstep and return the fingerprint pairs that are not pruned."""
    depth = math.ceil(math.log(max(len(left), len(right), 2), PAGE_FANOUT))
    child_a, child_b = np.divmod(np.arange(PAGE_FANOUT**2), PAGE_FANOUT)
    a = b = np.zeros(1, np.int64)
    for (masks_a, patterns_a), (masks_b, patterns_b) in zip(
        _build_page_levels(left, depth), _build_page_levels(right, depth)
    ):
        a = np.add.outer(a * PAGE_FANOUT, child_a).ravel()
        b = np.add.outer(b * PAGE_FANOUT, child_b).ravel()
        in_bounds = (a < len(masks_a)) & (b < len(masks_b))
        a, b = a[in_bounds], b[in_bounds]
        diff_bits = (patterns_a[a] ^ patterns_b[b]) & masks_a[a] & masks_b[b]
        is_close = np.all(
            [
                np.bitwise_count((diff_bits & mask).view(np.uint64)) <= k
                for k, mask in enumerate(prefix_masks)
            ],
            0,
        )
        a, b = a[is_close], b[is_close]
    return left[a], right[b]


def _rotate_right(bits: np.ndarray, shift: int) -> np.ndarray:
    unsigned = bits.view(np.uint64)
    return (
        unsigned >> shift | unsigned << (FINGERPRINT_BITS - shift) % FINGERPRINT_BITS
    ).view(np.int64)


def _parent_node_id(fanout: int) -> Column:
    return F.expr(f"node div {fanout}")


@dataclass(frozen=True)
class GrayIndex:
    """One ``(rotation, node, mask, pattern)`` table per level, bottom-up. The page level also stores ``members``."""

    levels: list[DataFrame]
    fanout: int
    max_distance: int

    @classmethod
    def build(
        cls, fingerprints: DataFrame, max_distance: int, scratch: Scratch
    ) -> GrayIndex:
        """Build an index from a table of distinct ``fingerprint`` values."""
        if not 0 <= max_distance < FINGERPRINT_BITS:
            raise ValueError(f"max_distance must lie in 0 to {FINGERPRINT_BITS - 1}")
        spark = fingerprints.sparkSession
        page_size = get_setting(spark, "grayPageSize", PAGE_SIZE)
        fanout = get_setting(spark, "grayFanout", FANOUT)

        def build_pages(rows: Iterator[tuple]) -> Iterator[tuple]:
            partition_id = TaskContext.get().partitionId()
            page_numbers = count()
            for rotation, rotation_rows in groupby(rows, operator.itemgetter(0)):
                while len(
                    page := np.array(
                        [bits for _, bits in islice(rotation_rows, page_size)], np.int64
                    )
                ):
                    mask, pattern = _merge_node_patterns(
                        np.full_like(page, -1), page, page_size
                    )
                    yield rotation, partition_id, next(
                        page_numbers
                    ), mask.item(), pattern.item(), page.tobytes()

        schema = "rotation int, task long, number long, mask long, pattern long, members binary"
        pages = scratch.keep(
            map_rows(sort_by_gray_code(fingerprints, max_distance), build_pages, schema)
        )
        n_tasks, pages_per_task = (
            (max_id or 0) + 1
            for max_id in pages.agg(F.max("task"), F.max("number")).first()
        )
        levels = [
            pages.withColumn("node", F.col("task") * pages_per_task + F.col("number"))
        ]
        ones = F.bit_and("pattern")
        zeros = F.bit_and(F.col("mask").bitwiseXOR(F.col("pattern")))
        while fanout ** len(levels) < n_tasks * pages_per_task:
            siblings = levels[-1].groupBy(
                "rotation", _parent_node_id(fanout).alias("node")
            )
            levels.append(
                siblings.agg(ones.bitwiseOR(zeros).alias("mask"), ones.alias("pattern"))
            )
        return cls(levels, fanout, max_distance)

    def page_pairs(self) -> DataFrame:
        """Return the candidate page pairs ``a <= b`` that remain after pruning each rotation's tree."""
        rotations = range(self.max_distance + 1)
        prefix_masks = F.lit(
            [build_prefix_masks(rotation, self.max_distance) for rotation in rotations]
        )[F.col("rotation")]
        diff_bits = F.expr("(a_pattern ^ b_pattern) & a_mask & b_mask")
        is_close = reduce(
            operator.and_,
            (
                F.bit_count(diff_bits.bitwiseAND(prefix_masks[k])) <= k
                for k in rotations
            ),
        )
        roots = self.levels[0].sparkSession.range(len(rotations), numPartitions=1)
        pairs = roots.selectExpr("int(id) AS rotation", "0L AS a", "0L AS b")
        for level in reversed(self.levels):
            children = level.select(
                "rotation", _parent_node_id(self.fanout), "node", "mask", "pattern"
            )
            for side in "ab":
                side_children = children.toDF(
                    "rotation", side, f"{side}_child", f"{side}_mask", f"{side}_pattern"
                )
                pairs = join_skewed(pairs, side_children, ["rotation", side])
            pairs = pairs.filter(is_close & (F.col("a_child") <= F.col("b_child")))
            pairs = pairs.selectExpr("rotation", "a_child AS a", "b_child AS b")
        return pairs

    def links(self) -> DataFrame:
        """Return edges ``(a, b)`` that form the same connected components as all pairs within ``max_distance``.

        Each page pair emits fewer edges than it has members, so a cluster of near-duplicates never emits all its pairs.
        """
        max_distance = self.max_distance
        pairs = self.page_pairs()
        for side in "ab":
            pages = self.levels[0].selectExpr(
                "rotation", f"node AS {side}", f"members AS {side}_members"
            )
            pairs = join_skewed(pairs, pages, ["rotation", side])

        def generate_edges(rows: Iterator[tuple]) -> Iterator[tuple]:
            for rotation, *members in rows:
                left, right = (np.frombuffer(page, np.int64) for page in members)
                endpoints = _find_close_pairs(
                    left, right, build_prefix_masks(rotation, max_distance)
                )
                a, b = compute_star_edges(
                    *(
                        _rotate_right(bits, _segment_start(rotation, max_distance))
                        for bits in endpoints
                    )
                )
                yield from zip(a.tolist(), b.tolist())

        return map_rows(
            pairs.select("rotation", "a_members", "b_members"),
            generate_edges,
            "a long, b long",
        )
