"""Phrase counting with a partitioned word-level suffix tree (Mansour, Allam, Skiadopoulos and Kalnis, 2011).

The tree is partitioned vertically. The first pass estimates the total size of the suffixes under each prefix. Prefixes
that exceed the memory budget are extended one word at a time until they fit, and the rest are packed into *groups*
sized to the budget. The second pass truncates each suffix to the maximum phrase length and shuffles it to its group.
Each group's subtrees are built independently by one task, and a phrase's count is the sum of the leaves under its node.

Prefixes are hashed into a bounded number of *cells* (hash buckets), so the plan does not grow with the vocabulary.
Hashes are only used for routing; the subtrees compare the actual words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixverdict.llm.hashing import hashes_to_buckets, chained, hash_strings
from pixverdict.llm.words import tokenize_whitespace, slice_text_batches
from pixverdict.operators.partitioning import MAX_TASKS, MIB, estimate_task_count
from pixverdict.runtime import get_setting, ship_package

# Characters that split a text into segments. Phrases never span a delimiter.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
# Terminates each segment. It is itself a delimiter, so it cannot collide with a word.
END_TOKEN = "."
# Maximum bytes of suffix text per group. A task needs about six times this much memory to build the subtrees.
GROUP_BYTES = 48 * MIB
CELLS_PER_GROUP = 64
UNITS_PER_GROUP = 512
MAX_CELLS = 1 << 21
# Estimated ratio of uncompressed to compressed text size. Only affects the number of cells.
EXPANSION_FACTOR = 4

_DELIMITER_TRANSLATION = bytes.maketrans(
    PHRASE_DELIMITERS, END_TOKEN.encode() * len(PHRASE_DELIMITERS)
)
_LEAF_SCHEMA = (
    "group int, lang string, prefix_words int, suffixes string, repeats binary"
)
_NODE_SCHEMA = "lang string, phrase string, occurrences long"


class _Suffixes(NamedTuple):
    """One suffix per word in a batch. ``words`` and ``prefixes`` have one column per suffix and one row per depth."""

    vocabulary: pa.Array
    words: np.ndarray
    langs: pa.DictionaryArray
    prefixes: np.ndarray


def _build_suffixes(batch: pa.RecordBatch, depth: int) -> _Suffixes:
    """Build the suffixes, padded with ``END_TOKEN``, and their prefix hashes, seeded with the language.

    The partition ID is appended as a salt, so that even a single very frequent suffix can be split across groups.
    """
    end_token = END_TOKEN.encode()
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    delimited = [
        (text.translate(_DELIMITER_TRANSLATION) + end_token).replace(
            end_token, b" %b " % end_token
        )
        for text in texts
    ]
    tokens = tokenize_whitespace(pa.array(delimited))
    is_word = tokens.ids != pc.index(tokens.vocabulary, END_TOKEN).as_py()
    starts = np.flatnonzero(is_word)
    positions = accumulate(
        range(depth - 1), lambda pos, _: pos + is_word[pos], initial=starts
    )
    word_ids = np.stack([tokens.ids[pos] for pos in positions])
    langs = batch["lang"].dictionary_encode().take(tokens.owners[starts])
    lang_hashes = hash_strings(langs.dictionary)[langs.indices.to_numpy()]
    symbols = [
        *hash_strings(tokens.vocabulary)[word_ids],
        np.uint64(TaskContext.get().partitionId()),
    ]
    return _Suffixes(
        tokens.vocabulary,
        word_ids,
        langs,
        np.stack(list(accumulate(symbols, chained, initial=lang_hashes))[1:]),
    )


def _join_words(
    vocabulary: pa.Array, word_ids: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Return one space-joined string for each range of ``word_ids`` rows delimited by ``offsets``."""
    word_lists = pa.ListArray.from_arrays(
        offsets * word_ids.shape[1], vocabulary.take(word_ids.ravel())
    )
    return pc.binary_join(word_lists, " ")


def estimate_prefix_bytes(
    texts: DataFrame, depth: int, n_cells: int, unit_bytes: int = 1
) -> np.ndarray:
    """Estimate the suffix bytes under the prefixes in each cell, with one row per prefix length.

    Each task reports multiples of ``unit_bytes`` and carries the remainder to the next cell. Its output therefore
    scales with its input size rather than the number of cells, and its error over any contiguous range of cells, such
    as a group, is less than one unit.
    """

    def estimate_partition_bytes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cell_bytes = np.zeros((depth + 1, n_cells), np.int64)
        for suffixes in (
            _build_suffixes(batch, depth) for batch in slice_text_batches(batches)
        ):
            n_bytes = (pc.binary_length(suffixes.vocabulary).to_numpy() + 1)[
                suffixes.words
            ].sum(axis=0)
            for row, prefix_hashes in zip(cell_bytes, suffixes.prefixes):
                np.add.at(row, hashes_to_buckets(prefix_hashes, n_cells), n_bytes)
        rounding_offset = np.random.default_rng(
            TaskContext.get().partitionId()
        ).integers(unit_bytes)
        units = np.diff(
            (np.cumsum(cell_bytes) + rounding_offset) // unit_bytes, prepend=0
        )
        cells = np.flatnonzero(units)
        yield pa.record_batch({"cell": cells, "n_bytes": units[cells] * unit_bytes})

    totals = (
        texts.mapInArrow(estimate_partition_bytes, "cell long, n_bytes long")
        .groupBy("cell")
        .sum("n_bytes")
        .toArrow()
    )
    cell_bytes = np.zeros((depth + 1, n_cells), np.int64)
    cell_bytes.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return cell_bytes


@dataclass(frozen=True)
class PrefixGroups:
    """Maps each (prefix length, cell) to a group ID, or to -1 if the prefix must be extended."""

    of_cell: np.ndarray

    @classmethod
    def pack(cls, cell_bytes: np.ndarray, budget: int) -> PrefixGroups:
        """Pack cells into groups, closing each at half the budget. Larger cells are extended, except at maximum depth."""
        half_budget = -(-budget // 2)
        fits = cell_bytes <= half_budget
        fits[-1] = True
        packed_bytes = np.where(fits, cell_bytes, 0)
        group_ids = (np.cumsum(packed_bytes, axis=1) - packed_bytes) // half_budget
        group_counts = group_ids[:, -1:] + 1
        return cls(
            np.where(
                fits, group_ids + np.cumsum(group_counts, axis=0) - group_counts, -1
            ).astype(np.int32)
        )

    def route(self, prefix_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's group ID and the length of the prefix used to assign it."""
        group_ids = np.full(prefix_hashes.shape[1], -1, np.int32)
        lengths = np.zeros(prefix_hashes.shape[1], np.int32)
        for cell_to_group, hashes in zip(self.of_cell, prefix_hashes):
            unassigned = np.flatnonzero(group_ids < 0)
            group_ids[unassigned] = cell_to_group[
                hashes_to_buckets(hashes[unassigned], len(cell_to_group))
            ]
            lengths[unassigned] += 1
        return group_ids, lengths


def _pack_suffix_groups(suffixes: _Suffixes, plan: PrefixGroups) -> pa.RecordBatch:
    """Return one row per group and language, holding its distinct suffixes and their counts."""
    group_ids, prefix_lengths = plan.route(suffixes.prefixes)
    group_keys = (
        group_ids.astype(np.int64) * len(suffixes.langs.dictionary)
        + suffixes.langs.indices.to_numpy()
    )
    # Sort identical suffixes together, and cluster them by first word for better compression.
    sort_keys = (suffixes.prefixes[0] << np.uint64(48)) | (
        suffixes.prefixes[-1] >> np.uint64(16)
    )
    group_bits = np.uint64(int(group_keys.max()).bit_length() + 1)
    order = np.argsort(
        (group_keys.view(np.uint64) << (np.uint64(64) - group_bits))
        | (sort_keys >> group_bits)
    )
    group_keys = group_keys[order]
    word_ids = suffixes.words.take(order, axis=1)
    leaves = np.flatnonzero(
        np.diff(group_keys, prepend=-1) | np.diff(word_ids, prepend=-1).any(axis=0)
    )
    leaf_counts = np.diff(leaves, append=len(order)).astype(np.int32)
    offsets = np.append(
        np.flatnonzero(np.diff(group_keys[leaves], prepend=-1)), len(leaves)
    ).astype(np.int32)
    first_indices = order[leaves[offsets[:-1]]]
    buffers = [
        None,
        pa.py_buffer(offsets * leaf_counts.itemsize),
        pa.py_buffer(leaf_counts),
    ]
    return pa.record_batch(
        {
            "group": group_ids[first_indices],
            "lang": suffixes.langs.take(first_indices).cast(pa.string()),
            "prefix_words": prefix_lengths[first_indices],
            "suffixes": _join_words(suffixes.vocabulary, word_ids.T[leaves], offsets),
            "repeats": pa.Array.from_buffers(pa.binary(), len(first_indices), buffers),
        }
    )


def _subtree_totals(packed_suffixes: pa.Table, depth: int, min_count: int) -> pa.Table:
    """Build a group's subtrees level by level and return the sum of the leaf counts under each node.

    Nodes at or below the group's prefix depth have complete counts, so infrequent ones are pruned along with their
    descendants. Shallower nodes are shared with other groups, so each group emits a partial count for them.
    """
    tokens = (
        pc.split_pattern(packed_suffixes["suffixes"].combine_chunks(), " ")
        .flatten()
        .dictionary_encode()
    )
    vocabulary = tokens.dictionary
    word_ids = tokens.indices.to_numpy().reshape(-1, depth)
    leaf_counts = np.frombuffer(
        b"".join(packed_suffixes["repeats"].to_pylist()), np.int32
    )
    end_id = pc.index(vocabulary, END_TOKEN).as_py()
    prefix_words = packed_suffixes["prefix_words"][0].as_py()
    leaves = np.arange(len(word_ids))
    nodes = np.zeros(len(word_ids), np.int64)
    phrases = [pa.array([""])]
    counts = [[leaf_counts.sum()]]
    for length in range(1, depth + 1):
        next_ids = word_ids[leaves, length - 1]
        edges = pa.array(
            (nodes * len(vocabulary) + next_ids)[next_ids != end_id]
        ).dictionary_encode()
        leaves = leaves[next_ids != end_id]
        nodes = edges.indices.to_numpy().astype(np.int64)
        totals = np.bincount(nodes, leaf_counts[leaves]).astype(np.int64)
        keep_mask = totals >= (min_count if length >= prefix_words else 1)
        node_to_leaf = np.empty_like(totals)
        node_to_leaf[nodes] = leaves
        phrases.append(
            _join_words(
                vocabulary,
                word_ids[node_to_leaf[keep_mask], :length],
                np.arange(keep_mask.sum() + 1),
            )
        )
        counts.append(totals[keep_mask])
        leaves = leaves[keep_mask[nodes]]
        nodes = nodes[keep_mask[nodes]]
    occurrences = np.concatenate(counts)
    langs = pa.repeat(packed_suffixes["lang"][0], len(occurrences))
    return pa.table(
        {"lang": langs, "phrase": pa.concat_arrays(phrases), "occurrences": occurrences}
    )


def find_frequent_phrases(
    texts: DataFrame, max_words: int, min_count: int
) -> DataFrame:
    """Return each ``lang`` and ``phrase`` of up to ``max_words`` words with at least ``min_count`` ``occurrences``.

    ``texts`` must have non-null ``lang`` and ``text`` columns. Words are split on spaces and tabs, and ASCII letters
    are lowercased. Occurrences may overlap. The empty phrase (the root of the tree) is counted once per word.
    """
    spark = texts.sparkSession
    ship_package(spark)
    budget = get_setting(spark, "suffixGroupBytes", GROUP_BYTES)
    expected_groups = estimate_task_count(
        texts, budget // (2 * max_words * EXPANSION_FACTOR) + 1
    )
    n_cells = min(CELLS_PER_GROUP * expected_groups, MAX_CELLS)
    cell_bytes = estimate_prefix_bytes(
        texts, max_words, n_cells, budget // UNITS_PER_GROUP + 1
    )
    total_bytes = int(cell_bytes[0].sum())
    n_groups = max(-(-2 * total_bytes // budget), spark.sparkContext.defaultParallelism)
    plan = PrefixGroups.pack(cell_bytes, 2 * total_bytes // n_groups + 1)

    def route_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in (
            _build_suffixes(batch, max_words) for batch in slice_text_batches(batches)
        ):
            if len(suffixes.langs):
                yield _pack_suffix_groups(suffixes, plan)

    def build_subtrees(group: pa.Table) -> pa.Table:
        return _subtree_totals(group, max_words, min_count)

    packed_suffixes = texts.mapInArrow(route_suffixes, _LEAF_SCHEMA).repartitionById(
        min(n_groups, MAX_TASKS), "group"
    )
    nodes = packed_suffixes.groupBy("group", "lang").applyInArrow(
        build_subtrees, _NODE_SCHEMA
    )
    phrase_counts = nodes.groupBy("lang", "phrase").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return phrase_counts.filter(F.col("occurrences") >= min_count)
