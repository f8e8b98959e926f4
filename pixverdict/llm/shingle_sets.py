"""Word shingle sets for a batch of texts within a task, with MinHash and parity sketches of each set."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from pixverdict.llm.hashing import chained, hash_strings
from pixverdict.llm.words import concat_ranges, tokenize_whitespace

PARITY_BITS = 1024


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets in CSR layout, where set i is ``members[bounds[i]:bounds[i + 1]]``.

    Each distinct shingle has a unique id, which indexes ``hashes``.
    """

    members: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        """Build one set per text. A text shorter than a shingle yields one shingle, or none if it has no words."""
        words = tokenize_whitespace(texts)
        counts = np.maximum(words.lengths - shingle_words + 1, words.lengths > 0)
        text_indices = np.repeat(np.arange(len(counts)), counts)
        starts = concat_ranges(words.bounds[:-1], counts)
        pad_id = len(words.vocabulary)
        word_hashes = np.append(hash_strings(words.vocabulary), np.uint64(0))
        shingle_ids = np.zeros(len(starts), np.int64)
        hashes = np.zeros(1, np.uint64)
        for offset in range(shingle_words):
            in_bounds = np.repeat(words.lengths > offset, counts)
            word_ids = np.where(
                in_bounds, words.ids.take(starts + offset, mode="clip"), pad_id
            )
            encoded = pa.array(
                shingle_ids * (pad_id + 1) + word_ids
            ).dictionary_encode()
            prefix_ids, last_word_ids = np.divmod(
                encoded.dictionary.to_numpy(), pad_id + 1
            )
            shingle_ids = encoded.indices.to_numpy().astype(np.int64)
            hashes = chained(hashes[prefix_ids], word_hashes[last_word_ids])
        sorted_keys = np.sort(text_indices << 32 | shingle_ids)
        unique_keys = sorted_keys[np.diff(sorted_keys, prepend=-1) > 0]
        return cls(
            unique_keys & 0xFFFFFFFF,
            np.searchsorted(unique_keys, np.arange(len(counts) + 1) << 32),
            hashes,
        )

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def minhashes(self, multipliers: np.ndarray) -> np.ndarray:
        """Compute MinHash signatures, with one row per odd 32-bit multiplier (permutation) and one column per set."""
        values = (self.hashes >> np.uint64(32)).astype(np.uint32)[self.members]
        non_empty = np.flatnonzero(self.sizes)
        signatures = np.zeros((len(multipliers), len(self.sizes)), np.uint32)
        starts = self.bounds[non_empty]
        products = np.empty_like(values)
        for row, multiplier in zip(signatures, multipliers):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=products), starts
            )
        return signatures

    def parities(self) -> np.ndarray:
        """Compute a packed parity bitmap per set, in which each shingle toggles one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference
        (Sandes, Teodoro and Melo, 2020).
        """
        bit_indices = (self.hashes % np.uint64(PARITY_BITS)).view(np.int64)[
            self.members
        ]
        flip_counts = np.zeros((len(self.sizes), PARITY_BITS), np.uint8)
        np.add.at(
            flip_counts.ravel(),
            np.repeat(np.arange(len(flip_counts)) * PARITY_BITS, self.sizes)
            + bit_indices,
            np.uint8(1),
        )
        return np.packbits(flip_counts & 1, axis=1)

    def shared(self, query_index: int, candidate_indices: np.ndarray) -> np.ndarray:
        """Return the intersection size of the query set with each candidate set. All sets must be non-empty."""
        query_shingles = self.members[
            self.bounds[query_index] : self.bounds[query_index + 1]
        ]
        sizes = self.sizes[candidate_indices]
        candidate_shingles = self.members[
            concat_ranges(self.bounds[candidate_indices], sizes)
        ]
        is_shared = (
            query_shingles.take(
                np.searchsorted(query_shingles, candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        return np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
