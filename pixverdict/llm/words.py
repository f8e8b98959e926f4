"""Word tokenization, as a Spark expression and on whole Arrow batches inside tasks."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pixverdict.llm.rows import sanitize_text
from pixverdict.operators.partitioning import MIB
from pixverdict.runtime import ship_package

# A token delimited by ASCII whitespace, the only whitespace that Java regexes recognize by default.
SPACED_WORD = r"\S+"
# A run of digits, a-z and non-ASCII characters. Assumes A-Z has already been lowercased.
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Bytes of text that a task tokenizes at a time. A single longer text is processed whole.
SLICE_BYTES = 4 * MIB


def _build_lowercase_table(allowed_chars: str) -> bytes:
    """Build a byte translation table that lowercases ``allowed_chars`` and maps all other ASCII to spaces."""
    return bytes(
        code if code > 127 or chr(code) in allowed_chars else ord(" ")
        for code in range(256)
    ).lower()


_LOWER_BYTES = bytes(range(256)).lower()
_PLAIN_BYTES = _build_lowercase_table(string.ascii_letters + string.digits)
_LETTER_BYTES = _build_lowercase_table(string.ascii_letters)


def find_words(text: Column | str, pattern: str = SPACED_WORD) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens for a batch of texts. Text i is ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each entry of ``ids`` belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def passages(self, min_length: int) -> tuple[TokenizedTexts, np.ndarray]:
        """Split texts into evenly sized passages of at least ``min_length`` tokens, leaving shorter texts whole.

        Return the passages and the index of each text's first passage.
        """
        counts = np.maximum(self.lengths // min_length, 1)
        starts = np.cumsum(counts) - counts
        text_ids = np.repeat(np.arange(len(counts)), counts)
        offsets = (
            concat_ranges(np.zeros_like(counts), counts)
            * self.lengths[text_ids]
            // counts[text_ids]
        )
        return (
            TokenizedTexts(
                self.vocabulary,
                self.ids,
                np.append(self.bounds[text_ids] + offsets, len(self.ids)),
            ),
            starts,
        )


def _tokenize(texts: pa.Array, byte_table: bytes) -> TokenizedTexts:
    normalized = [
        text.translate(byte_table) for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    token_lists = pc.ascii_split_whitespace(
        pa.array(normalized, pa.binary()).view(pa.string())
    )
    tokens = token_lists.flatten()
    is_nonempty = pc.not_equal(tokens, "")
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    token_offsets = np.concatenate(
        [[0], np.cumsum(is_nonempty.to_numpy(zero_copy_only=False))]
    )
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        token_offsets[token_lists.offsets.to_numpy()],
    )


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split each text into ``SPACED_WORD`` tokens, with A-Z lowercased."""
    return _tokenize(texts, _LOWER_BYTES)


def tokenize_plain(texts: pa.Array) -> TokenizedTexts:
    """Split each text into ``PLAIN_WORD`` tokens."""
    return _tokenize(texts, _PLAIN_BYTES)


def tokenize_letters(texts: pa.Array) -> TokenizedTexts:
    """Split each text into lowercased runs of letters and combining marks, in any script."""
    letters_or_ascii = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM]+", " ")
    return _tokenize(pc.utf8_lower(letters_or_ascii), _LETTER_BYTES)


def lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is absent."""
    return pc.index_in(values, value_set.cast(values.type)).fill_null(-1).to_numpy()


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size, excluding each slice's last item, is less than ``limit``."""
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def slice_text_batches(
    batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding about ``limit`` bytes of the ``text`` column."""
    for batch in batches:
        yield from (
            batch[part]
            for part in bounded_slices(
                pc.binary_length(batch["text"]).to_numpy(), limit
            )
        )


def map_texts(
    function: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``function`` to size-bounded slices of a text column. It must return one ``return_type`` value per text."""
    ship_package(SparkSession.active())

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        parts = bounded_slices(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
        return pa.concat_arrays([function(texts[part]) for part in parts])

    return F.arrow_udf(apply_in_slices, return_type)(sanitize_text(text))
