"""Executor-side 64-bit hashing of word sequences. Hashes are deterministic across tasks and runs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# 2 ** 64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def hash_strings(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, values.cast(pa.large_binary()).to_numpy(False)),
        np.uint64,
        len(values),
    )


def chained(before: np.ndarray, following: np.ndarray | np.uint64) -> np.ndarray:
    """Combine each sequence hash in ``before`` with the next symbol in ``following``."""
    mixed = (before * _GOLDEN_RATIO_64 + following) * _GOLDEN_RATIO_64
    return (mixed ^ (mixed >> np.uint64(32))) * _GOLDEN_RATIO_64


def hashes_to_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each hash to a bucket index in ``[0, n_buckets)``."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).view(
        np.int64
    )
