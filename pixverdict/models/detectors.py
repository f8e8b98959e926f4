"""A colour-threshold heuristic used as a placeholder until the user supplies a face detector."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

WARMTH_THRESHOLD = 40


def warm_region_detector() -> Callable[[np.ndarray], list[tuple]]:
    """Create a placeholder detector that does no real face detection.

    It returns one bounding box around all pixels whose red exceeds their blue by at least ``WARMTH_THRESHOLD``.
    """

    def detect(pixels: np.ndarray) -> list[tuple]:
        warm_mask = (
            pixels[:, :, 0].astype(np.int16) - pixels[:, :, 2] >= WARMTH_THRESHOLD
        )
        rows = np.flatnonzero(warm_mask.any(axis=1))
        columns = np.flatnonzero(warm_mask.any(axis=0))
        return (
            [(columns[0], rows[0], columns[-1] + 1, rows[-1] + 1)] if len(rows) else []
        )

    return detect
