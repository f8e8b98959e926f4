"""Expressions over face bounding boxes: ``struct<x1, y1, x2, y2>`` in pixels, where x is the image column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pixverdict.functions.columns import (
    ColumnOrName,
    col,
    first_matching_case,
    is_finite,
)

CORNERS = ("x1", "y1", "x2", "y2")


def largest_box(boxes: ColumnOrName) -> Column:
    """Return the largest box with four finite coordinates, including its ``box_index``, or null if there is none.

    Areas are computed from the raw coordinates, before clamping. Ties resolve to the first box.
    """

    def to_candidate(box: Column, index: Column) -> Column:
        x1, y1, x2, y2 = (box[corner] for corner in CORNERS)
        area = F.nanvl((x2 - x1) * (y2 - y1), F.lit(0.0))
        indexed_box = F.struct(
            index.alias("box_index"), *(box[corner].alias(corner) for corner in CORNERS)
        )
        is_valid = is_finite(x1) & is_finite(y1) & is_finite(x2) & is_finite(y2)
        return F.when(
            is_valid,
            F.struct(
                area.alias("area"),
                (-index).alias("earliness"),
                indexed_box.alias("box"),
            ),
        )

    return F.array_max(F.transform(boxes, to_candidate))["box"]


def clamp_box(box: ColumnOrName, height: ColumnOrName, width: ColumnOrName) -> Column:
    """Clamp the box to the image bounds and truncate its coordinates to integers. A null box returns null."""
    box = col(box)
    limits = zip(CORNERS, (width, height, width, height))
    corners = (
        F.least(F.greatest(box[name], F.lit(0)), col(limit)).cast("int").alias(name)
        for name, limit in limits
    )
    return F.when(box.isNotNull(), F.struct(*corners))


def classify_box(clamped_box: ColumnOrName) -> Column:
    """Classify a clamped box as ``no_face``, ``crop`` or ``empty_crop``."""
    box = col(clamped_box)
    has_pixels = (box["x2"] > box["x1"]) & (box["y2"] > box["y1"])
    return first_matching_case(no_face=box.isNull(), crop=has_pixels).otherwise(
        "empty_crop"
    )
