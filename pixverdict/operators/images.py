"""Decode and encode DataFrames of images. A corrupt image is flagged on its own row without affecting other rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixverdict.functions import codec
from pixverdict.operators.partitioning import compute_once


def decode_content(df: DataFrame) -> DataFrame:
    """Replace ``content`` with ``format``, ``image`` and ``error``; ``image`` is null if decoding fails."""
    codec.register_codec(df.sparkSession)
    other_columns = (name for name in df.columns if name != "content")
    return df.select(*other_columns, F.inline_outer(F.array(codec.decode("content"))))


def decode_valid_images(df: DataFrame) -> DataFrame:
    """Replace ``content`` with ``format`` and ``image``, dropping rows that fail to decode."""
    return decode_content(df).filter(F.col("image").isNotNull()).drop("error")


def encode_images(df: DataFrame, quality: int = codec.JPEG_QUALITY) -> DataFrame:
    """Add a ``content`` column with ``image`` encoded as JPEG bytes."""
    codec.register_codec(df.sparkSession)
    return compute_once(df, content=codec.encode_jpeg("image", quality))
