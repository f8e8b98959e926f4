"""Expressions over decoded images and tensors.

Expressions that need NumPy all use the same Arrow UDF type. Spark fuses nested calls into a single pass through the
Python worker, so a tensor that is only summarised is never serialised back to the JVM.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pixverdict.functions import pixels as px
from pixverdict.functions.boxes import CORNERS
from pixverdict.functions.codec import register_codec
from pixverdict.functions.columns import ColumnOrName, col
from pixverdict.runtime import limit_arrow_batches, ship_package
from pixverdict.schemas import IMAGE_TYPE

# Number of images per Arrow batch emitted by a worker. A full tensor takes 768 KiB.
IMAGE_BATCH_SIZE = 16


def pixel_arrays(images: pa.StructArray) -> list[np.ndarray | None]:
    """Convert each image in an Arrow column to a (height, width, channel) array, or None if it is null."""
    heights, widths, data = images.flatten()
    return [
        (
            np.frombuffer(content.as_buffer(), np.uint8).reshape(height, width, 3)
            if content.is_valid
            else None
        )
        for height, width, content in zip(heights.to_pylist(), widths.to_pylist(), data)
    ]


def map_batches(
    column: ColumnOrName, setup: Callable, return_type: str, rows: int
) -> Column:
    """Apply ``setup()(slice, arrow_type)`` to slices of at most ``rows`` values; ``setup`` runs once per task."""
    spark = SparkSession.active()
    ship_package(spark)
    limit_arrow_batches(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def over_images(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        convert = setup()
        for batch in batches:
            for start in range(0, len(batch), rows):
                yield convert(batch.slice(start, rows), arrow_type)

    return F.arrow_udf(over_images, spark_type)(col(column))


def map_pixels(
    image: ColumnOrName,
    setup: Callable[[], Callable[[np.ndarray], object]],
    return_type: str,
    rows: int = IMAGE_BATCH_SIZE,
) -> Column:
    """Apply a function to each image's pixels, preserving nulls. ``setup`` creates the function once per task."""

    def make_converter() -> Callable:
        func = setup()
        return lambda images, dtype: pa.array(
            [None if p is None else func(p) for p in pixel_arrays(images)], dtype
        )

    return map_batches(image, make_converter, return_type, rows)


def resize(image: ColumnOrName, size: int = px.INPUT_SIZE) -> Column:
    """Resize the image to ``size`` by ``size`` with bicubic interpolation, ignoring its aspect ratio."""

    def resize_pixels(pixels: np.ndarray) -> tuple:
        return (
            size,
            size,
            np.stack(
                px.resized_planes(pixels, size, size).astype(np.uint8), axis=-1
            ).tobytes(),
        )

    return map_pixels(image, lambda: resize_pixels, IMAGE_TYPE)


def crop(image: ColumnOrName, box: ColumnOrName) -> Column:
    """Crop the image to rows [y1, y2) and columns [x1, x2). The box must be clamped and non-empty."""
    register_codec(SparkSession.active())
    return F.call_function(
        "pixverdict_crop",
        col(image),
        F.struct(*(col(box)[name].cast("int") for name in CORNERS)),
    )


def channel_means(image: ColumnOrName) -> Column:
    """Return the per-channel means as ``struct<mean_r, mean_g, mean_b>``, in the range 0..255."""

    def compute_means(pixels: np.ndarray) -> tuple:
        flat = pixels.reshape(-1, 3)
        return tuple(int(flat[:, channel].sum()) / len(flat) for channel in range(3))

    return map_pixels(
        image,
        lambda: compute_means,
        "struct<mean_r:double,mean_g:double,mean_b:double>",
        rows=256,
    )


def sample_pixels(
    image: ColumnOrName, rows: Sequence[int], columns: Sequence[int]
) -> Column:
    """Return the image size and the RGB values at the given coordinates as ``struct<height, width, probe>``."""
    coords = np.array(rows), np.array(columns)

    def sample(pixels: np.ndarray) -> tuple:
        return *pixels.shape[:2], pixels[coords].ravel().tolist()

    return map_pixels(
        image, lambda: sample, "struct<height:int,width:int,probe:array<int>>"
    )


def mean_abs_difference(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return the mean absolute difference over all channel values of two images of the same size."""

    def compute_differences(pairs: pa.StructArray, dtype: pa.DataType) -> pa.Array:
        image_pairs = zip(*map(pixel_arrays, pairs.flatten()))
        return pa.array(
            [
                (
                    None
                    if a is None or b is None
                    else np.abs(a.astype(np.int16) - b).mean()
                )
                for a, b in image_pairs
            ],
            dtype,
        )

    pair = F.struct(col(first).alias("first"), col(second).alias("second"))
    return map_batches(pair, lambda: compute_differences, "double", rows=256)


def png_pixel_sha256(image: ColumnOrName, source_format: ColumnOrName) -> Column:
    """Return the SHA-256 of the RGB bytes, or null for non-PNG sources because JPEG decoders differ slightly."""
    return F.when(col(source_format) == "png", F.sha2(col(image)["data"], 256))


def to_tensor(
    image: ColumnOrName,
    size: int = px.INPUT_SIZE,
    mean: float = px.MEAN,
    std: float = px.STD,
) -> Column:
    """Resize and normalise the image into the model input: a flat ``array<float>`` in channels-first (CHW) order."""

    def convert_batch(images: pa.StructArray, dtype: pa.DataType) -> pa.Array:
        non_null_images = [
            pixels for pixels in pixel_arrays(images) if pixels is not None
        ]
        values = np.empty((len(non_null_images), 3, size, size), np.float32)
        for target, pixels in zip(values, non_null_images):
            target[:] = px.to_tensor(pixels, size, mean, std)
        offsets = np.cumsum([0, *images.is_valid().to_pylist()], dtype=np.int32) * (
            3 * size * size
        )
        return pa.ListArray.from_arrays(
            offsets, values.ravel(), dtype, mask=images.is_null()
        )

    return map_batches(image, lambda: convert_batch, "array<float>", IMAGE_BATCH_SIZE)


def describe_tensor(values: ColumnOrName, indexes: Sequence[int]) -> Column:
    """Return ``struct<n_values, probe, mean_r, mean_g, mean_b>``, where ``probe`` holds the values at ``indexes``."""
    probe_indexes = np.array(indexes)

    def describe(flat: np.ndarray) -> tuple:
        return (
            len(flat),
            flat[probe_indexes],
            *flat.reshape(3, -1).mean(axis=1).tolist(),
        )

    def describe_batch(tensors: pa.ListArray, dtype: pa.DataType) -> pa.Array:
        return pa.array(
            [
                describe(row.values.to_numpy()) if row.is_valid else None
                for row in tensors
            ],
            dtype,
        )

    summary_type = "struct<n_values:int,probe:array<float>,mean_r:double,mean_g:double,mean_b:double>"
    return map_batches(values, lambda: describe_batch, summary_type, IMAGE_BATCH_SIZE)


def normalize(
    values: ColumnOrName, mean: float = px.MEAN, std: float = px.STD
) -> Column:
    """Scale an array of pixel values from 0..255 to -1..1. For full images, ``to_tensor`` is much faster."""
    return F.transform(
        values, lambda value: ((value / 255.0 - mean) / std).cast("float")
    )


def to_channels_first(values: ColumnOrName) -> Column:
    """Reorder an array of interleaved R, G, B values as all R, then all G, then all B."""

    def extract_channel(channel: int) -> Column:
        return F.filter(values, lambda _, index: index % 3 == channel)

    return F.concat(extract_channel(0), extract_channel(1), extract_channel(2))
