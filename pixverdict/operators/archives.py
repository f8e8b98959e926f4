"""Build labelled items from the members of training archives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixverdict.functions.columns import first_matching_case
from pixverdict.functions.keys import is_image_name
from pixverdict.operators.objects import LABELS
from pixverdict.operators.partitioning import join_skewed


def index_archives(members: DataFrame) -> DataFrame:
    """Return one row per archive and filename, which is a member's base name or a name in the label file.

    ``label`` is the last label listed for the filename. ``n_images`` counts the image members with that name, and
    ``source`` is the one with the greatest path, whose bytes are used for all of them. ``n_others`` counts non-images.
    Each archive also has a row with a null ``filename`` that holds its ``problem``: ``bad_archive``, ``no_labels``,
    ``bad_labels`` or null.
    """
    image_path = F.when(is_image_name("member_path"), F.col("member_path"))
    labels_valid = F.max("labels_valid")
    problem = first_matching_case(
        bad_archive=~F.min("readable"),
        no_labels=labels_valid.isNull(),
        bad_labels=~labels_valid,
    )
    return members.groupBy("archive_key", "filename").agg(
        F.max_by("label", "label_number").alias("label"),
        F.count(image_path).alias("n_images"),
        F.count_if(~is_image_name("member_path")).alias("n_others"),
        F.max_by(
            F.struct(image_path.alias("path"), "n_bytes", "member"), image_path
        ).alias("source"),
        F.when(F.col("filename").isNull(), problem).alias("problem"),
    )


def is_item() -> Column:
    """Return a predicate for index rows that have a label and at least one image."""
    return F.col("label").isNotNull() & (F.col("n_images") > 0)


def get_label_entries(index: DataFrame) -> DataFrame:
    """Return the label file entries, plus one row for each archive without a usable label file."""
    entries = index.filter(F.col("label").isNotNull() | F.col("problem").isNotNull())
    return entries.select("archive_key", "filename", "label", "problem")


def get_image_members(members: DataFrame) -> DataFrame:
    """Return ``archive_key``, ``member_path`` and ``filename`` for members with an image filename."""
    return members.filter(is_image_name("member_path")).select(
        "archive_key", "member_path", "filename"
    )


def get_labelled_members(members: DataFrame) -> DataFrame:
    """Return one row per labelled image member."""
    items = index_archives(members).filter(is_item())
    return join_skewed(
        get_image_members(members), items, ["archive_key", "filename"]
    ).select(
        "archive_key",
        "member_path",
        "filename",
        "label",
        F.col("source.path").alias("source_path"),
        "source.n_bytes",
    )


def compute_label_coverage(index: DataFrame) -> DataFrame:
    """Count the files and labels that preparation skips or overwrites, for each archive with a valid label file."""
    has_label = F.col("label").isNotNull()
    n_images = F.col("n_images")

    def count_images_where(condition: Column) -> Column:
        return F.sum(F.when(condition, n_images).otherwise(0))

    return (
        index.groupBy("archive_key")
        .agg(
            F.sum(n_images).alias("n_images"),
            count_images_where(~has_label).alias("n_unlabeled"),
            (count_images_where(has_label) - F.count_if(is_item())).alias(
                "n_overwritten"
            ),
            count_images_where(~F.col("label").isin(*LABELS)).alias("n_other_label"),
            F.count_if(has_label & (n_images == 0)).alias("n_unused_labels"),
            F.sum(F.when(has_label, F.col("n_others")).otherwise(0)).alias(
                "n_wrong_extension"
            ),
            F.count("problem").alias("n_problems"),
        )
        .filter(F.col("n_problems") == 0)
        .drop("n_problems")
    )
