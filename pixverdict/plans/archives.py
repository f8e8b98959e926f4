"""Jobs that inspect uploaded training archives, read from the input table or from all files under ``archives_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixverdict.operators import archives as ops
from pixverdict.sources.archives import extract_member_chunks, list_all_members
from pixverdict.sources.workspace import Workspace, open_archives


def explode_archives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    archives_dir: str | None = None,
) -> DataFrame:
    """Extract all archives into ``archive_members``. An unreadable archive is quarantined and reported as one row.

    The table has one row per chunk (``piece``) of a member. Only very large members have more than one chunk.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    archives = workspace.archives(archives_dir)
    listing = list_all_members(archives)
    members = listing.filter(F.col("member").isNotNull()).select(
        "archive_key", "member_path", "n_bytes", "member"
    )
    with workspace.transaction() as tx:
        tx.replace("archive_members", extract_member_chunks(members, archives))
        tx.replace(
            "quarantine/archives",
            listing.filter(~F.col("readable")).select("archive_key"),
        )
    last_chunks = workspace.read("archive_members").filter(F.col("sha256").isNotNull())
    return last_chunks.unionByName(
        workspace.read("quarantine/archives"), allowMissingColumns=True
    ).select(
        "archive_key",
        "member_path",
        F.col("member_path").isNotNull().alias("readable"),
        "n_bytes",
        "sha256",
    )


def read_label_files(
    spark: SparkSession, data_dir: str, archives_dir: str | None = None
) -> DataFrame:
    """List the file names and labels in each archive's label file, or report why it has no usable label file."""
    return ops.get_label_entries(
        ops.index_archives(
            list_all_members(open_archives(spark, data_dir, archives_dir))
        )
    )


def label_archive_images(
    spark: SparkSession, data_dir: str, archives_dir: str | None = None
) -> DataFrame:
    """Match each image in an archive to its label by base name, dropping unlabelled images."""
    return ops.get_labelled_members(
        list_all_members(open_archives(spark, data_dir, archives_dir))
    )


def archive_label_coverage(
    spark: SparkSession, data_dir: str, archives_dir: str | None = None
) -> DataFrame:
    """Count the files and labels in each archive that preprocessing would silently skip or overwrite."""
    return ops.compute_label_coverage(
        ops.index_archives(
            list_all_members(open_archives(spark, data_dir, archives_dir))
        )
    )
