"""Bulk storage for prepared images, clustered by tenant, job and label, with a job-to-file index.

Partitioning by job and label would create millions of small files, and directory names cannot uniquely represent
every tenant and label. Instead, small jobs share a file and large jobs span many. A job's latest index rows define
its current images, so rewriting a job replaces it, appending rewrites no data, and other jobs are unaffected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixverdict.functions.keys import prepared_key
from pixverdict.operators.objects import get_cropped_objects
from pixverdict.operators.partitioning import join_skewed
from pixverdict.schemas import JOB
from pixverdict.sources.cells import place
from pixverdict.sources.objects import LISTING, load_content
from pixverdict.sources.store import Store, Transaction

IMAGES = "prepared_images"
INDEX = "prepared_image_files"
OWNER_COLUMNS = ["tenant_id", JOB]
CLUSTERING_COLUMNS = [*OWNER_COLUMNS, "label", "name"]
# When the selected jobs span more files than this, fall back to a full scan of the keys.
MAX_SELECTED_FILES = 20_000


def _write(tx: Transaction, images: DataFrame) -> DataFrame:
    """Write images without repartitioning, and return the job-to-file index rows."""
    revision = F.col("revision") if "revision" in images.columns else F.lit(None)
    metadata_columns = {
        "revision": revision.cast("bigint"),
        "n_bytes": F.octet_length("content").cast("bigint"),
    }
    output_df = images.withColumns(metadata_columns).select(
        *CLUSTERING_COLUMNS, *metadata_columns, "content"
    )
    tx.append_objects(IMAGES, output_df.sortWithinPartitions(*CLUSTERING_COLUMNS))
    return tx.written(IMAGES, with_file=True).select(*OWNER_COLUMNS, "file").distinct()


def replace_images(
    tx: Transaction, images: DataFrame, jobs: DataFrame | None = None
) -> None:
    """Replace the images of each job in ``images``, which must have the clustering columns and ``content``.

    Each job's rows should be co-located. If given, ``jobs`` must include every job in ``images``; any additional
    jobs have their images cleared.
    """
    files = _write(tx, images)
    tx.upsert(
        INDEX,
        (
            files
            if jobs is None
            else jobs.select(*OWNER_COLUMNS).join(files, OWNER_COLUMNS, "left")
        ),
        [JOB],
    )


def add_images(tx: Transaction, images: DataFrame) -> None:
    """Append images to their jobs. For the same label and name, reads return the highest ``revision``."""
    files = _write(tx, images)
    if INDEX in tx:
        files = files.unionByName(tx.read(INDEX).join(files, JOB, "left_semi"))
    tx.upsert(INDEX, files, [JOB])


def _select_files(index: DataFrame) -> list[str] | None:
    files = [
        row.file
        for row in index.select("file")
        .dropna()
        .distinct()
        .limit(MAX_SELECTED_FILES + 1)
        .collect()
    ]
    return files if len(files) <= MAX_SELECTED_FILES else None


def _select_versions(images: DataFrame) -> DataFrame:
    version = F.struct(
        "revision",
        "n_bytes",
        F.col("_metadata.file_modification_time").alias("modified_at"),
        place(),
    )
    return images.select(*CLUSTERING_COLUMNS, "file", version.alias("version"))


def _newest(versions: DataFrame) -> DataFrame:
    latest_df = versions.groupBy(*CLUSTERING_COLUMNS).agg(
        F.max("version").alias("version")
    )
    return latest_df.select(
        *CLUSTERING_COLUMNS,
        prepared_key(*CLUSTERING_COLUMNS).alias("object_key"),
        "version.*",
    )


def locate_images(store: Store, jobs: DataFrame | None = None) -> DataFrame:
    """List the current images with their ``object_key`` and ``place``, optionally pruned to ``jobs``."""
    index, files = store.read(INDEX), None
    if jobs is not None:
        index = index.join(jobs.select(JOB).distinct(), JOB, "left_semi")
        files = _select_files(index)
    images = (
        store.read(IMAGES, with_file=True)
        if files is None
        else store.read_files(IMAGES, files)
    )
    return _newest(
        join_skewed(
            _select_versions(images),
            index.select(JOB, "file"),
            [JOB, "file"],
            "left_semi",
        )
    )


def read_images(store: Store, jobs: DataFrame | None = None) -> DataFrame:
    """Return the images from ``locate_images`` with their ``content`` loaded."""
    return load_content(locate_images(store, jobs))


def read_job_images(store: Store, job_id: str) -> DataFrame:
    """Read one job's images, skipping files and row groups that contain only other jobs."""
    job_filter = F.col(JOB) == job_id
    files = _select_files(store.read(INDEX).filter(job_filter))
    locations = (
        locate_images(store)
        if files is None
        else _newest(_select_versions(store.read_files(IMAGES, files)))
    )
    return load_content(locations.filter(job_filter))


def overlay(
    listing: DataFrame, store: Store, wanted: DataFrame | None = None
) -> DataFrame:
    """Return ``listing`` with each indexed job's images replaced by its current images in ``store``.

    If ``wanted`` is given, only read the files of jobs whose directories contain those object keys.
    """
    owners = store.read(INDEX).select(*OWNER_COLUMNS).distinct()
    replaced_df = get_cropped_objects(listing.select("object_key"), owners)
    unchanged_df = listing.join(
        replaced_df.select("object_key"), "object_key", "left_anti"
    )
    jobs = (
        None
        if wanted is None
        else get_cropped_objects(wanted.select("object_key"), owners)
    )
    return unchanged_df.unionByName(locate_images(store, jobs).select(*LISTING.fields))
