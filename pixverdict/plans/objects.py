"""Jobs that ingest, pack and audit objects in the object store."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixverdict.functions.keys import base_name, extension
from pixverdict.operators import objects as ops
from pixverdict.operators.intake import filter_calls_by_route, lookup_by_key
from pixverdict.runtime import new_scratch_path
from pixverdict.schemas import JOB
from pixverdict.sources.files import Bucket
from pixverdict.sources.image_store import read_images, replace_images
from pixverdict.sources.objects import ObjectStore, list_objects
from pixverdict.sources.packs import PACK_BYTES, ObjectIndex
from pixverdict.sources.scratch import scratch_tables
from pixverdict.sources.store import Store
from pixverdict.sources.tables import read_table
from pixverdict.sources.workspace import Workspace, open_archives, open_objects


def _list_images_and_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        open_objects(spark, data_dir)
        .listing()
        .unionByName(open_archives(spark, data_dir).listing())
    )


def ingest_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest all files under ``data_dir`` into the ``image_objects`` table and return their sizes and digests.

    Ingestion is incremental: reruns read only new or modified files and upsert them by object key.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    bucket = Bucket.at(spark, data_dir)
    version_columns = ["object_key", "modified_at"]
    with scratch_tables(spark) as scratch, workspace.transaction() as tx:
        files = list_objects(bucket, scratch)
        if "image_objects" in workspace:
            files = files.join(
                workspace.read("image_objects").select(*version_columns),
                version_columns,
                "left_anti",
            )
        loaded = ObjectStore(spark, bucket=bucket, scratch=scratch).fetch(files)
        tx.upsert(
            "image_objects",
            loaded.select("object_key", "content", "modified_at"),
            ["object_key"],
        )
    return workspace.read("image_objects").select("object_key", *ops.content_digest())


def add_to_packs(store: Store, batches: Iterable[ObjectStore]) -> DataFrame:
    """Add objects to the packed store at the root of ``store``, one commit per batch, and read all objects back.

    Only new or more recently modified objects are read and packed; existing packs are not rewritten. Each output row
    includes the ID and size of the block that must be read to fetch the object.
    """
    index = ObjectIndex(store)
    for objects in batches:
        with scratch_tables(store.spark) as scratch:
            changed_objects = index.lacking(objects.listing())
            index.add(
                objects.using(scratch).load(
                    changed_objects, "modified_at", task_bytes=PACK_BYTES
                ),
                scratch,
            )
    metadata_columns = ["modified_at", "block_id", "block_bytes"]
    fetched = ObjectStore(store.spark, index=index).load(
        index.listing(), *metadata_columns
    )
    return fetched.select("object_key", *ops.content_digest(), *metadata_columns)


def pack_object_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    objects_dir: str | None = None,
) -> DataFrame:
    """Compact images into a few large pack files, where a lookup by key reads roughly the size of the image.

    Reruns are incremental. Any job can read from the packs by using ``out_dir`` as its ``objects_dir``.
    """
    store = Store(spark, out_dir or new_scratch_path(spark, "packs"))
    return add_to_packs(store, [open_objects(spark, data_dir, objects_dir)])


def list_labeled_images(
    spark: SparkSession, data_dir: str, objects_dir: str | None = None
) -> DataFrame:
    """List each training job's prepared images, labeled by their containing folder."""
    jobs = read_table(spark, data_dir, "training_jobs").select(JOB, "tenant_id")
    images = open_objects(spark, data_dir, objects_dir).prepared(jobs)
    return images.select(
        JOB,
        "object_key",
        "tenant_id",
        "label",
        base_name("object_key").alias("filename"),
        "n_bytes",
    )


def fetch_request_objects(
    spark: SparkSession, data_dir: str, objects_dir: str | None = None
) -> DataFrame:
    """Fetch the object referenced by each completed upload. Missing objects are flagged without failing the job."""
    calls = read_table(spark, data_dir, "api_calls")
    uploads = (
        filter_calls_by_route(calls, "upload_complete")
        .select("call_id", "object_key")
        .dropna()
    )
    contents = open_objects(spark, data_dir, objects_dir).fetch(
        uploads.select("object_key").distinct()
    )
    digests = contents.select("object_key", *ops.content_digest())
    name_columns = [
        base_name("object_key").alias("filename"),
        extension("object_key").alias("extension"),
    ]
    return lookup_by_key(uploads, digests, "object_key").select(
        "call_id", "object_key", *name_columns, "found", "n_bytes", "sha256"
    )


def store_labeled_images(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bulk-write cropped images in a layout that supports per-job reads, and summarize them by job and label."""
    workspace = Workspace(spark, data_dir, out_dir)
    jobs = workspace.table("training_jobs").select(JOB, "tenant_id")
    images = ops.get_cropped_objects(workspace.table("image_objects"), jobs)
    with workspace.transaction() as tx:
        replace_images(
            tx,
            images.filter((F.col("label") != "") & (F.col("name") != "")).hint(
                "rebalance", JOB
            ),
        )
    return (
        read_images(workspace)
        .select(JOB, "label", "tenant_id", *ops.content_digest())
        .groupBy(JOB, "label", "tenant_id")
        .agg(
            F.count("*").alias("n_images"),
            F.sum("n_bytes").alias("n_bytes"),
            F.min("sha256").alias("min_sha256"),
            F.max("sha256").alias("max_sha256"),
        )
    )


def storage_by_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate object counts and bytes by tenant and object type."""
    return ops.compute_storage_usage(_list_images_and_archives(spark, data_dir))


def misplaced_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List objects that are orphaned (no task or job), stored under the wrong tenant, or left over from preparation."""
    tasks, jobs = (
        read_table(spark, data_dir, name) for name in ("scoring_tasks", "training_jobs")
    )
    return ops.find_misplaced_objects(
        _list_images_and_archives(spark, data_dir), tasks, jobs
    )
