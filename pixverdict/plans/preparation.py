"""Jobs that turn uploaded archives into training datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixverdict.functions.boxes import CORNERS
from pixverdict.functions.images import channel_means, png_pixel_sha256
from pixverdict.functions.keys import job_folder, make_id
from pixverdict.models.base import Detector
from pixverdict.models.detectors import warm_region_detector
from pixverdict.operators import preparation as ops
from pixverdict.operators.archives import get_image_members, is_item
from pixverdict.operators.images import decode_content
from pixverdict.operators.objects import LABELS
from pixverdict.operators.partitioning import join_skewed
from pixverdict.schemas import JOB
from pixverdict.sources.files import configure_s3_bucket
from pixverdict.sources.image_store import replace_images
from pixverdict.sources.objects import ObjectStore, load_content, try_write_objects
from pixverdict.sources.scratch import scratch_tables, stored
from pixverdict.sources.store import Transaction
from pixverdict.sources.tables import read_table
from pixverdict.sources.workspace import Workspace


def detect_boxes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    detector: Detector = warm_region_detector,
    archives_dir: str | None = None,
) -> DataFrame:
    """Detect faces in the archives of face-based jobs, write ``face_boxes``, and return each image's largest box."""
    workspace = Workspace(spark, data_dir, out_dir)
    with workspace.transaction() as tx:
        detections = ops.detect_faces(
            workspace.table("training_jobs"), workspace.archives(archives_dir), detector
        )
        tx.replace("face_boxes", detections)
    return ops.choose_boxes(workspace.read("face_boxes")).select(
        JOB, "filename", "height", "width", "clamped.*"
    )


def largest_face_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each detection's largest bounding box and clamp it to integer coordinates within the image."""
    largest_boxes = ops.choose_boxes(read_table(spark, data_dir, "face_boxes"))
    return largest_boxes.select(
        "detection_id",
        "outcome",
        "box.box_index",
        *(f"clamped.{corner}" for corner in CORNERS),
    )


def face_skip_gate(
    spark: SparkSession, data_dir: str, threshold: float = ops.SKIP_THRESHOLD
) -> DataFrame:
    """Check each face-based job against the skipped-image threshold, using only the detections."""
    jobs = read_table(spark, data_dir, "training_jobs").filter("face_based")
    return ops.evaluate_skip_threshold(
        jobs, read_table(spark, data_dir, "face_boxes"), threshold
    )


def crop_archive_images(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    archives_dir: str | None = None,
) -> DataFrame:
    """Crop each labeled archive image to its largest face and write the crop or skip reason to ``cropped_images``."""
    workspace = Workspace(spark, data_dir, out_dir)
    jobs = workspace.table("training_jobs")
    archives = workspace.archives(archives_dir)
    members = ops.list_requested_members(jobs, archives)
    cropped = ops.crop_items(
        ops.index_requested_archives(jobs, members).filter(is_item()),
        archives,
        workspace.table("face_boxes"),
    )
    join_keys = ["zip_path", "filename"]
    outcome_columns = ["label", "skip_reason", "object_key"]
    with workspace.transaction() as tx:
        tx.replace(
            "cropped_images",
            cropped.select(JOB, *join_keys, *outcome_columns, "format", "image"),
        )
    digest = png_pixel_sha256("image", "format").alias("pixel_sha256")
    metadata = workspace.read("cropped_images").select(
        JOB, *join_keys, *outcome_columns, "image.height", "image.width", digest
    )
    member_crops = join_skewed(
        get_image_members(members).withColumnRenamed("archive_key", "zip_path"),
        metadata,
        join_keys,
    )
    return member_crops.select(
        JOB, "member_path", *outcome_columns, "height", "width", "pixel_sha256"
    )


def get_uploaded_jobs(jobs: DataFrame, archives: ObjectStore) -> DataFrame:
    """Return the jobs whose archive exists, with a ``preparation_id`` that changes when the archive is modified."""
    archive_keys = jobs.select(F.col("zip_path").alias("object_key"))
    uploads = archives.modification_times(archive_keys).toDF("zip_path", "uploaded")
    upload_json = F.to_json(
        F.struct(
            *ops.PREPARATION_SPEC_COLUMNS, F.unix_micros("uploaded").alias("uploaded")
        )
    )
    return jobs.join(uploads, "zip_path").select(
        *ops.PREPARATION_SPEC_COLUMNS,
        make_id("preparation", upload_json, 32).alias("preparation_id"),
    )


def _replace_per_job(
    tx: Transaction, table: str, df: DataFrame, empty_jobs: DataFrame
) -> None:
    """Upsert ``df`` by job, adding a null placeholder row for each of ``empty_jobs`` to overwrite its stale rows."""
    tx.upsert(
        table, df.unionByName(empty_jobs.select(JOB), allowMissingColumns=True), [JOB]
    )


def _write_preparation_results(
    workspace: Workspace,
    tx: Transaction,
    requests: DataFrame,
    staged: DataFrame,
    threshold: float,
) -> DataFrame:
    """Write each job's summary, status, object keys and skipped items, and return the images of jobs that passed."""
    tx.upsert(
        "preparations",
        ops.summarise(staged, threshold).join(requests, ops.PREPARATION_SPEC_COLUMNS),
        [JOB],
    )
    summary = tx.written("preparations")
    changes = summary.select(
        JOB, "status", "error_msg", F.current_timestamp().alias("updated_at")
    )
    workspace.update(tx, "training_jobs", changes)
    images = ops.get_accepted_images(staged, summary)
    prepared_keys = images.filter(F.col("label").isin(*LABELS)).select(
        JOB, "label", "object_key", "n_images"
    )
    _replace_per_job(
        tx,
        "prepared_keys",
        prepared_keys,
        summary.filter("outcome != 'passed' OR n_real + n_fake = 0"),
    )
    _replace_per_job(
        tx,
        "quarantine/skipped_items",
        ops.skipped_items(staged),
        summary.filter("n_skipped = 0"),
    )
    return images


def run_preparation(
    workspace: Workspace,
    requests: DataFrame,
    archives: ObjectStore,
    detector: Detector | None,
    threshold: float,
) -> None:
    """Process one preparation request per job and atomically commit the images, keys, summaries and job statuses.

    Images are staged in a scratch table until the skip threshold is checked. Failed jobs are left with no images.
    """
    with scratch_tables(workspace.spark) as scratch, workspace.transaction() as tx:
        staged = ops.stage_orders(
            requests, archives, detector or workspace.table("face_boxes"), scratch
        )
        images = _write_preparation_results(workspace, tx, requests, staged, threshold)
        replace_images(
            tx, load_content(images, scratch), jobs=tx.written("preparations")
        )


def prepare_datasets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    detector: Detector | None = None,
    threshold: float = ops.SKIP_THRESHOLD,
    archives_dir: str | None = None,
) -> DataFrame:
    """Unzip each job's archive, label and crop its images, and store them as JPEG if it passes the skip threshold check.

    Faces come from ``detector`` if given, otherwise from the ``face_boxes`` table. Writes per-job counts to
    ``preparations``, one row per real or fake image key to ``prepared_keys``, and one row per skipped item to
    ``quarantine/skipped_items``. Reruns overwrite a job's output.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    archives = workspace.archives(archives_dir)
    requests = get_uploaded_jobs(workspace.table("training_jobs"), archives)
    run_preparation(workspace, requests, archives, detector, threshold)
    count_columns = ["n_total", "n_real", "n_fake", "n_other", "n_skipped"]
    return workspace.read("preparations").select(
        JOB, "outcome", "status", *count_columns
    )


def prepare_in_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    out_dir: str | None = None,
    detector: Detector | None = None,
    threshold: float = ops.SKIP_THRESHOLD,
    endpoint: str | None = None,
    credentials: tuple[str, str] | None = None,
) -> DataFrame:
    """Prepare the zip archives in an object store and write each image back as a JPEG in its job's label folder.

    Any job can read the images by using ``store_dir`` as its ``objects_dir``. ``endpoint`` and ``credentials`` (access
    key, secret key) override the session's settings for this store. Each object is written atomically and overwritten
    on rerun. Failed jobs, skipped items and keys rejected by the store are quarantined with a reason.
    Returns the new objects, as listed and read back from the store.
    """
    configure_s3_bucket(spark, store_dir, endpoint, credentials)
    workspace = Workspace(spark, data_dir, out_dir)
    store = workspace.archives(store_dir)
    requests = get_uploaded_jobs(workspace.table("training_jobs"), store)
    with scratch_tables(spark) as scratch, workspace.transaction() as tx:
        staged = ops.stage_orders(
            requests, store, detector or workspace.table("face_boxes"), scratch
        )
        images = _write_preparation_results(
            workspace,
            tx,
            requests,
            scratch.keep(ops.skip_unstorable(staged)),
            threshold,
        )
        failed = tx.written("preparations").filter(F.col("outcome") != "passed")
        tx.replace(
            "quarantine/failed_preparations",
            failed.select(JOB, "zip_path", "outcome", "error_msg"),
        )
        tx.replace(
            "quarantine/refused_objects",
            try_write_objects(store.using(scratch).load(images), store.bucket),
        )
        folder = F.concat(job_folder("tenant_id", JOB), F.lit("/cropped")).alias(
            "folder"
        )
        expected_objects = stored(
            images.select(
                "object_key",
                JOB,
                F.substring_index("label", "/", 1).alias("label"),
                folder,
            )
        )
    written_objects = store.listing(expected_objects.select("folder").distinct()).join(
        expected_objects, "object_key"
    )
    label = F.when(F.col("label").isin(*LABELS), F.col("label")).alias("label")
    decoded = decode_content(store.load(written_objects, JOB, "label")).withColumn(
        "means", channel_means("image")
    )
    return decoded.select(
        "object_key", JOB, label, "image.height", "image.width", "means.*"
    )
