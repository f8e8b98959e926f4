"""Dataset preparation: crop each labelled image to its largest face, and fail jobs that skip too many images.

The unit of work is a preparation spec (a row of ``orders``): a job, its tenant, its archive and whether to crop.
Specs, labels and boxes are joined on identifiers only. A single stage then extracts, decodes, crops and encodes,
so image data is never shuffled.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixverdict.functions import codec, images
from pixverdict.functions.boxes import classify_box, clamp_box, largest_box
from pixverdict.functions.columns import ColumnOrName, first_matching_case
from pixverdict.functions.keys import prepared_key
from pixverdict.models.base import Detector, try_call
from pixverdict.operators.archives import index_archives, is_item
from pixverdict.operators.images import (
    decode_valid_images,
    decode_content,
    encode_images,
)
from pixverdict.operators.objects import LABELS, filter_valid_file_keys
from pixverdict.operators.partitioning import compute_once, join_skewed
from pixverdict.schemas import BOXES_TYPE, JOB
from pixverdict.sources.archives import (
    LABEL_FILE,
    MAX_CELL_BYTES,
    extract_members,
    list_members,
)
from pixverdict.sources.cells import place
from pixverdict.sources.objects import ObjectStore
from pixverdict.sources.scratch import Scratch

PREPARATION_SPEC_COLUMNS = [JOB, "tenant_id", "zip_path", "face_based"]
SKIP_THRESHOLD = 0.5


def too_many_skipped(
    skipped: ColumnOrName, total: ColumnOrName, threshold: float = SKIP_THRESHOLD
) -> Column:
    """Return whether the skip ratio is at least ``threshold``. False for a job with no images."""
    return F.coalesce(F.try_divide(skipped, total) >= threshold, F.lit(False))


def detect_boxes(image: ColumnOrName, detector: Detector) -> Column:
    """Return the bounding boxes found by ``detector``, or null if it raises an error."""

    def find_boxes(detect, pixels) -> list[tuple]:
        boxes = detect(pixels)
        return [
            (float(x1), float(y1), float(x2), float(y2))
            for x1, y1, x2, y2 in ([] if boxes is None else boxes)
        ]

    def setup():
        detect_fn = partial(find_boxes, detector())
        return lambda pixels: try_call(detect_fn, pixels)[0]

    return images.map_pixels(image, setup, BOXES_TYPE, rows=256)


def choose_boxes(detections: DataFrame) -> DataFrame:
    """Add each detection's largest ``box``, that box ``clamped`` to the image, and the ``outcome``."""
    with_box = compute_once(detections, box=largest_box("boxes"))
    clamped = with_box.withColumn("clamped", clamp_box("box", "height", "width"))
    return clamped.withColumn("outcome", classify_box("clamped"))


def _get_latest_detections(detections: DataFrame, column: str) -> DataFrame:
    return detections.groupBy(JOB, "filename").agg(
        F.max_by(column, "detection_id").alias(column)
    )


def evaluate_skip_threshold(
    jobs: DataFrame, detections: DataFrame, threshold: float = SKIP_THRESHOLD
) -> DataFrame:
    """Count the images each job would skip based on their latest detections, and flag whether it would pass."""
    outcome_counts = (
        _get_latest_detections(choose_boxes(detections), "outcome")
        .groupBy(JOB)
        .agg(
            F.count("*").alias("n_total"),
            F.count_if(F.col("outcome") == "no_face").alias("n_no_face"),
            F.count_if(F.col("outcome") == "empty_crop").alias("n_empty_crop"),
        )
    )
    skipped = F.col("n_no_face") + F.col("n_empty_crop")
    job_counts = jobs.select(JOB).join(outcome_counts, JOB, "left").fillna(0)
    return job_counts.withColumns(
        {
            "skip_ratio": F.try_divide(skipped, "n_total"),
            "passed": ~too_many_skipped(skipped, "n_total", threshold),
        }
    )


def list_requested_members(orders: DataFrame, archives: ObjectStore) -> DataFrame:
    """List the members of the archives referenced by ``orders``."""
    return list_members(
        archives.locate(
            orders.selectExpr("zip_path AS object_key").dropna().distinct()
        ),
        archives,
    )


def index_requested_archives(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Return the archive and item index rows, with each item's ``member``, for every spec whose archive exists."""
    index_df = index_archives(members).filter(is_item() | F.col("filename").isNull())
    columns = [
        "filename",
        "label",
        "n_images",
        "problem",
        "source.n_bytes",
        "source.member",
    ]
    return join_skewed(
        index_df.selectExpr("archive_key AS zip_path", *columns),
        orders.select(*PREPARATION_SPEC_COLUMNS),
        "zip_path",
    )


def detect_faces(
    orders: DataFrame, archives: ObjectStore, detector: Detector
) -> DataFrame:
    """Detect faces in the decodable items of face-based specs, returning rows in the ``face_boxes`` schema."""
    orders = orders.filter("face_based")
    items = (
        index_requested_archives(orders, list_requested_members(orders, archives))
        .filter(is_item())
        .select(JOB, "filename", "member")
    )
    detections = decode_valid_images(extract_members(items, archives)).withColumn(
        "boxes", detect_boxes("image", detector)
    )
    with_ids = detections.withColumn("detection_id", F.monotonically_increasing_id())
    return with_ids.select(
        "detection_id", JOB, "filename", "image.height", "image.width", "boxes"
    )


def crop_items(
    items: DataFrame, archives: ObjectStore, faces: DataFrame | Detector
) -> DataFrame:
    """Add each item's cropped ``image`` and ``object_key``, or a ``skip_reason`` if it is skipped.

    ``faces`` is either a DataFrame of detections (the latest per image is used) or a detector to run inline.
    """
    if isinstance(faces, DataFrame):
        boxes = _get_latest_detections(
            faces.withColumn("box", largest_box("boxes")), "box"
        )
        decoded = decode_content(
            extract_members(items.join(boxes, [JOB, "filename"], "left"), archives)
        )
    else:
        detected_boxes = detect_boxes(
            F.when(F.col("face_based"), F.col("image")), faces
        )
        detections = compute_once(
            decode_content(extract_members(items, archives)), box=detected_boxes
        )
        decoded = compute_once(detections, box=largest_box("box"))
    too_large = (F.col("n_bytes") > MAX_CELL_BYTES) | F.col("error").startswith(
        codec.IMAGE_TOO_LARGE_ERROR
    )
    face_error = F.when(
        F.col("face_based"), F.nullif(classify_box("box"), F.lit("crop"))
    )
    is_valid = F.col("skip_reason").isNull()
    image = F.when(F.col("face_based"), images.crop("image", "box")).otherwise(
        F.col("image")
    )
    validated = decoded.withColumn(
        "box", clamp_box("box", "image.height", "image.width")
    ).withColumn(
        "skip_reason",
        first_matching_case(
            too_large=too_large, bad_image=F.col("image").isNull()
        ).otherwise(face_error),
    )
    key = prepared_key("tenant_id", JOB, "label", "filename")
    return compute_once(
        validated, image=F.when(is_valid, image), object_key=F.when(is_valid, key)
    ).drop("box", "error")


def stage_orders(
    orders: DataFrame,
    archives: ObjectStore,
    faces: DataFrame | Detector,
    scratch: Scratch,
) -> DataFrame:
    """Crop each spec's items and stage them as JPEG in a scratch table, pending the skip threshold check.

    Returns one row per item and per archive, with ``kept`` or a ``skip_reason``, and the content location (``place``).
    """
    archives = archives.using(scratch)
    encoded = encode_images(
        crop_items(
            index_requested_archives(orders, list_requested_members(orders, archives)),
            archives,
            faces,
        )
    )
    reason = F.coalesce(
        "skip_reason", first_matching_case(too_large_for_jpeg=F.col("content").isNull())
    )
    columns = [
        *PREPARATION_SPEC_COLUMNS,
        "problem",
        "filename",
        "label",
        "n_images",
        "object_key",
        "skip_reason",
        "n_bytes",
    ]
    with_metadata = encoded.withColumns(
        {"skip_reason": reason, "n_bytes": F.octet_length("content")}
    )
    staged = scratch.keep(with_metadata.select(*columns, "content"))
    return staged.select(*columns, place(), F.col("skip_reason").isNull().alias("kept"))


def skip_unstorable(staged: DataFrame) -> DataFrame:
    """Mark items as skipped if their key cannot be stored as a separate file, e.g. path traversal in the label."""
    valid_keys = filter_valid_file_keys(
        staged.filter("kept").select("object_key").distinct()
    ).withColumn("fits", F.lit(True))
    reason = F.coalesce(
        "skip_reason", first_matching_case(bad_key=F.col("fits").isNull())
    )
    joined = join_skewed(staged, valid_keys, "object_key", "left")
    return joined.withColumns({"skip_reason": reason, "kept": reason.isNull()}).drop(
        "fits"
    )


def skipped_items(staged: DataFrame) -> DataFrame:
    """Return the skipped items with their skip reason."""
    skipped = staged.filter(F.col("filename").isNotNull() & ~F.col("kept"))
    return skipped.select(
        JOB, "zip_path", "filename", "label", "n_images", "skip_reason"
    )


def summarise(staged: DataFrame, threshold: float = SKIP_THRESHOLD) -> DataFrame:
    """Return one row per spec with its counts and ``outcome``, and the ``status`` and ``error_msg`` for its job.

    Items with the same base name are counted separately. All counts are zero for an archive with a ``problem``.
    """
    is_valid = F.col("kept")
    label = F.col("label")
    outcome = F.col("outcome")

    def count_items(condition: Column) -> Column:
        return F.when(
            F.count("problem") == 0,
            F.sum(F.when(condition, F.col("n_images")).otherwise(0)),
        ).otherwise(0)

    threshold_outcome = first_matching_case(
        too_many_skipped=too_many_skipped("n_skipped", "n_total", threshold)
    ).otherwise("passed")
    error = (
        F.when(outcome == "bad_archive", "the archive is not a readable zip file")
        .when(outcome == "no_labels", f"the archive has no {LABEL_FILE} at its root")
        .when(outcome == "bad_labels", f"{LABEL_FILE} is not one UTF-8 JSON object")
        .when(
            outcome == "too_many_skipped",
            F.format_string("%d of %d images were skipped", "n_skipped", "n_total"),
        )
    )
    return (
        staged.groupBy(*PREPARATION_SPEC_COLUMNS)
        .agg(
            count_items(F.lit(True)).alias("n_total"),
            *(
                count_items(is_valid & (label == label_name)).alias(f"n_{label_name}")
                for label_name in LABELS
            ),
            count_items(is_valid & ~label.isin(*LABELS)).alias("n_other"),
            count_items(~is_valid).alias("n_skipped"),
            F.max("problem").alias("outcome"),
        )
        .withColumn("outcome", F.coalesce(outcome, threshold_outcome))
        .withColumns(
            {
                "status": first_matching_case(RUNNING=outcome == "passed").otherwise(
                    "FAILED"
                ),
                "error_msg": error,
            }
        )
    )


def resolve_preparation_requests(requests: DataFrame, summary: DataFrame) -> DataFrame:
    """Return each preparation request with its spec's summary, or with the reason it was rejected.

    ``requests`` must include the job's ``tenant_id`` (null for an unknown job) and the first ``missing`` field name.
    """
    is_unknown_job = F.col("tenant_id").isNull()
    is_incomplete = F.col("missing").isNotNull()
    rejection_reason = first_matching_case(
        unknown_job=is_unknown_job,
        bad_request=is_incomplete,
        no_archive=F.col("outcome").isNull(),
    )
    error = (
        F.when(
            rejection_reason == "bad_request",
            F.concat(F.lit("the request lacks "), "missing"),
        )
        .when(
            rejection_reason == "no_archive",
            F.concat(F.lit("no such archive: "), "zip_path"),
        )
        .otherwise(F.col("error_msg"))
    )
    status = F.when(rejection_reason.isNull(), F.col("status")).when(
        ~is_unknown_job, "FAILED"
    )
    result_cols = {
        "outcome": rejection_reason.otherwise(F.col("outcome")),
        "status": status,
        "error_msg": error,
    }
    return join_skewed(requests, summary, PREPARATION_SPEC_COLUMNS, "left").withColumns(
        result_cols
    )


def get_accepted_images(
    staged: DataFrame, summary: DataFrame, *summary_cols: str
) -> DataFrame:
    """Return the valid images of the specs that passed, with ``summary_cols`` attached, ready for loading."""
    passed_specs = summary.filter(F.col("outcome") == "passed").select(
        *PREPARATION_SPEC_COLUMNS, *summary_cols
    )
    image_cols = [
        "label",
        "filename AS name",
        "n_images",
        "object_key",
        "n_bytes",
        "place",
    ]
    valid_images = staged.filter("kept").selectExpr(
        *PREPARATION_SPEC_COLUMNS, *image_cols
    )
    return join_skewed(valid_images, passed_specs, PREPARATION_SPEC_COLUMNS).drop(
        "zip_path", "face_based"
    )
