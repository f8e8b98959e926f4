"""ID generation and object store key layout. Components are used verbatim; a null component yields a null key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pixverdict.functions.columns import ColumnOrName, col, first_matching_case

RESULT_BUCKET = "scores"
MODEL_BUCKET = "models"
MANIFEST_FILE = "result.json"
WEIGHTS_FILE = "model.npz"
IMAGE_SUFFIXES = (".jpg", ".jpeg", ".png")
# Maximum file name length on common file systems.
MAX_NAME_BYTES = 255


def make_id(prefix: str, submission: ColumnOrName, digits: int = 12) -> Column:
    """Derive a deterministic ID from the submission, so a retried task generates the same ID."""
    return F.concat(
        F.lit(f"{prefix}-"),
        F.substring(F.sha2(col(submission).cast("string"), 256), 1, digits),
    )


def task_input_key(
    tenant: ColumnOrName, task: ColumnOrName, filename: ColumnOrName
) -> Column:
    return F.concat(
        F.lit("tenants/"), tenant, F.lit("/tasks/"), task, F.lit("/input/"), filename
    )


def job_folder(tenant: ColumnOrName, job: ColumnOrName) -> Column:
    """Return the key prefix for all of a training job's objects, without a trailing slash."""
    return F.concat(F.lit("tenants/"), tenant, F.lit("/training-jobs/"), job)


def archive_key(tenant: ColumnOrName, job: ColumnOrName) -> Column:
    return F.concat(job_folder(tenant, job), F.lit("/input/upload.zip"))


def staged_key(
    tenant: ColumnOrName, job: ColumnOrName, filename: ColumnOrName
) -> Column:
    return F.concat(job_folder(tenant, job), F.lit("/tmp/"), filename)


def prepared_key(
    tenant: ColumnOrName, job: ColumnOrName, label: ColumnOrName, filename: ColumnOrName
) -> Column:
    return F.concat(
        job_folder(tenant, job), F.lit("/cropped/"), label, F.lit("/"), filename
    )


def weights_key(tenant: ColumnOrName, job: ColumnOrName) -> Column:
    return F.concat(job_folder(tenant, job), F.lit(f"/model/{WEIGHTS_FILE}"))


def manifest_key(task: ColumnOrName) -> Column:
    return F.concat(F.lit("results/"), task, F.lit(f"/{MANIFEST_FILE}"))


def result_url(task: ColumnOrName) -> Column:
    """Return the manifest location as stored in the task table: ``<bucket>/<key>``."""
    return F.concat(F.lit(f"{RESULT_BUCKET}/"), manifest_key(task))


def base_name(key: ColumnOrName) -> Column:
    """Return the text after the last slash, or the whole key if it has no slash."""
    return F.substring_index(key, "/", -1)


def extension(key: ColumnOrName) -> Column:
    """Return the file extension with its dot, or ``.bin`` if there is none. Ignores leading dots in the base name."""
    name = F.ltrim(base_name(key), F.lit("."))
    return F.when(
        name.contains("."), F.concat(F.lit("."), F.substring_index(name, ".", -1))
    ).otherwise(".bin")


def is_image_name(path: ColumnOrName) -> Column:
    """Check whether a path ends in a supported lowercase image extension."""
    suffix = F.concat(F.lit("."), F.substring_index(path, ".", -1))
    return col(path).contains(".") & suffix.isin(*IMAGE_SUFFIXES)


def is_file_name(segment: ColumnOrName) -> Column:
    """Check whether a path segment is a valid file or directory name."""
    segment = col(segment)
    return (
        ~segment.isin("", ".", "..")
        & ~segment.rlike(r"[/\x00]")
        & (F.octet_length(segment) <= MAX_NAME_BYTES)
    )


def is_valid_file_path(key: ColumnOrName) -> Column:
    """Check whether a key is a valid relative file path that stays under its root directory."""
    return F.forall(F.split(key, "/"), is_file_name)


def to_safe_file_name(segment: ColumnOrName) -> Column:
    """Return the segment unchanged if it is a safe directory name, otherwise a unique hashed name."""
    segment = col(segment)
    is_safe = is_file_name(segment) & ~segment.startswith("~")
    return F.when(is_safe, segment).otherwise(_hashed_file_name(segment))


def _hashed_file_name(text: Column) -> Column:
    return F.concat(F.lit("~"), F.sha2(text, 256))


def parse_key(key: ColumnOrName) -> dict[str, Column]:
    """Parse an object key into ``key_tenant``, ``owner_kind``, ``owner_id`` and ``kind``."""
    segments = F.split(key, "/", 6)

    def get_dir(depth: int) -> Column:
        return F.when(
            col(key).startswith("tenants/") & (F.size(segments) > depth + 1),
            F.get(segments, depth),
        )

    has_owner = get_dir(3).isNotNull()
    in_task = has_owner & (get_dir(2) == "tasks")
    in_job = has_owner & (get_dir(2) == "training-jobs")
    kind = first_matching_case(
        task_input=in_task & (get_dir(4) == "input"),
        archive=in_job & (get_dir(4) == "input"),
        staged=in_job & (get_dir(4) == "tmp"),
        prepared=in_job & (get_dir(4) == "cropped"),
    )
    return {
        "key_tenant": get_dir(1),
        "owner_kind": first_matching_case(task=in_task, job=in_job),
        "owner_id": F.when(in_task | in_job, get_dir(3)),
        "kind": kind.otherwise("other"),
    }
