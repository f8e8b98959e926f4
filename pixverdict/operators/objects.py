"""Parse object store keys to find prepared images, compute storage usage and detect misplaced objects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixverdict.functions import keys
from pixverdict.functions.columns import first_matching_case
from pixverdict.operators.partitioning import join_skewed

LABELS = ("real", "fake")


def content_digest() -> list[Column]:
    """Return ``n_bytes`` and ``sha256`` expressions for the ``content`` column."""
    return [
        F.octet_length("content").cast("bigint").alias("n_bytes"),
        F.sha2("content", 256).alias("sha256"),
    ]


def get_cropped_objects(objects: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return objects at ``cropped/{label}/{name}`` in a job's folder, with ``label``, ``name`` and the job's columns.

    Tenant and job ids may contain slashes, so every prefix that precedes a ``/cropped/`` in a key is treated as a
    candidate job folder. This turns the prefix match into an equi-join.
    """
    key, marker = F.col("object_key"), "/cropped"
    parts = F.split(key, f"{marker}(?=/)")
    relative_path = F.substr(key, F.length("_folder") + len(marker) + 2)
    candidates = (
        objects.filter(key.startswith("tenants/") & key.contains(f"{marker}/"))
        .withColumn("_depth", F.explode(F.sequence(F.lit(1), F.array_size(parts) - 1)))
        .withColumn("_folder", F.array_join(F.slice(parts, 1, "_depth"), marker))
        .filter(relative_path.contains("/"))
        .withColumn("label", F.substring_index(relative_path, "/", 1))
        .withColumn("name", F.substr(relative_path, F.length("label") + 2))
    )
    job_folders = jobs.withColumn(
        "_folder", keys.job_folder("tenant_id", "training_job_id")
    )
    return join_skewed(candidates, job_folders, "_folder").drop("_folder", "_depth")


def prepared_images(objects: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return each job's training images: the cropped objects labelled ``real`` or ``fake``."""
    return get_cropped_objects(objects, jobs).filter(F.col("label").isin(*LABELS))


def get_task_inputs(objects: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return objects in a known task's input folder, under any tenant, joined with the task's columns."""
    key = F.col("object_key")
    inputs = objects.filter(
        key.startswith("tenants/") & key.rlike("^tenants/[^/]*/tasks/[^/]*/input/")
    )
    inputs = inputs.withColumn(
        "task_id", keys.base_name(F.substring_index(key, "/", 4))
    )
    return join_skewed(inputs, tasks, "task_id")


def compute_storage_usage(objects: DataFrame) -> DataFrame:
    """Aggregate object counts and sizes by the tenant and object kind parsed from each key."""
    parts = keys.parse_key("object_key")
    return objects.groupBy(
        parts["key_tenant"].alias("tenant_id"), parts["kind"].alias("kind")
    ).agg(
        F.count("*").alias("n_objects"),
        F.sum("n_bytes").alias("n_bytes"),
        F.max("n_bytes").alias("max_bytes"),
        F.max("modified_at").alias("last_modified_at"),
    )


def find_misplaced_objects(
    objects: DataFrame, tasks: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Return the distinct keys that are orphaned, under the wrong tenant or left in staging after preparation."""

    def select_owners(df: DataFrame, kind: str, id_column: str) -> DataFrame:
        return df.select(
            F.lit(kind).alias("owner_kind"),
            F.col(id_column).alias("owner_id"),
            F.col("tenant_id").alias("owner_tenant"),
            "status",
        )

    owners = select_owners(tasks, "task", "task_id").unionByName(
        select_owners(jobs, "job", "training_job_id")
    )
    problem = first_matching_case(
        outside_layout=F.col("owner_kind").isNull(),
        unknown_owner=F.col("owner_tenant").isNull(),
        foreign_tenant=F.col("key_tenant") != F.col("owner_tenant"),
        left_staged=(F.col("kind") == "staged") & (F.col("status") != "RUNNING"),
    )
    return (
        objects.select("object_key")
        .withColumns(keys.parse_key("object_key"))
        .join(owners, ["owner_kind", "owner_id"], "left")
        .withColumn(
            "key_tenant", F.when(F.col("owner_kind").isNotNull(), F.col("key_tenant"))
        )
        .select(
            "object_key",
            problem.alias("problem"),
            "owner_id",
            "key_tenant",
            "owner_tenant",
        )
        .filter(F.col("problem").isNotNull())
        .distinct()
    )


def filter_valid_file_keys(objects: DataFrame) -> DataFrame:
    """Return objects whose key is a valid file path and is not a parent folder of another key."""
    segments = F.split("object_key", "/")
    parents = F.transform(
        segments, lambda _, depth: F.array_join(F.slice(segments, 1, depth), "/")
    )
    folders = objects.select(F.explode(parents).alias("object_key")).distinct()
    return objects.filter(keys.is_valid_file_path("object_key")).join(
        folders, "object_key", "left_anti"
    )
