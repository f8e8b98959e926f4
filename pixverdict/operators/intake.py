"""Batch processing of client API calls: task and job creation, upload completion, and lookups.

The ``process_*`` operators return a response for each call. Table updates and events are derived from the responses'
``outcome`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixverdict.functions import keys
from pixverdict.functions.columns import any_null, first_matching_case, null_unless
from pixverdict.functions.payloads import encode_payload
from pixverdict.operators.outbox import INFERENCE_EVENT, PREPROCESS_EVENT
from pixverdict.operators.partitioning import join_skewed
from pixverdict.schemas import METRICS_TYPE, REQUEST_SCHEMAS, TABLE_SCHEMAS

TASK_PARAMETERS = ("tenant_id", "model_id", "num_image")
JOB_SETTINGS = ("architecture", "epochs", "batch_size", "lr", "face_based")
JOB_PARAMETERS = ("tenant_id", *JOB_SETTINGS)
REJECTION_OUTCOMES = ("bad_call", "id_taken", "unknown_task", "unknown_job")


def filter_calls_by_route(calls: DataFrame, *routes: str) -> DataFrame:
    return calls.filter(F.col("route").isin(*routes))


def filter_rejected(responses: DataFrame) -> DataFrame:
    """Return the responses to rejected calls, which should be quarantined."""
    return responses.filter(F.col("outcome").isin(*REJECTION_OUTCOMES))


def _process_creations(
    calls: DataFrame,
    existing: DataFrame,
    key: str,
    prefix: str,
    parameters: tuple[str, ...],
    id_digits: int,
) -> DataFrame:
    candidates = calls.select(
        "call_id",
        "called_at",
        keys.make_id(prefix, "call_id", id_digits).alias(key),
        *parameters,
    )
    is_incomplete = any_null(*parameters)
    # The ids are hashes of unique call ids, so the window partitions are tiny.
    first_valid_call_id = F.min(F.when(~is_incomplete, F.col("call_id"))).over(
        Window.partitionBy(key)
    )
    outcome = first_matching_case(
        bad_call=is_incomplete,
        id_taken=F.col("_stored") | (F.col("call_id") > first_valid_call_id),
    )
    return (
        candidates.join(existing.select(key, F.lit(True).alias("_stored")), key, "left")
        .withColumn("outcome", outcome.otherwise("created"))
        .drop("_stored")
    )


def process_task_creations(
    calls: DataFrame, tasks: DataFrame, id_digits: int = 12
) -> DataFrame:
    """Assign each ``create_task`` call an id and an outcome: ``created``, ``bad_call`` or ``id_taken``."""
    return _process_creations(
        filter_calls_by_route(calls, "create_task"),
        tasks,
        "task_id",
        "task",
        TASK_PARAMETERS,
        id_digits,
    )


def process_job_creations(
    calls: DataFrame, jobs: DataFrame, id_digits: int = 12
) -> DataFrame:
    """Assign each ``create_job`` call an id and an outcome: ``created``, ``bad_call`` or ``id_taken``."""
    create_calls = filter_calls_by_route(calls, "create_job")
    return _process_creations(
        create_calls, jobs, "training_job_id", "training", JOB_PARAMETERS, id_digits
    )


def _build_created_rows(responses: DataFrame, table: str, **defaults) -> DataFrame:
    called_at = F.col("called_at")
    columns = {
        "status": F.lit("PENDING"),
        "result_url": F.lit(""),
        "created_at": called_at,
        "updated_at": called_at,
        **defaults,
    }
    return (
        responses.filter(F.col("outcome") == "created")
        .withColumns(columns)
        .select(*TABLE_SCHEMAS[table].fields)
    )


def register_tasks(responses: DataFrame) -> DataFrame:
    """Build ``scoring_tasks`` rows for the accepted ``create_task`` calls."""
    return _build_created_rows(
        responses, "scoring_tasks", meta=F.lit(None).cast("string")
    )


def register_jobs(responses: DataFrame) -> DataFrame:
    """Build ``training_jobs`` rows for the accepted ``create_job`` calls."""
    blank = F.lit("")
    null_metrics = F.lit(None).cast(METRICS_TYPE)
    return _build_created_rows(
        responses,
        "training_jobs",
        zip_path=blank,
        error_msg=blank,
        run_id=blank,
        metrics=null_metrics,
    )


def process_uploads(calls: DataFrame, tasks: DataFrame) -> DataFrame:
    """Assign each ``upload_complete`` call an outcome, plus the event's model and payload if it is ``queued``."""
    uploads = filter_calls_by_route(calls, "upload_complete").select(
        "call_id", "called_at", "task_id", "object_key"
    )
    outcome = first_matching_case(
        bad_call=any_null("task_id", "object_key"),
        unknown_task=F.col("model_id").isNull(),
    )
    payload = encode_payload(
        "task_id", F.col("object_key").alias("input_key"), "num_image"
    )
    return uploads.join(
        tasks.select("task_id", "model_id", "num_image"), "task_id", "left"
    ).withColumns(
        {
            "outcome": outcome.otherwise("queued"),
            "type": F.when(outcome.isNull(), INFERENCE_EVENT),
            "payload": F.when(outcome.isNull(), payload),
        }
    )


def queued(responses: DataFrame) -> DataFrame:
    """Return the ``queued`` responses, each of which emits an event."""
    return responses.filter(F.col("outcome") == "queued")


def build_queued_task_updates(upload_responses: DataFrame) -> DataFrame:
    """Build updates that set each task with a queued upload to ``QUEUED``, regardless of its current status."""
    return (
        queued(upload_responses)
        .select("task_id")
        .distinct()
        .withColumn("status", F.lit("QUEUED"))
    )


def process_archive_urls(calls: DataFrame, jobs: DataFrame) -> DataFrame:
    """Assign each ``archive_url`` call a ``zip_path`` under the job's tenant, regardless of the caller."""
    return (
        filter_calls_by_route(calls, "archive_url")
        .select("call_id", "called_at", "training_job_id")
        .join(jobs.select("training_job_id", "tenant_id"), "training_job_id", "left")
        .withColumn("zip_path", keys.archive_key("tenant_id", "training_job_id"))
        .withColumn(
            "outcome",
            first_matching_case(unknown_job=F.col("tenant_id").isNull()).otherwise(
                "attached"
            ),
        )
    )


def process_archive_completions(
    calls: DataFrame,
    jobs: DataFrame,
    outbox: DataFrame,
    url_responses: DataFrame | None = None,
) -> DataFrame:
    """Assign each ``archive_complete`` call an outcome, plus the event columns if it is ``queued``.

    Only a job's first completion queues it, and only if ``outbox`` has no preprocess event for that job. If
    ``url_responses`` is given, the event references the archive attached before the call, if any.
    """
    job_key = "training_job_id"
    completions = filter_calls_by_route(calls, "archive_complete").select(
        "call_id", "called_at", job_key
    )
    already_queued = (
        outbox.filter(F.col("type") == PREPROCESS_EVENT)
        .select(F.col("task_id").alias(job_key))
        .distinct()
    )
    first_calls = (
        completions.groupBy(job_key)
        .agg(F.min("call_id").alias("first_call"))
        .join(already_queued, job_key, "left_anti")
    )
    job_details = jobs.select(job_key, "zip_path", *JOB_SETTINGS).join(
        first_calls, job_key, "left"
    )
    if url_responses is not None:
        attachments = url_responses.groupBy(
            job_key, F.col("zip_path").alias("new_path")
        ).agg(F.min("call_id").alias("since"))
        zip_path = F.when(
            F.col("since") < F.col("first_call"), F.col("new_path")
        ).otherwise(F.col("zip_path"))
        job_details = job_details.join(attachments, job_key, "left").withColumn(
            "zip_path", zip_path
        )
    is_first = F.col("call_id") == F.col("first_call")
    outcome = first_matching_case(
        unknown_job=F.col("architecture").isNull(), queued=is_first
    ).otherwise("already_queued")
    return join_skewed(completions, job_details, job_key, "left").select(
        "call_id",
        "called_at",
        job_key,
        outcome.alias("outcome"),
        F.when(is_first, F.col("architecture")).alias("model_id"),
        F.when(is_first, PREPROCESS_EVENT).alias("type"),
        F.when(is_first, encode_payload(*REQUEST_SCHEMAS["preprocess"].fields)).alias(
            "payload"
        ),
    )


def build_job_update_log(
    completion_responses: DataFrame, url_responses: DataFrame | None = None
) -> DataFrame:
    """Convert responses into a change log for the job table, with ``call_id`` as the sequence column."""
    common_columns = [
        "training_job_id",
        "call_id",
        F.col("called_at").alias("updated_at"),
    ]
    updates = queued(completion_responses).select(
        *common_columns, F.lit("QUEUED").alias("status")
    )
    if url_responses is None:
        return updates
    attachments = url_responses.filter(F.col("outcome") == "attached").select(
        *common_columns, "zip_path"
    )
    return updates.unionByName(attachments, allowMissingColumns=True)


def resolve_upload_keys(calls: DataFrame, objects: DataFrame) -> DataFrame:
    """Return each requested upload's object key, whether it is ``stored`` and whether a later call ``confirmed`` it."""
    key = keys.task_input_key("tenant_id", "task_id", "filename")
    issued = (
        filter_calls_by_route(calls, "upload_url")
        .filter(key.isNotNull())
        .select("call_id", "task_id", key.alias("object_key"))
    )
    join_keys = ["task_id", "object_key"]
    confirmations = (
        filter_calls_by_route(calls, "upload_complete")
        .groupBy(*join_keys)
        .agg(F.max("call_id").alias("last_confirmation"))
    )
    return (
        lookup_by_key(
            lookup_by_key(issued, confirmations, join_keys).drop("found"),
            objects.select("object_key"),
            "object_key",
        )
        .withColumn(
            "confirmed",
            F.coalesce(F.col("last_confirmation") > F.col("call_id"), F.lit(False)),
        )
        .select("call_id", *join_keys, F.col("found").alias("stored"), "confirmed")
    )


def lookup_by_key(ids: DataFrame, table: DataFrame, key: str | list[str]) -> DataFrame:
    """Left join ``ids`` to ``table`` on ``key``, adding a ``found`` flag that is true for matched rows."""
    return join_skewed(ids, table.withColumn("found", F.lit(True)), key, "left").fillna(
        False, "found"
    )


def process_task_lookups(calls: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return a ``found`` flag and the task's tenant, model, status and result URL for each ``get_task`` call."""
    responses = lookup_by_key(
        filter_calls_by_route(calls, "get_task").select("call_id", "task_id"),
        tasks,
        "task_id",
    )
    return responses.select(
        "call_id", "task_id", "found", "tenant_id", "model_id", "status", "result_url"
    )


def process_job_lookups(calls: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the full job for ``get_job`` calls, and the status, metrics and run id (if set) for ``job_status``."""
    lookups = filter_calls_by_route(calls, "get_job", "job_status").select(
        "call_id", "route", "training_job_id"
    )
    is_get_job = F.col("route") == "get_job"
    return lookup_by_key(lookups, jobs, "training_job_id").select(
        *lookups.columns,
        "found",
        "status",
        "metrics.loss",
        "metrics.accuracy",
        F.col("metrics.epochs").alias("metric_epochs"),
        *null_unless(is_get_job | (F.col("run_id") != ""), "run_id"),
        *null_unless(
            is_get_job,
            *JOB_PARAMETERS,
            "zip_path",
            "result_url",
            "error_msg",
            "created_at",
            "updated_at",
        ),
    )
