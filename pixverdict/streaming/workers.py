"""Consumers for the scoring, preparation and training request topics. A bad request does not fail its batch."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixverdict.functions.columns import null_unless
from pixverdict.functions.keys import MODEL_BUCKET
from pixverdict.models.base import Detector, Model, Trainer
from pixverdict.models.linear import LINEAR
from pixverdict.operators import key_lists, messages, preparation, scoring, training
from pixverdict.operators.fitting import RUN_ID, DistributedFitter
from pixverdict.operators.messages import MESSAGE_KEY
from pixverdict.operators.partitioning import join_skewed, filter_by_keys
from pixverdict.operators.preparation import PREPARATION_SPEC_COLUMNS
from pixverdict.operators.updates import get_last_non_null_values
from pixverdict.schemas import JOB
from pixverdict.sources.image_store import add_images
from pixverdict.sources.model_store import load_served_models
from pixverdict.sources.objects import load_content
from pixverdict.sources.scratch import scratch_tables
from pixverdict.sources.store import Transaction
from pixverdict.sources.topics import publish
from pixverdict.sources.workspace import Workspace
from pixverdict.streaming.runner import DRAIN, Feed, ingest_new_rows, run_stream


def _ingest_new_requests(
    workspace: Workspace, tx: Transaction, batch: DataFrame, kind: str
) -> DataFrame:
    return ingest_new_rows(
        workspace,
        tx,
        f"{kind}_inbox",
        batch,
        MESSAGE_KEY,
        lambda df: messages.parse_requests(df, kind),
    )


def score_request_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = DRAIN,
    models: Mapping[str, Model] | None = None,
    objects_dir: str | None = None,
) -> DataFrame:
    """Score the requests on each served model's topic and publish one SUCCESS or FAILED record per request.

    ``models`` overrides the catalog's models. The object table's files are indexed once, so a micro-batch reads only
    the small blocks containing its images. If ``objects_dir`` is set, images are read from its packs or files instead.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    models = (
        load_served_models(workspace.table("model_catalog"))
        if models is None
        else models
    )
    topics = [messages.INFERENCE_TOPIC_PREFIX + name for name in models]

    def score_batch(batch: DataFrame, tx: Transaction) -> None:
        objects_future = tx.meanwhile(
            workspace.objects(objects_dir).indexed, workspace.index_of("image_objects")
        )
        parsed = _ingest_new_requests(workspace, tx, batch, "inference")
        tx.append(
            "quarantine/inference_requests",
            parsed.filter(F.col("input_key").isNull()).select(*batch.columns),
        )
        with scratch_tables(spark) as scratch:
            results = scoring.score_requests(
                scoring.to_scoring_requests(parsed),
                objects_future.result().using(scratch),
                models,
            )
            tx.append("request_results", results)
            publish(tx, messages.build_result_messages(tx.written("request_results")))

    stream = feed.open(workspace, "topic_messages").filter(F.col("topic").isin(topics))
    run_stream(workspace, "score", stream, score_batch, feed)
    return scoring.flatten_results(workspace.read("request_results"))


def prepare_request_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = DRAIN,
    detector: Detector | None = None,
    threshold: float = preparation.SKIP_THRESHOLD,
    archives_dir: str | None = None,
    max_message_bytes: int = key_lists.MAX_MESSAGE_BYTES,
) -> DataFrame:
    """Prepare each request's archive, then publish a train request or mark the job FAILED.

    A job is marked RUNNING during preparation, and duplicate requests in a micro-batch are prepared once. A job's
    images are upserted by name, so the keys in earlier train requests stay valid. A job whose train request would
    exceed ``max_message_bytes`` fails with ``request_too_large``.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    has_passed = F.col("outcome") == "passed"

    def mark_running(batch: DataFrame, tx: Transaction) -> None:
        new_requests = messages.parse_requests(
            workspace.unseen(batch, "preprocess_inbox", *MESSAGE_KEY), "preprocess"
        )
        workspace.update(
            tx,
            "training_jobs",
            new_requests.select(JOB, F.lit("RUNNING").alias("status")).distinct(),
        )

    def prepare_batch(batch: DataFrame, tx: Transaction) -> None:
        archives_future = tx.meanwhile(
            workspace.archives(archives_dir).indexed, workspace.index_of("zip_archives")
        )
        parsed = _ingest_new_requests(workspace, tx, batch, "preprocess").fillna(
            False, "face_based"
        )
        requests = parsed.join(
            workspace.live_table("training_jobs").select(JOB, "tenant_id"), JOB, "left"
        )
        tx.append(
            "quarantine/preprocess_requests",
            requests.filter(F.col("tenant_id").isNull()).select(*batch.columns),
        )
        requests = requests.filter(F.col(JOB).isNotNull()).withColumn(
            "missing", messages.first_missing_field("preprocess")
        )
        specs = (
            requests.filter(F.col("missing").isNull())
            .select(*PREPARATION_SPEC_COLUMNS)
            .dropna()
            .distinct()
        )
        face_source = detector or filter_by_keys(
            workspace.table("face_boxes"), parsed.filter("face_based"), JOB
        )
        with scratch_tables(spark) as scratch:
            staged = preparation.stage_orders(
                specs, archives_future.result(), face_source, scratch
            )
            tx.append(
                "quarantine/skipped_request_items", preparation.skipped_items(staged)
            )
            results = preparation.resolve_preparation_requests(
                requests.drop("msg_value"), preparation.summarise(staged, threshold)
            )
            tx.append(
                "prepared_requests",
                key_lists.reject_oversized_requests(results, staged, max_message_bytes),
            )
            results = tx.written("prepared_requests")
            publish(
                tx, key_lists.build_train_messages(results.filter(has_passed), staged)
            )
            workspace.update(
                tx,
                "training_jobs",
                _get_job_status_updates(tx.read("prepared_requests"), results),
            )
            latest_revisions = (
                results.filter(has_passed)
                .groupBy(*PREPARATION_SPEC_COLUMNS, "outcome")
                .agg(F.max("msg_id").alias("revision"))
            )
            add_images(
                tx,
                load_content(
                    preparation.get_accepted_images(
                        staged, latest_revisions, "revision"
                    ),
                    scratch,
                ),
            )
            tx.wait()

    stream = feed.open(workspace, "topic_messages").filter(
        messages.is_request_kind("preprocess")
    )
    run_stream(workspace, "prepare", stream, prepare_batch, feed, announce=mark_running)
    prepared = workspace.read("prepared_requests")
    return prepared.select(
        "msg_id",
        JOB,
        "tenant_id",
        "outcome",
        "status",
        *null_unless(has_passed, "n_real", "n_fake"),
    )


def _get_job_status_updates(history: DataFrame, results: DataFrame) -> DataFrame:
    """Derive the status of each job in ``results`` from its full history, so a late request cannot override a newer one."""
    updates = history.select(JOB, "msg_id", "status", "error_msg")
    affected_job_updates = join_skewed(
        updates, results.select(JOB).distinct(), JOB, "left_semi"
    )
    return get_last_non_null_values(affected_job_updates, JOB, "msg_id").withColumn(
        "updated_at", F.current_timestamp()
    )


def train_request_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = DRAIN,
    trainer: Trainer = LINEAR,
    objects_dir: str | None = None,
    workers: int = 1,
) -> DataFrame:
    """Fit one classifier per train request on the images it lists.

    Weights are written to ``models/requests/<msg_id>`` and per-epoch metrics to the ``epoch_reports`` table. With
    multiple ``workers``, each request is sharded across them and their weights are averaged after every epoch.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    fitter = DistributedFitter(trainer, workers=workers)
    columns = ["msg_id", JOB, "outcome", "n_real", "n_fake", "loss", "accuracy"]

    def train_batch(batch: DataFrame, tx: Transaction) -> None:
        objects_future = tx.meanwhile(
            workspace.objects(objects_dir).indexed, workspace.index_of("image_objects")
        )
        parsed = _ingest_new_requests(workspace, tx, batch, "train")
        tx.append(
            "quarantine/train_requests",
            parsed.filter(F.col(JOB).isNull()).select(*batch.columns),
        )
        requests = training.get_complete_requests(parsed)
        catalog = workspace.table("model_catalog")
        trainable_requests = training.filter_trainable_requests(requests, catalog)
        with scratch_tables(spark) as scratch:
            samples = scratch.keep(
                training.load_request_samples(
                    trainable_requests, objects_future.result().using(scratch), trainer
                )
            )
            validated_runs = scratch.keep(
                training.validate_runs(
                    training.with_list_lengths(requests), samples, catalog
                )
            )
            bucket, results = workspace.bucket(
                MODEL_BUCKET
            ), training.reject_incomplete_requests(parsed)
            for run_results in training.train_validated_runs(
                validated_runs, samples, fitter, bucket, scratch, workspace.progress_dir
            ):
                results = run_results.unionByName(results, allowMissingColumns=True)
            tx.append(
                "trained_requests",
                results.select(*columns, RUN_ID, "epochs", "result_url", "error_msg"),
            )
            tx.append("epoch_reports", results.select(JOB, RUN_ID, F.inline("reports")))
            tx.wait()

    run_stream(
        workspace,
        "train",
        feed.open(workspace, "topic_messages").filter(
            messages.is_request_kind("train")
        ),
        train_batch,
        feed,
    )
    return workspace.read("trained_requests").select(*columns)
