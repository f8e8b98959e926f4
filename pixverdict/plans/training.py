"""Jobs that train classifiers.

The default classifier is a linear model over an image's grid cell means; pass ``trainer`` to use a custom network.
Weights are saved under ``<out_dir>/models``, and checkpoints of unfinished runs under ``<out_dir>/_progress``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixverdict.functions.columns import all_finite, first_matching_case
from pixverdict.functions.keys import MODEL_BUCKET, WEIGHTS_FILE
from pixverdict.functions.scores import class_index, fake_probability
from pixverdict.models.base import Detector, Trainer
from pixverdict.models.linear import LINEAR
from pixverdict.operators import training as ops
from pixverdict.operators.fitting import RUN_ID, DistributedFitter
from pixverdict.operators.head import fit_head
from pixverdict.operators.intake import filter_calls_by_route
from pixverdict.operators.messages import parse_requests
from pixverdict.operators.objects import LABELS
from pixverdict.operators.partitioning import join_skewed
from pixverdict.operators.preparation import SKIP_THRESHOLD
from pixverdict.operators.scoring import score_content
from pixverdict.operators.updates import merge_changes
from pixverdict.plans.preparation import run_preparation, get_uploaded_jobs
from pixverdict.schemas import JOB
from pixverdict.sources.image_store import locate_images
from pixverdict.sources.model_store import save_weights, load_stored_model
from pixverdict.sources.objects import ObjectStore
from pixverdict.sources.scratch import Scratch, scratch_tables
from pixverdict.sources.tables import read_table, small_table
from pixverdict.sources.workspace import Workspace

SHARED_MODEL = "all-jobs"
SHARED_WORKERS = 8


def validate_architectures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each job's architecture against the catalog, reporting invalid jobs as FAILED."""
    jobs, catalog = (
        read_table(spark, data_dir, name) for name in ("training_jobs", "model_catalog")
    )
    status = (
        F.when(F.col("verdict") == "ok", F.col("status"))
        .otherwise("FAILED")
        .alias("status")
    )
    return ops.check_architectures(jobs, catalog).select(
        JOB, "architecture", "verdict", "num_classes", status
    )


def build_train_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    objects_dir: str | None = None,
) -> DataFrame:
    """Write a train request for each requested job that has prepared images, and mark the job TRAINING.

    Each request is one row of ``train_requests``, holding its settings and counts. Its key lists are unbounded,
    so they are stored as rows of ``train_request_keys``.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    jobs = workspace.table("training_jobs")
    setting_cols = ["tenant_id", *ops.JOB_SETTINGS]
    runs = ops.get_requested_runs(workspace.table("api_calls")).join(
        jobs.select(JOB, *setting_cols), JOB, "left"
    )
    with workspace.transaction() as tx:
        images = workspace.objects(objects_dir).prepared(runs.select(JOB, "tenant_id"))
        tx.replace("train_request_keys", ops.build_request_keys(images))
        key_stats = ops.describe_keys(tx.written("train_request_keys"))
        tx.replace(
            "train_requests",
            runs.join(key_stats, JOB).select(
                JOB, *setting_cols, *key_stats.columns[1:], RUN_ID
            ),
        )
        workspace.update(
            tx,
            "training_jobs",
            ops.build_started_job_updates(tx.written("train_requests")),
        )
    requests = workspace.read("train_requests")
    outcome = first_matching_case(
        unknown_job=F.col("unknown"), submitted=F.col(RUN_ID).isNotNull()
    ).otherwise("no_images")
    results = runs.select(JOB, F.col("tenant_id").isNull().alias("unknown")).join(
        requests, JOB, "left"
    )
    return results.select(JOB, outcome.alias("outcome"), *requests.columns[1:])


def training_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each train request into one labelled row per object key, real before fake."""
    messages = (
        read_table(spark, data_dir, "topic_messages")
        .select("msg_id", "topic", "msg_value")
        .distinct()
    )
    requests = parse_requests(messages, "train").filter(F.col(JOB).isNotNull())
    items = ops.explode_request_keys(requests, "msg_id", JOB)
    return items.select("msg_id", "position", JOB, "object_key", "label", "class_index")


def _load_samples(
    objects: ObjectStore,
    images: DataFrame,
    run_id: Column,
    sample_id: Column,
    trainer: Trainer,
    scratch: Scratch,
) -> DataFrame:
    """Load and decode the referenced images as training samples for ``run_id``."""
    sample_cols = {
        RUN_ID: run_id,
        "sample_id": sample_id,
        "label": class_index("label"),
    }
    loaded = objects.using(scratch).load(images.withColumns(sample_cols), *sample_cols)
    return scratch.keep(ops.with_model_inputs(loaded.drop("object_key"), trainer))


def _train_jobs(
    workspace: Workspace,
    runs: DataFrame,
    objects: ObjectStore,
    images: DataFrame,
    fitter: DistributedFitter,
) -> None:
    """Train the jobs in ``runs`` on their ``images``, matched by ``run_id``, and record each run's result."""
    catalog = workspace.table("model_catalog")
    bucket = workspace.bucket(MODEL_BUCKET)
    requests = runs.join(
        workspace.table("training_jobs").select(JOB, "tenant_id", *ops.JOB_SETTINGS),
        JOB,
    )
    train_images = join_skewed(
        images,
        ops.filter_trainable_requests(requests, catalog).select(RUN_ID),
        RUN_ID,
        "left_semi",
    )
    requests = requests.withColumn("weights_key", ops.job_weights_key()).join(
        ops.count_classes(images), RUN_ID, "left"
    )
    with scratch_tables(workspace.spark) as scratch:
        samples = _load_samples(
            objects,
            train_images,
            F.col(RUN_ID),
            F.col("object_key"),
            fitter.trainer,
            scratch,
        )
        validated_runs = scratch.keep(ops.validate_runs(requests, samples, catalog))
        with workspace.transaction() as tx:
            workspace.update(
                tx,
                "training_jobs",
                ops.build_started_job_updates(
                    validated_runs.filter(F.col("n_samples") > 0)
                ),
            )
        for run_results in ops.train_validated_runs(
            validated_runs, samples, fitter, bucket, scratch, workspace.progress_dir
        ):
            with workspace.transaction() as tx:
                tx.append("training_runs", run_results.drop("reports"))
                tx.append(
                    "epoch_reports",
                    run_results.select(JOB, RUN_ID, F.inline("reports")),
                )
                workspace.update(
                    tx, "training_jobs", ops.build_finished_job_updates(run_results)
                )


def train_prepared_jobs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trainer: Trainer = LINEAR,
    objects_dir: str | None = None,
    workers: int = 1,
) -> DataFrame:
    """Train every requested job on its prepared images, using the job's own settings.

    Saves each job's final weights, per-epoch metrics (``epoch_reports``) and status. A job that cannot be trained
    fails without affecting the others, and a restart trains only unfinished jobs. With multiple ``workers``, each
    job is trained data-parallel and the workers' weights are averaged after every epoch.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    calls = workspace.table("api_calls")
    unmatched_calls = filter_calls_by_route(calls, "start_training").join(
        workspace.table("training_jobs").select(JOB), JOB, "left_anti"
    )
    with workspace.transaction() as tx:
        tx.replace(
            "quarantine/training_calls",
            unmatched_calls.select("call_id", "called_at", JOB),
        )
    runs = ops.get_requested_runs(calls)
    objects = workspace.objects(objects_dir)
    pending_runs = workspace.unseen(runs, "training_runs", RUN_ID)
    images = objects.prepared(
        pending_runs.join(
            workspace.table("training_jobs").select(JOB, "tenant_id"), JOB
        )
    )
    _train_jobs(
        workspace,
        pending_runs,
        objects,
        images,
        DistributedFitter(trainer, workers=workers),
    )
    return (
        workspace.read("training_runs")
        .join(runs.select(RUN_ID), RUN_ID, "left_semi")
        .join(workspace.read("training_jobs").select(JOB, "status"), JOB)
        .select(JOB, "outcome", "status", "n_real", "n_fake", "loss", "accuracy")
    )


def archives_to_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trainer: Trainer = LINEAR,
    detector: Detector | None = None,
    threshold: float = SKIP_THRESHOLD,
    archives_dir: str | None = None,
    workers: int = 1,
) -> DataFrame:
    """Run preparation and training for every uploaded archive, saving the weights and final job status.

    A restart skips completed work; a re-uploaded archive goes through both stages again.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    archives = workspace.archives(archives_dir)
    uploaded_jobs = get_uploaded_jobs(workspace.table("training_jobs"), archives)
    run_preparation(
        workspace,
        workspace.unseen(uploaded_jobs, "preparations", "preparation_id"),
        archives,
        detector,
        threshold,
    )
    prepared = workspace.read("preparations").select(
        JOB, ops.run_id("preparation_id").alias(RUN_ID), "outcome"
    )
    pending_runs = workspace.unseen(
        prepared.filter(F.col("outcome") == "passed").drop("outcome"),
        "training_runs",
        RUN_ID,
    )
    images = join_skewed(
        locate_images(workspace, pending_runs).filter(F.col("label").isin(*LABELS)),
        pending_runs,
        JOB,
    )
    _train_jobs(
        workspace,
        pending_runs,
        ObjectStore(spark),
        images,
        DistributedFitter(trainer, workers=workers),
    )
    run_results = workspace.read("training_runs").select(
        RUN_ID, "outcome", "n_real", "n_fake", "loss", "accuracy"
    )
    return (
        merge_changes(prepared, run_results, RUN_ID)
        .join(workspace.read("training_jobs").select(JOB, "status"), JOB)
        .fillna(0, ["n_real", "n_fake"])
        .select(JOB, "outcome", "status", "n_real", "n_fake", "loss", "accuracy")
    )


def train_in_listed_order(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trainer: Trainer = LINEAR,
    objects_dir: str | None = None,
) -> DataFrame:
    """Train each job without shuffling samples, real images before fake ones, for a reproducible loss curve."""
    workspace = Workspace(spark, data_dir, out_dir)
    jobs = workspace.table("training_jobs").filter(
        ops.has_valid_settings() & (F.col("epochs") > 0)
    )
    objects = workspace.objects(objects_dir)
    images = objects.prepared(jobs.select(JOB, "tenant_id"))
    sort_key = F.concat(class_index("label").cast("string"), "object_key")
    with scratch_tables(spark) as scratch, workspace.transaction() as tx:
        samples = _load_samples(objects, images, F.col(JOB), sort_key, trainer, scratch)
        sample_counts = samples.groupBy(RUN_ID).agg(
            F.count("*").alias("n_samples"), F.count("input").alias("n_sound")
        )
        settings = jobs.select(
            F.col(JOB).alias(RUN_ID),
            "epochs",
            "batch_size",
            "lr",
            F.lit(2).alias("num_classes"),
        )
        runs = sample_counts.filter(F.col("n_sound") == F.col("n_samples")).join(
            settings, RUN_ID
        )
        fitted = DistributedFitter(trainer, shuffle=False).fit(
            runs, samples, scratch, workspace.progress_dir
        )
        tx.replace("listed_order_runs", fitted.withColumnRenamed(RUN_ID, JOB))
    return (
        workspace.read("listed_order_runs")
        .select(JOB, F.inline("reports"))
        .drop("accuracy")
    )


def _train_shared_model(
    workspace: Workspace,
    objects: ObjectStore,
    fitter: DistributedFitter,
    epochs: int,
    batch_size: int,
    lr: float,
) -> None:
    """Fit one classifier on all jobs' decodable prepared images, keeping the initial weights if there are none."""
    images = objects.prepared(workspace.table("training_jobs").select(JOB, "tenant_id"))
    sample_id = F.struct(JOB, "object_key")
    with scratch_tables(workspace.spark) as scratch, workspace.transaction() as tx:
        samples = _load_samples(
            objects, images, F.lit(SHARED_MODEL), sample_id, fitter.trainer, scratch
        )
        is_decodable = F.col("input").isNotNull()
        tx.replace(
            "quarantine/undecodable_images",
            samples.filter(~is_decodable).select("sample_id.*", "error"),
        )
        fitted = fitter.fit_one(
            samples.filter(is_decodable),
            epochs,
            batch_size,
            lr,
            scratch,
            workspace.progress_dir,
        )
        tx.replace("shared_model_epochs", fitted.select(F.inline("reports")))
        fitted_with_key = fitted.withColumn(
            "weights_key", F.lit(f"{SHARED_MODEL}/{WEIGHTS_FILE}")
        )
        save_weights(fitted_with_key, workspace.bucket(MODEL_BUCKET))


def train_one_large_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trainer: Trainer = LINEAR,
    epochs: int = 5,
    batch_size: int = 16,
    lr: float = 0.001,
    workers: int = SHARED_WORKERS,
    objects_dir: str | None = None,
) -> DataFrame:
    """Fit one classifier across the cluster on the images of all jobs, and return per-epoch metrics.

    The ``workers`` train in parallel, each on its own shard, and their weights are averaged after every epoch.
    An interrupted run resumes after its last completed epoch and produces the same weights as an uninterrupted one.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    objects = workspace.objects(objects_dir)
    _train_shared_model(
        workspace,
        objects,
        DistributedFitter(trainer, workers=workers),
        epochs,
        batch_size,
        lr,
    )
    return workspace.read("shared_model_epochs").drop("n_batches")


def train_save_and_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trainer: Trainer = LINEAR,
    epochs: int = 5,
    batch_size: int = 16,
    lr: float = 0.005,
    workers: int = SHARED_WORKERS,
    objects_dir: str | None = None,
) -> DataFrame:
    """Train one classifier on all prepared images, save it, and score every decodable object with the saved model."""
    workspace = Workspace(spark, data_dir, out_dir)
    objects = workspace.objects(objects_dir)
    _train_shared_model(
        workspace,
        objects,
        DistributedFitter(trainer, workers=workers),
        epochs,
        batch_size,
        lr,
    )
    model = load_stored_model(
        workspace.bucket(MODEL_BUCKET), f"{SHARED_MODEL}/{WEIGHTS_FILE}", trainer
    )
    labelled_images = objects.prepared(
        workspace.table("training_jobs").select(JOB, "tenant_id")
    )
    ground_truth = labelled_images.groupBy("object_key").agg(
        F.max("label").alias("true_label")
    )
    scored = score_content(
        objects.everything(), {SHARED_MODEL: model}, F.lit([SHARED_MODEL])
    )
    predicted_label = first_matching_case(FAKE=F.col("p_fake") > 0.5).otherwise("REAL")
    return (
        scored.filter(F.col("status") == "SUCCESS")
        .select("object_key", fake_probability().alias("p_fake"))
        .join(ground_truth, "object_key", "left")
        .select("object_key", "true_label", predicted_label.alias("label"), "p_fake")
    )


def fit_classifier_head(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_features: int = 64,
    n_classes: int = 10,
    updates: int = 20,
    lr: float = 0.001,
) -> DataFrame:
    """Fit a classifier's final linear layer on precomputed embeddings; the weights are the same on any cluster.

    Returns one row per class and feature; the bias is at feature index ``n_features``.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    has_valid_embedding = (F.array_size("embedding") == n_features) & all_finite(
        "embedding"
    )
    has_valid_label = F.col("label").between(0, n_classes - 1)
    samples = (
        workspace.table("embeddings")
        .filter(has_valid_embedding & has_valid_label)
        .toDF("sample_id", "features", "label")
    )
    with scratch_tables(spark) as scratch:
        weights = fit_head(
            samples, n_features, n_classes, updates, lr, scratch, workspace.progress_dir
        )
    rows = [
        (i, j, weight)
        for i, class_weights in enumerate(weights.tolist())
        for j, weight in enumerate(class_weights)
    ]
    with workspace.transaction() as tx:
        tx.replace(
            "head_weights",
            small_table(
                spark, rows, "class_index int, feature_index int, weight double"
            ),
        )
    return workspace.read("head_weights")
