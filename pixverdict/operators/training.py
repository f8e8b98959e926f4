"""Training orchestration: validate requests, load samples and record the outcome of each run."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixverdict.functions import keys
from pixverdict.functions.columns import ColumnOrName, first_matching_case, is_finite
from pixverdict.functions.scores import class_index
from pixverdict.models.base import Trainer
from pixverdict.operators.fitting import RUN_ID, DistributedFitter, to_model_input
from pixverdict.operators.images import decode_content
from pixverdict.operators.intake import filter_calls_by_route
from pixverdict.operators.messages import first_missing_field
from pixverdict.operators.metrics import job_metrics
from pixverdict.operators.objects import LABELS
from pixverdict.operators.ordered import add_row_numbers
from pixverdict.operators.partitioning import join_skewed
from pixverdict.schemas import JOB, REQUEST_SCHEMAS
from pixverdict.sources.files import Bucket
from pixverdict.sources.model_store import save_weights
from pixverdict.sources.objects import ObjectStore
from pixverdict.sources.scratch import Scratch

JOB_SETTINGS = ["architecture", "epochs", "batch_size", "lr"]


def run_id(*parts: ColumnOrName) -> Column:
    """Derive a deterministic run id from ``parts``, stable across retries."""
    return keys.make_id("run", F.concat_ws("/", *parts), digits=32)


def job_weights_key() -> Column:
    """Return the object key for a job's weights, replacing any tenant or job id that is not path-safe."""
    return keys.weights_key(
        keys.to_safe_file_name("tenant_id"), keys.to_safe_file_name(JOB)
    )


def get_requested_runs(calls: DataFrame) -> DataFrame:
    """Deduplicate ``start_training`` calls to one run per job id. A later call produces a new run id."""
    start_calls = filter_calls_by_route(calls, "start_training").filter(
        F.col(JOB).isNotNull()
    )
    return start_calls.groupBy(JOB).agg(run_id(JOB, F.max("call_id")).alias(RUN_ID))


def check_architectures(jobs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``verdict`` (the first failed check, or ``ok``) and, for valid architectures, ``num_classes``."""
    failed_check = first_matching_case(
        no_config=~F.col("has_config"),
        no_model=~F.col("has_model"),
        name_mismatch=~F.col("config_name").eqNullSafe(F.col("architecture")),
        unsupported=~F.col("supported"),
    )
    num_classes = F.when(failed_check.isNull(), F.col("num_classes"))
    verdicts = catalog.select(
        "architecture",
        failed_check.otherwise("ok").alias("verdict"),
        num_classes.alias("num_classes"),
    )
    return jobs.join(verdicts, "architecture", "left").fillna("no_config", "verdict")


def has_valid_settings() -> Column:
    return (F.col("batch_size") >= 1) & is_finite("lr") & (F.col("lr") >= 0)


def explode_request_keys(requests: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode ``real_keys`` followed by ``fake_keys``, with a zero-based ``position``. Keep duplicates and nulls."""
    label = first_matching_case(real=F.col("position") < F.col("n_real")).otherwise(
        "fake"
    )
    return (
        requests.withColumn("n_real", F.array_size("real_keys"))
        .select(
            *passthrough_cols,
            "n_real",
            F.posexplode(F.concat("real_keys", "fake_keys")).alias(
                "position", "object_key"
            ),
        )
        .select(
            *passthrough_cols,
            F.col("position").cast("bigint"),
            "object_key",
            label.alias("label"),
        )
        .withColumn("class_index", class_index("label"))
    )


def build_request_keys(images: DataFrame) -> DataFrame:
    """Assign each job's object keys a zero-based ``position``: sorted real keys first, then sorted fake keys."""
    labelled_keys = images.select(
        JOB, "label", class_index("label").alias("class_index"), "object_key"
    )
    numbered_keys = add_row_numbers(
        labelled_keys, [JOB], ["class_index", "object_key"], "number"
    )
    return numbered_keys.select(
        JOB, (F.col("number") - 1).alias("position"), "label", "object_key"
    )


def describe_keys(request_keys: DataFrame) -> DataFrame:
    """Return each job's key count per label, and its first and last key across both labels."""
    return request_keys.groupBy(JOB).agg(
        *(F.count_if(F.col("label") == label).alias(f"n_{label}") for label in LABELS),
        F.min_by("object_key", "position").alias("first_key"),
        F.max_by("object_key", "position").alias("last_key"),
    )


def with_model_inputs(objects: DataFrame, trainer: Trainer) -> DataFrame:
    """Replace ``content`` with the trainer's ``input`` (null for an invalid image) and the decoder's ``error``."""
    return (
        decode_content(objects)
        .withColumn("input", to_model_input("image", trainer))
        .drop("image", "format")
    )


def get_complete_requests(parsed_messages: DataFrame) -> DataFrame:
    """Return the train messages with no missing fields, each with its own run id and ``weights_key``."""
    weights_key = F.format_string(f"requests/%d/{keys.WEIGHTS_FILE}", "msg_id").alias(
        "weights_key"
    )
    complete_requests = parsed_messages.filter(first_missing_field("train").isNull())
    return complete_requests.select(
        "msg_id",
        run_id("msg_id").alias(RUN_ID),
        weights_key,
        *REQUEST_SCHEMAS["train"].fields,
    )


def reject_incomplete_requests(parsed_messages: DataFrame) -> DataFrame:
    """Return a ``bad_request`` outcome for each train message that has a job id but lacks another field."""
    missing_field = first_missing_field("train")
    return parsed_messages.filter(
        F.col(JOB).isNotNull() & missing_field.isNotNull()
    ).select(
        "msg_id",
        JOB,
        F.lit("bad_request").alias("outcome"),
        *(F.array_size(f"{label}_keys").alias(f"n_{label}") for label in LABELS),
        F.concat(F.lit("the request lacks "), missing_field).alias("error_msg"),
    )


def filter_trainable_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep the requests with a valid architecture and settings, so that only their images need decoding."""
    return check_architectures(requests, catalog).filter(
        (F.col("verdict") == "ok") & has_valid_settings()
    )


def count_classes(labelled_keys: DataFrame) -> DataFrame:
    """Count each run's keys by label, as ``n_real`` and ``n_fake``."""
    return labelled_keys.groupBy(RUN_ID).agg(
        *(F.count_if(F.col("label") == label).alias(f"n_{label}") for label in LABELS)
    )


def load_request_samples(
    requests: DataFrame, object_store: ObjectStore, trainer: Trainer
) -> DataFrame:
    """Load one sample per key listed in the requests. Each distinct image is fetched and decoded only once."""
    request_keys = explode_request_keys(requests, RUN_ID)
    inputs = with_model_inputs(
        object_store.fetch(request_keys.select("object_key").dropna().distinct()),
        trainer,
    )
    # Force a sort-merge join: Spark would estimate the inputs' size from the key lists and broadcast them.
    samples = join_skewed(request_keys, inputs.hint("merge"), "object_key", "left")
    return samples.select(
        RUN_ID,
        F.col("position").alias("sample_id"),
        F.col("class_index").alias("label"),
        "input",
    )


def with_list_lengths(requests: DataFrame) -> DataFrame:
    """Replace the two key lists with their lengths, ``n_real`` and ``n_fake``."""
    lengths = {
        f"n_{label}": F.array_size(f"{label}_keys").cast("bigint") for label in LABELS
    }
    return requests.withColumns(lengths).drop("real_keys", "fake_keys")


def validate_runs(
    requests: DataFrame, samples: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Set ``outcome`` on requests that cannot be trained. ``requests`` must have ``n_real`` and ``n_fake``."""
    bad_image_counts = samples.groupBy(RUN_ID).agg(
        F.count_if(F.col("input").isNull()).alias("n_bad")
    )
    outcome = first_matching_case(
        no_images=F.col("n_samples") == 0,
        bad_architecture=F.col("verdict") != "ok",
        bad_settings=~has_valid_settings(),
        bad_image=F.col("n_bad") > 0,
    )
    error_msg = (
        F.when(
            outcome == "bad_architecture",
            F.format_string("architecture '%s': %s", "architecture", "verdict"),
        )
        .when(
            outcome == "bad_settings",
            "batch_size must be at least 1, and lr finite and not negative",
        )
        .when(
            outcome == "bad_image",
            F.format_string("%d of %d images cannot be read", "n_bad", "n_samples"),
        )
    )
    return (
        check_architectures(requests, catalog)
        .join(bad_image_counts, RUN_ID, "left")
        .fillna(0, ["n_real", "n_fake"])
        .withColumn("n_samples", F.col("n_real") + F.col("n_fake"))
        .withColumns(
            {
                "outcome": outcome,
                "error_msg": error_msg,
                "num_classes": F.greatest("num_classes", F.lit(2)),
            }
        )
        .drop("verdict", "n_bad")
    )


def train_validated_runs(
    validated_runs: DataFrame,
    samples: DataFrame,
    fitter: DistributedFitter,
    bucket: Bucket,
    scratch: Scratch,
    progress_dir: str,
) -> Iterator[DataFrame]:
    """Fit the runs that passed validation, save their weights at ``weights_key``, and yield every run's outcome.

    Outcomes come in up to two batches, so the caller can commit the many small runs before the few large ones start.
    """
    trainable_runs = validated_runs.filter(F.col("outcome").isNull())
    is_large = F.col("outcome").isNull() & fitter.is_large()

    def finalize_runs(runs: DataFrame, fit_results: DataFrame) -> DataFrame:
        last_report = F.try_element_at("reports", F.lit(-1))
        fit_outcome = first_matching_case(
            trainer_error=F.col("error").isNotNull()
        ).otherwise("trained")
        weights_url = F.concat(F.lit(f"{keys.MODEL_BUCKET}/"), "weights_key")
        finished_runs = scratch.keep(runs.join(fit_results, RUN_ID, "left"))
        save_weights(finished_runs, bucket)
        return finished_runs.withColumns(
            {
                "outcome": F.coalesce("outcome", fit_outcome),
                "error_msg": F.coalesce("error_msg", "error"),
                "loss": last_report["loss"],
                "accuracy": last_report["accuracy"],
                "result_url": F.when(last_report.isNotNull(), weights_url),
            }
        ).drop("weights", "weights_key", "error")

    yield finalize_runs(
        validated_runs.filter(~is_large), fitter.fit_small(trainable_runs, samples)
    )
    fit_results = fitter.fit_large(trainable_runs, samples, scratch, progress_dir)
    if fit_results is not None:
        yield finalize_runs(validated_runs.filter(is_large), fit_results)


def status_after_training() -> Column:
    """Map a run's outcome to its job's new status, or to null (no change) if the run had no images."""
    return first_matching_case(
        COMPLETED=F.col("outcome") == "trained", FAILED=F.col("outcome") != "no_images"
    )


def build_finished_job_updates(run_outcomes: DataFrame) -> DataFrame:
    """Build the job table updates for finished runs."""
    return run_outcomes.filter(status_after_training().isNotNull()).select(
        JOB,
        status_after_training().alias("status"),
        F.when(F.col("outcome") == "trained", job_metrics()).alias("metrics"),
        "error_msg",
        "result_url",
        F.current_timestamp().alias("updated_at"),
    )


def build_started_job_updates(runs: DataFrame) -> DataFrame:
    """Build the job table updates for runs that are starting."""
    return runs.select(
        JOB,
        RUN_ID,
        F.lit("TRAINING").alias("status"),
        F.current_timestamp().alias("updated_at"),
    )
