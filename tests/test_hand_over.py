"""Tests that downstream jobs can consume upstream output, even when they use a separate directory."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from pixverdict.cli import main
from pixverdict.plans import objects, scoring, training
from pixverdict.sources.files import Folder
from pixverdict.sources.topics import stream_published
from pixverdict.streaming import messaging, workers
from pixverdict.streaming.runner import Feed
from tests.builders import message, tinted_image, write_tables, build_zip

JOB = "training_job_id"
TRAINED = [("trained", 4, 4)]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> tuple[str, str]:
    """Return the input and output directories of a successful preparation run on four real and four fake images."""
    root = tmp_path_factory.mktemp("hand-over")
    labels = {f"{n}.png": ("real", "fake")[n % 2] for n in range(8)}
    archive = build_zip(
        ("labels.json", labels),
        *((name, tinted_image(label, 1)) for name, label in labels.items()),
    )
    payload = dict(
        training_job_id="j",
        zip_path="z",
        architecture="net",
        epochs=1,
        batch_size=4,
        lr=0.01,
    )
    input_dir = write_tables(
        root / "in",
        training_jobs=[{JOB: "j"}],
        topic_messages=[message("preprocess-topic", 1, **payload)],
        api_calls=[{"route": "start_training", JOB: "j"}],
        zip_archives=[dict(object_key="z", content=archive)],
        model_catalog=[dict(architecture="net")],
    )
    workers.prepare_request_stream(spark, input_dir, str(root / "preparer"))
    return input_dir, str(root / "preparer")


@pytest.mark.parametrize("other_images", ["table", "folder"])
def test_training_stream_reads_images_from_upstream_preparation(
    spark, folders, tmp_path, other_images
):
    input_dir, prepared_dir = folders
    stream_config = Feed(source=stream_published(spark, prepared_dir))
    objects_dir = {"folder": str(tmp_path)}.get(other_images)
    trained_df = workers.train_request_stream(
        spark, input_dir, feed=stream_config, objects_dir=objects_dir
    )
    assert trained_df.select("outcome", "n_real", "n_fake").collect() == TRAINED


def test_prepared_images_are_readable_from_preparation_and_downstream_outputs(
    spark, folders, out_dir
):
    trained_df = training.train_prepared_jobs(spark, folders[1], out_dir)
    assert trained_df.select("outcome", "n_real", "n_fake").collect() == TRAINED
    assert [
        objects.list_labeled_images(spark, directory).count()
        for directory in (*folders, out_dir)
    ] == [0, 8, 8]


def count_streamed_messages(spark, input_dir: str, producer_dir: str) -> int:
    stream_config = Feed(source=stream_published(spark, producer_dir))
    return messaging.validate_messages_stream(
        spark, input_dir, feed=stream_config
    ).count()


def test_consumer_does_not_read_uncommitted_messages(
    spark, tmp_path, out_dir, monkeypatch
):
    def simulate_outage(*args):
        raise ConnectionError("made-up outage")

    input_dir = write_tables(tmp_path / "in", outbox_events=[{}])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up outage"
    ):
        patch.setattr(Folder, "create", simulate_outage)
        messaging.relay_outbox_stream(spark, input_dir, out_dir)
    assert count_streamed_messages(spark, input_dir, out_dir) == 0
    messaging.relay_outbox_stream(spark, input_dir, out_dir)
    assert count_streamed_messages(spark, input_dir, out_dir) == 1


def test_id_collision_across_producers_does_not_drop_requests(spark, tmp_path, out_dir):
    upload = dict(call_id=7, route="upload_complete", task_id="t", object_key="a")
    tables = dict(
        scoring_tasks=[dict(task_id="t")],
        api_calls=[upload],
        outbox_events=[dict(outbox_id=7)],
    )
    input_dir = write_tables(tmp_path / "in", **tables)
    scoring.score_uploads_to_manifests(spark, input_dir, out_dir)
    messaging.relay_outbox_stream(spark, input_dir, out_dir)
    assert count_streamed_messages(spark, input_dir, out_dir) == 2


def test_published_messages_are_forwarded_to_kafka_once(spark, folders, monkeypatch):
    sent = []
    options = {}
    original_option = DataStreamWriter.option

    def mock_format(writer, sink):
        return writer.foreachBatch(
            lambda batch_df, _: sent.extend(
                (sink, row.topic) for row in batch_df.collect()
            )
        )

    monkeypatch.setattr(DataStreamWriter, "format", mock_format)
    monkeypatch.setattr(
        DataStreamWriter,
        "option",
        lambda writer, *pair: options.update([pair]) or original_option(writer, *pair),
    )
    for _ in range(2):
        main(["forward-to-kafka", folders[1], "broker.invalid:9092"])
    assert sent == [("kafka", "train-topic")] and options == {
        "kafka.bootstrap.servers": "broker.invalid:9092"
    }
