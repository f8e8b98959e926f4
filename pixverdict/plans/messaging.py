"""Jobs that process the outbox and the message topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixverdict.functions.scores import fake_probability
from pixverdict.functions.times import event_time
from pixverdict.operators import messages, outbox
from pixverdict.operators.partitioning import repartition_for_light_work
from pixverdict.sources.scratch import checkpoint
from pixverdict.sources.tables import read_table
from pixverdict.sources.topics import publish, read_topic
from pixverdict.sources.workspace import Workspace


def next_outbox_batch(
    spark: SparkSession, data_dir: str, limit: int = outbox.RELAY_BATCH_SIZE
) -> DataFrame:
    """Return the relay's next batch: the oldest outbox events, each with its destination topic."""
    return outbox.get_oldest_events(read_table(spark, data_dir, "outbox_events"), limit)


def pending_outbox(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Purge published and unroutable events from the outbox, and return the remaining events."""
    workspace = Workspace(spark, data_dir, out_dir)
    events = workspace.table("outbox_events")
    with workspace.transaction() as tx:
        tx.replace(
            "outbox_events",
            outbox.find_unpublished_events(events, workspace.messages()),
        )
        tx.append("quarantine/purged_events", outbox.find_unroutable_events(events))
        last_id = F.greatest(
            F.max("outbox_id"), F.lit(tx.marks.get(outbox.LAST_ID_WATERMARK, 0))
        )
        tx.marks[outbox.LAST_ID_WATERMARK] = events.agg(last_id).first()[0]
    return workspace.read("outbox_events")


def publish_result_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each result once, as JSON keyed by task id, and return the topic's decoded messages."""
    workspace = Workspace(spark, data_dir, out_dir)
    results = workspace.unseen(
        workspace.table("inference_results"), "published_results", "seq"
    )
    has_task = F.col("task_id").isNotNull()
    with workspace.transaction() as tx:
        publish(
            tx,
            messages.build_result_messages(
                repartition_for_light_work(results.filter(has_task), "seq")
            ),
        )
        tx.append("quarantine/published_results", results.filter(~has_task))
        tx.append("published_results", results.select("seq"))
    n_fields = F.array_size(F.json_object_keys("msg_value")).alias("n_fields")
    return messages.decode_results(
        read_topic(workspace, messages.RESULT_TOPIC), "topic", "msg_key", n_fields
    ).select(
        "seq",
        "topic",
        "msg_key",
        "n_fields",
        "filename",
        "status",
        "result.label",
        "num_image",
        "error_msg",
        F.array_size("result.logits").alias("n_logits"),
        fake_probability().alias("p_fake"),
        event_time("timestamp").alias("event_time"),
    )


def requeue_unanswered_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retry each image request that has no successful result, and report whether it was lost or failed."""
    workspace = Workspace(spark, data_dir, out_dir)
    topic_messages = workspace.table("topic_messages")
    unanswered = messages.unanswered_requests(
        messages.get_image_requests(topic_messages),
        workspace.table("inference_results"),
    )
    with workspace.transaction() as tx:
        tx.replace("unanswered_requests", unanswered)
        requests_to_retry = workspace.unseen(
            tx.written("unanswered_requests"), "unanswered_requests", "last_msg_id"
        )
        publish(tx, messages.build_retry_messages(requests_to_retry))
    return workspace.read("unanswered_requests").select(
        "topic",
        "task_id",
        "input_key",
        "n_requests",
        "last_published_at",
        "n_results",
        "reason",
    )


def model_backlog_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming, answered and pending requests per request topic and hour."""
    # Checkpoint the requests so that they are parsed only once, since several steps read them.
    requests = checkpoint(
        messages.get_image_requests(read_table(spark, data_dir, "topic_messages"))
    )
    return messages.compute_hourly_backlog(
        requests, read_table(spark, data_dir, "inference_results")
    )
