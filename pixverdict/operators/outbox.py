"""Transactional outbox: events committed atomically with a status change and pending publication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixverdict.operators.messages import PREPROCESS_TOPIC, to_messages, inference_topic
from pixverdict.operators.ordered import add_row_numbers

INFERENCE_EVENT = "inference-request"
PREPROCESS_EVENT = "preprocess-request"
RELAY_BATCH_SIZE = 100
# High-water mark that prevents reuse of purged event IDs, which consumers would treat as duplicates.
LAST_ID_WATERMARK = "last_outbox_id"


def destination_topic() -> Column:
    """Return the event's destination topic, or null if its type is unknown."""
    return F.when(F.col("type") == INFERENCE_EVENT, inference_topic("model_id")).when(
        F.col("type") == PREPROCESS_EVENT, PREPROCESS_TOPIC
    )


def build_outbox_events(
    queued_calls: DataFrame, outbox: DataFrame, task_id_col: str, id_watermark: int = 0
) -> DataFrame:
    """Build outbox rows for calls of one event type, with IDs following ``id_watermark`` and all IDs in ``outbox``."""
    last_id = F.greatest(outbox.agg(F.max("outbox_id")).scalar(), F.lit(id_watermark))
    return add_row_numbers(queued_calls, ["type"], ["call_id"], "number").select(
        (last_id + F.col("number")).alias("outbox_id"),
        F.col(task_id_col).alias("task_id"),
        "model_id",
        "type",
        "payload",
        F.col("called_at").alias("created_at"),
    )


def route_events(outbox: DataFrame) -> DataFrame:
    """Convert each event of a known type to a message keyed by outbox ID, with the payload unchanged."""
    routable = outbox.filter(destination_topic().isNotNull())
    return to_messages(
        routable,
        "outbox_id",
        destination_topic(),
        F.col("outbox_id").cast("string"),
        "payload",
    )


def find_unroutable_events(outbox: DataFrame) -> DataFrame:
    """Return events with an unknown type."""
    return outbox.filter(destination_topic().isNull())


def find_unpublished_events(outbox: DataFrame, messages: DataFrame) -> DataFrame:
    """Return routable events whose ID does not match any message key."""
    key_matches = F.col("outbox_id").cast("string") == F.col("msg_key")
    return outbox.filter(destination_topic().isNotNull()).join(
        messages.select("msg_key").distinct(), key_matches, "left_anti"
    )


def get_oldest_events(outbox: DataFrame, limit: int = RELAY_BATCH_SIZE) -> DataFrame:
    """Return the ``limit`` oldest events with their ``position`` and ``topic``. Null timestamps sort last."""
    event = F.struct(
        F.col("created_at").isNull().alias("untimed"),
        "created_at",
        "outbox_id",
        "type",
        "model_id",
    )
    oldest_events = outbox.orderBy(F.asc_nulls_last("created_at"), "outbox_id").limit(
        limit
    )
    return (
        oldest_events.agg(F.sort_array(F.collect_list(event)).alias("events"))
        .select(F.posexplode("events").alias("index", "event"))
        .select("event.*", (F.col("index") + 1).alias("position"))
        .select(
            "outbox_id",
            "position",
            "type",
            destination_topic().alias("topic"),
            "created_at",
        )
    )
