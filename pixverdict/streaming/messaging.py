"""Streaming jobs that route, deduplicate, validate and match messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixverdict.operators import messages as ops
from pixverdict.operators.outbox import route_events, find_unroutable_events
from pixverdict.schemas import REQUEST_SCHEMAS
from pixverdict.sources.store import Transaction
from pixverdict.sources.topics import PUBLISHED, publish
from pixverdict.sources.workspace import Workspace
from pixverdict.streaming.runner import (
    DRAIN,
    Feed,
    with_optional_watermark,
    ingest_new_rows,
    run_stream,
)

# Number of salt buckets in the first deduplication pass, which spreads hot event keys to avoid skew.
DEDUPE_SALTS = 16


def relay_outbox_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed: Feed = DRAIN
) -> DataFrame:
    """Publish each outbox event to its topic exactly once, and quarantine events of unknown type."""
    workspace = Workspace(spark, data_dir, out_dir)

    def relay_batch(batch: DataFrame, tx: Transaction) -> None:
        events = workspace.unseen(batch, "relayed_events", "outbox_id")
        tx.append("relayed_events", events.select("outbox_id"))
        publish(tx, route_events(events))
        tx.append("quarantine/outbox_events", find_unroutable_events(events))

    run_stream(
        workspace, "relay", feed.open(workspace, "outbox_events"), relay_batch, feed
    )
    relayed = workspace.read(PUBLISHED).filter(
        ops.is_request_kind("inference") | ops.is_request_kind("preprocess")
    )
    return relayed.select("msg_key", "topic", "msg_value").filter(
        F.col("msg_key").isNotNull()
    )


def dedupe_requests_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = DRAIN,
    max_lateness: str | None = None,
) -> DataFrame:
    """Deduplicate messages by topic and event key, and write them to ``unique_messages``.

    Deduplication state is retained indefinitely, or for at least ``max_lateness`` if set.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    event_cols = ["topic", "event_key"]
    deliveries = with_optional_watermark(
        feed.open(workspace, "topic_messages"), "published_at", max_lateness
    ).withColumns(
        {
            "event_key": F.coalesce(
                "msg_key", F.concat(F.lit("#"), F.col("msg_id").cast("string"))
            ),
            "salt": F.spark_partition_id() % DEDUPE_SALTS,
        }
    )

    def deduplicate(df: DataFrame, key_cols: list[str]) -> DataFrame:
        return (
            df.dropDuplicatesWithinWatermark(key_cols)
            if max_lateness
            else df.dropDuplicates(key_cols)
        )

    deduplicated = deduplicate(
        deduplicate(deliveries, [*event_cols, "salt"]).drop("salt"), event_cols
    )
    run_stream(
        workspace,
        "dedupe",
        deduplicated,
        lambda batch, tx: publish(tx, batch, "unique_messages"),
        feed,
    )
    return workspace.read("unique_messages").select(
        *event_cols, "msg_id", "msg_value", "published_at"
    )


def validate_messages_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed: Feed = DRAIN
) -> DataFrame:
    """Parse request topics into one typed table per kind, and quarantine invalid messages with their raw text."""
    workspace = Workspace(spark, data_dir, out_dir)
    is_valid = F.col("verdict") == "ok"

    def validate_batch(batch: DataFrame, tx: Transaction) -> None:
        checked = ingest_new_rows(
            workspace,
            tx,
            "checked_messages",
            batch,
            ops.MESSAGE_KEY,
            ops.validate_messages,
        )
        for kind in REQUEST_SCHEMAS:
            valid_requests = checked.filter(is_valid & (F.col("kind") == kind))
            tx.append(
                f"valid_{kind}_requests",
                valid_requests.select("msg_id", "topic", "published_at", f"{kind}.*"),
            )
        tx.append(
            "quarantine/messages", checked.filter(~is_valid).drop(*REQUEST_SCHEMAS)
        )

    run_stream(
        workspace,
        "validate",
        feed.open(workspace, "topic_messages"),
        validate_batch,
        feed,
    )
    return workspace.read("checked_messages").select(
        "msg_id", "kind", "verdict", "missing_field", "entity_id"
    )


def match_results_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed: Feed = DRAIN
) -> DataFrame:
    """Match each request to its first result within ten minutes, to measure latency and detect timeouts.

    A stream-stream outer join would drop late rows, so both sides are stored in tables, and a late row triggers
    rematching of the requests near it in time.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    requests = feed.open(workspace, "topic_messages").filter(
        ops.is_request_kind("inference")
    )
    results = feed.open(workspace, "inference_results").dropna(subset=ops.IMAGE_KEY)
    results = results.select("seq", *ops.IMAGE_KEY, "status", "received_at")

    def match_batch(batch: DataFrame, tx: Transaction) -> None:
        new_requests = ops.get_image_requests(batch.select(*requests.columns))
        tx.append(
            "awaited_requests",
            workspace.unseen(new_requests, "awaited_requests", "msg_id"),
        )
        tx.append(
            "heard_results",
            batch.filter(F.col("seq").isNotNull()).select(*results.columns),
        )
        request_log = tx.read("awaited_requests")
        result_log = tx.read("heard_results")
        if "request_matches" in tx:
            request_log, result_log = ops.filter_affected_by_arrivals(
                request_log,
                result_log,
                tx.written("awaited_requests"),
                tx.written("heard_results"),
            )
        tx.upsert(
            "request_matches",
            ops.match_responses_within_timeout(request_log, result_log),
            ["msg_id"],
        )

    run_stream(
        workspace,
        "match",
        requests.unionByName(results, allowMissingColumns=True),
        match_batch,
        feed,
    )
    return workspace.read("request_matches")
