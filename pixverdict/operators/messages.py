"""Build and validate messages on the request and result topics, and match requests to their responses."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixverdict.functions.columns import ColumnOrName, col, first_matching_case
from pixverdict.functions.keys import base_name
from pixverdict.functions.payloads import decode_payload, encode_payload
from pixverdict.functions.times import to_micros, micros_between, period_start
from pixverdict.operators import ordered
from pixverdict.operators.partitioning import compute_once, join_skewed
from pixverdict.schemas import REQUEST_SCHEMAS, RESULT_SCHEMA, TABLE_SCHEMAS

# The service's topics. Each served model has its own request topic.
INFERENCE_TOPIC_PREFIX = "input-topic-"
PREPROCESS_TOPIC = "preprocess-topic"
TRAIN_TOPIC = "train-topic"
RESULT_TOPIC = "inference-result-topic"

MESSAGE_KEY = ["msg_id", "topic"]
# Consumers deduplicate by id, so each request producer uses a separate id range: relayed events keep their outbox
# id, directly published requests have this bit set, and retries have negative ids.
DIRECT_REQUEST_BIT = 1 << 62
IMAGE_KEY = ["task_id", "filename"]
RESPONSE_TIMEOUT = timedelta(minutes=10)


def inference_topic(model: ColumnOrName) -> Column:
    return F.concat(F.lit(INFERENCE_TOPIC_PREFIX), model)


def model_from_topic(topic: ColumnOrName = "topic") -> Column:
    """Extract the model name from an inference request topic."""
    return F.substr(topic, F.lit(len(INFERENCE_TOPIC_PREFIX) + 1))


def is_request_kind(kind: str) -> Column:
    """Check whether a message's topic carries requests of ``kind``: ``inference``, ``preprocess`` or ``train``."""
    if kind == "inference":
        return F.col("topic").startswith(INFERENCE_TOPIC_PREFIX)
    return (
        F.col("topic") == {"preprocess": PREPROCESS_TOPIC, "train": TRAIN_TOPIC}[kind]
    )


def to_messages(
    df: DataFrame,
    msg_id: ColumnOrName,
    topic: Column,
    key: ColumnOrName | None,
    value: ColumnOrName,
) -> DataFrame:
    """Convert rows to the ``topic_messages`` schema, with ``published_at`` set to the current timestamp."""
    return df.select(
        col(msg_id).alias("msg_id"),
        topic.alias("topic"),
        (F.lit(None).cast("string") if key is None else col(key)).alias("msg_key"),
        col(value).alias("msg_value"),
        F.current_timestamp().alias("published_at"),
    )


def parse_requests(messages: DataFrame, kind: str) -> DataFrame:
    """Filter messages to one request kind and add its payload fields as columns. Missing fields are null."""
    parsed = compute_once(
        messages.filter(is_request_kind(kind)),
        body=decode_payload("msg_value", REQUEST_SCHEMAS[kind].fields),
    )
    return parsed.select(*messages.columns, "body.*")


def first_missing_field(kind: str, prefix: str = "") -> Column:
    """Return the name of a parsed request's first missing required field, or null if none is missing."""
    return first_matching_case(
        **{
            name: F.col(prefix + name).isNull()
            for name in REQUEST_SCHEMAS[kind].required
        }
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add ``kind``, ``verdict``, ``missing_field`` and ``entity_id``, plus a payload struct per request kind."""
    bodies = {
        kind: F.when(
            is_request_kind(kind),
            decode_payload("msg_value", REQUEST_SCHEMAS[kind].fields),
        )
        for kind in REQUEST_SCHEMAS
    }
    is_parsed = {kind: F.col(kind).isNotNull() for kind in REQUEST_SCHEMAS}
    kind = first_matching_case(
        **{kind: is_request_kind(kind) for kind in REQUEST_SCHEMAS}
    )
    missing_field = F.coalesce(
        *(
            F.when(is_parsed[kind], first_missing_field(kind, f"{kind}."))
            for kind in REQUEST_SCHEMAS
        )
    )
    verdict = first_matching_case(
        unknown_topic=kind.isNull(),
        malformed=~reduce(Column.__or__, is_parsed.values()),
        incomplete=missing_field.isNotNull(),
    )
    return compute_once(messages, **bodies).withColumns(
        {
            "kind": kind.otherwise("other"),
            "verdict": verdict.otherwise("ok"),
            "missing_field": missing_field,
            "entity_id": F.coalesce(
                *(f"{kind}.{schema.key}" for kind, schema in REQUEST_SCHEMAS.items())
            ),
        }
    )


def build_upload_messages(uploads: DataFrame) -> DataFrame:
    """Build one request per upload call, bypassing the outbox. Ids do not collide with outbox event ids."""
    msg_id = F.col("call_id").bitwiseXOR(DIRECT_REQUEST_BIT)
    return to_messages(uploads, msg_id, inference_topic("model_id"), None, "payload")


def build_result_messages(results: DataFrame) -> DataFrame:
    """Build one message per result, keyed by ``task_id`` so that the broker preserves ordering within a task."""
    return to_messages(
        results,
        "seq",
        F.lit(RESULT_TOPIC),
        "task_id",
        encode_payload(*RESULT_SCHEMA.fields),
    )


def decode_results(messages: DataFrame, *extra_columns: ColumnOrName) -> DataFrame:
    """Decode result messages to the ``inference_results`` schema. ``error_stage`` is not serialised, so it is null."""
    decoded = compute_once(
        messages.filter(F.col("topic") == RESULT_TOPIC),
        body=F.from_json("msg_value", RESULT_SCHEMA.ddl),
    )
    metadata = {
        "seq": F.col("msg_id"),
        "received_at": F.col("published_at"),
        "error_stage": F.lit(None).cast("string"),
    }
    return (
        decoded.select("*", "body.*")
        .withColumns(metadata)
        .select(*TABLE_SCHEMAS["inference_results"].fields, *extra_columns)
    )


def get_image_requests(messages: DataFrame) -> DataFrame:
    """Return the deduplicated inference requests that have both a ``task_id`` and an ``input_key``."""
    requests = parse_requests(messages, "inference").dropna(
        subset=["task_id", "input_key"]
    )
    deduplicated = requests.select(
        "msg_id", "topic", "published_at", "task_id", "input_key", "num_image"
    ).distinct()
    return deduplicated.withColumn("filename", base_name("input_key"))


def match_first_responses(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Add ``answer`` to each request: the first result for its image received at or after ``published_at``.

    This is a forward as-of join. Requests and results are unioned into one timeline per image, so the cost stays
    linear even when an image has many requests and results.
    """
    request_events = requests.select(
        *IMAGE_KEY,
        F.col("published_at").alias("at"),
        F.lit(False).alias("is_result"),
        F.col("msg_id").alias("id"),
        F.struct(*(name for name in requests.columns if name not in IMAGE_KEY)).alias(
            "request"
        ),
    )
    result_events = join_skewed(
        results, requests.select(*IMAGE_KEY).distinct(), IMAGE_KEY, "left_semi"
    ).select(
        *IMAGE_KEY,
        F.col("received_at").alias("at"),
        F.lit(True).alias("is_result"),
        F.col("seq").alias("id"),
        F.struct("received_at", "seq", "status").alias("result"),
    )
    timeline = request_events.unionByName(result_events, allowMissingColumns=True)
    matched = ordered.running(
        timeline,
        IMAGE_KEY,
        ["at", "is_result", "id"],
        answer=ordered.least("result", "after"),
    )
    return matched.filter(~F.col("is_result")).select(*IMAGE_KEY, "request.*", "answer")


def match_responses_within_timeout(
    requests: DataFrame, results: DataFrame
) -> DataFrame:
    """Return each request's first result and latency, or flag it ``timed_out`` if none arrived within the timeout."""
    latency = micros_between("published_at", "answer.received_at")
    within_timeout = F.coalesce(latency <= to_micros(RESPONSE_TIMEOUT), F.lit(False))
    return match_first_responses(
        requests.select("msg_id", "published_at", *IMAGE_KEY), results
    ).select(
        "msg_id",
        *IMAGE_KEY,
        F.when(within_timeout, F.col("answer.seq")).alias("result_seq"),
        F.when(within_timeout, F.col("answer.status")).alias("status"),
        F.when(within_timeout, latency).alias("latency_us"),
        (~within_timeout).alias("timed_out"),
    )


def filter_affected_by_arrivals(
    requests: DataFrame,
    results: DataFrame,
    new_requests: DataFrame,
    new_results: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the requests whose match within the timeout the new rows may change, and their candidate results."""
    request_events = new_requests.select(*IMAGE_KEY, F.col("published_at").alias("at"))
    arrivals = request_events.union(new_results.select(*IMAGE_KEY, "received_at"))
    earliest = arrivals.agg(F.min("at")).scalar() - RESPONSE_TIMEOUT
    latest = arrivals.agg(F.max("at")).scalar()
    recent_requests = requests.filter(F.col("published_at").between(earliest, latest))
    return (
        join_skewed(
            recent_requests,
            arrivals.select(*IMAGE_KEY).distinct(),
            IMAGE_KEY,
            "left_semi",
        ),
        results.filter(
            F.col("received_at").between(earliest, latest + RESPONSE_TIMEOUT)
        ),
    )


def compute_hourly_backlog(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Count published and answered requests per topic and hour, along with the backlog at the end of each hour."""

    def build_event(time_column: str, published: int, wait_us: Column) -> Column:
        hour = period_start(time_column, timedelta(hours=1)).alias("hour_start")
        return F.struct(
            hour,
            F.lit(published).alias("published"),
            wait_us.cast("bigint").alias("wait_us"),
        )

    latency = micros_between("published_at", "answer.received_at")
    events = F.array(
        build_event("published_at", 1, F.lit(None)),
        build_event("answer.received_at", 0, latency),
    )
    hourly_stats = (
        match_first_responses(
            requests.select("msg_id", "topic", "published_at", *IMAGE_KEY), results
        )
        .select("topic", F.inline(events))
        .filter(F.col("hour_start").isNotNull())
        .groupBy("topic", "hour_start")
        .agg(
            F.sum("published").alias("n_published"),
            F.count("wait_us").alias("n_answered"),
            F.max("wait_us").alias("max_wait_us"),
        )
    )
    # After aggregation each topic has one row per hour, so the window stays small regardless of request volume.
    backlog = F.sum(F.col("n_published") - F.col("n_answered")).over(
        Window.partitionBy("topic").orderBy("hour_start")
    )
    return hourly_stats.select(
        "topic",
        "hour_start",
        "n_published",
        "n_answered",
        backlog.alias("backlog"),
        "max_wait_us",
    )


def unanswered_requests(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row per topic and requested image that has no successful result, with the ``reason``."""
    request_stats = requests.groupBy("topic", "input_key", *IMAGE_KEY).agg(
        F.count("*").alias("n_requests"),
        F.max("published_at").alias("last_published_at"),
        F.max("msg_id").alias("last_msg_id"),
        F.max_by(
            "num_image", F.when(F.col("num_image").isNotNull(), F.col("msg_id"))
        ).alias("num_image"),
    )
    result_counts = results.groupBy(*IMAGE_KEY).agg(
        F.count("*").alias("n_results"),
        F.count_if(F.col("status") == "SUCCESS").alias("n_success"),
    )
    return (
        request_stats.join(result_counts, IMAGE_KEY, "left")
        .fillna(0, ["n_results", "n_success"])
        .filter(F.col("n_success") == 0)
        .withColumn(
            "reason",
            first_matching_case(lost=F.col("n_results") == 0).otherwise("failed"),
        )
    )


def build_retry_messages(unanswered: DataFrame) -> DataFrame:
    """Build a retry message for each unanswered request.

    The id is a negative hash, so it is not dropped as a duplicate and cannot collide with an event relayed later.
    """
    retry_id = -1 - F.shiftrightunsigned(F.xxhash64("last_msg_id"), 1)
    return to_messages(
        unanswered,
        retry_id,
        F.col("topic"),
        None,
        encode_payload(*REQUEST_SCHEMAS["inference"].fields),
    )
