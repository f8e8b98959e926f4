"""Read and write topics backed by output tables or Kafka. Both use the ``topic_messages`` schema."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixverdict.operators.partitioning import map_rows, rows_per_batch
from pixverdict.schemas import TABLE_SCHEMAS
from pixverdict.sources.cells import BUFFER_BYTES
from pixverdict.sources.files import Bucket
from pixverdict.sources.store import COMMITS, Store, Transaction

PUBLISHED = "published_messages"
_PUBLISHER = "publisher"
# Bit widths of the topic hash and partition, which are packed below the offset in a Kafka message's ID.
_TOPIC_BITS, _PARTITION_BITS = 14, 10


def _topic_folder(topic: Column) -> Column:
    """Return a directory name that is unique on any file system, even if topics differ only in case or spaces."""
    return F.when(topic.rlike(r"\A[a-z0-9-]{1,200}\z"), topic).otherwise(
        F.concat(F.lit("x."), F.sha2(topic, 256))
    )


def publish(tx: Transaction, messages: DataFrame, table: str = PUBLISHED) -> None:
    """Append messages to an output table partitioned by topic."""
    tx.append(
        table,
        messages.withColumn("topic_folder", _topic_folder(F.col("topic"))),
        ["topic_folder"],
        fold=False,
    )


def read_topic(store: Store, topic: str, table: str = PUBLISHED) -> DataFrame:
    """Read one topic's messages, using partition pruning to skip other topics."""
    return (
        store.read(table)
        .where(F.col("topic_folder") == _topic_folder(F.lit(topic)))
        .drop("topic_folder")
    )


def stream_published(
    spark: SparkSession, out_dir: str, commits_per_batch: int = 256
) -> DataFrame:
    """Stream the messages published to ``out_dir``, as input for a downstream streaming job.

    The stream tails the commit log, so a message is only visible once its whole transaction has committed.
    """
    bucket = Bucket.at(spark, out_dir)
    table_schema = TABLE_SCHEMAS["topic_messages"]
    arrow_schema = to_arrow_schema(StructType.fromDDL(table_schema.ddl))

    def list_files(rows: Iterator[tuple]) -> Iterator[tuple]:
        for write_dir in (f"{PUBLISHED}/write={write_id}" for write_id, in rows):
            for topic_dir in (
                f"{write_dir}/{entry.name}"
                for entry in bucket.children(write_dir)
                if "=" in entry.name
            ):
                yield from (
                    (f"{topic_dir}/{file.name}",)
                    for file in bucket.children(topic_dir)
                    if file.name[0] not in "._"
                )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key in (key for batch in batches for key in batch["key"].to_pylist()):
            with pq.ParquetFile(
                bucket.open(key),
                buffer_size=BUFFER_BYTES,
                coerce_int96_timestamp_unit="us",
            ) as file:
                for group_index in range(file.num_row_groups):
                    row_group = file.metadata.row_group(group_index)
                    batch_size = rows_per_batch(
                        row_group.num_rows, row_group.total_byte_size
                    )
                    for record_batch in file.iter_batches(
                        batch_size, [group_index], arrow_schema.names, use_threads=False
                    ):
                        yield record_batch.cast(arrow_schema)

    commits = spark.readStream.option("maxFilesPerTrigger", commits_per_batch).text(
        f"{out_dir}/{COMMITS}/*.json"
    )
    added_writes = F.from_json("value", "added map<string,array<bigint>>")["added"]
    files = map_rows(
        commits.select(F.explode(added_writes[PUBLISHED])), list_files, "key string"
    )
    messages = files.repartition(
        spark.sparkContext.defaultParallelism, "key"
    ).mapInArrow(read_files, table_schema.ddl)
    return messages.withMetadata("msg_id", {_PUBLISHER: bucket.uri})


def get_publisher_dir(stream: DataFrame) -> str | None:
    """Return the publisher's output directory if the stream comes from ``stream_published``, otherwise None."""
    return (
        stream.schema["msg_id"].metadata.get(_PUBLISHER)
        if "msg_id" in stream.columns
        else None
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Within a topic, IDs are unique and increase with the offset."""
    topic_partition = F.shiftleft(
        F.pmod(F.xxhash64("topic"), F.lit(1 << _TOPIC_BITS)), _PARTITION_BITS
    ) + F.col("partition")
    return records.select(
        (F.shiftleft("offset", _TOPIC_BITS + _PARTITION_BITS) + topic_partition).alias(
            "msg_id"
        ),
        "topic",
        F.col("key").cast("string").alias("msg_key"),
        F.try_validate_utf8(F.col("value").cast("string")).alias("msg_value"),
        F.col("timestamp").alias("published_at"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Map messages to the columns expected by Spark's Kafka sink."""
    return messages.select(
        "topic", F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


def stream_kafka(
    spark: SparkSession,
    servers: str,
    topic_pattern: str,
    offsets_per_batch: int = 1_000_000,
) -> DataFrame:
    """Stream matching Kafka topics from the earliest offset. Requires Spark's Kafka connector on the classpath."""
    options = {
        "subscribePattern": topic_pattern,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": offsets_per_batch,
    }
    return from_kafka(
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .load(**options)
    )


def forward_to_kafka(
    spark: SparkSession, out_dir: str, servers: str, every: str | None = None
) -> None:
    """Forward messages published to ``out_dir`` to Kafka, at least once. Requires Spark's Kafka connector.

    Stops once all messages are sent, or keeps polling if ``every`` is set. Later calls resume from the checkpoint.
    """
    writer = (
        to_kafka(stream_published(spark, out_dir))
        .writeStream.format("kafka")
        .trigger(**trigger(every))
    )
    writer = writer.option("kafka.bootstrap.servers", servers)
    writer.start(checkpointLocation=f"{out_dir}/_checkpoints/kafka").awaitTermination()


def trigger(every: str | None) -> dict:
    """Return trigger options: ``processingTime`` if an interval is given, otherwise ``availableNow``."""
    return {"processingTime": every} if every else {"availableNow": True}
