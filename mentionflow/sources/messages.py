"""The message log as a source and a sink.

Offline, the log is a Parquet table of ``topic, partition_id,
message_offset, key, value, append_time``; landing folders of such files are
read as a stream. With a Kafka connector on the classpath, the same columns
come from ``kafka_stream``; messages go out through ``write_kafka``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow import schemas
from mentionflow.functions import codec


def stream_messages(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Message files under ``path`` as a stream, existing files first.

    Offsets play no part in a file stream, so gaps left by retention or a
    reset never stop it; ``ignoreMissingFiles`` lets it continue when a
    listed file is removed before it is read.
    """
    reader = spark.readStream.schema(schemas.MESSAGES).option("ignoreMissingFiles", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(path)


def kafka_stream(spark: SparkSession, servers: str, topic_pattern: str, starting: str = "earliest", per_trigger: str | None = None) -> DataFrame:
    """Messages of every topic matching ``topic_pattern`` from a Kafka cluster.

    Starts from the earliest offset by default and continues when offsets
    have expired or were reset. ``per_trigger`` bounds the messages of a batch.
    Needs the Spark Kafka connector.
    """
    limit = {"maxOffsetsPerTrigger": per_trigger} if per_trigger else {}
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribePattern", topic_pattern)
        .option("startingOffsets", starting)
        .option("failOnDataLoss", "false")
        .options(**limit)
        .load()
    )
    return raw.select(
        "topic",
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("message_offset"),
        "key",
        "value",
        F.col("timestamp").alias("append_time"),
    )


def kafka_replay(spark: SparkSession, servers: str, topic: str, start_offsets: dict[int, int] | None = None) -> DataFrame:
    """One topic re-read in batch from its start, or from saved partition
    offsets (partitions without one start at the earliest). Needs the
    Spark Kafka connector."""
    import json

    starting = "earliest"
    if start_offsets:
        starting = json.dumps({topic: {str(p): int(o) for p, o in start_offsets.items()}})
    raw = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("endingOffsets", "latest")
        .option("failOnDataLoss", "false")
        .load()
    )
    return raw.select(
        "topic",
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("message_offset"),
        "key",
        "value",
        F.col("timestamp").alias("append_time"),
    )


def write_messages(messages: DataFrame, path: str) -> str:
    """Append ``topic, key, value`` rows to a message table at ``path``."""
    messages.select("topic", "key", "value").write.mode("append").option(
        "compression", schemas.PARQUET_CODEC
    ).parquet(path)
    return path


def write_kafka(messages: DataFrame, servers: str) -> None:
    """Publish ``topic, key, value`` rows to Kafka (needs the connector)."""
    messages.select("topic", "key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers).save()


def read_sent(spark: SparkSession, path: str) -> DataFrame:
    """Messages written by ``write_messages``."""
    return spark.read.schema("topic STRING, key BINARY, value BINARY").parquet(path)


def decode_sent_records(sent: DataFrame) -> DataFrame:
    """Written mention messages with their record decoded (created_utc as sent)."""
    decoded = sent.withColumn(codec.RECORD, codec.decode_struct("value", schemas.MENTION_RECORD))
    return decoded.select("topic", "key", *[F.col(f"{codec.RECORD}.{f.name}").alias(f.name) for f in schemas.MENTION_RECORD.fields])
