"""Starting, bounding and guarding streaming queries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mentionflow import schemas
from mentionflow.sources.files import has_entries, locate


class SinkCheckpointMismatch(RuntimeError):
    """A sink already holds output that the given checkpoint did not write."""


def _read_mark(spark: SparkSession, path: str) -> str | None:
    p, fs = locate(spark, path)
    return spark.read.text(path).first()[0] if fs.exists(p) else None


def _write_mark(spark: SparkSession, path: str, mark: str) -> None:
    p, fs = locate(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(mark.encode()))
    out.close()


def guard_sink(spark: SparkSession, sink: str, checkpoint: str) -> None:
    """Tie ``sink`` to ``checkpoint`` on the first start, and refuse any other
    pairing later on.

    A sink skips batch ids that it already holds, so with a foreign checkpoint
    new rows would be lost without an error; so would the rows of a batch job
    under a stream's log. Both carry the same mark, written before the query
    starts: a restart is accepted however early the run before it died. The
    checkpoint's mark lies in its folder and is lost with it, and a sink with
    output needs a checkpoint that still knows its batches.
    """
    owner, own = f"{sink.rstrip('/')}.owner", f"{checkpoint.rstrip('/')}/sink.id"
    known, mark = _read_mark(spark, owner), _read_mark(spark, own)
    started, filled = has_entries(spark, f"{checkpoint}/offsets"), has_entries(spark, sink)
    if known is not None and known == mark and (started or not filled):
        return
    if known is not None or filled or started:
        raise SinkCheckpointMismatch(
            f"sink {sink} and checkpoint {checkpoint} don't belong together; "
            "use the checkpoint that wrote the sink, or a new one with a new sink"
        )
    mark = mark or uuid.uuid4().hex
    _write_mark(spark, own, mark)
    _write_mark(spark, owner, mark)


def landing_stream(
    spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Table ``name`` under ``root`` read as a stream of landing files.

    A table stored as a folder is streamed from that folder; a table stored
    as a single file is streamed from ``root`` with a file-name filter.
    ``fmt`` is ``parquet`` (``<name>.parquet``) or ``json`` for JSON-lines
    dumps (``<name>.json``); malformed JSON lines become rows of nulls.
    """
    path = f"{root.rstrip('/')}/{name}.{'json' if fmt == 'json' else 'parquet'}"
    p, fs = locate(spark, path)
    reader = spark.readStream.schema(schemas.TABLES[name]).option("ignoreMissingFiles", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    if fmt == "json":
        reader = reader.format("json").option("mode", "PERMISSIVE")
    else:
        reader = reader.format("parquet")
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.load(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).load(root.rstrip("/"))


KAFKA_SERVERS_CONF = "mentionflow.kafka.bootstrap.servers"
KAFKA_BATCH_CONF = "mentionflow.kafka.max.offsets.per.trigger"


def message_stream(
    spark: SparkSession, root: str, topic_pattern: str = "feed_posts_.*", files_per_trigger: int | None = None
) -> DataFrame:
    """The message log as a stream: from Kafka (topics matching
    ``topic_pattern``, earliest offsets first) when the session names
    bootstrap servers in ``mentionflow.kafka.bootstrap.servers``, otherwise
    from the message files under ``root``. A first run over a long log is cut into
    batches by ``mentionflow.kafka.max.offsets.per.trigger``."""
    servers = spark.conf.get(KAFKA_SERVERS_CONF, None)
    if servers:
        from mentionflow.sources.messages import kafka_stream

        return kafka_stream(spark, servers, topic_pattern, per_trigger=spark.conf.get(KAFKA_BATCH_CONF, None))
    return landing_stream(spark, root, "topic_messages", files_per_trigger)


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Start ``writer`` on the input available now and wait until all of it is
    processed, however long that takes."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run(writer: DataStreamWriter, every: str | None = None) -> StreamingQuery:
    """Process what is there now and return; or, with an interval such as
    ``"1 minute"``, start a query that keeps running on it."""
    return writer.trigger(processingTime=every).start() if every else run_available(writer)
