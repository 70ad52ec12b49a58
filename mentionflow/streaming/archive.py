"""The archive stream: decode, parse time, score the title, tag from the
topic and append to Parquet partitioned by community, candidate and month.

The query is stateless. A 10-minute watermark on the event time is declared
for downstream consumers, but nothing here is keyed by event time, so late
rows and rows without a time are archived like any other. Every batch becomes a
segment of the archive that carries its number, so it lands exactly once, also
across restarts; a checkpoint that does not match an existing sink is refused.
After a number of batches the small files that they left are merged in place
while the stream goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mentionflow import schemas
from mentionflow.functions import clock
from mentionflow.functions.sentiment import Lexicon
from mentionflow.operators import aggregates as agg
from mentionflow.operators import daycounts
from mentionflow.operators import messages as msg
from mentionflow.plans import inputs
from mentionflow.plans.messages import ENRICHED_MENTIONS_SQL
from mentionflow.session import job_dir
from mentionflow.sources.archive import archive_files, archive_writer, read_archive
from mentionflow.sources.segments import SegmentWriter
from mentionflow.streaming.runtime import guard_sink, message_stream, run_available

WATERMARK = "10 minutes"
# Batches after which the files they left are merged.
FOLD_AFTER = 60


def archive_stream(messages: DataFrame, communities: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Scored archive rows of a message stream, with the event-time watermark."""
    enriched = msg.enrich(msg.mention_messages(messages), communities, lexicon)
    return msg.archive_rows(enriched).withWatermark("timestamp", WATERMARK)


def start_archive(
    spark: SparkSession,
    messages: DataFrame,
    communities: DataFrame,
    lexicon: Lexicon,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    trigger_interval: str | None = None,
    fold_after: int | None = FOLD_AFTER,
    counts: str | None = None,
) -> StreamingQuery:
    """Start the archive stream into ``sink``; waits for the input present now
    unless ``available_now`` is false (then runs on ``trigger_interval``).

    With ``counts``, the daily sentiment counts of the archived mentions since
    the reports' start are kept current in that folder as well.
    """
    guard_sink(spark, sink, checkpoint)
    archive, daily = archive_writer(sink, fold_after), None
    if counts:
        guard_sink(spark, counts, checkpoint)
        daily = SegmentWriter(counts, daycounts.COUNTS, merge=daycounts.added, fold_after=fold_after)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if daily is None:
            archive.append(archive_files(batch), batch_id)
            return
        batch.persist()
        archive.append(archive_files(batch), batch_id)
        daily.append(daycounts.day_counts(agg.after_start(batch)), batch_id)
        batch.unpersist()

    rows = archive_stream(messages, communities, lexicon)
    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        return run_available(writer)
    if trigger_interval:
        writer = writer.trigger(processingTime=trigger_interval)
    return writer.start()


def run_archive(spark: SparkSession, root: str, sink: str, checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Archive every mention message under ``root`` now present; return the archive."""
    messages = message_stream(spark, root, files_per_trigger=files_per_trigger)
    start_archive(
        spark, messages, inputs.table(spark, root, "communities"), inputs.lexicon(spark, root), sink, checkpoint
    )
    return read_archive(spark, sink)


def stream_archive(spark: SparkSession, root: str) -> DataFrame:
    """Stream all mention messages into a fresh archive and read it back."""
    base = job_dir(spark, "stream-archive")
    return run_archive(spark, root, f"{base}/archive", f"{base}/checkpoint")


def stream_missing_input(spark: SparkSession, root: str) -> DataFrame:
    """The archive stream over a log whose offsets have gaps; nothing waits on them."""
    return stream_archive(spark, root)


def archive_sink(spark: SparkSession, root: str) -> DataFrame:
    """Scored rows appended batch by batch to the partitioned archive, read back."""
    base = job_dir(spark, "archive-sink")
    return run_archive(spark, root, f"{base}/archive", f"{base}/checkpoint")


def _stream_to_table(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    base = job_dir(spark, job)
    writer = (
        df.writeStream.format("parquet")
        .option("compression", schemas.PARQUET_CODEC)
        .outputMode("append")
        .option("path", f"{base}/out")
        .option("checkpointLocation", f"{base}/checkpoint")
    )
    run_available(writer)
    return spark.read.schema(df.schema).parquet(f"{base}/out")


def stream_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Each mention message decoded, parsed, scored and tagged, with its coordinates."""
    messages = msg.mention_messages(message_stream(spark, root))
    enriched = msg.enrich(messages, inputs.table(spark, root, "communities"), inputs.lexicon(spark, root))
    return _stream_to_table(spark, enriched, "stream-enrich")


def stream_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Event time of every mention message under a 10-minute watermark; none dropped."""
    messages = msg.mention_messages(message_stream(spark, root))
    decoded = msg.decode_mentions(messages, ["timestamp"])
    timed = decoded.select(*msg.COORDINATES, clock.parse_time("timestamp").alias("timestamp"))
    return _stream_to_table(spark, timed.withWatermark("timestamp", WATERMARK), "stream-watermark")


def topic_source(spark: SparkSession, root: str, candidate: str = "quintero") -> DataFrame:
    """Messages of every mention topic of one candidate, from the earliest offset."""
    messages = msg.candidate_topics(message_stream(spark, root, msg.candidate_pattern(candidate)), candidate)
    raw = messages.select(*msg.COORDINATES, "key", "value", "append_time")
    return _stream_to_table(spark, raw, "topic-source")


# Reference SQL (DuckDB dialect) for what the archive stream writes.

STREAM_ENRICH_SQL = ENRICHED_MENTIONS_SQL

ARCHIVE_ROWS_SQL = (
    "SELECT id, title, timestamp, created_utc, author, score, num_comments, selftext, month_key, combined_text, "
    "sentiment, candidate_key, community FROM (" + ENRICHED_MENTIONS_SQL + ")"
)

STREAM_WATERMARK_SQL = inputs.with_ctes(
    inputs.COMMUNITY_NAMES_SQL,
    msg.DECODED_MENTIONS_SQL,
    "SELECT topic, partition_id, message_offset, event_time AS timestamp FROM parsed_mentions",
)

TOPIC_SOURCE_SQL = """SELECT topic, partition_id, message_offset, key, value, append_time
FROM topic_messages WHERE starts_with(topic, 'feed_posts_quintero_')"""
