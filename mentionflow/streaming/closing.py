"""Daily figures that are published once and never revised.

Mentions of a day go on arriving for a while, since producers resend posts. So
a day stays open for a fixed time after its end; then its figures are published
and what still arrives for it is set aside. Run the job as often as figures are
due, for example every night. Each run reads all messages sent since the last
one before it publishes, so no unread message can count for a day that it closes,
whatever the order of topics and of posts within them.

The job's folder holds ``counts`` of the open days, the ``published`` figures,
the ``late`` messages and the stream's ``checkpoint``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from mentionflow.functions import clock
from mentionflow.operators import messages as msg
from mentionflow.plans import inputs
from mentionflow.session import job_dir, use_utc
from mentionflow.sources import segments
from mentionflow.sources.segments import SegmentWriter
from mentionflow.streaming.runtime import guard_sink, message_stream, run_available

DELAY_DAYS = 7
# Batches after which a table is folded.
FOLD_AFTER = 60

_DAY = 86_400_000_000  # microseconds
_KEYS = [StructField("candidate_key", StringType()), StructField("date", DateType())]
FIGURES = StructType([*_KEYS, StructField("mentions", LongType()), StructField("total_comments", LongType())])
# ``latest`` is when the last message among those counted was sent.
COUNTS = StructType([*FIGURES.fields, StructField("latest", LongType())])
LATE = StructType([
    StructField("topic", StringType()),
    StructField("partition_id", IntegerType()),
    StructField("message_offset", LongType()),
    StructField("append_time", TimestampType()),
    *_KEYS,
    StructField("num_comments", IntegerType()),
])


def dated_mentions(messages: DataFrame) -> DataFrame:
    """Mention messages with their candidate, the day of their post (null when
    unreadable) and its comments."""
    decoded = msg.decode_mentions(msg.mention_messages(messages), ["timestamp", "num_comments"], ["append_time"])
    day = clock.to_day(clock.parse_time("timestamp")).alias("date")
    return decoded.select(*msg.COORDINATES, "append_time", msg.topic_candidate().alias("candidate_key"), day, "num_comments")


def closed_through(spark: SparkSession, base: str) -> int | None:
    """The last published day, counted from 1970-01-01; None before the first."""
    return max((s.last for s in segments.committed(spark, f"{base}/published")), default=None)


def _open(closed: int | None) -> Column:
    return F.col("date").isNotNull() & (F.lit(closed is None) | (F.unix_date("date") > F.lit(closed)))


def _open_counts(counts: DataFrame, closed: int | None) -> DataFrame:
    """Counts added up per candidate and open day. Those of closed days are
    dropped; one row without a day keeps when their last message was sent."""
    kept = counts.select(*[F.when(_open(closed), F.col(c)).alias(c) for c in FIGURES.names], "latest")
    return kept.groupBy("candidate_key", "date").agg(
        F.sum("mentions").alias("mentions"), F.sum("total_comments").alias("total_comments"), F.max("latest").alias("latest")
    )


def count_new(mentions: DataFrame, base: str, delay_days: int = DELAY_DAYS) -> None:
    """Count all ``dated_mentions`` of a stream that haven't been read yet.

    Messages sent once their day was closed go to the late ones.
    """
    spark = mentions.sparkSession
    guard_sink(spark, f"{base}/counts", f"{base}/checkpoint")
    counts = SegmentWriter(
        f"{base}/counts", COUNTS, merge=lambda rows: _open_counts(rows, closed_through(spark, base)), fold_after=FOLD_AFTER
    )
    late = SegmentWriter(f"{base}/late", LATE, fold_after=FOLD_AFTER)
    sent = F.unix_micros("append_time")
    closing = (F.unix_date("date").cast("bigint") + 1 + delay_days) * _DAY

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        in_time = _open(closed_through(batch.sparkSession, base)) & (sent < closing)
        batch = batch.withColumn("in_time", F.coalesce(in_time, F.lit(False))).persist()
        counted = batch.groupBy("candidate_key", "date").agg(
            F.count_if("in_time").alias("mentions"),
            F.sum(F.when(F.col("in_time"), F.col("num_comments"))).cast("bigint").alias("total_comments"),
            F.max(sent).alias("latest"),
        )
        late.append(batch.where("not in_time and date is not null"), batch_id)
        counts.append(counted, batch_id)
        batch.unpersist()

    run_available(mentions.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{base}/checkpoint"))


def publish_closed(spark: SparkSession, base: str, delay_days: int = DELAY_DAYS) -> None:
    """Publish every day that has closed by the time of the latest message read.

    All days that close together are one segment, named for the last of them,
    so a run that is repeated after a failure finds them published.
    """
    counts, closed = segments.read(spark, f"{base}/counts", COUNTS), closed_through(spark, base)
    latest = counts.agg(F.max("latest")).first()[0]
    last = -1 if latest is None else latest // _DAY - 1 - delay_days
    if last <= (-1 if closed is None else closed):
        return
    due = _open_counts(counts, closed).where((F.unix_date("date") <= last) & (F.col("mentions") > 0))
    SegmentWriter(f"{base}/published", FIGURES, fold_after=FOLD_AFTER).append(due.coalesce(1), last)
    SegmentWriter(f"{base}/counts", COUNTS, merge=lambda rows: _open_counts(rows, last)).fold(spark)


def published_figures(spark: SparkSession, base: str) -> DataFrame:
    """Mentions and comments per candidate and closed day."""
    return segments.read(spark, f"{base}/published", FIGURES)


def late_mentions(spark: SparkSession, base: str) -> DataFrame:
    """The messages that came after their day had closed."""
    return segments.read(spark, f"{base}/late", LATE)


def daily_closing_figures(spark: SparkSession, root: str) -> DataFrame:
    """Final mentions and comments per candidate and day, a week after its end."""
    use_utc(spark)
    base = job_dir(spark, "daily-closing")
    count_new(dated_mentions(message_stream(spark, root)), base)
    publish_closed(spark, base)
    return published_figures(spark, base)


# Reference SQL (DuckDB dialect).
DAILY_CLOSING_FIGURES_SQL = inputs.with_ctes(
    inputs.COMMUNITY_NAMES_SQL,
    msg.DECODED_MENTIONS_SQL,
    """dated AS (
  SELECT candidate_key, CAST(event_time AS DATE) AS date, num_comments, epoch_us(append_time) AS sent,
         epoch_us(CAST(CAST(event_time AS DATE) + 8 AS TIMESTAMP)) AS closing, max(epoch_us(append_time)) OVER () AS latest
  FROM parsed_mentions
)""",
    """SELECT candidate_key, date, count(*) AS mentions, CAST(sum(num_comments) AS BIGINT) AS total_comments
FROM dated WHERE date IS NOT NULL AND sent < closing AND closing <= latest GROUP BY 1, 2""",
)
