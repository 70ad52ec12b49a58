"""Monthly totals as they stood at the end of every day.

Later messages change the totals of months long past, so a figure quoted last
week may not be found in today's totals. Each batch of the stream writes what it
adds to a month's totals, under the day on which the messages were sent. The
totals of a day are the sum of all that was added up to its end. As sums don't
depend on their order, neither does the history, and old batches can be folded
to one row per day and month while readers go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from mentionflow.functions import clock, text
from mentionflow.functions.sentiment import Lexicon, with_sentiment
from mentionflow.operators import aggregates as agg
from mentionflow.operators import messages as msg
from mentionflow.plans import inputs
from mentionflow.session import job_dir
from mentionflow.sources import segments
from mentionflow.sources.segments import SegmentWriter
from mentionflow.streaming.runtime import guard_sink, message_stream, run

KEYS = ["as_of", "candidate_key", "month_key"]
SUMS = ["total_entries", "total_comments", "total_sentiment"]
ADDED = StructType([
    StructField("as_of", DateType()),
    StructField("candidate_key", StringType()),
    StructField("month_key", StringType()),
    StructField("total_entries", LongType()),
    StructField("total_comments", LongType()),
    StructField("total_sentiment", DoubleType()),
])
# Batches after which the table is folded.
FOLD_AFTER = 60


def sent_mentions(messages: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Scored mention messages with the day on which they were sent."""
    decoded = msg.decode_mentions(msg.mention_messages(messages), ["title", "num_comments", "month_key"], ["append_time"])
    scored = with_sentiment(decoded, text.combined_text("title"), lexicon)
    return scored.select(
        clock.to_day("append_time").alias("as_of"), msg.topic_candidate().alias("candidate_key"), "month_key", "num_comments", "sentiment"
    )


def start_history(mentions: DataFrame, added_dir: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Add a stream of ``sent_mentions`` to the history in ``added_dir``, once or at every interval."""
    guard_sink(mentions.sparkSession, added_dir, checkpoint)
    sums = lambda rows: rows.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS])
    log = SegmentWriter(added_dir, ADDED, merge=sums, fold_after=FOLD_AFTER)
    write_batch = lambda batch, batch_id: log.append(agg.totals(batch, KEYS), batch_id)
    return run(mentions.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint), every)


def read_history(spark: SparkSession, added_dir: str) -> DataFrame:
    """The totals of a candidate's month at the end of each day that changed them.

    On any other day they stood as on the last such day before it.
    """
    daily = segments.read(spark, added_dir, ADDED).groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS])
    so_far = Window.partitionBy("candidate_key", "month_key").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(*KEYS, *[F.sum(c).over(so_far).alias(c) for c in SUMS])


def totals_history(spark: SparkSession, root: str) -> DataFrame:
    """Running monthly totals per candidate as of the end of every day."""
    base = job_dir(spark, "totals-history")
    lexicon = inputs.lexicon(spark, root)
    start_history(sent_mentions(message_stream(spark, root), lexicon), f"{base}/added", f"{base}/checkpoint")
    return read_history(spark, f"{base}/added")


# Reference SQL (DuckDB dialect).
TOTALS_HISTORY_SQL = inputs.with_ctes(
    inputs.COMMUNITY_NAMES_SQL,
    msg.DECODED_MENTIONS_SQL,
    inputs.title_sentiment_sql("decoded_mentions"),
    """days AS (
  SELECT DISTINCT CAST(append_time AS DATE) AS as_of, candidate_key, month_key FROM decoded_mentions
)""",
    """SELECT d.as_of, d.candidate_key, d.month_key, count(*) AS total_entries,
       CAST(sum(m.num_comments) AS BIGINT) AS total_comments, sum(coalesce(s.sentiment, 0.0)) AS total_sentiment
FROM days d
JOIN decoded_mentions m ON m.candidate_key = d.candidate_key AND m.month_key IS NOT DISTINCT FROM d.month_key
                       AND CAST(m.append_time AS DATE) <= d.as_of
LEFT JOIN title_sentiment s ON s.title = m.title
GROUP BY 1, 2, 3""",
)
