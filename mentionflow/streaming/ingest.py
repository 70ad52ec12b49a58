"""The ingest run continuously over listing files as they land.

Existing files are read first, then new ones. The plan is stateless (a
stream-static join with the communities table, then the keyword fan-out),
so no row is dropped for arriving late or out of time order; the file
sink's log and the checkpoint make a restart neither repeat nor lose rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mentionflow import schemas
from mentionflow.operators import communities as comm
from mentionflow.operators import mentions
from mentionflow.plans import inputs
from mentionflow.plans.ingest import RECORD_AND_COMMUNITY
from mentionflow.plans.listings import POST_COLUMNS
from mentionflow.session import job_dir
from mentionflow.sources import messages as sink
from mentionflow.streaming.runtime import guard_sink, landing_stream, run, run_available


def start_ingest(
    spark: SparkSession, posts: DataFrame, communities: DataFrame, candidates: list[str], out: str, checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Publish mention messages of a stream of listing rows to the table ``out``;
    of those present now, or on and on at the interval ``every``."""
    guard_sink(spark, out, checkpoint)
    records = mentions.mention_records(comm.track(posts, communities), candidates)
    wire = mentions.message_rows(mentions.to_messages(records), RECORD_AND_COMMUNITY)
    writer = wire.writeStream.format("parquet").option("compression", schemas.PARQUET_CODEC).outputMode("append").option("path", out).option(
        "checkpointLocation", checkpoint
    )
    return run(writer, every)


def stream_ingest_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Mention messages published from listing files as they land, read back."""
    base = job_dir(spark, "stream-ingest")
    posts = landing_stream(spark, root, "posts")
    start_ingest(
        spark, posts, inputs.table(spark, root, "communities"), inputs.candidates(spark, root),
        f"{base}/messages", f"{base}/checkpoint",
    )
    return sink.decode_sent_records(sink.read_sent(spark, f"{base}/messages"))


def submission_stream(spark: SparkSession, root: str) -> DataFrame:
    """Listing rows of tracked communities read as files land, kept in a table."""
    base = job_dir(spark, "submission-stream")
    posts = landing_stream(spark, root, "posts")
    tracked = comm.track(posts, inputs.table(spark, root, "communities")).select(*POST_COLUMNS)
    writer = tracked.writeStream.format("parquet").option("compression", schemas.PARQUET_CODEC).outputMode("append").option("path", f"{base}/posts").option(
        "checkpointLocation", f"{base}/checkpoint"
    )
    run_available(writer)
    return spark.read.schema(tracked.schema).parquet(f"{base}/posts")
