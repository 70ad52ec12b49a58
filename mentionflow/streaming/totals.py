"""Running totals over the mention stream.

Aggregates are kept as streaming state keyed by candidate and month (or
date); the 10-minute watermark is declared on the event time, but the keys
are not event-time columns, so no state is ever evicted and no late row is
dropped. The state grows with months and keywords, not with posts.

Sinks:

* changelog (update mode): each micro-batch appends the rows it changed,
  tagged with the batch id, as a segment of a changelog table. The current
  value of a key is its row from the latest batch; folding the table keeps
  only that one.
* snapshot (complete mode): each micro-batch writes the whole aggregate as a
  new committed version of the table; readers take the newest, and all but
  the last few that a run has written are deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from mentionflow.functions import clock, text
from mentionflow.functions.sentiment import Lexicon, with_sentiment
from mentionflow.operators import aggregates as agg
from mentionflow.operators import messages as msg
from mentionflow.plans import inputs
from mentionflow.session import job_dir
from mentionflow.sources import segments, snapshots
from mentionflow.sources.files import remove
from mentionflow.sources.segments import SegmentWriter
from mentionflow.streaming.runtime import guard_sink, message_stream, run

WATERMARK = "10 minutes"
BATCH = "batch_id"
# Batches after which a changelog is folded.
FOLD_AFTER = 60
# Whole versions of a table that stay for readers that have begun with them.
KEPT_VERSIONS = 5


def scored_stream(messages: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Mention messages decoded, tagged with the topic's candidate and scored."""
    fields = ["title", "timestamp", "num_comments", "month_key"]
    decoded = msg.decode_mentions(msg.mention_messages(messages), fields)
    tagged = decoded.withColumn("candidate_key", msg.topic_candidate())
    timed = tagged.withColumn("timestamp", clock.parse_time("timestamp"))
    scored = with_sentiment(timed, text.combined_text("title"), lexicon)
    return scored.withWatermark("timestamp", WATERMARK)


def latest_changes(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each key's row from the latest batch that changed it, with that batch's id."""
    values = [c for c in changelog.columns if c not in keys]
    latest = changelog.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_mf_last"))
    return latest.select(*keys, *[F.col(f"_mf_last.{v}").alias(v) for v in values])


def changelog_writer(changelog_dir: str, schema: StructType, keys: Sequence[str] | None, fold_after: int | None = FOLD_AFTER) -> SegmentWriter:
    """Appends changed rows of ``schema`` with their batch id; given the
    ``keys``, folding drops the rows that later batches have changed again."""
    merge = (lambda rows: latest_changes(rows, keys)) if keys else None
    return SegmentWriter(changelog_dir, with_batch(schema), merge=merge, fold_after=fold_after)


def with_batch(schema: StructType) -> StructType:
    """``schema`` followed by the batch id."""
    return StructType([*schema.fields, StructField(BATCH, LongType())])


def start_changelog(
    aggregated: DataFrame, changelog_dir: str, checkpoint: str, every: str | None = None,
    keys: Sequence[str] | None = None, fold_after: int | None = FOLD_AFTER,
) -> StreamingQuery:
    """Run ``aggregated`` in update mode, appending changed rows per batch.

    Ends with the input present now, or keeps running at the interval ``every``.
    """
    guard_sink(aggregated.sparkSession, changelog_dir, checkpoint)
    log = changelog_writer(changelog_dir, aggregated.schema, keys, fold_after)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        log.append(batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")), batch_id)

    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    return run(writer, every)


def read_changelog(spark: SparkSession, changelog_dir: str, schema) -> DataFrame:
    """All changed rows that the changelog keeps, with their batch ids."""
    return segments.read(spark, changelog_dir, with_batch(schema))


def final_state(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each key's row from the latest batch that changed it."""
    return latest_changes(changelog, keys).drop(BATCH)


def _run_totals(spark: SparkSession, aggregated: DataFrame, keys: Sequence[str], job: str) -> DataFrame:
    base = job_dir(spark, job)
    start_changelog(aggregated, f"{base}/changelog", f"{base}/checkpoint", keys=keys)
    changelog = read_changelog(spark, f"{base}/changelog", aggregated.schema)
    return final_state(changelog, keys)


def stream_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Running monthly totals per candidate; the state every key ends in."""
    scored = scored_stream(message_stream(spark, root), inputs.lexicon(spark, root))
    return _run_totals(spark, agg.totals(scored, ["candidate_key", "month_key"]), ["candidate_key", "month_key"], "stream-monthly")


def stream_monthly_totals(spark: SparkSession, root: str, candidate: str = "pryce") -> DataFrame:
    """Running monthly totals of one candidate's mention topics."""
    messages = msg.candidate_topics(message_stream(spark, root, msg.candidate_pattern(candidate)), candidate)
    scored = scored_stream(messages, inputs.lexicon(spark, root))
    return _run_totals(spark, agg.totals(scored, ["month_key"]), ["month_key"], "stream-monthly-totals")


def update_sink(spark: SparkSession, root: str) -> DataFrame:
    """Monthly totals over all mention topics, written as a changelog; final rows."""
    scored = scored_stream(message_stream(spark, root), inputs.lexicon(spark, root))
    return _run_totals(spark, agg.totals(scored, ["month_key"]), ["month_key"], "update-sink")


def stream_candidate_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running count of mention messages per candidate; late and untimed rows count."""
    messages = msg.mention_messages(message_stream(spark, root))
    timed = msg.decode_mentions(messages, ["timestamp"]).select(
        msg.topic_candidate().alias("candidate_key"), clock.parse_time("timestamp").alias("timestamp")
    )
    counts = agg.counts(timed.withWatermark("timestamp", WATERMARK), ["candidate_key"], "mentions")
    return _run_totals(spark, counts, ["candidate_key"], "stream-candidate-counts")


def velocity(messages: DataFrame, delay: str = "90 days") -> DataFrame:
    """Mentions per candidate in one-hour windows that start every ten minutes.

    A window's state is dropped once the latest event time is ``delay`` past
    its end. Posts are resent for weeks, hence the long default. Messages
    without a readable time are left out.
    """
    decoded = msg.decode_mentions(msg.mention_messages(messages), ["timestamp"])
    timed = decoded.select(msg.topic_candidate().alias("candidate_key"), clock.parse_time("timestamp").alias("timestamp"))
    timed = timed.where("timestamp is not null").withWatermark("timestamp", delay)
    counted = agg.counts(timed, ["candidate_key", F.window("timestamp", "1 hour", "10 minutes")], "mentions")
    return counted.select(
        "candidate_key", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "mentions"
    )


def mention_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Mentions per candidate in sliding one-hour windows, to flag sudden spikes."""
    return _run_totals(
        spark, velocity(message_stream(spark, root)), ["candidate_key", "window_start", "window_end"], "mention-velocity"
    )


def start_snapshot(aggregated: DataFrame, table_dir: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Run ``aggregated`` in complete mode, writing each batch's whole result
    as a new committed version of ``table_dir``; once, or at every interval."""
    guard_sink(aggregated.sparkSession, table_dir, checkpoint)
    written: list[str] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        written.append(snapshots.write_version(batch, table_dir, tag=batch_id))
        if len(written) > KEPT_VERSIONS:
            remove(batch.sparkSession, written.pop(0))

    writer = aggregated.writeStream.outputMode("complete").foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint
    )
    return run(writer, every)


def snapshot_sink(spark: SparkSession, root: str) -> DataFrame:
    """Daily message and comment counts, replaced whole after every batch."""
    messages = msg.mention_messages(message_stream(spark, root))
    decoded = msg.decode_mentions(messages, ["timestamp", "num_comments"])
    dated = decoded.withColumn("date", clock.to_day(clock.parse_time("timestamp")))
    daily = agg.activity(dated, ["date"])
    base = job_dir(spark, "snapshot-sink")
    start_snapshot(daily, f"{base}/table", f"{base}/checkpoint")
    return snapshots.read_latest(spark, f"{base}/table", daily.schema)


# Reference SQL (DuckDB dialect): the final state each running total reaches.

_MONTHLY_BODY = """SELECT {keys}, count(*) AS total_entries, CAST(sum(m.num_comments) AS BIGINT) AS total_comments,
       sum(coalesce(s.sentiment, 0.0)) AS total_sentiment
FROM decoded_mentions m LEFT JOIN title_sentiment s ON s.title = m.title
{where}GROUP BY {keys}"""


def _monthly_sql(keys: str, where: str = "") -> str:
    return inputs.with_ctes(
        inputs.COMMUNITY_NAMES_SQL,
        msg.DECODED_MENTIONS_SQL,
        inputs.title_sentiment_sql("decoded_mentions"),
        _MONTHLY_BODY.format(keys=keys, where=where),
    )


STREAM_MONTHLY_SQL = _monthly_sql("m.candidate_key, m.month_key")
UPDATE_SINK_SQL = _monthly_sql("m.month_key")
STREAM_MONTHLY_TOTALS_SQL = _monthly_sql("m.month_key", "WHERE starts_with(m.topic, 'feed_posts_pryce_')\n")

STREAM_CANDIDATE_COUNTS_SQL = inputs.with_ctes(
    inputs.COMMUNITY_NAMES_SQL,
    msg.DECODED_MENTIONS_SQL,
    "SELECT candidate_key, count(*) AS mentions FROM decoded_mentions GROUP BY 1",
)

MENTION_VELOCITY_SQL = inputs.with_ctes(
    inputs.COMMUNITY_NAMES_SQL,
    msg.DECODED_MENTIONS_SQL,
    """window_starts AS (
  SELECT candidate_key, time_bucket(INTERVAL 10 minutes, event_time) - to_minutes(10 * unnest(range(6))) AS window_start
  FROM parsed_mentions WHERE event_time IS NOT NULL
)""",
    """SELECT candidate_key, window_start, window_start + INTERVAL 1 hour AS window_end, count(*) AS mentions
FROM window_starts GROUP BY 1, 2""",
)

SNAPSHOT_SINK_SQL = inputs.with_ctes(
    inputs.COMMUNITY_NAMES_SQL,
    msg.DECODED_MENTIONS_SQL,
    """SELECT CAST(event_time AS DATE) AS date, count(*) AS number_of_posts,
       CAST(sum(num_comments) AS BIGINT) AS total_comments
FROM parsed_mentions GROUP BY 1""",
)
