"""Jobs over the message log (``topic_messages``): decoding, previews of side
topics, quality checks and totals of mention messages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow import schemas
from mentionflow.functions import clock, codec, text
from mentionflow.functions.sentiment import with_sentiment
from mentionflow.operators import aggregates as agg
from mentionflow.operators import messages as msg
from mentionflow.plans import inputs
from mentionflow.session import job_dir

COORDS = msg.COORDINATES


def _mentions(spark: SparkSession, root: str) -> DataFrame:
    return msg.mention_messages(inputs.table(spark, root, "topic_messages"))


def json_decode(spark: SparkSession, root: str) -> DataFrame:
    """Mention message values decoded into typed record columns."""
    return msg.decode_mentions(_mentions(spark, root))


def json_field(spark: SparkSession, root: str) -> DataFrame:
    """Named top-level fields of every message value, as text, without a schema."""
    names = ["title", "candidate_key", "policy_key", "month_key", "text", "selftext", "sentiment"]
    return msg.side_fields(inputs.table(spark, root, "topic_messages"), names)


def parse_time(spark: SparkSession, root: str) -> DataFrame:
    """Time text of each mention message, and that text read as a UTC time (null when malformed)."""
    decoded = msg.decode_mentions(_mentions(spark, root), ["timestamp"])
    return decoded.select(
        *COORDS, F.col("timestamp").alias("timestamp_text"), clock.parse_time("timestamp").alias("timestamp")
    )


def combined_text(spark: SparkSession, root: str) -> DataFrame:
    """The text each mention message is scored on: its title, or empty text."""
    decoded = msg.decode_mentions(_mentions(spark, root), ["title"])
    return decoded.select(*COORDS, text.combined_text("title").alias("combined_text"))


def title_comments(spark: SparkSession, root: str) -> DataFrame:
    """Title and comment count of each mention message, null when undecodable."""
    decoded = msg.decode_mentions(_mentions(spark, root), ["title", "num_comments"])
    return decoded.select(*COORDS, "title", "num_comments")


def candidate_preview(spark: SparkSession, root: str) -> DataFrame:
    """Candidate side-topic messages as preview columns; unreadable ones skipped."""
    messages = inputs.table(spark, root, "topic_messages").filter(F.col("topic") == "feed_candidate")
    fields = msg.side_fields(
        messages, ["candidate_key", "title", "selftext", "sentiment"], ["candidate_key", "title"], ["sentiment"]
    )
    return fields.select(
        *COORDS,
        "candidate_key",
        text.text_prefix("title", 10).alias("title_10"),
        text.null_placeholder("title", 30).alias("title_30"),
        text.null_placeholder("selftext", 30).alias("selftext_30"),
        "sentiment",
    )


def policy_preview(spark: SparkSession, root: str) -> DataFrame:
    """Policy side-topic messages as their policy and full title; unreadable ones skipped."""
    messages = inputs.table(spark, root, "topic_messages").filter(F.col("topic") == "feed_policy")
    fields = msg.side_fields(messages, ["policy_key", "title"], ["policy_key", "title"])
    return fields.select(*COORDS, "policy_key", "title")


def raw_preview(spark: SparkSession, root: str) -> DataFrame:
    """Raw side-topic messages as a 10-character title and month; unreadable ones skipped."""
    messages = inputs.table(spark, root, "topic_messages").filter(F.col("topic") == "feed_raw")
    fields = msg.side_fields(messages, ["title", "month_key"], ["title", "month_key"])
    return fields.select(*COORDS, text.text_prefix("title", 10).alias("title_10"), "month_key")


def split_quarantine(spark: SparkSession, messages: DataFrame, side_table: str) -> DataFrame:
    """Write undecodable messages to ``side_table`` (Parquet) and return the
    others unchanged, for the next step."""
    msg.quarantined(messages).write.mode("errorifexists").option("compression", schemas.PARQUET_CODEC).parquet(side_table)
    return msg.decodable(messages)


def message_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Mention messages whose value cannot be decoded, as written to the side table."""
    side = f"{job_dir(spark, 'quarantine')}/quarantined"
    split_quarantine(spark, _mentions(spark, root), side)
    return spark.read.parquet(side).select(*COORDS, "value")


def mention_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Latest message per (post id, candidate of the topic)."""
    mentions = _mentions(spark, root)
    fields = ["id", "title", "score", "num_comments", "month_key"]
    decoded = codec.with_mention_record(mentions, fields=fields).select(
        *COORDS,
        "append_time",
        F.col(f"{codec.RECORD}.id").alias("id"),
        msg.topic_candidate().alias("candidate_key"),
        F.col(f"{codec.RECORD}.title").alias("title"),
        F.col(f"{codec.RECORD}.score").alias("score"),
        F.col(f"{codec.RECORD}.num_comments").alias("num_comments"),
        F.col(f"{codec.RECORD}.month_key").alias("month_key"),
    )
    latest = msg.latest_per_mention(decoded)
    return latest.select(
        "id", "candidate_key", "topic", "partition_id", "message_offset", "title", "score", "num_comments", "month_key"
    )


def topic_offset_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: messages held, offset range, missing offsets and append-time span."""
    return msg.offset_ranges(inputs.table(spark, root, "topic_messages"))


def month_key_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Mention messages whose month label differs from the UTC month of creation."""
    decoded = msg.decode_mentions(_mentions(spark, root), ["timestamp", "created_utc", "month_key"])
    with_utc = decoded.withColumn("utc_month", clock.month_key("created_utc"))
    return with_utc.filter(
        F.col("month_key").isNotNull() & F.col("utc_month").isNotNull() & (F.col("month_key") != F.col("utc_month"))
    ).select(*COORDS, "month_key", "utc_month", F.col("timestamp").alias("timestamp_text"))


def topic_replay(
    spark: SparkSession, root: str, topic: str = "feed_candidate", start_offsets: Mapping[int, int] | None = None
) -> DataFrame:
    """One topic re-read in batch from its start or from saved partition offsets."""
    messages = inputs.table(spark, root, "topic_messages")
    return msg.replay(messages, topic, start_offsets).select(*COORDS, "key", "value", "append_time")


def candidate_counts(spark: SparkSession, root: str) -> DataFrame:
    """Mention messages per candidate of the topic; resent and undecodable ones count."""
    mentions = _mentions(spark, root).select(msg.topic_candidate().alias("candidate_key"))
    return agg.counts(mentions, ["candidate_key"], "mentions")


def scored_mentions(spark: SparkSession, root: str, with_community: bool = True) -> DataFrame:
    """Every mention message decoded, tagged from its topic and scored on its title."""
    communities = inputs.table(spark, root, "communities") if with_community else None
    fields = ["title", "num_comments", "month_key"]
    decoded = msg.decode_mentions(inputs.spread(_mentions(spark, root)), fields)
    tagged = msg.with_topic_keys(decoded, communities)
    return with_sentiment(tagged, text.combined_text("title"), inputs.lexicon(spark, root))


def monthly_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Monthly entries, comments and summed title sentiment per candidate and community."""
    scored = scored_mentions(spark, root)
    return agg.totals(scored, ["candidate_key", "community", "month_key"])


def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Daily message and comment counts per candidate and community."""
    decoded = msg.decode_mentions(_mentions(spark, root), ["timestamp", "num_comments"])
    tagged = msg.with_topic_keys(decoded, inputs.table(spark, root, "communities"))
    dated = tagged.withColumn("date", clock.to_day(clock.parse_time("timestamp")))
    return agg.activity(dated, ["candidate_key", "community", "date"])


# Reference SQL (DuckDB dialect) over views named after the tables.

_DECODED = (inputs.COMMUNITY_NAMES_SQL, msg.DECODED_MENTIONS_SQL)

JSON_DECODE_SQL = inputs.with_ctes(
    *_DECODED,
    """SELECT topic, partition_id, message_offset, id, title, selftext, timestamp, created_utc, author, score,
       num_comments, month_key, record_candidate AS candidate_key
FROM decoded_mentions""",
)

TITLE_COMMENTS_SQL = inputs.with_ctes(
    *_DECODED, "SELECT topic, partition_id, message_offset, title, num_comments FROM decoded_mentions"
)

COMBINED_TEXT_SQL = inputs.with_ctes(
    *_DECODED, "SELECT topic, partition_id, message_offset, coalesce(title, '') AS combined_text FROM decoded_mentions"
)

PARSE_TIME_SQL = inputs.with_ctes(
    *_DECODED,
    "SELECT topic, partition_id, message_offset, timestamp AS timestamp_text, event_time AS timestamp FROM parsed_mentions",
)

CANDIDATE_COUNTS_SQL = inputs.with_ctes(
    *_DECODED, "SELECT candidate_key, count(*) AS mentions FROM decoded_mentions GROUP BY 1"
)

MONTHLY_SENTIMENT_SQL = inputs.with_ctes(
    *_DECODED,
    inputs.title_sentiment_sql("decoded_mentions"),
    """SELECT m.candidate_key, m.community, m.month_key, count(*) AS total_entries,
       CAST(sum(m.num_comments) AS BIGINT) AS total_comments, sum(coalesce(s.sentiment, 0.0)) AS total_sentiment
FROM parsed_mentions m LEFT JOIN title_sentiment s ON s.title = m.title
GROUP BY 1, 2, 3""",
)

DAILY_ACTIVITY_SQL = inputs.with_ctes(
    *_DECODED,
    """SELECT candidate_key, community, CAST(event_time AS DATE) AS date, count(*) AS number_of_posts,
       CAST(sum(num_comments) AS BIGINT) AS total_comments
FROM parsed_mentions GROUP BY 1, 2, 3""",
)

MENTION_DEDUP_SQL = inputs.with_ctes(
    *_DECODED,
    """SELECT id, candidate_key, topic, partition_id, message_offset, title, score, num_comments, month_key
FROM (SELECT *, row_number() OVER (PARTITION BY id, candidate_key
                                   ORDER BY append_time DESC, partition_id DESC, message_offset DESC) AS rn
      FROM decoded_mentions WHERE id IS NOT NULL)
WHERE rn = 1""",
)

MESSAGE_QUARANTINE_SQL = inputs.with_ctes(
    *_DECODED, "SELECT topic, partition_id, message_offset, value FROM decoded_mentions WHERE NOT decodable"
)

MONTH_KEY_MISMATCH_SQL = inputs.with_ctes(
    *_DECODED,
    """SELECT topic, partition_id, message_offset, month_key,
       strftime(make_timestamp(created_utc * 1000000), '%Y-%m') AS utc_month, timestamp AS timestamp_text
FROM decoded_mentions
WHERE month_key IS NOT NULL AND created_utc IS NOT NULL
  AND month_key <> strftime(make_timestamp(created_utc * 1000000), '%Y-%m')""",
)

TOPIC_OFFSET_RANGES_SQL = """SELECT topic, partition_id, count(*) AS messages, min(message_offset) AS first_offset,
       max(message_offset) AS last_offset, max(message_offset) - min(message_offset) + 1 - count(*) AS missing,
       min(append_time) AS first_append, max(append_time) AS last_append
FROM topic_messages GROUP BY 1, 2"""

TOPIC_REPLAY_SQL = """SELECT topic, partition_id, message_offset, key, value, append_time
FROM topic_messages WHERE topic = 'feed_candidate'"""

# The scored archive as rebuilt from every mention message.
ENRICHED_MENTIONS_SQL = inputs.with_ctes(
    *_DECODED,
    inputs.title_sentiment_sql("decoded_mentions"),
    """SELECT m.topic, m.partition_id, m.message_offset, m.id, m.title, m.event_time AS timestamp, m.created_utc,
       m.author, m.score, m.num_comments, m.selftext, m.month_key, coalesce(m.title, '') AS combined_text,
       coalesce(s.sentiment, 0.0) AS sentiment, m.candidate_key, m.community
FROM parsed_mentions m LEFT JOIN title_sentiment s ON s.title = m.title""",
)

_SIDE_VALUES = """side_values AS (
  SELECT topic, partition_id, message_offset,
         CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
  FROM (SELECT *, try(decode(value)) AS t FROM topic_messages)
)"""

JSON_FIELD_SQL = inputs.with_ctes(
    _SIDE_VALUES,
    """SELECT topic, partition_id, message_offset,
       json_extract_string(j, '$.title') AS title, json_extract_string(j, '$.candidate_key') AS candidate_key,
       json_extract_string(j, '$.policy_key') AS policy_key, json_extract_string(j, '$.month_key') AS month_key,
       json_extract_string(j, '$.text') AS text, json_extract_string(j, '$.selftext') AS selftext,
       json_extract_string(j, '$.sentiment') AS sentiment
FROM side_values""",
)

CANDIDATE_PREVIEW_SQL = inputs.with_ctes(
    _SIDE_VALUES,
    """SELECT topic, partition_id, message_offset, json_extract_string(j, '$.candidate_key') AS candidate_key,
       substring(json_extract_string(j, '$.title'), 1, 10) AS title_10,
       CASE WHEN coalesce(json_extract_string(j, '$.title'), '') = '' THEN 'NULL'
            ELSE substring(json_extract_string(j, '$.title'), 1, 30) END AS title_30,
       CASE WHEN coalesce(json_extract_string(j, '$.selftext'), '') = '' THEN 'NULL'
            ELSE substring(json_extract_string(j, '$.selftext'), 1, 30) END AS selftext_30,
       CASE WHEN json_type(j, '$.sentiment') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(j, '$.sentiment') AS DOUBLE) END AS sentiment
FROM side_values
WHERE topic = 'feed_candidate' AND json_type(j, '$.candidate_key') = 'VARCHAR' AND json_type(j, '$.title') = 'VARCHAR'""",
)

POLICY_PREVIEW_SQL = inputs.with_ctes(
    _SIDE_VALUES,
    """SELECT topic, partition_id, message_offset, json_extract_string(j, '$.policy_key') AS policy_key,
       json_extract_string(j, '$.title') AS title
FROM side_values
WHERE topic = 'feed_policy' AND json_type(j, '$.policy_key') = 'VARCHAR' AND json_type(j, '$.title') = 'VARCHAR'""",
)

RAW_PREVIEW_SQL = inputs.with_ctes(
    _SIDE_VALUES,
    """SELECT topic, partition_id, message_offset, substring(json_extract_string(j, '$.title'), 1, 10) AS title_10,
       json_extract_string(j, '$.month_key') AS month_key
FROM side_values
WHERE topic = 'feed_raw' AND json_type(j, '$.title') = 'VARCHAR' AND json_type(j, '$.month_key') = 'VARCHAR'""",
)
