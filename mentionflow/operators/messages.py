"""Decoding and inspecting the message log.

Mention messages live on topics ``feed_posts_<candidate>_<community>``; the
candidate is the topic's third ``_``-separated part and the community the
rest. Side topics carry small JSON objects read without a declared schema.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionflow import schemas
from mentionflow.functions import clock, codec, text
from mentionflow.functions.sentiment import Lexicon, with_sentiment
from mentionflow.operators import communities as comm
from mentionflow.operators.mentions import MENTION_PREFIX

COORDINATES = ["topic", "partition_id", "message_offset"]


def mention_messages(messages: DataFrame, prefix: str = MENTION_PREFIX) -> DataFrame:
    """Messages on mention topics (the prefix test is pushed into the scan)."""
    return messages.filter(F.col("topic").startswith(prefix + "_"))


def candidate_topics(messages: DataFrame, candidate: str, prefix: str = MENTION_PREFIX) -> DataFrame:
    """Messages on every mention topic of one candidate, all partitions."""
    return messages.filter(F.col("topic").startswith(f"{prefix}_{candidate}_"))


def candidate_pattern(candidate: str, prefix: str = MENTION_PREFIX) -> str:
    """The same topics as a pattern to subscribe to."""
    return re.escape(f"{prefix}_{candidate}_") + ".*"


def _topic_rest(prefix: str) -> Column:
    rest = F.substring(F.col("topic"), len(prefix) + 2, 1 << 30)
    return F.split(rest, "_", 2)


def topic_candidate(prefix: str = MENTION_PREFIX) -> Column:
    """Candidate part of a mention topic."""
    return F.get(_topic_rest(prefix), 0)


def topic_community(prefix: str = MENTION_PREFIX) -> Column:
    """Community part of a mention topic, as written."""
    return F.get(_topic_rest(prefix), 1)


def decode_mentions(messages: DataFrame, fields=None, keep: Sequence[str] = ()) -> DataFrame:
    """Message coordinates plus the decoded record fields (nulls when
    undecodable); with ``fields``, only those are decoded. Message columns in
    ``keep`` come along."""
    decoded = codec.with_mention_record(messages, fields=fields)
    return decoded.select(*COORDINATES, *keep, *codec.mention_fields(fields=fields))


def with_topic_keys(df: DataFrame, communities: DataFrame | None, prefix: str = MENTION_PREFIX) -> DataFrame:
    """Add ``candidate_key`` and ``community`` taken from the topic; the
    community is respelled as a tracked one when it matches ignoring case."""
    out = df.withColumn("candidate_key", topic_candidate(prefix)).withColumn("community", topic_community(prefix))
    if communities is not None:
        out = comm.canonical(out, communities, "community")
    return out


def enrich(messages: DataFrame, communities: DataFrame, lexicon: Lexicon, prefix: str = MENTION_PREFIX) -> DataFrame:
    """Decode, parse time, score the title and tag each mention message.

    Stateless, so the same plan runs on a batch table and on a stream.
    Returns the message coordinates followed by the archive columns.
    """
    decoded = decode_mentions(messages).drop("candidate_key")
    tagged = with_topic_keys(decoded, communities, prefix)
    parsed = tagged.withColumn("timestamp", clock.parse_time("timestamp")).withColumn(
        "combined_text", text.combined_text("title")
    )
    scored = with_sentiment(parsed, "combined_text", lexicon, out="sentiment")
    return scored.select(*COORDINATES, *schemas.ARCHIVE_COLUMNS)


def archive_rows(enriched: DataFrame) -> DataFrame:
    """Enriched messages without their coordinates, in archive column order."""
    return enriched.select(*schemas.ARCHIVE_COLUMNS)


def quarantined(messages: DataFrame) -> DataFrame:
    """Messages whose value is not one well-formed JSON object in UTF-8."""
    return messages.filter(~codec.is_json_object("value"))


def decodable(messages: DataFrame) -> DataFrame:
    """The complement of ``quarantined``: messages passed on unchanged."""
    return messages.filter(codec.is_json_object("value"))


def latest_per_mention(decoded: DataFrame) -> DataFrame:
    """Latest message per (id, candidate_key) by append time, then partition,
    then offset. Rows with a null id are left out.

    A max over a struct whose leading fields are the ordering keys, so the
    choice is made in a partial aggregate before the shuffle and a post
    resent many times costs one row per map task. The null-id group is
    dropped after the aggregate, so the decoded id is not computed twice.
    """
    order = ["append_time", "partition_id", "message_offset"]
    rest = [c for c in decoded.columns if c not in order and c not in ("id", "candidate_key")]
    best = decoded.groupBy("id", "candidate_key").agg(F.max(F.struct(*order, *rest)).alias("_mf_best"))
    return best.filter(F.col("id").isNotNull()).select("id", "candidate_key", "_mf_best.*")


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages held, offset range, missing offsets, time span."""
    agg = messages.groupBy("topic", "partition_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("message_offset").alias("first_offset"),
        F.max("message_offset").alias("last_offset"),
        F.min("append_time").alias("first_append"),
        F.max("append_time").alias("last_append"),
    )
    return agg.select(
        "topic",
        "partition_id",
        "messages",
        "first_offset",
        "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing"),
        "first_append",
        "last_append",
    )


def replay(messages: DataFrame, topic: str, start_offsets: Mapping[int, int] | None = None) -> DataFrame:
    """Messages of one topic from each partition's saved start offset.

    Partitions without a saved offset are read from their start.
    """
    out = messages.filter(F.col("topic") == topic)
    if start_offsets:
        cond = F.lit(False)
        for partition, offset in start_offsets.items():
            cond = cond | ((F.col("partition_id") == int(partition)) & (F.col("message_offset") >= int(offset)))
        saved = F.col("partition_id").isin([int(p) for p in start_offsets])
        out = out.filter(cond | ~saved | F.col("partition_id").isNull())
    return out


def side_fields(
    messages: DataFrame, names: Sequence[str], required: Sequence[str] = (), numbers: Sequence[str] = ()
) -> DataFrame:
    """Coordinates plus the named top-level fields of each value, as text
    (``numbers`` as doubles, null unless the field holds a JSON number).

    Each value is parsed once. Messages whose value lacks a ``required``
    field holding a JSON string are skipped.
    """
    parsed = codec.with_json(messages)
    for name in required:
        parsed = parsed.filter(codec.is_string_field(name))
    fields = [codec.json_number(n) if n in numbers else codec.json_field(n) for n in names]
    return parsed.select(*COORDINATES, *fields)


# Reference SQL (DuckDB dialect): mention messages decoded, one row per
# message of a ``feed_posts_`` topic, with the candidate and the community
# (as written) taken from the topic.
DECODED_MENTIONS_SQL = """mention_values AS (
  SELECT topic, partition_id, message_offset, append_time, value,
         CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j,
         substr(topic, 12) AS topic_rest
  FROM (SELECT *, try(decode(value)) AS t FROM topic_messages WHERE starts_with(topic, 'feed_posts_'))
),
decoded_mentions AS (
  SELECT topic, partition_id, message_offset, append_time, value, j IS NOT NULL AS decodable,
         json_extract_string(j, '$.id') AS id,
         json_extract_string(j, '$.title') AS title,
         json_extract_string(j, '$.selftext') AS selftext,
         json_extract_string(j, '$.timestamp') AS timestamp,
         CASE WHEN json_type(j, '$.created_utc') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN TRY_CAST(trunc(CAST(json_extract(j, '$.created_utc') AS DOUBLE)) AS BIGINT) END AS created_utc,
         json_extract_string(j, '$.author') AS author,
         CASE WHEN json_type(j, '$.score') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract(j, '$.score') AS INTEGER) END AS score,
         CASE WHEN json_type(j, '$.num_comments') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract(j, '$.num_comments') AS INTEGER) END AS num_comments,
         json_extract_string(j, '$.month_key') AS month_key,
         json_extract_string(j, '$.candidate_key') AS record_candidate,
         CASE WHEN strpos(topic_rest, '_') > 0 THEN substr(topic_rest, 1, strpos(topic_rest, '_') - 1)
              ELSE topic_rest END AS candidate_key,
         CASE WHEN strpos(topic_rest, '_') > 0 THEN substr(topic_rest, strpos(topic_rest, '_') + 1) END
              AS topic_community
  FROM mention_values
),
parsed_mentions AS (
  SELECT d.*,
         CASE WHEN regexp_full_match(d.timestamp, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
              THEN try_strptime(d.timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time,
         coalesce(c.community_name, d.topic_community) AS community
  FROM decoded_mentions d LEFT JOIN community_names c ON lower(d.topic_community) = c.community_key
)"""
