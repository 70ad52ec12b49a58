"""From listing rows to mention records, topics and keyed JSON messages.

A mention is one (post row, candidate keyword its title mentions). Its record
is the ten fields the producer sends plus the community; its message goes to
the topic ``<prefix>_<keyword>_<community>`` with the keyword as the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionflow.functions import clock, codec, text
from mentionflow.operators import keywords as kw

MENTION_PREFIX = "feed_posts"
POLICY_TOPIC = "feed_policy"

RECORD_FIELDS = [
    "id",
    "title",
    "selftext",
    "timestamp",
    "created_utc",
    "author",
    "score",
    "num_comments",
    "month_key",
    "candidate_key",
]


def topic_name(keyword, community, prefix: str = MENTION_PREFIX) -> Column:
    """Topic of a keyword's mentions in a community; readers and writers share it."""
    k = F.col(keyword) if isinstance(keyword, str) else keyword
    c = F.col(community) if isinstance(community, str) else community
    return F.concat(F.lit(prefix + "_"), k, F.lit("_"), c)


def mention_records(posts: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """One record per (post row, distinct candidate keyword its title mentions).

    ``timestamp`` and ``month_key`` render created_utc in UTC (null when it is
    null); a missing author becomes the text ``None``.
    """
    fanned = kw.fan_out(posts, candidates, out="candidate_key")
    return fanned.select(
        "id",
        "title",
        "selftext",
        clock.format_time("created_utc").alias("timestamp"),
        "created_utc",
        text.author_string("author").alias("author"),
        "score",
        "num_comments",
        clock.month_key("created_utc").alias("month_key"),
        "candidate_key",
        "community",
    )


def to_messages(records: DataFrame, prefix: str = MENTION_PREFIX) -> DataFrame:
    """Add ``topic`` and ``key`` to mention records and put them first."""
    return records.select(
        topic_name("candidate_key", "community", prefix).alias("topic"),
        F.col("candidate_key").cast("binary").alias("key"),
        *records.columns,
    )


def message_rows(messages: DataFrame, value_fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """The wire form: ``topic``, ``key`` and a UTF-8 JSON ``value`` holding
    ``value_fields`` with nulls kept."""
    return messages.select("topic", "key", codec.encode_json(*value_fields).alias("value"))


def policy_messages(posts: DataFrame, policies: Sequence[str]) -> DataFrame:
    """One policy message per (post row, distinct policy keyword its title mentions)."""
    fanned = kw.fan_out(posts, policies, out="policy_key")
    return fanned.select(
        F.lit(POLICY_TOPIC).alias("topic"),
        F.col("policy_key").cast("binary").alias("key"),
        "policy_key",
        "title",
        "id",
        "community",
    )
