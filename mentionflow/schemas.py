"""Declared schemas. Nothing in the package infers a schema from data."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One row per post per crawl that listed it.
POSTS = _struct(
    ("id", StringType()),
    ("community", StringType()),
    ("title", StringType()),
    ("selftext", StringType()),
    ("created_utc", DoubleType()),
    ("author", StringType()),
    ("score", IntegerType()),
    ("num_comments", IntegerType()),
    ("crawl_id", LongType()),
    ("fetched_at", TimestampType()),
)

# One row per message, as a Kafka-style source returns it.
MESSAGES = _struct(
    ("topic", StringType()),
    ("partition_id", IntegerType()),
    ("message_offset", LongType()),
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("append_time", TimestampType()),
)

# The mention record the producer sends, with its community.
MENTION_RECORD = _struct(
    ("id", StringType()),
    ("title", StringType()),
    ("selftext", StringType()),
    ("timestamp", StringType()),
    ("created_utc", DoubleType()),
    ("author", StringType()),
    ("score", IntegerType()),
    ("num_comments", IntegerType()),
    ("month_key", StringType()),
    ("candidate_key", StringType()),
    ("community", StringType()),
)

# How a mention message value is read. created_utc is read as a double so
# that both 1730000000 and 1730000000.0 decode; it is cut to a long after.
MENTION_WIRE = _struct(
    ("id", StringType()),
    ("title", StringType()),
    ("selftext", StringType()),
    ("timestamp", StringType()),
    ("created_utc", DoubleType()),
    ("author", StringType()),
    ("score", IntegerType()),
    ("num_comments", IntegerType()),
    ("month_key", StringType()),
    ("candidate_key", StringType()),
)

# The scored archive, in stored column order.
ARCHIVE = _struct(
    ("id", StringType()),
    ("title", StringType()),
    ("timestamp", TimestampType()),
    ("created_utc", LongType()),
    ("author", StringType()),
    ("score", IntegerType()),
    ("num_comments", IntegerType()),
    ("selftext", StringType()),
    ("month_key", StringType()),
    ("combined_text", StringType()),
    ("sentiment", DoubleType()),
    ("candidate_key", StringType()),
    ("community", StringType()),
)
# The scored archive with the coordinates of each mention's message.
ARCHIVE_LOG = StructType([*(f for f in MESSAGES.fields if f.name not in ("key", "value")), *ARCHIVE.fields])
ARCHIVE_COLUMNS = [f.name for f in ARCHIVE.fields]
ARCHIVE_PARTITIONS = ["community", "candidate_key", "month_key"]

# Codec of every Parquet file the package writes: zstd compresses text-heavy
# rows better than snappy and is quick to open, which matters for the many
# per-partition files of archive writes.
PARQUET_CODEC = "zstd"

KEYWORDS = _struct(("keyword", StringType()), ("kind", StringType()))
COMMUNITIES = _struct(("community", StringType()), ("theme", StringType()))
LEXICON = _struct(("word", StringType()), ("polarity", DoubleType()))
MODIFIERS = _struct(("word", StringType()), ("kind", StringType()), ("factor", DoubleType()))

TABLES = {
    "posts": POSTS,
    "topic_messages": MESSAGES,
    "archive_posts": ARCHIVE,
    "archive_log": ARCHIVE_LOG,
    "keywords": KEYWORDS,
    "communities": COMMUNITIES,
    "lexicon": LEXICON,
    "modifiers": MODIFIERS,
}
