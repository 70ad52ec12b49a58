"""Batch maintenance of the scored archive: rebuild, compaction, scoring anew,
its reduction to the latest copy of each mention, and the removal of names.

Those that replace the archive write a new committed version of the archive table (see
``sources.snapshots``), so a rerun replaces the job's output instead of
adding to it, and readers switch from one whole version to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from mentionflow import schemas
from mentionflow.functions.sentiment import Lexicon, with_sentiment
from mentionflow.operators import messages as msg
from mentionflow.plans import inputs
from mentionflow.session import job_dir
from mentionflow.sources import snapshots
from mentionflow.sources.archive import archive_files, read_archive


def rebuild_archive(spark: SparkSession, root: str, table_dir: str) -> str:
    """Score every mention message from the earliest offset and write the
    archive as a new version of ``table_dir``, partitioned by community,
    candidate and month. Returns the version folder."""
    messages = inputs.spread(msg.mention_messages(inputs.table(spark, root, "topic_messages")))
    enriched = msg.enrich(messages, inputs.table(spark, root, "communities"), inputs.lexicon(spark, root))
    return snapshots.write_version(archive_files(msg.archive_rows(enriched)), table_dir, schemas.ARCHIVE_PARTITIONS)


def archive_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The archive rebuilt in one batch from all mention messages."""
    table_dir = job_dir(spark, "archive-backfill")
    version = rebuild_archive(spark, root, table_dir)
    return read_archive(spark, version)


def compact(archive: DataFrame, table_dir: str) -> str:
    """Rewrite ``archive`` as a new version with few, large files per partition.

    The write is rebalanced on the partition columns: adaptive execution
    gathers each archive partition's rows into as few tasks as its size
    allows, and splits a hot partition over several tasks instead of one.
    """
    return snapshots.write_version(archive_files(archive), table_dir, schemas.ARCHIVE_PARTITIONS)


def archive_compaction(spark: SparkSession, root: str) -> DataFrame:
    """The archive rewritten into fewer, larger files, read back."""
    archive = inputs.table(spark, root, "archive_posts").select(*schemas.ARCHIVE_COLUMNS)
    version = compact(archive, job_dir(spark, "archive-compaction"))
    return read_archive(spark, version)


PREVIOUS = StructType([StructField("previous_sentiment", DoubleType())])


def rescore(archive: DataFrame, lexicon: Lexicon, table_dir: str) -> str:
    """Score archived text with ``lexicon`` and write the archive as a new
    version, each row with the sentiment that it held before."""
    before = archive.withColumnRenamed("sentiment", "previous_sentiment")
    scored = with_sentiment(before, "combined_text", lexicon).select(*schemas.ARCHIVE_COLUMNS, "previous_sentiment")
    return snapshots.write_version(archive_files(scored), table_dir, schemas.ARCHIVE_PARTITIONS)


def archive_rescore(spark: SparkSession, root: str) -> DataFrame:
    """Every archived mention scored with the current lexicon, beside its old
    score. For when the scorer changes after the messages have expired."""
    archive = inputs.fact(spark, root, "archive_posts").select(*schemas.ARCHIVE_COLUMNS)
    version = rescore(archive, inputs.lexicon(spark, root), job_dir(spark, "archive-rescore"))
    return read_archive(spark, version, PREVIOUS)


def latest_copies(log: DataFrame) -> DataFrame:
    """The last appended row of each post and candidate, whole.

    Rows without an id belong to no post and are left out. Spark keeps only
    each task's first row per key before the shuffle, so a mention that was
    resent very often doesn't burden one task.
    """
    newest = [F.desc(c) for c in ("append_time", "partition_id", "message_offset", "topic")]
    place = F.row_number().over(Window.partitionBy("id", "candidate_key").orderBy(*newest))
    return log.where("id is not null").withColumn("_mf_place", place).where("_mf_place = 1").drop("_mf_place")


def archive_latest_mentions(spark: SparkSession, root: str) -> DataFrame:
    """The archive reduced to the latest resent copy of each post and
    candidate, so that reports can count posts as well as mentions."""
    return latest_copies(inputs.table(spark, root, "archive_log"))


# How a post without an author is archived.
NO_AUTHOR = "None"
COORDINATES = StructType([f for f in schemas.ARCHIVE_LOG.fields if f.name not in schemas.ARCHIVE_COLUMNS])


def forget_authors(log: DataFrame, table_dir: str) -> str:
    """Write the archive as a new version without the names of authors that
    their posts have lost since. Returns the version folder.

    A post has lost its author when any of its copies, for whichever candidate,
    was archived without one. Rows without an id belong to no post and stay as
    they are. Readers see the old archive until the new one is whole; the old
    one still holds the names, and is for its owner to delete.
    """
    lost = log.where((F.col("author") == NO_AUTHOR) & F.col("id").isNotNull()).select("id").distinct().withColumn("_mf_lost", F.lit(True))
    author = F.when(F.col("_mf_lost"), F.lit(NO_AUTHOR)).otherwise(F.col("author"))
    cleaned = log.join(lost, "id", "left").withColumn("author", author).select(*log.columns)
    return snapshots.write_version(archive_files(cleaned), table_dir, schemas.ARCHIVE_PARTITIONS)


def forget_deleted_authors(spark: SparkSession, root: str) -> DataFrame:
    """The whole archive without the names of authors whose posts have lost them."""
    log = inputs.table(spark, root, "archive_log")
    version = forget_authors(log, job_dir(spark, "forget-authors"))
    return read_archive(spark, version, COORDINATES).select(*schemas.ARCHIVE_LOG.names)


FORGET_DELETED_AUTHORS_SQL = """SELECT * REPLACE (
  CASE WHEN id IN (SELECT id FROM archive_log WHERE author = 'None' AND id IS NOT NULL) THEN 'None' ELSE author END AS author)
FROM archive_log"""

ARCHIVE_LATEST_MENTIONS_SQL = """SELECT topic, partition_id, message_offset, append_time, id, title, timestamp, created_utc,
       author, score, num_comments, selftext, month_key, combined_text, sentiment, candidate_key, community
FROM archive_log WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, candidate_key
                           ORDER BY append_time DESC, partition_id DESC, message_offset DESC, topic DESC) = 1"""

ARCHIVE_RESCORE_SQL = inputs.with_ctes(
    "archived_texts AS (SELECT combined_text AS title FROM archive_posts)",
    inputs.title_sentiment_sql("archived_texts"),
    """SELECT a.id, a.title, a.timestamp, a.created_utc, a.author, a.score, a.num_comments, a.selftext, a.month_key,
       a.combined_text, coalesce(s.sentiment, 0.0) AS sentiment, a.candidate_key, a.community,
       a.sentiment AS previous_sentiment
FROM archive_posts a LEFT JOIN title_sentiment s ON s.title = a.combined_text""",
)

# Reference SQL (DuckDB dialect): compaction keeps every row as it was.
ARCHIVE_COMPACTION_SQL = """SELECT id, title, timestamp, created_utc, author, score, num_comments, selftext, month_key,
       combined_text, sentiment, candidate_key, community FROM archive_posts"""
