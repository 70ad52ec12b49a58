"""Following a message log in runs, each message once.

A run delivers what has been appended since the one before, as a segment of the
``inbox``, and then notes how far it came in each topic partition. Skipped
offsets don't matter. A topic that was deleted and created anew starts from
offset zero again; it shows by messages at offsets already passed that were
appended later than anything delivered, and is read from its start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from mentionflow.sources.segments import SegmentWriter, live, read

PARTITION = ["topic", "partition_id"]
POSITIONS = StructType([
    StructField("topic", StringType()),
    StructField("partition_id", IntegerType()),
    StructField("passed", LongType()),
    StructField("until", TimestampType()),
    StructField("run", LongType()),
])


def _newest(positions: DataFrame) -> DataFrame:
    """The last noted position of each topic partition."""
    last = positions.groupBy(*PARTITION).agg(F.max_by(F.struct("passed", "until", "run"), "run").alias("last"))
    return last.select(*PARTITION, "last.*")


def _runs(spark: SparkSession, folder: str) -> int:
    segments = live(spark, folder)
    return segments[-1].last + 1 if segments else 0


def deliver_new(messages: DataFrame, inbox: str, positions: str) -> DataFrame:
    """Deliver the messages of the log that no earlier run has delivered to
    ``inbox``, and return them.

    ``messages`` is the log as it now is, with any further columns. A run that
    broke off is simply repeated: what it delivered whole stays, and its
    positions are noted from that; what it delivered in part doesn't count.
    """
    spark = messages.sparkSession
    delivered = SegmentWriter(inbox, messages.schema)
    noted = SegmentWriter(positions, POSITIONS, merge=_newest, fold_after=60)

    def note(run: int) -> DataFrame:
        rows = read(spark, inbox, messages.schema, [s for s in live(spark, inbox) if s.first <= run <= s.last])
        reached = rows.groupBy(*PARTITION).agg(F.max("message_offset").alias("passed"), F.max("append_time").alias("until"))
        noted.append(reached.withColumn("run", F.lit(run).cast("bigint")), run)
        return rows

    run = _runs(spark, inbox)
    if _runs(spark, positions) < run:
        note(run - 1)
    saved = _newest(read(spark, positions, POSITIONS)).drop("run")
    known = messages.join(saved, PARTITION, "left")
    anew = known.where("message_offset <= passed AND append_time > until").select(*PARTITION).distinct()
    fresh = known.join(anew.withColumn("anew", F.lit(True)), PARTITION, "left")
    delivered.append(fresh.where("passed IS NULL OR anew OR message_offset > passed").select(*messages.columns), run)
    return note(run)


def all_delivered(spark: SparkSession, inbox: str, schema: StructType) -> DataFrame:
    """Everything that the runs so far have delivered."""
    return read(spark, inbox, schema)
