"""How often each sentiment value occurs per community, candidate and day.

These counts add up: over batches, over days and over files of an archive. So
quartiles, whiskers and outliers of any span of days follow from them exactly,
and new mentions are taken in without reading old ones again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from mentionflow.functions import clock
from mentionflow.operators import boxstats
from mentionflow.operators.keys import join_on

DAY_KEYS = ["community", "candidate_key", "date"]
COUNTS = StructType([
    StructField("community", StringType()),
    StructField("candidate_key", StringType()),
    StructField("date", DateType()),
    StructField("sentiment", DoubleType()),
    StructField("mentions", LongType()),
    StructField("total_comments", LongType()),
])


def day_counts(archive: DataFrame) -> DataFrame:
    """Mentions and their comments per community, candidate, UTC day and sentiment."""
    dated = archive.withColumn("date", clock.to_day("timestamp"))
    counted = dated.groupBy(*DAY_KEYS, "sentiment")
    return counted.agg(F.count(F.lit(1)).alias("mentions"), F.sum("num_comments").alias("total_comments"))


def added(counts: DataFrame) -> DataFrame:
    """Counts of several batches as one row per community, candidate, day and sentiment."""
    sums = [F.sum(c).alias(c) for c in ("mentions", "total_comments")]
    return counts.groupBy(*DAY_KEYS, "sentiment").agg(*sums)


def _box(counts: DataFrame, keys: list[str]) -> DataFrame:
    return boxstats.box_from_counts(counts.withColumnRenamed("mentions", "_mf_c"), "sentiment", keys)


def daily_figures(counts: DataFrame) -> DataFrame:
    """Posts, comments (0 when all are null) and sentiment box statistics per day."""
    activity = counts.groupBy(*DAY_KEYS).agg(
        F.sum("mentions").alias("number_of_posts"),
        F.coalesce(F.sum("total_comments"), F.lit(0)).cast("bigint").alias("total_comments"),
    )
    figures = join_on(activity, _box(counts, DAY_KEYS), DAY_KEYS)
    return figures.select(*DAY_KEYS, "number_of_posts", "total_comments", *boxstats.BOX_COLUMNS)


def span_boxes(counts: DataFrame, spans: dict[str, Column]) -> DataFrame:
    """Sentiment box statistics per community, candidate and span of days.

    ``spans`` gives for each kind of span the first day of the one that ``date``
    belongs to. The counts are added up per span before any box is computed.
    """
    starts = F.array(*[F.struct(F.lit(name).alias("span"), start.alias("span_start")) for name, start in spans.items()])
    rows = counts.select("community", "candidate_key", F.inline(starts), "sentiment", "mentions")
    keys = ["community", "candidate_key", "span", "span_start"]
    merged = rows.groupBy(*keys, "sentiment").agg(F.sum("mentions").alias("mentions"))
    return _box(merged, keys)
