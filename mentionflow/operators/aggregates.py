"""Grouped totals over mentions: monthly, daily, per candidate and shares.

Every aggregate here is decomposable, so Spark combines rows in a partial
aggregate before the shuffle; a hot key (one candidate or community holding
a large share of rows) costs one row per map task, not a skewed reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionflow.functions import clock

REPORT_START = "2024-01-01 00:00:00"


def totals(df: DataFrame, keys: Sequence[str], sentiment: str | None = "sentiment") -> DataFrame:
    """``total_entries``, ``total_comments`` and ``total_sentiment`` per ``keys``.

    Comments sum to null when all are null; sentiment is summed, not averaged.
    A null key is a group of its own.
    """
    aggs = [F.count(F.lit(1)).alias("total_entries"), F.sum("num_comments").cast("bigint").alias("total_comments")]
    if sentiment:
        aggs.append(F.sum(sentiment).alias("total_sentiment"))
    return df.groupBy(*keys).agg(*aggs)


def counts(df: DataFrame, keys: Sequence[str], out: str) -> DataFrame:
    """Rows per ``keys`` in column ``out``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def activity(df: DataFrame, keys: Sequence[str], empty_comments: int | None = None) -> DataFrame:
    """``number_of_posts`` and ``total_comments`` per ``keys``.

    With ``empty_comments`` set, a group whose comments are all null sums to
    that value instead of null.
    """
    total = F.sum("num_comments").cast("bigint")
    if empty_comments is not None:
        total = F.coalesce(total, F.lit(empty_comments).cast("bigint"))
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("number_of_posts"), total.alias("total_comments")
    )


def after_start(df: DataFrame, start: str = REPORT_START, ts: str = "timestamp") -> DataFrame:
    """Rows strictly after ``start`` (UTC); null times are dropped.

    Only the time decides. A stored month label is the sender's text, which
    may be wrong or empty, so it must not rule rows out.
    """
    return df.filter(F.col(ts) > F.to_timestamp(F.lit(start)))


def with_day(df: DataFrame, ts: str = "timestamp", out: str = "date") -> DataFrame:
    """Add the UTC calendar date of ``ts`` as ``out``."""
    return df.withColumn(out, clock.to_day(ts))


def shares(df: DataFrame, group: Sequence[str], part: str, out_count: str = "mentions", out_share: str = "share") -> DataFrame:
    """Each ``part`` value's row count and its share of the rows of ``group``.

    Counting happens in one partial aggregate; the share divides by a window
    sum over the already-aggregated counts, one row per (group, part).
    """
    per_part = counts(df, [*group, part], out_count)
    w = Window.partitionBy(*[F.col(g) for g in group])
    return per_part.withColumn(out_share, F.col(out_count) / F.sum(out_count).over(w))
