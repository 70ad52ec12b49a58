"""Positions within groups of a total order, without a task per group.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sends each group to
one task, so a group holding a third of the rows is sorted by one core. Here
the rows are range-partitioned on (group, order) instead: a large group is
spread over many sorted partitions. Each row's position is its index within
its partition plus the number of rows of its group in earlier partitions,
taken from a small per-(partition, group) count table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID = "_mf_pid"
_ROW = "_mf_row"
_FIRST = "_mf_first"
_COUNT = "_mf_count"
_BEFORE = "_mf_before"


# Per-(partition, group) tables up to this many rows are broadcast.
BROADCAST_ROWS_LIMIT = 1_000_000


def positions(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], out: str = "position", max_groups: int | None = None
) -> DataFrame:
    """Add ``out``: the 1-based place of each row in its group under ``order``.

    ``order`` must make rows that tie on every sort key interchangeable (for
    example exact copies), since they take consecutive places in any order.

    Each sorted partition holds a contiguous run of groups, so the count table
    has at most (partitions + groups - 1) rows. Given ``max_groups``, that
    bound decides whether the table is broadcast to the rows; otherwise the
    join is left to the planner.
    """
    group = list(group)
    ordered = df.orderBy(*[F.col(g).asc_nulls_first() for g in group], *order)
    tagged = ordered.withColumn(_PID, F.spark_partition_id()).withColumn(_ROW, F.monotonically_increasing_id())
    per_part = tagged.groupBy(_PID, *group).agg(F.min(_ROW).alias(_FIRST), F.count(F.lit(1)).alias(_COUNT))
    earlier = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.withColumn(_BEFORE, F.coalesce(F.sum(_COUNT).over(earlier), F.lit(0)))
    right = per_part.select(
        F.col(_PID).alias("_mf_pid_r"), *[F.col(g).alias(f"_mf_g_{g}") for g in group], _FIRST, _BEFORE
    )
    if max_groups is not None:
        # The sort shuffles into at most this many partitions (adaptive
        # execution only merges them).
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        if partitions + max_groups <= BROADCAST_ROWS_LIMIT:
            right = F.broadcast(right)
    cond = tagged[_PID] == right["_mf_pid_r"]
    for g in group:
        cond = cond & tagged[g].eqNullSafe(right[f"_mf_g_{g}"])
    joined = tagged.join(right, cond)
    return joined.select(
        *df.columns, (F.col(_BEFORE) + (F.col(_ROW) - F.col(_FIRST)) + 1).cast("bigint").alias(out)
    )


def running_weight(
    df: DataFrame, group: Sequence[str], order: str, weight: str, out: str = "before", total: str | None = None
) -> DataFrame:
    """Add ``out``: the total ``weight`` of the rows of the same group that
    sort before this row on ``order`` (ascending, unique within a group);
    with ``total``, also the group's whole weight in that column.

    Rows are range-partitioned on (group, order), so a large group spans many
    tasks. Within a partition a window sums the earlier rows of each group;
    the weights of a group's rows in earlier partitions come from a small
    per-(partition, group) table.
    """
    group = list(group)
    parted = df.repartitionByRange(*[F.col(g).asc_nulls_first() for g in group], F.col(order).asc_nulls_first())
    parted = parted.withColumn(_PID, F.spark_partition_id())
    local = Window.partitionBy(_PID, *group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    with_local = parted.withColumn("_mf_local", F.coalesce(F.sum(weight).over(local), F.lit(0)))
    per_part = parted.groupBy(_PID, *group).agg(F.sum(weight).alias("_mf_weight"))
    earlier = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.withColumn(_BEFORE, F.coalesce(F.sum("_mf_weight").over(earlier), F.lit(0)))
    extra = []
    if total:
        per_part = per_part.withColumn(total, F.sum("_mf_weight").over(Window.partitionBy(*group)))
        extra = [total]
    right = per_part.select(
        F.col(_PID).alias("_mf_pid_r"), *[F.col(g).alias(f"_mf_g_{g}") for g in group], _BEFORE, *extra
    )
    cond = with_local[_PID] == right["_mf_pid_r"]
    for g in group:
        cond = cond & with_local[g].eqNullSafe(right[f"_mf_g_{g}"])
    joined = with_local.join(right, cond)
    return joined.select(*df.columns, (F.col(_BEFORE) + F.col("_mf_local")).alias(out), *extra)
