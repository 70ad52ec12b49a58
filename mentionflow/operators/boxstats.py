"""Box statistics of a value per group: quartiles, Tukey whiskers, outliers.

Exact statistics work from value counts: rows are first reduced to one row
per (group, distinct value) in a partial aggregate, so a hot group shrinks
to its distinct values before any shuffle. The counts are then ranked with
a range-partitioned running sum, so even a group with very many distinct
values is spread over many tasks; each quartile is read off the rows that
hold the ranks floor(p * (n - 1)) and ceil(p * (n - 1)) and interpolated
linearly. Whiskers reach the most extreme values within 1.5 * IQR of the box
and never lie inside it.

``approx_box`` is for groups with very many distinct values: a fixed-size
quantile sketch per group, merged across tasks, with a stated rank error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionflow.operators.keys import join_on
from mentionflow.operators.ranking import running_weight

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

WHISKER = 1.5
# percentile_approx accuracy: rank error at most n / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000

BOX_COLUMNS = ["n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"]


def value_counts(df: DataFrame, value: str, keys: Sequence[str], *extra) -> DataFrame:
    """Rows per (keys, value) in ``_mf_c``, plus any ``extra`` aggregates."""
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_mf_c"), *extra)


def box_stats(df: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """``n, q1, median, q3, whisker_low, whisker_high, n_outliers`` per ``keys``."""
    return box_from_counts(value_counts(df, value, keys), value, keys)


def box_from_counts(counted: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """Box statistics from a ``value_counts`` table."""
    keys = list(keys)
    counted = counted.filter(F.col(value).isNotNull()).select(*keys, value, "_mf_c")
    ranked = running_weight(counted, keys, value, "_mf_c", out="_mf_rank", total="n")
    holds = {}
    for name, p in QUARTILES.items():
        pos = F.lit(p) * (F.col("n") - 1)
        for end, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            inside = (F.col("_mf_rank") <= rank) & (rank < F.col("_mf_rank") + F.col("_mf_c"))
            holds[f"_mf_{name}_{end}"] = F.max(F.when(inside, F.col(value)))
    picked = ranked.groupBy(*keys).agg(F.max("n").alias("n"), *[c.alias(k) for k, c in holds.items()])
    quartiles = []
    for name, p in QUARTILES.items():
        pos = F.lit(p) * (F.col("n") - 1)
        lo, hi = F.col(f"_mf_{name}_lo"), F.col(f"_mf_{name}_hi")
        quartiles.append((lo + (pos - F.floor(pos)) * (hi - lo)).alias(name))
    iqr = F.col("q3") - F.col("q1")
    quart = picked.select(*keys, *quartiles).select(
        *keys, "q1", "median", "q3", (F.col("q1") - WHISKER * iqr).alias("_mf_lo"), (F.col("q3") + WHISKER * iqr).alias("_mf_hi")
    )
    x = F.col(value)
    joined = join_on(ranked, quart, keys)
    outside = (x < F.col("_mf_lo")) | (x > F.col("_mf_hi"))
    out = joined.groupBy(*keys).agg(
        F.max("n").alias("n"),
        F.max("q1").alias("q1"),
        F.max("median").alias("median"),
        F.max("q3").alias("q3"),
        F.min(F.when(x >= F.col("_mf_lo"), x)).alias("_mf_wl"),
        F.max(F.when(x <= F.col("_mf_hi"), x)).alias("_mf_wh"),
        F.sum(F.when(outside, F.col("_mf_c")).otherwise(F.lit(0))).alias("n_outliers"),
    )
    return out.select(
        *keys,
        F.col("n").cast("bigint").alias("n"),
        "q1",
        "median",
        "q3",
        F.least(F.col("q1"), F.col("_mf_wl")).alias("whisker_low"),
        F.greatest(F.col("q3"), F.col("_mf_wh")).alias("whisker_high"),
        F.col("n_outliers").cast("bigint").alias("n_outliers"),
    )


def approx_box(df: DataFrame, value: str, keys: Sequence[str], accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate quartiles per group: ``n`` exact, q1/median/q3 within a rank
    error of n / accuracy, from a mergeable sketch of bounded size."""
    q = F.percentile_approx(F.col(value), [0.25, 0.5, 0.75], accuracy)
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("_mf_q"))
    return agg.select(
        *keys,
        "n",
        F.col("_mf_q")[0].alias("q1"),
        F.col("_mf_q")[1].alias("median"),
        F.col("_mf_q")[2].alias("q3"),
    )
