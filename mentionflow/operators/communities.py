"""Tracked communities: case-insensitive lookup of canonical names and themes.

The communities table is a small dimension. It is joined, never gathered:
Spark broadcasts it when its estimated size is under the broadcast threshold
and falls back to a shuffled join beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY = "_mf_community_key"
_NAME = "_mf_community_name"
_THEME = "_mf_community_theme"


def _lookup(communities: DataFrame) -> DataFrame:
    """One row per lower-cased name: the canonical spelling and its theme."""
    return communities.groupBy(F.lower("community").alias(_KEY)).agg(
        F.min("community").alias(_NAME), F.min("theme").alias(_THEME)
    )


def track(df: DataFrame, communities: DataFrame, col: str = "community") -> DataFrame:
    """Keep rows whose ``col`` names a tracked community ignoring case, and
    respell it as the communities table does."""
    lk = _lookup(communities)
    joined = df.join(lk, F.lower(df[col]) == lk[_KEY], "inner")
    return joined.withColumn(col, F.col(_NAME)).select(*df.columns)


def canonical(df: DataFrame, communities: DataFrame, col: str = "community") -> DataFrame:
    """Respell ``col`` as the tracked community it equals ignoring case; keep
    it as written when none does."""
    lk = _lookup(communities)
    joined = df.join(lk, F.lower(df[col]) == lk[_KEY], "left")
    return joined.withColumn(col, F.coalesce(F.col(_NAME), df[col])).select(*df.columns)


def with_theme(df: DataFrame, communities: DataFrame, col: str = "community", out: str = "theme") -> DataFrame:
    """Add the theme of the row's community matched ignoring case; null when unlisted."""
    lk = _lookup(communities)
    joined = df.join(lk, F.lower(df[col]) == lk[_KEY], "left")
    return joined.withColumn(out, F.col(_THEME)).select(*df.columns, out)
