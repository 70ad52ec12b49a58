"""Tables replaced as a whole: each write is a new version folder, and
readers take the newest committed one.

A version is committed once Spark's job commit has written its ``_SUCCESS``
marker, so a reader never sees a half-written version, and a writer never
deletes the version a reader may be using. Where a table format with atomic
commits (Delta, Iceberg) is installed, it gives the same guarantee.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mentionflow import schemas
from mentionflow.sources.files import locate

_PREFIX = "v-"


def new_version_path(table_dir: str, tag: str | int | None = None) -> str:
    """A fresh version folder name; versions sort by creation time."""
    stamp = f"{time.time_ns():020d}"
    label = f"-{tag}" if tag is not None else ""
    return f"{table_dir.rstrip('/')}/{_PREFIX}{stamp}{label}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Committed version folders of a table, oldest first."""
    root, fs = locate(spark, table_dir)
    if not fs.exists(root):
        return []
    jvm = spark._jvm
    out = []
    for status in fs.listStatus(root):
        p = status.getPath()
        if status.isDirectory() and p.getName().startswith(_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
                out.append(p.toString())
    return sorted(out, key=lambda s: s.rsplit("/", 1)[-1])


def write_folder(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as the new folder ``path`` of Parquet files."""
    if partition_by:
        # Adaptive execution sizes the write tasks: it splits a hot output
        # partition over several tasks and merges small ones, so files come
        # out large without one task writing a skewed partition alone.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists").option("compression", schemas.PARQUET_CODEC)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_version(df: DataFrame, table_dir: str, partition_by: Sequence[str] = (), tag=None) -> str:
    """Write ``df`` as a new version of the table and return its folder."""
    path = new_version_path(table_dir, tag)
    write_folder(df, path, partition_by)
    return path


def read_latest(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The newest committed version of a table; an empty table when there is none."""
    versions = committed_versions(spark, table_dir)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", versions[-1]).parquet(versions[-1])
