"""The file system that holds a path, whichever Spark reads it from."""

from __future__ import annotations

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str):
    """``path`` as a Hadoop path, and its file system."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def has_entries(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder that holds anything."""
    p, fs = locate(spark, path)
    return fs.exists(p) and len(fs.listStatus(p)) > 0


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself."""
    p, fs = locate(spark, path)
    fs.delete(p, True)
