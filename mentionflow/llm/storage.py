"""Reading the text tables, and storing intermediate tables between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionflow.sources.tables import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` under ``root``, with the columns it is stored with."""
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` to ``folder/name`` and read it back.

    Later steps then start from files in the shared folder: nothing before
    them runs again when an executor is lost, and the planner knows the size.
    """
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
