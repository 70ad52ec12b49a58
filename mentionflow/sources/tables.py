"""Batch and streaming readers with declared schemas.

Tables live as Parquet under one root folder, one ``<name>.parquet`` path per
table (a file or a folder of files). Readers never infer a schema: the
declared one is applied, so a missing column reads as null instead of
failing and column types stay fixed from run to run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionflow import schemas


def table_path(root: str, name: str) -> str:
    """Where table ``name`` is stored under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_json_lines(spark: SparkSession, path: str, name: str = "posts") -> DataFrame:
    """Read JSON-lines dumps of table ``name`` with its declared schema.

    Malformed lines become rows of nulls instead of failing the read.
    """
    return spark.read.schema(schemas.TABLES[name]).option("mode", "PERMISSIVE").json(path)
