"""The scored archive: a Parquet table partitioned by community, candidate and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from mentionflow import schemas
from mentionflow.sources.segments import SegmentWriter, live

# Names of a row's partition columns that hold empty text, null when none does.
EMPTY_KEYS = "empty_keys"
ARCHIVE_FILES = StructType([*schemas.ARCHIVE.fields, StructField(EMPTY_KEYS, ArrayType(StringType()))])


def archive_files(rows: DataFrame) -> DataFrame:
    """``rows`` as the archive's files hold them.

    A partition folder has one name for null and empty text alike, so each row
    also notes which of its partition columns are empty.
    """
    empty = F.array_compact(F.array(*[F.when(F.col(c) == "", F.lit(c)) for c in schemas.ARCHIVE_PARTITIONS]))
    return rows.withColumn(EMPTY_KEYS, F.when(F.size(empty) > 0, empty))


def archive_writer(path: str, fold_after: int | None = None) -> SegmentWriter:
    """Appends rows of ``archive_files`` to the archive at ``path`` batch by
    batch, and merges its small files when asked or after so many batches."""
    return SegmentWriter(path, ARCHIVE_FILES, schemas.ARCHIVE_PARTITIONS, fold_after=fold_after)


def read_archive(spark: SparkSession, path: str, extra: StructType | None = None) -> DataFrame:
    """Read an archive folder with its declared schema, partition columns included.

    Of an archive that grows by batches, the files now valid are read.

    Partition values come back as the strings that were written, null and
    empty text apart. Columns are returned in the archive's stored order,
    followed by those of ``extra``.
    """
    more = extra.fields if extra else []
    schema = StructType([*schemas.ARCHIVE.fields, *more, StructField(EMPTY_KEYS, ArrayType(StringType()))])
    folders = [s.path for s in live(spark, path)] or [path]
    rows = spark.read.schema(schema).option("basePath", path).parquet(*folders)
    # Only the folders of null keys can hold empty ones. All others are read
    # as they are, so that a filter on a key still selects folders by name.
    named = rows.where(F.col(EMPTY_KEYS).isNull())
    some_null = F.greatest(*[F.col(c).isNull() for c in schemas.ARCHIVE_PARTITIONS])
    was_empty = lambda c: F.array_contains(EMPTY_KEYS, c)
    restored = rows.where(some_null & F.col(EMPTY_KEYS).isNotNull()).withColumns(
        {c: F.when(was_empty(c), "").otherwise(F.col(c)) for c in schemas.ARCHIVE_PARTITIONS}
    )
    return named.unionByName(restored).select(*schemas.ARCHIVE_COLUMNS, *[f.name for f in more])


def archive_slice(archive: DataFrame, community: str, candidate: str) -> DataFrame:
    """Rows of one community and one candidate, matched exactly.

    On a partitioned archive both predicates prune partitions; on a flat table
    they are pushed into the Parquet scan.
    """
    return archive.filter((F.col("community") == community) & (F.col("candidate_key") == candidate))
