"""Tables that grow batch by batch without ending up in countless small files.

Each batch is a segment: a folder named for the range of batches it holds,
committed once Spark has written its ``_SUCCESS`` marker. Folding writes the
rows of neighbouring segments as one that covers their whole range. Readers
take, for every batch, the widest committed segment that holds it. So they see
each row once at any moment, the table can grow while it is folded, and a fold
that breaks off half-way leaves nothing they would read.

Read such tables with ``read``; the folders alone also hold replaced rows. Only
one process may fold a table at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mentionflow.sources.files import locate, remove
from mentionflow.sources.snapshots import write_folder

# Segments are folded up to this size whatever is beside them; a larger one only
# with newer rows of a fair share of its size, so that no row is written often.
SMALL_BYTES = 128 << 20
LARGEST_SHARE = 4

_PREFIX = "segment=b"


class Segment(NamedTuple):
    """The folder of batches ``first`` to ``last``."""

    first: int
    last: int
    path: str


def committed(spark: SparkSession, table_dir: str) -> list[Segment]:
    """All finished segments of a table, replaced ones included."""
    root, fs = locate(spark, table_dir)
    found = []
    for status in fs.listStatus(root) if fs.exists(root) else []:
        folder = status.getPath()
        if folder.getName().startswith(_PREFIX) and fs.exists(locate(spark, f"{folder}/_SUCCESS")[0]):
            first, last, _ = folder.getName().removeprefix(_PREFIX).split("-")
            found.append(Segment(int(first), int(last), folder.toString()))
    return found


def live(spark: SparkSession, table_dir: str) -> list[Segment]:
    """The segments that together hold every batch once, oldest first."""
    chosen: list[Segment] = []
    for segment in sorted(committed(spark, table_dir), key=lambda s: (s.first, -s.last, s.path)):
        if not chosen or segment.first > chosen[-1].last:
            chosen.append(segment)
    return chosen


def read(spark: SparkSession, table_dir: str, schema: StructType, segments: Sequence[Segment] | None = None) -> DataFrame:
    """The rows of a table, or of some of its live segments."""
    segments = live(spark, table_dir) if segments is None else segments
    if not segments:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", table_dir).parquet(*[s.path for s in segments])
    return rows.select(*schema.names)


class SegmentWriter:
    """Appends the batches of one run to a table and folds what has gathered.

    ``merge`` reduces the rows of a fold, for example to their sums per key.
    With ``fold_after``, the table is folded whenever it has more segments.
    Replaced folders are deleted at the next fold, which leaves running readers
    time to finish, but only those that this writer made; older ones stay until
    whoever runs the storage removes them.
    """

    def __init__(
        self,
        table_dir: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        merge: Callable[[DataFrame], DataFrame] | None = None,
        fold_after: int | None = None,
    ) -> None:
        self.table_dir, self.schema, self.partition_by = table_dir.rstrip("/"), schema, list(partition_by)
        self.merge, self.fold_after = merge, fold_after
        self._made: list[str] = []

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        path = f"{self.table_dir}/{_PREFIX}{first}-{last}-{uuid.uuid4().hex[:8]}"
        write_folder(rows.select(*self.schema.names), path, self.partition_by)
        self._made.append(path)

    def append(self, rows: DataFrame, batch: int) -> None:
        """Write a batch, unless the table holds it: a stream that died before
        it noted the batch as done repeats it."""
        spark = rows.sparkSession
        if not any(s.first <= batch <= s.last for s in committed(spark, self.table_dir)):
            self._write(rows, batch, batch)
        if self.fold_after and len(live(spark, self.table_dir)) > self.fold_after:
            self.fold(spark)

    def fold(self, spark: SparkSession) -> bool:
        """Replace the newest segments by one; false when there is nothing to gain."""
        segments = live(spark, self.table_dir)
        self._remove_replaced(spark, segments)
        chosen: list[Segment] = []
        total = 0
        for segment in reversed(segments):
            path, fs = locate(spark, segment.path)
            size = fs.getContentSummary(path).getLength()
            if chosen and size > max(SMALL_BYTES, LARGEST_SHARE * total):
                break
            chosen.insert(0, segment)
            total += size
        if len(chosen) < 2:
            return False
        rows = read(spark, self.table_dir, self.schema, chosen)
        self._write(self.merge(rows) if self.merge else rows, chosen[0].first, chosen[-1].last)
        return True

    def _remove_replaced(self, spark: SparkSession, segments: Sequence[Segment]) -> None:
        names = {s.path.rsplit("/", 1)[-1] for s in segments}
        for path in [p for p in self._made if p.rsplit("/", 1)[-1] not in names]:
            remove(spark, path)
            self._made.remove(path)
