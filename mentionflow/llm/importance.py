"""Documents drawn so that their wording resembles a target collection.

Words and runs of words are hashed into buckets. How much more often a bucket
occurs in the target than in the documents says what a document gains by each
of its features. A draw without replacement then takes documents in proportion
to their weight: the highest sums of weight and Gumbel noise.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm.storage import read, stored
from mentionflow.operators.ranking import positions
from mentionflow.session import job_dir

BUCKETS = 10_000
# Longest run of words that counts as a feature.
RUN = 3
# Bytes of text whose features are hashed together.
SLICE = 1 << 21

# Lower-cases A-Z; every other ASCII character but digits and a-z becomes a space.
_LETTERS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def _crc_table() -> np.ndarray:
    """What a byte adds to a CRC-32 (reflected polynomial 0xEDB88320)."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (table >> 1)
    return table


_CRC = _crc_table()


def span_crcs(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The CRC-32 of every stretch ``data[start:start + length]`` of bytes.

    Stretches of equal length form a matrix, one row each. All its CRCs advance
    together, a column of bytes at a time, and go back to their places.
    """
    out = np.empty(len(start), np.uint32)
    order = np.argsort(length, kind="stable")
    sizes, first = np.unique(length[order], return_index=True)
    for size, rows in zip(sizes.tolist(), np.split(order, first[1:]), strict=True):
        if 8 * len(rows) < size:  # a few very long ones: a matrix of hardly any rows
            out[rows] = [zlib.crc32(data[s : s + size]) for s in start[rows].tolist()]
            continue
        columns = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, size)[start[rows]].T)
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in columns:
            crc = _CRC[(crc ^ column) & 0xFF] ^ (crc >> 8)
        out[rows] = ~crc
    return out


def feature_buckets(texts: list[bytes], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words per text, and for every feature of ``texts`` the place of its
    text and its bucket. Each distinct feature is hashed once."""
    parts = [t.translate(_LETTERS).split() for t in texts]
    n_words = np.array([len(p) for p in parts], np.int64)
    words = [w for p in parts for w in p]
    if not words:
        return n_words, np.zeros(0, np.int64), np.zeros(0, np.int64)
    data = np.frombuffer(b" ".join(words), np.uint8)
    doc = np.repeat(np.arange(len(texts)), n_words)
    length = np.fromiter(map(len, words), np.int64, len(words))
    end = np.cumsum(length + 1) - 1
    start = end - length
    names = np.empty(len(words), object)
    names[:] = words
    code, known = pd.factorize(names)
    run, docs, found = code, [], []
    for n in range(1, RUN + 1):
        if n > 1:
            # A run's number follows from that of the run one word shorter and its last word.
            run, _ = pd.factorize(run[:-1] * len(known) + code[n - 1 :])
        if not len(run):
            break
        sample = np.empty(run.max() + 1, np.int64)
        sample[run] = np.arange(len(run))
        crcs = span_crcs(data, start[sample], end[sample + n - 1] - start[sample])
        whole = doc[: len(run)] == doc[n - 1 :]
        docs.append(doc[: len(run)][whole])
        found.append((crcs % buckets).astype(np.int64)[run[whole]])
    return n_words, np.concatenate(docs), np.concatenate(found)


def _slices(column: pa.Array):
    """The texts of a column, as many at once as fit a slice; null is empty."""
    part, size = [], 0
    for text in column:
        text = text.as_py() or b""
        if part and size + len(text) > SLICE:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket.

    Every task adds up its own texts; one row per bucket reaches the driver.
    """

    def run(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in _slices(batch.column(0)):
                total += np.bincount(feature_buckets(part, buckets)[2], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select(F.col(text_col).cast("binary")).mapInArrow(run, "bucket bigint, n bigint")
    out = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier each bucket is in the
    target than in the corpus, one added to every count."""
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    ratio = lambda s, t: float((t + 1) * (all_corpus + n)) / float((s + 1) * (all_target + n))
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)])


def weights(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words``, ``n_features`` and ``weight``, the sum of the
    gains of all its features, for every row."""
    rows = docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("text"))

    def run(batches):
        for batch in batches:
            found = [np.zeros((3, 0), np.int64)]
            for part in _slices(batch.column(1)):
                n_words, doc, bucket = feature_buckets(part, len(gains))
                total = np.zeros(len(part), np.int64)
                np.add.at(total, doc, gains[bucket])
                found.append(np.stack([n_words, np.bincount(doc, minlength=len(part)), total]))
            columns = [batch.column(0), *map(pa.array, np.concatenate(found, axis=1))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_features", "weight"])

    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_words bigint, n_features bigint, weight bigint").withColumnRenamed("id", id_col)


def gumbel_noise(name: Column, seed: int) -> Column:
    """Thousandths of a Gumbel draw that depends on ``name`` and ``seed`` only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(name.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(2**32))
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    folder: str,
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id_col``, ``n_features``, ``weight``, ``score`` and ``rank`` for every
    row of ``docs``.

    ``percent`` of the rows with ``min_words`` or more are drawn, rounded down;
    ``rank`` is a drawn row's place by falling score, ties to the smaller id,
    and null for the rest. Null texts have no features and weigh nothing. A
    null id draws its noise as empty text does and comes first among ties;
    repeated rows are drawn one by one. Without target texts all buckets are
    held against one another evenly; an empty table gives no rows.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    scored = weights(docs, gains, id_col, text_col).withColumn("score", F.col("weight") + gumbel_noise(F.col(id_col), seed))
    scored = stored(scored, folder, "scored")
    long_enough = F.col("n_words") >= min_words
    drawn = percent * scored.where(long_enough).count() // 100
    order = [F.col("score").desc(), F.col(id_col).asc_nulls_first(), F.col("n_features"), F.col("weight")]
    ranked = positions(scored.where(long_enough), [], order, "rank", max_groups=1)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.where(~long_enough).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(rest).select(id_col, "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's weight towards the wording of the benchmark items, and
    the places of the twentieth of them that is drawn."""
    return resample(read(spark, root, "documents"), read(spark, root, "benchmark"), job_dir(spark, "importance"))
