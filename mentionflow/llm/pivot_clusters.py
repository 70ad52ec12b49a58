"""Embeddings grouped around centroids, with distances to fixed pivots kept.

Every vector's distance to a few pivots is stored once. By the triangle
inequality, the pivots then tell how far each centroid is at least, without
looking at the vector's components; only centroids that could still be the
nearest get an exact distance. Components are integers, so distances, ties and
means are exact and don't depend on how rows are split over tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm.storage import read, stored
from mentionflow.session import job_dir

PIVOTS = 8
SCALE = 64
# Largest component after scaling; squared distances of such vectors still fit 64 bits.
LARGEST = 1 << 27
# Distances are roots of exact integers; their error is far below this share.
SLACK = 1e-9


def whole_vectors(vectors: DataFrame, width: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col`` and ``v``, the components times ``SCALE`` rounded down, of
    every row with exactly ``width`` finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = (F.size(vector_col) == width) & F.forall(vector_col, finite)
    whole = lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int")
    return vectors.where(usable).select(id_col, F.transform(vector_col, whole).alias("v"))


def first_centroids(rows: DataFrame, k: int, seed: int, id_col: str) -> np.ndarray:
    """The vectors of the ``k`` ids with the smallest hash, in that order."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return np.array([r.v for r in rows.orderBy(digest, "v").limit(k).collect()], np.int64)


def far_apart(points: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` of the points, each the farthest from those before it."""
    chosen, left = [0], ((points - points[0]) ** 2).sum(axis=1)
    while len(chosen) < min(n, len(points)):
        chosen.append(int(left.argmax()))
        left = np.minimum(left, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
    return points[chosen]


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row of ``a`` from the vector ``b``."""
    gap = a - b
    return np.einsum("ij,ij->i", gap, gap)


def nearest(v: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid, the smaller one on ties,
    and the exact squared distance from it."""
    least = np.zeros((len(v), len(centroids)))
    for p, pivot in enumerate(pivots):
        of_centroids, of_vectors = np.sqrt(distances(centroids, pivot)), to_pivots[:, p : p + 1]
        np.maximum(least, np.abs(of_vectors - of_centroids) - SLACK * (of_vectors + of_centroids), out=least)
    cluster = least.argmin(axis=1)
    best = distances(v, centroids[cluster])
    for c, centroid in enumerate(centroids):
        open_ = np.flatnonzero((least[:, c] <= np.sqrt(best) * (1 + SLACK)) & (cluster != c))
        d = distances(v[open_], centroid)
        won = (d < best[open_]) | ((d == best[open_]) & (c < cluster[open_]))
        cluster[open_[won]], best[open_[won]] = c, d[won]
    return cluster, best


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _with_pivots(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``rows`` of an id and ``v`` with their distances ``to_pivots``."""

    def run(batches):
        for batch in batches:
            v = _matrix(batch.column(1), pivots.shape[1]).astype(np.int64)
            far = np.sqrt(np.stack([distances(v, p) for p in pivots], axis=1))
            ends = pa.array(np.arange(len(v) + 1, dtype=np.int32) * len(pivots))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, far.ravel())], ["id", "v", "to_pivots"])

    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, v array<int>, to_pivots array<double>")


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    v = _matrix(batch.column("v"), centroids.shape[1]).astype(np.int64)
    return v, *nearest(v, _matrix(batch.column("to_pivots"), len(pivots)), centroids, pivots)


def _moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of their vectors, rounded down,
    or unchanged without any. Each task sends one sum per centroid and component."""
    k, width = centroids.shape

    def run(batches):
        total = np.zeros((k, width + 1), np.int64)
        for batch in batches:
            v, cluster, _ = _assigned(batch, centroids, pivots)
            for c in np.unique(cluster):
                mine = v[cluster == c]
                total[c, :width] += mine.sum(axis=0)
                total[c, width] += len(mine)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    sums = table.select("v", "to_pivots").mapInArrow(run, "place bigint, total bigint")
    total = np.zeros(k * (width + 1), np.int64)
    for row in sums.groupBy("place").agg(F.sum("total").alias("total")).collect():
        total[row.place] = row.total
    total = total.reshape(k, width + 1)
    size = total[:, width:]
    return np.where(size > 0, total[:, :width] // np.maximum(size, 1), centroids)


def clusters(
    vectors: DataFrame,
    folder: str,
    width: int = 64,
    k: int = 16,
    rounds: int = 3,
    seed: int = 1,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``id_col``, ``cluster``, ``distance`` (squared), ``cluster_inertia``,
    ``inertia`` and ``centroid_sha256`` of every usable row of ``vectors``.

    Rows without exactly ``width`` finite components are left out; components
    beyond ``LARGEST / SCALE`` count as that. Repeated rows take part one by
    one, and a null id hashes as empty text does. With fewer than ``k`` usable
    rows each starts a centroid; without any there are no rows. Sums of
    distances that don't fit 64 bits are null. The driver holds the ``k``
    centroids and their sums only.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, width, id_col, vector_col)
    centroids = first_centroids(rows, k, seed, id_col)
    kind = rows.schema[0].dataType.simpleString()
    if not len(centroids):
        schema = f"`{id_col}` {kind}, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
        return spark.createDataFrame([], schema)
    pivots = far_apart(centroids, PIVOTS)
    table = stored(_with_pivots(rows, pivots), folder, "pivot-table")
    for _ in range(rounds):
        centroids = _moved(table, centroids, pivots)

    def run(batches):
        for batch in batches:
            _, cluster, distance = _assigned(batch, centroids, pivots)
            columns = [batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    final = stored(table.mapInArrow(run, f"id {kind}, cluster int, distance bigint"), folder, "assigned")
    inertia = {r.cluster: int(r.total) for r in final.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    fits = lambda total: total if total < 1 << 63 else None
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(c, fits(t), fits(sum(inertia.values())), digest[c]) for c, t in inertia.items()]
    named = spark.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    # One row per centroid.
    return final.join(F.broadcast(named), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The stored embeddings in 16 clusters after three rounds."""
    return clusters(read(spark, root, "embeddings"), job_dir(spark, "pivot-clusters"))
