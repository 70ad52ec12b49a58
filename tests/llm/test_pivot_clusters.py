"""Clusters against plain integer k-means."""

import hashlib
import math

import numpy as np

from mentionflow.llm import pivot_clusters

TYPES = "vec_id bigint, embedding array<float>, cluster string"


def plain_clusters(rows, width, k, rounds):
    usable = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
              if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    name = lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1])
    centroids = [v for _, v in sorted(usable, key=name)[:k]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    assign = lambda: [min((far(v, c), n) for n, c in enumerate(centroids)) for _, v in usable]
    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            mine = [v for (_, v), (_, c) in zip(usable, found, strict=True) if c == n]
            if mine:
                centroids[n] = [sum(x) // len(mine) for x in zip(*mine, strict=True)]
    found = assign()
    inertia = [sum(d for d, c in found if c == n) for n in range(len(centroids))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(i, c, d, inertia[c], sum(inertia), digest[c]) for (i, _), (d, c) in zip(usable, found, strict=True)]


def check(spark, folder, rows, **options):
    got = pivot_clusters.clusters(spark.createDataFrame([(*r, "x") for r in rows], TYPES), folder, width=4, **options)
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(plain_clusters(rows, 4, **options), key=key)


def test_clusters_equal_plain_ones(spark, scratch):
    rng = np.random.default_rng(4)
    middle = rng.normal(size=(6, 4)) * 3
    rows = [(i, [float(np.float32(x)) for x in middle[i % 6] + rng.normal(size=4)]) for i in range(400)]
    # Ties: the same few points again and again.
    rows += [(1000 + i, [float(i % 2), 0.0, 0.0, 0.0]) for i in range(60)]
    rows += [(7, rows[7][1]), (None, [1.0, 2.0, 3.0, 4.0]), (2000, None), (2001, []), (2002, [1.0, 2.0, 3.0])]
    rows += [(2003, [1.0, None, 0.0, 0.0]), (2004, [float("nan"), 0.0, 0.0, 0.0]), (2005, [0.0, float("-inf"), 0.0, 0.0])]
    check(spark, f"{scratch}/a", rows, k=9, rounds=3)
    check(spark, f"{scratch}/b", rows[:3], k=9, rounds=2)


def test_huge_components_and_empty_tables(spark, scratch):
    rows = [(i, [3e38 * (-1) ** i] * 4, "x") for i in range(5)]
    got = pivot_clusters.clusters(spark.createDataFrame(rows, TYPES), f"{scratch}/a", width=4, k=1)
    assert {r.vec_id for r in got.collect()} == set(range(5))
    none = pivot_clusters.clusters(spark.createDataFrame([], TYPES), f"{scratch}/b")
    assert none.collect() == [] and none.columns == got.columns
