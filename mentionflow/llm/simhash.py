"""Near-duplicate documents by the bit distance of their SimHash fingerprints."""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm.components import components
from mentionflow.llm.storage import read, stored
from mentionflow.session import job_dir

BITS = 64
# Fingerprints compared with each other at once; a larger block is cut up.
LANES = 4096


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a UTF-8 text: a bit is set if it is set in over half of
    the hashes of its word shingles. Zero for a text without words."""
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = [*accumulate(len(w) + 1 for w in words)]
    hash_of = xxhash.xxh64_intdigest
    spans = zip([0, *ends], ends[size - 1 :], strict=False)
    hashes = np.array([hash_of(joined[a : b - 1], 42) for a, b in spans], dtype=">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the fingerprint ``fp`` (bigint) of every row's whole text."""
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def run(batches):
        for batch in batches:
            found = [fingerprint(x.as_py(), shingle) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["id", "fp"])

    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, fp bigint").withColumnRenamed("id", id_col)


def block_masks(n: int, radius: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``radius`` agree under
    at least one of them.

    The bits are cut into more than ``radius`` stretches, so that some always
    stay equal; a mask covers one choice of those. More stretches make masks
    of more bits, hence smaller blocks, at the price of more masks: as few are
    taken as keep the mean block of ``n`` fingerprints below ``LANES``.
    """
    wanted = max(1, (4 * n // LANES).bit_length())
    for parts in range(radius + 1, BITS + 1):
        bits = [range(BITS * i // parts, BITS * (i + 1) // parts) for i in range(parts)]
        masks = [[b for i in c for b in bits[i]] for c in combinations(range(parts), parts - radius)]
        if min(map(len, masks)) >= wanted or parts == radius + 4:
            return [sum(1 << b for b in m[:wanted]) for m in masks]
    raise ValueError(f"radius must be below {BITS}")


def _planes(values: np.ndarray) -> np.ndarray:
    """Row b holds bit b of every value, one lane each, packed into words."""
    lanes = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    lanes[: len(values)] = values
    bits = np.unpackbits(lanes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def near_lanes(queries: np.ndarray, values: np.ndarray, radius: int, skip: np.ndarray) -> np.ndarray:
    """For each query a packed row of bits, one per value within ``radius``.

    Distances of all values to a query are kept as vertical counters: one word
    operation adds a bit plane to 64 of them, two planes at a time through a
    carry-save adder. A query's block is abandoned as soon as every lane is
    beyond the radius. ``skip`` marks lanes that are not wanted.
    """
    planes, depth = _planes(values), (radius + 1).bit_length()
    out, live, far = np.zeros_like(skip), np.arange(len(queries)), skip.copy()
    # Counters start so that they overflow into ``far`` at radius + 1.
    start = (1 << depth) - radius - 1
    counts = [np.full_like(far, np.uint64(2**64 - 1) if start >> i & 1 else np.uint64(0)) for i in range(depth)]
    for b in range(0, BITS, 2):
        flip = [(np.uint64(0) - (queries[live] >> np.uint64(b + i) & np.uint64(1)))[:, None] for i in (0, 1)]
        x, y = planes[b] ^ flip[0], planes[b + 1] ^ flip[1]
        both = x ^ y
        carry = (x & y) | (both & counts[0])
        counts[0] ^= both
        for c in counts[1:]:
            c ^= carry
            carry &= ~c
        far |= carry
        if b % 8 == 6 and b > 12:
            on = (far != np.uint64(2**64 - 1)).any(axis=1)
            if not on.all():
                live, far, counts = live[on], far[on], [c[on] for c in counts]
                if not len(live):
                    return out
    out[live] = ~far
    return out


def _forest(near: np.ndarray, n: int) -> list[tuple[int, int]]:
    """Edges (node, root) that connect what the adjacency rows ``near`` do."""
    edges, left = [], near.any(axis=1)
    unseen = np.full(near.shape[1], np.uint64(2**64 - 1))
    for root in np.flatnonzero(left):
        if not left[root]:
            continue
        front = np.array([root])
        unseen[root >> 6] &= ~(np.uint64(1) << np.uint64(root & 63))
        while len(front):
            left[front] = False
            reach = np.bitwise_or.reduce(near[front], axis=0) & unseen
            unseen &= ~reach
            front = np.flatnonzero(np.unpackbits(reach.view(np.uint8), bitorder="little")[:n])
            edges += [(int(x), int(root)) for x in front]
    return edges


def block_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all values within ``radius`` of each other; fewer
    than one per value, however many of them lie close together."""
    n, words = len(values), -(-len(values) // 64)
    skip = np.zeros((n, words), np.uint64)
    skip[np.arange(n), np.arange(n) >> 6] = np.uint64(1) << (np.arange(n).astype(np.uint64) & np.uint64(63))
    if n % 64:
        skip[:, -1] |= np.uint64(2**64 - 1) << np.uint64(n % 64)
    edges = _forest(near_lanes(values, values, radius, skip), n)
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return values[a], values[b]


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(u, v)`` that connect all fingerprints within ``radius``.

    ``prints`` has distinct values in ``fp``. They meet in blocks that agree
    under a mask. A block of more than ``LANES`` values is cut into parts, and
    each pair of parts is compared on its own, so no task holds a whole one.
    """
    masks = block_masks(prints.count(), radius)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("t"), F.col("fp").bitwiseAND(F.lit(m)).alias("k")) for i, m in enumerate(signed)])
    rows = prints.select("fp", F.explode(keys).alias("b")).select("b.t", "b.k", "fp")
    large = rows.groupBy("t", "k").count().where(F.col("count") > LANES // 2)
    parts = large.select("t", "k", F.ceil(F.col("count") / (LANES // 4)).cast("int").alias("parts"))
    rows = rows.join(parts, ["t", "k"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("fp"), "parts").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    pairs = rows.withColumn("other", other).where("parts = 1 or part <> other").select(
        "t", "k", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"), "fp"
    )

    def compare(table: pa.Table) -> pa.Table:
        values = table.column("fp").to_numpy().view(np.uint64)
        u, v = block_links(values, radius) if len(values) > 1 else (values[:0], values[:0])
        return pa.table({"u": u.view(np.int64), "v": v.view(np.int64)})

    return pairs.groupBy("t", "k", "a", "b").applyInArrow(compare, "u bigint, v bigint")


def near_duplicates(
    docs: DataFrame, shingle: int, radius: int, folder: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``fp`` and ``component_id`` for every row of ``docs``.

    Rows whose fingerprints differ in at most ``radius`` bits are linked, and
    ``component_id`` is the smallest id that links lead to, the row's own
    included. A null text counts as empty; empty texts have fingerprint zero.
    Rows with a null id take part like any other but never name a component;
    repeated ids give a row each. An empty table gives no rows.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col), folder, "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min(id_col).alias("least")), folder, "distinct")
    stars = components(links(distinct.select("fp"), radius), folder)
    root = F.coalesce("v", "fp").alias("root")
    rooted = distinct.join(stars.withColumnRenamed("u", "fp"), "fp", "left").select("fp", root, "least")
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(rooted.join(named, "root").select("fp", "component_id"), "fp").select(id_col, "fp", "component_id")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint over 4-word shingles, and the smallest id
    among the documents that links of 4 or fewer differing bits lead to."""
    found = near_duplicates(read(spark, root, "documents"), 4, 4, job_dir(spark, "simhash"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
