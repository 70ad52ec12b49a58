"""Near-duplicate documents by the overlap of their word shingles.

Every set of shingles gets a SetSketch: registers that hold truncated minima
of its hashes on an exponential scale, so that similar sets agree in many of
them. Sets that agree in a whole band of registers are candidates. How often
their registers are equal, larger or smaller tells, jointly with the known set
sizes, how likely enough overlap is; what remains is confirmed on the full sets.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm.columns import row_key
from mentionflow.llm.components import components
from mentionflow.llm.storage import read, stored
from mentionflow.session import job_dir

# Sets that overlap by 0.8 share a band with a chance of 1 - 1e-6.
BANDS, ROWS = 42, 6
REGISTERS = BANDS * ROWS
# Each register value stands for minima smaller by this factor than the one before.
BASE = 1.1
# Log-likelihood by which another overlap must beat every sufficient one before
# a candidate is dropped: a chance of about 1e-6 to lose a true link.
MARGIN = 12.0
# Sets, and members of them, compared with others at once; a larger bucket is cut up.
LANES, MEMBERS = 512, 1 << 20
# A set that more than one row in so many has is a hot one; there can't be more
# of them than that, so they are broadcast.
HOT = 1000

_FACTORS = np.random.default_rng(1).integers(0, 1 << 31, REGISTERS, dtype=np.uint32) * 2 + 1


def shingle_hashes(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words of a UTF-8 text, or
    of all its words where there are fewer; A-Z count as a-z."""
    import xxhash

    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined, size = b" ".join(words), min(size, len(words))
    ends = [*accumulate(len(w) + 1 for w in words)]
    hash_of = xxhash.xxh3_64_intdigest
    return np.unique(np.array([hash_of(joined[a : b - 1]) for a, b in zip([0, *ends], ends[size - 1 :], strict=False)], np.uint64))


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The registers of a set: its least hash under each of many orders, as
    the exponent of an exponential variable."""
    small, least = (hashes >> np.uint64(32)).astype(np.uint32), np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    for part in np.array_split(small, -(-len(small) // 1024)):
        np.minimum(least, (_FACTORS[:, None] * part).min(axis=1), out=least)
    rate = -np.log1p(-(least + 0.5) / 2.0**32) / 20
    return np.clip(np.floor(1 - np.log(rate) / np.log(BASE)), 0, 255).astype(np.uint8)


def sketches(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``key`` (of the row), ``n`` (shingles), ``node`` (digest of the
    set, null without words) and ``registers`` of every row's whole text."""
    rows = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("key"), F.col(text_col).cast("binary").alias("text"))
    names = ["id", "key", "n", "node", "registers"]

    def run(batches):
        import xxhash

        for batch in batches:
            found = []
            for text in batch.column(2):
                hashes = shingle_hashes(text.as_py(), shingle)
                some = len(hashes) > 0
                found.append((len(hashes), xxhash.xxh3_128_digest(hashes) if some else None, sketch(hashes).tobytes() if some else None))
            n, node, registers = zip(*found, strict=True) if found else ((), (), ())
            columns = [batch.column(0), batch.column(1), pa.array(n, pa.int64()), pa.array(node, pa.binary()), pa.array(registers, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, key bigint, n bigint, node binary, registers binary")


def likely(above: np.ndarray, below: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, least: float) -> np.ndarray:
    """Whether sets of ``n_a`` and ``n_b`` members may overlap by ``least``.

    ``above`` and ``below`` count the registers in which the first set's value
    is larger and smaller. Their likelihood under a range of overlaps is
    compared with that under sufficient ones.
    """
    out = np.zeros(len(above), bool)
    near = np.flatnonzero(REGISTERS - above - below >= fewest_equal(least))
    for some in np.array_split(near, len(near) // 4096 + 1):
        out[some] = _likelier(above[some], below[some], n_a[some], n_b[some], least)
    return out


def _chance(x):
    """The chance that one of two registers is beyond the other when a share
    ``x`` of the members of both sets is in its set alone."""
    return -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)


def fewest_equal(least: float) -> int:
    """Equal registers below which an overlap of ``least`` is ruled out by
    their number alone, with the same margin."""
    p = 1 - 2 * _chance((1 - least) / 2)
    f = np.arange(1, REGISTERS) / REGISTERS
    gain = REGISTERS * (f * np.log(f / p) + (1 - f) * np.log((1 - f) / (1 - p)))
    return 1 + int(np.flatnonzero((gain > MARGIN) & (f < p)).max(initial=-1) + 1)


def _likelier(above: np.ndarray, below: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, least: float) -> np.ndarray:
    u = (n_a / (n_a + n_b))[:, None]
    most = np.minimum(u / (1 - u), (1 - u) / u)
    possible = most[:, 0] >= least - 1e-9

    def score(overlap):
        j = np.minimum(overlap, most)
        p, q = _chance(u - (1 - u) * j), _chance(1 - u - u * j)
        same = np.maximum(1 - p - q, 1e-9)
        equal = REGISTERS - above - below
        return (above[:, None] * np.log(p) + below[:, None] * np.log(q) + equal[:, None] * np.log(same)).max(axis=1)

    return possible & (score(np.linspace(least, 1, 12)[None]) >= score(np.linspace(0, least, 40)[None]) - MARGIN)


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, REGISTERS)


def likely_pairs(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Those of the pairs ``(u, v)`` whose sketches allow enough overlap."""
    side = lambda x: sets.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("registers").alias(f"r_{x}"))
    rows = pairs.join(side("u"), "u").join(side("v"), "v").select("u", "v", "n_u", "n_v", "r_u", "r_v")

    def run(batches):
        for batch in batches:
            a, b = _registers(batch.column(4)), _registers(batch.column(5))
            n_u, n_v = (batch.column(i).to_numpy() for i in (2, 3))
            yield batch.filter(pa.array(likely((a > b).sum(axis=1), (a < b).sum(axis=1), n_u, n_v, least))).select(["u", "v"])

    return rows.mapInArrow(run, "u binary, v binary")


def full_sets(nodes: DataFrame, sets: DataFrame, texts: DataFrame, shingle: int, folder: str) -> DataFrame:
    """``node`` and ``members``, the hashes of all its shingles, for ``nodes``.

    ``texts`` has the ``key`` and ``text`` of every row; each set is built from
    one row's text.
    """
    keys = sets.join(nodes.distinct(), "node", "left_semi").select("key")

    def run(batches):
        import xxhash

        for batch in batches:
            hashes = [shingle_hashes(text.as_py(), shingle) for text in batch.column(0)]
            ends = pa.array(np.cumsum([0, *map(len, hashes)]), pa.int32())
            members = np.concatenate([*hashes, np.zeros(0, np.uint64)]).view(np.int64)
            nodes = pa.array([xxhash.xxh3_128_digest(h) for h in hashes], pa.binary())
            yield pa.RecordBatch.from_arrays([nodes, pa.ListArray.from_arrays(ends, members)], ["node", "members"])

    chosen = texts.join(keys, "key", "left_semi").dropDuplicates(["key"]).select("text")
    return stored(chosen.mapInArrow(run, "node binary, members array<bigint>"), folder, "sets")


def confirmed(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``(u, v)`` whose full sets overlap by ``percent``."""
    side = lambda x: members.select(F.col("node").alias(x), F.col("members").alias(f"m_{x}"))
    shared = F.size(F.array_intersect("m_u", "m_v"))
    enough = 100 * shared >= percent * (F.size("m_u") + F.size("m_v") - shared)
    return pairs.join(side("u"), "u").join(side("v"), "v").where(enough).select("u", "v")


def buckets(sets: DataFrame) -> DataFrame:
    """``t``, ``k``, ``node`` and ``size`` for every set and band ``t``, whose
    values are hashed to ``k``, where ``size`` sets, more than one, have the same."""
    values = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda t: F.xxhash64(F.substring("registers", t * ROWS + 1, F.lit(ROWS))))
    rows = sets.select("node", F.posexplode(values).alias("t", "k"))
    shared = rows.groupBy("t", "k").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return rows.join(shared, ["t", "k"])


def hub_pairs(shared: DataFrame) -> DataFrame:
    """Each set ``v`` with the one ``u`` of its buckets that has most company.

    Copies of a text with changes of their own have less in common with each
    other than with the text they stem from, so that one comes first.
    """
    company = shared.groupBy("node").agg(F.sum("size").alias("company"))
    rows = shared.join(company, "node").select("t", "k", F.struct("company", "node").alias("x"))
    first = rows.groupBy("t", "k").agg(F.max("x").alias("first"))
    best = rows.join(first, ["t", "k"]).groupBy("x.node").agg(F.max("first").alias("first"))
    return best.select(F.col("first.node").alias("u"), F.col("node").alias("v")).where("u <> v")


def block_links(table: pa.Table, percent: int) -> list[tuple[int, int]]:
    """Pairs of places in ``table`` that join what sufficient overlap between
    different roots joins; fewer than one per row, however many overlap.

    Rows of part ``a`` are held against rows of part ``b``, but for pairs that
    share an earlier band than ``t`` and meet there.
    """
    t, a, b = (table.column(c)[0].as_py() for c in ("t", "a", "b"))
    part, n = table.column("part").to_numpy(), table.column("n").to_numpy()
    root = np.unique(np.array(table.column("root").to_pylist(), object), return_inverse=True)[1]
    values = _registers(table.column("registers"))
    meet = (part == a)[:, None] & (part == b) & (root[:, None] != root)
    pairs = np.argwhere(np.triu(meet) if a == b else meet)
    likely_ones = [pairs[:0]]
    for some in np.array_split(pairs, len(pairs) // 16384 + 1):
        x, y = values[some[:, 0]], values[some[:, 1]]
        new = ~(x == y)[:, : t * ROWS].reshape(len(some), t, ROWS).all(axis=2).any(axis=1)
        x, y, some = x[new], y[new], some[new]
        likely_ones.append(some[likely((x > y).sum(axis=1), (x < y).sum(axis=1), *n[some].T, percent / 100)])
    pairs = np.concatenate(likely_ones)
    if not len(pairs):
        return []
    members = table.column("members").combine_chunks()
    code = np.unique(members.flatten().to_numpy(), return_inverse=True)[1]
    sets = np.split(code, np.cumsum(n)[:-1])
    mine, found = np.zeros(len(code), bool), []
    for i, others in zip(*_grouped(pairs), strict=True):
        mine[sets[i]] = True
        for j in others.tolist():
            if root[i] != root[j]:
                both = int(mine[sets[j]].sum())
                if 100 * both >= percent * (n[i] + n[j] - both):
                    found.append((i, j))
                    root[root == root[j]] = root[i]
        mine[sets[i]] = False
    return found


def _grouped(pairs: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    """The first places of pairs in rising order, and the second ones of each."""
    first, start = np.unique(pairs[:, 0], return_index=True)
    return first.tolist(), np.split(pairs[:, 1], start[1:])


def links_across(rows: DataFrame, sets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links ``(u, v)`` that join what sufficient overlap joins among ``rows``
    of ``t``, ``k``, ``node`` and ``root`` that share a bucket but no root.

    A large bucket is cut into parts, by number and by length of its sets, and
    every two parts meet in a task of their own.
    """
    rows = rows.join(sets.select("node", "n", "registers"), "node")
    lots = F.greatest(F.count(F.lit(1)) / LANES, F.sum("n") / MEMBERS)
    parts = rows.groupBy("t", "k").agg(F.ceil(lots).cast("int").alias("parts"))
    rows = rows.join(parts, ["t", "k"]).withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.withColumns({"a": F.least("part", "other"), "b": F.greatest("part", "other")})
    rows = rows.join(members, "node").select("t", "k", "a", "b", "part", "node", "root", "n", "registers", "members")

    def compare(table: pa.Table) -> pa.Table:
        u, v = np.array(block_links(table, percent), np.int64).reshape(-1, 2).T
        node = table.column("node")
        return pa.table({"u": node.take(pa.array(u)), "v": node.take(pa.array(v))})

    return rows.groupBy("t", "k", "a", "b").applyInArrow(compare, "u binary, v binary")


def overlapping(docs: DataFrame, folder: str, shingle: int = 4, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Rows are linked where the sets of their word shingles overlap by
    ``percent`` of their union. ``component_id`` is the smallest id that links
    lead to, the row's own included, and ``kept`` tells whether it is the row's
    own. Rows without words are linked with nothing. A null id never names a
    component, unless all its ids are null; repeated ids give a row each.

    Rows with the same set count as one. Each set is first held against one that
    it shares a bucket with, which joins most of a large group; then only sets
    of different groups that share a bucket are compared.
    """
    rows = stored(sketches(docs, shingle, id_col, text_col), folder, "sketches")
    same = rows.where("node IS NOT NULL").groupBy("node")
    sets = same.agg(*[F.min(c).alias(c) for c in ("id", "key", "n", "registers")], F.count(F.lit(1)).alias("copies"))
    sets = stored(sets, folder, "distinct")
    texts = docs.select(row_key(id_col, text_col).alias("key"), F.col(text_col).cast("binary").alias("text"))

    shared = stored(buckets(sets), folder, "buckets")
    pairs = stored(likely_pairs(hub_pairs(shared), sets, percent / 100), folder, "pairs")
    nodes = pairs.select(F.col("u").alias("node")).union(pairs.select("v"))
    members = full_sets(nodes, sets, texts, shingle, f"{folder}/first")
    close = stored(confirmed(pairs, members, percent), folder, "links")
    stars = components(close, f"{folder}/first")

    root = lambda stars: F.coalesce(stars["v"], "node").alias("root")
    rooted = shared.join(stars, shared["node"] == stars["u"], "left").select("t", "k", "node", root(stars))
    mixed = rooted.groupBy("t", "k").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x <> y").select("t", "k")
    rooted = stored(rooted.join(mixed, ["t", "k"], "left_semi"), folder, "mixed")
    members = full_sets(rooted.select("node"), sets, texts, shingle, f"{folder}/second")
    stars = components(close.union(links_across(rooted, sets, members, percent)), f"{folder}/second")

    rooted = sets.join(stars, sets["node"] == stars["u"], "left").select("node", "id", "copies", root(stars))
    names = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    named = stored(rooted.join(names, "root").select("node", "copies", "component_id"), folder, "named")
    hot = F.col("copies") * HOT > rows.count()
    common = F.broadcast(named.where(hot).drop("copies"))
    wordless = rows.where("node IS NULL").withColumn("component_id", F.col("id"))
    often = rows.join(common, "node")
    rest = rows.join(common, "node", "left_anti").join(named.where(~hot).drop("copies"), "node")
    found = wordless.unionByName(often).unionByName(rest)
    kept = F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id", kept)


def overlapping_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the smallest id among those whose 4-word shingles
    overlap with it by 0.8 or more, directly or through others."""
    return overlapping(read(spark, root, "documents"), job_dir(spark, "setsketch"))
