"""Finding candidates for repeated stretches over all documents.

Two equal stretches of ``length`` units (bytes or words) contain the same
shorter runs, so the run with the smallest hash in one is also in the other.
Such runs, a few per stretch, are the anchors of a text. An anchor found only
once in all documents rules out every stretch it stands for; what is left for
the exact comparison is little more than the real repeats.

Documents are kept in chunks of a few megabytes, which tasks handle as arrays.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionflow.llm.storage import stored

# Text in a chunk, in bytes; a longer document is a chunk by itself.
CHUNK = 4 << 20
# Text whose anchors are compared by one task, in bytes.
BUCKET = 8 << 20
LAST = np.iinfo(np.int64).max
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * _BASE)


def run_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` units from each place on, for as many places
    as have them; runs of double length are put together from two."""
    out, done, power, size, part = None, 0, _BASE, 1, units
    total = max(0, len(units) - length + 1)
    while True:
        if length & size:
            piece = part[done : done + total]
            out = piece.copy() if out is None else out * power + piece
            done += size
        if done == length:
            return out
        part, size = part[:-size] * power + part[size:], 2 * size
        power = power * power


def sliding(smaller, values: np.ndarray, width: int) -> np.ndarray:
    """``smaller`` (minimum or maximum) of each window of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values, size = smaller(values[:-size], values[size:]), 2 * size
    return smaller(values[: len(values) - (width - size)], values[width - size :])


@dataclass
class Anchors:
    """Of a chunk's units: the rank of the run at each place, the lowest one in
    each stretch, the anchors' places, and the hashes of their runs."""

    ranks: np.ndarray  # 32 bits are enough to choose by, and faster
    least: np.ndarray
    places: np.ndarray
    hashes: np.ndarray
    width: int

    @classmethod
    def of(cls, units: np.ndarray, starts: np.ndarray, ends: np.ndarray, run: int, length: int) -> Anchors:
        """``starts`` and ``ends`` bound the documents; no stretch crosses them."""
        width, n = length - run + 1, len(units)
        if n < length:
            none = np.zeros(0, np.uint32)
            return cls(none, none, np.zeros(0, np.int64), np.zeros(0, np.uint64), width)
        with np.errstate(over="ignore"):
            hashes = run_hashes(units, run)
            ranks = (((hashes ^ (hashes >> np.uint64(32))) * _BASE) >> np.uint64(32)).astype(np.uint32)
        least = sliding(np.minimum, ranks, width)
        inside = np.zeros(n + 1, np.int32)
        full = ends - starts >= length
        np.add.at(inside, starts[full], 1)
        np.add.at(inside, ends[full] - length + 1, -1)
        least[np.cumsum(inside)[: len(least)] == 0] = 0
        around = np.pad(least, width - 1)
        places = np.flatnonzero((sliding(np.maximum, around, width) == ranks) & (ranks != 0))
        return cls(ranks, least, places, mixed(hashes[places]), width)

    def reach(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far before each of the anchors the last and the first stretch
        start that it stands for. Equal stretches have equal anchors at equal
        places, so an anchor has to be compared for its own stretches only."""
        at = self.places[which]
        own = np.pad(self.least, self.width - 1)[at[:, None] + self.width - 1 - np.arange(self.width)] == self.ranks[at][:, None]
        return own.argmax(axis=1), self.width - 1 - own[:, ::-1].argmax(axis=1)

    def repeated_stretches(self, again: np.ndarray) -> np.ndarray:
        """Places of the stretches whose anchors are marked in ``again``."""
        if not len(self.places):
            return self.places
        marked = np.full(len(self.ranks), 2**32 - 1, np.uint32)
        marked[self.places[again]] = self.ranks[self.places[again]]
        return np.flatnonzero((sliding(np.minimum, marked, self.width) == self.least) & (self.least != 0))


@dataclass
class Chunk:
    """Some documents' texts in one array, a line feed after each."""

    key: int
    ids: np.ndarray  # null ids come last in the order of documents
    starts: np.ndarray
    ends: np.ndarray
    text: bytes

    @classmethod
    def read(cls, row: dict) -> Chunk:
        ends = np.cumsum(np.array(row["sizes"], np.int64) + 1) - 1
        ids = np.array([LAST if i is None else i for i in row["ids"]], np.int64)
        return cls(row["chunk"], ids, ends - np.array(row["sizes"], np.int64), ends, zlib.decompress(row["text"]))

    def array(self) -> np.ndarray:
        return np.frombuffer(self.text, np.uint8)


def chunks(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents in stored chunks: ``chunk, ids, sizes, text``."""
    rows = docs.select(F.col(id_col).cast("bigint"), F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
    names = ["part", "ids", "sizes", "text"]

    def gather(batches):
        ids, texts, size = [], [], 0

        def flush(part):
            text = zlib.compress(b"\n".join([*texts, b""]), 1)
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            values = [[part], [ids], [[*map(len, texts)]], [text]]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], names)

        part = 0
        for batch in batches:
            for i, t in zip(batch.column(0), batch.column(1), strict=True):
                ids.append(i.as_py())
                texts.append(t.as_py())
                size += len(texts[-1])
                if size >= CHUNK:
                    yield flush(part)
                    part, ids, texts, size = part + 1, [], [], 0
        if texts:
            yield flush(part)

    made = rows.mapInArrow(gather, "part bigint, ids array<bigint>, sizes array<bigint>, text binary")
    return stored(made.select(F.monotonically_increasing_id().alias("chunk"), "ids", "sizes", "text"), folder, "chunks")


def buckets(table: DataFrame) -> int:
    """Into how many parts the work on all chunks is cut."""
    total = table.select(F.sum(F.expr("aggregate(sizes, 0L, (a, x) -> a + x)"))).first()[0]
    return max(1, -(-(total or 0) // BUCKET))


def split_by(bucket: np.ndarray) -> dict[int, np.ndarray]:
    """For each bucket that occurs the places that have its number, in order."""
    order = np.argsort(bucket, kind="stable")
    numbers, heads = np.unique(bucket[order], return_index=True)
    return dict(zip(numbers.tolist(), np.split(order, heads[1:]), strict=False))


def each_chunk(table: DataFrame, make, schema: str) -> DataFrame:
    """Rows that ``make`` yields, as tuples, for each row of chunks."""

    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    arrow = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, schema.split(","))])

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                rows = [*make(batch.slice(i, 1).to_pylist()[0])]
                if rows:
                    columns = [pa.array(v, f.type) for v, f in zip(zip(*rows, strict=True), arrow, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, names=arrow.names)

    return table.mapInArrow(run, schema)


def by_chunk(table: DataFrame, answers: DataFrame, name: str) -> DataFrame:
    """Add to each chunk its answers, an array of ``(bucket, data)``."""
    own = answers.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "data")).alias(name))
    return table.join(own, "chunk", "left")


def anchor_messages(found: Anchors, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, dict[int, np.ndarray]]:
    """The distinct hashes of the anchors, which of them each anchor has, how
    often each is there, and their places by bucket."""
    values, which, count = np.unique(found.hashes, return_inverse=True, return_counts=True)
    return values, which, count, split_by((values % np.uint64(n)).astype(np.int64))


def mark_repeated(table: DataFrame, anchors_of, n: int) -> DataFrame:
    """Add ``again`` to each chunk: for each bucket, packed bits that tell
    which of the chunk's distinct anchors are in other chunks too.

    Each chunk sends a hash once, however often it has it, so a passage that
    a third of all documents share is no more than one row of each chunk.
    """

    def send(row):
        values, _, _, parts = anchor_messages(anchors_of(Chunk.read(row)), n)
        for b, at in parts.items():
            yield row["chunk"], b, (values[at] >> np.uint64(32)).astype("<u4").tobytes()

    def compare(group: pa.Table) -> pa.Table:
        data = group.column("data").to_pylist()
        values = np.frombuffer(b"".join(data), "<u4")
        _, which, count = np.unique(values, return_inverse=True, return_counts=True)
        ends = np.cumsum([len(x) // 4 for x in data])[:-1]
        bits = [np.packbits(x).tobytes() for x in np.split(count[which] > 1, ends)]
        return pa.table({"chunk": group.column("chunk"), "bucket": group.column("bucket"), "data": pa.array(bits, pa.binary())})

    kind = "chunk bigint, bucket int, data binary"
    answers = each_chunk(table, send, kind).groupBy("bucket").applyInArrow(compare, kind)
    return by_chunk(table, answers, "again")


def repeated(found: Anchors, answers: list | None, n: int) -> np.ndarray:
    """For each anchor whether it's repeated anywhere, from ``again``."""
    _, which, count, parts = anchor_messages(found, n)
    again = count > 1
    for x in answers or ():
        at = parts[x["bucket"]]
        again[at] |= np.unpackbits(np.frombuffer(x["data"], np.uint8), count=len(at)).astype(bool)
    return again[which]
