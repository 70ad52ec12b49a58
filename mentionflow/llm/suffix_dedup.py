"""Byte passages that documents repeat, by a distributed sort of suffixes.

Each chunk of documents sorts its suffixes and sends them as front-coded runs:
of every suffix only what differs from the one before it. Runs are combined by
a loser tree that knows how much each contender shares with the last suffix
taken, and so never compares those bytes again. In the merged order equal
passages lie next to each other, with the length they share between them.

Only suffixes at anchors (see ``repeats``) that are in more than one place
take part, each with the bytes just before it.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from mentionflow.llm import repeats
from mentionflow.llm.repeats import BYTE_VALUES, LAST, Anchors, Chunk, mixed
from mentionflow.llm.storage import read, stored
from mentionflow.session import job_dir

RUN = 16


def shared_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings of equal length that are
    known to agree in the first ``known`` bytes."""
    differ = int.from_bytes(a[known:], "big") ^ int.from_bytes(b[known:], "big")
    return len(a) - (differ.bit_length() + 7) // 8


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> tuple[list[int], list[int]]:
    """Merge sorted runs of ``(strings, prefix shared with the one before)``.

    Returns the run that each string of the merged order comes from, and the
    prefix each shares with the one before it. Every leaf's contender carries
    the prefix it shares with the string last taken. The longer prefix wins;
    only on a tie are bytes compared, from the end of that prefix on.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    strings = [iter(r[0]) for r in runs]
    prefixes = [iter(r[1]) for r in runs]
    now: list[bytes | None] = [next(s, None) for s in strings] + [None] * (size - len(runs))
    known = [-1 if s is None else 0 for s in now]
    for p in prefixes:
        next(p, None)

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's prefix is now that with the winner."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        if known[a] < 0:
            return a, b
        shared = shared_prefix(now[a], now[b], known[a])
        if now[a][shared:] > now[b][shared:]:
            a, b = b, a
        known[b] = shared
        return a, b

    losers, winners = [0] * size, [0] * size + [*range(size)]
    for i in range(size - 1, 0, -1):
        winners[i], losers[i] = play(winners[2 * i], winners[2 * i + 1])
    top, source, shared = winners[1] if size > 1 else 0, [], []
    while known[top] >= 0:
        source.append(top)
        shared.append(known[top])
        now[top] = next(strings[top], None)
        known[top] = -1 if now[top] is None else next(prefixes[top])
        i = (top + size) >> 1
        while i:
            top, losers[i] = play(top, losers[i])
            i >>= 1
    return source, shared


def front_coded(rows: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Of sorted byte rows the prefix each shares with the one before it, and
    the bytes after that prefix."""
    differ = rows[1:] != rows[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1]) if len(rows) > 1 else np.zeros(0, int)
    shared = np.concatenate([[0], shared]).astype(np.uint8)[: len(rows)]
    return shared, rows[np.arange(rows.shape[1]) >= shared[:, None]].tobytes()


def decoded(shared: np.ndarray, rest: bytes, width: int) -> np.ndarray:
    """The rows that ``front_coded`` made these from."""
    given = np.arange(width) >= shared[:, None]
    rows = np.zeros(given.shape, np.uint8)
    rows[given] = np.frombuffer(rest, np.uint8)
    last = np.maximum.accumulate(np.where(given, np.arange(len(shared))[:, None], 0), axis=0)
    return np.take_along_axis(rows, last, axis=0)


def _column(values: np.ndarray) -> bytes:
    return values.astype("<i8").tobytes()


class Suffixes:
    """A chunk's suffixes at repeated anchors, with the bytes before them.

    Of those that are equal with all their surroundings, the ones in the
    earliest document stand for the others, which it covers; so a passage
    that very many documents share stays small in every message.
    """

    def __init__(self, chunk: Chunk, again: list | None, length: int, n: int):
        self.length, before = length, length - min(RUN, length)
        found = anchors(chunk, length)
        which = np.flatnonzero(repeats.repeated(found, again, n))
        at, (last, first) = found.places[which], found.reach(which)
        owner = np.searchsorted(chunk.ends, at, side="right")
        # Bytes before and after that the suffix's own passages go over.
        self.left, self.right = first, length - last
        data = np.concatenate([np.zeros(before, np.uint8), chunk.array(), np.zeros(length, np.uint8)])
        around = np.lib.stride_tricks.sliding_window_view(data, before + length)[at] if len(at) else np.zeros((0, before + length), np.uint8)
        place = np.arange(-before, length)
        self.rows = np.where((place >= -self.left[:, None]) & (place < self.right[:, None]), around, 0).astype(np.uint8)
        # Suffix first, then what is before it: the order of the sort.
        self.rows = np.ascontiguousarray(np.concatenate([self.rows[:, before:], self.rows[:, :before]], axis=1))
        self.at, self.ids = at, chunk.ids[owner]
        whole = np.concatenate([self.rows, self.left[:, None].astype(np.uint8), self.right[:, None].astype(np.uint8)], axis=1)
        same = _ranks(whole)
        least = np.full(len(at) + 1, LAST)
        np.minimum.at(least, same, self.ids)
        self.first = self.ids == least[same]
        self.parts = repeats.split_by((found.hashes[which] % np.uint64(n)).astype(np.int64))

    def message(self, part: np.ndarray) -> bytes:
        """The suffixes of one bucket: how many, and the spans of those that
        others stand for; then the rest as a sorted, front-coded run."""
        done, run = part[~self.first[part]], part[self.first[part]]
        run = run[np.lexsort(_words(self.rows[run]).T[::-1])]
        spans = np.stack([self.at[done] - self.left[done], self.at[done] + self.right[done]])
        shared, rest = front_coded(self.rows[run])
        sides = np.stack([shared, self.left[run], self.right[run]]).astype(np.uint8)
        parts = _column(np.array([len(done), len(run)])), _column(spans), _column(self.ids[run]), _column(self.at[run])
        return zlib.compress(b"".join([*parts, sides.tobytes(), rest]), 1)


class Run:
    """What ``message`` wrote."""

    def __init__(self, data: bytes, width: int):
        data = zlib.decompress(data)
        d, m = np.frombuffer(data, "<i8", 2).tolist()
        self.spans = np.frombuffer(data, "<i8", 2 * d, 16).reshape(2, d)
        self.ids, self.at = np.frombuffer(data, "<i8", 2 * m, 16 + 16 * d).reshape(2, m)
        at = 16 + 16 * (d + m)
        self.shared, self.left, self.right = np.frombuffer(data, np.uint8, 3 * m, at).reshape(3, m)
        self.rows = decoded(self.shared, data[at + 3 * m :], width)


def _words(rows: np.ndarray) -> np.ndarray:
    """Byte rows as numbers that sort alike."""
    padded = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    padded[:, : rows.shape[1]] = rows
    return padded.view(">u8").astype(np.uint64)


def _ranks(rows: np.ndarray) -> np.ndarray:
    """A number for each row, the same for equal rows only."""
    words = _words(rows)
    order = np.lexsort(words.T[::-1])
    new = np.ones(len(rows), np.int64)
    new[1:] = (words[order][1:] != words[order][:-1]).any(axis=1)
    out = np.zeros(len(rows), np.int64)
    out[order] = np.cumsum(new)
    return out


def anchors(chunk: Chunk, length: int) -> Anchors:
    return Anchors.of(BYTE_VALUES[chunk.array()], chunk.starts, chunk.ends, min(RUN, length), length)


def covered(rows: np.ndarray, shared: np.ndarray, left: np.ndarray, right: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """For each suffix in merged order how far before it the first and the last
    passage start that an earlier document holds too; -1 if there are none.

    A passage that starts ``o`` bytes before a suffix is the suffix's first
    ``length - o`` bytes, equal where neighbours share as much, and the ``o``
    bytes before it, which are compared by hash.
    """
    most, least = np.full(len(ids), -1, np.int64), np.full(len(ids), -1, np.int64)
    before, longest = np.zeros(len(ids), np.uint64), np.maximum(shared, np.append(shared[1:], 0))
    for o in range(rows.shape[1] - length + 1):
        if o:
            with np.errstate(over="ignore"):
                before = mixed(before + BYTE_VALUES[rows[:, -o]])
        some = np.flatnonzero((left >= o) & (right >= length - o) & (longest >= length - o))
        if not len(some):
            continue
        group = np.cumsum(shared < length - o)[some].astype(np.uint64)
        with np.errstate(over="ignore"):
            key = mixed(before[some] + mixed(group))
        by_key = np.argsort(key)
        order, key = some[by_key], key[by_key]
        new = np.ones(len(order), bool)
        new[1:] = key[1:] != key[:-1]
        heads = np.flatnonzero(new)
        first = np.minimum.reduceat(ids[order], heads)[np.cumsum(new) - 1]
        hit = order[first < ids[order]]
        most[hit] = o
        least[hit] = np.where(least[hit] < 0, o, least[hit])
    return np.stack([most, least])


def repeated_passages(docs: DataFrame, folder: str, length: int = 50) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every row.

    A byte is removed if a string of ``length`` bytes over it, up to 127, also
    starts in a document with a smaller id. Null texts are empty. Null ids
    come after all others, and rows with equal ids don't count as earlier.
    """
    if not 1 <= length <= 127:
        raise ValueError("length must be from 1 to 127")
    table = repeats.chunks(docs, folder)
    n = repeats.buckets(table)
    width = 2 * length - min(RUN, length)
    kind = "chunk bigint, bucket int, data binary"

    def send(row):
        own = Suffixes(Chunk.read(row), row["again"], length, n)
        for b, part in own.parts.items():
            yield row["chunk"], b, own.message(part)

    def merge(group: pa.Table) -> pa.Table:
        parts = [Run(x, width) for x in group.column("data").to_pylist()]
        strings = [p.rows.tobytes() for p in parts]
        runs = [([s[i : i + width] for i in range(0, len(s), width)], p.shared.tolist()) for s, p in zip(strings, parts, strict=True)]
        source, shared = merge_runs(runs)
        # Strings of a run keep their order: a stable sort by run leads back to
        # the runs in a row, and its inverse from there to the merged order.
        back = np.argsort(source, kind="stable")
        order = np.argsort(back)
        rows, left, right, ids = (np.concatenate([getattr(p, x) for p in parts])[order] for x in ("rows", "left", "right", "ids"))
        found = covered(rows, np.array(shared, np.int64), left.astype(np.int64), right.astype(np.int64), ids, length)[:, back]
        out = []
        for p, (most, least) in zip(parts, np.split(found, np.cumsum([len(p.at) for p in parts])[:-1], axis=1), strict=True):
            hit = most >= 0
            spans = np.stack([(p.at - most)[hit], (p.at - least)[hit] + length])
            out.append(zlib.compress(_column(np.concatenate([p.spans, spans], axis=1)), 1))
        out = pa.array(out, pa.binary())
        return pa.table({"chunk": group.column("chunk"), "bucket": group.column("bucket"), "data": out})

    def remove(row):
        chunk = Chunk.read(row)
        gone = np.zeros(len(chunk.text) + 1, np.int32)
        for x in row["found"] or ():
            starts, ends = np.frombuffer(zlib.decompress(x["data"]), "<i8").reshape(2, -1)
            np.add.at(gone, starts, 1)
            np.add.at(gone, ends, -1)
        gone, data = np.cumsum(gone)[:-1] > 0, chunk.array()
        for i, a, b in zip(chunk.ids.tolist(), chunk.starts.tolist(), chunk.ends.tolist(), strict=True):
            part = gone[a:b]
            spans = int(part[:1].sum()) + int((part[1:] & ~part[:-1]).sum())
            yield None if i == LAST else i, b - a, int(part.sum()), spans, hashlib.sha256(data[a:b][~part].tobytes()).hexdigest()

    marked = stored(repeats.mark_repeated(table, lambda c: anchors(c, length), n), folder, "marked")
    answers = repeats.each_chunk(marked, send, kind).groupBy("bucket").applyInArrow(merge, kind)
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    return repeats.each_chunk(repeats.by_chunk(marked, answers, "found"), remove, schema)


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without repeated passages of 50 bytes."""
    return repeated_passages(read(spark, root, "documents"), job_dir(spark, "suffix-dedup"))
