"""Word passages that documents repeat, by relative Lempel-Ziv parsing.

The reference of a phrase of ``window`` words is its earliest place in all
documents. An index of the references, cut into buckets by the phrases' hashes,
answers where each phrase of a document was first. Documents are then parsed
greedily into factors, stretches that follow one reference text word by word.
A factor is at least one phrase long, and what factors cover is removed.
"""

from __future__ import annotations

import hashlib
import zlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm import repeats
from mentionflow.llm.repeats import BYTE_VALUES, LAST, Anchors, Chunk, mixed
from mentionflow.llm.storage import read, stored
from mentionflow.session import job_dir

RUN = 6
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def word_units(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash for each word of a chunk, and where each document's words start
    and end among them."""
    data = chunk.array()
    space = _SPACE[data]
    edge = np.flatnonzero(np.diff(np.concatenate([[True], space]).astype(np.int8)))
    first, last = edge[::2], edge[1::2]  # every text has a line feed after it
    base = np.uint64(0xD6E8FEB86659FD93)
    with np.errstate(over="ignore"):
        powers = np.multiply.accumulate(np.full(len(data), base))
        back = np.multiply.accumulate(np.full(len(data), np.uint64(pow(int(base), -1, 1 << 64))))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUES[data] * powers)])
        units = mixed((sums[last] - sums[first]) * back[first]) if len(first) else np.zeros(0, np.uint64)
    return units, np.searchsorted(first, chunk.starts), np.searchsorted(first, chunk.ends)


def _planes(values: np.ndarray) -> bytes:
    """Numbers byte plane by byte plane, which packs small ones well."""
    return values.view(np.uint8).reshape(len(values), 8).T.tobytes()


def _numbers(data: bytes, columns: int) -> np.ndarray:
    """The ``columns`` arrays of numbers that ``_planes`` wrote, one after another."""
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(columns, 8, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u8")[..., 0]


def with_references(table: DataFrame, window: int, folder: str) -> DataFrame:
    """Add ``found`` to each chunk: for each bucket of the index the reference
    of each phrase the chunk asked for.

    A reference is the earliest place of a phrase, by document and word. It is
    given as how far its document's id lies before that of the chunk's own
    first place, and its word; both are zero if the two are the same place.
    """
    n = repeats.buckets(table)

    def send(row):
        own = Phrases(Chunk.read(row), row["again"], window, n)
        for b, at in own.parts.items():
            keys = np.diff(own.keys[at], prepend=np.uint64(0))  # in ascending order
            yield row["chunk"], b, zlib.compress(_planes(keys) + _planes(own.ids[at]) + _planes(own.words[at]), 1)

    def look_up(group: pa.Table) -> pa.Table:
        data = [_numbers(x, 3) for x in group.column("data").to_pylist()]
        keys = np.concatenate([np.cumsum(x[0], dtype=np.uint64) for x in data])
        ids, words = np.concatenate([x[1:] for x in data], axis=1).view(np.int64)
        order = np.lexsort((words, ids, keys))
        new = np.ones(len(order), bool)
        new[1:] = np.diff(keys[order]) != 0
        reference = np.empty(len(order), np.int64)
        reference[order] = order[new][np.cumsum(new) - 1]
        before = (ids.view(np.uint64) - ids[reference].view(np.uint64)).view(np.int64)
        word = np.where(before == 0, 0, words[reference])
        ends = np.cumsum([x.shape[1] for x in data])[:-1]
        out = [zlib.compress(_planes(x) + _planes(y), 1) for x, y in zip(np.split(before, ends), np.split(word, ends), strict=True)]
        return pa.table({"chunk": group.column("chunk"), "bucket": group.column("bucket"), "data": pa.array(out, pa.binary())})

    def anchors_of(chunk):
        return Anchors.of(*word_units(chunk), min(RUN, window), window)

    marked = stored(repeats.mark_repeated(table, anchors_of, n), folder, "marked")
    kind = "chunk bigint, bucket int, data binary"
    answers = repeats.each_chunk(marked, send, kind).groupBy("bucket").applyInArrow(look_up, kind)
    return repeats.by_chunk(marked, answers, "found").withColumn("n", F.lit(n))


class Phrases:
    """The phrases of a chunk that may be repeated.

    ``places`` and ``owner``: where each starts, and in which document, in order
    of document and word. ``which``: the distinct phrase at each place. Of every
    distinct one the key, the first place here (``first``), and that place's
    document id and word. ``parts``: the distinct ones by bucket of the index.
    """

    def __init__(self, chunk: Chunk, again: list | None, window: int, n: int):
        units, self.starts, self.ends = word_units(chunk)
        found = Anchors.of(units, self.starts, self.ends, min(RUN, window), window)
        places = found.repeated_stretches(repeats.repeated(found, again, n))
        owner = np.searchsorted(self.ends, places, side="right")
        order = np.lexsort((places, owner, chunk.ids[owner]))
        self.places, self.owner = places[order], owner[order]
        with np.errstate(over="ignore"):
            keys = mixed(repeats.run_hashes(units, window)[self.places]) if len(places) else np.zeros(0, np.uint64)
        self.keys, self.first, self.which = np.unique(keys, return_index=True, return_inverse=True)
        self.ids = chunk.ids[self.owner[self.first]]
        self.words = self.places[self.first] - self.starts[self.owner[self.first]]
        self.parts = repeats.split_by((mixed(self.keys) % np.uint64(n)).astype(np.int64))


def factors(own: Phrases, found: list | None, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parse a chunk's documents into factors: where each starts and ends among
    the chunk's words, and the document it is in.

    A factor starts at a phrase with an earlier reference and goes on for as
    long as the next word's phrase has the next word of the same document as
    its reference. The phrase over a factor's end is looked up like any other:
    if it has another reference, the next factor starts there, inside this one.
    """
    ids, words = own.ids.copy(), own.words.copy()
    earlier = np.zeros(len(ids), bool)
    for x in found or ():
        at = own.parts[x["bucket"]]
        before, word = _numbers(x["data"], 2)
        there = before != 0
        at = at[there]
        earlier[at] = True
        ids[at] = (ids[at].view(np.uint64) - before[there]).view(np.int64)
        words[at] = word[there].view(np.int64)
    # Every place but the first of its kind here has at least that one before it.
    repeat = np.ones(len(own.places), bool)
    repeat[own.first] = earlier
    order = np.flatnonzero(repeat)
    order = order[np.argsort(own.places[order])]
    at, owner, which = own.places[order], own.owner[order], own.which[order]
    new = np.ones(len(at) + 1, bool)
    new[1:-1] = (np.diff(at) != 1) | (np.diff(owner) != 0) | (np.diff(ids[which]) != 0) | (np.diff(words[which]) != 1)
    edges = np.flatnonzero(new)
    return at[edges[:-1]], at[edges[1:] - 1] + window, owner[edges[:-1]]


def parse(chunk: Chunk, again: list | None, found: list | None, window: int, n: int):
    """For each document: id, words, words removed, factors, the rest's digest."""
    own = Phrases(chunk, again, window, n)
    begin, end, owner = factors(own, found, window)
    gone = np.zeros(own.ends[-1] + 1 if len(own.ends) else 1, np.int32)
    np.add.at(gone, begin, 1)
    np.add.at(gone, end, -1)
    gone = np.cumsum(gone) > 0
    count = np.bincount(owner, minlength=len(own.starts))
    for i, (a, b) in enumerate(zip(own.starts.tolist(), own.ends.tolist(), strict=True)):
        words = chunk.text[chunk.starts[i] : chunk.ends[i]].split()
        keep = ~gone[a:b]
        rest = hashlib.sha256(b" ".join(compress(words, keep.tolist()))).hexdigest()
        yield None if chunk.ids[i] == LAST else int(chunk.ids[i]), b - a, int(b - a - keep.sum()), int(count[i]), rest


def repeated_phrases(docs: DataFrame, folder: str, window: int = 20) -> DataFrame:
    """``doc_id, n_words, n_removed, n_factors, kept_sha256`` for every row.

    A word is removed if a passage of ``window`` words over it also starts
    earlier: in a document with a smaller id, or further up in its own. Null
    texts have no words. Null ids come after all others; of rows with equal
    ids in different chunks neither counts as earlier.
    """
    table = with_references(repeats.chunks(docs, folder), window, folder)
    kind = "doc_id bigint, n_words bigint, n_removed bigint, n_factors bigint, kept_sha256 string"
    return repeats.each_chunk(table, lambda r: parse(Chunk.read(r), r["again"], r["found"], window, r["n"]), kind)


def documents_without_repeated_phrases(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without repeated passages of 20 words."""
    found = repeated_phrases(read(spark, root, "documents"), job_dir(spark, "phrase-dedup"))
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256", "n_factors")
