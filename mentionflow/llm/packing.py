"""Documents packed into training sequences of a fixed number of tokens.

Groups of documents are packed by best-fit decreasing, each on its own. A lower
bound from dual feasible functions certifies each group's number of sequences.
A certified group can gain less than one sequence from others, so it gives back
only its emptiest one; a group above its bound gives back all that have room.
The documents given back are dealt into new groups and packed again.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from mentionflow.llm.storage import read, stored
from mentionflow.llm.tokenizers import tokenizer_path, word_ids
from mentionflow.session import job_dir

# Documents packed by one task; more of them make more groups.
GROUP = 20_000
END_ID = (1).to_bytes(4, "little")


def lower_bound(counts: np.ndarray) -> int:
    """Fewest sequences that can hold ``counts[n]`` items of each length ``n``
    up to the last index, the sequences' length.

    The best of two families of dual feasible functions: one counts items
    longer than ``size - t`` as whole sequences and drops those below ``t``;
    the other rounds lengths to multiples of ``size / k``.
    """
    size = len(counts) - 1
    lengths, counts = np.arange(size + 1), counts.astype(np.int64)
    total, number = np.cumsum(lengths * counts), np.cumsum(counts)
    t = np.arange(1, size // 2 + 1)
    kept = total[size - t] - total[t - 1] + size * (number[size] - number[size - t])
    best = max(int(total[size]), int(kept.max(initial=0)))
    bounds = [-(-best // size)]
    for k in range(1, 21):
        scaled = (k + 1) * lengths
        exact = scaled % size == 0
        value = np.where(exact, lengths * k, scaled // size * size)  # times k
        bounds.append(-(-int((value * counts).sum()) // (k * size)))
    return max(bounds)


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: sequence and offset of each item, and the room
    left in each sequence."""
    place, offset, room = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    open_by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while a sequence has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = rooms >> n
        if fitting:
            r = n + (fitting & -fitting).bit_length() - 1
            at = open_by_room[r].pop()
            if not open_by_room[r]:
                rooms ^= 1 << r
        else:
            r, at = size, len(room)
            room.append(size)
        place[i], offset[i] = at, size - r
        room[at] = left = r - n
        if left:
            open_by_room.setdefault(left, []).append(at)
            rooms |= 1 << left
    return place, offset, np.array(room, np.int64)


def token_pieces(docs: DataFrame, tokenizer: str, size: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of at most ``size`` tokens of every row's text, with an end id
    after the last: ``id_col, piece, start, length, ids_crc32``."""
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches):
        for batch in batches:
            encode, row, start, length, crc = word_ids(tokenizer).ids, [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = encode(text.as_py()) + END_ID
                for a in range(0, len(ids), 4 * size):
                    part = ids[a : a + 4 * size]
                    row.append(i)
                    start.append(a // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            start = np.array(start, np.int64)
            columns = [batch.column(0).take(pa.array(row, pa.int64())), (start // size).astype(np.int32), start, length, crc]
            kinds = [None, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = [columns[0], *(pa.array(c, k) for c, k in zip(columns[1:], kinds[1:], strict=True))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids_crc32"])

    kind = rows.schema[0].dataType.simpleString()
    made = rows.mapInArrow(run, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")
    return made.withColumnRenamed("id", id_col)


def pack(items: DataFrame, size: int, folder: str) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to
    ``size``, using as few sequences as found.

    The exchange of documents ends when all sequences are as few as the lower
    bound, when one group holds all that was given back, or when a turn saves
    nothing. Rows are packed as they come: repeated ones each get a place.
    """
    columns = items.columns
    left = stored(items.withColumn("_item", F.monotonically_increasing_id()), folder, "items")
    histogram = np.zeros(size + 1, np.int64)
    for length, n in left.groupBy("length").count().collect():  # at most ``size`` rows
        histogram[length] = n
    bound, kept, before, given_back, number, turn, done = lower_bound(histogram), 0, None, None, 0, 0, []

    def place(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        at, offset, room = best_fit(lengths, size)
        certified = len(room) == lower_bound(np.bincount(lengths, minlength=size + 1))
        back = room == room.max() if certified else room > 0
        if certified:
            back &= np.cumsum(back) == 1
        back &= room > 0
        return table.append_column("_at", pa.array(at)).append_column("offset", pa.array(offset)).append_column("_back", pa.array(back[at]))

    while True:
        groups = max(1, -(-left.count() // GROUP))
        dealt = left.withColumn("_group", F.pmod(F.xxhash64("_item", F.lit(turn)), F.lit(groups)))
        schema = StructType([*dealt.schema, StructField("_at", LongType()), StructField("offset", LongType()), StructField("_back", BooleanType())])
        packed = stored(dealt.groupBy("_group").applyInArrow(place, schema), folder, f"packed-{turn}")
        sequence = (F.lit(number) + F.col("_at") * groups + F.col("_group")).alias("sequence_id")
        made, back, last = packed.where("offset = 0").agg(F.count("*"), F.count_if("_back"), F.max("_at")).first()
        total = kept + made
        if before is not None and total >= before:
            done.append(given_back)  # as they were packed before this turn
            break
        if groups == 1 or total <= bound or not back:
            done.append(packed.select(*columns, sequence, "offset"))
            break
        done.append(packed.where("not _back").select(*columns, sequence, "offset"))
        given_back = packed.where("_back").select(*columns, sequence, "offset")
        left = packed.where("_back").select(*columns, "_item")
        kept, before, number, turn = kept + made - back, total, number + (last + 1) * groups, turn + 1
    whole = done[0]
    for part in done[1:]:
        whole = whole.union(part)
    return whole


def pack_documents(docs: DataFrame, tokenizer: str, size: int, folder: str) -> DataFrame:
    """Every piece of every row's whole text with its place in a sequence.

    Only texts longer than ``size`` tokens are cut. A null or empty text is
    its end id alone; null and repeated ids are packed like any others; an
    empty table gives no rows.
    """
    return pack(token_pieces(docs, tokenizer, size), size, folder)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    docs = read(spark, root, "documents")
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), 4096, job_dir(spark, "packing"))
