"""Passages of benchmark items in training documents.

A leaked item is often changed a little: a number, a name, a corrected word.
So windows of words are hashed under fixed masks that ignore some places, and
wherever a document and an item share such a hash, the two are laid side by
side and compared word by word. Items shorter than a window are looked up
whole, without changes, and those of a few words not at all: an answer such as
"Yes" stands in any text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm.columns import let, row_key, unused, words
from mentionflow.llm.storage import read, stored
from mentionflow.session import job_dir

# Places of a window that count (1) or are ignored (0). A substituted word
# leaves a hit in the windows where it falls on an ignored place.
MASKS = ("110110101011", "101101110110")
SPAN = 12
# For items under two windows long, which have few places to start at: one of
# these hits whichever word in seven is changed, from ``SPAN`` words on.
SHORT_MASKS = ("111111", "1111011")
# Items of fewer words are not looked for.
MIN_WORDS = 5
# Item hashes up to this many rows (24 bytes each) go to every executor whole;
# more of them are joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def normal_words(text: Column) -> Column:
    """Lower-case words without punctuation; null gives an empty array."""
    letters = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+", " ")
    return words(letters)


def masks_for(length: int) -> tuple[str, ...]:
    """The masks under which an item of so many words is looked up."""
    if length < SPAN:
        return ("1" * length,)
    return SHORT_MASKS if length < 2 * SPAN else MASKS


def seeds(tokens: Column, masks: Sequence[str]) -> Column:
    """``(h, at)`` for every mask and every full window of the words."""

    def under(w: Column, mask: str) -> Column:
        last = F.size(w) - len(mask)
        starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        seen = lambda i: F.xxhash64(F.lit(int(mask, 2)), *[F.get(w, i + k) for k, c in enumerate(mask) if c == "1"])
        return F.transform(starts, lambda i: F.struct(seen(i).alias("h"), i.alias("at")))

    return let(F.transform(tokens, lambda x: F.xxhash64(x)), lambda w: F.concat(*[under(w, m) for m in masks]))


def required_score(length: Column, most: int) -> Column:
    """The score from which a passage of an item of ``length`` words counts:
    all words of an item under ``SPAN``, else ``most``, or less where one
    changed word in seven leaves less."""
    return F.when(length < SPAN, length).otherwise(F.least(F.lit(most), length - 2 * F.floor(length / 7).cast("int")))


def best_stretch(same: Column) -> Column:
    """The highest score of a stretch of word pairs: one for each equal pair,
    minus one for each that differs."""
    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("best"))

    def step(s: Column, x: Column) -> Column:
        return let(
            F.greatest(s["now"] + F.when(x, 1).otherwise(-1), F.lit(0)),
            lambda now: F.struct(now.alias("now"), F.greatest(s["best"], now).alias("best")),
        )

    return F.aggregate(same, start, step, lambda s: s["best"])


def too_short(items: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The items that ``find_leaks`` leaves out, for a reader to judge."""
    return items.where(F.size(normal_words(F.col("text"))) < min_words)


def find_leaks(docs: DataFrame, items: DataFrame, folder: str, min_score: int = SPAN, min_words: int = MIN_WORDS) -> DataFrame:
    """``_key, item_id, score`` for every row of ``docs`` and benchmark item
    that share a passage, ``_key`` being ``row_key("doc_id", "text")``.

    A passage scores its equal words minus its substituted ones, in line; it
    counts from ``min_score`` on, or from what ``required_score`` asks of a
    short item. Items under ``SPAN`` words count wherever all their words stand
    in line; those under ``min_words`` are left out (see ``too_short``). Null
    texts have no words. Repeated rows share
    their key, and so their result.
    """
    item_words = items.select("item_id", normal_words(F.col("text")).alias("item_words")).distinct()
    item_words = item_words.where(F.size("item_words") >= max(min_words, 1))
    item_words = stored(item_words.withColumn("item", F.monotonically_increasing_id()), folder, "items")
    length = F.least(F.size("item_words"), F.lit(2 * SPAN))
    by_masks: dict[tuple[str, ...], list[int]] = {MASKS: []}
    for (n,) in item_words.select(length).distinct().collect():  # at most 2 * SPAN rows
        by_masks.setdefault(masks_for(n), []).append(n)
    each = [item_words.where(length.isin(n)).select("item", F.explode(seeds(F.col("item_words"), m)).alias("s")) for m, n in by_masks.items()]
    asked = reduce(DataFrame.union, each).select("item", "s.h", F.col("s.at").alias("item_at"))
    if asked.count() <= BROADCAST_ROWS:
        asked = F.broadcast(asked)

    masks = sorted({m for some in by_masks for m in some})
    keyed = docs.select(row_key("doc_id", "text").alias("_key"), "text")
    there = keyed.select("_key", F.explode(seeds(normal_words(F.col("text")), masks)).alias("s")).select("_key", "s.h", "s.at")
    # One row for each way to lay an item along a document.
    lines = there.join(asked, "h").select("_key", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    lines = stored(lines, folder, "lines")

    hit = keyed.join(lines.select("_key").distinct(), "_key", "left_semi").dropDuplicates(["_key"])
    hit = hit.select("_key", normal_words(F.col("text")).alias("words"))
    side = lines.join(item_words, "item").join(hit, "_key")
    # get() is null beyond either end of the document, which is no equal pair.
    same = let(
        F.col("words"),
        lambda w: F.transform("item_words", lambda x, i: F.coalesce(x == F.get(w, i + F.col("shift")), F.lit(False))),
    )
    scored = side.select("_key", "item_id", best_stretch(same).alias("score"), required_score(F.size("item_words"), min_score).alias("least"))
    scored = scored.where("score >= least")
    return scored.groupBy("_key", "item_id").agg(F.max("score").alias("score"))


def without_leaks(docs: DataFrame, items: DataFrame, folder: str, min_words: int = MIN_WORDS) -> DataFrame:
    """The rows of ``docs`` that hold no passage of an item of at least ``min_words`` words."""
    key = unused(docs, "_key")
    leaks = find_leaks(docs, items, folder, min_words=min_words).select(F.col("_key").alias(key)).distinct()
    return docs.withColumn(key, row_key("doc_id", "text")).join(stored(leaks, folder, "leaks"), key, "left_anti").select(docs.columns)


def leaked_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    """Each document that holds a passage of a benchmark item, with the item
    and the passage's score."""
    docs, folder = read(spark, root, "documents").select("doc_id", "text"), job_dir(spark, "decontaminate")
    leaks = stored(find_leaks(docs, read(spark, root, "benchmark"), folder), folder, "leaks")
    return docs.select("doc_id", row_key("doc_id", "text").alias("_key")).join(leaks, "_key").select("doc_id", "item_id", "score")
