"""Keyword matching: which tracked keywords a post title mentions.

A title mentions a keyword when its lower-cased text contains the keyword as
a literal substring (so ``Pryceton`` mentions ``pryce`` and ``syntax``
mentions ``tax``); a null title mentions nothing. Keywords are configured by
hand, so they are normalised first: stripped, lower-cased, blanks dropped and
repeats merged.

Matching runs as plain column expressions, one ``contains`` per keyword over
a lower-cased title computed once per row: no join, no shuffle, and no Python.
With thousands of keywords a test for each takes long; a caller can then ask
for an Aho-Corasick automaton in an Arrow-batched pandas UDF (``automaton=True``,
needs ``pyahocorasick`` on every worker), which reads each title once whatever
the number of keywords.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionflow.functions.text import normalize_term

CANDIDATE = "candidate"
POLICY = "policy"

# Hard bound on the keyword list gathered on the driver.
KEYWORDS_LIMIT = 1_000_000

_LOWER = "_mf_lower_title"
_MATCH = "_mf_match"


def normalized_keywords(keywords: DataFrame) -> DataFrame:
    """Distinct (keyword, kind) pairs, stripped and lower-cased, blanks dropped."""
    return (
        keywords.select(normalize_term("keyword").alias("keyword"), normalize_term("kind").alias("kind"))
        .filter((F.col("keyword") != "") & F.col("kind").isNotNull())
        .distinct()
    )


def keyword_list(keywords: DataFrame, kind: str) -> list[str]:
    """The normalised keywords of one kind, sorted, gathered with a size check."""
    rows = (
        normalized_keywords(keywords)
        .filter(F.col("kind") == kind)
        .select("keyword")
        .orderBy("keyword")
        .limit(KEYWORDS_LIMIT + 1)
        .collect()
    )
    if len(rows) > KEYWORDS_LIMIT:
        raise ValueError(f"more than {KEYWORDS_LIMIT} {kind} keywords")
    return [r.keyword for r in rows]


def lower_contains(lowered: Column, keyword: str) -> Column:
    """Literal substring test of an already lower-cased text; false for null."""
    return F.coalesce(lowered.contains(F.lit(keyword)), F.lit(False))


def _with_lower(df: DataFrame, title: str) -> DataFrame:
    return df.withColumn(_LOWER, F.lower(F.col(title)))


def automaton_matches(keywords: Sequence[str]):
    """A pandas UDF: the distinct keywords found in each (lower-cased) text,
    in the order of ``keywords``; empty for null text."""
    words = list(keywords)

    @F.pandas_udf("array<string>")
    def matches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for i, word in enumerate(words):
            automaton.add_word(word, i)
        automaton.make_automaton()
        for texts in batches:
            found = []
            for t in texts:
                hits = sorted({i for _, i in automaton.iter(t)}) if isinstance(t, str) else []
                found.append([words[i] for i in hits])
            yield pd.Series(found)

    return matches


def mentions_any(df: DataFrame, keywords: Sequence[str], title: str = "title", automaton: bool = False) -> DataFrame:
    """Rows whose title mentions at least one keyword, each kept once."""
    if not keywords:
        return df.limit(0)
    if automaton:
        return df.filter(F.size(automaton_matches(keywords)(F.lower(F.col(title)))) > 0)
    lowered = F.lower(F.col(title))
    tests = [lowered.contains(F.lit(k)) for k in keywords]
    while len(tests) > 1:  # in pairs, so that the expression stays shallow
        tests = [reduce(or_, tests[i : i + 2]) for i in range(0, len(tests), 2)]
    return df.filter(F.coalesce(tests[0], F.lit(False)))


def fan_out(df: DataFrame, keywords: Sequence[str], out: str, title: str = "title", automaton: bool = False) -> DataFrame:
    """One row per (input row, distinct keyword its title mentions), in column ``out``.

    A keyword that occurs twice in a title still gives one row; a title that
    mentions two keywords gives two rows. Rows that mention none are dropped.
    """
    keywords = list(dict.fromkeys(keywords))
    if not keywords:
        return df.withColumn(out, F.lit(None).cast("string")).limit(0)
    if automaton:
        found = automaton_matches(keywords)(F.lower(F.col(title)))
        return df.withColumn(out, F.explode(found))
    lowered = F.col(_LOWER)
    candidates = F.array(*[F.when(lowered.contains(F.lit(k)), F.lit(k)) for k in keywords])
    return (
        _with_lower(df, title)
        .withColumn(_MATCH, F.explode(F.array_compact(candidates)))
        .withColumn(out, F.col(_MATCH))
        .drop(_LOWER, _MATCH)
    )


def keyword_matrix(df: DataFrame, keywords: Sequence[tuple[str, str]], title: str = "title") -> DataFrame:
    """One row per (input row, keyword) with ``keyword``, ``kind`` and ``found``."""
    lowered = F.col(_LOWER)
    entries = F.array(
        *[
            F.struct(F.lit(k).alias("keyword"), F.lit(kind).alias("kind"), lower_contains(lowered, k).alias("found"))
            for k, kind in keywords
        ]
    )
    return (
        _with_lower(df, title)
        .withColumn(_MATCH, F.explode(entries))
        .select(*df.columns, F.col(f"{_MATCH}.keyword"), F.col(f"{_MATCH}.kind"), F.col(f"{_MATCH}.found"))
    )
