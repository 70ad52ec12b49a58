"""Title polarity from a word lexicon with intensifiers and negators.

The rule, in the family of averaged-lexicon scorers:

1. Lower-case the text and replace each ``n't`` or ``n’t`` that ends a word
   with `` not``. Tokens are the maximal runs of ``a`` to ``z``; every other
   character (accented letters, digits, emoji, punctuation) separates them.
2. A token found in the lexicon starts at its polarity ``p``.
3. If the token before it is an intensifier, ``p`` becomes ``p * factor``
   clamped to [-1, 1].
4. If the token before it is a negator, or is an intensifier preceded by a
   negator, ``p`` is multiplied by that negator's factor.
5. The score is the mean of these values over the lexicon tokens, or 0.0
   when there are none (so null, empty and blank text score 0.0).

``with_sentiment`` evaluates the rule with Spark's built-in array functions:
no Python worker, no shuffle, and it runs on streams. The lexicon is held in
the plan as literals; membership is tested with ``IN`` over the word list,
which the optimizer turns into a hash set, and a few more such sets give a
hit's polarity. One ``aggregate`` pass over the tokens does the rest. For a
lexicon of so many words that planning takes too long, ``with_scorer(df, text,
lexicon.score)`` applies the same rule in an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionflow.functions.text import is_blank

NEGATION_PATTERN = r"n['’]t\b"
TOKEN_PATTERN = r"[a-z]+"

# Hard bound on what is ever gathered on the driver for a lexicon.
LEXICON_ROWS_LIMIT = 5_000_000

_NEGATION_RE = re.compile(NEGATION_PATTERN)
_TOKEN_RE = re.compile(TOKEN_PATTERN)

_TOKENS = "_mf_tokens"


def _sql_text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_double(x: float) -> str:
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def _sql_map(entries: Mapping[str, float]) -> str:
    if not entries:
        return "map_from_arrays(CAST(array() AS ARRAY<STRING>), CAST(array() AS ARRAY<DOUBLE>))"
    keys = ", ".join(_sql_text(k) for k in entries)
    values = ", ".join(_sql_double(v) for v in entries.values())
    return f"map_from_arrays(array({keys}), array({values}))"


@dataclass(frozen=True)
class Lexicon:
    """Word polarities, intensifier factors and negator factors."""

    polarity: Mapping[str, float]
    intensifiers: Mapping[str, float] = field(default_factory=dict)
    negators: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def from_frames(cls, lexicon: DataFrame, modifiers: DataFrame | None = None) -> Lexicon:
        """Gather a lexicon table (word, polarity) and a modifiers table
        (word, kind, factor) with kind ``intensifier`` or ``negator``.

        Both are dimension tables; their size is checked before they are
        brought to the driver.
        """
        words = _bounded_rows(lexicon.select("word", "polarity").dropna(), "lexicon")
        polarity = {r.word: float(r.polarity) for r in words}
        intensifiers: dict[str, float] = {}
        negators: dict[str, float] = {}
        if modifiers is not None:
            for r in _bounded_rows(modifiers.select("word", "kind", "factor").dropna(), "modifiers"):
                kind = r.kind.strip().lower()
                if kind == "intensifier":
                    intensifiers[r.word] = float(r.factor)
                elif kind == "negator":
                    negators[r.word] = float(r.factor)
        return cls(polarity, intensifiers, negators)

    def tokens(self, text: str | None) -> list[str]:
        if text is None:
            return []
        return _TOKEN_RE.findall(_NEGATION_RE.sub(" not", text.lower()))

    def score(self, text: str | None) -> float:
        """Score one text in plain Python by the rule in the module docstring."""
        tokens = self.tokens(text)
        values = []
        for i, token in enumerate(tokens):
            p = self.polarity.get(token)
            if p is None:
                continue
            prev = tokens[i - 1] if i >= 1 else None
            prev2 = tokens[i - 2] if i >= 2 else None
            boost = self.intensifiers.get(prev)
            if boost is not None:
                p = min(1.0, max(-1.0, p * boost))
            negation = self.negators.get(prev)
            if negation is None and boost is not None:
                negation = self.negators.get(prev2)
            if negation is not None:
                p = p * negation
            values.append(p)
        total = 0.0
        for v in values:
            total += v
        return total / len(values) if values else 0.0

    def polarity_sql(self, token: str) -> str:
        """SQL for the polarity of ``token``, known to be a lexicon word.

        The distinct polarities stand in an array. For each bit of a place in
        it, one ``IN`` test, which the optimizer turns into a hash set, tells
        whether the word's place has that bit; a map lookup would compare the
        token with every word in turn.
        """
        values = sorted(set(self.polarity.values()))
        place = {value: i for i, value in enumerate(values)}
        bits = ["0"]
        for bit in range((len(values) - 1).bit_length()):
            words = [_sql_text(w) for w, value in self.polarity.items() if place[value] >> bit & 1]
            bits.append(f"IF({token} IN ({', '.join(words)}), {1 << bit}, 0)")
        return f"get(array({', '.join(map(_sql_double, values))}), {' + '.join(bits)})"

    def _value_sql(self, token: str, before: str, before2: str) -> str:
        """SQL for what lexicon word ``token`` counts after the two tokens before it."""
        ints, negs = _sql_map(self.intensifiers), _sql_map(self.negators)
        boost = f"try_element_at({ints}, {before})"
        negation = f"coalesce(try_element_at({negs}, {before}), IF({boost} IS NULL, NULL, try_element_at({negs}, {before2})))"
        polarity = self.polarity_sql(token)
        boosted = f"IF({boost} IS NULL, {polarity}, least(greatest({polarity} * {boost}, -1D), 1D))"
        return f"{boosted} * coalesce({negation}, 1D)"

    def hits_sql(self, tokens: str) -> str:
        """SQL for the lexicon words in the token array ``tokens``, in order,
        each as a struct of ``word`` and ``value``."""
        words = ", ".join(_sql_text(w) for w in self.polarity)
        value = self._value_sql("t", f"get({tokens}, i - 1)", f"get({tokens}, i - 2)")
        hit = f"IF(t IN ({words}), named_struct('word', t, 'value', {value}), NULL)"
        return f"array_compact(transform({tokens}, (t, i) -> {hit}))"

    def score_sql(self, tokens: str) -> str:
        """SQL for the score of the token array ``tokens``.

        One left-to-right ``aggregate`` over the tokens carries the running
        sum and count of lexicon hits and the two previous tokens, so the
        look-back for intensifiers and negators needs no index lookups and no
        intermediate arrays.
        """
        words = ", ".join(_sql_text(w) for w in self.polarity)
        value = self._value_sql("t", "acc.p1", "acc.p2")
        start = "named_struct('s', 0D, 'n', 0, 'p1', CAST(NULL AS STRING), 'p2', CAST(NULL AS STRING))"
        hit = f"named_struct('s', acc.s + {value}, 'n', acc.n + 1, 'p1', t, 'p2', acc.p1)"
        miss = "named_struct('s', acc.s, 'n', acc.n, 'p1', t, 'p2', acc.p1)"
        return (
            f"aggregate({tokens}, {start}, (acc, t) -> IF(t IN ({words}), {hit}, {miss}), "
            "acc -> IF(acc.n = 0, 0D, acc.s / acc.n))"
        )


def _bounded_rows(df: DataFrame, what: str) -> list:
    rows = df.limit(LEXICON_ROWS_LIMIT + 1).collect()
    if len(rows) > LEXICON_ROWS_LIMIT:
        raise ValueError(f"{what} holds more than {LEXICON_ROWS_LIMIT} rows")
    return rows


def tokens(text) -> Column:
    """Lower-cased word tokens of ``text``, with ``n't`` spelled out as ``not``."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(
        F.regexp_replace(F.lower(t), F.lit(NEGATION_PATTERN), F.lit(" not")), F.lit(TOKEN_PATTERN), 0
    )


def with_sentiment(df: DataFrame, text, lexicon: Lexicon, out: str = "sentiment") -> DataFrame:
    """Add column ``out``: the lexicon score of ``text``, in [-1, 1], never null.

    With an empty lexicon every text scores 0.0.
    """
    if not lexicon.polarity:
        return df.withColumn(out, F.lit(0.0))
    original = [c for c in df.columns if c != out]
    scored = df.withColumn(_TOKENS, tokens(text)).withColumn(
        out, F.coalesce(F.expr(lexicon.score_sql(_TOKENS)), F.lit(0.0))
    )
    return scored.select(*original, out)


def with_hits(df: DataFrame, text, lexicon: Lexicon, out: str = "hits") -> DataFrame:
    """Add column ``out``: the lexicon words of ``text`` in order, each with the
    value that it adds to the score; null for a null text."""
    if not lexicon.polarity:
        return df.withColumn(out, F.array().cast("array<struct<word:string,value:double>>"))
    return df.withColumn(_TOKENS, tokens(text)).withColumn(out, F.expr(lexicon.hits_sql(_TOKENS))).drop(_TOKENS)


def with_scorer(df: DataFrame, text, scorer: Callable[[str], float], out: str = "sentiment") -> DataFrame:
    """Add column ``out`` = ``scorer(text)`` through an Arrow-batched pandas UDF.

    Null, empty and whitespace-only text scores 0.0 without calling
    ``scorer``: such rows reach the UDF as null and are passed over.
    """
    t = F.col(text) if isinstance(text, str) else text
    blank = is_blank(t)
    score_udf = scorer_udf(scorer)
    return df.withColumn(out, F.when(blank, F.lit(0.0)).otherwise(score_udf(F.when(~blank, t))))


def scorer_udf(scorer: Callable[[str], float]):
    """Wrap a ``str -> number`` scorer as an iterator pandas UDF returning doubles."""

    def apply(text):
        if text is None:
            return None
        value = scorer(text)
        return None if value is None else float(value)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([apply(t) for t in texts], dtype="float64")

    return score


def textblob_scorer() -> Callable[[str], float]:
    """TextBlob's polarity, for reproducing scores made with that library.

    TextBlob is optional; this raises when it is not installed.
    """
    try:
        from textblob import TextBlob
    except ImportError as exc:
        raise RuntimeError("TextBlob is not installed, so its polarity scorer is unavailable") from exc
    return lambda text: TextBlob(text).sentiment.polarity
