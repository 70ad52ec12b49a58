"""Line-first cleaning of documents, then rules on what is left.

Navigation bars, notices and symbol noise stand on lines of their own inside
otherwise good pages. So rules judge each line first; a document is rejected
only when it loses too much of its text with the lines that fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm.columns import SPACES, let, unused, words
from mentionflow.llm.storage import read

SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Lines with a separator for every so many words are menus or link lists.
SEPARATORS = r"[|»›•·]"
# Notices that sites put on all their pages, by phrases that prose seldom has.
BOILERPLATE = (
    r"(?i)\b((uses?|using|accept|enable|stores?) (all |our )?cookies|cookie (policy|settings|consent|notice)"
    r"|(enable|requires?) javascript|lorem ipsum|all rights reserved|terms of (use|service)|privacy policy|licensed under"
    r"|subscribe to our|sign up (now|today|here|for (free|our))|log ?in (to|with) your|click here|powered by)\b|^\s*(©|copyright\b)"
)
# Sentence marks of any script; Thai, Lao, Khmer and Tibetan prose may have none.
MARKS = r"[.!?;:…。｡．！？।॥؟۔؛։።၊။\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsTibetan}]"
SENTENCE_END = r"(?<=[.!?…])\s+|(?<=[。！？।॥؟۔։።။])\s*"
# Word ends that prose doesn't have: doubled exclamation marks or symbols.
NOISE = r"(!!|\?\?|[#*$%&<>^~=]{2,})"


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _mostly_notices(line: Column, n_words: Column) -> Column:
    """Whether sentences with a notice hold over half of a line's words."""
    notices = F.filter(F.split(line, SENTENCE_END), lambda x: x.rlike(BOILERPLATE))
    return line.rlike(BOILERPLATE) & (2 * F.size(words(F.array_join(notices, " "))) > n_words)


def line_fails(line: Column) -> Column:
    """Whether a line is navigation, mostly boilerplate, or badly punctuated.

    A paragraph that mentions a site's terms in passing stays. A line of at least five words needs some sentence mark, and at most one
    word in five may carry symbol noise. A line without words never fails.
    """

    def judged(n_words: Column) -> Column:
        navigation = _count(line, SEPARATORS) * 5 > n_words
        unmarked = (n_words >= 5) & ~line.rlike(MARKS)
        noisy = _count(line, NOISE) * 5 > n_words
        return (n_words > 0) & (navigation | unmarked | noisy | _mostly_notices(line, n_words))

    return let(F.size(words(line)), judged)


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """Words that lie in runs of ``window`` words found more than once.

    Runs are compared by hash after sorting, which keeps the work for a very
    long text in proportion to its length.
    """

    def covered(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def of(s: Column) -> Column:
            again = F.filter(s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"]))
            starts = F.sort_array(F.transform(again, lambda x: x["i"]))
            # Each start covers ``window`` words, or as many as lie before the next start.
            return let(
                starts,
                lambda p: F.aggregate(
                    F.transform(p, lambda a, i: F.least(F.lit(window), F.coalesce(F.get(p, i + 1) - a, F.lit(window)))),
                    F.lit(0),
                    lambda total, x: total + x,
                ),
            )

        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(let(ordered, of))

    def count(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - window)
        runs = F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)]))
        return F.when(F.size(w) <= window, 0).otherwise(let(runs, covered))

    return let(tokens, count)


def clean_documents(docs: DataFrame, max_loss: float = 0.5, text_col: str = "text") -> DataFrame:
    """Add counts, the cleaned text and the verdict to every row of ``docs``.

    Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``;
    ``base_failed`` for texts under 10 words or with over a fifth of their
    words in repeated runs; ``clean_text``, the lines that pass; ``lost``, the
    share of words on lines that fail; and ``kept``, false for base failures
    and for a loss above ``max_loss``. A null text has no words and fails.
    Columns of these names are replaced.
    """
    text, tokens = F.coalesce(F.col(text_col), F.lit("")), unused(docs, "_words")
    spaceless = F.length(F.translate(text, SPACES, ""))
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    lines = F.split(text, "\n")
    filled = F.filter(lines, lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    passed = F.filter(lines, lambda x: ~line_fails(x))
    out = docs.withColumns(
        {
            tokens: words(text),
            "word_chars": spaceless.cast("bigint"),
            "n_symbols": symbols.cast("bigint"),
            "n_dup_lines": let(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
            "clean_text": F.array_join(passed, "\n"),
        }
    )
    out = out.withColumns(
        {
            "n_words": F.size(tokens).cast("bigint"),
            "n_repeat_words": repeated_words(F.col(tokens)).cast("bigint"),
            "lost": 1 - F.size(words(F.col("clean_text"))) / F.greatest(F.size(tokens), F.lit(1)),
        }
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return out.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("lost") <= max_loss)).drop(tokens)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document."""
    return clean_documents(read(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost"
    )
