"""Text helpers: blank tests, cleaning, prefixes and placeholders.

Whitespace follows Python's ``str.strip``: the Unicode White_Space characters
plus the separators U+001C to U+001F. Spark's ``trim`` removes only spaces,
so these helpers use a regular-expression class instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space plus the information separators U+001C..U+001F.
WHITESPACE_CLASS = r"[\s\x{1c}-\x{1f}]"
_BLANK = rf"(?U)^{WHITESPACE_CLASS}*$"
_EDGES = rf"(?U)^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(text) -> Column:
    """True for null, empty or whitespace-only text; never null."""
    t = _col(text)
    return F.coalesce(t.rlike(_BLANK), F.lit(True))


def strip_whitespace(text) -> Column:
    """Remove whitespace from both ends, as Python's ``str.strip`` does."""
    return F.regexp_replace(_col(text), _EDGES, "")


def clean_text(text) -> Column:
    """Each line feed becomes one space, then both ends are stripped.

    Carriage returns and other inner characters are left as they are; null
    stays null and empty stays empty.
    """
    return strip_whitespace(F.replace(_col(text), F.lit("\n"), F.lit(" ")))


def text_prefix(text, n: int) -> Column:
    """The first ``n`` Unicode code points; shorter text is kept whole."""
    return F.substring(_col(text), 1, n)


def null_placeholder(text, n: int, placeholder: str = "NULL") -> Column:
    """The first ``n`` code points, or ``placeholder`` for null or empty text."""
    t = _col(text)
    return F.when(t.isNull() | (t == ""), F.lit(placeholder)).otherwise(F.substring(t, 1, n))


def author_string(author) -> Column:
    """A missing author is rendered as the text ``None``."""
    return F.coalesce(_col(author), F.lit("None"))


def combined_text(title) -> Column:
    """The text a mention is scored on: its title, or empty text."""
    return F.coalesce(_col(title), F.lit(""))


def normalize_term(term) -> Column:
    """Lower-case and strip a configured keyword; blank becomes empty text."""
    return F.lower(strip_whitespace(_col(term)))
