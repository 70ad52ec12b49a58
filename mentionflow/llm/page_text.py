"""Main text of web pages, by markup and by what neighbouring pages share.

Pages of one site carry the same menus and notices, and pages with similar
addresses come from the same template. So each page is paired with the one
whose URL path is nearest on its host and that is not a copy of it; their lines
of text are aligned, and lines that both have are template, not content. Lines
inside an article element are the page's own even where another page repeats
them.
"""

from __future__ import annotations

import hashlib
import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm.columns import row_key
from mentionflow.llm.storage import read, stored
from mentionflow.operators.ranking import positions
from mentionflow.session import job_dir

# Elements whose text never is content.
SKIPPED = frozenset(
    "head title script style noscript template nav footer aside button select textarea iframe object svg canvas dialog menu".split()
)
# Names in class, id or role that mark menus, adverts, notices and comments.
MARKED = re.compile(
    r"(?i)(^|[\s_-])(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|masthead|menu|modal|nav\w*|newsletter|notices?"
    r"|popup|promo\w*|related|sidebar|social|sponsor\w*|subscribe|toolbar|widget)($|[\s_-])"
    r"|(^|\s)(share|sharing)($|[\s_-])"  # but not market-share
)
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure form h1 h2 h3 h4 h5 h6 header hgroup hr html li"
    " main ol p pre section summary table tbody td tfoot th thead tr ul".split()
) | (SKIPPED - {"button", "select", "textarea", "svg", "canvas", "object"})
# Their ids are anchors that repeat their text, and say nothing of their part in the page.
ANCHORS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Parts of a URL that do not choose the page: parameters for tracking, and the fragment.
TRACKING = r"(?i)(?<=[?&])(utm_\w*|gclid|fbclid|msclkid|dclid|yclid|igshid|mc_[ce]id|_ga)(=[^&#]*)?(&|(?=#|$))|#.*"
# Pages that share this much of their text are copies.
COPY_SHARE = 0.95


class _Lines(HTMLParser):
    """Collects the text of each block of a page.

    Names such as ``sidebar`` mark elements beside the article, but also
    wrappers around it (``has-sidebar``). So text in marked elements is kept
    with its innermost mark until the end of the page: a mark around most of
    the page's article text is a wrapper's.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # tag, skipped, article, innermost mark, innermost mark around the article
        self.open: list[tuple[str, bool, bool, int, int]] = []
        self.around = [0]  # the mark around each mark; 0 stands for the page
        self.held = [0]  # characters of article text in each mark
        self.blocks: list[tuple[list[tuple[str, int]], bool]] = []
        self.text: list[tuple[str, int]] = []

    def state(self) -> tuple[bool, bool, int, int]:
        return self.open[-1][1:] if self.open else (False, False, 0, 0)

    def end_line(self) -> None:
        if self.text:
            self.blocks.append((self.text, self.state()[1]))
            self.text = []

    def close_to(self, at: int) -> None:
        del self.open[at:]

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.handle_data(" ")
        if tag in BLOCKS:
            self.end_line()
            # A paragraph ends where the next block starts, closed or not.
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == "p":
                    self.close_to(i)
                    break
                if self.open[i][0] in BLOCKS:
                    break
        if tag in VOID:
            return
        skipped, article, mark, holder = self.state()
        outer = mark
        named = ("class", "role") if tag in ANCHORS else ("class", "id", "role")
        # Some sites wrap the whole page in a form.
        if tag == "form" or (tag not in ("html", "body") and any(k in named and v and MARKED.search(v) for k, v in attrs)):
            self.around.append(mark)
            self.held.append(0)
            mark = len(self.held) - 1
        # A marked article within a marked element is a comment or a teaser.
        if tag == "main" or (tag == "article" and (mark == outer or (not article and not outer))):
            holder = mark
        article = article or tag in ("article", "main")
        skipped = skipped or tag in SKIPPED or (tag == "header" and not article)
        self.open.append((tag, skipped, article, mark, holder))

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_line()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.close_to(i)
                break

    def handle_data(self, data):
        skipped, article, mark, holder = self.state()
        if not skipped:
            self.text.append((data, mark))
            if article and mark == holder:
                self.held[mark] += len(data.strip())

    def lines(self) -> list[tuple[str, bool]]:
        """``(text, inside an article)`` for each block with content."""
        self.end_line()
        held = self.held.copy()
        for i in range(len(held) - 1, 0, -1):
            held[self.around[i]] += held[i]
        content = [True]
        for i in range(1, len(held)):
            content.append(content[self.around[i]] and 0 < held[0] <= 2 * held[i])
        found = ((" ".join("".join(t for t, mark in block if content[mark]).split()), article) for block, article in self.blocks)
        return [x for x in found if x[0]]


def page_lines(html: str | None) -> list[tuple[str, bool]]:
    """The text of each block outside skipped elements, in page order."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    return parser.lines()


def _equal_head(a: list, b: list) -> int:
    """How many items two lists start with in common."""
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def common_lines(a: list, b: list) -> list[tuple[int, int]]:
    """Index pairs of a longest common subsequence of two lists.

    What both start and end with belongs to it and is set aside first, which
    is most of two pages from one template.
    """
    head = _equal_head(a, b)
    tail = _equal_head(a[head:][::-1], b[head:][::-1])
    m, n = len(a) - tail, len(b) - tail
    both = set(a[head:m]) & set(b[head:n])
    left, right = ([i for i in range(head, end) if x[i] in both] for x, end in ((a, m), (b, n)))
    middle = [(left[i], right[j]) for i, j in _matched([a[i] for i in left], [b[j] for j in right])]
    return [(i, i) for i in range(head)] + middle + [(m + i, n + i) for i in range(tail)]


def _common_lengths(a: list, b: list) -> np.ndarray:
    """The length of a longest common subsequence of ``a`` and the first 0, 1,
    ... items of ``b``. The bits of one long number stand for the items of
    ``b``, so each item of ``a`` takes a few operations, however often it occurs."""
    places: dict = {}
    for j, x in enumerate(b):
        places.setdefault(x, []).append(j)
    masks = {}
    for x, at in places.items():
        bits = np.zeros(len(b), np.uint8)
        bits[at] = 1
        masks[x] = int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")
    full = (1 << len(b)) - 1
    row = full  # a cleared bit marks where the length grows by one
    for x in a:
        hit = row & masks.get(x, 0)
        row = ((row + hit) | (row - hit)) & full
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")[: len(b)]
    return np.concatenate([[0], np.cumsum(1 - bits.astype(np.int64))])


def _matched(a: list, b: list) -> list[tuple[int, int]]:
    """``common_lines`` by halving ``a`` and cutting ``b`` where both parts
    together have most in common, which needs memory for one row only."""
    if not a or not b:
        return []
    if len(a) == 1:
        return [(0, b.index(a[0]))] if a[0] in b else []
    half = len(a) // 2
    cut = int(np.argmax(_common_lengths(a[:half], b) + _common_lengths(a[half:][::-1], b[::-1])[::-1]))
    return _matched(a[:half], b[:cut]) + [(half + i, cut + j) for i, j in _matched(a[half:], b[cut:])]


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(errors="replace"), digest_size=8).digest(), "big", signed=True)


def _compare(both: DataFrame, each_way: bool) -> DataFrame:
    """``_key, host, at, other, near, shared`` for the first page of each pair,
    and ``each_way`` for the second: its place and the other's, how much of
    their paths is the same, and the places of shared lines outside an article,
    or null if the two are copies.

    Copies have nearly all text in common. At one address it's enough that one
    page has nearly all text of the other, which may have grown since.
    """

    def run(batches):
        for batch in batches:
            keys, hosts, places, others, near, shared = [], [], [], [], [], []
            for r in batch.to_pylist():
                pairs = common_lines(r["lines"], r["lines2"])
                prefix = _equal_head(r["path"], r["path2"])
                least = min if r["path"] and r["path"] == r["path2"] else max
                copies = sum(r["sizes"][i] for i, _ in pairs) >= COPY_SHARE * least(sum(r["sizes"]), sum(r["sizes2"]))
                for side, end in enumerate(("", "2")[: 1 + each_way]):
                    keys.append(r[f"_key{end}"])
                    hosts.append(r["host"])
                    places.append(r[f"at{end}"])
                    others.append(r["at" if end else "at2"])
                    near.append(prefix)
                    shared.append(None if copies else [p[side] for p in pairs if not r[f"own{end}"][p[side]]])
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int32()))
            columns = [pa.array(*x) for x in zip((keys, hosts, places, others, near, shared), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["_key", "host", "at", "other", "near", "shared"])

    return both.mapInArrow(run, "_key bigint, host string, at bigint, other bigint, near int, shared array<int>")


def _beyond_copies(beside: DataFrame, folder: str) -> DataFrame:
    """``host, at, at2``: for each page in a row of copies, the places before
    and after the row. ``beside`` compares each page with its neighbours."""
    later = beside.where("shared is null and other < at").select("host", "at")
    # Within a row of copies, place and number rise together.
    later = positions(later, ["host"], [F.col("at")], "n").select("host", "at", (F.col("at") - F.col("n")).alias("row"))
    later = stored(later, folder, "copies")
    rows = later.groupBy("host", "row").agg((F.min("at") - 1).alias("first"), F.max("at").alias("last"))
    pages = later.join(rows, ["host", "row"]).select("host", "at", "first", "last").union(rows.select("host", "first", "first", "last"))
    return pages.select("host", "at", F.explode(F.array(F.col("first") - 1, F.col("last") + 1)).alias("at2"))


def shared_lines(pages: DataFrame, folder: str) -> DataFrame:
    """``_key`` and ``shared``, the places of lines that a page has in common
    with the nearest page of its host that is no copy of it, for pages that
    have any such lines outside an article. Only digests of lines move between
    tasks."""

    def digests(batches):
        for batch in batches:
            lines = [page_lines(x.as_py()) for x in batch.column("html")]
            kinds = (pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.bool_()))
            values = [[_digest(t) for t, _ in x] for x in lines], [[len(t) for t, _ in x] for x in lines], [[own for _, own in x] for x in lines]
            rest = [batch.column(c) for c in ("_key", "host", "path")]
            yield pa.RecordBatch.from_arrays([*rest, *map(pa.array, values, kinds)], ["_key", "host", "path", "lines", "sizes", "own"])

    url = F.coalesce(F.col("url"), F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1))
    path = F.regexp_replace(F.regexp_replace(url, r"^(?:[a-zA-Z][\w+.-]*:)?//[^/?#]*", ""), TRACKING, "")
    path = F.regexp_replace(path, "[?&]$", "")
    path = F.when((path == "") & (url != ""), "/").otherwise(path)
    rows = pages.select("_key", host.alias("host"), path.alias("path"), "html").mapInArrow(
        digests, "_key bigint, host string, path string, lines array<bigint>, sizes array<int>, own array<boolean>"
    )
    rows = stored(positions(stored(rows.dropDuplicates(["_key"]), folder, "lines"), ["host"], [F.col("path"), F.col("_key")], "at"), folder, "sorted")
    second = rows.select("host", *[F.col(c).alias(f"{c}2") for c in ("at", "_key", "path", "lines", "sizes", "own")])

    # A page meets the one before it and the one after it.
    beside = _compare(rows.withColumn("at2", F.col("at") + 1).join(second, ["host", "at2"]), True)
    beside = stored(beside, folder, "beside")
    # Copies lie in a row, and each of them meets the pages at its ends as well.
    some = rows.where(F.exists("own", lambda own: ~own))  # the others have no lines to lose
    beyond = _compare(some.join(_beyond_copies(beside, folder), ["host", "at"]).join(second, ["host", "at2"]), False)
    both = beside.union(beyond).where("shared is not null")
    # The nearer counts.
    return both.groupBy("_key").agg(F.max_by("shared", F.struct("near", "shared")).alias("shared")).where(F.size("shared") > 0)


def main_text(pages: DataFrame, folder: str) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages``.

    ``text`` has a line for each block of content: character references are
    decoded and white space is single. A page without content, or with a null
    html, has an empty text. Pages without a URL count as one host's. Equal
    rows are one page when pages are paired, and each keep their row.
    """
    keyed = pages.select("page_id", "url", "html").withColumn("_key", row_key("page_id", "url", "html"))
    shared = stored(shared_lines(keyed, folder), folder, "shared")
    rows = keyed.join(shared, "_key", "left").select("page_id", "url", "html", "shared")

    def texts(batches):
        for batch in batches:
            found = []
            for html, drop in zip(batch.column("html"), batch.column("shared"), strict=True):
                drop = set(drop.as_py() or ())
                found.append("\n".join(t for i, (t, _) in enumerate(page_lines(html.as_py())) if i not in drop))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string())], ["page_id", "url", "text"])

    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(texts, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored page and its length in characters."""
    found = main_text(read(spark, root, "pages"), job_dir(spark, "page-text"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
