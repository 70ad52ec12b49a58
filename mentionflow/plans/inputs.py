"""Loading the tables and the small configuration the jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionflow.functions.sentiment import Lexicon
from mentionflow.operators import communities as comm
from mentionflow.operators import keywords as kw
from mentionflow.session import use_utc
from mentionflow.sources.tables import read_table, table_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` under ``root`` with its declared schema, in a UTC session."""
    use_utc(spark)
    return read_table(spark, root, name)


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work (scoring, decoding) a task per core.

    A large input already scans in many tasks and is returned as it is; an
    input that scans in fewer tasks than the cluster has cores (a few big
    row groups) is dealt round-robin so the work after it runs in parallel.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def fact(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A fact table (posts, messages, archive) spread for per-row work."""
    return spread(table(spark, root, name))


# Small configuration gathered from dimension tables, reused while the
# tables' files are unchanged (same names, sizes and modification times).
_GATHERED: dict[tuple, object] = {}


def _fingerprint(spark: SparkSession, root: str, name: str) -> tuple:
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return (name, None)
    status = fs.getFileStatus(path)
    entries = fs.listStatus(path) if status.isDirectory() else [status]
    return (name, tuple(sorted((e.getPath().toString(), e.getLen(), e.getModificationTime()) for e in entries)))


def _gathered(spark: SparkSession, root: str, what: str, tables: tuple[str, ...], load):
    key = (what, root, tuple(_fingerprint(spark, root, t) for t in tables))
    if key not in _GATHERED:
        if len(_GATHERED) > 64:
            _GATHERED.clear()
        _GATHERED[key] = load()
    return _GATHERED[key]


def lexicon(spark: SparkSession, root: str) -> Lexicon:
    """The lexicon with its intensifiers and negators."""
    return _gathered(
        spark, root, "lexicon", ("lexicon", "modifiers"),
        lambda: Lexicon.from_frames(table(spark, root, "lexicon"), table(spark, root, "modifiers")),
    )


def candidates(spark: SparkSession, root: str) -> list[str]:
    """Normalised candidate keywords."""
    return list(
        _gathered(spark, root, "candidates", ("keywords",),
                  lambda: kw.keyword_list(table(spark, root, "keywords"), kw.CANDIDATE))
    )


def policies(spark: SparkSession, root: str) -> list[str]:
    """Normalised policy keywords."""
    return list(
        _gathered(spark, root, "policies", ("keywords",),
                  lambda: kw.keyword_list(table(spark, root, "keywords"), kw.POLICY))
    )


COMMUNITIES_LIMIT = 100_000


def community_names(spark: SparkSession, root: str) -> list[str]:
    """Canonical names of the tracked communities, gathered with a size check."""

    def load():
        rows = table(spark, root, "communities").select("community").distinct().limit(COMMUNITIES_LIMIT + 1).collect()
        if len(rows) > COMMUNITIES_LIMIT:
            raise ValueError(f"more than {COMMUNITIES_LIMIT} communities")
        return sorted(r.community for r in rows)

    return list(_gathered(spark, root, "communities", ("communities",), load))


def tracked_posts(spark: SparkSession, root: str, heavy: bool = False) -> DataFrame:
    """Listing rows of tracked communities, community respelled canonically.

    With ``heavy``, the scan is spread for CPU-heavy work that follows.
    """
    posts = fact(spark, root, "posts") if heavy else table(spark, root, "posts")
    return comm.track(posts, table(spark, root, "communities"))


# Reference SQL (DuckDB dialect) for the shared inputs, over views named
# after the tables. Each fragment is one CTE body; queries compose them.

NORMALIZED_KEYWORDS_SQL = """normalized_keywords AS (
  SELECT DISTINCT lower(regexp_replace(keyword, '^\\s+|\\s+$', '', 'g')) AS keyword,
         lower(regexp_replace(kind, '^\\s+|\\s+$', '', 'g')) AS kind
  FROM keywords
  WHERE lower(regexp_replace(keyword, '^\\s+|\\s+$', '', 'g')) <> ''
)"""

COMMUNITY_NAMES_SQL = """community_names AS (
  SELECT lower(community) AS community_key, min(community) AS community_name, min(theme) AS theme
  FROM communities GROUP BY lower(community)
)"""

TRACKED_POSTS_SQL = """tracked_posts AS (
  SELECT p.id, c.community_name AS community, p.title, p.selftext, p.created_utc, p.author, p.score,
         p.num_comments, p.crawl_id, p.fetched_at
  FROM posts p JOIN community_names c ON lower(p.community) = c.community_key
)"""

# Lexicon score per distinct text of relation __TEXTS__(title).
TITLE_SENTIMENT_SQL = """sentiment_tokens AS (
  SELECT title, regexp_extract_all(regexp_replace(lower(title), 'n[''’]t\\b', ' not', 'g'), '[a-z]+') AS toks
  FROM (SELECT DISTINCT title FROM __TEXTS__ WHERE title IS NOT NULL)
),
sentiment_positions AS (
  SELECT title, toks, unnest(range(1, len(toks) + 1)) AS i FROM sentiment_tokens
),
sentiment_values AS (
  SELECT p.title, p.toks[p.i] AS word,
         (CASE WHEN mi.factor IS NULL THEN l.polarity
               ELSE least(greatest(l.polarity * mi.factor, -1.0), 1.0) END)
         * coalesce(mn.factor, CASE WHEN mi.factor IS NOT NULL THEN mn2.factor END, 1.0) AS v
  FROM sentiment_positions p
  JOIN lexicon l ON l.word = p.toks[p.i]
  LEFT JOIN modifiers mi ON mi.kind = 'intensifier' AND p.i > 1 AND mi.word = p.toks[p.i - 1]
  LEFT JOIN modifiers mn ON mn.kind = 'negator' AND p.i > 1 AND mn.word = p.toks[p.i - 1]
  LEFT JOIN modifiers mn2 ON mn2.kind = 'negator' AND p.i > 2 AND mn2.word = p.toks[p.i - 2]
),
title_sentiment AS (
  SELECT title, sum(v) / count(*) AS sentiment FROM sentiment_values GROUP BY title
)"""


def title_sentiment_sql(texts: str) -> str:
    """``TITLE_SENTIMENT_SQL`` over the relation ``texts`` with a ``title`` column."""
    return TITLE_SENTIMENT_SQL.replace("__TEXTS__", texts)


def with_ctes(*parts: str) -> str:
    """``WITH`` the given CTE fragments, then the final statement (last part)."""
    *ctes, final = parts
    return "WITH " + ",\n".join(ctes) + "\n" + final
