"""Jobs over the listing dumps (``posts``): scans, keyword matching, record
shaping and per-post text, time and sentiment columns."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentionflow import schemas
from mentionflow.functions import clock, codec, text
from mentionflow.functions.sentiment import with_scorer, with_sentiment
from mentionflow.operators import keywords as kw
from mentionflow.operators import mentions
from mentionflow.operators.ranking import positions
from mentionflow.plans import inputs
from mentionflow.session import job_dir
from mentionflow.sources import snapshots

POST_COLUMNS = [
    "id",
    "community",
    "title",
    "selftext",
    "created_utc",
    "author",
    "score",
    "num_comments",
    "crawl_id",
    "fetched_at",
]


def submission_scan(spark: SparkSession, root: str) -> DataFrame:
    """Listing rows of tracked communities, read with the declared schema;
    the community is spelled as in the communities table."""
    return inputs.tracked_posts(spark, root).select(*POST_COLUMNS)


def keyword_filter(spark: SparkSession, root: str) -> DataFrame:
    """Posts of any community whose title mentions a candidate keyword, once each."""
    posts = inputs.table(spark, root, "posts")
    return kw.mentions_any(posts, inputs.candidates(spark, root)).select(*POST_COLUMNS)


def keyword_fanout(spark: SparkSession, root: str) -> DataFrame:
    """One row per post row and distinct candidate keyword its title mentions."""
    posts = inputs.table(spark, root, "posts").select("id", "crawl_id", "community", "title")
    fanned = kw.fan_out(posts, inputs.candidates(spark, root), out="candidate_key")
    return fanned.select("id", "crawl_id", "community", "candidate_key")


def policy_tag(spark: SparkSession, root: str) -> DataFrame:
    """One row per post row and distinct policy keyword its title mentions."""
    posts = inputs.table(spark, root, "posts").select("id", "crawl_id", "community", "title")
    fanned = kw.fan_out(posts, inputs.policies(spark, root), out="policy_key")
    return fanned.select("id", "crawl_id", "community", "policy_key")


def mention_record(spark: SparkSession, root: str) -> DataFrame:
    """The record the producer sends for each mention, plus its community."""
    posts = inputs.table(spark, root, "posts")
    return mentions.mention_records(posts, inputs.candidates(spark, root))


def mention_log(spark: SparkSession, root: str) -> DataFrame:
    """Creation time, author and candidate of each mention in tracked communities."""
    records = mentions.mention_records(inputs.tracked_posts(spark, root), inputs.candidates(spark, root))
    return records.select(
        "id", clock.epoch_to_time("created_utc").alias("created_time"), "author", "candidate_key"
    )


def topic_route(spark: SparkSession, root: str) -> DataFrame:
    """Destination topic of every candidate keyword in every tracked community."""
    communities = inputs.table(spark, root, "communities")
    keys = inputs.candidates(spark, root)
    routed = communities.select(
        F.explode(F.array(*[F.lit(k) for k in keys]) if keys else F.array().cast("array<string>")).alias(
            "candidate_key"
        ),
        "community",
    )
    return routed.select("candidate_key", "community", mentions.topic_name("candidate_key", "community").alias("topic"))


def ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Listed posts per tracked community, matching or not; 0 when none."""
    posts = inputs.table(spark, root, "posts")
    per_key = posts.groupBy(F.lower("community").alias("_mf_key")).agg(F.count(F.lit(1)).alias("_mf_n"))
    communities = inputs.table(spark, root, "communities")
    joined = communities.join(per_key, F.lower(communities["community"]) == per_key["_mf_key"], "left")
    return joined.select("community", F.coalesce(F.col("_mf_n"), F.lit(0)).cast("bigint").alias("posts_fetched"))


def json_encode(spark: SparkSession, root: str) -> DataFrame:
    """Each listing row as a UTF-8 JSON object with nulls kept."""
    posts = inputs.table(spark, root, "posts")
    fields = ["id", "title", "selftext", "created_utc", "author", "score", "num_comments", "community"]
    return posts.select("id", "crawl_id", codec.encode_json(*fields).alias("value"))


def epoch_to_time(spark: SparkSession, root: str) -> DataFrame:
    """Creation time of each listing row as a timestamp."""
    posts = inputs.table(spark, root, "posts")
    return posts.select("id", "crawl_id", "created_utc", clock.epoch_to_time("created_utc").alias("created_time"))


def format_time(spark: SparkSession, root: str) -> DataFrame:
    """Creation time of each listing row as ``yyyy-MM-dd HH:mm:ss`` UTC text."""
    posts = inputs.table(spark, root, "posts")
    return posts.select("id", "crawl_id", clock.format_time("created_utc").alias("timestamp"))


def month_key(spark: SparkSession, root: str) -> DataFrame:
    """Calendar month (UTC) each listing row was created in."""
    posts = inputs.table(spark, root, "posts")
    return posts.select("id", "crawl_id", clock.month_key("created_utc").alias("month_key"))


def _epoch(utc_text: str) -> float:
    return datetime.strptime(utc_text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc).timestamp()


def date_range_filter(
    spark: SparkSession, root: str, start: str = "2024-08-01 00:00:00", end: str = "2024-12-02 00:00:00"
) -> DataFrame:
    """Posts created from ``start`` to ``end`` (UTC), both ends included.

    The bounds become epoch seconds so the range is pushed into the scan.
    """
    posts = inputs.table(spark, root, "posts")
    return posts.filter(F.col("created_utc").between(_epoch(start), _epoch(end))).select(*POST_COLUMNS)


def lower_contains(spark: SparkSession, root: str) -> DataFrame:
    """For every post row and tracked keyword: does the lower-cased title contain it?"""
    pairs = [
        (r.keyword, r.kind)
        for r in kw.normalized_keywords(inputs.table(spark, root, "keywords"))
        .orderBy("kind", "keyword")
        .limit(kw.KEYWORDS_LIMIT + 1)
        .collect()
    ]
    if len(pairs) > kw.KEYWORDS_LIMIT:
        raise ValueError(f"more than {kw.KEYWORDS_LIMIT} keywords")
    posts = inputs.table(spark, root, "posts").select("id", "crawl_id", "title")
    return kw.keyword_matrix(posts, pairs).select("id", "crawl_id", "keyword", "kind", "found")


def blank_text(spark: SparkSession, root: str) -> DataFrame:
    """Whether each title is null, empty or whitespace only."""
    posts = inputs.table(spark, root, "posts")
    return posts.select("id", "crawl_id", text.is_blank("title").alias("blank"))


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Each body with line feeds as spaces and both ends stripped."""
    posts = inputs.table(spark, root, "posts")
    return posts.select("id", "crawl_id", text.clean_text("selftext").alias("clean"))


def text_prefix(spark: SparkSession, root: str) -> DataFrame:
    """The first 10 and 30 code points of each title."""
    posts = inputs.table(spark, root, "posts")
    return posts.select(
        "id", "crawl_id", text.text_prefix("title", 10).alias("title_10"), text.text_prefix("title", 30).alias("title_30")
    )


def null_placeholder(spark: SparkSession, root: str) -> DataFrame:
    """30-character previews of title and body, ``NULL`` for null or empty text."""
    posts = inputs.table(spark, root, "posts")
    return posts.select(
        "id",
        "crawl_id",
        text.null_placeholder("title", 30).alias("title_30"),
        text.null_placeholder("selftext", 30).alias("selftext_30"),
    )


def author_string(spark: SparkSession, root: str) -> DataFrame:
    """Each author as text, ``None`` for a deleted user."""
    posts = inputs.table(spark, root, "posts")
    return posts.select("id", "crawl_id", text.author_string("author").alias("author"))


def sentiment_score(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon polarity of every post title, with built-in functions only."""
    posts = inputs.spread(inputs.table(spark, root, "posts").select("id", "crawl_id", "title"))
    return with_sentiment(posts, "title", inputs.lexicon(spark, root)).select("id", "crawl_id", "sentiment")


def sentiment_udf(
    spark: SparkSession, root: str, scorer: Callable[[str], float] | None = None
) -> DataFrame:
    """Polarity of every post title from a caller's ``str -> number`` scorer.

    Blank titles score 0.0 without a call. The default scorer is the lexicon
    rule run in Python, which agrees with ``sentiment_score`` row for row.
    """
    if scorer is None:
        scorer = inputs.lexicon(spark, root).score
    posts = inputs.spread(inputs.table(spark, root, "posts").select("id", "crawl_id", "title"))
    return with_scorer(posts, "title", scorer).select("id", "crawl_id", "sentiment")


# Up to this limit, Spark keeps only each task's first rows of a community before
# it sends them on for ranking.
SHORT_LISTING = 1000


def newest_first(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    """Each tracked community's posts newest first, with 1-based positions.

    Ties on creation time go by id, then crawl. With ``limit``, only the
    first ``limit`` positions of each community are kept.
    """
    posts = inputs.tracked_posts(spark, root).select("community", "id", "crawl_id", "created_utc")
    order = [F.col("created_utc").desc_nulls_last(), F.col("id").asc_nulls_first(), F.col("crawl_id").asc_nulls_first()]
    if limit is not None and limit <= SHORT_LISTING:
        place = F.row_number().over(Window.partitionBy("community").orderBy(*order)).cast("bigint")
        ranked = posts.withColumn("position", place).filter(F.col("position") <= limit)
    else:
        ranked = positions(posts, ["community"], order, max_groups=len(inputs.community_names(spark, root)))
        ranked = ranked if limit is None else ranked.filter(F.col("position") <= limit)
    return ranked.select("community", "position", "id", "crawl_id", "created_utc")


def latest_posts(rows: DataFrame) -> DataFrame:
    """One row per post id: the latest crawled version (by fetch time, then crawl).

    A max over a struct led by the ordering keys, so it is decided in a
    partial aggregate before the shuffle; a post relisted by every crawl
    costs one row per map task. Idempotent and order-free: merging the same
    or an older dump again changes nothing.
    """
    rest = [c for c in POST_COLUMNS if c not in ("id", "fetched_at", "crawl_id")]
    best = rows.groupBy("id").agg(F.max(F.struct("fetched_at", "crawl_id", *rest)).alias("_mf_best"))
    return best.select("id", *[F.col(f"_mf_best.{c}").alias(c) for c in POST_COLUMNS if c != "id"]).select(
        *POST_COLUMNS
    )


def upsert_current_posts(spark: SparkSession, table_dir: str, dump: DataFrame) -> str:
    """Merge a crawl dump into the current-posts table at ``table_dir``.

    The merged table is written as a new committed version, so readers see
    the old or the new table whole. Returns the version folder.
    """
    current = snapshots.read_latest(spark, table_dir, schemas.POSTS)
    version = F.struct("fetched_at", "crawl_id", *[c for c in POST_COLUMNS if c not in ("fetched_at", "crawl_id")])
    stored = current.select(F.col("id").alias("_old_id"), version.alias("_old"))
    listed = latest_posts(dump).select(F.col("id").alias("_new_id"), version.alias("_new"))
    both = stored.join(listed, F.col("_old_id").eqNullSafe(F.col("_new_id")), "full_outer")
    # greatest() passes over the side that an id is missing from.
    merged = both.select(F.greatest("_old", "_new").alias("_mf_post")).select(*[f"_mf_post.{c}" for c in POST_COLUMNS])
    return snapshots.write_version(merged, table_dir)


def post_latest_merge(spark: SparkSession, root: str) -> DataFrame:
    """All listing dumps merged into a current-posts table keyed by post id."""
    table_dir = f"{job_dir(spark, 'current-posts')}/table"
    upsert_current_posts(spark, table_dir, inputs.table(spark, root, "posts"))
    return snapshots.read_latest(spark, table_dir, schemas.POSTS)


# Reference SQL (DuckDB dialect) over views named after the tables.

_EPOCH_TEXT = (
    "CASE WHEN {e} IS NULL THEN NULL ELSE "
    "strftime(make_timestamp(CAST(floor({e}) AS BIGINT) * 1000000), '{fmt}') END"
)

SUBMISSION_SCAN_SQL = inputs.with_ctes(
    inputs.COMMUNITY_NAMES_SQL, inputs.TRACKED_POSTS_SQL, "SELECT * FROM tracked_posts"
)

KEYWORD_FILTER_SQL = inputs.with_ctes(
    inputs.NORMALIZED_KEYWORDS_SQL,
    """SELECT p.id, p.community, p.title, p.selftext, p.created_utc, p.author, p.score, p.num_comments,
       p.crawl_id, p.fetched_at
FROM posts p
WHERE p.title IS NOT NULL AND EXISTS (
  SELECT 1 FROM normalized_keywords k WHERE k.kind = 'candidate' AND contains(lower(p.title), k.keyword))""",
)


def _fanout_sql(kind: str, out: str) -> str:
    return inputs.with_ctes(
        inputs.NORMALIZED_KEYWORDS_SQL,
        f"""SELECT p.id, p.crawl_id, p.community, k.keyword AS {out}
FROM posts p JOIN normalized_keywords k
  ON k.kind = '{kind}' AND p.title IS NOT NULL AND contains(lower(p.title), k.keyword)""",
    )


KEYWORD_FANOUT_SQL = _fanout_sql("candidate", "candidate_key")
POLICY_TAG_SQL = _fanout_sql("policy", "policy_key")

_RECORD_COLUMNS = f"""p.id, p.title, p.selftext,
       {_EPOCH_TEXT.format(e='p.created_utc', fmt='%Y-%m-%d %H:%M:%S')} AS timestamp,
       p.created_utc, coalesce(p.author, 'None') AS author, p.score, p.num_comments,
       {_EPOCH_TEXT.format(e='p.created_utc', fmt='%Y-%m')} AS month_key,
       k.keyword AS candidate_key, p.community"""

MENTION_RECORD_SQL = inputs.with_ctes(
    inputs.NORMALIZED_KEYWORDS_SQL,
    f"""SELECT {_RECORD_COLUMNS}
FROM posts p JOIN normalized_keywords k
  ON k.kind = 'candidate' AND p.title IS NOT NULL AND contains(lower(p.title), k.keyword)""",
)

INGEST_MENTIONS_SQL = inputs.with_ctes(
    inputs.NORMALIZED_KEYWORDS_SQL,
    inputs.COMMUNITY_NAMES_SQL,
    inputs.TRACKED_POSTS_SQL,
    f"""SELECT 'feed_posts_' || k.keyword || '_' || p.community AS topic, CAST(k.keyword AS BLOB) AS key,
       {_RECORD_COLUMNS}
FROM tracked_posts p JOIN normalized_keywords k
  ON k.kind = 'candidate' AND p.title IS NOT NULL AND contains(lower(p.title), k.keyword)""",
)

MENTION_LOG_SQL = inputs.with_ctes(
    inputs.NORMALIZED_KEYWORDS_SQL,
    inputs.COMMUNITY_NAMES_SQL,
    inputs.TRACKED_POSTS_SQL,
    """SELECT p.id, make_timestamp(CAST(p.created_utc * 1000000 AS BIGINT)) AS created_time,
       coalesce(p.author, 'None') AS author, k.keyword AS candidate_key
FROM tracked_posts p JOIN normalized_keywords k
  ON k.kind = 'candidate' AND p.title IS NOT NULL AND contains(lower(p.title), k.keyword)""",
)

TOPIC_ROUTE_SQL = inputs.with_ctes(
    inputs.NORMALIZED_KEYWORDS_SQL,
    """SELECT k.keyword AS candidate_key, c.community, 'feed_posts_' || k.keyword || '_' || c.community AS topic
FROM normalized_keywords k, communities c WHERE k.kind = 'candidate'""",
)

INGEST_COUNTS_SQL = """SELECT c.community, CAST(count(p.id) AS BIGINT) AS posts_fetched
FROM communities c LEFT JOIN posts p ON lower(p.community) = lower(c.community)
GROUP BY c.community"""

DATE_RANGE_FILTER_SQL = """SELECT * FROM posts
WHERE created_utc BETWEEN epoch(TIMESTAMP '2024-08-01 00:00:00') AND epoch(TIMESTAMP '2024-12-02 00:00:00')"""

FORMAT_TIME_SQL = f"""SELECT id, crawl_id, {_EPOCH_TEXT.format(e='created_utc', fmt='%Y-%m-%d %H:%M:%S')} AS timestamp
FROM posts"""

MONTH_KEY_SQL = f"""SELECT id, crawl_id, {_EPOCH_TEXT.format(e='created_utc', fmt='%Y-%m')} AS month_key FROM posts"""

EPOCH_TO_TIME_SQL = """SELECT id, crawl_id, created_utc,
       make_timestamp(CAST(created_utc * 1000000 AS BIGINT)) AS created_time
FROM posts"""

AUTHOR_STRING_SQL = "SELECT id, crawl_id, coalesce(author, 'None') AS author FROM posts"

TEXT_PREFIX_SQL = "SELECT id, crawl_id, substring(title, 1, 10) AS title_10, substring(title, 1, 30) AS title_30 FROM posts"

NULL_PLACEHOLDER_SQL = """SELECT id, crawl_id,
       CASE WHEN title IS NULL OR title = '' THEN 'NULL' ELSE substring(title, 1, 30) END AS title_30,
       CASE WHEN selftext IS NULL OR selftext = '' THEN 'NULL' ELSE substring(selftext, 1, 30) END AS selftext_30
FROM posts"""

LOWER_CONTAINS_SQL = inputs.with_ctes(
    inputs.NORMALIZED_KEYWORDS_SQL,
    """SELECT p.id, p.crawl_id, k.keyword, k.kind, coalesce(contains(lower(p.title), k.keyword), false) AS found
FROM posts p, normalized_keywords k""",
)

SENTIMENT_SCORE_SQL = inputs.with_ctes(
    inputs.title_sentiment_sql("posts"),
    """SELECT p.id, p.crawl_id, coalesce(s.sentiment, 0.0) AS sentiment
FROM posts p LEFT JOIN title_sentiment s ON s.title = p.title""",
)

NEWEST_FIRST_SQL = inputs.with_ctes(
    inputs.COMMUNITY_NAMES_SQL,
    inputs.TRACKED_POSTS_SQL,
    """SELECT community,
       row_number() OVER (PARTITION BY community ORDER BY created_utc DESC NULLS LAST, id, crawl_id) AS position,
       id, crawl_id, created_utc
FROM tracked_posts""",
)

POST_LATEST_MERGE_SQL = """SELECT id, community, title, selftext, created_utc, author, score, num_comments, crawl_id, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, crawl_id DESC) AS rn FROM posts)
WHERE rn = 1"""

# Unicode White_Space plus U+001C..U+001F, spelled out for RE2.
_WS = r"[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

BLANK_TEXT_SQL = f"""SELECT id, crawl_id, coalesce(regexp_full_match(title, '{_WS}*'), true) AS blank FROM posts"""

CLEAN_TEXT_SQL = f"""SELECT id, crawl_id,
       regexp_replace(replace(selftext, chr(10), ' '), '^{_WS}+|{_WS}+$', '', 'g') AS clean
FROM posts"""

INGEST_POLICY_MENTIONS_SQL = inputs.with_ctes(
    inputs.NORMALIZED_KEYWORDS_SQL,
    inputs.COMMUNITY_NAMES_SQL,
    inputs.TRACKED_POSTS_SQL,
    """SELECT 'feed_policy' AS topic, CAST(k.keyword AS BLOB) AS key, k.keyword AS policy_key, p.title, p.id,
       p.community
FROM tracked_posts p JOIN normalized_keywords k
  ON k.kind = 'policy' AND p.title IS NOT NULL AND contains(lower(p.title), k.keyword)""",
)
