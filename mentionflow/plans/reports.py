"""Reports: monthly totals from the listings, and daily activity and
sentiment distributions from the scored archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentionflow import schemas
from mentionflow.functions import clock
from mentionflow.functions.sentiment import with_sentiment
from mentionflow.operators import aggregates as agg
from mentionflow.operators import boxstats, daycounts
from mentionflow.operators import communities as comm
from mentionflow.operators import keywords as kw
from mentionflow.operators.daycounts import DAY_KEYS
from mentionflow.plans import inputs
from mentionflow.sources.archive import archive_slice


def _archive(spark: SparkSession, root: str) -> DataFrame:
    return inputs.table(spark, root, "archive_posts").select(*schemas.ARCHIVE_COLUMNS)


def _since_start(spark: SparkSession, root: str) -> DataFrame:
    return agg.with_day(agg.after_start(_archive(spark, root)))


def _scored_listing_mentions(spark: SparkSession, root: str, kind: str, out: str) -> DataFrame:
    posts = inputs.tracked_posts(spark, root, heavy=True).select("title", "created_utc", "num_comments")
    keywords = inputs.candidates(spark, root) if kind == kw.CANDIDATE else inputs.policies(spark, root)
    # Score each matching post once, then fan it out to its keywords.
    scored = with_sentiment(kw.mentions_any(posts, keywords), "title", inputs.lexicon(spark, root))
    fanned = kw.fan_out(scored, keywords, out=out)
    return fanned.withColumn("month_key", clock.month_key("created_utc"))


def candidate_monthly_report(spark: SparkSession, root: str) -> DataFrame:
    """Per candidate and month, from tracked listings: mentions, comments, total sentiment."""
    scored = _scored_listing_mentions(spark, root, kw.CANDIDATE, "candidate_key")
    return agg.totals(scored, ["candidate_key", "month_key"])


def policy_monthly_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per policy topic and month, from tracked listings: mentions, comments, total sentiment."""
    scored = _scored_listing_mentions(spark, root, kw.POLICY, "policy_key")
    return agg.totals(scored, ["policy_key", "month_key"])


def candidate_policy_mentions(spark: SparkSession, root: str) -> DataFrame:
    """How often, and with what sentiment, each candidate is named with each policy."""
    posts = inputs.tracked_posts(spark, root, heavy=True).select("title", "num_comments")
    candidates, policies = inputs.candidates(spark, root), inputs.policies(spark, root)
    # Only posts naming both a candidate and a policy are scored, once each.
    both = kw.mentions_any(kw.mentions_any(posts, candidates), policies)
    scored = with_sentiment(both, "title", inputs.lexicon(spark, root))
    fanned = kw.fan_out(scored, candidates, out="candidate_key")
    fanned = kw.fan_out(fanned, policies, out="policy_key")
    out = agg.totals(fanned, ["candidate_key", "policy_key"])
    return out.select(
        "candidate_key",
        "policy_key",
        F.col("total_entries").alias("mentions"),
        "total_comments",
        "total_sentiment",
    )


def community_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mention volume and archived sentiment per theme, community and candidate."""
    archive = _archive(spark, root).select("community", "candidate_key", "month_key", "num_comments", "sentiment")
    themed = comm.with_theme(archive, inputs.table(spark, root, "communities"))
    return agg.totals(themed, ["theme", "community", "candidate_key", "month_key"])


def candidate_mention_share(spark: SparkSession, root: str) -> DataFrame:
    """Each candidate's share of archived mentions per community and month."""
    archive = _archive(spark, root).select("community", "month_key", "candidate_key")
    return agg.shares(archive, ["community", "month_key"], "candidate_key").select(
        "community", "month_key", "candidate_key", "mentions", "share"
    )


def archive_scan(spark: SparkSession, root: str, community: str = "NorthvalePolitics", candidate: str = "pryce") -> DataFrame:
    """The archive of one community and one candidate."""
    return archive_slice(_archive(spark, root), community, candidate)


def after_filter(spark: SparkSession, root: str) -> DataFrame:
    """Archived mentions dated strictly after the report's start."""
    return agg.after_start(_archive(spark, root))


def to_day(spark: SparkSession, root: str) -> DataFrame:
    """UTC calendar day of each archived mention."""
    archive = _archive(spark, root)
    return archive.select("id", "candidate_key", "community", "timestamp", clock.to_day("timestamp").alias("date"))


def daily_post_counts(spark: SparkSession, root: str) -> DataFrame:
    """Archived posts per community, candidate and day since the report start."""
    return agg.counts(_since_start(spark, root), DAY_KEYS, "number_of_posts")


def daily_comment_totals(spark: SparkSession, root: str) -> DataFrame:
    """Archived comment totals per community, candidate and day since the report start; 0 when all are null."""
    return agg.activity(_since_start(spark, root), DAY_KEYS, empty_comments=0).select(*DAY_KEYS, "total_comments")


def daily_sentiment_box(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles, whiskers and outlier count of sentiment per day."""
    return boxstats.box_stats(_since_start(spark, root), "sentiment", DAY_KEYS)


def daily_sentiment_box_approx(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles of sentiment per day from a bounded sketch (rank error n / 10,000)."""
    return boxstats.approx_box(_since_start(spark, root), "sentiment", DAY_KEYS)


def daily_report(spark: SparkSession, root: str) -> DataFrame:
    """Per candidate, community and day: posts, comments and sentiment box statistics."""
    # One pass over the archive: value counts carry the comment sums too.
    archive = agg.after_start(_archive(spark, root)).select("community", "candidate_key", "timestamp", "num_comments", "sentiment")
    return daycounts.daily_figures(daycounts.day_counts(archive))


def distinct_months(spark: SparkSession, root: str) -> DataFrame:
    """Stored months present per community and candidate after the start filter."""
    archive = agg.after_start(_archive(spark, root))
    return archive.select("community", "candidate_key", "month_key").distinct()


def archive_shape(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns of each community and candidate archive, unfiltered."""
    archive = _archive(spark, root)
    width = len(archive.columns)
    return agg.counts(archive, ["community", "candidate_key"], "n_rows").withColumn(
        "n_columns", F.lit(width).cast("int")
    )


def sorted_dates(spark: SparkSession, root: str) -> DataFrame:
    """Days with archived posts per community and candidate, numbered in order.

    The window runs over distinct days, at most one row per calendar day of a
    group, never over the posts themselves.
    """
    days = _since_start(spark, root).select(*DAY_KEYS).distinct()
    w = Window.partitionBy("community", "candidate_key").orderBy("date")
    return days.withColumn("position", F.row_number().over(w).cast("int"))


# Reference SQL (DuckDB dialect) over views named after the tables.

MONTH_OF_EPOCH = (
    "CASE WHEN {e} IS NULL THEN NULL ELSE "
    "strftime(make_timestamp(CAST(floor({e}) AS BIGINT) * 1000000), '%Y-%m') END"
)


def listing_mentions_sql(kind: str, out: str) -> str:
    return f"""listing_mentions AS (
  SELECT p.title, p.created_utc, p.num_comments, k.keyword AS {out}
  FROM tracked_posts p JOIN normalized_keywords k
    ON k.kind = '{kind}' AND p.title IS NOT NULL AND contains(lower(p.title), k.keyword)
)"""


def _monthly_listing_sql(kind: str, out: str) -> str:
    return inputs.with_ctes(
        inputs.NORMALIZED_KEYWORDS_SQL,
        inputs.COMMUNITY_NAMES_SQL,
        inputs.TRACKED_POSTS_SQL,
        listing_mentions_sql(kind, out),
        inputs.title_sentiment_sql("listing_mentions"),
        f"""SELECT m.{out}, {MONTH_OF_EPOCH.format(e='m.created_utc')} AS month_key,
       count(*) AS total_entries, CAST(sum(m.num_comments) AS BIGINT) AS total_comments,
       sum(coalesce(s.sentiment, 0.0)) AS total_sentiment
FROM listing_mentions m LEFT JOIN title_sentiment s ON s.title = m.title
GROUP BY 1, 2""",
    )


CANDIDATE_MONTHLY_REPORT_SQL = _monthly_listing_sql("candidate", "candidate_key")
POLICY_MONTHLY_SENTIMENT_SQL = _monthly_listing_sql("policy", "policy_key")

CANDIDATE_POLICY_MENTIONS_SQL = inputs.with_ctes(
    inputs.NORMALIZED_KEYWORDS_SQL,
    inputs.COMMUNITY_NAMES_SQL,
    inputs.TRACKED_POSTS_SQL,
    inputs.title_sentiment_sql("tracked_posts"),
    """SELECT c.keyword AS candidate_key, pk.keyword AS policy_key, count(*) AS mentions,
       CAST(sum(p.num_comments) AS BIGINT) AS total_comments, sum(coalesce(s.sentiment, 0.0)) AS total_sentiment
FROM tracked_posts p
JOIN normalized_keywords c ON c.kind = 'candidate' AND p.title IS NOT NULL AND contains(lower(p.title), c.keyword)
JOIN normalized_keywords pk ON pk.kind = 'policy' AND contains(lower(p.title), pk.keyword)
LEFT JOIN title_sentiment s ON s.title = p.title
GROUP BY 1, 2""",
)

COMMUNITY_COMPARISON_SQL = inputs.with_ctes(
    inputs.COMMUNITY_NAMES_SQL,
    """SELECT c.theme, a.community, a.candidate_key, a.month_key, count(*) AS total_entries,
       CAST(sum(a.num_comments) AS BIGINT) AS total_comments, sum(a.sentiment) AS total_sentiment
FROM archive_posts a LEFT JOIN community_names c ON lower(a.community) = c.community_key
GROUP BY 1, 2, 3, 4""",
)

CANDIDATE_MENTION_SHARE_SQL = """SELECT community, month_key, candidate_key, count(*) AS mentions,
       count(*) / sum(count(*)) OVER (PARTITION BY community, month_key) AS share
FROM archive_posts GROUP BY 1, 2, 3"""

_SINCE_START = """since_start AS (
  SELECT *, CAST(timezone('UTC', timestamp) AS DATE) AS date FROM archive_posts
  WHERE timestamp > TIMESTAMPTZ '2024-01-01 00:00:00+00'
)"""

DAILY_POST_COUNTS_SQL = inputs.with_ctes(
    _SINCE_START,
    "SELECT community, candidate_key, date, count(*) AS number_of_posts FROM since_start GROUP BY 1, 2, 3",
)

DAILY_COMMENT_TOTALS_SQL = inputs.with_ctes(
    _SINCE_START,
    """SELECT community, candidate_key, date, CAST(coalesce(sum(num_comments), 0) AS BIGINT) AS total_comments
FROM since_start GROUP BY 1, 2, 3""",
)

# Daily box statistics of relation since_start.
BOX_SQL = """box_quartiles AS (
  SELECT community, candidate_key, date, count(*) AS n,
         quantile_cont(sentiment, 0.25) AS q1, quantile_cont(sentiment, 0.5) AS median,
         quantile_cont(sentiment, 0.75) AS q3
  FROM since_start GROUP BY 1, 2, 3
),
box_fences AS (
  SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM box_quartiles
),
box AS (
  SELECT f.community, f.candidate_key, f.date, f.n, f.q1, f.median, f.q3,
         least(f.q1, min(CASE WHEN s.sentiment >= f.lo THEN s.sentiment END)) AS whisker_low,
         greatest(f.q3, max(CASE WHEN s.sentiment <= f.hi THEN s.sentiment END)) AS whisker_high,
         CAST(count(CASE WHEN s.sentiment < f.lo OR s.sentiment > f.hi THEN 1 END) AS BIGINT) AS n_outliers
  FROM box_fences f JOIN since_start s
    ON s.community = f.community AND s.candidate_key = f.candidate_key AND s.date = f.date
  GROUP BY 1, 2, 3, 4, 5, 6, 7
)"""

DAILY_SENTIMENT_BOX_SQL = inputs.with_ctes(_SINCE_START, BOX_SQL, "SELECT * FROM box")

# The daily report of relations since_start and box.
DAILY_FIGURES_SQL = """SELECT b.community, b.candidate_key, b.date, a.number_of_posts, a.total_comments,
       b.n, b.q1, b.median, b.q3, b.whisker_low, b.whisker_high, b.n_outliers
FROM box b JOIN (
  SELECT community, candidate_key, date, count(*) AS number_of_posts,
         CAST(coalesce(sum(num_comments), 0) AS BIGINT) AS total_comments
  FROM since_start GROUP BY 1, 2, 3
) a ON a.community = b.community AND a.candidate_key = b.candidate_key AND a.date = b.date"""

DAILY_REPORT_SQL = inputs.with_ctes(_SINCE_START, BOX_SQL, DAILY_FIGURES_SQL)

DISTINCT_MONTHS_SQL = inputs.with_ctes(
    _SINCE_START, "SELECT DISTINCT community, candidate_key, month_key FROM since_start"
)

ARCHIVE_SHAPE_SQL = """SELECT community, candidate_key, count(*) AS n_rows, CAST(13 AS INTEGER) AS n_columns
FROM archive_posts GROUP BY 1, 2"""

SORTED_DATES_SQL = inputs.with_ctes(
    _SINCE_START,
    """SELECT community, candidate_key, date,
       CAST(row_number() OVER (PARTITION BY community, candidate_key ORDER BY date) AS INTEGER) AS position
FROM (SELECT DISTINCT community, candidate_key, date FROM since_start)""",
)

AFTER_FILTER_SQL = """SELECT id, title, timestamp, created_utc, author, score, num_comments, selftext, month_key,
       combined_text, sentiment, candidate_key, community
FROM archive_posts WHERE timestamp > TIMESTAMPTZ '2024-01-01 00:00:00+00'"""

ARCHIVE_SCAN_SQL = """SELECT id, title, timestamp, created_utc, author, score, num_comments, selftext, month_key,
       combined_text, sentiment, candidate_key, community
FROM archive_posts WHERE community = 'NorthvalePolitics' AND candidate_key = 'pryce'"""

TO_DAY_SQL = """SELECT id, candidate_key, community, timestamp, CAST(timezone('UTC', timestamp) AS DATE) AS date
FROM archive_posts"""


def weekly_sentiment_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per candidate and week (Monday start, UTC) since the report's start:
    mentions, mean archived sentiment and the share of positive mentions."""
    archive = agg.after_start(_archive(spark, root)).select("candidate_key", "timestamp", "sentiment")
    weekly = archive.withColumn("week_start", F.to_date(F.date_trunc("week", "timestamp")))
    return weekly.groupBy("candidate_key", "week_start").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.avg("sentiment").alias("mean_sentiment"),
        F.avg(F.when(F.col("sentiment") > 0, 1.0).otherwise(0.0)).alias("positive_share"),
    )


def author_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per candidate and month: mentions, distinct authors and the share of
    mentions written by the most active author, to spot one account driving
    a candidate's volume. Deleted users, archived as ``None``, are unknown:
    their mentions count, but not as one author's.

    Counting per author first is a partial aggregate, so a hot author
    collapses to one row per map task before any shuffle.
    """
    author = F.nullif("author", F.lit("None")).alias("author")
    archive = _archive(spark, root).select("candidate_key", "month_key", author)
    per_author = archive.groupBy("candidate_key", "month_key", "author").agg(F.count(F.lit(1)).alias("_mf_n"))
    named = F.col("author").isNotNull()
    out = per_author.groupBy("candidate_key", "month_key").agg(
        F.sum("_mf_n").alias("mentions"),
        F.count(F.when(named, F.lit(1))).alias("authors"),
        F.coalesce(F.max(F.when(named, F.col("_mf_n"))), F.lit(0)).alias("top_author_mentions"),
    )
    return out.withColumn("top_author_share", F.col("top_author_mentions") / F.col("mentions"))


WEEKLY_SENTIMENT_TREND_SQL = """SELECT candidate_key, CAST(date_trunc('week', timezone('UTC', timestamp)) AS DATE) AS week_start,
       count(*) AS mentions, avg(sentiment) AS mean_sentiment,
       avg(CASE WHEN sentiment > 0 THEN 1.0 ELSE 0.0 END) AS positive_share
FROM archive_posts WHERE timestamp > TIMESTAMPTZ '2024-01-01 00:00:00+00'
GROUP BY 1, 2"""

AUTHOR_CONCENTRATION_SQL = """SELECT candidate_key, month_key, count(*) AS mentions,
       count(DISTINCT author) AS authors,
       coalesce(max(n) FILTER (WHERE author IS NOT NULL), 0) AS top_author_mentions,
       coalesce(max(n) FILTER (WHERE author IS NOT NULL), 0) / count(*) AS top_author_share
FROM (SELECT *, count(*) OVER (PARTITION BY candidate_key, month_key, author) AS n
      FROM (SELECT candidate_key, month_key, nullif(author, 'None') AS author FROM archive_posts))
GROUP BY 1, 2"""
