"""What drives the attention a candidate gets: growth between crawls, copied
titles, and the words behind the sentiment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from mentionflow.functions import clock
from mentionflow.functions.sentiment import with_hits
from mentionflow.operators import keywords as kw
from mentionflow.operators.trial import keyword_reach
from mentionflow.plans import inputs, reports


def gained(value: str, before: WindowSpec) -> Column:
    """How much ``value`` grew since the last row before with a known value;
    the whole value when there is none, 0 when it is unknown itself."""
    known = F.last(value, ignorenulls=True).over(before.rowsBetween(Window.unboundedPreceding, -1))
    return F.coalesce(F.col(value).cast("bigint") - F.coalesce(known, F.lit(0)), F.lit(0))


def attention_growth(spark: SparkSession, root: str) -> DataFrame:
    """Posts listed, new posts, and comments and votes gained per candidate and crawl.

    Crawls relist posts with fresh counts, so plain sums would count the same
    comments again with every crawl. Summed over all crawls, the gains of a
    post are its last known counts.
    """
    posts = inputs.tracked_posts(spark, root).select("id", "crawl_id", "fetched_at", "title", "num_comments", "score")
    named = kw.fan_out(posts, inputs.candidates(spark, root), out="candidate_key").drop("title")
    once = named.dropDuplicates(["id", "candidate_key", "crawl_id"])
    order = Window.partitionBy("id", "candidate_key").orderBy("fetched_at", "crawl_id")
    grown = once.select(
        "candidate_key",
        "crawl_id",
        (F.row_number().over(order) == 1).alias("is_new"),
        gained("num_comments", order).alias("comments"),
        gained("score", order).alias("votes"),
    )
    return grown.groupBy("candidate_key", "crawl_id").agg(
        F.count(F.lit(1)).alias("posts_listed"),
        F.count_if("is_new").alias("new_posts"),
        F.sum("comments").alias("comments_gained"),
        F.sum("votes").alias("votes_gained"),
    )


def copied_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles naming a candidate that at least two accounts posted, in any community.

    Titles are compared by their letters and digits alone, in lower case, so
    other punctuation, spacing or emoji don't hide a copy; accents count.
    Deleted accounts are unknown and not counted as authors.
    """
    posts = inputs.table(spark, root, "posts").select("id", "community", "title", "created_utc", "author")
    named = kw.fan_out(posts, inputs.candidates(spark, root), out="candidate_key")
    runs = F.regexp_extract_all(F.lower("title"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    created = clock.epoch_to_time("created_utc")
    copies = named.withColumn("title_text", F.array_join(runs, " ")).groupBy("candidate_key", "title_text").agg(
        F.count_distinct("id").alias("posts"),
        F.count_distinct("author").alias("authors"),
        F.count_distinct(F.lower("community")).alias("communities"),
        F.min(created).alias("first_created"),
        F.max(created).alias("last_created"),
    )
    return copies.where("authors >= 2")


def sentiment_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Per candidate, month and lexicon word: mentions whose title has the word,
    and what it contributes to the candidate's total sentiment of that month."""
    candidates = inputs.candidates(spark, root)
    posts = inputs.tracked_posts(spark, root, heavy=True).select("title", "created_utc")
    hits = with_hits(kw.mentions_any(posts, candidates), "title", inputs.lexicon(spark, root))
    named = kw.fan_out(hits, candidates, out="candidate_key")
    words = named.select(
        "candidate_key",
        clock.month_key("created_utc").alias("month_key"),
        "hits",
        F.explode(F.array_distinct("hits.word")).alias("word"),
    )
    value = F.aggregate("hits", F.lit(0.0), lambda s, hit: s + F.when(hit["word"] == F.col("word"), hit["value"]).otherwise(0.0))
    return words.groupBy("candidate_key", "month_key", "word").agg(
        F.count(F.lit(1)).alias("mentions"), F.sum(value / F.size("hits")).alias("contribution")
    )


# Reference SQL (DuckDB dialect) over views named after the tables.

ATTENTION_GROWTH_SQL = inputs.with_ctes(
    inputs.NORMALIZED_KEYWORDS_SQL,
    inputs.COMMUNITY_NAMES_SQL,
    inputs.TRACKED_POSTS_SQL,
    """listed AS (
  SELECT DISTINCT ON (p.id, p.crawl_id, k.keyword) k.keyword AS candidate_key, p.*
  FROM tracked_posts p JOIN normalized_keywords k
    ON k.kind = 'candidate' AND p.title IS NOT NULL AND contains(lower(p.title), k.keyword)
)""",
    """gains AS (
  SELECT candidate_key, crawl_id, row_number() OVER o = 1 AS is_new,
         coalesce(num_comments - coalesce(last_value(num_comments IGNORE NULLS) OVER before, 0), 0) AS comments,
         coalesce(score - coalesce(last_value(score IGNORE NULLS) OVER before, 0), 0) AS votes
  FROM listed
  WINDOW o AS (PARTITION BY id, candidate_key ORDER BY fetched_at NULLS FIRST, crawl_id NULLS FIRST),
         before AS (PARTITION BY id, candidate_key ORDER BY fetched_at NULLS FIRST, crawl_id NULLS FIRST
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)""",
    """SELECT candidate_key, crawl_id, count(*) AS posts_listed, count(*) FILTER (WHERE is_new) AS new_posts,
       CAST(sum(comments) AS BIGINT) AS comments_gained, CAST(sum(votes) AS BIGINT) AS votes_gained
FROM gains GROUP BY 1, 2""",
)

COPIED_TITLES_SQL = inputs.with_ctes(
    inputs.NORMALIZED_KEYWORDS_SQL,
    r"""SELECT k.keyword AS candidate_key,
       array_to_string(regexp_extract_all(lower(p.title), '[\p{L}\p{N}]+'), ' ') AS title_text,
       count(DISTINCT p.id) AS posts, count(DISTINCT p.author) AS authors,
       count(DISTINCT lower(p.community)) AS communities,
       min(make_timestamp(CAST(p.created_utc * 1000000 AS BIGINT))) AS first_created,
       max(make_timestamp(CAST(p.created_utc * 1000000 AS BIGINT))) AS last_created
FROM posts p JOIN normalized_keywords k
  ON k.kind = 'candidate' AND p.title IS NOT NULL AND contains(lower(p.title), k.keyword)
GROUP BY 1, 2 HAVING count(DISTINCT p.author) >= 2""",
)

SENTIMENT_DRIVERS_SQL = inputs.with_ctes(
    inputs.NORMALIZED_KEYWORDS_SQL,
    inputs.COMMUNITY_NAMES_SQL,
    inputs.TRACKED_POSTS_SQL,
    reports.listing_mentions_sql("candidate", "candidate_key"),
    inputs.title_sentiment_sql("listing_mentions"),
    """word_shares AS (
  SELECT title, word, sum(v) / sum(count(*)) OVER (PARTITION BY title) AS share
  FROM sentiment_values GROUP BY title, word
)""",
    f"""SELECT m.candidate_key, {reports.MONTH_OF_EPOCH.format(e='m.created_utc')} AS month_key, w.word,
       count(*) AS mentions, sum(w.share) AS contribution
FROM listing_mentions m JOIN word_shares w ON w.title = m.title
GROUP BY 1, 2, 3""",
)


def keyword_trial(spark: SparkSession, root: str, trial: DataFrame | None = None) -> DataFrame:
    """How many posts each trial keyword would catch, and how many of them only
    inside longer words. ``trial`` has the keywords in column ``keyword``; without
    it, the tracked keywords and all words of the lexicon are tried."""
    if trial is None:
        words = inputs.table(spark, root, "lexicon").select(F.col("word").alias("keyword"))
        trial = inputs.table(spark, root, "keywords").select("keyword").union(words)
    return keyword_reach(inputs.fact(spark, root, "posts").select("id", "title"), trial)


KEYWORD_TRIAL_SQL = """WITH trial AS (
  SELECT DISTINCT lower(regexp_replace(keyword, '^\\s+|\\s+$', '', 'g')) AS keyword
  FROM (SELECT keyword FROM keywords UNION ALL SELECT word FROM lexicon)
),
titles AS (SELECT DISTINCT id, lower(title) AS title FROM posts WHERE title IS NOT NULL),
caught AS (
  SELECT keyword, id,
         bool_or(regexp_matches(title, '(^|[^\\pL\\pN])' || regexp_escape(keyword) || '($|[^\\pL\\pN])')) AS alone
  FROM trial JOIN titles ON contains(title, keyword) GROUP BY 1, 2
)
SELECT t.keyword, count(c.id) AS posts_caught, count(c.id) FILTER (NOT c.alone) AS inside_only
FROM trial t LEFT JOIN caught c USING (keyword) WHERE t.keyword <> '' GROUP BY 1"""
