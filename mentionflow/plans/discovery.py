"""What to track next: communities that share authors with tracked ones, and
words that are new in a candidate's mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentionflow.functions import clock
from mentionflow.operators import keywords as kw
from mentionflow.plans import inputs


def community_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Untracked communities that share authors with a tracked one.

    Per pair: the shared authors, their share of all authors of the two, and
    how many posts of the untracked community name a candidate. Communities are
    compared ignoring case; unknown authors count nowhere.
    """
    posts = inputs.table(spark, root, "posts").withColumn("name", F.lower("community"))
    tracked = inputs.table(spark, root, "communities").groupBy(F.lower("community").alias("name")).agg(F.min("community").alias("tracked"))
    members = posts.where("author is not null").select("name", "author").distinct().join(tracked, "name", "left")
    sizes = members.groupBy("name").agg(F.count(F.lit(1)).alias("authors"))

    ours = members.where("tracked is not null").select("author", "name", "tracked")
    others = members.where("tracked is null").select("author", F.col("name").alias("other_community"))
    pairs = ours.join(others, "author").groupBy("name", "tracked", "other_community").agg(F.count(F.lit(1)).alias("shared_authors"))

    named = kw.mentions_any(posts.select("id", "name", "title"), inputs.candidates(spark, root))
    named = named.groupBy(F.col("name").alias("other_community")).agg(F.count_distinct("id").alias("candidate_posts"))
    other_sizes = sizes.select(F.col("name").alias("other_community"), F.col("authors").alias("other_authors"))
    found = pairs.join(sizes, "name").join(other_sizes, "other_community").join(named, "other_community", "left")
    return found.select(
        F.col("tracked").alias("community"),
        "other_community",
        "shared_authors",
        (F.col("shared_authors") / (F.col("authors") + F.col("other_authors") - F.col("shared_authors"))).alias("similarity"),
        F.coalesce("candidate_posts", F.lit(0)).cast("bigint").alias("candidate_posts"),
    )


def emerging_words(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` words per candidate and month whose use in titles rose most
    against the month before.

    A word counts once per post, however often the post is listed. Words are
    ranked by the log-likelihood ratio of their two shares of posts, which
    favours neither very rare nor very common words; equal ones by the
    alphabet. A month without mentions in the month before has no rows.
    """
    posts = inputs.tracked_posts(spark, root, heavy=True).select("id", "title", clock.month_key("created_utc").alias("month_key"))
    named = kw.fan_out(posts.where("month_key is not null"), inputs.candidates(spark, root), out="candidate_key")
    month = ["candidate_key", "month_key"]
    following = F.date_format(F.add_months(F.to_date(F.concat("month_key", F.lit("-01"))), 1), clock.MONTH_FORMAT).alias("month_key")

    sizes = named.groupBy(*month).agg(F.count_distinct("id").alias("n"))
    before = sizes.select("candidate_key", following, F.col("n").alias("m"))
    runs = F.array_distinct(F.regexp_extract_all(F.lower("title"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    words = named.select(*month, "id", F.explode(runs).alias("word")).groupBy(*month, "word").agg(F.count_distinct("id").alias("a"))
    words_before = words.select("candidate_key", following, "word", F.col("a").alias("b"))

    both = words.join(sizes.join(before, month), month).join(words_before, [*month, "word"], "left").fillna(0, ["b"])
    a, b, n, m = (F.col(c).cast("double") for c in "abnm")
    part = lambda x, size: F.when(x > 0, x * F.ln(x / (size * (a + b) / (n + m)))).otherwise(0.0)
    rising = both.where(F.col("a") * F.col("m") > F.col("b") * F.col("n")).withColumn("score", 2 * (part(a, n) + part(b, m)))
    rank = F.row_number().over(Window.partitionBy(*month).orderBy(F.desc("score"), "word"))
    top = rising.withColumn("rank", rank).where(F.col("rank") <= k)
    return top.select(*month, "rank", "word", F.col("a").alias("posts"), F.col("b").alias("previous_posts"), "score")


# Reference SQL (DuckDB dialect) over views named after the tables.

COMMUNITY_DISCOVERY_SQL = inputs.with_ctes(
    inputs.NORMALIZED_KEYWORDS_SQL,
    inputs.COMMUNITY_NAMES_SQL,
    """members AS (
  SELECT DISTINCT lower(community) AS name, author FROM posts WHERE author IS NOT NULL
)""",
    """named AS (
  SELECT lower(p.community) AS name, count(DISTINCT p.id) AS posts
  FROM posts p JOIN normalized_keywords k ON k.kind = 'candidate' AND contains(lower(p.title), k.keyword) GROUP BY 1
)""",
    """shared AS (
  SELECT c.community_name AS community, c.community_key, o.name AS other_community, count(*) AS shared_authors
  FROM members t JOIN community_names c ON c.community_key = t.name JOIN members o ON o.author = t.author
  WHERE o.name NOT IN (SELECT community_key FROM community_names) GROUP BY 1, 2, 3
)""",
    """SELECT s.community, s.other_community, s.shared_authors,
       s.shared_authors / (SELECT count(DISTINCT author) FROM members WHERE name IN (s.community_key, s.other_community)) AS similarity,
       coalesce(n.posts, 0) AS candidate_posts
FROM shared s LEFT JOIN named n ON n.name = s.other_community""",
)

EMERGING_WORDS_SQL = inputs.with_ctes(
    inputs.NORMALIZED_KEYWORDS_SQL,
    inputs.COMMUNITY_NAMES_SQL,
    inputs.TRACKED_POSTS_SQL,
    """named AS (
  SELECT DISTINCT k.keyword AS candidate_key, date_trunc('month', make_timestamp(CAST(trunc(p.created_utc) * 1000000 AS BIGINT))) AS month,
         p.id, lower(p.title) AS title
  FROM tracked_posts p JOIN normalized_keywords k ON k.kind = 'candidate' AND contains(lower(p.title), k.keyword)
  WHERE p.created_utc IS NOT NULL
)""",
    "sizes AS (SELECT candidate_key, month, count(DISTINCT id) AS n FROM named GROUP BY 1, 2)",
    """uses AS (
  SELECT candidate_key, month, word, count(DISTINCT id) AS a
  FROM (SELECT *, unnest(regexp_extract_all(title, '[\\p{L}\\p{N}]+')) AS word FROM named) GROUP BY 1, 2, 3
)""",
    """compared AS (
  SELECT u.candidate_key, u.month, u.word, u.a, coalesce(v.a, 0) AS b, s.n, t.n AS m
  FROM uses u JOIN sizes s USING (candidate_key, month)
  JOIN sizes t ON t.candidate_key = u.candidate_key AND t.month = u.month - INTERVAL 1 month
  LEFT JOIN uses v ON v.candidate_key = u.candidate_key AND v.month = u.month - INTERVAL 1 month AND v.word = u.word
)""",
    """scored AS (
  SELECT *, 2 * (a * ln(a / (n * (a + b) / (n + m))) + CASE WHEN b = 0 THEN 0 ELSE b * ln(b / (m * (a + b) / (n + m))) END) AS score
  FROM compared WHERE a * m > b * n
)""",
    """SELECT candidate_key, strftime(month, '%Y-%m') AS month_key,
       row_number() OVER (PARTITION BY candidate_key, month ORDER BY score DESC, word) AS rank, word,
       a AS posts, b AS previous_posts, score
FROM scored QUALIFY rank <= 20""",
)
