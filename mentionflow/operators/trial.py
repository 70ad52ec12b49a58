"""What new keywords would catch, for thousands of them at once.

Testing every title for every keyword would take titles times keywords steps.
Instead, each keyword is looked up by the rarest run of up to three letters that
it contains: only titles with that run are tested for the whole keyword.

A title has a hundred runs or more, so they are never sent anywhere. The keywords'
runs go to the titles instead, and have to fit in each worker's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionflow.functions.text import normalize_term

# Longest run of letters by which keywords are looked up.
RUN = 3
_ALONE = r"(^|[^\p{L}\p{N}])\Q%s\E($|[^\p{L}\p{N}])"


def _runs(text: Column, size: Column) -> Column:
    """The distinct runs of ``size`` characters of ``text``."""
    last = F.length(text) - size + 1
    starts = F.when(last > 0, F.sequence(F.lit(1), last))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, size)))


def stands_alone(title: Column, keyword: Column) -> Column:
    """Whether ``keyword`` occurs with no letter or number directly beside it."""
    before, after = _ALONE.split("%s")
    literal = F.replace(keyword, F.lit("\\E"), F.lit("\\E\\\\E\\Q"))
    return F.regexp_like(title, F.concat(F.lit(before), literal, F.lit(after)))


def keyword_reach(posts: DataFrame, keywords: DataFrame) -> DataFrame:
    """``keyword``, ``posts_caught`` and ``inside_only`` for every keyword.

    ``keywords`` has a column ``keyword``: stripped and lower-cased, without blanks
    and repeats. A post is caught when its lower-cased title contains the
    keyword, and inside only when none of its titles has it standing alone. A post
    listed again and again counts once; null titles and ids catch nothing.
    """
    wanted = keywords.select(normalize_term("keyword").alias("keyword")).where("keyword <> ''").distinct()
    titles = posts.where("id IS NOT NULL AND title IS NOT NULL").select("id", F.lower("title").alias("title")).distinct()

    size = F.least(F.length("keyword"), F.lit(RUN))
    runs = wanted.select("keyword", F.explode(_runs(F.col("keyword"), size)).alias("run"))
    every_size = F.flatten(F.array(*[F.coalesce(_runs(F.col("title"), F.lit(n)), F.array()) for n in range(1, RUN + 1)]))
    found = titles.select("id", "title", F.explode(every_size).alias("run"))

    looked_up = F.broadcast(runs.select("run").distinct())
    common = found.select("run").join(looked_up, "run", "left_semi").groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    place = F.struct(F.coalesce("n", F.lit(0)), "run")
    rarest = runs.join(common, "run", "left").groupBy("keyword").agg(F.min_by("run", place).alias("run"))

    caught = found.join(F.broadcast(rarest), "run").where(F.contains("title", "keyword"))
    per_post = caught.groupBy("keyword", "id").agg(F.max(stands_alone(F.col("title"), F.col("keyword"))).alias("alone"))
    counts = per_post.groupBy("keyword").agg(F.count(F.lit(1)).alias("posts_caught"), F.count_if(~F.col("alone")).alias("inside_only"))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return wanted.join(counts, "keyword", "left").select("keyword", zero("posts_caught"), zero("inside_only"))
