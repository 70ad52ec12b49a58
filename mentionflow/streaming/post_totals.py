"""Running monthly totals that count each post once, with its latest counts.

Producers resend posts for weeks. The stream keeps, per post and candidate, the
copy that counts at the moment. When a newer one arrives, the old copy's share
is taken back from its month and the new one's is added; copies older than the
one that counts change nothing, in whatever order they come.

The copies that count are a changelog in the checkpoint's folder, which grows
with the posts, a few fields each. A batch looks up all its posts there with one
join. It then writes the totals that it changed to a changelog of their own (see
``totals``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from mentionflow.functions import text
from mentionflow.functions.sentiment import Lexicon, with_sentiment
from mentionflow.operators import messages as msg
from mentionflow.operators.keys import join_on
from mentionflow.plans import inputs
from mentionflow.session import job_dir
from mentionflow.streaming import totals
from mentionflow.streaming.runtime import guard_sink, message_stream, run

KEYS = ["candidate_key", "month_key"]
# Sums per month; with_comments counts the posts whose comments are known.
TOTALS = StructType([
    *[StructField(c, StringType()) for c in KEYS],
    *[StructField(c, LongType()) for c in ("posts", "with_comments", "comments")],
    StructField("total_sentiment", DoubleType()),
])

POST = ["id", "candidate_key"]
# What orders the copies of a post, then what a copy adds to its month.
COPY = StructType([
    StructField("appended", LongType()),
    StructField("partition_id", IntegerType()),
    StructField("message_offset", LongType()),
    StructField("topic", StringType()),
    StructField("month_key", StringType()),
    StructField("with_comments", LongType()),
    StructField("comments", LongType()),
    StructField("sentiment", DoubleType()),
])
# The copy of a post that counts, and the one that counted before it.
COUNTED = StructType([*[StructField(c, StringType()) for c in POST], StructField("copy", COPY), StructField("replaced", COPY)])


def post_copies(messages: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Mention messages reduced to what the totals need. Those without an id are
    left out by ``start_post_totals``: a filter here would decode each value twice."""
    fields = ["id", "title", "num_comments", "month_key"]
    mentions = msg.mention_messages(messages)
    decoded = msg.decode_mentions(mentions, fields, ["append_time"])
    scored = with_sentiment(decoded, text.combined_text("title"), lexicon)
    return scored.select(
        "id",
        msg.topic_candidate().alias("candidate_key"),
        F.unix_micros("append_time").alias("appended"),
        "partition_id",
        "message_offset",
        "topic",
        "month_key",
        F.col("num_comments").isNotNull().cast("bigint").alias("with_comments"),
        F.coalesce("num_comments", F.lit(0)).cast("bigint").alias("comments"),
        "sentiment",
    )


def _newly_counted(newest: DataFrame, counted: DataFrame) -> DataFrame:
    """The posts of ``newest`` whose copy is newer than the one in ``counted``,
    with the copy that it replaces."""
    known = counted.join(newest.select(*POST), POST, "left_semi").select(*POST, F.col("copy").alias("replaced"))
    both = newest.unionByName(known, allowMissingColumns=True)
    latest = both.groupBy(*POST).agg(F.max("copy").alias("copy"), F.max("replaced").alias("replaced"))
    return latest.where("replaced IS NULL OR copy > replaced")


def _changes(counted: DataFrame) -> DataFrame:
    """What newly counted copies add to the months' totals and take from them."""
    signed = lambda sign, copy: F.struct(F.lit(sign).alias("sign"), F.col(copy).alias("copy"))
    shares = counted.select("candidate_key", F.inline(F.array(signed(1, "copy"), signed(-1, "replaced")))).where("copy IS NOT NULL")
    return shares.select(
        "candidate_key",
        "copy.month_key",
        F.col("sign").cast("bigint").alias("posts"),
        (F.col("sign") * F.col("copy.with_comments")).alias("with_comments"),
        (F.col("sign") * F.col("copy.comments")).alias("comments"),
        (F.col("sign") * F.col("copy.sentiment")).alias("total_sentiment"),
    )


def start_post_totals(copies: DataFrame, changelog_dir: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Keep the totals of a stream of ``post_copies``; each batch appends the
    totals it changed to the changelog."""
    guard_sink(copies.sparkSession, changelog_dir, checkpoint)
    log = totals.changelog_writer(changelog_dir, TOTALS, KEYS)
    counted_dir = f"{checkpoint.rstrip('/')}/counted"
    posts = totals.changelog_writer(counted_dir, COUNTED, POST)
    sums = lambda df: df.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in TOTALS.names if c not in KEYS])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark, number = batch.sparkSession, F.lit(batch_id).cast("bigint")
        newest = batch.where("id IS NOT NULL").groupBy(*POST).agg(F.max(F.struct(*COPY.names)).alias("copy")).persist()
        newest.count()  # with its size known, a small batch is sent to the stored posts, not they to it
        counted = _newly_counted(newest, totals.read_changelog(spark, counted_dir, COUNTED))
        posts.append(counted.withColumn(totals.BATCH, number), batch_id)
        newest.unpersist()

        # Read back, so that a batch repeated after a failure finds the same changes.
        stored = totals.read_changelog(spark, counted_dir, COUNTED).where(F.col(totals.BATCH) == number)
        changed = sums(_changes(stored))
        before = read_totals(spark, changelog_dir)
        known = join_on(before, changed.select(*KEYS), KEYS, "left_semi")
        log.append(sums(changed.unionByName(known)).withColumn(totals.BATCH, number), batch_id)

    return run(copies.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint), every)


def read_totals(spark: SparkSession, changelog_dir: str) -> DataFrame:
    """The latest sums of every month, those without posts included."""
    return totals.final_state(totals.read_changelog(spark, changelog_dir, TOTALS), KEYS)


def live_post_totals(spark: SparkSession, root: str) -> DataFrame:
    """Posts, comments and title sentiment per candidate and month, each post
    counted once with the counts it was last sent with."""
    base = job_dir(spark, "post-totals")
    start_post_totals(post_copies(message_stream(spark, root), inputs.lexicon(spark, root)), f"{base}/changelog", f"{base}/checkpoint")
    comments = F.when(F.col("with_comments") > 0, F.col("comments")).alias("total_comments")
    return read_totals(spark, f"{base}/changelog").where("posts > 0").select(*KEYS, "posts", comments, "total_sentiment")


# Reference SQL (DuckDB dialect).
LIVE_POST_TOTALS_SQL = inputs.with_ctes(
    inputs.COMMUNITY_NAMES_SQL,
    msg.DECODED_MENTIONS_SQL,
    inputs.title_sentiment_sql("decoded_mentions"),
    """counted AS (
  SELECT * FROM decoded_mentions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, candidate_key
                             ORDER BY append_time DESC, partition_id DESC, message_offset DESC, topic DESC) = 1
)""",
    """SELECT m.candidate_key, m.month_key, count(*) AS posts, CAST(sum(m.num_comments) AS BIGINT) AS total_comments,
       sum(coalesce(s.sentiment, 0.0)) AS total_sentiment
FROM counted m LEFT JOIN title_sentiment s ON s.title = m.title
GROUP BY 1, 2""",
)
