"""From listing files as they land to the daily sentiment report, as one job.

Two streams are chained through the table of sent messages. The first publishes
every mention as a keyed message; the second archives the messages, scored, and
adds them to the daily sentiment counts. The report is worked out from those
counts whenever it is read, so it is current up to the last batch and costs the
same however large the archive has grown. Each stream has a checkpoint under
the job's folder: started there again, both go on where they stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mentionflow.functions.sentiment import Lexicon
from mentionflow.operators import daycounts
from mentionflow.plans import inputs, reports
from mentionflow.session import job_dir
from mentionflow.sources import segments
from mentionflow.sources.files import locate
from mentionflow.sources.messages import stream_messages
from mentionflow.streaming.archive import start_archive
from mentionflow.streaming.ingest import start_ingest
from mentionflow.streaming.runtime import landing_stream


def start_live_report(
    spark: SparkSession,
    posts: DataFrame,
    communities: DataFrame,
    candidates: list[str],
    lexicon: Lexicon,
    base: str,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Start both streams in the folder ``base``.

    They take up what is there now and end; or, with an interval such as ``"1
    minute"``, they keep running until stopped.
    """
    sent = f"{base}/messages"
    ingest = start_ingest(spark, posts, communities, candidates, sent, f"{base}/checkpoints/messages", every)
    folder, fs = locate(spark, sent)
    fs.mkdirs(folder)  # a stream's source must exist before its first file does
    archive = start_archive(
        spark, stream_messages(spark, sent), communities, lexicon, f"{base}/archive", f"{base}/checkpoints/archive",
        available_now=every is None, trigger_interval=every, counts=f"{base}/daily-counts",
    )
    return [ingest, archive]


def current_report(spark: SparkSession, base: str) -> DataFrame:
    """Per community, candidate and day: posts, comments and the distribution of
    sentiment of all mentions archived so far."""
    counts = segments.read(spark, f"{base}/daily-counts", daycounts.COUNTS)
    return daycounts.daily_figures(daycounts.added(counts))


def live_sentiment_report(spark: SparkSession, root: str) -> DataFrame:
    """The daily report after all listing files now present went through both streams."""
    base = job_dir(spark, "live-report")
    start_live_report(
        spark, landing_stream(spark, root, "posts"), inputs.table(spark, root, "communities"),
        inputs.candidates(spark, root), inputs.lexicon(spark, root), base,
    )
    return current_report(spark, base)


# Reference SQL (DuckDB dialect).
LIVE_SENTIMENT_REPORT_SQL = inputs.with_ctes(
    inputs.NORMALIZED_KEYWORDS_SQL,
    inputs.COMMUNITY_NAMES_SQL,
    inputs.TRACKED_POSTS_SQL,
    inputs.title_sentiment_sql("tracked_posts"),
    """since_start AS (
  SELECT p.community, k.keyword AS candidate_key, p.num_comments, coalesce(s.sentiment, 0.0) AS sentiment,
         CAST(make_timestamp(CAST(trunc(p.created_utc) * 1000000 AS BIGINT)) AS DATE) AS date
  FROM tracked_posts p
  JOIN normalized_keywords k ON k.kind = 'candidate' AND contains(lower(p.title), k.keyword)
  LEFT JOIN title_sentiment s ON s.title = p.title
  WHERE trunc(p.created_utc) > epoch(TIMESTAMP '2024-01-01')
)""",
    reports.BOX_SQL,
    reports.DAILY_FIGURES_SQL,
)
