"""Sentiment over weeks, months and the whole campaign, from stored daily counts.

The counts (see ``operators.daycounts``) are a small table beside the archive.
New archive rows are added to it as they come, and any span of days is answered
from it alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.operators import aggregates as agg
from mentionflow.operators import daycounts
from mentionflow.plans import inputs
from mentionflow.session import job_dir
from mentionflow.sources import segments


def add_day_counts(archive: DataFrame, counts_dir: str, batch: int) -> None:
    """Add archive rows to the stored counts as number ``batch``, of those since
    the reports' start; a number that is already there is not added again."""
    writer = segments.SegmentWriter(counts_dir, daycounts.COUNTS, merge=daycounts.added, fold_after=60)
    writer.append(daycounts.day_counts(agg.after_start(archive)), batch)


def boxes_of_spans(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Exact box statistics per community, candidate and week (from Monday),
    calendar month, and all days, from the stored counts."""
    spans = {
        "week": F.to_date(F.date_trunc("week", "date")),
        "month": F.trunc("date", "month"),
        "all": F.to_date(F.lit(agg.REPORT_START)),
    }
    return daycounts.span_boxes(segments.read(spark, counts_dir, daycounts.COUNTS), spans)


def span_sentiment_box(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, whiskers and outliers of archived sentiment per span of days."""
    counts_dir = job_dir(spark, "day-counts")
    archive = inputs.table(spark, root, "archive_posts")
    add_day_counts(archive.select("community", "candidate_key", "timestamp", "num_comments", "sentiment"), counts_dir, 0)
    return boxes_of_spans(spark, counts_dir)


# Reference SQL (DuckDB dialect).
SPAN_SENTIMENT_BOX_SQL = """WITH days AS (
  SELECT *, CAST(timezone('UTC', timestamp) AS DATE) AS date FROM archive_posts
  WHERE timestamp > TIMESTAMPTZ '2024-01-01 00:00:00+00'
),
spanned AS (
  SELECT community, candidate_key, sentiment, 'week' AS span, CAST(date_trunc('week', date) AS DATE) AS span_start FROM days
  UNION ALL SELECT community, candidate_key, sentiment, 'month', CAST(date_trunc('month', date) AS DATE) FROM days
  UNION ALL SELECT community, candidate_key, sentiment, 'all', DATE '2024-01-01' FROM days
),
boxes AS (
  SELECT community, candidate_key, span, span_start, count(*) AS n, quantile_cont(sentiment, 0.25) AS q1,
         quantile_cont(sentiment, 0.5) AS median, quantile_cont(sentiment, 0.75) AS q3
  FROM spanned GROUP BY 1, 2, 3, 4
)
SELECT b.community, b.candidate_key, b.span, b.span_start, b.n, b.q1, b.median, b.q3,
       least(b.q1, min(s.sentiment) FILTER (s.sentiment >= b.q1 - 1.5 * (b.q3 - b.q1))) AS whisker_low,
       greatest(b.q3, max(s.sentiment) FILTER (s.sentiment <= b.q3 + 1.5 * (b.q3 - b.q1))) AS whisker_high,
       count(*) FILTER (s.sentiment < b.q1 - 1.5 * (b.q3 - b.q1) OR s.sentiment > b.q3 + 1.5 * (b.q3 - b.q1)) AS n_outliers
FROM boxes b JOIN spanned s USING (community, candidate_key, span, span_start)
GROUP BY 1, 2, 3, 4, b.n, b.q1, b.median, b.q3"""
