"""Each query against its reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from mentionflow.plans import archive, attention, discovery, ingest, listings, messages, reports, spans
from mentionflow.streaming import archive as archive_stream
from mentionflow.streaming import ingest as ingest_stream
from mentionflow.streaming import closing, history, live_report, post_totals, totals
from tests.helpers import assert_same, duck

CASES = [
    (reports.candidate_monthly_report, reports.CANDIDATE_MONTHLY_REPORT_SQL),
    (reports.policy_monthly_sentiment, reports.POLICY_MONTHLY_SENTIMENT_SQL),
    (reports.candidate_policy_mentions, reports.CANDIDATE_POLICY_MENTIONS_SQL),
    (reports.community_comparison, reports.COMMUNITY_COMPARISON_SQL),
    (reports.candidate_mention_share, reports.CANDIDATE_MENTION_SHARE_SQL),
    (reports.daily_post_counts, reports.DAILY_POST_COUNTS_SQL),
    (reports.daily_comment_totals, reports.DAILY_COMMENT_TOTALS_SQL),
    (reports.daily_sentiment_box, reports.DAILY_SENTIMENT_BOX_SQL),
    (reports.daily_report, reports.DAILY_REPORT_SQL),
    (reports.distinct_months, reports.DISTINCT_MONTHS_SQL),
    (reports.archive_shape, reports.ARCHIVE_SHAPE_SQL),
    (reports.sorted_dates, reports.SORTED_DATES_SQL),
    (reports.after_filter, reports.AFTER_FILTER_SQL),
    (reports.archive_scan, reports.ARCHIVE_SCAN_SQL),
    (reports.to_day, reports.TO_DAY_SQL),
    (reports.weekly_sentiment_trend, reports.WEEKLY_SENTIMENT_TREND_SQL),
    (reports.author_concentration, reports.AUTHOR_CONCENTRATION_SQL),
    (listings.submission_scan, listings.SUBMISSION_SCAN_SQL),
    (listings.keyword_filter, listings.KEYWORD_FILTER_SQL),
    (listings.keyword_fanout, listings.KEYWORD_FANOUT_SQL),
    (listings.policy_tag, listings.POLICY_TAG_SQL),
    (listings.mention_record, listings.MENTION_RECORD_SQL),
    (listings.mention_log, listings.MENTION_LOG_SQL),
    (listings.topic_route, listings.TOPIC_ROUTE_SQL),
    (listings.ingest_counts, listings.INGEST_COUNTS_SQL),
    (listings.date_range_filter, listings.DATE_RANGE_FILTER_SQL),
    (listings.format_time, listings.FORMAT_TIME_SQL),
    (listings.month_key, listings.MONTH_KEY_SQL),
    (listings.epoch_to_time, listings.EPOCH_TO_TIME_SQL),
    (listings.author_string, listings.AUTHOR_STRING_SQL),
    (listings.text_prefix, listings.TEXT_PREFIX_SQL),
    (listings.null_placeholder, listings.NULL_PLACEHOLDER_SQL),
    (listings.lower_contains, listings.LOWER_CONTAINS_SQL),
    (listings.sentiment_score, listings.SENTIMENT_SCORE_SQL),
    (listings.sentiment_udf, listings.SENTIMENT_SCORE_SQL),
    (listings.newest_first, listings.NEWEST_FIRST_SQL),
    (listings.post_latest_merge, listings.POST_LATEST_MERGE_SQL),
    (ingest.ingest_mentions, listings.INGEST_MENTIONS_SQL),
    (ingest.topic_sink, listings.INGEST_MENTIONS_SQL),
    (messages.json_decode, messages.JSON_DECODE_SQL),
    (messages.title_comments, messages.TITLE_COMMENTS_SQL),
    (messages.combined_text, messages.COMBINED_TEXT_SQL),
    (messages.parse_time, messages.PARSE_TIME_SQL),
    (messages.candidate_counts, messages.CANDIDATE_COUNTS_SQL),
    (messages.monthly_sentiment, messages.MONTHLY_SENTIMENT_SQL),
    (messages.daily_activity, messages.DAILY_ACTIVITY_SQL),
    (messages.mention_dedup, messages.MENTION_DEDUP_SQL),
    (messages.message_quarantine, messages.MESSAGE_QUARANTINE_SQL),
    (messages.month_key_mismatch, messages.MONTH_KEY_MISMATCH_SQL),
    (messages.topic_offset_ranges, messages.TOPIC_OFFSET_RANGES_SQL),
    (messages.topic_replay, messages.TOPIC_REPLAY_SQL),
    (messages.json_field, messages.JSON_FIELD_SQL),
    (messages.candidate_preview, messages.CANDIDATE_PREVIEW_SQL),
    (messages.policy_preview, messages.POLICY_PREVIEW_SQL),
    (messages.raw_preview, messages.RAW_PREVIEW_SQL),
    (listings.blank_text, listings.BLANK_TEXT_SQL),
    (listings.clean_text, listings.CLEAN_TEXT_SQL),
    (ingest.ingest_policy_mentions, listings.INGEST_POLICY_MENTIONS_SQL),
    (archive.archive_backfill, archive_stream.ARCHIVE_ROWS_SQL),
    (archive.archive_compaction, archive.ARCHIVE_COMPACTION_SQL),
    (archive_stream.stream_archive, archive_stream.ARCHIVE_ROWS_SQL),
    (archive_stream.archive_sink, archive_stream.ARCHIVE_ROWS_SQL),
    (archive_stream.stream_enrich, archive_stream.STREAM_ENRICH_SQL),
    (archive_stream.stream_watermark, archive_stream.STREAM_WATERMARK_SQL),
    (archive_stream.topic_source, archive_stream.TOPIC_SOURCE_SQL),
    (totals.stream_monthly, totals.STREAM_MONTHLY_SQL),
    (totals.update_sink, totals.UPDATE_SINK_SQL),
    (totals.stream_monthly_totals, totals.STREAM_MONTHLY_TOTALS_SQL),
    (totals.stream_candidate_counts, totals.STREAM_CANDIDATE_COUNTS_SQL),
    (totals.snapshot_sink, totals.SNAPSHOT_SINK_SQL),
    (ingest_stream.stream_ingest_mentions, listings.INGEST_MENTIONS_SQL),
    (ingest_stream.submission_stream, listings.SUBMISSION_SCAN_SQL),
    (archive.archive_latest_mentions, archive.ARCHIVE_LATEST_MENTIONS_SQL),
    (archive.archive_rescore, archive.ARCHIVE_RESCORE_SQL),
    (totals.mention_velocity, totals.MENTION_VELOCITY_SQL),
    (attention.attention_growth, attention.ATTENTION_GROWTH_SQL),
    (attention.copied_titles, attention.COPIED_TITLES_SQL),
    (attention.sentiment_drivers, attention.SENTIMENT_DRIVERS_SQL),
    (attention.keyword_trial, attention.KEYWORD_TRIAL_SQL),
    (spans.span_sentiment_box, spans.SPAN_SENTIMENT_BOX_SQL),
    (live_report.live_sentiment_report, live_report.LIVE_SENTIMENT_REPORT_SQL),
    (post_totals.live_post_totals, post_totals.LIVE_POST_TOTALS_SQL),
    (closing.daily_closing_figures, closing.DAILY_CLOSING_FIGURES_SQL),
    (history.totals_history, history.TOTALS_HISTORY_SQL),
    (discovery.community_discovery, discovery.COMMUNITY_DISCOVERY_SQL),
    (discovery.emerging_words, discovery.EMERGING_WORDS_SQL),
    (archive.forget_deleted_authors, archive.FORGET_DELETED_AUTHORS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    """The smallest scale, and a copy with nulls, repeated rows and repeated keys."""
    root = os.path.join(data_dir, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no {request.param} tables")
    return root, duck(root)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql(spark, tables, job, sql):
    root, con = tables
    result = job(spark, root)
    assert_same(result, con, sql)
