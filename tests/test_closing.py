"""Figures of closed days and of past days, over runs that stop and start again."""

import datetime as dt
import json

from mentionflow import schemas
from mentionflow.functions.sentiment import Lexicon
from mentionflow.sources import segments
from mentionflow.sources.messages import stream_messages
from mentionflow.streaming import closing, history

DAY0 = dt.datetime(2024, 11, 1, tzinfo=dt.timezone.utc)


def _sent(offset, day, at, comments, candidate="pryce", title="good"):
    # A made-up mention of a post written on ``day``, sent ``at`` days after the first.
    text = f"{DAY0 + dt.timedelta(days=day):%Y-%m-%d} 12:00:00" if day is not None else "soon"
    value = {"id": "a", "title": title, "timestamp": text, "num_comments": comments, "month_key": "2024-11"}
    return (f"feed_posts_{candidate}_Northvale", 0, offset, None, json.dumps(value).encode(), DAY0 + dt.timedelta(days=at))


# The days close two days after their end: day 0 at 3.0, day 1 at 4.0, day 2 at 5.0.
RUNS = [
    [_sent(0, 1, 1.5, 4), _sent(1, 0, 1.6, 3), _sent(2, 0, 2.9, None)],
    [_sent(0, 2, 2.95, None, "quintero"), _sent(3, 0, 3.0, 50), _sent(4, 1, 3.2, 1)],  # the second comes as day 0 closes
    [_sent(5, None, 3.5, 9), _sent(6, 0, 3.6, 70)],
    [_sent(7, 3, 5.0, 2), ("feed_posts_pryce_Northvale", 0, 8, None, b"{bad", DAY0 + dt.timedelta(days=5.5))],
]
WANT = {("pryce", 0): (2, 3), ("pryce", 1): (2, 5), ("quintero", 2): (1, None)}


def _figures(spark, base):
    return {(r.candidate_key, r.date.day - 1): (r.mentions, r.total_comments) for r in closing.published_figures(spark, base).collect()}


def test_days_are_published_once_and_final(spark, scratch):
    base, published = f"{scratch}/closing", []
    for i, rows in enumerate(RUNS):
        spark.createDataFrame(rows, schemas.MESSAGES).coalesce(1).write.parquet(f"{scratch}/landing/f{i}")
        for _ in range(2):  # the second run finds nothing new
            closing.count_new(closing.dated_mentions(stream_messages(spark, f"{scratch}/landing/*")), base, delay_days=2)
            closing.publish_closed(spark, base, delay_days=2)
        published.append(_figures(spark, base))
    first = {k: v for k, v in WANT.items() if k[1] == 0}
    assert published == [{}, first, first, WANT]
    assert sorted(r.message_offset for r in closing.late_mentions(spark, base).collect()) == [3, 6]
    # Only the day that is still open is kept.
    kept = segments.read(spark, f"{base}/counts", closing.COUNTS).where("date is not null").collect()
    assert [(r.date.day - 1, r.mentions) for r in kept] == [(3, 1)]


def test_a_run_that_died_before_publishing_is_made_up_for(spark, scratch):
    rows = [row for run in RUNS for row in run]
    spark.createDataFrame(rows, schemas.MESSAGES).write.parquet(f"{scratch}/landing/all")
    mentions = closing.dated_mentions(stream_messages(spark, f"{scratch}/landing/*"))
    closing.count_new(mentions, f"{scratch}/closing", delay_days=2)
    assert _figures(spark, f"{scratch}/closing") == {}
    closing.count_new(mentions, f"{scratch}/closing", delay_days=2)
    closing.publish_closed(spark, f"{scratch}/closing", delay_days=2)
    assert _figures(spark, f"{scratch}/closing") == WANT


def test_history_keeps_every_day(spark, scratch, monkeypatch):
    monkeypatch.setattr(history, "FOLD_AFTER", 2)
    for i, rows in enumerate(reversed(RUNS)):
        spark.createDataFrame(rows, schemas.MESSAGES).coalesce(1).write.parquet(f"{scratch}/landing/f{i}")
        mentions = history.sent_mentions(stream_messages(spark, f"{scratch}/landing/*"), Lexicon({"good": 0.5}, {}, {}))
        history.start_history(mentions, f"{scratch}/added", f"{scratch}/checkpoint")
    found = history.read_history(spark, f"{scratch}/added").where("candidate_key = 'pryce' and month_key is not null").orderBy("as_of")
    got = [(r.as_of.day - 1, r.total_entries, r.total_comments, r.total_sentiment) for r in found.collect()]
    assert got == [(1, 2, 7, 1.0), (2, 3, 7, 1.5), (3, 7, 137, 3.5), (5, 8, 139, 4.0)]
    assert len(segments.live(spark, f"{scratch}/added")) <= 2
