"""Streams that keep reports current: any order, increments and restarts agree."""

import datetime as dt
import json
import os
import random

from mentionflow import schemas
from mentionflow.functions.sentiment import Lexicon
from mentionflow.operators import daycounts
from mentionflow.plans import spans
from mentionflow.sources import segments
from mentionflow.sources.archive import archive_writer, read_archive
from mentionflow.sources.messages import stream_messages
from mentionflow.streaming import post_totals
from mentionflow.streaming.archive import start_archive
from mentionflow.streaming.live_report import current_report, start_live_report
from mentionflow.streaming.runtime import landing_stream

LEX = Lexicon({"good": 0.5, "bad": -0.5}, {"very": 1.5}, {"not": -0.5})
T0 = dt.datetime(2024, 11, 1, tzinfo=dt.timezone.utc)


def _communities(spark):
    return spark.createDataFrame([("Northvale", "states")], "community STRING, theme STRING")


def _copy(post, candidate, offset, month, comments, title, sent, partition=0):
    # A made-up copy of a post's mention message.
    value = {"id": post, "title": title, "timestamp": f"{month}-05 12:00:00", "num_comments": comments, "month_key": month}
    topic = f"feed_posts_{candidate}_Northvale"
    return (topic, partition, offset, None, json.dumps(value).encode(), T0 + dt.timedelta(hours=sent))


COPIES = [
    _copy("a", "pryce", 0, "2024-10", 5, "good", 0),
    _copy("a", "pryce", 7, "2024-11", None, "not good", 9),  # moves to another month
    _copy("a", "pryce", 3, "2024-10", 8, "bad", 5),
    _copy("a", "quintero", 1, "2024-10", 2, "bad", 1),
    _copy("b", "pryce", 2, "2024-11", None, "very good", 2),
    _copy("c", "pryce", 4, "2024-09", 1, None, 4),
    _copy("c", "pryce", 5, "2024-09", 3, "good", 4),  # sent at the same time, a later offset
    _copy("c", "pryce", 1, "2024-08", 9, "good", 4, partition=1),  # and a larger partition
    _copy(None, "pryce", 6, "2024-11", 4, "good", 6),
    ("feed_posts_pryce_Northvale", 0, 9, None, b"{bad", T0),
]
# candidate, month: posts, with comments, comments, sentiment; emptied months stay at zero.
WANT = {
    ("pryce", "2024-11"): (2, 0, 0, 0.5), ("pryce", "2024-08"): (1, 1, 9, 0.5), ("quintero", "2024-10"): (1, 1, 2, -0.5),
}


def test_posts_count_once_in_any_order(spark, scratch):
    for run, seed in enumerate((1, 2)):
        rows, base = list(COPIES), f"{scratch}/{run}"
        random.Random(seed).shuffle(rows)
        for start in range(0, len(rows), 4):
            spark.createDataFrame(rows[start : start + 4], schemas.MESSAGES).coalesce(1).write.parquet(f"{base}/landing/f{start}")
            # Started anew after each arrival.
            copies = post_totals.post_copies(stream_messages(spark, f"{base}/landing/*"), LEX)
            post_totals.start_post_totals(copies, f"{base}/log", f"{base}/cp")
        found = post_totals.read_totals(spark, f"{base}/log").collect()
        assert {(r[0], r[1]): (r[2], r[3], r[4], round(r[5], 9)) for r in found if r.posts} == WANT
        assert all(r.comments == r.with_comments == 0 for r in found if not r.posts)


def test_posts_are_looked_up_together_and_a_repeated_batch_changes_nothing(spark, scratch):
    def start():
        copies = post_totals.post_copies(stream_messages(spark, f"{scratch}/landing/*"), LEX)
        query = post_totals.start_post_totals(copies, f"{scratch}/log", f"{scratch}/cp")
        assert not query.lastProgress or not query.lastProgress["stateOperators"]  # no call per post
        found = post_totals.read_totals(spark, f"{scratch}/log").collect()
        return {(r[0], r[1]): (r[2], r[3], r[4], round(r[5], 9)) for r in found if r.posts}

    for n, part in enumerate((COPIES[:1] + COPIES[4:], COPIES[1:4])):
        spark.createDataFrame(part, schemas.MESSAGES).coalesce(1).write.parquet(f"{scratch}/landing/f{n}")
        start()
    # As if the last batch had died before it was noted as done; then also before its totals were written.
    for lost in ([], segments.live(spark, f"{scratch}/log")[-1:]):
        for name in ("1", ".1.crc"):
            os.remove(f"{scratch}/cp/commits/{name}")
        for segment in lost:
            os.rename(segment.path.removeprefix("file:"), f"{scratch}/lost")
        assert start() == WANT


def _post(i, day, title, comments):
    return (f"p{i}", "northvale", title, "", T0.timestamp() + 86400 * day, "u", 1, comments, 1, T0)


POSTS = [_post(i, i % 3, ["Pryce good", "Pryce not good", "bad Pryce, Quintero", "none"][i % 4], i if i % 5 else None) for i in range(24)]


def _report(spark, base, parts):
    os.makedirs(f"{base}/posts.parquet")
    for n, part in enumerate(parts):
        spark.createDataFrame(part, schemas.POSTS).coalesce(1).write.parquet(f"{base}/new{n}")
        for name in os.listdir(f"{base}/new{n}"):
            if name.endswith(".parquet"):
                os.rename(f"{base}/new{n}/{name}", f"{base}/posts.parquet/{name}")
        queries = start_live_report(
            spark, landing_stream(spark, base, "posts"), _communities(spark), ["pryce", "quintero"], LEX, f"{base}/job"
        )
        assert len(queries) == 2
    return sorted(map(tuple, current_report(spark, f"{base}/job").collect()))


def test_the_report_is_the_same_however_files_arrive(spark, scratch):
    whole = _report(spark, f"{scratch}/a", [POSTS])
    assert whole == _report(spark, f"{scratch}/b", [POSTS[15:], POSTS[:4], POSTS[4:15]])
    archive = read_archive(spark, f"{scratch}/b/job/archive")
    assert archive.count() == 24 and sum(r[3] for r in whole) == 24
    # Worked out by hand: Pryce's first day has posts 0, 6, 9, 12, 18, 21.
    first = next(r for r in whole if r[:3] == ("Northvale", "pryce", dt.date(2024, 11, 1)))
    assert first[3:9] == (6, 66, 6, -0.4375, -0.25, 0.3125)


def test_the_live_report_runs_until_stopped(spark, scratch):
    import time

    os.makedirs(f"{scratch}/posts.parquet")
    queries = start_live_report(
        spark, landing_stream(spark, scratch, "posts"), _communities(spark), ["pryce"], LEX, f"{scratch}/job", every="1 second"
    )
    spark.createDataFrame(POSTS, schemas.POSTS).coalesce(1).write.parquet(f"{scratch}/new")
    name = next(n for n in os.listdir(f"{scratch}/new") if n.endswith(".parquet"))
    os.rename(f"{scratch}/new/{name}", f"{scratch}/posts.parquet/{name}")
    try:
        for _ in range(120):
            if segments.live(spark, f"{scratch}/job/daily-counts") and sum(r.n for r in current_report(spark, f"{scratch}/job").collect()) == 18:
                break
            time.sleep(0.5)
        else:
            raise AssertionError("the report never became current")
        assert all(q.isActive for q in queries)
    finally:
        for q in queries:
            q.stop()


def test_merging_between_batches_keeps_the_archive(spark, scratch):
    want = 0
    for n, start in enumerate(range(0, len(COPIES), 3)):
        part = COPIES[start : start + 3]
        want += len(part)
        spark.createDataFrame(part, schemas.MESSAGES).coalesce(1).write.parquet(f"{scratch}/landing/f{n}")
        start_archive(spark, stream_messages(spark, f"{scratch}/landing/*"), _communities(spark), LEX, f"{scratch}/archive", f"{scratch}/cp")
        before = len(read_archive(spark, f"{scratch}/archive").inputFiles())
        rows = sorted(map(str, read_archive(spark, f"{scratch}/archive").collect()))
        assert archive_writer(f"{scratch}/archive").fold(spark) == (n > 0)
        archive = read_archive(spark, f"{scratch}/archive")
        assert sorted(map(str, archive.collect())) == rows and len(rows) == want
        assert len(archive.inputFiles()) <= before
    # Five partition folders, each with one file.
    keys = archive.select(*schemas.ARCHIVE_PARTITIONS).distinct().count()
    assert len(set(archive.inputFiles())) == keys


def test_counts_added_in_parts_give_the_same_spans(spark, scratch, data_dir):
    archive = spark.read.schema(schemas.ARCHIVE).parquet(os.path.join(data_dir, "sf0.001", "archive_posts.parquet"))
    for batch, part in enumerate(archive.randomSplit([0.5, 0.3, 0.2], 1)):
        spans.add_day_counts(part, f"{scratch}/parts", batch)
        spans.add_day_counts(part, f"{scratch}/parts", batch)  # repeated after a failure
    spans.add_day_counts(archive, f"{scratch}/whole", 0)
    parts, whole = (sorted(map(str, spans.boxes_of_spans(spark, f"{scratch}/{d}").collect())) for d in ("parts", "whole"))
    assert parts == whole
    stored = segments.read(spark, f"{scratch}/whole", daycounts.COUNTS)
    boxes = spans.boxes_of_spans(spark, f"{scratch}/whole").groupBy("span").sum("n").collect()
    assert {r[1] for r in boxes} == {stored.groupBy().sum("mentions").first()[0]}
