"""Streams on landing files: late rows kept, restarts exact, stream equals batch."""

import os
import time

import pytest
from pyspark.sql import functions as F

from mentionflow import schemas
from mentionflow.functions import clock
from mentionflow.functions.sentiment import Lexicon
from mentionflow.operators import aggregates as agg
from mentionflow.operators import messages as msg
from mentionflow.sources.archive import read_archive
from mentionflow.sources.messages import stream_messages
from mentionflow.streaming import totals
from mentionflow.streaming.archive import start_archive
from mentionflow.streaming.runtime import SinkCheckpointMismatch

LEX = Lexicon({"good": 0.5, "bad": -0.5}, {"very": 1.5}, {"not": -0.5})


def _message(offset, ts_text, title="Pryce good", community="Northvale"):
    # A made-up mention message for the test.
    value = (
        '{"id": "p%d", "title": "%s", "selftext": "", "timestamp": "%s", "created_utc": 1730000000.0, '
        '"author": "u", "score": 1, "num_comments": 2, "month_key": "%s", "candidate_key": "pryce"}'
        % (offset, title, ts_text, ts_text[:7])
    )
    return (f"feed_posts_pryce_{community}", 0, offset, b"pryce", value.encode(), None)


def _land(spark, landing, rows, name):
    path = os.path.join(landing, name)
    spark.createDataFrame(rows, schemas.MESSAGES).coalesce(1).write.parquet(path)
    time.sleep(0.05)
    return path


def _communities(spark):
    return spark.createDataFrame([("Northvale", "states")], "community STRING, theme STRING")


def test_late_rows_kept_and_restart_exact(spark, scratch):
    landing, sink, cp = f"{scratch}/landing", f"{scratch}/archive", f"{scratch}/cp"
    times = ["2024-11-05 12:00:00", "2024-11-05 12:01:00", "2024-11-05 12:02:00", "2024-09-01 00:00:00"]
    for i, t in enumerate(times[:2]):
        _land(spark, landing, [_message(i, t)], f"f{i}")

    def src():
        return stream_messages(spark, f"{landing}/*", files_per_trigger=1)

    start_archive(spark, src(), _communities(spark), LEX, sink, cp).stop()
    assert read_archive(spark, sink).count() == 2
    for i, t in enumerate(times[2:], start=2):
        _land(spark, landing, [_message(i, t)], f"f{i}")
    start_archive(spark, src(), _communities(spark), LEX, sink, cp).stop()
    start_archive(spark, src(), _communities(spark), LEX, sink, cp).stop()
    out = read_archive(spark, sink)
    assert out.count() == 4
    assert sorted(r.month_key for r in out.collect()) == ["2024-09", "2024-11", "2024-11", "2024-11"]
    with pytest.raises(SinkCheckpointMismatch):
        start_archive(spark, src(), _communities(spark), LEX, sink, f"{scratch}/other-cp")


def test_monthly_changelog_final_state_equals_batch(spark, scratch):
    landing = f"{scratch}/landing"
    times = ["2024-11-05 12:00:00", "2024-11-05 12:01:00", "2024-11-05 12:02:00", "2024-09-01 00:00:00"]
    rows = [_message(i, t, title="very good" if i % 2 else "not bad") for i, t in enumerate(times)]
    rows.append(("feed_posts_pryce_Northvale", 0, 9, None, b"{bad", None))
    for i, r in enumerate(rows):
        _land(spark, landing, [r], f"f{i}")
    stream = totals.scored_stream(stream_messages(spark, f"{landing}/*", files_per_trigger=1), LEX)
    aggregated = agg.totals(stream, ["candidate_key", "month_key"])
    totals.start_changelog(aggregated, f"{scratch}/log", f"{scratch}/cp")
    log = totals.read_changelog(spark, f"{scratch}/log", aggregated.schema)
    assert log.select("batch_id").distinct().count() == len(rows)
    nov = [r.total_entries for r in log.filter(F.col("month_key") == "2024-11").orderBy("batch_id").collect()]
    assert nov == [1, 2, 3]
    final = {(r.candidate_key, r.month_key): (r.total_entries, r.total_sentiment)
             for r in totals.final_state(log, ["candidate_key", "month_key"]).collect()}
    batch_in = spark.createDataFrame(rows, schemas.MESSAGES)
    batch = totals.scored_stream(batch_in, LEX)
    want = {(r.candidate_key, r.month_key): (r.total_entries, r.total_sentiment)
            for r in agg.totals(batch, ["candidate_key", "month_key"]).collect()}
    assert final == want
    assert want[("pryce", None)] == (1, 0.0)


def test_a_vanished_file_does_not_stop_the_stream(spark, scratch):
    paths = [_land(spark, f"{scratch}/landing", [_message(i, "2024-11-05 12:00:00")], f"f{i}") for i in range(3)]
    seen = []

    def take(batch, n):
        seen.extend(r.message_offset for r in batch.collect())
        if n == 0:  # all files are listed by now; the retention job takes the second
            for name in os.listdir(paths[1]):
                os.remove(os.path.join(paths[1], name))

    messages = stream_messages(spark, f"{scratch}/landing/*", files_per_trigger=1)
    query = messages.writeStream.foreachBatch(take).option("checkpointLocation", f"{scratch}/cp").trigger(availableNow=True).start()
    query.awaitTermination(120)
    assert seen == [0, 2]


def test_stream_enrich_equals_batch(spark, scratch):
    landing = f"{scratch}/landing"
    rows = [_message(i, "2024-11-05 12:00:0%d" % i, community="northvale") for i in range(3)]
    _land(spark, landing, rows, "a")
    enriched = msg.enrich(stream_messages(spark, f"{landing}/*"), _communities(spark), LEX)
    q = enriched.writeStream.format("memory").queryName("enriched_test").trigger(availableNow=True).start()
    q.awaitTermination(120)
    got = sorted(tuple(r) for r in spark.table("enriched_test").collect())
    want = sorted(tuple(r) for r in msg.enrich(spark.createDataFrame(rows, schemas.MESSAGES), _communities(spark), LEX).collect())
    assert got == want
    assert {r.community for r in spark.table("enriched_test").collect()} == {"Northvale"}


def test_json_lines_listing_stream(spark, scratch):
    from mentionflow.streaming.runtime import landing_stream

    folder = f"{scratch}/posts.json"
    os.makedirs(folder)
    with open(f"{folder}/part-0.json", "w") as f:
        # Made-up listing rows for the test, one of them malformed.
        f.write('{"id": "a1", "community": "X", "title": "Pryce", "crawl_id": 7}\n{broken\n')
    stream = landing_stream(spark, scratch, "posts", fmt="json")
    q = stream.writeStream.format("memory").queryName("json_posts_test").trigger(availableNow=True).start()
    q.awaitTermination(120)
    rows = sorted(spark.table("json_posts_test").collect(), key=lambda r: str(r.id))
    assert len(rows) == 2 and rows[1].id == "a1" and rows[1].crawl_id == 7 and rows[0].id is None


def test_snapshot_sink_replaces_whole_table_each_batch(spark, scratch):
    from mentionflow.sources import snapshots

    landing = f"{scratch}/landing"
    _land(spark, landing, [_message(0, "2024-11-05 12:00:00"), _message(1, "2024-11-05 13:00:00")], "a")
    _land(spark, landing, [_message(2, "2024-11-06 09:00:00")], "b")
    decoded = msg.decode_mentions(stream_messages(spark, f"{landing}/*", files_per_trigger=1), ["timestamp", "num_comments"])
    daily = agg.activity(decoded.withColumn("date", clock.to_day(clock.parse_time("timestamp"))), ["date"])
    totals.start_snapshot(daily, f"{scratch}/table", f"{scratch}/cp")
    versions = snapshots.committed_versions(spark, f"{scratch}/table")
    assert len(versions) == 2
    first = sorted((str(r.date), r.number_of_posts) for r in spark.read.parquet(versions[0]).collect())
    latest = sorted((str(r.date), r.number_of_posts, r.total_comments)
                    for r in snapshots.read_latest(spark, f"{scratch}/table", daily.schema).collect())
    assert first == [("2024-11-05", 2)]
    assert latest == [("2024-11-05", 2, 4), ("2024-11-06", 1, 2)]


def test_running_counts_survive_a_restart(spark, scratch):
    landing, log, cp = f"{scratch}/landing", f"{scratch}/log", f"{scratch}/cp"

    def run():
        decoded = msg.decode_mentions(stream_messages(spark, f"{landing}/*"), ["timestamp"])
        timed = decoded.select(msg.topic_candidate().alias("candidate_key"), clock.parse_time("timestamp").alias("timestamp"))
        counts = agg.counts(timed.withWatermark("timestamp", "10 minutes"), ["candidate_key"], "mentions")
        totals.start_changelog(counts, log, cp)
        return counts.schema

    _land(spark, landing, [_message(0, "2024-11-05 12:00:00"), _message(1, "2024-11-05 12:05:00")], "a")
    schema = run()
    # A late row and a row without time arrive after the restart.
    _land(spark, landing, [_message(2, "2024-09-01 00:00:00"), _message(3, "junk")], "b")
    run()
    final = totals.final_state(totals.read_changelog(spark, log, schema), ["candidate_key"]).collect()
    assert [(r.candidate_key, r.mentions) for r in final] == [("pryce", 4)]


def test_sinks_belong_to_one_checkpoint(spark, scratch):
    landing = f"{scratch}/landing"
    _land(spark, landing, [_message(0, "2024-11-05 12:00:00")], "f0")

    def start(sink, cp):
        start_archive(spark, stream_messages(spark, f"{landing}/*"), _communities(spark), LEX, f"{scratch}/{sink}", f"{scratch}/{cp}")

    start("a", "cp-a")
    start("b", "cp-b")
    for sink, cp in (("a", "cp-b"), ("a", "cp-new"), ("new", "cp-a")):
        with pytest.raises(SinkCheckpointMismatch):
            start(sink, cp)
    # Rows written by a batch job have no stream log; a stream would hide them.
    read_archive(spark, f"{scratch}/a").write.parquet(f"{scratch}/batch")
    with pytest.raises(SinkCheckpointMismatch):
        start("batch", "cp-batch")


def test_restart_after_a_crash_before_the_first_commit(spark, scratch):
    from mentionflow.streaming.runtime import guard_sink

    sink, cp = f"{scratch}/sink", f"{scratch}/cp"
    guard_sink(spark, sink, cp)
    for folder in (f"{sink}/_spark_metadata", f"{cp}/offsets"):
        os.makedirs(folder)
        open(f"{folder}/0", "w").close()
    guard_sink(spark, sink, cp)


def test_changelog_refuses_a_new_checkpoint(spark, scratch):
    landing = f"{scratch}/landing"
    _land(spark, landing, [_message(0, "2024-11-05 12:00:00")], "f0")
    counted = agg.counts(stream_messages(spark, f"{landing}/*"), ["topic"], "n")
    totals.start_changelog(counted, f"{scratch}/log", f"{scratch}/cp")
    with pytest.raises(SinkCheckpointMismatch):
        totals.start_changelog(counted, f"{scratch}/log", f"{scratch}/other")


def test_a_lost_checkpoint_is_noticed(spark, scratch):
    landing, sink, cp = f"{scratch}/landing", f"{scratch}/archive", f"{scratch}/cp"

    def start():
        start_archive(spark, stream_messages(spark, f"{landing}/*"), _communities(spark), LEX, sink, cp)

    _land(spark, landing, [_message(0, "2024-11-05 12:00:00")], "f0")
    start()
    os.rename(cp, f"{scratch}/moved")
    _land(spark, landing, [_message(1, "2024-11-05 12:00:00")], "f1")
    with pytest.raises(SinkCheckpointMismatch):
        start()
    # Put back without its batches, it would skip new rows as well.
    os.makedirs(cp)
    os.link(f"{scratch}/moved/sink.id", f"{cp}/sink.id")
    with pytest.raises(SinkCheckpointMismatch):
        start()
    os.rename(cp, f"{scratch}/partial")
    os.rename(f"{scratch}/moved", cp)
    start()
    assert read_archive(spark, sink).count() == 2
