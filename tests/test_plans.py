"""Physical plans: pushdown, pruning, no Python and no shuffle where none is needed."""

import os

from mentionflow.plans import listings, messages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_stays_in_the_jvm_without_shuffle(spark, data_dir):
    plan = _plan(listings.sentiment_score(spark, os.path.join(data_dir, "sf0.001")))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "INSET" in plan


def test_mention_records_need_no_shuffle(spark, data_dir):
    plan = _plan(listings.mention_record(spark, os.path.join(data_dir, "sf0.001")))
    assert "Exchange" not in plan
    assert "ReadSchema" in plan


def test_time_range_and_topic_prefix_reach_the_scan(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = _plan(listings.date_range_filter(spark, root))
    assert "GreaterThanOrEqual(created_utc" in plan and "LessThanOrEqual(created_utc" in plan
    plan = _plan(messages.json_decode(spark, root))
    assert "StringStartsWith(topic,feed_posts_)" in plan


def test_dimension_join_is_broadcast(spark, data_dir):
    plan = _plan(messages.monthly_sentiment(spark, os.path.join(data_dir, "sf0.001")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "partial_sum" in plan


def test_command_line_lists_and_runs_jobs(spark, data_dir, capsys):
    from mentionflow.__main__ import jobs, main

    names = jobs()
    assert {"daily_report", "stream_archive", "ingest_mentions", "sentiment_score"} <= set(names)
    main(["run", "candidate_counts", "--root", os.path.join(data_dir, "sf0.001"), "--show", "5"])
    assert "candidate_key" in capsys.readouterr().out


def test_message_stream_uses_kafka_when_configured(spark, data_dir, monkeypatch):
    from mentionflow.sources import messages as sources
    from mentionflow.streaming import runtime

    seen = {}

    def fake_kafka(session, servers, pattern, per_trigger=None):
        seen["args"] = (servers, pattern, per_trigger)
        return "kafka stream"

    monkeypatch.setattr(sources, "kafka_stream", fake_kafka)
    spark.conf.set(runtime.KAFKA_SERVERS_CONF, "broker:9092")
    spark.conf.set(runtime.KAFKA_BATCH_CONF, "5000")
    try:
        assert runtime.message_stream(spark, os.path.join(data_dir, "sf0.001")) == "kafka stream"
    finally:
        spark.conf.unset(runtime.KAFKA_SERVERS_CONF)
        spark.conf.unset(runtime.KAFKA_BATCH_CONF)
    assert seen["args"] == ("broker:9092", "feed_posts_.*", "5000")
    assert runtime.message_stream(spark, os.path.join(data_dir, "sf0.001")).isStreaming


def test_archive_slice_prunes_partitions(spark, data_dir, scratch):
    from mentionflow.plans import archive
    from mentionflow.sources.archive import archive_slice, read_archive

    version = archive.rebuild_archive(spark, os.path.join(data_dir, "sf0.001"), f"{scratch}/archive")
    sliced = archive_slice(read_archive(spark, version), "NorthvalePolitics", "pryce")
    plan = _plan(sliced)
    assert "PartitionFilters: [" in plan and "NorthvalePolitics" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert sliced.count() > 0
    assert {r.community for r in sliced.select("community").distinct().collect()} == {"NorthvalePolitics"}


def test_report_start_goes_by_time_alone(spark):
    from mentionflow.operators import aggregates as agg

    rows = [("2024-05-01 00:00:00", "1970-01"), ("2024-05-01 00:00:00", ""), ("2024-01-01 00:00:00", "2024-01"), (None, "2024-05")]
    table = spark.createDataFrame(rows, "t string, month_key string").selectExpr("cast(t as timestamp) timestamp", "month_key")
    assert sorted(r.month_key for r in agg.after_start(table).collect()) == ["", "1970-01"]
