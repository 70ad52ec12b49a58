"""Whole-table replacement and the current-posts merge."""

import datetime as dt
import os

from mentionflow import schemas
from mentionflow.plans import listings
from mentionflow.sources import segments, snapshots

T0 = dt.datetime(2024, 1, 1)


def _post(pid, crawl, fetched_day, score):
    return (pid, "c", "t", "", 1.0, "a", score, 0, crawl, T0 + dt.timedelta(days=fetched_day))


def test_latest_version_wins_and_uncommitted_is_ignored(spark, scratch):
    table = f"{scratch}/table"
    df1 = spark.createDataFrame([(1,)], "x INT")
    df2 = spark.createDataFrame([(2,), (3,)], "x INT")
    snapshots.write_version(df1, table)
    v2 = snapshots.write_version(df2, table)
    spark.createDataFrame([(9,)], "x INT").write.parquet(f"{table}/v-99999999999999999999-partial")
    os.remove(f"{table}/v-99999999999999999999-partial/_SUCCESS")
    assert snapshots.committed_versions(spark, table)[-1].rsplit("/", 1)[-1] == v2.rsplit("/", 1)[-1]
    assert sorted(r.x for r in snapshots.read_latest(spark, table, df2.schema).collect()) == [2, 3]


def test_merge_is_idempotent_and_order_free(spark, scratch):
    old = spark.createDataFrame([_post("a", 1, 1, 10), _post("b", 1, 1, 5)], schemas.POSTS)
    new = spark.createDataFrame([_post("a", 2, 8, 99), _post("a", 2, 8, 99)], schemas.POSTS)
    t1, t2 = f"{scratch}/one", f"{scratch}/two"
    for dump in (old, new, old, new):
        listings.upsert_current_posts(spark, t1, dump)
    for dump in (new, old):
        listings.upsert_current_posts(spark, t2, dump)
    a = sorted(tuple(r) for r in snapshots.read_latest(spark, t1, schemas.POSTS).collect())
    b = sorted(tuple(r) for r in snapshots.read_latest(spark, t2, schemas.POSTS).collect())
    assert a == b
    assert {(r[0], r[6]) for r in a} == {("a", 99), ("b", 5)}


def test_replayed_batch_is_read_once(spark, scratch):
    df = spark.createDataFrame([(1,)], "x INT")
    for batch in (0, 1, 1, 0):
        # A writer of its own each time, as after a restart.
        segments.SegmentWriter(f"{scratch}/log", df.schema).append(df, batch)
    assert segments.read(spark, f"{scratch}/log", df.schema).count() == 2


def test_folding_keeps_rows_and_leaves_few_segments(spark, scratch):
    table, kind = f"{scratch}/log", "k STRING, x INT"
    schema = spark.createDataFrame([], kind).schema
    read = lambda: sorted(map(tuple, segments.read(spark, table, schema).collect()), key=str)
    writer = segments.SegmentWriter(table, schema, ["k"], fold_after=5)
    want = []
    for batch in range(23):
        rows = [(None if batch % 4 == 0 else f"2024-{batch % 3}", batch)]
        writer.append(spark.createDataFrame(rows, kind).coalesce(1), batch)
        want += rows
        assert read() == sorted(want, key=str)
        assert len(segments.live(spark, table)) <= 5
    assert len(os.listdir(table)) <= 12
    assert writer.fold(spark) and not writer.fold(spark)
    assert read() == sorted(want, key=str) and len(segments.live(spark, table)) == 1
    # A batch that was folded meanwhile isn't written again.
    writer.append(spark.createDataFrame([("x", 0)], kind), 7)
    assert read() == sorted(want, key=str)


def test_a_broken_off_fold_changes_nothing(spark, scratch):
    df = spark.createDataFrame([(1,)], "x INT")
    writer = segments.SegmentWriter(f"{scratch}/log", df.schema)
    writer.append(df, 0)
    writer.append(df, 1)
    # What a fold leaves that died before its commit.
    df.write.parquet(f"{scratch}/log/segment=b0-1-dead0000")
    os.remove(f"{scratch}/log/segment=b0-1-dead0000/_SUCCESS")
    assert segments.read(spark, f"{scratch}/log", df.schema).count() == 2
    assert writer.fold(spark)
    # Replaced segments stay until the next fold, for readers that have begun.
    assert len(segments.committed(spark, f"{scratch}/log")) == 3
    assert segments.read(spark, f"{scratch}/log", df.schema).count() == 2


def test_large_segments_are_not_written_again_and_again(spark, scratch, monkeypatch):
    monkeypatch.setattr(segments, "SMALL_BYTES", 0)
    writer = segments.SegmentWriter(f"{scratch}/log", spark.range(0).schema)
    writer.append(spark.range(200_000).repartition(1), 0)
    for batch in (1, 2):
        writer.append(spark.range(3).coalesce(1), batch)
    assert writer.fold(spark)
    assert [(s.first, s.last) for s in segments.live(spark, f"{scratch}/log")] == [(0, 0), (1, 2)]
    assert segments.read(spark, f"{scratch}/log", spark.range(0).schema).count() == 200_006


def test_json_lines_dump_reads_with_declared_schema(spark, scratch):
    from mentionflow.sources.tables import read_json_lines

    path = f"{scratch}/dump.jsonl"
    with open(path, "w") as f:
        # Made-up listing rows for the test, one of them malformed.
        f.write('{"id": "a1", "community": "X", "title": "Pryce", "created_utc": 1730000000.0, "score": 3}\n')
        f.write("{broken\n")
    rows = read_json_lines(spark, path).collect()
    assert len(rows) == 2 and rows[0].id == "a1" and rows[0].crawl_id is None and rows[1].id is None


def test_rebuilding_the_archive_twice_replaces_it(spark, data_dir, scratch):
    from mentionflow.plans import archive
    from mentionflow.sources.archive import read_archive

    root = os.path.join(data_dir, "sf0.001")
    table = f"{scratch}/archive"
    first = archive.rebuild_archive(spark, root, table)
    second = archive.rebuild_archive(spark, root, table)
    latest = snapshots.committed_versions(spark, table)[-1]
    assert latest.rsplit("/", 1)[-1] == second.rsplit("/", 1)[-1]
    a = read_archive(spark, first)
    b = read_archive(spark, latest)
    assert b.count() == a.count() and b.exceptAll(a).count() == 0 and a.exceptAll(b).count() == 0


def test_archive_tells_empty_and_null_keys_apart(spark, scratch):
    from mentionflow import schemas
    from mentionflow.plans.archive import compact
    from mentionflow.sources.archive import read_archive

    keys = [("", None, "2024-01"), (None, "", ""), ("Northvale", "pryce", None), ("", "", "")]
    row = dict.fromkeys(schemas.ARCHIVE_COLUMNS)
    rows = [{**row, "community": a, "candidate_key": b, "month_key": c} for a, b, c in keys]
    once = compact(spark.createDataFrame(rows, schemas.ARCHIVE), f"{scratch}/once")
    twice = compact(read_archive(spark, once), f"{scratch}/twice")
    got = [(r.community, r.candidate_key, r.month_key) for r in read_archive(spark, twice).collect()]
    assert sorted(got, key=str) == sorted(keys, key=str)
