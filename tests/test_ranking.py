"""Positions within groups, with one hot group spread over many partitions."""

from pyspark.sql import functions as F

from mentionflow.operators.ranking import positions


def test_positions_match_brute_force_under_skew(spark):
    # Keep the sorted partitions apart so the hot group spans several.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        _check(spark)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _check(spark):
    rows = []
    for i in range(3000):
        group = "hot" if i % 3 else f"g{i % 7}"
        rows.append((group, float(i % 97), f"id{i % 211}", i % 5))
    rows += rows[:50]
    df = spark.createDataFrame(rows, "community STRING, created_utc DOUBLE, id STRING, crawl_id INT").repartition(6)
    order = [F.col("created_utc").desc_nulls_last(), F.col("id"), F.col("crawl_id")]
    ranked = positions(df, ["community"], order)
    got = sorted((r.community, r.position, r.created_utc, r.id, r.crawl_id) for r in ranked.collect())
    want = []
    by_group = {}
    for r in rows:
        by_group.setdefault(r[0], []).append(r)
    for g, rs in by_group.items():
        rs.sort(key=lambda r: (-r[1], r[2], r[3]))
        want += [(g, i + 1, r[1], r[2], r[3]) for i, r in enumerate(rs)]
    assert got == sorted(want)


def test_limited_listing_equals_cut_of_full_ranking(spark, data_dir):
    import os

    from mentionflow.plans import listings

    root = os.path.join(data_dir, "odd")
    full = listings.newest_first(spark, root)
    for n in (1, 3, 50, 2000):
        cut = sorted(tuple(r) for r in full.filter(F.col("position") <= n).collect())
        got = sorted(tuple(r) for r in listings.newest_first(spark, root, limit=n).repartition(5).collect())
        assert got == cut


def test_running_weight_matches_cumulative_sums(spark):
    from mentionflow.operators.ranking import running_weight

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = [("hot" if i % 4 else f"g{i % 3}", float(i), (i % 5) + 1) for i in range(2000)]
        df = spark.createDataFrame(rows, "g STRING, x DOUBLE, w INT").repartition(7)
        got = {(r.g, r.x): (r.before, r.total) for r in running_weight(df, ["g"], "x", "w", total="total").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    by_group = {}
    for g, x, w in rows:
        by_group.setdefault(g, []).append((x, w))
    for g, items in by_group.items():
        items.sort()
        total = sum(w for _, w in items)
        before = 0
        for x, w in items:
            assert got[(g, x)] == (before, total)
            before += w
