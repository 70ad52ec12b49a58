"""Box statistics against a brute-force computation with NumPy."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mentionflow.operators import boxstats


def brute(values):
    x = np.sort(np.asarray(values, dtype=float))
    q1, med, q3 = np.quantile(x, [0.25, 0.5, 0.75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    wl = min(q1, x[x >= lo].min())
    wh = max(q3, x[x <= hi].max())
    return len(x), q1, med, q3, wl, wh, int(((x < lo) | (x > hi)).sum())


def _box(spark, groups):
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals]
    df = spark.createDataFrame(rows, "g STRING, x DOUBLE")
    out = boxstats.box_stats(df, "x", ["g"]).collect()
    return {r.g: tuple(r[c] for c in boxstats.BOX_COLUMNS) for r in out}


def test_fixed_cases(spark):
    groups = {
        "single": [0.5],
        "one_high": [0, 0, 0, 0, 1],
        "clamped": [0, 0, 0, 1],
        "spread": [-1, 0, 0, 0.1, 0.2, 0.25, 0.3, 1],
    }
    got = _box(spark, groups)
    for g, vals in groups.items():
        assert got[g] == pytest.approx(brute(vals))
    assert got["clamped"][5] == pytest.approx(0.25)
    assert got["spread"][6] == 2


@settings(max_examples=15, deadline=None)
@given(st.dictionaries(st.sampled_from(list("abcde")),
                       st.lists(st.integers(-32, 32).map(lambda v: v / 32), min_size=1, max_size=40), min_size=1))
def test_random_groups(spark, groups):
    got = _box(spark, groups)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert got[g] == pytest.approx(brute(vals))


def test_approx_within_rank_error(spark):
    rng = np.random.default_rng(7)
    vals = rng.normal(size=5000)
    df = spark.createDataFrame([("g", float(v)) for v in vals], "g STRING, x DOUBLE")
    r = boxstats.approx_box(df, "x", ["g"]).first()
    x = np.sort(vals)
    n = len(x)
    assert r.n == n
    for p, q in [(0.25, r.q1), (0.5, r.median), (0.75, r.q3)]:
        lo = max(0, int(np.floor(p * (n - 1) - 0.01 * n)))
        hi = min(n - 1, int(np.ceil(p * (n - 1) + 0.01 * n)))
        assert x[lo] <= q <= x[hi]


def test_approx_daily_quartiles_on_archive(spark, data_dir):
    import os

    from pyspark.sql import functions as F

    from mentionflow.plans import reports

    root = os.path.join(data_dir, "sf0.01")
    approx = {(r.community, r.candidate_key, r.date): r for r in reports.daily_sentiment_box_approx(spark, root).collect()}
    days = reports.agg.with_day(reports.agg.after_start(spark.read.parquet(os.path.join(root, "archive_posts.parquet"))))
    values = days.groupBy("community", "candidate_key", "date").agg(F.sort_array(F.collect_list("sentiment")).alias("x"))
    for r in values.collect():
        got = approx[(r.community, r.candidate_key, r.date)]
        n = len(r.x)
        assert got.n == n and got.q1 <= got.median <= got.q3
        for p, q in [(0.25, got.q1), (0.5, got.median), (0.75, got.q3)]:
            lo = max(0, int(np.floor(p * (n - 1) - 0.01 * n)))
            hi = min(n - 1, int(np.ceil(p * (n - 1) + 0.01 * n)))
            assert r.x[lo] <= q <= r.x[hi]
