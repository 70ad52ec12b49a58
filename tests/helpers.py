"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math

import duckdb

TABLES = ["posts", "topic_messages", "archive_posts", "archive_log", "keywords", "communities", "lexicon", "modifiers"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.replace(tzinfo=None)
        return v.isoformat()
    return v


def _order(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=_order)


def assert_same(spark_df, con, sql):
    got = rows_of(spark_df.collect())
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    want = rows_of(res.fetchall())
    assert spark_df.columns == cols
    assert len(got) == len(want)
    assert got == want
