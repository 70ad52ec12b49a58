"""Message decoding never fails on a bad record; encoding keeps nulls."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mentionflow import schemas
from mentionflow.functions import codec
from mentionflow.operators import messages as msg


def _decode(spark, values):
    rows = [("feed_posts_pryce_Somewhere", 0, i, None, v, None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, schemas.MESSAGES)
    return msg.decode_mentions(df).orderBy("message_offset").collect()


def test_numbers_and_fields(spark):
    vals = [
        b'{"id": "a", "created_utc": 1730000000.0, "score": 3, "num_comments": 3000000000}',
        b'{"id": "b", "created_utc": 1730000000, "extra": [1, 2], "score": 2.5}',
        b'{"id": "c", "created_utc": "1730000000", "title": null}',
    ]
    a, b, c = _decode(spark, vals)
    assert (a.id, a.created_utc, a.score, a.num_comments) == ("a", 1730000000, 3, None)
    assert (b.id, b.created_utc, b.score) == ("b", 1730000000, None)
    assert (c.id, c.created_utc, c.title) == ("c", None, None)


def test_undecodable_values_give_null_records(spark):
    # Deliberately broken message values, made up for the test.
    bad = [None, b"", b"{bad", b'{"id": "x", "title": "cut', b"[1, 2, 3]", b"null", b'"text"',
           b'\xff\xfe{"id": "y"}', b'{"id": "z"} trailing']
    rows = _decode(spark, bad)
    assert len(rows) == len(bad)
    for r in rows:
        assert all(r[f] is None for f in ["id", "title", "created_utc", "num_comments", "month_key"])


def test_quarantine_splits_exactly(spark):
    vals = [b'{"id": "ok"}', b"{}", b"{bad", None, b'{"num_comments": 3000000000}']
    df = spark.createDataFrame([("t", 0, i, None, v, None) for i, v in enumerate(vals)], schemas.MESSAGES)
    bad = sorted(r.message_offset for r in msg.quarantined(df).collect())
    good = sorted(r.message_offset for r in msg.decodable(df).collect())
    assert bad == [2, 3] and good == [0, 1, 4]


record = st.fixed_dictionaries({
    "id": st.one_of(st.none(), st.text(max_size=8)),
    "title": st.one_of(st.none(), st.text(max_size=30)),
    "created_utc": st.one_of(st.none(), st.integers(0, 2_000_000_000).map(float)),
    "score": st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)),
})


@settings(max_examples=20, deadline=None)
@given(st.lists(record, min_size=1, max_size=10))
def test_encode_then_decode_is_identity(spark, records):
    df = spark.createDataFrame(records, "id STRING, title STRING, created_utc DOUBLE, score INT")
    enc = df.select(codec.encode_json("id", "title", "created_utc", "score").alias("value"))
    back = enc.select(F.from_json(F.col("value").cast("string"), df.schema).alias("r")).select("r.*")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    for row in enc.collect():
        assert set(json.loads(bytes(row.value).decode("utf-8"))) == {"id", "title", "created_utc", "score"}


def test_side_fields_text_and_missing(spark):
    vals = [b'{"title": "caf\\u00e9", "sentiment": -0.0499}', b'{"title": null}', b"[1]", None]
    df = spark.createDataFrame([("feed_candidate", 0, i, None, v, None) for i, v in enumerate(vals)], schemas.MESSAGES)
    rows = msg.side_fields(df, ["title", "sentiment"]).orderBy("message_offset").collect()
    assert (rows[0].title, rows[0].sentiment) == ("café", "-0.0499")
    assert all(r.title is None and r.sentiment is None for r in rows[1:])


def test_numbers_stay_as_written(spark):
    # Made-up values, with numbers in strings, names and nested values too.
    numbers = ["0.0", "0.50", "1e-3", "-2E+05", "12345678901234567890123", "7"]
    vals = ['{"a 1": [1.50, {"b": 2}], "t": "x \\" 3: 4 \\\\", "s": %s , "n": null}' % n for n in numbers]
    vals.append('{"t": "%s", "s": 1.0}' % ("\\u00e9 5" * 20000))
    df = spark.createDataFrame([("feed_candidate", 0, i, None, v.encode(), None) for i, v in enumerate(vals)], schemas.MESSAGES)
    rows = msg.side_fields(df, ["s", "t", "a 1", "n"]).orderBy("message_offset").collect()
    assert [r.s for r in rows] == [*numbers, "1.0"]
    assert {r.t for r in rows[:-1]} == {'x " 3: 4 \\'} and rows[-1].t == "é 5" * 20000
    assert json.loads(rows[0]["a 1"]) == [1.5, {"b": 2}] and rows[0].n is None


def test_encoded_posts_decode_to_the_same_values(spark, data_dir):
    import os

    from mentionflow.plans import listings

    root = os.path.join(data_dir, "odd")
    encoded = listings.json_encode(spark, root)
    fields = "id STRING, title STRING, selftext STRING, created_utc DOUBLE, author STRING, score INT, " \
             "num_comments INT, community STRING"
    back = encoded.select("crawl_id", F.from_json(F.col("value").cast("string"), fields).alias("r")).select(
        "r.*", "crawl_id"
    )
    posts = spark.read.parquet(os.path.join(root, "posts.parquet")).select(
        "id", "title", "selftext", "created_utc", "author", "score", "num_comments", "community", "crawl_id"
    )
    assert back.exceptAll(posts).count() == 0 and posts.exceptAll(back).count() == 0
    keys = json.loads(bytes(encoded.first().value).decode("utf-8")).keys()
    assert set(keys) == {"id", "title", "selftext", "created_utc", "author", "score", "num_comments", "community"}


def test_replay_from_saved_offsets(spark):
    rows = [("feed_candidate", p, o, None, b"{}", None) for p in (0, 1, 2) for o in range(5)]
    rows.append(("other", 0, 9, None, b"{}", None))
    df = spark.createDataFrame(rows, schemas.MESSAGES)
    got = sorted((r.partition_id, r.message_offset) for r in msg.replay(df, "feed_candidate", {0: 3, 2: 5}).collect())
    assert got == [(0, 3), (0, 4)] + [(1, o) for o in range(5)]


def test_json_number_only_for_numbers(spark):
    # Made-up side-topic values for the test.
    vals = [b'{"s": -0.0499}', b'{"s": 3}', b'{"s": "0.5"}', b'{"s": null}', b'{}', b"{bad"]
    df = spark.createDataFrame([("feed_candidate", 0, i, None, v, None) for i, v in enumerate(vals)], schemas.MESSAGES)
    rows = msg.side_fields(df, ["s"], numbers=["s"]).orderBy("message_offset").collect()
    assert [r.s for r in rows] == [-0.0499, 3.0, None, None, None, None]


def test_only_one_whole_object_counts(spark):
    """Deliberately broken values, made up for the test."""
    broken = [
        '{"id":"a"} {"id":"b"}', '{"id":"a"} x}', "{'id': 'a'}", '{"id":"a\tb"}', '{"a":1}] {"b":2}', '{"a":1}, "x":{"b":2}',
        '{"a":1},{"b":2}', '{"id":"a"', "null", '[{"a":1}]', '{"a":[1}', "---", "",
    ]
    whole = ["{}", ' {"id":"a","n":{"x":[1,{"y":null}]},"m":null,"f":1e-3} \n', '{"id":"\\u00e9 \\" }"}']
    rows = spark.createDataFrame([(v,) for v in broken + whole], "v string")
    got = rows.select("v", codec.is_json_object(F.col("v").cast("binary")).alias("ok")).collect()
    assert [r.v for r in got if r.ok] == whole


def test_only_one_whole_standard_object_counts(spark):
    good = ['{}', ' {"a": 1} \n', '{"a": {"b": [1, {"c": null}]}, "_mf_end": 5}', '{"score": "x", "num_comments": 3000000000}', '{"a": "], }"}']
    bad = ['{"a": NaN}', '{"a": Infinity}', '{"a": -Infinity}', "{'a': 1}", '{"a": 1} {"b": 2}', '{"a": 1}, {"b": 2}', '{"a": 1}, "x": {}',
           '{"a": 1}], [{"b": 2}', '{"a": 1}]}', '{"a": 1', '[{"a": 1}]', "null", '"x"', "7", "", " ", '{"a": 1}x', '{"a": 1},', ',{"a": 1}', '{"a" 1}']
    df = spark.createDataFrame([(v.encode(), v in good) for v in good + bad], "value binary, good boolean")
    got = df.select("value", "good", codec.is_json_object("value").alias("is"), codec.decode_struct("value", schemas.MENTION_WIRE).isNotNull().alias("decoded"))
    wrong = [bytes(r.value) for r in got.collect() if not (r.good == r["is"] == r.decoded)]
    assert wrong == []
