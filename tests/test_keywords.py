"""Keyword normalisation and substring matching on hand-made titles."""

from mentionflow.operators import keywords as kw
from mentionflow.operators import mentions


def test_normalisation(spark):
    df = spark.createDataFrame(
        [("Pryce", "candidate"), (" pryce", "candidate"), ("", "policy"), ("TAX ", "policy"), ("  ", "candidate")],
        "keyword STRING, kind STRING",
    )
    assert kw.keyword_list(df, kw.CANDIDATE) == ["pryce"]
    assert kw.keyword_list(df, kw.POLICY) == ["tax"]


def test_fan_out(spark):
    titles = ["Pryce, Pryce", "PRYCE and Quintero", "Pryceton votes", None, "nothing here", "syntax"]
    df = spark.createDataFrame([(i, t, "body pryce") for i, t in enumerate(titles)], "i INT, title STRING, selftext STRING")
    rows = sorted((r.i, r.k) for r in kw.fan_out(df, ["pryce", "quintero"], out="k").collect())
    assert rows == [(0, "pryce"), (1, "pryce"), (1, "quintero"), (2, "pryce")]
    assert sorted(r.i for r in kw.mentions_any(df, ["pryce", "quintero"]).collect()) == [0, 1, 2]
    assert [r.k for r in kw.fan_out(df, ["tax"], out="k").collect()] == ["tax"]


def test_repeated_rows_repeat(spark):
    df = spark.createDataFrame([(1, "Pryce says"), (1, "Pryce says")], "i INT, title STRING")
    assert kw.fan_out(df, ["pryce"], out="k").count() == 2


def test_keyword_matrix(spark):
    df = spark.createDataFrame([(1, "A.B"), (2, None)], "i INT, title STRING")
    rows = sorted((r.i, r.keyword, r.found) for r in kw.keyword_matrix(df, [("a.b", "x"), ("ab", "x")]).collect())
    assert rows == [(1, "a.b", True), (1, "ab", False), (2, "a.b", False), (2, "ab", False)]


def test_topic_name(spark):
    df = spark.createDataFrame([("pryce", "NorthvalePolitics")], "k STRING, c STRING")
    assert df.select(mentions.topic_name("k", "c").alias("t")).first().t == "feed_posts_pryce_NorthvalePolitics"


def test_long_keyword_list(spark):
    df = spark.createDataFrame([("a k1999. b",), ("k7",), (None,), ("none",)], "title STRING")
    keys = [f"k{i}." for i in range(2000)]
    assert [r.title for r in kw.mentions_any(df, keys).collect()] == ["a k1999. b"]
    assert [r.k for r in kw.fan_out(df, keys, out="k").collect()] == ["k1999."]


def test_automaton_equals_single_tests(spark, data_dir):
    import os

    from mentionflow.plans import inputs

    root = os.path.join(data_dir, "odd")
    posts = inputs.table(spark, root, "posts").select("id", "crawl_id", "title")
    keys = inputs.candidates(spark, root) + inputs.policies(spark, root)
    literal = sorted(tuple(r) for r in kw.fan_out(posts, keys, out="k").collect())
    literal_any = kw.mentions_any(posts, keys).count()
    assert sorted(tuple(r) for r in kw.fan_out(posts, keys, out="k", automaton=True).collect()) == literal
    assert kw.mentions_any(posts, keys, automaton=True).count() == literal_any


def test_publish_counts_posts_per_tracked_community(spark, data_dir, scratch):
    import os

    from mentionflow.plans import ingest, listings

    root = os.path.join(data_dir, "odd")
    run = ingest.publish_mentions(spark, root, f"{scratch}/messages")
    want = {r.community: r.posts_fetched for r in listings.ingest_counts(spark, root).collect()}
    assert run.posts_fetched == want
