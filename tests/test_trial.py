"""Keyword reach against plain substring tests."""

import random
import unicodedata

from mentionflow.operators.trial import keyword_reach


def _alone(title, word):
    free = lambda c: unicodedata.category(c)[0] not in "LN"
    places = [i for i in range(len(title)) if title.startswith(word, i)]
    return any((i == 0 or free(title[i - 1])) and (i + len(word) == len(title) or free(title[i + len(word)])) for i in places)


def test_reach_equals_plain_search(spark):
    rng = random.Random(2)
    parts = ["tax", "syn", "free", "é", "数", "x", "7", " ", "-", ".", "\\E", "(a", "TAX", "😀", "\n"]
    posts = [(f"p{rng.randrange(90)}", "".join(rng.choices(parts, k=rng.randrange(7)))) for _ in range(200)]
    posts += [("q", None), (None, "tax"), ("r", "tax " * 2000), posts[0]]
    words = [" Tax", "tax", "x", "é", "\\e", "(a", "ax-", "synt", "😀", "数x", ".", "absent", "", "  ", "xt", None]
    got = keyword_reach(spark.createDataFrame(posts, "id string, title string"), spark.createDataFrame([(w,) for w in words], "keyword string"))
    want = set()
    for word in {w.strip().lower() for w in words if w and w.strip()}:
        hits = {}
        for post, title in posts:
            if post and title and word in title.lower():
                hits[post] = hits.get(post, False) or _alone(title.lower(), word)
        want.add((word, len(hits), sum(not alone for alone in hits.values())))
    assert {tuple(r) for r in got.collect()} == want


def test_titles_are_not_sent_along_with_their_runs(spark, capsys):
    posts = spark.createDataFrame([("p", "syntax")], "id string, title string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to send
    try:
        keyword_reach(posts, spark.createDataFrame([("tax",)], "keyword string")).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert capsys.readouterr().out.count("BroadcastHashJoin [run#") == 2
