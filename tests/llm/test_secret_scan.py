"""Findings and verdicts on credentials, numbers and names made up for the tests."""

import hashlib
import random

from pyspark.sql import functions as F

from mentionflow.llm import secret_scan


def made_up(n, seed):
    """(text, its secrets): credentials are random digests, invented here."""
    rng = random.Random(seed)
    words = ["river", "market", "people", "bridge", "winter", "garden", "letters", "morning"]
    for i in range(n):
        prose = lambda k: " ".join(rng.choices(words, k=k))
        value = hashlib.sha1(f"{seed}-{i}".encode()).hexdigest()
        kind = i % 4
        if kind == 0:
            yield f'{prose(9)} {rng.choice(["token", "api_key", "secret"])} = "{value}" {prose(5)}.', [value]
        elif kind == 1:
            yield f"{prose(6)} {rng.randrange(10**15, 10**16)} {prose(4)}", []
        elif kind == 2:
            yield f"{prose(3)} {''.join(rng.choices(words, k=3))}{rng.randrange(99)}.html {prose(4)}", []
        else:
            yield prose(12), []


def test_secrets_are_replaced_and_the_rest_stays(spark, scratch):
    rows = [(i, t, "site", len(t)) for i, (t, _) in enumerate(made_up(400, 1))]
    secrets = [s for _, s in made_up(400, 1)]
    twice = f'key {secrets[0][0]} and again password="{secrets[0][0]}"'
    rows += [(None, twice, None, 5), (None, None, None, None), (7, "", "x", 0), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_chars bigint")
    got = {(r.doc_id, r.text, r.n_chars) for r in secret_scan.without_secrets(docs, scratch).collect()}
    want = set()
    for (i, t, _, n), found in zip(rows, [*secrets, secrets[0], [], [], secrets[0]], strict=True):
        for s in found:
            t = t.replace(s, "[secret]")
            n = len(t)
        want.add((i, t, n))
    assert got == want


def test_tiny_tables(spark, scratch):
    kind = "doc_id bigint, text string, source string, n_chars bigint"
    assert secret_scan.scan(spark.createDataFrame([], kind), f"{scratch}/a").collect() == []
    value = hashlib.sha1(b"made up").hexdigest()
    docs = spark.createDataFrame([(1, f"the token: {value} of a made-up service", "a", 1)], kind)
    assert [(r.found, r.secret) for r in secret_scan.scan(docs, f"{scratch}/b").collect()] == [(value, True)]


def test_short_and_broken_up_passwords_go(spark, scratch):
    # Passwords made up for the test.
    made = ['password = "hunter2!"', "api_key: 'onlyletterskey'", "passwd=a1$b2$c3", 'the token: "x9"']
    want = ['password = "[secret]"', "api_key: '[secret]'", "passwd=[secret]", 'the token: "[secret]"']
    prose = "The secret: patience, and x9 or hunter too"
    for name, more in (("a", []), ("b", [t for t, _ in made_up(400, 2)])):
        texts = [*[f"{m} {prose}" for m in made], prose, *more]
        docs = spark.createDataFrame([(i, t, "site", len(t)) for i, t in enumerate(texts)], "doc_id bigint, text string, source string, n_chars bigint")
        got = {r.doc_id: r.text for r in secret_scan.without_secrets(docs, f"{scratch}/{name}").collect()}
        assert [got[i] for i in range(5)] == [*[f"{w} {prose}" for w in want], prose]


def test_keys_are_told_from_digests(spark, scratch):
    # Values and sentences made up for the test; none of the sentences is among the trained ones.
    rng = random.Random(5)
    of = lambda letters, n: "".join(rng.choices(letters, k=n))
    low, up = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    harmless = [
        lambda: f"The crash was fixed in commit {of(low, 40)} last week.",
        lambda: f"Pull the image by sha256:{of(low, 64)} instead.",
        lambda: f"Its identifier is {of(low, 8)}-{of(low, 4)}-{of(low, 4)}-{of(low, 4)}-{of(low, 12)} now.",
    ]
    secret = [
        lambda: f"Uploads run with AKIA{of(up, 16)} since Monday.",
        lambda: f'client.login(password="{of(low, 5)}#{of(up, 4)}")',
        lambda: f"export GITHUB_TOKEN=ghp_{of(up + low, 36)} first",
    ]
    rows = [(100 * k + i, make(), "site", 0) for k, make in enumerate(harmless + secret) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, _key int").withColumn("n_chars", F.lit(0).cast("bigint"))
    found = {r.doc_id for r in secret_scan.scan(docs, f"{scratch}/a").where("secret").collect()}
    caught = [sum(100 * k <= i < 100 * k + 40 for i in found) for k in range(6)]
    assert max(caught[:3]) <= 2 and min(caught[3:]) >= 38, caught
    clean = secret_scan.without_secrets(docs, f"{scratch}/b")
    assert clean.columns == docs.columns and {r._key for r in clean.collect()} == {0}


def test_own_reviews_are_learned(spark, scratch):
    # Tickets made up for the test look like keys until someone has reviewed some.
    ticket = lambda i: f"ticket TKT9-{hashlib.md5(str(i).encode()).hexdigest().upper()}-Z closed"
    table = lambda ids: spark.createDataFrame([(i, ticket(i), "desk") for i in ids], "doc_id bigint, text string, source string")
    labelled = secret_scan.findings(table(range(100, 400))).withColumn("label", F.lit(0.0))
    assert secret_scan.scan(table(range(50)), scratch, labelled).where("secret").count() == 0


def test_scans_in_a_session_that_has_observed_metrics(spark, scratch):
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    from mentionflow.llm.secret_scan import scan

    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    # The key is made up for this test.
    docs = spark.createDataFrame([(1, 'api_key = "k3J9xQ2vLm8Rt5Wz7Yb1"', "a")], "doc_id bigint, text string, source string")
    assert [r.found for r in scan(docs, scratch).collect()] == ["k3J9xQ2vLm8Rt5Wz7Yb1"]
