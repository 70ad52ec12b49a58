"""Links and groups against sets compared one by one."""

import random

import numpy as np

from mentionflow.llm import setsketch


def plain_set(text, k=4):
    words = "".join(c.lower() if c < "\x7f" else c for c in text or "").encode().split()
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def plain_groups(rows, percent=80):
    sets = {t: plain_set(t) for _, t in rows}
    texts = [t for t in sets if sets[t]]
    group = {t: {t} for t in texts}
    for a in texts:
        for b in texts:
            if group[a] is not group[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group[a] |= group[b]
                for t in group[b]:
                    group[t] = group[a]
    out = []
    for i, t in rows:
        ids = [j for j, other in rows if j is not None and other in group[t]] if sets[t] else [i]
        least = min(ids, default=None)
        out.append((i, len(sets[t]), least, i == least))
    return out


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_plain_ones(spark, scratch, monkeypatch):
    monkeypatch.setattr(setsketch, "LANES", 4)  # so that buckets are cut into parts
    rng = random.Random(3)
    texts = [None, "", " \n", "One two", "one TWO", "one", "É é", "é é", "a " * 3000, "same words"]
    for _ in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([12, 60, 200]))]
        texts += [" ".join(base)] * rng.randrange(3)
        # Many copies lie near the limit of 0.8 from each other.
        texts += [edited(rng, base, rng.randrange(1 + len(base) // 20)) for _ in range(rng.randrange(14))]
    rows = [*enumerate(texts), (None, "same words"), (None, "nobody else says this"), (5, "One two"), (3, texts[3])]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, node string")
    got = setsketch.overlapping(docs, scratch).collect()
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(map(tuple, got), key=key) == sorted(plain_groups(rows), key=key)


def test_sketches_merge_and_find_similar_sets():
    rng = np.random.default_rng(5)
    lost = 0
    for n in (5, 100, 3000):
        for _ in range(40):
            hashes = rng.integers(0, 2**64, n + n // 4, dtype=np.uint64)
            a, b = hashes[: n + n // 8], np.concatenate([hashes[:n], hashes[n + n // 8 :]])
            x, y = setsketch.sketch(a), setsketch.sketch(b)
            assert (np.maximum(x, y) == setsketch.sketch(hashes)).all()
            together = (x == y).reshape(-1, setsketch.ROWS).all(axis=1).any()
            above, below = np.array([(x > y).sum()]), np.array([(x < y).sum()])
            lost += not (together and setsketch.likely(above, below, np.array([len(a)]), np.array([len(b)]), 0.8)[0])
    assert lost == 0
    unlike = setsketch.sketch(rng.integers(0, 2**64, 300, dtype=np.uint64)), setsketch.sketch(rng.integers(0, 2**64, 300, dtype=np.uint64))
    above, below = (np.array([f(*unlike).sum()]) for f in (np.greater, np.less))
    assert not setsketch.likely(above, below, np.array([300]), np.array([300]), 0.8)[0]


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert setsketch.overlapping(docs, scratch).collect() == []
