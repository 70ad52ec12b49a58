"""Removed words against a plain search for earlier passages."""

import hashlib
import random

import numpy as np
import pytest

from mentionflow.llm import phrase_dedup, repeats


def plain(rows, window):
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0]))
    words = [(t or "").encode().split() for _, t in rows]
    seen, gone = set(), [set() for _ in rows]
    for d in order:
        for s in range(len(words[d]) - window + 1):
            phrase = tuple(words[d][s : s + window])
            if phrase in seen:
                gone[d] |= set(range(s, s + window))
            seen.add(phrase)
    for (i, _), w, g in zip(rows, words, gone, strict=True):
        rest = b" ".join(x for k, x in enumerate(w) if k not in g)
        yield str(i), len(w), len(g), hashlib.sha256(rest).hexdigest()


def made_up(seed, n=120):
    """Texts that share passages, copies and runs of one word, with odd ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(500)] + ["é", "ü,"]
    shared = [rng.choices(words, k=rng.randrange(5, 60)) for _ in range(8)]
    texts = [None, "", " \n", "a " * 300, "a " * 90 + "b", "a\tb\x0bc\x1cd  e"]
    for _ in range(n):
        parts = [rng.choice(shared) if rng.random() < 0.3 else rng.choices(words, k=rng.randrange(40)) for _ in range(rng.randrange(6))]
        texts.append(" ".join(w for p in parts for w in p))
    texts += texts[10:20] + [texts[12]] * 10
    rng.shuffle(texts)
    return [(i * 3 - 40, t) for i, t in enumerate(texts)] + [(None, texts[3])]


def test_run_hashes_and_sliding():
    rng = np.random.default_rng(0)
    units = rng.integers(0, 3, 400).astype(np.uint64)
    with np.errstate(over="ignore"):
        for k in (1, 5, 6, 16, 50):
            found, seen = repeats.run_hashes(units, k), {}
            assert len(found) == 401 - k
            for i, h in enumerate(found.tolist()):
                assert seen.setdefault(h, bytes(units[i : i + k])) == bytes(units[i : i + k])
            assert len(set(found.tolist())) == len({bytes(units[i : i + k]) for i in range(401 - k)})
            assert repeats.sliding(np.minimum, units, k).tolist() == [units[i : i + k].min() for i in range(401 - k)]


@pytest.mark.parametrize("chunk", [4 << 20, 2000])
def test_removes_what_a_plain_search_does(spark, scratch, monkeypatch, chunk):
    monkeypatch.setattr(repeats, "CHUNK", chunk)
    monkeypatch.setattr(repeats, "BUCKET", chunk)
    rows = made_up(chunk)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, chunk string")
    got = phrase_dedup.repeated_phrases(docs, scratch).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_sha256) for r in got) == sorted(plain(rows, 20))
    assert sum(r.n_factors for r in got) > 50
    assert phrase_dedup.repeated_phrases(docs.limit(0), f"{scratch}/none").collect() == []


def test_factors_follow_their_references(spark, scratch):
    a, b = [[f"{x}{i}" for i in range(40)] for x in "ab"]
    rows = [
        (1, a),
        (2, b),
        (3, a[5:35] + b[:30]),  # two references, end to end
        (4, a[:19] + b[:19]),  # both too short
        (5, ["x"] + a[10:30] + ["y"] + b[3:23]),
        (6, a[20:] + b[:5]),  # goes on as no earlier text does
    ]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id bigint, text string")
    got = {r.doc_id: (r.n_removed, r.n_factors) for r in phrase_dedup.repeated_phrases(docs, scratch).collect()}
    assert got == {1: (0, 0), 2: (0, 0), 3: (60, 2), 4: (0, 0), 5: (40, 2), 6: (20, 1)}
