"""Removed bytes against a plain search, and the merge of sorted runs."""

import hashlib
import random

import numpy as np
import pytest

from mentionflow.llm import repeats, suffix_dedup


def test_merge_keeps_order_and_prefixes():
    rng = random.Random(1)
    for k in (0, 1, 2, 3, 7):
        runs = [sorted(bytes(rng.choices(b"ab\0", k=6)) for _ in range(rng.randrange(30))) for _ in range(k)]
        coded = [suffix_dedup.front_coded(np.frombuffer(b"".join(r), np.uint8).reshape(-1, 6)) for r in runs]
        for r, (shared, rest) in zip(runs, coded, strict=True):
            assert suffix_dedup.decoded(shared, rest, 6).tobytes() == b"".join(r)
        source, shared = suffix_dedup.merge_runs([(r, c[0].tolist()) for r, c in zip(runs, coded, strict=True)])
        left = [iter(r) for r in runs]
        merged = [next(left[i]) for i in source]
        assert merged == sorted(x for r in runs for x in r)
        for a, b, n in zip(merged, merged[1:], shared[1:], strict=False):
            assert a[:n] == b[:n] and (a == b or a[n] != b[n])


def plain(rows, length):
    first = {}
    rank = lambda i: (i is None, i or 0)
    for i, t in rows:
        data = (t or "").encode()
        for s in range(len(data) - length + 1):
            key = data[s : s + length]
            first[key] = min(rank(i), first.get(key, rank(i)))
    for i, t in rows:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - length + 1):
            if first[data[s : s + length]] < rank(i):
                gone[s : s + length] = b"\1" * length
        rest = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        spans = len(bytes(gone).replace(b"\0", b" ").split(b" ")) - bytes(gone).replace(b"\0", b" ").split(b" ").count(b"")
        yield str(i), len(data), sum(gone), spans, hashlib.sha256(rest).hexdigest()


@pytest.mark.parametrize("chunk", [4 << 20, 3000])
def test_removes_what_a_plain_search_does(spark, scratch, monkeypatch, chunk):
    monkeypatch.setattr(repeats, "CHUNK", chunk)
    monkeypatch.setattr(repeats, "BUCKET", chunk)
    rng = random.Random(chunk)
    noise = lambda k: "".join(rng.choices("abcdeé \n\0", k=k))
    shared = [noise(rng.randrange(30, 120)) for _ in range(8)]
    texts = [None, "", "a" * 400, "a" * 49, "ab" * 90, "a" * 50 + "b"]
    for _ in range(150):
        parts = [rng.choice(shared) if rng.random() < 0.4 else noise(rng.randrange(90)) for _ in range(rng.randrange(6))]
        cut = rng.randrange(40)
        texts.append("".join(parts)[cut:])
    texts += texts[10:20] + [texts[12]] * 10
    rng.shuffle(texts)
    rows = [(i * 3 - 40, t) for i, t in enumerate(texts)] + [(None, texts[3]), (None, texts[3]), (5, texts[9])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, chunk string")
    got = suffix_dedup.repeated_passages(docs, scratch).collect()
    assert sorted((str(r.doc_id), *r[1:]) for r in got) == sorted(plain(rows, 50))
    assert sum(r.n_spans for r in got) > 50
    assert suffix_dedup.repeated_passages(docs.limit(0), f"{scratch}/none").collect() == []
