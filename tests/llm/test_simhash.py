"""Fingerprints and links against a plain all-pairs version."""

import random

import numpy as np
import xxhash

from mentionflow.llm import simhash


def plain_print(text, k):
    words = "".join(c.lower() if c < "\x7f" else c for c in text or "").encode().split()
    if not words:
        return 0
    grams = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    least = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= radius and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def test_block_links_connect_what_all_pairs_do():
    rng = random.Random(3)
    for n, radius in ((1, 4), (2, 0), (70, 4), (300, 4), (129, 7)):
        base = [rng.getrandbits(64) for _ in range(max(1, n // 6))]
        values = set()
        while len(values) < n:
            x = rng.choice(base)
            for _ in range(rng.randrange(9)):
                x ^= 1 << rng.randrange(64)
            values.add(x)
        values = sorted(values)
        u, v = simhash.block_links(np.array(values, np.uint64), radius)
        assert len(u) < n
        root = {x: x for x in values}

        def find(x, root=root):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in zip(u.tolist(), v.tolist(), strict=True):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
        assert {x: find(x) for x in values} == plain_components(values, radius)


def test_masks_leave_one_stretch_equal():
    rng = random.Random(5)
    for n in (10, 10**6, 10**9):
        masks = simhash.block_masks(n, 4)
        for _ in range(300):
            diff = sum(1 << b for b in rng.sample(range(64), 4))
            assert any(diff & m == 0 for m in masks)


def test_rows_of_every_kind(spark, scratch, monkeypatch):
    monkeypatch.setattr(simhash, "LANES", 16)  # so that large blocks are cut up
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n\t", "One two", "one TWO", "É é", "a " * 3000]
    for _ in range(12):
        base = rng.choices(words, k=200)
        texts += [" ".join(base)] * rng.randrange(1, 4)
        for _ in range(rng.randrange(5)):
            base[rng.randrange(200)] = "changed"
            texts.append(" ".join(base))
    ids = [*range(len(texts))]
    rng.shuffle(ids)
    rows = [(i, t, "x") for i, t in zip(ids, texts, strict=True)] + [(None, "a lone text without an id", "x"), (ids[3], "One two", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fp string")
    got = simhash.near_duplicates(docs, 4, 4, scratch).collect()
    prints = {t: plain_print(t, 4) for _, t, _ in rows}
    root = plain_components(sorted(set(prints.values())), 4)
    first = {}
    for i, t, _ in rows:
        if i is not None:
            first[root[prints[t]]] = min(i, first.get(root[prints[t]], i))
    want = [(i, prints[t], first.get(root[prints[t]])) for i, t, _ in rows]
    order = lambda x: (str(x[0]), x[1])
    assert sorted(((r[0], r[1] % 2**64, r[2]) for r in got), key=order) == sorted(want, key=order)


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert simhash.near_duplicates(docs, 4, 4, scratch).collect() == []
