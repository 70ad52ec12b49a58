"""Feature hashes, gains and draws against a plain version."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from mentionflow.llm import importance

WORD = re.compile(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_features(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return words, [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_draw(docs, target, percent=5, min_words=20):
    place = lambda f: zlib.crc32(f.encode()) % 10000
    s, t = (Counter(place(f) for text in texts for f in plain_features(text)[1]) for texts in ([d[1] for d in docs], target))
    all_s, all_t = sum(s.values()) + 10000, sum(t.values()) + 10000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t)))
    rows = []
    for i, text in docs:
        words, features = plain_features(text)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(place(f)) for f in features)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([i, len(features), weight, score, None, len(words)])
    long_enough = sorted((r for r in rows if r[5] >= min_words), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    for rank, row in enumerate(long_enough[: percent * len(long_enough) // 100], 1):
        row[4] = rank
    return [tuple(r[:5]) for r in rows]


def test_crcs_of_stretches():
    data = np.random.default_rng(1).integers(0, 256, 5000).astype(np.uint8)
    start = np.array([0, 7, 7, 4990, 12, 3, 0])
    length = np.array([1, 3, 3, 10, 0, 3, 5000])
    want = [zlib.crc32(data[s : s + n].tobytes()) for s, n in zip(start, length, strict=True)]
    assert importance.span_crcs(data, start, length).tolist() == want


def test_draw_equals_the_plain_version(spark, scratch, monkeypatch):
    monkeypatch.setattr(importance, "SLICE", 400)  # several slices a batch
    rng = np.random.default_rng(2)
    vocabulary = ["Red", "blue", "GREEN", "été", "İ", "x1", "don't", "数", "long" * 50]
    texts = [" ".join(rng.choice(vocabulary, rng.integers(0, 60))) for _ in range(150)]
    texts += [None, "", "!!", "one", "one two", "a-b\x00c\x7fd", texts[0], "word " * 3000]
    docs = [*enumerate(texts), (3, texts[3]), (None, texts[5])]
    target = ["red red blue", "été green green", None]
    rows = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id bigint, text string, score string")
    items = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance.resample(rows, items, scratch, percent=30)
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(plain_draw(docs, target, 30), key=key)


def test_empty_tables(spark, scratch):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert importance.resample(docs, docs, scratch).collect() == []
