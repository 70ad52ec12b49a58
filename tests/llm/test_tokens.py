"""Word-wise token counts and ids, the count cache, and packing."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from mentionflow.llm import packing, token_counts
from mentionflow.llm.tokenizers import ByteCounts, WordIds, tokenizer_path

ODD = [
    "", " ", "\n", " a", "a ", "a\n", "a  b", "a \nb", "\n a", "x\n\ny", "a\tb\r\nc", "\x1c a\x1fb \x85 c", "it's we'LL I'm's don't.",
    "<|endoftext|> a<|endoftext|>b", "<|startoftext|> q", "é é ́x", "ΑΣ ΑΣΑ ΣΑΣ.", "İI ǅ", "12 345 6 7", "日本 語。 x", "​ a", "﻿x y",
    "Straße, É!! ÀÇ µm ª ÿ Ÿ ß.", "x##$$, 's", "a" * 5000, "The the, THE. the the,",
]


def whole_ids(name, texts):
    t = Tokenizer.from_file(tokenizer_path(name))
    return [e.ids for e in t.encode_batch(texts, add_special_tokens=False)]


def test_words_give_the_library_tokens():
    rng = random.Random(2)
    letters = "abAB é.,'s \n!%<|1ßñ"
    texts = ODD + ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(3000)]
    words, counts = WordIds(tokenizer_path("word_bpe_49k.json")), ByteCounts(tokenizer_path("byte_bpe_50k.json"))
    assert [np.frombuffer(words.ids(t), "<u4").tolist() for t in texts] == whole_ids("word_bpe_49k.json", texts)
    assert [counts.count(t) for t in texts] == [len(x) for x in whole_ids("byte_bpe_50k.json", texts)]


def test_cache_is_used_and_extended(spark, scratch):
    path = tokenizer_path("byte_bpe_50k.json")
    texts = [None, *ODD, *ODD[5:9]]
    rows = [(i if i != 3 else None, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, digest string")
    want = sorted((str(i), len((t or "").encode()), len(x)) for (i, t, _), x in zip(rows, whole_ids("byte_bpe_50k.json", [t or "" for t in texts]), strict=True))
    for turn in range(2):
        got = token_counts.count_tokens(docs, path, f"{scratch}/cache", f"{scratch}/{turn}").collect()
        assert sorted((str(r[0]), r[1], r[2]) for r in got) == want
    cache = spark.read.parquet(f"{scratch}/cache")
    assert cache.count() == len(set(ODD))
    # A stored count is taken as it is: nothing is encoded again.
    changed = cache.withColumn("n_tokens", cache.n_tokens + 100)
    changed.write.parquet(f"{scratch}/changed")
    got = token_counts.count_tokens(docs, path, f"{scratch}/changed", f"{scratch}/3").collect()
    assert sorted((str(r[0]), r[1], r[2] - 100) for r in got) == want
    assert token_counts.count_tokens(docs.limit(0), path, f"{scratch}/cache", f"{scratch}/4").collect() == []


def fewest(lengths, size):
    """By trying everything."""
    best = len(lengths)

    def go(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(lengths):
            best = len(bins)
            return
        for b in {*bins}:
            if b >= lengths[i]:
                rest = [*bins]
                rest.remove(b)
                go(i + 1, [*rest, b - lengths[i]])
        go(i + 1, [*bins, size - lengths[i]])

    go(0, [])
    return best


def test_lower_bound_never_exceeds_the_optimum():
    rng, tight = random.Random(4), 0
    for _ in range(150):
        size = rng.choice([10, 12, 30])
        lengths = [rng.randint(1, size) for _ in range(rng.randrange(1, 8))]
        found = packing.lower_bound(np.bincount(lengths, minlength=size + 1))
        optimum = fewest(sorted(lengths, reverse=True), size)
        assert found <= optimum
        tight += found == optimum
        place, offset, room = packing.best_fit(np.array(lengths), size)
        assert len(room) >= optimum
        assert (np.bincount(place, lengths) + room == size).all()
    assert tight > 120


@pytest.mark.parametrize("group", [20_000, 40])
def test_packs_every_token_once(spark, scratch, monkeypatch, group):
    monkeypatch.setattr(packing, "GROUP", group)
    rng = random.Random(7)
    texts = [None, "", *ODD] + [" ".join(rng.choices(["one", "two,", "Éa", "1"], k=int(rng.paretovariate(0.7)) % 900)) for _ in range(300)]
    ids = [*range(len(texts))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in zip(ids, texts, strict=True)] + [(None, "x y", 1)] * 2, "doc_id bigint, text string, length int")
    size = 128
    rows = packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), size, scratch).collect()
    want = dict(zip(ids, whole_ids("word_bpe_49k.json", [t or "" for t in texts]), strict=True))
    seen, filled = {i: [] for i in ids}, {}
    for r in sorted(rows, key=lambda r: r.start):
        if r.doc_id is not None:
            part = np.array([*want[r.doc_id], 1], "<u4")[r.start : r.start + r.length]
            assert len(part) == r.length and zlib.crc32(part.tobytes()) == r.ids_crc32
            assert r.start == r.piece * size == sum(seen[r.doc_id])
            seen[r.doc_id].append(r.length)
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert {i: sum(x) for i, x in seen.items()} == {i: len(x) + 1 for i, x in want.items()}
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size
    bound = packing.lower_bound(np.bincount([r.length for r in rows], minlength=size + 1))
    assert len(filled) <= bound + 1
    assert packing.pack_documents(docs.limit(0), tokenizer_path("word_bpe_49k.json"), size, f"{scratch}/none").collect() == []


def test_packing_in_small_groups_comes_close_to_the_bound(spark, scratch, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 50)
    rng = random.Random(3)
    mixed = [rng.randint(1, 60) for _ in range(900)]
    halves = [rng.choice([51, 70]) for _ in range(300)]  # no two fit together
    for name, lengths in {"mixed": mixed, "halves": halves}.items():
        items = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "id int, length bigint")
        rows = packing.pack(items, 100, f"{scratch}/{name}").collect()
        assert sorted(r.id for r in rows) == [*range(len(lengths))]
        used = len({r.sequence_id for r in rows})
        bound = packing.lower_bound(np.bincount(lengths, minlength=101))
        assert bound <= used <= bound * 1.01 + 1
        assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)
