"""Leaked passages, whole, in part and with changed words."""

import random

from mentionflow.llm import decontaminate
from mentionflow.llm.columns import row_key


def test_leaks_are_found_and_clean_rows_stay(spark, scratch):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(4000)]
    passage = lambda n: rng.choices(words, k=n)
    item = passage(40)
    changed = [x if i % 9 else "new" for i, x in enumerate(item)]
    items = spark.createDataFrame(
        [(1, " ".join(item)), (2, "far too short"), (3, None), (None, " ".join(passage(30))), (1, " ".join(item))],
        "item_id bigint, text string",
    )
    leaks = {
        1: " ".join(passage(50) + item + passage(20)),
        2: "START " + ", ".join(item).upper() + "!",
        3: " ".join(changed),
        4: " ".join(passage(3000) + item[:20]),
        5: " ".join(item[25:] + passage(10)),
        8: "far too short",
    }
    clean = {6: None, 7: "", 12: "far too long, too short", 9: " ".join(passage(5000)), 10: " ".join(item[:9] + passage(30)), 11: " ".join(item[::-1])}
    rows = [*leaks.items(), *clean.items(), (1, leaks[1]), (None, leaks[1]), (None, clean[9])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, item_id string")
    kept = decontaminate.without_leaks(docs, items, f"{scratch}/a", min_words=3)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.text or "") for r in kept.collect()) == sorted((str(i), t or "") for i, t in [*clean.items(), (None, clean[9])])
    found = decontaminate.find_leaks(docs, items, f"{scratch}/b", min_words=3).collect()
    assert len(found) == 7 and {r.item_id for r in found} == {1, 2}
    assert max(r.score for r in found) == 40


def test_shuffled_and_broadcast_hashes_agree(spark, scratch, monkeypatch):
    docs = spark.createDataFrame([(1, " ".join(map(str, range(50))))], "doc_id int, text string")
    items = docs.selectExpr("7 item_id", "text")
    monkeypatch.setattr(decontaminate, "BROADCAST_ROWS", 0)
    assert [(r.item_id, r.score) for r in decontaminate.find_leaks(docs, items, f"{scratch}/a").collect()] == [(7, 50)]
    assert decontaminate.find_leaks(docs.limit(0), items, f"{scratch}/b").collect() == []
    assert decontaminate.find_leaks(docs, items.limit(0), f"{scratch}/c").collect() == []


def test_short_items_are_found(spark, scratch):
    words = [f"w{i}" for i in range(15)]
    pairs = [(i, j) for i in range(15) for j in range(i)]
    changed = lambda places: " ".join("new" if i in places else w for i, w in enumerate(words))
    items = spark.createDataFrame([(1, " ".join(words)), (2, "Who wrote the first novel?"), (3, "x y z " * 3 + "end now")], "item_id int, text string")
    rows = [(i, f"before it {changed(p)} and after") for i, p in enumerate(pairs)]
    rows += [(200, "Asked who wrote the first novel, nobody knew."), (201, "who wrote the second novel"), (202, "who wrote the first novels"), (203, "so " + "x y z " * 4 + "end now")]
    found = decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id int, text string"), items, scratch).collect()
    assert sorted((r.item_id, r.score) for r in found if r.item_id > 1) == [(2, 5), (3, 11)]
    assert sum(r.item_id == 1 for r in found) == len(pairs)


def test_answers_of_a_word_leak_nothing(spark, scratch):
    items = spark.createDataFrame([(1, "The"), (2, "Yes!"), (3, None), (4, "Which river flows through the city?")], "item_id int, text string")
    docs = spark.createDataFrame([(1, "The answer is yes.", 7), (2, "So which river flows through the city", 8)], "doc_id int, text string, _key int")
    assert [tuple(r) for r in decontaminate.without_leaks(docs, items, scratch).collect()] == [(1, "The answer is yes.", 7)]
    assert sorted(r.item_id for r in decontaminate.too_short(items).collect()) == [1, 2, 3]


def test_against_every_way_to_lay_items_along_texts(spark, scratch):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    items = {i: rng.choices(words, k=rng.randint(24, 60)) for i in range(12)}
    docs = {}
    for d in range(150):
        part = items[d % 12][rng.randint(0, 8) :]
        docs[d] = rng.choices(words, k=20) + [x if rng.random() < 0.9 else "new" for x in part] + rng.choices(words, k=20)

    def best(text, item):
        top = 0
        for shift in range(-len(item), len(text)):
            now = 0
            for i, x in enumerate(item):
                now = max(0, now + (1 if 0 <= i + shift < len(text) and text[i + shift] == x else -1))
                top = max(top, now)
        return top

    want = {(d, i): s for d, t in docs.items() for i, x in items.items() if (s := best(t, x)) >= decontaminate.SPAN}
    table = lambda rows, key: spark.createDataFrame([(k, " ".join(v)) for k, v in rows.items()], f"{key} int, text string")
    texts = table(docs, "doc_id")
    found = decontaminate.find_leaks(texts, table(items, "item_id"), scratch)
    got = {(r.doc_id, r.item_id): r.score for r in found.join(texts.select("doc_id", row_key("doc_id", "text").alias("_key")), "_key").collect()}
    assert got.items() <= want.items() and len(got) >= 0.97 * len(want)
