"""Counts against plain Python, and verdicts on made-up lines."""

import random
import re

import pytest

from mentionflow.llm import line_rules

GOOD = "The river rose again on Monday. People moved their boats, and the old bridge was closed for a week."

END = "By Friday the water had fallen, and ferries sailed as usual."


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen, inside = {}, set()
    for i, r in enumerate(runs):
        seen.setdefault(r, []).append(i)
    for starts in seen.values():
        if len(starts) > 1:
            inside |= {i + k for i in starts for k in range(5)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside),
        len(words) < 10 or 100 * len(inside) > 20 * len(words),
    )


def test_counts(spark):
    rng = random.Random(6)
    texts = [None, "", " \n ", "a b c d e", "a b c d e a b c d e", "x " * 5000, "\x0b\x0cé ü 😀|\t<b>\r\n\r\n"]
    texts += ["".join(w + rng.choice(" \n\t") for w in rng.choices("ab#é", k=rng.randrange(80))) for _ in range(150)]
    texts += [" ".join(rng.choices([str(i) for i in range(12)], k=200)) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, n_words string")
    got = line_rules.clean_documents(docs).orderBy("doc_id").collect()
    for r, t in zip(got, texts, strict=True):
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain(t)
        assert not (r.kept and r.base_failed)
    assert line_rules.clean_documents(docs.limit(0)).collect() == []


@pytest.mark.parametrize(
    "bad",
    [
        "Home | News | Sport | Weather | Contact us today | Login",
        "We use cookies to improve your visit on this site.",
        "HURRY!! BUY!! THIS!! NOW!! OR!! NEVER!!",
        "home about us products prices and delivery times",
    ],
)
def test_lines_that_fail_go_and_decide(spark, bad):
    rows = [(1, f"{GOOD}\n{bad}\n{END}"), (2, f"{bad}\n" + "\n".join(f"{bad} {i}" for i in range(3)) + "\nA good end.")]
    a, b = line_rules.clean_documents(spark.createDataFrame(rows, "doc_id int, text string")).orderBy("doc_id").collect()
    assert a.kept and a.clean_text == f"{GOOD}\n{END}"
    assert not b.kept


def test_prose_is_no_boilerplate(spark):
    texts = [
        "She bakes cookies every Sunday with the children. They sign up friends for the fair, and log in the evening what was sold.",
        GOOD + " You may click here for the map. " + END,
        "नदी सोमवार को फिर बढ़ गई और लोगों ने अपनी नावें हटा लीं। पुराना पुल एक सप्ताह के लिए बंद रहा।",
    ]
    rows = line_rules.clean_documents(spark.createDataFrame([(t, [1]) for t in texts], "text string, _words array<int>")).collect()
    assert [(r.kept, r.lost, r._words) for r in rows] == [(True, 0.0, [1])] * 3
