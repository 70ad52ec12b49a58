"""Lexicon scoring: edge cases, agreement of the three evaluation paths, bounds."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mentionflow.functions import sentiment as S

# A small lexicon invented for the tests; values are binary fractions so
# sums are exact in any order.
LEXICON = S.Lexicon(
    polarity={"good": 0.5, "bad": -0.5, "great": 0.75, "terrible": -1.0, "strong": 0.25, "weak": -0.25,
              "fair": 0.125, "corrupt": -0.875},
    intensifiers={"very": 1.5, "really": 1.25},
    negators={"not": -0.5, "no": -0.5, "never": -0.5},
)

CASES = [
    (None, 0.0),
    ("", 0.0),
    ("  \t\n　", 0.0),
    ("Senate votes", 0.0),
    ("GOOD!", 0.5),
    ("very great", 1.0),
    ("not good", -0.25),
    ("isn't good", 0.0 + -0.25),
    ("isn’t good", -0.25),
    ("Quintero not very bad on healthcare", 0.375),
    ("Pryce very corrupt on great polls", -0.125),
    ("good 👍 bad", 0.0),
    ("goodness", 0.0),
    ("café good", 0.5),
    ("don'ts good", 0.5),
]


def _scores(spark, texts, lexicon=LEXICON, fn=S.with_sentiment):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, text STRING")
    return [r.sentiment for r in fn(df, "text", lexicon).orderBy("i").collect()]


def test_edge_cases(spark):
    got = _scores(spark, [t for t, _ in CASES])
    assert got == [want for _, want in CASES]


def test_python_rule_matches_cases():
    assert [LEXICON.score(t) for t, _ in CASES] == [want for _, want in CASES]


@pytest.mark.parametrize("size", [1, 2, 700])
def test_every_word_keeps_its_own_polarity(spark, size):
    names = ["".join(chr(97 + i // 26**k % 26) for k in range(3)) for i in range(size)]
    lexicon = S.Lexicon({w: (i + 1) / 1024 for i, w in enumerate(names)})
    assert _scores(spark, names, lexicon) == list(lexicon.polarity.values())


def test_rule_as_a_scorer_agrees(spark):
    scorer = lambda df, text, lexicon: S.with_scorer(df, text, lexicon.score)
    assert _scores(spark, [t for t, _ in CASES], fn=scorer) == [w for _, w in CASES]


def test_scorer_is_not_called_on_blank_text(spark):
    calls = []

    def scorer(text):
        if not text.strip():
            raise AssertionError("called on blank text")
        return 0.25

    df = spark.createDataFrame([(1, None), (2, ""), (3, "  "), (4, "x")], "i INT, text STRING")
    out = S.with_scorer(df, "text", scorer).orderBy("i").collect()
    assert [r.sentiment for r in out] == [0.0, 0.0, 0.0, 0.25]
    assert calls == []


WORDS = ["good", "bad", "great", "terrible", "very", "really", "not", "no", "never", "the", "fair", "Strong"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.sampled_from(WORDS + ["n't", "isn’t", "!", " ", ","]), max_size=12), min_size=1, max_size=20))
def test_builtin_equals_plain_python(spark, docs):
    texts = [" ".join(d) for d in docs]
    got = _scores(spark, texts)
    assert got == [LEXICON.score(t) for t in texts]
    assert all(-1.0 <= g <= 1.0 for g in got)


def test_lexicon_from_tables_and_scores_bounded(spark, data_dir):
    from mentionflow.plans import inputs

    root = f"{data_dir}/sf0.001"
    lex = inputs.lexicon(spark, root)
    assert len(lex.polarity) > 100 and lex.intensifiers and lex.negators
    posts = inputs.table(spark, root, "posts").select("title")
    rows = S.with_sentiment(posts, "title", lex).collect()
    assert all(-1.0 <= r.sentiment <= 1.0 for r in rows)
    assert [r.sentiment for r in rows] == pytest.approx([lex.score(r.title) for r in rows])


def test_empty_lexicon_scores_zero(spark):
    from mentionflow.functions.sentiment import Lexicon, with_hits, with_sentiment

    df = spark.createDataFrame([("good",), (None,)], "title STRING")
    none = Lexicon({})
    assert [r.sentiment for r in with_sentiment(df, "title", none).collect()] == [0.0, 0.0]
    assert [r.hits for r in with_hits(df, "title", none).collect()] == [[], []]
