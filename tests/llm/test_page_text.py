"""Text of pages made up for the tests, and line alignment by brute force."""

import random
from functools import lru_cache

from mentionflow.llm import page_text

ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/x">Menu</a></li></ul></nav><!-- ad --><div class="ad">Buy</div><header>Site</header>
<article><h1>Fish &amp; chips</h1><p><b>A  first
line<br>goes on.<br><p>&quot;Second&quot; &eacute;&#33;</p><aside>Also read</aside><div class="reader-comments"><p>Nice!</p></div></article>
<footer>&copy; us</footer>"""


def test_article_without_the_rest():
    assert [t for t, _ in page_text.page_lines(ARTICLE)] == ["Fish & chips", "A first line goes on.", '"Second" é!']
    assert page_text.page_lines(None) == page_text.page_lines("") == page_text.page_lines("<p> </p><script>x") == []


def test_wrappers_named_after_a_sidebar_keep_their_article():
    teaser = '<div class="related"><article>See too</article></div><div id="comments"><article class="comment">Nice!</article></div>'
    for start, end in (
        ('<div class="layout has-sidebar"><article>', "</article>"),
        ('<div id="no-sidebar"><div class="menu open"><main>', "</main></div>"),
        ('<article class="post no-sidebar">', "</article><div>"),
    ):
        page = f'{start}<p>The whole story.</p><div class="sidebar">Popular</div>{end}<p>By us</p>{teaser}</div>'
        assert [t for t, _ in page_text.page_lines(page)] == ["The whole story.", "By us"]


def test_alignment_is_longest():
    rng = random.Random(3)
    for _ in range(200):
        a, b = (rng.choices("abcd", k=rng.randrange(9)) for _ in range(2))

        @lru_cache(None)
        def best(i, j, a=tuple(a), b=tuple(b)):
            if i == len(a) or j == len(b):
                return 0
            return max(best(i + 1, j), best(i, j + 1), (a[i] == b[j]) + best(i + 1, j + 1) if a[i] == b[j] else 0)

        pairs = page_text.common_lines(a, b)
        assert len(pairs) == best(0, 0) and all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:], strict=False))


def test_many_equal_lines_align_at_once():
    a, b = ["more"] * 50_000 + ["x"] + ["end"] * 9, ["more"] * 50_000 + ["y"] + ["end"] * 9
    assert page_text.common_lines(a, b) == [(i, i) for i in range(50_010) if i != 50_000]


def test_equal_lines_in_other_places_align_soon():
    a, b = ["x", *["0"] * 20_000, "y"], ["y", *["0", "1"] * 20_000, "x"]
    assert len(page_text.common_lines(a, b)) == 20_000


def test_names_of_content_are_no_marks():
    story = (
        '<h2 id="social-effects">Effects</h2><p id="related-work">Others.</p><section class="market-share"><p>Half.</p></section>'
        '<h2 id="cookies">Cookies</h2>'
    )
    want = ["Effects", "Others.", "Half.", "Cookies"]
    for page in (
        f"<main>{story}</main>",
        f'<form id="page"><main>{story}</main><div class="menu">Home</div></form>',
        f'<article>{story}<form><p>Your address</p></form><div class="share-buttons">Send</div></article>',
    ):
        assert [t for t, _ in page_text.page_lines(page)] == want


def test_lines_of_the_template_go(spark, scratch):
    page = lambda text: f"<body><div>Our shop</div><div>{text}</div><div>Call us</div></body>"
    rows = [
        (1, "http://a.example/x/1", page("one")),
        (2, "http://a.example/x/2", page("two")),
        (3, "http://b.example/x/3", page("alone")),
        (4, "http://c.example/1", ARTICLE),
        (5, "http://c.example/2", ARTICLE),
        (6, None, None),
        (None, None, "<p>a</p>"),
        (7, "http://a.example/x/1", page("one") + "<p>" + "long " * 9000),
        (1, "http://a.example/x/1", page("one")),
    ]
    got = page_text.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"), f"{scratch}/a").collect()
    text = {r.page_id: r.text for r in got}
    whole = 'Fish & chips\nA first line goes on.\n"Second" é!'
    assert len(got) == 9 and text[1] == "one" and text[2] == "two" and text[3] == "Our shop\nalone\nCall us"
    assert text[4] == text[5] == whole and text[6] == "" and text[None] == "a"
    assert text[7].endswith("long long") and "Our shop" not in text[7]
    assert page_text.main_text(spark.createDataFrame([], "page_id bigint, url string, html string"), f"{scratch}/b").collect() == []


def test_copies_of_a_page_keep_its_text(spark, scratch):
    page = lambda text: f"<body><div>Our shop</div><div>{text}</div><div>Call us</div></body>"
    story = "A story that is told at some length. " * 9
    rows = [
        *[(i, f"http://a.example/story?utm_source={i}", page(story)) for i in range(5)],
        (5, "http://a.example/story/print", page(story)),
        (6, "http://a.example/terms", page("Our terms")),
        (7, "http://b.example/?id=1", page(story)),
        (8, "http://b.example/?id=2&gclid=x", page(story)),
        (9, "http://b.example/?id=2", page(story)),
    ]
    got = page_text.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"), scratch).collect()
    text = {r.page_id: r.text for r in got}
    assert [text[i] for i in range(6)] == [story.strip()] * 6 and text[6] == "Our terms"
    # Without another page to compare with, nothing tells the template apart.
    assert [text[i] for i in (7, 8, 9)] == [f"Our shop\n{story.strip()}\nCall us"] * 3
