import html
import random
import time

import pytest

from tidings.llm.html import Page, extract_main_text
from tests.llm.samples import words

# Made-up pages of one site: the same template, different numbers in the classes.
TEMPLATE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>no";</script></head><body>
<header class="top">Site name</header><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies for everything you do here.</div>
<div class="post-%d story"><h1>Title &amp; more</h1><p>First  <b>bold&nbsp;text</b>,<br>with
a break.<p>Second one.<!-- <p>hidden</p> --><ul><li>item<li>next</ul>%s</div>
<div id="comments"><p>%s</p></div><aside>Buy now</aside><form><p>Sign up</p></form><footer>&copy; us</footer></body></html>"""
TEXT = "Title & more\n\nFirst bold text, with a break.\n\nSecond one.\n\nitem\n\nnext"


def test_hosts_agree_on_the_container(spark):
    rows = [(i, f"https://a.example/{i}", TEMPLATE % (i, "<p>Long enough to be read.</p>" * 3, "Nice!")) for i in range(6)]
    rows.append((6, "https://a.example/6", TEMPLATE % (6, "", "A very long remark by a reader. " * 50)))
    rows += [(7, None, None), (8, "not a url", ""), (9, "https://b.example/", "just <i>te</i>xt &lt;3"), (10, "https://b.example/x", "<div><p>unclosed <b>bold")]
    got = {r["page_id"]: r for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(got) == len(rows)
    assert got[6]["text"] == TEXT
    assert got[0]["text"] == TEXT + "\n\nLong enough to be read." * 3
    assert got[0]["path"].endswith("div.post-.story")
    assert [got[i]["text"] for i in (7, 8, 9, 10)] == ["", "", "just text <3", "unclosed bold"]


@pytest.mark.parametrize("source", ["<", "<p", "</p></div>", "<script>never closed", "<!-- open", "<div class=>x", "a < b > c", "<p>" * 3000])
def test_broken_markup_does_not_fail(source):
    assert isinstance(Page(source).main_text(None), str)


@pytest.mark.parametrize(("source", "text"), [
    ('<div class="content with-sidebar"><article><p>Text.</p></article><div class="sidebar">Other</div></div>', "Text."),
    ('<article class="post has-comments"><p>Text.</p><div class="comments"><p>Mine!</p></div></article>', "Text."),
    ('<body><form action="/"><nav>Menu</nav><div><p>Text.</p></div><footer>Us</footer></form></body>', "Text."),
    ('<form><div class="search"><main><p>Text.</p></main></div></form><p>Skip</p>', "Text.\n\nSkip"),
    ("<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>Text.</p></article>", "Title\n\nText."),
    ('<div class="site-header">Site</div><div class="entry-header"><h1>Title</h1></div><div class="entry"><p>Text.</p></div>', "Title\n\nText."),
    ("<article><p>if a<b and c>d then stop<p>x<y</article>", "if a<b and c>d then stop\n\nx<y"),
    ("<article><p>One <svg/>two</p><p>three <svg><text>no</text></svg>four</p></article>", "One two\n\nthree four"),
    ('<article><p title="a > b">Text.</p></article><form><p>Sign up</p></form>', "Text."),
    ("<nav><a href=/>Home</a></nav><footer>Us</footer>", ""),
])
def test_page_shapes(source, text):
    assert Page(source).main_text(None) == text


def test_text_survives_being_marked_up():
    rng = random.Random(3)
    for seed in range(50):
        blocks = [" ".join(words(seed * 100 + i, rng.randrange(1, 30))) + rng.choice([" & so on", " < 3", ' "x"', ""]) for i in range(rng.randrange(1, 12))]
        body = "".join("<{0}>{1}</{0}>".format(rng.choice(["p", "h2", "blockquote", "li", "div"]), html.escape(b).replace(" ", rng.choice([" ", "\n  ", "&#32;"]))) for b in blocks)
        around = '<nav>Home</nav><div class="{}"><{}>{}</div><div class="ad">Buy</div><footer>Us</footer>'
        source = around.format(rng.choice(["page", "story-12", "no-sidebar"]), rng.choice(["article", "section", "main", "div"]), body)
        assert Page(source).main_text(None) == "\n\n".join(blocks)


@pytest.mark.parametrize("piece", ["<b ", "<div>", "<form>", "<svg>", '<a =">"', "<!", "</i>", "<i><div><b>", '<b x="'])
def test_large_broken_pages_take_seconds(piece):
    start = time.monotonic()
    Page(piece * (1_000_000 // len(piece))).main_text(None)
    assert time.monotonic() - start < 20


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
