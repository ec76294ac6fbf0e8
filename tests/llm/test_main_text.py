import pytest

from pricevault.llm.main_text import extract_main_text, main_text

LONG = "A paragraph of the article that is long enough to matter for its lines."
# Pages made up for these tests.
FULL = f"""<!DOCTYPE html><html><head><title>Site title</title><style>p{{margin:0}}</style><script>var t="</p>"; if (a<b) x();</script></head>
<body class="nav-open"><header><h1>Site name</h1></header><nav><ul><li><a href="/a">Home</a></li><li>Contact us about all the other things we do</li></ul></nav>
<div class="cookie-notice"><p>We use cookies on this site and you have to accept them all, says this very long notice.</p></div>
<!-- ad <p>not text</p> --><article><header><h1>Title &amp; more</h1></header><p>Short.</p><p><b>{LONG}<br><p>Caf&eacute;&nbsp;au
  lait &#8212; {LONG}</p><div class='ad'><div>Buy this now</div></div><p>See <a href="x">that link</a>.</p>
<form><input name=q><p>Your mail address</p></form><h2>End</h2><p>Bye</p></article>
<div id="comments"><p>First! I have a great deal to say about this article, and here it all is.</p></div>
<aside><p>{LONG}</p></aside><footer>&copy; site, all rights reserved and other long lines</footer></body></html>"""
PLAIN = f"""<div><a href=1>One</a></div><div><a href=2>Two</a></div><div><a href=3>Three</a></div>
<div>Heading of it</div><div>{LONG}</div><div>ok</div><div>{LONG}</div>
<div><a href=4>Four</a></div><div><a href=5>Five</a></div><div><a href=6>Six</a></div><div>Legal</div>"""


def test_article_without_furniture():
    assert main_text(FULL).split("\n\n") == [
        "Title & more", "Short.", LONG, f"Café au lait — {LONG}", "See that link.", "End", "Bye"]


@pytest.mark.parametrize("element", ["article", "main"])
def test_links_and_short_passages_of_an_article_stay(element):
    links = "".join(f"<li><a href=/{i}>Source {i}</a></li>" for i in range(4))
    page = f"""<p>{LONG}</p><{element}><h1><a href=/>Linked headline</a></h1><p>{LONG}</p><div class=ad>Buy</div><div class=ad>this</div>
        <div class=ad>now</div><p>Short end.</p><ul>{links}</ul></{element}><p><a href=/next>Next</a></p>"""
    assert main_text(page).split("\n\n") == ["Linked headline", LONG, "Short end.", *(f"Source {i}" for i in range(4))]


def test_surge_and_dive_without_hints():
    assert main_text(PLAIN).split("\n\n") == ["Heading of it", LONG, "ok", LONG]


def test_a_teaser_card_does_not_hide_the_story():
    page = f"<div><h1>Headline</h1><p>{LONG}</p><p>{LONG}</p></div><article><a href=/x>Other story</a><p>Soon</p></article>"
    assert main_text(page).split("\n\n") == ["Headline", LONG, LONG]


@pytest.mark.parametrize("line", ['<h2 id="related-work">Kept</h2>', '<h2 id="search">Kept</h2>', '<p class="alert">Kept</p>', '<blockquote class="comment">Kept</blockquote>',
                                  "<p><math><mi>Kept</mi></math></p>"])
@pytest.mark.parametrize("element", ["article", "div"])
def test_named_headings_and_paragraphs_are_text(line, element):
    assert main_text(f"<{element}><p>{LONG}</p>{line}<p>{LONG}</p></{element}>").split("\n\n") == [LONG, "Kept", LONG]


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<p> \n</p>") == main_text("<nav>menu") == ""
    assert main_text("just text") == "just text"
    assert main_text("<nav>unclosed menu<article><p>a &lt;b&gt; c</p>") == "a <b> c"
    assert main_text("<p>one<p>two 3 < 4 and <b>so</b> on") == "one\n\ntwo 3 < 4 and so on"
    assert main_text("<article>" + "<p>x</p>" * 5000 + "<script>never closed") == "\n\n".join("x" * 5000)


def test_every_page_gets_a_row(spark):
    rows = [(1, "u", FULL, "t"), (2, None, None, "t"), (2, None, None, "t"), (None, "v", "<p>x", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {(r.id, r.url, r.text) for r in extract_main_text(pages).collect()}
    assert got == {(1, "u", main_text(FULL)), (2, None, ""), (None, "v", "x")}
    assert extract_main_text(pages).count() == 4 and extract_main_text(pages.limit(0)).count() == 0
