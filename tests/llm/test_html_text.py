"""Article text of generated and hand-written pages."""

import re
import time
from html import unescape

from roomsense.llm.html_text import align, article_report, extract_articles, fold, text_slots


def test_whole_table(spark, data_root):
    """These pages hold their article in one element, so a plain cut at its tags gives the same words."""
    for folder in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        pages = {(r.page_id, r.url, r.html) for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
        rows = article_report(spark, folder).collect()
        got = {(r.page_id, r.url): r for r in rows}
        for page, url, html in pages:
            inner = re.search(r"<article>(.*?)(?:</article>|<footer>|$)", html or "", re.S)
            words = unescape(re.sub(r"<[^>]*>", " ", inner[1])).split() if inner else []
            if len([p for p in pages if p[:2] == (page, url)]) == 1:
                assert got[page, url].text.split() == words and got[page, url].n_chars == len(got[page, url].text)


def test_outlines():
    assert fold(["h", "p", "p", "p", "li", "b", "li", "b"]) == ["h", "p*", "li*", "b*"]
    assert align(["h", "p*", "f"], ["h", "ad", "p", "f"]) == ["h", "ad?", "p*", "f"]
    assert text_slots("a<p>b <b>c</b>d<br>e&amp;&lt;p&gt;<p>f") == [("", "a"), ("p", "b cd e&<p>"), ("p", "f")]


def test_pages_without_article_element(spark):
    """Invented pages of one site."""
    page = lambda n, extra="": (
        f"<html><head><title>T{n}</title></head><body><header>Site</header><div id='topMenu'>Home</div><div class=wrap><div class='text'>"
        f"<h1>Title {n}</h1><p>Some long   text\n of page {n} &eacute;</p>{extra}</div><aside>Also</aside></div><div class='reader-comments'><p>Nice</p></div>"
        "<form><p>Mail</p></form><script>if (a<b) x('</div>')</script><footer>End</footer></body></html>"
    )
    rows = [(1, "http://a/1", page(1)), (2, "http://a/2", page(2, "<p class='ad'>Buy</p><ul><li>one<li>two</ul>")), (3, None, None), (4, "x", ""), (5, "http://b", "plain <unclosed 'text"), (6, "http://c", "<article>" + "<p>x" * 20000)]
    texts, wrappers = extract_articles(spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, host int"))
    got = {r.page_id: r.text for r in texts.collect()}
    assert got[1] == "Title 1\nSome long text of page 1 é" and got[2] == "Title 2\nSome long text of page 2 é\none\ntwo"
    assert got[3] == got[4] == "" and got[5].startswith("plain") and got[6].count("x") == 20000
    assert "?" in {r.host: r.wrapper for r in wrappers.collect()}["a"]
    assert extract_articles(spark.createDataFrame([], "page_id long, url string, html string"))[0].count() == 0


def _texts(spark, *pages):
    """Texts of pages given as (url, html), in order."""
    rows = [(i, url, html) for i, (url, html) in enumerate(pages)]
    return [r.text for r in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string"))[0].orderBy("page_id").collect()]


def test_text_that_stays_the_same_is_template(spark):
    """Invented pages: what all pages of a host say is not read, a sentence that some articles share is."""
    assert align(["p=a", "p=b"], ["p=a", "p=c"]) == ["p=a!", "p"]
    page = lambda n, more="": f"<div class=topbar><ul><li>Home<li>News</ul></div><div class=text><h1>Title {n}</h1><p>Text {n}</p>{more}</div><p>Made by us</p>"
    pages = [("http://a/1", page(1)), ("http://a/2", page(2, "<p>Shared</p>")), ("http://a/3", page(3, "<p>Shared</p><p>More</p>"))]
    assert _texts(spark, *pages, ("http://b/1", page(4))) == [
        "Title 1\nText 1", "Title 2\nText 2\nShared", "Title 3\nText 3\nShared\nMore", "Home\nNews\nTitle 4\nText 4\nMade by us",
    ]
    inside = lambda n: f"<main><div class=topbar>Home</div><h1>Title {n}</h1><p>Same</p></main>"
    assert _texts(spark, ("http://a/1", inside(1)), ("http://a/2", inside(2))) == ["Title 1\nSame", "Title 2\nSame"]
    copies = [(f"http://a/{n}", f"<nav>{n}</nav><div class=text><p>Copy</p></div>") for n in range(3)]
    assert _texts(spark, *copies) == ["Copy"] * 3


def test_each_page_has_its_own_article_region(spark):
    """Invented pages of two kinds, on one host and without a host."""
    marked, plain = "<p>Date</p><article><p>One</p></article>", "<h1 class=post-title>Title</h1><div class=content><p>Two</p></div>"
    assert _texts(spark, ("http://a/1", marked), ("http://a/2", plain), (None, marked), (None, plain)) == ["One", "Title\nTwo"] * 2


def test_text_beside_the_longest_element_stays(spark):
    """Invented pages whose text is mostly in one element."""
    rows = "".join(f"<tr><td>cell {i}" for i in range(50))
    got = _texts(spark, ("http://a/1", f"<body><h1>Title</h1><p>Lead</p><div class=text>{'long ' * 99}</div></body>"), ("http://b/1", f"<p>Before</p><table>{rows}</table><p>After</p>"))
    assert got[0].startswith("Title\nLead\nlong") and got[1].startswith("Before\ncell 0") and got[1].endswith("cell 49\nAfter")


def test_names_of_containers_do_not_exclude_the_article(spark):
    """Invented pages whose article is in an element named after what is beside it."""
    pages = [
        "<article class='post comments-open'><h1>Title</h1><p>Text</p><div class=comments>Nice</div></article>",
        "<div class='content with-sidebar'><h1>Title</h1><p>Text</p><div class=sidebar>Also</div></div><p class=ad>Buy</p>",
        "<div class='layout sidebar'><h1>Title</h1><p>Text</p><div class=sidebar>Also</div></div>",
        "<div class='widget-page'><p>Title</p><p>Text</p><div class=share>Send</div></div>",
        "<main class=search><h1>Title</h1><p>Text</p></main>",
    ]
    assert _texts(spark, *((f"http://{i}/", page) for i, page in enumerate(pages))) == ["Title\nText"] * 5
    assert _texts(spark, ("http://a/", "<div class=ad>Buy</div><div class=comments><p>Nice</p></div>")) == [""]


def test_text_that_articles_share_stays(spark):
    """Invented articles of one site with the same lead, quote and lists, and element names that only hint at surroundings."""
    page = lambda n: f"<nav>Home</nav><article><h1>Title {n}</h1><p class=lead>Same lead</p><p>Body {n}</p><blockquote>Quote</blockquote></article>"
    assert _texts(spark, *((f"http://a/{n}", page(n)) for n in range(3))) == [f"Title {n}\nSame lead\nBody {n}\nQuote" for n in range(3)]
    copies = "<article><h1>Title</h1><p>All the same but {}</p></article>"
    assert _texts(spark, ("http://a/1", copies.format(1)), ("http://a/2", copies.format(2))) == ["Title\nAll the same but 1", "Title\nAll the same but 2"]
    named = "<article><section class=related-work><p>Work</p></section><ul class=share-prices><li>9.5</ul><div class='comments list'>Nice</div><p>End</p></article>"
    assert _texts(spark, ("http://a/", named)) == ["Work\n9.5\nEnd"]


def test_pages_of_many_equal_cells_are_aligned_quickly(spark):
    """Invented tables; aligning every cell with every other would take minutes."""
    page = lambda n: f"<div class=text><h1>Title {n}</h1><table>{'<tr><td>0' * 20_000}</table></div>"
    begun = time.monotonic()
    got = _texts(spark, ("http://a/1", page(1)), ("http://a/2", page(2)))
    assert time.monotonic() - begun < 20 and [t.split("\n")[0] for t in got] == ["Title 1", "Title 2"]
