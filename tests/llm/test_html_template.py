"""Articles come out whole, and nothing around them does."""

import html
import re
import time

import pytest

from carelens.llm import html_template
from carelens.llm.jobs import page_articles

SCHEMA = "page_id long, url string, html string"
# Pages in these tests are made up.
PAGE = """<!DOCTYPE html><html><head><title>T {n}</title><style>p{{}}</style><script>var t="</p>";</script></head><body class="has-sidebar">
<header><h2>Site name</h2></header><nav><ul><li><a href="/a">Menu {n}</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<aside>Side {n}</aside>{open}<h1>Title {n}</h1><p>First &amp; <b>bold</b>&nbsp;text<br>of   page {n}.<p>Second &lt;part&gt; {n}.</p>
<form>Your mail <input name=x></form><div id="comments"><p>Nice article {n}</p></div>{close}<footer>&copy; {n}</footer></body></html>"""
ARTICLE = "Title {n}\n\nFirst & bold text of page {n}.\n\nSecond <part> {n}."


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_articles_of_a_table(spark, data_root, table):
    pages = {r.page_id: r for r in spark.read.parquet(f"{data_root}/{table}/pages.parquet").collect()}
    rows = page_articles(spark, f"{data_root}/{table}").collect()
    assert len(rows) == len(pages)
    for row in rows:
        found = re.search(r"<article>(.*?)</article>", pages[row.page_id].html or "", re.S)
        blocks = re.split(r"</?(?:p|h1)>", found[1]) if found else []
        texts = [" ".join(html.unescape(re.sub("<[^>]*>", " " if "<br>" in b else "", b)).split()) for b in blocks]
        assert row.text == "\n\n".join(t for t in texts if t) and row.n_chars == len(row.text)
        assert row.url == pages[row.page_id].url


@pytest.mark.parametrize("element", ["<article>", '<div id="content">'])
def test_one_site_with_and_without_a_named_article(spark, element):
    close = "</article>" if element == "<article>" else "</div>"
    rows = [(n, f"https://Site.example/{n}", PAGE.format(n=n, open=element, close=close)) for n in range(12)]
    found = html_template.extract_articles(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.page_id: r.text for r in found} == {n: ARTICLE.format(n=n) for n in range(12)}


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "", ""), (None, "x", "plain words"), (3, "http://h/", "<p>only <i>this</i>"), (3, "http://h/", "<p>only <i>this</i>"),
            (4, "http://h/", "<script>never closed"), (5, "http://h/", "a < b <3 &#x41;"), (6, "http://h/", "<article>" + "<p>w " * 20_000)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", elements string")
    found = sorted((r.page_id or 0, r.text) for r in html_template.extract_articles(pages).collect())
    assert found == [(0, "plain words"), (1, ""), (2, ""), (3, "only this"), (3, "only this"), (4, ""), (5, "a < b <3 A"), (6, "\n\n".join(["w"] * 20_000))]
    assert html_template.extract_articles(pages.limit(0)).count() == 0


def texts_of(spark, pages):
    rows = [(n, f"http://h/{n}", page) for n, page in enumerate(pages)]
    return [r.text for r in html_template.extract_articles(spark.createDataFrame(rows, SCHEMA)).orderBy("page_id").collect()]


@pytest.mark.parametrize("element", ["article", "div"])
def test_odd_pages_layouts_and_words_of_single_pages_leave_the_template_whole(spark, element):
    first = ('<body><div class="top">Latest offers of today</div><{e} class="post category-{w}"><p>Long story number {n} about the town.</p>'
             "<p>Told by the same people.</p></{e}><div class='more'>Teaser {n}</div></body>")
    second = "<body><div class='top'>Latest offers of today</div><section id='text'><p>Quite another text {n} in its own layout.</p></section><div>Tip {n}</div></body>"
    words = ["".join(chr(97 + int(d)) for d in str(n)) for n in range(40)]
    pages = [first.format(e=element, w=words[n], n=n) for n in range(30)] + [second.format(n=n) for n in range(12)]
    found = texts_of(spark, [*pages, None, "", "Not found", "<h1>Error</h1>"])
    ending = "\n\nTold by the same people." if element == "article" else ""
    assert found[:30] == [f"Long story number {n} about the town.{ending}" for n in range(30)]
    assert found[30:42] == [f"Quite another text {n} in its own layout." for n in range(12)]
    assert found[42:] == ["", "", "Not found", "Error"]


@pytest.mark.parametrize("pages", [2, 3, 9, 10])
def test_fixed_texts_of_small_sites_go_and_copied_articles_stay(spark, pages):
    page = "<div id='text'><p>{}</p><p>Call us any day.</p></div>"
    stories = [f"Story {n} of the town, as it was told that evening." for n in range(pages)]
    assert texts_of(spark, [page.format(story) for story in stories]) == stories
    copies = [f"<div id='text'><p>Seen {n} times</p><p>{stories[0]}</p></div>" for n in range(min(pages, 9))]
    assert texts_of(spark, copies) == [f"Seen {n} times\n\n{stories[0]}" for n in range(min(pages, 9))]


STORY = "<div class='entry-header'><h1>Title</h1></div><p>The story as it was told in the town that evening.</p>"
ASIDES = "<div class='sidebar'><p>Side</p></div><div id='comments'><p>Nice</p><p>Well said, and thank you for this story, which I liked.</p></div>"


@pytest.mark.parametrize("page", [
    f"<div class='content-sidebar-wrap'><main>{STORY}</main>{ASIDES}</div>",
    f"<div id='page' class='has-sidebar'><article>{STORY}</article>{ASIDES}</div>",
    f"<div>Menu</div><article class='post comments-open'>{STORY}</article>{ASIDES}",
    f"<form action='page.aspx'><nav>Menu</nav><article>{STORY}</article>{ASIDES}</form>",
    f"<body><header>Site</header><div class='has-sidebar'>{STORY.replace('entry-header', 'entry')}{ASIDES}</div>",
    f"<body><form action='page.aspx'><main class='has-sidebar'>{STORY}{ASIDES}</main></form>",
])
def test_names_of_elements_around_the_article_dont_remove_it(spark, page):
    assert set(texts_of(spark, [page])) == set(texts_of(spark, [page] * 4)) == {"Title\n\nThe story as it was told in the town that evening."}


@pytest.mark.parametrize("part", [
    '<h2 id="social-history">Social history</h2>', '<p class="related-work">Work two.</p>', '<section id="comments-on-method"><p>A remark.</p></section>',
    '<h3 class="menu">Menu of the day</h3>', '<div id="search-for-gold"><p>They searched.</p></div>', '<section id="notice-of-1850">A notice.</section>',
])
@pytest.mark.parametrize("pages", [1, 4, 15])
def test_parts_of_an_article_named_by_their_subject_stay(spark, part, pages):
    page = "<body><nav>Menu</nav><article><h1>Title {n}</h1><p>Story {n} of the town.</p>{part}<div class='related-posts'>More</div><div class='cookie-notice'>Yes</div></article></body>"
    text = re.sub("<[^>]*>", "", part)
    assert texts_of(spark, [page.format(n=n, part=part) for n in range(pages)]) == [f"Title {n}\n\nStory {n} of the town.\n\n{text}" for n in range(pages)]


@pytest.mark.parametrize("page", ["<div>" * 20_000 + "deep" + "</div>" * 20_000, "<div>" * 20_000 + "deep", "deep" + "<a " * 100_000, "<p>deep" + "<b>" * 20_000])
def test_broken_pages_take_little_time(page):
    began = time.process_time()
    assert html_template.article(page, None).startswith("deep")
    assert time.process_time() - began < 5
