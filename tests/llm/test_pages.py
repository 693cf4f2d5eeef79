"""Archives, page texts and URL rules on pages that the tests build."""

import base64
import hashlib

from paddock.llm.site_style import extract_main_text, main_text, tree_nodes
from paddock.llm.url_filter import judge_urls
from paddock.llm.warc import MAGIC, archive_pages

SCHEMA = "page_id long, url string, html string"


def test_archive_round_trip(spark):
    # Records inside payloads are made up to mislead the reader.
    fake = (f"{MAGIC}WARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\n"
            "Content-Length: 3\r\n\r\nabc\r\n\r\n")
    html = [None, "", "é" * 500, fake, fake * 3 + "tail", "q" + MAGIC, MAGIC, "same", "same",
            MAGIC * 20 + "\r\n\r\n", f"{MAGIC}Content-Length: 999999\r\n\r\n"]
    rows = [(i, f"http://h/{i}\r\n" if i % 3 else None, h) for i, h in enumerate(html)]
    keeper = {h or "": i for i, h in enumerate(html)}
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (old, "500b"):  # also with many readers inside a file
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            pages = spark.createDataFrame(rows, SCHEMA).coalesce(1)
            got = {r.page_id: r for r in archive_pages(pages).collect()}
            assert len(got) == len(rows)
            for i, h in enumerate(html):
                body, first = (h or "").encode(), keeper[h or ""]
                assert got[i].payload_bytes == len(body)
                assert got[i].payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
                assert (got[i].record_type, got[i].refers_to) == \
                    (("response", None) if first == i else ("revisit", first))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert archive_pages(pages.where("false")).count() == 0


def test_main_text(spark):
    page = ('<html><head><title>x</title></head><body><header>Site</header><div id="cookie-notice">We'
            ' use cookies</div><div class="q1">Same tagline</div><div class="content"><h2>Head {0}</h2>'
            '<p>Para &amp; {0}<p>Two\n <b>bold</b><br>after</div><section class="comments">nice</section>'
            '<footer>f</footer></body></html>')
    rows = [(i, f"http://h.com/{i}", page.format(i)) for i in range(20)] + [
        (100, None, None), (101, "", ""), (102, "http://z", "a < b <p> x"),
        (103, "http://z", "menu<article>A<article class='comment'>no</article><h1>T</h1>B</article>C")]
    got = {r.page_id: (r.text, r.n_chars) for r in
           extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i in range(20):  # the tagline is the same on every page of the host
        text = f"Head {i}\nPara & {i}\nTwo bold after"
        assert got[i] == (text, len(text))
    assert [got[i][0] for i in range(100, 104)] == ["", "", "a < b\nx", "A\nT\nB"]


def test_articles_keep_what_a_site_repeats(spark):
    page = "<p>Tagline</p><article><h2>Ingredients</h2><p>{0} eggs</p><h2>Method</h2><p>Boil {0}</p></article>"
    rows = [(i, f"http://h.com/{i}", page.format(i)) for i in range(60)]
    got = extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.page_id: r.text for r in got} == {
        i: f"Ingredients\n{i} eggs\nMethod\nBoil {i}" for i in range(60)}


def test_only_what_different_pages_share_goes(spark):
    lonely = "<h1>Title</h1>" + "<p>Again</p>" * 12
    copied = "<div class='text'>Copied</div>"
    signed = "<div class='tag'>Tagline</div><div class='by'>Author {0}</div><p>Text {1}</p>"
    rows = [(0, "http://one.com/", lonely), (1, "http://copies.com/", "<div class='text'>Own</div>\n<p>End")] \
        + [(i, "http://copies.com/", copied + "<p>End") for i in range(2, 40)] \
        + [(i, "http://h.com/", signed.format(i % 2, i)) for i in range(40, 100)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[0] == "Title" + "\nAgain" * 12
    assert got[1] == "Own\nEnd" and got[2] == "Copied\nEnd"
    assert all(got[i] == f"Author {i % 2}\nText {i}" for i in range(40, 100))


def test_names_and_open_heads_leave_articles():
    article = "<article class='post share'><h1>T</h1><div class='text has-sidebar'>A</div></article>"
    for page in (f"<div class='content has-sidebar'>{article}</div>",
                 f"<div id='search'><main class='comments-open'>{article}</main></div>",
                 f"<div class='sidebar'>menu</div><form><div style='overflow: hidden'>{article}</div></form>",
                 f"<html><head><title>x</title><script>'<p>'</script><body>{article}",
                 f"<head><meta charset=utf-8><title>x</title>{article}",
                 "<div class='sidebar'><h1>T</h1><p>A</div>"):
        assert main_text(page, set()) == "T\nA"
    assert main_text("<p>B<div class='sidebar'>menu</div><form>Name</form>", set()) == "B"


def test_furniture_inside_and_after_articles_goes():
    post = "<article><h1>T</h1><p>A</p>{}</article>{}"
    comments = "<div id='comments'><article class='comment-body'>Nice</article><article>Me too</article></div>"
    cards = "<div class='related'><article><h3>Other</h3>teaser</article></div>"
    for inside, after in (("", comments), ("", cards), (comments, cards),
                          ("<span class='advert'>Buy <span>now</span></span>", ""), ("<span hidden>x</span>", ""),
                          ("<b style='display: none'>x</b>", ""), ("<p class='ad-text'>Buy</p>", "")):
        assert main_text(post.format(inside, after), set()) == "T\nA"
        # Also where all of it is in an element named like furniture.
        assert main_text(f"<div class='share'>{post.format(inside, after)}</div>", set()) == "T\nA"


def test_names_of_content_leave_it():
    for part in ("<h2 id='related-work'>B</h2>", "<h2 id='how-to-search'>B</h2>", "<p class='comment'>B</p>",
                 "<div class='market-share'>B</div>", "<p>B<span hidden></p>", "<p><i class='comment'>B</i></p>"):
        assert main_text(f"<article><h1>T</h1>{part}<p>A</p></article>", set()) == "T\nB\nA"


def test_layout_decides_on_doubtful_names(spark):
    """Every page of one site has the same share-count box; on the other a few speak of market-share."""
    box = "<article><p>Text {0}</p><div class='share-count'><div>{0} likes</div></div></article>"
    free = "<article><p>Text {0}</p><div class='market-share'><div class='c{1}'>{0} %</div></div></article>"
    rows = [(i, "http://a.com/", box.format(i)) for i in range(20)] + [
        (i, "http://b.com/", free.format(i, "abcdefghij"[i % 10])) for i in range(20, 40)]
    got = extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.page_id: r.text for r in got} == {
        i: f"Text {i}" if i < 20 else f"Text {i}\n{i} %" for i in range(40)}
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_headings_with_ids_make_no_branches(spark):
    rows = [("h", f"<div><h2 id='how-to-{word}'>How to {word}</h2><p>Text</p></div>")
            for word in ("install", "build", "run", "test")]
    nodes = tree_nodes(spark.createDataFrame(rows, "host string, html string"))
    assert {r.branch for r in nodes.collect()} == {"/div"}


def test_url_verdicts(spark):
    rules = [("com", "/", "allow"), ("a.com", "/x/", "block")]
    urls = [None, "no scheme", "http://A.com/x/1?q", "http://sub.a.com/x/", "http://ba.com/x/",
            "https://www.bad.org/p/?utm_source=f#top", "http://good.org/p", "http://a.com"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("http://bad.org/p",), ("http://bad.org/p",), (None,)], "url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict)
           for r in judge_urls(pages, listed, rules).collect()}
    assert got == {
        0: ("", "", None, "allow"), 1: ("", "", None, "allow"),
        2: ("a.com", "/x/1", "a.com/x/", "block"), 3: ("sub.a.com", "/x/", "a.com/x/", "block"),
        4: ("ba.com", "/x/", "com/", "allow"), 5: ("www.bad.org", "/p/", None, "block"),
        6: ("good.org", "/p", None, "allow"), 7: ("a.com", "", None, "allow")}
    # A filter of one block lets nearly everything through to the exact join.
    again = judge_urls(pages, listed, rules, max_blocks=1)
    assert sorted(map(tuple, again.collect()), key=str) == \
        sorted(map(tuple, judge_urls(pages, listed, rules).collect()), key=str)
