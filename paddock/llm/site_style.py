"""Main text of web pages, by a style tree of their site and the roles of elements.

The pages of a host share templates. Merging their element trees gives every branch an
importance: the entropy, over the pages that show it, of its text and of its layout.
Text that hardly varies goes. So do elements named like menus, adverts or comments; where
the name leaves doubt, such as market-share, they go only if their layout is part of the
template.
"""

from __future__ import annotations

import html as entities
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.config import materialize
from paddock.llm.small import broadcast_if_few
from paddock.llm.url_filter import url_part

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea)\b.*?(?:</\1\s*>|\Z)"
    r"|<title\b.*?(?:</title\s*>|(?=</head\b|<body\b)|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|</?[a-z!?][^>]*>", re.S | re.I)
_ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_LETTERS = re.compile("[a-z]+")
_UNSEEN = re.compile(r"display\s*:\s*none", re.I)

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption"
    " figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table"
    " tbody td tfoot th thead tr ul".split())
#: Single pieces of text. They belong to the branch of the element around them.
PIECES = frozenset(
    "blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary tbody td tfoot th thead tr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that never hold main text.
FURNITURE = frozenset("nav footer aside button select dialog menu".split())
#: Words in a class, id or role that say the same.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies disclaimer disqus footer masthead menu"
    " modal nav navbar navigation newsletter notice notices notification pagination popup promo"
    " promoted related replies search share sharing sidebar signup social sponsor sponsored"
    " subscribe toolbar widget".split())
#: Words that go with them in names of elements that hold nothing else.
PLAIN_NAMES = frozenset(
    "area bar block body bottom box btn button buttons card cards container content footer form"
    " header icons inner item items left link links list main outer overlay panel post posts right"
    " row section site slot text title top unit wrap wrapper".split())
ADVERT_NAMES = frozenset("ad ads advert advertisement adverts promo promoted sponsor sponsored".split())
#: First or last words of names that tell a state of the page, as has-sidebar or comments-open.
STATES = frozenset("has no with without open closed enabled disabled".split())
MAIN = frozenset(("article", "main"))


class _Style(NamedTuple):
    name: str  # of the element in the style tree
    hidden: bool
    furniture: bool  # by its names
    doubtful: bool  # only part of a name says so
    advert: bool


def _style(tag: str, attributes: str) -> _Style:
    style, hidden, furniture, doubtful, advert = [tag], False, False, False, False
    for key, *values in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values)
        hidden |= key == "hidden" or key == "style" and bool(_UNSEEN.search(value))
        if key in ("class", "id", "role"):
            for name in value.lower().split():
                words = _LETTERS.findall(name)
                style += words
                if FURNITURE_NAMES.isdisjoint(words) or not STATES.isdisjoint((words[0], words[-1])):
                    continue
                sure = (FURNITURE_NAMES | PLAIN_NAMES).issuperset(words)
                furniture |= sure
                doubtful |= not sure
                advert |= sure and not ADVERT_NAMES.isdisjoint(words)
    return _Style(".".join(style), hidden, furniture, doubtful and not furniture, advert)


class _Element(NamedTuple):
    tag: str = ""
    branch: str = ""
    furniture: bool = False
    marks: frozenset[int] = frozenset()  # elements around, and itself, that their names mark
    main: frozenset[int] | None = None  # marks on the article or main element around
    article: bool = False


class Block(NamedTuple):
    """A piece of text, and the ``/``-joined styles of the elements around it, without ``PIECES``."""

    branch: str
    text: str
    main: frozenset[int] | None  # marks on the article or main element around it
    marks: frozenset[int]


@dataclass
class Page:
    """Blocks in page order; white space is collapsed, character references are decoded."""

    blocks: list[Block] = field(default_factory=list)
    #: Elements named like furniture: the branch of doubtful ones, else None.
    marked: dict[int, str | None] = field(default_factory=dict)
    has_main: bool = False

    def own(self, template: set[int]) -> list[Block]:
        """Blocks outside furniture. Doubtful elements count if ``template`` has their branch.

        The least marked articles are the page's own, so that marks on what holds them
        do not count, while comments and teasers that are articles too go. A page without
        articles that would have no text left keeps all.
        """
        sure = {n for n, branch in self.marked.items() if branch is None or branch_hash(branch) in template}
        articles = {b.main & sure for b in self.blocks if b.main is not None}
        least = min(map(len, articles), default=0)
        allowed = frozenset().union(*[marks for marks in articles if len(marks) == least])
        kept = [b for b in self.blocks if b.marks & sure <= allowed]
        return kept if kept or self.has_main else self.blocks


def branch_hash(branch: str) -> int:
    return xxhash.xxh3_64_intdigest("name:" + branch) >> 1


def parse(html: str) -> Page:
    """Blocks of a page outside elements that never hold main text, and what marks them."""
    page = Page()
    open_elements = [_Element()]
    pieces: list[str] = []
    muted: list[str] = []  # open inline elements of a kind, from a hidden one or an advert on
    at = 0

    def block() -> None:
        inside = open_elements[-1]
        muted.clear()
        if pieces and not inside.furniture:
            text = " ".join(entities.unescape("".join(pieces)).split())
            if text:
                page.blocks.append(Block(inside.branch, text, inside.main, inside.marks))
        pieces.clear()

    def close(tag: str) -> None:
        for i in range(len(open_elements) - 1, 0, -1):
            if open_elements[i].tag == tag:
                del open_elements[i:]
                return

    for number, found in enumerate(_MARKUP.finditer(html)):
        if found.start() > at and not muted:
            pieces.append(html[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if tag == "br":
            pieces.append(" ")
        if tag not in BLOCKS and tag not in FURNITURE:
            if muted and tag == muted[0]:
                muted.pop() if found[2] else muted.append(tag)
            elif not muted and tag and not found[2] and found[4] and tag not in VOID:
                style = _style(tag, found[4])
                if style.hidden or style.advert:
                    muted.append(tag)
            continue
        block()
        if found[2]:
            close(tag)
            continue
        if open_elements[-1].tag == "p":
            open_elements.pop()  # a paragraph ends where the next block begins
        if tag in ("li", "dd", "dt", "tr", "td", "th") and open_elements[-1].tag == tag:
            open_elements.pop()
        if tag in VOID:
            continue
        _, branch, furniture, marks, main, article = open_elements[-1]
        style = _style(tag, found[4])
        if tag not in PIECES:
            branch = f"{branch}/{style.name}"
            if tag == "form" or tag == "header" and main is None or style.furniture and tag not in ("html", "body"):
                page.marked[number] = None
            elif style.doubtful and tag not in ("html", "body"):
                page.marked[number] = branch
            if number in page.marked:
                marks |= {number}
        elif style.advert:
            page.marked[number] = None
            marks |= {number}
        if tag in MAIN and not article:
            page.has_main, main = True, marks
        open_elements.append(_Element(tag, branch, furniture or style.hidden or tag in FURNITURE, marks,
                                      main, article or tag == "article"))
    pieces.append("" if muted else html[at:])
    block()
    return page


def branch_texts(blocks: list[Block]) -> dict[str, int]:
    """By branch, a hash of its name and of all text in it; the empty branch is the page."""
    values: dict[str, int] = {}
    for branch, text, *_ in blocks:
        piece = xxhash.xxh3_64_intdigest(text)
        for end in [i for i, c in enumerate(branch) if c == "/"] + [len(branch)]:
            above = branch[:end]
            if above not in values:
                values[above] = xxhash.xxh3_64_intdigest(above)
            values[above] = (values[above] * 0x9E3779B97F4A7C15 + piece) % (1 << 63)
    return values


def main_text(html: str, template: set[int]) -> str:
    """Blocks of articles if there are any, else all that the ``template`` of the site lacks, a line each."""
    blocks = parse(html).own(template)
    kept = [b.text for b in blocks if b.main is not None]
    if not kept and template:
        same = [branch for branch, value in branch_texts(blocks).items() if value in template]
        kept = [b.text for b in blocks if not any(b.branch == n or b.branch.startswith(n + "/") for n in same)]
    return "\n".join(kept or [b.text for b in blocks])


def page_nodes(html: str) -> list[tuple[str, int, int, int]]:
    """What a page adds to the style tree: branch, value, the hash that names it, and the page's.

    Outside articles the value is the branch's text, which also names it. For elements
    whose name leaves doubt it is their layout, and the branch is named.
    """
    page = parse(html)
    blocks = page.own(set())
    values = branch_texts(blocks)
    whole = values.get("", 0)
    rows = [(b, values[b], values[b], whole) for b in branch_texts([b for b in blocks if b.main is None]) if b]
    layout = defaultdict(set)
    for block in blocks:
        for branch in {page.marked[n] for n in block.marks} - {None}:
            layout[branch].add(block.branch[len(branch):])
    return rows + [(f"name:{b}", xxhash.xxh3_64_intdigest("|".join(sorted(inside))) >> 1, branch_hash(b), whole)
                   for b, inside in layout.items()]


def tree_nodes(pages: DataFrame) -> DataFrame:
    """``page_nodes`` of all pages: ``host``, ``branch``, ``value``, ``mark`` and ``page``."""

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(host, *node) for host, html in zip(batch.column("host").to_pylist(), batch.column("html"))
                    for node in page_nodes(html.as_py() or "")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(
                    zip(*rows) if rows else [[]] * 5,
                    [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()])],
                names=["host", "branch", "value", "mark", "page"])

    return pages.select("host", "html").mapInArrow(
        nodes, "host string, branch string, value long, mark long, page long")


def site_templates(pages: DataFrame, bits: float, min_pages: int) -> DataFrame:
    """By ``host``, the marks of the branches whose importance is below ``bits``.

    Importance is the collision entropy of a branch's values: below one bit, two pages
    agree more often than not, however many pages there are. Pages of equal text count
    once, and at least ``min_pages`` must have the commonest value.
    """
    counts = tree_nodes(pages).distinct().groupBy("host", "branch", "value", "mark").count()
    agree = F.sum(F.col("count").cast("double") ** 2) / F.sum("count") ** 2
    return (counts.groupBy("host", "branch")
            .agg(F.max_by("mark", "count").alias("mark"), F.max("count").alias("most"),
                 (-F.log2(agree)).alias("importance"))
            .where((F.col("most") >= min_pages) & (F.col("importance") < bits))
            .groupBy("host").agg(F.collect_list("mark").alias("template")))


def extract_main_text(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html",
                      *, bits: float = 1.0, min_pages: int = 10) -> DataFrame:
    """Main text of every page: ``id``, ``url``, ``text`` and ``n_chars`` (code points).

    Blocks stand in page order, one a line. A page with an article or main element
    gives only what is in it, however often the site repeats it, without elements that
    are furniture by name, or by doubtful name and a layout of less than ``bits`` of
    entropy. Other pages also lose the text that such a branch has in common on at least
    ``min_pages`` different pages of the host; if nothing else is left, it stays. Null,
    empty and textless pages give an empty text. Repeated rows stay; an empty table
    gives an empty result.
    """
    rows = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), F.col(html).alias("html"),
                        url_part(F.col(url), 1).alias("host"))
    templates = broadcast_if_few(materialize(site_templates(rows, bits, min_pages)), 20_000)

    @F.arrow_udf("string")
    def extract(html: pa.Array, template: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "", set(own.as_py() or ()))
                         for page, own in zip(html, template)], pa.string())

    return (rows.join(templates, "host", "left")
            .select(F.col("id").alias(id), F.col("url").alias(url),
                    extract.asNondeterministic()("html", "template").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
