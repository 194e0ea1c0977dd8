"""Main text of web pages, with what a site repeats on its pages removed.

A page is parsed into elements. Each block element gets a hash of its subtree; Spark counts the hashes for each
host, and subtrees found on a large share of the host's pages are part of the site's template and go, inside a
marked article too. What remains is cleared of elements that are no article text by their tag or class.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.spans import slices
from caseflow.llm.tables import written

TEMPLATE_PAGES = 5
"""Pages of a host on which a subtree must be found to count as template. Pages with equal texts are one page here."""

TEMPLATE_SHARE = 0.3
"""Share of the host's pages on which it must be found as well, so that more pages of a site do not make more template."""

PART_CHARS = 40
"""Shorter list items and table cells go only with their whole list or table: many pages say "salt" or "yes" in one."""

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>", re.S)
CLASSES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
RAW = frozenset("script style textarea title noscript iframe template".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
PARTS = frozenset("li dt dd tr td th".split())
OTHER_TAGS = frozenset("head nav footer aside form button select dialog svg object menu".split())
OTHER_CLASSES = frozenset("""
ad ads advert adverts advertisement advertisements sponsor sponsored promo promotion banner cookie cookies consent notice notices sidebar
menu nav navbar navigation breadcrumb breadcrumbs comment comments replies disqus related share sharing social newsletter subscribe popup modal
footer masthead
""".split())
"""Words in a class, id or role that mark an element as no part of the article."""

HEADERS = frozenset({"header", "banner", "topbar"})
"""Tags and words in a class, id or role of headers. Inside a marked article they hold its title, elsewhere the site's name."""

CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDERS = frozenset("ul ol dl table select article section div body html".split())
"""Elements inside which a start tag closes no element further out."""


class Page(NamedTuple):
    """Elements in page order, each with its parent's number, and pieces of text with element and block."""

    tags: list[str]
    parents: list[int]
    other: list[bool]
    headers: list[bool]
    hashes: list[int]
    sizes: list[int]
    pieces: list[tuple[int, int, str]]


def parse(source: str) -> Page:
    """Parses any text as HTML: unclosed elements end with their parents, and stray end tags are ignored."""
    page = Page(["html"], [-1], [False], [False], [0], [0], [])
    stack, inner, block, at = [0], [[]], 0, 0
    places: dict[str, list[int]] = {}  # of the open elements with a tag, in the stack
    holders: list[int] = []

    def close(upto: int) -> None:
        while len(stack) > upto:
            node, parts = stack.pop(), inner.pop()
            if stack:
                places[page.tags[node]].pop()
                if page.tags[node] in HOLDERS:
                    holders.pop()
            page.hashes[node] = xxhash.xxh64_intdigest("\0".join([page.tags[node], *parts])) >> 1
            if inner:
                inner[-1].append(str(page.hashes[node]))
                page.sizes[stack[-1]] += page.sizes[node]

    def add(text: str) -> None:
        if text:
            text = html.unescape(text) if "&" in text else text
            page.pieces.append((stack[-1], block, text))
            if plain := " ".join(text.split()):
                inner[-1].append(plain)
                page.sizes[stack[-1]] += len(plain)

    while found := TAG.search(source, at):
        add(source[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        ends, tag = bool(found[1]), found[2].lower()
        if tag == "br":
            page.pieces.append((stack[-1], block, " "))
            continue
        block += tag not in INLINE
        if ends:
            if places.get(tag):
                close(places[tag][-1])
            continue
        implied = CLOSES.get(tag) or (() if tag in INLINE else ("p",))
        last = max((places[t][-1] for t in implied if places.get(t)), default=0)
        if last > (holders[-1] if holders else 0):
            close(last)
        words = {w for c in CLASSES.findall(found[3]) for w in re.split(r"[^a-z]+", c.lower())} if "=" in found[3] else set()
        page.tags.append(tag)
        page.parents.append(stack[-1])
        page.other.append(tag in OTHER_TAGS or tag in RAW or tag not in ("html", "body", "article", "main") and not words.isdisjoint(OTHER_CLASSES))
        page.headers.append(tag == "header" or not words.isdisjoint(HEADERS))
        page.hashes.append(0)
        page.sizes.append(0)
        if tag in VOID or found[3].endswith("/") and tag in ("svg", "path"):
            continue
        places.setdefault(tag, []).append(len(stack))
        if tag in HOLDERS:
            holders.append(len(stack))
        stack.append(len(page.tags) - 1)
        inner.append([])
        if tag in RAW:
            ending = re.compile(rf"</{tag}\b", re.I).search(source, at)
            at = ending.start() if ending else len(source)
    add(source[at:])
    close(0)
    return page


def roots(page: Page) -> set[int]:
    """The elements that hold the article: marked ones outside of other matter, or the whole page."""
    outside = []
    for tag, parent, other in zip(page.tags, page.parents, page.other, strict=True):
        outside.append(other or parent >= 0 and outside[parent])
    for kind in ("article", "main"):
        if marked := {i for i, tag in enumerate(page.tags) if tag == kind and not outside[i]}:
            return marked
    return {0}


def template_candidates(page: Page) -> dict[int, int]:
    """Block elements, with the hash of their subtree, that may belong to a template: with text, and not around the article.

    Hashes inside a marked article are inverted, so negative: what a site repeats around its articles may be one
    article's own text.
    """
    content = roots(page)
    holds, inside, found = set(content), [], {}
    for i in content:
        while (i := page.parents[i]) >= 0:
            holds.add(i)
    for i, (tag, parent, size) in enumerate(zip(page.tags, page.parents, page.sizes, strict=True)):
        inside.append(i in content and content != {0} or parent >= 0 and inside[parent])
        if size and i not in holds and tag not in INLINE and tag not in RAW and (size >= PART_CHARS or tag not in PARTS):
            found[i] = ~page.hashes[i] if inside[i] else page.hashes[i]
    return found


def main_text(page: Page, template: frozenset[int]) -> str:
    """The article's blocks, white space folded, with an empty line between them."""
    content, kept = roots(page), []
    repeated = {i for i, h in template_candidates(page).items() if h in template} if template else ()
    for i, parent in enumerate(page.parents):
        gone = page.other[i] or i in repeated or page.headers[i] and content == {0}
        kept.append(not gone and (i in content or parent >= 0 and kept[parent]))
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.pieces:
        if kept[node]:
            blocks.setdefault(block, []).append(text)
    return "\n\n".join(t for b in blocks.values() if (t := " ".join("".join(b).split())))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page.

    Needs page_id, url and html; other columns are ignored. Null or empty html gives an empty text. Pages without
    a url are taken as pages of one host. Repeated rows get equal texts. Pages with equal texts count once for the
    template, so an article stays however often a site shows it.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@]*@)?([^/:?#]*)", 1)), F.lit(""))
    given = pages.select(F.col("page_id").cast("long"), "url", "html", host.alias("host"))

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html", 4 << 20):
            rows, found, texts = [], [], []
            for row, source in enumerate(batch.column("html").to_pylist()):
                page = parse(source or "")
                own = {None, *template_candidates(page).values()}  # None counts the page itself
                text = xxhash.xxh64_intdigest(main_text(page, frozenset())) >> 1
                rows += [row] * len(own)
                found += own
                texts += [text if roots(page) == {0} else ~text] * len(own)
            yield pa.RecordBatch.from_arrays([batch.column("host").take(pa.array(rows, pa.int64())), pa.array(found, pa.int64()), pa.array(texts, pa.int64())], names=["host", "subtree", "page"])

    def often(pages: str, total: Column) -> Column:
        return (F.col(pages) >= TEMPLATE_PAGES) & (F.col(pages) >= TEMPLATE_SHARE * total)

    each = given.select("host", "html").mapInArrow(subtrees, "host string, subtree long, page long").distinct()
    counted = each.groupBy("host", "subtree").agg(F.count("page").alias("pages"), F.count_if(F.col("page") >= 0).alias("unmarked"))
    counted = written(counted.where(F.col("subtree").isNull() | (F.col("pages") >= TEMPLATE_PAGES)), "subtrees")
    totals = counted.where("subtree is null").select("host", F.col("pages").alias("all_pages"), F.col("unmarked").alias("all_unmarked"))
    around = often("pages", F.col("all_pages")) | often("unmarked", F.col("all_unmarked"))
    within = often("pages", F.col("all_pages") - F.col("all_unmarked"))
    recurring = counted.where("subtree is not null").join(totals, "host").where(F.when(F.col("subtree") < 0, within).otherwise(around))
    templates = written(recurring.groupBy("host").agg(F.collect_list("subtree").alias("template")), "templates")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, frozenset[int]] = {}
        for batch in slices(batches, "html"):
            made = []
            for i, (site, source) in enumerate(zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True)):
                if site not in known:
                    known[site] = frozenset(batch.column("template")[i].as_py() or ())
                made.append(main_text(parse(source or ""), known[site]))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(made, pa.string()), pa.array(map(len, made), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return given.join(templates, "host", "left").mapInArrow(texts, "page_id long, url string, text string, n_chars long")
