"""Main text of web pages, with boilerplate found by runs of words that repeat across a host.

Markup settles most pages: text in an ``article`` or ``main`` element is kept, and
menus, footers, adverts, forms and the like are dropped. What is left open is
plain text of pages that mark no article. For it, the open text outside articles
of each page forms one stream of words, whose suffixes are matched across the
host by a hash of their first ``RUN`` words. Runs of words that occur on distinct pages are
boilerplate; the page keeps its unique runs, and a short block goes only as part
of a longer repeated run. Dropped menus and link lists are not searched, as they
repeat the headlines of other pages.

The suffixes are grouped by that hash and never sorted, so a host with a large share of all pages is spread over
tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqualedger.llm.markup import Tag, markup
from aqualedger.sources.shared import written

RUN = 8
OWN_SHARE = 0.1
"""A page with a smaller share of words of its own, or fewer than ``RUN`` of them, is a near copy."""
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
MAIN = {"article", "main"}
ENDED_BY_NEXT = set("li dt dd tr td th".split())
"""Elements that end where the next one of their kind starts; a paragraph ends at any block."""
HEAD_PARTS = set("base link meta title style script noscript template".split())
"""Elements that leave an unclosed ``head`` open; any other one starts the body."""
DROPPED = set("head nav header footer aside form script style noscript template button select textarea svg iframe object canvas dialog menu".split())
MARKS = re.compile(r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|sponsor\w*|promo\w*|cookie\w*|consent|notice|newsletter|subscribe|popup|modal|menu|nav\w*|"
                   r"breadcrumbs?|sidebar|widget|header|footer|comments?|replies|disqus|share|social|related|pagination)(?:$|[\s_-])", re.I)
"""Words in an element's class, id or role that mark it as something other than the article."""
LAYOUT = re.compile(r"(?:^|(?<=[\s_-]))(?:no|with|without|has)[_-]\S*", re.I)
"""Names such as ``with-sidebar`` say what stands beside the text, not what the element is."""
KEPT, FORM, MARKED, NEVER = range(4)
"""Whether text is dropped, by what can still hold the article: a form always can, a marked wrapper if there is no better one."""


def drop_level(tag: Tag) -> int:
    if tag.name in DROPPED:
        return FORM if tag.name == "form" else NEVER
    marked = tag.attributes and tag.name not in ("html", "body", *MAIN) and any(
        MARKS.search(LAYOUT.sub("", value)) for value in tag.values({"class", "id", "role"}))
    return MARKED if marked else KEPT


class Element(NamedTuple):
    tag: str
    dropped: int = KEPT
    inside: str = ""  # the innermost article or main element
    wrapped: bool = False  # that element stands in a marked wrapper
    inline_from: int = -1  # where the open inline elements that it belongs to start, if it is one


class PageParser:
    """Collects a page's text as blocks: ``main`` ones of the article, and ``(open, text)`` ones outside it."""

    def __init__(self):
        self.stack: list[Element] = []
        self.open: Counter[str] = Counter()  # elements in the stack, by name
        self.blocks: list[tuple[Element, str]] = []
        self.main: list[str] = []
        self.outside: list[tuple[bool, str]] = []
        self.marked = False
        self.block: list[str] = []

    def read(self, html: str) -> None:
        for part in markup(html):
            if isinstance(part, str):
                self.add_text(part)
            elif part.ends:
                self.end(part.name)
            else:
                self.start(part)
        self.flush()
        self.settle()

    def start(self, element: Tag) -> None:
        tag = element.name
        self.end_head(tag)
        if tag == "br":
            self.block.append(" ")
        elif tag not in INLINE:
            self.flush()
        if tag in VOID or element.empty:
            return
        if tag not in INLINE:
            self.end_open(tag)
        parent = self.stack[-1] if self.stack else Element("")
        dropped, inside, wrapped = max(parent.dropped, drop_level(element)), parent.inside, parent.wrapped
        if tag in MAIN:
            # Articles in a dropped part of an article are comments or teasers.
            if dropped in (FORM, MARKED) and (tag == "main" or inside != "article"):
                dropped, wrapped = KEPT, wrapped or dropped == MARKED
            inside = tag if inside != "article" else inside
            self.marked |= dropped == KEPT and not wrapped
        if bool(dropped) != bool(parent.dropped):
            self.flush()
        inline_from = (parent.inline_from if parent.inline_from >= 0 else len(self.stack)) if tag in INLINE else -1
        self.stack.append(Element(tag, dropped, inside, wrapped, inline_from))
        self.open[tag] += 1

    def close(self, place: int) -> None:
        """End the elements from ``place`` in the stack on."""
        self.open.subtract(element.tag for element in self.stack[place:])
        del self.stack[place:]

    def end_head(self, tag: str = "") -> None:
        """End a ``head`` that was left open where ``tag``, or text, belongs to the body."""
        if self.stack and self.stack[-1].tag == "head" and tag not in HEAD_PARTS:
            self.flush()
            self.close(len(self.stack) - 1)

    def end(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        if not self.open[tag]:
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                if bool(self.stack[-1].dropped) != (i > 0 and bool(self.stack[i - 1].dropped)):
                    self.flush()
                self.close(i)
                break

    def end_open(self, tag: str) -> None:
        """End the paragraphs and items that a block ``tag`` ends by starting."""
        i = len(self.stack) - 1
        while i >= 0:
            if self.stack[i].inline_from >= 0:
                i = self.stack[i].inline_from - 1
            elif (name := self.stack[i].tag) == "p" or name == tag and tag in ENDED_BY_NEXT:
                self.close(i)
                i -= 1
            else:
                break

    def add_text(self, data: str) -> None:
        if not data.isspace():
            self.end_head()
        self.block.append(data)

    def flush(self) -> None:
        if self.block:
            text = " ".join("".join(self.block).split())
            self.block = []
            element = self.stack[-1] if self.stack else Element("")
            if text and element.tag not in ("script", "style"):
                self.blocks.append((element, text))

    def settle(self) -> None:
        """Tell the article from the rest.

        An article in a marked wrapper counts if no other ``article`` has text and it
        is longer than the text outside wrappers. Otherwise it is a comment or teaser,
        or, on a page that marks no other article, as open as the text around it.
        """
        kept = [(element, len(text)) for element, text in self.blocks if not element.dropped]
        wrapped = sum(size for element, size in kept if element.wrapped)
        others = sum(size for element, size in kept if not element.wrapped and (element.inside or not self.marked))
        counts = wrapped > others and not any(element.inside == "article" and not element.wrapped for element, _ in kept)
        for element, text in self.blocks:
            if element.inside and not element.dropped and (counts or not element.wrapped):
                self.main.append(text)
            else:
                self.outside.append((not element.dropped and not (self.marked and element.wrapped), text))
        self.marked |= counts


def parsed(html: str | None) -> PageParser:
    parser = PageParser()
    parser.read(html or "")
    return parser


def suffixes(host: str, blocks: list[tuple[bool, str]]) -> Iterator[tuple[int, int]]:
    """Hash of each suffix's host and first ``RUN`` words, with its position among the words that markup leaves open.

    The open blocks form one ring of words: what ends a page and what starts it
    belong to the same frame around the text. Fewer than ``RUN`` words have no suffix.
    """
    words = [word for is_open, text in blocks if is_open for word in text.split(" ")]
    if len(words) >= RUN:
        ring = words + words[:RUN - 1]
        for i in range(len(words)):
            yield xxhash.xxh64_intdigest(f"{host}\n{' '.join(ring[i:i + RUN])}") - (1 << 63), i


def unique_words(sizes: list[int], repeated: set[int]) -> list[list[int]]:
    """Positions that are left of each open block, given the ``sizes`` of the blocks in words, without the runs that start at ``repeated`` positions.

    Of a block, only ``RUN`` repeated words in a row or all words go, so that the first
    words of a text aren't lost because several texts behind the same notice start alike.
    """
    total, start, kept = sum(sizes), 0, []
    covered = {(i + j) % total for i in repeated for j in range(RUN)}
    for size in sizes:
        rest = []
        for is_covered, run in groupby(range(start, start + size), covered.__contains__):
            run = list(run)
            if not is_covered or len(run) < min(RUN, size):
                rest += run
        kept.append(rest)
        start += size
    return kept


def unique_runs(blocks: list[tuple[bool, str]], repeated: set[int]) -> list[str]:
    """The blocks that markup leaves open, without the runs of words that start at ``repeated`` positions."""
    texts = [text.split(" ") for is_open, text in blocks if is_open]
    words = [word for text in texts for word in text]
    return [" ".join(words[i] for i in rest) for rest in unique_words([len(text) for text in texts], repeated) if rest]


def near_copies(suffixes: DataFrame) -> DataFrame:
    """``page`` of every page that is made up of runs that pages before it (in the order of ``page``) hold too."""
    places = suffixes.filter("at is not null")
    first = places.groupBy("key").agg(F.min("page").alias("low"), F.max("page").alias("high")).filter("low < high")
    taken = places.join(written(first.select("key", "low"), "first-pages"), "key").filter("page > low").groupBy("page").agg(
        F.collect_set("at").alias("taken"))
    sizes = suffixes.filter("sizes is not null").groupBy("page").agg(F.min("sizes").alias("sizes"))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [(sum(map(len, unique_words(sizes, set(taken)))), sum(sizes))
                   for sizes, taken in zip(batch.column("sizes").to_pylist(), batch.column("taken").to_pylist())]
            yield batch.select(["page"]).filter(pa.array([left < max(RUN, OWN_SHARE * total) for left, total in own], pa.bool_()))

    return sizes.join(taken, "page").mapInArrow(select, "page bigint")


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row of ``pages``; other columns are ignored.

    Blocks are joined in page order by one space, and white space inside a block
    becomes one space. A null or empty page has an empty text. Pages with the same
    or nearly the same text outside dropped elements count as one when repeated
    runs are sought, so copies don't erase each other; repeated rows stay repeated.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce("html", F.lit("")).alias("html"))
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[^:/?#]+://(?:[^/?#@]*@)?([^/:?#]*)", 1), F.lit("")))
    rows = rows.withColumn("host", host).withColumn("content", F.xxhash64("host", "html"))

    def list_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for host, html, content in zip(*batch.columns):
                page, host = parsed(html.as_py()), host.as_py()
                texts = [text for is_open, text in page.outside if is_open]
                same = xxhash.xxh64_intdigest("\n".join([host, *page.main, "", *texts])) - (1 << 63)
                sizes = [text.count(" ") + 1 for text in texts]
                found += [(key, same, content.as_py(), None if page.marked else at, None if page.marked or at else sizes)
                          for key, at in suffixes(host, page.outside)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*found) if found else [[]] * 5, [pa.int64()] * 4 + [pa.list_(pa.int32())])],
                ["key", "page", "content", "at", "sizes"])

    ordered = written(rows.select("host", "html", "content").mapInArrow(
        list_suffixes, "key bigint, page bigint, content bigint, at bigint, sizes array<int>"), "page-suffixes")
    copies = written(near_copies(ordered), "near-copies").withColumn("copy", F.lit(True))
    counted = F.when(F.col("copy").isNull(), F.col("page"))
    # A near copy is no page of its own, but differs from every page that marks its article.
    shared = ordered.join(copies, "page", "left").groupBy("key").agg(
        F.min(counted).alias("low"), F.max(counted).alias("high"), F.count("at").alias("places"), F.count("*").alias("all")).filter(
        "low < high or 0 < places and places < all")
    # Pages that mark their article only tell what repeats; the others also need to know where.
    covered = ordered.filter("at is not null").join(written(shared.select("key"), "repeated-runs"), "key").groupBy("content").agg(
        F.collect_set("at").alias("repeated"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, repeated in zip(batch.column("html"), batch.column("repeated")):
                page = parsed(html.as_py())
                texts.append(" ".join(page.main if page.marked else unique_runs(page.outside, set(repeated.as_py() or ()))))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return rows.join(written(covered, "covered-words"), "content", "left").select("page_id", "url", "html", "repeated").mapInArrow(
        extract, "page_id bigint, url string, text string")
