"""The main text of web pages, with templates deduced from pages of one host.

Pages of a site are filled in from templates. The tokens of a template, tags
at their place and fixed texts, show by their occurrence vectors: how often a
token stands on each page of the host. Tokens with one vector form an
equivalence class. Classes that hold a tag and cover most pages of their host
nest into its template: a token belongs there if it has the same place in the
order of its class on all pages, and if the class always lies in one gap
between the tokens of the class around it. Texts in the template are fixed
parts, not content.
The gaps are slots. Slots that hold links on most pages, and those whose
tags or names say that they are menus, adverts, comments and the like, are
left out; the others are the page's text. Names can mislead: an element that
holds the article and most of the page's words is kept whatever it is called.
Pages of a host with the same article count once, since what copies have in
common is no template.

A vector is represented by the combined hash of its entries, so that a host
with any share of all pages is counted by partial sums. Only templates are
looked up by host; pages are read where they are.
"""

from __future__ import annotations

import html as html_entities
import os
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.keyfilter import key_filter, split_rows
from ledgerline.llm.texts import in_small_batches
from ledgerline.session import new_output_dir

#: A template is deduced from so many pages at least, and covers this share of its host's.
LEAST_PAGES = 10
LEAST_SHARE = 0.5

#: Articles are all of a page's text if they hold this share of its words; in other pages they are teasers.
ARTICLE_SHARE = 0.25

#: A slot is a menu if more than this share of its words are links.
LINK_SHARE = 0.8

#: Elements without text of the page.
SILENT = ("script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "select", "button",
          "object", "canvas")

#: Elements whose end is implied by the next of their kind.
IMPLIED_END = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

#: Elements that do not start a line of their own.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br", "input", "meta", "link"}
VOID = {"hr", "area", "base", "col", "embed", "param", "source", "track"}

MAIN = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
ASIDE = {"nav", "footer", "aside", "dialog", "menu"}

#: Names in class, id or role that mark what readers wrote.
READER_NAMES = {"comment", "comments", "respond"}

#: Names in class, id or role that mark what else is not the page's text.
ASIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs",
               "cookie", "cookies", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
               "notices", "pagination", "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor",
               "sponsored", "subscribe", "topbar"}

#: What such a name can be joined with, as in site-footer or ad-slot.
NAME_PARTS = {"area", "bar", "block", "bottom", "box", "button", "buttons", "consent", "container", "form", "global",
              "icons", "inner", "item", "items", "left", "links", "list", "main", "media", "posts", "primary", "right",
              "secondary", "section", "signup", "site", "slot", "thread", "top", "unit", "widget", "wrap", "wrapper"}

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    r"|<(?P<silent>" + "|".join(SILENT) + r")\b(?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*+(?:>.*?(?:</(?P=silent)\b[^>]*(?:>|\Z)|\Z)|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    path: str
    parent: Element | None = None
    main: bool = False
    aside: bool = False
    #: Left out unless it is the frame around the page's text.
    doubtful: bool = False
    #: Words outside links, and headings and articles, in this element.
    words: int = 0
    marks: int = 0


@dataclass(eq=False, slots=True)
class Block:
    """A run of text in one place of the page."""

    element: Element
    parts: list[str] = field(default_factory=list)
    link_words: int = 0
    words: int = 0
    text: str = ""

    @property
    def path(self) -> str:
        return self.element.path

    @property
    def main(self) -> bool:
        return self.element.main

    @property
    def aside(self) -> bool:
        return self.element.aside


def _is_named(word: str, names: set[str]) -> bool:
    """Whether ``word`` is one of ``names``, alone or joined with words for parts of a page."""
    parts = [part for part in re.split("[-_]+", word) if part and not part.isdigit()]
    return any(part in names for part in parts) and all(
        part in names or part in ASIDE_NAMES or part in NAME_PARTS for part in parts)


def _opened(parent: Element, tag: str, attributes: str) -> Element:
    words = [(kind.lower(), word) for kind, value in _NAMES.findall(attributes)
             for word in value.strip("\"'").lower().split()]
    step = ".".join([tag, *sorted(word for kind, word in words if kind == "class")])
    main = parent.main or tag in MAIN
    if tag in MAIN or tag in HEADINGS or tag in ("html", "body"):
        words = []
    readers = any(_is_named(word, READER_NAMES) for _, word in words)
    # Within an article, ids are mostly made from its headings.
    named = any(_is_named(word, ASIDE_NAMES) for kind, word in words if not (main and kind == "id"))
    return Element(tag, f"{parent.path}/{step}", parent, main,
                   parent.aside or readers or tag in ASIDE or tag == "header" and not main,
                   named or tag == "form", marks=int(tag in MAIN or tag == "h1"))


def _settle(elements: list[Element]) -> None:
    """Decide which doubtful elements are left out; ``elements`` are in page order, the page itself first."""
    for element in reversed(elements[1:]):
        if not element.aside:
            element.parent.words += element.words
            element.parent.marks += element.marks
    page = elements[0]
    for element in elements[1:]:
        frame = 2 * element.words > page.words and element.marks == page.marks
        element.aside = element.aside or element.parent.aside or element.doubtful and not frame


def parse(page: str) -> list[Element | Block]:
    """The elements where they start, and the blocks of text, in page order."""
    elements = [Element("", "")]
    open_ = elements[:]
    block, linked, at = Block(elements[0]), False, 0
    items: list[Element | Block] = [block]

    def add(text: str) -> None:
        if text:
            text = html_entities.unescape(text) if "&" in text else text
            block.parts.append(text)
            if linked:
                block.link_words += len(text.split())

    for found in _TAG.finditer(page):
        add(page[at:found.start()])
        at = found.end()
        if not (name := found["name"]):
            continue
        tag, ends = name.lower(), bool(found["end"])
        if tag in INLINE:
            linked = not ends if tag == "a" else linked
            if tag == "br":
                block.parts.append(" ")
            continue
        if ends:
            if any(element.tag == tag for element in open_):
                while open_.pop().tag != tag:
                    pass
        elif tag not in VOID:
            if open_[-1].tag == "p" or open_[-1].tag == tag and tag in IMPLIED_END:
                open_.pop()
            open_.append(_opened(open_[-1], tag, found["attributes"]))
            elements.append(open_[-1])
            items.append(open_[-1])
        block = Block(open_[-1])
        items.append(block)
        linked = False
    add(page[at:])
    filled: list[Element | Block] = []
    for item in items:
        if isinstance(item, Element):
            filled.append(item)
        elif words := "".join(item.parts).split():
            item.text, item.words = " ".join(words), len(words)
            item.element.words += max(0, item.words - item.link_words)
            filled.append(item)
    _settle(elements)
    return filled


def _number(*parts: str) -> int:
    """A signed 64-bit number for a token."""
    value = xxhash.xxh64_intdigest("\0".join(parts))
    return value - (1 << 64) if value >> 63 else value


#: Tokens before and after all others of a page.
START, END = _number("start"), _number("end")


def token(item: Element | Block) -> int:
    if isinstance(item, Element):
        return _number("tag", item.path)
    return _number("text", item.path, item.text)


def page_tokens(page: str) -> tuple[list[int], dict[int, Block]]:
    """A page's tokens in order, and its blocks by their places there.

    Blocks that their tags or names leave out have no token.
    """
    items = [item for item in parse(page) if isinstance(item, Element) or not item.aside]
    return ([START, *map(token, items), END],
            {place: item for place, item in enumerate(items, 1) if isinstance(item, Block)})


@dataclass(slots=True)
class Nesting:
    """How the classes of a host lie in one page."""

    #: For each token of a class its place in the class's order, and the slot around the class; none if there are several.
    members: dict[int, tuple[int | None, int | None]]
    #: The slot around each token.
    slots: list[int]


def nest(tokens: list[int], classes: dict[int, int]) -> Nesting:
    """Nest the classes in a page; ``classes`` has the class of each token that has one.

    The tokens of a class may come several times, always in the same order.
    Each time lies between two tokens of the class around it. Of two that
    overlap otherwise, the one that starts later is not nested.
    """
    places: dict[int, list[int]] = {}
    for place, value in enumerate(tokens):
        if value in classes:
            places.setdefault(classes[value], []).append(place)
    orders: dict[int, list[int]] = {}
    starts: dict[int, tuple[int, list[int]]] = {}
    for number, taken in places.items():
        found = [tokens[place] for place in taken]
        size = len(set(found))
        if found == found[:size] * (len(found) // size):
            orders[number] = found[:size]
            starts |= {taken[n]: (number, taken[n:n + size]) for n in range(0, len(taken), size)}
    around: dict[int, set[int | None]] = {number: set() for number in orders}
    slots, open_ = [], [(0, [-1, len(tokens)])]
    for place in range(len(tokens)):
        while open_[-1][1][-1] < place:
            open_.pop()
        outer, taken = open_[-1]
        gap = bisect(taken, place)
        slots.append(_number("slot", str(outer), str(gap)))
        if place in starts:
            number, own = starts[place]
            nested = own[-1] < taken[gap]
            around[number].add(slots[-1] if nested else None)
            if nested:
                open_.append((number, own))
    members: dict[int, tuple[int | None, int | None]] = dict.fromkeys(set(tokens) & classes.keys(), (None, None))
    for number, order in orders.items():
        slot = around[number].pop() if len(around[number]) == 1 else None
        members |= {value: (rank, slot) for rank, value in enumerate(order)}
    return Nesting(members, slots)


@dataclass(slots=True)
class Template:
    """The classes of a host's tokens, and which fixed texts and slots are no content."""

    classes: dict[int, int]
    left_out: frozenset[int]


def slot_of(block: Block, slot: int) -> int:
    """A number for the place of ``block`` within a slot of the template."""
    return _number("place", str(slot), block.path)


def _without_frame(blocks: list[Block]) -> list[Block]:
    """The blocks of the page's articles, or all if the articles are only teasers."""
    articles = [block for block in blocks if block.main]
    held, all_words = (sum(block.words for block in some) for some in (articles, blocks))
    return articles if articles and held >= ARTICLE_SHARE * all_words else blocks


def shown(page: str) -> list[Block]:
    """The blocks that no tag or name leaves out."""
    return [item for item in parse(page) if isinstance(item, Block) and not item.aside]


def main_text(page: str, template: Template | None = None) -> str:
    """The text of ``page``, one line per block, without the fixed parts and menus of its host's template."""
    if template:
        tokens, blocks_at = page_tokens(page)
        slots = nest(tokens, template.classes).slots
        blocks = [block for place, block in blocks_at.items() if tokens[place] not in template.left_out and (
            block.main or slot_of(block, slots[place]) not in template.left_out)]
    else:
        blocks = shown(page)
    return "\n".join(block.text for block in _without_frame(blocks))


def article_number(page: str) -> int:
    """A number for the text of ``page`` without its menus."""
    blocks = _without_frame(shown(page))
    return _number("article", *(block.text for block in blocks if block.link_words <= LINK_SHARE * block.words))


def distinct_pages(pages: DataFrame) -> DataFrame:
    """``host, page, html`` with one page of each article on a host.

    Only pages that have copies are moved.
    """
    @F.arrow_udf("long")
    def article(htmls: pa.Array) -> pa.Array:
        return pa.array([article_number(html or "") for html in htmls.to_pylist()], pa.int64())

    spark = pages.sparkSession
    path = new_output_dir(spark, "articles")
    pages.select("host", "page", article("html").alias("article")).write.parquet(path)
    articles = spark.read.parquet(path)
    kept = articles.groupBy("host", "article").agg(F.min("page").alias("page")).select("page", F.lit(True).alias("kept"))
    copies = articles.groupBy("page").count().join(kept, "page", "left").where("count > 1 or kept is null").select(
        "page", F.coalesce("kept", F.lit(False)).alias("kept"))
    maybe, others = split_rows(pages.select("host", "page", "html"), "page", key_filter(copies, "page"))
    looked_up = maybe.join(copies, "page", "left")
    return others.unionByName(looked_up.where("kept is null").drop("kept")).unionByName(
        looked_up.where("kept").drop("kept").dropDuplicates(["page"]))


def token_uses(pages: DataFrame) -> DataFrame:
    """``host, page, token, kind, uses`` of each page in ``pages`` (``host, page, html``).

    Kinds are ``page`` (once on each page), ``tag`` and ``text``.
    """
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page, html in zip(*(batch.column(i).to_pylist() for i in range(3))):
                found, blocks = page_tokens(html or "")
                texts = {found[place] for place in blocks}
                for value, uses in Counter(found).items():
                    kind = "page" if value == START else "text" if value in texts else "tag"
                    rows.append((host, page, value, kind, uses))
            yield _batch(rows, host=pa.int64(), page=pa.int64(), token=pa.int64(), kind=pa.string(), uses=pa.int64())

    return pages.select("host", "page", "html").mapInArrow(
        tokens, "host long, page long, token long, kind string, uses long")


def _batch(rows: list[tuple], **kinds: pa.DataType) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))


def nestings(pages: DataFrame) -> DataFrame:
    """How fixed texts and slots lie in each of ``pages`` (``html, host, tokens, classes``).

    A text of a class has its ``rank`` there and the slot ``around`` the class,
    null where it has none; a slot has its ``words`` and those in ``links``.
    """
    def nested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for html, host, tokens, classes in zip(*(batch.column(i).to_pylist() for i in range(4))):
                page, blocks = page_tokens(html or "")
                found = nest(page, dict(zip(tokens, classes)))
                texts = {page[place] for place in blocks}
                rows += [(host, value, True, *lies, None, None) for value, lies in found.members.items() if value in texts]
                slots: dict[int, list[int]] = {}
                for place, block in blocks.items():
                    row = slots.setdefault(slot_of(block, found.slots[place]), [0, 0])
                    row[0] += block.words
                    row[1] += block.link_words
                rows += [(host, slot, False, None, None, *counts) for slot, counts in slots.items()]
            yield _batch(rows, host=pa.int64(), token=pa.int64(), is_text=pa.bool_(), rank=pa.int64(),
                         around=pa.int64(), words=pa.int64(), links=pa.int64())

    return pages.select("html", "host", "tokens", "classes").mapInArrow(
        nested, "host long, token long, is_text boolean, rank long, around long, words long, links long")


def deduce_templates(pages: DataFrame, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``host, tokens, classes, left_out``: the template of each host, and what in it is no content.

    A host's lists are bounded by a few times the tokens of a page, since
    each of them stands on over half of the pages.
    """
    spark = pages.sparkSession
    path = new_output_dir(spark, "templates")

    def stored(found: DataFrame, name: str) -> DataFrame:
        found.write.parquet(os.path.join(path, name))
        return spark.read.parquet(os.path.join(path, name))

    distinct = distinct_pages(pages)
    tokens = stored(token_uses(distinct).groupBy("host", "token", "kind").agg(
        F.count(F.lit(1)).alias("pages"), F.bit_xor(F.xxhash64("page", "uses")).alias("class"),
    ).where(F.col("pages") >= least_pages), "tokens")
    sites = tokens.where("kind = 'page'").select("host", F.col("pages").alias("all_pages"))
    wide = tokens.join(sites, "host").where(F.col("pages") >= LEAST_SHARE * F.col("all_pages"))
    with_tags = wide.where("kind != 'text'").select("host", "class").distinct()
    members = wide.join(with_tags, ["host", "class"], "left_semi")
    hosts = stored(members.groupBy("host").agg(F.collect_list(F.struct("token", "class")).alias("members")).select(
        "host", F.col("members.token").alias("tokens"), F.col("members.class").alias("classes")), "classes")

    lying = stored(nestings(distinct.join(hosts, "host")).groupBy("host", "token", "is_text").agg(
        F.count(F.lit(1)).alias("pages"), F.count("rank").alias("ranked"), F.count("around").alias("nested"),
        (F.min("rank") == F.max("rank")).alias("one_rank"), (F.min("around") == F.max("around")).alias("one_slot"),
        F.sum("words").alias("words"), F.sum("links").alias("links")), "nesting")
    fixed = lying.where("is_text and ranked = pages and nested = pages and one_rank and one_slot").select("host", "token")
    menus = lying.where("not is_text").where(F.col("links") > LINK_SHARE * F.col("words")).join(sites, "host").where(
        F.col("pages") >= F.greatest(F.lit(least_pages), LEAST_SHARE * F.col("all_pages"))).select("host", "token")
    left_out = fixed.union(menus).groupBy("host").agg(F.collect_set("token").alias("left_out"))
    return stored(hosts.join(left_out, "host"), "hosts")


def _extracted(html: Column, *template: Column) -> Column:
    @F.arrow_udf("string")
    def extract(pages: pa.Array, tokens: pa.Array, classes: pa.Array, left_out: pa.Array) -> pa.Array:
        return pa.array([
            main_text(page or "", Template(dict(zip(known, numbers)), frozenset(left)) if left else None)
            for page, known, numbers, left in zip(*(c.to_pylist() for c in (pages, tokens, classes, left_out)))],
            pa.string())

    return extract(html, *template)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                 least_pages: int = LEAST_PAGES) -> DataFrame:
    """One row per row of ``pages``: id, url, ``text`` and ``n_chars``.

    Text blocks stand in page order, one per line, with character references
    decoded and white space within a block turned into single blanks. Null or
    empty pages have an empty text. Pages without a host are read without a
    template, and so are those of hosts with fewer than ``least_pages``
    different articles, which do not show what is fixed. Repeated ids are separate pages; an empty table gives no rows.
    """
    host = F.lower(F.regexp_extract(pages[url_col], r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = in_small_batches(pages).select(pages[id_col].alias("id"), pages[url_col].alias("url"), pages[html_col].alias("html"),
                        F.when(host != "", F.xxhash64(host)).alias("host"))
    sites = rows.where("host is not null").select("host", F.xxhash64("id", "url", "html").alias("page"), "html")
    templates = deduce_templates(sites, least_pages)
    texts = rows.join(templates, "host", "left").select(
        "id", "url", _extracted(*map(F.col, ["html", "tokens", "classes", "left_out"])).alias("text"))
    return texts.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text",
                        F.length("text").cast("long").alias("n_chars"))
