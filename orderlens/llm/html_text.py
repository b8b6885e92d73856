"""Main text of web pages, without the parts that a site repeats.

Every element is hashed with all it holds, inside a page's article as well as
beside it. Hashes are counted per host over all its different pages, and
elements that recur are deleted as parts of the site's template, unless they
are most of a page's text. An article's headings and bare paragraphs are its
own text, however many pages print them.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.support import small_side
from orderlens.session import materialize

#: An element is a template part if it is on this many pages of its host with different main texts.
MIN_PAGES = 5

LABELS = re.compile(r"""(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""\s(?:hidden(?=[\s/=]|$)|aria-hidden\s*=\s*["']?true)""", re.I)

#: Elements that never hold main text.
DROPPED = {"head", "nav", "footer", "aside", "form", "button", "select", "svg", "object", "canvas", "menu", "dialog",
           "audio", "video", "math"}
#: Whole names in class, id or role that mark parts beside the main text.
SIDE_PARTS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "recommended",
    "related", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}
#: First parts of longer names, such as ``comment-list``, that mark such parts as well.
SIDE_LEADS = {"ad", "ads", "advert", "comment", "comments", "consent", "cookie", "cookies", "share", "sharing"}
#: Elements that begin and end a block of text.
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "li", "main", "ol", "p",
    "pre", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul",
} | DROPPED
#: Table cells and options, which the start of the next one closes.
CELLS = {"td", "th", "option"}
#: Elements that the start of another one closes.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", *CELLS}} | {c: CELLS for c in CELLS}
MAIN = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Bare text elements, which need no record of their own inside an article.
PLAIN = {"p", "br"} | HEADINGS

#: The inside of a tag. A quote opens a value only after an equals sign and may hold ``>``.
QUOTED = r"""[^>=]*+(?:=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+[^>=]*+)*+"""
#: The same where quotes cannot be relied on.
UNQUOTED = "[^>]*+"


def _tag_pattern(attributes: str) -> re.Pattern:
    """Comments, declarations and elements whose content is not markup, as a whole; then the tags that shape a page.

    Other tags stay in the text. A match never fails after reading far ahead:
    a tag without an end takes the rest of the page and has an empty ``end``.
    """
    names = "|".join(sorted(BLOCKS | CELLS | {"br"}, key=lambda t: (-len(t), t)))
    return re.compile(rf"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)
        |<(?P<raw>script|style|textarea|title|noscript|iframe|template|xmp)\b{attributes}(?P<raw_end>>|\Z)
            .*?(?:</(?P=raw)\b[^>]*+(?:>|\Z)|\Z)
        |<(?P<close>/?)(?P<tag>{names})(?![^\s/>])(?P<attributes>{attributes})(?P<end>>|\Z)""", re.S | re.I | re.X)


TAGS = [_tag_pattern(QUOTED), _tag_pattern(UNQUOTED)]
INLINE = re.compile(rf"</?[a-zA-Z]{QUOTED}(>|\Z)")


@dataclass(eq=False, slots=True)
class Element:
    """An element: where it lies in the page, and whether it is beside the main text."""

    tag: str
    start: int
    parent: Element | None = None
    side: bool = False
    main: bool = False
    end: int = -1
    holds_main: bool = False
    in_main: bool = False
    in_dropped: bool = False
    in_plain: bool = False

    def __post_init__(self) -> None:
        """Take over what holds for all that lies in the parent."""
        above = self.parent
        self.in_main = self.main or above is not None and above.in_main
        self.in_dropped = self.tag in DROPPED and self.tag != "form" or above is not None and above.in_dropped
        self.in_plain = self.tag in PLAIN or above is not None and above.in_plain


@dataclass
class Page:
    """Text blocks, each with the innermost element around it, and all elements in page order.

    The first element is the page itself. Each step over a page visits an
    element once, however deep elements are nested.
    """

    source: str
    blocks: list[tuple[str, Element]] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)

    def parts(self) -> list[Element]:
        """Elements that may belong to a template: not html, body, articles, their headings and what holds an article."""
        return [e for e in self.elements[1:] if not e.main and not e.holds_main and e.tag not in ("html", "body")
                and not (e.in_main and e.tag in HEADINGS)]

    def subtrees(self) -> dict[Element, int]:
        """Hash of each part with all it holds: its own source and the hashes of its children."""
        children, found = defaultdict(list), {}
        for element in reversed(self.parts()):
            digest, at = xxhash.xxh64(), element.start
            for child in reversed(children.pop(element, [])):
                digest.update(self.source[at:child.start].encode() + found[child].to_bytes(8, "big", signed=True))
                at = child.end
            digest.update(self.source[at:element.end].encode())
            found[element] = digest.intdigest() - (1 << 63)
            children[element.parent].append(element)
        return found

    def within(self, chosen: set[Element]) -> set[Element]:
        """``chosen`` elements and all inside them."""
        found = set()
        for element in self.elements if chosen else ():
            if element in chosen or element.parent in found:
                found.add(element)
        return found

    def is_marked(self) -> bool:
        """Whether there is text in an article."""
        return any(e.in_main for _, e in self.blocks)


def _tags(source: str) -> Iterator[re.Match]:
    """All tags. From the first tag with a quote that is never closed on, each tag ends at the next ``>``."""
    at = 0
    for pattern in TAGS:
        for found in pattern.finditer(source, at):
            if pattern is TAGS[0] and "" in (found["end"], found["raw_end"]):
                at = found.start()
                break
            yield found
        else:
            return


def _is_side(tag: str, attributes: str, inside: bool) -> bool:
    if tag in DROPPED or tag == "header" and not inside:
        return True
    if not attributes or tag in ("html", "body"):
        return False
    if HIDDEN.search(attributes):
        return True
    if tag in MAIN:
        # Readers' comments are often articles of their own.
        return any(re.split("[-_]", name)[0] == "comment" for m in LABELS.finditer(attributes) if m[1].lower() != "id"
                   for name in (m[2] or m[3] or m[4] or "").lower().split())
    # The id of a heading names its topic.
    labels = (m[2] or m[3] or m[4] or "" for m in LABELS.finditer(attributes) if tag not in HEADINGS or m[1].lower() != "id")
    names = [name for x in labels for name in x.lower().split()]
    return any(name in SIDE_PARTS or re.split("[-_]", name)[0] in SIDE_LEADS for name in names)


def parse(source: str) -> Page:
    """Cut a page into blocks and list its elements. Unclosed elements end with their parent."""
    root = Element("", 0, end=len(source))
    page, path, text, at = Page(source, elements=[root]), [root], [], 0
    is_open = Counter()

    def flush() -> None:
        joined = "".join(text)
        text.clear()
        if "<" in joined:
            joined = INLINE.sub(lambda m: "" if m[1] else m[0], joined)
        if words := (html.unescape(joined) if "&" in joined else joined).split():
            page.blocks.append((" ".join(words), path[-1]))

    def close(tag: str, end: int) -> None:
        """End the innermost open ``tag`` and all inside it."""
        flush()
        while is_open[tag]:
            element = path.pop()
            element.end = end
            is_open[element.tag] -= 1
            if element.tag == tag:
                break

    for found in _tags(source):
        text.append(source[at:found.start()])
        at, tag, attributes = found.end(), found["tag"], found["attributes"]
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            text.append(" ")
            continue
        if tag in PLAIN and not attributes and path[-1].in_main and not path[-1].in_plain:
            flush()
            continue
        if found["close"]:
            close(tag, at)
            continue
        if tag not in CELLS and is_open["p"]:
            close("p", found.start())
        while path[-1].tag in CLOSED_BY.get(tag, ()):
            close(path[-1].tag, found.start())
        if tag in CELLS:
            text.append(" ")
        else:
            flush()
        if tag == "hr":
            continue
        side = _is_side(tag, attributes, path[-1].in_main)
        element = Element(tag, found.start(), path[-1], side, tag in MAIN and not side and not path[-1].in_dropped)
        outer = element.parent if element.main else None
        while outer and not outer.holds_main:
            outer.holds_main, outer = True, outer.parent
        page.elements.append(element)
        path.append(element)
        is_open[tag] += 1
    text.append(source[at:])
    flush()
    for element in path:
        element.end = len(source)
    return page


def page_subtrees(source: str | None) -> tuple[int, list[int], list[int]]:
    """Hash of the page's main part, and distinct hashes of the elements around its text and of those beside it.

    The main part is the article, or the body of a page that marks none. Such
    a page has no elements beside it.
    """
    page = parse(source or "")
    marked = page.is_marked()
    body = next((e for e in page.elements if e.tag == "body"), page.elements[0])
    whole = xxhash.xxh64()
    for element in [e for e in page.elements if e.main and not e.parent.in_main] if marked else [body]:
        whole.update(page.source[element.start:element.end].encode())
    found = page.subtrees()
    around = {h for e, h in found.items() if e.in_main or not marked}
    return whole.intdigest() - (1 << 63), sorted(around), sorted(set(found.values()) - around)


def main_text(source: str | None, template: set[int]) -> str:
    """The page's blocks in order, without side parts and template parts.

    If the page marks its article, only blocks inside it count.
    """
    page = parse(source or "")
    marked = page.is_marked()
    beside = page.within({e for e in page.elements if e.side and not e.holds_main})
    blocks = [(text, e) for text, e in page.blocks if e not in beside and (e.in_main or not marked)]
    if template:
        blocks = _without(page, blocks, {e for e, h in page.subtrees().items() if h in template})
    return "\n\n".join(text for text, _ in blocks)


def _without(page: Page, blocks: list[tuple[str, Element]], repeated: set[Element]) -> list[tuple[str, Element]]:
    """Blocks outside ``repeated`` elements.

    If those hold most of the text, the page is a copy: then the smallest
    element with most of the text stays whole.
    """
    inside = page.within(repeated)
    own = [b for b in blocks if b[1] not in inside]
    half = sum(len(text) for text, _ in blocks) / 2
    if sum(len(text) for text, _ in own) >= half:
        return own
    sizes = Counter()
    for text, element in blocks:
        sizes[element] += len(text)
    for element in reversed(page.elements[1:]):
        sizes[element.parent] += sizes[element]
    core = page.within({min((e for e in page.elements if sizes[e] > half), key=lambda e: e.end - e.start)})
    return [b for b in blocks if b[1] in core or b[1] not in inside]


def host_of(url: Column) -> Column:
    """Host of an address in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def page_templates(pages: DataFrame, source: str = "html", url: str = "url", min_pages: int = MIN_PAGES) -> DataFrame:
    """``host``, ``page`` (hash of the source) and ``template``: hashes of the page's elements that its host repeats.

    Elements are counted on all pages. Those listed lie around the page's main
    text, as the ones beside a marked article are no part of it anyway. Pages
    with equal main parts count once, so a page under many addresses does not
    delete itself.
    """
    @F.pandas_udf("main long, around array<long>, beside array<long>")
    def subtrees(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([page_subtrees(s) for s in batch], columns=["main", "around", "beside"])

    found = materialize(pages.select(
        host_of(F.col(url)).alias("host"), F.xxhash64(F.col(source)).alias("page"), subtrees(F.col(source)).alias("s")).select(
        "host", "page", "s.*"))
    often = found.dropDuplicates(["host", "main"]).select("host", F.explode(F.concat("around", "beside")).alias("part")).groupBy(
        "host", "part").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_pages).select("host", "part")
    return found.dropDuplicates(["host", "page"]).select("host", "page", F.explode("around").alias("part")).join(
        small_side(often), ["host", "part"]).groupBy("host", "page").agg(F.collect_set("part").alias("template"))


def extract_main_text(pages: DataFrame, source: str = "html", url: str = "url", name: str = "text", **limits) -> DataFrame:
    """Add the main text of each page: blocks joined by an empty line.

    Null and empty pages have an empty text. Pages without an address count
    as one host. Repeated pages each get their text; a column called ``name``
    is replaced.
    """
    @F.pandas_udf("string")
    def text_of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for sources, templates in batches:
            yield pd.Series([main_text(s, set(t) if t is not None else set())
                             for s, t in zip(sources, templates, strict=True)], dtype=object)

    templates = materialize(page_templates(pages, source, url, **limits)).select(
        F.col("host").alias("__host"), F.col("page").alias("__page"), F.col("template").alias("__template"))
    hosted = pages.withColumn("__host", host_of(F.col(url))).withColumn("__page", F.xxhash64(F.col(source))).join(
        small_side(templates), ["__host", "__page"], "left")
    return hosted.withColumn(name, text_of(F.col(source), F.col("__template"))).drop("__host", "__page", "__template")
