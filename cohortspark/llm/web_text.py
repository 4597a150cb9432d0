"""The main text of web pages, found by the ratio of text to tags in their lines.

The parser of the standard library streams a page's tags and text. They make
up lines: text between two block tags. Each line lies in a region, the nearest
element that arranges blocks, or the article it belongs to. What the markup
itself declares to be furniture (menus, headers and footers of the page,
sidebars, notices, adverts, forms, comments, hidden elements, scripts) takes
no part. Of all other lines the unlinked characters per tag are taken, smoothed
by a Gaussian within their region, and parted by their standard deviation:
regions that hold a line above it are content. Content regions are kept whole,
short paragraphs included, and so are headings right before them.

White space within a line counts as one space, lines are joined by one space.
A null, blank or textless page gives empty text; a page without any markup is
all content. Broken markup is read as far as it goes: unclosed elements end
with their parents, and stray end tags are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .order import with_outputs
from .texts import bounded

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold text within a line.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark math nobr q rp rt ruby
s samp small span strike strong sub sup time tt u var""".split())
#: Blocks of text, as against elements that arrange blocks.
TEXT_BLOCKS = frozenset("p li dt dd td th tr caption h1 h2 h3 h4 h5 h6 pre address figcaption summary".split())
#: What an element ends when it starts as its sibling.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HEADINGS = frozenset(["h1", "h2", "h3"])

#: Elements whose text is never part of an article.
FURNITURE = frozenset("""head title script style noscript template svg iframe object canvas audio video select textarea button
datalist dialog menu nav aside footer""".split())
#: Words in the class, id or role of an element that say the same.
FURNITURE_WORDS = frozenset("""ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent
gdpr notice notices alert alertdialog dialog popup modal overlay menu menubar nav navbar navigation breadcrumb breadcrumbs sidebar
complementary widget widgets footer contentinfo copyright comment comments disqus respond replies share sharing social related
recommended newsletter subscribe subscription login signup search pagination pager toolbar""".split())
#: Names of the header of a page; an article has a header of its own, with its title.
PAGE_HEADERS = frozenset("header site-header page-header global-header main-header top-header masthead topbar top-bar".split())
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class Element:
    """An open or closed element: what encloses it, and whether its text may be content."""

    __slots__ = ("tag", "parent", "furniture", "unless_article", "muted", "article", "arranges", "holds")

    def __init__(self, tag: str, parent: Element | None):
        self.tag, self.parent = tag, parent
        self.furniture = self.unless_article = self.muted = self.arranges = self.holds = False
        self.article: Element | None = parent.article if parent else None


def furniture_name(attrs: dict[str, str | None], in_article: bool) -> bool:
    """Whether the class, id or role of an element names furniture."""
    for name in " ".join(filter(None, (attrs.get("class"), attrs.get("id"), attrs.get("role")))).split():
        words = re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower()
        if words in PAGE_HEADERS and not in_article:
            return True
        # A page 'with-sidebar' is none.
        parts = re.split(r"[^a-z]+", words)
        if parts[0] not in ("with", "has", "no", "without") and not FURNITURE_WORDS.isdisjoint(parts):
            return True
    return False


class LineParser(HTMLParser):
    """Collects lines as ``(text, unlinked characters, tags, element)``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.top = Element("", None)
        self.counts: Counter[str] = Counter()
        self.lines: list[tuple[str, int, int, Element]] = []
        self.parts: list[str] = []
        self.linked = self.tags = self.links = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, max(0, len(text) - self.linked), self.tags, self.top))
            self.tags = 0
        self.parts, self.linked, self.links = [], 0, 0

    def pop(self) -> None:
        if self.top.tag not in INLINE:
            self.end_line()
        self.counts[self.top.tag] -= 1
        self.top = self.top.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in VOID:
            if tag in ("br", "hr"):
                self.end_line()
            return
        named = dict(attrs)
        article = self.top.article
        marked = tag in FURNITURE or bool(named) and (
            "hidden" in named or bool(HIDDEN.search(named.get("style") or "")) or furniture_name(named, article is not None))
        if tag in INLINE and not marked and not self.top.muted:
            self.links += tag == "a"
            return
        if tag not in INLINE:
            self.end_line()
            if tag == "body":
                while self.top.parent and self.top.tag != "html":
                    self.pop()
                marked = False
            while self.top.tag == "p" or self.top.tag in ENDS.get(tag, ()):
                self.pop()
            if tag not in TEXT_BLOCKS or self.top.tag in ("", "html", "body"):
                self.top.arranges = True
        element = Element(tag, self.top)
        element.muted = self.top.muted or marked and tag in INLINE
        element.furniture = marked or tag == "header" and article is None
        element.unless_article = tag == "form" or marked and tag not in FURNITURE
        if tag == "form":
            element.furniture = True
        if tag in ("article", "main") and not marked and (article is None or article.tag == "main"):
            element.article = element
        if not marked and tag in ("article", "main", "h1"):
            # Whatever encloses the article itself is no furniture, such as a form around the whole page.
            around = self.top
            while around and not around.holds and around.tag != "header":
                around.holds = True
                around.furniture &= not around.unless_article
                around = around.parent
        self.counts[tag] += 1
        self.top = element

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as ``<![if IE]>`` are comments in HTML, whatever they hold."""
        return self.parse_bogus_comment(i)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in INLINE:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if self.counts[tag] > 0:
            while self.top.tag != tag:
                self.pop()
            self.pop()
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag not in INLINE:
            self.end_line()

    def handle_data(self, data: str) -> None:
        if not self.top.muted:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def smoothed(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Weighted means of neighbouring values, with Gaussian weights."""
    reach = int(3 * sigma)
    weights = np.exp(-np.arange(-reach, reach + 1) ** 2 / (2 * sigma**2))
    return np.convolve(ratios, weights)[reach:-reach] / np.convolve(np.ones(len(ratios)), weights)[reach:-reach]


def main_text(html: str | None) -> str:
    """The text of the content regions of a page."""
    parser, html = LineParser(), html or ""
    last = html.rfind("<")
    # A page that ends inside a tag is read up to there.
    if last >= 0 and html.find(">", last) < 0 and html[last + 1 : last + 2].strip("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ/!?") == "":
        html = html[:last]
    parser.feed(html)
    parser.close()
    parser.end_line()

    known: dict[Element, tuple[bool, Element]] = {}

    def place(element: Element) -> tuple[bool, Element]:
        """Whether the element is part of any furniture, and its region."""
        chain = []
        while element not in known and element.parent:
            chain.append(element)
            element = element.parent
        found = known.setdefault(element, (element.furniture, element))
        for inner in reversed(chain):
            own = inner.article or (inner if inner.arranges and inner.tag not in TEXT_BLOCKS else found[1])
            found = known[inner] = (found[0] or inner.furniture, own)
        return found

    lines = [(text, plain / (1 + tags), element, region) for text, plain, tags, element in parser.lines
             for furniture, region in (place(element),) if not furniture]
    if not lines:
        return ""
    regions: dict[Element, list[int]] = {}
    for number, line in enumerate(lines):
        regions.setdefault(line[3], []).append(number)
    ratios = np.array([line[1] for line in lines])
    for own in regions.values():
        ratios[own] = smoothed(ratios[own])
    content = {region for region, own in regions.items() if ratios[own].max() >= ratios.std()}

    kept, follows = [], False
    for (text, ratio, element, region) in reversed(lines):
        # Outside an article, lines that are all links are menus without a name.
        follows = region in content and (ratio > 0 or region.article is not None) or follows and element.tag in HEADINGS
        if follows:
            kept.append(text)
    return " ".join(reversed(kept))


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page. An input column of that name gives way to it."""
    names = [c for c in pages.columns if c != "text"]
    kind = "".join(f"`{c}` {pages.schema[c].dataType.simpleString()}, " for c in names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, html_col):
            # A lone surrogate, written as a character reference, is no character.
            texts = [main_text(page).encode("utf-8", "replace").decode() for page in batch.column(html_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in names], pa.array(texts, pa.string())], [*names, "text"])

    return with_outputs(pages.select(*[f"`{c}`" for c in names]).mapInArrow(run, f"{kind}text string"), names, "text")
