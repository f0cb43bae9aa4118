"""The main text of web pages.

A page streams through the standard library's HTML parser, which cuts it into
lines at block elements. Each line has a text-to-tag ratio. The ratios are
smoothed with a Gaussian and split by a threshold: lines above it form the
content clusters. The region to keep is the `article` or `main` that holds most of
the clusters' text, else the smallest element around all clusters; all its lines
are kept, short ones too, but for parts that are marked as something else (menus,
adverts, forms, comments and the like).

Comments, adverts, menus, share bars, newsletters and cookie notices always go. Other
marks are less sure: an article may have a part named `related` or `notice`. Between
the article's own lines, such parts go only if they have far less text for each tag.

A mark can be wrong: layouts name a page's frame after its sidebar, and some pages
are one form. The mark of an element that encloses the article, or most of the
page's content text, doesn't count. As comments can be longer than the text they are
about, marks of the first kind need the page's first heading inside as well.

Null and empty pages have an empty text. Unclosed and cut-off markup is read as
browsers do: a paragraph ends where the next block begins.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from moodlens.llm.rows import map_texts

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody "
    "tfoot thead title tr ul".split())
#: Elements that never hold article text.
SKIPPED = frozenset(
    "button canvas datalist head iframe noscript object option script select style svg template textarea title".split())
#: Elements that are something other than the article, unless they enclose it.
BESIDE = frozenset("aside dialog footer menu nav".split())
#: Elements that count as marked by name.
FORMS = frozenset(["fieldset", "form"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words in a class, id or role that mark an element as something other than the article.
FOREIGN = frozenset(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies gdpr login "
    "nav navbar navigation newsletter promo replies reply respond share sharing sidebar signup sponsor sponsored subscribe "
    "subscription toolbar".split())
#: Words that may also name a part of an article.
UNSURE = frozenset(
    "alert banner complementary disclaimer discussion footer form menu modal notice notices notification popup promoted promotion "
    "recommended related search social widget".split())
MAIN = frozenset(["article", "main"])
#: Elements that are text themselves and no region around it.
TEXTUAL = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary tr".split())

#: A page's last tag, when the page ends inside it.
CUT_OFF = re.compile(r"<[a-zA-Z/!][^<>]*\Z")

SIGMA = 1.0
#: Marked parts with less than this share of the article's text-to-tag ratio don't belong to it.
LEAST_RATIO = 0.5
_KERNEL = np.exp(-0.5 * (np.arange(-3, 4) / SIGMA) ** 2)


class Lines(HTMLParser):
    """Cuts a page into lines: text, number of tags and the enclosing elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = []  # tag, element number, skipped
        self.kinds: list[str] = []
        self.marked: dict[int, bool] = {}  # element number: marked by an unsure name only
        self.foreign: set[int] = set()  # marked by a sure name
        self.lines: list[tuple[str, int, tuple[int, ...]]] = []
        self.parts: list[str] = []
        self.tags = 0

    def break_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.tags, tuple(number for _, number, _ in self.open)))
            self.tags = 0
        self.parts = []

    def leave(self, at: int) -> None:
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.break_line()
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] == "p" or self.open[at][0] == tag == "li":
                    self.leave(at)
                    break
                if self.open[at][0] in BLOCKS:
                    break
        elif tag in ("br", "td", "th"):
            self.parts.append(" ")
        if tag not in VOID:
            skipped = bool(self.open) and self.open[-1][2] or tag in SKIPPED
            if not skipped and tag not in MAIN and tag not in ("html", "body"):
                named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
                words = set(re.findall("[a-z]+", named.lower()))
                # A page's own header goes; an article's header holds its title.
                if tag in BESIDE or tag == "header" and not any(t in MAIN for t, _, _ in self.open):
                    self.marked[len(self.kinds)] = False
                elif tag not in HEADINGS and words & FOREIGN:
                    self.marked[len(self.kinds)] = False
                    self.foreign.add(len(self.kinds))
                elif tag in FORMS or tag not in HEADINGS and words & UNSURE:
                    self.marked[len(self.kinds)] = True
            self.open.append((tag, len(self.kinds), skipped))
            self.kinds.append(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.break_line()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.leave(at)
                break
            if tag not in BLOCKS and self.open[at][0] in BLOCKS:
                break

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.parts.append(data)


def content_lines(lengths: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Which lines belong to content clusters: smoothed text-to-tag ratio above its standard deviation."""
    ratio = lengths / np.maximum(tags, 1)
    weight = np.convolve(np.ones(len(ratio)), _KERNEL)[3:-3]
    smooth = np.convolve(ratio, _KERNEL)[3:-3] / weight
    chosen = smooth >= smooth.std()
    return chosen if chosen.any() else np.ones(len(ratio), bool)


def held_text(lengths: np.ndarray, tags: np.ndarray, around: list[tuple[int, ...]]) -> tuple[np.ndarray, dict[int, float]]:
    """Which lines belong to content clusters, and how much of the clusters' text each element holds."""
    chosen = content_lines(lengths, tags) if len(lengths) else np.zeros(0, bool)
    held: dict[int, float] = defaultdict(float)
    for i in np.flatnonzero(chosen):
        for element in around[i]:
            held[element] += lengths[i]
    return chosen, held


def main_text(html: str | None) -> str:
    """The text of a page's article, one line for each block."""
    page = Lines()
    page.feed(CUT_OFF.sub("", html or ""))
    page.close()
    page.break_line()
    if not page.lines:
        return ""
    texts, tag_counts, around = zip(*page.lines)
    lengths, tags = np.fromiter(map(len, texts), float, len(texts)), np.array(tag_counts)
    marked, everything = page.marked, None
    while True:
        plain = np.flatnonzero([marked.keys().isdisjoint(elements) for elements in around])
        chosen, held = held_text(lengths[plain], tags[plain], [around[i] for i in plain])
        content = plain[chosen]
        total = lengths[content].sum()
        # Elements are numbered from the outside in. The outermost article wins; comments may nest their own.
        region = article = next((e for e in sorted(held) if page.kinds[e] in MAIN and held[e] > total / 2), None)
        if article is not None or not marked:
            break
        everything = everything or held_text(lengths, tags, around)
        wrapper = _wrapper(page, around, *everything, lengths, total)
        if wrapper is None:
            break
        del marked[wrapper]
    if not len(content):
        return ""
    if region is None:
        shared = set(around[content[0]]).intersection(*(around[i] for i in content))
        region = max((e for e in shared if page.kinds[e] in BLOCKS - TEXTUAL), default=None)
    inside = [i for i, elements in enumerate(around) if region is None or region in elements]
    own = np.intersect1d(inside, plain)
    usual = lengths[own].sum() / max(tags[own].sum(), 1)
    sizes: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(2))
    for i in inside:
        for element in marked.keys() & around[i]:
            sizes[element] += lengths[i], tags[i]
    # Comments can follow a text that no article element ends, so there only parts between its lines can belong to it.
    first, last = (-1, len(texts)) if article is not None else (content[0], content[-1])
    belongs = {e for e, (length, count) in sizes.items() if marked[e] and length >= LEAST_RATIO * usual * max(count, 1)}
    return "\n".join(texts[i] for i in inside
                     if (parts := marked.keys() & around[i]) <= belongs and (not parts or first < i < last))


def _wrapper(page: Lines, around: tuple[tuple[int, ...], ...], chosen: np.ndarray, held: dict[int, float],
             lengths: np.ndarray, plain: float) -> int | None:
    """The outermost marked element around most of the content text, or around an article longer than the unmarked text."""
    article = max((e for e in held if page.kinds[e] in MAIN), key=lambda e: (held[e], -e), default=None)
    frame = next((elements for elements in around if article in elements), ()) if article is not None and held[article] > plain else ()
    frame = frame[:frame.index(article)] if frame else ()
    half = lengths[chosen].sum() / 2
    titled = next((elements for elements in around if any(page.kinds[e] in HEADINGS for e in elements)), ())
    return next((e for e in sorted(page.marked) if (e in frame or held.get(e, 0) > half)
                 and (e not in page.foreign or e in titled or not plain)), None)


def extract_main_text(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add the main text of each page as `text`, and its length in characters as n_chars."""
    def texts(column: pa.Array) -> list:
        found = [main_text(page) for page in column.to_pylist()]
        return [pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())]

    return map_texts(pages, texts, "text string, n_chars long", html, keep)
