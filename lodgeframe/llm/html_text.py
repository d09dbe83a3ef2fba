"""Main text of web pages from the density of text per tag.

Python's streaming HTML parser turns a page into lines, one per block of text,
each with the length of its text and the number of tags met in it. The ratio of
the two is smoothed over neighbouring lines with a Gaussian; lines above a
threshold are content. A region of the page (an article, or a part of the body)
that holds a content line is kept whole, so short paragraphs and headings
between long ones stay. So do short regions beside or between content, unless
they are mostly links. Elements that never belong to an article, such as
navigation, forms, adverts and reader comments, are left out wherever they are.
An article inside such an element, or a form around the whole page, shows that it only
wraps the page; its text is used if the page has no other article or longer text outside.

A name such as ``share-price`` only hints at such a part. Inside an article its text decides: the element
stays if it has as much text per tag as content has, and is not mostly links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose text is never part of an article.
_SKIPPED = frozenset("head script style noscript template nav header footer aside form button select textarea iframe svg "
                     "dialog menu object canvas audio video".split())
# Words of a class, id or role that mark such a part on a neutral element.
_SKIPPED_NAMES = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
                           "cookies disqus footer header menu nav navbar navigation newsletter notice notices popup promo "
                           "promoted related share sharing sidebar social sponsor sponsored subscribe toolbar".split())
# Those of them that mark it in compound names too, such as ``ad-slot``, however much text it has.
_SURE_NAMES = frozenset("ad ads advert adverts advertisement comment comments consent cookie cookies disqus newsletter promo promoted "
                        "sidebar sponsor sponsored subscribe".split())
_REGIONS = frozenset("article main section div td".split())
_ARTICLES = frozenset(["article", "main"])
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark math output q "
                    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_NAME_WORDS = re.compile(r"[a-z]+")
_CLOSED_EARLY = ("html", "body")  # text after </body> still belongs to the body
_HEAD_ONLY = frozenset("base basefont bgsound head html link meta noscript script style template title".split())
# Where HTML lets an end tag be left out: a start tag closes the elements named first, but none outside the ones named second.
_SCOPE = frozenset("applet caption html marquee object table td template th".split())
_BLOCKS = frozenset("address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
                    "h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split())
_IN_LISTS = _SCOPE | _BLOCKS - {"address", "div", "p"}
_ROWS = frozenset("caption colgroup td th tr".split())
_PARTS = frozenset("tbody thead tfoot".split())
_CLOSES = ({"li": ({"li"}, _IN_LISTS - {"li"}), "tr": (_ROWS, _PARTS | {"table", "template"})}
           | dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _IN_LISTS - {"dd", "dt"}))
           | dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table", "template"}))
           | dict.fromkeys(_PARTS, (_ROWS | _PARTS, {"table", "template"})))
_PARAGRAPH = ({"p"}, _SCOPE | {"button"})


class _Lines(HTMLParser):
    """Collects (text, tags, region path, wrappers around it, characters in links, doubtful element or 0) per block of the page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, tuple[int, ...], int, int, int]] = []
        self.open: list[tuple[str, int, bool, int, int]] = []  # element, number of the region or 0; skipped, wrappers and doubt before it
        self.names: Counter[str] = Counter()  # how many elements of each name are open
        self.articles: set[int] = set()
        self.skipped = False
        self.in_link = False
        self.wrappers = self.doubt = self.regions = self.tags = self.linked = 0
        self.elements = 0  # doubtful ones so far
        self.parts: list[str] = []

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.tags, tuple(n for _, n, *_ in self.open if n), self.wrappers, self.linked, self.doubt))
            self.tags = 0
        self.parts = []
        self.linked = 0

    def close_from(self, at: int) -> None:
        """Closes an open element and all inside it."""
        _, _, self.skipped, self.wrappers, self.doubt = self.open[at]
        self.names.subtract(name for name, *_ in self.open[at:])
        del self.open[at:]

    def close_implied(self, names: frozenset[str] | set[str], bounds: frozenset[str] | set[str]) -> None:
        """Closes the outermost open element of ``names`` that lies inside the innermost one of ``bounds``."""
        if not any(self.names[name] for name in names):
            return
        found = None
        for at in range(len(self.open) - 1, -1, -1):
            name = self.open[at][0]
            if name in names:
                found = at
            elif name in bounds:
                break
        if found is not None:
            self.close_from(found)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "a":
            self.in_link = any(name == "href" for name, _ in attrs)
        if tag == "br":
            self.parts.append(" ")
        elif tag not in _INLINE:
            self.end_line()
        if tag == "body":
            self.close_implied({"head"}, {"body"})
        elif self.open and self.open[-1][0] == "head" and tag not in _HEAD_ONLY:
            self.close_from(-1)
        if tag in _CLOSES:
            self.close_implied(*_CLOSES[tag])
        if tag in _BLOCKS:
            self.close_implied(*_PARAGRAPH)
        if tag in _VOID or tag in _CLOSED_EARLY:
            return
        names = [set(_NAME_WORDS.findall(one)) for k, v in attrs if k in ("class", "id", "role") and v for one in v.lower().split()]
        named = any(words & _SKIPPED_NAMES for words in names)
        doubtful = named and tag not in (*_SKIPPED, *_INLINE, *_ARTICLES) and not self.skipped and not any(
            words & _SURE_NAMES or len(words) == 1 and words & _SKIPPED_NAMES for words in names) and any(n in self.articles for _, n, *_ in self.open)
        skip = tag in _SKIPPED or named and not doubtful and tag not in ("html", "body", *_ARTICLES)
        if not skip and not self.skipped and tag in _INLINE:
            return
        region, before = 0, (self.skipped, self.wrappers, self.doubt)
        if doubtful and not self.doubt:
            self.elements += 1
            self.doubt = self.elements
        if skip:
            # A form around a whole page has all of its text; any other form has little.
            self.skipped = self.skipped or tag != "form" or named
            self.wrappers += 1
        elif tag in _REGIONS:
            self.regions += 1
            region = self.regions
            if tag in _ARTICLES:
                self.articles.add(region)
                if not named and all(name != "template" for name, *_ in self.open):
                    self.skipped = False
        self.open.append((tag, region, *before))
        self.names[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag == "a":
            self.in_link = False
        if tag not in _INLINE and tag != "br":
            self.end_line()
        for at in range(len(self.open) - 1, -1, -1) if self.names[tag] else ():
            if self.open[at][0] == tag:
                self.close_from(at)  # closes what was left open inside, too
                break

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and not data.isspace():
            self.close_from(-1)
        if not self.skipped:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data.strip())

    def page_lines(self) -> list[tuple[str, int, tuple[int, ...], int, int, int]]:
        """The lines within as many wrappers as the page's text has: at most as many as around its outermost article."""
        sizes: dict[int, int] = {}
        for text, _, _, wrappers, *_ in self.lines:
            sizes[wrappers] = sizes.get(wrappers, 0) + len(text)
        if len(sizes) < 2:
            return self.lines
        most = min((w for _, _, path, w, *_ in self.lines if not self.articles.isdisjoint(path)), default=max(sizes))
        chosen = max((w for w in sizes if w <= most), key=lambda w: (sizes[w], -w))
        return [line for line in self.lines if line[3] == chosen]


def smoothed(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Gaussian smoothing over the lines; lines beyond the page's ends have no weight."""
    reach = max(1, int(np.ceil(3 * sigma)))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    middle = slice(reach, reach + len(ratios))
    return np.convolve(ratios, kernel)[middle] / np.convolve(np.ones_like(ratios), kernel)[middle]


def _without_doubtful(lines: list[tuple], threshold: float) -> list[tuple]:
    """The lines without doubtful elements that have little text per tag, or mostly links, by the measure of the others."""
    sure = [len(text) / max(1, tags) for text, tags, *_, doubt in lines if not doubt]
    sizes: dict[int, np.ndarray] = {}
    for text, tags, _, _, linked, doubt in lines:
        sizes[doubt] = sizes.get(doubt, 0) + np.array([len(text), tags, len(text) - 2 * linked])
    least = threshold * sum(sure) / max(1, len(sure))
    kept = {doubt for doubt, (size, tags, unlinked) in sizes.items() if not doubt or unlinked > 0 and size >= least * max(1, tags)}
    return [line for line in lines if line[-1] in kept]


def main_text(html: str | None, sigma: float = 1.0, threshold: float = 0.5) -> str:
    """The page's article as one line of text; empty if there is none.

    ``threshold`` is the share of the page's mean text-to-tag ratio that a
    content line reaches after smoothing.
    """
    if not html:
        return ""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = _without_doubtful(parser.page_lines(), threshold)
    if not lines:
        return ""

    def region(path: tuple[int, ...], depth: int) -> int:
        return path[depth] if len(path) > depth else 0

    # Go down while all text lies in one region, but not into an article.
    depth = 0
    while True:
        inside = {region(path, depth) for _, _, path, *_ in lines}
        if len(inside) > 1 or inside == {0} or inside & parser.articles:
            break
        depth += 1
    own = [region(path, depth) for _, _, path, *_ in lines]
    regions: dict[int, list[int]] = {}
    for at, n in enumerate(own):
        regions.setdefault(n, []).append(at)
    ratios = np.array([len(text) / max(1, tags) for text, tags, *_ in lines])
    least = threshold * ratios.mean()
    in_page = smoothed(ratios, sigma) >= least
    unlinked = np.array([len(text) - 2 * linked for text, _, _, _, linked, _ in lines])
    articles = regions.keys() & parser.articles
    prose = {n for n, at in regions.items() if unlinked[at].sum() > 0}
    kept = {n for n, at in regions.items() if (smoothed(ratios[at], sigma) >= least).any() or n in prose and in_page[at].all()}
    places = [at for at, n in enumerate(own) if n in kept]
    if places:
        kept |= prose & set(own[places[0]: places[-1]])
    kept = (kept | prose) & articles or articles or kept
    return " ".join(text for (text, *_), n in zip(lines, own) if n in kept)


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                      html_column: str = "html") -> DataFrame:
    """One row per page, repeated rows included: page_id, url, text (empty for null html or a page without text).

    Other columns of ``pages`` are not read.
    """
    chosen = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column(2)], pa.string())
            yield pa.record_batch([batch.column(0), batch.column(1), texts], names=["page_id", "url", "text"])

    kind = chosen.schema["page_id"].dataType.simpleString()
    return chosen.mapInArrow(extract, f"page_id {kind}, url string, text string")
