"""Main text of web pages by text-to-tag ratios.

A streaming parser cuts a page into lines, one for each block of text, and
counts the tags in each.  Article text has many characters for each tag, menus
and the like have few.  The ratios are smoothed over neighbouring lines with a
Gaussian, a threshold splits lines into content and the rest, and the content
lines select the region of the page they lie in: the article that holds most of them,
or else the smallest region with all of them and all headings.  Short paragraphs between long
ones stay.  Clusters of links go wherever they stand, and so do, outside an article, blocks of short lines before
or after all content.  Elements and class names that only menus, adverts, forms, comments and the like have never count.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame

from starforge.llm.common import map_rows

#: Elements without text of the article.
SKIPPED = frozenset("aside button canvas dialog footer form head iframe input menu nav noscript object select "
                    "script style svg template textarea title".split())
#: Words that name such a part in class, id or role.
MARKS = frozenset("ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent "
                  "cookie cookies dialog disqus footer header masthead menu modal nav navbar navigation newsletter notice "
                  "notification pagination popup promo promotion related replies share sharing sidebar social sponsor "
                  "sponsored subscribe toolbar widget".split())
#: Words that say no more than where a part is or how it looks; with any other word, a name means something else.
PLAIN = frozenset("area bar block body bottom box buttons column container content fixed global inner item items left links list "
                  "main outer page panel primary right row secondary section site sticky text top user wrap wrapper".split())
#: Elements that begin a new line.
BLOCKS = frozenset("address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 "
                   "h6 header hgroup hr html li main ol p pre search section summary table tbody td tfoot th thead tr "
                   "ul".split()) | SKIPPED
#: Elements that can be the region to return.
REGIONS = frozenset("article body center div html main section table tbody td tr".split())
#: Elements whose links are judged together.
LISTS = frozenset("dl ol ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when the next one of their kind begins.
CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Part of the content's text that an article must hold to be taken alone.
MOST = 0.8
#: Part of a cluster's text that is in links if it is a menu.
LINKED = 0.5
_UNFINISHED = re.compile(r"<[/!?a-zA-Z][^<>]*\Z")


class LineParser(HTMLParser):
    """Collects lines: their text, number of tags, region, whether they are headings, and characters in links."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, bool, int]] = []
        self.parents: list[tuple[int, bool]] = [(-1, False)]  # of each region, and whether it is an article
        self.open: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]  # name, region, skipped, in a link
        self.parts: list[str] = []
        self.tags = self.linked = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            heading = any(name in HEADINGS for name, *_ in self.open)
            self.lines.append((text, self.tags, self.open[-1][1], heading, self.linked))
            self.tags = 0
        self.linked = 0
        self.parts.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
            self._close_implied(tag)
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        _, region, skipped, linked = self.open[-1]
        if not skipped:
            names = [frozenset(re.findall("[a-z]+", part)) for name, value in attrs if name in ("class", "id", "role") and value
                     for part in value.lower().split()]
            hidden = any(name == "hidden" for name, _ in attrs)
            in_article = self.parents[region][1]
            skipped = (tag in SKIPPED or hidden or tag == "header" and not in_article
                       or tag not in ("html", "body", "article", "main")
                       and any(MARKS & words and words <= MARKS | PLAIN and not (in_article and "header" in words) for words in names))
            if (tag in REGIONS or tag in LISTS) and not skipped:
                self.parents.append((region, in_article or tag in ("article", "main") or any("main" in words for words in names)))
                region = len(self.parents) - 1
        self.open.append((tag, region, skipped, linked or tag == "a"))

    def _close_implied(self, tag: str) -> None:
        """A block ends an open paragraph; list items and table cells end the one before."""
        ends = CLOSED_BY_NEXT.get(tag, ()) 
        for i in range(len(self.open) - 1, 0, -1):
            name = self.open[i][0]
            if name == "p" or name in ends:
                del self.open[i:]
                break
            if name in BLOCKS:
                break

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break
            if tag not in BLOCKS and self.open[i][0] in BLOCKS:
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.parts.append(data)
            if self.open[-1][3]:
                self.linked += len(data.strip())


def smoothed(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """``ratios`` averaged over neighbours with Gaussian weights."""
    reach = np.arange(-int(3 * sigma), int(3 * sigma) + 1)
    weights = np.exp(-reach ** 2 / (2 * sigma ** 2))
    around = np.convolve(ratios, weights)[len(reach) // 2:][:len(ratios)]
    return around / np.convolve(np.ones(len(ratios)), weights)[len(reach) // 2:][:len(ratios)]


def content_lines(ratios: np.ndarray) -> np.ndarray:
    """Lines above the threshold: half way between the means of the two groups that it separates."""
    threshold = ratios.mean()
    for _ in range(20):
        high = ratios >= threshold
        if high.all():
            break
        middle = (ratios[high].mean() + ratios[~high].mean()) / 2
        if middle == threshold:
            break
        threshold = middle
    return ratios >= threshold


def extract_text(html: str | None) -> str:
    """The main text of a page, one line for each block; empty if there is none or ``html`` is None or empty."""
    parser = LineParser()
    parser.feed(_UNFINISHED.sub("", html or ""))
    parser.close()
    parser.end_line()
    if not parser.lines:
        return ""
    texts, tags, regions, headings, linked = zip(*parser.lines, strict=True)
    sizes = np.array([*map(len, texts)], dtype=float)
    ratios = sizes / np.maximum(1, tags)
    near = smoothed(ratios)
    content = content_lines(near)
    solid = content & (4 * ratios >= near[content].min())  # a short line beside a long one is smoothed up, but is none itself
    held, count = np.zeros(len(parser.parents)), np.zeros((4, len(parser.parents)))
    # By region: lines needed, lines, characters, and characters in links.
    for size, region, *of_line in zip(sizes * content, regions, solid | headings, np.ones(len(sizes)), sizes, linked, strict=True):
        while region >= 0:
            held[region] += size
            count[:, region] += of_line
            region = parser.parents[region][0]
    needed, lines, characters, links = count
    # Regions are numbered from the outside in: the first article is the outermost, the last region with all lines the smallest.
    articles = (i for i, (_, article) in enumerate(parser.parents) if article and held[i] >= MOST * held[0])
    chosen = next(articles, None)
    loose = chosen is None
    if loose:
        chosen = int(np.flatnonzero(needed == needed[0])[-1])
    menu = (lines > 1) & (links >= LINKED * characters)
    inside = [region == chosen for region in range(len(held))]
    for region in range(chosen + 1, len(held)):
        inside[region] = inside[parser.parents[region][0]] and not menu[region]
    wanted = np.flatnonzero(solid | headings) if loose else []
    first, last = (wanted[0], wanted[-1]) if len(wanted) else (0, len(texts))
    return "\n".join(text for i, (text, region) in enumerate(zip(texts, regions, strict=True))
                     if inside[region] and (first <= i <= last or region == chosen or not loose))


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of each page, whatever its length.

    A repeated row is extracted again; an empty table gives an empty result; other columns are ignored.
    """
    def extract(ids, urls, pages) -> tuple:
        texts = [extract_text(page.as_py()) for page in pages]
        return ids, urls, texts, list(map(len, texts))

    return map_rows(pages.select("page_id", "url", "html"), extract, "page_id long, url string, text string, n_chars long")
