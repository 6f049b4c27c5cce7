"""Extract the main text of web pages by their text-to-tag ratio.

A streaming parser turns a page into lines, one per block element, and counts the
characters and tags of each.  The ratios are smoothed with a Gaussian kernel and
clustered by a threshold into content and rest.  The region that holds the content
(an article or main element with most of it where there is one, else the innermost
element around all of it and the headings) then gives the text, without the elements
in it that are never part of an article: menus, footers, sidebars, notices, adverts,
forms, scripts, styles and reader comments.

Some pages wrap everything in a form, or in an element named after a sidebar or the
like.  Such a wrapper is told by its content and does not hide it; see ``open_lines``.

Defined results: a null, empty or text-free page gives an empty text; repeated
rows give repeated results.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from learntrace.llm.batches import map_texts

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that start a new line of text.
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol "
    "option p pre section summary table tbody td tfoot th thead tr ul".split())
# Elements whose text is never part of an article.
HIDDEN = frozenset(
    "head title script style noscript template svg math iframe object canvas audio video map "
    "button select textarea input".split())
# The same, unless an article stands in them.
ASIDE = frozenset("nav aside footer dialog menu".split())
# Words in class, id and role attributes that name the same things.  Names such as
# has-sidebar or no-comments tell what is in an element, not what it is.
NOTICE = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bno[_-])(?<!\bwith[_-])(?<!\bwithout[_-])"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notice|outbrain|pagination|popup|promo\w*|"
    r"related|replies|respond|share|sharing|sidebar|signup|skip|social|sponsor\w*|subscribe|taboola|"
    r"toolbar|widget|complementary|contentinfo|search)(?:$|[\s_-])", re.I)
# Elements closed by the start of the ones beside them.
CLOSED_BY = {"p": BLOCK - {"body", "html"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
             "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
             "option": {"option"}}
REGIONS = ("article", "main")
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")


class PageLines(HTMLParser):
    """Collect the lines of a page: text, tags up to their end, enclosing elements.

    ``marks`` tells which elements hide their lines unless they are wrappers: ``aside``,
    ``form`` or ``notice``.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parents = [-1]
        self.names = [""]
        self.marks = [""]
        self.stack = [(0, "", False)]  # element number, name, hidden
        self.lines: list[tuple[str, int, int]] = []  # text, tags, element number
        self.parts: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.lines.append((text, self.tags, self.stack[-1][0]))
            self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK:
            self.end_line()
            while self.stack[-1][1] in CLOSED_BY and tag in CLOSED_BY[self.stack[-1][1]]:
                self.stack.pop()
        elif tag == "br":
            self.parts.append(" ")
        self.tags += 1
        if tag in VOID:
            return
        mark = "aside" if tag in ASIDE else "form" if tag == "form" else "notice" if (
            tag not in ("html", "body", *REGIONS) and any(
                value and (name in ("class", "id", "role") and NOTICE.search(value)
                           or name == "aria-hidden" and value == "true")
                for name, value in attrs)) or (
            tag == "header" and not any(name in REGIONS for _, name, _ in self.stack)) else ""
        hidden = self.stack[-1][2] or tag in HIDDEN or bool(mark) and tag not in BLOCK
        if tag in BLOCK or hidden != self.stack[-1][2]:
            self.parents.append(self.stack[-1][0])
            self.names.append(tag)
            self.marks.append(mark)
            self.stack.append((len(self.parents) - 1, tag, hidden))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCK:
            self.end_line()
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth][1] == tag:
                del self.stack[depth:]
                return
            if self.stack[depth][1] in REGIONS and tag in ("p", "div", "span", "b", "i", "a"):
                return  # a stray end tag does not close the article around it

    def handle_data(self, data: str) -> None:
        if not self.stack[-1][2]:
            self.parts.append(data)

    def finish(self) -> None:
        self.close()
        self.end_line()


def content_lines(ratios: np.ndarray, sigma: float = 1.5) -> np.ndarray:
    """Smooth the text-to-tag ratios and keep the lines above their standard deviation.

    Where the ratios hardly differ, all lines count as content.
    """
    reach = int(3 * sigma) + 1
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    smooth = np.convolve(ratios, kernel, "full")[reach:-reach]
    smooth /= np.convolve(np.ones(len(ratios)), kernel, "full")[reach:-reach]
    chosen = smooth >= min(smooth.std(), smooth.max())
    return chosen


def content_sizes(page: PageLines, lines: list[tuple[str, int, int]]) -> dict[int, int]:
    """Characters of content in each element that has any, counting the given lines."""
    sizes = np.array([len(text) for text, _, _ in lines], dtype=float)
    tags = np.diff([0, *[tags for _, tags, _ in lines]])
    within: dict[int, int] = defaultdict(int)
    for (text, _, element), chosen in zip(lines, content_lines(sizes / np.maximum(tags, 1))):
        while chosen and element >= 0:
            within[element] += len(text)
            element = page.parents[element]
    return within


def open_lines(page: PageLines) -> list[tuple[str, int, int]]:
    """The lines that no menu, notice, form or the like hides.

    A marked element is a wrapper, and does not hide its lines, if it holds more content than
    all open lines: either in one article, or at all while the open lines show no main text.
    Main text shows in an article or, as far as notices are concerned, right below a heading;
    so long reader comments do not take the place of a short article.
    """
    parents, names = page.parents, page.names
    wrappers: set[int] = set()
    within: dict[int, int] = {}
    while True:
        hidden, in_region = [False], [False]
        for e in range(1, len(parents)):
            hidden.append(hidden[parents[e]] or bool(page.marks[e]) and e not in wrappers)
            in_region.append(in_region[parents[e]] or names[e] in REGIONS)
        lines = [line for line in page.lines if not hidden[line[2]]]
        article = any(in_region[e] and names[e] not in HEADINGS for _, _, e in lines)
        covered = [e for e in range(len(names)) if hidden[e] and names[e] in REGIONS]
        if len(lines) == len(page.lines) or article and not covered:
            return lines
        within = within or content_sizes(page, page.lines)
        shown = within.get(0, 0) - sum(
            within.get(e, 0) for e in range(1, len(names)) if hidden[e] and not hidden[parents[e]])
        below_heading = any(
            names[a[2]] in HEADINGS and names[b[2]] not in HEADINGS and not hidden[a[2]]
            and not hidden[b[2]] for a, b in zip(page.lines, page.lines[1:]))
        found = set()
        for e in covered:
            if within.get(e, 0) > shown:
                while hidden[parents[e]]:
                    e = parents[e]
                found.add(e)
        if not article:
            kinds = ("form",) if below_heading else ("form", "notice")
            found.update(e for e in within if hidden[e] and not hidden[parents[e]]
                         and within[e] > shown and page.marks[e] in kinds)
        if not found:
            return lines
        wrappers.add(max(found, key=within.__getitem__))


def main_text(html: str) -> str:
    """The main text of one page, one line per block element."""
    page = PageLines()
    page.feed(html)
    page.finish()
    lines = open_lines(page)
    if not lines:
        return ""
    within = content_sizes(page, lines)
    # Elements are numbered in page order, so the innermost is the last.
    region = max((e for e in within if page.names[e] in REGIONS and within[e] >= within[0] / 2),
                 default=-1)
    if region < 0:
        around = set(e for e in within if within[e] == within[0])
        for _, _, element in lines:
            if page.names[element] in HEADINGS:
                above = set()
                while element >= 0:
                    above.add(element)
                    element = page.parents[element]
                around &= above
        region = max(around)
        if page.names[region] not in ("body", "div", "section", "td", "html", ""):
            region = page.parents[region]  # a single paragraph: take what stands beside it too
    inside = [e == region for e in range(len(page.parents))]
    for element in range(region + 1, len(inside)):
        inside[element] = inside[page.parents[element]]
    return "\n".join(text for text, _, element in lines if inside[element])


def extract_pages(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text`` and ``n_chars`` (its code points) to the columns ``keep`` of each page."""

    def run(texts: list[str]) -> dict[str, pa.Array]:
        found = [main_text(t) if t else "" for t in texts]
        return {"text": pa.array(found, pa.string()),
                "n_chars": pa.array([len(t) for t in found], pa.int64())}

    return map_texts(pages, run, "text string, n_chars long", html, keep)


def page_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``."""
    return extract_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"), keep=["page_id", "url"])
