"""The main text of web pages, found by how much text stands between tags.

The standard library's parser reports tags and text as it goes through a page; no
tree is built. Text is gathered into lines, one for each block such as a paragraph.
A line's ratio is its number of characters for each tag. Ratios are smoothed over
neighbouring lines, and lines above the threshold show where the content is; the
element around them then gives its whole text, short lines included.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

ROWS = 256
#: Elements that start a new line.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements that can hold a page's content or a part of it that isn't content.
HOLDERS = set("article aside blockquote body details dialog div dl fieldset footer form header main menu nav ol section table ul".split())
#: Elements whose text is never content, and those inside a line that are left out of it.
OUTSIDE = set("aside dialog footer form menu nav".split())
SILENT = set("audio button canvas datalist iframe noscript object script select style svg template textarea title video".split())
#: Elements without an end tag, and those that end where the next of their kind starts.
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
REPLACED = set("dd dt li option p td th tr".split())
#: Words in an element's class, id or role that tell what it is for.
NAMES = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie"
    " cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice pagination popup promo promoted related search share"
    " sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: First words of names that describe a layout, such as "has-sidebar".
LAYOUT = set("has no with without".split())
_WORD, _HUMP = re.compile(r"[A-Za-z]+"), re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def _named_outside(tag: str, attrs: list[tuple[str, str | None]], names: set[str]) -> bool:
    """Whether an element's names say that it isn't content; an article's names must do so as a whole."""
    for key, value in attrs:
        if key == "hidden" or key == "style" and re.search(r"display\s*:\s*none", value or ""):
            return True
        for name in (value or "").split() if key in ("class", "id", "role") else ():
            words = [name.lower()] if tag == "article" else [w.lower() for w in _HUMP.findall(name) + _WORD.findall(name)]
            if words and words[0] not in LAYOUT and names.intersection(words):
                return True
    return False


class PageLines(HTMLParser):
    """Lines of a page with their text, tags and the element that holds them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.outside = [-1], ["html"], [False]
        self.open, self.count = [("html", 0, False)], Counter()
        self.texts, self.ratios, self.links, self.holders = [], [], [], []
        self.parts, self.n_tags, self.link, self.linked = [], 0, 0, 0

    def end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.texts.append(text)
            self.ratios.append(len(text) / max(self.n_tags, 1))
            self.links.append(min(self.linked / len(text), 1.0))
            self.holders.append(self.open[-1][1])
            self.n_tags = 0
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
            if self.open[-1][0] == "p":
                self.close()
        elif tag in ("br", "td", "th"):
            self.parts.append(" ")
        self.n_tags += 1
        self.link += tag == "a"
        if tag in REPLACED and self.open[-1][0] == tag:
            self.close()
        if tag in ("article", "main"):  # a form around all of the page is no form to fill in
            for name, holder, _ in self.open:
                self.outside[holder] &= self.tags[holder] != "form"
        if tag in EMPTY or tag in ("html", "body"):
            return
        within = self.count["article"] + self.count["main"] > 0
        names = NAMES if within else NAMES | {"header"}
        outside = tag in OUTSIDE or tag == "header" and not within or tag != "main" and _named_outside(tag, attrs, names)
        silent = self.open[-1][2] or tag in SILENT or outside and tag not in BLOCKS
        if tag in HOLDERS or outside or silent or tag == "p":
            holder = self.open[-1][1]
            if tag in HOLDERS or outside and tag in BLOCKS:
                self.parents.append(holder)
                self.tags.append(tag)
                self.outside.append(outside)
                holder = len(self.parents) - 1
            self.open.append((tag, holder, silent))
            self.count[tag] += 1

    def close(self) -> None:
        tag, _, _ = self.open.pop()
        self.count[tag] -= 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.n_tags += 1
        self.link -= tag == "a" and self.link > 0
        if self.count[tag]:
            while self.open[-1][0] != tag:
                self.close()
            self.close()

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.parts.append(data)
            self.linked += len(data.strip()) if self.link else 0


def smoothed(ratios: np.ndarray, radius: int = 2) -> np.ndarray:
    """Each ratio averaged with its neighbours by a Gaussian curve."""
    near = np.exp(-0.5 * (np.arange(-radius, radius + 1) / max(radius / 2, 0.5)) ** 2)
    total = np.convolve(ratios, near)[radius : radius + len(ratios)]
    return total / np.convolve(np.ones(len(ratios)), near)[radius : radius + len(ratios)]


def _content_holder(page: PageLines, weight: np.ndarray) -> int:
    """The element that holds the content: the article with most of it, else the innermost with nearly all of it."""
    held = weight.copy()
    for e in range(len(held) - 1, 0, -1):
        held[page.parents[e]] += held[e]
    articles = [e for e, tag in enumerate(page.tags) if tag == "article" and held[e] > 0]
    if articles:
        return max(articles, key=lambda e: (held[e], -e))
    best = 0
    for e in range(1, len(held)):
        if page.parents[e] == best and page.tags[e] != "blockquote" and held[e] >= 0.9 * held[0]:
            best = e
    return best


def main_text(html: str | None) -> str:
    """The main text of one page, a line for each block; empty if it has none."""
    page = PageLines()
    page.feed((html or "") + " \n")  # a tag or comment that never ends is left unread
    page.end_line()
    outside = page.outside
    for e in range(1, len(outside)):
        outside[e] |= outside[page.parents[e]]
    kept = [i for i, e in enumerate(page.holders) if not outside[e]]
    if not kept:
        return ""
    ratios = smoothed(np.array([page.ratios[i] for i in kept]))
    content = ratios >= min(ratios.std(), ratios.max())
    weight, chosen, links = np.zeros(len(outside)), Counter(), Counter()
    for i, is_content in zip(kept, content):
        weight[page.holders[i]] += len(page.texts[i]) * (1 if is_content else 1e-6)
        chosen[page.holders[i]] += bool(is_content)
        links[page.holders[i]] += page.links[i] < 0.9
    best, inside = _content_holder(page, weight), [False] * len(outside)
    for e in range(len(outside)):
        menu = page.tags[e] in ("ul", "ol") and not chosen[e] and not links[e]  # a list of nothing but links
        inside[e] = e == best or e > 0 and inside[page.parents[e]] and not menu
    return "\n".join(page.texts[i] for i in kept if inside[page.holders[i]])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every page, without menus, headers, footers, adverts, forms and comments.

    Returns a row for each row: page_id, url, text, n_chars. White space inside a block
    becomes one space, blocks are joined by line feeds, and character references are
    decoded. A missing or empty page gives an empty text. Other columns are not read.
    """
    schema = T.StructType([pages.schema["page_id"], pages.schema["url"], T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                texts = [main_text(html) for html in part.column(2).to_pylist()]
                columns = [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return pages.select("page_id", "url", "html").mapInArrow(extract, schema)
