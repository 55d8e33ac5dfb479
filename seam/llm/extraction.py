"""Main text of web pages by the distribution of text over lines.

Markup is stripped to lines, one per block.  Text that a page marks as articles
is the main text.  On other pages the lengths of neighbouring lines are summed in
a sliding window; the main text reaches from where this sum first surges to where
it dives for the last time, with the lists and headings in between.  Parts a page
itself marks as menus, adverts or comments do not count.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from seam.llm.words import read_table

WINDOW = 3
SURGE = 160

# Elements whose whole content is not text of the page.
RAW = {"script", "style", "template", "textarea", "title", "xmp", "iframe",
       "noembed", "noframes", "annotation", "annotation-xml"}
UNREAD = {"head", "nav", "footer", "aside", "noscript", "svg",
          "select", "button", "object", "menu", "dialog", "canvas", "video",
          "audio", "map"}
# Elements that end the line before them and start a new one.
BLOCKS = {"address", "article", "blockquote", "body", "center", "dd", "details",
          "div", "dl", "dt", "fieldset", "figcaption", "figure", "form", "h1",
          "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "li",
          "main", "ol", "p", "pre", "section", "summary", "table", "tbody",
          "td", "tfoot", "th", "thead", "tr", "ul"} | UNREAD
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link",
        "meta", "param", "source", "track", "wbr"}
# What an opening tag closes if its end tag was left out, and the elements that
# this does not reach beyond.
ROWS = {"tr", "td", "th"}
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}),
          "dd": ({"dt", "dd"}, {"dl"}), "td": ({"td", "th"}, {"table"}),
          "th": ({"td", "th"}, {"table"}), "tr": (ROWS, {"table"})} | {
    name: (ROWS | {"thead", "tbody", "tfoot"}, {"table"})
    for name in ("thead", "tbody", "tfoot")}
LEAVES_P = BLOCKS - UNREAD | {"nav", "footer", "aside", "menu", "dialog"}
# Words of a class, id or role that mark a part as something else.
ASIDE_NAMES = {
    "ad", "ads", "adbox", "advert", "advertisement", "adverts", "alert",
    "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead",
    "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "pagination", "popup", "promo", "promotion", "related", "replies",
    "search", "share", "sharing", "sidebar", "signup", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "widget"}

# A quote opens a value only right after the equals sign.  A tag that is never
# closed takes the rest of the page, as in browsers, so each character is read
# once.
_tag = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?>[^>=]+|=\s*+(?:\"[^\"]*\"|'[^']*'"
    r"|[^\s>\"'][^\s>]*+)?+)*+)(?:>|\Z)", re.S)
_names = re.compile(
    r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))",
    re.I)
_word = re.compile(r"[A-Z]?[a-z]+|[A-Z]+").findall


# Of these, what readers wrote is often longer than the main text.
READERS = {"comment", "comments", "disqus", "replies"}
# Before one of these words, they describe the layout around the main text.
LAYOUT = {"has", "with", "no", "without"}


@dataclass
class Line:
    """A line of text and the innermost side part it is in (0: none)."""
    text: str
    article: bool
    aside: int


@dataclass
class Element:
    """An open element, with what it is part of."""
    name: str
    article: bool
    aside: int
    unread: bool


@dataclass
class Aside:
    """A side part and the one around it."""
    around: int
    by_readers: bool


def _aside_words(attributes: str) -> set[str]:
    found = set()
    for names in _names.finditer(attributes):
        for name in (names[1] or names[2] or names[3] or "").split():
            words = [word.lower() for word in _word(name)]
            if words and words[0] not in LAYOUT:
                found.update(words)
    return found & ASIDE_NAMES


class Opened(list):
    """The open elements, outermost first."""

    def __init__(self, first: Element):
        super().__init__([first])
        self.names = Counter()

    def open(self, element: Element) -> None:
        self.append(element)
        self.names[element.name] += 1

    def close(self, names: set[str], within: set[str]) -> None:
        """Close the outermost open element of ``names`` inside the innermost
        of ``within``, and all it holds."""
        if not any(self.names[name] for name in names):
            return
        end = len(self)
        for i in range(len(self) - 1, 0, -1):
            if self[i].name in names:
                end = i
                if len(names) == 1:
                    break
            elif self[i].name in within:
                break
        self.names.subtract(e.name for e in self[end:])
        del self[end:]


def _without_asides(lines: list[Line], asides: list[Aside]) -> list[Line]:
    """Lines outside all asides.  An element that holds the article or most of
    the text is no aside, whatever its name."""
    held, articles = [0] * len(asides), [0] * len(asides)
    for line in lines:
        held[line.aside] += len(line.text)
        articles[line.aside] += len(line.text) * line.article
    for n in range(len(asides) - 1, 0, -1):
        held[asides[n].around] += held[n]
        articles[asides[n].around] += articles[n]
    real = {n for n in range(1, len(asides)) if held[n] <= held[0] * (
        0.8 if asides[n].by_readers else 0.5)}
    while True:
        hidden = [False] * len(asides)
        for n in range(1, len(asides)):
            hidden[n] = n in real or hidden[asides[n].around]
        kept = [line for line in lines if not hidden[line.aside]]
        largest = max(real, key=lambda n: (articles[n], -n), default=None)
        # Menus have short lines only; an article outweighs them.
        if largest is None or any(line.article for line in kept) or (
                articles[largest] <= sum(
                    len(line.text) for line in kept
                    if len(line.text) >= SURGE // WINDOW)):
            return kept
        real.remove(largest)


def page_lines(page: str) -> list[Line]:
    """Text lines outside everything marked as not being the main text, each
    with whether it is in an ``article`` or ``main`` element."""
    lines: list[Line] = []
    parts: dict[int, list[str]] = {}
    asides = [Aside(0, False)]
    opened = Opened(Element("html", False, 0, False))
    at = 0

    def end_line() -> None:
        for aside, texts in parts.items():
            text = " ".join(html.unescape("".join(texts)).split())
            if text:
                lines.append(Line(text, opened[-1].article, aside))
        parts.clear()

    while True:
        found = _tag.search(page, at)
        if not opened[-1].unread:
            parts.setdefault(opened[-1].aside, []).append(
                page[at:found.start() if found else len(page)])
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        closing, name = bool(found[1]), found[2].lower()
        if not closing and name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(
                page, at)
            at = end.end() if end else len(page)
            continue
        if name == "br":
            parts.setdefault(opened[-1].aside, []).append(" ")
            continue
        if name in BLOCKS:
            end_line()
        if closing:
            opened.close({name}, CLOSES[name][1] if name in CLOSES else
                   BLOCKS if name not in BLOCKS else
                   {"td", "th"} if name != "table" else set())
            continue
        if name in LEAVES_P:
            opened.close({"p"}, {"td", "th"})
        if name in CLOSES:
            opened.close(*CLOSES[name])
        if name in VOID or found[3].endswith("/"):
            continue
        if name == "body":
            opened.close({"head"}, set())
        within = opened[-1]
        article, aside = within.article, within.aside
        unread = within.unread or name in UNREAD or (
            name == "header" and not article)
        if name in ("article", "main"):
            article = True
        elif name not in ("html", "body") and not unread:
            words = _aside_words(found[3])
            if words or name == "form":
                asides.append(Aside(aside, bool(words & READERS)))
                aside = len(asides) - 1
        opened.open(Element(name, article, aside, unread))
    end_line()
    return _without_asides(lines, asides)


def main_text(page: str | None) -> str:
    """The main text of a page, its blocks joined by line breaks; empty for a
    null or empty page and for one without text outside its side parts."""
    lines = page_lines(page) if page else []
    if not lines:
        return ""
    marked = [line.text for line in lines if line.article]
    if marked:
        return "\n".join(marked)
    sizes = [len(line.text) for line in lines]
    sums = [sum(sizes[max(0, i - WINDOW // 2):i + WINDOW // 2 + 1])
            for i in range(len(sizes))]
    least = min(SURGE, max(sums))
    dense = [i for i, size in enumerate(sums) if size >= least]
    return "\n".join(line.text for line in lines[dense[0]:dense[-1] + 1])


@F.pandas_udf(StringType())
def extract_main_text(pages: pd.Series) -> pd.Series:
    """``main_text`` for a column of whole pages."""
    return pages.map(main_text, na_action=None)


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read_table(spark, folder, "pages", "page_id", "url", "html")
    return (pages.select("page_id", "url",
                         extract_main_text("html").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
