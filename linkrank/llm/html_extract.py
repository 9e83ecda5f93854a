"""Main text of web pages by the distribution of text over lines.

A page's markup is stripped to lines, one per block of text.  Elements that
never hold an article (menus, forms, scripts, adverts, comments and the like)
leave a gap of empty lines.  The text in a sliding window of lines is then
summed: where the sum surges, running text begins, and where it dives to
nothing, it ends.  The lines between are the main text, with the short blocks
that lie between or beside such runs.  Text in an article element counts more,
but the element alone decides nothing.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Lines in a window, and so the empty lines that end running text.
WINDOW_LINES = 3
#: The least share of a page's densest window at which text counts as running.
SURGE_SHARE = 0.25
#: How much more a character in an article element counts.
ARTICLE_WEIGHT = 2

#: Elements whose content is never part of the main text.
LEFT_OUT = frozenset(
    "head title script style noscript template svg math iframe object canvas nav menu header footer aside form button select textarea dialog".split()
)
#: Elements that end at their closing tag only, whatever looks like markup inside.
RAW = frozenset("script style textarea title noscript iframe".split())
#: Words in an element's class, id or role that mark it as no part of the main text.
LEFT_OUT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies disclaimer "
    "footer form header masthead menu nav navbar navigation newsletter notice notices pagination popup promo promotion related search share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside these in one class name; with any other, as in has-sidebar, the name says something else.
PLAIN_WORDS = frozenset(
    "area bar block bottom box col container content global group inner item left list main outer page panel primary right secondary section site slot "
    "top unit wrap wrapper".split()
)
#: Marks that also hold when a page has no article outside of marked elements: these hold articles of others.
FOREIGN_WORDS = frozenset("ad ads advert adverts advertisement advertising comment comments promo promotion related sponsor sponsored".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html legend li main ol p pre section "
    "summary table tbody tfoot thead tr ul".split()
)
#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: What a page's head may hold; anything else ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Parts of tables, and elements that no end of an element outside of them reaches into.
TABLE_PARTS = frozenset("caption tbody tfoot thead tr".split())
CELLS = frozenset("button caption table td th".split())
_IN_LISTS = (BLOCKS | LEFT_OUT) - frozenset("address div p li dd dt".split()) | {"td", "th"}
_TABLE = frozenset(["table"])
_ENDS_P = (BLOCKS - TABLE_PARTS) | (LEFT_OUT - RAW - {"button", "canvas", "math", "object", "select", "svg"})
_ALL_BLOCKS = BLOCKS | _ENDS_P | {"td", "th"}
#: Elements that end where another begins, and what keeps them open.
_ENDED = {
    "li": [("li", _IN_LISTS)],
    **dict.fromkeys(("dd", "dt"), [("dd", _IN_LISTS), ("dt", _IN_LISTS)]),
    **dict.fromkeys(("td", "th"), [("td", _TABLE), ("th", _TABLE)]),
    "tr": [("tr", _TABLE)],
    **dict.fromkeys(("tbody", "tfoot", "thead"), [(part, _TABLE) for part in ("tbody", "tfoot", "thead", "tr")]),
}

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)""", re.DOTALL)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _left_out(name: str, attributes: str, marks: frozenset[str]) -> bool:
    if name in LEFT_OUT:
        return True
    if name in EMPTY or name in ("html", "body", "main") or not attributes:
        return False
    for token in " ".join("".join(m) for m in _MARKS.findall(attributes)).split():
        words = {word.lower() for word in _WORD.findall(token)}
        if words & marks and words <= LEFT_OUT_WORDS | PLAIN_WORDS:
            return True
    return False


class Place(NamedTuple):
    """Where a block of text lies.

    ``parent`` numbers the element around its own, ``inner`` the one that its
    children lie in.  A section is no such element: what it holds lies beside
    the text around it.  ``article`` is the innermost article's number and the
    same of the article around that one.
    """

    parent: int = 0
    inner: int = 0
    article: tuple | None = None


class _OpenElements:
    """The elements open at a place of a page, with the ends that HTML lets authors leave out."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.places = [Place()]
        self.blocks = 0
        self.count: Counter[str] = Counter()
        self.hidden: int | None = None  # where the left-out element stands among the names

    def begin(self, name: str) -> None:
        """End what the start of an element ends."""
        if self.count["head"] and name not in IN_HEAD:
            self.end("head", frozenset())
        for ended, bounds in _ENDED.get(name, ()):
            self.end(ended, bounds)
        if name in _ENDS_P:
            self.end("p", CELLS)

    def add(self, name: str) -> None:
        self.names.append(name)
        self.count[name] += 1
        place = self.places[-1]
        if name in _ALL_BLOCKS and name not in ("html", "body"):
            self.blocks += 1
            article = (self.blocks, place.article) if name in ("article", "main") else place.article
            place = Place(place.inner, place.inner if name == "section" else self.blocks, article)
        self.places.append(place)

    def end(self, name: str, bounds: frozenset[str]) -> None:
        """End the innermost element ``name`` and all in it, unless one of ``bounds`` lies between."""
        if not self.count[name]:
            return
        for i in range(len(self.names) - 1, -1, -1):
            if self.names[i] == name:
                self.count.subtract(self.names[i:])
                del self.names[i:], self.places[i + 1 :]
                if self.hidden is not None and i <= self.hidden:
                    self.hidden = None
                return
            if self.names[i] in bounds:
                return

    def close(self, name: str) -> None:
        """End what a closing tag ends; that of text markup ends no block."""
        if name in TABLE_PARTS or name in ("td", "th"):
            self.end(name, _TABLE)
        else:
            self.end(name, CELLS if name in _ALL_BLOCKS or name in LEFT_OUT else _ALL_BLOCKS)


def stripped_lines(page: str, marks: frozenset[str] = LEFT_OUT_WORDS) -> tuple[list[str], list[Place]]:
    """A page's blocks of text in order, and the place of each.

    Character references are decoded and white space is one space.  Elements
    left out, by their name or by ``marks`` in their class, id or role, and the borders of articles become ``WINDOW_LINES`` empty lines.
    """
    lines: list[str] = []
    places: list[Place] = []
    parts: list[str] = []
    opened = _OpenElements()

    def end_line(gap: int = 0) -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        for line in [text] * bool(text) + [""] * gap:
            lines.append(line)
            places.append(opened.places[-1])

    at = 0
    while match := _TAG.search(page, at):
        if opened.hidden is None:
            parts.append(page[at : match.start()])
        at = match.end()
        closing, name, attributes = (match[1], match[2], match[3]) if match[2] else (match[4], match[5], match[6])
        if not name:
            continue
        name = name.lower()
        if name in BLOCKS:
            end_line(WINDOW_LINES if name in ("article", "main") else 0)
        elif name in ("br", "td", "th"):
            parts.append(" ")
        if closing:
            opened.close(name)
            continue
        opened.begin(name)
        left_out = opened.hidden is None and _left_out(name, attributes, marks)
        if left_out:
            end_line(WINDOW_LINES)
        if name in RAW:
            end = re.compile(rf"</{name}\b[^>]*>?", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif name not in EMPTY and not attributes.endswith("/"):
            if left_out:
                opened.hidden = len(opened.names)
            opened.add(name)
    if opened.hidden is None:
        parts.append(page[at:])
    end_line()
    return lines, places


def main_text(page: str) -> str:
    """The page's main text, its blocks joined by an empty line."""
    lines, places = stripped_lines(page)
    if not any(line and place.article for line, place in zip(lines, places, strict=True)):
        # an article in a marked element is the page's own if there is no other
        others = stripped_lines(page, FOREIGN_WORDS)
        if not any(lines) or any(line and place.article for line, place in zip(*others, strict=True)):
            lines, places = others
    sizes = np.array([len(line) * (ARTICLE_WEIGHT if place.article else 1) for line, place in zip(lines, places, strict=True)])
    if not sizes.any():
        return ""
    windows = np.convolve(sizes, np.ones(WINDOW_LINES, np.int64))  # the text of a line and those before it
    edges = np.flatnonzero(np.diff(np.concatenate(([False], windows > 0, [False])).astype(np.int8))).reshape(-1, 2)
    surges = np.array([windows[start:dive].max() for start, dive in edges]) > windows.max() * SURGE_SHARE
    blocks = [[i for i in range(start, min(dive, len(lines))) if lines[i]] for start, dive in edges]
    # short blocks belong to running text around them, in the same article or beside it in the same element
    first, last = np.flatnonzero(surges)[[0, -1]]
    running = [places[i] for run, surge in zip(blocks, surges, strict=True) if surge for i in run]
    articles = set()
    for place in running:
        article = place.article
        while article and article[0] not in articles:
            articles.add(article[0])
            article = article[1]
    parents = {place.parent for place in running if not place.article}
    kept: list[str] = []
    for at, (run, surge) in enumerate(zip(blocks, surges, strict=True)):
        for i in run:
            own = places[i].article
            beside = own[0] in articles if own else places[i].parent in parents
            if surge or first < at < last or beside:
                kept.append(lines[i])
    return "\n\n".join(kept)


@F.arrow_udf(StringType())
def extract_main_text(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Main text of a column of pages; a null, empty or text-less page gives an empty text."""
    for batch in pages:
        yield pa.array([main_text(page.as_py() or "") for page in batch], pa.string())
