"""Main text of web pages by line-block distribution.

Markup is stripped to text blocks, one for each line of the page as read. The
text lengths over a sliding window of blocks surge where the article starts and
dive where it ends; all that lies between is the main text, short blocks too.
Left out are menus, headers, footers, sidebars, notices, adverts, forms and
reader comments, unless such an element turns out to hold the page's body. Text
inside an article element counts for more, and text outside by its share of the
page, so a body beside a small article element surges as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Blocks summed together, and the characters at which such a sum has surged.
WINDOW, SURGE = 3, 80

#: How often a character inside an article element counts.
ARTICLE_WEIGHT = 40

#: Characters that a page's body has at least if it stands in an element named like a part around it.
BODY = 240

# HTML element names: those without text for readers, page parts around an
# article, elements without content, and elements inside a line of text.
UNREAD = frozenset("script style noscript template textarea title iframe object svg math canvas audio video select datalist".split())
AROUND = frozenset("nav header footer aside form menu dialog button fieldset".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup td th time tt u var wbr br".split()
)
# Words in class names, ids and roles of page parts that are not the article.
AROUND_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "dialog disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notification pagination paywall popup promo related search share "
    "sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
# Of these, parts that can be longer than the article, and elements that often wrap a whole page.
LONG_NAMES = frozenset("nav footer aside menu dialog".split())
LONG_WORDS = frozenset("alertdialog comment comments consent contentinfo cookie cookies dialog disqus footer gdpr modal paywall popup".split())
WRAPPERS = frozenset("form fieldset".split())
# A name that starts with one of these tells what an element has or lacks, not what it is.
ABOUT_CONTENT = frozenset("has no with without".split())

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|([^<]++|<)""", re.S
)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"']++))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*+:\s*+none""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Part:
    """An element that looks like a part around the article."""

    def __init__(self, long: bool, wrapper: bool) -> None:
        self.long = long  # can outweigh the article
        self.wrapper = wrapper  # may hold the body, however short that is
        self.plain = 0  # characters outside links


class Block(NamedTuple):
    text: str
    plain: int  # characters outside links
    parts: tuple[Part, ...]  # parts around the article that hold it
    article: bool  # in an article or main element


def _names(attributes: str) -> set[str]:
    found: set[str] = set()
    for m in _NAMES.finditer(attributes):
        for name in (m[1] or m[2] or m[3] or "").split():
            words = [w.lower() for w in _WORD.findall(name)]
            if words and words[0] not in ABOUT_CONTENT:
                found.update(words)
    return found


def blocks(html: str) -> list[Block]:
    """The page's text blocks in order: references decoded, white space made one space, trimmed."""
    found: list[Block] = []
    pieces: list[str] = []
    plain = 0
    # Open elements: name, parts around the article, whether in an article, whether in a link.
    open_elements: list[tuple[str, tuple[Part, ...], bool, bool]] = [("", (), False, False)]

    def end_block() -> None:
        nonlocal plain
        if pieces and (text := " ".join("".join(pieces).split())):
            found.append(Block(text, plain, *open_elements[-1][1:3]))
            for part in found[-1].parts:
                part.plain += plain
        pieces.clear()
        plain = 0

    at = 0
    while token := _TOKEN.match(html, at):
        at = token.end()
        if (raw := token[7]) is not None:
            text = unescape(raw)
            pieces.append(text)
            if not open_elements[-1][3]:
                plain += len(text.strip())
            continue
        name = (token[2] or token[5] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            end_block()
        elif name in ("br", "td", "th"):
            pieces.append(" ")
        if token[1] or token[4]:
            for i in range(len(open_elements) - 1, 0, -1):
                if open_elements[i][0] == name:
                    del open_elements[i:]
                    break
            continue
        if name in UNREAD:
            close = re.compile(rf"</{name}\b[^>]*+>", re.I).search(html, at)
            at = close.end() if close else len(html) if name in ("script", "style", "textarea", "title") else at
            continue
        if name in VOID:
            continue
        attributes = token[3] or token[6] or ""
        _, parts, article, link = open_elements[-1]
        names = _names(attributes) if attributes else set()
        hidden = bool(attributes and _HIDDEN.search(attributes))
        if name in ("article", "main"):
            for part in parts:
                part.wrapper = True
            article = True
            around = hidden or bool(names & {"comment", "comments"})
        else:
            title = article and (name == "header" or "header" in names)  # an article's own heading
            around = name not in ("html", "body") and (hidden or not title and (name in AROUND or bool(names & AROUND_WORDS)))
        if around:
            parts += (Part(hidden or name in LONG_NAMES or bool(names & LONG_WORDS), name in WRAPPERS),)
        open_elements.append((name, parts, article, link or name == "a"))
    end_block()
    return found


def _surging(lengths: np.ndarray) -> np.ndarray:
    """Which blocks have text and lie in a window that has surged."""
    surged = np.convolve(lengths, np.ones(WINDOW)) >= SURGE
    # Window i ends at block i.
    return (lengths > 0) & np.logical_or.reduce([surged[i : i + len(lengths)] for i in range(WINDOW)])


def _between(lines: list[Block]) -> list[Block]:
    """The blocks from the first surge to the last dive; on a page too short to surge, from the first text to the last."""
    if not lines:
        return []
    article = np.array([b.article for b in lines])
    size = np.array([len(b.text) for b in lines])
    text = np.array([b.plain if 2 * b.plain >= len(b.text) else 0 for b in lines])
    outside = np.where(article, 0, text)
    share = outside.sum() / max(1, outside.sum() + size[article].sum())
    inside = _surging(np.where(article, ARTICLE_WEIGHT * size, 0)) | _surging(share * outside)
    found = np.flatnonzero(inside if inside.any() else article | (text > 0))
    return lines[found[0] : found[-1] + 1] if len(found) else []


def main_text(html: str | None) -> str:
    """The article's blocks joined by an empty line; empty if the page has none."""
    lines = blocks(html or "")
    total = sum(b.plain for b in lines)

    def left_out(part: Part, long: bool) -> bool:
        """Whether a part is around the article indeed: it is the body if it holds most of the page's text."""
        return 2 * part.plain <= total or part.long and long or not part.wrapper and part.plain < BODY

    open_ = [b for b in lines if not any(left_out(p, True) for p in b.parts)]
    if sum(len(b.text) * ARTICLE_WEIGHT if b.article else b.plain for b in open_) < SURGE:
        # Next to nothing is left, so even a long notice or dialog may be the body.
        open_ = [b for b in lines if not any(left_out(p, False) for p in b.parts)]
    return "\n\n".join(b.text for b in _between(open_))


def extract_main_text(pages: DataFrame, html: str = "html", keep: Sequence[str] = (), key: str = "page_id") -> DataFrame:
    """Main text of every page: ``key``, the columns in ``keep``, and text, empty for null, empty or text-free pages.

    One row comes out for each row, repeated or not; other columns are left out.
    """
    kept = pages.select(key, *keep, html)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                text = pa.array([main_text(h.as_py()) for h in part.columns[-1]], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], text], [*part.schema.names[:-1], "text"])

    return kept.mapInArrow(run, f"{fields}, text string")
