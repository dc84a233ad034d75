"""Main text of web pages by their distribution of line blocks.

A page is stripped to lines: one for each block of its markup, with the text that a
reader sees and its length. Menus, forms, notices and the like leave lines of length
zero. The lengths are summed over a sliding window of lines. The main text starts where
the sum surges and ends where it dives, so a short heading next to paragraphs stays,
while a few words alone among menus go. A long menu or advert between two paragraphs
parts the text into several such stretches, and all of them are kept. If the markup of a
page names the article, only its lines count, each enough for a surge.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from planar.llm.textbatch import pieces

#: Lines in a window; stretches of text that are closer count as one.
WINDOW = 4
#: Characters in a window that make a surge, or this share of the fullest window if that is less.
SURGE, SURGE_SHARE = 40, 1 / 8
#: Part of a line's text inside links from which on it is a menu and has no weight.
MAX_LINK_SHARE = 0.6

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^"'>]|"[^"]*"|'[^']*')*+)>|<[/!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*)>""", re.S)
_RAW = {name: re.compile(rf"</{name}\b[^>]*>", re.I) for name in ("script", "style", "textarea", "title", "noscript", "template", "iframe")}
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
              "span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_BOILERPLATE = set("nav footer aside form dialog menu button select svg object".split())
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Names of elements that hold no article text, and words that may stand beside them, as in "cookie-bar".
_DULL = set("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar cookie cookies consent notice "
            "notices comment comments respond menu nav navbar navigation breadcrumb breadcrumbs related share sharing social newsletter "
            "subscribe popup modal footer contentinfo complementary".split())
_BESIDE = set("area articles bar block bottom box button buttons container content form global group header icons inner item items left "
              "links list main media outer overlay page panel post posts primary right secondary section signup site slot stories thread "
              "top unit widget wrap wrapper".split())
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)


def _is_dull(attributes: str) -> bool:
    """Whether an element is hidden or bears a name made up of dull words only: "ad-slot" is dull, "ad-spending" is not."""
    for name in " ".join(filter(None, (value for found in _NAMES.findall(attributes) for value in found))).lower().split():
        words = {word for word in re.split(r"[-_\d]+", name) if word}
        if words & _DULL and words <= _DULL | _BESIDE:
            return True
    return bool(_HIDDEN.search(attributes))


def page_lines(page: str) -> list[tuple[str, int, bool]]:
    """The lines of a page: text, weight and whether it lies in the article."""
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    linked = article = skipped = 0
    skipping, in_link, at = "", False, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            dull = skipping or linked > MAX_LINK_SHARE * len(text) and not article
            lines.append((text, 0 if dull else len(text), article > 0))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text.strip()) * in_link

    # No markup ends behind the last bracket, and looking for its end there from every tag would take forever.
    last = page.rfind(">") + 1
    while match := _MARKUP.search(page, at, last):
        add(page[at:match.start()])
        at = match.end()
        if at == last and match[0].startswith("<!--") and not match[0].endswith("-->"):
            at = len(page)
        name = (match[2] or match[5] or "").lower()
        if not name:
            continue
        closing, attributes = bool(match[1] or match[4]), match[3] or match[6] or ""
        if name in _INLINE and not (skipping == name or not closing and name not in _VOID and _is_dull(attributes)):
            in_link = not closing if name == "a" else in_link
            if name == "br":
                parts.append(" ")
            continue
        close()
        if name in _RAW and not closing:
            end = _RAW[name].search(page, at, last)
            at = end.end() if end else len(page)
        elif name in ("article", "main") and not (skipping and article) and (closing or not _is_dull(attributes)):
            # An article inside something unclosed or wrongly named still counts, unless one is already open.
            article = max(0, article + (-1 if closing else 1))
            skipping, skipped = "", 0
        elif skipping:
            skipped += (name == skipping) * (-1 if closing else 1)
            skipping = skipping if skipped else ""
        elif not closing and name not in _VOID and not attributes.endswith("/") and name not in ("html", "body") and (
                name in _BOILERPLATE or name == "header" and not article or _is_dull(attributes)):
            skipping, skipped = name, 1
    add(page[at:])
    close()
    return lines


def main_text(page: str | None) -> str:
    """The main text of one page, its blocks parted by an empty line; empty if there is none."""
    lines = page_lines(page or "")
    if any(weight and inside for _, weight, inside in lines):
        lines = [(text, weight and inside and weight + SURGE, inside) for text, weight, inside in lines]
    weights = np.array([weight for _, weight, _ in lines], dtype=np.int64)
    if not weights.any():
        return ""
    window = np.ones(WINDOW, dtype=np.int64)
    sums = np.convolve(weights, window)
    full = sums >= min(SURGE, SURGE_SHARE * sums.max())
    # A line lies between a surge and a dive if any window that holds it is full.
    between = np.convolve(full, window, "valid") > 0
    return "\n\n".join(text for (text, weight, _), kept in zip(lines, between) if kept and weight)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url and main text of every page; ``text`` is empty for null, empty or textless pages.

    Pages are read whole, whatever their length, and repeated pages give repeated rows.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "html"):
            texts = [main_text(page) for page in piece.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([piece.column("page_id"), piece.column("url"), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
