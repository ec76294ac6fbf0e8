"""The main text of web pages, by the distribution of text over blocks of lines.

Markup is stripped so that every block element becomes a line. The lengths of ``WINDOW`` lines
in a row are added up; where the sum surges from nothing a passage begins, and where it dives
back to nothing it ends. Text in links and in the page's furniture (menus, forms, adverts,
comments and the like) has no length, so it cannot start or carry on a passage, and
furniture is left out of one that runs around it.

An article or main element only tells how far a passage found in it reaches: linked headlines, lists of
links and short lines beside it in that element belong to it. If such an element with a passage holds more text than
any passage outside, the passages outside are the site's.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3
# Characters in a window from which a passage counts, unless the page has none so long.
SURGE = 80

BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
                   "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split())
SPACES = frozenset("br td th option".split())
RAW = frozenset("script style textarea title noscript template iframe svg object select head".split())
FURNITURE = frozenset("nav aside footer form menu button dialog fieldset".split())
ARTICLE = frozenset(("article", "main"))
# Elements of running text; whatever they are named, they are not furniture.
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre figure figcaption table tr td th li dt dd math a b i em strong code".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright dialog disqus form login menu modal nav navbar navigation newsletter notice pager pagination popup promo related "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
HEAD_WORDS = frozenset("header footer masthead".split())

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*)>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FURNITURE or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("body", "html") or tag in ARTICLE:
        return False
    if tag in PROSE:
        return bool(_HIDDEN.search(attributes))
    words = {w for found in _NAMES.findall(attributes) for w in re.split(r"[^a-z0-9]+", "".join(found).lower())}
    return bool(words & FURNITURE_WORDS) or (not in_article and bool(words & HEAD_WORDS)) or bool(_HIDDEN.search(attributes))


def text_lines(page: str) -> list[tuple[str, int, int]]:
    """The page's lines as ``(text, characters outside links, number of the article around it or 0)``; furniture is an empty line."""
    lines: list[tuple[str, int, int]] = []
    parts: list[str] = []
    plain = article = articles = links = depth = at = 0
    skipped = ""  # the open furniture element, and in depth how many of its name are open

    def close() -> None:
        nonlocal plain
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append((text, plain, articles if article else 0))
        parts.clear()
        plain = 0

    while True:
        tag = _TAG.search(page, at)
        text = page[at:tag.start() if tag else len(page)]
        if text and not skipped:
            parts.append(text)
            plain += 0 if links else len(text.strip())
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        ends = bool(tag[1])
        if name in RAW and not ends:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page) if name in ("script", "style") else at
            continue
        if skipped:
            if name == skipped:
                depth += -1 if ends else 1
            if depth and not (name in ARTICLE and not ends) and not (name == "body" and ends):
                continue
            was_end, skipped = name == skipped, ""
            if was_end:
                continue
        if name in BLOCKS:
            close()
        elif name in SPACES:
            parts.append(" ")
        if not ends and _is_furniture(name, tag[3], article > 0):
            close()
            lines.append(("", 0, articles if article else 0))
            if not tag[3].endswith("/"):
                skipped, depth = name, 1
        elif name == "a":
            links = 0 if ends else 1
        elif name in ARTICLE:
            articles += not article and not ends
            article = max(0, article + (-1 if ends else 1))
    close()
    return lines


def passages(length: np.ndarray) -> list[tuple[int, int, int]]:
    """``(first line, end, most characters in a window)`` of each run of lines between a surge and a dive."""
    sums = np.convolve(length, np.ones(WINDOW, np.int64))[WINDOW - 1:]  # of each line and those after it
    found, at = [], 0
    while at < len(length):
        if not length[at]:
            at += 1
            continue
        dives = np.flatnonzero(sums[at:] == 0)
        end = at + int(dives[0]) if len(dives) else len(length)
        found.append((at, end, int(sums[at:end].max())))
        at = end
    return found


def main_text(page: str | None) -> str:
    """The page's main text: its blocks in page order, joined by an empty line; empty if there is none."""
    lines = text_lines(page or "")
    length = np.array([n for _, n, _ in lines], np.int64)
    around = np.array([article for *_, article in lines], np.int64)
    if not length.any():
        return "\n\n".join(text for text, _, article in lines if text and article)
    cuts = [0, *(np.flatnonzero(np.diff(around)) + 1), len(lines)]
    found = [(lo + at, lo + end, most) for lo, hi in zip(cuts, cuts[1:]) for at, end, most in passages(length[lo:hi])]
    least = min(SURGE, max(most for *_, most in found))
    found = [(at, end) for at, end, most in found if most >= least]
    # An article counts with all its text.
    longest = max(found, key=lambda span: length[around == around[span[0]] if around[span[0]] else slice(*span)].sum())
    kept = np.isin(around, [around[at] for at, _ in found if around[at]])
    if not around[longest[0]]:
        for at, end in found:
            kept[at:end] = True
    return "\n\n".join(text for (text, *_), keep in zip(lines, kept) if text and keep)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id, url, text)`` of every page; a NULL or empty page has an empty text.

    Repeated pages each get a row, and no rows give none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["id", "url", "text"])

    return pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.col(html_col).cast("string").alias("html")).mapInArrow(run, "id long, url string, text string")
