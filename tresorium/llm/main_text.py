"""The main text of web pages, found by how text is distributed over their lines.

Markup is stripped first, together with elements that never hold an article: menus, page
headers and footers, sidebars, notices, adverts, forms, scripts and comments.  Every
block element that remains is one line.  Text lengths are summed over a sliding window of
lines; the main text begins where the sums surge and ends where they dive to nothing.
Lines that only hold links weigh nothing, and the borders of containers count as empty
lines.  Inside an ``article`` or ``main`` element neither rule applies, so that an article
stays whole, however short its paragraphs are.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tresorium.session import ship_package

#: Lines that are summed at once; as many empty lines end a stretch of text.
WINDOW = 3
#: A stretch is main text if its highest sum reaches this share of the page's highest.
SURGE = 1 / 3

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|</?[a-zA-Z][^>]*>?""", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|style|aria-hidden|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_SPACES = re.compile("[\x20\x09-\x0d\xa0]+")

_BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main nav ol option p pre section summary table tbody td tfoot th thead tr ul".split())
_CONTAINERS = frozenset("aside blockquote details div dl fieldset footer form header nav ol section table ul".split())
#: Elements whose content is never shown as text of the page.
_UNSEEN = frozenset("head title script style template textarea iframe noscript svg math object audio video canvas".split())
#: Elements that hold no article.
_ASIDE = frozenset("nav header footer aside form button select menu dialog".split())
#: Parts of class names and ids that mark an element as no article.
_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts adsense banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies copyright "
    "disclaimer disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup "
    "promo promotion recommended related respond search share sharing sidebar signup social sponsor sponsored subscribe subscription teaser "
    "toolbar widget".split())
_ASIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split())
#: First parts of names that say what an element is near to, or that its header belongs to an article.
_NEUTRAL = frozenset("has with without no article content entry main post story".split())
#: These can't have their class believed: they hold the article, or their end tags may be missing.
_TRUSTED = frozenset("html body main li dd dt tr td th thead tbody tfoot option".split())


def _is_aside(name: str, attributes: str, in_article: bool) -> bool:
    if name in _ASIDE:
        return not (name == "header" and in_article)
    if name in _TRUSTED or not attributes:
        return False
    for key, *values in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values)
        if key == "hidden" or (key == "aria-hidden" and value == "true") or (key == "style" and "display:none" in value.replace(" ", "")):
            return True
        if key == "role" and value in _ASIDE_ROLES:
            return True
        if key in ("class", "id"):
            for word in value.split():
                parts = [p.lower() for p in _NAME_PART.findall(word)]
                if parts and (parts[0] in _ASIDE_NAMES or (parts[-1] in _ASIDE_NAMES and not (parts[0] in _NEUTRAL and parts[-1] in ("header", "sidebar")))):
                    return True
    return False


def _end_of(page: str, name: str, start: int) -> int:
    """Where the element whose content begins at ``start`` ends; without an end tag, at the next article or the end of the page."""
    if name == "p":
        found = re.compile(r"</?(?:p|div|article|section|h[1-6]|ul|ol|table|footer)\b", re.I).search(page, start)
        return found.start() if found else len(page)
    depth = 1
    for tag in re.compile(rf"<(/?){re.escape(name)}\b[^>]*>?", re.I).finditer(page, start):
        depth += -1 if tag[1] else 1
        if not depth:
            return tag.end()
        if name in _UNSEEN:
            depth = 1
    found = re.compile(r"<(?:body|main|article)\b", re.I).search(page, start)
    return found.start() if found else len(page)


def page_lines(page: str) -> list[tuple[str, int, bool]]:
    """Lines of a page without markup: text, weight, and whether an article holds it; empty lines mark borders of containers."""
    lines, text, linked = [], [], 0
    article, seen, depth, links, at = "", False, 0, 0, 0

    def end_line() -> None:
        nonlocal linked
        line = _SPACES.sub(" ", html.unescape("".join(text))).strip(" ")
        if line:
            lines.append((line, len(line) if article else max(0, len(line) - linked), bool(article)))
        text.clear()
        linked = 0

    while tag := _TAG.search(page, at):
        piece = page[at:tag.start()]
        text.append(piece)
        linked += len(piece) if links else 0
        at = tag.end()
        if not tag[2]:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if not closing and not tag[3].endswith("/"):
            if name in _UNSEEN or _is_aside(name, tag[3], bool(article)):
                end = _end_of(page, name, at)
                # A form or a wrapper around the whole page holds the first article too.
                if seen or name in _UNSEEN or name in ("nav", "aside", "footer") or not re.search(r"<(?:main|article)\b", page[at:end], re.I):
                    if name in _BLOCKS or name in _UNSEEN:
                        end_line()
                    at = end
                    continue
        if name == "a":
            links = 0 if closing else 1
        if name not in _BLOCKS:
            continue
        end_line()
        if name in ("article", "main"):
            if not article and not closing:
                lines += [("", 0, False)] * WINDOW
                article, seen, depth = name, True, 1
            elif name == article:
                depth += -1 if closing else 1
                if not depth:
                    article = ""
                    lines += [("", 0, False)] * WINDOW
        elif name in _CONTAINERS and not article:
            lines.append(("", 0, False))
    text.append(page[at:])
    end_line()
    return lines


def main_text(page: str | None) -> str:
    """The main text of one page; empty if it has none."""
    lines = page_lines(page or "")
    if any(inside for text, _, inside in lines if text):
        # Text beside an article isn't the article.
        lines = [line if line[2] else ("", 0, False) for line in lines]
    totals = np.cumsum([0] * WINDOW + [weight for _, weight, _ in lines] + [0] * WINDOW)
    sums = totals[WINDOW:] - totals[:-WINDOW]
    # A sum leaves zero with the first line of a stretch, and returns to it a window after the last.
    turns = np.flatnonzero(np.diff(np.concatenate([[0], sums > 0, [0]])))
    kept = []
    for surge, dive in zip(turns[::2], turns[1::2]):
        if sums[surge:dive].max() >= SURGE * sums.max():
            kept += [text for text, _, _ in lines[surge:dive - WINDOW + 1] if text]
    return " ".join(kept)


def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text, na_action=None)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html_col`` in ``text_col``, which replaces a column of that name.

    Null and empty pages, and pages of nothing but menus and the like, give an empty text.
    A page without any markup is one line and stays whole.
    """
    ship_package(pages.sparkSession)
    return pages.withColumn(text_col, F.pandas_udf(_main_texts, "string")(F.col(html_col)))
