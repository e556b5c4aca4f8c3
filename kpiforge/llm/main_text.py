"""The main text of web pages by tag-path ratios.

Every run of text in a page has a path of tags from the root. Paths that carry the article hold much text and much
punctuation per run; menus and labels hold little of either. The two ratios are smoothed over neighbouring paths, fused,
and compared with a threshold, which marks the content paths. The smallest element that holds all text of content paths,
or the article element around it, is the article, so that short lines within it stay, as do the headings before it. Lists
of links without any content path are menus, whatever they are called, and are left out.

Parts that say by their tag, role or class that they are something else (notices, comments and the like) are left out
first, unless such a name is on a wrapper around the article itself, or the ratios find prose in a part of the article
whose name only suggests labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.common import table

#: Elements whose text is never shown or never part of an article.
LEFT_OUT = frozenset(
    "head title script style noscript template iframe object svg math canvas audio video nav header footer aside form"
    " button select textarea input label fieldset dialog menu".split()
)
#: Elements whose content is plain text up to their end tag.
RAW = frozenset("script style textarea title noscript iframe template".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that flow within a line; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
#: Words in a class, id or role that name a part beside the article.
BESIDE = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored banner promo promotion sidebar aside footer cookie"
    " cookies consent gdpr notice notices notification alert popup modal overlay newsletter subscribe subscription related"
    " recommended comment comments respond reply replies disqus discussion contentinfo complementary widget".split()
)
#: Words that name a part of labels beside the article. Sections of an article may have such names too.
LABELS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs header masthead signup login share sharing social search toolbar"
    " pagination pager copyright legal disclaimer".split()
)
#: An open element of the first kind ends when one of the second kind starts.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"}, "tbody": {"tr", "td", "th", "thead", "tbody"}, "tfoot": {"tr", "td", "th", "tbody"},
}
#: Elements too small to be taken for the whole article.
SMALL = INLINE | frozenset("p li dt dd td th tr h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that may hold a menu, and the number of links from which on they do.
LISTS, MENU_LINKS = frozenset("ul ol dl table div section".split()), 3
SCOPES = frozenset("ul ol dl table article section div body html main".split())
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+[^>]*)(?:>|\Z)", re.S
)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _Element:
    __slots__ = ("tag", "parent", "out", "path", "depth", "beside", "article", "linked", "labels")

    def __init__(self, tag: str, parent: "_Element | None", out: bool, names: str = "", aside: bool = False, labels: bool = False):
        self.tag, self.parent, self.out, self.labels = tag, parent, out, labels
        # A number that stands for the tags and names from the root to here.
        self.path = hash((parent and parent.path, tag, names))
        self.linked = tag == "a" or (parent is not None and parent.linked)
        self.depth = parent.depth + 1 if parent else 0
        whole = tag in ("html", "body", "article", "main")
        # The nearest element, this one included, that is named as a part beside the article, and the nearest article.
        # The page itself may be named after what it shows, such as a page with a sidebar.
        self.beside = self if aside and not whole else parent and parent.beside
        self.article = self if tag in ("article", "main") and not aside else parent and parent.article


def _beside(attributes: str) -> tuple[str, bool, bool]:
    """The names of an element, whether they place it beside the article, and whether they only suggest labels."""
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes))
    found = {word.lower() for word in _WORD.findall(names)}
    aside, labels = not found.isdisjoint(BESIDE), not found.isdisjoint(LABELS)
    return names, aside or labels, labels and not aside


def _runs(html: str) -> Iterator[tuple[_Element, int, str]]:
    """Runs of text outside left-out parts, with their element and the number of their block. End tags may be missing or
    stray, as browsers allow."""
    here, block, at = _Element("", None, False), 0, 0
    # How many elements of each tag are open, so that no search for one goes up a deep page in vain.
    opened: Counter[str] = Counter()

    def leave(last: _Element) -> _Element:
        """Close the open elements up to this one and return the one around it."""
        up = here
        while up is not last.parent:
            opened[up.tag] -= 1
            up = up.parent
        return up

    while at < len(html):
        found = _MARKUP.search(html, at)
        end = found.start() if found else len(html)
        if end > at and not here.out:
            yield here, block, html[at:end]
        if not found:
            return
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        block += tag not in INLINE
        if closing:
            if not opened[tag]:
                continue
            up = here
            while up.parent and up.tag != tag:
                # A stray end tag within a cell or section does not end what surrounds it.
                if tag in INLINE and up.tag not in INLINE:
                    break
                up = up.parent
            if up.parent and up.tag == tag:
                here = leave(up)
            continue
        if tag == "br" and not here.out:
            yield here, block, " "
        if tag in VOID:
            continue
        if tag not in INLINE:
            # A block ends an open paragraph and, by kind, an open item; what is open within them ends too.
            ends, up = CLOSES.get(tag, set()) | {"p"}, here
            while up.parent and up.tag not in SCOPES and any(opened[t] for t in ends):
                if up.tag in ends:
                    here = leave(up)
                up = up.parent
        names, aside, labels = _beside(attributes) if attributes else ("", False, False)
        out = here.out or tag in LEFT_OUT
        if tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            if not here.out and tag not in LEFT_OUT:
                yield here, block, html[at : close.start() if close else len(html)]
            at = close.end() if close else len(html)
            continue
        here = _Element(tag, here, out, names, aside, labels)
        opened[tag] += 1


def _path_ratios(runs: list[tuple[_Element, int, str]]) -> tuple[dict[int, int], np.ndarray, np.ndarray]:
    """The places of all paths in page order, and the characters and the punctuation marks per run of text in each."""
    order: dict[int, int] = {}
    at = np.array([order.setdefault(element.path, len(order)) for element, _, _ in runs])
    number = np.bincount(at)
    text = np.bincount(at, [len(t.strip()) for _, _, t in runs]) / number
    return order, text, np.bincount(at, [len(PUNCTUATION.findall(t)) for _, _, t in runs]) / number


def _without_parts_beside(runs: list[tuple[_Element, int, str]]) -> list[tuple[_Element, int, str]]:
    """The runs outside elements named as parts beside the article. A wrapper around the article may have such a name
    too: it stays if the only article element is in it, or most of the text with little left elsewhere. So does prose
    in a part of the article whose name only suggests labels."""
    own: dict[_Element | None, int] = {None: 0}
    held: dict[_Element, int] = {}
    with_article, article_homes = set(), set()
    for element, _, text in runs:
        size = len(text.strip())
        own[element.beside] = own.get(element.beside, 0) + size
        up = element.beside
        while up:
            held[up] = held.get(up, 0) + size
            up = up.parent.beside
        if size and element.article and element.article.beside not in article_homes:
            up = element.article.beside
            article_homes.add(up)
            while up:
                with_article.add(up)
                up = up.parent.beside
    total, free, stays = sum(own.values()), own[None], {None}
    named = [run for run in runs if run[0].beside and run[0].beside.labels and run[0].beside.parent.article]
    prose = set()
    if named:
        order, text, marks = _path_ratios(runs)
        ratio = text * (1 + marks)
        prose = {e.beside for e, _, _ in named if marks[order[e.path]] >= 1 and ratio[order[e.path]] >= ratio.max() / 50}
    found = None in article_homes
    for part in sorted(held, key=lambda e: e.depth):
        only_article = part in with_article and not found and held[part] > free
        if part.parent.beside in stays and (only_article or part in prose or (2 * held[part] > total and held[part] > 5 * free)):
            stays.add(part)
            free += own.get(part, 0)
            found |= part in article_homes
    return [run for run in runs if run[0].beside in stays]


def _content_paths(runs: list[tuple[_Element, int, str]]) -> set[int]:
    """The paths whose fused ratio reaches the threshold; all, if the page has a single one."""
    order, text, marks = _path_ratios(runs)
    # Neighbours in page order, weighed by a short bell curve.
    bell = np.exp(-np.arange(-1, 2) ** 2 / 0.5)
    share = np.convolve(np.ones(len(order)), bell)[1:-1]
    fused = np.convolve(text, bell)[1:-1] / share * (1 + np.convolve(marks, bell)[1:-1] / share)
    # Text in a path without any of its own, such as blanks between blocks, does not count.
    fused[text == 0] = 0
    return {path for path, k in order.items() if fused[k] > 0 and fused[k] >= min(fused.std(), fused.max())}


def extract(html: str) -> str:
    """The main text: blocks in page order, white space within a block as one blank, blocks separated by an empty line."""
    runs = _without_parts_beside([(element, block, unescape(text)) for element, block, text in _runs(html)])
    if not any(text.strip() for _, _, text in runs):
        return ""
    content = _content_paths(runs)
    # Per element around any text: the characters in content paths, in all, in links, and the number of links.
    held: dict[_Element, list[int]] = {}
    for element, _, text in runs:
        up = element
        while up and up not in held:
            held[up] = [0, 0, 0, 0]
            up = up.parent
        size = len(text.strip())
        own = held[element]
        own[0] += size * (element.path in content)
        own[1] += size
        own[2] += size * element.linked
        own[3] += size > 0 and element.linked
    downwards = sorted(held, key=lambda e: e.depth)
    for element in reversed(downwards[1:]):
        held[element.parent] = [a + b for a, b in zip(held[element.parent], held[element])]
    total = held[downwards[0]][0]
    main = max((e for e in held if held[e][0] == total and e.tag not in SMALL), key=lambda e: e.depth)
    main = main.article or main
    # Whether an element lies in the article, in a heading, and in a menu.
    lies: dict[_Element | None, tuple[bool, bool, bool]] = {None: (False, False, False)}
    for element in downwards:
        inside, heading, menu = lies[element.parent]
        prose, size, linked, links = held[element]
        menu |= element.tag in LISTS and not prose and links >= MENU_LINKS and 10 * linked >= 9 * size
        lies[element] = inside or element is main, heading or element.tag in HEADINGS, menu
    texts: dict[int, list[str]] = {}
    begun = False
    for element, block, text in runs:
        inside, heading, menu = lies[element]
        begun |= inside
        if not menu and (inside or (heading and not begun)):
            texts.setdefault(block, []).append(text)
    joined = (" ".join("".join(parts).split()) for parts in texts.values())
    return "\n\n".join(text for text in joined if text)


def with_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page. A null html is an empty page; a page without text has an empty one."""

    @F.pandas_udf("string")
    def main(html: pd.Series) -> pd.Series:
        return html.fillna("").map(extract)

    return pages.select("page_id", "url", main("html").alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages and its length in characters."""
    return with_main_text(table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
