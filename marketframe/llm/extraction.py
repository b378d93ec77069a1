"""The main text of web pages, separated from boilerplate by a minimum cut.

A page becomes a row of text blocks. What a block looks like alone (its
elements, their class names, its length, its links) makes it cost something to
call it content or boilerplate. Blocks that follow each other, and those under
the same element, cost something to part, the more the closer they stand in the
page's tree. The labels with the least total cost are a minimum cut, found by
maximum flow. So a one-word paragraph follows the article around it, while an
advert in the middle of it does not.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose text is not shown as text at all.
UNREAD = {"script", "style", "template", "noscript", "title", "svg", "math", "iframe", "object", "canvas", "audio", "video"}
# Elements that stand for something other than the article.
APART = {"nav", "footer", "aside", "menu", "dialog", "button", "select", "textarea", "fieldset", "label", "datalist"}
ARTICLE = {"article", "main"}
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q ruby rb rt rp s samp small span strike strong "
    "sub sup time tt u var wbr img picture source map area".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# A start tag of the left ends an open element of the right.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Words in the class, id or role of an element that stands for boilerplate, or for the article. The names are
# hints: some pages put all they have in a form or in an element whose class says what else the page can do.
APART_NAMES = set(
    "ad ads advert adverts advertisement advertising adsense alert banner bio breadcrumb breadcrumbs comment "
    "comments consent contentinfo cookie cookies copyright disclaimer discussion disqus footer form gdpr login masthead menu "
    "menubar modal nav navbar navigation newsletter notice notification overlay pager pagination paywall popup privacy promo "
    "promotion recommended related replies reply reviews rail search share sharing sidebar signup skip social sponsor sponsored "
    "subscribe subscription tags teaser toc toolbar topbar trending widget".split()
)
ARTICLE_NAMES = set("article articlebody body content entry main post prose story text".split())
# With one of these, a class tells what an element has around it, what it is about or can do, not what it is.
ABOUT_LAYOUT = set("with without has no layout wrapper category tag topic type format status open closed enabled disabled".split())

# Costs, in the units of the classifier's score.
PRIOR, PER_WORD, MOST_WORDS, HEADING, LINKED, IN_ARTICLE, IS_APART = -0.75, 0.1, 30, 0.5, -4.0, 2.0, -10.0
NEARNESS = 2.0

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <(/?)([a-zA-Z][^\s/>]*)((?>[^>"']+|"[^"]*"|'[^']*')*+)> | <[a-zA-Z/!?][^>]*(?:>|\Z)""", re.S | re.X
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_LEGAL = re.compile(r"(?:©|\(c\)|copyright|all rights reserved)(?:\W|\d).{0,200}\Z|copyright\Z", re.I | re.S)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Element:
    tag: str
    in_article: bool
    apart: bool
    hint: int = -1  # the nearest element, this one included, whose name hints at boilerplate
    children: int = -1  # the last block directly under this element


@dataclass
class Hint:
    """An element whose name hints at boilerplate, and what would go with it."""

    above: int
    chars: int = 0  # of text without a further hint or link
    marks: int = 0  # headings and article elements
    holds: bool = True


@dataclass
class Block:
    """A run of text without block-level markup, and the classifier's score for it being content."""

    text: str
    score: float
    near: list[tuple[int, float]] = field(default_factory=list)


def _open(tag: str, attributes: str, parent: Element, hints: list[Hint]) -> Element:
    names = set()
    if "=" in attributes and tag not in ("html", "body"):
        for found in _NAMES.finditer(attributes):
            for name in (found[1] or found[2] or found[3] or "").split():
                words = {word.lower() for word in _NAME_WORDS.findall(name)}
                if not words & ABOUT_LAYOUT:
                    names |= words
    # An article's own header holds its title; one outside of any article is the page's.
    is_header = (tag == "header" or "header" in names) and not (parent.in_article or names & ARTICLE_NAMES)
    in_article = parent.in_article or tag in ARTICLE or bool(names & ARTICLE_NAMES)
    opened = Element(tag, in_article, parent.apart or tag in APART, parent.hint)
    if tag == "form" or is_header or names & APART_NAMES:
        hints.append(Hint(parent.hint))
        opened.hint = len(hints) - 1
    elif (tag in ARTICLE or tag == "h1") and not opened.apart and opened.hint >= 0:
        hints[opened.hint].marks += 1
    return opened


def check_hints(hints: list[Hint], free: int, marks: int) -> None:
    """Give up the hints that would take most of the page with them.

    ``free`` characters and ``marks`` headings or articles are under no hint. A hint
    doesn't hold if far more text goes with it than is left without it, unless the page has
    its headings or articles elsewhere: then it is a long comment or advert. Those that
    enclose most are judged first.
    """
    sizes = [hint.chars for hint in hints]
    for i, hint in reversed(list(enumerate(hints))):
        if hint.above >= 0:
            hints[hint.above].marks += hint.marks
            sizes[hint.above] += sizes[i]
        else:
            marks += hint.marks
    for i in sorted(range(len(hints)), key=lambda i: -sizes[i]):
        hint = hints[i]
        while hint.holds and hint.chars > 2 * free and (hint.marks or not marks):
            hint.holds = False
            if hint.above < 0:
                free += hint.chars
                break
            hints[hint.above].chars += hint.chars
            hint = hints[hint.above]
    for hint in hints:
        hint.holds |= hint.above >= 0 and hints[hint.above].holds


def blocks(html: str | None) -> list[Block]:
    """All text blocks of a page in page order, with what it costs to part each from earlier ones."""
    html = html or ""
    found: list[Block] = []
    opened = [Element("", False, False)]
    hints: list[Hint] = []
    under: list[int] = []
    free = marks = 0
    parts: list[str] = []
    linked, at, fewest, depth = 0, 0, 1, 1

    def flush() -> None:
        nonlocal linked, fewest, depth, free
        raw = "".join(parts)
        text = " ".join((unescape(raw) if "&" in raw else raw).split())
        if text:
            own, above = opened[-1], opened[-2] if len(opened) > 1 else opened[-1]
            score = PRIOR + PER_WORD * min(text.count(" ") + 1, MOST_WORDS) + LINKED * min(linked / len(raw), 1)
            score += HEADING * (own.tag in ("h1", "h2", "h3")) + IN_ARTICLE * own.in_article
            is_apart = own.apart or (not own.in_article and bool(_LEGAL.match(text)))
            score += IS_APART * is_apart
            if not is_apart:
                free += (len(raw) - linked) * (own.hint < 0)
                if own.hint >= 0:
                    hints[own.hint].chars += len(raw) - linked
            under.append(-1 if is_apart else own.hint)
            block = Block(text, score)
            if found:
                block.near.append((len(found) - 1, NEARNESS / max(depth + len(opened) - 2 * fewest, 1)))
            if 0 <= above.children < len(found) - 1:
                block.near.append((above.children, NEARNESS / 2))
            above.children = len(found)
            found.append(block)
            fewest = depth = len(opened)
        parts.clear()
        linked = 0

    def close(down_to: int) -> None:
        nonlocal fewest
        del opened[down_to:]
        fewest = min(fewest, down_to)

    links = 0
    while at < len(html):
        markup = _MARKUP.search(html, at)
        text = html[at : markup.start() if markup else len(html)]
        parts.append(text)
        linked += len(text) * (links > 0)
        if not markup:
            break
        at = markup.end()
        tag = (markup[2] or "").lower()
        if not tag:
            continue
        if tag == "a":
            links = 0 if markup[1] else 1
        elif tag == "br":
            parts.append(" ")
        elif tag in UNREAD:
            if not markup[1] and not markup[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                at = end.end() if end else len(html)
        elif tag not in INLINE:
            flush()
            if markup[1]:
                level = next((i for i in range(len(opened) - 1, 0, -1) if opened[i].tag == tag), 0)
                if level:
                    close(level)
            elif tag not in VOID:
                if opened[-1].tag == "p" or opened[-1].tag in ENDS.get(tag, ()):
                    close(len(opened) - 1)
                opened.append(_open(tag, markup[3], opened[-1], hints))
                marks += (tag in ARTICLE or tag == "h1") and not opened[-1].apart and opened[-1].hint < 0
    flush()
    check_hints(hints, free, marks)
    for block, hint in zip(found, under):
        block.score += IS_APART * (hint >= 0 and hints[hint].holds)
    return found


def least_cut(scores: list[float], near: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes are content in the labelling of least cost.

    A node costs its score if it is labelled against the score's sign; two nodes
    in ``near`` cost the third number if labelled differently. Flow goes from
    positive to negative scores; what can still be reached from a positive score
    that is not used up is content. Ties are boilerplate.
    """
    room: list[dict[int, float]] = [{} for _ in scores]
    for i, j, cost in near:
        room[i][j] = room[i].get(j, 0.0) + cost
        room[j][i] = room[j].get(i, 0.0) + cost
    left, content, least = list(scores), [False] * len(scores), 1e-9
    for start in range(len(scores)):
        while left[start] > least and not content[start]:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                node = queue.popleft()
                for neighbour, free in room[node].items():
                    # What is content already leads to no negative score that has room.
                    if free > least and neighbour not in came and not content[neighbour]:
                        came[neighbour] = node
                        queue.append(neighbour)
                        if left[neighbour] < -least:
                            end = neighbour
                            break
            if end is None:
                for node in came:
                    content[node] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            steps = [(path[i + 1], path[i]) for i in range(len(path) - 1)]
            flow = min(left[start], -left[end], *(room[i][j] for i, j in steps))
            left[start] -= flow
            left[end] += flow
            for i, j in steps:
                room[i][j] -= flow
                room[j][i] += flow
    return content


def main_text(html: str | None) -> str:
    """A page's content blocks, joined by single spaces. Null and empty pages have none."""
    found = blocks(html)
    near = [(j, i, cost) for i, block in enumerate(found) for j, cost in block.near]
    content = least_cut([block.score for block in found], near)
    return " ".join(block.text for block, kept in zip(found, content) if kept)


def extract(html: Column | str) -> Column:
    """The main text of each page of a column."""

    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return texts(html)
