"""The main text of web pages, by a minimum cut between content and boilerplate.

A page is read as a row of text blocks. A small logistic model gives each block the cost of
calling it content and of calling it boilerplate. Blocks next to each other, and blocks with
the same parent in the page's tree, are costly to part. The labelling with the least total cost
is a minimum cut, found by maximum flow; the blocks on the content side are the text.
"""

from __future__ import annotations

import functools
import html
import math
import re
from collections import deque
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Comments, declarations, tags, and text up to the next of them. A "<" that starts none is text.
_PARTS = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|\Z)|[^<]+|<", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_QUOTED = re.compile(r"\"[^\"]*\"|'[^']*'")
_HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)", re.I)
_STYLE = re.compile(r"(?:^|\s)style\s*=\s*(\"[^\"]*\"|'[^']*'|\S+)", re.I)
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)

# Elements whose content is never shown as text.
UNSEEN = frozenset("script style noscript template head title svg math iframe object canvas select option textarea button datalist".split())
# Of these, elements that hold anything but tags, up to their own end tag.
RAW = frozenset("script style title textarea iframe noscript".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span "
                   "strike strong sub sup time tt u var wbr br".split())
BOILERPLATE_TAGS = frozenset("nav footer header aside form menu dialog fieldset".split())
CONTENT_TAGS = frozenset("article main".split())
# Words that name parts around the text, as the last one of a class, id or role.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "discussion disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice notices pager "
    "pagination popup promo promoted promotion related replies reply respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe subscription tags toolbar topbar widget widgets".split())
# Last words that leave it to the one before them what a part is, as in "share-buttons".
PLAIN_NAMES = frozenset("area bar block body bottom box button buttons container content form icon icons inner item items left link links list "
                        "main menu outer panel posts right section text title top wrap wrapper".split())
# Words of names that tell what a part has beside it or lacks, as in "has-sidebar".
STATES = frozenset("has no with without".split())
# These hold the text itself, and their names often tell of the whole page.
UNNAMED = frozenset("html body main article".split())
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

FEATURES = ("bias", "in a boilerplate element", "in an article or main element", "share of linked text",
            "log of text length", "heading", "sentence marks per word", "list item or table cell")
# Weights before any page is seen: what these parts mean on the web at large.
PRIOR = np.array([-0.5, -6.0, 3.0, -3.0, 0.35, 0.5, 0.5, -0.3])
PRIOR_STRENGTH = 20.0
NEIGHBOUR_COST = 0.4
SIBLING_COST = 0.4


@dataclass
class Block:
    """A run of text between block-level tags."""

    text: str
    parent: int
    features: list[float] = field(default_factory=list)


@dataclass
class _Element:
    tag: str
    number: int
    boilerplate: bool
    content: bool
    unseen: bool
    inner: int = 0  # open inline elements of the same tag within, which are not on the stack


def _is_boilerplate(tag: str, attributes: str) -> bool:
    if tag in BOILERPLATE_TAGS or tag in UNNAMED:
        return tag in BOILERPLATE_TAGS
    return any(_names_boilerplate(name) for found in _NAMES.finditer(attributes) for name in (found[1] or found[2] or found[3] or "").split())


def _is_hidden(attributes: str) -> bool:
    """Whether an element has the attribute or class ``hidden``, or a style that does not show it.
    The words may also stand in other values, such as a title, where they mean nothing."""
    lower = attributes.lower()
    if "hidden" in lower and (_HIDDEN.search(_QUOTED.sub('""', attributes)) or any(
            "hidden" in (found[1] or found[2] or found[3] or "").lower().split() for found in _NAMES.finditer(attributes))):
        return True
    return "style" in lower and any(_NOT_SHOWN.search(found[1]) for found in _STYLE.finditer(attributes))


def _frames_page(page: str, start: int) -> bool:
    """Whether the form that starts here spans most of the page: some sites wrap all of it in one."""
    end = re.compile(r"</form\b", re.I).search(page, start)
    return 2 * ((end.start() if end else len(page)) - start) > len(page)


@functools.lru_cache(10_000)
def _names_boilerplate(name: str) -> bool:
    words = [word.lower() for word in _NAME_WORDS.findall(name) if len(word) > 1]
    if not words or STATES.intersection(words):
        return False
    while words[-1] in PLAIN_NAMES and words[-1] not in BOILERPLATE_NAMES and len(words) > 1:
        words.pop()
    return name.lower() in BOILERPLATE_NAMES or words[-1] in BOILERPLATE_NAMES


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, white space and character references resolved.

    Open and stray tags are tolerated: an end tag closes the elements inside its own, and one
    that closes nothing is skipped. Cut-off markup at the end of a page is dropped.
    """
    top = _Element("", 0, False, False, False)
    stack, count, blocks = [top], 0, []
    pieces: list[str] = []
    linked = links = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            here, words = stack[-1], text.count(" ") + 1
            marks = sum(map(text.count, ".,;:!?"))
            blocks.append(Block(text, here.number, [
                1.0, float(here.boilerplate), float(here.content and not here.boilerplate), min(1.0, linked / len(text)),
                math.log1p(len(text)), float(here.tag in ("h1", "h2", "h3")), min(1.0, marks / words),
                float(here.tag in ("li", "td", "th"))]))
        pieces.clear()
        linked = 0

    at = 0
    while at < len(page):
        part = _PARTS.match(page, at)
        at = part.end()
        tag = (part[2] or "").lower()
        if not tag:
            if part[0][0] != "<" or part[0] == "<":
                if not stack[-1].unseen:
                    pieces.append(part[0])
                    linked += len(part[0]) if links else 0
            continue
        if tag == "form" and not part[1] and _frames_page(page, at):
            continue
        same = next((e for e in reversed(stack) if e.tag == tag), None)
        passing = (same is None or same.inner > 0) if part[1] else not _is_boilerplate(tag, part[3])
        if tag == "br":
            pieces.append(" ")
        elif tag in INLINE and passing:
            if same and not part[3].endswith("/"):
                same.inner += -1 if part[1] else 1
            if tag == "a":
                links = 0 if part[1] else 1
        elif part[1]:
            if same:
                close_block()
                while stack.pop().tag != tag:
                    pass
        else:
            close_block()
            if tag in ("p", "li", "td", "th", "tr", "dt", "dd") and stack[-1].tag == tag:
                stack.pop()  # these end where the next one starts
            if tag in VOID or part[3].endswith("/"):
                continue
            count += 1
            outer = stack[-1]
            content = outer.content or tag in CONTENT_TAGS
            stack.append(_Element(tag, count, outer.boilerplate or _is_boilerplate(tag, part[3]), content,
                                  outer.unseen or tag in UNSEEN or _is_hidden(part[3])))
            if tag in RAW:
                end = re.compile(rf"</{tag}\b", re.I).search(page, at)
                at = end.start() if end else len(page)
    close_block()
    return blocks


def minimum_cut(content: np.ndarray, boilerplate: np.ndarray, edges: dict[tuple[int, int], float]) -> np.ndarray:
    """Which nodes are content in the cheapest labelling: ``content[i]`` is the cost of calling i
    content, ``boilerplate[i]`` of the other, and each of ``edges`` costs if its ends differ.

    Augments along shortest paths between nodes with flow to give and nodes that can still take
    it, starting from those of which there are fewer. Where a search finds no partner, all edges
    around it are full. No later path can lead through there, so it is never searched again.
    """
    spare = (boilerplate - content).tolist()  # over 0: flow from the source that is not used yet
    near: list[dict[int, float]] = [{} for _ in spare]
    for (a, b), cost in edges.items():
        near[a][b] = near[a].get(b, 0.0) + cost
        near[b][a] = near[b].get(a, 0.0) + cost
    tiny = 1e-9
    giving, taking = ([i for i, s in enumerate(spare) if s * sign > tiny] for sign in (1, -1))
    forward = len(giving) <= len(taking)
    sign = 1 if forward else -1
    closed = [False] * len(spare)
    for start in giving if forward else taking:
        while spare[start] * sign > tiny and not closed[start]:
            came, line, end = {start: start}, deque([start]), None
            while line and end is None:
                one = line.popleft()
                for other in near[one]:
                    if other not in came and not closed[other] and (near[one][other] if forward else near[other][one]) > tiny:
                        came[other] = one
                        if spare[other] * sign < -tiny:
                            end = other
                            break
                        line.append(other)
            if end is None:
                for one in came:
                    closed[one] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            steps = [(b, a) if forward else (a, b) for a, b in zip(path, path[1:], strict=False)]
            flow = min(abs(spare[start]), abs(spare[end]), *(near[a][b] for a, b in steps))
            spare[start] -= sign * flow
            spare[end] += sign * flow
            for a, b in steps:
                near[a][b] -= flow
                near[b][a] += flow

    reached = {i for i, s in enumerate(spare) if s > tiny}
    line = deque(reached)
    while line:
        one = line.popleft()
        for other, room in near[one].items():
            if room > tiny and other not in reached:
                reached.add(other)
                line.append(other)
    return np.array([i in reached for i in range(len(spare))], bool)


def main_text(page: str, weights: np.ndarray = PRIOR) -> str:
    """The content blocks of a page, joined by line feeds; empty if it has none."""
    blocks = page_blocks(page)
    if not blocks:
        return ""
    odds = np.array([b.features for b in blocks]) @ weights
    edges = {(i, i + 1): NEIGHBOUR_COST for i in range(len(blocks) - 1)}
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if block.parent in last:
            edge = (last[block.parent], i)
            edges[edge] = edges.get(edge, 0.0) + SIBLING_COST
        last[block.parent] = i
    content = minimum_cut(np.logaddexp(0, -odds), np.logaddexp(0, odds), edges)
    return "\n".join(b.text for b, keep in zip(blocks, content, strict=True) if keep)


def fit_weights(pages: list[str]) -> np.ndarray:
    """Weights of the block model, from pages that mark their own content with an article or main
    element: blocks inside it, but not in a boilerplate element within, are content.

    The mark itself is no input while fitting, so its weight stays at the prior's. The prior
    keeps the weights near :data:`PRIOR` where pages say little.
    """
    rows = [b.features for page in pages if (blocks := page_blocks(page)) and any(b.features[2] for b in blocks) for b in blocks]
    weights = PRIOR.copy()
    if not rows:
        return weights
    x = np.array(rows)
    y = x[:, 2].copy()
    x[:, 2] = 0
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - PRIOR_STRENGTH * (weights - PRIOR)
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + PRIOR_STRENGTH * np.eye(len(PRIOR)), slope)
    return weights


def extract_main_text(pages: DataFrame, html_col: str = "html", id_cols: tuple[str, ...] = ("page_id", "url"),
                      fitted_pages: int = 300) -> DataFrame:
    """``id_cols``, ``text`` and ``n_chars`` (its code points) of every page.

    The block model is fitted on ``fitted_pages`` different pages, those with the smallest hashes
    of their HTML. A null or empty page has an empty text. Repeated rows give equal results.
    """
    hashed = pages.where(F.col(html_col).isNotNull()).select(F.col(html_col).alias("page"), F.xxhash64(html_col).alias("place"))
    places = [row.place for row in hashed.select("place").distinct().orderBy("place").limit(fitted_pages).collect()]
    some = hashed.where(F.col("place") <= max(places)).groupBy("place").agg(F.min("page").alias("page")).collect() if places else []
    weights = fit_weights(sorted(row.page for row in some))

    def texts(column: pd.Series) -> pd.Series:
        return column.map(lambda page: main_text(page or "", weights))

    return (pages.select(*id_cols, F.pandas_udf(texts, "string")(html_col).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
