"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text.  A classifier gives each block a cost for being called
boilerplate and one for being called content; these are the capacities to the two terminals.
Blocks that follow each other in the page or within one element are tied by smoothness edges.  The
minimum cut, found as a maximum flow, then separates content from boilerplate.

The classifier is a logistic regression.  It learns from pages that mark their article by an element of
its own, and starts from weights that serve for pages of any kind.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse.llm.common import texts

#: Elements whose content is never text of the page.
_HIDDEN = "script|style|noscript|template|title|textarea|select|button|iframe|object|svg|math|canvas|audio|video"
_ATTRIBUTES = r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+"
#: Of the hidden elements only svg and math can close themselves.
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/]){_ATTRIBUTES}(?<=/)>|<({_HIDDEN})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>?"
    rf"|<(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})>?",
    re.DOTALL | re.IGNORECASE,
)
#: Elements that don't break a line of text.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag may be left out, and the open ones that a new one closes.
_CLOSES = {
    "p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "option": {"option"},
    "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "tr": {"tr", "td", "th", "p"},
}
_BOILERPLATE = frozenset("nav footer aside form menu dialog head".split())
_CONTENT = frozenset("article main".split())
_BAD_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|copyright|disqus|footer|gdpr|header|login|masthead|menu|modal|nav\w*|newsletter|notices?|overlay|"
    r"pagination|popup|promo\w*|recommend\w*|related|replies|respond|shar(?:e|ing)|sidebar|signup|skip|social|sponsor\w*|subscribe|tags|toolbar|widget)(?=$|[\s_-])", re.IGNORECASE)
_GOOD_NAME = re.compile(r"(?:^|[\s_-])(?:article|body|content|entry|main|post|story|text)(?=$|[\s_-])", re.IGNORECASE)
_NAMES = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden|\shidden(?:\s|=|$)", re.IGNORECASE)
_SPACE = re.compile(r"\s+")

FIXED = 1000.0
IN_ARTICLE = 4.0
SMOOTHNESS = 1.0
TRAINING_PAGES = 2000
#: What speaks for a block being content: a constant, its length, its share of link text, an end of a sentence, being a
#: heading or quotation, a copyright sign, and elements around it whose names tell of content or of boilerplate.
START_WEIGHTS = np.array([-1.5, 0.8, -4.0, 0.7, 0.7, -3.0, 2.0, -7.0])
PRIOR_BLOCKS = 20.0


@dataclass
class Block:
    text: str
    parent: int
    linked: float
    tag: str
    landmark: float = 0.0
    good: int = 0
    bad: int = 0
    around: tuple = ()


@dataclass
class Element:
    tag: str
    parent: int
    names: str
    hidden: bool
    size: int = 0


def _surroundings(elements: list[Element], found: list[Block]) -> None:
    """Tell each block what the elements around it say about it.

    The article is the article or main element with the most text outside links, else the first h1.
    Elements around it hold the page, so it says nothing if they are forms or have names of boilerplate.
    """
    for b in found:
        elements[b.parent].size += int(len(b.text) * (1 - b.linked))
    for e in reversed(elements[1:]):
        elements[e.parent].size += e.size
    marked = [i for i, e in enumerate(elements) if e.tag in _CONTENT]
    at = max(marked, key=lambda i: elements[i].size) if marked else next((i for i, e in enumerate(elements) if e.tag == "h1"), 0)
    around = set()
    while at:
        around.add(at)
        at = elements[at].parent
    said = [(0.0, 0, 0)]
    for i, e in enumerate(elements[1:], 1):
        landmark, good, bad = said[e.parent]
        inside = landmark >= IN_ARTICLE
        if e.hidden or (e.tag in _BOILERPLATE and not (e.tag == "form" and i in around)) or (e.tag == "header" and not inside):
            landmark -= FIXED
        elif e.tag in _CONTENT:
            landmark += IN_ARTICLE
        elif e.names:
            bad += i not in around and e.tag != "header" and bool(_BAD_NAME.search(e.names))
            good += not bad and bool(_GOOD_NAME.search(e.names))
        said.append((landmark, min(good, 1), min(bad, 1)))
    for b in found:
        b.around = (elements[b.parent].parent, *said[b.parent])
        b.landmark, b.good, b.bad = said[b.parent]


def blocks(html: str) -> list[Block]:
    """The page's text, cut where an element starts or ends that isn't part of a line."""
    out: list[Block] = []
    elements = [Element("", 0, "", False)]
    stack = [("", 0)]
    opened: Counter[str] = Counter()
    parts: list[str] = []
    size = linked = anchor = at = 0

    def close() -> None:
        nonlocal size, linked
        if parts and (text := _SPACE.sub(" ", unescape("".join(parts))).strip()):
            tag, element = stack[-1]
            out.append(Block(text, element, linked / size if size else 0.0, tag))
        parts.clear()
        size = linked = 0

    def add(text: str) -> None:
        nonlocal size, linked
        if text:
            parts.append(text)
            size += len(text)
            linked += len(text) * (anchor > 0)

    for m in _TOKEN.finditer(html):
        add(html[at : m.start()])
        at = m.end()
        if not (tag := (m[3] or "").lower()):
            continue
        if tag == "a":
            anchor = 0 if m[2] else 1
        if tag == "br":
            add(" ")
        if tag in _INLINE or tag in _VOID:
            continue
        close()
        if m[2]:
            left = opened[tag] - 1
            while opened[tag] > left >= 0:
                opened[stack.pop()[0]] -= 1
        elif not m[4].endswith("/"):
            while stack[-1][0] in _CLOSES.get(tag, ()):
                opened[stack.pop()[0]] -= 1
            names = " ".join(next(filter(None, n), "") for n in _NAMES.findall(m[4])) if m[4] else ""
            elements.append(Element(tag, stack[-1][1], names, bool(_HIDDEN_STYLE.search(m[4]))))
            stack.append((tag, len(elements) - 1))
            opened[tag] += 1
    add(html[at:])
    close()
    _surroundings(elements, out)
    return out


def features(block: Block) -> list[float]:
    """What the classifier sees of a block, in the order of ``START_WEIGHTS``."""
    words = block.text.count(" ") + 1
    return [1.0, min(3.0, math.log(words)), block.linked, block.text[-1] in ".!?:;\"”»…", block.tag in ("h1", "h2", "h3", "h4", "pre", "blockquote"), block.text[0] == "©", block.good, block.bad]


def scores_of(found: list[Block], weights: np.ndarray) -> list[float]:
    """Log-odds that each block is content."""
    return (np.array([features(b) for b in found], float) @ weights + [b.landmark for b in found]).tolist()


def train(pages: DataFrame, html: str = "html", n_pages: int = TRAINING_PAGES) -> np.ndarray:
    """Weights learned from up to ``n_pages`` pages that hold an article or main element.

    Text inside that element counts as content and text outside as boilerplate; parts of it whose names
    tell of boilerplate are left out.  The weights stay near ``START_WEIGHTS`` where the pages say little.
    """

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for page in texts(batch.column(0)):
                found = blocks(page)
                if any(b.landmark == IN_ARTICLE for b in found):
                    rows += [[*map(float, features(b)), float(b.landmark > 0)] for b in found if not (b.landmark > 0 and b.bad)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64()))], names=["row"])

    marked = pages.where(F.lower(html).rlike("<(article|main)[\\s>]")).select(F.col(html).alias("_html")).limit(n_pages)
    rows = np.array([r.row for r in marked.mapInArrow(examples, "row array<double>").collect()]).reshape(-1, len(START_WEIGHTS) + 1)
    x, y, w = rows[:, :-1], rows[:, -1], START_WEIGHTS.copy()
    for _ in range(20):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - PRIOR_BLOCKS * (w - START_WEIGHTS)
        w = w + np.linalg.solve((x.T * (p * (1 - p))) @ x + PRIOR_BLOCKS * np.eye(len(w)), slope)
    return w


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the content side of the minimum cut.

    The flow that runs straight through a node to the other terminal is taken out first, so a node
    is left with its score as capacity to one terminal.  The rest is pushed along shortest paths,
    level by level.
    """
    n = len(scores)
    to: list[int] = []
    room: list[float] = []
    near: list[list[int]] = [[] for _ in range(n)]
    for a, b, w in edges:
        near[a].append(len(to))
        near[b].append(len(to) + 1)
        to += (b, a)
        room += (w, w)
    spare = list(scores)
    while True:
        level = [0 if s > 1e-9 else -1 for s in spare]
        queue = deque(i for i in range(n) if level[i] == 0)
        reached = False
        while queue:
            i = queue.popleft()
            reached |= spare[i] < -1e-9
            for e in near[i]:
                if room[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[i] + 1
                    queue.append(to[e])
        if not reached:
            return [x >= 0 for x in level]
        following = [0] * n
        for source in range(n):
            path: list[int] = []
            while spare[source] > 1e-9 and level[source] == 0:
                i = to[path[-1]] if path else source
                if spare[i] < -1e-9:
                    flow = min(spare[source], -spare[i], *(room[e] for e in path))
                    for e in path:
                        room[e] -= flow
                        room[e ^ 1] += flow
                    spare[source] -= flow
                    spare[i] += flow
                    path.clear()
                    continue
                while following[i] < len(near[i]):
                    e = near[i][following[i]]
                    if room[e] > 1e-9 and level[to[e]] == level[i] + 1:
                        path.append(e)
                        break
                    following[i] += 1
                else:
                    if not path:
                        break
                    path.pop()
                    following[to[path[-1]] if path else source] += 1


def main_text(html: str, weights: np.ndarray = START_WEIGHTS) -> str:
    """The content blocks of a page, joined by single spaces; empty if it has none."""
    found = blocks(html)
    if not found:
        return ""
    scores = scores_of(found, weights)
    edges, last = [], {}
    for i, b in enumerate(found):
        if i:
            edges.append((i - 1, i, SMOOTHNESS if found[i - 1].around == b.around else SMOOTHNESS / 4))
        if last.get(b.parent, i - 1) != i - 1:
            edges.append((last[b.parent], i, SMOOTHNESS))
        last[b.parent] = i
    if not any(s > 0 for s in scores):
        return ""
    return " ".join(b.text for b, keep in zip(found, minimum_cut(scores, edges), strict=True) if keep)


def extract_main_text(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ("page_id", "url"), name: str = "text", weights: np.ndarray = START_WEIGHTS) -> DataFrame:
    """The ``keep`` columns of every row with the page's main text; a null page has an empty one.

    ``weights`` come from ``train``.  An empty table gives an empty one.
    """
    schema = T.StructType([*(pages.schema[c] for c in keep), T.StructField(name, T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array([main_text(page, weights) for page in texts(batch.column(len(keep)))], pa.string())], names=schema.names)

    return pages.select(*keep, F.col(html).alias("_html")).mapInArrow(extract, schema)
