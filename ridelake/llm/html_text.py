"""The main text of web pages, by a graphical model over the page's element tree.

Every element is either content or not. An element's own features give each
state a potential, and each parent-child pair prefers certain combinations.
Because elements form a tree, one sum-product pass of messages upward and one
downward yield the exact probability that an element is content; its text is
kept when that is at least one half.

Both potentials are trained on labelled pages by maximum likelihood: the gradient
is the difference between the labels and the marginals that the same messages give.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridelake.llm.fitting import climb
from ridelake.llm.labelled_pages import OTHER, labelled_pages
from ridelake.llm.text import map_texts

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset(
    "script style noscript template title head svg iframe object select option textarea annotation annotation-xml".split()
)
RAW = frozenset("script style textarea title noscript template iframe".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody "
    "td tfoot th thead tr ul".split()
)
# Start tags that end an open element of the first set, looking no further than the second.
CLOSES = {
    "li": (frozenset(["li"]), frozenset("ul ol menu".split())),
    "dt": (frozenset("dt dd".split()), frozenset(["dl"])),
    "dd": (frozenset("dt dd".split()), frozenset(["dl"])),
    "tr": (frozenset("tr td th".split()), frozenset(["table"])),
    "td": (frozenset("td th".split()), frozenset("tr table".split())),
    "th": (frozenset("td th".split()), frozenset("tr table".split())),
    "option": (frozenset(["option"]), frozenset(["select"])),
}
# What begins at a "<": a comment, something else that a browser skips, or a tag's name.
MARKUP = re.compile(r"<(?:(!--)|([!?]|/(?![a-zA-Z]))|(/?)([a-zA-Z][^\s/>]*))")
COMMENT = re.compile(r"-?>|.*?(?:--!?>|\Z)", re.DOTALL)
SPACES = re.compile(r"[\s/]*")
ATTRIBUTE = re.compile(
    r"""([^\s/>][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)(?:"|\Z)|'([^']*)(?:'|\Z)|([^\s>]*)))?""", re.DOTALL
)
NAME = re.compile(r"[a-z]+")
INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Bound of log-odds before they are raised to odds.
LIMIT = 50.0


@dataclass
class Element:
    """An element of the tree: a block, or an inline element that carries names."""

    tag: str
    names: frozenset[str]
    parent: int
    hidden: bool
    chars: int = 0
    linked: int = 0


def read_attributes(page: str, at: int) -> tuple[dict[str, str], int]:
    """A tag's attributes from ``at`` on, in lower case, and where the tag ends.

    Reads forward, name by name, as browsers do: quotes count only around a whole
    value. Of a repeated attribute the first counts. An unclosed tag takes the
    rest of the page.
    """
    given: dict[str, str] = {}
    while True:
        at = SPACES.match(page, at).end()
        if at >= len(page) or page[at] == ">":
            return given, at + 1
        found = ATTRIBUTE.match(page, at)
        given.setdefault(found[1].lower(), (found[2] or found[3] or found[4] or "").lower())
        at = found.end()


def parse(page: str) -> tuple[list[Element], list[tuple[int, int, str]]]:
    """The page's elements, parents first, and its text as ``(element, block, text)`` in page order.

    Plain inline elements count as part of the element around them.

    Unclosed and wrongly nested tags are read as browsers do for the common
    cases: a block ends an open paragraph, list items and cells end each other,
    and an end tag closes everything opened inside its element.

    Formulas often come twice: as MathML, and drawn in an element hidden from
    screen readers. The MathML is kept then.
    """
    elements = [Element("html", frozenset(), -1, False)]
    # Open tags, with the element each belongs to and whether it is within a link.
    open_: list[tuple[str, int, bool]] = [("html", 0, False)]
    depths = Counter()  # how many of each are open
    pieces: list[tuple[int, int, str]] = []
    # Elements hidden from screen readers, and inline elements around MathML.
    unread: set[int] = set()
    formulas: set[int] = set()
    block = at = 0

    def add(raw: str) -> None:
        _, owner, link = open_[-1]
        element = elements[owner]
        if raw and not element.hidden:
            text = html.unescape(raw)
            pieces.append((owner, block, text))
            size = len(text.strip())
            element.chars += size
            element.linked += size * link

    def innermost(tags: frozenset[str], until: frozenset[str] = frozenset()) -> int:
        if any(depths[t] for t in tags):
            for i in range(len(open_) - 1, 0, -1):
                if open_[i][0] in tags:
                    return i
                if open_[i][0] in until:
                    return 0
        return 0

    def close(depth: int) -> None:
        depths.subtract(tag for tag, _, _ in open_[depth:])
        del open_[depth:]

    while (found := MARKUP.search(page, at)) is not None:
        add(page[at : found.start()])
        comment, skipped, ends, name = found.groups()
        if comment:
            at = COMMENT.match(page, found.end()).end()
            continue
        if skipped:
            at = page.find(">", found.end()) + 1 or len(page)
            continue
        given, at = read_attributes(page, found.end())
        tag = name.lower()
        if tag in BLOCKS:
            block += 1
        if ends:
            if depth := innermost(frozenset([tag])):
                close(depth)
            continue
        if tag == "br":
            add(" ")
        if tag in VOID or tag == "html":
            continue
        if tag in BLOCKS and depths["p"] and open_[depth := innermost(BLOCKS)][0] == "p":
            close(depth)
        if tag in CLOSES and (depth := innermost(*CLOSES[tag])):
            close(depth)
        _, parent, link = open_[-1]
        names = frozenset(NAME.findall(" ".join(given.get(k, "") for k in ("class", "id", "role", "itemprop"))))
        # MathML is made invisible where a picture shows the formula.
        invisible = "mathml" not in names and bool(INVISIBLE.search(given.get("style", "")))
        hidden = tag in HIDDEN or "hidden" in given or invisible
        silent = given.get("aria-hidden") == "true"
        owner = parent
        if tag in BLOCKS or names or hidden or silent:
            elements.append(Element(tag, names, parent, hidden or elements[parent].hidden))
            owner = len(elements) - 1
            if silent:
                unread.add(owner)
        if tag == "math" and not elements[owner].hidden:
            around = owner
            while elements[around].tag not in BLOCKS and around not in unread:
                formulas.add(around)
                around = elements[around].parent
        if tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(page, at)
            at = read_attributes(page, end.end())[1] if end else len(page)
        else:
            depths[tag] += 1
            open_.append((tag, owner, link or tag == "a"))
    add(page[at:])
    if formulas and unread:
        for i, e in enumerate(elements[1:], 1):
            if elements[e.parent].hidden or (i in unread and e.parent in formulas):
                e.hidden, e.chars, e.linked = True, 0, 0
        pieces = [p for p in pieces if not elements[p[0]].hidden]
    return elements, pieces


def features(elements: list[Element]) -> list[list[str]]:
    """What an element's potential depends on: its tag, names and the shape of the text in it."""
    chars, linked = [e.chars for e in elements], [e.linked for e in elements]
    for i in range(len(elements) - 1, 0, -1):
        parent = elements[i].parent
        chars[parent] += chars[i]
        linked[parent] += linked[i]
    return [
        [
            f"tag {e.tag}",
            f"length {min(chars[i].bit_length(), 10)}",
            f"links {4 * linked[i] // max(1, chars[i])}",
            *(f"name {n}" for n in e.names),
        ]
        for i, e in enumerate(elements)
    ]


@dataclass
class Potentials:
    """Log-odds of content by feature, and the logarithm of each (parent, child) pair's potential."""

    weights: dict[str, float]
    base: float
    pair: list[list[float]]

    def log_odds(self, elements: list[Element]) -> list[float]:
        """The log-odds that each element is content, exact for the tree."""
        (off_off, off_on), (on_off, on_on) = [[exp(v) for v in row] for row in self.pair]
        below = [self.base + sum(self.weights.get(f, 0.0) for f in found) for found in features(elements)]
        # Upward: each element tells its parent what it and all below it say about the parent.
        sent = [0.0] * len(below)
        for i in range(len(below) - 1, 0, -1):
            odds = exp(min(LIMIT, max(-LIMIT, below[i])))
            sent[i] = log((on_on * odds + on_off) / (off_on * odds + off_off))
            below[elements[i].parent] += sent[i]
        # Downward: each parent tells its child what all others say about the child.
        belief = below[:1]
        for i in range(1, len(below)):
            odds = exp(min(LIMIT, max(-LIMIT, belief[elements[i].parent] - sent[i])))
            belief.append(below[i] + log((on_on * odds + off_on) / (on_off * odds + off_off)))
        return belief


def _unlabelled(elements: list[Element], labels: list[bool]) -> list[Element]:
    """Move the elements' labels from their names to ``labels``.

    An element is what the innermost labelled one around it is, or else content.
    """
    start = len(labels)
    for i, e in enumerate(elements):
        inherited = labels[start + e.parent] if i else True
        labels.append(inherited and OTHER not in e.names)
        e.names -= {OTHER}
    return elements


def train(pages: list[str], penalty: float = 0.5, steps: int = 400, rate: float = 0.1) -> Potentials:
    """Fit the potentials to pages whose regions carry a label among their class names.

    Passes the messages of all pages at once, a level of the trees at a time.
    """
    found, labels, parents, depths = [], [], [], []
    for page in pages:
        elements, _ = parse(page)
        start = len(labels)
        found += features(_unlabelled(elements, labels))
        for i, e in enumerate(elements):
            parents.append(start + e.parent if i else -1)
            depths.append(depths[start + e.parent] + 1 if i else 0)
    place = {f: i for i, f in enumerate(sorted({f for fs in found for f in fs}))}
    rows = np.repeat(np.arange(len(found)), [len(fs) for fs in found])
    columns = np.array([place[f] for fs in found for f in fs])
    y, parent, depth = np.array(labels, float), np.array(parents), np.array(depths)
    levels = [np.flatnonzero(depth == d) for d in range(1, depth.max() + 1)]
    inner = np.flatnonzero(depth > 0)
    states = np.stack([(1 - y), y], axis=1)
    seen = states[parent[inner]].T @ states[inner]

    def gradient(w: np.ndarray) -> np.ndarray:
        pair = np.exp(w[-4:]).reshape(2, 2)
        below = np.bincount(rows, w[columns], len(found)) + w[-5]
        sent = np.zeros_like(below)
        for level in reversed(levels):
            odds = np.exp(np.clip(below[level], -LIMIT, LIMIT))
            sent[level] = np.log((pair[1, 1] * odds + pair[1, 0]) / (pair[0, 1] * odds + pair[0, 0]))
            np.add.at(below, parent[level], sent[level])
        belief = below.copy()
        for level in levels:
            odds = np.exp(np.clip(belief[parent[level]] - sent[level], -LIMIT, LIMIT))
            belief[level] += np.log((pair[1, 1] * odds + pair[0, 1]) / (pair[1, 0] * odds + pair[0, 0]))
        missing = y - 1 / (1 + np.exp(-np.clip(belief, -LIMIT, LIMIT)))
        above = np.exp(np.clip(belief[parent[inner]] - sent[inner], -LIMIT, LIMIT))
        own = np.exp(np.clip(below[inner], -LIMIT, LIMIT))
        joint = np.stack([pair[0, 0] + 0 * own, pair[0, 1] * own, pair[1, 0] * above, pair[1, 1] * above * own])
        by_feature = np.bincount(columns, missing[rows], len(place))
        by_pair = seen.ravel() - (joint / joint.sum(axis=0)).sum(axis=1)
        return np.concatenate([by_feature, [missing.sum()], by_pair]) - penalty * w

    w = climb(gradient, len(place) + 5, steps, rate)
    return Potentials(dict(zip(place, w.tolist())), float(w[-5]), w[-4:].reshape(2, 2).tolist())


@lru_cache(maxsize=1)
def default_potentials() -> Potentials:
    """Potentials trained on the library's own labelled pages."""
    return train(labelled_pages())


def main_text(page: str, potentials: Potentials) -> str:
    """The text of all content elements: a line per block, white space within it made single spaces."""
    elements, pieces = parse(page)
    plain = len(elements) == 1
    content = [plain or odds >= 0 for odds in potentials.log_odds(elements)]
    blocks: dict[int, list[str]] = {}
    for owner, block, text in pieces:
        if content[owner]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_text(
    pages: DataFrame, id_col: str = "page_id", html_col: str = "html", potentials: Potentials | None = None
) -> DataFrame:
    """``id_col, text``: the main text of every page, from its whole HTML.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and comments are left out, character references decoded.

    - A null or empty page, and one without main text, gives an empty text.
    - Broken markup is read as far as it goes; plain text without tags is one block.
    - Rows that repeat an id each get their text; an empty table stays empty.
    """
    model = potentials or default_potentials()

    def extracted(texts: list[str]) -> dict[str, pa.Array]:
        return {"text": pa.array([main_text(t, model) for t in texts], pa.string())}

    return map_texts(pages, id_col, html_col, "text string", extracted).withColumnRenamed("id", id_col)
