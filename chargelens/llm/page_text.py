"""Extract the main text of web pages with a graphical model over the page's tree.

Every block element is a node that is either content or not.  A node's own look
(tag, class and id words, share of link text, amount of text) speaks for one or
the other, and a node tends to agree with its parent.  Messages passed up and
then down the tree give each node's exact probability of being content.  The
weights are learned from labelled pages by making these probabilities match the
labels.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens.llm.labelled_pages import LABELLED_PAGES

BLOCKS = frozenset(
    "html body article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul address".split()
)
SKIPPED = frozenset("script style title template noscript svg iframe object select datalist textarea button canvas annotation audio video".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag of the second kind ends an open element of the first.
ENDS = {"p": BLOCKS, "li": frozenset(["li"]), "dd": frozenset(["dd", "dt"]), "dt": frozenset(["dd", "dt"]), "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"])}

#: Words in class, id and role attributes that page authors use for parts around and of the main text.
AROUND = frozenset(
    "ad ads adv advert advertisement alert author banner bio breadcrumb breadcrumbs byline comment comments consent cookie cookies copyright "
    "cta disclaimer discussion disqus dialog feedback foot footer form gdpr head header login masthead menu meta modal nav navbar navigation "
    "newsletter notice notification pager pagination paywall popup privacy promo promoted promotion rail recommended register related reply "
    "replies respond review reviews search share sharing sidebar signup skip social sponsor sponsored subscribe tags teaser toolbar topbar widget".split()
)
MAIN = frozenset("article articlebody body content entry main post story text".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(r"\s+")


class Node:
    __slots__ = ("tag", "parent", "hints", "chars", "linked", "label", "children")

    def __init__(self, tag: str, parent: int, hints: str, label: int):
        self.tag, self.parent, self.hints, self.label = tag, parent, hints, label
        self.chars = self.linked = self.children = 0


class PageTree(HTMLParser):
    """Block elements of a page in page order, and its text blocks with the element each belongs to."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("html", -1, "", 0)]
        self.texts: list[tuple[int, str]] = []
        self.open: list[tuple[str, int]] = [("html", 0)]
        self.held: list[str] = []
        self.skipped: list[str] = []  # the skipped element and the open ones inside it
        self.links = 0
        self.head = False
        self.feed(html)
        self.close()
        self._end_text()

    def _end_text(self) -> None:
        text = _SPACE.sub(" ", "".join(self.held)).strip()
        self.held = []
        if text:
            node = self.open[-1][1]
            if node == 0:  # bare text of the page stands for a paragraph
                node = len(self.nodes)
                self.nodes.append(Node("p", 0, "", 0))
                self.nodes[node].chars = len(text)
            self.texts.append((node, text))

    def _pop_to(self, depth: int) -> None:
        self._end_text()
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.skipped:
            if tag not in VOID:
                self.skipped.append(tag)
            return
        if tag in SKIPPED:
            self.skipped.append(tag)
        elif tag == "head":  # all that may stand in it is skipped by itself; anything else ends it, as its end tag is optional
            self.head = True
        elif tag == "br":
            self.held.append(" ")
        elif tag == "a":
            self.links += 1
        elif tag in BLOCKS:
            self.head = False
            self._end_text()
            if tag in ("html", "body"):
                return
            if self.open[-1][0] in ENDS and tag in ENDS[self.open[-1][0]]:
                del self.open[-1:]
            self.links = 0
            if tag in VOID:
                return
            parent, given = self.open[-1][1], dict(attrs)
            hints = " ".join(given.get(x) or "" for x in ("class", "id", "role", "itemprop", "aria-label"))
            label = 1 if "data-main" in given else 0 if "data-around" in given else self.nodes[parent].label
            self.open.append((tag, len(self.nodes)))
            self.nodes.append(Node(tag, parent, hints, label))

    def handle_endtag(self, tag: str) -> None:
        if tag == "head" and self.head:
            self.head = False
            self.skipped.clear()
            return
        if self.skipped:
            if tag in self.skipped:  # also ends what was left open inside
                del self.skipped[len(self.skipped) - 1 - self.skipped[::-1].index(tag) :]
                return
            if all(tag != x for x, _ in self.open[1:]):
                return
            self.skipped.clear()  # the element around it ends, and so does a skipped one without an end tag
        if tag == "a":
            self.links = max(0, self.links - 1)
        elif tag in BLOCKS and tag not in ("html", "body"):
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth][0] == tag:
                    self._pop_to(depth)
                    break

    def handle_data(self, data: str) -> None:
        if not self.skipped and not (self.head and data.isspace()):
            self.head = False
            self.held.append(data)
            node, n = self.nodes[self.open[-1][1]], len(data)
            node.chars += n
            node.linked += n * (self.links > 0)


def _features(tree: PageTree) -> list[list[str]]:
    """Names of the features that each node has."""
    nodes = tree.nodes
    chars, linked = [x.chars for x in nodes], [x.linked for x in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        chars[nodes[i].parent] += chars[i]
        linked[nodes[i].parent] += linked[i]
    out = []
    for i, x in enumerate(nodes):
        has = ["any", "tag " + x.tag]
        if x.hints:
            words = {word.lower() for word in _WORD.findall(x.hints)}
            if words & AROUND:
                has.append("named around")
            elif words & MAIN:
                has.append("named main")
        if chars[i] and linked[i] > 0.5 * chars[i]:
            has.append("mostly links")
        has.append("text " + ("none" if not x.chars else "short" if x.chars < 60 else "middle" if x.chars < 250 else "long"))
        if x.tag in ("header", "footer", "aside"):
            has.append(f"{x.tag} in {'main text' if nodes[x.parent].tag in ('article', 'main') else 'page'}")
        out.append(has)
    return out


def content_chances(parents: list[int], own: list[float], agree: tuple[float, float, float]) -> tuple[list[float], np.ndarray]:
    """Each node's probability of being content, by sum-product messages up and then down the tree.

    ``own`` is each node's log odds by its own look.  ``agree`` holds the log potentials of (parent, child) being
    (not, content), (content, not) and (content, content); (not, not) is 0.  Parents come before their children.
    Also returns the summed probabilities of the three pairs, which training needs.
    """
    enter, leave, stay = map(math.exp, agree)
    n = len(parents)
    up, to_parent = list(own), [0.0] * n
    for i in range(n - 1, 0, -1):
        odds = math.exp(min(max(up[i], -50.0), 50.0))
        to_parent[i] = math.log((leave + stay * odds) / (1 + enter * odds))
        up[parents[i]] += to_parent[i]
    chance, pairs = [0.0] * n, np.zeros(3)
    belief = list(up)
    chance[0] = 1 / (1 + math.exp(-min(max(up[0], -50.0), 50.0)))
    for i in range(1, n):
        outside = math.exp(min(max(belief[parents[i]] - to_parent[i], -50.0), 50.0))
        odds = math.exp(min(max(up[i], -50.0), 50.0))
        down = (enter + outside * stay) / (1 + outside * leave)
        belief[i] = up[i] + math.log(down)
        chance[i] = 1 / (1 + math.exp(-min(max(belief[i], -50.0), 50.0)))
        weights = (enter * odds, outside * leave, outside * stay * odds)
        total = 1 + sum(weights)
        pairs += [x / total for x in weights]
    return chance, pairs


@lru_cache(maxsize=1)
def learn_weights(rounds: int = 500) -> tuple[dict[str, float], tuple[float, float, float]]:
    """Feature weights and parent-child potentials under which the labelled pages are most likely."""
    pages = []
    for html in LABELLED_PAGES:
        tree = PageTree(html)
        pages.append(([x.parent for x in tree.nodes], _features(tree), [x.label for x in tree.nodes]))
    names = sorted({f for _, has, _ in pages for node in has for f in node})
    at = {f: i for i, f in enumerate(names)}
    weights, agree = np.zeros(len(names)), np.zeros(3)
    for turn in range(rounds):
        slope, slope_agree = -0.01 * weights, -0.01 * agree
        for parents, has, labels in pages:
            own = [sum(weights[at[f]] for f in node) for node in has]
            chance, pairs = content_chances(parents, own, tuple(agree))
            for node, p, y in zip(has, chance, labels):
                for f in node:
                    slope[at[f]] += y - p
            true = [(labels[p], y) for p, y in zip(parents[1:], labels[1:])]
            slope_agree += np.array([true.count((0, 1)), true.count((1, 0)), true.count((1, 1))]) - pairs
        rate = 0.1 / (1 + turn / 50)
        weights += rate * slope.clip(-5, 5)
        agree += rate * slope_agree.clip(-5, 5)
    return {f: float(weights[i]) for f, i in at.items()}, tuple(map(float, agree))


def main_text(html: str | None, model: tuple[dict[str, float], tuple[float, float, float]]) -> str:
    """The content blocks of a page in page order, two line breaks between them; empty if there are none."""
    if not html:
        return ""
    weights, agree = model
    tree = PageTree(html)
    own = [sum(weights.get(f, 0.0) for f in node) for node in _features(tree)]
    chance, _ = content_chances([x.parent for x in tree.nodes], own, agree)
    if not any(chance[node] > 0.5 for node, _ in tree.texts):  # a plain page: no part of it stands out as a whole
        return "\n\n".join(text for node, text in tree.texts if own[node] > 0)
    return "\n\n".join(text for node, text in tree.texts if chance[node] > 0.5)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page; a NULL or empty page gives an empty text.

    White space inside a block becomes one space.  Scripts, styles and form controls are no text.  Unclosed and
    stray tags are repaired as browsers do in simple cases.  Repeated pages give a row each.
    """
    model = pages.sparkSession.sparkContext.broadcast(learn_weights())

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py(), model.value) for html in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html").mapInArrow(step, "page_id bigint, url string, text string")
