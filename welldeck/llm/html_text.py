"""Extracts the main text of web pages with a tree-structured graphical model.

Every block element of a page is a node: a frame around content, content, or something
else such as a menu. Two kinds of factors tie these labels to the page: how well a node's
tag, names, length and share of link text suit each, and how a child's label follows its
parent's (menus hold no content). Messages run
from the leaves up to the root and back down, which gives each node's exact
probability of being content, given the whole page.

The factors are counts from labelled pages, on top of prior counts for element and
class names that are in common use for menus, adverts and the like.
"""

from __future__ import annotations

import html
import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welldeck.llm.text_batches import map_texts

#: Labelled pages that training may use; larger tables are sampled by a hash of the id.
TRAINING_PAGES = 4_000
#: How many observations a name of the lists below counts for before training.
PRIOR_COUNT = 50.0
#: Share of a label's observations that follow those of all labels together: plain text elements also occur in
#: menus and comments, however rarely the labelled pages show it. Listed tags and names speak for themselves.
POOLED = 0.5
FRAME, CONTENT, OTHER = LABELS = range(3)

CONTENT_TAGS = ("article", "main", "p", "blockquote", "pre", "h1", "h2", "h3")
OTHER_TAGS = ("head", "title", "nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "fieldset", "label")
CONTENT_NAMES = ("article", "articlebody", "content", "entry", "main", "post", "story")
OTHER_NAMES = (
    "ad", "ads", "advert", "advertisement", "alert", "author", "banner", "breadcrumb", "breadcrumbs", "byline", "comment",
    "comments", "consent", "cookie", "cookies", "disqus", "footer", "form", "gdpr", "header", "login", "masthead", "menu",
    "meta", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promoted",
    "related", "replies", "reply", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored",
    "subscribe", "tags", "toolbar", "widget")
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split())
#: An opening tag ends an open element of these kinds, as authors may leave out the closing tag.
ENDS_OPEN = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
             "option": ("option",)}
#: Elements that end a paragraph left open.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center dialog div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu "
    "nav ol p pre section table ul".split())
#: Elements that keep a search for an open element from going further up.
SCOPES = frozenset("html body table ul ol dl select button".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]{0,60}+)|<[!?]", re.I | re.S)
#: The rest of a tag, in which a quoted value may hold any character.
_TAG_REST = re.compile(r"""((?:[^>"']+|"[^"]*"|'[^']*')*+)>""")
_QUOTED = re.compile(r"""("[^"]*"|'[^']*')|["']""")
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass
class Node:
    tag: str
    names: frozenset[str]
    parent: int
    chars: int = 0
    link_chars: int = 0

    def features(self) -> list[str]:
        """Discrete observations that the model scores."""
        length = min(4, int(math.log(1 + self.chars, 4)))
        return [f"tag {self.tag}", *(f"name {n}" for n in self.names), f"length {length}",
                f"links {4 * self.link_chars // self.chars if self.chars else 5}"]


def _inside(at: int, starts: list[int], ends: list[int]) -> bool:
    k = bisect_right(starts, at) - 1
    return k >= 0 and at < ends[k]


class TagEnds:
    """Finds the ends of a page's tags. Where a quote is left open, a tag has no end. All tags
    that run into the same open quote are then settled by one search, so that the time
    stays in proportion to the page."""

    def __init__(self, page: str):
        self.page, self.last = page, page.rfind(">")
        self.endless: list[tuple[int, int, list[int], list[int]]] = []  # start, open quote, quoted values' starts and ends

    def find(self, at: int) -> re.Match | None:
        if at > self.last or any(a <= at <= b and not _inside(at, starts, ends) for a, b, starts, ends in self.endless):
            return None
        rest = _TAG_REST.match(self.page, at)
        if rest is None:
            starts, ends, stop = [], [], len(self.page)
            for m in _QUOTED.finditer(self.page, at):
                if not m[1]:
                    stop = m.start()
                    break
                starts.append(m.start() + 1)
                ends.append(m.end())
            self.endless.append((at, stop, starts, ends))
        return rest


class OpenElements:
    """The elements open at a point of a page, each with its nearest node, and where each kind of them is."""

    def __init__(self):
        self.stack: list[tuple[str, int]] = [("page", 0)]
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.scopes: list[int] = []

    def open(self, tag: str, node: int) -> None:
        self.places[tag].append(len(self.stack))
        if tag in SCOPES:
            self.scopes.append(len(self.stack))
        self.stack.append((tag, node))

    def close(self, tags: Iterable[str], in_scope: bool = False) -> None:
        """Closes the innermost element of these kinds and all within it; with ``in_scope``,
        only if no element that limits the search is open within it."""
        place = max((self.places[t][-1] for t in tags if self.places[t]), default=0)
        if not place or (in_scope and self.scopes and self.scopes[-1] > place):
            return
        while len(self.stack) > place:
            tag, _ = self.stack.pop()
            self.places[tag].pop()
            if tag in SCOPES:
                self.scopes.pop()

    @property
    def node(self) -> int:
        return self.stack[-1][1]


def parse_page(page: str) -> tuple[list[Node], list[tuple[int, int, str]]]:
    """Block elements in page order, and texts as (node, block number, text)."""
    nodes, texts = [Node("page", frozenset(), -1)], []
    elements, tag_ends = OpenElements(), TagEnds(page)
    block = at = 0

    def add_text(text: str) -> None:
        if text and not text.isspace():
            text = html.unescape(text) if "&" in text else text
            node = nodes[elements.node]
            node.chars += len(text)
            node.link_chars += len(text) if elements.places["a"] else 0
        texts.append((elements.node, block, text))

    m = _MARKUP.search(page)
    while m:
        names, end = "", m.end()
        if m[3]:
            rest = tag_ends.find(end)
            names, end = (rest[1], rest.end()) if rest else ("", 0)
        elif end - m.start() == 2:  # a declaration
            end = page.find(">", end) + 1 if end <= tag_ends.last else 0
        if not end:  # no tag after all
            m = _MARKUP.search(page, m.start() + 1)
            continue
        if m.start() > at:
            add_text(page[at:m.start()])
        at = end
        if m[3]:
            tag = m[3].lower()
            if tag == "br":
                texts.append((elements.node, block, " "))
            if tag not in INLINE_TAGS:
                block += 1
            if m[2]:
                elements.close((tag,))
            else:
                if tag in ENDS_PARAGRAPH:
                    elements.close(("p",), in_scope=True)
                if tag in ENDS_OPEN:
                    elements.close(ENDS_OPEN[tag], in_scope=True)
                if tag in INLINE_TAGS and tag not in VOID_TAGS:
                    elements.open(tag, elements.node)
                elif tag not in VOID_TAGS:
                    named = " ".join(a or b or c for a, b, c in _NAMES.findall(names)) if names else ""
                    nodes.append(Node(tag, frozenset(re.findall(r"[a-z]+", named.lower())), elements.node))
                    elements.open(tag, len(nodes) - 1)
        m = _MARKUP.search(page, at)
    if at < len(page):
        add_text(page[at:])
    return nodes, texts


@dataclass
class PageModel:
    """``likelihood``: of a feature under each label. ``follow[parent][child]``:
    probability of a child's label given its parent's."""

    likelihood: dict[str, tuple[float, ...]]
    follow: tuple[tuple[float, ...], ...]
    known: dict[tuple[str, ...], list[float]] = field(default_factory=dict)

    def _weights(self, node: Node) -> list[float]:
        features = node.features()
        weights = self.known.get(key := tuple(features))
        if weights is None:
            weights = [1.0] * len(LABELS)
            for f in features:
                weights = [w * x for w, x in zip(weights, self.likelihood.get(f, (1.0,) * len(LABELS)))]
            weights = [max(w / max(weights), 1e-15) for w in weights]
            if len(self.known) < 100_000:
                self.known[key] = weights
        return weights

    def content_probabilities(self, nodes: list[Node]) -> list[float]:
        """Marginals by sum-product: children come after their parents in ``nodes``."""
        follow = self.follow
        up = [self._weights(node) for node in nodes]  # what a node and all below it say
        sent = [up[0]] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            a, b, c = up[i]
            sent[i] = m = [x * a + y * b + z * c for x, y, z in follow]
            joined = [x * y for x, y in zip(up[nodes[i].parent], m)]
            top = max(joined)
            up[nodes[i].parent] = [max(x / top, 1e-30) for x in joined]
        beliefs = [[1.0, 0.0, 0.0]]  # the page as a whole is a frame
        for i in range(1, len(nodes)):
            rest = [b / m for b, m in zip(beliefs[nodes[i].parent], sent[i])]
            found = [u * (rest[0] * x + rest[1] * y + rest[2] * z) for u, x, y, z in zip(up[i], *follow)]
            total = sum(found)
            beliefs.append([x / total for x in found])
        return [b[CONTENT] for b in beliefs]

    def main_text(self, page: str) -> str:
        nodes, texts = parse_page(page)
        content = self.content_probabilities(nodes)
        blocks: dict[int, list[str]] = {}
        for node, block, text in texts:
            if content[node] > 0.5:
                blocks.setdefault(block, []).append(text)
        joined = (" ".join("".join(parts).split()) for parts in blocks.values())
        return "\n".join(x for x in joined if x)


def marked_labels(nodes: list[Node]) -> list[int] | None:
    """Labels of a page that marks its own main text: what lies in an ``article``, or in
    an element with that role, is content, but for parts with a tag or name of
    another kind; elements around content are frames. None for pages without such a mark."""
    labels = []
    for node in nodes:
        inside = node.parent >= 0 and labels[node.parent] == CONTENT
        marked = node.tag == "article" or not node.names.isdisjoint(("article", "articlebody"))
        fits = node.tag not in OTHER_TAGS and node.names.isdisjoint(OTHER_NAMES)
        labels.append(CONTENT if (inside or marked) and fits else OTHER)
    for i in range(len(nodes) - 1, 0, -1):
        if labels[i] != OTHER and labels[nodes[i].parent] == OTHER:
            labels[nodes[i].parent] = FRAME
    return labels if CONTENT in labels else None


def train_page_model(pages: DataFrame, *, html_col: str = "html", id_col: str = "page_id", max_pages: int = TRAINING_PAGES) -> PageModel:
    """Counts the factors over pages that mark their main text, ``max_pages`` at most.
    Without any such page the model rests on the prior counts."""
    chosen = pages.where(F.col(html_col).isNotNull()).select(F.xxhash64(id_col).alias("order"), F.xxhash64(html_col).alias("page"))
    last = chosen.orderBy("order", "page").limit(max_pages).agg(F.max("order")).first()[0]
    sample = pages.where(F.xxhash64(id_col) <= F.lit(last)) if last is not None else pages.limit(0)

    def start() -> Callable[[list[bytes]], list]:
        def work(texts: list[bytes]) -> list:
            made = []
            for page in texts:
                seen: Counter[str] = Counter()
                nodes, _ = parse_page(page.decode())
                labels = marked_labels(nodes)
                for node, label in zip(nodes[1:], labels[1:]) if labels else ():
                    seen.update(f"{label} {f}" for f in node.features())
                    seen[f"follow {labels[node.parent]} {label}"] += 1
                    seen[f"{label} all"] += 1
                made.append(list(seen.items()))
            return [[[{"name": k, "n": n} for k, n in x] for x in made]]
        return work

    counted = map_texts(sample, html_col, "counts array<struct<name:string,n:long>>", start, keep=[]).select(
        F.inline("counts")).groupBy("name").agg(F.sum("n").alias("n"))
    # Tags and names of the sampled pages: max_pages bounds them.
    counts = Counter({r["name"]: float(r["n"]) for r in counted.collect()})
    for label, kind, names in ((CONTENT, "tag", CONTENT_TAGS), (OTHER, "tag", OTHER_TAGS), (CONTENT, "name", CONTENT_NAMES),
                               (OTHER, "name", OTHER_NAMES), (FRAME, "tag", ("html", "body", "div", "section"))):
        for name in names:
            counts[f"{label} {kind} {name}"] += PRIOR_COUNT
    for label in LABELS:
        counts[f"{label} all"] += 10 * PRIOR_COUNT
        counts[f"follow {label} {label}"] += PRIOR_COUNT
    counts[f"follow {FRAME} {CONTENT}"] += PRIOR_COUNT
    counts[f"follow {FRAME} {OTHER}"] += PRIOR_COUNT
    every = sum(counts[f"{label} all"] for label in LABELS)
    likelihood = {}
    listed = {"tag article", "name articlebody"} | {f"tag {t}" for t in OTHER_TAGS} | {f"name {n}" for n in OTHER_NAMES}
    for f in {k[2:] for k in counts if k[0].isdigit() and k[2:] != "all"}:
        pooled = sum(counts[f"{label} {f}"] for label in LABELS) / every
        share = 1e-12 if f in listed else POOLED
        likelihood[f] = tuple((1 - share) * counts[f"{label} {f}"] / counts[f"{label} all"] + share * pooled for label in LABELS)
    follow = []
    for parent, possible in ((FRAME, LABELS), (CONTENT, (CONTENT, OTHER)), (OTHER, (OTHER,))):
        row = [counts[f"follow {parent} {c}"] for c in LABELS]
        follow.append(tuple(max(1e-9, 0.7 * n / sum(row) + 0.3 * (c in possible) / len(possible)) for c, n in enumerate(row)))
    return PageModel(likelihood, tuple(follow))


def main_texts(pages: DataFrame, model: PageModel, *, html_col: str = "html", keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """``keep`` columns of ``pages`` (default: all but the markup) with the main text:
    blocks in page order, one per line, character references decoded, white space
    within a block as one space. Null and empty pages have an empty text. A column
    of ``pages`` named like the result is left out."""
    def start() -> Callable[[list[bytes]], list]:
        return lambda texts: [[model.main_text(x.decode()) for x in texts]]

    keep = [c for c in ([c for c in pages.columns if c != html_col] if keep is None else keep) if c.lower() != text.lower()]
    return map_texts(pages, html_col, f"`{text}` string", start, keep)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page of ``pages``, and its length in characters."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return main_texts(pages, train_page_model(pages), keep=["page_id", "url"]).withColumn("n_chars", F.length("text").cast("long"))
