"""Main text of web pages from flat text blocks.

A page becomes a flat list of text blocks, cut at block-level tags. A block is described by its number
of words, the share of them inside links (link density), the same two figures of its neighbours, and the
kind of the nearest container that says something about its role. A decision tree, grown from the small
table ``labelled_blocks.csv``, tells article text from page furniture: by words and links where no container
settles it.
"""

from __future__ import annotations

import csv
import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from oreline.llm.text import slices

#: What may stand in a tag after its name; quotes count only after an equals sign. Nothing is given back, so that
#: broken pages take no longer.
_REST = r"(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+"
#: Comments, declarations, elements whose content is never text, then any other tag.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|select|svg|annotation|iframe|object|title|button)\b" + _REST +
    r"(?:(?<=/)>(?<!e/>)|>.*?(?:</(?P=raw)\s*>|\Z)|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<attributes>" + _REST + r")(?:>|\Z)", re.S | re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt "
                   "ruby s samp small span strike strong sub sup time tt u var wbr math semantics mrow mi mn mo ms mtext "
                   "mspace msup msub msubsup mover munder munderover mfrac msqrt mroot mstyle mpadded mtable mtr mtd".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
FURNITURE_TAGS = frozenset("nav footer aside head dialog menu".split())
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|gdpr|popup|modal|newsletter|subscribe"
    r"|nav\w*|menu|breadcrumbs?|sidebar|widget|footer|masthead|site-header|share|social|related|recommend\w*|comments?|replies"
    r"|disqus|login|search|pagination|toolbar|contentinfo|complementary|alert)(?=$|[\s_-])", re.I)
#: Words that say where or how something stands. A name of these and furniture words only, such as "cookie-bar", means
#: furniture; one with other words, such as "alert-levels", may as well name a part of the article.
LAYOUT_WORDS = frozenset("area bar block body bottom box button buttons card center column container content desktop fixed float form global "
                         "group has header horizontal icons inline inner item items left links list main mobile module outer page panel posts "
                         "primary region right row secondary section signup site slot stories sticky thread top unit vertical with wrap wrapper".split())
WHITE_SPACE = re.compile(r"\s+")
FEATURES = ("container", "words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after")
#: Kinds of containers, in the order in which they speak against article text.
MAIN, NONE, HINTED, FURNITURE = range(4)
#: A block with so many words outside links is a paragraph.
PARAGRAPH = 20


@dataclass
class Block:
    text: str
    container: int
    words: int
    linked: int


@dataclass
class Region:
    """An element that says something about the text in it: its ``role``, unless it is furniture by a ``doubtful`` sign.

    ``outer`` is the number of the surrounding region, ``depth`` 2 inside <main> and 1 inside <article>,
    ``start`` the number of blocks before it.
    """
    outer: int
    role: int
    doubtful: bool
    depth: int
    start: int


def named_furniture(attributes: str) -> tuple[bool, bool]:
    """Whether the class, id or role of an element names furniture, and whether it at least mentions some."""
    names = [n for m in NAMED.findall(attributes) for n in m.strip("\"'").split() if FURNITURE_NAMES.search(n)]
    plain = [all(p in LAYOUT_WORDS or p.isdigit() or FURNITURE_NAMES.search(p) for p in re.split("[_-]+", n.lower())) for n in names]
    return any(plain), bool(names)


def role(tag: str, attributes: str, outer: int) -> tuple[int, bool]:
    """The role of an element's text, given that of what surrounds it, and whether there is a doubtful sign of furniture.

    Forms and names are doubtful: layout wrappers round a whole page have them too, such as "has-sidebar". A name that
    only mentions furniture leaves its text to the tree.
    """
    if outer == FURNITURE or tag in FURNITURE_TAGS or tag == "header" and outer not in (MAIN, HINTED):
        return FURNITURE, False
    named = mentioned = False
    if attributes and tag not in ("html", "body"):
        if HIDDEN.search(attributes):
            return FURNITURE, False
        named, mentioned = named_furniture(attributes)
    kind = MAIN if tag in ("article", "main") else HINTED if mentioned else outer
    return kind, named or tag == "form"


def settle(found: list[Block], regions: list[Region]) -> None:
    """Replace the region number of each block by its role; doubtful regions are furniture unless they enclose the article.

    One does if it holds more than half of the words outside links: of those in <main>, or else in <article>,
    or else on the page. Long comments may too, but they follow a paragraph of the article.
    """
    inner = [regions[b.container] for b in found]
    plain = [0 if r.role == FURNITURE else max(0, b.words - b.linked) for b, r in zip(found, inner)]
    deepest = max((r.depth for r, n in zip(inner, plain) if n), default=0)
    held = [0] * len(regions)
    for b, r, n in zip(found, inner, plain):
        held[b.container] += n if r.depth == deepest else 0
    for i in range(len(regions) - 1, 0, -1):
        held[regions[i].outer] += held[i]
    roles: list[int] = []
    at, begun = 0, False
    for i, region in enumerate(regions):
        for k in range(at, region.start):
            begun |= plain[k] >= PARAGRAPH and roles[found[k].container] != FURNITURE and (deepest < 2 or inner[k].depth == 2)
        at = region.start
        furniture = i > 0 and roles[region.outer] == FURNITURE or region.doubtful and (begun or 2 * held[i] <= held[0])
        roles.append(FURNITURE if furniture else region.role)
    for b in found:
        b.container = roles[b.container]


def blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order, white space inside them made single spaces."""
    found: list[Block] = []
    pieces: list[str] = []
    linked: list[str] = []
    stack: list[tuple[str, int]] = []
    regions = [Region(0, NONE, False, 0, 0)]
    container, in_link, at = 0, False, 0  # a block's container is the number of its region until all are known

    def end_block() -> None:
        text = WHITE_SPACE.sub(" ", html.unescape("".join(pieces))).strip()
        if text:
            found.append(Block(text, container, text.count(" ") + 1, len(html.unescape(" ".join(linked)).split())))
        pieces.clear()
        linked.clear()

    page = page or ""
    for match in TOKEN.finditer(page):
        if match.start() > at:
            pieces.append(page[at:match.start()])
            if in_link:
                linked.append(pieces[-1])
        at = match.end()
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not match["close"]
        if tag == "br":
            pieces.append(" ")
        inside, outer = container, regions[container]
        if not match["close"] and tag not in VOID:
            kind, doubtful = role(tag, match["attributes"], outer.role)
            if doubtful or kind != outer.role or kind == MAIN and tag in ("article", "main"):
                inside = len(regions)
        if tag in INLINE and inside == container and not (match["close"] and any(t == tag for t, _ in stack)):
            continue
        end_block()
        if match["close"]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                container = stack[depth][1]
                del stack[depth:]
        elif inside != container:
            depth = 2 if tag == "main" else int(tag == "article" and not doubtful)
            regions.append(Region(container, kind, doubtful, max(depth, outer.depth), len(found)))
            stack.append((tag, container))
            container = inside
        elif tag not in VOID and any(t == tag for t, _ in stack):
            stack.append((tag, container))  # so that its end tag does not end an outer element of that name
    pieces.append(page[at:])
    end_block()
    settle(found, regions)
    return found


def features(found: list[Block]) -> np.ndarray:
    """One row of ``FEATURES`` per block; a missing neighbour counts as having no words."""
    own = np.array([(b.words, min(1.0, b.linked / b.words)) for b in found]).reshape(-1, 2)
    edge = np.zeros((1, 2))
    around = np.vstack([edge, own, edge])
    return np.hstack([np.array([[b.container] for b in found]).reshape(-1, 1), own, around[:-2], around[2:]])


Tree = tuple[int, float, "Tree", "Tree"] | float


def grow(x: np.ndarray, y: np.ndarray, depth: int = 5, least: int = 2) -> Tree:
    """A decision tree by Gini impurity; a leaf is the share of article blocks."""
    share, best = float(y.mean()), (0.0, 0, 0.0)
    if depth and 0 < share < 1:
        for feature in range(x.shape[1]):
            values = np.unique(x[:, feature])
            for cut in (values[1:] + values[:-1]) / 2:
                left = x[:, feature] <= cut
                n = left.sum()
                if least <= n <= len(y) - least:
                    p, q = y[left].mean(), y[~left].mean()
                    gain = share * (1 - share) - (n * p * (1 - p) + (len(y) - n) * q * (1 - q)) / len(y)
                    if gain > best[0] + 1e-12:
                        best = (gain, feature, float(cut))
    if not best[0]:
        return share
    left = x[:, best[1]] <= best[2]
    return best[1], best[2], grow(x[left], y[left], depth - 1, least), grow(x[~left], y[~left], depth - 1, least)


def classify(tree: Tree, x: np.ndarray) -> np.ndarray:
    """The tree's share of article blocks for each row."""
    if isinstance(tree, float):
        return np.full(len(x), tree)
    feature, cut, low, high = tree
    left, out = x[:, feature] <= cut, np.empty(len(x))
    out[left], out[~left] = classify(low, x[left]), classify(high, x[~left])
    return out


@lru_cache(1)
def block_tree() -> Tree:
    """The tree grown from the labelled blocks: pages of blocks, one row each, in page order."""
    pages: dict[str, list[dict]] = {}
    with resources.files(__package__).joinpath("labelled_blocks.csv").open(encoding="utf-8") as f:
        for row in csv.DictReader(f):
            pages.setdefault(row["page"], []).append(row)
    containers = {"main": MAIN, "none": NONE, "hinted": HINTED, "furniture": FURNITURE}
    x = [features([Block("", containers[r["container"]], int(r["words"]), int(r["linked"])) for r in rows]) for rows in pages.values()]
    y = [int(r["article"]) for rows in pages.values() for r in rows]
    return grow(np.vstack(x), np.array(y, float))


def main_text(page: str | None) -> str:
    """The article of a page, its blocks joined by line ends; empty if there is none."""
    found = blocks(page)
    if not found:
        return ""
    keep = classify(block_tree(), features(found)) >= 0.5
    return "\n".join(b.text for b, k in zip(found, keep) if k)


def extract_text(pages: DataFrame, html_column: str = "html", name: str = "text") -> DataFrame:
    """Replace the column of page sources by ``name``, the main text of each whole page.

    A null or empty page gives an empty text. Broken and unclosed tags are read as browsers would: an
    unclosed element lasts to the end of what surrounds it. All other columns and all rows are kept.
    """
    kept = [f for f in pages.schema.fields if f.name not in (html_column, name)]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, html_column):
                texts = pa.array([main_text(p) for p in part.column(html_column).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(n) for n in names] + [texts], names + [name])

    return pages.mapInArrow(run, T.StructType(kept + [T.StructField(name, T.StringType())]))
