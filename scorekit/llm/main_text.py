"""Main text of web pages, block by block.

A page is cut into flat blocks of text. Each block is described by its word count and link
density, those of its neighbours and the kind of region it stands in, and a decision tree
says whether it belongs to the main text. The tree is trained on the blocks of the small
labelled pages in ``sample_pages``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.functions.markup import CLOSE, OPEN, TEXT, VOID, attributes, scan
from scorekit.llm.sample_pages import BOILERPLATE_MARK, SAMPLE_PAGES
from scorekit.llm.words import slices

#: Elements that don't end a block.
INLINE = frozenset((
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
    "tt", "u", "var", "wbr",
))
SIDE_ELEMENTS = frozenset(("nav", "aside", "footer", "menu", "dialog", "select", "button", "label", "legend", "textarea", "template",
                           "noscript", "svg"))
SIDE_ROLES = frozenset(("navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu"))
#: Words in class names and ids of regions beside the main text.
SIDE_WORDS = frozenset((
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "discussion", "disqus", "footer", "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "notification", "overlay", "pager", "pagination", "popup", "promo", "promotion",
    "related", "replies", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar",
    "widget",
))
_CLASS_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_ROOTS = frozenset(("html", "body", "main", "article"))
#: Kinds of regions: beside the main text, or beside it unless the whole page stands in them.
_ALWAYS, _UNLESS_WHOLE = 2, 1


@dataclass
class Block:
    text: str
    words: int
    link_words: int
    beside: bool     # inside a navigation, footer, advert, form, comment or similar region
    article: bool    # inside an article or main element
    heading: bool


def _beside(tag: str, content: str, article: bool) -> int:
    """The kind of region that an element opens, or 0."""
    if tag in SIDE_ELEMENTS or tag == "header" and not article:
        return _ALWAYS
    plain = _UNLESS_WHOLE if tag == "form" else 0
    if tag in _ROOTS or "=" not in content and "hidden" not in content:
        return plain
    found = attributes(content)
    if found.get("role", "").lower() in SIDE_ROLES or "hidden" in found or found.get("aria-hidden") == "true" \
            or re.search(r"display\s*:\s*none", found.get("style", "")):
        return _ALWAYS
    for names in (found.get("class", ""), found.get("id", "")):
        for name in names.split():
            words = [w.lower() for w in _CLASS_WORD.findall(name)]
            if any(w in SIDE_WORDS for w in words) and not {"has", "no", "with", "without"} & set(words):
                return _UNLESS_WHOLE
    return plain


@dataclass
class _Region:
    parent: int
    kind: int
    title: bool = False   # holds a first-level heading
    own: int = 0          # words outside links that stand in no inner region
    words: int = 0        # the same with those of inner regions, unless they are always beside


def _set_beside(blocks: list[Block], region_of: list[int], regions: list[_Region]) -> None:
    """Say which blocks stand beside the main text.

    Some pages have all their text in a form or in a layout element named after its sidebar.
    Such a region holds most of the words and the title, or leaves next to no words outside.
    """
    for block, region in zip(blocks, region_of):
        regions[region].own += block.words - block.link_words
    for region in reversed(regions):
        region.words += region.own
        if region.parent >= 0 and region.kind != _ALWAYS:
            regions[region.parent].words += region.words
            regions[region.parent].title |= region.title
    beside, outside = [False], [0]
    for region in regions[1:]:
        around = outside[region.parent] + regions[region.parent].own
        whole = region.kind != _ALWAYS and 2 * region.words > regions[0].words and (region.title or 10 * around < region.words)
        outside.append(around)
        beside.append(beside[region.parent] or not whole)
    for block, region in zip(blocks, region_of):
        block.beside = beside[region]


def text_blocks(html: str) -> list[Block]:
    """The page's blocks of text in order, character references decoded, white space folded."""
    blocks: list[Block] = []
    texts: list[tuple[str, bool]] = []
    regions, region_of = [_Region(-1, 0)], []
    opened: list[tuple[str, int, bool]] = [("", 0, False)]   # name, region, article
    depth: dict[str, int] = {}
    links = headings = 0

    def finish() -> None:
        if texts:
            text = " ".join(unescape("".join(t for t, _ in texts)).split())
            if text:
                linked = sum(len(unescape(t).split()) for t, inside in texts if inside)
                blocks.append(Block(text, text.count(" ") + 1, linked, False, opened[-1][2], headings > 0))
                region_of.append(opened[-1][1])
            texts.clear()

    for kind, name, content in scan(html):
        if kind == TEXT:
            texts.append((content, links > 0))
        elif kind == OPEN:
            if name == "br":
                texts.append((" ", False))
            if name not in INLINE:
                finish()
                links = 0
            if name == "a":
                links = 1
            if name in VOID or name in INLINE and "=" not in content:
                continue
            _, region, article = opened[-1]
            if name in ("article", "main"):
                region, article = region if article else 0, True
            elif regions[region].kind != _ALWAYS and (kind_of := _beside(name, content, article)):
                if name in INLINE:
                    finish()
                regions.append(_Region(region, kind_of))
                region = len(regions) - 1
            regions[region].title |= name == "h1"
            opened.append((name, region, article))
            depth[name] = depth.get(name, 0) + 1
            headings += name in ("h1", "h2", "h3", "h4", "h5", "h6")
        elif kind == CLOSE:
            if name not in INLINE or depth.get(name) and opened[-1][1]:
                finish()
            if name == "a":
                links = 0
            if depth.get(name):
                while True:
                    last = opened.pop()[0]
                    depth[last] -= 1
                    headings -= last in ("h1", "h2", "h3", "h4", "h5", "h6")
                    if last == name:
                        break
    finish()
    _set_beside(blocks, region_of, regions)
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """A row per block: region, heading, and words and link density of it and its neighbours."""
    words = np.array([0, *(b.words for b in blocks), 0], float)
    density = np.array([0, *(b.link_words / b.words for b in blocks), 0], float)
    own = np.array([(b.beside, b.article, b.heading) for b in blocks], float).reshape(-1, 3)
    return np.column_stack([own, words[1:-1], density[1:-1], words[:-2], density[:-2], words[2:], density[2:]])


@dataclass
class Leaf:
    main: bool


@dataclass
class Split:
    feature: int
    above: float
    low: Leaf | Split
    high: Leaf | Split


def grow_tree(features: np.ndarray, labels: np.ndarray, depth: int = 5) -> Leaf | Split:
    """A decision tree that takes the split with the lowest Gini impurity at each step."""
    share = labels.mean()
    if depth == 0 or share in (0.0, 1.0):
        return Leaf(bool(share >= 0.5))
    best = (2 * share * (1 - share) - 1e-9, -1, 0.0)
    for k in range(features.shape[1]):
        values = np.unique(features[:, k])
        for cut in (values[1:] + values[:-1]) / 2:
            high = features[:, k] > cut
            impurity = sum(2 * part.mean() * (1 - part.mean()) * len(part) for part in (labels[high], labels[~high])) / len(labels)
            best = min(best, (impurity, k, float(cut)))
    _, k, cut = best
    if k < 0:
        return Leaf(bool(share >= 0.5))
    high = features[:, k] > cut
    return Split(k, cut, grow_tree(features[~high], labels[~high], depth - 1), grow_tree(features[high], labels[high], depth - 1))


def classify(tree: Leaf | Split, features: np.ndarray) -> np.ndarray:
    """Whether each row belongs to the main text."""
    if isinstance(tree, Leaf):
        return np.full(len(features), tree.main)
    high = features[:, tree.feature] > tree.above
    out = np.empty(len(features), bool)
    out[high], out[~high] = classify(tree.high, features[high]), classify(tree.low, features[~high])
    return out


@cache
def trained_tree() -> Leaf | Split:
    pages = [text_blocks(page) for page in SAMPLE_PAGES]
    labels = np.array([not b.text.startswith(BOILERPLATE_MARK) for blocks in pages for b in blocks])
    return grow_tree(np.concatenate([block_features(blocks) for blocks in pages]), labels)


def main_text(html: str, tree: Leaf | Split) -> str:
    blocks = text_blocks(html)
    if not blocks:
        return ""
    return "\n".join(b.text for b, main in zip(blocks, classify(tree, block_features(blocks))) if main)


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """The input's other columns with ``text`` and ``n_chars``, its length in code points.

    Null and empty pages have an empty text. Input columns of those names are replaced.
    """
    others = [c for c in pages.columns if c not in (html_column, "text", "n_chars")]
    source = pages.select(*others, F.col(html_column).alias("text"))
    tree = trained_tree()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = [main_text(html or "", tree) for html in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in others), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], [*others, "text", "n_chars"])

    schema = source.select(*others).schema.add("text", "string").add("n_chars", "long")
    return source.mapInArrow(run, schema)
