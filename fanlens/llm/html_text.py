"""Main text of web pages.

A page is cut into a flat list of text blocks. Each block is described by its
number of words and the share of them in links, by the same figures of the
blocks before and after it, and by what the page's own markup says about the
place. A small decision tree, trained on a table of labelled blocks, tells
article text from menus, notices, adverts and comments. Pages that mark their
article are read by that mark; on all others words and links decide.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanlens.llm.labelled_blocks import LABELLED_BLOCKS
from fanlens.llm.text import text_or_empty

# A comment, a declaration or a tag. What is never closed runs to the end of the page.
_MARKUP = re.compile(
    r"""<(?:!--(?:.*?-->|.*)|[!?][^>]*(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:"[^"]*"|'[^']*')|=)*+)(?:>|\Z))""", re.DOTALL
)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_UNSEEN = re.compile(r"""(?:^|\s)hidden(?=$|[\s=/])|display\s*:\s*none""", re.IGNORECASE)

#: Elements whose content is not text of the page.
_SKIPPED = {
    name: re.compile(rf"</{name}(?=[\s/>]|\Z)", re.IGNORECASE)
    for name in "script style title textarea noscript iframe template select button svg math object xmp noembed noframes".split()
}
#: Elements that start and end a block.
_BLOCKS = frozenset(
    """address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre search section summary table tbody td tfoot
    th thead tr ul""".split()
)
_EMPTY = frozenset(["hr"])
#: Open elements that the start of another one ends.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr")}

#: Elements beside the article, and words in class names, ids and roles that say the same.
_BESIDE_TAGS = frozenset(["aside", "dialog", "footer", "menu", "nav", "search"])
_BESIDE_WORDS = frozenset(
    """ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog disclaimer disqus footer gdpr login masthead menu modal nav navbar
    navigation newsletter notice notices notification pager pagination popup promo promotion recommended related replies
    reply respond search share sharing sidebar signup social sponsor sponsored subscribe teaser toolbar widget""".split()
)
_ARTICLE_WORDS = frozenset(["article", "entry", "post", "story"])
_BODY_WORDS = frozenset(["body", "content", "text"])
#: First words of names that tell of the layout and not of the place, such as "has-sidebar".
_LAYOUT_WORDS = frozenset(["has", "no", "with", "without"])


@dataclass
class Block:
    """Text of a page between two block boundaries."""

    text: str
    words: int
    linked: int
    #: 2 inside an article, 1 inside the main part, 0 elsewhere.
    depth: int
    beside: bool
    form: bool


@dataclass(frozen=True)
class _Place:
    tag: str = ""
    depth: int = 0
    beside: bool = False
    form: bool = False


def _enter(outer: _Place, tag: str, attributes: str) -> _Place:
    """The place inside a block element."""
    depth, beside, form = outer.depth, outer.beside, outer.form
    named_article = False
    if attributes:
        beside = beside or bool(_UNSEEN.search(attributes))
        for found in _NAMES.finditer(attributes):
            for name in (found[1] or found[2] or found[3] or "").split():
                words = re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)
                known = {w.lower() for w in words}
                if not words or words[0].lower() in _LAYOUT_WORDS or tag in ("html", "body"):
                    continue
                if known & _BESIDE_WORDS and not (tag in ("article", "main") and not known & {"comment", "reply"}):
                    beside = True
                elif "header" in known and not depth and not known & _ARTICLE_WORDS:
                    beside = True
                named_article = named_article or bool(known & _ARTICLE_WORDS and known & _BODY_WORDS)
    if tag == "main":
        return _Place(tag, max(depth, 1))
    if tag == "article" or named_article:
        return _Place(tag, 2, beside)
    if tag in _BESIDE_TAGS or tag == "header" and depth < 2 or tag == "form" and depth:
        beside = True
    return _Place(tag, depth, beside, form or tag == "form")


def blocks_of(page: str) -> list[Block]:
    """The page's non-empty text blocks in order, references decoded and white space made single."""
    found: list[Block] = []
    places, open_tags = [_Place()], Counter()
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text) if "&" in text else text
            parts.append(text)
            if in_link:
                linked += len(text.split())

    def close_block() -> None:
        nonlocal linked
        words = "".join(parts).split()
        if words:
            place = places[-1]
            found.append(Block(" ".join(words), len(words), min(linked, len(words)), place.depth, place.beside, place.form))
        parts.clear()
        linked = 0

    def leave() -> None:
        open_tags[places.pop().tag] -= 1

    while markup := _MARKUP.search(page, at):
        add(page[at : markup.start()])
        at = markup.end()
        tag = (markup[2] or "").lower()
        if tag == "a":
            in_link = not markup[1]
        elif tag == "br":
            parts.append(" ")
        elif tag in _SKIPPED and not markup[1]:
            end = _SKIPPED[tag].search(page, at)
            at = end.start() if end else len(page)
        elif tag in _BLOCKS:
            close_block()
            if markup[1]:
                while open_tags[tag]:
                    if places[-1].tag == tag:
                        leave()
                        break
                    leave()
            else:
                if places[-1].tag == "p":
                    leave()
                while places[-1].tag in _ENDS.get(tag, ()):
                    leave()
                if tag not in _EMPTY:
                    places.append(_enter(places[-1], tag, markup[3]))
                    open_tags[tag] += 1
    add(page[at:])
    close_block()
    return found


# ---------------------------------------------------------------- the tree


@dataclass
class Tree:
    """A decision tree's node: the answer of a leaf, or the test that chooses between two nodes."""

    answer: bool
    feature: int = -1
    limit: float = 0.0
    below: Tree | None = field(default=None, repr=False)
    above: Tree | None = field(default=None, repr=False)

    def decide(self, features: np.ndarray) -> np.ndarray:
        if self.below is None or self.above is None:
            return np.full(len(features), self.answer)
        low = features[:, self.feature] < self.limit
        answers = np.empty(len(features), bool)
        answers[low], answers[~low] = self.below.decide(features[low]), self.above.decide(features[~low])
        return answers


def grow(features: np.ndarray, main: np.ndarray, levels: int = 8) -> Tree:
    """A tree that splits by the test leaving the purest halves (Gini), until a half is pure."""
    tree = Tree(bool(2 * main.sum() > len(main)))
    if not levels or main.all() or not main.any():
        return tree
    best = np.inf
    for number, values in enumerate(features.T):
        order = np.argsort(values, kind="stable")
        ordered, yes = values[order], np.cumsum(main[order])
        cuts = np.flatnonzero(np.diff(ordered)) + 1
        if not len(cuts):
            continue
        hits, others = yes[cuts - 1], len(main) - cuts
        rest = yes[-1] - hits
        impurity = hits * (cuts - hits) / cuts + rest * (others - rest) / others
        if impurity.min() < best - 1e-9:
            best, cut = impurity.min(), cuts[impurity.argmin()]
            tree.feature, tree.limit = number, float((ordered[cut - 1] + ordered[cut]) / 2)
    if tree.feature >= 0:
        low = features[:, tree.feature] < tree.limit
        tree.below, tree.above = grow(features[low], main[low], levels - 1), grow(features[~low], main[~low], levels - 1)
    return tree


def describe(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Features of all blocks of some pages, one row per block.

    In order: words and link density of the block, of the one before and of
    the one after (0 words at the ends of a page); where the block stands (2 in
    the part that the page marks as its article, 0 outside it or in a part
    beside it, 1 if the page marks none); whether it is in a form.
    """
    rows = []
    for blocks in pages:
        deepest = max((b.depth for b in blocks if not b.beside), default=0)
        own = [(b.words, b.linked / b.words) for b in blocks]
        around = [(0, 0.0), *own, (0, 0.0)]
        for i, b in enumerate(blocks):
            stands = 0 if b.beside or b.depth < deepest else 2 if deepest else 1
            rows.append((*own[i], *around[i], *around[i + 2], stands, b.form))
    return np.array(rows, float).reshape(-1, 8)


def train(labelled: str = LABELLED_BLOCKS) -> Tree:
    """The tree for a table of labelled blocks, one page per paragraph (see ``labelled_blocks``)."""
    pages, main = [], []
    for page in labelled.strip().split("\n\n"):
        rows = [[int(x) for x in line.split()] for line in page.splitlines()]
        pages.append([Block("", words, linked, depth, bool(beside), bool(form)) for _, words, linked, depth, beside, form in rows])
        main += [bool(row[0]) for row in rows]
    return grow(describe(pages), np.array(main))


def main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", tree: Tree | None = None) -> DataFrame:
    """One row per page: id and text, the blocks of its article joined by line feeds.

    A page without article text, an empty page and a null one have an empty text.
    """
    known = pages.sparkSession.sparkContext.broadcast(tree or train())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [blocks_of(page.as_py()) for page in batch.column(1)]
            chosen = iter(known.value.decide(describe(found)).tolist())
            texts = ["\n".join([b.text for b in blocks if next(chosen)]) for blocks in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    rows = pages.select(F.col(id_col).alias("id"), text_or_empty(html_col).alias("html"))
    return rows.mapInArrow(extract, f"id {rows.schema['id'].dataType.simpleString()}, text string")
