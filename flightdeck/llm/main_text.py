"""The main text of web pages: a minimum cut separates blocks of content from the rest.

A linear classifier scores each block by its text.  It learns from pages that
mark their article and their navigation themselves, and its scores are what
it costs to label a block the other way.  Blocks that follow each other or
lie in the same element pull each other to the same side, so a short
paragraph amid an article stays and a long notice amid a menu goes.  Elements
whose tag, role or class says what they are overrule the classifier, and where
a marked article holds a good part of the text, the rest counts as outside it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.minimum_cut import minimum_cut
from flightdeck.llm.page_blocks import Block, Element, page_blocks

#: Pages that the classifier learns from.
SAMPLE_PAGES = 1000
#: What labelling a block against its element's own words costs: more than all its edges.
CERTAIN = 100.0
#: What keeping an unmarked block costs where the page's article is marked and the block lies outside it.
OUTSIDE = 2.0
#: Weights of the edges between successive blocks with the same parent, and between a block and its parent.
NEXT, AROUND = 1.0, 0.5

_MAIN_TAGS, _OTHER_TAGS = {"article", "main"}, {"nav", "aside", "footer", "form", "menu", "dialog", "search"}
_OTHER_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alertdialog", "menu", "menubar"}
#: Words in a class or id that mark an element as no part of the main text.
_OTHER_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert alerts banner breadcrumb breadcrumbs consent cookie cookies copyright dialog disclaimer "
    "disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted promotion "
    "recommended related replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar topbar widget".split()
)
#: Class words that make an element a header of the site, if it has no others.
_HEADER_WORDS = frozenset({"header", "site", "top"})
_WORDS = regex.compile(r"[a-z]+|[A-Z][a-z]*")
_SENTENCE_MARKS = regex.compile(r"[.!?,;:。、！？]")


def _names(element: Element) -> set[str]:
    written = f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}"
    return {word.lower() for word in _WORDS.findall(written)}


def _is_comments(element: Element) -> bool:
    """Whether an element holds comments of readers."""
    return any(name.startswith("comment") for name in _names(element)) or "disqus" in _names(element)


def _is_header(element: Element) -> bool:
    return element.tag == "header" or "header" in (names := _names(element)) and names <= _HEADER_WORDS


def _ancestors(element: Element) -> Iterator[Element]:
    while element.parent:
        yield element
        element = element.parent


class _Marks:
    """What the elements of one page say about the blocks in them."""

    def __init__(self, blocks: list[Block]):
        self.known: dict[int, int] = {}
        self.holds_main: set[int] = set()  # elements around the article, whatever their class says
        in_forms: dict[int, int] = {}
        for block in blocks:
            around = list(_ancestors(block.element))
            for element in around:
                if element.tag == "form":
                    in_forms[id(element)] = in_forms.get(id(element), 0) + len(block.text)
            for k, element in enumerate(around):
                if id(element) in self.holds_main:
                    break
                outer = around[k + 1 :]
                if element.tag in _MAIN_TAGS and not any(e.tag in _OTHER_TAGS - {"form"} or _is_comments(e) for e in around[k:]):
                    self.holds_main.update(map(id, outer))
        # Some sites put the whole page into one form.
        self.holds_main.update(form for form, chars in in_forms.items() if 2 * chars > sum(len(block.text) for block in blocks))

    def _own(self, element: Element) -> int:
        if element.tag in ("html", "body"):
            return 0
        if element.tag in _OTHER_TAGS and id(element) not in self.holds_main or element.attributes.get("role") in _OTHER_ROLES or _is_comments(element) or "hidden" in element.attributes:
            return -1
        if element.tag in _MAIN_TAGS or element.attributes.get("role") == "main":
            return 1
        return -1 if id(element) not in self.holds_main and _names(element) & _OTHER_WORDS else 0

    def of(self, element: Element) -> int:
        """1 in an article, -1 in other marked elements, also inside an article, 0 where nothing is marked."""
        if not element.parent:
            return 0
        if id(element) not in self.known:
            outer = self.of(element.parent)
            own = self._own(element)
            if _is_header(element) and outer == 0 and id(element) not in self.holds_main:
                own = -1  # of the page; an article's header has its title
            self.known[id(element)] = outer if outer < 0 or own == 0 else own
        return self.known[id(element)]


#: What the classifier assumes before it has seen pages, for the features in ``_features``, and how many pages outweigh that.
ASSUMED = np.array([-0.5, 1.2, -1.5, 0.3, 0.4, 0.2, -0.3])
ASSUMED_PAGES = 10
FEATURES = len(ASSUMED)


def _features(block: Block) -> list[float]:
    chars = len(block.text)
    marks = len(_SENTENCE_MARKS.findall(block.text))
    return [1.0, min(1.0, math.log1p(chars) / 5), block.linked / chars, min(1.0, 20 * marks / chars), block.text[-1] in ".!?\"”»。！？", block.element.tag == "p", block.element.tag in ("li", "td", "th")]


def _labelled_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the least-squares equations over blocks that their page marks."""
    sums = np.zeros((FEATURES, FEATURES + 1))
    for batch in batches:
        for page in batch.column("html"):
            blocks = page_blocks(page.as_py() or "")
            marks = _Marks(blocks)
            rows = [(_features(block), marks.of(block.element)) for block in blocks]
            for label in (1, -1):  # both sides of a page count alike
                known = np.array([features for features, mark in rows if mark == label], float).reshape(-1, FEATURES)
                sums += known.T @ np.column_stack([known, np.full(len(known), label)]) / max(1, len(known))
    yield pa.RecordBatch.from_arrays([pa.array([sums.reshape(-1)])], ["sums"])


def fit(pages: DataFrame, html: str = "html", page_id: str = "page_id", sample: int = SAMPLE_PAGES) -> np.ndarray:
    """Weights of the block classifier, learned from ``sample`` pages chosen by a hash of their id.

    Only blocks that their page marks count; without any the weights are the assumed ones.
    """
    # About twice as many pages are moved, however many tasks read them.
    place, share = F.pmod(F.xxhash64(page_id), F.lit(1 << 31)), min(1.0, 2 * sample / max(1, pages.count()))
    some = pages.where(place < int(share * (1 << 31))).select(place.alias("place"), F.col(html).alias("html")).orderBy("place").limit(sample)
    rows = some.mapInArrow(_labelled_sums, "sums array<double>").collect()  # fixed size for each task
    sums = np.sum([row.sums for row in rows] or [np.zeros(FEATURES * (FEATURES + 1))], axis=0).reshape(FEATURES, FEATURES + 1)
    return 2 * np.linalg.solve(sums[:, :-1] + ASSUMED_PAGES * np.eye(FEATURES), sums[:, -1] + ASSUMED_PAGES * ASSUMED)


def main_blocks(page: str, weights: np.ndarray) -> list[str]:
    """The blocks of a page's main text, in page order."""
    blocks = page_blocks(page)
    marks = _Marks(blocks)
    known = [marks.of(block.element) for block in blocks]
    chars = {mark: sum(len(block.text) for block, own in zip(blocks, known) if own == mark) for mark in (0, 1)}
    leanings = [CERTAIN * mark if mark else float(weights @ _features(block)) for block, mark in zip(blocks, known)]
    if 2 * chars[1] > chars[0]:  # a title may stand above its article
        leanings = [leaning if mark or block.element.tag == "h1" else min(leaning, -OUTSIDE) for block, mark, leaning in zip(blocks, known, leanings)]
    edges: dict[tuple[int, int], float] = {}
    parents: dict[int, int] = {}
    for k, block in enumerate(blocks):
        parent = block.element.parent or block.element
        if id(parent) not in parents:
            parents[id(parent)] = len(leanings)
            leanings.append(0.0)
        edges[k, parents[id(parent)]] = AROUND
        if k:
            before = blocks[k - 1].element
            edges[k - 1, k] = NEXT if (before.parent or before) is parent else NEXT / 4
    return [block.text for block, kept in zip(blocks, minimum_cut(leanings, edges)) if kept]


def main_text(html: Column, weights: np.ndarray) -> Column:
    """The main text of a whole page, one line for each block; empty for a null or empty page and where none is found."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(["\n".join(main_blocks(page.as_py() or "", weights)) for page in pages], pa.string())

    return extract(html)
