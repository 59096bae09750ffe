"""Blocks of text on a web page, each with the elements around it."""

from __future__ import annotations

import html
from dataclasses import dataclass

import regex

#: Elements that begin and end a block of text.
BLOCK_TAGS = frozenset(
    "html body main article section div p h1 h2 h3 h4 h5 h6 header footer nav aside ul ol li dl dt dd table caption thead tbody tfoot tr td th "
    "blockquote pre figure figcaption form fieldset legend details summary address center hr dialog menu search".split()
)
#: Elements nested more deeply stand beside each other, as in browsers.
DEEPEST = 512
#: Elements without content.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.  The first six hold no markup.
UNSEEN_TAGS = ("script", "style", "textarea", "title", "iframe", "noframes", "noscript", "template", "svg", "math", "select", "button", "object", "audio", "video", "canvas", "head")
_RAW_TAGS = frozenset(UNSEEN_TAGS[:6])
#: An element that ends where one of these begins beside it.
_ENDED_BY = {"p": BLOCK_TAGS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "head": BLOCK_TAGS}

#: A comment or declaration, a tag, or text.  A quote that never closes is part of a tag that ends at the next ``>``.
_PARTS = regex.compile(
    r"""<!--(?:>|->|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*+>?+|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)|(?P<text>[^<]++|<)""",
    regex.DOTALL,
)
_ATTRIBUTE = regex.compile(r"""([^\s/=>"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>"']++)))?+""")


@dataclass
class Element:
    tag: str
    parent: Element | None
    attributes: dict[str, str]


@dataclass
class Block:
    """Text between two block boundaries, runs of white space as one space."""

    element: Element
    text: str
    linked: int


def _attributes(written: str) -> dict[str, str]:
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(written):
        found.setdefault(name.lower(), html.unescape("".join(values)))
    return found


class _Page:
    """The elements open at a place of the page, and the blocks so far."""

    def __init__(self) -> None:
        self.root = self.element = Element("", None, {})
        self.depth = self.links = self.hidden = 0  # open elements; links among them; those from the outermost unseen one on
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = 0

    def add(self, text: str) -> None:
        if not self.hidden:
            self.parts.append(html.unescape(text) if "&" in text else text)
            self.linked += len(text) * bool(self.links)

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(self._around(), text, self.linked))
        self.parts, self.linked = [], 0

    def _around(self) -> Element:
        """The innermost open element, leaving out inline ones."""
        element = self.element
        while element.parent and element.tag not in BLOCK_TAGS:
            element = element.parent
        return element

    def open(self, tag: str, attributes: str) -> None:
        while tag in _ENDED_BY.get(self.element.tag, ()):
            self.close(self.element)
        if tag in BLOCK_TAGS:
            around = self._around()
            if around.tag == "p":  # with the inline elements left open in it
                self.close(around)
        if tag not in VOID_TAGS:
            if self.depth == DEEPEST:
                self.close(self.element)
            self.depth += 1
            self.element = Element(tag, self.element, _attributes(attributes) if attributes else {})
            self.links += tag == "a"
            self.hidden += bool(self.hidden) or tag in UNSEEN_TAGS

    def close(self, last: Element) -> None:
        """End elements from the innermost out, up to ``last``."""
        end = last.parent
        while self.element is not end:
            self.depth -= 1
            self.links -= self.element.tag == "a"
            self.hidden -= bool(self.hidden)
            self.element = self.element.parent

    def close_tag(self, tag: str) -> None:
        opened = self.element
        while opened.parent and opened.tag != tag:
            opened = opened.parent
        if opened.parent:
            self.close(opened)


def page_blocks(written: str) -> list[Block]:
    """All blocks of a page in order, those without visible text left out.

    Character references are decoded.  Elements left open end with the one
    around them, and end tags that match nothing are ignored.
    """
    page, part = _Page(), _PARTS.match(written)
    while part:
        at, tag = part.end(), (part["tag"] or "").lower()
        if tag in BLOCK_TAGS:
            page.end_block()
        if part["text"]:
            page.add(part["text"])
        elif tag == "br":
            page.add("\n")
        elif tag and part["end"]:
            page.close_tag(tag)
        elif tag:
            page.open(tag, part["attributes"])
            if tag in _RAW_TAGS:
                end = regex.compile(rf"</{tag}(?=[\s/>])", regex.IGNORECASE).search(written, at)
                at = end.start() if end else len(written)
        part = _PARTS.match(written, at)
    page.end_block()
    return page.blocks
