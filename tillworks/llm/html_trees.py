"""Parse web pages into trees of block elements whose leaves hold the visible text between block boundaries."""

import re
from collections import defaultdict
from collections.abc import Iterable
from html.parser import HTMLParser
from typing import NamedTuple

# HTML element categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
FORMATTING_TAGS = frozenset(
    "b big code em font i s small span strike strong tt u".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Elements with optional end tags, mapped to the open elements that their start tag implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

PAGE, TEXT = "#page", "#text"
# As in browsers, elements nested beyond this depth become siblings. No text is lost.
MAX_DEPTH = 512


class Node(NamedTuple):
    """A tree node. ``parent`` is -1 for a page root; ``names`` holds the class, id, role and itemprop values."""

    page: int
    parent: int
    depth: int
    tag: str
    names: str = ""
    text: str = ""
    link_chars: int = 0


class _OpenElement(NamedTuple):
    tag: str
    block: int
    in_link: bool
    unseen: bool


def parse_pages(pages: Iterable[str | None]) -> list[Node]:
    """Parse pages into a flat node list in document order, parents first. Repairs malformed HTML much as browsers do."""
    nodes = []
    for page_index, html in enumerate(pages):
        builder = _TreeBuilder(nodes, page_index)
        # Some Python versions reject unknown marked sections. Rewrite them so they parse as comments, as in browsers.
        builder.feed((html or "").replace("<![", "<! ["))
        builder.close()
        builder.end_text()
    return nodes


class _TreeBuilder(HTMLParser):
    def __init__(self, nodes: list[Node], page_index: int):
        super().__init__()
        self.nodes, self.page = nodes, page_index
        self.open = [_OpenElement(PAGE, len(nodes), False, False)]
        self.depths_by_tag = defaultdict(list)
        self.pieces, self.link_chars = [], 0
        nodes.append(Node(page_index, -1, 0, PAGE))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and self.open[-1].tag not in NON_CONTENT_TAGS:
            self.end_text()
            tags_to_close = ("p", *IMPLIED_END_TAGS.get(tag, ()))
            while (current_tag := self.nodes[self.open[-1].block].tag) in tags_to_close:
                self.handle_endtag(current_tag)
        if tag in VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return

        parent = self.open[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = "hidden" in attributes or bool(
            HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        skip_text = parent.unseen or tag in NON_CONTENT_TAGS or is_hidden
        names = " ".join(
            attributes[name]
            for name in ("class", "id", "role", "itemprop")
            if name in attributes
        )
        block_index = self._add(tag, names) if tag in BLOCK_TAGS else parent.block
        self.depths_by_tag[tag].append(len(self.open))
        self.open.append(
            _OpenElement(
                tag,
                block_index,
                parent.in_link or (tag == "a" and "href" in attributes),
                skip_text,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_text()
        if not self.depths_by_tag[tag]:
            return
        depth = self.depths_by_tag[tag][-1]
        if tag in FORMATTING_TAGS and self.open[depth].block != self.open[-1].block:
            return
        while len(self.open) > depth:
            if self.open[-1].tag in BLOCK_TAGS and not self.open[-1].unseen:
                self.end_text()
            self.depths_by_tag[self.open.pop().tag].pop()

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unseen:
            self.pieces.append(data)
            self.link_chars += len(data.strip()) if self.open[-1].in_link else 0

    def end_text(self) -> None:
        """Flush the text buffered since the last block boundary into a leaf node."""
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self._add(TEXT, "", text, min(self.link_chars, len(text)))
            self.pieces, self.link_chars = [], 0

    def _add(self, tag: str, *fields: str | int) -> int:
        parent_index = self.open[-1].block
        if tag != TEXT and self.nodes[parent_index].depth == MAX_DEPTH:
            parent_index = self.nodes[parent_index].parent
        self.nodes.append(
            Node(
                self.page,
                parent_index,
                self.nodes[parent_index].depth + 1,
                tag,
                *fields,
            )
        )
        return len(self.nodes) - 1
