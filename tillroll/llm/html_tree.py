"""Parse HTML in one linear pass, tolerating unclosed tags and truncated input as browsers do."""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# Element categories, using the HTML standard's terminology.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = set("article center div form main section td".split())
BLOCK_TAGS = {*CONTAINER_TAGS, *HEADING_TAGS} | set(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer"
    " header hgroup hr legend li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
)
# The content of these elements is neither parsed as markup nor rendered as page text.
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}


class Element(NamedTuple):
    """An HTML element.

    ``parent`` and ``block`` are indices into the element list. ``block`` is the element itself if
    it is block-level, otherwise its nearest block-level ancestor.
    """

    tag: str
    attributes: dict[str, str]
    parent: int
    block: int


class TextRun(NamedTuple):
    """Decoded text inside an element. Runs not separated by a block boundary share a ``line``."""

    text: str
    element: int
    line: int


def parse_html(html: str) -> tuple[list[Element], list[TextRun]]:
    """Return a page's elements in pre-order (body first) and its text runs in document order."""
    builder, pos = _TreeBuilder(), 0
    while match := MARKUP_PATTERN.search(html, pos):
        builder.add_text(html[pos : match.start()])
        pos = match.end()
        closing_slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in ("", "html", "head", "body"):
            continue
        if closing_slash:
            builder.close(tag)
        elif tag in RAW_TEXT_END_PATTERNS:
            pos = (
                pos
                if attributes.endswith("/")
                else RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
            )
        else:
            builder.open(tag, attributes)
    builder.add_text(html[pos:])
    return builder.elements, builder.runs


class _TreeBuilder:
    def __init__(self):
        self.elements = [Element("body", {}, 0, 0)]
        self.runs: list[TextRun] = []
        self.current = self.line = 0
        self.open_by_tag: dict[str, list[int]] = defaultdict(list)

    def add_text(self, text: str) -> None:
        if text:
            self.runs.append(TextRun(unescape(text), self.current, self.line))

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        self.line += is_block or tag == "br"
        if is_block:
            tags_to_close = IMPLICIT_CLOSE_RULES.get(tag, ())
            while (
                block_tag := self.elements[self._block()].tag
            ) == "p" or block_tag in tags_to_close:
                self._close_from(self._block())
        elif tag == "a":
            self.close(tag)
        if tag in VOID_TAGS or not is_block and tag != "a" and attributes.endswith("/"):
            return
        index = len(self.elements)
        values = {
            name.lower(): "".join(value)
            for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
        }
        block = index if is_block else self._block()
        self.elements.append(Element(tag, values, self.current, block))
        self.open_by_tag[tag].append(index)
        self.current = index

    def close(self, tag: str) -> None:
        self.line += tag in BLOCK_TAGS or tag == "br"
        if open_indices := self.open_by_tag.get(tag):
            # An inline end tag doesn't close a nested block, unless that block is a paragraph.
            block = self.elements[self._block()]
            boundary = (
                self.elements[block.parent].block if block.tag == "p" else self._block()
            )
            if tag in BLOCK_TAGS or open_indices[-1] > boundary:
                self._close_from(open_indices[-1])

    def _block(self) -> int:
        return self.elements[self.current].block

    def _close_from(self, index: int) -> None:
        while self.current >= index:
            element = self.elements[self.current]
            self.open_by_tag[element.tag].pop()
            self.current = element.parent
