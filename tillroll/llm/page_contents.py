"""Compute per-element page features: text length, link and headline counts, and first line."""

import re
from collections import defaultdict
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

from tillroll.llm.html_tree import HEADING_TAGS, Element, TextRun

# Class names that describe a page's state or subject instead of its layout.
INCIDENTAL_CLASS_PATTERN = re.compile(
    r"(?:has|no|with|is|tag|category|author|status|format)[-_]"
)
# Class or id keywords that indicate an author byline.
BYLINE_WORDS = set("author avatar byline commenter nickname user username who".split())
# Inside these tags, class names style the text and say nothing about the page's layout.
VERBATIM_TAGS = {"code", "pre", "th", "thead"}
POST_TAGS = {"article", "div", "li"}
MAX_BYLINE_CHARS = 60


class ElementNames(NamedTuple):
    """An element's sorted classes and id: lowercased, hyphenated and with ``#`` for numbers."""

    classes: tuple[str, ...]
    id: str
    class_words: frozenset[str]
    words: frozenset[str]


class TextLine(NamedTuple):
    """The text between two block boundaries, with its block's tag and enclosing element."""

    text: str
    tag: str
    owner: int


class PageContents:
    """Page features stored as lists indexed by element. Counts include descendants."""

    def __init__(self, elements: list[Element], runs: list[TextRun]):
        self.elements = elements
        self.names = [
            _parse_names(
                element.attributes.get("class", ""), element.attributes.get("id", "")
            )
            for element in elements
        ]
        self.in_link, self.in_verbatim, self.in_article = (
            self._each(False) for _ in range(3)
        )
        self.prose, self.link_text, self.lines = (self._each(0) for _ in range(3))
        self.links, self.headlines, self.mains, self.bylines = (
            self._each(0) for _ in range(4)
        )
        self.openings: list[TextLine | None] = self._each(None)
        self._pass_down()
        self._count_text(runs)
        self._add_up()

    def series(self) -> list[list[int]]:
        """Return groups of two or more siblings that have text and share a tag and classes.

        Groups that contain a headline are excluded.
        """
        sibling_groups = defaultdict(list)
        for index, (tag, _, parent, _) in enumerate(self.elements):
            classes = self.names[index].classes
            if tag in POST_TAGS and self.lines[index] and (classes or tag != "div"):
                sibling_groups[parent, tag, classes].append(index)
        return [
            group
            for group in sibling_groups.values()
            if len(group) > 1 and not any(self.headlines[index] for index in group)
        ]

    def is_shaped_like_post(self, index: int) -> bool:
        """Return whether an element starts with a short non-heading line followed by more text."""
        first_line = self.openings[index]
        is_multiline = self.lines[index] > 1
        return (
            is_multiline
            and first_line.tag not in HEADING_TAGS
            and len(first_line.text) <= MAX_BYLINE_CHARS
        )

    def _each(self, value) -> list:
        return [value] * len(self.elements)

    def _pass_down(self) -> None:
        for index, (tag, attributes, parent, _) in enumerate(self.elements):
            self.in_link[index] = (
                self.in_link[parent] or tag == "a" and "href" in attributes
            )
            self.in_verbatim[index] = self.in_verbatim[parent] or tag in VERBATIM_TAGS
            self.in_article[index] = self.in_article[parent] or tag == "article"

    def _count_text(self, runs: list[TextRun]) -> None:
        for _, group in groupby(runs, lambda run: run.line):
            line_runs = list(group)
            if not (
                non_blank_runs := [run for run in line_runs if not run.text.isspace()]
            ):
                continue
            for run in non_blank_runs:
                char_counts = (
                    self.link_text if self.in_link[run.element] else self.prose
                )
                char_counts[run.element] += len(run.text.strip())
            index = non_blank_runs[0].element
            self.lines[index] += 1
            block = self.elements[self.elements[index].block]
            enclosing = self.elements[block.parent]
            owner = (
                enclosing.parent
                if enclosing.tag in ("header", "hgroup")
                else block.parent
            )
            line = TextLine(
                "".join(run.text for run in line_runs).strip(), block.tag, owner
            )
            while self.openings[index] is None:
                self.openings[index], index = line, self.elements[index].parent

    def _add_up(self) -> None:
        metrics = self.prose, self.link_text, self.lines
        metrics += self.links, self.headlines, self.mains, self.bylines
        for index in range(len(self.elements) - 1, 0, -1):
            tag, _, parent, _ = self.elements[index]
            self.links[index] += tag == "a"
            self.headlines[index] += tag == "h1"
            self.mains[index] += tag == "main"
            self.bylines[index] += not BYLINE_WORDS.isdisjoint(self.names[index].words)
            for counts in metrics:
                counts[parent] += counts[index]


@lru_cache(maxsize=4096)
def _parse_names(class_attribute: str, id_attribute: str) -> ElementNames:
    def normalize(attribute: str) -> list[str]:
        hyphenated = re.sub(r"(?<=[a-z])(?=[A-Z])|>", "-", attribute)
        return re.sub(r"\d+", "#", hyphenated.lower()).split()

    classes = sorted(
        {
            name
            for name in normalize(class_attribute)
            if not INCIDENTAL_CLASS_PATTERN.match(name)
        }
    )
    element_id = "".join(normalize(id_attribute)[:1])
    class_words = frozenset(re.findall("[a-z]+", " ".join(classes)))
    words = class_words.union(re.findall("[a-z]+", element_id))
    return ElementNames(tuple(classes), element_id, class_words, words)
