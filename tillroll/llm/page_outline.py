"""Remove a page's boilerplate and group the remaining text by normalized container path."""

from collections import Counter, defaultdict
from itertools import groupby

from tillroll.llm.furniture import Boilerplate
from tillroll.llm.html_tree import CONTAINER_TAGS, HEADING_TAGS, parse_html
from tillroll.llm.page_contents import ElementNames, PageContents

# Class or id keywords that indicate article content.
CONTENT_WORDS = set("article articlebody content entry main post story".split())

BODY = "body"
# Containers nested deeper than this are merged into their ancestor to keep paths short.
MAX_DEPTH = 40
# Weight of a child's text in its parent's score: SHARED if the parent has other text, else WRAPPED.
SHARED, WRAPPED = 0.5, 0.99
# Weight of text that may be a reader comment.
SUSPECTED_COMMENT_WEIGHT = 0.1
HEADLINE_BONUS = 2.5
ARTICLE_BONUS = 2.5
CONTENT_BONUS = 1.25


class PageOutline:
    """Scores a page's containers and extracts their text.

    A path such as ``body>div.layout>article.post-#`` identifies containers by tag and classes.
    Numbers are masked, so paths are stable across pages that share a layout.
    """

    def __init__(self, html: str):
        self._elements, runs = parse_html(html)
        self._page = PageContents(self._elements, runs)
        self._furniture = Boilerplate(self._page)
        self._weights = [1.0] * len(self._elements)
        for index, element in enumerate(self._elements):
            may_be_comment = index in self._furniture.doubtful
            self._weights[index] = (
                SUSPECTED_COMMENT_WEIGHT
                if may_be_comment
                else self._weights[element.parent]
            )
        self._bonus = {BODY: 1.0}
        self._paths = self._name_containers()
        self._runs = [run for run in runs if self._paths[run.element]]

    def scores(self) -> dict[str, float]:
        """Score each path that has text by how likely it is to be the article.

        Non-link text counts toward its container and, with decaying weight, toward its ancestors.
        The innermost container with most of the text scores highest, unless a headline or markup
        bonus favors a larger one.
        """
        weighted_chars: dict[str, float] = defaultdict(float)
        headline_paths = set()
        for run in self._runs:
            if n_chars := len(run.text.strip()):
                path, in_link = (
                    self._paths[run.element],
                    self._page.in_link[run.element],
                )
                weighted_chars[path] += (
                    0 if in_link else n_chars * self._weights[run.element]
                )
                block = self._elements[self._elements[run.element].block]
                if block.tag == "h1" and not in_link:
                    headline_paths.add(path)
        child_totals: dict[str, list[float]] = defaultdict(list)
        scores = {}
        for path in reversed(self._bonus):
            if path in weighted_chars or path in child_totals:
                subtotals = [subtotal for subtotal in child_totals[path] if subtotal]
                is_wrapper = len(subtotals) == 1 and not weighted_chars[path]
                total = weighted_chars[path] + sum(subtotals) * (
                    WRAPPED if is_wrapper else SHARED
                )
                parent_path = path.rpartition(">")[0]
                child_totals[parent_path].append(total)
                scores[path] = total * self._bonus[path]
                if path in headline_paths:
                    headline_paths.add(parent_path)
                    scores[path] *= HEADLINE_BONUS
        return scores

    def text(self, path: str) -> str:
        """Return all text at and below a path in document order, with whitespace collapsed."""
        subtree_paths = {
            candidate
            for candidate in self._bonus
            if f"{candidate}>".startswith(f"{path}>")
        }
        runs = [run for run in self._runs if self._paths[run.element] in subtree_paths]
        lines = (
            "".join(run.text for run in line)
            for _, line in groupby(runs, lambda r: r.line)
        )
        return " ".join(" ".join(lines).split())

    def _name_containers(self) -> list[str | None]:
        """Return the path of each element's innermost container, or None for boilerplate."""
        paths: list[str | None] = [BODY]
        # Only headings are kept from an article's header. Track the container path they inherit.
        heading_paths: dict[int, str] = {}
        unnamed_counts: Counter[int] = Counter()
        for index, element in enumerate(self._elements[1:], 1):
            parent_path = paths[element.parent]
            names = self._page.names[index]
            if parent_path is None:
                path = heading_paths.get(element.parent)
                if path and element.tag not in HEADING_TAGS:
                    heading_paths[index], path = path, None
            elif index in self._furniture:
                path = None
                if (element.tag == "header" or "header" in names.words) and self._bonus[
                    parent_path
                ] > 1:
                    heading_paths[index] = parent_path
            elif self._is_container(index) and parent_path.count(">") < MAX_DEPTH:
                unnamed_counts[element.parent] += not _format_selector(names)
                path = f"{parent_path}>{_format_path_segment(element.tag, _format_selector(names), unnamed_counts[element.parent])}"
                is_content = element.tag == "main" or names.words & CONTENT_WORDS
                bonus = CONTENT_BONUS if is_content else 1.0
                self._bonus.setdefault(
                    path, ARTICLE_BONUS if element.tag == "article" else bonus
                )
            else:
                path = parent_path
            paths.append(path)
        return paths

    def _is_container(self, index: int) -> bool:
        tag = self._elements[index].tag
        is_bare_div = tag == "div" and not _format_selector(self._page.names[index])
        return tag in CONTAINER_TAGS and not (
            is_bare_div and self._page.lines[index] <= 1
        )


def _format_selector(names: ElementNames) -> str:
    """Format the classes as ``.name``, falling back to the id as ``#name`` or an empty string."""
    return "".join(f".{name}" for name in names.classes) or names.id and f"#{names.id}"


def _format_path_segment(tag: str, selector: str, position: int) -> str:
    """Format a tag and its selector. A bare div or td uses its position among unnamed siblings."""
    return (
        f"{tag}[{position}]"
        if not selector and tag in ("div", "td")
        else tag + selector
    )
