"""Detect boilerplate around an article: menus, notices, ads, forms and reader comments."""

import re
from functools import lru_cache

from tillroll.llm.html_tree import HEADING_TAGS
from tillroll.llm.page_contents import PageContents

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = set(
    "aside audio button canvas datalist dialog footer header label menu nav object select svg"
    " template video".split()
)
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation"
    " search".split()
)
BOILERPLATE_WORDS = (
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb"
    " breadcrumbs comment comments consent cookie cookies copyright disqus foot footer gdpr header"
    " login masthead menu modal nav navigation newsletter notice pager pagination popup promo"
    " recommended related replies reply respond share sharing side sidebar signup social sponsor"
    " sponsored subscribe toolbar topbar widget".split()
)
# Affixes that may be concatenated with a keyword, as in "sitefooter" and "cookiebar".
NAME_PREFIXES = "bottom left main page reader right site top user".split()
NAME_SUFFIXES = "area banner bar block box container form list notice section slot unit wrap".split()
BOILERPLATE_NAME_PATTERN = re.compile(
    f"(?:{'|'.join(NAME_PREFIXES)})?(?:{'|'.join(BOILERPLATE_WORDS)})(?:{'|'.join(NAME_SUFFIXES)})?"
)
# Matched against classes only: as ids, these words just as often name an article section.
COMMENT_THREAD_CLASSES = {"discussion", "feedback", "reactions", "responses"}
# Matches the full title of a section of comments, ads or related links.
BOILERPLATE_TITLE_PATTERN = re.compile(
    r"[\W\d]*(?:(?:readers?'? |user )?comments|\d (?:comment|repl(?:y|ies)|responses?)"
    r"|kommentare|commentaires|comentarios|leave a (?:comment|reply)|advertisement|sponsored"
    r"|related (?:articles|posts|stories)|share this(?: \w+)?|cookie (?:consent|notice))[\W\d]*",
    re.IGNORECASE,
)
BOX_TAGS = {"div", "section", "td"}
MAX_TITLE_CHARS = 80
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# These elements count as menus if they have multiple links and exceed this link density.
MENU_TAGS = {"div", "ol", "td", "ul"}
MENU_LINK_SHARE = 0.8


class Boilerplate:
    """The boilerplate elements of a page. Test membership with ``index in boilerplate``.

    ``doubtful`` holds elements that resemble comments only in structure, such as recipe steps.
    Their text is kept as part of the enclosing container.
    """

    def __init__(self, page: PageContents):
        self._page = page
        self._comments: set[int] = set()
        self.doubtful: set[int] = set()
        for siblings in page.series():
            first = page.elements[siblings[0]]
            are_posts = all(map(page.is_shaped_like_post, siblings))
            if are_posts and all(page.bylines[index] for index in siblings):
                self._comments.update(siblings)
            elif first.tag == "article" and page.in_article[first.parent]:
                # The HTML standard uses nested articles for comments; article sections have headings.
                self._comments.update(
                    index for index in siblings if not self._title(index)
                )
            elif are_posts and not self._opens_with(first.parent, {"h1"}):
                self.doubtful.update(siblings)

    def __contains__(self, index: int) -> bool:
        tag, attributes, _, _ = self._page.elements[index]
        if tag in BOILERPLATE_TAGS or index in self._comments:
            return True
        if attributes and (
            _is_hidden_or_landmark(attributes) or self._is_declared_so(index)
        ):
            return True
        if self._page.in_verbatim[index]:
            return False
        if tag == "form" or self._is_named_so(index):
            return not self._wraps_page(index)
        return tag in MENU_TAGS and self._is_mostly_links(index)

    def _is_named_so(self, index: int) -> bool:
        """Check the classes, title and id for boilerplate keywords, ignoring heading anchor ids."""
        tag = self._page.elements[index].tag
        names = self._page.names[index]
        if tag in HEADING_TAGS:
            return _has_boilerplate_name(names.class_words - {"header"})
        title = self._title(index) if tag in BOX_TAGS else ""
        if (
            BOILERPLATE_TITLE_PATTERN.fullmatch(title)
            and not self._page.headlines[index]
        ):
            return True
        is_anchor = "-" in names.id and names.id.split("-") == re.findall(
            r"\w+", title.lower()
        )
        words = names.class_words if is_anchor else names.words
        return _has_boilerplate_name(words) or not COMMENT_THREAD_CLASSES.isdisjoint(
            names.class_words
        )

    def _is_declared_so(self, index: int) -> bool:
        """Check for attributes that mark a comment or ad, unless the element holds the article."""
        tag, attributes, _, _ = self._page.elements[index]
        if self._page.headlines[index] or self._page.mains[index]:
            return False
        label = attributes.get("aria-label", "")
        return bool(
            attributes.get("itemprop") == "comment"
            or (
                len(label) <= MAX_TITLE_CHARS
                and BOILERPLATE_TITLE_PATTERN.fullmatch(label)
            )
            or (
                tag != "article"
                and any(f"{name}-".startswith("data-ad-") for name in attributes)
            )
        )

    def _opens_with(self, index: int, tags: set[str]) -> bool:
        """Return whether the first line is in one of ``tags`` and owned by this element itself."""
        first_line = self._page.openings[index]
        return (
            first_line is not None
            and first_line.owner == index
            and first_line.tag in tags
        )

    def _title(self, index: int) -> str:
        first_line = self._page.openings[index]
        is_title = (
            self._opens_with(index, HEADING_TAGS)
            and len(first_line.text) <= MAX_TITLE_CHARS
        )
        return " ".join(first_line.text.split()) if is_title else ""

    def _is_mostly_links(self, index: int) -> bool:
        page = self._page
        link_chars = self._page.link_text[index]
        is_link_list = page.links[index] > 1 and not page.headlines[index]
        return is_link_list and link_chars > MENU_LINK_SHARE * (
            link_chars + page.prose[index]
        )

    def _wraps_page(self, index: int) -> bool:
        """Return whether the element wraps the page's main content.

        Some sites put the whole page in a form, or in a class such as ``sidebar-left``.
        """
        page = self._page
        lacks_content_tags = not (page.headlines[0] or page.mains[0])
        is_candidate_form = page.elements[index].tag == "form" and lacks_content_tags
        is_candidate = (
            page.headlines[index] or is_candidate_form and page.lines[index] > 1
        )
        return bool(
            page.mains[index] or is_candidate and 2 * page.prose[index] > page.prose[0]
        )


@lru_cache(maxsize=4096)
def _has_boilerplate_name(words: frozenset[str]) -> bool:
    return any(map(BOILERPLATE_NAME_PATTERN.fullmatch, words))


def _is_hidden_or_landmark(attributes: dict[str, str]) -> bool:
    return bool(
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in BOILERPLATE_ROLES
        or HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
