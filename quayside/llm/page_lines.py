"""Split an HTML page into lines of text using the standard library's event-based parser.

A line is the text between two block-level tags, so minified and indented pages produce the same lines. No DOM tree is
built: the parser tracks only the open elements, and each line holds a reference to its enclosing element.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

# HTML tags, grouped by how the parser handles them.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address blockquote caption dd details dl dt figcaption figure hgroup hr li ol p pre summary
    table tbody td tfoot th thead tr ul""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BLOCK_TAGS = (
    _TEXT_BLOCK_TAGS
    | _BOILERPLATE_TAGS
    | frozenset("article body center div fieldset html main section".split())
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# ARIA roles, and keywords in class names and IDs, that mark an element as boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
    copyright footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sidebar signup social sponsor sponsored subscribe widget""".split()
)
# Classes such as "has-sidebar" or "tag-social" describe the content and don't mark the element as boilerplate.
_MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the lines from ``first_line`` (inclusive) to ``end_line`` (exclusive)."""

    tag: str
    parent: Element | None = None
    classes: str = ""
    first_line: int = 0
    end_line: int = 0
    is_unseen: bool = False
    is_link: bool = False
    in_main: bool = False
    article: Element | None = None
    # The innermost block element, and the container that groups it with its sibling paragraphs.
    block: Element | None = None
    group: Element | None = None

    @property
    def line_count(self) -> int:
        return self.end_line - self.first_line

    @property
    def kind(self) -> ElementSignature:
        """The (parent, tag, classes) signature shared by siblings generated from the same template fragment."""
        return self.parent, self.tag, self.classes


ElementSignature = tuple[Element | None, str, str]


@dataclass(slots=True)
class Line:
    text: str
    tags: int
    link_length: int
    element: Element


class LineParser(HTMLParser):
    """HTML parser that splits a page into lines.

    After :meth:`close`, ``lines`` holds the visible text and ``furniture`` holds the elements labelled as boilerplate.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.furniture: list[Element] = []
        self._current = self._root = Element("")
        self._root.block = self._root.group = self._root
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._tags = self._link_length = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            block = self._current.block
            in_hidden_inline = self._current.is_unseen and not block.is_unseen
            if (
                block.tag == "p" or block.tag in _IMPLIED_END_TAGS.get(tag, ())
            ) and not in_hidden_inline:
                self._leave(block.tag)
        self._tags += 1
        if tag == "br":
            self._parts.append(" ")
        if tag not in _VOID_TAGS:
            self._enter(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if not self._open[tag]:
            return
        self._tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
        self._leave(tag)

    def handle_data(self, data: str) -> None:
        if not self._current.is_unseen:
            self._parts.append(data)
            self._link_length += len(data.strip()) if self._current.is_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do. The base parser rejects unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Discard a truncated tag or comment at the end of the page so it isn't emitted as text.
        self.rawdata = "" if re.match(r"<[A-Za-z/!?]", self.rawdata) else self.rawdata
        super().close()
        self._end_line()
        while self._current is not self._root:
            self._leave(self._current.tag)
        self._root.end_line = len(self.lines)

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._current
        role = attributes.get("role")
        element = Element(tag, parent, attributes.get("class", ""), len(self.lines))
        element.is_unseen = (
            parent.is_unseen or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        )
        element.is_link = "href" in attributes if tag == "a" else parent.is_link
        element.in_main = parent.in_main or "main" in (tag, role)
        is_article = (
            "article" in (tag, role) or attributes.get("itemprop") == "articleBody"
        )
        element.article = parent.article or (element if is_article else None)
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.group = (
            element
            if tag in _BLOCK_TAGS and tag not in _TEXT_BLOCK_TAGS
            else parent.group
        )
        if tag == "p" and parent.block.tag == "td":
            element.group = parent.block
        has_boilerplate_label = tag not in (
            "html",
            "body",
            "main",
        ) and _has_boilerplate_name(element.classes, attributes.get("id"))
        if (
            tag in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES
            or has_boilerplate_label
        ):
            self.furniture.append(element)
            # Hide inline boilerplate now, since it has no lines of its own to filter out later.
            element.is_unseen |= (
                tag in ("span", "ins")
                and not self._open["pre"]
                and not self._open["code"]
            )
        self._open[tag] += 1
        self._current = element

    def _leave(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        while True:
            element, self._current = self._current, self._current.parent
            element.end_line = len(self.lines)
            self._open[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(text, self._tags, min(self._link_length, len(text)), self._current)
            )
            self._tags = 0
        self._parts, self._link_length = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")


@lru_cache(maxsize=4096)
def _has_boilerplate_name(classes: str, element_id: str | None) -> bool:
    for name in f"{classes} {element_id or ''}".split():
        words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        if words & _BOILERPLATE_KEYWORDS and not words & _MODIFIER_KEYWORDS:
            return True
    return False
