"""Convert HTML to plain text with one line per block. Tolerates malformed markup and runs in linear time."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

# Unterminated constructs extend to the end of the page, matching browser behavior.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MODIFIER = re.compile(
    r"(?:\b(?:has|with|no)|(?<!\S)(?:category|tag))-\S*"
)  # e.g. has-sidebar is not a sidebar
_LETTER = re.compile(r"[^\W\d_]")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Python rejects integer strings with thousands of digits. Truncate to eight, which is already outside the Unicode range.
_LONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_CONTAINER_TAGS = BOILERPLATE_TAGS | frozenset(
    "article body center div form main section td th".split()
)
_FLOW_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure hr li ol p pre summary table tr ul".split()
)
_BLOCK_TAGS = HEADING_TAGS | _CONTAINER_TAGS | _FLOW_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_ARTICLE_NAMES = frozenset("article entry post story".split())

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr header masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing
    side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)

# Words that only describe position or structure. A boilerplate keyword still applies when combined with them.
_GENERIC_NAMES = _ARTICLE_NAMES | frozenset(
    """area bar block bottom box button buttons container form global inline inner item left link links list main
    page panel posts reader right section site slot top unit user wrap wrapper""".split()
)

# Line weight multipliers for definite boilerplate, and for forms or blocks whose name only suggests boilerplate.
_FURNITURE_WEIGHT, _HINTED_WEIGHT = 0.02, 0.25
_MIN_WEIGHT = 1e-9


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and the state inherited from its ancestors. ``lines`` is the range of line indices it spans."""

    tag: str
    lines: range = range(0)
    has_name: bool = False
    block: str = "body"  # tag of the nearest block element
    container: Element | None = (
        None  # nearest layout container; an entire article counts as one container
    )
    layout: int = (
        0  # hash shared by containers whose ancestors have the same tags and names
    )
    suspect: Element | None = (
        None  # nearest form, or block whose tag or name clearly marks it as boilerplate
    )
    link: Element | None = None
    weight: float = 1.0
    in_article: bool = False
    in_article_header: bool = False
    hidden: bool = False

    @property
    def is_byline(self) -> bool:
        """Whether the element is in an article header but outside the heading."""
        return self.in_article_header and self.block not in HEADING_TAGS


@dataclass(slots=True)
class Line:
    """The text of one block, with its link count, linked character count, and whether all its letters are in links."""

    text: str
    element: Element
    n_links: int = 0
    link_chars: int = 0
    only_links: bool = False


def strip_markup(page: str) -> list[Line]:
    """Return a page's text lines in order, with character references decoded and whitespace collapsed."""
    parser, position = _LineParser(), 0
    for match in _MARKUP.finditer(page):
        if position < match.start():
            parser.add_text(page[position : match.start()])
        position = match.end()
        if match["end"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"])
    parser.add_text(page[position:])
    return parser.finish()


class _LineParser:
    """Tracks the stack of open elements and collects the text between block tags into lines."""

    def __init__(self) -> None:
        self.lines: list[Line] = []
        self._stack = [Element("")]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[tuple[str, Element]] = []

    def add_text(self, text: str) -> None:
        if not self._stack[-1].hidden:
            self._pieces.append(
                (html.unescape(_LONG_NUMBER.sub(r"&#\1", text)), self._stack[-1])
            )

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.close("p")
            if tag in _IMPLICITLY_CLOSED_TAGS and self._stack[-1].block == tag:
                self.close(tag)
        if tag == "br":
            self.add_text(" ")
        elif (
            tag not in _VOID_TAGS
            and not attributes.endswith((" /", '"/', "'/"))
            and attributes != "/"
        ):
            self._stack.append(
                _create_child_element(self._stack[-1], tag, attributes, self.lines)
            )
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(target_depth, 0):
            self._pop()

    def end_line(self) -> None:
        fragments, self._pieces = self._pieces, []
        if line_text := " ".join("".join(text for text, _ in fragments).split()):
            line = Line(
                line_text, next(element for text, element in fragments if text.strip())
            )
            if links := {element.link for _, element in fragments if element.link}:
                link_chars = sum(
                    len(" ".join(text.split()))
                    for text, element in fragments
                    if element.link
                )
                line.n_links, line.link_chars = len(links), min(
                    link_chars, len(line_text)
                )
                line.only_links = not any(
                    _LETTER.search(text)
                    for text, element in fragments
                    if not element.link
                )
            self.lines.append(line)

    def finish(self) -> list[Line]:
        self.end_line()
        while len(self._stack) > 1:
            self._pop()
        return self.lines

    def _pop(self) -> None:
        element = self._stack.pop()
        element.lines = range(element.lines.start, len(self.lines))
        self._open_tags[element.tag] -= 1


def _create_child_element(
    parent: Element, tag: str, attribute_text: str, previous_lines: list[Line]
) -> Element:
    attributes = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE.findall(attribute_text)
    }
    name_text = _MODIFIER.sub(
        "",
        " ".join(
            attributes[name] for name in ("class", "id", "role") if name in attributes
        ),
    )
    names = [
        frozenset(part.lower() for part in _NAME_PART.findall(name))
        for name in name_text.split()
    ]
    words = frozenset().union(*names)
    boilerplate_words = (
        frozenset() if tag in ("html", "body", "main") else words & _BOILERPLATE_NAMES
    )
    # Unlike a page header, an article header contains the headline and is not boilerplate.
    is_article_part = (
        parent.in_article
        or parent.block == "main"
        or not _ARTICLE_NAMES.isdisjoint(words)
    )
    has_boilerplate_name = bool(boilerplate_words) and _is_boilerplate_name(names)
    is_article_header = is_article_part and (
        tag == "header"
        or (has_boilerplate_name and boilerplate_words == {"header"} and tag == "div")
    )
    is_boilerplate = (
        tag in BOILERPLATE_TAGS or (has_boilerplate_name and tag not in HEADING_TAGS)
    ) and not is_article_header

    is_hidden = "hidden" in attributes or bool(
        _INVISIBLE_STYLE.search(attributes.get("style", ""))
    )
    is_inline_boilerplate = (
        is_boilerplate
        and tag in ("a", "ins", "span")
        and parent.block != "pre"
        and parent.tag != "code"
    )
    child = Element(
        tag,
        range(len(previous_lines), len(previous_lines)),
        has_name=bool(words),
        block=tag if tag in _BLOCK_TAGS else parent.block,
        container=parent.container,
        layout=parent.layout,
        suspect=parent.suspect,
        link=parent.link,
        weight=parent.weight,
        in_article=parent.in_article or tag == "article",
        in_article_header=parent.in_article_header or is_article_header,
        hidden=parent.hidden
        or tag in _NON_TEXT_TAGS
        or is_hidden
        or is_inline_boilerplate,
    )
    if tag == "a" and "href" in attributes:
        child.link = child
    # A section that follows text in the same container continues that text instead of starting a new container.
    follows_text = (
        bool(previous_lines)
        and previous_lines[-1].element.container is parent.container
    )
    if (
        tag in _CONTAINER_TAGS
        and not parent.in_article
        and (tag != "section" or is_boilerplate or not follows_text)
    ):
        style_key = "".join(_NAME_PART.findall(attributes.get("class", ""))) or words
        child.container, child.layout = child, hash((parent.layout, tag, style_key))
    if (
        tag in _BLOCK_TAGS
        and not is_article_header
        and (is_boilerplate or boilerplate_words or tag == "form")
    ):
        child.weight = max(
            parent.weight * (_FURNITURE_WEIGHT if is_boilerplate else _HINTED_WEIGHT),
            _MIN_WEIGHT,
        )
        child.suspect = child if is_boilerplate or tag == "form" else parent.suspect
    return child


def _is_boilerplate_name(names: list[frozenset[str]]) -> bool:
    """Return whether an element's class, id and role names clearly mark it as boilerplate.

    True for ``share-buttons``, but false for ``share-price``, ``side-effects``, or an element also named ``post``.
    """
    has_boilerplate_name = any(
        name & _BOILERPLATE_NAMES and name - _GENERIC_NAMES <= _BOILERPLATE_NAMES
        for name in names
    )
    return has_boilerplate_name and not any(
        name and name <= _ARTICLE_NAMES for name in names
    )
