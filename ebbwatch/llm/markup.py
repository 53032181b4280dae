"""Convert HTML to lines of plain text, one per block."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Matches comments, elements whose content is never rendered as text, tags, and declarations.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])[^>]*+(?<!/)
        .*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+[0-9]*|[A-Z]+[0-9]*|[0-9]+[a-z]*")
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|category|tag)[-_]\S*")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Layout containers, followed by the other elements that start a new line.
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header html main menu nav section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address blockquote br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "hr li ol p pre summary table tbody tfoot th thead tr ul".split()
)
# Tags, ARIA roles and class/id tokens that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav select".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright disqus foot footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply
    share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)


@dataclass(eq=False)
class Element:
    """An HTML element with features derived from its tag, ancestors and content."""

    tag: str
    parent: "Element | None" = None
    names: str = ""
    furniture: bool = False
    in_link: bool = False
    in_headline: bool = False
    in_main: bool = False
    in_article: bool = False
    # The enclosing article if there is one, otherwise the nearest container.
    box: "Element | None" = None
    chars: int = 0
    lines: int = 0
    has_headline: bool = False
    has_main: bool = False

    @property
    def style(self) -> tuple["Element | None", str, str]:
        """Grouping key shared by siblings with the same tag and class."""
        return self.parent, self.tag, self.names


class Line(NamedTuple):
    text: str
    link_chars: int
    element: Element

    @property
    def box(self) -> Element:
        return self.element.box


def extract_text_lines(page: str, min_wrapped_chars: int) -> list[Line]:
    """Return non-boilerplate text blocks in order, with entities decoded and whitespace collapsed.

    An element that looks like boilerplate is kept if it wraps the headline and most of the page's
    text, and either contains marked main content or has at least ``min_wrapped_chars`` characters.
    """
    parser, offset = _LenientHtmlParser(), 0
    for match in _MARKUP.finditer(page):
        parser.add_text(page[offset : match.start()])
        offset = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(page[offset:])
    parser.end_line()

    root, *elements = parser.elements
    for element in reversed(elements):
        element.parent.chars += element.chars
        element.parent.lines += element.lines
        element.parent.has_headline |= element.has_headline
        element.parent.has_main |= element.has_main
    for element in elements:
        if (
            element.furniture
            and element.has_headline
            and 2 * element.chars > root.chars
        ):
            element.furniture = (
                not element.has_main and element.chars < min_wrapped_chars
            )
        element.furniture |= element.parent.furniture
    _merge_small_containers(elements)
    return [line for line in parser.lines if not line.element.furniture]


def _merge_small_containers(elements: list[Element]) -> None:
    """Merge single-line containers used as paragraphs or data cells into the enclosing container.

    This applies to same-class siblings that hold most of their parent's text, and to the cells of
    a table row that holds less than half of its container's text.
    """
    single_line = {
        element for element in elements if element.box is element and element.lines == 1
    }
    char_counts, sibling_counts = Counter(), Counter()
    for element in single_line:
        char_counts[element.style] += element.chars
        sibling_counts[element.style] += 1
    for element in elements:
        parent = element.parent
        if (
            element not in single_line
            or element.in_main != parent.in_main
            or element.tag == "article"
        ):
            should_merge = element.box is not element
        elif element.tag == "td":
            should_merge = (
                not parent.has_headline and 2 * parent.chars < parent.box.chars
            )
        else:
            should_merge = (
                sibling_counts[element.style] > 1
                and 2 * char_counts[element.style] > parent.chars
            )
        if should_merge:
            element.box = parent.box


class _LenientHtmlParser:
    """Tracks the stack of open elements, tolerating unbalanced tags."""

    def __init__(self) -> None:
        root = Element("")
        root.box = root
        self.elements, self.lines = [root], []
        self._open, self._open_tags = [root], Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if not text or element.furniture and element.tag not in _BLOCK_TAGS:
            return
        if "&" in text:
            text = html.unescape(_LONG_REFERENCE.sub(r"&#\1", text))
        self._pieces.append(text)
        if element.in_link and not element.in_headline:
            self._link_chars += len(text.strip())

    def end_line(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._open[-1]
            while element.furniture and element.tag not in _BLOCK_TAGS:
                element = element.parent
            element.chars += max(0, len(text) - self._link_chars)
            element.lines += 1
            self.lines.append(Line(text, self._link_chars, element))
        self._pieces, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            if tag != "br" and self._open_tags["p"]:
                self.close("p")
        if tag == self._open[-1].tag and tag in ("a", "dd", "dt", "li", "td", "th"):
            self.close(tag)
        if tag not in _VOID_TAGS and (tag == "a" or not attributes.endswith("/")):
            self.elements.append(_build_element(tag, attributes, self._open[-1]))
            self._open.append(self.elements[-1])
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        while self._open_tags[tag]:
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_line()
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed.tag == tag:
                break


def _build_element(tag: str, raw_attrs: str, parent: Element) -> Element:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(raw_attrs)
    }
    role = attrs.get("role", "").lower()
    is_article = "article" in (tag, role) or attrs.get("itemprop") == "articleBody"
    is_main = is_article or "main" in (tag, role)
    in_inline_boilerplate = parent.furniture and parent.tag not in _BLOCK_TAGS
    element = Element(
        tag,
        parent,
        attrs.get("class", ""),
        furniture=in_inline_boilerplate
        or _is_boilerplate(tag, role, attrs, parent.in_main),
        in_link=parent.in_link or tag == "a" and "href" in attrs,
        in_headline=parent.in_headline or tag == "h1",
        in_main=parent.in_main or is_main,
        in_article=parent.in_article or is_article,
        has_headline=tag == "h1",
        has_main=is_main,
    )
    is_container = (
        tag == "article"
        or not parent.in_article
        and (is_main or tag in _CONTAINER_TAGS)
    )
    element.box = element if is_container else parent.box
    return element


def _is_boilerplate(tag: str, role: str, attrs: dict[str, str], in_main: bool) -> bool:
    """Return whether an element's tag or attributes mark it as boilerplate.

    A header inside the main content does not count, since it holds the headline.
    """
    if (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or tag == "header"
        and not in_main
    ):
        return True
    if not attrs or tag in ("html", "body", "main"):
        return False
    if "hidden" in attrs or _INVISIBLE_STYLE.search(attrs.get("style", "")):
        return True
    class_and_id = _STATE_CLASS.sub(
        "", f"{attrs.get('class', '')} {attrs.get('id', '')}"
    )
    tokens = {token.lower() for token in _NAME_PART.findall(class_and_id)}
    has_boilerplate_name = (
        not tokens.isdisjoint(_BOILERPLATE_NAMES) or "header" in tokens and not in_main
    )
    # Avoid false positives: highlighted code has "comment" spans, and heading ids come from their text.
    return has_boilerplate_name and (
        tag == "ins" or tag in _BLOCK_TAGS and not re.fullmatch("h[1-6]", tag)
    )
