"""Parse an HTML page into block elements and their text, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import xxhash

_TOKEN_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_WHITESPACE_PATTERN = re.compile(r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]")

# HTML tag categories, and the class names, ids and roles that sites use for boilerplate.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PROSE_TAGS = HEADING_TAGS | set(
    "p li dd dt pre blockquote figcaption td th tr tbody".split()
)
_IMPLIED_TAGS = {"html", "head", "body"}
_IMPLICIT_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "option": {"option"},
}
_IMPLICIT_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
_PHRASING_TAGS = set(
    "audio button canvas label math object picture select svg video".split()
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer label menu nav object select svg template "
    "video".split()
)
_BOILERPLATE_NAMES = set(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo related replies reply search share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget".split()
)
# Words that only describe position or layout, as in "site-footer" or "ad-slot".
_LAYOUT_NAMES = set(
    "area articles bar block bottom box buttons container form global icons inner item items left "
    "links list main mobile outer page panel posts primary right secondary section site slot "
    "thread top unit wrap wrapper".split()
)


@dataclass(slots=True)
class Element:
    """A block element. ``path`` hashes the tags and style names from the root down to it.

    Sibling containers with the same style are distinguished by position; sibling paragraphs share
    a path. ``furniture`` marks boilerplate: the element is hidden or its tag is never an article.
    ``suspect`` marks a name or tag that suggests boilerplate but is also used for article wrappers.
    """

    tag: str
    parent: int
    path: int
    style: str = ""
    furniture: bool = False
    suspect: bool = False


@dataclass(slots=True)
class Block:
    """Contiguous text between block boundaries."""

    element: int
    text: str
    link_chars: int


@dataclass(slots=True)
class Page:
    """Elements and text blocks in document order; the first element is the root."""

    elements: list[Element] = field(default_factory=lambda: [Element("body", -1, 0)])
    blocks: list[Block] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse HTML into a tree, dropping scripts, styles and comments and decoding entities."""
    builder, position = _PageBuilder(), 0
    for token in _TOKEN_PATTERN.finditer(html):
        if token.start() > position:
            builder.text(html[position : token.start()])
        position = token.end()
        if token[3] and (tag := token[3].lower()) not in _IMPLIED_TAGS:
            if token[2]:
                builder.close(tag)
            else:
                builder.open(tag, token[4])
    builder.text(html[position:])
    builder.end_block()
    return builder.page


def _parse_style(attributes: str) -> tuple[list[list[str]], bool]:
    """Return the words in each class name, id and role, and whether the element is hidden."""
    if not attributes:
        return [], False
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    style_names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    tokens = [
        [part.lower() for part in _NAME_PART_PATTERN.findall(token)]
        for token in style_names.split()
    ]
    return tokens, "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )


def _matches_any_name(tokens: list[list[str]], names: set[str]) -> bool:
    """Return whether any token consists only of words in ``names``, ignoring layout words.

    For example, "left-sidebar" matches "sidebar" but "with-sidebar" does not.
    """
    keyword_sets = (set(token) - _LAYOUT_NAMES for token in tokens)
    return any(keywords and keywords <= names for keywords in keyword_sets)


class _PageBuilder:
    """Builds a page from tokens, closing elements where browsers would."""

    def __init__(self):
        self.page = Page()
        # Open tags as (tag, index of the block element containing its text, visibility).
        self._stack = [("body", 0, True)]
        self._open, self._siblings = Counter(), Counter()
        self._parts, self._link_chars = [], 0

    def text(self, text: str) -> None:
        if self._stack[-1][2]:
            self._parts.append(unescape(text) if "&" in text else text)
            if self._open["a"]:
                self._link_chars += len(text)

    def end_block(self) -> None:
        if self._parts:
            if text := _WHITESPACE_PATTERN.sub(" ", "".join(self._parts)).strip(" "):
                link_chars = min(self._link_chars, len(text))
                self.page.blocks.append(Block(self._stack[-1][1], text, link_chars))
            self._parts, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag in ("svg", "math")):
            if tag in ("br", "hr"):
                self.text(" ")
            return
        if tag in _INLINE_TAGS:
            if tag == "a":
                self.close(tag)
            _, element_index, is_visible = self._stack[-1]
            self._push(
                tag,
                element_index,
                is_visible and not (tag != "a" and _parse_style(attributes)[1]),
            )
            return
        self.end_block()
        elements = self.page.elements
        if tag not in _PHRASING_TAGS:
            tags_to_close = {"p", *_IMPLICIT_END_TAGS.get(tag, ())}
            while (current_tag := elements[self._stack[-1][1]].tag) in tags_to_close:
                self.close(current_tag)
        _, parent, is_visible = self._stack[-1]
        tokens, is_hidden = _parse_style(attributes)
        style = " ".join(part for token in tokens for part in token)
        is_header = tag == "header" or _matches_any_name(tokens, {"header"})
        maybe_boilerplate = is_header and not (
            self._open["article"] or self._open["main"]
        )
        maybe_boilerplate |= tag == "form" or (
            tag not in HEADING_TAGS and _matches_any_name(tokens, _BOILERPLATE_NAMES)
        )
        self._siblings[parent, tag, style] += tag not in PROSE_TAGS
        path_segment = f"{tag} {style} {self._siblings[parent, tag, style]}"
        path = xxhash.xxh64_intdigest(path_segment.encode(), elements[parent].path)
        is_boilerplate = is_hidden or tag in _BOILERPLATE_TAGS
        elements.append(
            Element(tag, parent, path, style, is_boilerplate, maybe_boilerplate)
        )
        self._push(tag, len(elements) - 1, is_visible)

    def close(self, tag: str) -> None:
        if not self._open[tag]:
            return
        while True:
            current_tag = self._stack[-1][0]
            if current_tag not in _INLINE_TAGS:
                self.end_block()
            self._stack.pop()
            self._open[current_tag] -= 1
            if current_tag == tag:
                return

    def _push(self, tag: str, element_index: int, is_visible: bool) -> None:
        self._stack.append((tag, element_index, is_visible))
        self._open[tag] += 1
