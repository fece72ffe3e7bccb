"""Parse an HTML page into block elements and text, with a hash of each subtree.

The parser is lenient and runs in linear time: tags may be unclosed, unmatched or nested to any depth.
"""

import re
from collections import Counter
from html import unescape

import xxhash

# Confidence that an element is main content, based on its own markup or that of its ancestors.
UNMARKED, IN_MAIN, IN_ARTICLE = range(3)

# HTML elements grouped by how their content is rendered.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre search section summary table tbody td tfoot th thead tr ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_NO_CONTENT_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)

# Open elements that a start tag implicitly closes. Every block also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert adverts advertisement alert alertdialog banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog footer "
    "masthead menu menubar modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply share sharing sidebar social sponsor sponsored subscribe widget".split()
)

_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|({'|'.join(_RAW_TEXT_TAGS)})(?=[\s/>])[^>]*+>?(.*?)(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as "tag-cookies" or "has-sidebar" describe an element's topic or contents, not its role.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:category|has|tag|with)-\S*")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


def _normalize_whitespace(text: str) -> str:
    return " ".join(text.split())


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    return unescape(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))


def _split_identifiers(identifiers: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD.findall(identifiers)}


def _parse_attribute_hints(
    attributes: str, block_tag: str
) -> tuple[set[str], bool, str]:
    """Return the words in an element's class, id and role, whether it is hidden, and its role.

    An id in a heading is usually generated from its text, so it is used only if all its words are
    boilerplate keywords.
    """
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    classes = _DESCRIPTIVE_CLASS.sub("", values.get("class", ""))
    role = values.get("role", "")
    words = _split_identifiers(f"{classes} {role}")
    id_words = _split_identifiers(values.get("id", ""))
    if block_tag not in _HEADING_TAGS or id_words <= _BOILERPLATE_KEYWORDS:
        words |= id_words
    hidden = "hidden" in values or bool(_HIDING_STYLE.search(values.get("style", "")))
    return words, hidden, role


class Element:
    """A block element. `digest` hashes its text, its descendants and its tag path from the root."""

    def __init__(
        self, tag: str, parent: "Element | None", attributes: str = ""
    ) -> None:
        words, self.hidden, role = (
            _parse_attribute_hints(attributes, tag)
            if attributes
            else (set(), False, "")
        )
        tag_and_role = {tag, role}
        own_scope = (
            IN_ARTICLE
            if "article" in tag_and_role
            else IN_MAIN if "main" in tag_and_role else UNMARKED
        )
        self.tag, self.parent = tag, parent
        self.scope = max(own_scope, parent.scope) if parent else UNMARKED
        self.path = xxhash.xxh3_64_intdigest(tag.encode(), parent.path if parent else 0)
        self.furniture = (
            tag in _BOILERPLATE_TAGS
            or not _BOILERPLATE_KEYWORDS.isdisjoint(words)
            or (self.scope == UNMARKED and (tag == "header" or "header" in words))
        )
        self.has_headline = tag == "h1" or own_scope == IN_MAIN
        self.parts: list[str] = []
        self.chars = self.digest = 0


class Outline:
    """A parsed page with its `title`, `elements` and `blocks` of `(element, text, link characters)`.

    Both lists are in document order. Inline markup is stripped, and a line break ends a block.
    """

    def __init__(self, html: str) -> None:
        self.title = ""
        self.elements = [Element("", None)]
        self.blocks: list[tuple[Element, str, int]] = []
        self._current = self.elements[0]
        self._open = Counter()
        self._run: list[str] = []
        self._in_link, self._link_chars = False, 0
        self._muted_by, self._muted_depth, self._muted_in = "", 0, self._current

        position = 0
        for markup in _MARKUP.finditer(html):
            if markup.start() > position:
                self._text(html[position : markup.start()])
            position = markup.end()
            raw_tag, raw_text, slash, tag, attributes = markup.groups()
            if tag and slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            elif raw_tag and raw_tag.lower() == "title":
                self.title = self.title or raw_text
        self._text(html[position:])
        while self._current:
            self._close()

    def _text(self, text: str) -> None:
        if not self._muted_depth:
            self._run.append(_decode_entities(text))
            if self._in_link:
                self._link_chars += len(_normalize_whitespace(self._run[-1]))

    def _end_block(self) -> None:
        if self._run:
            if text := _normalize_whitespace("".join(self._run)):
                self.blocks.append((self._current, text, self._link_chars))
                self._current.parts.append(text)
                self._current.chars += len(text)
            self._run, self._link_chars = [], 0

    def _close(self) -> None:
        self._end_block()
        element = self._current
        parent = self._current.parent
        content = "\n".join(element.parts).encode()
        element.digest = xxhash.xxh3_64_intdigest(content, element.path) - (1 << 63)
        if parent and element.chars:
            parent.parts.append(f"<{element.digest}>")
            parent.chars += element.chars
            parent.has_headline |= element.has_headline
        if element is self._muted_in:
            self._muted_depth = 0
        self._open[element.tag] -= 1
        self._current, self._in_link = parent, False

    def _start_tag(self, tag: str, attributes: str) -> None:
        if self._muted_depth and tag not in _BLOCK_TAGS:
            self._muted_depth += tag == self._muted_by and not attributes.endswith("/")
        elif tag in _BLOCK_TAGS:
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close()
            self._end_block()
            self._current = Element(tag, self._current, attributes)
            self.elements.append(self._current)
            self._open[tag] += 1
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag in _NO_CONTENT_TAGS or (attributes.endswith("/") and tag != "a"):
            return
        elif tag in _NON_TEXT_TAGS or self._is_inline_furniture(attributes):
            self._muted_by, self._muted_depth, self._muted_in = tag, 1, self._current
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def _is_inline_furniture(self, attributes: str) -> bool:
        if not attributes:
            return False
        words, hidden, _ = _parse_attribute_hints(attributes, self._current.tag)
        # In a code block, classes such as "comment" are only for syntax highlighting.
        return hidden or not (
            self._open["pre"] or _BOILERPLATE_KEYWORDS.isdisjoint(words)
        )

    def _end_tag(self, tag: str) -> None:
        if self._open[tag] > 0:
            while self._current.tag != tag:
                self._close()
            self._close()
        elif self._muted_depth:
            self._muted_depth -= tag == self._muted_by
        elif tag in ("p", "br"):
            self._end_block()
        elif tag == "a":
            self._in_link = False
