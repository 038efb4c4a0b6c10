"""Parse an HTML page into a sequence of leaf text blocks, each with its DOM ancestor path."""

import re
import zlib
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Void elements, elements whose content is not page text, and elements that start a new block.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
CONTAINER_TAGS = "article aside body center dialog div footer form header main menu nav section td".split()
BLOCK_TAGS = (
    CONTAINER_TAGS
    + (
        "address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup "
        "legend li ol p pre summary table th tr ul"
    ).split()
)
# Maps an element to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": ["li"],
    "dd": ["dd", "dt"],
    "dt": ["dd", "dt"],
    "tr": ["tr"],
} | {cell: ["td", "th", "tr"] for cell in ("td", "th")}

# Maps each page section to the tags and class, id or role keywords that commonly identify it.
SECTION_KEYWORDS = {
    "comments": "comment comments commentlist discussion disqus replies reply respond responses",
    "advert": "ad ads adsbygoogle advert advertisement adverts promo promotion sponsor sponsored",
    "notice": "alert consent cookie cookies dialog gdpr modal notice overlay paywall popup",
    "teasers": "popular recommended related share sharing social tags trending",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip toolbar",
    "sidebar": "aside complementary rail side sidebar widget widgets",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "form": "form login newsletter search signup subscribe",
    "header": "banner head header masthead top topbar",
    "main": "main",
    "article": "article articlebody content entry post story",
}
CONTENT_SECTIONS = ("main", "article")
# Sections that pages also use as wrappers around the article.
_WRAPPER_SECTIONS = ("", "form", "header", *CONTENT_SECTIONS)
_SECTION_BY_KEYWORD = {
    keyword: section
    for section, keywords in SECTION_KEYWORDS.items()
    for keyword in keywords.split()
}
# Modifier classes such as "has-sidebar" describe what an element contains, not what it is.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:\S*?[-_])??(?:has|no|with|tag|category)[-_]\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Truncate to eight digits: that already exceeds the Unicode range, and int() rejects thousands of digits.
_DECIMAL_CHAR_REF_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")

# A path is a bitmask over the ancestors: one bit per tag, one per section, and hashed bits for other names.
_TAG_BITS = {tag: 1 << bit for bit, tag in enumerate(BLOCK_TAGS)}
_SECTION_BITS = {
    section: 1 << bit for bit, section in enumerate(SECTION_KEYWORDS, len(BLOCK_TAGS))
}
_NAME_BITS = 16
PATH_BITS = len(BLOCK_TAGS) + len(SECTION_KEYWORDS) + _NAME_BITS


class DomContext(NamedTuple):
    """DOM position of text: ``path`` bitmask, enclosing ``tag``, section (``part``), ``container`` id and ``depth``."""

    path: int
    tag: str
    part: str
    container: int
    depth: int


class Block(NamedTuple):
    text: str
    link_share: float
    place: DomContext


def _resolve_section(parent_section: str, element_section: str, tag: str) -> str:
    """Return the effective section of an element marked as ``element_section`` inside ``parent_section``."""
    if element_section == "header" and parent_section == "article":
        return parent_section
    if (
        element_section in CONTENT_SECTIONS
        and parent_section not in _WRAPPER_SECTIONS
        and tag != "main"
    ):
        return parent_section
    return element_section or parent_section


class BlockParser(HTMLParser):
    """HTML parser that tolerates malformed markup and can be reused across pages."""

    def __init__(self) -> None:
        super().__init__()
        self._markers: dict[tuple[str, str], tuple[int, str]] = {}

    def blocks(self, html: str) -> list[Block]:
        """Return the non-empty text blocks, with character references decoded and whitespace collapsed."""
        self.reset()
        self._blocks, self._pieces, self._link_chars, self._containers = [], [], 0, 0
        # Stack of open elements: each entry has the tag, plus the DOM context and visibility to restore on close.
        self._open, self._open_tags = [], Counter()
        self._place, self._visible = DomContext(0, "body", "", 0, 0), True
        if len(self._markers) > 10_000:
            self._markers.clear()
        # The newline flushes trailing text. Unterminated tags and comments are dropped, as in browsers.
        self.feed(_DECIMAL_CHAR_REF_PATTERN.sub(r"&#\1", html) + "\n")
        self._end_block()
        return self._blocks

    def _marker(self, tag: str, names: str) -> tuple[int, str]:
        """Return an element's path bits and the section it identifies, if any."""
        if (tag, names) not in self._markers:
            normalized = _MODIFIER_CLASS_PATTERN.sub(
                "", re.sub("(?<=[a-z])(?=[A-Z])", "-", names).lower()
            )
            bits = _TAG_BITS[tag]
            words = re.findall("[a-z]+", normalized)
            for word in words:
                if word not in _SECTION_BY_KEYWORD:
                    bits |= 1 << (
                        PATH_BITS - 1 - zlib.crc32(word.encode()) % _NAME_BITS
                    )
            matched_sections = {_SECTION_BY_KEYWORD.get(word) for word in [tag, *words]}
            section = next(
                (
                    section
                    for section in SECTION_KEYWORDS
                    if section in matched_sections
                ),
                "",
            )
            self._markers[tag, names] = bits | _SECTION_BITS.get(section, 0), section
        return self._markers[tag, names]

    def _end_block(self) -> None:
        if self._pieces:
            raw_text = "".join(self._pieces)
            if text := " ".join(raw_text.split()):
                self._blocks.append(
                    Block(text, self._link_chars / len(raw_text), self._place)
                )
            self._pieces, self._link_chars = [], 0

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed elements inside it."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag, context, self._visible = self._open.pop()
            self._open_tags[closed_tag] -= 1
            if context is not self._place:
                self._end_block()
                self._place = context

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        self._end_block()
        names = ""
        if attributes and tag != "body":
            names = " ".join(
                attributes.get(name) or ""
                for name in ("class", "id", "role", "itemprop")
            )
        bits, section = self._marker(tag, names)
        path, _, parent_section, container, depth = self._place
        if tag in CONTAINER_TAGS:
            container = self._containers = self._containers + 1
        self._place = DomContext(
            path | bits,
            tag,
            _resolve_section(parent_section, section, tag),
            container,
            depth + 1,
        )

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse marked sections as bogus comments: HTML has none, and the base method fails on unknown ones."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        is_block_tag = tag in _TAG_BITS
        while (
            is_block_tag
            and self._visible
            and tag in _IMPLICITLY_CLOSED_BY.get(self._place.tag, ())
        ):
            self._close(self._place.tag)
        self._open.append((tag, self._place, self._visible))
        self._open_tags[tag] += 1
        attributes = dict(attrs)
        style = attributes.get("style")
        if (
            tag in NON_TEXT_TAGS
            or "hidden" in attributes
            or (style and _HIDDEN_STYLE_PATTERN.search(style))
        ):
            self._visible = False
        if is_block_tag and self._visible:
            self._enter(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close(tag)
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if self._visible:
            self._pieces.append(data)
            if self._open_tags.get("a"):
                self._link_chars += len(data)
