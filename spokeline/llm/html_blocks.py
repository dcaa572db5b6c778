"""Split HTML into text blocks without building a DOM tree."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from spokeline.session import register_module_by_value

register_module_by_value(__name__)

# Block zones inferred from markup: boilerplate (FURNITURE), unmarked, or content (MAIN, ARTICLE).
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)
# Boilerplate that may wrap the whole page, as forms and elements with sidebar names often do.
_FRAME = -1

# Matches a comment, raw text element, tag or declaration. An unterminated one extends to the end
# of the page, as in browsers, which keeps the scan linear on malformed HTML.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\s*+>|\Z)
    | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)
       (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")

# HTML tags grouped by how they affect text extraction.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr picture q"
    " rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li p td th tr".split())

# Keywords in class names, ids and roles that indicate boilerplate or content.
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
_SIDEBAR_WORDS = frozenset("side sidebar widget".split())
_BOILERPLATE_WORDS = frozenset(
    "alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright"
    " foot footer masthead menu modal nav navbar navigation newsletter notice pager pagination"
    " popup related share sharing signup social subscribe toolbar".split()
).union(_ADVERT_WORDS, _SIDEBAR_WORDS)
_COMMENT_WORDS = frozenset(
    "comment comments discussion replies reply responses".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_LAYOUT_WORDS = frozenset(
    "category closed disabled enabled has no open tag with without".split()
)


class Block(NamedTuple):
    """Text between block-level tags. ``link_density`` is the fraction of characters in links."""

    text: str
    words: int
    link_density: float
    zone: int
    is_heading: bool


class _Element(NamedTuple):
    """An open element. ``depth`` counts the enclosing elements marked as boilerplate.

    ``is_aside`` flags boilerplate that even a nested article cannot override.
    """

    tag: str = ""
    zone: int = UNMARKED
    depth: int = 0
    is_aside: bool = False
    is_unseen: bool = False
    is_link: bool = False
    is_heading: bool = False
    is_code: bool = False


def split_blocks(html: str | None) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    html = _OVERSIZED_CHAR_REFERENCE.sub("\ufffd", html or "")
    splitter = _BlockSplitter()
    offset = 0
    for match in _MARKUP.finditer(html):
        splitter.add_text(unescape(html[offset : match.start()]))
        offset = match.end()
        if match["closes"]:
            splitter.close(match["tag"].lower())
        elif match["tag"]:
            splitter.open(match["tag"].lower(), match["attributes"])
    splitter.add_text(unescape(html[offset:]))
    splitter.end_block()
    return _resolve_zones(splitter.blocks, splitter.depths)


class _BlockSplitter:
    """Tracks the stack of open elements and buffers the text between block-level tags."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.depths: list[int] = []
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[tuple[str, _Element]] = []

    def open(self, tag: str, attributes: str) -> None:
        innermost = self._open[-1]
        is_block = tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS
        if innermost.tag in _IMPLICITLY_CLOSED_TAGS and innermost.tag in (
            tag,
            "p" if is_block else tag,
        ):
            self.close(innermost.tag)
        if tag == "br":
            self.add_text(" ")
        elif is_block and not self._open[-1].is_unseen:
            self.end_block()
        if tag not in _VOID_TAGS and not (
            tag in _HIDDEN_TAGS and attributes.endswith("/")
        ):
            parsed = {
                key.lower(): val.strip("\"'")
                for key, val in _ATTRIBUTE.findall(attributes)
            }
            self._open.append(_open_element(self._open[-1], tag, parsed))
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close the element and any unclosed descendants. Unmatched end tags are ignored."""
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            element = self._open.pop()
            closed_tag = element.tag
            self._open_tags[closed_tag] -= 1
            if (
                closed_tag not in _INLINE_TAGS
                and not element.is_unseen
                and tag not in _INLINE_TAGS
            ):
                self.end_block()

    def add_text(self, data: str) -> None:
        if data and not self._open[-1].is_unseen:
            self._pieces.append((data, self._open[-1]))

    def end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if words := "".join(data for data, _ in fragments).split():
            sizes = [(len(data.strip()), element) for data, element in fragments]
            link_chars = sum(size for size, element in sizes if element.is_link)
            link_density = link_chars / sum(size for size, _ in sizes)
            _, dominant = max(sizes)
            self.blocks.append(
                Block(
                    " ".join(words),
                    len(words),
                    link_density,
                    dominant.zone,
                    dominant.is_heading,
                )
            )
            self.depths.append(dominant.depth)


def _resolve_zones(blocks: list[Block], depths: list[int]) -> list[Block]:
    """Pick the boilerplate depth of the main content and mark all other depths as boilerplate.

    The shallowest marked content is chosen, since deeper content is assumed to be teasers. If it is
    itself nested in boilerplate, it must also have more non-link words than the text outside.
    """
    weights: Counter[int] = Counter()
    for block, depth in zip(blocks, depths):
        if block.zone >= UNMARKED:
            weights[depth] += block.words * (1 - block.link_density)
    min_depth = min(
        (depth for block, depth in zip(blocks, depths) if block.zone >= MAIN), default=0
    )
    main_depth = min_depth if weights[min_depth] > weights[0] else 0
    return [
        (
            block
            if depth == main_depth and block.zone >= UNMARKED
            else block._replace(zone=FURNITURE)
        )
        for block, depth in zip(blocks, depths)
    ]


def _open_element(parent: _Element, tag: str, attributes: dict[str, str]) -> _Element:
    # Inside code blocks, class names such as ``comment`` are only syntax highlighting.
    use_hints = attributes and not parent.is_code and tag not in ("html", "body", "a")
    hints = _extract_hint_words(attributes) if use_hints else frozenset()
    is_aside = (
        parent.is_aside or tag in _BOILERPLATE_TAGS or bool(hints & _COMMENT_WORDS)
    )
    style = attributes.get("style", "").replace(" ", "").lower()
    is_hidden = tag in _HIDDEN_TAGS or "hidden" in attributes or "display:none" in style
    is_inline_advert = tag in _INLINE_TAGS and bool(hints & _ADVERT_WORDS)
    role = "main" if attributes.get("role") == "main" else tag
    zone, depth = (FURNITURE, parent.depth) if is_aside else _place(parent, role, hints)
    return _Element(
        tag,
        zone,
        depth,
        is_aside,
        parent.is_unseen or is_hidden or is_inline_advert,
        parent.is_link or (tag == "a" and "href" in attributes),
        tag in ("h1", "h2", "h3", "h4", "h5", "h6")
        or (parent.is_heading and tag in _INLINE_TAGS),
        parent.is_code or tag in ("code", "pre"),
    )


def _place(parent: _Element, tag: str, hints: frozenset[str]) -> tuple[int, int]:
    """Return an element's zone and boilerplate nesting depth."""
    parent_zone = parent.zone
    depth = parent.depth
    boilerplate_hints = hints & _BOILERPLATE_WORDS
    if tag == "main":
        return max(parent_zone, MAIN), 0
    if tag == "article":
        return ARTICLE, depth + bool(boilerplate_hints)
    if boilerplate_hints - _SIDEBAR_WORDS or (
        (tag == "header" or "header" in hints) and parent_zone < MAIN
    ):
        return FURNITURE, depth + 1
    if boilerplate_hints or tag == "form":
        return FURNITURE if parent_zone == FURNITURE else _FRAME, depth + 1
    return (
        MAIN
        if parent_zone in (UNMARKED, _FRAME) and hints & _CONTENT_WORDS
        else parent_zone
    ), depth


def _extract_hint_words(attributes: dict[str, str]) -> frozenset[str]:
    """Tokenize class, id and role names, skipping layout modifiers such as ``has-sidebar``."""
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    tokenized = (
        [word.lower() for word in re.findall(r"[A-Z]*[a-z]+|[A-Z]+", name)]
        for name in names
    )
    return frozenset(
        word for words in tokenized if _LAYOUT_WORDS.isdisjoint(words) for word in words
    )
