"""Split a web page into blocks of visible text and classify each block by its markup.

Strong signals, such as ``<nav>`` or the class ``comments``, identify boilerplate directly. Weak signals only make an
element *suspect*, since a form or a class such as ``content-sidebar-wrap`` may also wrap the whole page. A suspect
element is boilerplate unless it is or contains the page's main text. Inside an article, it is part of that article.
"""

from __future__ import annotations

import html
import itertools
import re
from collections import Counter, defaultdict
from enum import IntEnum
from typing import NamedTuple

# Tag names, grouped by their role in text extraction.
PROSE_TAGS = frozenset(
    "article blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li main p pre td th".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button canvas dialog footer menu nav object select svg template video".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address aside body caption center details dialog div dl fieldset figure footer form header hgroup hr html "
    "legend menu nav ol section summary table tbody tfoot thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Words in a class, id or role that indicate boilerplate around the article.
_BOILERPLATE_WORD = (
    r"(?:ads?|advert[a-z]*|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|dialog|footer"
    r"|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|share|sidebar|social"
    r"|sponsor[a-z]*|subscribe)"
)
# Generic container words that may follow a boilerplate word.
_CONTAINER_WORD = r"(?:area|bar|block|body|box|buttons|container|form|links|list|posts|section|slot|widget|[0-9]+)"
_STRONG_BOILERPLATE_NAME = re.compile(
    rf"(?<!\S){_BOILERPLATE_WORD}(?:[-_]+(?:{_BOILERPLATE_WORD}|{_CONTAINER_WORD}))*(?!\S)"
)
_WEAK_BOILERPLATE_NAME = re.compile(
    rf"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-){_BOILERPLATE_WORD}(?![a-z])"
)
_HEADER_NAME = re.compile(r"(?<![a-z])header(?![a-z])")

# Every alternative can terminate at end of input, so unclosed markup never causes a rescan.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*(?:>|\Z)|\Z)
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_MAX_SUSPECT_DEPTH = 32
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,}")


class Region(IntEnum):
    """Page regions, ordered by how strongly the markup indicates article content. ``FURNITURE`` is boilerplate."""

    FURNITURE = 0
    UNMARKED = 1
    MAIN = 2
    ARTICLE = 3


class Block(NamedTuple):
    tag: str
    region: Region
    only_links: bool
    text: str


class _Element(NamedTuple):
    tag: str
    region: Region
    # Ids of the suspect elements among this element and its ancestors.
    doubts: tuple[int, ...]
    block_depth: int


def parse_page_blocks(page: str) -> list[Block]:
    """Return the non-empty blocks in document order, with character references decoded and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    for markup in _MARKUP.finditer(page):
        parser.add_text(page[position : markup.start()])
        position = markup.end()
        _, closing_slash, tag, attributes = markup.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(page[position:])
    parser.end_block()
    main_suspect_ids = _find_main_text_suspect_ancestors(parser.blocks)
    return [
        (
            block
            if suspect_ids == main_suspect_ids[: len(suspect_ids)]
            else block._replace(region=Region.FURNITURE)
        )
        for block, suspect_ids in parser.blocks
    ]


def _find_main_text_suspect_ancestors(
    blocks: list[tuple[Block, tuple[int, ...]]],
) -> tuple[int, ...]:
    """Return the ids of the suspect elements that contain the main text.

    Blocks are grouped by their suspect ancestors. Prefer a group with an ``h1`` in a main or article region, then the
    one with the most text in such regions or outside any suspect element, then the one with the most text overall.
    """
    scores = defaultdict(lambda: (False, 0, 0))
    for block, suspect_ids in blocks:
        if block.region > Region.FURNITURE and not block.only_links:
            is_marked, (has_title, n_content_chars, n_chars) = (
                block.region > Region.UNMARKED,
                scores[suspect_ids],
            )
            n_content_chars += len(block.text) * (is_marked or not suspect_ids)
            scores[suspect_ids] = (
                has_title or is_marked and block.tag == "h1",
                n_content_chars,
                n_chars + len(block.text),
            )
    return max(scores, key=scores.get, default=())


class _BlockParser:
    """Builds text blocks using a stack of open elements. Tolerates missing and unmatched end tags."""

    def __init__(self):
        self.blocks: list[tuple[Block, tuple[int, ...]]] = []
        self._stack = [_Element("", Region.UNMARKED, (), 0)]
        self._numbers = itertools.count()
        self._n_open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._only_links = True

    def add_text(self, text: str) -> None:
        if (
            text
            and self._stack[-1].region >= self._block.region
            and self._stack[-1].doubts == self._block.doubts
        ):
            self._texts.append(
                html.unescape(_OVERLONG_CHAR_REF.sub("&#xFFFD", text))
                if "&" in text
                else text
            )
            self._only_links &= self._n_open["a"] > 0 or text.isspace()

    def open(self, tag: str, attributes: str) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self._block.tag, ()):
            self.close(self._block.tag)
        if tag in _BLOCK_TAGS:
            self.end_block()
        if tag == "br":
            self.add_text(" ")
        if tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            parent = self._stack[-1]
            block_depth = len(self._stack) if tag in _BLOCK_TAGS else parent.block_depth
            is_inline_prose = tag not in _BLOCK_TAGS and self._block.tag in PROSE_TAGS
            region, is_suspect = _classify_region(
                tag, attributes, parent.region, is_inline_prose
            )
            suspect_ids = () if region == Region.MAIN > parent.region else parent.doubts
            if is_suspect:
                suspect_ids = (
                    *suspect_ids[: _MAX_SUSPECT_DEPTH - 1],
                    next(self._numbers),
                )
            self._stack.append(_Element(tag, region, suspect_ids, block_depth))
            self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        open_inline_tags = (
            self._stack[depth].tag
            for depth in range(len(self._stack) - 1, self._block.block_depth, -1)
        )
        if tag in _BLOCK_TAGS:
            self.end_block()
        elif (
            not self._n_open[tag]
            or tag not in _BOILERPLATE_TAGS | {"a"}
            and tag not in open_inline_tags
        ):
            return
        target_open_count = self._n_open[tag] - 1
        while 0 <= target_open_count < self._n_open[tag]:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self.end_block()
            self._n_open[self._stack.pop().tag] -= 1

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.blocks.append(
                (
                    Block(self._block.tag, self._block.region, self._only_links, text),
                    self._block.doubts,
                )
            )
        self._texts, self._only_links = [], True

    @property
    def _block(self) -> _Element:
        return self._stack[self._stack[-1].block_depth]


def _classify_region(
    tag: str, attributes: str, parent_region: Region, is_inline_prose: bool
) -> tuple[Region, bool]:
    """Return an element's region based on strong signals, and whether weak signals make it suspect."""
    attr_values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    if tag == "main" or attr_values.get("role") == "main":
        return max(parent_region, Region.MAIN), False
    if tag in ("html", "body"):
        return parent_region, False
    in_article = parent_region == Region.ARTICLE
    # In an article, names on inline elements are only for styling, and a heading's id repeats its text.
    name_attrs = (
        ("class", "role")
        if in_article and tag in PROSE_TAGS
        else ("class", "id", "role")
    )
    names = (
        ""
        if in_article and is_inline_prose
        else " ".join(attr_values[name] for name in name_attrs if name in attr_values)
    )
    is_hidden = "hidden" in attr_values or "display:none" in attr_values.get(
        "style", ""
    ).replace(" ", "")
    is_page_header = parent_region == Region.UNMARKED and (
        tag == "header" or "header" in names.split()
    )
    is_boilerplate_tag = tag in _BOILERPLATE_TAGS or in_article and tag == "form"
    if (
        parent_region == Region.FURNITURE
        or is_boilerplate_tag
        or is_hidden
        or is_page_header
        or _STRONG_BOILERPLATE_NAME.search(names)
    ):
        return Region.FURNITURE, False
    has_suspect_name = (
        _WEAK_BOILERPLATE_NAME.search(names)
        or parent_region == Region.UNMARKED
        and _HEADER_NAME.search(names)
    )
    region = (
        Region.ARTICLE
        if tag == "article" or attr_values.get("itemprop") == "articlebody"
        else parent_region
    )
    return region, not in_article and (tag == "form" or bool(has_suspect_name))
