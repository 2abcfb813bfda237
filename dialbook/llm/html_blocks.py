"""Parse a web page into a sequence of text blocks, each with its tag path from the root."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

# HTML tags, grouped by their role in a page.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = set("article body center div form html main section td".split())
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer"
    " h1 h2 h3 h4 h5 h6 header hgroup li menu nav ol p pre summary table tbody tfoot th thead tr"
    " ul".split()
)
_NON_CONTENT_TAGS = set(
    "aside audio button canvas dialog footer iframe label menu nav noscript object script select"
    " style svg template textarea title video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Words in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation"
    " newsletter notice pagination popup promo related replies reply share sidebar social sponsor"
    " sponsored subscribe widget".split()
)
_MODIFIER_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)-\S+")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """A text block, such as a paragraph, heading or table cell.

    :param number: index among all blocks on the page, including boilerplate.
    :param path: id shared by blocks with the same path of tags and first class names.
    :param link_share: link density, the fraction of the text inside links.
    :param section: indices of the blocks in the same article, or otherwise the same container.
    :param declared_main: whether the block is inside an ``article`` or ``main`` element.
    :param is_loose: whether it is the only block in a ``div`` outside any article, as is typical
        of notices.
    """

    number: int
    text: str
    path: int
    link_share: float
    section: range
    declared_main: bool
    is_headline: bool
    is_loose: bool


def extract_text_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in document order, excluding those marked as boilerplate.

    Some pages wrap all content in a form or in an element named after its sidebar, so an element is
    kept if it contains the headline or main element as well as most of the text.
    """
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    blocks = [
        owner.block(n, text, link_density)
        for n, (text, link_density, owner) in enumerate(parser.texts)
    ]
    has_headline = any(block.is_headline for block in blocks)
    cum_main = [
        0,
        *accumulate(b.is_headline if has_headline else b.declared_main for b in blocks),
    ]
    cum_chars = [0, *accumulate(len(block.text) for block in blocks)]
    depth_deltas = [0] * (len(blocks) + 1)
    for element in parser.furniture:
        start, end = element.first, element.end
        if (
            cum_main[end] == cum_main[start]
            or 2 * (cum_chars[end] - cum_chars[start]) <= cum_chars[-1]
        ):
            depth_deltas[start] += 1
            depth_deltas[end] -= 1
    return [
        block for block, depth in zip(blocks, accumulate(depth_deltas)) if not depth
    ]


@dataclass
class _Element:
    """A block-level element spanning the text blocks from ``first`` to ``end`` (exclusive)."""

    tag: str
    path: int = 0
    first: int = 0
    end: int = 0
    in_main: bool = False
    container: "_Element | None" = None
    article: "_Element | None" = None

    def block(self, index: int, text: str, link_density: float) -> Block:
        is_standalone = (
            self.tag == "div" and self.end - self.first == 1 and not self.article
        )
        flags = self.in_main, self.tag == "h1", is_standalone
        return Block(index, text, self.path, link_density, self._section(), *flags)

    def _section(self) -> range:
        element = self.article or self
        while element.container and (
            element.tag not in _CONTAINER_TAGS
            or (element.end - element.first < 2 and not self.article)
        ):
            element = element.container
        return range(element.first, element.end)


class _OpenTag(NamedTuple):
    """An open tag and the block-level element that owns its text."""

    tag: str
    holder: _Element
    is_skipped: bool = False
    is_link: bool = False


class _PageParser(HTMLParser):
    """Tracks tag nesting and recovers from missing or unmatched end tags, much as browsers do."""

    def __init__(self) -> None:
        super().__init__()
        self.texts: list[tuple[str, float, _Element]] = []
        self.furniture: list[_Element] = []
        self._open = [_OpenTag("", _Element("html"))]
        self._open_counts = Counter()
        self._paths: dict[tuple, int] = {}
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._open[-1].is_skipped:
                self._end_text()
            return
        if tag in _BLOCK_TAGS:
            self._end_text()
            while (
                inner_tag := self._open[-1].holder.tag
            ) == "p" or inner_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(inner_tag)
        _, owner, is_skipped, is_link = self._open[-1]
        attributes = dict(attrs)
        is_skipped = is_skipped or tag in _NON_CONTENT_TAGS or _is_hidden(attributes)
        if tag in _BLOCK_TAGS:
            owner = _Element(tag) if is_skipped else self._child(owner, tag, attributes)
        self._open.append(
            _OpenTag(tag, owner, is_skipped, is_link or "href" in attributes)
        )
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_counts[tag] and self._pop() != tag:
            continue

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_skipped:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._open[-1].is_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as a comment, as browsers do; some versions of the base class raise."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_text()
        for open_tag in self._open:
            open_tag.holder.end = len(self.texts)

    def _child(
        self, parent: _Element, tag: str, attributes: dict[str, str | None]
    ) -> _Element:
        words = (
            _extract_attribute_words(attributes)
            if attributes and tag not in ("html", "body", "main")
            else []
        )
        element = _Element(
            tag,
            path=self._paths.setdefault(
                (parent.path, tag, *words[:1]), len(self._paths) + 1
            ),
            first=len(self.texts),
            in_main=parent.in_main or tag in ("article", "main"),
            container=parent if parent.tag in _CONTAINER_TAGS else parent.container,
        )
        element.article = element if tag == "article" else parent.article
        is_page_header = (tag == "header" or "header" in words) and not parent.in_main
        if tag == "form" or is_page_header or not _BOILERPLATE_WORDS.isdisjoint(words):
            self.furniture.append(element)
        return element

    def _pop(self) -> str:
        tag, owner, _, _ = self._open[-1]
        if tag in _BLOCK_TAGS:
            self._end_text()
            owner.end = len(self.texts)
        self._open.pop()
        self._open_counts[tag] -= 1
        return tag

    def _end_text(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.texts.append(
                (text, min(1.0, self._link_chars / len(text)), self._open[-1].holder)
            )
        self._parts, self._link_chars = [], 0


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _HIDDEN_STYLE_PATTERN.search(style))


def _extract_attribute_words(attributes: dict[str, str | None]) -> list[str]:
    """Tokenize an element's class, id and role, ignoring modifiers such as ``has-sidebar``."""
    names = " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
    return [
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(_MODIFIER_PATTERN.sub("", names))
    ]
