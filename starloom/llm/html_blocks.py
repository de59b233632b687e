"""Parse HTML into a flat list of text blocks with shallow features. Malformed markup is parsed on a best-effort basis."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

# HTML tags grouped by role.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTAINER_TAGS = set(
    "article aside body dialog div footer form header main nav section td".split()
)
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | set(
        "address blockquote caption center dd details dl dt fieldset figcaption figure hr legend li menu ol p pre summary "
        "table th tr ul".split()
    )
)
VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
IMPLICITLY_CLOSED_TAGS = {"a", "dd", "dt", "li", "option", "td", "th"}
# Tags, roles and class name tokens that sites use to identify page sections.
BOILERPLATE_MARKERS = set(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion foot footer form legal login menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "respond search share sharing side sidebar signup social sponsor sponsored subscribe tags toolbar topbar "
    "widget".split()
)
HEADER_MARKERS = {"header", "masthead"}
ARTICLE_MARKERS = {"article", "articlebody"}
CONTENT_MARKERS = {"content", "entry", "main", "post", "story"}
# When scoring containers, each `marking` level multiplies the word count by this factor.
MARKED_WEIGHT = 4

# Modifier classes such as "has-sidebar" or "tag-cookies" describe an element without identifying its role.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|no|category|tag)[-_]\S*|(?<![a-z])with[-_]\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Python's int() rejects strings with thousands of digits. Truncating to eight is safe: no code point is that long.
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")

BLOCK_FEATURES = (
    "words",
    "link_density",
    "heading",
    "paragraph",
    "list_item",
    "marking",
    "header",
    "with_headline",
    "before_headline",
    "in_fullest",
    "after_fullest",
    "container_share",
    "story_is_page",
)


@dataclass(eq=False)
class _Element:
    """An HTML element spanning blocks [`first`, `end`), with references to the nearest enclosing elements by role."""

    tag: str = ""
    first: int = 0
    end: int = 0
    unseen: bool = False
    linked: bool = False
    marking: int = 0
    holds_main: bool = False
    block_tag: str = ""
    container: _Element | None = None
    article: _Element | None = None
    furniture: _Element | None = None
    header: _Element | None = None


@dataclass
class _Block:
    text: str
    words: int
    link_density: float
    element: _Element

    @property
    def plain_words(self) -> float:
        return self.words * (1 - self.link_density)


def extract_text_blocks(html: str) -> list[tuple]:
    """Return the text and BLOCK_FEATURES of each block, in document order.

    In feature names, "fullest" is the container whose own blocks have the most non-link words, and "story" is the
    article or container enclosing the headline. `marking` is 2 inside an article and 1 inside other content markup;
    it is -1 in boilerplate and wherever it would be lower than the story's.
    """
    blocks = _BlockParser().parse(html)
    cum_words = [0, *accumulate(block.plain_words for block in blocks)]
    cum_headlines = [
        0,
        *accumulate(block.element.block_tag == "h1" for block in blocks),
    ]

    def is_boilerplate(element: _Element | None) -> bool:
        """Check a boilerplate candidate, exempting wrappers around the main element or a headline and most of the text."""
        if element is None or element.holds_main:
            return False
        has_most_text = (
            2 * (cum_words[element.end] - cum_words[element.first]) > cum_words[-1]
        )
        return not (
            has_most_text and cum_headlines[element.end] > cum_headlines[element.first]
        )

    content_blocks = {
        i: block
        for i, block in enumerate(blocks)
        if not is_boilerplate(block.element.furniture)
    }
    container_words = Counter()
    for block in content_blocks.values():
        container_words[block.element.container] += block.plain_words
    top_container = max(
        container_words,
        key=lambda container: container_words[container]
        * MARKED_WEIGHT**container.marking,
        default=_Element(),
    )
    top_container_last_idx = max(
        (
            i
            for i, block in content_blocks.items()
            if block.element.container is top_container
        ),
        default=0,
    )
    headlines = {
        i: block.element
        for i, block in content_blocks.items()
        if block.element.block_tag == "h1"
    }
    headline_idx = max(
        headlines,
        key=lambda i: (headlines[i].marking, container_words[headlines[i].container]),
        default=0,
    )
    story = (
        headlines[headline_idx].article or headlines[headline_idx].container
        if headlines
        else top_container
    )
    story_marking = story.marking or top_container.marking
    total_words = container_words.total() or 1
    return [
        (
            block.text,
            block.words,
            block.link_density,
            (element := block.element).block_tag in HEADING_TAGS,
            element.block_tag == "p",
            element.block_tag == "li",
            (
                element.marking
                if i in content_blocks and element.marking >= story_marking
                else -1
            ),
            element.header is not None,
            story.first <= i < story.end,
            i < headline_idx,
            top_container.first <= i < top_container.end,
            i > top_container_last_idx,
            container_words[element.container] / total_words,
            story.end - story.first == len(blocks),
        )
        for i, block in enumerate(blocks)
    ]


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.open = [_Element()]
        self.open[0].container = self.open[0]
        self.open_tags = Counter()
        self.blocks: list[_Block] = []
        self.lines, self.linked_length = [[]], 0

    def parse(self, html: str) -> list[_Block]:
        self.feed(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", html))
        # Don't flush the remaining input if it is an unterminated tag or comment.
        if not re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.close()
        self._end_block()
        for element in self.open:
            element.end = len(self.blocks)
        return self.blocks

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        return self.parse_bogus_comment(start)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self.open[-1].unseen:
            self.handle_endtag("p")
        if tag in IMPLICITLY_CLOSED_TAGS | {"p"} and self.open[-1].tag == tag:
            self.handle_endtag(tag)
        if tag == "br":
            self.lines.append([])
        if tag not in VOID:
            self.open.append(self._element(tag, dict(attrs)))
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS and not self.open[-1].unseen:
            self._end_block()
        while self.open_tags[tag]:
            if self.open[-1].tag in BLOCK_TAGS and not self.open[-1].unseen:
                self._end_block()
            element = self.open.pop()
            element.end = len(self.blocks)
            self.open_tags[element.tag] -= 1
            if element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unseen:
            self.lines[-1].append(data)
            self.linked_length += (
                len("".join(data.split())) if self.open[-1].linked else 0
            )

    def _element(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        element = _Element(
            **{
                **vars(self.open[-1]),
                "tag": tag,
                "first": len(self.blocks),
                "holds_main": False,
            }
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        element.unseen |= tag in IGNORED_TAGS or is_hidden
        element.linked |= tag == "a" and "href" in attributes
        if tag not in BLOCK_TAGS:
            return element
        tokens = {tag}
        if attributes and tag != "body":
            attribute_text = " ".join(
                attributes.get(name) or ""
                for name in ("class", "id", "role", "itemprop")
            ).lower()
            tokens.update(
                re.findall("[a-z]+", _DESCRIPTIVE_CLASS_PATTERN.sub("", attribute_text))
            )
        if "main" in (tag, attributes.get("role")) and element.furniture:
            element.furniture.holds_main = True
        element.block_tag = tag
        element.container = element if tag in CONTAINER_TAGS else element.container
        element.article = (
            element
            if tokens & ARTICLE_MARKERS and not element.article
            else element.article
        )
        element.header = element if tokens & HEADER_MARKERS else element.header
        # Heading IDs are derived from the heading text, so they don't indicate boilerplate.
        element.furniture = (
            element
            if tokens & BOILERPLATE_MARKERS and tag not in HEADING_TAGS
            else element.furniture
        )
        element.marking = max(
            element.marking,
            2 if tokens & ARTICLE_MARKERS else 1 if tokens & CONTENT_MARKERS else 0,
        )
        return element

    def _end_block(self) -> None:
        if any(self.lines):
            lines = [words for parts in self.lines if (words := "".join(parts).split())]
            if lines:
                text, words = "\n".join(map(" ".join, lines)), sum(map(len, lines))
                self.blocks.append(
                    _Block(
                        text,
                        words,
                        self.linked_length / (len(text) - words + 1),
                        self.open[-1],
                    )
                )
        self.lines, self.linked_length = [[]], 0
