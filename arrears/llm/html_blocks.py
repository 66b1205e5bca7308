"""Parse an HTML page into visible text blocks and the elements that contain them."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import Self

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# HTML tag names, grouped by their role in the page.
_BLOCK_TAGS = HEADING_TAGS | set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
# Open elements that a start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in tag names, classes, ids and roles that indicate article or boilerplate regions.
_ARTICLE_WORDS = set("article articlebody content entry main post story".split())
BOILERPLATE_WORDS = set(
    "ad advert alert aside banner breadcrumb comment complementary consent contentinfo cookie "
    "copyright dialog disclaimer discussion disqus foot footer form gdpr header login masthead "
    "menu modal nav navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply respond search share sharing side signup social sponsor subscribe teaser "
    "toolbar topbar widget".split()
)
# Words that only describe layout or position, and the suffixes a boilerplate keyword can take.
_LAYOUT_WORDS = set(
    "area bar block body bottom box container inner item left list page panel right section site "
    "slot top wrap wrapper".split()
)
_SUFFIXES = ("", "s", "ed", "ising", "isement", "isements")
_BOILERPLATE_VARIANTS = {
    word + suffix
    for word in BOILERPLATE_WORDS
    for suffix in (*_SUFFIXES, *_LAYOUT_WORDS)
}
# Weights for names that mix keywords with other words. Ids often name topics, e.g. "side-effects".
_MIXED_NAME_WEIGHTS = {"class": 0.75, "role": 0.75, "itemprop": 0.75, "id": 0.25}
_STATE_CLASS = re.compile(r"(?<![^\s_-])(?:has|is|no|with|without|tag|category)[-_]\S*")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """A DOM element with a markup-based ``article`` flag and boilerplate score (``furniture``)."""

    tag: str
    parent: Self | None
    depth: int
    article: bool = False
    furniture: float = 0.0
    hidden: bool = False
    in_link: bool = False


@dataclass
class Block:
    """A run of text between block tags, and the innermost element that contains all of it."""

    text: str
    element: Element
    link_share: float


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return all elements (parents first) and blocks (in page order), tolerating malformed HTML."""
    parser = _BlockParser()
    # A truncated page may end inside a tag, which the parser would return as text.
    truncated_tag = re.compile(r"<[a-zA-Z/!?]").search(html, html.rfind(">") + 1)
    parser.feed(html[: truncated_tag.start()] if truncated_tag else html)
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea", "noscript", "iframe")

    def __init__(self):
        super().__init__()
        self.current = Element("", None, 0)
        self.elements, self.blocks = [self.current], []
        self._open = Counter()
        self._open_blocks = [self.current]
        self._parts: list[str] = []
        self._holder: Element | None = None
        self._link_chars = self._line_breaks = 0

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag == "br":
            self._parts.append(" ")
            self._line_breaks += 1
        if tag in _BLOCK_TAGS or self._line_breaks > 1:
            self.end_block()
        while tag in _BLOCK_TAGS and self._open_blocks[-1].tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.handle_endtag(self._open_blocks[-1].tag)
        if tag in _VOID_TAGS:
            return
        attribute_map = dict(attributes)
        parent = self.current
        hidden = parent.hidden or tag in _IGNORED_TAGS or _is_hidden(attribute_map)
        in_link = parent.in_link or (tag == "a" and "href" in attribute_map)
        self.current = Element(
            tag,
            parent,
            parent.depth + 1,
            *_classify_markup(tag, attribute_map),
            hidden,
            in_link,
        )
        self.elements.append(self.current)
        self._open[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(self.current)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag = self.current.tag
            # A misnested </b> must not close blocks that were opened after its <b>.
            if (
                closed_tag in _BLOCK_TAGS
                and tag not in _BLOCK_TAGS
                and tag not in _IGNORED_TAGS
                and tag != "a"
            ):
                return
            if closed_tag in _BLOCK_TAGS:
                self.end_block()
                self._open_blocks.pop()
            self._open[closed_tag] -= 1
            self.current = self.current.parent

    def handle_data(self, data: str) -> None:
        if self.current.hidden:
            return
        self._parts.append(data)
        if visible_chars := len(data.strip()):
            self._holder = common_ancestor(self._holder or self.current, self.current)
            self._link_chars += visible_chars * self.current.in_link
            self._line_breaks = 0

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse <![...]> as a comment, as browsers do; the base class raises on unknown ones."""
        return self.parse_bogus_comment(start)

    def parse_comment(self, start: int, report: bool = True) -> int:
        """Extend an unterminated comment to the end of the page, as browsers do."""
        end = super().parse_comment(start)
        return end if end >= 0 else len(self.rawdata)

    def end_block(self) -> None:
        """Flush the text buffered since the last block tag into a new block."""
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(text, self._holder, min(self._link_chars / len(text), 1))
            )
        self._parts, self._holder, self._link_chars, self._line_breaks = [], None, 0, 0


def common_ancestor(first: Element, second: Element) -> Element:
    """Return the lowest common ancestor of two elements."""
    while first is not second:
        if first.depth >= second.depth:
            first = first.parent
        else:
            second = second.parent
    return first


def is_block(element: Element) -> bool:
    """Return whether the element is block-level or the document root."""
    return element.tag in _BLOCK_TAGS or element.parent is None


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
    )


def _classify_markup(tag: str, attributes: dict[str, str | None]) -> tuple[bool, float]:
    is_article = tag in _ARTICLE_WORDS
    boilerplate_score = float(tag in BOILERPLATE_WORDS)
    for attribute in (
        attributes.keys() & _MIXED_NAME_WEIGHTS if tag not in ("html", "body") else ()
    ):
        for name in _STATE_CLASS.sub("", attributes[attribute] or "").split():
            words = set(map(str.lower, _WORD.findall(name)))
            if words.isdisjoint(_BOILERPLATE_VARIANTS):
                is_article |= not words.isdisjoint(_ARTICLE_WORDS)
            else:
                other_words = (
                    words - _BOILERPLATE_VARIANTS - _LAYOUT_WORDS - _ARTICLE_WORDS
                )
                boilerplate_score = max(
                    boilerplate_score,
                    _MIXED_NAME_WEIGHTS[attribute] if other_words else 1.0,
                )
    return is_article, boilerplate_score
