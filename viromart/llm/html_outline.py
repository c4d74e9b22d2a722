"""Parse an HTML page into text blocks and the element subtrees that span them."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# Element roles, inferred from the tag, ARIA role, class or id. FURNITURE denotes boilerplate.
PLAIN, ARTICLE, MAIN, HEADLINE, HEADER, FURNITURE, LIKELY_FURNITURE = range(7)

# Standard HTML tags, grouped by how their content is rendered.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BLOCK_TAGS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol "
    "p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Optional end tags: start tag -> (open tags it implicitly closes, ancestors that limit the scope).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
# Maps semantic tags and ARIA roles to element roles.
_SEMANTIC_ROLES = {
    "article": ARTICLE,
    "main": MAIN,
    "h1": HEADLINE,
    "header": HEADER,
    "form": LIKELY_FURNITURE,
} | dict.fromkeys(
    "alert alertdialog aside banner complementary contentinfo dialog footer menu menubar nav "
    "navigation search".split(),
    FURNITURE,
)
# Keywords commonly found in class names and ids.
_AD_KEYWORDS = set(
    "ad ads adsense adslot advert advertisement adverts promo sponsor sponsored".split()
)
_HEADER_KEYWORDS = {"header", "masthead"}
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | set(
    "banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright discussion "
    "footer gdpr login menu modal nav navbar navigation newsletter notice pagination popup related "
    "replies reply share sharing sidebar signup social subscribe toolbar topbar widget".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Subtree(NamedTuple):
    """A block-level element that spans the text blocks in ``[first, end)``.

    ``hash`` is computed from its tags and text, and ``part`` is its role.
    """

    hash: int
    first: int
    end: int
    part: int

    def contains(self, other: Subtree) -> bool:
        return self.first <= other.first and other.end <= self.end


class Outline(NamedTuple):
    """A page's text blocks, the link text length of each block, and its subtrees in post-order."""

    blocks: list[str]
    linked: list[int]
    subtrees: list[Subtree]


def parse_outline(html: str) -> Outline:
    """Parse HTML into an outline, tolerating malformed input and closing unclosed elements."""
    parser = _OutlineParser()
    parser.feed(html)
    parser.close()
    return parser.outline


@dataclass
class _OpenElement:
    tag: str
    part: int
    first: int
    is_hidden: bool
    content: list[bytes] = field(default_factory=list)


class _OutlineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.outline = Outline([], [], [])
        self._stack = [_OpenElement("html", PLAIN, 0, False)]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._text: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._end_block()
        if tag in _VOID_TAGS:
            return
        if tag in _BLOCK_TAGS:
            self._end_innermost(
                ("p",), within=("button", "noscript", "object", "template")
            )
            if tag in _IMPLIED_END_TAGS:
                self._end_innermost(*_IMPLIED_END_TAGS[tag])
        role, is_hidden = _classify_element(
            tag, {name: value or "" for name, value in attrs}
        )
        parent = self._stack[-1]
        element = _OpenElement(
            tag, role, len(self.outline.blocks), is_hidden or parent.is_hidden
        )
        if tag not in _BLOCK_TAGS:
            element.content = parent.content
        self._depths[tag].append(len(self._stack))
        self._stack.append(element)

    def handle_endtag(self, tag: str) -> None:
        if self._depths[tag]:
            self._close_down_to(self._depths[tag][-1])
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_hidden:
            self._text.append(data)
            if self._depths["a"]:
                self._linked += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Treat "<![...>" as a comment, as browsers do. The base class raises an error on unknown
        # keywords.
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # If the page is truncated inside a tag or comment, do not emit that fragment as text.
        if not re.match(r"<[!/?a-zA-Z]", self.rawdata):
            super().close()
        self._close_down_to(0)

    def _end_innermost(self, tags: tuple[str, ...], within: tuple[str, ...]) -> None:
        depth = self._innermost(tags)
        if depth and depth > self._innermost(within):
            self._close_down_to(depth)

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )

    def _end_block(self) -> None:
        if not self._text or self._stack[-1].is_hidden:
            return
        if text := " ".join("".join(self._text).split()):
            self.outline.blocks.append(text)
            self.outline.linked.append(min(self._linked, len(text)))
            self._stack[-1].content.append(text.encode())
        self._text, self._linked = [], 0

    def _close_down_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            element = self._stack[-1]
            if element.tag in _BLOCK_TAGS:
                self._end_block()
            self._stack.pop()
            del self._depths[element.tag][-1:]
            if element.tag in _BLOCK_TAGS and element.content:
                content = b"\0".join([element.tag.encode(), *element.content])
                digest = hashlib.blake2b(content, digest_size=8).digest()
                subtree_hash = int.from_bytes(digest, signed=True)
                end = len(self.outline.blocks)
                self.outline.subtrees.append(
                    Subtree(subtree_hash, element.first, end, element.part)
                )
                if self._stack:
                    self._stack[-1].content.append(digest)


def _classify_element(tag: str, attributes: dict[str, str]) -> tuple[int, bool]:
    """Return an element's role and whether its text should be excluded from the outline."""
    role = _SEMANTIC_ROLES.get(attributes.get("role"), _SEMANTIC_ROLES.get(tag, PLAIN))
    if not attributes or tag in ("html", "body"):
        return role, tag in _NON_CONTENT_TAGS
    class_and_id = f"{attributes.get('class', '')} {attributes.get('id', '')}"
    tokens = {token.lower() for token in _NAME_TOKEN_PATTERN.findall(class_and_id)}
    if role in (PLAIN, ARTICLE) and tokens & _BOILERPLATE_KEYWORDS:
        role = LIKELY_FURNITURE
    elif (
        role == PLAIN
        and tokens & _HEADER_KEYWORDS
        and tag in ("div", "section", "table", "td")
    ):
        role = HEADER
    is_inline_ad = tag not in _BLOCK_TAGS and bool(tokens & _AD_KEYWORDS)
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    return role, tag in _NON_CONTENT_TAGS or is_hidden or is_inline_ad
