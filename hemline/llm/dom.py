"""A lenient HTML parser that keeps only the tree of block elements and their visible text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

TEXT = "#text"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LANDMARKS = ("main", "article")
# Roles that mark an element as boilerplate rather than main content.
ASIDE, FRAME, HEADER = "aside", "frame", "header"

_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    """audio button canvas datalist iframe label noscript object script select style svg template
    textarea title video""".split()
)
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"tr", "td", "th"}}
_IMPLIED_END_TAGS |= dict.fromkeys(("dd", "dt"), {"dd", "dt"}) | dict.fromkeys(
    ("td", "th"), {"td", "th"}
)
# Tags and class/id/role keywords that indicate each role. A frame may also wrap the whole page.
_AD_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts sponsored".split()
)
_ROLE_WORDS = {
    ASIDE: _AD_WORDS.union(
        """advertising aside breadcrumb breadcrumbs comment comments complementary consent
        contentinfo cookie cookies dialog disqus footer gdpr modal nav navbar navigation newsletter
        notice popup promo related replies share social sponsor subscribe""".split()
    ),
    HEADER: frozenset("banner header masthead".split()),
    FRAME: frozenset("form menu search sidebar widget".split()),
}
# Generic position and container words that don't indicate a role.
_NEUTRAL_WORDS = frozenset(
    """area article articles bar block bottom box buttons container content entry global inner left
    links list main page panel post posts primary right secondary section site top user wrap
    wrapper""".split()
)
_KNOWN_WORDS = _NEUTRAL_WORDS.union(*_ROLE_WORDS.values())
_ROLES_OF_TAGS = {word: role for role, words in _ROLE_WORDS.items() for word in words}
_STATE_CLASS = re.compile(r"\b(?:has|with|no|is|tag|category)-\S+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# As in browsers, elements nested deeper than this become siblings. No text is lost.
_MAX_DEPTH = 200


class Node(NamedTuple):
    """A block element with ``children``, or a block of ``text`` that may include link text."""

    tag: str
    name: str
    role: str
    text: str
    link_chars: int
    children: list[Node]

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.children))


def parse_html(html: str) -> tuple[str, Node]:
    """Return a page's title and block tree, excluding invisible content."""
    builder = _TreeBuilder()
    # HTMLParser rejects some marked sections. Rewrite them so they are skipped, as in browsers.
    builder.feed(html.replace("<![", "<! ["))
    builder.close()
    root = builder.open[0][1]
    return " ".join("".join(builder.title).split()), root._replace(
        children=_simplify_children(root)
    )


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        # Stack of open elements. Skipped elements and their descendants have no node.
        self.open: list[tuple[str, Node | None]] = [
            ("", Node("body", "", "", "", 0, []))
        ]
        self.title: list[str] = []
        self._n_open: Counter = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._link_depth = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS:
            while (
                (top := self.open[-1][0]) == "p"
                or top in HEADINGS
                or top in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close_down_to(len(self.open) - 1)
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            self.handle_data(" " * (tag in ("br", "hr")))
            return

        attributes = dict(attrs)
        is_hidden = "hidden" in attributes or _HIDING_STYLE.search(
            attributes.get("style") or ""
        )
        names = " ".join(
            attributes[key] or ""
            for key in ("class", "id", "role")
            if key in attributes
        )
        name, role = (
            _infer_name_and_role(tag, names)
            if names
            else ("", _ROLES_OF_TAGS.get(tag, ""))
        )
        if self.open[-1][1] is None or tag in _INVISIBLE_TAGS or is_hidden:
            self._push(tag, None)
        elif tag in _BLOCK_TAGS:
            self._end_block()
            node = Node(tag, name, role, "", 0, [])
            self._close_down_to(_MAX_DEPTH)
            self.open[-1][1].children.append(node)
            self._push(tag, node)
        elif role == ASIDE and not self._n_open["pre"]:
            self._push(tag, None)
        elif tag == "a" and "href" in attributes:
            self._link_depth = len(self.open)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if open_count := self._n_open[tag]:
            while self._n_open[tag] == open_count:
                self._close_down_to(len(self.open) - 1)
        elif tag in _BLOCK_TAGS or tag == "br":
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        tag, node = self.open[-1]
        if node is not None:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._link_depth else 0
        elif tag == "title":
            self.title.append(data)

    def close(self) -> None:
        super().close()
        self._close_down_to(1)
        self._end_block()

    def _close_down_to(self, depth: int) -> None:
        while len(self.open) > depth:
            if self.open[-1][1] is not None:
                self._end_block()
            self._n_open[self.open.pop()[0]] -= 1
        if self._link_depth > depth:
            self._link_depth = 0

    def _push(self, tag: str, node: Node | None) -> None:
        self.open.append((tag, node))
        self._n_open[tag] += 1

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            block = Node(TEXT, "", "", text, min(self._link_chars, len(text)), [])
            self.open[-1][1].children.append(block)
        self._pieces, self._link_chars = [], 0


def _infer_name_and_role(tag: str, names: str) -> tuple[str, str]:
    """Infer an element's name and role from its tag and its class, id and role attributes.

    Tokens with unrecognised words, such as "related-work", indicate no role unless they also
    contain an ad keyword.
    """
    tokens = [
        re.findall("[a-z]+", token)
        for token in _STATE_CLASS.sub("", names.lower()).split()
    ]
    role_tokens = (
        x for x in tokens if _KNOWN_WORDS.issuperset(x) or not _AD_WORDS.isdisjoint(x)
    )
    words = set() if tag in HEADINGS else {tag}.union(*role_tokens)
    roles = (role for role, keywords in _ROLE_WORDS.items() if words & keywords)
    return "-".join(word for token in tokens for word in token), next(roles, "")


def _simplify_children(parent: Node) -> list[Node]:
    """Return the non-empty children, collapsing text-only elements into leaf nodes."""
    simplified = []
    for node in parent.children:
        children = _simplify_children(node) if node.children else []
        if len(children) == 1 and children[0].tag == TEXT:
            simplified.append(Node(*node[:3], *children[0][3:]))
        elif children or node.text:
            node.children[:] = children
            simplified.append(node)
    return simplified
