"""Reduce a page's DOM to a layout tree whose structure is independent of list and text lengths."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

from hemline.llm.dom import HEADINGS, TEXT, Node

PROSE = "#prose"

_PROSE_TAGS = HEADINGS - {"h1"} | {TEXT, "p", "blockquote", "pre", "figure"}
_LISTS = ("ul", "ol", "dl")
_TABLE_TAGS = frozenset("table caption thead tbody tfoot tr td th".split())
# Maximum length of a byline: the author name or date above or below a user comment.
_BYLINE_CHARS = 40


class Block(NamedTuple):
    tag: str
    text: str
    link_chars: int


class LayoutNode(NamedTuple):
    """A layout tree node. Consecutive paragraphs or similar siblings collapse into a single leaf.

    ``records`` is 1 for a run of similar siblings that all have a byline (e.g. comments), -1 for
    any other run of similar siblings, and 0 otherwise.
    """

    kind: str
    name: str
    role: str
    records: int
    blocks: list[Block]
    children: list[LayoutNode]

    def walk(self) -> Iterator[LayoutNode]:
        """Yield this node and its descendants in pre-order. A node's *place* is its index here."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.children))

    def shape(self) -> list:
        """Return the tree's kinds and names as nested lists, without any text."""
        return [self.kind, self.name, [child.shape() for child in self.children]]


def layout_of(node: Node) -> LayoutNode:
    children = []
    for key, run in groupby(node.children, _run_key):
        first, *others = siblings = list(run)
        if key == PROSE:
            children.append(LayoutNode(PROSE, "", "", 0, _collect_blocks(siblings), []))
        elif others and all(map(_has_byline, siblings)):
            children.append(
                LayoutNode(
                    first.tag, first.name, first.role, 1, _collect_blocks(siblings), []
                )
            )
        elif others and (
            first.name or (len(others) > 1 and all(map(_is_flat, siblings)))
        ):
            children.append(
                LayoutNode(
                    first.tag, first.name, first.role, -1, _collect_blocks(siblings), []
                )
            )
        else:
            children += map(layout_of, siblings)
    return LayoutNode(
        node.tag,
        node.name,
        node.role,
        0,
        [] if children else _collect_blocks([node]),
        children,
    )


def deserialize_layout(serialized: list) -> LayoutNode:
    """Rebuild a layout tree from its JSON representation as nested lists."""
    *fields, blocks, children = serialized
    return LayoutNode(
        *fields,
        [Block(*block) for block in blocks],
        [deserialize_layout(child) for child in children],
    )


def _collect_blocks(nodes: list[Node]) -> list[Block]:
    """Collect the text blocks of a leaf, skipping descendants that declare a role.

    Tree alignment doesn't descend into leaves, so declared roles are trusted there.
    """
    blocks, stack = [], nodes[::-1]
    while stack:
        node = stack.pop()
        if node.text:
            blocks.append(Block(node.tag, node.text, node.link_chars))
        stack += [child for child in node.children[::-1] if not child.role]
    return blocks


def _run_key(node: Node) -> object:
    """Return a node's grouping key. Adjacent siblings with equal keys may collapse into one leaf."""
    if node.tag in _PROSE_TAGS and not node.role:
        return PROSE
    is_list = node.tag in _LISTS
    is_data_table = node.tag == "table" and all(
        descendant.tag in _TABLE_TAGS for descendant in node.walk()
    )
    is_menu = (is_list or is_data_table or _is_flat(node)) and _is_mostly_links(node)
    if (is_list or is_data_table) and not (is_menu or node.role):
        return PROSE
    child_keys = frozenset((child.tag, child.name) for child in node.children)
    return node.tag, node.name, node.role, is_menu, child_keys


def _is_mostly_links(node: Node) -> bool:
    return (
        sum(
            2 * descendant.link_chars - len(descendant.text)
            for descendant in node.walk()
        )
        > 0
    )


def _is_flat(node: Node) -> bool:
    return not any(child.children for child in node.children)


def _has_byline(node: Node) -> bool:
    blocks = [descendant for descendant in node.walk() if descendant.text]
    if (
        not blocks
        or node.tag in _TABLE_TAGS
        or any(block.tag in ("h1", "h2", "h3") for block in blocks)
    ):
        return False
    byline_length = min(len(blocks[0].text), len(blocks[-1].text))
    return byline_length <= min(
        _BYLINE_CHARS, max(len(block.text) for block in blocks) / 2
    )
