"""Align the layouts of similar pages into one wrapper using simple tree matching (Yang, 1991)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

# Minimum match weight for merging a wrapper into another, as a fraction of a perfect match.
_MIN_SHARE = 0.7


class WrapperNode(NamedTuple):
    """A wrapper tree node representing one layout slot. Content counts are keyed by its ``id``."""

    kind: str
    name: str
    children: list[WrapperNode]
    id: int

    def size(self) -> int:
        return 1 + sum(map(WrapperNode.size, self.children))


def build_wrapper(raw_node: list, new_ids: Iterator[int]) -> WrapperNode:
    """Build a wrapper from a shape or wrapper given as nested lists. Shape nodes get new ids."""
    kind, name, children, *existing_id = raw_node
    node_id = existing_id[0] if existing_id else next(new_ids)
    return WrapperNode(
        kind, name, [build_wrapper(child, new_ids) for child in children], node_id
    )


def match(
    one: WrapperNode, other: WrapperNode
) -> tuple[int, list[tuple[WrapperNode, WrapperNode]]]:
    """Return the weight and node pairs of the maximum-weight matching of two trees.

    The matching preserves ancestry and sibling order, and only nodes of the same kind can match.
    A pair has weight 1, or 2 if the names are also equal.
    """
    if one.kind != other.kind:
        return 0, []
    total = 1 + (one.name == other.name)
    pairs = [(one, other)]
    n_equal = 0
    # Match the common prefix of children directly to shrink the DP table for long, regular lists.
    for left, right in zip(one.children, other.children):
        if not _is_equal(left, right):
            break
        weight, child_pairs = match(left, right)
        total, n_equal = total + weight, n_equal + 1
        pairs += child_pairs
    left_children = one.children[n_equal:]
    right_children = other.children[n_equal:]
    child_matches = [
        [match(left, right) for right in right_children] for left in left_children
    ]
    dp = [[0] * (len(right_children) + 1)]
    for row in child_matches:
        previous, current = dp[-1], [0]
        for j, (weight, _) in enumerate(row):
            current.append(max(current[j], previous[j + 1], previous[j] + weight))
        dp.append(current)

    i, j = len(left_children), len(right_children)
    while i and j:
        if dp[i][j] == dp[i - 1][j]:
            i -= 1
        elif dp[i][j] == dp[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs += child_matches[i][j][1]
    return total + dp[-1][-1], pairs


def merge(wrappers: Iterable[WrapperNode]) -> tuple[list[WrapperNode], dict[int, int]]:
    """Merge similar wrappers and return them with a mapping from merged slot ids to target ids.

    Each wrapper is merged into its best-matching earlier wrapper, which gains its unmatched slots.
    """
    merged, id_map = [], {}
    for wrapper in wrappers:
        matches = (match(candidate, wrapper) for candidate in merged)
        weight, pairs = max(matches, key=lambda result: result[0], default=(0, []))
        if weight < _MIN_SHARE * 2 * wrapper.size():
            merged.append(wrapper)
            continue
        id_map |= {source.id: target.id for target, source in pairs}
        for target, source in pairs:
            _add_unmatched(target.children, source.children, id_map)
    return merged, id_map


def _add_unmatched(
    targets: list[WrapperNode], sources: list[WrapperNode], id_map: dict[int, int]
) -> None:
    index = 0
    for source in sources:
        if source.id not in id_map:
            targets.insert(index, source)
        while targets[index].id != id_map.get(source.id, source.id):
            index += 1
        index += 1


def _is_equal(one: WrapperNode, other: WrapperNode) -> bool:
    roots_match = one[:2] == other[:2] and len(one.children) == len(other.children)
    return roots_match and all(map(_is_equal, one.children, other.children))
