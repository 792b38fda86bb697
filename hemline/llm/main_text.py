"""Main content extraction using per-slot statistics from a page's induced wrapper.

Text that is constant across pages is template boilerplate, and text with high link density is
navigation. The remaining variable text also includes ads and comments, so the region with the most
variable text is selected as the main content. Roles declared in the markup are trusted only when
the wrapper's statistics don't contradict them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import count
from typing import NamedTuple

from hemline.llm.dom import ASIDE, HEADER, HEADINGS, LANDMARKS
from hemline.llm.page_layout import PROSE, Block, LayoutNode

# Down-weight records with bylines, which are more often comments or teasers than main content.
_RECORDS_WEIGHT = 0.3
# Content features a region can contain, and the score multiplier for each.
_LANDMARK, _HEADLINE, _HEADING, _PARAGRAPHS = range(4)
_CONTENT_BOOSTS = {_LANDMARK: 5, _HEADLINE: 5, _HEADING: 1, _PARAGRAPHS: 1}


class SlotProfile(NamedTuple):
    """Statistics for one slot: mean character counts per page and hashes of its template text."""

    n_chars: float
    link_chars: float
    is_records: bool
    constant_chars: float = 0.0
    constant_contents: Sequence[int] = ()
    constant_blocks: Sequence[int] = ()


class _Region(NamedTuple):
    """A layout node with wrapper statistics. ``weight`` is its typical amount of variable text."""

    part: LayoutNode
    children: list[_Region]
    blocks: list[Block]
    weight: float
    is_records: bool
    holds: set[int]

    def leaves(self) -> Iterator[_Region]:
        for child in self.children:
            yield from child.leaves()
        if not self.children:
            yield self


def text_hash(blocks: Iterable[Block]) -> int:
    joined = "\n".join(block.text for block in blocks).encode()
    return int.from_bytes(hashlib.blake2b(joined, digest_size=8).digest(), signed=True)


def extract_main_blocks(
    title: str, layout: LayoutNode, profiles: Mapping[int, SlotProfile]
) -> list[Block]:
    """Return a page's main content blocks. Nodes without a profile use this page's statistics."""
    headline = _find_headline(title, layout)
    page = _build_weighted_region(layout, count(), profiles, headline)
    content_leaves = list(_iter_content_leaves(page, page.weight, in_article=False))
    if content_leaves and not any(_HEADLINE in leaf.holds for leaf in content_leaves):
        content_leaves[:0] = _find_preceding_heading(page, content_leaves[0])
    return [block for leaf in content_leaves for block in leaf.blocks]


def _find_headline(title: str, layout: LayoutNode) -> Block | None:
    """Return the longest heading contained in the title, falling back to the last ``h1``."""
    headings = [
        block
        for node in layout.walk()
        for block in node.blocks
        if block.tag in HEADINGS
    ]
    title_matches = sorted(
        (x for x in headings if x.text in title), key=lambda block: len(block.text)
    )
    return next(
        reversed(title_matches or [block for block in headings if block.tag == "h1"]),
        None,
    )


def _build_weighted_region(
    node: LayoutNode,
    node_indices: Iterator[int],
    profiles: Mapping[int, SlotProfile],
    headline: Block | None,
) -> _Region:
    n_chars = sum(len(block.text) for block in node.blocks)
    default_profile = SlotProfile(
        n_chars, sum(block.link_chars for block in node.blocks), node.records > 0
    )
    profile = profiles.get(next(node_indices), default_profile)
    children = [
        _build_weighted_region(child, node_indices, profiles, headline)
        for child in node.children
    ]
    blocks = node.blocks
    if template_hashes := set(profile.constant_blocks):
        blocks = [
            x for x in blocks if x is headline or text_hash([x]) not in template_hashes
        ]

    if children:
        weight = sum(
            child.weight
            for child in children
            if child.part.role != ASIDE or child.holds
        )
        features = {feature for child in children for feature in child.holds}
    else:
        content_hashes = profile.constant_contents
        is_template = content_hashes and text_hash(node.blocks) in content_hashes
        is_navigation = 2 * profile.link_chars > profile.n_chars and node.kind != "h1"
        variable_chars = max(
            profile.n_chars - profile.link_chars - profile.constant_chars, 1
        )
        weight = 0 if is_template or is_navigation or not blocks else variable_chars
        features = {_classify_block(block, node) for block in blocks if weight} - {None}
        features |= {_HEADLINE for block in blocks if weight and block is headline}
    if profile.is_records:
        weight, features = weight * _RECORDS_WEIGHT, set()
    if node.role == ASIDE and _HEADLINE not in features:
        features = set()
    elif node.kind in LANDMARKS and not node.records:
        features.add(_LANDMARK)
    return _Region(node, children, blocks, weight, profile.is_records, features)


def _classify_block(block: Block, node: LayoutNode) -> int | None:
    if block.tag in HEADINGS:
        return _HEADING
    return _PARAGRAPHS if node.kind == PROSE or block.tag == "p" else None


def _iter_content_leaves(
    region: _Region, page_weight: float, in_article: bool
) -> Iterator[_Region]:
    """Yield content leaves from a whole article, or the top-scoring region and its continuations."""
    if not region.children:
        if in_article or region.weight:
            yield region
        return
    if region.part.role == HEADER and _LANDMARK not in region.holds:
        yield from map(_filter_headings, region.leaves())
        return
    in_article |= region.part.kind == "article"
    children = [
        x for x in region.children if not _is_boilerplate(x, page_weight, in_article)
    ]
    if in_article:
        children = _drop_trailing_records(children)
    elif children:
        best = max(children, key=_score_region)
        content_indices = [
            i
            for i, child in enumerate(children)
            if child is best or _is_continuation(child, best)
        ]
        children = children[content_indices[0] : content_indices[-1] + 1]
    for child in children:
        yield from _iter_content_leaves(child, page_weight, in_article)


def _is_boilerplate(region: _Region, page_weight: float, in_article: bool) -> bool:
    """Return whether a region is boilerplate, based on its declared role and its content.

    The role alone is unreliable, since a form or "sidebar" may wrap the whole page.
    """
    role = region.part.role
    if (
        not role
        or (role == HEADER and in_article)
        or region.holds & {_HEADLINE, _LANDMARK}
    ):
        return False
    return (
        role == ASIDE
        or _PARAGRAPHS not in region.holds
        or 2 * region.weight <= page_weight
    )


def _score_region(region: _Region) -> tuple[bool, float]:
    boost = max(map(_CONTENT_BOOSTS.get, region.holds), default=1)
    has_body = any(
        block.tag not in HEADINGS for leaf in region.leaves() for block in leaf.blocks
    )
    score = region.weight * boost if has_body and region.part.role != HEADER else 0.5
    return {_LANDMARK, _HEADLINE} <= region.holds, score if region.weight else 0


def _is_continuation(sibling: _Region, best: _Region) -> bool:
    """Return whether a sibling with variable text continues the content of ``best``.

    If ``best`` has both headline and body, the sibling's paragraphs must be at least half as long
    on average.
    """
    if _LANDMARK in best.holds or sibling.part.role or not sibling.weight:
        return False
    if not (sibling.children or best.children) and sibling.part[:2] == best.part[:2]:
        return True
    if _PARAGRAPHS not in sibling.holds:
        return False
    is_complete = best.children and _HEADLINE in best.holds
    return not is_complete or 2 * _mean_paragraph_chars(
        sibling
    ) >= _mean_paragraph_chars(best)


def _mean_paragraph_chars(region: _Region) -> float:
    blocks = [
        x for leaf in region.leaves() for x in leaf.blocks if x.tag not in HEADINGS
    ]
    return sum(len(block.text) for block in blocks) / max(len(blocks), 1)


def _drop_trailing_records(children: list[_Region]) -> list[_Region]:
    """Drop comment sections: regions that contain records and follow an article's last paragraph."""
    paragraph_indices = [
        i for i, child in enumerate(children) if _PARAGRAPHS in child.holds
    ]
    end = paragraph_indices[-1] + 1 if paragraph_indices else len(children)
    return children[:end] + [
        child for child in children[end:] if not _has_records(child)
    ]


def _has_records(region: _Region) -> bool:
    return region.is_records or any(map(_has_records, region.children))


def _find_preceding_heading(page: _Region, first_leaf: _Region) -> list[_Region]:
    """Find the headline before the main content, falling back to a heading directly above it."""
    preceding = []
    for leaf in page.leaves():
        if leaf.part is first_leaf.part:
            break
        preceding.append(leaf)
    candidates = [leaf for leaf in preceding if _HEADLINE in leaf.holds]
    candidates = candidates or [
        leaf for leaf in preceding[-1:] if leaf.holds == {_HEADING}
    ]
    starts_with_heading = first_leaf.blocks and first_leaf.blocks[0].tag in HEADINGS
    if starts_with_heading and any(_in_page_header(page, leaf) for leaf in candidates):
        return []
    return list(map(_filter_headings, candidates))


def _filter_headings(leaf: _Region) -> _Region:
    return leaf._replace(
        blocks=[block for block in leaf.blocks if block.tag in HEADINGS]
    )


def _in_page_header(page: _Region, leaf: _Region) -> bool:
    headers = (child for child in page.children if child.part.role)
    return any(
        leaf is header_leaf for header in headers for header_leaf in header.leaves()
    )
