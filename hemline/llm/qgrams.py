"""Approximate substring matching of passages against a batch of texts, using the q-gram lemma.

A passage of ``m`` characters that matches with at most ``k`` edits retains at least
``m + 1 - q * (k + 1)`` of its q-grams, and these lie on at most ``k + 1`` adjacent diagonals
(text position minus passage position). Bands of diagonals with fewer hits can't contain a match and
are pruned; the rest are verified by alignment, so there are no false negatives or false positives.
The same applies to excerpts: a band with enough hits for any excerpt is aligned from every offset
of the passage.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from hemline.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    sorted_distinct,
)

_SPACE = ord(" ")
# Unicode has no letters or digits at or above this code point.
_END_OF_LETTERS = 0x34000
_WINDOW_CHARS = 1 << 17
_CELLS_PER_ALIGNMENT = 1 << 19
_SHORT_Q = 4


class NormalisedTexts(NamedTuple):
    """Concatenated normalised texts, with each character's position in the raw texts."""

    codes: np.ndarray
    offsets: np.ndarray
    raw_places: np.ndarray
    raw_offsets: np.ndarray


class Occurrence(NamedTuple):
    """A match of a passage, or an excerpt starting in it, at ``start`` to ``end`` of a raw text."""

    text: int
    passage: int
    edits: int
    start: int
    end: int


def build_normalisation_table() -> np.ndarray:
    """Build a code point lookup table: lower case for letters, marks and digits, else a space."""
    normalised_codes = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else _SPACE
        for char in map(chr, range(_END_OF_LETTERS + 1))
    )
    return np.fromiter(normalised_codes, np.uint32)


def fold(texts: Sequence[str], table: np.ndarray) -> NormalisedTexts:
    """Lower-case the texts and collapse each run of whitespace and punctuation into one space."""
    raw_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    raw_codes = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<u4")
    codes = table.take(raw_codes, mode="clip")
    keep_mask = codes != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    positions = np.flatnonzero(keep_mask)
    return NormalisedTexts(
        codes[positions],
        np.searchsorted(positions, raw_offsets),
        positions,
        raw_offsets,
    )


class PassageIndex:
    """A q-gram index of normalised passages, each with an edit budget (maximum edit distance).

    ``excerpt_budgets`` maps each excerpt length that also counts as a match to its edit budget. An
    excerpt can start anywhere in a passage and extend into the following text, in ``continuations``.
    """

    def __init__(
        self,
        passages: Sequence[np.ndarray],
        budgets: Sequence[int],
        q: int,
        continuations: Sequence[np.ndarray] = (),
        excerpt_budgets: Mapping[int, int] | None = None,
    ) -> None:
        extended_passages = [
            *map(np.concatenate, zip(passages, continuations))
        ] or passages
        self._q = q
        self._lengths = np.array([len(passage) for passage in passages])
        self._extents = np.array([len(extended) for extended in extended_passages])
        self._budgets = np.array(budgets)
        self._least_hits = self._lengths + 1 - q * (self._budgets + 1)
        self._codes, self._offsets = np.concatenate(
            extended_passages
        ), lengths_to_offsets(self._extents)
        self._longest = int(self._extents.max())

        self._shortest_excerpt = min(excerpt_budgets or [self._longest + 1])
        self._excerpt_budgets = np.full(self._longest + 1, -1)
        for length, budget in (excerpt_budgets or {}).items():
            if (is_long_enough := self._extents >= length).any():
                self._excerpt_budgets[length] = budget
                min_hits = length + 1 - q * (budget + 1)
                np.minimum(
                    self._least_hits,
                    min_hits,
                    out=self._least_hits,
                    where=is_long_enough,
                )
        # A band spans two adjacent strips of diagonals, so bands overlap by more than any budget.
        self._strip = int(max(self._budgets.max(), self._excerpt_budgets.max())) + 1

        n_grams = self._extents - q + 1
        hashes = _hash_qgrams(self._codes, q)[
            concat_ranges(self._offsets[:-1], n_grams)
        ]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._passages = np.repeat(np.arange(len(passages), dtype=np.int32), n_grams)[
            order
        ]
        self._places = concat_ranges(0, n_grams).astype(np.int32)[order]
        slot_bits = min(len(hashes).bit_length() + 4, 23)
        self._shift = 32 - slot_bits
        slot_sizes = np.bincount(self._hashes >> self._shift, minlength=1 << slot_bits)
        self._is_filled = slot_sizes > 0
        self._slots = lengths_to_offsets(slot_sizes).astype(np.int32)

    def search(self, texts: NormalisedTexts) -> Iterator[Occurrence]:
        """Yield the best match in each band that has one. Overlapping bands may yield duplicates.

        If a text has no match for a full passage, yield the best excerpt match from each offset.
        """
        scan_length = _WINDOW_CHARS + self._longest + self._strip
        chunk_size = max(1, _CELLS_PER_ALIGNMENT // (self._longest + 3 * self._strip))
        matched_pairs, candidates = set(), []
        for start in range(0, len(texts.codes) - self._q + 1, _WINDOW_CHARS):
            bands = self._promising_bands(texts, start, start + scan_length)
            candidates += [
                self._dense_bands(texts, chunk)
                for chunk in _chunk_bands(bands, chunk_size)
            ]
        bands = np.concatenate([np.empty((3, 0), int), *candidates], axis=1)

        for chunk in _chunk_bands(bands, chunk_size):
            for occurrence in self._align(texts, *chunk):
                matched_pairs.add(occurrence[:2])
                yield occurrence
        is_unmatched = [pair not in matched_pairs for pair in zip(*bands[:2].tolist())]
        for chunk in _chunk_bands(
            bands[:, is_unmatched], max(1, chunk_size // self._lengths.max())
        ):
            n_starts = self._extents[chunk[1]] - self._shortest_excerpt + 1
            n_offsets = n_starts.clip(0, self._lengths[chunk[1]])
            if n_offsets.any():
                yield from self._align(
                    texts, *chunk.repeat(n_offsets, 1), concat_ranges(0, n_offsets)
                )

    def _promising_bands(
        self, texts: NormalisedTexts, start: int, end: int
    ) -> np.ndarray:
        """Return the text, passage and first diagonal of each band that meets the lemma's bound."""
        hashes = _hash_qgrams(texts.codes[start:end], self._q)
        slots = hashes >> self._shift
        positions = np.flatnonzero(self._is_filled.take(slots))
        slots = slots[positions]
        slot_sizes = self._slots[slots + 1] - self._slots[slots]
        entries = concat_ranges(self._slots[slots], slot_sizes)
        positions = np.repeat(positions, slot_sizes)
        is_hit = self._hashes[entries] == hashes[positions]
        entries = entries[is_hit]
        positions = positions[is_hit]

        # Encode each hit as an integer sort key of (text, passage, strip, passage position).
        # Deduplicate so a passage q-gram counts once per strip, even if the text repeats it.
        n_strips = (len(hashes) + self._longest) // self._strip + 2
        hits_by_text = np.diff(np.searchsorted(positions, texts.offsets - start))
        text_ids = np.repeat(np.arange(len(hits_by_text)), hits_by_text)
        pair_ids = text_ids * len(self._lengths) + self._passages[entries]
        passage_positions = self._places[entries]
        strip_ids = (
            pair_ids * n_strips
            + (positions - passage_positions + self._longest) // self._strip
        )
        hits = (
            sorted_distinct(strip_ids * self._longest + passage_positions)
            // self._longest
        )
        run_starts = find_run_starts(hits)
        hit_strips = hits[run_starts]
        counts = np.diff(run_starts, append=len(hits))
        counts[:-1] += np.where(np.diff(hit_strips) == 1, counts[1:], 0)

        is_candidate = counts >= self._least_hits.min()
        pair_ids, strip_ids = np.divmod(hit_strips[is_candidate], n_strips)
        text_ids, passage_ids = np.divmod(pair_ids, len(self._lengths))
        bands = np.stack(
            [text_ids, passage_ids, start + strip_ids * self._strip - self._longest]
        )
        return bands[:, counts[is_candidate] >= self._least_hits[passage_ids]]

    def _dense_bands(self, texts: NormalisedTexts, bands: np.ndarray) -> np.ndarray:
        """Keep bands that also meet the bound for short q-grams, pruning isolated shared phrases."""
        text_ids, passage_ids, diagonals = bands
        q = min(self._q, _SHORT_Q)
        width = 3 * self._strip
        n_rows = self._longest
        window_grams = _hash_qgrams(
            _extract_windows(texts, text_ids, diagonals - self._strip, n_rows + width),
            q,
        )
        patterns = self._codes.take(
            self._offsets[passage_ids] + np.arange(n_rows)[:, None], mode="clip"
        )
        patterns = _hash_qgrams(patterns, q)
        is_hit = np.zeros((len(patterns) + 1, len(text_ids)), bool)
        for column in range(width):
            is_hit[1:] |= window_grams[column : column + len(patterns)] == patterns
        cum_hits = is_hit.cumsum(axis=0, dtype=np.int32)

        n_grams = self._lengths[passage_ids] - q + 1
        is_dense = (
            cum_hits[n_grams, np.arange(len(text_ids))]
            >= n_grams - q * self._budgets[passage_ids]
        )
        # For each budget, only the shortest excerpt length needs checking: its bound is the loosest.
        for budget, length in zip(*np.unique(self._excerpt_budgets, return_index=True)):
            if budget >= 0:
                n_grams = length - q + 1
                is_dense |= (cum_hits[n_grams:] - cum_hits[:-n_grams]).max(
                    axis=0
                ) >= n_grams - q * budget
        return bands[:, is_dense]

    def _align(
        self,
        texts: NormalisedTexts,
        text_ids: np.ndarray,
        passage_ids: np.ndarray,
        diagonals: np.ndarray,
        offsets: np.ndarray | None = None,
    ) -> Iterator[Occurrence]:
        """Compute banded semi-global edit distance (free text ends), vectorised across bands.

        Aligns the full passage, or the excerpts starting at ``offsets`` if given. Among alignments
        within budget, selects the one with the fewest edits, preferring the longest on ties.
        """
        if is_full_passage := offsets is None:
            offsets = 0
            lengths = self._lengths[passage_ids]
            max_edits = self._budgets[passage_ids]
        else:
            max_excerpt_length = np.flatnonzero(self._excerpt_budgets >= 0)[-1]
            lengths = np.minimum(
                self._extents[passage_ids] - offsets, max_excerpt_length
            )
            max_edits = np.maximum.accumulate(self._excerpt_budgets)[lengths]
        width = 3 * self._strip
        window_starts = diagonals + offsets - self._strip
        n_rows = lengths.max()
        windows = _extract_windows(texts, text_ids, window_starts, n_rows + width)
        pattern_starts = self._offsets[passage_ids] + offsets

        # Each DP cell stores edits * width + the start column of its alignment.
        columns = np.arange(width, dtype=np.int32)[:, None]
        cells = np.tile(columns, len(text_ids))
        gap_costs = columns * width
        active, (best_cells, match_ends) = np.arange(len(text_ids)), np.full(
            (2, len(text_ids)), -1
        )
        for row in range(n_rows):
            is_mismatch = (
                windows[row : row + width].take(active, 1)
                != self._codes[pattern_starts[active] + row]
            )
            next_cells = cells + np.int32(width) * is_mismatch
            np.minimum(next_cells[:-1], cells[1:] + width, out=next_cells[:-1])
            cells = np.minimum.accumulate(next_cells - gap_costs) + gap_costs

            row_min = cells.min(axis=0)
            is_last_row = lengths[active] == row + 1
            edits = row_min // width
            within_budget = edits <= max_edits[active]
            is_match = within_budget & (
                is_last_row
                if is_full_passage
                else edits <= self._excerpt_budgets[row + 1]
            )
            matched = active[is_match]
            best_cells[matched], max_edits[matched] = row_min[is_match], edits[is_match]
            match_ends[matched] = cells[:, is_match].argmin(axis=0) + row
            if not (still_active := within_budget & ~is_last_row).all():
                active = active[still_active]
                cells = cells.compress(still_active, 1)
                if not len(active):
                    break

        edits, match_starts = np.divmod(best_cells, width)
        spans = np.stack([window_starts + match_starts, window_starts + match_ends])
        spans = spans.clip(texts.offsets[text_ids], texts.offsets[text_ids + 1] - 2)
        first, last = texts.raw_places[spans] - texts.raw_offsets[text_ids]
        occurrences = np.stack([text_ids, passage_ids, edits, first, last + 1], axis=1)
        return map(Occurrence._make, occurrences[best_cells >= 0].tolist())


def _chunk_bands(bands: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (bands[:, start : start + size] for start in range(0, bands.shape[1], size))


def _extract_windows(
    texts: NormalisedTexts, text_ids: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return one column of characters per start position, zero-padded outside its text's bounds."""
    positions = starts + np.arange(length)[:, None]
    in_bounds = (texts.offsets[text_ids] <= positions) & (
        positions < texts.offsets[text_ids + 1] - 1
    )
    return np.where(in_bounds, texts.codes.take(positions, mode="clip"), 0)


def _hash_qgrams(codes: np.ndarray, q: int) -> np.ndarray:
    """Return a 32-bit hash of each q-gram. Collisions can only add candidate bands to verify."""
    n_grams = len(codes) - q + 1
    hashes = np.zeros((n_grams, *codes.shape[1:]), np.uint32)
    for offset in range(q):
        hashes += codes[offset : offset + n_grams]
        hashes *= np.uint32(0x9E3779B1)
    return hashes
