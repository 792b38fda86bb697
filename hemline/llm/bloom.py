"""A log-frequency Bloom filter (Talbot and Osborne, 2007), sharded by key range.

A key with count ``c`` is inserted once for each level from 1 to ``1 + floor(log2(c))``.
A lookup tests successive levels until the first miss. It never underestimates the level, and
overestimates it by ``d`` levels with probability ``2 ** (-d * n_probes)``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from hemline.llm.arrays import HASH_MULTIPLIER, mix64, concat_ranges

_MAX_LEVEL = 63


def build_filter(keys: np.ndarray, counts: np.ndarray, n_probes: int) -> bytes:
    """Build the bit array for one shard, sized for a fill ratio of about 50%."""
    levels = np.frexp(counts)[1]
    hashes = _hash_key_levels(np.repeat(keys, levels), concat_ranges(1, levels))
    bits = np.zeros(8 * math.ceil(len(hashes) * n_probes / math.log(2) / 8 + 8), bool)
    for positions in _positions(hashes, range(n_probes), np.uint64(len(bits))):
        bits[positions] = True
    return np.packbits(bits, bitorder="little").tobytes()


def read_levels(
    bits: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    keys: np.ndarray,
    n_probes: int,
) -> np.ndarray:
    """Look up each key's level in its shard, the byte range ``starts`` to ``ends`` of ``bits``."""
    n_bits = (8 * (ends - starts)).view(np.uint64)
    bit_offsets = 8 * starts
    levels = np.zeros(len(keys), np.uint8)
    candidates = np.arange(len(keys))
    for level in range(1, _MAX_LEVEL + 1):
        hashes = _hash_key_levels(keys.take(candidates), np.array([level]))
        # Two probes catch most misses. Filtering costs more than a probe, so use just two rounds.
        for probes in (range(n_probes)[:2], range(2, n_probes)):
            offsets = bit_offsets.take(candidates)
            all_set = np.ones(len(candidates), np.uint8)
            for positions in _positions(hashes, probes, n_bits.take(candidates)):
                positions += offsets
                all_set &= bits.take(positions >> 3) >> (positions.astype(np.uint8) & 7)
            hits = np.flatnonzero(all_set.view(bool))
            candidates = candidates.take(hits)
            hashes = hashes.take(hits)
        if not len(candidates):
            break
        levels[candidates] = level
    return levels


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range: 0, 1, 2.5, 5.5 and so on."""
    return np.where(levels > 0, np.ldexp(0.75, levels) - 0.5, 0.0)


def _hash_key_levels(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    return mix64(keys + levels.view(np.uint64) * HASH_MULTIPLIER)


def _positions(
    hashes: np.ndarray, probes: range, n_bits: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the bit positions for each probe by double hashing with each hash's 32-bit halves."""
    step = hashes.astype(np.uint32)
    probe_hashes = (hashes >> 32).astype(np.uint32) + step * np.uint32(probes.start)
    for _ in probes:
        positions = probe_hashes * n_bits
        positions >>= 32
        yield positions.view(np.int64)
        probe_hashes += step
