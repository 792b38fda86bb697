"""Fixed-length text feature vectors: style metrics, byte frequencies and word frequencies."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from hemline.llm.arrays import (
    lengths_to_offsets,
    sorted_distinct,
    get_utf8_buffers,
    hash_words,
)

_WORD_BUCKETS = 256
_PROSE_MARKS = ".,;:'\"()-?"
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _PROSE_MARKS,
    "".join(char for char in string.punctuation if char not in _PROSE_MARKS),
    "\n",
)
_IN_CLASS = np.array(
    [[chr(byte) in members for members in _BYTE_CLASSES] for byte in range(256)]
)

N_STYLE = len(_BYTE_CLASSES) + 5
N_FEATURES = N_STYLE + 256 + _WORD_BUCKETS


def text_features(texts: pa.Array) -> np.ndarray:
    """Return a row per text: ``N_STYLE`` style metrics, then sqrt byte and word frequencies."""
    data, offsets = get_utf8_buffers(texts)
    word_hashes, n_words = hash_words(texts)
    byte_counts = np.stack(
        [np.bincount(x, minlength=256) for x in np.split(data, offsets[1:-1])]
    )
    hashes_by_text = np.split(word_hashes, lengths_to_offsets(n_words)[1:-1])
    buckets = ((x % _WORD_BUCKETS).view(np.int64) for x in hashes_by_text)
    word_counts = np.stack([np.bincount(x, minlength=_WORD_BUCKETS) for x in buckets])

    # Smooth the denominators to avoid extreme ratios for very short texts.
    n_bytes = np.diff(offsets)
    per_byte = 1 / (n_bytes[:, None] + 60)
    per_word = 1 / (n_words[:, None] + 10)
    features = (
        np.log(byte_counts @ _IN_CLASS * per_byte + 0.03),
        np.array([_count_repeats(x) for x in hashes_by_text]) * per_word,
        np.log(per_word / per_byte),
        np.log1p(n_words),
        np.sqrt(byte_counts * per_byte),
        np.sqrt(word_counts * per_word),
    )
    return np.column_stack(features).astype(np.float32)


def _count_repeats(word_hashes: np.ndarray) -> tuple[int, int, int]:
    """Count consecutive duplicate words, all duplicate words and duplicate trigrams."""
    trigrams = word_hashes[:-2] + 3 * word_hashes[1:-1] + 7 * word_hashes[2:]
    return (
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]),
        len(word_hashes) - len(sorted_distinct(word_hashes)),
        len(trigrams) - len(sorted_distinct(trigrams)),
    )
