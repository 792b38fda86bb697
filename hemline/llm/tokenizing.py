"""Batch tokenization that encodes each distinct word in a batch only once."""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from hemline.llm.arrays import lengths_to_offsets, concat_ranges, get_utf8_buffers

_MAX_CACHE_BYTES = 16 << 20
_WORDS_PER_CALL = 10_000
# The leading UTF-8 bytes of all whitespace characters.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# Latin, Greek, Cyrillic, kana and Han characters classified as letters in every Unicode version.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ſΑ-ΡΣ-Ωα-ωЁА-яёぁ-んァ-ン一-龥]+$"
# Rank-based BPE merging is quadratic in word length.
_MAX_PLAIN_BYTES = 256
# A byte-level vocabulary maps these bytes to their own code points, and the rest to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_CODEPOINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(_UNPRINTABLE_BYTES, 0x100)
)


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a ``tokenizers`` JSON file, and whether it encodes words independently.

    The tokenizer itself is only built inside tasks, since a process never reclaims its memory.
    """

    content: str
    encodes_by_word: bool
    # Maps token bytes to token ids. Only set if the ids follow the BPE merge order.
    ranks: dict[bytes, int] | None

    @classmethod
    def read(cls, path: str | os.PathLike) -> TokenizerFile:
        content = Path(path).read_text(encoding="utf-8")
        spec = json.loads(content)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        is_plain_byte_level = (
            spec["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        has_cross_word_tokens = any(
            token["lstrip"] or token["rstrip"] or re.search("[ .,\n]", token["content"])
            for token in spec["added_tokens"]
        )
        by_word = is_plain_byte_level and not has_cross_word_tokens
        return cls(content, by_word, _merge_ranks(spec) if by_word else None)


class _TokenSpans(NamedTuple):
    """A flat array of token ``ids``, with the start and length of each text segment's tokens."""

    ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


class CachingEncoder:
    """Produces the same ids as tokenizing whole texts, without adding special tokens.

    A byte-level tokenizer never merges across the start of a word, so texts are split there.
    Letter-only segments are BPE-encoded in bulk. Other segments go through the tokenizer, and their
    ids are cached. Texts are not split for any other kind of tokenizer.
    """

    def __init__(self, file: TokenizerFile) -> None:
        # A task has one core, and each additional thread would keep its own cache.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(file.content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = file.encodes_by_word
        # The tokenizer splits on added tokens first, so whitespace before one is not a word prefix.
        self._may_start_word = ~_MAY_START_SPACE
        for token in self._tokenizer.get_added_tokens_decoder().values():
            self._may_start_word[token.content.encode()[0]] = False
        can_merge_by_rank = file.ranks and _merges_reproduce_vocab(
            self._tokenizer, file.ranks
        )
        self._merger = _WordMerger(file.ranks) if can_merge_by_rank else None
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets of the text boundaries."""
        data, text_offsets = get_utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[_word_bounds(data, self._may_start_word)] = True
        # A text's trailing whitespace is not a prefix of the next text's first word.
        is_boundary[text_offsets[text_offsets > 0] - 1] = False
        is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, *map(pa.py_buffer, (bounds, data))
        )

        dict_encoded = segments.dictionary_encode()
        ids, starts, lengths = self._encode_distinct(dict_encoded.dictionary)
        indices = dict_encoded.indices.to_numpy()
        starts = starts[indices]
        lengths = lengths[indices]
        offsets = lengths_to_offsets(lengths)[np.searchsorted(bounds, text_offsets)]
        return ids[concat_ranges(starts, lengths)], offsets

    def _encode_distinct(self, segments: pa.Array) -> _TokenSpans:
        if self._merger is None:
            return self._recall(segments)
        is_plain = np.asarray(pc.match_substring_regex(segments, _PLAIN_WORD))
        is_plain = is_plain & (
            np.diff(get_utf8_buffers(segments)[1]) <= _MAX_PLAIN_BYTES
        )
        merged = self._merger.merge(segments.filter(is_plain))
        cached = self._recall(segments.filter(~is_plain))
        starts, lengths = np.empty((2, len(segments)), np.int64)
        starts[is_plain], starts[~is_plain] = (
            merged.starts,
            len(merged.ids) + cached.starts,
        )
        lengths[is_plain], lengths[~is_plain] = merged.lengths, cached.lengths
        return _TokenSpans(np.concatenate([merged.ids, cached.ids]), starts, lengths)

    def _recall(self, segments: pa.Array) -> _TokenSpans:
        if self._known.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        dict_encoded = pa.concat_arrays([self._known, segments]).dictionary_encode()
        indices = dict_encoded.indices.to_numpy()[len(self._known) :]
        self._learn(dict_encoded.dictionary)
        return _TokenSpans(
            self._ids,
            lengths_to_offsets(self._lengths)[indices],
            self._lengths[indices],
        )

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._ids, self._lengths = np.empty(0, "<u4"), np.empty(0, np.int32)

    def _learn(self, segments: pa.Array) -> None:
        """Encode and cache the entries of ``segments`` that follow the already cached ones."""
        ids, lengths = [self._ids], [self._lengths]
        for start in range(len(self._known), len(segments), _WORDS_PER_CALL):
            batch = segments[start : start + _WORDS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), "<u4"))
            lengths.append(np.fromiter(map(len, batch_ids), np.int32))
        self._known, self._ids, self._lengths = (
            segments,
            np.concatenate(ids),
            np.concatenate(lengths),
        )


class _WordMerger:
    """Applies BPE merges to pre-split words in bulk, without allocating an object per word."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._lines = tiktoken.Encoding(
            "words", pat_str=r"[^\n]+", mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def merge(self, words: pa.Array) -> _TokenSpans:
        data, offsets = get_utf8_buffers(words)
        lines = np.insert(data, offsets[1:], ord("\n")).tobytes().decode()
        ids = self._lines.encode_to_numpy(lines, disallowed_special=())
        starts = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        return _TokenSpans(ids, starts[:-1], np.diff(starts))


def _merge_ranks(spec: dict) -> dict[bytes, int] | None:
    """Return a byte-level vocabulary's ids as BPE ranks, if they follow merge order, else None."""
    model = spec["model"]
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model.get("type", "BPE") != "BPE"
        or "merges" not in model
        or any(map(model.get, unsupported))
    ):
        return None
    if any(token["content"].isalpha() for token in spec["added_tokens"]):
        return None
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, _CODEPOINT_TO_BYTE), *merged]
    vocab = model["vocab"]
    if not vocab.keys() >= set(tokens) or any(
        vocab[a] >= vocab[b] for a, b in pairwise(merged)
    ):
        return None
    return {
        token.translate(_CODEPOINT_TO_BYTE).encode("latin-1"): vocab[token]
        for token in tokens
    }


def _merges_reproduce_vocab(tokenizer: Tokenizer, ranks: dict[bytes, int]) -> bool:
    """Return whether each token's bytes encode to one token. If so, the lowest id merges first."""
    byte_to_codepoint = {byte: char for char, byte in _CODEPOINT_TO_BYTE.items()}
    tokenize = tokenizer.model.tokenize
    return all(
        len(tokenize(token.decode("latin-1").translate(byte_to_codepoint))) == 1
        for token in ranks
    )


def _word_bounds(data: np.ndarray, may_start_word: np.ndarray) -> np.ndarray:
    """Return the unsorted byte offsets at which texts can safely be split.

    Splits fall before a space that precedes a word, on both sides of a newline that precedes a
    word, and before a period or comma that directly follows a letter a-z.
    """
    before, after = data[:-1], data[1:]
    whitespace = np.flatnonzero((before == ord(" ")) | (before == ord("\n")))
    whitespace = whitespace[may_start_word[after[whitespace]]]
    punctuation = np.flatnonzero((after == ord(".")) | (after == ord(",")))
    punctuation = punctuation[
        (before[punctuation] >= ord("a")) & (before[punctuation] <= ord("z"))
    ]
    return np.concatenate(
        [whitespace, whitespace[before[whitespace] == ord("\n")] + 1, punctuation + 1]
    )
