"""Split a message into its unquoted text and its quoted passages."""

from __future__ import annotations

import hashlib
import re
from itertools import groupby
from operator import itemgetter

_MARKERS = re.compile(r"(?:[ \t]*>)+ ?")
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|said|schrieb|a écrit|escribió)\b[^:]{0,80}:\s*$"
)
_ORIGINAL_MESSAGE_SEPARATOR = re.compile(
    r"\s*-{2,} ?Original Message ?-{2,}\s*$", re.IGNORECASE
)
_MAIL_HEADER = re.compile(r"(?:From|Sent|Date|To|Cc|Subject):")
_PARAGRAPH_BREAK = re.compile(r"\n\s*\n")
_SENTENCE_END = re.compile(r"[.!?]\s|[。！？]")
_WORD = re.compile(r"\w+")


def split_quotes(text: str) -> tuple[str, list[tuple[int, str]]]:
    """Return the message's unquoted text, and each quoted block with its nesting level.

    A line's level is its number of leading ``>``, plus one for each "Original Message" separator
    above it. Attribution lines such as "Kim wrote:" that introduce a deeper level are dropped.
    """
    lines, n_separators, in_header = [], 0, False
    for line in text.replace("\r\n", "\n").split("\n"):
        markers = _MARKERS.match(line)
        level = n_separators + (markers[0].count(">") if markers else 0)
        content = line[markers.end() :] if markers else line
        if not markers and _ORIGINAL_MESSAGE_SEPARATOR.match(content):
            n_separators, in_header = n_separators + 1, True
        elif not (in_header := in_header and bool(_MAIL_HEADER.match(content))):
            if lines and level > lines[-1][0]:
                _drop_attribution(lines)
            lines.append((level, content))

    blocks = [
        (level, "\n".join(map(itemgetter(1), group)).strip("\n"))
        for level, group in groupby(lines, itemgetter(0))
    ]
    blocks = [(level, block) for level, block in blocks if block.strip()]
    unquoted_text = "\n\n".join(block for level, block in blocks if level == 0)
    return unquoted_text, [(level, block) for level, block in blocks if level > 0]


def passage_hashes(block: str, min_chars: int) -> dict[int, tuple[int, bool]]:
    """Return ``{hash: (length, is_short)}`` for a block and each of its paragraphs and sentences.

    A passage is short if it is shorter than both ``min_chars`` and the whole block. Text is
    normalized to case-folded words, so a quote may be wrapped and punctuated differently.
    """
    paragraphs = [
        list(
            filter(
                None,
                (" ".join(_WORD.findall(x)) for x in _SENTENCE_END.split(paragraph)),
            )
        )
        for paragraph in _PARAGRAPH_BREAK.split(block.casefold())
    ]
    sentences = [sentence for paragraph in paragraphs for sentence in paragraph]
    full_text = " ".join(sentences)
    parts = filter(None, {*sentences, *map(" ".join, paragraphs), full_text})
    return {
        _hash(part): (len(part), len(part) < min(min_chars, len(full_text)))
        for part in parts
    }


def _drop_attribution(lines: list[tuple[int, str]]) -> None:
    last_index = -2 if len(lines) > 1 and not lines[-1][1].strip() else -1
    if _ATTRIBUTION.search(lines[last_index][1]):
        del lines[last_index]


def _hash(passage: str) -> int:
    return int.from_bytes(
        hashlib.blake2b(passage.encode(), digest_size=8).digest(), signed=True
    )
