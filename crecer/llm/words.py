"""Words and word shingles of texts, as the corpus operators compare them.

A word is a run of ASCII letters and digits and of characters beyond ASCII;
A-Z count as a-z.  In UTF-8 this can be told byte by byte.
"""

from __future__ import annotations

import re

import numpy as np

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
BLOCK = 1 << 22  # bytes of text hashed at once

_RANDOM = np.random.default_rng(20)
_BYTE = _RANDOM.integers(0, 1 << 64, 256, np.uint64)
_PLACE = _RANDOM.integers(0, 1 << 63, 1024, np.uint64) * np.uint64(2) + np.uint64(1)
_INSIDE = np.array([bool(WORD.match(bytes([b]))) for b in range(256)])


def words(text: bytes) -> list[bytes]:
    return WORD.findall(text.lower())


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    inside = _INSIDE[data]
    letters = data[inside]
    if not len(letters):
        return np.empty(0, np.uint64)
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    sizes = edges[1::2] - edges[::2]
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(letters)) - np.repeat(starts, sizes)
    return mix(np.add.reduceat(_BYTE[letters] * _PLACE[place % len(_PLACE)], starts) + sizes.astype(np.uint64))


def shingles(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``size`` words.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    text, parts, at = text.lower(), [], 0
    while at < len(text):  # cut long texts between words
        gap = re.compile(rb"[^0-9a-z\x80-\xff]").search(text, at + BLOCK)
        end = gap.start() if gap else len(text)
        parts.append(_word_hashes(text[at:end]))
        at = end
    found = np.concatenate(parts) if parts else np.empty(0, np.uint64)
    if not len(found):
        return found
    count = max(1, len(found) - size + 1)
    total = np.zeros(count, np.uint64)
    for i in range(min(size, len(found))):
        total = total * np.uint64(0x9E3779B97F4A7C15) + found[i : i + count]
    return np.unique(mix(total))
