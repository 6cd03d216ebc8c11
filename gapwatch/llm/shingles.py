"""Word shingles of a text as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

from gapwatch.llm.common import text_bytes

_BYTE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in order; A-Z count as a-z, and words end at ASCII white space."""
    data = np.frombuffer(text_bytes(text).lower(), np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    letters = data[inside]
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(int(lengths.max()), _STEP))
    return mix(np.add.reduceat(_BYTE[letters] * powers[np.arange(len(letters)) - np.repeat(first, lengths)], first))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The distinct ``width``-word shingles, sorted; a shorter text is one shingle, one without words has none."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    total = words[:count]
    for k in range(1, width):
        total = total * _STEP + words[k : count + k]
    total = np.sort(mix(total))
    return total[np.append(True, total[1:] != total[:-1])]
