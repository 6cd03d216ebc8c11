"""An FM-index over word numbers that counts short phrases in both directions.

The rotations of a token list are sorted by their first few words only, which is
all that phrases of that length need.  A phrase is an interval of the sorted
rotations.  The words before an interval's rotations (its part of the Burrows-Wheeler
transform) are the phrase's extensions to the left, with their counts.  The same
index over the reversed list gives the extensions to the right, and each step
moves both intervals, so a phrase can grow at either end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np

BLOCK_ROWS = 1 << 18


class Rotations:
    """The sorted rotations of a list of word numbers; 0 separates pieces of text."""

    def __init__(self, tokens: np.ndarray, depth: int):
        self.tokens, self.depth = tokens, depth

    @cached_property
    def order(self) -> np.ndarray:
        """Where each rotation starts, sorted by the first ``depth`` words."""
        rank, width = self.tokens.astype(np.int64), 1
        while width < self.depth:
            step = min(width, self.depth - width)
            rank = rank * (int(rank.max()) + 1) + np.roll(rank, -step)
            width += step
            if width < self.depth:
                rank = np.unique(rank, return_inverse=True)[1]
        return np.argsort(rank, kind="stable").astype(np.int32)

    @cached_property
    def before(self) -> np.ndarray:
        """The word before each sorted rotation."""
        return self.tokens[self.order - 1]

    @cached_property
    def step_back(self) -> np.ndarray:
        """The row of the rotation that starts one word earlier."""
        rows = np.empty(len(self.tokens), np.int32)
        rows[np.argsort(self.before, kind="stable")] = np.arange(len(rows), dtype=np.int32)
        return rows

    def extended(self, low: np.ndarray, mirror: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All extensions of some phrases by the word before them.

        A phrase is the interval of ``size`` rows from ``low`` here and from
        ``mirror`` in the index of the reversed list.  The result has the
        same form.  About ``BLOCK_ROWS`` rows are looked at together, so a large
        index needs little memory beside itself.
        """
        block = (np.cumsum(size) - 1) // BLOCK_ROWS
        cuts = np.flatnonzero(np.diff(block, prepend=-1))
        found = [self._extended(low[a:b], mirror[a:b], size[a:b]) for a, b in zip(cuts, [*cuts[1:], len(size)], strict=True)]
        return tuple(np.concatenate(column) for column in zip(*found, strict=True))

    def _extended(self, low: np.ndarray, mirror: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        offset = np.cumsum(size) - size
        rows = np.arange(size.sum()) - np.repeat(offset - low, size)
        key = np.repeat(np.arange(len(size)) * (int(self.tokens.max()) + 1), size) + self.before[rows]
        by_word = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.diff(key[by_word], prepend=-1))
        count = np.diff(first, append=len(key))
        row = rows[by_word[first]]
        phrase = np.searchsorted(offset, first, side="right") - 1
        word = self.before[row] > 0
        return self.step_back[row][word], (mirror[phrase] + first - offset[phrase])[word].astype(np.int32), count[word].astype(np.int32)


def phrases(tokens: np.ndarray, shortest: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Count every phrase of ``shortest`` to ``longest`` words (two at least) that holds no 0.

    ``tokens`` ends with a 0.  Yields, for each length, blocks of phrases as rows of word numbers and
    their counts.
    """
    forward, backward = Rotations(tokens, longest), Rotations(tokens[::-1], longest)
    size = np.bincount(tokens)
    low = np.cumsum(size) - size
    low, size = low[1:][size[1:] > 0], size[1:][size[1:] > 0]
    mirror = low
    for length in range(2, longest + 1):
        if not len(size):
            return
        if length % 2:
            low, mirror, size = forward.extended(low, mirror, size)
        else:
            mirror, low, size = backward.extended(mirror, low, size)
        if length >= shortest:
            for start in range(0, len(size), BLOCK_ROWS):
                at = forward.order[low[start : start + BLOCK_ROWS]]
                yield tokens[at[:, None] + np.arange(length)], size[start : start + BLOCK_ROWS]
