"""An FM-index over word numbers that extends phrases to either side.

All phrases of a length stand for intervals of rows: in one direction rows are sorted by the
words from each place on, in the other by the words up to it. Extending every interval of one
direction by the words next to it gives the intervals of all phrases one word longer, and
where they lie in the other direction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def _ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Rank of each pair among the different pairs."""
    key = first.astype(np.int64) << 32 | second
    order = np.argsort(key, kind="stable")
    ranked = key[order]
    rank = np.empty(len(key), np.int64)
    rank[order] = np.cumsum(np.append(False, ranked[1:] != ranked[:-1]))
    return rank


class Direction:
    """Burrows-Wheeler transform of ``words`` with rows sorted by their first ``depth`` words."""

    def __init__(self, words: np.ndarray, depth: int):
        rank, reach = words, 1
        while reach < depth:  # each turn doubles the words that the order depends on
            rank = _ranks(rank, np.roll(rank, -reach))
            reach *= 2
        #: the word before each row
        self.before = words[np.argsort(rank, kind="stable") - 1]
        #: the row that starts one word earlier
        self.step = np.empty(len(words), np.int64)
        self.step[np.argsort(self.before, kind="stable")] = np.arange(len(words))


class WordIndex:
    """Index of ``words``, numbers from 1; 0 ends a piece, and the last one must be 0."""

    def __init__(self, words: np.ndarray, depth: int):
        self.depth = depth
        self.count = np.bincount(words)
        self.sides = (Direction(words, depth), Direction(words[::-1], depth))

    def _extended(self, side: int, at: list[np.ndarray], size: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
        """Extend all intervals by the word before them in one direction.

        ``at`` has the first row of each interval in both directions. Returns which interval each new one
        extends, by which word, its first rows and its size.
        """
        here = self.sides[side]
        owner = np.repeat(np.arange(len(size)), size)
        start = np.cumsum(size) - size
        rows = np.arange(len(owner)) - start[owner] + at[side][owner]
        word = here.before[rows]
        order = np.argsort(owner << 32 | word, kind="stable")
        owner, word, rows = owner[order], word[order], rows[order]
        new = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (word[1:] != word[:-1]))[:len(owner)])
        count = np.diff(np.append(new, len(owner)))
        from_, word, places = owner[new], word[new], [np.zeros(0)] * 2
        places[side] = here.step[rows[new]]
        places[1 - side] = at[1 - side][from_] + new - start[from_]  # after those with a smaller word
        inside = word > 0
        return from_[inside], word[inside], [p[inside] for p in places], count[inside]

    def phrases(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length from 1 to the depth, the different phrases (a row of words each) and their counts."""
        words = np.flatnonzero(self.count)
        words = words[words > 0]
        size, first = self.count[words], (np.cumsum(self.count) - self.count)[words]
        found, at = words[:, None], [first, first]
        yield found, size
        for length in range(2, self.depth + 1):
            side = length % 2  # to the left and to the right by turns
            owner, word, at, size = self._extended(side, at, size)
            parts = [word[:, None], found[owner]]
            found = np.concatenate(parts[::-1] if side else parts, axis=1)
            yield found, size
