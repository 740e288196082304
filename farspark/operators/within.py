"""How many points lie within a distance of each coordinate of a block.

The others are sorted into narrow strips along x, and by y within a strip.  In each strip, the
points within the distance fill one run of y: its middle is counted by its two ends alone, and
only coordinates near the ends are compared.  Work therefore grows with the root of the number
of neighbours, not with the number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Coordinates that search together, and comparisons at a time.
_TOGETHER, _COMPARED = 4096, 1 << 21
#: Room for rounding in the ends of a run; what lies in it is compared.
_ROUNDING, _TINY = 1e-14, 1e-150


class Strips:
    """Coordinates ``x, y`` with weights ``w``, ready to count those within ``d`` of others."""

    def __init__(self, x: np.ndarray, y: np.ndarray, w: np.ndarray, d: float, per_distance: int):
        strip = np.floor(x / (d / per_distance))
        order = np.lexsort((y, strip))
        self.x, self.y, self.w, self.d = x[order], y[order], w[order], d
        strip = strip[order]
        new = np.append(True, strip[1:] != strip[:-1])
        starts = np.flatnonzero(new)
        self.left, self.right = np.minimum.reduceat(self.x, starts), np.maximum.reduceat(self.x, starts)
        # Where each strip begins, where it passes some heights, and where it ends.
        heights = np.sort(y)
        self.heights = heights[::1 + len(x) // min(4096, 16 + 8 * len(x) // len(starts))]
        places = (np.cumsum(new) - 1) * (len(x) + 1) + np.searchsorted(heights, self.y)
        passed = np.concatenate([[0], np.searchsorted(heights, self.heights), [len(x) + 1]])
        self.places = np.searchsorted(places, np.arange(len(starts))[:, None] * (len(x) + 1) + passed)
        self.total = np.append(0, np.cumsum(self.w))

    def count(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """The weight within the distance of each coordinate."""
        out, by_x = np.zeros(len(x), np.int64), np.argsort(x)
        for first in range(0, len(x), _TOGETHER):
            some = by_x[first:first + _TOGETHER]
            some = some[np.argsort(y[some])]
            out[some] = self._count(x[some], y[some])
        return out

    def _count(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        square, found = self.d * self.d, np.zeros(len(x), np.int64)
        reach = self.d + _ROUNDING * (np.abs(x) + self.d) + _TINY
        first, last = np.searchsorted(self.right, x - reach), np.searchsorted(self.left, x + reach, "right")
        for step in range(int((last - first).max(initial=0))):
            who = np.flatnonzero(first + step < last)
            strip, px, py = first[who] + step, x[who], y[who]
            left, right = self.left[strip], self.right[strip]
            far, near = np.maximum(np.abs(px - left), np.abs(px - right)), np.maximum(0, np.maximum(left - px, px - right))
            room = _ROUNDING * (np.abs(py) + self.d) + _TINY
            inner = square * (1 - _ROUNDING) - far * far - _TINY * _TINY
            outer = square * (1 + _ROUNDING) - near * near
            # Squares beyond all numbers leave no certain middle and no end.
            inner = np.sqrt(np.maximum(inner, 0)) - room
            outer = np.where(np.isnan(outer), np.inf, np.sqrt(np.maximum(outer, 0))) + room
            begin = self.places[strip, np.searchsorted(self.heights, py - outer)]
            end = self.places[strip, np.searchsorted(self.heights, py + outer, "right") + 1]
            middle = self.places[strip, np.searchsorted(self.heights, py - inner) + 1]
            close = self.places[strip, np.searchsorted(self.heights, py + inner, "right")]
            middle, close = np.where((inner > 0) & (middle < close), [middle, close], end)
            found[who] += self.total[close] - self.total[middle]
            ends_x, ends_y = np.tile(px, 2), np.tile(py, 2)
            for own, other in _pairs(np.concatenate([begin, close]), np.concatenate([middle, end])):
                dx, dy = ends_x[own] - self.x[other], ends_y[own] - self.y[other]
                weights = self.w[other] * (dx * dx + dy * dy <= square)
                found[who] += np.bincount(own, weights, 2 * len(who)).reshape(2, -1).sum(axis=0).astype(np.int64)
        return found


def _pairs(begin: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(i, j) for every j from begin[i] to end[i], some millions at a time."""
    sizes = end - begin
    ends = np.cumsum(sizes)
    first = 0
    while first < len(sizes):
        done = ends[first] - sizes[first]
        last = max(first + 1, int(np.searchsorted(ends, done + _COMPARED, "right")))
        own = np.repeat(np.arange(first, last), sizes[first:last])
        yield own, np.arange(len(own)) + (begin - ends + sizes + done)[own]
        first = last


def count_within(x: np.ndarray, y: np.ndarray, others_x: np.ndarray, others_y: np.ndarray, weights: np.ndarray, d: float) -> np.ndarray:
    """For each coordinate, the weight of the others within ``d``, whose square is finite, in double arithmetic."""
    if not len(others_x):
        return np.zeros(len(x), np.int64)
    with np.errstate(over="ignore", invalid="ignore"):
        # Narrow strips cost searches, wide ones comparisons; some coordinates tell how crowded it is.
        some = slice(None, None, len(x) // 16 + 1)
        crowd = max(np.count_nonzero((px - others_x) ** 2 + (py - others_y) ** 2 <= d * d) for px, py in zip(x[some], y[some]))
        return Strips(others_x, others_y, weights, d, 1 + int(crowd ** 0.5 / 6)).count(x, y)
