"""Which of a block's coordinates lie closest to others, and how far off the (m+1)-th nearest point is.

The block is halved along its longer side until a few coordinates are left in each part.  Those
who search are halved as well, each time with the parts that can still hold a neighbour, so a
far reading meets only the near edge of a dense cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Coordinates that are compared together.
_TOGETHER = 48


def _halves(x: np.ndarray, y: np.ndarray, who: np.ndarray) -> list[np.ndarray]:
    at_x, at_y = x[who], y[who]
    at = at_x if np.ptp(at_x) >= np.ptp(at_y) else at_y
    return np.split(who[np.argpartition(at, len(who) // 2)], [len(who) // 2])


def min_sq(x: tuple, y: tuple, minx, maxx, miny, maxy) -> np.ndarray:
    """Lower bound of the squared distances from what spans ``x`` and ``y`` (least, most) to boxes, exact when rounded."""
    dx, dy = np.maximum(0, np.maximum(minx - x[1], x[0] - maxx)), np.maximum(0, np.maximum(miny - y[1], y[0] - maxy))
    return dx * dx + dy * dy


def _max_sq(x: tuple, y: tuple, minx, maxx, miny, maxy) -> np.ndarray:
    dx, dy = np.maximum(x[1] - minx, maxx - x[0]), np.maximum(y[1] - miny, maxy - y[0])
    return dx * dx + dy * dy


class Closest:
    """Coordinates ``x, y`` with weights ``w``, ready to tell the nearest ``m + 1`` points to others.

    A part of those who search is halved further while more than ``crowd`` coordinates are near it.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, w: np.ndarray, m: int, crowd: int):
        self.x, self.y, self.w, self.m, self.crowd = x, y, w, m, crowd
        self.parts, todo = [], [np.arange(len(x))]
        while todo:
            who = todo.pop()
            if len(who) > _TOGETHER:
                todo += _halves(x, y, who)
            else:
                self.parts.append(who)
        order, self.counts = np.concatenate(self.parts), np.array([len(part) for part in self.parts])
        starts = np.cumsum(self.counts) - self.counts
        self.sizes = np.add.reduceat(w[order], starts)
        self.boxes = np.array([end.reduceat(c[order], starts) for c in (x, y) for end in (np.minimum, np.maximum)])

    def _compared(self, x: np.ndarray, y: np.ndarray, limit: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(who, others, squares): some who search, all that can be nearest to them within ``limit``, and the squared distances."""
        todo = [(np.arange(len(x)), np.arange(len(self.parts)))]
        while todo:
            who, parts = todo.pop()
            box = (x[who].min(), x[who].max()), (y[who].min(), y[who].max())
            far, reach = _max_sq(*box, *self.boxes[:, parts]), limit[who].max()
            order = np.argsort(far)
            enough = np.searchsorted(np.cumsum(self.sizes[parts[order]]), self.m, "right")
            if enough < len(parts):
                reach = min(reach, far[order[enough]])
            parts = parts[min_sq(*box, *self.boxes[:, parts]) <= reach]
            if not len(parts):
                continue
            if len(who) > _TOGETHER or (len(who) > 1 and self.counts[parts].sum() > self.crowd):
                todo += [(half, parts) for half in _halves(x, y, who)]
                continue
            others = np.concatenate([self.parts[part] for part in parts])
            dx, dy = x[who, None] - self.x[others], y[who, None] - self.y[others]
            yield who, others, dx * dx + dy * dy

    def _reach(self, squares: np.ndarray, weights: np.ndarray) -> np.ndarray:
        if weights.sum() <= self.m:
            return np.full(len(squares), np.inf)
        # Each coordinate holds one point at least, so m + 1 of them suffice.
        most = min(self.m, len(weights) - 1)
        if weights.max() == 1:
            return np.partition(squares, most, axis=1)[:, most]
        near = np.argpartition(squares, most, axis=1)[:, :most + 1]
        near = np.take_along_axis(near, np.argsort(np.take_along_axis(squares, near, 1), axis=1), 1)
        last = np.argmax(np.cumsum(weights[near], axis=1) > self.m, axis=1)
        rows = np.arange(len(squares))
        return squares[rows, near[rows, last]]

    def reach(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """For each coordinate, the squared distance within which more than m points lie; infinite if there are none so many."""
        out = np.full(len(x), np.inf)
        for who, others, squares in self._compared(x, y, out):
            out[who] = self._reach(squares, self.w[others])
        return out

    def near(self, x: np.ndarray, y: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Places of all coordinates that are among the nearest to one of ``x, y``, at a squared distance up to its ``limit``."""
        found = np.zeros(len(self.x), bool)
        for who, others, squares in self._compared(x, y, limit):
            reach = np.minimum(self._reach(squares, self.w[others]), limit[who])
            found[others[(squares <= reach[:, None]).any(axis=0)]] = True
        return np.flatnonzero(found)
