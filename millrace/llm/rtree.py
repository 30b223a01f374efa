"""Spatial self-join on a packed R-tree, vectorized over batches of node pairs."""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np

FANOUT = 4
PAIRS_PER_STEP = 8192


class Boxes(NamedTuple):
    """Bounding box corners for one tree level, keyed by coordinate name. A coordinate may itself be a vector."""

    low: Mapping[str, np.ndarray]
    high: Mapping[str, np.ndarray]
    size: int

    def parents(self) -> "Boxes":
        group_starts = np.arange(0, self.size, FANOUT)
        return Boxes(
            {
                name: np.minimum.reduceat(values, group_starts)
                for name, values in self.low.items()
            },
            {
                name: np.maximum.reduceat(values, group_starts)
                for name, values in self.high.items()
            },
            len(group_starts),
        )


def self_join(
    points: Mapping[str, np.ndarray],
    may_match: Callable[[Boxes, np.ndarray, np.ndarray], np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``a < b`` for all pairs of points that satisfy ``may_match``.

    Leaves are packed in input order, so nearby points should be adjacent in ``points``. ``may_match(boxes, a, b)`` must
    be true for two boxes whenever it is true for any two points in them; if it is false, that subtree pair is pruned.
    """
    levels = [Boxes(points, points, len(next(iter(points.values()))))]
    while levels[-1].size > 1:
        levels.append(levels[-1].parents())
    left_child, right_child = np.divmod(np.arange(FANOUT * FANOUT), FANOUT)

    root = np.zeros(levels[-1].size, np.int64)
    stack = [(len(levels) - 1, root, root)]
    while stack:
        height, a, b = stack.pop()
        is_candidate = may_match(levels[height], a, b)
        a, b = a[is_candidate], b[is_candidate]
        if height == 0:
            yield a[a < b], b[a < b]
            continue
        a = (a[:, None] * FANOUT + left_child).ravel()
        b = (b[:, None] * FANOUT + right_child).ravel()
        valid_idx = np.flatnonzero((a <= b) & (b < levels[height - 1].size))
        for chunk in np.array_split(valid_idx, len(valid_idx) // PAIRS_PER_STEP + 1):
            stack.append((height - 1, a[chunk], b[chunk]))
