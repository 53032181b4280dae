"""Vantage-point trees that partition 64-bit fingerprints without separating close pairs.

A split measures each fingerprint's Hamming distance to a vantage point. By the triangle
inequality, those distances differ by at most ``reach`` for two fingerprints within ``reach`` of
each other. Extending the inner partition by ``reach`` therefore keeps every close pair together
in at least one partition, so no cross-partition comparisons are needed.

Distances concentrate around the median, so a wide overlap would replicate many fingerprints at
every level. However, two fingerprints within ``d`` bits are within ``d // 2`` on at least one
half. One tree per half finds every pair with much less overlap: for ``d = 3`` and uniformly
distributed fingerprints, total leaf size grows as ``n**1.23`` instead of ``n**1.58``.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_HALF_MASKS = (0x00000000FFFFFFFF, 0xFFFFFFFF00000000)
_FULL_MASK = 0xFFFFFFFFFFFFFFFF
_VANTAGE_TRIALS = 3
_LEAF_SIZE = 256
_COMPARISONS_PER_BLOCK = 1 << 20
# Skip splits that leave more than this fraction of a node's pairwise comparisons.
_MAX_SPLIT_COST_RATIO = 0.95
_NODE = np.dtype(
    [
        ("vantage", "u8"),
        ("mask", "u8"),
        ("radius", "u1"),
        ("reach", "u1"),
        ("inner", "i4"),
    ]
)


class Metric(NamedTuple):
    """Hamming distance over the bits in ``mask``, with ``reach`` as the match threshold."""

    mask: int
    reach: int


class Split(NamedTuple):
    """A vantage-point split. Fields may be arrays to apply a separate split to each fingerprint."""

    vantage: np.uint64
    mask: np.uint64
    radius: int
    reach: int

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return masks for the inner and outer partitions. Points in the overlap are in both."""
        distances = np.bitwise_count((points ^ self.vantage) & self.mask)
        return distances <= self.radius + self.reach, distances > self.radius


def tree_metrics(max_distance: int) -> list[list[Metric]]:
    """Return each tree's split metrics: its own 32-bit half, then all 64 bits as a fallback."""
    return [
        [Metric(mask, max_distance // 2), Metric(_FULL_MASK, max_distance)]
        for mask in _HALF_MASKS
    ]


def fit_tree(
    sample: np.ndarray, metrics: Sequence[Metric], leaf_size: int
) -> np.ndarray:
    """Fit a tree to ``sample`` and return its nodes in breadth-first order.

    ``inner`` is the inner child's index, or 0 for a leaf. The outer child is at ``inner + 1``.
    """
    nodes, level = [], [sample]
    while level:
        first_child = len(nodes) + len(level)
        children = []
        for points in level:
            split = (
                _find_best_split(points, metrics) if len(points) > leaf_size else None
            )
            nodes.append(
                (*split, first_child + len(children)) if split else (0, 0, 0, 0, 0)
            )
            if split:
                children += [points[side] for side in split.sides(points)]
        level = children
    return np.array(nodes, _NODE)


def route_to_leaves(
    tree: np.ndarray, points: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield leaf IDs and their points, level by level. A point may reach multiple leaves."""
    node_ids = np.zeros(len(points), np.int32)
    while len(points):
        is_leaf = tree["inner"][node_ids] == 0
        yield node_ids[is_leaf], points[is_leaf]
        nodes, points = tree[node_ids[~is_leaf]], points[~is_leaf]
        inside, outside = Split(*(nodes[field] for field in Split._fields)).sides(
            points
        )
        node_ids = np.concatenate([nodes["inner"][inside], nodes["inner"][outside] + 1])
        points = np.concatenate([points[inside], points[outside]])


def find_close_pairs(
    points: np.ndarray, metrics: Sequence[Metric], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of index pairs for points within ``max_distance`` of each other.

    A pair is guaranteed to be found only if it is also within every metric's ``reach``.
    """
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        values = points[indices]
        if len(indices) > _LEAF_SIZE and (split := _find_best_split(values, metrics)):
            stack += [indices[side] for side in split.sides(values)]
            continue
        step = max(1, _COMPARISONS_PER_BLOCK // max(1, len(indices)))
        for start in range(0, len(indices), step):
            distances = np.bitwise_count(
                values[start : start + step, None] ^ values[start:]
            )
            left, right = np.divmod(
                np.flatnonzero(distances <= max_distance), distances.shape[1]
            )
            if (is_ordered := left < right).any():
                yield indices[start + left[is_ordered]], indices[
                    start + right[is_ordered]
                ]


def _find_best_split(points: np.ndarray, metrics: Sequence[Metric]) -> Split | None:
    """Search sampled vantage points and all radii for the split that minimizes comparisons."""
    for mask, reach in metrics:
        best_split = None
        best_cost = _MAX_SPLIT_COST_RATIO
        for vantage in points[:: -(-len(points) // _VANTAGE_TRIALS)]:
            distances = np.bitwise_count((points ^ vantage) & np.uint64(mask))
            cdf = np.bincount(distances, minlength=65 + reach).cumsum() / len(points)
            costs = cdf[reach:] ** 2 + (1 - cdf[:65]) ** 2
            radius = int(costs.argmin())
            if costs[radius] < best_cost:
                best_split = Split(vantage, np.uint64(mask), radius, reach)
                best_cost = costs[radius]
        if best_split:
            return best_split
    return None
