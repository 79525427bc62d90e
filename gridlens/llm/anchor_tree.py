"""Per-task hard-negative search that prunes by propagating score bounds down a tree of anchors.

By Cauchy-Schwarz, a candidate's scores against two anchors differ by at most the distance between
the anchors times the candidate's norm. A parent's bounds therefore bound all of its child's scores,
and the child only computes scores that could fall in one of its score windows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridlens.llm import arrays

# Magnitude below which each dtype sums integers exactly, ordered from fastest to slowest dtype.
EXACT_INTEGER_LIMITS = {np.float32: 2.0**24, np.float64: 2.0**53, np.int64: 2.0**63}
# Relative margin added to distances and norms to absorb floating-point error in the bounds.
ROUNDING_TOLERANCE = 1e-9


def to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert integer lists to matrix rows, truncating or zero-padding each to ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    if (lengths == width).all():
        return vectors.flatten().to_numpy().reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_slice(
        vectors, 0, width
    ).flatten()
    return matrix


class AnchorTree:
    """Euclidean minimum spanning tree of anchor vectors, rooted at the first anchor."""

    def __init__(self, anchors: np.ndarray):
        self._anchors = anchors
        points = anchors.astype(float)
        self._norms = np.linalg.norm(points, axis=1)
        self._children = [[] for _ in anchors]
        parents = np.zeros(len(points), int)
        unvisited = np.ones(len(points), bool)
        min_sq_dists = np.full(len(points), np.inf)
        node = 0
        for _ in range(len(points) - 1):
            unvisited[node], min_sq_dists[node] = False, np.inf
            sq_dists = (
                self._norms**2 + self._norms[node] ** 2 - 2 * (points @ points[node])
            )
            is_closer = unvisited & (sq_dists < min_sq_dists)
            min_sq_dists[is_closer], parents[is_closer] = sq_dists[is_closer], node
            node = min_sq_dists.argmin()
            self._children[parents[node]].append(node)
        self._edges = np.linalg.norm(points - points[parents], axis=1)
        # Treat the zero vector, whose scores are all zero, as the root's parent.
        self._edges[0] = self._norms[0]
        self._edges += ROUNDING_TOLERANCE * self._norms.max()

    def scores(
        self,
        candidates: np.ndarray,
        wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each anchor's index with the indices and exact scores of its selected candidates.

        ``wanted`` selects candidates given an anchor and its lower and upper score bounds. Bounds
        of unscored candidates propagate to child anchors, widening with each edge.
        """
        norms = np.linalg.norm(candidates, axis=1)
        dtype = _select_exact_dtype(
            norms.max() * self._norms.max() * (1 + ROUNDING_TOLERANCE)
        )
        candidates = candidates.astype(dtype)
        anchors = self._anchors.astype(dtype)
        stack = [(0, 0.0, 0.0)]
        while stack:
            node, low, high = stack.pop()
            max_delta = self._edges[node] * norms
            low, high = low - max_delta, high + max_delta
            indices = np.flatnonzero(wanted(node, low, high))
            scores = candidates.take(indices, axis=0) @ anchors[node]
            low[indices] = high[indices] = scores
            stack += [(child, low, high) for child in self._children[node]]
            yield node, indices, scores.astype(np.int64)


class TopCandidates:
    """Running top-k candidates for each anchor's score windows.

    Once a window is full, its lower bound is raised to its k-th best score, which tightens pruning.
    """

    def __init__(self, windows: pa.Array, count: int):
        self._count = count
        self._windows = windows.flatten()
        self._bounds = arrays.sizes_to_offsets(windows.value_lengths().to_numpy())
        self._floors = self._windows.field("floor").to_numpy().copy()[:, None]
        self._ceilings = self._windows.field("ceiling").to_numpy()[:, None]
        self._best = [np.empty((2, 0), np.int64)] * len(self._windows)

    def overlap(self, anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return a mask of the score ranges that overlap any of the anchor's windows."""
        anchor_slice = slice(*self._bounds[anchor : anchor + 2])
        return (
            (high >= self._floors[anchor_slice]) & (low <= self._ceilings[anchor_slice])
        ).any(axis=0)

    def admit(self, anchor: int, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored candidates into the top k, ranked by descending score, then ascending id."""
        anchor_slice = slice(*self._bounds[anchor : anchor + 2])
        in_window = (scores >= self._floors[anchor_slice]) & (
            scores <= self._ceilings[anchor_slice]
        )
        for offset in np.flatnonzero(in_window.any(axis=1)):
            window = anchor_slice.start + offset
            matches = np.flatnonzero(in_window[offset])
            merged = np.hstack([self._best[window], [ids[matches], scores[matches]]])
            if merged.shape[1] >= self._count:
                self._floors[window] = np.partition(merged[1], -self._count)[
                    -self._count
                ]
                merged = merged[:, merged[1] >= self._floors[window]]
            self._best[window] = merged[
                :, np.lexsort([merged[0], -merged[1]])[: self._count]
            ]

    def table(self, anchor_ids: pa.Array) -> pa.Table:
        """Return an Arrow table with one row per top-k candidate in each window."""
        windows = np.repeat(
            np.arange(len(self._best)), [top_k.shape[1] for top_k in self._best]
        )
        anchors = np.searchsorted(self._bounds, windows, "right") - 1
        columns = [
            anchor_ids.take(anchors),
            self._windows.take(windows),
            *np.hstack(self._best),
        ]
        return pa.table(columns, ["anchor_id", "window", "vec_id", "score"])


def _select_exact_dtype(max_score: float) -> type:
    for dtype, limit in EXACT_INTEGER_LIMITS.items():
        if max_score < limit:
            return dtype
    raise OverflowError(
        "The scores of these vectors may not fit 64 bits; use a smaller scale."
    )
