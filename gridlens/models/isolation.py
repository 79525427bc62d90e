"""Executor-side isolation tree (Liu, Ting and Zhou, "Isolation Forest", ICDM 2008).

A tree is stored in complete binary heap layout with the root at index 1. A leaf above the bottom
level has an infinite threshold that routes its rows left down to that level, so scoring takes the
same steps for every row.
"""

import math

import numpy as np

from gridlens.functions.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


def expected_path_length(n_rows: int) -> float:
    """Return the mean number of random splits needed to isolate one of ``n_rows`` rows."""
    if n_rows <= 2:
        return float(n_rows == 2)
    return 2 * (math.log(n_rows - 1) + np.euler_gamma) - 2 * (n_rows - 1) / n_rows


def grow_tree(sample: np.ndarray, rng: np.random.Generator) -> dict:
    """Split a sample at random until every row is isolated or the depth limit is reached."""
    max_depth = (len(sample) - 1).bit_length()
    max_leaves = 1 << max_depth
    features = np.zeros(max_leaves, np.int64)
    thresholds = np.full(max_leaves, np.inf)
    lengths = np.zeros(max_leaves)
    leaf_depths = []
    stack = [(1, sample)]
    while stack:
        node, rows = stack.pop()
        depth = node.bit_length() - 1
        low, high = rows.min(axis=0), rows.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if depth == max_depth or len(splittable_features) == 0:
            lengths[(node << (max_depth - depth)) - max_leaves] = (
                depth + expected_path_length(len(rows))
            )
            leaf_depths.append(depth)
            continue
        feature = splittable_features[rng.integers(len(splittable_features))]
        fraction = rng.random()
        threshold = (1 - fraction) * low[feature] + fraction * high[feature]
        features[node] = feature
        thresholds[node] = (
            threshold if low[feature] <= threshold < high[feature] else low[feature]
        )
        goes_right = rows[:, feature] > thresholds[node]
        stack += [(2 * node, rows[~goes_right]), (2 * node + 1, rows[goes_right])]
    return {
        "n_samples": len(sample),
        "depth": max(leaf_depths),
        "n_leaves": len(leaf_depths),
        "features": features,
        "cuts": thresholds,
        "lengths": lengths,
    }


def path_lengths(
    points: np.ndarray,
    features: np.ndarray,
    thresholds: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return the number of splits one tree needs to isolate each point."""
    flat_values = points.ravel()
    row_offsets = np.arange(len(points)) * points.shape[1]
    nodes = np.ones(len(points), np.int64)
    for _ in range(len(lengths).bit_length() - 1):
        # All indices are in range; "wrap" only avoids NumPy's slower bounds check.
        flat_indices = features.take(nodes, mode="wrap") + row_offsets
        goes_right = flat_values.take(flat_indices, mode="wrap") > thresholds.take(
            nodes, mode="wrap"
        )
        nodes *= 2
        nodes += goes_right
    return lengths.take(nodes - len(lengths))
