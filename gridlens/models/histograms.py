"""NumPy kernels that gradient boosting tasks run on blocks of binned rows.

A block is an immutable tuple of bin indices (by feature and row), labels (-1 or 1) and its origin
(source partition ID and starting row offset). Its state changes during training and holds the
margins (summed tree predictions, None before the first tree) and the subsample bitmaps for the next
few trees. A split is a tuple of node ID, feature index, the highest bin that goes left, and the
left child's ID. The right child has the next ID.
"""

import math
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import product

import numpy as np
from pyspark import Broadcast

from gridlens.functions.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

Block = tuple[np.ndarray, np.ndarray, tuple[int, int]]
State = tuple[np.ndarray | None, np.ndarray | None]
Split = tuple[int, int, int, int]

# Histogram statistics. Squared residuals are only needed per node and are stored in its first cell.
FIGURES = ROWS, EXTRA_WEIGHT, RESIDUALS, SQUARES = range(4)
# A joint histogram should fit in the CPU cache.
CELLS_PER_NODE = 2_048
CELLS_PER_TABLE = 32_768
# Scaled residuals sum to at most 60 bits. Rounding to multiples of this keeps float sums exact.
GRAIN = 2.0**7


def tally(
    blocks: Iterable[tuple[Block, State]],
    splits: Sequence[Split],
    nodes: Sequence[int],
    widths: Sequence[int],
    positive_weight: int,
    scale: float,
) -> Iterator[bytes]:
    """Yield one task's histograms of the sampled rows in ``nodes``, compressed for ``add_up``.

    ``widths`` holds the number of bins per feature. A single pass over the rows builds a joint
    histogram for a group of features, which is then marginalised into one histogram per feature.
    All sums are integer multiples of ``1 / scale``. Integer addition is order-independent, so the
    total does not depend on how blocks are assigned to tasks.
    """
    keep_freed_memory()
    groups = group_features(widths, min(CELLS_PER_NODE, CELLS_PER_TABLE // len(nodes)))
    shapes = [(len(nodes), *(widths[feature] for feature in group)) for group in groups]
    index_dtype = np.min_scalar_type(max(map(math.prod, shapes)))
    # Pack the residual and count into one complex number to accumulate both in a single pass.
    joint_hists = [np.zeros(math.prod(shape), complex) for shape in shapes]
    extra_weight_hists = [np.zeros(len(joint_hist)) for joint_hist in joint_hists]
    histograms = np.zeros(
        (len(nodes), len(FIGURES), len(widths), max(widths)), np.int64
    )
    for entry in blocks:
        bins, labels, margins, node_indices = _select_node_rows(entry, splits, nodes)
        residuals = weighted_residuals = _compute_residuals(labels, margins, scale)
        if positive_weight != 1:
            extra_weights = (labels > 0) * (positive_weight - 1.0)
            weighted_residuals = residuals + residuals * extra_weights
            scaled_extra_weights = extra_weights * scale
        increments = np.empty(len(labels), complex)
        increments.real, increments.imag = weighted_residuals, abs(labels)
        squares = weighted_residuals * residuals
        squares = (
            np.bincount(node_indices, squares, len(nodes))
            if len(nodes) > 1
            else squares.sum()
        )
        histograms[:, SQUARES, 0, 0] += np.rint(squares / scale).astype(np.int64)
        for group, joint_hist, extra_weight_hist in zip(
            groups, joint_hists, extra_weight_hists
        ):
            flat_indices = node_indices.astype(index_dtype)
            for feature in group:
                flat_indices *= widths[feature]
                flat_indices += bins[feature]
            np.add.at(
                joint_hist, flat_indices := flat_indices.astype(np.intp), increments
            )
            if positive_weight != 1:
                np.add.at(extra_weight_hist, flat_indices, scaled_extra_weights)
    for group, shape, joint_hist, extra_weight_hist in zip(
        groups, shapes, joint_hists, extra_weight_hists
    ):
        stats = {ROWS: joint_hist.imag, RESIDUALS: joint_hist.real}
        if positive_weight != 1:
            stats[EXTRA_WEIGHT] = extra_weight_hist
        for (stat, joint), (axis, feature) in product(
            stats.items(), enumerate(group, 1)
        ):
            marginal = np.einsum(joint.reshape(shape), range(len(shape)), [0, axis])
            histograms[:, stat, feature, : widths[feature]] = marginal
    # Group bytes by significance for better compression, since the high bytes are mostly zero.
    yield zlib.compress(histograms.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def group_features(widths: Sequence[int], n_cells: int) -> list[list[int]]:
    """Greedily pack features into groups of at most ``n_cells`` bin combinations.

    A feature that exceeds the limit by itself gets its own group.
    """
    groups: list[list[int]] = []
    for feature in sorted(range(len(widths)), key=lambda feature: -widths[feature]):
        for group in groups:
            if math.prod(widths[member] for member in (*group, feature)) <= n_cells:
                group.append(feature)
                break
        else:
            groups.append([feature])
    return groups


def add_up(tallies: Iterable[bytes], shape: tuple[int, int]) -> np.ndarray:
    """Merge the per-task histograms into an array indexed by node, statistic, feature and bin."""
    byte_planes = (
        np.frombuffer(zlib.decompress(payload), np.uint8).reshape(8, -1)
        for payload in tallies
    )
    return sum(planes.T.copy().view(np.int64) for planes in byte_planes).reshape(
        -1, len(FIGURES), *shape
    )


def with_tree(
    entry: tuple[Block, State], splits: Sequence[Split], steps: Sequence[float]
) -> tuple[Block, State]:
    """Return the block and state with each row's leaf value added to its margin, sampled or not."""
    block, (margins, sample_masks) = entry
    bins, _, _ = block
    leaf_ids = _route_rows(bins, splits, {node: node for node in range(len(steps))})
    new_margins = np.take(steps, leaf_ids.astype(np.intp))
    if margins is not None:
        new_margins += margins
    return block, (new_margins, sample_masks[1:])


def with_draw(
    entry: tuple[Block, State], draws: Broadcast, numbers: range
) -> tuple[Block, State]:
    """Attach the block's masks from ``binning.build_subsample_masks`` for the given trees."""
    block, (margins, _) = entry
    _, labels, (partition, start) = block
    row_mask = _all_rows_bitmap(labels)
    return block, (
        margins,
        row_mask & draws.value[partition:, start // 8 :][numbers, : len(row_mask)],
    )


def decode_node_ids(nodes: np.ndarray, bitmaps: np.ndarray, n_rows: int) -> np.ndarray:
    """Decode each row's node ID from per-node membership bitmaps.

    IDs are reconstructed bit by bit in the smallest dtype that fits them.
    """
    node_ids = np.zeros(n_rows, np.min_scalar_type(nodes.max()))
    for bit in reversed(range(int(nodes.max()).bit_length())):
        has_bit = np.bitwise_or.reduce(bitmaps[nodes >> bit & 1 > 0])
        node_ids += node_ids + np.unpackbits(has_bit, count=n_rows)
    return node_ids.astype(np.intp)


def keep_freed_memory() -> None:
    """Make the worker reuse freed array memory to avoid page faults on every block.

    The glibc allocator retains free memory up to twice the size of the largest chunk it has freed.
    """
    np.empty(16 << 20, np.uint8)


def end(block: Block) -> int:
    """Return the block's exclusive end offset within its partition."""
    _, labels, (_, start) = block
    return start + len(labels)


def _select_node_rows(
    entry: tuple[Block, State], splits: Sequence[Split], nodes: Sequence[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray | None, np.ndarray]:
    """Return bins, labels, margins and indices into ``nodes`` for those nodes' sampled rows."""
    (bins, labels, _), (margins, sample_masks) = entry
    is_sampled = np.unpackbits(sample_masks[0], count=len(labels)).view(bool)
    if not splits:
        # The root holds most rows, so zeroing the unsampled labels is cheaper than filtering.
        return (
            bins,
            labels * is_sampled.view(np.int8),
            margins,
            np.zeros(len(labels), np.uint8),
        )
    node_tags = _route_rows(
        bins, splits, {node: tag for tag, node in enumerate(nodes, 1)}
    )
    row_indices = np.flatnonzero(is_sampled & (node_tags > 0))
    node_indices = node_tags.take(row_indices) - 1
    margins = None if margins is None else margins.take(row_indices)
    # All indices are in range, and "wrap" has the cheapest bounds check.
    return (
        bins.take(row_indices, axis=1, mode="wrap"),
        labels.take(row_indices),
        margins,
        node_indices,
    )


def _compute_residuals(
    labels: np.ndarray, margins: np.ndarray | None, scale: float
) -> np.ndarray:
    """Return pseudo-residuals multiplied by ``scale`` and rounded to multiples of ``GRAIN``."""
    signs = labels.astype(float)
    if margins is None:
        return signs * scale
    odds = signs * margins
    odds *= 2
    np.exp(odds, out=odds)
    odds += 1
    signs *= 4 * scale / GRAIN
    residuals = np.rint(np.divide(signs, odds, out=odds), out=odds)
    residuals *= GRAIN
    return residuals


def _all_rows_bitmap(labels: np.ndarray) -> np.ndarray:
    return np.packbits(np.ones(len(labels), bool))


def _route_rows(
    bins: np.ndarray, splits: Sequence[Split], marks: Mapping[int, int]
) -> np.ndarray:
    """Route each row to a leaf and return that leaf's value in ``marks``, or 0 if it has none.

    Each split selects between its children's values with branchless byte arithmetic, which the CPU
    can vectorise. Depth-first traversal keeps the few live arrays in the CPU cache.
    """
    scalar_type = np.min_scalar_type(max(marks.values())).type
    splits_by_node = {node: split for node, *split in splits}
    leaf_values = _route_subtree(0, bins, splits_by_node, marks, scalar_type)
    return leaf_values if splits else np.full(bins.shape[1], leaf_values)


def _route_subtree(
    node: int,
    bins: np.ndarray,
    splits_by_node: Mapping[int, list],
    marks: Mapping[int, int],
    kind: type,
) -> np.ndarray | np.integer:
    if node not in splits_by_node:
        return kind(marks.get(node, 0))
    feature, threshold_bin, left_child = splits_by_node[node]
    left_values = _route_subtree(left_child, bins, splits_by_node, marks, kind)
    values = _route_subtree(left_child + 1, bins, splits_by_node, marks, kind)
    values ^= left_values
    values *= (bins[feature] > threshold_bin).view(np.uint8)
    values ^= left_values
    return values
