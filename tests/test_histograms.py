"""Tests comparing histograms of binned rows with direct sums. All rows are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from gridlens.models import binning, boosting, histograms

WIDTHS = [32, 32, 32, 12, 7, 2, 32, 32, 32, 32, 8]
SHAPE, SCALE = (len(WIDTHS), max(WIDTHS)), 2.0**44
SPLITS = [(0, 0, 15, 1), (1, 3, 4, 3), (2, 3, 4, 5)]


def block(seed: int, n_rows: int = 501):
    rng = np.random.default_rng(seed)
    bins = np.array([rng.integers(0, width, n_rows) for width in WIDTHS], np.uint8)
    labels = rng.choice([-1, 1], n_rows).astype(np.int8)
    sample_masks = np.packbits(rng.random((1, n_rows)) < 0.8, axis=1)
    return (bins, labels, (0, 0)), (rng.normal(size=n_rows), sample_masks)


def sum_histograms(partitions, weight: int) -> np.ndarray:
    partials = (
        next(histograms.tally(blocks, SPLITS, [6, 3], WIDTHS, weight, SCALE))
        for blocks in partitions
    )
    return histograms.add_up(partials, SHAPE)


def test_eleven_features_are_packed_into_five_groups():
    groups = histograms.group_features(WIDTHS, histograms.CELLS_PER_NODE)
    assert len(groups) == 5 and sorted(sum(groups, [])) == list(range(len(WIDTHS)))


@pytest.mark.parametrize("weight", [0, 1, 3])
def test_joint_histograms_marginalize_to_per_feature_histograms(weight):
    (bins, labels, _), (margins, sample_masks) = input_block = block(0)
    is_sampled = np.unpackbits(sample_masks[0], count=len(labels)) > 0
    weights = np.where(labels > 0, weight, 1)
    stats = {
        histograms.ROWS: (np.ones(len(labels)), 1),
        histograms.EXTRA_WEIGHT: (weights - 1, SCALE),
        histograms.RESIDUALS: (
            weights * 4 * labels / (1 + np.exp(2 * labels * margins)),
            SCALE,
        ),
    }
    node_masks = [(bins[0] > 15) & (bins[3] > 4), (bins[0] <= 15) & (bins[3] <= 4)]
    for actual, node_mask in zip(sum_histograms([[input_block]], weight), node_masks):
        for stat, (row_values, scale) in stats.items():
            expected = [
                np.bincount(bin_ids, row_values * (node_mask & is_sampled), SHAPE[1])
                for bin_ids in bins
            ]
            assert np.allclose(actual[stat] / scale, expected, rtol=0, atol=1e-9)


def test_histogram_totals_are_independent_of_partitioning():
    a, b, c = map(block, range(3))
    assert (
        sum_histograms([[a, b, c]], 3) == sum_histograms([[c, a], [], [b]], 3)
    ).all()


def test_blocks_are_cached_deserialized_with_disk_fallback(spark):
    cached_rdd = boosting._cache_unbatched(spark.sparkContext.parallelize([block(0)]))
    storage_level = cached_rdd.getStorageLevel()
    cached_rdd.unpersist()
    assert storage_level.deserialized and storage_level.useDisk


def test_small_batches_are_rebatched_to_block_size():
    batches = (pa.record_batch({"n": range(start, start + 3)}) for start in (0, 3, 6))
    actual = [column.tolist() for (column,) in binning.rebatch_as_arrays(7, batches)]
    assert actual == [list(range(7)), [7, 8]]
