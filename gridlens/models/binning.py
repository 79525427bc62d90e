"""Bin training rows into compact blocks, with one byte per feature value.

Sampling for bin edges and per-round subsampling follow MLlib, so a seed selects the same rows.
"""

import math
import pickle
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

N_BINS = 32
ROWS_FOR_EDGES = 10_000
# Small enough for a block's arrays to fit in a CPU core's cache.
ROWS_PER_BLOCK = 50_000
MAX_BLOCKS_PER_TASK = 128


def get_jvm_rng_class(spark: SparkSession):
    """Return the JVM class of the seeded random number generator that Spark uses internally."""
    return getattr(spark._jvm, "org.apache.spark.util.random.XORShiftRandom")


def with_sample(
    examples: DataFrame, n_rows: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the examples and a sample of them for ``compute_bin_edges``.

    Both derive from one RDD and reuse its shuffle output. Separate queries would shuffle twice.
    """
    spark = examples.sparkSession
    schema = examples._jdf.schema()
    sampled = jrdd = examples._jdf.javaRDD()
    if (fraction := _sample_fraction(n_rows)) < 1:
        sampled = jrdd.sample(False, fraction, get_jvm_rng_class(spark)(seed).nextInt())
    jdf, sample_jdf = (
        spark._jsparkSession.createDataFrame(rdd, schema) for rdd in (jrdd, sampled)
    )
    return DataFrame(jdf, spark), DataFrame(sample_jdf, spark)


def compute_bin_edges(
    sample: DataFrame, n_rows: int, n_positive: int, positive_weight: int
) -> list[np.ndarray]:
    """Compute upper edges of weighted quantile bins per feature. The label is the last column."""
    *features, labels = (column.to_numpy() for column in sample.toArrow().columns)
    weights = np.where(labels > 0, float(positive_weight), 1.0)
    expected_weight = _sample_fraction(n_rows) * (
        n_rows + (positive_weight - 1) * n_positive
    )
    return [_edges(values, weights, expected_weight) for values in features]


def build_binned_blocks(
    examples: DataFrame, edges: Sequence[np.ndarray], n_rows: int, n_partitions: int
) -> RDD:
    """Bin the examples and pack them into an RDD of blocks; see ``histograms``.

    Block contents depend only on the input partitioning. The blocks are then repartitioned evenly
    across one wave of tasks, or several waves if a task would exceed ``MAX_BLOCKS_PER_TASK``.
    """
    n_cores = examples.sparkSession.sparkContext.defaultParallelism
    blocks_per_partition = math.ceil(n_rows / n_partitions / ROWS_PER_BLOCK)
    # Add 3% headroom so a slightly larger than average partition does not end with a tiny block.
    block_size = 8 * math.ceil(1.03 * n_rows / n_partitions / blocks_per_partition / 8)
    n_blocks = n_partitions * blocks_per_partition
    n_tasks = min(
        n_blocks, n_cores * math.ceil(n_blocks / n_cores / MAX_BLOCKS_PER_TASK)
    )

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *features, labels in rebatch_as_arrays(block_size, batches):
            bins = np.array([*map(_assign_bins, edges, features)])
            block = (bins, np.where(labels > 0, 1, -1).astype(np.int8))
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    def assign_block_keys(partition_id: int, rows: Iterator) -> Iterator:
        for block_index, row in enumerate(rows):
            block = (*pickle.loads(row.block), (partition_id, block_index * block_size))
            yield (
                partition_id * blocks_per_partition + block_index,
                partition_id,
            ), block

    return (
        examples.mapInArrow(encode_blocks, "block binary")
        .rdd.mapPartitionsWithIndex(assign_block_keys)
        .repartitionAndSortWithinPartitions(n_tasks, lambda key: key[0])
        .values()
    )


def rebatch_as_arrays(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[np.ndarray]]:
    """Yield NumPy column arrays in chunks of up to ``size`` rows, regardless of input batching."""
    for table in _rebatch_as_tables(size, batches):
        yield [column.to_numpy() for column in table.columns]


def build_subsample_masks(
    spark: SparkSession, n_draws: int, n_places: int, share: float, seed: int
) -> np.ndarray:
    """Build bitmasks that each sample a fraction of a partition's rows, using consecutive seeds.

    The mask for a given partition and tree is at the sum of their indices. A few masks therefore
    cover every (partition, tree) pair, and each only needs to span one partition.
    """
    n_words = math.ceil(n_places / 64)
    # Match NumPy's bit order, which puts the most significant bit of each byte first.
    bit = F.expr("shiftleft(1L, int(id % 64) ^ 7)")
    words = (
        spark.range(0, n_draws * n_words * 64, numPartitions=n_draws)
        .filter(F.rand(seed + 1) < share)
        .groupBy(F.shiftright("id", 6).cast("int").alias("place"))
        .agg(F.bit_or(bit).alias("bits"))
        .toArrow()
    )
    masks = np.zeros(n_draws * n_words, "<i8")
    masks[words["place"].to_numpy()] = words["bits"].to_numpy()
    return masks.view(np.uint8).reshape(n_draws, -1)


def _sample_fraction(n_rows: int) -> float:
    return min(ROWS_FOR_EDGES / n_rows, 1.0)


def _edges(
    values: np.ndarray, weights: np.ndarray, expected_weight: float
) -> np.ndarray:
    """Compute one feature's bin edges. Zero gets ``expected_weight`` minus the nonzero weights."""
    values, weights = values[values != 0], weights[values != 0]
    if (zero_weight := expected_weight - weights.sum()) > 100 * len(values) * np.finfo(
        float
    ).eps:
        values = np.append(values, 0.0)
        weights = np.append(weights, zero_weight)
    unique_values, inverse_indices = np.unique(values, return_inverse=True)
    midpoints = unique_values[:-1] / 2 + unique_values[1:] / 2
    if len(unique_values) <= N_BINS:
        return midpoints
    cum_weights = np.bincount(inverse_indices, weights).cumsum()
    edges = []
    target_weight = stride = expected_weight / N_BINS
    for edge, current_weight, next_weight in zip(
        midpoints, cum_weights, cum_weights[1:]
    ):
        if abs(current_weight - target_weight) < abs(next_weight - target_weight):
            edges.append(edge)
            target_weight += stride
    return np.array(edges)


def _assign_bins(edges: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's bin index. With few edges, a linear scan is faster than binary search."""
    return (values > edges[:, None]).view(np.uint8).sum(axis=0, dtype=np.uint8)


def _rebatch_as_tables(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        table = pa.Table.from_batches([*buffer, batch])
        while len(table) > size:
            yield table.slice(0, size)
            table = table.slice(size)
        buffer = table.to_batches()
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)
