"""Tests that skew-handling operators return correct results and distribute work across tasks."""

from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridlens.operators import ordering
from gridlens.operators.as_of import join_as_of
from gridlens.operators.crossings import find_first_at_least
from gridlens.operators.joins import join_lookup
from tests.support import at, make_input_df, records, values


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a null key in half the rows and a null ``x`` in every fifth row."""
    id_col = F.col("id")
    return spark.range(120).select(
        F.when(id_col % 2 == 1, id_col % 6).alias("key"),
        id_col,
        F.when(id_col % 5 > 0, id_col * 37 % 101).alias("x"),
    )


def group_by_key(df) -> list[list[dict]]:
    groups = {}
    for row in sorted(records(df), key=lambda row: row["id"]):
        groups.setdefault(row["key"], []).append(row)
    assert sum(map(len, groups.values())) == 120
    return list(groups.values())


def test_positions_are_consecutive_across_slices(skewed, either_size):
    for group in group_by_key(ordering.with_position(skewed, ["key"], ["id"])):
        assert [row["position"] for row in group] == list(range(1, len(group) + 1))


def test_running_aggregates_carry_across_slices(skewed, either_size):
    sliced_df = ordering.sort_into_slices(skewed, "key", "id")
    x = F.col("x")
    reducers = {
        ordering.with_prior_sum: (0, lambda acc, value: acc + (value or 0)),
        ordering.with_previous: (
            None,
            lambda acc, value: acc if value is None else value,
        ),
        ordering.with_prior_max: (
            None,
            lambda *args: max(set(args) - {None}, default=None),
        ),
    }
    for operator, (initial, reducer) in reducers.items():
        for group in group_by_key(operator(sliced_df, ["key"], "prior", x)):
            expected = list(
                accumulate([initial, *(row["x"] for row in group[:-1])], reducer)
            )
            assert [row["prior"] for row in group] == expected


def test_slice_size_is_bounded(skewed, as_if_huge):
    sizes_df = (
        ordering.sort_into_slices(skewed, "key", "id").groupBy(ordering.SLICE).count()
    )
    assert max(values(sizes_df, "count")) == (1 << ordering.SLICE_BITS,)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_huge, how):
    lookup_df = spark.createDataFrame(
        [(None, "a"), (None, "b"), (3, "c")], "key bigint, tag string"
    )
    expected_df = skewed.join(
        lookup_df, skewed.key.eqNullSafe(lookup_df.key), how
    ).drop(lookup_df.key)
    assert values(join_lookup(skewed, lookup_df, ["key"], how)) == values(expected_df)


def test_salting_spreads_hot_key_across_partitions(spark, as_if_huge):
    join_key = F.when(F.col("id") < 5400, 0).otherwise(F.col("id"))
    facts_df = spark.range(6000).withColumn("key", join_key)
    joined_df = join_lookup(facts_df, spark.range(6000).toDF("key"), ["key"])
    counts_df = (
        joined_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    partition_sizes = [size for (size,) in values(counts_df, "count")]
    assert sum(partition_sizes) == 6000
    assert max(partition_sizes) < 3600


def test_as_of_join_never_looks_ahead(spark, either_size):
    prices_by_time = {
        "2023-01-02": 1.0,
        "2023-01-05 06:00": 2.0,
        "2023-01-05 18:00": 3.0,
    }
    expected = {
        "2023-01-01 23:59": None,
        "2023-01-02": 1.0,
        "2023-01-04": 1.0,
        "2023-01-05 05:00": 1.0,
        "2023-01-05 12:00": 2.0,
        "2023-01-05 18:00": 3.0,
        "2030-01-01": 3.0,
    }
    price_rows = [
        {"timestamp": at(ts), "value": price} for ts, price in prices_by_time.items()
    ]
    quotes_df = make_input_df(spark, "observations", price_rows)
    readings_df = make_input_df(
        spark, "grid_telemetry", [{"read_at": at(ts)} for ts in expected]
    )
    joined_df = join_as_of(
        readings_df, "read_at", "row_id", quotes_df.select("timestamp", "value")
    )
    assert values(joined_df, "row_id", "quote.value") == list(
        enumerate(expected.values(), 1)
    )


@given(st.lists(st.integers(0, 9), max_size=70), st.integers(0, 10))
def test_block_search_matches_linear_scan(numbers, target):
    starts = np.arange(len(numbers) + 1)
    actual = find_first_at_least(
        np.array(numbers, float), starts, np.full(len(starts), target)
    )
    padded = [*numbers, target]
    assert actual.tolist() == [
        next(i for i in range(start, len(padded)) if padded[i] >= target)
        for start in starts
    ]
