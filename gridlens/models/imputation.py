"""Imputation of missing features, fitted on the training data and saved with the model."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions import utc
from gridlens.functions.numbers import (
    finite_or_null,
    is_finite,
    nan_to_null,
    divide_if_positive,
)

POWER = ("generation_mw", "load_mw", "generation_gap")
# Medians are exact over values rounded to this many significant bits. The low cardinality keeps the
# aggregate small, and unlike a quantile sketch the result does not depend on row order.
MEDIAN_BITS = 10
# Each condition uses one bit of a positive 64-bit integer.
MAX_CONDITIONS = 63


@dataclass(frozen=True)
class Imputer:
    """Imputes missing values from per-feature medians and the median generation-to-load ratio.

    Grids vary too much in size for one median to suit them all, so a missing feature is first
    derived from the rest of the row. Any two of generation, load and gap determine the third,
    generation and load are estimated from each other using the median ratio, and the season is
    derived from the month.
    """

    medians: dict[str, float]
    supply_share: float | None = None

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Imputer":
        """Fit an imputer in one pass. A feature missing from every row gets a median of zero."""
        (imputer,) = cls.fit_each(df, features, [F.lit(True)])
        return imputer

    @classmethod
    def fit_each(
        cls, df: DataFrame, features: Sequence[str], conditions: Sequence[Column]
    ) -> list["Imputer"]:
        """Fit one imputer per condition on the matching rows, all in a single pass.

        Conditions may overlap: each row is counted once, under a bitmask of those it matches.
        """
        if not 0 < len(conditions) <= MAX_CONDITIONS:
            raise ValueError(
                f"Give 1 to {MAX_CONDITIONS} conditions, not {len(conditions)}."
            )
        supply_share = F.lit(None).cast("double")
        if set(POWER) <= set(features):
            supply_share = divide_if_positive(
                "generation_mw", finite_or_null("load_mw")
            )
        values = F.array(*features, supply_share).cast("array<double>")
        bits = [1 << i for i in range(len(conditions))]
        match_mask = sum(
            F.when(condition, bit).otherwise(0)
            for condition, bit in zip(conditions, bits)
        )
        # Pre-aggregate: counting uses codegen, while a median interprets its argument for each row.
        medians_df = (
            df.select(match_mask.alias("met"), values.alias("entries"))
            .filter(F.col("met") > 0)
            .select("met", F.posexplode("entries").alias("place", "value"))
            .filter(is_finite("value"))
            .groupBy("met", "place", _leading_bits(F.col("value")).alias("value"))
            .count()
            .withColumn("bit", F.explode(F.lit(bits)))
            .filter(F.col("met").bitwiseAND(F.col("bit")) > 0)
            .groupBy("bit", "place")
            .agg(F.percentile("value", 0.5, F.col("count")))
        )
        median_lookup = {(bit, i): median for bit, i, median in medians_df.collect()}

        def build_imputer(bit: int) -> "Imputer":
            medians = {
                name: median_lookup.get((bit, i), 0.0)
                for i, name in enumerate(features)
            }
            return cls(medians, median_lookup.get((bit, len(features))))

        return list(map(build_imputer, bits))

    @cached_property
    def filled(self) -> list[Column]:
        """One column per feature, with null, NaN and infinite values imputed.

        The JVM does not JIT-compile generated methods over 8,000 bytes, which makes every row many
        times slower to process. These nested expressions therefore repeat as little as possible.
        """
        raw_cols = {name: F.col(name).cast("double") for name in self.medians}
        finite_cols = {
            name: F.when(F.abs(col) < math.inf, col) for name, col in raw_cols.items()
        }
        imputed_cols = {
            name: self._first_known(name, col) for name, col in finite_cols.items()
        }
        if set(POWER) <= set(finite_cols):
            generation, load, gap = (finite_cols[name] for name in POWER)
            supply_share = F.lit(self.supply_share).cast("double")
            imputed_generation = self._first_known(
                POWER[0], generation, load - gap, load * supply_share
            )
            imputed_load = self._first_known(
                POWER[1],
                load,
                generation + gap,
                divide_if_positive(generation, supply_share),
            )
            imputed_gap = self._first_known(
                POWER[2], gap, imputed_load - imputed_generation
            )
            imputed_cols |= zip(POWER, (imputed_generation, imputed_load, imputed_gap))
        if {"month", "is_wet_season"} <= set(finite_cols):
            season_from_month = utc.is_wet_month(finite_cols["month"]).cast("double")
            imputed_season = self._first_known(
                "is_wet_season", finite_cols["is_wet_season"], season_from_month
            )
            imputed_cols["is_wet_season"] = imputed_season
        return list(imputed_cols.values())

    def _first_known(self, name: str, own: Column, *estimates: Column) -> Column:
        # Modulo infinity leaves finite values unchanged and turns non-finite values into NaN.
        finite_estimates = (nan_to_null(estimate % math.inf) for estimate in estimates)
        return F.coalesce(own, *finite_estimates, F.lit(self.medians[name]))


def n_missing(features: Sequence[str]) -> Column:
    """Count the features in each row that are null, NaN or infinite."""
    return sum((~is_finite(name)).cast("int") for name in features)


def _leading_bits(value: Column) -> Column:
    """Round a finite value to ``MEDIAN_BITS`` significant bits, with ties to even.

    Veltkamp splitting needs only one multiplication and two subtractions. A logarithm and a power
    would cost more than all other per-value work. The value is rescaled if the product overflows.
    """

    def veltkamp_round(col: Column) -> Column:
        scaled = col * (2.0 ** (53 - MEDIAN_BITS) + 1)
        return scaled - (scaled - col)

    return F.coalesce(
        finite_or_null(veltkamp_round(value)),
        finite_or_null(veltkamp_round(value * 2.0**-64) * 2.0**64),
        value,
    )
