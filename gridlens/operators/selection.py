"""Filters and queries over stored observations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import utc
from gridlens.functions.numbers import is_finite


@dataclass(frozen=True)
class ObservationRequest:
    """Observation filters, combined with AND. Empty lists and missing bounds are ignored.

    Both bounds are inclusive, and a date without a time is treated as midnight UTC.
    """

    country_codes: Sequence[str] | None = None
    metrics: Sequence[str] | None = None
    start: str | date | datetime | None = None
    end: str | date | datetime | None = None

    def condition(self) -> Column:
        """Build a predicate that can be pushed down to the Parquet scan."""
        condition = F.lit(True)
        for name, values in (
            ("country_code", self.country_codes),
            ("metric", self.metrics),
        ):
            if values:
                condition &= F.col(name).isin(*values)
        if self.start:
            condition &= F.col("timestamp") >= utc.timestamp_literal(self.start)
        if self.end:
            condition &= F.col("timestamp") <= utc.timestamp_literal(self.end)
        return condition


def filter_by_metrics(observations: DataFrame, *metrics: str) -> DataFrame:
    """Return all rows for the given metrics."""
    return observations.filter(F.col("metric").isin(*metrics))


def filter_finite_metrics(observations: DataFrame, *metrics: str) -> DataFrame:
    """Return the rows with a finite value for the given metrics."""
    return filter_by_metrics(observations, *metrics).filter(is_finite("value"))


def query(observations: DataFrame, request: ObservationRequest) -> DataFrame:
    """Return the rows matching a request, ordered by timestamp."""
    return observations.filter(request.condition()).orderBy("timestamp", "id")


def query_many(
    observations: DataFrame, requests: Mapping[str, ObservationRequest]
) -> DataFrame:
    """Run named requests in one scan, returning each request's matches ordered by timestamp."""
    any_matches = F.lit(False)
    for request in requests.values():
        any_matches |= request.condition()
    names = F.array(
        *(F.when(request.condition(), name) for name, request in requests.items())
    )
    return (
        observations.filter(any_matches)
        .select(F.explode(names).alias("request"), *observations.columns)
        .filter(F.col("request").isNotNull())
        .orderBy("request", "timestamp", "id")
    )


def extract_series(
    observations: DataFrame,
    metric: str,
    alias: str,
    country_codes: Sequence[str] | None = None,
) -> DataFrame:
    """Select a metric's finite values as column ``alias``, optionally filtered by country."""
    filtered = filter_finite_metrics(observations, metric).filter(
        ObservationRequest(country_codes).condition()
    )
    return filtered.select(
        "id", "country_code", "timestamp", F.col("value").alias(alias)
    )


def get_latest_rows(observations: DataFrame, count: int = 20) -> DataFrame:
    """Return the latest ``count`` rows per country by timestamp and id.

    ``position`` numbers them from 1, oldest first. Spark applies the rank limit in each task before
    the shuffle, which limits skew from countries with many rows.
    """
    country_window = Window.partitionBy("country_code")
    latest_first = country_window.orderBy(F.desc("timestamp"), F.desc("id"))
    position = F.row_number().over(country_window.orderBy("timestamp", "id"))
    return (
        observations.withColumn("age", F.row_number().over(latest_first))
        .filter(F.col("age") <= count)
        .withColumn("position", position)
        .select(
            "country_code",
            "position",
            "id",
            "timestamp",
            "metric",
            "value",
            "unit",
            "source",
        )
    )
