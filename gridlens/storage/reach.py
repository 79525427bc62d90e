"""Partition pruning filters for read requests and batches of candidate rows."""

from bisect import bisect_left
from collections.abc import Sequence
from functools import cached_property, reduce
from operator import or_
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions import utc
from gridlens.operators.offers import has_required_fields
from gridlens.operators.selection import ObservationRequest
from gridlens.schema import KEY
from gridlens.storage.layout import (
    FIRST_DAY,
    LAST_DAY,
    PERIOD_END,
    PartitionFilter,
    format_utc_date,
)

# Hash a batch's metrics into a fixed number of buckets, so the number of dates collected is
# bounded by the date range rather than by metric cardinality.
METRIC_BUCKETS = 251


class RequestPartitionFilter(PartitionFilter):
    """Filter for rows that match any of the given requests."""

    def __init__(self, requests: Sequence[ObservationRequest]):
        self._requests = requests

    def needs_all_of(self, metric: str | None) -> bool:
        """Return whether any request for the metric has no time bounds."""
        return (FIRST_DAY, LAST_DAY) in self._days_of(metric)

    def meets(self, metric: str | None, first_day: str, last_day: str) -> bool:
        """Return whether any request for the metric overlaps the date range."""
        return any(
            start <= last_day and end >= first_day
            for start, end in self._days_of(metric)
        )

    def periods(self) -> Column:
        """Return a predicate for the period partitions that overlap any request."""
        period_start = F.col("period")
        period_end = F.concat("period", F.lit(PERIOD_END))
        overlaps = (
            (period_start <= end) & (period_end >= start)
            for start, end in self._days_of(None)
        )
        return reduce(or_, overlaps, F.lit(False))

    def rows(self) -> Column:
        """Return a predicate that matches exactly the requested rows."""
        return reduce(
            or_, (request.condition() for request in self._requests), F.lit(False)
        )

    def _days_of(self, metric: str | None) -> list[tuple[str, str]]:
        def to_iso_date(timestamp, default: str) -> str:
            return (
                utc.to_utc_datetime(timestamp).date().isoformat()
                if timestamp
                else default
            )

        return [
            (to_iso_date(request.start, FIRST_DAY), to_iso_date(request.end, LAST_DAY))
            for request in self._requests
            if metric is None or not request.metrics or metric in request.metrics
        ]


class BatchPartitionFilter(PartitionFilter):
    """Filter for stored rows that may share a key with a batch, based on its metrics and dates.

    Dates are tracked individually, so a row that arrives years late adds one partition to the scan
    rather than every partition in between.
    """

    def __init__(self, candidates_df: DataFrame):
        self._offers = candidates_df
        key_columns = {name: F.col(name) for name in KEY} | {
            "timestamp": F.unix_micros("timestamp")
        }
        self._extent = candidates_df.agg(
            *(
                F.array(F.min(col), F.max(col)).alias(name)
                for name, col in key_columns.items()
            ),
            F.count("*").alias("n_offers"),
            F.count_if(F.col("source").isNull()).alias("n_unsourced"),
            F.count_if(~has_required_fields()).alias("n_rejected"),
        ).first()
        self.n_offers, self.n_rejected = self._extent.n_offers, self._extent.n_rejected

    def needs_all_of(self, metric: str | None) -> bool:
        """Return False, since a batch only needs the dates it contains."""
        return False

    def meets(self, metric: str | None, first_day: str, last_day: str) -> bool:
        """Return whether the batch has a row in the date range for the metric's hash bucket."""
        days = self._days.get(
            None if metric is None else crc32(metric.encode()) % METRIC_BUCKETS, []
        )
        index = bisect_left(days, first_day)
        return index < len(days) and days[index] <= last_day

    def rows(self) -> Column:
        """Return a key-range predicate that is pushed down to Parquet to skip row groups."""
        stats = self._extent
        min_ts, max_ts = (
            F.timestamp_micros(F.lit(bound).cast("bigint")) for bound in stats.timestamp
        )
        matches_null_source = F.col("source").isNull() & F.lit(stats.n_unsourced > 0)
        return (
            F.col("timestamp").between(min_ts, max_ts)
            & F.col("country_code").between(*stats.country_code)
            & F.col("metric").between(*stats.metric)
            & (F.col("source").between(*stats.source) | matches_null_source)
        )

    @cached_property
    def _days(self) -> dict[int | None, list[str]]:
        """Sorted dates per metric bucket, with the dates of all buckets under the ``None`` key."""
        buckets = self._offers.filter(has_required_fields()).groupBy(
            F.crc32("metric") % METRIC_BUCKETS
        )
        days = dict(
            buckets.agg(
                F.sort_array(F.collect_set(format_utc_date("timestamp")))
            ).collect()
        )
        return days | {None: sorted(set().union(*days.values()))}
