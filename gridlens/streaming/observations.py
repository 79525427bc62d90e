"""Streaming jobs for observations and downloaded payloads.

No job uses a watermark: yearly values arrive years after their event time, and their duplicates
must still be detected. Deduplication keys that must be retained indefinitely are kept in the job's
``store``, from which a batch shuffles only the series and days that it touches.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gridlens.functions import moments, utc
from gridlens.functions.numbers import all_finite, is_finite
from gridlens.operators.offers import to_candidates, has_required_fields
from gridlens.operators.selection import filter_by_metrics
from gridlens.operators.volatility import MIN_VALUES
from gridlens.schema import DEMAND, GENERATION, OBSERVATION_COLUMNS
from gridlens.sources import feed, rte
from gridlens.storage.scratch import materialize
from gridlens.storage.store import ObservationStore
from gridlens.storage.table import UpsertTable
from gridlens.streaming.job import StreamJob, foreach_labeled_batch, upsert_changes


class ObservationIngestion(StreamJob):
    """Appends incoming rows to a store, keeping the first row per key regardless of lateness."""

    table = "incoming_rows"

    def __init__(self, spark: SparkSession, folder: str, store: ObservationStore):
        super().__init__(spark, folder)
        self.store = store

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Write each micro-batch as one load, which also quarantines its rejected rows."""
        return foreach_labeled_batch(to_candidates(stream), self.store.append)

    def result(self) -> DataFrame:
        """Return the appended rows, each with its source ``row_id``."""
        row_id = F.col("arrival_id").alias("row_id")
        return self.store.appended().select(row_id, *OBSERVATION_COLUMNS)


class HourlyDemand(StreamJob):
    """Incrementally aggregates hourly demand per area from overlapping half-hourly downloads."""

    table = "rte_payloads"
    arrival = "payload_id"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = ObservationStore(spark, f"{folder}/store")
        self._hours = UpsertTable(
            spark,
            f"{folder}/hours",
            "country_code string, hour_start timestamp, n_readings bigint, total double, "
            "peak_mw double",
            self._add_up,
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Deduplicate readings and add only the new ones to the hourly aggregates."""
        return foreach_labeled_batch(stream, self._take)

    def result(self) -> DataFrame:
        """Return the reading count, mean demand and peak demand per area and hour."""
        mean = (F.col("total") / F.col("n_readings")).alias("mean_mw")
        hourly_totals = self._hours.current()
        return hourly_totals.select(
            "country_code", "hour_start", "n_readings", mean, "peak_mw"
        )

    def _take(self, payloads: DataFrame, label: str) -> None:
        candidates = materialize(
            feed.get_accepted_items(rte.build_measured_feed(payloads))
        )
        inserted = self.store.append(candidates, label).inserted()
        increments = inserted.select(
            "country_code",
            utc.hour_start("timestamp").alias("hour_start"),
            F.lit(1).alias("n_readings"),
            F.col("value").alias("total"),
            F.col("value").alias("peak_mw"),
        )
        self._hours.upsert(self._add_up(increments), label)

    @staticmethod
    def _add_up(partial_aggregates: DataFrame) -> DataFrame:
        return partial_aggregates.groupBy("country_code", "hour_start").agg(
            F.sum("n_readings").alias("n_readings"),
            F.sum("total").alias("total"),
            F.max("peak_mw").alias("peak_mw"),
        )


class RunningVolatility(StreamJob):
    """Incrementally updates each country's volatility from incoming generation and demand rows."""

    table = "incoming_rows"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = ObservationStore(spark, f"{folder}/store")
        self._summaries = UpsertTable(
            spark,
            f"{folder}/summaries",
            f"country_code string, summary {moments.MOMENTS_TYPE}",
            self._pool,
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Upsert one summary per country and micro-batch, covering only previously unseen keys."""
        candidates = filter_by_metrics(
            to_candidates(stream), GENERATION, DEMAND
        ).filter(has_required_fields())
        return foreach_labeled_batch(candidates, self._take)

    def result(self) -> DataFrame:
        """Return the unrounded volatility of each country with at least ``MIN_VALUES`` values."""
        return (
            self._summaries.current()
            .filter(F.col("summary.n") >= MIN_VALUES)
            .select("country_code", *moments.volatility_columns("summary"))
        )

    def _take(self, candidates: DataFrame, label: str) -> None:
        inserted = (
            self.store.append(candidates, label).inserted().filter(is_finite("value"))
        )
        summaries = inserted.groupBy("country_code").agg(
            moments.aggregate_moments("value").alias("summary")
        )
        self._summaries.upsert(summaries, label)

    @staticmethod
    def _pool(partial_aggregates: DataFrame) -> DataFrame:
        return partial_aggregates.groupBy("country_code").agg(
            moments.merge_moments("summary").alias("summary")
        )


class LatestValues(StreamJob):
    """Maintains the latest finite value per country and metric, seeded from ``stored``."""

    table = "incoming_rows"

    def __init__(self, spark: SparkSession, folder: str, stored: DataFrame):
        super().__init__(spark, folder)
        self._figures = UpsertTable(
            spark,
            f"{folder}/latest",
            "country_code string, metric string, timestamp timestamp, source string, value double, "
            "from_stream boolean, arrival bigint",
            self._winners,
        )
        self._figures.upsert(self._candidates(stored, "id", from_stream=False), "store")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Upsert the latest values of each micro-batch without rereading the store."""
        return foreach_labeled_batch(stream, self._take)

    def result(self) -> DataFrame:
        """Return the latest value per country and metric, and whether it came from the stream."""
        return self._figures.current().drop("arrival")

    def _take(self, batch: DataFrame, label: str) -> None:
        self._figures.upsert(self._candidates(batch, "row_id", from_stream=True), label)

    @classmethod
    def _candidates(
        cls, df: DataFrame, arrival_col: str, from_stream: bool
    ) -> DataFrame:
        lineage_columns = {
            "from_stream": F.lit(from_stream),
            "arrival": F.col(arrival_col),
        }
        return cls._winners(
            df.filter(has_required_fields() & is_finite("value")).withColumns(
                lineage_columns
            )
        )

    @staticmethod
    def _winners(df: DataFrame) -> DataFrame:
        """Return the latest row per key; break ties by greatest source, then earliest arrival."""
        sort_key = F.struct(
            "timestamp", "source", ~F.col("from_stream"), F.bitwise_not("arrival")
        )
        record = F.struct("timestamp", "source", "value", "from_stream", "arrival")
        return (
            df.groupBy("country_code", "metric")
            .agg(F.max_by(record, sort_key).alias("winner"))
            .select("country_code", "metric", "winner.*")
        )


class SupplyGap(StreamJob):
    """Matches the first generation and first demand value per area, source and timestamp."""

    table = "incoming_rows"

    def __init__(self, spark: SparkSession, folder: str, max_wait_hours: int = 168):
        super().__init__(spark, folder)
        self._max_wait_hours = max_wait_hours
        self._gaps = UpsertTable(
            spark,
            f"{folder}/gaps",
            "country_code string, source string, timestamp timestamp, generation_mw double, "
            "demand_mw double, gap_mw double, matched_at timestamp",
            DataFrame.distinct,
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Aggregate both sides into one state entry, avoiding join fan-out on duplicates.

        A duplicate re-emits the unchanged match, which the target table deduplicates.
        """

        def get_first_record(metric: str) -> Column:
            record = F.struct("row_id", "value", "received_at")
            return F.min(F.when(F.col("metric") == metric, record))

        supply, demand = F.col("supply"), F.col("demand")
        wait_hours = F.abs(utc.hours_between(supply.received_at, demand.received_at))
        group_keys = ["country_code", "source", "timestamp"]
        matches = (
            filter_by_metrics(stream.filter(has_required_fields()), GENERATION, DEMAND)
            .groupBy(*group_keys)
            .agg(
                get_first_record(GENERATION).alias("supply"),
                get_first_record(DEMAND).alias("demand"),
            )
            .filter(
                all_finite(supply.value, demand.value)
                & (wait_hours <= self._max_wait_hours)
            )
            .select(
                *group_keys,
                supply.value.alias(GENERATION),
                demand.value.alias(DEMAND),
                (demand.value - supply.value).alias("gap_mw"),
                F.greatest(supply.received_at, demand.received_at).alias("matched_at"),
            )
        )
        return upsert_changes(matches, self._gaps)

    def result(self) -> DataFrame:
        """Return all generation and demand pairs matched so far."""
        return self._gaps.current()
