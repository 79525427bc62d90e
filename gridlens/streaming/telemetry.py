"""Streaming jobs for grid telemetry alerts, episodes and scores. None uses a watermark."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gridlens.functions import risk, utc
from gridlens.functions.numbers import all_finite, finite_or_null
from gridlens.models import anomaly
from gridlens.models.outage import OutageModel
from gridlens.operators.joins import union_by_name
from gridlens.operators.ordering import sort_into_slices, with_prior_max
from gridlens.operators.telemetry import with_features
from gridlens.storage.scratch import materialize
from gridlens.storage.table import Table, UpsertTable
from gridlens.streaming.job import StreamJob, foreach_labeled_batch, upsert_changes

READING_COLUMNS = ("row_id", "grid_id", "read_at")
READING_SCHEMA = "row_id bigint, grid_id bigint, read_at timestamp"


class RiskAlerts(StreamJob):
    """Raises an alert whenever a grid's scorecard level changes. Late readings are ignored.

    A per-key state function would send all of a skewed grid's rows through one task. Instead, each
    grid's latest reading is kept in a state table, and batches are sorted in slices.
    """

    table = "grid_telemetry"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        scored_schema = f"{READING_SCHEMA}, points int"
        self._standing = UpsertTable(
            spark, f"{folder}/standing", scored_schema, self._newest
        )
        self._alerts = Table(
            spark,
            f"{folder}/alerts",
            f"{scored_schema}, risk_level string, previous_level string",
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Write alerts before updating the state table, so a retry produces the same alerts."""
        scored = stream.select(
            *READING_COLUMNS, risk.scorecard_points().alias("points")
        )
        return foreach_labeled_batch(scored, self._take)

    def result(self) -> DataFrame:
        """Return all alerts so far, each with the previous risk level."""
        return self._alerts.read()

    def _take(self, readings: DataFrame, label: str) -> None:
        latest_readings = self._newest(readings)
        previous_state = self._standing.current().join(
            latest_readings, "grid_id", "left_semi"
        )
        sorted_readings = sort_into_slices(
            union_by_name(readings.withColumn("is_new", F.lit(True)), previous_state),
            "grid_id",
            "is_new",
            "row_id",
        )
        is_in_order = F.col("before").isNull() | (
            F.col("read_at") > F.col("before.read_at")
        )
        alerts = (
            with_prior_max(sorted_readings, ["grid_id"], "before", self._claim())
            .filter(F.col("is_new") & is_in_order)
            .select(
                *readings.columns,
                risk.risk_level("points").alias("risk_level"),
                risk.risk_level("before.points").alias("previous_level"),
            )
            .filter(~F.col("risk_level").eqNullSafe(F.col("previous_level")))
        )
        self._alerts.append(alerts, label)
        self._standing.upsert(latest_readings, label)

    @staticmethod
    def _claim() -> Column:
        """Return a sort key whose maximum is the latest reading; ties go to the first arrival."""
        return F.struct("read_at", F.bitwise_not("row_id").alias("seniority"), "points")

    @classmethod
    def _newest(cls, readings: DataFrame) -> DataFrame:
        latest_reading = F.max_by(F.struct(*READING_COLUMNS, "points"), cls._claim())
        return (
            readings.groupBy("grid_id")
            .agg(latest_reading.alias("standing"))
            .select("standing.*")
        )


class DeficitEpisodes(StreamJob):
    """Sessionizes readings with a severe supply deficit into episodes per grid.

    The gap that ends an episode is longer than a day, so a day's readings always share an episode.
    The stream keeps one summary per grid and day, and a late reading can still merge two episodes.
    """

    table = "grid_telemetry"

    def __init__(self, spark: SparkSession, folder: str, session_gap_hours: int = 36):
        if session_gap_hours < 24:
            raise ValueError("The pause between episodes must be at least a day.")
        super().__init__(spark, folder)
        self._pause_hours = session_gap_hours
        self._days = UpsertTable(
            spark,
            f"{folder}/days",
            "grid_id bigint, day date, started_at timestamp, ended_at timestamp, "
            "n_readings bigint, peak_gap_mw double, n_outages bigint",
            self._fullest,
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Aggregate by grid and day, and upsert the summaries that each micro-batch changes."""
        daily_summaries = (
            stream.withColumn("gap", finite_or_null(risk.supply_gap()))
            .filter(F.col("gap") > risk.SEVERE_GAP_MW)
            .groupBy("grid_id", utc.day("read_at").alias("day"))
            .agg(
                F.min("read_at").alias("started_at"),
                F.max("read_at").alias("ended_at"),
                F.count("*").alias("n_readings"),
                F.max("gap").alias("peak_gap_mw"),
                F.count_if(risk.is_outage()).alias("n_outages"),
            )
        )
        return upsert_changes(daily_summaries, self._days)

    def result(self) -> DataFrame:
        """Return all episodes so far, including open ones."""
        grid_window = Window.partitionBy("grid_id").orderBy("day")
        gap_hours = utc.hours_between(F.lag("ended_at").over(grid_window), "started_at")
        return (
            self._days.current()
            .withColumn("follows_pause", gap_hours > self._pause_hours)
            .withColumn("episode", F.count_if("follows_pause").over(grid_window))
            .groupBy("grid_id", "episode")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("n_readings").alias("n_readings"),
                F.max("peak_gap_mw").alias("peak_gap_mw"),
                F.sum("n_outages").alias("n_outages"),
            )
            .drop("episode")
        )

    @staticmethod
    def _fullest(versions: DataFrame) -> DataFrame:
        """Return the latest summary per grid and day by reading count, which only increases."""
        latest_version = F.max_by(F.struct(*versions.columns), "n_readings")
        return (
            versions.groupBy("grid_id", "day")
            .agg(latest_version.alias("fullest"))
            .select("fullest.*")
        )


class OutageScores(StreamJob):
    """Scores every incoming reading with the outage model saved under ``model_dir``."""

    table = "grid_telemetry"

    def __init__(self, spark: SparkSession, folder: str, model_dir: str):
        super().__init__(spark, folder)
        self._model = OutageModel.load(spark, model_dir)
        self._scores = Table(
            spark,
            f"{folder}/scores",
            f"{READING_SCHEMA}, is_scored boolean, probability double, risk_score double, "
            "risk_level string",
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Score readings and append the results. Scoring is stateless and needs no shuffle."""
        scores = self._model.score(with_features(stream)).select(
            *READING_COLUMNS, "is_scored", "probability", "risk_score", "risk_level"
        )
        return foreach_labeled_batch(scores, self._scores.append)

    def result(self) -> DataFrame:
        """Return one row per reading so far; readings with a missing feature have no score."""
        return self._scores.read()


class AnomalyAlerts(StreamJob):
    """Flags anomalies with the detector saved under ``model_dir`` and counts alerts per day."""

    table = "grid_telemetry"

    def __init__(self, spark: SparkSession, folder: str, model_dir: str):
        super().__init__(spark, folder)
        self._detector = anomaly.AnomalyDetector.load(spark, model_dir)
        self._alerts = Table(
            spark, f"{folder}/alerts", f"{READING_SCHEMA}, anomaly_score double"
        )
        self._days = UpsertTable(
            spark,
            f"{folder}/days",
            "grid_id bigint, day date, n_readings bigint, n_scored bigint, n_anomalies bigint, "
            "lowest_score double",
            self._add_up,
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Score each micro-batch once and write to both the alert and daily summary tables."""
        is_complete = all_finite(*anomaly.FEATURES).alias("is_complete")
        scored = self._detector.score(stream).select(
            *READING_COLUMNS, is_complete, "anomaly_score", "is_anomaly"
        )
        return foreach_labeled_batch(scored, self._take)

    def alerts(self) -> DataFrame:
        """Return all anomalous readings so far."""
        return self._alerts.read()

    def result(self) -> DataFrame:
        """Return the total, scored and anomalous counts and the lowest score per grid and day."""
        return self._days.current()

    def _take(self, batch: DataFrame, label: str) -> None:
        scored = materialize(batch)
        self._alerts.append(
            scored.filter("is_anomaly").select(*READING_COLUMNS, "anomaly_score"), label
        )
        increments = scored.select(
            "grid_id",
            utc.day("read_at").alias("day"),
            F.lit(1).alias("n_readings"),
            F.col("is_complete").cast("int").alias("n_scored"),
            F.col("is_anomaly").cast("int").alias("n_anomalies"),
            F.col("anomaly_score").alias("lowest_score"),
        )
        self._days.upsert(self._add_up(increments), label)

    @staticmethod
    def _add_up(partial_aggregates: DataFrame) -> DataFrame:
        counts = (
            F.sum(name).alias(name)
            for name in ("n_readings", "n_scored", "n_anomalies")
        )
        min_score = F.min("lowest_score").alias("lowest_score")
        return partial_aggregates.groupBy("grid_id", "day").agg(*counts, min_score)
