"""Detect anomalous grid readings with an isolation forest.

MLlib has no isolation forest. This one uses Spark to sample the full table for each tree, train
the trees in parallel, score every row and compute the alert threshold. Only the fixed-size forest
is collected to the driver.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions.numbers import all_finite, divide_if_positive
from gridlens.functions.risk import is_labelled, is_outage, supply_gap
from gridlens.models.isolation import expected_path_length, grow_tree, path_lengths
from gridlens.models.split import SEED
from gridlens.models.support import ModelNotTrained, find_latest_model_folder
from gridlens.operators.joins import spread
from gridlens.storage.scratch import materialize
from gridlens.storage.table import publish

log = logging.getLogger(__name__)

FEATURES = ("generation_mw", "generation_gap", "voltage_variance", "temperature")
TREE_SCHEMA = (
    "tree_id bigint, n_samples bigint, depth bigint, n_leaves bigint, "
    "features array<bigint>, cuts array<double>, lengths array<double>"
)


@dataclass(frozen=True)
class ForestConfig:
    """Forest hyperparameters. ``contamination`` is the fraction of training rows to flag."""

    trees: int = 100
    sample_size: int = 256
    contamination: float = 0.1
    seed: int = SEED


DEFAULT_FOREST_CONFIG = ForestConfig()


def filter_complete_readings(telemetry: DataFrame) -> DataFrame:
    """Add ``generation_gap`` and keep the readings whose four features are all finite."""
    return telemetry.withColumn("generation_gap", supply_gap()).filter(
        all_finite(*FEATURES)
    )


@dataclass(frozen=True)
class AnomalyDetector:
    """A fitted isolation forest with one row per tree. Empty if fitted on fewer than two rows."""

    trees: pa.Table
    n_train: int
    threshold: float | None = None
    flagged_share: float | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AnomalyDetector":
        """Load the latest detector under ``path``, or raise ``ModelNotTrained`` if none exists."""
        table = spark.read.parquet(
            find_latest_model_folder(spark, path, "anomaly detector")
        ).toArrow()
        metadata_cols = ["n_train", "threshold", "flagged_share"]
        metadata = (
            table.select(metadata_cols).to_pylist()[0] if len(table) else {"n_train": 0}
        )
        return cls(table.drop_columns(metadata_cols).sort_by("tree_id"), **metadata)

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        """Publish the detector under ``path`` and return one summary row per saved tree."""
        forest_df = spark.createDataFrame(self.trees, TREE_SCHEMA).withColumns(
            {
                "n_train": F.lit(self.n_train).cast("bigint"),
                "threshold": F.lit(self.threshold).cast("double"),
                "flagged_share": F.lit(self.flagged_share).cast("double"),
            }
        )
        return publish(forest_df, path).select(
            F.col("tree_id").cast("int"),
            "n_train",
            *(F.col(name).cast("int") for name in ("n_samples", "depth", "n_leaves")),
            "threshold",
            "flagged_share",
        )

    def score(self, telemetry: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` (negative for anomalies) and ``is_anomaly`` columns.

        Supports streaming DataFrames. Incomplete readings get a null score and are not flagged.
        """
        readings = spread(telemetry).withColumn("generation_gap", supply_gap())
        raw_score = self.raw_score(telemetry.sparkSession)
        return self.apply_threshold(readings.withColumn("raw_score", raw_score))

    def detect(self, telemetry: DataFrame) -> DataFrame:
        """Return only the anomalous readings, and log the anomaly count and rate."""
        if len(self.trees) == 0:
            raise ModelNotTrained(
                "The detector was fitted on fewer than two complete readings."
            )
        counts = Observation()
        scored_df = self.score(telemetry).observe(
            counts,
            F.count_if("is_anomaly").alias("n_flagged"),
            F.count("anomaly_score").alias("n"),
        )
        anomalies = materialize(scored_df.filter("is_anomaly"))
        _log_anomaly_rate(**counts.get)
        return anomalies

    def apply_threshold(self, df: DataFrame) -> DataFrame:
        """Replace the ``raw_score`` column with ``anomaly_score`` and ``is_anomaly``."""
        score = F.col("raw_score") - F.lit(self.threshold).cast("double")
        output_cols = {
            "anomaly_score": score,
            "is_anomaly": F.coalesce(score < 0, F.lit(False)),
        }
        return df.withColumns(output_cols).drop("raw_score")

    def raw_score(self, spark: SparkSession) -> Column:
        """Return a score column ranging from -1 (isolated immediately) to 0 (never isolated)."""
        if len(self.trees) == 0:
            return F.lit(None).cast("double")
        arrays = (
            self.trees[name].to_numpy() for name in ("features", "cuts", "lengths")
        )
        broadcast_forest = spark.sparkContext.broadcast(list(zip(*arrays)))
        expected_length = expected_path_length(self.trees["n_samples"][0].as_py())

        @F.arrow_udf("double")
        def score_batch(*features: pa.Array) -> pa.Array:
            points = np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in features]
            )
            total_length = sum(
                path_lengths(points, *tree) for tree in broadcast_forest.value
            )
            return pa.array(
                -np.exp2(-total_length / len(broadcast_forest.value) / expected_length)
            )

        return F.when(all_finite(*FEATURES), score_batch(*FEATURES))


def fit(
    telemetry: DataFrame,
    keep: Sequence[str] = (),
    settings: ForestConfig = DEFAULT_FOREST_CONFIG,
) -> tuple[AnomalyDetector, DataFrame]:
    """Fit a detector on the complete readings and return it along with their scores.

    Computing the threshold requires scoring every row, so the scores are materialized once with
    the ``keep`` columns and reused for the returned DataFrame.
    """
    train_df = filter_complete_readings(telemetry)
    n_train = train_df.count()
    detector = AnomalyDetector(_grow_forest(train_df, n_train, settings), n_train)
    raw_score = detector.raw_score(train_df.sparkSession)
    scored_df = materialize(
        spread(train_df).select(*keep, raw_score.alias("raw_score"))
    )
    # Six decimals leave at most a million distinct scores, so an exact percentile is feasible.
    histogram = scored_df.groupBy(
        F.floor(F.col("raw_score") * 1e6).alias("millionths")
    ).count()
    percentile = (
        F.percentile("millionths", settings.contamination, F.col("count")) / 1e6
    )
    detector = replace(detector, threshold=histogram.agg(percentile).first()[0])
    result_df = detector.apply_threshold(scored_df)
    n_flagged = result_df.filter("is_anomaly").count()
    _log_anomaly_rate(n_flagged, n_train)
    return replace(detector, flagged_share=n_flagged / max(n_train, 1)), result_df


def _log_anomaly_rate(n_flagged: int, n: int) -> None:
    percent = 100 * n_flagged / max(n, 1)
    log.info("%d of %d complete readings are anomalous (%.1f%%)", n_flagged, n, percent)


def _grow_forest(df: DataFrame, n_rows: int, settings: ForestConfig) -> pa.Table:
    """Train each tree on a uniform sample, avoiding a cross join between rows and trees.

    Rows are downsampled by hash to a small multiple of what the forest needs, then assigned to
    trees by hash. If the table is too small for that, each row is replicated to several trees.
    """
    seed, feature_cols = settings.seed, FEATURES
    sampling_rate = settings.trees * (2 * settings.sample_size + 64) / max(n_rows, 1)
    n_copies = min(settings.trees, math.ceil(sampling_rate))

    def hash_row(salt: str, *extra_cols: str) -> Column:
        return F.xxhash64(F.lit(seed), F.lit(salt), "row_id", *extra_cols)

    def fit_tree(sample: pa.Table) -> pa.Table:
        tree_id = sample["tree_id"][0].as_py()
        points = np.column_stack([sample[name].to_numpy() for name in feature_cols])
        tree = {"tree_id": tree_id} | grow_tree(
            points, np.random.default_rng([seed, tree_id])
        )
        return pa.table({name: [value] for name, value in tree.items()})

    base_tree_id = F.pmod(hash_row("tree"), F.lit(settings.trees))
    sample_window = Window.partitionBy("tree_id").orderBy(
        hash_row("order", "tree_id"), "row_id"
    )
    return (
        df.filter(
            F.lit(n_rows >= 2) & (hash_row("thin") / 2.0**64 + 0.5 <= sampling_rate)
        )
        .select(
            "row_id",
            *FEATURES,
            F.explode(F.sequence(F.lit(1), F.lit(n_copies))).alias("deal"),
        )
        .withColumn("tree_id", (base_tree_id + F.col("deal")) % settings.trees)
        .withColumn("place", F.row_number().over(sample_window))
        .filter(F.col("place") <= settings.sample_size)
        .groupBy("tree_id")
        .applyInArrow(fit_tree, TREE_SCHEMA)
        .toArrow()
        .sort_by("tree_id")
    )


def outage_lift(scored_df: DataFrame) -> DataFrame:
    """Compute outage rates after anomalous and normal readings, and lift over the overall rate."""
    global_window = Window.partitionBy()
    overall_rate = F.sum("n_outages").over(global_window) / F.sum("n_rows").over(
        global_window
    )
    return (
        scored_df.filter(is_labelled())
        .groupBy("is_anomaly")
        .agg(F.count("*").alias("n_rows"), F.count_if(is_outage()).alias("n_outages"))
        .withColumn("outage_rate", F.col("n_outages") / F.col("n_rows"))
        .withColumn("overall_rate", overall_rate)
        .withColumn("lift", divide_if_positive("outage_rate", "overall_rate"))
    )
