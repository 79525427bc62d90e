"""Per-country outage classifiers, trained in parallel.

Each model is a ridge logistic regression, regardless of data size. A country's rows are
hash-partitioned into blocks of bounded size, and each block is fitted in its own task. For a
single-block country, that fit is final. Otherwise, the mean of the block weights initializes
Newton's method, which iterates on sums aggregated across all of the country's blocks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.risk import LABEL, risk_factors
from gridlens.functions.tasks import register_pickle_by_value
from gridlens.models.logistic import (
    MAX_STEPS,
    TOLERANCE,
    fit_ridge_logistic,
    compute_loss_sums,
    newton_step,
)
from gridlens.models.metrics import evaluate, label_count_aggregates
from gridlens.models.outage import filter_usable_rows
from gridlens.models.split import TEST, TRAIN, part, with_split
from gridlens.models.support import find_latest_model_folder
from gridlens.operators.joins import join_lookup, union_by_name
from gridlens.operators.telemetry import FEATURES, with_country
from gridlens.storage.scratch import materialize
from gridlens.storage.table import publish

register_pickle_by_value(__name__)

COUNTRY = ["country_code"]
MIN_ROWS_PER_LABEL = 50
ROWS_PER_BLOCK = 200_000
# Typical magnitude of each feature. Beyond it, the asinh transform grows only logarithmically,
# which keeps sensor faults from dominating the fit.
FEATURE_SCALES = {
    "generation_mw": 2000,
    "load_mw": 2000,
    "generation_gap": 1000,
    "month": 12,
    "day_of_week": 7,
    "is_wet_season": 1,
    "days_since_maintenance": 30,
    "voltage_variance": 5,
    "temperature": 38,
    "oil_price": 75,
    "consecutive_low_gen": 3,
}


def _regression_terms() -> list[Column]:
    """Return the intercept, the asinh-scaled features and the scorecard's risk indicators."""
    scaled_features = [
        F.asinh(F.col(name) / scale) for name, scale in FEATURE_SCALES.items()
    ]
    return [F.lit(1.0), *scaled_features, *risk_factors().values()]


def _block_to_arrays(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    block = block.sort_by("row_id")
    design_matrix = (
        block["terms"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
    )
    return design_matrix, block[LABEL].to_numpy(), np.ones(len(block))


def _fit_block(block: pa.Table) -> pa.Table:
    weights = fit_ridge_logistic(*_block_to_arrays(block))
    return block.select([*COUNTRY, "n_train"])[:1].append_column(
        "vector", pa.array([weights])
    )


def _sum_block(block: pa.Table) -> pa.Table:
    sums = compute_loss_sums(
        *_block_to_arrays(block), block["weights"][0].values.to_numpy()
    )
    return block.select([*COUNTRY, "n_train"])[:1].append_column(
        "vector", pa.array([sums])
    )


def _apply_newton_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            weights, sums, step = (
                np.array(row[name]) for name in ("weights", "sums", "step")
            )
            row["weights"], row["step"], row["loss"] = newton_step(
                weights, sums, step, row["loss"]
            )
        yield pa.RecordBatch.from_pylist(rows, batch.drop_columns("sums").schema)


def _aggregate_blocks(blocks: DataFrame, block_fn, agg_fn, name: str) -> DataFrame:
    """Compute one vector per block, then aggregate the vectors by country."""
    return (
        blocks.groupBy(*COUNTRY, "block")
        .applyInArrow(
            block_fn, "country_code string, n_train bigint, vector array<double>"
        )
        .groupBy(*COUNTRY, "n_train")
        .agg(vector_to_array(agg_fn(array_to_vector(F.col("vector")))).alias(name))
    )


def fit(train_df: DataFrame) -> DataFrame:
    """Fit on usable readings and return one row per country with ``n_train`` and ``weights``."""
    row_counts = train_df.groupBy(*COUNTRY).agg(F.count("*").alias("n_train"))
    block_id = F.pmod(F.xxhash64("row_id"), F.ceil(F.col("n_train") / ROWS_PER_BLOCK))
    terms = F.array(*_regression_terms()).alias("terms")
    blocks = join_lookup(train_df, row_counts, COUNTRY).select(
        *COUNTRY, "n_train", block_id.alias("block"), "row_id", terms, LABEL
    )
    initial_models = materialize(
        _aggregate_blocks(blocks, _fit_block, Summarizer.mean, "weights")
    )
    is_large = F.col("n_train") > ROWS_PER_BLOCK
    refined_models = _fit_until_converged(
        blocks.filter(is_large), initial_models.filter(is_large)
    )
    return union_by_name(initial_models.filter(~is_large), *refined_models)


def _fit_until_converged(
    blocks: DataFrame, initial_models: DataFrame
) -> Iterator[DataFrame]:
    """Run Newton steps for all countries, yielding each model on convergence or at ``MAX_STEPS``."""
    active_df = initial_models.withColumns(
        {"step": F.col("weights"), "loss": F.lit(math.inf)}
    )
    has_converged = F.forall("step", lambda delta: F.abs(delta) < TOLERANCE)
    for _ in range(MAX_STEPS):
        if active_df.isEmpty():
            return
        joined_df = join_lookup(
            blocks, active_df.select(*COUNTRY, "weights"), COUNTRY, "inner"
        )
        sums = _aggregate_blocks(joined_df, _sum_block, Summarizer.sum, "sums").drop(
            "n_train"
        )
        updated_df = materialize(
            active_df.join(sums, COUNTRY).mapInArrow(
                _apply_newton_step, active_df.schema
            )
        )
        yield updated_df.filter(has_converged).select(*initial_models.columns)
        active_df = updated_df.filter(~has_converged)
    yield active_df.select(*initial_models.columns)


def load(spark: SparkSession, path: str) -> DataFrame:
    """Load the latest set of country models saved under ``path``."""
    return spark.read.parquet(
        find_latest_model_folder(spark, path, "set of country models")
    )


def predict(models: DataFrame, features_df: DataFrame) -> DataFrame:
    """Add ``probability`` to readings with features, dropping countries that have no model."""
    margin = sum(
        term * F.col("weights")[i] for i, term in enumerate(_regression_terms())
    )
    return (
        join_lookup(features_df, models.select(*COUNTRY, "weights"), COUNTRY, "inner")
        .withColumn("probability", 1 / (1 + F.exp(-margin)))
        .drop("weights")
    )


def train(telemetry: DataFrame, grids: DataFrame, path: str) -> DataFrame:
    """Fit and save a model for each country with enough rows, and report its holdout ROC AUC."""
    readings = with_country(filter_usable_rows(telemetry), grids)
    positives = F.col("positives")
    negatives = F.col("negatives")
    eligible_countries = materialize(
        readings.groupBy(*COUNTRY)
        .agg(*label_count_aggregates())
        .filter(F.least(positives, negatives) >= MIN_ROWS_PER_LABEL)
        .select(*COUNTRY, (positives / (positives + negatives)).alias("outage_rate"))
    )
    eligible_df = join_lookup(readings, eligible_countries, COUNTRY, "left_semi")
    eligible_df = materialize(
        eligible_df.select(*COUNTRY, "row_id", "read_at", *FEATURES, LABEL)
    )
    split_df = with_split(eligible_df, [*COUNTRY, LABEL])
    models = publish(fit(part(split_df, TRAIN)), path)
    return (
        evaluate(predict(models, part(split_df, TEST)), COUNTRY)
        .join(models, COUNTRY)
        .join(eligible_countries, COUNTRY)
        .withColumn("n_test", F.col("n_positive") + F.col("n_negative"))
        .select(*COUNTRY, "n_train", "n_test", "outage_rate", "auc_roc")
    )
