"""A quality classifier trained on trusted documents and the unlabelled corpus, without negatives.

Each text is read once and reduced to a small vector of signals. The class prior and every training
step (see ``pu_learning``) are then computed by aggregating over all documents, without sampling.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm import arrays, pu_learning
from gridlens.llm.columns import sanitize_utf8, named_struct, expand_struct
from gridlens.llm.quality_signals import N_FEATURES, SIGNALS, build_features, signals_of
from gridlens.operators.joins import join_lookup
from gridlens.storage.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

SHARD_BYTES = 4 << 20
# Standard deviation floor, for signals with zero variance among trusted texts.
MIN_SPREAD = 0.02
# To estimate the prior, documents are binned by standardised distance from the trusted mean.
BINS_PER_SPREAD, N_BINS = 10, 200


@dataclass(frozen=True, eq=False)
class QualityClassifier:
    """A fitted model: trusted signal means and standard deviations, weights, and class prior."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``quality_score``, the probability that a text is high quality, without a shuffle.

        Rows are scored independently and without truncation. Null or blank texts score 0. An
        existing ``quality_score`` column is overwritten, and empty input returns no rows.
        """
        return expand_struct(
            documents, named_struct(quality_score=self.probability(text_signals()))
        )

    def probability(self, signals: Column) -> Column:
        """Compute ``quality_score`` from precomputed ``text_signals``."""

        @F.arrow_udf("double")
        def predict_probability(signal_lists: pa.Array) -> pa.Array:
            signal_matrix = _to_signal_matrix(signal_lists)
            log_odds = (
                build_features(signal_matrix, self.centre, self.spread) @ self.weights
            )
            return pa.array(pu_learning.sigmoid(log_odds) * signal_matrix.any(axis=1))

        return predict_probability(signals)


def text_signals() -> Column:
    """Return an array column of ``SIGNALS`` computed over the full ``text``."""

    def compute_signals(texts: pa.Array) -> pa.Array:
        return pa.array(map(signals_of, texts.to_pylist()), pa.list_(pa.float32()))

    return arrays.sharded_arrow_column(
        compute_signals, "array<float>", SHARD_BYTES, sanitize_utf8("text")
    )


def describe(documents: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id`` and ``signals`` for reuse across training passes."""
    return materialize(documents.select("doc_id", text_signals().alias("signals")))


def train_classifier(
    document_signals: DataFrame, trusted: DataFrame, prior: float | None = None
) -> QualityClassifier:
    """Train a PU classifier using the documents whose ``doc_id`` is in ``trusted`` as positives.

    ``document_signals`` is the output of ``describe``. All its rows form the unlabelled set,
    including duplicate and trusted rows. ``prior``, the fraction of high-quality documents in that
    set, is estimated if omitted. Null and duplicate trusted ids are ignored. If no document is
    trusted, the model predicts 0.5 for every non-blank text.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError("The share of good documents must lie between 0 and 1.")
    trusted_ids = (
        trusted.select("doc_id").dropna().distinct().withColumn("mark", F.lit(True))
    )
    with scratch_scope():
        joined = join_lookup(
            document_signals.select("doc_id", "signals"), trusted_ids, ["doc_id"]
        )
        rows = materialize(
            joined.select("signals", F.col("mark").isNotNull().alias("is_trusted"))
        )
        moments = (
            rows.filter("is_trusted")
            .select(F.posexplode("signals").alias("signal", "value"))
            .groupBy("signal")
            .agg(F.avg("value"), F.hypot(F.stddev_pop("value"), F.lit(MIN_SPREAD)))
            .collect()
        )
        weights = np.zeros(N_FEATURES)
        if not moments:
            return QualityClassifier(
                np.zeros(len(SIGNALS)), np.ones(len(SIGNALS)), weights, 0.5
            )
        _, centre, spread = np.array(sorted(moments)).T
        prior = prior or _estimate_prior(rows, centre, spread)
        weights = pu_learning.minimise_risk(
            partial(_aggregate_loss_sums, rows, centre, spread), prior, weights
        )
    log.info("Share of good documents: %.3f", prior)
    return QualityClassifier(centre, spread, weights, prior)


def _estimate_prior(rows: DataFrame, centre: np.ndarray, spread: np.ndarray) -> float:
    """Estimate the class prior, ranking rows by standardised distance from the trusted mean.

    A ranking from a fitted model would be biased towards the trusted rows.
    """
    squared_z_scores = (
        f"pow((signals[{i}] - {mean}D) / {scale}D, 2)"
        for i, (mean, scale) in enumerate(zip(centre, spread))
    )
    distance = F.sqrt(F.expr(" + ".join(squared_z_scores)))
    bins = rows.groupBy(F.least(F.floor(BINS_PER_SPREAD * distance), F.lit(N_BINS)))
    counts = bins.agg(F.count_if("is_trusted"), F.count("*")).collect()
    return pu_learning.estimate_prior(*np.array(sorted(counts)).T[1:])


def _aggregate_loss_sums(
    rows: DataFrame, centre: np.ndarray, spread: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Aggregate ``compute_loss_sums`` over the trusted rows and over all rows."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(
            (2, len(pu_learning.compute_loss_sums(np.empty((0, N_FEATURES)), weights)))
        )
        for batch in batches:
            features = build_features(
                _to_signal_matrix(batch["signals"]), centre, spread
            )
            trusted_features = features[
                batch["is_trusted"].to_numpy(zero_copy_only=False)
            ]
            totals += [
                pu_learning.compute_loss_sums(subset, weights)
                for subset in (trusted_features, features)
            ]
        yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.ravel()})

    loss_sums = (
        rows.mapInArrow(sum_partition, "cell bigint, total double")
        .groupBy("cell")
        .sum("total")
    )
    return loss_sums.toArrow().sort_by("cell")["sum(total)"].to_numpy().reshape(2, -1)


def _to_signal_matrix(signal_lists: pa.Array) -> np.ndarray:
    return signal_lists.flatten().to_numpy().reshape(-1, len(SIGNALS)).astype(float)
