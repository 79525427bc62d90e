"""Gradient-boosted trees that predict an outage within 24 hours of a reading."""

import json
import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions import risk
from gridlens.functions.numbers import all_finite, round_even
from gridlens.models.boosting import BoostingConfig, train_boosted_trees
from gridlens.models.imputation import Imputer, n_missing
from gridlens.models.metrics import evaluate
from gridlens.models.split import SEED, TEST, TRAIN, part, with_split
from gridlens.models.support import (
    ModelNotTrained,
    find_latest_model_folder,
    create_summary_df,
)
from gridlens.models.trees import Tree, log_loss_by_round, log_odds, read_trees
from gridlens.operators.telemetry import FEATURES, has_all_features, with_features
from gridlens.storage.files import StoragePath
from gridlens.storage.scratch import (
    materialize,
    new_scratch_path,
    scratch_scope,
    get_shared_dir,
)
from gridlens.storage.table import EVERYTHING, Table

log = logging.getLogger(__name__)

# Size bounds for the tasks that sort and bin the training rows.
MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 2_000_000
MAX_SMALL_TASKS = 64
# MLlib traverses the trees row by row. Above this many steps per row, NumPy batches are faster.
MAX_STEPS_ROW_BY_ROW = 300

STANDARD = BoostingConfig()
# Fewer rounds and a higher learning rate, for jobs that fit several models or refit often.
QUICK = BoostingConfig(rounds=20, max_depth=3, rate=0.3)


def filter_usable_rows(
    telemetry: DataFrame, incomplete_rows: bool = False
) -> DataFrame:
    """Return labelled readings, requiring finite features unless ``incomplete_rows`` is set."""
    labelled_df = with_features(telemetry).filter(risk.is_labelled())
    return labelled_df if incomplete_rows else labelled_df.filter(has_all_features())


def with_answers(scored: DataFrame) -> DataFrame:
    """Add control room columns: formatted percentage, recommended action, key inputs and timestamp.

    For unscored rows, all of these are null except the timestamp.
    """
    source_columns = {
        name: name for name in ("generation_mw", "load_mw", "temperature")
    }
    source_columns["gap_mw"] = "generation_gap"
    return scored.withColumns(
        {
            "probability_text": risk.format_percent("risk_score"),
            "action": risk.recommended_action("risk_level"),
            **{
                name: F.when(F.col("is_scored"), F.col(source))
                for name, source in source_columns.items()
            },
            "scored_at": F.current_timestamp(),
        }
    )


def _checksum() -> Column:
    return F.bit_xor(F.xxhash64("row_id"))


def _feature_vector(features: Sequence[Column]) -> Column:
    metadata = {"ml_attr": {"num_attrs": len(features)}}
    return array_to_vector(F.array(*features)).alias("features", metadata=metadata)


def _build_training_examples(
    df: DataFrame, imputer: Imputer, positive_weight: int
) -> DataFrame:
    weight = F.when(risk.is_outage(), float(positive_weight)).otherwise(1.0)
    label = F.col(risk.LABEL).cast("double").alias("label")
    return df.select(_feature_vector(imputer.filled), label, weight.alias("weight"))


def _select_imputed_with_label(df: DataFrame, imputer: Imputer) -> DataFrame:
    imputed_columns = (
        column.alias(name) for name, column in zip(imputer.medians, imputer.filled)
    )
    return df.select(*imputed_columns, risk.LABEL)


def _fit_single_partition(
    train_df: DataFrame, settings: BoostingConfig
) -> GBTClassificationModel:
    """Fit with MLlib, as block processing in ``train_boosted_trees`` gains nothing on one partition."""
    # MLlib needs a checkpoint directory to truncate the ensemble's lineage.
    get_shared_dir(train_df.sparkSession)
    classifier = GBTClassifier(
        maxIter=settings.rounds,
        maxDepth=settings.max_depth,
        stepSize=settings.rate,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.feature_share)),
        minInstancesPerNode=settings.min_leaf_rows,
        weightCol="weight",
        seed=settings.seed,
    )
    return classifier.fit(train_df)


class OutageModel:
    """A fitted ensemble with its settings, its imputer for missing features and a checksum of
    its training row IDs."""

    def __init__(
        self,
        spark: SparkSession,
        trees: GBTClassificationModel,
        settings: BoostingConfig,
        imputer: Imputer,
        checksum: int,
    ):
        self._spark = spark
        self._trees = trees
        self.settings = settings
        self.imputer = imputer
        self.features = tuple(imputer.medians)
        self.checksum = checksum

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        settings: BoostingConfig = STANDARD,
        features: Sequence[str] = FEATURES,
        imputer: Imputer | None = None,
    ) -> "OutageModel":
        """Fit on all rows of ``df``, which must contain ``row_id``, the label and the features.

        Pass an ``imputer`` already fitted on the same rows and features to reuse it across fits.
        """
        spark = df.sparkSession
        n_rows, n_outages, n_labelled, checksum = df.agg(
            F.count("*"),
            F.count_if(risk.is_outage()),
            F.count_if(risk.is_labelled()),
            _checksum(),
        ).first()
        if n_rows == 0:
            raise ModelNotTrained(
                "There is no usable reading to train the outage model on."
            )
        if n_labelled < n_rows:
            raise ValueError(
                f"{n_rows - n_labelled} training rows have no label of 0 or 1."
            )
        n_partitions = settings.partitions or max(
            math.ceil(n_rows / MAX_ROWS_PER_TASK),
            min(math.ceil(n_rows / MIN_ROWS_PER_TASK), MAX_SMALL_TASKS),
        )
        # Sampling depends on row position, so a recomputed partition must have the same order.
        sorted_df = df.repartition(n_partitions, "row_id").sortWithinPartitions(
            "row_id"
        )
        settings = replace(settings, partitions=n_partitions)
        imputer = imputer or Imputer.fit(df, features)
        if n_partitions == 1:
            trees = _fit_single_partition(
                _build_training_examples(sorted_df, imputer, settings.positive_weight),
                settings,
            )
        else:
            trees = train_boosted_trees(
                _select_imputed_with_label(sorted_df, imputer),
                n_rows,
                n_outages,
                settings,
            )
        return cls(spark, trees, settings, imputer, checksum)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OutageModel":
        """Load the latest model under ``path``, or raise ``ModelNotTrained`` if there is none."""
        model_dir = find_latest_model_folder(spark, path, "outage model")
        metadata = json.loads(
            StoragePath(spark, f"{model_dir}/training.json").read_text()
        )
        if "imputer" not in metadata:
            raise ModelNotTrained(
                f"The model in {path} has no imputer; train it again."
            )
        settings = BoostingConfig(**metadata["settings"])
        imputer = Imputer(**metadata["imputer"])
        return cls(
            spark,
            GBTClassificationModel.load(model_dir),
            settings,
            imputer,
            metadata["checksum"],
        )

    def save(self, path: str, **datasets: DataFrame) -> None:
        """Publish this model and any ``datasets`` as a new version that replaces earlier ones."""
        table = Table(self._spark, path)
        commit = table.begin(replaces=EVERYTHING)
        self._trees.save(table.folder(commit))
        metadata = {"settings": asdict(self.settings), "imputer": asdict(self.imputer)}
        metadata_json = json.dumps(metadata | {"checksum": self.checksum})
        StoragePath(self._spark, f"{table.folder(commit)}/training.json").create(
            metadata_json
        )
        for name, df in datasets.items():
            df.write.parquet(table.folder(commit, name))
        table.publish(commit)

    def predict(self, df: DataFrame, fill_missing: bool = False) -> DataFrame:
        """Add ``is_scored`` and, where all features are finite, the outage ``probability``.

        With ``fill_missing``, missing features are imputed and every row is scored.
        """
        if fill_missing:
            is_scored = F.lit(True)
            features = self.imputer.filled
        else:
            # Incomplete rows get a null probability, so the fill value does not matter.
            is_scored = all_finite(*self.features)
            features = [F.coalesce(name, F.lit(0.0)) for name in self.features]
        return self._with_chance(df, features).select(
            *df.columns,
            is_scored.alias("is_scored"),
            F.when(is_scored, F.col("_chance")).alias("probability"),
        )

    def score(self, df: DataFrame, fill_missing: bool = False) -> DataFrame:
        """Run ``predict`` and derive ``risk_score`` and ``risk_level`` from the probability."""
        return (
            self.predict(df, fill_missing)
            .withColumn("risk_score", risk.risk_score("probability"))
            .withColumn("risk_level", risk.risk_level("risk_score"))
        )

    def feature_importance(self) -> DataFrame:
        """Return each feature's fraction of the total split gain, ranked in descending order."""
        gains = self._trees.featureImportances.toArray()
        # Fall back to uniform importances when the trees have no splits.
        importances = gains / gains.sum() if gains.any() else gains + 1 / len(gains)
        ranked = sorted(
            zip(self.features, importances), key=lambda entry: (-entry[1], entry[0])
        )
        return create_summary_df(
            self._spark,
            "feature string, importance double, position int",
            feature=[name for name, _ in ranked],
            importance=[importance for _, importance in ranked],
            position=range(1, len(ranked) + 1),
        )

    def log_loss_by_round(self, df: DataFrame) -> list[float]:
        """Compute the mean log loss of labelled rows after each boosting round, in one pass."""
        return log_loss_by_round(
            self._tree_arrays, _select_imputed_with_label(df, self.imputer)
        )

    def _with_chance(self, df: DataFrame, features: Sequence[Column]) -> DataFrame:
        if self.settings.rounds * self.settings.max_depth > MAX_STEPS_ROW_BY_ROW:
            odds = F.exp(log_odds(self._tree_arrays, features))
            return df.withColumn("_chance", 1 - 1 / (1 + odds))
        output_params = {
            self._trees.probabilityCol: "chances",
            self._trees.rawPredictionCol: "",
            self._trees.predictionCol: "",
        }
        scored = self._trees.transform(
            df.select("*", _feature_vector(features)), output_params
        )
        return scored.withColumn("_chance", vector_to_array(F.col("chances"))[1])

    @cached_property
    def _tree_arrays(self) -> list[Tree]:
        # MLlib only exposes tree nodes through the saved model.
        with scratch_scope():
            model_dir = new_scratch_path(self._spark, "trees")
            self._trees.save(model_dir)
            return read_trees(self._spark, model_dir)


@dataclass(frozen=True)
class TrainingRun:
    """A fitted model and its train/test split of usable readings."""

    model: OutageModel
    rows: DataFrame
    n_train: int
    n_test: int
    n_outages: int
    n_left_out: int

    def report(self) -> DataFrame:
        """Return one row with test precision, recall and ROC AUC, split sizes and outage rate."""
        metrics_df = evaluate(self._held_out())
        outage_rate = self.n_outages / (self.n_train + self.n_test)
        return metrics_df.select(
            *(
                round_even(name, 3).alias(name)
                for name in ("precision", "recall", "auc_roc")
            ),
            *self._sizes(),
            round_even(F.lit(outage_rate), 3).alias("outage_rate"),
        )

    def report_by_completeness(self) -> DataFrame:
        """Return test row count, precision, recall and ROC AUC, grouped by feature completeness."""
        scored = self._held_out().withColumn("is_complete", n_missing(FEATURES) == 0)
        return evaluate(scored, ["is_complete"]).select(
            "is_complete",
            (F.col("n_positive") + F.col("n_negative")).alias("n_test"),
            *(
                round_even(name, 3).alias(name)
                for name in ("precision", "recall", "auc_roc")
            ),
        )

    def loss_curve(self) -> DataFrame:
        """Return the training and test log loss after each boosting round."""
        train_loss = self.model.log_loss_by_round(part(self.rows, TRAIN))
        test_loss = [None] * len(train_loss)
        if self.n_test:
            test_loss = self.model.log_loss_by_round(part(self.rows, TEST))
        curve_df = create_summary_df(
            self.rows.sparkSession,
            "round_no int, train_log_loss double, test_log_loss double",
            round_no=range(1, len(train_loss) + 1),
            train_log_loss=train_loss,
            test_log_loss=test_loss,
        )
        return curve_df.select(
            "round_no", *self._sizes(), "train_log_loss", "test_log_loss"
        )

    def _held_out(self) -> DataFrame:
        return self.model.predict(part(self.rows, TEST), fill_missing=True)

    def _sizes(self) -> list[Column]:
        sizes = {"n_train": self.n_train, "n_test": self.n_test}
        return [F.lit(size).cast("bigint").alias(name) for name, size in sizes.items()]


def train(telemetry: DataFrame, settings: BoostingConfig = STANDARD) -> TrainingRun:
    """Derive features, hold out a label-stratified sample of usable rows and fit on the rest."""
    split_df, *counts = _split(telemetry, settings)
    return TrainingRun(
        OutageModel.fit(part(split_df, TRAIN), settings), split_df, *counts
    )


def restore_training_run(telemetry: DataFrame, model: OutageModel) -> TrainingRun:
    """Reproduce a saved model's train/test split without refitting.

    Raises ``ValueError`` if the training row checksum does not match the model's, since splitting
    different readings could leak training rows into the test set.
    """
    split_df, *counts = _split(telemetry, model.settings)
    if part(split_df, TRAIN).agg(_checksum()).first()[0] != model.checksum:
        raise ValueError("The model was trained on other readings than these.")
    return TrainingRun(model, split_df, *counts)


def _split(
    telemetry: DataFrame, settings: BoostingConfig
) -> tuple[DataFrame, int, int, int, int]:
    usable_df = filter_usable_rows(telemetry, settings.incomplete_rows)
    usable_df = usable_df.select("row_id", *FEATURES, risk.LABEL)
    split_df = materialize(
        with_split(usable_df, [risk.LABEL], settings.test_share, settings.seed)
    )
    n_usable, n_test, n_outages = split_df.agg(
        F.count("*"), F.count_if(F.col("split") == TEST), F.count_if(risk.is_outage())
    ).first()
    n_excluded = telemetry.count() - n_usable
    log.info(
        "%d readings are usable; %d lack a feature or a label", n_usable, n_excluded
    )
    return split_df, n_usable - n_test, n_test, n_outages, n_excluded
