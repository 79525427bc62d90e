"""Out-of-sample evaluation of outage models: backtesting and hyperparameter tuning."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import utc
from gridlens.functions.risk import LABEL, is_outage
from gridlens.models.imputation import Imputer
from gridlens.models.metrics import evaluate
from gridlens.models.outage import (
    QUICK,
    BoostingConfig,
    OutageModel,
    filter_usable_rows,
)
from gridlens.models.support import fit_concurrently
from gridlens.operators.telemetry import FEATURES
from gridlens.storage.scratch import materialize


def backtest(
    telemetry: DataFrame, year: int = 2024, settings: BoostingConfig = QUICK
) -> DataFrame:
    """For each quarter of ``year``, train on earlier data and report metrics on that quarter.

    Training data ends 24 hours before the quarter, since later labels are unknown when it begins.
    A quarter is skipped unless its training and test sets each contain both classes.
    """
    spark = telemetry.sparkSession
    df = materialize(
        filter_usable_rows(telemetry).select("row_id", "read_at", *FEATURES, LABEL)
    )
    quarters = [date(year, month, 1) for month in (1, 4, 7, 10)]

    def is_train(quarter: date) -> Column:
        return F.col("read_at") <= utc.timestamp_literal(quarter - timedelta(days=1))

    def is_test(quarter: date) -> Column:
        return F.trunc(utc.day("read_at"), "quarter") == quarter

    def has_both_labels(in_period: Column) -> Column:
        return F.bool_or(in_period & is_outage()) & F.bool_or(in_period & ~is_outage())

    def train_size_if_testable(quarter: date) -> Column:
        is_testable = has_both_labels(is_train(quarter)) & has_both_labels(
            is_test(quarter)
        )
        return F.when(is_testable, F.count_if(is_train(quarter)))

    n_train = dict(
        zip(quarters, df.agg(*map(train_size_if_testable, quarters)).first())
    )
    imputers = dict(
        zip(quarters, Imputer.fit_each(df, FEATURES, [*map(is_train, quarters)]))
    )

    def fit_predict(quarter: date) -> DataFrame:
        model = OutageModel.fit(
            df.filter(is_train(quarter)), settings, imputer=imputers[quarter]
        )
        scored_df = model.predict(df.filter(is_test(quarter)))
        return scored_df.select(
            F.lit(quarter), F.lit(n_train[quarter]), LABEL, "probability"
        )

    empty_df = spark.createDataFrame(
        [], f"quarter_start date, n_train bigint, {LABEL} int, probability double"
    )
    scored_dfs = fit_concurrently(
        spark, fit_predict, [start for start in quarters if n_train[start]]
    )
    n_test = F.col("n_positive") + F.col("n_negative")
    return evaluate(
        reduce(DataFrame.union, scored_dfs, empty_df), ["quarter_start", "n_train"]
    ).select(
        "quarter_start",
        "n_train",
        n_test.alias("n_test"),
        (F.col("n_positive") / n_test).alias("outage_rate"),
        "auc_roc",
        "precision",
        "recall",
    )


def tune(
    telemetry: DataFrame,
    depths: Sequence[int] = (3, 6),
    positive_weights: Sequence[int] = (1, 3),
    n_folds: int = 3,
    settings: BoostingConfig = QUICK,
) -> DataFrame:
    """Grid-search tree depth and positive class weight, cross-validating on the same random folds.

    The best combination has the highest mean ROC AUC; ties go to the simpler model.
    """
    fold_id = F.pmod(F.xxhash64(F.lit(settings.seed), "row_id"), F.lit(n_folds))
    usable_df = filter_usable_rows(telemetry).select("row_id", *FEATURES, LABEL)
    df = materialize(usable_df.withColumn("fold", fold_id))
    param_cols = ["max_depth", "positive_weight"]
    train_dfs = [df.filter(F.col("fold") != test_fold) for test_fold in range(n_folds)]
    imputers = [Imputer.fit(train_df, FEATURES) for train_df in train_dfs]

    def fit_predict(trial: tuple[int, int, int]) -> DataFrame:
        depth, weight, test_fold = trial
        trial_settings = replace(settings, max_depth=depth, positive_weight=weight)
        model = OutageModel.fit(
            train_dfs[test_fold], trial_settings, imputer=imputers[test_fold]
        )
        return (
            model.predict(df.filter(F.col("fold") == test_fold))
            .withColumns({"max_depth": F.lit(depth), "positive_weight": F.lit(weight)})
            .select(*param_cols, "fold", LABEL, "probability")
        )

    # Schedule the deepest trees first because they take longest to train.
    trials = list(
        product(sorted(depths, reverse=True), positive_weights, range(n_folds))
    )
    scored_df = reduce(
        DataFrame.union, fit_concurrently(df.sparkSession, fit_predict, trials)
    )
    # An unpartitioned window is safe here: there is one row per hyperparameter combination.
    rank_window = Window.orderBy(F.desc_nulls_last("mean_auc"), *param_cols)
    return (
        evaluate(scored_df, [*param_cols, "fold"])
        .groupBy(*param_cols)
        .agg(
            F.sum(F.col("n_positive") + F.col("n_negative")).alias("n_rows"),
            F.avg("auc_roc").alias("mean_auc"),
            F.avg("recall").alias("mean_recall"),
        )
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
    )
