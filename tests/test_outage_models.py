"""Tests for the train/test split and the boosted and per-country outage models, using held-out rows."""

import json
import math
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from gridlens.models import outage, per_country, publication, validation
from gridlens.models.split import with_split
from gridlens.models.support import ModelNotTrained
from gridlens.operators.telemetry import FEATURES, with_country, with_features
from gridlens.plans import models, telemetry
from gridlens.sources.tables import read_table
from tests.support import (
    at,
    make_input_df,
    records,
    compute_roc_auc,
    values,
    write_tables,
)


def make_synthetic_readings(n_rows: int) -> list[dict]:
    """Build readings for two grids, with outages at high voltage variance on grid 1 and low on grid 2."""
    variances = np.random.default_rng(1).uniform(0, 10, n_rows)
    return [
        {
            "grid_id": 1 + i % 2,
            "read_at": at("2023-01-01") + timedelta(days=i * 500 // n_rows),
            "voltage_variance": variance,
            "outage_24h": int((variance > 5) != i % 2),
        }
        for i, variance in enumerate(variances)
    ]


@pytest.fixture(scope="module")
def sample_runs(spark, sample_dir):
    """Run the slow training jobs on the sample data concurrently to reduce test time."""

    def run_job(job):
        return job(spark, sample_dir).toPandas()

    jobs = (models.outage_backtest, models.outage_tuning, models.country_outage_models)
    with ThreadPoolExecutor(2) as pool:
        training_future = pool.submit(
            outage.train, read_table(spark, sample_dir, "grid_telemetry")
        )
        return {outage.train: training_future} | {
            job: pool.submit(run_job, job) for job in jobs
        }


@pytest.fixture(scope="module")
def training(sample_runs):
    """Return the training result for the default model, fit once on the sample data."""
    return sample_runs[outage.train].result()


@pytest.fixture(scope="module")
def model_dir(training, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model"))
    training.model.save(path)
    return path


def test_stratified_split_is_exact_and_independent_of_row_order(spark, either_size):
    labels = [0] * 70 + [1] * 30 + [2] * 3 + [3] * 2
    df = make_input_df(
        spark, "grid_telemetry", [{"outage_24h": label} for label in labels]
    )
    assignments = values(
        with_split(df, ["outage_24h"]), "row_id", "outage_24h", "split"
    )
    assert len(assignments) == len(labels)
    assert [label for _, label, split in assignments if split == "test"] == [0] * 14 + [
        1
    ] * 6 + [2]
    shuffled_df = with_split(
        df.orderBy(F.desc("row_id")).repartition(5), ["outage_24h"]
    )
    assert values(shuffled_df, "row_id", "outage_24h", "split") == assignments


def test_split_is_not_biased_by_arrival_order(spark, sample_dir):
    assignments = values(
        telemetry.stratified_split(spark, sample_dir), "row_id", "split"
    )
    for half in np.array_split([split == "test" for _, split in assignments], 2):
        assert 0.17 <= half.mean() <= 0.23


def test_report_metrics_are_computed_on_test_split(spark, sample_dir, training):
    (report,) = records(training.report())
    scored_pdf = training.model.predict(training.rows).toPandas()
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    predicted_outages = test_pdf.probability > 0.5
    actual_outages = test_pdf.outage_24h == 1
    assert report == pytest.approx(
        {
            "precision": actual_outages[predicted_outages].mean(),
            "recall": predicted_outages[actual_outages].mean(),
            "auc_roc": compute_roc_auc(test_pdf.outage_24h, test_pdf.probability),
            "n_train": len(scored_pdf) - len(test_pdf),
            "n_test": sum(
                round(0.2 * size) for size in scored_pdf.outage_24h.value_counts()
            ),
            "outage_rate": scored_pdf.outage_24h.mean(),
        },
        abs=0.0005,
    )
    assert 0.70 <= report["auc_roc"] <= 0.90
    n_readings = read_table(spark, sample_dir, "grid_telemetry").count()
    assert training.n_left_out == n_readings - len(scored_pdf)


def test_loss_curve_ends_at_full_model_log_loss(training):
    curve_pdf = training.loss_curve().toPandas().sort_values("round_no")
    assert curve_pdf.round_no.tolist() == list(range(1, 201))
    scored_pdf = training.model.predict(training.rows).toPandas()
    likelihood = scored_pdf.probability.where(
        scored_pdf.outage_24h == 1, 1 - scored_pdf.probability
    )
    scored_pdf["loss"] = -np.log(likelihood)
    for split, loss in scored_pdf.groupby("split").loss.mean().items():
        assert curve_pdf[f"{split}_log_loss"].iloc[-1] == pytest.approx(loss)
    rate = scored_pdf.outage_24h.mean()
    assert curve_pdf.train_log_loss.iloc[-1] < curve_pdf.train_log_loss.iloc[0]
    assert curve_pdf.test_log_loss.min() < -rate * math.log(rate) - (
        1 - rate
    ) * math.log(1 - rate)


def test_feature_importances_sum_to_one_and_rank_day_of_week_low(
    spark, sample_dir, model_dir
):
    ranking_df = models.feature_importance(spark, sample_dir, model_dir=model_dir)
    positions, names, importances = zip(
        *values(ranking_df, "position", "feature", "importance")
    )
    assert positions == tuple(range(1, 12)) and set(names) == set(FEATURES)
    assert sum(importances) == pytest.approx(1) and list(importances) == sorted(
        importances, reverse=True
    )
    assert {"voltage_variance", "days_since_maintenance"} < set(
        names[: names.index("day_of_week")]
    )


def test_saved_model_reproduces_original_scores(
    spark, sample_dir, training, model_dir, tmp_path
):
    scores = models.outage_score(
        spark, sample_dir, model_dir=model_dir, scores_dir=str(tmp_path)
    )
    scores = scores.toPandas().set_index("row_id")
    original_pdf = training.model.predict(training.rows).toPandas().set_index("row_id")
    assert scores.probability[original_pdf.index].equals(original_pdf.probability)
    assert len(scores) > len(original_pdf) and scores.probability.between(0, 1).all()
    assert compute_roc_auc(original_pdf.outage_24h, original_pdf.probability) >= 0.72
    assert original_pdf.probability.mean() == pytest.approx(
        original_pdf.outage_24h.mean(), abs=0.05
    )
    written_df = spark.read.parquet(f"{tmp_path}/*/rows")
    assert written_df.dropna(subset=["action", "scored_at"]).count() == len(scores)


def test_scenarios_with_missing_features_are_returned_unscored(
    spark, sample_dir, model_dir
):
    scenarios_pdf = (
        read_table(spark, sample_dir, "scenarios").toPandas().set_index("scenario_id")
    )
    scored_pdf = models.scenario_scores(
        spark, sample_dir, model_dir=model_dir
    ).toPandas()
    scored_pdf = scored_pdf.set_index("scenario_id").loc[scenarios_pdf.index]
    is_complete = np.isfinite(scenarios_pdf[list(FEATURES)]).all(axis=1)
    assert not is_complete.all() and scored_pdf.is_scored.equals(is_complete)
    for column in ("probability", "risk_score", "risk_level"):
        assert scored_pdf[column].notna().equals(is_complete)
    is_unstable = scenarios_pdf.voltage_variance > 5
    assert (
        scored_pdf.probability[is_unstable].mean()
        > scored_pdf.probability[~is_unstable].mean()
    )


def test_imputation_scores_incomplete_rows_without_changing_other_scores(
    spark, sample_dir, model_dir
):
    tables_by_job = {
        models.outage_score: "grid_telemetry",
        models.scenario_scores: "scenarios",
    }
    for job, table in tables_by_job.items():
        key = read_table(spark, sample_dir, table).columns[0]
        default_scores, imputed_scores = (
            dict(
                values(
                    job(spark, sample_dir, model_dir=model_dir, **options),
                    key,
                    "probability",
                )
            )
            for options in ({}, {"fill_missing": True})
        )
        assert len(imputed_scores) == read_table(spark, sample_dir, table).count()
        assert all(0 <= probability <= 1 for probability in imputed_scores.values())
        assert {
            item for item in default_scores.items() if item[1] is not None
        } < imputed_scores.items()


def test_feature_effects_match_saved_model_predictions(
    spark, sample_dir, training, model_dir
):
    explained_pdf = models.outage_explain(
        spark, sample_dir, model_dir=model_dir
    ).toPandas()
    explained_pdf = explained_pdf.set_index("row_id").sort_index()
    readings_df = with_features(read_table(spark, sample_dir, "grid_telemetry"))
    scored_pdf = (
        training.model.predict(readings_df)
        .where("is_scored")
        .toPandas()
        .set_index("row_id")
    )
    assert np.allclose(
        explained_pdf.probability,
        scored_pdf.probability.sort_index(),
        rtol=0,
        atol=1e-12,
    )
    assert np.allclose(explained_pdf.base_log_odds, explained_pdf.log_odds.mean())

    effects_pdf = explained_pdf[[f"{name}_effect" for name in FEATURES]].set_axis(
        FEATURES, axis=1
    )
    assert np.allclose(
        effects_pdf.sum(axis=1), explained_pdf.log_odds - explained_pdf.base_log_odds
    )
    drivers = (
        effects_pdf.sort_index(axis=1).idxmax(axis=1).where(effects_pdf.max(axis=1) > 0)
    )
    assert drivers.fillna("").tolist() == explained_pdf.main_driver.fillna("").tolist()
    for name in ("voltage_variance", "generation_gap", "days_since_maintenance"):
        assert effects_pdf[name].rank().corr(scored_pdf[name].rank()) > 0.4


def test_unused_features_have_zero_effect(spark, tmp_path, empty_dir):
    data_dir = write_tables(tmp_path, grid_telemetry=make_synthetic_readings(400)[::2])
    job_kwargs = {"model_dir": f"{tmp_path}/model"}
    models.outage_train(spark, data_dir, **job_kwargs, rounds=2, max_depth=2)
    explained_df = models.outage_explain(spark, data_dir, **job_kwargs)
    assert set(values(explained_df, "temperature_effect", "load_mw_effect")) == {
        (0.0, 0.0)
    }
    at_risk_df = explained_df.where("probability > 0.5")
    assert set(values(at_risk_df, "main_driver")) == {("voltage_variance",)}
    assert values(models.outage_explain(spark, empty_dir, **job_kwargs)) == []


def test_published_datasets_are_consistent(spark, sample_dir, training, tmp_path):
    readings_df, scenarios_df = (
        read_table(spark, sample_dir, name) for name in ("grid_telemetry", "scenarios")
    )
    datasets = publication.publish_model(
        training, readings_df, scenarios_df, str(tmp_path)
    )
    combined_pdf = (
        publication.combine_datasets(datasets).toPandas().set_index(["dataset", "item"])
    )
    assert combined_pdf.index.is_unique
    labels = readings_df.toPandas().set_index("row_id").outage_24h.rename(index=str)
    scored_pdf = combined_pdf.loc["reading"].assign(label=labels)
    for split, group in scored_pdf.groupby("split"):
        loss = -np.log(group.value.where(group.label == 1, 1 - group.value)).mean()
        assert combined_pdf.value[f"{split}_loss", "200"] == pytest.approx(
            loss, abs=1e-6
        )
        assert combined_pdf.value["report", f"n_{split}"] == len(group)
    assert combined_pdf.loc["importance"].value.sum() == pytest.approx(1)
    predictions_pdf = combined_pdf.loc["scenario"].drop(columns="split")
    assert (
        len(predictions_pdf) == scenarios_df.count()
        and predictions_pdf.value.isna().any()
    )
    assert predictions_pdf.notna().eq(predictions_pdf.value.notna(), axis=0).all().all()
    assert (
        outage.OutageModel.load(spark, str(tmp_path)).settings
        == training.model.settings
    )


def test_published_model_preserves_config_and_loss_curve(spark, tmp_path):
    data_dir = write_tables(tmp_path, grid_telemetry=make_synthetic_readings(400)[::2])
    job_kwargs = {"model_dir": f"{tmp_path}/model"}
    hyperparams = {"rounds": 2, "max_depth": 2, "positive_weight": 3}
    published_df = models.outage_model_publish(
        spark, data_dir, **job_kwargs, **hyperparams
    )
    config = outage.OutageModel.load(spark, job_kwargs["model_dir"]).settings
    assert config == outage.BoostingConfig(**hyperparams, partitions=1)
    curve_df = models.outage_loss_curve(spark, data_dir, **job_kwargs)
    published_losses = values(published_df.where("dataset = 'test_loss'"), "value")
    assert np.allclose(values(curve_df, "test_log_loss"), published_losses)
    write_tables(tmp_path, grid_telemetry=make_synthetic_readings(300)[::2])
    with pytest.raises(ValueError, match="other readings"):
        models.outage_loss_curve(spark, data_dir, **job_kwargs)


def predictions_in_three_partitions(spark) -> list[float]:
    usable_df = outage.filter_usable_rows(
        make_input_df(spark, "grid_telemetry", make_synthetic_readings(900))
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(outage, "MIN_ROWS_PER_TASK", 300)
        model = outage.OutageModel.fit(
            usable_df, outage.BoostingConfig(rounds=2, max_depth=2)
        )
    assert model.settings.partitions == 3
    return [
        probability
        for _, probability in values(model.predict(usable_df), "row_id", "probability")
    ]


def test_model_is_independent_of_core_count(spark):
    script = (
        f"from gridlens.session import build_session; import {__name__} as test\n"
        "print(test.predictions_in_three_partitions(build_session(local_cores=2)))"
    )
    repo_root = Path(__file__).parents[1]
    two_core_output = subprocess.check_output(
        [sys.executable, "-c", script], cwd=repo_root, timeout=600
    )
    assert json.loads(
        two_core_output.splitlines()[-1]
    ) == predictions_in_three_partitions(spark)


def test_scenarios_are_filtered_by_name(spark, awkward_dir, model_dir):
    names = ["nigeria_normal", "nigeria_crise", "typical_day", "no_such_scenario"]
    scored_df = models.scenario_scores(
        spark, awkward_dir, model_dir=model_dir, names=names, presets=True, full=True
    )
    assert (
        scored_df.dropna(subset=["probability_text", "action", "gap_mw"]).count() == 3
    )
    probabilities = dict(values(scored_df, "scenario", "probability"))
    assert set(probabilities) == set(names[:3])
    assert probabilities["nigeria_crise"] > probabilities["nigeria_normal"]


@pytest.mark.parametrize(
    "job",
    [
        models.outage_score,
        models.outage_explain,
        models.feature_importance,
        models.scenario_scores,
        models.anomaly_detect,
    ],
)
def test_jobs_raise_without_trained_model(spark, awkward_dir, tmp_path, job):
    with pytest.raises(ModelNotTrained, match="train one first"):
        job(spark, awkward_dir, model_dir=str(tmp_path))


def test_retrained_model_supersedes_saved_model(
    spark, awkward_dir, empty_dir, tmp_path
):
    for rounds in (1, 2):
        models.outage_train(spark, awkward_dir, model_dir=str(tmp_path), rounds=rounds)
    usable_df = outage.filter_usable_rows(
        read_table(spark, awkward_dir, "grid_telemetry")
    )
    assert (
        len(outage.OutageModel.load(spark, str(tmp_path)).log_loss_by_round(usable_df))
        == 2
    )
    assert values(models.outage_score(spark, empty_dir, model_dir=str(tmp_path))) == []


def test_training_raises_without_usable_readings(spark):
    unusable_df = make_input_df(
        spark, "grid_telemetry", [{"outage_24h": None}, {"load_mw": math.inf}]
    )
    with pytest.raises(ModelNotTrained, match="no usable reading"):
        outage.train(unusable_df)


def test_held_out_rows_do_not_leak_into_training(spark):
    config = outage.BoostingConfig(rounds=2, max_depth=2)
    readings = make_synthetic_readings(400)[::2]
    baseline = outage.train(make_input_df(spark, "grid_telemetry", readings), config)
    for (row_id,) in values(baseline.rows.where("split = 'test'"), "row_id"):
        readings[row_id - 1]["voltage_variance"] *= -3
    perturbed = outage.train(make_input_df(spark, "grid_telemetry", readings), config)
    assert values(perturbed.model.predict(baseline.rows)) == values(
        baseline.model.predict(baseline.rows)
    )


def test_backtest_training_cutoff_is_one_day_before_quarter(spark):
    readings = make_synthetic_readings(1000)[::2]
    readings += [{"read_at": at("2023-12-31 00:00:01")}, {"read_at": at("2024-08-01")}]
    backtest_df = validation.backtest(
        make_input_df(spark, "grid_telemetry", readings),
        settings=outage.BoostingConfig(rounds=2, max_depth=2),
    )
    assert values(backtest_df, "quarter_start", "n_train", "n_test") == [
        (date(2024, 1, 1), 365, 91),
        (date(2024, 4, 1), 457, 44),
    ]
    assert min(values(backtest_df, "auc_roc")) > (0.95,)


def test_backtest_auc_on_sample_data_is_in_expected_range(sample_runs):
    backtest_pdf = sample_runs[models.outage_backtest].result()
    assert len(backtest_pdf) == 4 and 0.70 <= backtest_pdf.auc_roc.mean() <= 0.90


def test_tuning_flags_one_best_trial_and_positive_weight_increases_recall(
    sample_runs, training
):
    trials_pdf = (
        sample_runs[models.outage_tuning]
        .result()
        .set_index(["max_depth", "positive_weight"])
    )
    assert trials_pdf.mean_auc.between(0.70, 0.90).all()
    assert (trials_pdf.n_rows == training.n_train + training.n_test).all()
    assert trials_pdf.index[trials_pdf.is_best].tolist() == [
        trials_pdf.mean_auc.idxmax()
    ]
    assert all(
        trials_pdf.mean_recall[depth, 3] > trials_pdf.mean_recall[depth, 1]
        for depth in (3, 6)
    )


def test_country_models_learn_country_specific_patterns(spark, either_size, tmp_path):
    too_few_outages = [{"grid_id": 3, "outage_24h": int(i < 49)} for i in range(200)]
    null_country_rows = [row | {"grid_id": 4} for row in make_synthetic_readings(300)]
    readings_df = make_input_df(
        spark,
        "grid_telemetry",
        make_synthetic_readings(3000) + too_few_outages + null_country_rows,
    )
    grids_df = make_input_df(
        spark, "grids", [{"country_code": code} for code in ("A", "B", "C", None)]
    )
    report_df = per_country.train(readings_df, grids_df, str(tmp_path))
    metrics = values(report_df, "country_code", "n_train", "n_test", "auc_roc")
    assert [row[:3] for row in metrics] == [("A", 1200, 300), ("B", 1200, 300)]
    assert min(row[3] for row in metrics) > 0.99

    loaded_models = per_country.load(spark, str(tmp_path))
    scored_df = per_country.predict(
        loaded_models, with_country(outage.filter_usable_rows(readings_df), grids_df)
    )
    assert (
        scored_df.where("(probability > 0.5) = (outage_24h = 1)").count() > 0.98 * 3000
    )


def test_country_model_is_independent_of_block_count(spark, monkeypatch):
    readings_df = make_input_df(
        spark, "grid_telemetry", make_synthetic_readings(2000)[::2]
    )
    train_df = outage.filter_usable_rows(readings_df).withColumn(
        "country_code", F.lit("A")
    )
    fitted_weights = []
    for n_blocks in (1, 2, 10):
        monkeypatch.setattr(per_country, "ROWS_PER_BLOCK", 1000 // n_blocks)
        fitted_weights.append(per_country.fit(train_df).first().weights)
    assert np.ptp(fitted_weights, axis=0).max() < 1e-6


def test_country_fit_functions_unpickle_without_gridlens_installed(tmp_path):
    payload = cloudpickle.dumps(
        [per_country._fit_block, per_country._sum_block, per_country._apply_newton_step]
    )
    script = "import pickle, sys; sys.modules['gridlens'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )


def test_country_model_auc_on_sample_data_is_in_expected_range(sample_runs):
    report_pdf = sample_runs[models.country_outage_models].result()
    assert 0.68 <= np.average(report_pdf.auc_roc, weights=report_pdf.n_test) <= 0.90
