"""Tests for prefetching per-node feature subsets. All readings are synthetic."""

from gridlens.models import boosting
from gridlens.models.outage import BoostingConfig, OutageModel
from tests.test_boosting import FEATURES, readings


def test_all_feature_subsets_are_requested_before_first_tree_is_grown(
    spark, monkeypatch
):
    calls = []

    def make_spy(name: str):
        original = getattr(boosting, name)
        return lambda *args: calls.append(name) or original(*args)

    for name in ("_fetched_ahead", "_grow"):
        monkeypatch.setattr(boosting, name, make_spy(name))
    OutageModel.fit(
        readings(spark, 300),
        BoostingConfig(rounds=3, max_depth=1, partitions=2),
        FEATURES,
    )
    assert calls == ["_fetched_ahead"] * 3 + ["_grow"] * 3
