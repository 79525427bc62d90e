"""The country report parallelizes the sort of a large store. The store holds synthetic data."""

from types import SimpleNamespace

from gridlens import session
from gridlens.operators.offers import cast_to_schema
from gridlens.plans import loads
from gridlens.storage.store import ObservationStore
from tests.test_task_sizes import get_max_stage_tasks


def test_report_task_count_scales_with_store_size(spark, tmp_path, monkeypatch):
    df = spark.range(20_000).selectExpr(
        "id",
        "timestamp_seconds(id) AS timestamp",
        "'NGA' AS country_code",
        "'access_pct' AS metric",
        "(id + 1) / 400 AS value",
    )
    cast_to_schema(df, ["id"]).write.parquet(base_path := str(tmp_path / "base"))
    store = ObservationStore(spark, str(tmp_path / "store"), base_path)
    monkeypatch.setattr(loads, "_load_all", lambda *_: SimpleNamespace(store=store))
    monkeypatch.setattr(session, "SORTED_SCAN_BYTES", 4_000)
    sc = spark.sparkContext
    original_conf = spark.conf.getAll
    sc.setLocalProperty("spark.jobGroup.id", "report")
    try:
        report_df = loads.ingest_and_report(spark, str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert [(row.country_code, row.access_pct) for row in report_df.collect()] == [
        ("NGA", 50.0)
    ]
    assert get_max_stage_tasks(spark, "report") > 4 * sc.defaultParallelism
    assert spark.conf.getAll == original_conf
