"""Tests for filtering readings to valid training rows. All data is synthetic."""

from datetime import datetime

from gridlens.models.outage import filter_usable_rows
from gridlens.sources.tables import TABLE_SCHEMAS
from tests.support import get_query_plan


def test_filters_usable_rows_without_computing_date_features(spark):
    noon = datetime(2024, 7, 1, 12)
    cases = [
        (noon, 1.0, 2.0),
        (None, 1.0, 2.0),
        (noon, None, 2.0),
        (noon, -1e308, 1e308),
    ]
    rows = [
        (row_id, 1, read_at, noon, generation, load, 3, 1.0, 30.0, 80.0, 0, 1)
        for row_id, (read_at, generation, load) in enumerate(cases)
    ]
    ids_df = filter_usable_rows(
        spark.createDataFrame(rows, TABLE_SCHEMAS["grid_telemetry"])
    ).select("row_id")
    assert "month(" not in get_query_plan(ids_df)
    assert [row.row_id for row in ids_df.collect()] == [0]
