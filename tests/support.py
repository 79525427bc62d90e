"""Helpers for building small test tables and comparing job output with reference SQL."""

import importlib.util
import math
from collections.abc import Callable
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from gridlens.models import per_country, split
from gridlens.operators import as_of, clipping, joins, ordering
from gridlens.sources import json_bodies
from gridlens.sources.tables import TABLE_SCHEMAS
from gridlens.storage import layout, store

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# A mean on a rounding boundary can round up or down depending on summation order.
ROUNDING_TOLERANCES = {
    "demand_volatility": {"mean_mw": 0.1},
    "ingest_and_report": {"mean_mw": 0.1},
    "price_production_correlation": {"brent_mean": 0.01, "production_mean": 0.1},
    "eia_correlation_report": {"brent_mean": 0.01, "production_mean": 0.1},
}


def at(iso_timestamp: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=timezone.utc)


# Default values for columns that a test row does not specify.
COLUMN_DEFAULTS = {
    "timestamp": at("2020-01-01"),
    "created_at": at("2024-01-01"),
    "received_at": at("2024-07-01"),
    "fetched_at": at("2024-07-01"),
    "read_at": at("2023-07-03"),
    "country_code": "KEN",
    "metric": "access_pct",
    "source": "worldbank",
    "batch_id": 1,
    "grid_id": 1,
    "indicator": "EG.ELC.ACCS.ZS",
    "dataset": "crude",
    "frequency": "monthly",
    "generation_mw": 4000.0,
    "load_mw": 4500.0,
    "days_since_maintenance": 5,
    "voltage_variance": 2.0,
    "temperature": 30.0,
    "oil_price": 75.0,
    "consecutive_low_gen": 0,
    "outage_24h": 0,
    "needs_estimate": True,
}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from partial rows. The first column defaults to a 1-based row number."""
    columns = [column.split() for column in TABLE_SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
    full_rows = [
        COLUMN_DEFAULTS | {schema.names[0]: row_id} | row
        for row_id, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(full_rows, schema)


def make_input_df(spark, table_name: str, rows: list[dict]) -> DataFrame:
    """Build an input DataFrame from partial rows."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected = df.select(*columns) if columns else df
    return sorted((tuple(row.values()) for row in records(selected)), key=_nulls_first)


def _nulls_first(row: tuple) -> list:
    return [
        (value is not None, value != value, value if value == value else 0)
        for value in row
    ]


def get_query_plan(df: DataFrame) -> str:
    """Return the query plan as printed by ``explain("formatted")``."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def compute_roc_auc(labels, scores) -> float:
    """Compute ROC AUC: the fraction of positive/negative pairs ranked correctly (ties count half)."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    negatives = np.sort(scores[labels == 0])
    positives = scores[labels == 1]
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.sum() / (2 * len(negatives) * len(positives))


@contextmanager
def shrunken_limits(spark):
    """Temporarily lower size thresholds and disable automatic broadcast joins."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    original_conf = {name: spark.conf.get(name) for name in conf_overrides}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordering, "SLICE_BITS", 2)
        patch.setattr(joins, "HOT_KEY_SAMPLE", 0.5)
        patch.setattr(joins, "SMALL_SCAN_BYTES", 0)
        patch.setattr(as_of, "MAX_QUOTES_PER_DAY", 0)
        patch.setattr(clipping, "MAX_VALUES_PER_TASK", 50)
        patch.setattr(split, "BUCKET_BITS", 3)
        patch.setattr(store, "MIN_ROWS_TO_PARTITION", 20)
        patch.setattr(store, "COMMITS_PER_MERGE", 3)
        patch.setattr(layout, "ROWS_PER_FOLDER", 150)
        patch.setattr(layout, "MAX_METRIC_FOLDERS", 3)
        patch.setattr(json_bodies, "LARGE_BODY_BYTES", 0)
        patch.setattr(per_country, "ROWS_PER_BLOCK", 500)
        for name, value in conf_overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                spark.conf.set(name, value)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(query).to_arrow_table()


def get_reference_sql(job: Callable) -> str | None:
    """Return the job's reference SQL query, or None if it has no SQL equivalent."""
    module = f"{job.__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), job.__name__.upper(), None)


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, steps: dict | None = None
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error.

    ``steps`` maps rounded columns to their rounding step. A few values may differ by one step.
    """
    steps = steps or {}
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert len(actual) == len(expected)
    columns = sorted(
        actual.schema.names, key=lambda name: actual[name].type == pa.float64()
    )
    sort_keys = [(name, "ascending") for name in columns]
    n_rounding_diffs = 0
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        for name in columns:
            if not _close(actual_row[name], expected_row[name]):
                assert (
                    name in steps
                ), f"{name} differs: {actual_row} is not {expected_row}"
                assert _close(
                    abs(actual_row[name] - expected_row[name]), steps[name]
                ), f"{actual_row} is not {expected_row}"
                n_rounding_diffs += 1
    assert n_rounding_diffs <= 1 + len(actual) // 50


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_matches_reference_sql(
    result: DataFrame, job: Callable, data_dir: str
) -> None:
    """Assert that a job's result matches its reference SQL run on the same input tables."""
    expected = run_sql(data_dir, get_reference_sql(job))
    assert_same_rows(result.toArrow(), expected, ROUNDING_TOLERANCES.get(job.__name__))
