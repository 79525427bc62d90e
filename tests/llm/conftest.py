"""Shared fixtures for the text operator tests."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture
def bystanders(spark) -> dict:
    """Return columns that must pass through despite sharing names with temporary columns."""
    names = [
        "position",
        "document",
        "cut",
        "place",
        "shard",
        "identity",
        "_salt",
        "col",
        "label",
    ]
    return {name: F.lit(name) for name in names} | {
        "a.b": F.create_map(F.lit("k"), F.lit(1))
    }
