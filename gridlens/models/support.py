"""Shared model utilities."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gridlens.storage.table import Table

Task = TypeVar("Task")
Result = TypeVar("Result")

# Limit concurrency because each running fit caches its own binned copy of the training data.
MAX_CONCURRENT_FITS = 6


class ModelNotTrained(ValueError):
    """Raised when no trained model exists or there is no data to train one on."""


def find_latest_model_folder(spark: SparkSession, path: str, model_kind: str) -> str:
    """Return the folder of the latest model saved under ``path``."""
    table = Table(spark, path)
    commits = table.commits()
    if not commits:
        raise ModelNotTrained(
            f"There is no trained {model_kind} in {path}; train one first."
        )
    return table.folder(commits[-1])


def read_model_dataset(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a dataset published with the latest model under ``path``."""
    table = Table(spark, path)
    return spark.read.parquet(table.folder(table.commits()[-1], name))


def fit_concurrently(
    spark: SparkSession, fit_fn: Callable[[Task], Result], tasks: Sequence[Task]
) -> list[Result]:
    """Run independent distributed fits concurrently, since one fit underutilizes the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit_fn), task)
            for task in tasks
        ]
        return [future.result() for future in futures]


def create_summary_df(
    spark: SparkSession, schema: str, **columns: Sequence
) -> DataFrame:
    """Create a small DataFrame of model statistics from columns passed in ``schema`` order."""
    return spark.createDataFrame(pa.table(columns), schema)
