"""Helpers for locating and reading the observations in a data directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators.selection import ObservationRequest
from gridlens.sources.tables import has_table, read_table, get_table_path
from gridlens.storage.files import StoragePath
from gridlens.storage.scratch import resolve_output_dir
from gridlens.storage.store import ObservationStore


def resolve_store_folder(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> str | None:
    """Resolve the store path used for both reads and loads.

    Returns ``store_dir`` if given, then ``<data_dir>/store`` if it exists, otherwise ``None``.
    """
    default_path = f"{data_dir}/store"
    return store_dir or (
        default_path if StoragePath(spark, default_path).exists() else None
    )


def find_existing_store(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> ObservationStore | None:
    """Return the existing store, or ``None`` if no load has created one yet."""
    store_path = resolve_store_folder(spark, data_dir, store_dir)
    return (
        store
        if store_path and (store := ObservationStore(spark, store_path)).exists()
        else None
    )


def read_observations(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    requests: Iterable[ObservationRequest] = (),
) -> DataFrame:
    """Read the store if it exists, otherwise the ``observations`` table in ``data_dir``.

    ``requests`` is a pruning hint: when given, rows that match no request may be omitted.
    """
    store = find_existing_store(spark, data_dir, store_dir)
    return (
        store.read(*requests) if store else read_table(spark, data_dir, "observations")
    )


def read_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the grid telemetry table from ``data_dir``."""
    return read_table(spark, data_dir, "grid_telemetry")


def open_store(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> ObservationStore:
    """Open the target store, seeding a new one from the ``observations`` table if present."""
    store_path = resolve_output_dir(
        spark, resolve_store_folder(spark, data_dir, store_dir), "store"
    )
    store = ObservationStore(spark, store_path)
    if store.exists() or not has_table(spark, data_dir, "observations"):
        return store
    return ObservationStore(
        spark, store_path, base=get_table_path(data_dir, "observations")
    )
