"""Read the Parquet tables in a data folder using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from gridlens.schema import OBSERVATION_SCHEMA, STORED_SCHEMA
from gridlens.storage.files import StoragePath

_DOWNLOAD_FIELDS = "payload_id bigint, fetched_at timestamp"
_GRID_CONDITION_FIELDS = (
    "days_since_maintenance int, voltage_variance double, temperature double, oil_price double, "
    "consecutive_low_gen int"
)

TABLE_SCHEMAS = {
    "observations": STORED_SCHEMA,
    "incoming_rows": (
        f"row_id bigint, batch_id bigint, received_at timestamp, {OBSERVATION_SCHEMA}"
    ),
    "owid_files": f"{_DOWNLOAD_FIELDS}, body string",
    "worldbank_payloads": f"{_DOWNLOAD_FIELDS}, indicator string, body string",
    "rte_payloads": f"{_DOWNLOAD_FIELDS}, country_code string, country_name string, body string",
    "eia_payloads": f"{_DOWNLOAD_FIELDS}, dataset string, frequency string, body string",
    "grid_telemetry": (
        "row_id bigint, grid_id bigint, read_at timestamp, received_at timestamp, "
        f"generation_mw double, load_mw double, {_GRID_CONDITION_FIELDS}, outage_24h int"
    ),
    "grids": "grid_id bigint, grid_name string, country_code string",
    "scenarios": (
        "scenario_id bigint, scenario string, generation_mw double, load_mw double, "
        f"generation_gap double, month int, day_of_week int, is_wet_season int, {_GRID_CONDITION_FIELDS}"
    ),
    "area_profiles": (
        "country_code string, country_name string, region string, installed_mw double, "
        "available_mw double, needs_estimate boolean, wet_base_mw double, dry_base_mw double, "
        "yearly_gain_mw double, floor_mw double"
    ),
    "countries": "country_code string, country_name string, region string",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path in the data folder, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in the data folder."""
    return StoragePath(spark, get_table_path(data_dir, name)).exists()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data folder. Fails if the table does not exist."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )
