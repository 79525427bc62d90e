"""Our World in Data: wide CSV files with one line per country and year."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions import utc
from gridlens.functions.numbers import parse_number
from gridlens.sources.csv_bodies import split_lines
from gridlens.sources.csv_files import scan_lines
from gridlens.sources.feed import to_feed

SOURCE = "owid"

# Countries loaded by default, spelled as in the source files.
TRACKED_COUNTRIES = (
    "Nigeria",
    "Gabon",
    "South Africa",
    "Kenya",
    "Ethiopia",
    "Ghana",
    "Ivory Coast",
    "Senegal",
    "Cameroon",
    "Tanzania",
    "Democratic Republic of Congo",
    "Angola",
    "Egypt",
    "Morocco",
)

# Metric columns in the source files and their units.
METRIC_UNITS = {
    "electricity_demand": "TWh",
    "electricity_generation": "TWh",
    "access_to_electricity": "pct",
    "per_capita_electricity": "kWh",
    "fossil_electricity": "TWh",
    "solar_electricity": "TWh",
    "wind_electricity": "TWh",
    "hydro_electricity": "TWh",
    "electricity_share_renewables": "pct",
}
NUMBER_COLUMNS = ("population", "gdp", *METRIC_UNITS)
WIDE_COLUMNS = ("country", "year", "iso_code", *NUMBER_COLUMNS)
# Header columns required to identify each line by country and year.
REQUIRED_COLUMNS = ("country", "year")


def parse_lines(files: DataFrame, required: Sequence[str] = ("year",)) -> DataFrame:
    """Parse CSV lines into typed columns, keeping malformed lines; see ``split_lines``."""
    return _cast_columns(split_lines(files, WIDE_COLUMNS, required))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of country-year CSV files of any size as typed lines; see ``scan_lines``."""
    return _cast_columns(scan_lines(spark, folder, WIDE_COLUMNS, REQUIRED_COLUMNS))


def to_wide_table(lines: DataFrame) -> DataFrame:
    """Return the well-formed lines as a country-year table with one column per metric."""
    return lines.filter("intact").select("payload_id", *WIDE_COLUMNS)


def is_tracked(countries: Sequence[str] | None = None) -> Column:
    """Return a predicate matching ``countries``, which defaults to ``TRACKED_COUNTRIES``."""
    return F.col("country").isin(
        *(TRACKED_COUNTRIES if countries is None else countries)
    )


def feed(files: DataFrame, countries: Sequence[str] | None = None) -> DataFrame:
    """Build the feed of non-null metrics from the selected countries' lines with an ISO code."""
    return build_feed_from_lines(
        parse_lines(files, required=REQUIRED_COLUMNS), is_tracked(countries)
    )


def build_feed_from_lines(lines: DataFrame, wanted: Column) -> DataFrame:
    """Build the feed from already parsed lines, accepting those matching ``wanted``; see ``feed``."""
    return _unpivot(lines, sound=F.col("iso_code").isNotNull(), wanted=wanted)


def build_full_feed(files: DataFrame) -> DataFrame:
    """Build a feed of non-null metrics for all countries and aggregates, even without ISO codes."""
    return _unpivot(parse_lines(files), sound=F.lit(True), wanted=F.lit(True))


def _cast_columns(lines: DataFrame) -> DataFrame:
    numeric_columns = {name: parse_number(name) for name in NUMBER_COLUMNS}
    return lines.withColumns({"year": utc.parse_year(F.col("year")), **numeric_columns})


def _unpivot(lines: DataFrame, sound: Column, wanted: Column) -> DataFrame:
    """Unpivot each line's metric cells into feed items. Accepted cells get one row each; the other
    non-null cells are aggregated into one row, and the null cells into another."""
    is_valid = sound & F.col("year").isNotNull()
    non_null_count_sql = " + ".join(f"int({name} IS NOT NULL)" for name in METRIC_UNITS)
    cell_count_sql = " + ".join(
        f"int(places[{WIDE_COLUMNS.index(name)}] >= 0)" for name in METRIC_UNITS
    )
    lines_with_counts = lines.withColumns(
        {
            "n_filled": F.expr(non_null_count_sql),
            "n_cells": F.expr(f"if(readable, {cell_count_sql}, 1)"),
        }
    )

    def build_item(
        has_value: bool, count_sql: str, metric: str | None = None
    ) -> Column:
        name, unit = (
            (f"'{metric}'", f"'{METRIC_UNITS[metric]}'") if metric else ("NULL", "NULL")
        )
        return F.expr(
            f"({name} AS metric, {unit} AS unit, {metric or 'NULL'} AS value, "
            f"{has_value} AS filled, {count_sql} AS n_items)"
        )

    metric_items = [
        build_item(True, f"int({name} IS NOT NULL)", name) for name in METRIC_UNITS
    ]
    non_null_summary = build_item(True, "n_filled")
    null_summary = build_item(False, "n_cells - n_filled")
    items = F.when(is_valid & wanted, F.array(*metric_items, null_summary)).otherwise(
        F.array(non_null_summary, null_summary)
    )
    return to_feed(
        lines_with_counts.select("*", F.inline(items)).filter(F.col("n_items") > 0),
        SOURCE,
        is_valid & F.col("filled"),
        wanted,
        timestamp=utc.start_of_year("year"),
        country_code=F.substring("iso_code", 1, 3),
        country_name=F.col("country"),
        region="africa",
        metric=F.col("metric"),
        value=F.col("value"),
        unit=F.col("unit"),
    )
