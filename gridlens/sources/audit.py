"""Data quality checks on landed JSON responses, run before or independently of a load."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.numbers import parse_number
from gridlens.sources import eia, worldbank
from gridlens.sources.feed import translate

# Downloads with these statuses have to be fetched again.
FAILED_STATUSES = ("missing", "malformed")
BLANK_PATTERN = r"(?U)\A\s*+\z"


def audit_payloads(
    parsed_payloads: DataFrame, feed: str, parse_timestamp: Callable[[Column], Column]
) -> DataFrame:
    """Return each parsed payload's status and counts of items without a valid timestamp or value.

    ``failed_body`` holds the raw text of failed downloads. Items are counted without a shuffle.
    """

    def count_items(items: Column) -> Column:
        return F.coalesce(F.array_size(items), F.lit(0)).cast("bigint")

    status = (
        F.when(F.col("body").isNull() | F.col("body").rlike(BLANK_PATTERN), "missing")
        .when(~F.col("readable"), "malformed")
        .when(count_items(F.col("items")) == 0, "empty")
        .otherwise("ok")
    )
    invalid_time_items = F.filter("items", lambda item: parse_timestamp(item).isNull())
    invalid_value_items = F.filter(
        "items", lambda item: parse_number(item["value"]).isNull()
    )
    return parsed_payloads.select(
        F.lit(feed).alias("feed"),
        "payload_id",
        status.alias("status"),
        count_items(F.col("items")).alias("n_items"),
        count_items(invalid_time_items).alias("n_bad_time"),
        count_items(invalid_value_items).alias("n_bad_value"),
        F.when(~F.col("readable"), F.col("body")).alias("failed_body"),
    )


def count_code_usage(
    worldbank_payloads: DataFrame, eia_payloads: DataFrame
) -> DataFrame:
    """Return each indicator and producer code in the downloads with its mapping and item count.

    Indicators map to a metric and its unit, producers to a country code and its name.
    """
    metric, unit = translate(F.col("code"), worldbank.INDICATORS)
    indicators = (
        worldbank.parse(worldbank_payloads)
        .groupBy(F.col("indicator").alias("code"))
        .agg(F.coalesce(F.sum(F.array_size("items")), F.lit(0)).alias("n_items"))
        .withColumns(
            {"feed": F.lit(worldbank.SOURCE), "maps_to": metric, "label": unit}
        )
    )
    country_code, country_name = translate(F.col("code"), eia.PRODUCERS)
    producers = (
        eia.flatten(eia_payloads.filter(F.col("dataset") == eia.PRODUCTION))
        .groupBy(F.col("country_region_id").alias("code"))
        .agg(F.count("*").alias("n_items"))
        .withColumns(
            {"feed": F.lit(eia.SOURCE), "maps_to": country_code, "label": country_name}
        )
        .fillna({"maps_to": eia.UNKNOWN_CODE, "label": eia.UNKNOWN_NAME})
    )
    return indicators.unionByName(producers).select(
        "feed", "code", "maps_to", "label", "n_items"
    )
