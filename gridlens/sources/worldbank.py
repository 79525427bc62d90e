"""World Bank: yearly indicators in responses of the form ``[pagination metadata, [items]]``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions import utc
from gridlens.functions.numbers import parse_number
from gridlens.schema import ACCESS, PER_CAPITA, RENEWABLES
from gridlens.sources.feed import to_feed, translate
from gridlens.sources.json_bodies import explode_items, with_items

SOURCE = "worldbank"
ITEM_SCHEMA = "struct<countryiso3code: string, country: struct<value: string>, date: string, value: string>"
YEARS = (2000, 2023)

# Indicator code -> (metric, unit) in the store.
INDICATORS = {
    "EG.USE.ELEC.KH.PC": (PER_CAPITA, "kWh"),
    "EG.ELC.ACCS.ZS": (ACCESS, "pct"),
    "EG.ELC.RNEW.ZS": (RENEWABLES, "pct"),
}
# Countries included in the full load.
TRACKED_CODES = ("NGA", "GAB", "ZAF", "KEN", "ETH", "GHA", "CIV", "SEN", "CMR", "COD")


def parse(payloads: DataFrame) -> DataFrame:
    """Parse each payload's body into an ``items`` array."""
    return with_items(payloads, "$[1]", ITEM_SCHEMA)


def item_time(item: Column) -> Column:
    """Return an item's year, or null if it is missing or invalid."""
    return utc.parse_year(item["date"])


def flatten(payloads: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """Return one row per item with a non-null value and a year in range, for any indicator."""
    items = _parse_items(payloads).drop("readable")
    return items.filter(F.col("year").between(*years) & F.col("value").isNotNull())


def feed(
    payloads: DataFrame,
    country_codes: Sequence[str] | None = None,
    years: tuple[int, int] = YEARS,
) -> DataFrame:
    """Build the feed of known indicators for the given countries (all by default)."""
    metric, unit = translate(F.col("indicator"), INDICATORS)
    is_requested = F.col("indicator").isin(*INDICATORS) & F.col("year").between(*years)
    if country_codes is not None:
        is_requested &= F.col("country_code").isin(*country_codes)
    return to_feed(
        _parse_items(payloads),
        SOURCE,
        (F.col("country_code") != "")
        & F.col("year").isNotNull()
        & F.col("value").isNotNull(),
        is_requested,
        timestamp=utc.start_of_year("year"),
        country_code=F.col("country_code"),
        country_name=F.col("country_name"),
        region="africa",
        metric=metric,
        value=F.col("value"),
        unit=unit,
    )


def _parse_items(payloads: DataFrame) -> DataFrame:
    return explode_items(parse(payloads)).select(
        "payload_id",
        "position",
        "indicator",
        F.col("item.countryiso3code").alias("country_code"),
        F.col("item.country.value").alias("country_name"),
        item_time(F.col("item")).alias("year"),
        parse_number("item.value").alias("value"),
        "readable",
    )
