"""EIA: crude prices, gas prices and oil production, distinguished by the requested ``dataset``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions import utc
from gridlens.functions.numbers import parse_number
from gridlens.schema import OIL_PRODUCTION, WORLD
from gridlens.sources.feed import to_feed, translate
from gridlens.sources.json_bodies import explode_items, with_items

SOURCE = "eia"
ITEM_SCHEMA = (
    "struct<period: string, value: string, product: string, series: string, "
    "countryRegionId: string, productId: string>"
)
CRUDE = "crude"
GAS = "gas"
PRODUCTION = "production"

# Facets to load: Brent and WTI, Henry Hub futures, and crude oil production.
CRUDE_PRODUCTS = ("EPCBRENT", "EPCWTI")
GAS_SERIES = ("RNGC1",)
OUTPUT_PRODUCTS = ("53",)

# EIA producer code -> (ISO code, name). Unlisted producers fall back to the unknown entry.
PRODUCERS = {
    "NG": ("NGA", "Nigeria"),
    "GA": ("GAB", "Gabon"),
    "AO": ("AGO", "Angola"),
    "LY": ("LBY", "Libya"),
    "DZ": ("DZA", "Algeria"),
    "GQ": ("GNQ", "Equatorial Guinea"),
    "CG": ("COG", "Congo"),
}
UNKNOWN_CODE, UNKNOWN_NAME = "UNK", "Unknown"


def parse(payloads: DataFrame) -> DataFrame:
    """Parse each payload's body into an ``items`` array."""
    return with_items(payloads, "$.response.data", ITEM_SCHEMA)


def item_time(item: Column) -> Column:
    """Return the start of an item's period, or null if the period is missing or invalid."""
    return utc.parse_period(item["period"])


def flatten(payloads: DataFrame) -> DataFrame:
    """Return one typed row per item, without filtering on facets or value."""
    return _parse_items(payloads).filter(F.col("position").isNotNull()).drop("readable")


def feed(payloads: DataFrame, dataset: str | None = None) -> DataFrame:
    """Build the feed for one dataset, or for all three in a single pass."""
    if dataset is not None:
        payloads = payloads.filter(F.col("dataset") == dataset)
    code, name = translate(F.col("country_region_id"), PRODUCERS)
    crude_metric = F.concat(
        F.lit("oil_price_"), F.coalesce(F.lower("product"), F.lit("crude"))
    )
    return to_feed(
        _parse_items(payloads),
        SOURCE,
        F.col("timestamp").isNotNull() & F.col("value").isNotNull(),
        _by_dataset(
            _is_null_or_in("product", CRUDE_PRODUCTS),
            _is_null_or_in("series", GAS_SERIES),
            _is_null_or_in("product_id", OUTPUT_PRODUCTS),
        ),
        timestamp=F.col("timestamp"),
        country_code=_by_dataset(WORLD, WORLD, F.coalesce(code, F.lit(UNKNOWN_CODE))),
        country_name=_by_dataset(
            "Global", "Global", F.coalesce(name, F.lit(UNKNOWN_NAME))
        ),
        region=_by_dataset("global", "global", "africa"),
        metric=_by_dataset(crude_metric, "gas_price_henry_hub", OIL_PRODUCTION),
        value=F.col("value"),
        unit=_by_dataset("USD_per_barrel", "USD_per_mmbtu", "thousand_barrels_per_day"),
    )


def _by_dataset(
    crude: Column | str, gas: Column | str, production: Column | str
) -> Column:
    dataset = F.col("dataset")
    return (
        F.when(dataset == CRUDE, crude)
        .when(dataset == GAS, gas)
        .when(dataset == PRODUCTION, production)
    )


def _is_null_or_in(facet: str, allowed_values: tuple[str, ...]) -> Column:
    """Match an allowed value or null, since responses may omit the requested facets."""
    return F.col(facet).isNull() | F.col(facet).isin(*allowed_values)


def _parse_items(payloads: DataFrame) -> DataFrame:
    return explode_items(parse(payloads)).select(
        "payload_id",
        "position",
        "dataset",
        "item.period",
        item_time(F.col("item")).alias("timestamp"),
        "item.product",
        "item.series",
        F.col("item.countryRegionId").alias("country_region_id"),
        F.col("item.productId").alias("product_id"),
        parse_number("item.value").alias("value"),
        "readable",
    )
