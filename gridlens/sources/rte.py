"""RTE: half-hourly electricity demand in blocks of readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions import utc
from gridlens.functions.numbers import parse_number
from gridlens.schema import DEMAND
from gridlens.sources.feed import to_feed
from gridlens.sources.json_bodies import explode_items, with_items

SOURCE = "rte"
BLOCK_SCHEMA = (
    "struct<type: string, values: array<struct<start_date: string, value: string>>>"
)
# Block type for measured demand, as opposed to forecasts. Also the default when the type is missing.
MEASURED = "D"
# Default country for downloads that do not specify one.
HOME_CODE = "FR"
HOME_NAME = "France"


def parse(payloads: DataFrame) -> DataFrame:
    """Parse each payload, flattening the readings of all its blocks into one ``items`` array."""
    readings = F.flatten(F.array_compact(F.col("items.values")))
    return _blocks(payloads).withColumn("items", readings)


def item_time(item: Column) -> Column:
    """Return a reading's start timestamp, or null if it is missing or invalid."""
    return utc.parse_instant(item["start_date"])


def flatten(payloads: DataFrame) -> DataFrame:
    """Return one row per reading with a valid start time, in UTC. Invalid values become null."""
    readings = _parse_readings(payloads).filter(F.col("timestamp").isNotNull())
    return readings.select(
        "payload_id", "block_no", "position", "timestamp", "value", "type"
    )


def feed(
    payloads: DataFrame,
    days: int = 30,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Build the feed from readings of any type in the ``days`` before their fetch time.

    ``start`` and ``end`` override the corresponding bound with a fixed timestamp.
    """
    timestamp = F.col("timestamp")
    age_hours = utc.hours_between("timestamp", "fetched_at")
    meets_lower_bound = (
        age_hours <= 24 * days
        if start is None
        else timestamp >= utc.timestamp_literal(start)
    )
    meets_upper_bound = (
        age_hours >= 0 if end is None else timestamp <= utc.timestamp_literal(end)
    )
    return _build_feed(payloads, wanted=meets_lower_bound & meets_upper_bound)


def build_measured_feed(payloads: DataFrame) -> DataFrame:
    """Build a feed of non-null measured readings of any age, skipping forecasts."""
    return _build_feed(
        payloads, wanted=(F.col("type") == MEASURED) & F.col("value").isNotNull()
    )


def _blocks(payloads: DataFrame) -> DataFrame:
    return with_items(payloads, "$.consumption", BLOCK_SCHEMA)


def _parse_readings(payloads: DataFrame) -> DataFrame:
    blocks = explode_items(_blocks(payloads), "block_no", "block").withColumns(
        {
            "type": F.coalesce("block.type", F.lit(MEASURED)),
            "items": F.col("block.values"),
        }
    )
    return explode_items(blocks.drop("block")).withColumns(
        {"timestamp": item_time(F.col("item")), "value": parse_number("item.value")}
    )


def _build_feed(payloads: DataFrame, wanted: Column) -> DataFrame:
    position_in_payload = F.shiftleft(F.col("block_no").cast("bigint"), 32) + F.col(
        "position"
    )
    is_country_missing = F.col("country_code").isNull()
    return to_feed(
        _parse_readings(payloads).withColumn("position", position_in_payload),
        SOURCE,
        F.col("timestamp").isNotNull(),
        wanted,
        timestamp=F.col("timestamp"),
        country_code=F.when(is_country_missing, HOME_CODE).otherwise(
            F.col("country_code")
        ),
        country_name=F.when(is_country_missing, HOME_NAME).otherwise(
            F.col("country_name")
        ),
        region="europe",
        metric=DEMAND,
        value=F.col("value"),
        unit="MW",
    )
