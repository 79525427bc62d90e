"""Monthly generation estimates for areas that have no measurements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions import utc
from gridlens.functions.numbers import round_even
from gridlens.operators.joins import spread
from gridlens.schema import GENERATION
from gridlens.sources.feed import to_feed

SOURCE = "nerc_estimated"
YEARS = (2018, 2023)
# Reference year for baseline generation; the yearly gain is applied relative to it.
BASE_YEAR = 2018
# Defaults for null profile parameters, taken from the Nigerian grid.
DEFAULT_PARAMETERS = {
    "wet_base_mw": 4200.0,
    "dry_base_mw": 3600.0,
    "yearly_gain_mw": 80.0,
    "floor_mw": 1500.0,
}


def feed(profiles: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """Estimate monthly generation for flagged areas as ``max(floor, seasonal base + gain)``."""
    first_month, last_month = (
        F.make_date(F.lit(y), F.lit(m), F.lit(1)) for y, m in zip(years, (1, 12))
    )
    area_months = (
        spread(profiles.filter("needs_estimate"))
        .fillna(DEFAULT_PARAMETERS)
        .withColumn(
            "month",
            F.explode(F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))),
        )
        .withColumns(
            {"payload_id": F.lit(0), "position": F.lit(0), "readable": F.lit(True)}
        )
    )
    is_wet_season = utc.is_wet_month(F.month("month"))
    base_mw = F.when(is_wet_season, F.col("wet_base_mw")).otherwise(
        F.col("dry_base_mw")
    )
    gain_mw = F.col("yearly_gain_mw") * (F.year("month") - BASE_YEAR)
    return to_feed(
        area_months,
        SOURCE,
        usable=F.lit(True),
        wanted=F.lit(True),
        timestamp=utc.start_of_day(F.col("month")),
        country_code=F.col("country_code"),
        country_name=F.col("country_name"),
        region=F.col("region"),
        metric=GENERATION,
        value=round_even(F.greatest("floor_mw", base_mw + gain_mw), 1),
        unit="MW",
        quality_flag="estimated",
    )
