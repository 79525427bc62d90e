"""Country indicators: electricity access, renewable share, per-capita use and generation mix."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import utc
from gridlens.functions.latest import latest, recency_sort_key
from gridlens.functions.numbers import round_even
from gridlens.functions.tiers import ACCESS_TIERS, TRANSITION_TIERS, tier
from gridlens.operators.ordering import (
    desc_sort_keys,
    sort_into_slices,
    with_position,
    with_previous,
)
from gridlens.operators.selection import filter_finite_metrics, filter_by_metrics
from gridlens.operators.volatility import demand_volatility
from gridlens.schema import ACCESS, OBSERVATION_COLUMNS, PER_CAPITA, RENEWABLES

# Thresholds that split countries into access/consumption quadrants.
HIGH_ACCESS_PCT = 85
HIGH_CONSUMPTION_KWH = 1000

TOTAL_GENERATION = "electricity_generation"
# Maps each generation mix share column to its source metric.
MIX_SHARES = {
    "fossil_pct": "fossil_electricity",
    "hydro_pct": "hydro_electricity",
    "solar_pct": "solar_electricity",
    "wind_pct": "wind_electricity",
}


def latest_per_country(observations: DataFrame) -> DataFrame:
    """Return the latest non-null value of each column per country and metric."""
    columns = ("country_name", "region", "value", "unit", "source", "quality_flag")
    return (
        observations.groupBy("country_code", "metric")
        .agg(F.max("timestamp").alias("timestamp"), *map(latest, columns))
        .select(*OBSERVATION_COLUMNS)
    )


def get_latest_metric(
    observations: DataFrame, metric: str, *extra_cols: str
) -> DataFrame:
    """Return each country's latest name, value and ``extra_cols`` for the given metric."""
    columns = ("country_name", "value", *extra_cols)
    return (
        filter_by_metrics(observations, metric)
        .groupBy("country_code")
        .agg(*map(latest, columns))
    )


def access_gap(observations: DataFrame) -> DataFrame:
    """Return each country's latest electricity access rate, share without access and risk tier."""
    return get_latest_metric(observations, ACCESS).withColumns(
        {
            "no_access_pct": 100 - F.col("value"),
            "risk_tier": tier("value", ACCESS_TIERS),
        }
    )


def transition_score(observations: DataFrame) -> DataFrame:
    """Return each country's latest renewable share of electricity and its transition tier."""
    shares = get_latest_metric(observations, RENEWABLES)
    return shares.withColumn("transition_score", tier("value", TRANSITION_TIERS))


def per_capita_ranking(observations: DataFrame) -> DataFrame:
    """Rank all countries by latest per-capita electricity consumption, highest first."""
    consumption = get_latest_metric(observations, PER_CAPITA, "region")
    return with_position(consumption, [], desc_sort_keys("value", "country_code"))


def access_vs_consumption(observations: DataFrame) -> DataFrame:
    """Classify countries into quadrants by latest per-capita consumption and access rate."""
    return (
        filter_by_metrics(observations, PER_CAPITA, ACCESS)
        .groupBy("country_code")
        .agg(
            latest("country_name", PER_CAPITA),
            latest("region", PER_CAPITA),
            latest("value", PER_CAPITA).alias("kwh_per_capita"),
            latest("value", ACCESS).alias("access_pct"),
        )
        .dropna(subset=["kwh_per_capita", "access_pct"])
        .withColumn("high_access", F.col("access_pct") >= HIGH_ACCESS_PCT)
        .withColumn("high_consumption", F.col("kwh_per_capita") >= HIGH_CONSUMPTION_KWH)
    )


def country_report(observations: DataFrame) -> DataFrame:
    """Report access gap, transition tier and volatility for countries with data for any of them."""
    access = F.col("access_pct")
    renewables = F.col("renewables_pct")
    indicators = (
        filter_by_metrics(observations, ACCESS, RENEWABLES)
        .groupBy("country_code")
        .agg(
            latest("value", ACCESS).alias(ACCESS),
            latest("value", RENEWABLES).alias(RENEWABLES),
        )
        .select(
            "country_code",
            access,
            (100 - access).alias("no_access_pct"),
            tier(access, ACCESS_TIERS).alias("risk_tier"),
            renewables,
            tier(renewables, TRANSITION_TIERS).alias("transition_score"),
        )
    )
    volatility = demand_volatility(observations, list_all=True)
    volatility = volatility.withColumnRenamed("country", "country_code")
    return indicators.join(volatility, "country_code", "full")


def access_tier_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each country's access tier.

    Validity periods are contiguous, and the current period has a null ``valid_to``.
    """
    points = (
        filter_finite_metrics(observations, ACCESS)
        .groupBy("country_code", "timestamp")
        .agg(
            tier(F.max_by("value", recency_sort_key()), ACCESS_TIERS).alias("risk_tier")
        )
    )
    group_keys = ["country_code"]
    # Wrap the tier in a struct so that with_previous does not skip null tiers.
    state = F.struct("risk_tier")
    timeline = sort_into_slices(points, *group_keys, "timestamp")
    timeline = with_previous(timeline, group_keys, "before", state)
    timeline = timeline.withColumn(
        "change", F.when(~state.eqNullSafe(F.col("before")), F.col("timestamp"))
    )
    timeline = with_previous(timeline, group_keys, "last_change", F.col("change"))

    # Every point counts towards its own period; a tier change also closes the previous period.
    period_start = F.coalesce("change", "last_change")
    affected_periods = F.array_compact(F.array("change", "last_change"))
    is_in_period = F.col("valid_from") == period_start
    return (
        timeline.withColumn("valid_from", F.explode(affected_periods))
        .groupBy("country_code", "valid_from")
        .agg(
            F.max(F.when(~is_in_period, F.col("change"))).alias("valid_to"),
            F.max(F.when(is_in_period, F.col("risk_tier"))).alias("risk_tier"),
            F.count_if(is_in_period).alias("n_points"),
        )
    )


def population_without_access(
    observations: DataFrame, country_years: DataFrame
) -> DataFrame:
    """Estimate the number of people without electricity in each country.

    Uses the latest access rate and the most recent population from that year or earlier.
    ``country_years`` must have ``iso_code``, ``year``, ``population`` and the source ``payload_id``.
    """
    access = (
        filter_finite_metrics(observations, ACCESS)
        .groupBy("country_code")
        .agg(
            utc.year(F.max("timestamp")).alias("access_year"),
            F.max_by("value", recency_sort_key()).alias("access_pct"),
        )
    )
    # Deduplicate repeated downloads, bounding each array to one entry per four-digit year.
    populations = (
        country_years.filter((F.col("population") > 0) & F.col("year").isNotNull())
        .groupBy(F.col("iso_code").alias("country_code"), "year")
        .agg(
            F.max_by("population", F.struct("payload_id", "population")).alias(
                "population"
            )
        )
        .groupBy("country_code")
        .agg(F.collect_list(F.struct("year", "population")).alias("censuses"))
    )
    population_as_of = F.array_max(
        F.filter("censuses", lambda entry: entry.year <= F.col("access_year"))
    )
    no_access_pct = F.greatest(100 - F.col("access_pct"), F.lit(0.0))
    return (
        access.join(populations, "country_code", "left")
        .withColumn("census", population_as_of)
        .select(
            *access.columns,
            F.col("census.year").alias("population_year"),
            "census.population",
            (F.col("census.population") * no_access_pct / 100).alias(
                "people_without_access"
            ),
        )
    )


def electricity_mix(observations: DataFrame) -> DataFrame:
    """Compute each country's annual generation mix and year-over-year change in fossil share."""

    def latest_value(metric: str) -> Column:
        return F.max_by(
            "value", F.when(F.col("metric") == metric, F.struct("timestamp", "id"))
        )

    total = F.col("generation_twh")
    prior_year_window = (
        Window.partitionBy("country_code").orderBy("year").rangeBetween(-1, -1)
    )
    other_pct = F.lit(100.0)
    for share in MIX_SHARES:
        other_pct -= F.col(share)
    fossil_change = F.col("fossil_pct") - F.max("fossil_pct").over(prior_year_window)
    return (
        filter_finite_metrics(observations, TOTAL_GENERATION, *MIX_SHARES.values())
        .filter(F.col("source") == "owid")
        .groupBy("country_code", utc.year("timestamp").alias("year"))
        .agg(
            latest_value(TOTAL_GENERATION).alias("generation_twh"),
            *(
                latest_value(metric).alias(share)
                for share, metric in MIX_SHARES.items()
            ),
        )
        .filter(total > 0)
        .withColumns(
            {share: F.try_divide(100 * F.col(share), total) for share in MIX_SHARES}
        )
        .withColumn("other_pct", round_even(other_pct, 6))
        .withColumn("fossil_change", round_even(fossil_change, 6))
    )
