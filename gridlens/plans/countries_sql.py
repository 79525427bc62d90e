"""DuckDB SQL equivalents of the jobs in ``countries``."""

from gridlens.plans.feeds_sql import OWID_CSV_SCAN, OWID_LINES
from gridlens.plans.shared_sql import (
    NEWEST_FIRST,
    BRENT_PRICE_FILTER,
    latest,
    round_even,
    utc,
)

_ACCESS_TIER = """CASE
    WHEN value <= 0 THEN NULL WHEN value <= 30 THEN 'Critique (<30%)'
    WHEN value <= 60 THEN 'Faible (30-60%)' WHEN value <= 85 THEN 'Moyen (60-85%)'
    WHEN value <= 100 THEN 'Bon (>85%)' END"""
_TRANSITION_TIER = """CASE
    WHEN value <= 0 THEN NULL WHEN value <= 10 THEN 'Fossile dominant'
    WHEN value <= 30 THEN 'Début transition' WHEN value <= 60 THEN 'Transition avancée'
    WHEN value <= 100 THEN 'Leader renouvelable' END"""


def _latest_metric_sql(metric: str, table: str = "observations") -> str:
    return f"""(
    SELECT country_code, {latest("country_name")} AS country_name, {latest("value")} AS value,
           {latest("region")} AS region
    FROM {table} WHERE metric = '{metric}' GROUP BY country_code)"""


def access_gap_sql(table: str) -> str:
    """Build the access gap query for the given observations table."""
    return f"""
    SELECT country_code, country_name, value, 100 - value AS no_access_pct,
           {_ACCESS_TIER} AS risk_tier
    FROM {_latest_metric_sql("access_pct", table)}"""


def transition_score_sql(table: str) -> str:
    """Build the transition tier query for the given observations table."""
    return f"""
    SELECT country_code, country_name, value, {_TRANSITION_TIER} AS transition_score
    FROM {_latest_metric_sql("renewables_pct", table)}"""


ACCESS_GAP = access_gap_sql("observations")

TRANSITION_SCORE = transition_score_sql("observations")

PER_CAPITA_RANKING = f"""
SELECT *, row_number() OVER (ORDER BY value DESC NULLS LAST, country_code) AS position
FROM {_latest_metric_sql("per_capita_kwh")}"""

ACCESS_VS_CONSUMPTION = f"""
SELECT country_code, k.country_name, k.region, k.value AS kwh_per_capita, a.value AS access_pct,
       a.value >= 85 AS high_access, k.value >= 1000 AS high_consumption
FROM {_latest_metric_sql("per_capita_kwh")} AS k
JOIN {_latest_metric_sql("access_pct")} AS a USING (country_code)
WHERE k.value IS NOT NULL AND a.value IS NOT NULL"""

ACCESS_TIER_HISTORY = f"""
WITH points AS (
    SELECT country_code, timestamp, {_ACCESS_TIER} AS risk_tier
    FROM observations WHERE metric = 'access_pct' AND isfinite(value)
    QUALIFY row_number() OVER (PARTITION BY country_code, timestamp ORDER BY {NEWEST_FIRST}) = 1),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY timestamp)
              - row_number() OVER (PARTITION BY country_code, risk_tier ORDER BY timestamp) AS run
    FROM points)
SELECT country_code, min(timestamp) AS valid_from,
       lead(min(timestamp)) OVER (PARTITION BY country_code ORDER BY min(timestamp)) AS valid_to,
       risk_tier, count(*) AS n_points
FROM runs GROUP BY country_code, risk_tier, run"""

POPULATION_WITHOUT_ACCESS = f"""
WITH rates AS (
    SELECT country_code, year({utc("timestamp")})::INT AS access_year, value AS access_pct
    FROM observations WHERE metric = 'access_pct' AND isfinite(value)
    QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY {NEWEST_FIRST}) = 1)
SELECT rates.*, year AS population_year, population,
       population * greatest(100 - access_pct, 0) / 100 AS people_without_access
FROM rates LEFT JOIN ({OWID_LINES})
    ON iso_code = country_code AND population > 0 AND year <= access_year
QUALIFY row_number() OVER (
    PARTITION BY country_code ORDER BY year DESC, payload_id DESC, population DESC) = 1"""

_SHARES = ", ".join(
    f"100 * max(v) FILTER (metric = '{fuel}_electricity') / generation_twh AS {fuel}_pct"
    for fuel in ("fossil", "hydro", "solar", "wind")
)
_OTHER_PCT = "100 - this.fossil_pct - this.hydro_pct - this.solar_pct - this.wind_pct"

ELECTRICITY_MIX = f"""
WITH figures AS (
    SELECT country_code, year({utc("timestamp")})::INT AS year, metric,
           first(value ORDER BY timestamp DESC, id DESC) AS v
    FROM observations WHERE source = 'owid' AND isfinite(value) GROUP BY ALL),
mix AS (
    SELECT country_code, year, max(v) FILTER (metric = 'electricity_generation') AS generation_twh,
           {_SHARES}
    FROM figures GROUP BY country_code, year HAVING generation_twh > 0)
SELECT this.*, {round_even(_OTHER_PCT, 6)} AS other_pct,
       {round_even("this.fossil_pct - earlier.fossil_pct", 6)} AS fossil_change
FROM mix AS this LEFT JOIN mix AS earlier
    ON earlier.country_code = this.country_code AND earlier.year = this.year - 1"""

ENERGY_MIX_TOP = f"""
SELECT row_number() OVER (ORDER BY value DESC, country_code)::INT AS position, country_code,
       country_name, value, 100 - value AS fossil_pct
FROM {_latest_metric_sql("renewables_pct")} WHERE value IS NOT NULL QUALIFY position <= 15"""

WORST_ACCESS = f"""
WITH worst AS (
    SELECT row_number() OVER (ORDER BY value NULLS LAST, country_code)::INT AS position,
           country_code, country_name, value
    FROM {_latest_metric_sql("access_pct")} QUALIFY position <= 3)
SELECT *, (SELECT coalesce(string_agg(country_name, ', ' ORDER BY position), '') FROM worst)
          AS warning_names
FROM worst"""

LEAGUE_TABLE = f"""
SELECT 'access' AS board, row_number() OVER (ORDER BY value NULLS LAST, country_code) AS position,
       country_code, country_name, value, risk_tier AS tier
FROM ({ACCESS_GAP})
UNION ALL
SELECT 'transition', row_number() OVER (ORDER BY value DESC NULLS LAST, country_code), *
FROM ({TRANSITION_SCORE})"""

DASHBOARD_EXPORT = f"""
SELECT 'generation' AS chart, row_number() OVER (ORDER BY timestamp, id) AS position, country_code,
       timestamp, value, NULL::DOUBLE AS other_value
FROM observations WHERE metric = 'generation_mw' AND country_code = 'NGA'
UNION ALL
SELECT 'access', row_number() OVER (ORDER BY value NULLS LAST, country_code), country_code, NULL,
       value, no_access_pct
FROM ({ACCESS_GAP})
UNION ALL
SELECT 'mix', position, country_code, NULL, value, fossil_pct FROM ({ENERGY_MIX_TOP})
UNION ALL
SELECT 'per_capita', row_number() OVER (ORDER BY kwh_per_capita DESC, country_code), country_code,
       NULL, kwh_per_capita, access_pct
FROM ({ACCESS_VS_CONSUMPTION})"""

_PANEL_METRICS = (
    "access_pct",
    "renewables_pct",
    "per_capita_kwh",
    "generation_mw",
    "demand_mw",
    "oil_production_kbd",
)
_PANEL_MEANS = ", ".join(
    f"avg(value) FILTER (metric = '{metric}') AS {metric}" for metric in _PANEL_METRICS
)

COUNTRY_YEAR_PANEL = f"""
FROM (SELECT country_code, year({utc("timestamp")})::INT AS year, {_PANEL_MEANS},
             count(*) AS n_values
      FROM observations WHERE isfinite(value) AND metric IN {_PANEL_METRICS} GROUP BY ALL)
LEFT JOIN (SELECT year({utc("timestamp")})::INT AS year, avg(value) AS brent_price
           FROM observations WHERE {BRENT_PRICE_FILTER} GROUP BY ALL) USING (year)"""


def _latest_non_null(column: str) -> str:
    return f"first({column} ORDER BY payload_id DESC, {column} DESC) FILTER ({column} IS NOT NULL)"


REGION_ENERGY_GAP = f"""
WITH figures AS (
    SELECT coalesce(region, 'unknown') AS region, year, {_latest_non_null("population")} AS people,
           {_latest_non_null("electricity_demand")} AS demand,
           {_latest_non_null("access_to_electricity")} AS access
    FROM ({OWID_CSV_SCAN}) JOIN countries ON iso_code = country_code
    WHERE year IS NOT NULL GROUP BY countries.region, iso_code, year)
SELECT region, year, count(*) AS n_countries, sum(people) AS population, sum(demand) AS demand_twh,
       sum(demand) * 1e9 / sum(people) AS kwh_per_capita,
       100 * sum(people) / sum(sum(people)) OVER same_year AS population_share_pct,
       100 * sum(demand) / nullif(sum(sum(demand)) OVER same_year, 0) AS demand_share_pct,
       count(access) AS n_with_access,
       sum(if(access > 100, 0, people * (100 - access) / 100)) AS people_without_access
FROM figures WHERE people > 0 AND demand >= 0
GROUP BY region, year WINDOW same_year AS (PARTITION BY year)"""
