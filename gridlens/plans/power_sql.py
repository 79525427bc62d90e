"""DuckDB reference queries for the jobs in ``power``."""

from gridlens.plans.shared_sql import POWER_METRICS_FILTER, round_even, utc

_INSTALLED = "coalesce(installed_mw, if(country_code = 'NGA', 13000, NULL))"
_AVAILABLE = "coalesce(available_mw, if(country_code = 'NGA', 4500, NULL))"
_IS_WET_SEASON = f"month({utc('timestamp')}) BETWEEN 6 AND 11"


def demand_volatility_sql(table: str) -> str:
    """Build the query for rounded volatility statistics over any table of observations."""
    return f"""
    SELECT country_code AS country, {round_even("avg(value)", 1)} AS mean_mw,
           {round_even("stddev_samp(value)", 1)} AS std_mw,
           {round_even("100 * stddev_samp(value) / nullif(avg(value), 0)", 2)} AS cv_pct,
           {round_even("max(value) - min(value)", 1)} AS max_swing_mw, count(*) AS n_observations
    FROM {table} WHERE {POWER_METRICS_FILTER} GROUP BY country_code HAVING count(*) >= 3"""


DEMAND_VOLATILITY = demand_volatility_sql("observations")

ROLLING_VOLATILITY = f"""
SELECT country_code, day, count(*) OVER period AS n_observations, avg(value) OVER period AS mean_mw,
       stddev_samp(value) OVER period AS std_mw,
       max(value) OVER period - min(value) OVER period AS max_swing_mw,
       100 * std_mw / nullif(mean_mw, 0) AS cv_pct
FROM (SELECT country_code, {utc("timestamp")}::DATE AS day, value
      FROM observations WHERE {POWER_METRICS_FILTER})
WINDOW period AS (PARTITION BY country_code ORDER BY day RANGE INTERVAL 29 DAY PRECEDING)
QUALIFY n_observations >= 3 AND row_number() OVER (PARTITION BY country_code, day) = 1"""

GENERATION_TIMELINE = f"""
SELECT id, country_code,
       row_number() OVER (PARTITION BY country_code ORDER BY timestamp, id) AS position, timestamp,
       value, {_IS_WET_SEASON} AS is_wet_season, {_INSTALLED} AS installed_mw, {_AVAILABLE} AS available_mw
FROM observations LEFT JOIN area_profiles USING (country_code) WHERE metric = 'generation_mw'"""

WET_SEASON_BANDS = f"""
SELECT DISTINCT country_code, year({utc("timestamp")})::INT AS year,
       make_date(year, 6, 1) AS wet_start, make_date(year, 11, 30) AS wet_end
FROM observations WHERE metric = 'generation_mw'"""

SEASONAL_CAPACITY_USE = f"""
WITH seasons AS (
    SELECT country_code, year({utc("timestamp")})::INT AS year,
           if({_IS_WET_SEASON}, 'wet', 'dry') AS season,
           count(*) FILTER (metric = 'generation_mw') AS n_readings,
           avg(value) FILTER (metric = 'generation_mw') AS mean_generation_mw,
           avg(value) FILTER (metric = 'demand_mw') AS mean_demand_mw
    FROM observations WHERE {POWER_METRICS_FILTER} GROUP BY ALL)
SELECT seasons.*,
       if(mean_demand_mw > 0, 100 * mean_generation_mw / mean_demand_mw, NULL) AS demand_cover_pct,
       if({_INSTALLED} > 0, 100 * mean_generation_mw / {_INSTALLED}, NULL) AS installed_use_pct,
       if({_AVAILABLE} > 0, 100 * mean_generation_mw / {_AVAILABLE}, NULL) AS available_use_pct
FROM seasons LEFT JOIN area_profiles USING (country_code) WHERE n_readings > 0"""

GENERATION_DROPS = """
WITH points AS (
    SELECT country_code, source, timestamp, arg_min(value, id) AS value_mw
    FROM observations WHERE metric = 'generation_mw' AND isfinite(value) GROUP BY ALL),
falls AS (
    SELECT *, lag(value_mw) OVER series AS previous_mw
    FROM points WINDOW series AS (PARTITION BY country_code, source ORDER BY timestamp)
    QUALIFY previous_mw > 0 AND value_mw < previous_mw / 2
        AND lag(timestamp) OVER series >= timestamp - INTERVAL 24 HOUR)
SELECT *, 100 * (previous_mw - value_mw) / previous_mw AS drop_pct,
       (SELECT min(later.timestamp) FROM points AS later
        WHERE later.country_code = falls.country_code
          AND later.source IS NOT DISTINCT FROM falls.source AND later.timestamp > falls.timestamp
          AND later.value_mw >= 0.9 * falls.previous_mw) AS recovered_at
FROM falls"""

DAILY_LOAD_SUMMARY = f"""
SELECT country_code, source, {utc("timestamp")}::DATE AS day, count(*) AS n_readings,
       avg(value) AS mean_mw, min(value) AS min_mw, max(value) AS peak_mw,
       first(timestamp ORDER BY value DESC, timestamp) AS peak_at,
       if(peak_mw > 0, mean_mw / peak_mw, NULL) AS load_factor
FROM observations WHERE metric = 'demand_mw' AND isfinite(value) GROUP BY 1, 2, 3"""
