"""DuckDB reference queries for the jobs in ``store``."""

from gridlens.plans.shared_sql import KEY, latest, month_start, utc

OBSERVATION_QUERY = """
SELECT 'country' AS request, * FROM observations
WHERE country_code = 'NGA' AND metric IN ('generation_mw', 'access_pct', 'per_capita_kwh')
UNION ALL SELECT 'access', * FROM observations
WHERE country_code IN ('NGA', 'ZAF') AND metric = 'access_pct'
UNION ALL SELECT 'period', * FROM observations
WHERE timestamp BETWEEN '2019-01-01 00:00:00+00' AND '2020-01-01 00:00:00+00'
ORDER BY request, timestamp, id"""

_PARTITION_PERIOD_CASES = " ".join(
    f"WHEN count(*) OVER (PARTITION BY folder, left(day, {prefix_length})) <= 4000000 THEN {prefix_length}"
    for prefix_length in (2, 3, 4, 7)
)

STORE_PARTITION = f"""
WITH placed AS (
    SELECT *, strftime({utc("timestamp")}, '%Y-%m-%d') AS day,
           if(regexp_full_match(metric, '[a-z0-9_]{{1,64}}'), metric, NULL) AS folder
    FROM observations)
SELECT metric, period, count(*) AS n_rows, min(timestamp) AS first_timestamp,
       max(timestamp) AS last_timestamp
FROM (SELECT *, left(day, CASE {_PARTITION_PERIOD_CASES} ELSE 10 END) AS period FROM placed)
GROUP BY ALL"""

RECENT_OBSERVATIONS = """
SELECT country_code,
       row_number() OVER (PARTITION BY country_code ORDER BY timestamp, id)::INT AS position,
       id, timestamp, metric, value, unit, source
FROM (FROM observations WHERE metric IN ('generation_mw', 'access_pct', 'per_capita_kwh')
      QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY timestamp DESC, id DESC) <= 20)
"""

SERIES_EXTRACT = """
SELECT id, country_code, timestamp, value AS oil_production_kbd
FROM observations WHERE metric = 'oil_production_kbd' AND isfinite(value)"""

LATEST_PER_COUNTRY = f"""
SELECT max(timestamp) AS timestamp, country_code, {latest("country_name")} AS country_name,
       {latest("region")} AS region, metric, {latest("value")} AS value, {latest("unit")} AS unit,
       {latest("source")} AS source, {latest("quality_flag")} AS quality_flag
FROM observations GROUP BY country_code, metric"""

STORE_SUMMARY = """
SELECT count(*) AS total_rows, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       count(DISTINCT country_code) AS n_countries, count(DISTINCT source) AS n_sources
FROM observations"""

ROWS_BY_COUNTRY = (
    "SELECT country_code, count(*) AS n_rows FROM observations GROUP BY ALL"
)

DISTINCT_PROFILE = """
SELECT column_name, column_value, count(*) AS n_rows,
       count(column_value) OVER (PARTITION BY column_name) AS n_distinct
FROM observations UNPIVOT INCLUDE NULLS (column_value FOR column_name IN (
    country_code, country_name, region, metric, unit, source, quality_flag))
GROUP BY column_name, column_value"""

STORE_QUALITY_AUDIT = f"""
WITH usual AS (
    SELECT metric, unit AS usual_unit FROM observations WHERE unit IS NOT NULL GROUP BY metric, unit
    QUALIFY row_number() OVER (PARTITION BY metric ORDER BY count(*) DESC, unit) = 1),
checked AS (
    SELECT *, [
        if(NOT regexp_full_match(country_code, '[A-Z0-9-]+'), 'bad_code', NULL),
        if(isfinite(value), NULL, 'missing_value'),
        if(isfinite(value) AND value < 0 AND metric NOT LIKE '%price%', 'negative_value', NULL),
        if(isfinite(value) AND value > 100 AND metric IN (
            'access_pct', 'renewables_pct', 'access_to_electricity', 'electricity_share_renewables'
        ), 'over_100', NULL),
        if(unit = usual_unit, NULL, 'odd_unit'),
        if(id > min(id) OVER (PARTITION BY {KEY}), 'repeated_key', NULL)] AS issues
    FROM observations LEFT JOIN usual USING (metric))
FROM (SELECT id, unnest(issues) AS issue, country_code, metric, source FROM checked)
WHERE issue IS NOT NULL"""

SOURCE_RECONCILIATION = """
WITH twins(indicator, twin) AS (VALUES
    ('access_pct', 'access_to_electricity'), ('per_capita_kwh', 'per_capita_electricity'),
    ('renewables_pct', 'electricity_share_renewables')),
figures AS (
    SELECT source, metric, country_code, timestamp, arg_min(value, id) AS figure
    FROM observations WHERE isfinite(value) GROUP BY ALL)
SELECT indicator, country_code, timestamp, w.figure AS worldbank_value, o.figure AS owid_value,
       o.figure - w.figure AS difference,
       CASE WHEN o.figure IS NULL THEN 'only_worldbank' WHEN w.figure IS NULL THEN 'only_owid'
            ELSE 'both' END AS status
FROM (FROM figures JOIN twins ON metric = indicator WHERE source = 'worldbank') AS w
FULL JOIN (FROM figures JOIN twins ON metric = twin WHERE source = 'owid') AS o
USING (indicator, country_code, timestamp)"""

FEED_FRESHNESS = """
WITH lagged AS (
    SELECT *, floor((epoch_us(created_at) - epoch_us(timestamp)) / 3.6e9)::BIGINT AS lag_hours,
           max(timestamp) OVER (
               PARTITION BY source, metric, country_code ORDER BY epoch_us(created_at)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier
    FROM observations)
SELECT source, metric, count(*) AS n_rows, count(DISTINCT country_code) AS n_countries,
       max(timestamp) AS newest_timestamp, max(created_at) AS last_loaded_at,
       list(lag_hours ORDER BY lag_hours)[(count(*) + 1) // 2] AS median_lag_hours,
       max(lag_hours) AS max_lag_hours, count(*) FILTER (frontier > timestamp) AS n_out_of_order
FROM lagged GROUP BY source, metric"""

SERIES_GAPS = """
SELECT *, ceil((epoch_us(first_after) - epoch_us(last_before)) / 1.8e9)::BIGINT - 1 AS missing_slots
FROM (SELECT country_code, metric, source,
             lag(timestamp) OVER (PARTITION BY country_code, metric, source ORDER BY timestamp)
                 AS last_before,
             timestamp AS first_after
      FROM observations WHERE isfinite(value) AND (source = 'rte' OR starts_with(source, 'meter_')))
WHERE missing_slots > 0"""

GAP_FILL = f"""
WITH known AS (
    SELECT country_code, metric, source, year({utc("timestamp")}) AS y,
           first(value ORDER BY timestamp DESC, id DESC) AS v
    FROM observations WHERE source IN ('worldbank', 'owid') AND isfinite(value) GROUP BY ALL),
spans AS (
    SELECT *, lead(y) OVER series AS next_y, lead(v) OVER series AS next_v
    FROM known WINDOW series AS (PARTITION BY country_code, metric, source ORDER BY y))
SELECT {month_start("missing")} AS timestamp, country_code, metric, source,
       v + (next_v - v) * (missing - y) / (next_y - y) AS value, 'estimated' AS quality_flag
FROM (SELECT *, unnest(range(y + 1, next_y)) AS missing FROM spans)"""
