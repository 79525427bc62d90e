"""DuckDB SQL equivalents of the jobs in ``loads``."""

from gridlens.plans import countries_sql, feeds_sql, power_sql
from gridlens.plans.shared_sql import (
    FIRST_INCOMING,
    HAS_REQUIRED_FIELDS,
    KEY,
    OBSERVATION_COLUMNS_SQL,
    VALID_INCOMING,
    VALUE_NOT_NAN,
    month_start,
    round_even,
    same_key,
)


def _anti_join_stored(candidates_sql: str) -> str:
    return f"""
    FROM ({candidates_sql}) AS offer
    WHERE NOT EXISTS (FROM observations AS held WHERE {same_key("held", "offer")})"""


def _inserted_rows_sql(
    candidates_sql: str, order_by: str = "payload_id, position"
) -> str:
    return f"""
    SELECT {OBSERVATION_COLUMNS_SQL} FROM ({_anti_join_stored(candidates_sql)})
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY {order_by}) = 1"""


OWID_INGEST = _inserted_rows_sql(f"""
FROM ({feeds_sql.OWID_OBSERVATIONS})
WHERE country_code IS NOT NULL AND country_name IN {feeds_sql.TRACKED_COUNTRY_NAMES}""")

WORLDBANK_INGEST = _inserted_rows_sql(feeds_sql.WORLDBANK_OBSERVATIONS)

RTE_INGEST = _inserted_rows_sql(
    feeds_sql.RTE_OBSERVATIONS, "payload_id, block_no, position"
)

EIA_INGEST = _inserted_rows_sql(feeds_sql.EIA_OBSERVATIONS)

_ESTIMATE = """greatest(
    coalesce(floor_mw, 1500),
    if(m BETWEEN 6 AND 11, coalesce(wet_base_mw, 4200), coalesce(dry_base_mw, 3600))
    + coalesce(yearly_gain_mw, 80) * (y - 2018))"""


def _estimates_sql(last_year: int) -> str:
    return _anti_join_stored(f"""
    SELECT {month_start("y", "m")} AS timestamp, country_code, country_name, region,
           'generation_mw' AS metric, {round_even(_ESTIMATE, 1)} AS value, 'MW' AS unit,
           'nerc_estimated' AS source, 'estimated' AS quality_flag
    FROM (SELECT *, unnest(range(1, 13)) AS m
          FROM (SELECT *, unnest(generate_series(2018, {last_year})) AS y
                FROM area_profiles WHERE needs_estimate))""")


SEASONAL_ESTIMATE = _estimates_sql(2023)

_REGISTERED_LINES = f"""
FROM ({feeds_sql.OWID_OBSERVATIONS})
WHERE country_code IS NOT NULL AND country_name IN (SELECT country_name FROM countries)"""
_REGISTERED_INDICATORS = f"""
FROM ({feeds_sql.WORLDBANK_UNFILTERED})
WHERE year BETWEEN 1990 AND 2024 AND country_code IN (SELECT country_code FROM countries)"""
_RECENT_DEMAND = (
    f"FROM ({feeds_sql.RTE_UNFILTERED}) WHERE timestamp >= {month_start('2024')}"
)

DOWNLOAD_BACKFILL = f"""
SELECT loaded.* REPLACE (coalesce(countries.region, loaded.region) AS region)
FROM (FROM ({_inserted_rows_sql(_REGISTERED_LINES)})
      UNION ALL FROM ({_inserted_rows_sql(_REGISTERED_INDICATORS)})
      UNION ALL FROM ({_inserted_rows_sql(_RECENT_DEMAND, "payload_id, block_no, position")})
      UNION ALL FROM ({EIA_INGEST})
      UNION ALL FROM ({_estimates_sql(2024)})) AS loaded
LEFT JOIN countries ON loaded.country_code = countries.country_code"""

_FULL_LOAD = f"""
FROM ({OWID_INGEST})
UNION ALL FROM ({WORLDBANK_INGEST})
    WHERE country_code IN ('NGA', 'GAB', 'ZAF', 'KEN', 'ETH', 'GHA', 'CIV', 'SEN', 'CMR', 'COD')
UNION ALL FROM ({SEASONAL_ESTIMATE})
UNION ALL FROM ({RTE_INGEST})
UNION ALL FROM ({EIA_INGEST})"""

_LOADED_STORE = f"""
SELECT id, {OBSERVATION_COLUMNS_SQL} FROM observations UNION ALL SELECT NULL, * FROM ({_FULL_LOAD})"""

_TELEMETRY_CANDIDATES = """
SELECT row_id, read_at AS timestamp, country_code, country_name, region, metric,
       if(isfinite(value), value, NULL) AS value, 'MW' AS unit, 'grid_' || grid_id AS source,
       'ok' AS quality_flag
FROM (SELECT *, unnest(['generation_mw', 'demand_mw']) AS metric,
             unnest([generation_mw, load_mw]) AS value FROM grid_telemetry)
JOIN grids USING (grid_id) LEFT JOIN countries USING (country_code)
WHERE country_code IS NOT NULL"""

CUSTOM_FEED_INGEST = f"""
SELECT source AS feed, * FROM ({_FULL_LOAD})
UNION ALL SELECT 'telemetry', * FROM ({_inserted_rows_sql(_TELEMETRY_CANDIDATES, "row_id")})"""

INGEST_ALL = f"""
SELECT country_code, count(*) AS total_rows, count(*) - count(id) AS inserted_rows,
       count(DISTINCT source) AS n_sources, min(timestamp) AS first_timestamp,
       max(timestamp) AS last_timestamp
FROM ({_LOADED_STORE}) GROUP BY ALL"""

INGEST_AND_REPORT = f"""
WITH loaded AS MATERIALIZED ({_LOADED_STORE})
SELECT country_code, gap.value AS access_pct, no_access_pct, risk_tier,
       transition.value AS renewables_pct, transition_score, mean_mw, std_mw, cv_pct,
       max_swing_mw, n_observations
FROM (SELECT DISTINCT country_code FROM loaded
      WHERE metric IN ('access_pct', 'renewables_pct', 'generation_mw', 'demand_mw'))
LEFT JOIN ({countries_sql.access_gap_sql("loaded")}) AS gap USING (country_code)
LEFT JOIN ({countries_sql.transition_score_sql("loaded")}) AS transition USING (country_code)
LEFT JOIN ({power_sql.demand_volatility_sql("loaded")}) ON country = country_code"""

CONFORM_OBSERVATIONS = f"SELECT {OBSERVATION_COLUMNS_SQL} FROM ({VALID_INCOMING})"

DEDUP_FIRST_WINS = f"""
SELECT batch_id, row_id, {OBSERVATION_COLUMNS_SQL}, count(*) OVER (PARTITION BY batch_id, {KEY}) AS n_offered
FROM ({VALID_INCOMING})
QUALIFY row_number() OVER (PARTITION BY batch_id, {KEY} ORDER BY row_id) = 1"""

NEW_ROWS = f"SELECT row_id, batch_id, {KEY}, value {_anti_join_stored(VALID_INCOMING)}"

APPENDED_INCOMING = _anti_join_stored(FIRST_INCOMING)

APPEND_DEDUP = f"""
SELECT batch_id, offered, rejected, offered - rejected - coalesce(n, 0) AS duplicates,
       coalesce(n, 0) AS inserted
FROM (SELECT batch_id, count(*) AS offered, count(*) FILTER (NOT ({HAS_REQUIRED_FIELDS})) AS rejected
      FROM incoming_rows GROUP BY ALL)
LEFT JOIN (SELECT batch_id, count(*) AS n FROM ({APPENDED_INCOMING}) GROUP BY ALL)
USING (batch_id)"""

APPEND_RESUME = f"""
SELECT metric, source, count(*) AS total_rows, count(row_id) AS inserted_rows,
       sum(value) FILTER (row_id IS NOT NULL AND isfinite(value)) AS inserted_value_sum,
       max(timestamp) AS last_timestamp
FROM (FROM observations UNION ALL BY NAME FROM ({APPENDED_INCOMING})) GROUP BY ALL"""

REVISION_UPSERT = f"""
WITH held AS (FROM observations QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY id) = 1),
offer AS (
    FROM ({VALID_INCOMING}) WHERE isfinite(value)
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY row_id DESC) = 1)
SELECT offer.timestamp, offer.country_code, offer.metric, offer.source,
       if(held.id IS NULL, 'insert', 'update') AS action, held.value AS old_value, offer.value,
       row_id
FROM offer LEFT JOIN held ON {same_key("held", "offer")}
WHERE held.value IS DISTINCT FROM offer.value"""

LOST_REVISIONS = f"""
WITH claims AS (
    SELECT *,
           first({VALUE_NOT_NAN}) OVER (PARTITION BY {KEY} ORDER BY id NULLS LAST, row_id) AS kept
    FROM (SELECT id, {KEY}, value FROM observations
          UNION ALL BY NAME SELECT DISTINCT row_id, {KEY}, value FROM ({VALID_INCOMING})))
SELECT country_code, metric, count(*) AS n_revisions, count(DISTINCT (timestamp, source)) AS n_keys,
       count(*) - count(kept) AS n_over_null, max(abs(value - kept)) AS max_abs_change
FROM claims WHERE row_id IS NOT NULL AND isfinite(value) AND kept IS DISTINCT FROM value
GROUP BY ALL"""
