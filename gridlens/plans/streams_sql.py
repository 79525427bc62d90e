"""DuckDB batch reference queries for the final results of the jobs in ``streams``."""

from gridlens.plans.feeds_sql import RTE_READINGS
from gridlens.plans.loads_sql import APPENDED_INCOMING
from gridlens.plans.shared_sql import (
    FIRST_INCOMING,
    HAS_REQUIRED_FIELDS,
    OBSERVATION_COLUMNS_SQL,
    POWER_METRICS_FILTER,
    SCORED_TELEMETRY,
    utc,
)
from gridlens.plans.telemetry_sql import risk_level

STREAM_APPEND_DEDUP = (
    f"SELECT row_id, {OBSERVATION_COLUMNS_SQL} FROM ({APPENDED_INCOMING})"
)

STREAM_RTE_DEMAND = f"""
SELECT country_code, date_trunc('hour', {utc("timestamp")}) AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS n_readings, avg(value) AS mean_mw, max(value) AS peak_mw
FROM (FROM ({RTE_READINGS}) WHERE type = 'D' AND timestamp IS NOT NULL AND value IS NOT NULL
      QUALIFY row_number() OVER (
          PARTITION BY country_code, timestamp ORDER BY payload_id, block_no, position) = 1)
GROUP BY ALL"""

STREAM_LATEST_VALUES = f"""
SELECT country_code, metric, timestamp, source, value, id IS NULL AS from_stream
FROM (FROM observations UNION ALL BY NAME FROM incoming_rows) WHERE {HAS_REQUIRED_FIELDS} AND isfinite(value)
QUALIFY row_number() OVER (
    PARTITION BY country_code, metric
    ORDER BY timestamp DESC, source DESC NULLS LAST, id NULLS LAST, row_id) = 1"""

STREAM_VOLATILITY = f"""
SELECT country_code, count(*) AS n_observations, avg(value) AS mean_mw,
       stddev_samp(value) AS std_mw, max(value) - min(value) AS max_swing_mw,
       100 * std_mw / nullif(mean_mw, 0) AS cv_pct
FROM ({FIRST_INCOMING}) WHERE {POWER_METRICS_FILTER} GROUP BY country_code HAVING count(*) >= 3"""

STREAM_SUPPLY_GAP = f"""
WITH counted AS (FROM ({FIRST_INCOMING}) WHERE isfinite(value))
SELECT g.country_code, g.source, g.timestamp, g.value AS generation_mw, d.value AS demand_mw,
       d.value - g.value AS gap_mw, greatest(g.received_at, d.received_at) AS matched_at
FROM counted AS g JOIN counted AS d ON g.country_code = d.country_code
    AND g.source IS NOT DISTINCT FROM d.source AND g.timestamp = d.timestamp
WHERE g.metric = 'generation_mw' AND d.metric = 'demand_mw'
  AND abs(epoch_us(g.received_at) - epoch_us(d.received_at)) <= 168 * 3.6e9"""

STREAM_RISK_ALERTS = f"""
WITH fresh AS (
    SELECT row_id, grid_id, read_at, points, {risk_level("points")} AS risk_level
    FROM ({SCORED_TELEMETRY})
    QUALIFY coalesce(read_at > max(read_at) OVER (
        PARTITION BY grid_id ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true))
SELECT *, lag(risk_level) OVER (PARTITION BY grid_id ORDER BY row_id) AS previous_level
FROM fresh QUALIFY risk_level IS DISTINCT FROM previous_level"""

STREAM_DEFICIT_EPISODES = f"""
WITH severe AS (
    SELECT *, read_at > lag(read_at) OVER (PARTITION BY grid_id ORDER BY read_at) + INTERVAL 36 HOUR
              AS follows_pause
    FROM ({SCORED_TELEMETRY}) WHERE isfinite(gap) AND gap > 3000)
SELECT grid_id, min(read_at) AS started_at, max(read_at) AS ended_at, count(*) AS n_readings,
       max(gap) AS peak_gap_mw, count(*) FILTER (outage_24h = 1) AS n_outages
FROM (SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY grid_id ORDER BY read_at)
                AS episode
      FROM severe)
GROUP BY grid_id, episode"""
