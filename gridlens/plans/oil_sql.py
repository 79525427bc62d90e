"""DuckDB reference queries for the jobs in ``oil``."""

from gridlens.plans.feeds_sql import EIA_OBSERVATIONS
from gridlens.plans.shared_sql import (
    KEY,
    NEWEST_FIRST,
    BRENT_PRICE_FILTER,
    round_even,
    utc,
)


def _align_series_sql(table: str) -> str:
    return f"""
    SELECT made.id AS production_id, price.id AS price_id, made.country_code, timestamp,
           made.value AS production_kbd, price.value AS brent_price
    FROM {table} AS made JOIN {table} AS price USING (timestamp)
    WHERE made.metric = 'oil_production_kbd' AND price.metric = 'oil_price_epcbrent'
      AND isfinite(made.value) AND isfinite(price.value)"""


def _pearson(x: str, y: str) -> str:
    return f"if(min({x}) < max({x}) AND min({y}) < max({y}), corr({x}, {y}), NULL)"


def _correlation_sql(table: str) -> str:
    corr_expr = _pearson("brent_price", "production_kbd")
    return f"""
    SELECT country_code, count(*) AS n_points, {round_even(corr_expr, 3)} AS correlation,
           {round_even("avg(brent_price)", 2)} AS brent_mean,
           {round_even("avg(production_kbd)", 1)} AS production_mean,
           CASE WHEN {corr_expr} > 0.5 THEN 'strong' WHEN {corr_expr} >= 0.2 THEN 'moderate'
                WHEN {corr_expr} < 0.2 THEN 'weak' END AS interpretation
    FROM ({_align_series_sql(table)}) GROUP BY country_code HAVING count(*) >= 5"""


SERIES_ALIGN = _align_series_sql("observations")

PRICE_PRODUCTION_CORRELATION = _correlation_sql("observations")

EIA_CORRELATION_REPORT = f"""
WITH figures AS (
    SELECT payload_id AS id, {KEY}, value FROM ({EIA_OBSERVATIONS}) WHERE country_code <> 'UNK'
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY payload_id, position) = 1)
{_correlation_sql("figures")}"""

OIL_PRICE_BACKFILL = f"""
WITH prices AS (
    SELECT timestamp, first(value ORDER BY {NEWEST_FIRST}) AS brent_price
    FROM observations WHERE {BRENT_PRICE_FILTER} GROUP BY timestamp)
SELECT row_id, read_at, timestamp AS price_timestamp, brent_price,
       if(isfinite(reading.oil_price), reading.oil_price, brent_price) AS oil_price,
       if(isfinite(reading.oil_price), false, brent_price IS NOT NULL) AS is_backfilled
FROM grid_telemetry AS reading ASOF LEFT JOIN prices ON read_at >= timestamp"""

OIL_PRICE_GRID_STABILITY = f"""
WITH rates AS (
    SELECT country_code, date_trunc('month', {utc("read_at")}) AS month, avg(outage_24h) AS rate
    FROM grid_telemetry JOIN grids USING (grid_id)
    WHERE outage_24h IN (0, 1) AND country_code IS NOT NULL GROUP BY ALL),
prices AS (
    SELECT date_trunc('month', {utc("timestamp")}) AS priced_in,
           if(min(value) = max(value), min(value), avg(value)) AS price,
           unnest([0, 3, 6, 12]) AS lag_months
    FROM observations WHERE {BRENT_PRICE_FILTER} GROUP BY 1)
SELECT country_code, lag_months, count(*) AS n_months, avg(rate) AS mean_outage_rate,
       {_pearson("rate", "price")} AS correlation
FROM rates JOIN prices ON month = priced_in + to_months(lag_months)
GROUP BY country_code, lag_months HAVING count(*) >= 5"""
