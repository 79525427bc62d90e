"""SQL fragments shared by the DuckDB reference queries."""

KEY = "timestamp, country_code, metric, source"
OBSERVATION_COLUMNS_SQL = "timestamp, country_code, country_name, region, metric, value, unit, source, quality_flag"
HAS_REQUIRED_FIELDS = (
    "timestamp IS NOT NULL AND country_code IS NOT NULL AND metric IS NOT NULL"
)
NEWEST_FIRST = "timestamp DESC, source DESC NULLS LAST, id DESC"
VALUE_NOT_NAN = "CASE WHEN NOT isnan(value) THEN value END"
POWER_METRICS_FILTER = "metric IN ('generation_mw', 'demand_mw') AND isfinite(value)"
BRENT_PRICE_FILTER = (
    "metric = 'oil_price_epcbrent' AND country_code = 'GLOBAL' AND isfinite(value)"
)


def utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to UTC wall-clock time."""
    return f"({timestamp} AT TIME ZONE 'UTC')"


def month_start(year: str, month: str = "1") -> str:
    """Return SQL for the timestamp at the start of a UTC month."""
    return f"(make_timestamp({year}, {month}, 1, 0, 0, 0) AT TIME ZONE 'UTC')"


def round_even(value: str, decimals: int) -> str:
    """Return SQL that rounds half to even at ``decimals`` places by scaling, then scaling back."""
    return f"(round_even(({value}) * 1e{decimals}, 0) / 1e{decimals})"


def same_key(left: str, right: str) -> str:
    """Return a null-safe join condition on the natural key."""
    return " AND ".join(
        f"{left}.{column} IS NOT DISTINCT FROM {right}.{column}"
        for column in KEY.split(", ")
    )


def latest(column: str) -> str:
    """Return a SQL aggregate for a column's latest non-null, non-NaN value."""
    valid_filter = "NOT isnan(value)" if column == "value" else f"{column} IS NOT NULL"
    return f"first({column} ORDER BY {NEWEST_FIRST}) FILTER ({valid_filter})"


VALID_INCOMING = f"""
SELECT * REPLACE ({VALUE_NOT_NAN} AS value) FROM incoming_rows WHERE {HAS_REQUIRED_FIELDS}"""

FIRST_INCOMING = f"""
FROM ({VALID_INCOMING}) QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY row_id) = 1"""

SCORED_TELEMETRY = f"""
SELECT *, load_mw - generation_mw AS gap, least(95, 15
    + CASE WHEN isnan(gap) THEN 0 WHEN gap > 3000 THEN 35 WHEN gap > 2000 THEN 20
           WHEN gap > 1000 THEN 10 ELSE 0 END
    + if(days_since_maintenance > 30, 15, 0)
    + if(voltage_variance > 5 AND NOT isnan(voltage_variance), 20, 0)
    + if(generation_mw < 2000, 25, 0)
    + if(temperature > 38 AND NOT isnan(temperature), 10, 0)
    + if(month({utc("read_at")}) BETWEEN 6 AND 11, 0, 10))::INT AS points
FROM grid_telemetry"""
