"""DuckDB SQL equivalents of the jobs in ``feeds``."""

from gridlens.plans.shared_sql import OBSERVATION_COLUMNS_SQL, month_start


def _parse_number(expr: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    number = f"try_cast({expr} AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({number}), {number}, NULL)"


def _parse_year(expr: str) -> str:
    return f"if(regexp_full_match({expr}, '[0-9]{{4}}'), try_cast({expr} AS INT), NULL)"


def _unnest_json_array(
    relation: str, json_col: str, path: str, item_col: str, pos_col: str
) -> str:
    return f"""
    SELECT * EXCLUDE (elements), unnest(elements) AS {item_col},
           (generate_subscripts(elements, 1) - 1)::INT AS {pos_col}
    FROM (SELECT * EXCLUDE ({json_col}),
                 json_extract(if(json_valid({json_col}), {json_col}, NULL), '{path}[*]') AS elements
          FROM {relation})"""


def _csv_field(name: str) -> str:
    return f"nullif(fields[list_position(header, '{name}')], '')"


_METRICS = (
    "electricity_demand, electricity_generation, access_to_electricity, per_capita_electricity, "
    "fossil_electricity, solar_electricity, wind_electricity, hydro_electricity, "
    "electricity_share_renewables"
)
_NUMERIC_FIELDS = ", ".join(
    f"{_parse_number(_csv_field(name))} AS {name}"
    for name in f"population, gdp, {_METRICS}".split(", ")
)
_CSV_FIELDS = """
list_transform(
    regexp_extract_all(line || ',', '((?:"[^"]*"|[^,"])*),', 1),
    lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field))"""

TRACKED_COUNTRY_NAMES = """(
    'Nigeria', 'Gabon', 'South Africa', 'Kenya', 'Ethiopia', 'Ghana', 'Ivory Coast', 'Senegal',
    'Cameroon', 'Tanzania', 'Democratic Republic of Congo', 'Angola', 'Egypt', 'Morocco')"""

OWID_LINES = f"""
WITH lines AS (
    SELECT payload_id, unnest(texts) AS line, generate_subscripts(texts, 1) AS position
    FROM (SELECT payload_id, regexp_split_to_array(body, '\\r?\\n') AS texts FROM owid_files)),
records AS (
    SELECT payload_id, position, {_CSV_FIELDS} AS fields,
           (length(line) - length(replace(line, '"', ''))) % 2 = 0 AS closed,
           first(fields) OVER file AS header, row_number() OVER file AS line_no
    FROM lines WHERE line <> '' WINDOW file AS (PARTITION BY payload_id ORDER BY position))
SELECT payload_id, position, list_has_all(header, ['country', 'year']) AS is_headed,
       {_csv_field("country")} AS country, {_parse_year(_csv_field("year"))} AS year,
       {_csv_field("iso_code")} AS iso_code, {_NUMERIC_FIELDS}
FROM records WHERE line_no > 1 AND closed AND len(fields) = len(header)"""

OWID_CSV_SCAN = (
    f"SELECT * EXCLUDE (position, is_headed) FROM ({OWID_LINES}) WHERE is_headed"
)

OWID_SELECT = f"FROM ({OWID_CSV_SCAN}) WHERE country IN {TRACKED_COUNTRY_NAMES}"

OWID_OBSERVATIONS = f"""
SELECT payload_id, position, {month_start("year")} AS timestamp, iso_code[:3] AS country_code,
       country AS country_name, 'africa' AS region, metric, value,
       CASE WHEN metric IN ('access_to_electricity', 'electricity_share_renewables') THEN 'pct'
            WHEN metric = 'per_capita_electricity' THEN 'kWh' ELSE 'TWh' END AS unit,
       'owid' AS source, 'ok' AS quality_flag
FROM ({OWID_LINES}) UNPIVOT (value FOR metric IN ({_METRICS})) WHERE year IS NOT NULL"""

OWID_UNPIVOT = (
    f"SELECT payload_id, {OBSERVATION_COLUMNS_SQL} FROM ({OWID_OBSERVATIONS})"
)

_WORLDBANK_ITEMS = f"""
SELECT payload_id, position, indicator, item ->> 'countryiso3code' AS country_code,
       item ->> '$.country.value' AS country_name, {_parse_year("(item ->> 'date')")} AS year,
       {_parse_number("(item ->> 'value')")} AS value
FROM ({_unnest_json_array("worldbank_payloads", "body", "$[1]", "item", "position")})"""

WORLDBANK_FLATTEN = f"""
FROM ({_WORLDBANK_ITEMS}) WHERE year BETWEEN 2000 AND 2023 AND value IS NOT NULL"""

_INDICATORS = """(VALUES
    ('EG.USE.ELEC.KH.PC', 'per_capita_kwh', 'kWh'),
    ('EG.ELC.ACCS.ZS', 'access_pct', 'pct'),
    ('EG.ELC.RNEW.ZS', 'renewables_pct', 'pct')) AS indicators(indicator, metric, unit)"""

WORLDBANK_UNFILTERED = f"""
SELECT *, {month_start("year")} AS timestamp, 'africa' AS region, 'worldbank' AS source,
       'ok' AS quality_flag
FROM ({_WORLDBANK_ITEMS}) JOIN {_INDICATORS} USING (indicator)
WHERE country_code <> '' AND value IS NOT NULL"""

WORLDBANK_OBSERVATIONS = (
    f"FROM ({WORLDBANK_UNFILTERED}) WHERE year BETWEEN 2000 AND 2023"
)

WORLDBANK_NORMALIZE = (
    f"SELECT payload_id, {OBSERVATION_COLUMNS_SQL} FROM ({WORLDBANK_OBSERVATIONS})"
)

_RTE_BLOCKS = _unnest_json_array(
    "rte_payloads", "body", "$.consumption", "block", "block_no"
)
_TYPED_BLOCKS = (
    f"(SELECT *, coalesce(block ->> 'type', 'D') AS type FROM ({_RTE_BLOCKS}))"
)
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"

RTE_READINGS = f"""
SELECT payload_id, block_no, position, fetched_at, type,
       coalesce(country_code, 'FR') AS country_code,
       if(readings.country_code IS NULL, 'France', country_name) AS country_name,
       if(regexp_full_match(item ->> 'start_date', '{_TIMESTAMP_PATTERN}'),
          try_cast(item ->> 'start_date' AS TIMESTAMPTZ), NULL) AS timestamp,
       {_parse_number("(item ->> 'value')")} AS value
FROM ({_unnest_json_array(_TYPED_BLOCKS, "block", "$.values", "item", "position")}) AS readings"""

RTE_FLATTEN = f"""
SELECT payload_id, block_no, position, timestamp, value, type
FROM ({RTE_READINGS}) WHERE timestamp IS NOT NULL"""

RTE_UNFILTERED = f"""
SELECT *, 'europe' AS region, 'demand_mw' AS metric, 'MW' AS unit, 'rte' AS source,
       'ok' AS quality_flag
FROM ({RTE_READINGS}) WHERE timestamp <= fetched_at"""

RTE_OBSERVATIONS = (
    f"FROM ({RTE_UNFILTERED}) WHERE timestamp >= fetched_at - INTERVAL 720 HOUR"
)

RTE_NORMALIZE = (
    f"SELECT payload_id, {OBSERVATION_COLUMNS_SQL} FROM ({RTE_OBSERVATIONS})"
)

_PERIOD_PATTERN = r"\d{4}(-\d\d(-\d\d)?)?"

EIA_FLATTEN = f"""
SELECT payload_id, position, dataset, item ->> 'period' AS period,
       if(regexp_full_match(period, '{_PERIOD_PATTERN}'),
          try_cast((period || '-01-01')[:10] AS TIMESTAMP) AT TIME ZONE 'UTC', NULL) AS timestamp,
       item ->> 'product' AS product, item ->> 'series' AS series,
       item ->> 'countryRegionId' AS country_region_id, item ->> 'productId' AS product_id,
       {_parse_number("(item ->> 'value')")} AS value
FROM ({_unnest_json_array("eia_payloads", "body", "$.response.data", "item", "position")})"""

_PRODUCERS = """(VALUES
    ('NG', 'NGA', 'Nigeria'), ('GA', 'GAB', 'Gabon'), ('AO', 'AGO', 'Angola'),
    ('LY', 'LBY', 'Libya'), ('DZ', 'DZA', 'Algeria'), ('GQ', 'GNQ', 'Equatorial Guinea'),
    ('CG', 'COG', 'Congo')) AS producers(country_region_id, iso, name)"""

EIA_OBSERVATIONS = f"""
WITH items AS (
    SELECT *, 'eia' AS source, 'ok' AS quality_flag
    FROM ({EIA_FLATTEN}) WHERE timestamp IS NOT NULL AND value IS NOT NULL)
SELECT *, 'GLOBAL' AS country_code, 'Global' AS country_name, 'global' AS region,
       'oil_price_' || coalesce(lower(product), 'crude') AS metric, 'USD_per_barrel' AS unit
FROM items WHERE dataset = 'crude' AND coalesce(product IN ('EPCBRENT', 'EPCWTI'), true)
UNION ALL
SELECT *, 'GLOBAL', 'Global', 'global', 'gas_price_henry_hub', 'USD_per_mmbtu'
FROM items WHERE dataset = 'gas' AND coalesce(series = 'RNGC1', true)
UNION ALL
SELECT items.*, coalesce(iso, 'UNK'), coalesce(name, 'Unknown'), 'africa', 'oil_production_kbd',
       'thousand_barrels_per_day'
FROM items LEFT JOIN {_PRODUCERS} USING (country_region_id)
WHERE dataset = 'production' AND coalesce(product_id = '53', true)"""

_EIA_LONG = f"SELECT payload_id, {OBSERVATION_COLUMNS_SQL} FROM ({EIA_OBSERVATIONS})"
EIA_CRUDE_PRICES = f"{_EIA_LONG} WHERE dataset = 'crude'"
EIA_GAS_PRICES = f"{_EIA_LONG} WHERE dataset = 'gas'"
EIA_OIL_PRODUCTION = f"{_EIA_LONG} WHERE dataset = 'production'"

UNION_SOURCES = f"{WORLDBANK_NORMALIZE} UNION ALL {_EIA_LONG}"

CODE_LOOKUP = f"""
SELECT 'worldbank' AS feed, indicator AS code, metric AS maps_to, unit AS label,
       count(position) AS n_items
FROM worldbank_payloads LEFT JOIN ({_WORLDBANK_ITEMS}) USING (payload_id, indicator)
LEFT JOIN {_INDICATORS} USING (indicator) GROUP BY ALL
UNION ALL
SELECT 'eia', country_region_id, coalesce(iso, 'UNK'), coalesce(name, 'Unknown'), count(*)
FROM ({EIA_FLATTEN}) LEFT JOIN {_PRODUCERS} USING (country_region_id)
WHERE dataset = 'production' GROUP BY ALL"""


def _audit_sql(feed: str, items_sql: str, time_col: str) -> str:
    return f"""
    SELECT '{feed}' AS feed, payload_id,
           CASE WHEN body IS NULL OR regexp_full_match(body, '\\s*') THEN 'missing'
                WHEN NOT json_valid(body) THEN 'malformed'
                WHEN n IS NULL THEN 'empty' ELSE 'ok' END AS status,
           coalesce(n, 0) AS n_items, coalesce(n - timed, 0) AS n_bad_time,
           coalesce(n - valued, 0) AS n_bad_value
    FROM {feed}_payloads LEFT JOIN (
        SELECT payload_id, count(*) AS n, count({time_col}) AS timed, count(value) AS valued
        FROM ({items_sql}) GROUP BY ALL) USING (payload_id)"""


PAYLOAD_AUDIT = f"""
{_audit_sql("worldbank", _WORLDBANK_ITEMS, "year")}
UNION ALL {_audit_sql("rte", RTE_READINGS, "timestamp")}
UNION ALL {_audit_sql("eia", EIA_FLATTEN, "timestamp")}"""
