"""DuckDB SQL reference queries for the jobs in ``telemetry``."""

from gridlens.plans.shared_sql import SCORED_TELEMETRY, round_even, utc


def risk_level(score: str) -> str:
    """Return a SQL expression that maps a score from 0 to 100 to its risk level."""
    return f"""CASE WHEN {score} >= 75 THEN 'CRITIQUE' WHEN {score} >= 50 THEN 'ÉLEVÉ'
                    WHEN {score} >= 25 THEN 'MODÉRÉ' ELSE 'FAIBLE' END"""


def _round_finite(value: str, decimals: int) -> str:
    return f"if(isfinite({value}), {round_even(value, decimals)}, NULL)"


def _ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(round_even(1e3 * ({numerator}) / nullif({denominator}, 0), 0) / 1e3, 0)"


OUTAGE_FEATURES = f"""
SELECT row_id, grid_id, clock::DATE AS date, {_round_finite("raw.generation_mw", 1)} AS generation_mw,
       {_round_finite("raw.load_mw", 1)} AS load_mw,
       {_round_finite("raw.load_mw - raw.generation_mw", 1)} AS generation_gap, hour(clock)::INT AS hour,
       month(clock)::INT AS month, (isodow(clock) - 1)::INT AS day_of_week,
       (month(clock) BETWEEN 6 AND 11)::INT AS is_wet_season, days_since_maintenance,
       {_round_finite("voltage_variance", 3)} AS voltage_variance,
       {_round_finite("temperature", 1)} AS temperature, {_round_finite("oil_price", 2)} AS oil_price,
       consecutive_low_gen, outage_24h
FROM (SELECT *, {utc("read_at")} AS clock FROM grid_telemetry) AS raw"""

TELEMETRY_VALIDATE = """
SELECT row_id, grid_id, read_at, CASE
    WHEN row_id < max(row_id) OVER (PARTITION BY grid_id, read_at) THEN 'superseded'
    WHEN grid_id NOT IN (SELECT grid_id FROM grids) THEN 'unknown_grid'
    WHEN (isfinite(generation_mw) AND isfinite(load_mw) AND isfinite(voltage_variance)
          AND isfinite(temperature) AND isfinite(oil_price) AND days_since_maintenance IS NOT NULL
          AND consecutive_low_gen IS NOT NULL) IS NOT TRUE THEN 'incomplete'
    WHEN generation_mw < 0 OR load_mw < 0 OR days_since_maintenance < 0 OR voltage_variance < 0
         OR consecutive_low_gen < 0 THEN 'negative'
    WHEN outage_24h IN (0, 1) THEN 'ok' ELSE 'unlabelled' END AS status
FROM grid_telemetry"""

LOW_GENERATION_SPELLS = f"""
WITH low_days AS (
    SELECT grid_id, {utc("read_at")}::DATE AS day, bool_or(outage_24h = 1) AS had_outage,
           min(generation_mw) FILTER (isfinite(generation_mw)) AS low
    FROM grid_telemetry GROUP BY ALL
    HAVING max(generation_mw) FILTER (isfinite(generation_mw)) < 2000)
SELECT grid_id, min(day) AS start_day, max(day) AS end_day, count(*)::INT AS n_days,
       min(low) AS min_generation_mw, (count(*) FILTER (had_outage))::INT AS outage_days
FROM (SELECT *, day - row_number() OVER (PARTITION BY grid_id ORDER BY day)::INT AS run
      FROM low_days)
GROUP BY grid_id, run"""

RULE_RISK = f"""
SELECT row_id, grid_id, read_at, points / 100 AS probability, {risk_level("points")} AS risk_level
FROM ({SCORED_TELEMETRY})"""

RISK_LEVELS = f"""
SELECT *, printf('%.1f%%', risk_score) AS probability, {risk_level("risk_score")} AS risk_level,
       CASE risk_level
       WHEN 'CRITIQUE' THEN 'Intervention immédiate requise. Activer les générateurs de secours.'
       WHEN 'ÉLEVÉ' THEN 'Alerter les équipes de maintenance. Réduire la charge non-essentielle.'
       WHEN 'MODÉRÉ' THEN 'Surveillance renforcée. Planifier une maintenance préventive.'
       ELSE 'Réseau stable. Continuer le monitoring standard.' END AS action
FROM (SELECT grid_id, count(*) AS n_labelled,
             round_even(1e3 * sum(outage_24h) / count(*), 0) / 10 AS risk_score
      FROM grid_telemetry WHERE outage_24h IN (0, 1) GROUP BY grid_id)"""

FLAG_RATE = f"""
SELECT grid_id, month_start, count(*) AS n_rows,
       count(*) FILTER (outage_24h IN (0, 1)) AS n_labelled,
       count(*) FILTER (outage_24h = 1) AS n_flagged, n_flagged / nullif(n_labelled, 0) AS flag_rate
FROM (SELECT *, date_trunc('month', {utc("read_at")})::DATE AS month_start FROM grid_telemetry)
GROUP BY ROLLUP (grid_id, month_start)"""

COUNTRY_RISK_ROLLUP = f"""
WITH newest AS (
    SELECT points, coalesce(country_code, 'UNK') AS country_code
    FROM ({SCORED_TELEMETRY}) LEFT JOIN grids USING (grid_id)
    QUALIFY row_number() OVER (PARTITION BY grid_id ORDER BY read_at DESC, row_id DESC) = 1)
SELECT CASE grouping(region, country_code) WHEN 0 THEN 'country' WHEN 1 THEN 'region' ELSE 'all' END
           AS level,
       region, country_code, count(*) AS n_grids, avg(points) AS mean_points,
       max(points) AS max_points, count(*) FILTER (points >= 75) AS n_critical
FROM (SELECT newest.*, coalesce(region, 'unknown') AS region
      FROM newest LEFT JOIN countries USING (country_code))
GROUP BY ROLLUP (region, country_code)"""

CLASSIFIER_METRICS = f"""
SELECT threshold::INT AS threshold,
       count(*) FILTER (points > threshold AND outage_24h = 1) AS tp,
       count(*) FILTER (points > threshold AND outage_24h = 0) AS fp,
       count(*) FILTER (points <= threshold AND outage_24h = 1) AS fn,
       count(*) FILTER (points <= threshold AND outage_24h = 0) AS tn,
       {_ratio_or_zero("tp", "tp + fp")} AS precision, {_ratio_or_zero("tp", "tp + fn")} AS recall,
       {_ratio_or_zero("tp + fn", "tp + fp + fn + tn")} AS outage_rate
FROM (SELECT *, unnest(range(15, 100, 5)) AS threshold
      FROM (SELECT points, outage_24h FROM ({SCORED_TELEMETRY}) UNION ALL SELECT NULL, NULL))
GROUP BY threshold"""

ROC_AUC = f"""
WITH names(score) AS (VALUES
    ('points'), ('generation_gap'), ('voltage_variance'), ('temperature'),
    ('days_since_maintenance')),
ranked AS (
    SELECT score, outage_24h, rank() OVER (PARTITION BY score ORDER BY value)
           + (count(*) OVER (PARTITION BY score, value) - 1) / 2 AS mid_rank
    FROM (SELECT outage_24h, points::DOUBLE AS points, gap AS generation_gap, voltage_variance,
                 temperature, days_since_maintenance::DOUBLE AS days_since_maintenance
          FROM ({SCORED_TELEMETRY}))
    UNPIVOT (value FOR score IN (
        points, generation_gap, voltage_variance, temperature, days_since_maintenance))
    WHERE outage_24h IN (0, 1) AND isfinite(value)),
sums AS (
    SELECT score, count(*) FILTER (outage_24h = 1) AS n_positive,
           count(*) FILTER (outage_24h = 0) AS n_negative,
           sum(mid_rank * outage_24h) - n_positive * (n_positive + 1) / 2 AS wins
    FROM names LEFT JOIN ranked USING (score) GROUP BY score)
SELECT * EXCLUDE (wins), {round_even("wins / nullif(n_positive * n_negative, 0)", 3)} AS auc_roc
FROM sums"""

FEATURE_DRIFT = f"""
WITH readings AS (
    SELECT date_trunc('month', {utc("read_at")})::DATE AS month_start, generation_mw, load_mw,
           load_mw - generation_mw AS generation_gap, voltage_variance, temperature, oil_price,
           COLUMNS(['days_since_maintenance', 'consecutive_low_gen'])::DOUBLE
    FROM grid_telemetry),
cells AS (
    SELECT feature, month(month_start) AS month, if(isfinite(entry), entry, NULL) AS value,
           if(year(month_start) < 2024, NULL, month_start) AS period
    FROM readings UNPIVOT INCLUDE NULLS (entry FOR feature IN (COLUMNS(* EXCLUDE month_start)))),
baselines AS (
    SELECT feature, month, sorted[1] AS lowest, sorted[-1] AS highest,
           [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature, month, list(value ORDER BY value) AS sorted
          FROM cells WHERE period IS NULL AND value IS NOT NULL GROUP BY ALL)),
months AS (
    SELECT feature, month, period, count(*) AS n_rows, count(*) - count(value) AS n_missing,
           count(*) FILTER (value < lowest OR value > highest) AS n_outside,
           histogram(if(value IS NULL, 10, len([e FOR e IN edges IF e < value]))) AS bins
    FROM cells JOIN baselines USING (feature, month) GROUP BY ALL),
shares AS (
    SELECT *, (coalesce(bins[bin], 0) + 0.5::DOUBLE) / (n_rows + 5.5) AS share
    FROM (SELECT *, unnest(range(11)) AS bin FROM months))
SELECT feature, live.period AS month_start, live.n_rows, live.n_missing, live.n_outside,
       sum((live.share - past.share) * ln(live.share / past.share)) AS psi
FROM shares AS live JOIN shares AS past USING (feature, month, bin)
WHERE live.period IS NOT NULL AND past.period IS NULL GROUP BY ALL"""

UNSERVED_ENERGY = f"""
WITH kept AS (
    SELECT grid_id, {utc("read_at")} AS since, load_mw,
           greatest(load_mw - generation_mw, 0) AS deficit
    FROM (FROM grid_telemetry QUALIFY row_id = max(row_id) OVER (PARTITION BY grid_id, read_at))
    WHERE isfinite(generation_mw) AND isfinite(load_mw) AND generation_mw >= 0 AND load_mw >= 0),
held AS (
    SELECT *, least(lead(since) OVER (PARTITION BY grid_id ORDER BY since),
                    since + INTERVAL 24 HOURS) AS until FROM kept),
steps AS (
    SELECT coalesce(country_code, 'UNK') AS country_code, opens::DATE AS month_start, grid_id,
           load_mw, deficit, greatest(since, opens) AS begins,
           least(until, opens + INTERVAL 1 MONTH) AS ends,
           (epoch_us(ends) - epoch_us(begins)) / 3.6e9 AS hours
    FROM (SELECT *, unnest(range(date_trunc('month', since), until, INTERVAL 1 MONTH)) AS opens
          FROM held)
    LEFT JOIN grids USING (grid_id)),
levels AS (
    SELECT country_code, month_start, instant, sum(deficit) AS level
    FROM (SELECT DISTINCT country_code, month_start, begins AS instant FROM steps)
    JOIN steps USING (country_code, month_start)
    WHERE begins <= instant AND instant < ends GROUP BY ALL)
FROM (SELECT country_code, month_start, count(DISTINCT grid_id) AS n_grids,
             sum(hours) AS covered_hours, sum(if(deficit > 0, hours, 0)) AS deficit_hours,
             sum(load_mw * hours) AS demand_mwh, sum(deficit * hours) AS unserved_mwh,
             100 * unserved_mwh / nullif(demand_mwh, 0) AS unserved_pct
      FROM steps GROUP BY country_code, month_start)
JOIN (SELECT country_code, month_start, max(level) AS peak_deficit_mw FROM levels GROUP BY ALL)
USING (country_code, month_start)"""
