"""Rule-based outage scorecard, plus risk levels and recommended actions for any risk score."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlens.functions import utc
from gridlens.functions.numbers import as_column, nan_to_null, round_even

LABEL = "outage_24h"
LOW_GENERATION_MW = 2000
SEVERE_GAP_MW = 3000

# Base, maximum and per-factor scorecard points. One point equals 1% outage probability.
BASE_POINTS = 15
MAX_POINTS = 95
FACTOR_POINTS = {
    "gap_1000": 10,
    "gap_2000": 20,
    "gap_3000": 35,
    "maintenance": 15,
    "voltage": 20,
    "low_generation": 25,
    "dry_season": 10,
    "heat": 10,
}

# Minimum score for each risk level, in descending order.
LEVEL_THRESHOLDS = {"CRITIQUE": 75, "ÉLEVÉ": 50, "MODÉRÉ": 25, "FAIBLE": 0}
# Recommended control room action for each risk level.
LEVEL_ACTIONS = {
    "CRITIQUE": "Intervention immédiate requise. Activer les générateurs de secours.",
    "ÉLEVÉ": "Alerter les équipes de maintenance. Réduire la charge non-essentielle.",
    "MODÉRÉ": "Surveillance renforcée. Planifier une maintenance préventive.",
    "FAIBLE": "Réseau stable. Continuer le monitoring standard.",
}


def is_labelled() -> Column:
    """Return whether a reading has a valid outage label (0 or 1)."""
    return F.col(LABEL).isNotNull() & F.col(LABEL).isin(0, 1)


def is_outage() -> Column:
    """Return whether a reading has a positive outage label. A null label gives false."""
    return F.col(LABEL).eqNullSafe(1)


def supply_gap() -> Column:
    """Return a reading's load minus its generation, in MW."""
    return F.col("load_mw") - F.col("generation_mw")


def risk_factors() -> dict[str, Column]:
    """Return a 0/1 flag for each scorecard factor. Missing measurements give 0."""
    gap = nan_to_null(supply_gap())
    conditions = {
        "gap_1000": (gap > 1000) & (gap <= 2000),
        "gap_2000": (gap > 2000) & (gap <= SEVERE_GAP_MW),
        "gap_3000": gap > SEVERE_GAP_MW,
        "maintenance": F.col("days_since_maintenance") > 30,
        "voltage": nan_to_null("voltage_variance") > 5,
        "low_generation": F.col("generation_mw") < LOW_GENERATION_MW,
        "dry_season": ~utc.is_wet_season("read_at"),
        "heat": nan_to_null("temperature") > 38,
    }
    return {
        name: F.when(condition, 1).otherwise(0)
        for name, condition in conditions.items()
    }


def scorecard_points() -> Column:
    """Return a reading's total scorecard points. The result is never null."""
    factor_total = sum(
        flag * FACTOR_POINTS[name] for name, flag in risk_factors().items()
    )
    return F.least(BASE_POINTS + factor_total, F.lit(MAX_POINTS))


def risk_score(probability: Column | str) -> Column:
    """Convert a probability to a score from 0 to 100, rounded to one decimal place."""
    return round_even(100 * as_column(probability), 1)


def risk_level(score: Column | str) -> Column:
    """Map a score from 0 to 100 to its risk level, or null if the score is null."""
    score = as_column(score)
    return F.coalesce(
        *(
            F.when(score >= threshold, level)
            for level, threshold in LEVEL_THRESHOLDS.items()
        )
    )


def recommended_action(level: Column | str) -> Column:
    """Return the recommended action for a risk level."""
    level = as_column(level)
    return F.coalesce(
        *(F.when(level == name, action) for name, action in LEVEL_ACTIONS.items())
    )


def format_percent(score: Column | str) -> Column:
    """Format a score as a percentage string, such as ``25.0%``."""
    return F.when(as_column(score).isNotNull(), F.format_string("%.1f%%", score))
