"""What-if grid scenarios, scored with the outage model."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions import utc
from gridlens.models.outage import OutageModel, with_answers
from gridlens.models.publication import PREDICTION_COLUMNS
from gridlens.sources.tables import TABLE_SCHEMAS

# Preset feature values, in order: generation, load, gap, month, weekday, wet season, days since
# maintenance, voltage variance, temperature, oil price and consecutive days of low generation.
PRESETS = {
    "nigeria_normal": (4200.0, 6000.0, 1800.0, 8, 2, 1, 10, 2.1, 28.0, 75.0, 0),
    "nigeria_crise": (1800.0, 7000.0, 5200.0, 3, 1, 0, 45, 8.5, 38.0, 95.0, 7),
    "gabon_normal": (350.0, 420.0, 70.0, 6, 3, 1, 20, 1.5, 26.0, 75.0, 0),
    "gabon_crise": (180.0, 450.0, 270.0, 8, 0, 1, 60, 6.2, 33.0, 90.0, 4),
}


def preset_scenarios(spark: SparkSession, today: date) -> DataFrame:
    """Return the presets plus ``typical_day`` (a Nigerian baseline), with negative scenario IDs."""
    is_wet = int(utc.FIRST_WET_MONTH <= today.month <= utc.LAST_WET_MONTH)
    baseline = (
        3800.0,
        6200.0,
        2400.0,
        today.month,
        today.weekday(),
        is_wet,
        15,
        3.2,
        32.0,
        78.0,
        2,
    )
    scenarios = PRESETS | {"typical_day": baseline}
    rows = [
        (-i, name, *features) for i, (name, features) in enumerate(scenarios.items(), 1)
    ]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["scenarios"])


def score_scenarios(
    model: OutageModel,
    scenarios: DataFrame,
    names: Sequence[str] | None = None,
    include_details: bool = False,
    fill_missing: bool = False,
) -> DataFrame:
    """Score all scenarios, or only those in ``names``, using their features exactly as provided.

    ``include_details`` adds the formatted probability, recommended action and key inputs.
    """
    selected_df = (
        scenarios.filter(F.col("scenario").isin(*names)) if names else scenarios
    )
    output_cols = PREDICTION_COLUMNS if include_details else ["risk_level"]
    return with_answers(model.score(selected_df, fill_missing)).select(
        "scenario_id",
        "scenario",
        "is_scored",
        "probability",
        "risk_score",
        *output_cols
    )
