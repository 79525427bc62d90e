"""Outage risk from the rule-based scorecard and from observed outages, without a trained model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions import risk, utc
from gridlens.functions.numbers import per_mille
from gridlens.operators.joins import join_lookup, union_by_name


def rule_risk(telemetry: DataFrame) -> DataFrame:
    """Compute the scorecard outage probability and risk level for each reading."""
    return telemetry.withColumn("points", risk.scorecard_points()).select(
        "row_id",
        "grid_id",
        "read_at",
        (F.col("points") / 100).alias("probability"),
        risk.risk_level("points").alias("risk_level"),
    )


def compute_observed_risk(telemetry: DataFrame) -> DataFrame:
    """Score each grid by its outage frequency and add the risk level and recommended action."""
    score = per_mille(F.count_if(risk.is_outage()), F.count("*")) / 10
    return (
        telemetry.filter(risk.is_labelled())
        .groupBy("grid_id")
        .agg(F.count("*").alias("n_labelled"), score.alias("risk_score"))
        .withColumn("probability", risk.format_percent("risk_score"))
        .withColumn("risk_level", risk.risk_level("risk_score"))
        .withColumn("action", risk.recommended_action("risk_level"))
    )


def flag_rate(readings: DataFrame, flag_column: str = risk.LABEL) -> DataFrame:
    """Compute the share of flagged readings per grid and month, per grid and overall.

    ``flag_column`` names a 0/1 or boolean column, such as the outage label or ``is_anomaly``.
    """
    flag_value = F.col(flag_column).cast("int")
    monthly_counts = readings.groupBy(
        "grid_id", utc.month_start("read_at").alias("month_start")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(flag_value.isin(0, 1)).alias("n_labelled"),
        F.count_if(flag_value == 1).alias("n_flagged"),
    )
    totals = [_total(name) for name in ("n_rows", "n_labelled", "n_flagged")]
    return _roll_up(monthly_counts, "grid_id", "month_start", totals).withColumn(
        "flag_rate", F.try_divide("n_flagged", "n_labelled")
    )


def country_risk_rollup(
    telemetry: DataFrame, grids: DataFrame, countries: DataFrame
) -> DataFrame:
    """Roll up the scorecard points of each grid's latest reading by country, region and overall."""
    latest_scores = telemetry.groupBy("grid_id").agg(
        F.max_by(risk.scorecard_points(), F.struct("read_at", "row_id")).alias("points")
    )
    per_country = (
        latest_scores.join(grids.select("grid_id", "country_code"), "grid_id", "left")
        .groupBy(F.coalesce("country_code", F.lit("UNK")).alias("country_code"))
        .agg(
            F.count("*").alias("n_grids"),
            F.sum("points").alias("points"),
            F.max("points").alias("max_points"),
            F.count_if(F.col("points") >= risk.LEVEL_THRESHOLDS["CRITIQUE"]).alias(
                "n_critical"
            ),
        )
    )
    with_region = join_lookup(
        per_country, countries.select("country_code", "region"), ["country_code"]
    )
    agg_exprs = [
        _total("n_grids"),
        (F.sum("points") / F.sum("n_grids")).alias("mean_points"),
        F.max("max_points").alias("max_points"),
        _total("n_critical"),
    ]
    level = (
        F.when(F.col("region").isNull(), "all")
        .when(F.col("country_code").isNull(), "region")
        .otherwise("country")
    )
    rollup = _roll_up(
        with_region.fillna({"region": "unknown"}), "region", "country_code", agg_exprs
    )
    return rollup.select(level.alias("level"), "*")


def _total(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).alias(name)


def _roll_up(
    df: DataFrame, outer_key: str, inner_key: str, agg_exprs: list[Column]
) -> DataFrame:
    """Aggregate like ``rollup``, but return a grand total row even for empty input."""
    subtotals = df.groupingSets(
        [[outer_key, inner_key], [outer_key]], outer_key, inner_key
    ).agg(*agg_exprs)
    return union_by_name(subtotals, df.agg(*agg_exprs))
