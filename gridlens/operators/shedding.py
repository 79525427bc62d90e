"""Load shedding metrics computed from irregularly sampled readings.

Two steps need time ordering: finding the next reading and the sweep-line search for the peak. Both
run within short time slots first and then across one row per slot. This limits skew: for a large
grid or country, a task sorts either a single slot's rows or one row per slot.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import utc
from gridlens.functions.numbers import all_finite, divide_if_positive
from gridlens.functions.risk import supply_gap
from gridlens.operators.joins import join_lookup
from gridlens.storage.scratch import materialize

MAX_HOLD_HOURS = 24
SLOT_SECONDS = 600
UNKNOWN_COUNTRY = "UNK"
MONTH = ("country_code", "month_start")


def build_reading_intervals(
    telemetry: DataFrame, max_hold_hours: int = MAX_HOLD_HOURS
) -> DataFrame:
    """Return each grid's load and deficit as half-open intervals ``[read_at, until)``.

    Readings are deduplicated to their latest version, which is kept only if its generation and load
    are finite and non-negative. Each interval ends at the grid's next valid reading or after
    ``max_hold_hours``, whichever comes first.
    """
    valid_readings = (
        telemetry.groupBy("grid_id", "read_at")
        .agg(
            *(
                F.max_by(name, "row_id").alias(name)
                for name in ("generation_mw", "load_mw")
            )
        )
        .filter(
            all_finite("generation_mw", "load_mw")
            & (F.least("generation_mw", "load_mw") >= 0)
        )
        .withColumn("slot", utc.slot("read_at", SLOT_SECONDS))
    )
    slot_window = Window.partitionBy("grid_id", "slot").orderBy("read_at")
    # The key is null for each slot's last reading, so only those share a partition across slots.
    partition_key = F.when(F.col("next_in_slot").isNotNull(), F.col("slot"))
    cross_slot_window = Window.partitionBy("grid_id", partition_key).orderBy("read_at")
    next_read_at = F.coalesce(
        "next_in_slot", F.lead("slot_opens").over(cross_slot_window)
    )
    expires_at = F.timestamp_micros(
        F.unix_micros("read_at") + max_hold_hours * utc.HOUR_MICROS
    )
    return valid_readings.withColumns(
        {
            "next_in_slot": F.lead("read_at").over(slot_window),
            "slot_opens": F.first("read_at").over(slot_window),
        }
    ).select(
        "grid_id",
        "read_at",
        F.least(next_read_at, expires_at).alias("until"),
        "load_mw",
        F.greatest(supply_gap(), F.lit(0.0)).alias("deficit_mw"),
    )


def compute_unserved_energy(
    telemetry: DataFrame, grids: DataFrame, max_hold_hours: int = MAX_HOLD_HOURS
) -> DataFrame:
    """Compute covered hours, deficit hours, demand, unserved energy and the peak concurrent deficit
    across grids, per country and UTC month.

    One grid's surplus never offsets another's deficit. Grids without a country default to ``UNK``.
    """
    with_country = join_lookup(
        build_reading_intervals(telemetry, max_hold_hours),
        grids.drop("grid_name"),
        ["grid_id"],
    )
    intervals = materialize(
        _split_by_month(with_country.fillna({"country_code": UNKNOWN_COUNTRY}))
    )
    hours = utc.hours_between("since", "until")
    deficit = F.col("deficit_mw")
    totals = intervals.groupBy(*MONTH).agg(
        F.count_distinct("grid_id").alias("n_grids"),
        F.sum(hours).alias("covered_hours"),
        F.sum(F.when(deficit > 0, hours).otherwise(0.0)).alias("deficit_hours"),
        F.sum(F.col("load_mw") * hours).alias("demand_mwh"),
        F.sum(deficit * hours).alias("unserved_mwh"),
    )
    unserved_pct = divide_if_positive(100 * F.col("unserved_mwh"), "demand_mwh")
    return (
        totals.withColumn("unserved_pct", unserved_pct)
        .join(
            _compute_peak_deficits(intervals.filter(deficit > 0)), list(MONTH), "left"
        )
        .fillna({"peak_deficit_mw": 0.0})
    )


def _split_by_month(intervals: DataFrame) -> DataFrame:
    inclusive_end = F.timestamp_micros(F.unix_micros("until") - 1)
    first = utc.month_start("read_at")
    last = utc.month_start(inclusive_end)
    month_diff = 12 * (F.year(last) - F.year(first)) + F.month(last) - F.month(first)
    month = F.col("month_start")
    return (
        intervals.withColumn("months_on", F.explode(F.sequence(F.lit(0), month_diff)))
        .withColumn("month_start", F.add_months(first, F.col("months_on")))
        .select(
            *MONTH,
            "grid_id",
            F.greatest("read_at", utc.start_of_day(month)).alias("since"),
            F.least("until", utc.start_of_day(F.add_months(month, 1))).alias("until"),
            "load_mw",
            "deficit_mw",
        )
    )


def _compute_peak_deficits(steps: DataFrame) -> DataFrame:
    """Compute the peak concurrent deficit from a running sum over interval start and end events."""
    events = F.expr(
        "stack(2, since, deficit_mw, until, -deficit_mw) AS (instant, change)"
    )
    slot_window = Window.partitionBy(*MONTH, "slot").orderBy("instant")
    prior_slots_window = (
        Window.partitionBy(*MONTH)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        steps.select(*MONTH, events)
        .groupBy(*MONTH, utc.slot("instant", SLOT_SECONDS).alias("slot"), "instant")
        .agg(F.sum("change").alias("change"))
        .withColumn("rise", F.sum("change").over(slot_window))
        .groupBy(*MONTH, "slot")
        .agg(F.sum("change").alias("change"), F.max("rise").alias("rise"))
        .withColumn(
            "high",
            F.coalesce(F.sum("change").over(prior_slots_window), F.lit(0.0))
            + F.col("rise"),
        )
        .groupBy(*MONTH)
        .agg(F.max("high").alias("peak_deficit_mw"))
    )
