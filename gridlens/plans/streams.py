"""Jobs that backfill a streaming job from a stored table and return its result.

Each replays the table in ``batches`` micro-batches. A rerun with the same ``work_dir`` processes
only remaining or new rows. To consume live data, start the job's class on that directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions import utc
from gridlens.models import anomaly, outage
from gridlens.plans.inputs import open_store, read_observations, read_telemetry
from gridlens.sources.tables import read_table
from gridlens.storage.scratch import resolve_output_dir
from gridlens.storage.table import Table
from gridlens.streaming import observations, telemetry
from gridlens.streaming.job import StreamJob

BATCHES = 3
# Models for the streaming jobs are trained on readings before this date.
LIVE_FROM = "2024-01-01"


def stream_append_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Stream deduplicated rows into the store, keeping the first per key however late it arrives."""
    output_dir = resolve_output_dir(spark, work_dir, "store-feeder")
    store = open_store(spark, data_dir, f"{output_dir}/store")
    return _replay(
        observations.ObservationIngestion(spark, output_dir, store), data_dir, batches
    )


def stream_rte_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Incrementally aggregate hourly demand per area from overlapping half-hourly downloads."""
    job = observations.HourlyDemand(
        spark, resolve_output_dir(spark, work_dir, "hourly-demand")
    )
    return _replay(job, data_dir, batches)


def stream_latest_values(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Incrementally update the dashboard's latest values without rescanning the store."""
    output_dir = resolve_output_dir(spark, work_dir, "latest-values")
    job = observations.LatestValues(
        spark, output_dir, read_observations(spark, data_dir)
    )
    return _replay(job, data_dir, batches)


def stream_volatility(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Update each country's grid volatility as generation and demand rows arrive."""
    job = observations.RunningVolatility(
        spark, resolve_output_dir(spark, work_dir, "volatility")
    )
    return _replay(job, data_dir, batches)


def stream_supply_gap(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Compute the supply gap by joining generation and demand rows arriving up to a week apart."""
    job = observations.SupplyGap(
        spark, resolve_output_dir(spark, work_dir, "supply-gap")
    )
    return _replay(job, data_dir, batches)


def stream_risk_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Emit an alert whenever a grid's scorecard risk level changes."""
    job = telemetry.RiskAlerts(
        spark, resolve_output_dir(spark, work_dir, "risk-alerts")
    )
    return _replay(job, data_dir, batches)


def stream_deficit_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Sessionize streaming readings with a severe supply deficit into episodes per grid."""
    job = telemetry.DeficitEpisodes(
        spark, resolve_output_dir(spark, work_dir, "deficit-episodes")
    )
    return _replay(job, data_dir, batches)


def stream_outage_score(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Score incoming readings with the model in ``work_dir/model``, training one if missing."""
    output_dir = resolve_output_dir(spark, work_dir, "live-outage-scores")
    model_dir = f"{output_dir}/model"
    if not Table(spark, model_dir).commits():
        train_df = outage.filter_usable_rows(_read_telemetry_history(spark, data_dir))
        outage.OutageModel.fit(train_df, outage.QUICK).save(model_dir)
    return _replay(
        telemetry.OutageScores(spark, output_dir, model_dir), data_dir, batches
    )


def stream_anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Count anomalies per grid and day, with the detector in ``work_dir/model`` or a new one."""
    output_dir = resolve_output_dir(spark, work_dir, "anomaly-alerts")
    model_dir = f"{output_dir}/model"
    if not Table(spark, model_dir).commits():
        detector, _ = anomaly.fit(_read_telemetry_history(spark, data_dir))
        detector.save(spark, model_dir)
    return _replay(
        telemetry.AnomalyAlerts(spark, output_dir, model_dir), data_dir, batches
    )


def _replay(job: StreamJob, data_dir: str, batches: int) -> DataFrame:
    return job.replay(read_table(job.spark, data_dir, job.table), batches)


def _read_telemetry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_telemetry(spark, data_dir).filter(
        F.col("read_at") < utc.timestamp_literal(LIVE_FROM)
    )
