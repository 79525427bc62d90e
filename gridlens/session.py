"""Build a Spark session tuned for these jobs and apply per-query config overrides.

Results do not depend on these settings. Jobs run on any session and leave its config unchanged.
"""

import math
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has Parquet statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In memory, observations take about twenty times their Parquet size and a few times their shuffle
# size. With these limits, each task sorts a few hundred megabytes.
SORTED_SCAN_BYTES = 8 << 20
SORTED_SHUFFLE_BYTES = 24 << 20

# Maps (session id, config key) to the original value, followed by one entry per active override.
_conf_overrides: dict[tuple[str, str], list[str | None]] = {}
_conf_overrides_lock = Lock()


def build_session(
    local_cores: int | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, locally on ``local_cores`` or else on the spark-submit master."""
    settings = dict(SETTINGS)
    if local_cores:
        settings |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                local_cores
            ),
            # Local files are cheap to open, so even a small one is worth splitting across cores.
            "spark.sql.files.openCostInBytes": "512k",
        }
    settings |= overrides or {}
    return SparkSession.builder.appName("gridlens").config(map=settings).getOrCreate()


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return ``df`` bound to a clone of its session with ``settings`` applied.

    The clone inherits the caller's original config, functions and streaming query listeners. The
    caller's session is never modified, so other threads never see the settings.
    """
    spark = df.sparkSession
    with _conf_overrides_lock:
        cloned_session = SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession()
        )
        for (session_id, name), (original_value, *_) in _conf_overrides.items():
            if session_id == _get_session_id(spark):
                _set_or_unset_conf(cloned_session, name, original_value)
    for name, value in settings.items():
        cloned_session.conf.set(name, value)
    query_manager = cloned_session._jsparkSession.streams()
    for existing_listener in query_manager.listListeners():
        query_manager.removeListener(existing_listener)
    for listener in spark._jsparkSession.streams().listListeners():
        query_manager.addListener(listener)

    view = f"handover_{uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return cloned_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings and restore the original values on exit.

    Contexts may overlap and exit in any order; the last to exit restores the original value.
    Overrides are visible to other threads, so use this only for settings that do not affect
    results. Unlike ``with_settings``, it reuses the session's Python workers and generated code.
    """
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(_override_conf(spark, name, value))
        yield


@contextmanager
def small_sorts(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Cap partition sizes for sorting ``n_bytes`` of Parquet, so larger inputs use more tasks.

    Aggregating strings or structs sorts all of a task's rows first. A scan still cannot split a
    row group, but each task reads at most two files, however well they compress. Existing settings
    are kept where they produce smaller tasks.
    """
    conf, settings = spark._jsparkSession.sessionState().conf(), {}
    if n_bytes > SORTED_SCAN_BYTES:
        advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        as_bytes = getattr(
            spark._jvm, "org.apache.spark.network.util.JavaUtils"
        ).byteStringAsBytes
        n_tasks = max(
            conf.numShufflePartitions(), math.ceil(2 * n_bytes / SORTED_SCAN_BYTES)
        )
        scan_bytes = min(conf.filesMaxPartitionBytes(), SORTED_SCAN_BYTES)
        settings = {
            "spark.sql.files.maxPartitionBytes": scan_bytes,
            "spark.sql.files.openCostInBytes": max(
                conf.filesOpenCostInBytes(), scan_bytes // 2
            ),
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": n_tasks,
            advisory_size_key: min(
                as_bytes(spark.conf.get(advisory_size_key)), SORTED_SHUFFLE_BYTES
            ),
        }
    with session_settings(
        spark, {name: str(value) for name, value in settings.items()}
    ):
        yield


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    key = (_get_session_id(spark), name)
    with _conf_overrides_lock:
        previous_values = _conf_overrides.get(key) or [spark.conf.get(name, None)]
        spark.conf.set(name, value)
        _conf_overrides[key] = [*previous_values, value]
    try:
        yield
    finally:
        with _conf_overrides_lock:
            original_value, *active_values = _conf_overrides.pop(key)
            active_values.remove(value)
            if active_values:
                _conf_overrides[key] = [original_value, *active_values]
            _set_or_unset_conf(
                spark, name, active_values[-1] if active_values else original_value
            )


def _get_session_id(spark: SparkSession) -> str:
    return spark._jsparkSession.sessionUUID()


def _set_or_unset_conf(spark: SparkSession, name: str, value: str | None) -> None:
    if value is None:
        spark.conf.unset(name)
    else:
        spark.conf.set(name, value)
