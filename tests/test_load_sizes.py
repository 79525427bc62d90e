"""Tests that a load sorts a bounded number of records per task. The feed is synthetic."""

from pyspark.sql import functions as F

from gridlens import session
from gridlens.sources.feed import Feed
from gridlens.storage import loading, store


def test_highly_compressible_records_are_split_across_partitions(
    spark, tmp_path, monkeypatch
):
    partition_sizes = []
    original_first_new = store.first_new

    def spy_first_new(offers, near):
        partition_sizes.extend(
            n for _, n in offers.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_first_new(offers, near)

    monkeypatch.setattr(store, "first_new", spy_first_new)
    monkeypatch.setattr(store, "BYTES_PER_OFFER", session.SORTED_SCAN_BYTES // 200)
    monkeypatch.setattr(loading, "ITEMS_PER_FILE", 10)
    mapping = {
        "timestamp": "timestamp_seconds(id)",
        "country_code": "'NGA'",
        "metric": "'load'",
    }
    meter_feed = Feed("meters", spark.range(300, numPartitions=1), mapping)
    load_result = loading.load_feeds(
        store.ObservationStore(spark, str(tmp_path)), [meter_feed]
    )
    assert (
        max(partition_sizes) <= 20
        and sum(partition_sizes) == load_result.inserted().count() == 300
    )
