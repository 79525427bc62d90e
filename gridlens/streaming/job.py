"""Shared streaming job support: directory layout, exactly-once micro-batches and table replay."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridlens.operators.instalments import split_into_batches, parse_last_arrival
from gridlens.session import with_settings
from gridlens.sources.tables import TABLE_SCHEMAS
from gridlens.storage.files import StoragePath
from gridlens.storage.scratch import scratch_scope
from gridlens.storage.table import UpsertTable

# These streams accept arbitrarily late data, so their state must be kept on disk, not on the heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for jobs that keep their inbox, checkpoint and tables under one ``folder``.

    Producers add directories of Parquet files to the inbox in arrival order. Restarting the job
    with the same ``folder`` resumes it from its checkpoint.
    """

    # The table that defines the input schema, and the column that gives the arrival order.
    table: str
    arrival = "row_id"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.inbox = f"{folder}/inbox"
        self._schema = TABLE_SCHEMAS[self.table]

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to the stream and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the job's output tables."""

    def start(
        self,
        stream: DataFrame | None = None,
        settings: Mapping[str, str] | None = None,
        **trigger,
    ) -> StreamingQuery:
        """Start the query with the given trigger, on the inbox or a stream with the same schema.

        ``settings``, such as the number of shuffle partitions for state, apply only to this query.
        It runs in a cloned session: the caller's listeners receive its events, but
        ``spark.streams`` does not list it, so use the returned query to await or stop it.
        """
        if stream is None:
            stream = self.spark.readStream.schema(self._schema).parquet(
                f"{self.inbox}/*"
            )
        isolated_stream = with_settings(
            stream, {**ROCKSDB_STATE_CONF, **(settings or {})}
        )
        writer = self.writer(isolated_stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()

    def deliver(self, df: DataFrame, name: str) -> StoragePath:
        """Atomically add a batch to the inbox. ``name`` must not have been used before."""
        staging_path = f"{self.folder}/staging/{uuid4().hex}"
        target_path = f"{self.inbox}/delivery-{name}"
        df.write.parquet(staging_path)
        StoragePath(self.spark, staging_path).move_to(target_path)
        return StoragePath(self.spark, target_path)

    def replay(self, history_df: DataFrame, batches: int) -> DataFrame:
        """Replay a stored table in arrival order and return the result.

        Only rows past the high-water mark are delivered, so a replay can be rerun after an
        interruption or when the table has grown. The stream stops after each batch and resumes from
        its checkpoint for the next. Each batch is deleted from the inbox once it is processed.
        """
        offsets = [
            int(offset)
            for offset in StoragePath(self.spark, f"{self.folder}/replayed").children()
        ]
        if StoragePath(self.spark, self.inbox).children():
            self.drain()
            inbox_df = self.spark.read.schema(self._schema).parquet(f"{self.inbox}/*")
            offsets += [
                offset
                for offset in inbox_df.agg(F.max(self.arrival)).first()
                if offset is not None
            ]
        if offsets:
            history_df = history_df.filter(F.col(self.arrival) > max(offsets))
        for name, batch_df in split_into_batches(
            history_df, self.arrival, batches
        ).items():
            batch_path = self.deliver(batch_df, name)
            self.drain()
            StoragePath(
                self.spark, f"{self.folder}/replayed/{parse_last_arrival(name)}"
            ).create()
            batch_path.remove()
        return self.result()


def foreach_labeled_batch(
    stream: DataFrame, handler: Callable[[DataFrame, str], object]
) -> DataStreamWriter:
    """Call ``handler`` on each micro-batch of a stateless stream, with a label stable across retries.

    Tables skip labels they have already published, which turns Spark's at-least-once delivery into
    exactly-once results. The query ID keeps a new checkpoint's batch IDs from colliding with old ones.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            handler(batch_df, f"{query_id}-{batch_id}")

    return stream.writeStream.foreachBatch(process_batch)


def upsert_changes(aggregated_df: DataFrame, table: UpsertTable) -> DataStreamWriter:
    """Upsert the rows of a streaming aggregation that change in each micro-batch.

    A retried batch is written again, because Spark only commits its state if it is computed. The
    table's merge function must therefore be idempotent.
    """
    writer = aggregated_df.writeStream.outputMode("update")
    return writer.foreachBatch(lambda changes_df, _: table.upsert(changes_df))
