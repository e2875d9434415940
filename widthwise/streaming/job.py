"""Shared streaming infrastructure: file sources, checkpointing and exactly-once micro-batch writes."""

import json
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from widthwise.layout import Catalog
from widthwise.sources import storage
from widthwise.sources.feed import Feed
from widthwise.sources.tables import SCHEMAS

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_line_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream feed lines from the Parquet files in a directory or a glob of directories."""
    return read_table_stream(spark, "feed_lines", path, files_per_batch)


def read_table_stream(
    spark: SparkSession, table: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


class Stream(ABC):
    """Base class for streams that store their checkpoint and output tables under ``root``.

    Writes are idempotent: tables skip batch numbers they have already committed, so a micro-batch
    that Spark replays after a restart has no effect.
    """

    output_mode = "update"
    # Enable to default to RocksDB, since state that never expires would outgrow the executor heap.
    keeps_state_for_ever = False

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def query(self, source: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``write``."""
        return source

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_no: int) -> bool:
        """Write one micro-batch of query output. Return False if the write was skipped."""

    def lasting_id(self) -> str:
        """Return the query ID that Spark assigns on first start and persists in the checkpoint."""
        return json.loads(
            storage.read_text(self.spark, f"{self.root}/_checkpoint/metadata")
        )["id"]

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every ``interval`` or, if omitted, process all available data and stop.

        State that never expires is stored in RocksDB, unless the session configures another provider.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.query(source)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/_checkpoint")
            .foreachBatch(self._write_batch)
            .trigger(**trigger)
        )
        conf = source.sparkSession.conf
        if not self.keeps_state_for_ever or conf.get(STATE_STORE_PROVIDER_KEY, None):
            return writer.start()
        # The query copies the session config on start, so the override can be unset right afterwards.
        conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER)
        try:
            return writer.start()
        finally:
            conf.unset(STATE_STORE_PROVIDER_KEY)

    def catch_up(self, source: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start(source).awaitTermination()

    def _write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        if not self.write(batch_df, batch_no):
            # Force evaluation, because Spark only commits a batch's state when its rows are consumed.
            batch_df.write.format("noop").mode("overwrite").save()


class StreamJob(Stream):
    """Base class for streams that parse feed lines using a layout catalog."""

    def __init__(self, spark: SparkSession, root: str, catalog: Catalog):
        super().__init__(spark, root)
        self.catalog = catalog

    @abstractmethod
    def transform(self, feed: Feed) -> DataFrame:
        """Build the job's streaming DataFrame from the feed."""

    def query(self, source: DataFrame) -> DataFrame:
        return self.transform(Feed(source, self.catalog))
