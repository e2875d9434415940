"""Scheduled incremental loads that skip files ingested by earlier runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from widthwise.operators.feed_layers import FeedLayers
from widthwise.operators.layers import RunStamp
from widthwise.operators.lookup import join_lookup
from widthwise.sources.batch_table import BatchTable
from widthwise.sources.feed import Feed

_LEDGER_SCHEMA = "file_id bigint, run_no int"


class IncrementalIngest:
    """Appends new files to the bronze and silver tables and tracks them in a ledger.

    A run first claims its files in the ledger and then appends one batch to each layer. If it is
    interrupted, the next run completes the claimed batch, so each file is loaded exactly once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.ledger, self.bronze, self.silver = (
            BatchTable(spark, f"{root}/{name}")
            for name in ("ledger", "bronze", "silver")
        )

    def run(self, feed: Feed, listing_df: DataFrame, run_no: int) -> None:
        """Load the new files in ``listing_df`` and any incomplete batches. Write nothing if there are neither."""
        self._claim(listing_df, run_no)
        silver_batch_ids = self.silver.applied()
        bronze_batch_ids = self.bronze.applied()
        for batch_id in self.ledger.applied():
            if batch_id not in bronze_batch_ids:
                self.append_bronze(feed, batch_id)
            if batch_id not in silver_batch_ids:
                self.append_silver(feed, batch_id)

    def append_bronze(self, feed: Feed, batch_id: str) -> None:
        files_df = self.ledger.read(batch_id).select("file_id")
        # File IDs increase in arrival order, so this range filter lets the scan skip earlier runs' files.
        min_file_id, max_file_id = files_df.agg(
            F.min("file_id"), F.max("file_id")
        ).first()
        records = (
            feed.records()
            .where(f"file_id BETWEEN {min_file_id} AND {max_file_id}")
            .in_use()
        )
        batch_records = records.transform(
            lambda lines: join_lookup(
                lines, files_df, ["file_id"], ["line_id"], "left_semi"
            )
        )
        self.bronze.append(
            FeedLayers(feed.catalog).bronze_groups(batch_records, RunStamp(batch_id)),
            batch_id,
        )

    def append_silver(self, feed: Feed, batch_id: str) -> None:
        self.silver.append(
            FeedLayers(feed.catalog).silver_groups(self.bronze.read(batch_id)), batch_id
        )

    def stored_files(self) -> DataFrame:
        """Return the run number and the bronze and silver row counts for each file in the ledger."""
        files_df = self.ledger.read(if_new=_LEDGER_SCHEMA).drop("batch")
        for count_column, table in (
            ("bronze_rows", self.bronze),
            ("silver_rows", self.silver),
        ):
            rows_by_file = table.read(if_new="file_id bigint").groupBy("file_id")
            files_df = files_df.join(
                rows_by_file.agg(count("*").alias(count_column)), "file_id", "left"
            )
        return files_df.fillna(0, ["bronze_rows", "silver_rows"])

    def _claim(self, listing_df: DataFrame, run_no: int) -> None:
        batch_id = f"run-{run_no}"
        if batch_id in self.ledger.applied():
            return
        ledger_df = self.ledger.read(if_new=_LEDGER_SCHEMA)
        new_files_df = listing_df.select("file_id").join(
            ledger_df, "file_id", "left_anti"
        )
        if not new_files_df.isEmpty():
            self.ledger.append(new_files_df.withColumn("run_no", lit(run_no)), batch_id)
