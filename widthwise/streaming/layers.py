"""Validate incoming lines and incrementally update the medallion layers and the document collection."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from widthwise.concurrency import run_concurrently
from widthwise.functions.verdicts import STATUS_COLUMN, REACTION_COLUMN
from widthwise.layout import Catalog
from widthwise.operators import layers
from widthwise.operators.feed_layers import FeedLayers
from widthwise.operators.layers import RunStamp
from widthwise.sources.batch_table import BatchTable
from widthwise.sources.collection import Collection
from widthwise.sources.feed import Feed
from widthwise.streaming.job import StreamJob


class StreamingLayers(StreamJob):
    """Stateless job that appends each micro-batch to bronze, audit, silver, gold and the collection.

    Lines without a valid layout go to ``unread``. An interrupted batch resumes at the first table that
    is missing it. Batch names include the query ID, so multiple streams can share a collection.
    """

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, root: str, catalog: Catalog, collection: Collection
    ):
        super().__init__(spark, root, catalog)
        self.collection = collection
        self.layers = FeedLayers(catalog)
        self.unread, self.bronze, self.audit, self.silver, self.gold = (
            BatchTable(spark, f"{root}/{name}")
            for name in ("unread", "bronze", "audit", "silver", "gold")
        )

    def transform(self, feed: Feed) -> DataFrame:
        return feed.lines

    def write(self, batch_df: DataFrame, batch_no: int) -> bool:
        feed = Feed(batch_df, self.catalog)
        stamp = RunStamp(f"stream-{self.lasting_id()}-{batch_no}")
        run_id = stamp.run_id

        def write_bronze() -> None:
            self.bronze.append(
                self.layers.bronze_groups(feed.records_in_use(), stamp), run_id
            )

        def write_downstream_layers() -> None:
            self.silver.append(
                self.layers.silver_groups(self.bronze.read(run_id)), run_id
            )
            self.gold.append(
                [
                    layers.gold(group)
                    for group in self.layers.apart(self.silver.read(run_id))
                ],
                run_id,
            )
            documents = map(
                self.layers.documents, self.layers.apart(self.gold.read(run_id))
            )
            self.collection.append(reduce(DataFrame.union, documents), stamp)

        def write_audit() -> None:
            audit_df = layers.audit_trail(
                self.bronze.read(run_id), "line_id", "layout_id"
            )
            self.audit.append(audit_df, run_id)

        run_concurrently(
            self.spark,
            [write_bronze, lambda: self.unread.append(feed.unread(), run_id)],
        )
        run_concurrently(self.spark, [write_downstream_layers, write_audit])
        return True

    def trace_lines(self, documents: DataFrame) -> DataFrame:
        """Return each bronze row's verdict with its line's row counts in silver, gold and ``documents``."""
        downstream_tables = {
            "silver_rows": self.silver.read(),
            "gold_rows": self.gold.read(),
            "documents": documents,
        }
        silver, gold, exported = (
            df.select("line_id", lit(name).alias("place"))
            for name, df in downstream_tables.items()
        )
        counts = (
            silver.union(gold)
            .union(exported)
            .groupBy("line_id")
            .agg(
                *(
                    expr(f"count_if(place = '{name}') AS {name}")
                    for name in downstream_tables
                )
            )
        )
        bronze = self.bronze.read()
        member_id_sql = self.layers.member_sql(bronze, typed=False)["member_id"]
        verdicts = bronze.selectExpr(
            "line_id", "layout_id", member_id_sql, STATUS_COLUMN, REACTION_COLUMN
        )
        return verdicts.join(counts, "line_id", "left").fillna(
            0, list(downstream_tables)
        )
