"""Streaming jobs that deduplicate loaded records and maintain the latest record per member."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr

from widthwise.functions.text import all_non_empty, record_hash
from widthwise.layout import Catalog
from widthwise.members import FEED_ORDER, MEMBER_COLUMNS
from widthwise.operators.newest import newest
from widthwise.sources.batch_table import BatchTable, KeyedTable
from widthwise.sources.feed import Feed
from widthwise.streaming.job import StreamJob


class DistinctRecords(StreamJob):
    """Appends loaded lines, deduplicated within each sender, roster date and layout.

    The state store holds one entry per distinct line.
    """

    keeps_state_for_ever = True

    def __init__(self, spark: SparkSession, root: str, catalog: Catalog):
        super().__init__(spark, root, catalog)
        self.table = BatchTable(spark, f"{root}/records")

    def transform(self, feed: Feed) -> DataFrame:
        # dropDuplicates would shuffle every duplicate to one task; partial aggregation combines them first.
        # A line is new if and only if all its occurrences have the same batch timestamp.
        return (
            feed.records()
            .loaded()
            .members("member_id", "plan")
            .withColumns(
                {"record_hash": record_hash("line_text"), "seen": current_timestamp()}
            )
            .groupBy(
                "sender", "file_date", "layout_id", "record_hash", "member_id", "plan"
            )
            .agg(
                F.min("line_id").alias("line_id"),
                expr("min(seen) = max(seen) AS is_new"),
            )
        )

    def write(self, batch_df: DataFrame, batch_no: int) -> bool:
        return self.table.append(batch_df.where("is_new").drop("is_new"), str(batch_no))

    def read(self) -> DataFrame:
        return self.table.read().drop("batch")


class CurrentMembers(StreamJob):
    """Upserts the latest loaded record per member. A late-arriving older roster never overwrites newer data."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str, catalog: Catalog):
        super().__init__(spark, root, catalog)
        self.table = KeyedTable(spark, f"{root}/members", ["member_id"], FEED_ORDER)

    def transform(self, feed: Feed) -> DataFrame:
        members = (
            feed.records()
            .loaded()
            .members(typed=True)
            .where(all_non_empty("member_id"))
        )
        return members.select(*MEMBER_COLUMNS, "sender", *FEED_ORDER)

    def write(self, batch_df: DataFrame, batch_no: int) -> bool:
        return self.table.upsert(
            newest(batch_df, ["member_id"], FEED_ORDER), str(batch_no)
        )

    def read(self) -> DataFrame:
        return self.table.current().select(
            *MEMBER_COLUMNS, "line_id", "sender", "file_date"
        )
