"""Streaming alerts for high reject rates per layout and for repeatedly rejected members."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit, window

from widthwise.functions.text import all_non_empty
from widthwise.functions.verdicts import REACTION_COLUMN
from widthwise.layout import REJECT, REPORT, Catalog
from widthwise.sources.batch_table import KeyedTable
from widthwise.sources.feed import Feed
from widthwise.streaming.job import StreamJob


class RejectRateWindows(StreamJob):
    """Counts verdicts per layout in 24-hour sliding windows. State is bounded by layout count and date range."""

    LENGTH, SLIDE = "24 hours", "6 hours"
    MIN_RECORDS, MAX_REJECT_PERCENT = 20, 20

    def __init__(self, spark: SparkSession, root: str, catalog: Catalog):
        super().__init__(spark, root, catalog)
        keys = ["layout_id", "window_start"]
        self.table = KeyedTable(spark, f"{root}/windows", keys, ["batch_no"])

    def transform(self, feed: Feed) -> DataFrame:
        alert_sql = f"records >= {self.MIN_RECORDS} AND 100 * rejected > {self.MAX_REJECT_PERCENT} * records"
        return (
            feed.records()
            .with_verdict()
            .frame.groupBy("layout_id", window("received_at", self.LENGTH, self.SLIDE))
            .agg(
                count("*").alias("records"),
                expr(f"count_if({REACTION_COLUMN} = '{REPORT}') AS reported"),
                expr(f"count_if({REACTION_COLUMN} = '{REJECT}') AS rejected"),
            )
            .selectExpr(
                "layout_id",
                "window.start AS window_start",
                "* EXCEPT (layout_id, window)",
                f"{alert_sql} AS alert",
            )
        )

    def write(self, batch_df: DataFrame, batch_no: int) -> bool:
        return self.table.upsert(
            batch_df.withColumn("batch_no", lit(batch_no)), str(batch_no)
        )

    def read(self) -> DataFrame:
        return self.table.current().drop("batch_no")


class RejectStreaks(StreamJob):
    """Alerts on members rejected in several consecutive rosters, and clears the alert once they load.

    The state per member is the latest roster date with a loaded record and the set of dates with a reject.
    The streak consists of the reject dates after that latest load, so it does not depend on arrival order.
    """

    MIN_STREAK = 3
    keeps_state_for_ever = True

    def __init__(self, spark: SparkSession, root: str, catalog: Catalog):
        super().__init__(spark, root, catalog)
        self.table = KeyedTable(
            spark, f"{root}/alerts", ["sender", "member_id"], ["batch_no"]
        )

    def transform(self, feed: Feed) -> DataFrame:
        return (
            feed.records()
            .with_rejected()
            .members("member_id")
            .where(all_non_empty("member_id"))
            .groupBy("sender", "member_id")
            .agg(
                expr("max(IF(rejected, NULL, file_date)) AS last_loaded"),
                expr("collect_set(IF(rejected, file_date, NULL)) AS rejected_on"),
            )
        )

    def write(self, batch_df: DataFrame, batch_no: int) -> bool:
        # Members with fewer than MIN_STREAK reject dates never had an alert, so there is nothing to clear.
        streaks = (
            batch_df.where(f"size(rejected_on) >= {self.MIN_STREAK}")
            .selectExpr(
                "*",
                "filter(rejected_on, d -> last_loaded IS NULL OR d > last_loaded) AS streak",
            )
            .selectExpr(
                "sender",
                "member_id",
                "size(streak) AS streak_length",
                "array_min(streak) AS first_file_date",
                "array_max(streak) AS last_file_date",
                f"{batch_no}L AS batch_no",
            )
        )
        return self.table.upsert(streaks, str(batch_no))

    def read(self) -> DataFrame:
        """Return the active alerts."""
        return (
            self.table.current()
            .where(f"streak_length >= {self.MIN_STREAK}")
            .drop("batch_no")
        )
