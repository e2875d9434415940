"""Reject metrics over time: daily reject rates and time to resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from widthwise.functions.text import all_non_empty
from widthwise.operators.lookup import join_lookup
from widthwise.operators.records import Records
from widthwise.sources.feed import read_feed
from widthwise.sources.storage import materialize

_MEMBER_KEY = ["sender", "member_id"]


def compute_reject_rates(records: Records) -> DataFrame:
    """Compute daily and rolling seven-day reject rates per layout, including days with no records."""
    layout_window = "PARTITION BY layout_id ORDER BY received_day"
    window_7d = f"OVER ({layout_window} ROWS 6 PRECEDING)"
    return (
        records.with_rejected()
        .frame.groupBy("layout_id", expr("date(received_at) AS received_day"))
        .agg(count("*").alias("records"), count_if("rejected").alias("rejected"))
        .selectExpr(
            "*",
            f"datediff(lead(received_day) OVER ({layout_window}), received_day) AS step",
        )
        .selectExpr("*", "explode(sequence(0, coalesce(step, 1) - 1)) AS days_later")
        .selectExpr(
            "layout_id",
            "date_add(received_day, days_later) AS received_day",
            "IF(days_later = 0, records, 0) AS records",
            "IF(days_later = 0, rejected, 0) AS rejected",
        )
        .selectExpr(
            "*",
            "try_divide(rejected, records) AS reject_rate",
            f"try_divide(sum(rejected) {window_7d}, sum(records) {window_7d}) AS reject_rate_7d",
        )
    )


def measure_resolution_time(records: Records) -> DataFrame:
    """Compute the days from first reject to the next successful load, per sender and member.

    Uses aggregations and lookup joins instead of a window, which would put all of a member's
    records in one task.
    """
    members_df = (
        records.with_rejected().members("member_id").where(all_non_empty("member_id"))
    )
    events_df = materialize(
        members_df.select(*_MEMBER_KEY, "line_id", "received_at", "rejected")
    )
    rejected_df = events_df.where("rejected")
    loaded_df = events_df.where("NOT rejected")
    first_rejected_at = F.min("received_at").alias("first_rejected_at")

    resolutions_df = (
        join_lookup(
            loaded_df,
            rejected_df.groupBy(*_MEMBER_KEY).agg(first_rejected_at),
            _MEMBER_KEY,
            ["line_id"],
        )
        .where("received_at > first_rejected_at")
        .groupBy(*_MEMBER_KEY)
        .agg(F.min("received_at").alias("resolved_at"))
    )
    return (
        join_lookup(rejected_df, resolutions_df, _MEMBER_KEY, ["line_id"], "left")
        .where("resolved_at IS NULL OR received_at < resolved_at")
        .groupBy(*_MEMBER_KEY)
        .agg(
            first_rejected_at,
            F.min("resolved_at").alias("resolved_at"),
            count("*").alias("rejected_records"),
        )
        .selectExpr(
            "*",
            "datediff(date(resolved_at), date(first_rejected_at)) AS days_to_resolve",
        )
    )


def daily_reject_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reject rates by layout and received date for the feed in ``data_dir``."""
    return compute_reject_rates(read_feed(spark, data_dir).records())


def reject_resolution_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time to resolution per sender and rejected member, including unresolved rejects."""
    return measure_resolution_time(read_feed(spark, data_dir).records())
