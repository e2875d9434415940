"""Derive coverage periods from enrollments and merge them into continuous spans."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from widthwise.functions.text import all_non_empty
from widthwise.members import ENROLLMENT_ORDER
from widthwise.operators.newest import newest
from widthwise.sources.tables import read_table

OPEN_END_DATE_SQL = "DATE '9999-12-31'"


def is_valid_period() -> Column:
    """Return whether an enrollment has a member ID and a valid date range. The result is never null."""
    return all_non_empty("member_id") & expr(
        f"(effective_date <= coalesce(termination_date, {OPEN_END_DATE_SQL})) <=> true"
    )


def to_coverage_periods(enrollments: DataFrame) -> DataFrame:
    """Filter to enrollments with a member ID and valid dates, and add inclusive ``first_day`` and ``last_day``.

    Rows are not deduplicated, so callers should count periods by distinct ``enrollment_id``.
    """
    return enrollments.where(is_valid_period()).selectExpr(
        "*",
        "effective_date AS first_day",
        f"coalesce(termination_date, {OPEN_END_DATE_SQL}) AS last_day",
    )


def read_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_coverage_periods(read_table(spark, data_dir, "enrollments"))


def get_covered_members(
    periods: DataFrame, as_of_date: date, *columns: str
) -> DataFrame:
    """Return each member covered on ``as_of_date``, with ``columns`` from their latest active period."""
    active_periods = periods.where(
        f"DATE '{as_of_date}' BETWEEN first_day AND last_day"
    )
    member_attributes = active_periods.select("member_id", *columns, *ENROLLMENT_ORDER)
    return newest(member_attributes, ["member_id"], ENROLLMENT_ORDER)


def merge_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent periods into continuous spans for each combination of ``keys``.

    Returns ``span_no``, ``span_start``, ``span_end``, the number of ``periods`` (rows) in the span and
    ``previous_end``. Periods are pre-aggregated to one row per start date, so window partition size is
    bounded by the number of dates even for a heavily skewed key.
    """
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY first_day"
    max_previous_end = f"max(last_day) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_span_start = "previous_end IS NULL OR datediff(first_day, previous_end) > 1"
    return (
        periods.groupBy(*keys, "first_day")
        .agg(F.max("last_day").alias("last_day"), count("*").alias("periods"))
        .selectExpr("*", f"{max_previous_end} AS previous_end")
        .selectExpr("*", f"{is_span_start} AS opens_span")
        .selectExpr("*", f"int(count_if(opens_span) OVER ({window_spec})) AS span_no")
        .groupBy(*keys, "span_no")
        .agg(
            expr("min(first_day) AS span_start"),
            expr("max(last_day) AS span_end"),
            expr("sum(periods) AS periods"),
            expr("max(IF(opens_span, previous_end, NULL)) AS previous_end"),
        )
    )
