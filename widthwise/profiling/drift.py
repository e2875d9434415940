"""Measure distribution drift in categorical columns between a sender's consecutive rosters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from widthwise.membership.rosters import ROSTER_KEY, build_roster_calendar
from widthwise.operators.records import Records
from widthwise.sources.feed import read_feed

CODED_COLUMNS = ("relationship", "sex_code", "country", "family_type", "plan")


def measure_drift(
    records: Records, columns: Sequence[str] = CODED_COLUMNS
) -> DataFrame:
    """Compute the total variation distance between consecutive rosters: 0 for identical distributions, 1 for disjoint.

    The distance is one minus the overlap, which sums the smaller of the two proportions of each shared value.
    """
    window_sql = "OVER (PARTITION BY sender, column_name, value ORDER BY file_date)"
    # Values with the same counts are interchangeable downstream. Aggregating them before the join
    # leaves few rows per roster, even for a large sender with high-cardinality columns.
    count_changes_df = (
        records.members(*columns)
        .unpivot(ROSTER_KEY, list(columns), "column_name", "value")
        .groupBy(*ROSTER_KEY, "column_name", "value")
        .agg(count("*").alias("n"))
        .selectExpr(
            "*",
            f"lag(file_date) {window_sql} AS last_seen",
            f"lag(n) {window_sql} AS n_before",
        )
        .groupBy(*ROSTER_KEY, "column_name", "last_seen", "n", "n_before")
        .agg(count("*").alias("value_count"))
    )
    in_both_rosters = "last_seen <=> previous_file_date"
    # Scale both proportions to whole numbers so that identical distributions give exactly 0.
    min_proportion_sql = (
        "least(double(n) * previous_records, double(n_before) * records)"
    )
    overlap_sql = f"sum(IF({in_both_rosters}, value_count * {min_proportion_sql}, 0))"
    denominator_sql = "(double(records) * max(previous_records))"
    return (
        count_changes_df.join(
            build_roster_calendar(records).where("previous_file_date IS NOT NULL"),
            ROSTER_KEY,
        )
        .groupBy(*ROSTER_KEY, "column_name", "previous_file_date", "records")
        .agg(
            expr(
                f"({denominator_sql} - {overlap_sql}) / {denominator_sql} AS distance"
            ),
            expr(f"sum(IF({in_both_rosters}, 0, value_count)) AS new_values"),
        )
    )


def field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drift of every categorical column between each sender's consecutive rosters in ``data_dir``."""
    return measure_drift(read_feed(spark, data_dir).records())
