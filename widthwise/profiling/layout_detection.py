"""Detect the best-matching known layout for files whose declared layout is missing or wrong."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from widthwise.layout import RecordType, get_first_record_types
from widthwise.operators.lookup import LookupTable
from widthwise.operators.records import Records
from widthwise.sources.constants import create_constant_table
from widthwise.sources.feed import Feed, read_feed


def select_best_layouts(
    lines: DataFrame,
    record_types: Mapping[int, RecordType],
    group_key: list[str],
    condition: str = "true",
) -> DataFrame:
    """Select the layout with the lowest rule violation rate for each ``group_key``.

    Each line is validated against every layout with an active rule and aggregated to counts in the same task.
    Only layouts that satisfy ``condition``, a SQL predicate on ``lines`` and ``loadable_lines``, are considered.
    """
    rule_counts = {
        layout_id: active_count
        for layout_id, record_type in record_types.items()
        if (active_count := sum(field.is_active() for field in record_type.fields))
    }
    candidate = expr(
        f"explode(CAST(array({', '.join(map(str, rule_counts))}) AS ARRAY<BIGINT>))"
    )
    candidate_records = Records.from_lines(
        lines.select(*group_key, "line_text"), record_types, "candidate"
    )
    candidate_records = candidate_records.transform(
        lambda df: df.withColumn("candidate", candidate)
    )

    rule_counts_df = create_constant_table(
        lines.sparkSession, list(rule_counts.items()), "candidate bigint, rules bigint"
    )
    rate_sql = "violations / (lines * rules) AS violation_rate"
    return (
        candidate_records.violation_counts(*group_key, "candidate")
        .where(condition)
        .join(rule_counts_df, "candidate")
        .groupBy(*group_key)
        .agg(expr(f"min(struct({rate_sql}, candidate, lines, loadable_lines)) AS best"))
        .selectExpr(
            *group_key,
            "best.candidate AS best_layout_id",
            "best.lines",
            "best.violation_rate",
            "best.loadable_lines",
        )
    )


def detect_layouts(feed: Feed) -> DataFrame:
    """Detect, per file, the best layout for the lines that have no valid layout."""
    return select_best_layouts(
        feed.unread(), get_first_record_types(feed.catalog), ["file_id"]
    )


def find_mislabelled(feed: Feed) -> DataFrame:
    """Find files where the declared layout loads less than half of the lines and another loads more than half.

    If several layouts qualify, the best match is returned. Only files that load less than half of their
    lines are validated against the other layouts.
    """
    file_layout_key = ["file_id", "layout_id"]
    records = feed.records()
    failing_files = LookupTable(
        records.with_rejected()
        .frame.groupBy(*file_layout_key)
        .agg(count("*").alias("lines"), expr("count_if(NOT rejected) AS loaded_lines"))
        .where("2 * loaded_lines < lines")
        .drop("lines"),
        file_layout_key,
    )
    lines = failing_files.join(feed.lines, ["line_id"])
    best = select_best_layouts(
        lines,
        records.record_types,
        [*file_layout_key, "loaded_lines"],
        "2 * loadable_lines > lines",
    )
    return best.select(
        *file_layout_key, "best_layout_id", "lines", "loaded_lines", "loadable_lines"
    )


def layout_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the best known layout for each file in ``data_dir`` that has no valid layout."""
    return detect_layouts(read_feed(spark, data_dir))


def mislabelled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files in ``data_dir`` that were written in a different layout from the one they declare."""
    return find_mislabelled(read_feed(spark, data_dir))
