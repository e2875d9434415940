"""Upsert the loaded feed into the existing enrollment table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from widthwise.concurrency import run_concurrently
from widthwise.functions.text import all_non_empty
from widthwise.members import COVERAGE_KEY, ENROLLMENT_ORDER, FEED_ORDER, MEMBER_COLUMNS
from widthwise.operators.newest import newest
from widthwise.operators.records import Records
from widthwise.sources import storage
from widthwise.sources.feed import Feed, read_feed
from widthwise.sources.tables import read_table


def has_coverage_key() -> Column:
    return all_non_empty("member_id") & col("effective_date").isNotNull()


def split_by_coverage_key(feed: Feed) -> tuple[Records, Records]:
    """Return the latest loaded record per member and effective date, and loaded records missing either.

    Only the key columns are parsed here: the raw line is the most compact form of a record to
    shuffle, and deduplication drops most lines.
    """
    keyed_df = (
        feed.records()
        .loaded()
        .members(*COVERAGE_KEY, typed=True)
        .where(has_coverage_key())
    )
    latest_df = newest(
        keyed_df.select(*COVERAGE_KEY, *FEED_ORDER, "layout_id", "line_text"),
        COVERAGE_KEY,
        FEED_ORDER,
    )
    missing_key_df = (
        feed.records().members(*COVERAGE_KEY, typed=True).where(~has_coverage_key())
    )

    def to_records(lines: DataFrame) -> Records:
        return Feed(lines.drop(*COVERAGE_KEY), feed.catalog).all_lines()

    return to_records(latest_df), to_records(missing_key_df).loaded()


def get_latest_enrollments(enrollments_df: DataFrame) -> DataFrame:
    """Return the member columns of the latest row per member and effective date."""
    keyed_df = enrollments_df.where(has_coverage_key()).select(
        *MEMBER_COLUMNS, *ENROLLMENT_ORDER
    )
    return newest(keyed_df, COVERAGE_KEY, ENROLLMENT_ORDER).select(*MEMBER_COLUMNS)


def merge_members(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Upsert source into target, replacing matched rows in full and recording the ``action`` per key.

    Both inputs must have the member columns and one row per member and effective date.
    """
    struct_sql = f"struct({', '.join(name for name in MEMBER_COLUMNS if name not in COVERAGE_KEY)})"
    joined_df = target_df.selectExpr(*COVERAGE_KEY, f"{struct_sql} AS old").join(
        source_df.selectExpr(*COVERAGE_KEY, f"{struct_sql} AS new"),
        COVERAGE_KEY,
        "full",
    )
    action_sql = """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept'
        WHEN old = new THEN 'unchanged' ELSE 'updated' END AS action"""
    merged_df = joined_df.selectExpr(
        *COVERAGE_KEY, "coalesce(new, old) AS winner", action_sql
    )
    return merged_df.select("*", "winner.*").select(*MEMBER_COLUMNS, "action")


def merge_feed(feed: Feed, enrollments_df: DataFrame, root: str) -> DataFrame:
    """Write the ``merged`` table and a ``keyless`` table of rows with an incomplete key under ``root``.

    The existing enrollment table is never modified, so reruns and restarts are idempotent.
    """
    latest_records, missing_key_records = split_by_coverage_key(feed)
    merged_df = merge_members(
        get_latest_enrollments(enrollments_df), latest_records.members(typed=True)
    )
    missing_key_df = (
        enrollments_df.where(~has_coverage_key())
        .select("enrollment_id", *MEMBER_COLUMNS)
        .unionByName(
            missing_key_records.members(typed=True).select("line_id", *MEMBER_COLUMNS),
            allowMissingColumns=True,
        )
    )
    stored_df, _ = run_concurrently(
        enrollments_df.sparkSession,
        [
            lambda: storage.write_layer(merged_df, f"{root}/merged"),
            lambda: storage.overwrite(missing_key_df, f"{root}/keyless"),
        ],
    )
    return stored_df


def enrollment_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the feed and enrollments in ``data_dir`` and return the merged table."""
    root = output or storage.new_scratch_path(spark, "enrollment-merge")
    return merge_feed(
        read_feed(spark, data_dir), read_table(spark, data_dir, "enrollments"), root
    )
