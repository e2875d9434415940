"""Publish a delivered file only if its control total matches and its bad line rate is within the threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from widthwise.concurrency import run_concurrently
from widthwise.operators.lookup import join_lookup
from widthwise.plans.lake import Lake
from widthwise.sources import storage
from widthwise.sources.feed import Feed, read_feed
from widthwise.sources.tables import read_table


def evaluate_files(
    feed: Feed, listing_df: DataFrame, max_bad_percent: int = 20
) -> DataFrame:
    """Return a quality gate decision for each file in the listing or the feed.

    A line counts as bad if it is rejected or has no known layout.
    """
    records = feed.all_lines().with_rejected()
    counts_df = records.frame.groupBy("file_id").agg(
        count("*").alias("lines"),
        count_if(col("rejected") | ~records.is_known()).alias("bad_lines"),
    )
    files_df = counts_df.join(
        listing_df.selectExpr("file_id", "declared_lines", "true AS listed"),
        "file_id",
        "full",
    )
    decision_sql = f"""CASE
        WHEN listed IS NULL THEN 'unlisted'
        WHEN lines = 0 THEN 'empty'
        WHEN declared_lines != lines THEN 'count_mismatch'
        WHEN 100 * bad_lines > {max_bad_percent} * lines THEN 'too_many_bad'
        ELSE 'pass' END"""
    return (
        files_df.fillna(0, ["lines", "bad_lines"])
        .selectExpr(
            "file_id",
            "lines",
            "bad_lines",
            "declared_lines",
            f"{decision_sql} AS decision",
        )
        .selectExpr(
            "*", "IF(decision = 'pass', lines - bad_lines, 0) AS published_rows"
        )
    )


def publish_passing_files(feed: Feed, listing_df: DataFrame, root: str) -> DataFrame:
    """Write ``decisions``, list failing files in ``held`` and publish passing files to ``silver`` in ``Lake`` format."""
    spark = listing_df.sparkSession
    decisions_df, records = run_concurrently(
        spark,
        [
            lambda: storage.write_layer(
                evaluate_files(feed, listing_df), f"{root}/decisions"
            ),
            feed.records_in_use,
        ],
    )

    def write_silver() -> None:
        passing_files_df = decisions_df.where("decision = 'pass'").select("file_id")
        records_to_publish = records.transform(
            lambda lines: join_lookup(
                lines, passing_files_df, ["file_id"], ["line_id"], "left_semi"
            )
        )
        Lake(spark, root, feed.catalog).write_silver_from(records_to_publish)

    failing_files_df = decisions_df.where("decision != 'pass'")
    run_concurrently(
        spark,
        [write_silver, lambda: storage.overwrite(failing_files_df, f"{root}/held")],
    )
    return decisions_df


def file_quality_gate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the quality gate on the files in ``data_dir`` and return the decision for each."""
    root = output or storage.new_scratch_path(spark, "quality-gate")
    listing_df = read_table(spark, data_dir, "feed_files")
    return publish_passing_files(read_feed(spark, data_dir), listing_df, root)
