"""Deterministic stratified sampling of records for manual review."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, count, lit, row_number, xxhash64

from widthwise.functions.verdicts import REACTION_COLUMN
from widthwise.sources.feed import Feed, read_feed
from widthwise.sources.storage import materialize


def draw_stratified_sample(
    feed: Feed, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` records per layout and verdict, each with its sampling ``weight``.

    Records with the lowest id hashes are selected, so the result is independent of row order. Each task keeps
    only its local top ``sample_size`` before the shuffle, and line text is joined for the sampled records only.
    """
    stratum_key = ["layout_id", REACTION_COLUMN]
    verdicts = materialize(
        feed.records().with_verdict().frame.select("line_id", *stratum_key)
    )
    sample_window = Window.partitionBy(*stratum_key).orderBy(
        xxhash64(lit(seed), "line_id"), "line_id"
    )
    stratum_sizes = verdicts.groupBy(*stratum_key).agg(count("*").alias("stratum_size"))
    sample = (
        verdicts.withColumn("draw_no", row_number().over(sample_window))
        .where(col("draw_no") <= sample_size)
        .join(broadcast(stratum_sizes), stratum_key)
    )
    # Both broadcasts are bounded by the catalog: three strata per layout, at most ``sample_size`` rows in each.
    return (
        feed.lines.select("line_id", "line_text")
        .join(broadcast(sample), "line_id")
        .selectExpr(
            *stratum_key,
            "draw_no",
            "stratum_size",
            f"stratum_size / least(stratum_size, {sample_size}) AS weight",
            "line_id",
            "line_text",
        )
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 100 records per layout and verdict from the feed in ``data_dir``."""
    return draw_stratified_sample(read_feed(spark, data_dir))
