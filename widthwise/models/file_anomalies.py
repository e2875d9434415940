"""Compute a baseline for each sender's files and rank files by their deviation from it.

The baseline uses the median and interquartile range, so it is robust to outliers. Senders with too
few files fall back to the global baseline, except for file size, which is not comparable across
senders.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, struct

from widthwise.operators.lookup import join_lookup
from widthwise.operators.ranking import with_running_total
from widthwise.sources.feed import Feed, read_feed
from widthwise.sources.storage import materialize
from widthwise.sources.tables import read_table

MIN_FILES_FOR_SENDER_BASELINE = 3

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

# SQL expressions for each metric's value and minimum spread. Rates have a wider tolerance in
# short files, where a single line has a large effect.
_METRICS = {
    "size": ("ln(1 + lines)", "0.2"),
    "timing": ("delay_days", "3"),
    "blanks": ("blank_share", "0.01 + 0.1 / sqrt(greatest(lines, 1))"),
    "violations": ("violation_share", "0.01 + 0.1 / sqrt(greatest(lines, 1))"),
}
_ONE_SIDED_METRICS = {"blanks", "violations"}


def compute_file_metrics(feed: Feed, manifest: DataFrame) -> DataFrame:
    """Compute line count, delay, and blank and violation rates for every file in the manifest or feed."""
    metadata_columns = ["sender", "file_date", "received_at"]
    delivered_files = feed.lines.groupBy("file_id").agg(
        F.min(struct(*metadata_columns)).alias("delivered"), count("*").alias("lines")
    )
    quality_metrics = (
        feed.records()
        .field_values()
        .groupBy("file_id")
        .agg(
            expr("avg(int(value = '')) AS blank_share"),
            expr("avg(int(violated)) AS violation_share"),
        )
    )
    return (
        manifest.select("file_id", struct(*metadata_columns).alias("listed"))
        .join(
            delivered_files.join(quality_metrics, "file_id", "left"), "file_id", "full"
        )
        .selectExpr("*", "coalesce(listed, delivered) AS origin")
        .selectExpr(
            "file_id",
            "origin.sender",
            "origin.file_date",
            "coalesce(lines, 0) AS lines",
            "datediff(date(origin.received_at), origin.file_date) AS delay_days",
            "blank_share",
            "violation_share",
        )
    )


def _baseline_quartiles() -> Column:
    quartiles = [
        f"IF(count({metric_sql}) >= {MIN_FILES_FOR_SENDER_BASELINE}, "
        f"percentile_approx(double({metric_sql}), array(0.25, 0.5, 0.75)), NULL) AS {name}"
        for name, (metric_sql, _) in _METRICS.items()
    ]
    return expr(f"struct({', '.join(quartiles)})")


def _deviation(name: str) -> str:
    metric_sql, min_spread = _METRICS[name]
    baseline = (
        f"own.{name}" if name == "size" else f"coalesce(own.{name}, overall.{name})"
    )
    spread = (
        f"greatest(({baseline}[2] - {baseline}[0]) / {_IQR_PER_STDDEV}, {min_spread})"
    )
    z_score = f"coalesce(({metric_sql} - {baseline}[1]) / {spread}, 0)"
    deviation = f"greatest({z_score}, 0)" if name in _ONE_SIDED_METRICS else z_score
    return f"round({deviation}, 2) AS {name}_deviation"


def score_files(feed: Feed, manifest: DataFrame) -> DataFrame:
    """Compute each file's robust z-scores against its sender's baseline, with a combined score and rank.

    Rank 1 is the most anomalous, and files with equal scores share a rank.
    """
    file_metrics = materialize(compute_file_metrics(feed, manifest))
    sender_baselines = file_metrics.groupBy("sender").agg(
        _baseline_quartiles().alias("own")
    )
    sum_of_squares = " + ".join(f"pow({name}_deviation, 2)" for name in _METRICS)
    reason_structs = ", ".join(
        f"(abs({name}_deviation) AS size, '{name}' AS name)" for name in _METRICS
    )
    scored_files = materialize(
        join_lookup(file_metrics, sender_baselines, ["sender"], ["file_id"])
        .withColumn("overall", file_metrics.agg(_baseline_quartiles()).scalar())
        .selectExpr(*file_metrics.columns, *map(_deviation, _METRICS))
        .selectExpr("*", f"round(sqrt({sum_of_squares}), 2) AS anomaly_score")
        .selectExpr(
            "*",
            f"IF(anomaly_score > 0, greatest({reason_structs}).name, NULL) AS main_reason",
        )
    )
    score_counts = scored_files.groupBy("anomaly_score").count()
    ranks = with_running_total(
        score_counts, [desc("anomaly_score")], col("count"), "so_far"
    ).selectExpr("anomaly_score", "so_far - count + 1 AS anomaly_rank")
    return join_lookup(scored_files, ranks, ["anomaly_score"], ["file_id"]).select(
        *scored_files.columns, "anomaly_rank"
    )


def file_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the files in ``data_dir`` by anomalies in size, timing, blank rate and violation rate."""
    return score_files(
        read_feed(spark, data_dir), read_table(spark, data_dir, "feed_files")
    )
