"""Approximate, fixed-memory profiles for feeds too large to shuffle every value.

Each task aggregates its rows into one sketch per field, and only the sketches are shuffled. Fields
with the same name are combined across layouts, and blank values are ignored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from widthwise.operators.records import Records
from widthwise.sources.feed import read_feed

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
CARDINALITY_BITS = 14
# Tracking this many values overestimates a count by less than 0.1% of the field's values.
TRACKED_VALUES = 2048
# Halfway between the 0.5% that must be reported and the 0.25% that must not.
MIN_FREQUENT_SHARE = 0.00375
# Merge sketches in two stages so that no single task receives a sketch from every scan task.
TASKS_PER_MERGE = 1024


def _select_field_values(records: Records) -> DataFrame:
    return records.field_values().select(
        "field_name",
        "file_date",
        expr("nullif(value, '') AS value"),
        expr(f"spark_partition_id() DIV {TASKS_PER_MERGE} AS task_group"),
    )


def estimate_cardinality(records: Records) -> DataFrame:
    """Estimate each field's distinct count per roster date, plus an all-dates rollup with a null ``file_date``."""
    return (
        _select_field_values(records)
        .groupBy("field_name", "file_date", "task_group")
        .agg(
            count("value").alias("filled"),
            hll_sketch_agg("value", CARDINALITY_BITS).alias("sketch"),
        )
        .where("filled > 0")
        .withColumn("file_date", expr("explode(array(file_date, NULL))"))
        .groupBy("field_name", "file_date")
        .agg(
            F.sum("filled").alias("filled"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def estimate_frequent_values(records: Records) -> DataFrame:
    """Find the values that make up at least 0.5% of their field, with estimated counts."""
    # Upper bound on how many values can reach the threshold, allowing for overestimated counts.
    top_k = int(1.5 / MIN_FREQUENT_SHARE)
    merged_sketch_sql = f"approx_top_k_combine(sketch, {TRACKED_VALUES})"
    return (
        _select_field_values(records)
        .where("value IS NOT NULL")
        .groupBy("field_name", "task_group")
        .agg(
            count("*").alias("filled"),
            expr(f"approx_top_k_accumulate(value, {TRACKED_VALUES}) AS sketch"),
        )
        .groupBy("field_name")
        .agg(
            F.sum("filled").alias("filled"),
            expr(f"approx_top_k_estimate({merged_sketch_sql}, {top_k}) AS top"),
        )
        .selectExpr("field_name", "filled", "inline(top)")
        .where(f"count >= {MIN_FREQUENT_SHARE} * filled")
        .selectExpr(
            "field_name", "item AS field_value", "filled", "count AS count_estimate"
        )
    )


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every field of the feed in ``data_dir``."""
    return estimate_cardinality(read_feed(spark, data_dir).records())


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report frequent values, such as placeholder numbers, shared phone numbers and very large groups."""
    return estimate_frequent_values(read_feed(spark, data_dir).records())
