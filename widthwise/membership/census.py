"""Membership census: counts by group, plan and age band, age quantiles, and nested family records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    count_distinct,
    expr,
    percentile_approx,
    spark_partition_id,
)

from widthwise.functions.text import null_if_empty, all_non_empty
from widthwise.members import SUBSCRIBER_RELATIONSHIP
from widthwise.membership.periods import get_covered_members, read_periods
from widthwise.sources.storage import new_scratch_path, write_layer

CENSUS_DATE = date(2023, 12, 31)

# Minimum age of each band, in descending order.
AGE_BANDS = {"65+": 65, "50-64": 50, "35-49": 35, "18-34": 18, "0-17": 0}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def age_band_sql(age_sql: str) -> str:
    when_clauses = " ".join(
        f"WHEN {age_sql} >= {min_age} THEN '{band}'"
        for band, min_age in AGE_BANDS.items()
    )
    return f"CASE {when_clauses} ELSE 'unknown' END"


def compute_census(periods: DataFrame, as_of_date: date = CENSUS_DATE) -> DataFrame:
    """Count members covered on ``as_of_date`` by group, plan and age band, with rollup subtotals.

    ``detail_level`` is the number of grouping columns that are not rolled up in a row.
    """
    rollup_columns = ["group_id", "plan", "age_band"]
    members = get_covered_members(
        periods,
        as_of_date,
        "group_id",
        "plan",
        "date_of_birth",
        "relationship",
        "family_id",
    )
    return (
        members.withColumn(
            "age_band", expr(age_band_sql(f"{as_of_date.year} - year(date_of_birth)"))
        )
        .rollup(*rollup_columns)
        .agg(
            expr(
                f"int({len(rollup_columns)} - bit_count(grouping_id())) AS detail_level"
            ),
            count("*").alias("members"),
            expr(
                f"count_if(relationship = '{SUBSCRIBER_RELATIONSHIP}') AS subscribers"
            ),
            count_distinct(null_if_empty("family_id")).alias("families"),
        )
        .select("detail_level", *rollup_columns, "members", "subscribers", "families")
    )


def estimate_age_quantiles(periods: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of age in days at the start of coverage."""
    ages = periods.where("date_of_birth <= first_day").selectExpr(
        "enrollment_id",
        "plan",
        "year(first_day) AS start_year",
        "datediff(first_day, date_of_birth) AS age",
    )
    percentiles = (10, 50, 90)
    quantiles = percentile_approx(
        "age", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        ages.distinct()
        .groupBy("plan", "start_year")
        .agg(
            count("*").alias("periods"),
            *(
                quantiles[i].alias(f"p{percentile}_days")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def nest_families(periods: DataFrame, as_of_date: date = CENSUS_DATE) -> DataFrame:
    """Return one row per family covered on ``as_of_date``, with a ``members`` array sorted by member ID.

    Each document holds a whole family, so the largest family must fit in one task. Large families are
    collected and sorted in range partitions, so that task only concatenates the sorted arrays.
    Members without a family ID are excluded.
    """
    members = get_covered_members(
        periods, as_of_date, "family_id", "relationship", "plan", "address1"
    )
    member_struct = (
        "struct(member_id, coalesce(relationship, '') AS relationship, plan)"
    )
    partial_families = (
        members.where(all_non_empty("family_id"))
        .repartitionByRange("family_id", "member_id")
        .withColumn("part", spark_partition_id())
        .groupBy("family_id", "part")
        .agg(
            expr(
                f"min(IF(relationship = '{SUBSCRIBER_RELATIONSHIP}', struct(member_id, address1), NULL)) AS subscriber"
            ),
            expr(f"sort_array(collect_list({member_struct})) AS members"),
            expr("collect_set(nullif(plan, '')) AS plans"),
        )
    )
    return partial_families.groupBy("family_id").agg(
        expr("min(subscriber).member_id AS subscriber_id"),
        expr("min(subscriber).address1 AS address1"),
        expr(
            "flatten(sort_array(collect_list(struct(part, members))).members) AS members"
        ),
        expr("sort_array(array_distinct(flatten(collect_list(plans)))) AS plans"),
    )


def enrollment_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-end census from the enrollments in ``data_dir``."""
    return compute_census(read_periods(spark, data_dir))


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate age quantiles at the start of coverage, per plan and year."""
    return estimate_age_quantiles(read_periods(spark, data_dir))


def family_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one JSON document per family covered at year end, and return them flattened."""
    path = output or new_scratch_path(spark, "families")
    return write_layer(
        nest_families(read_periods(spark, data_dir)), path, "json"
    ).selectExpr(
        "family_id",
        "subscriber_id",
        "address1",
        "members.member_id AS member_ids",
        "members.relationship AS relationships",
        "plans",
    )
