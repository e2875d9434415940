"""Cluster member ids that are linked, directly or transitively, by shared identifiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from widthwise.functions.text import null_if_empty, all_non_empty
from widthwise.operators.components import connected_components
from widthwise.operators.lookup import LookupTable, join_lookup
from widthwise.sources.storage import (
    keeps_only_result,
    materialize,
    new_scratch_path,
    write_layer,
)
from widthwise.sources.tables import read_table


def _identifier_sql(condition: str, *key_exprs: str) -> str:
    return f"IF({condition}, to_json(array({', '.join(key_exprs)})), NULL)"


# An SSN of nine identical digits is a placeholder and is ignored.
PERSON_IDENTIFIERS = [
    _identifier_sql(
        r"social_security_number RLIKE '^(?!(.)\\1{8})[0-9]{9}\\z'",
        "social_security_number",
    ),
    _identifier_sql(
        "date_of_birth IS NOT NULL AND first_name != '' AND last_name != ''",
        "string(date_of_birth)",
        "lower(first_name)",
        "lower(last_name)",
    ),
]

# A shared address alone (e.g. an employer's) is not enough to link members.
HOUSEHOLD_IDENTIFIERS = [
    _identifier_sql("family_id != ''", "family_id"),
    _identifier_sql(
        "last_name != '' AND address1 != '' AND country != ''",
        "lower(last_name)",
        "lower(address1)",
        "lower(country)",
    ),
]


def cluster_members(enrollments: DataFrame, identifiers: Sequence[str]) -> DataFrame:
    """Return each ``member_id`` with its ``cluster_id`` (the cluster's minimum id) and ``cluster_size``.

    ``identifiers`` are SQL expressions that are null when a row lacks that identifier. Members sharing
    an identifier are linked only to its minimum member id, so the edge count is linear, not quadratic.
    """
    valid_enrollments = enrollments.where(all_non_empty("member_id"))
    member_identifiers = materialize(
        valid_enrollments.selectExpr(
            "member_id", f"explode(array({', '.join(identifiers)})) AS identifier"
        )
        .where("identifier IS NOT NULL")
        .distinct()
    )
    shared_identifiers = (
        member_identifiers.groupBy("identifier")
        .agg(F.min("member_id").alias("b"), count("*").alias("members"))
        .where("members > 1")
        .drop("members")
    )
    edges = join_lookup(
        member_identifiers, shared_identifiers, ["identifier"], ["member_id"]
    ).where("member_id != b")
    components = materialize(
        connected_components(edges.selectExpr("member_id AS a", "b"))
    )

    clusters = components.groupBy("component").agg(
        F.min("vertex").alias("cluster_id"), count("*").alias("cluster_size")
    )
    linked_members = join_lookup(components, clusters, ["component"], ["vertex"])
    return (
        valid_enrollments.select("member_id")
        .distinct()
        .join(
            linked_members.withColumnRenamed("vertex", "member_id"), "member_id", "left"
        )
        .selectExpr(
            "member_id",
            "coalesce(cluster_id, member_id) AS cluster_id",
            "coalesce(cluster_size, 1) AS cluster_size",
        )
    )


def build_households(enrollments: DataFrame, mapping_path: str) -> DataFrame:
    """Write the member-to-household mapping and return member and family counts per household."""
    clusters = cluster_members(enrollments, HOUSEHOLD_IDENTIFIERS)
    mapping = write_layer(
        clusters.toDF("member_id", "household_id", "members"), mapping_path
    )
    families = enrollments.select(
        "member_id", null_if_empty("family_id").alias("family_id")
    )
    return (
        LookupTable(mapping, ["member_id"])
        .join(families.distinct(), ["family_id"])
        .groupBy("household_id", "members")
        .agg(count_distinct("family_id").alias("families"))
    )


@keeps_only_result
def member_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each member id to a ``person_id``, matching on SSN or on name and birth date."""
    clusters = cluster_members(
        read_table(spark, data_dir, "enrollments"), PERSON_IDENTIFIERS
    )
    return clusters.withColumnRenamed("cluster_id", "person_id")


@keeps_only_result
def household_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group families into households, for mailings and duplicate coverage checks."""
    enrollments = read_table(spark, data_dir, "enrollments")
    return build_households(
        enrollments, output or new_scratch_path(spark, "households")
    )
