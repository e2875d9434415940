"""Build a k-anonymous member extract by generalizing quasi-identifiers into ranges."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from widthwise.membership.periods import get_covered_members, read_periods
from widthwise.operators.lookup import join_lookup
from widthwise.operators.mondrian import mondrian_partition
from widthwise.sources import storage

RELEASE_DATE = date(2023, 12, 31)
MIN_CLASS_SIZE = 10
# Columns that could be used to re-identify a member, mapped to the prefix of their range columns.
QUASI_IDENTIFIERS = {
    "date_of_birth": "birth",
    "effective_date": "start",
    "sex_code": "sex",
    "country": "country",
}


def range_columns(quasi_identifiers: Mapping[str, str]) -> list[str]:
    return [
        f"{prefix}_{suffix}"
        for prefix in quasi_identifiers.values()
        for suffix in ("from", "to")
    ]


def generalize_quasi_identifiers(
    df: DataFrame,
    id_column: str,
    quasi_identifiers: Mapping[str, str] = QUASI_IDENTIFIERS,
    min_class_size: int = MIN_CLASS_SIZE,
) -> DataFrame:
    """Replace each row's quasi-identifiers with the ``class_id``, ``class_size`` and ranges of its equivalence class.

    Classes have at least ``min_class_size`` rows, do not overlap, and cannot be split further on any quasi-identifier.
    ``class_id`` is the minimum ``id_column`` value in the class, and a range with a null lower bound includes nulls.
    The result is empty if the input has fewer than ``min_class_size`` rows.
    """
    keyed_df = df.withColumn("traits", struct(*quasi_identifiers)).drop(
        *quasi_identifiers
    )
    weighted_points = keyed_df.groupBy("traits").agg(
        count("*").alias("weight"), F.min(id_column).alias("least_id")
    )
    # ``mondrian_partition`` limits the number of points per box, which bounds the size of each window partition.
    box_window = Window.partitionBy("box")
    range_bounds = (
        agg_func(struct(f"traits.{column}")).over(box_window)[column]
        for column in quasi_identifiers
        for agg_func in (F.min, F.max)
    )
    equivalence_classes = mondrian_partition(weighted_points, min_class_size).select(
        "traits",
        F.min("least_id").over(box_window).alias("class_id"),
        F.sum("weight").over(box_window).alias("class_size"),
        *(
            bound.alias(name)
            for bound, name in zip(range_bounds, range_columns(quasi_identifiers))
        ),
    )
    return join_lookup(keyed_df, equivalence_classes, ["traits"], [id_column]).drop(
        "traits"
    )


def write_anonymized_extract(
    generalized_df: DataFrame,
    bound_columns: Sequence[str],
    disclosed_columns: Sequence[str],
    min_class_size: int,
    path: str,
) -> None:
    """Write the range bounds and ``disclosed_columns``, or raise if any class has fewer than ``min_class_size`` rows.

    Rows are sorted by the output columns, because their original order and file placement could leak their ids.
    """
    extract = generalized_df.select(*bound_columns, *disclosed_columns)
    if (
        n_undersized_classes := extract.groupBy(*bound_columns)
        .count()
        .where(col("count") < min_class_size)
        .count()
    ):
        raise ValueError(
            f"{n_undersized_classes} classes have fewer than {min_class_size} rows, so nothing is released"
        )
    storage.overwrite(extract.orderBy(*extract.columns), path)


@storage.keeps_only_result
def k_anonymous_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a k-anonymous extract of the plans of members covered at year end.

    The returned DataFrame still contains ids and is for the insurer's use only.
    """
    covered_members = get_covered_members(
        read_periods(spark, data_dir), RELEASE_DATE, "plan", *QUASI_IDENTIFIERS
    )
    members = storage.materialize(
        covered_members.select("enrollment_id", "plan", *QUASI_IDENTIFIERS)
    )
    generalized_df = storage.materialize(
        generalize_quasi_identifiers(members, "enrollment_id")
    )
    path = output or storage.new_scratch_path(spark, "anonymous-extract")
    write_anonymized_extract(
        generalized_df, range_columns(QUASI_IDENTIFIERS), ["plan"], MIN_CLASS_SIZE, path
    )
    return generalized_df
