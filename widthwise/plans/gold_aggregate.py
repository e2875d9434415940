"""Gold-layer aggregates for reporting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from widthwise.functions.text import null_if_empty
from widthwise.sources.feed import read_feed
from widthwise.sources.storage import new_scratch_path, write_layer


def membership_measures() -> list[Column]:
    """Return aggregate expressions for the record count and exact distinct family and member counts."""
    return [
        count("*").alias("records"),
        count_distinct(null_if_empty("family_id")).alias("families"),
        count_distinct(null_if_empty("member_id")).alias("members"),
    ]


def write_aggregate(
    silver_df: DataFrame,
    group_keys: Sequence[str],
    measures: Sequence[Column],
    path: str,
) -> DataFrame:
    """Aggregate silver by ``group_keys`` and overwrite the gold table at ``path``."""
    return write_layer(silver_df.groupBy(*group_keys).agg(*measures), path)


def gold_aggregate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count loaded records, families and members per plan and country."""
    loaded_records = read_feed(spark, data_dir).records().loaded()
    silver_df = loaded_records.members("plan", "country", "family_id", "member_id")
    path = output or new_scratch_path(spark, "gold-aggregate")
    return write_aggregate(silver_df, ["plan", "country"], membership_measures(), path)
