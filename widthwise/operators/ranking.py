"""Compute global row numbers and running totals without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id

from widthwise.sources.storage import materialize


def with_running_total(
    df: DataFrame, order_by: Sequence[Column], amount: Column, output_column: str
) -> DataFrame:
    """Add the cumulative sum of ``amount``, including the current row. Ties are ordered arbitrarily.

    Rows are summed within range partitions, each offset by the total of the preceding partitions.
    The partitions are materialized because recomputing them would sample different boundaries. ``df``
    is evaluated twice, for sampling and for the shuffle, so materialize it first if it is expensive.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    # One row per partition, which bounds this window and its broadcast.
    partition_sums = partitioned.groupBy("_range").agg(F.sum(amount).alias("_sum"))
    offsets = partition_sums.selectExpr(
        "_range", "sum(_sum) OVER (ORDER BY _range) - _sum AS _offset"
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = partitioned.join(broadcast(offsets), "_range")
    return joined.withColumn(
        output_column, F.sum(amount).over(window) + col("_offset")
    ).drop("_range", "_offset")


def with_row_number(
    df: DataFrame, order_by: Sequence[Column], output_column: str
) -> DataFrame:
    """Add a global 1-based row number, ordered by ``order_by``."""
    return with_running_total(df, order_by, lit(1), output_column)
