"""Distributed ``lag`` for groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    spark_partition_id,
    struct,
    when,
)

from widthwise.sources.storage import materialize


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous``, a struct of ``order_by`` and ``columns`` from the preceding row in the group.

    Rows are range-partitioned by (keys, order_by), so a large group spans several partitions. Each
    partition is scanned independently, and its first row uses the last row of the preceding
    partition. ``order_by`` must be unique within a group.
    """
    repartitioned = df.repartitionByRange(*keys, *order_by)
    materialized = materialize(repartitioned.withColumn("_slice", spark_partition_id()))
    group_key = struct(*keys)
    row = struct(*order_by, *columns)

    # One row per partition, so this window and the broadcast are bounded by the partition count.
    last_row = F.max(struct(group_key.alias("group"), row.alias("row")))
    boundary_rows = materialized.groupBy("_slice").agg(
        lag(last_row).over(Window.orderBy("_slice")).alias("_inherited")
    )
    previous_row = coalesce(
        lag(row).over(Window.partitionBy("_slice", *keys).orderBy(*order_by)),
        when(col("_inherited.group") == group_key, col("_inherited.row")),
    )
    joined = materialized.join(broadcast(boundary_rows), "_slice")
    return joined.withColumn("previous", previous_row).drop("_slice", "_inherited")
