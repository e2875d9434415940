"""Deduplicate to one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from widthwise.functions.text import quoted


def newest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, plus any ``extra_aggs``.

    Partial aggregation reduces each key before the shuffle, so a hot key shuffles one row per task.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest_row_sql = f"max_by(struct({', '.join(map(quoted, value_columns))}), struct({', '.join(order_by)})) AS _row"
    aggregates = [column.alias(name) for name, column in extra_aggs.items()]
    select_exprs = [
        quoted(name) if name in keys else f"_row.{quoted(name)}" for name in df.columns
    ]
    return (
        df.groupBy(*keys)
        .agg(expr(latest_row_sql), *aggregates)
        .selectExpr(*select_exprs, *extra_aggs)
    )
