"""Compute the element-wise sum of fixed-shape arrays over all rows of a DataFrame."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widthwise.llm.columns import map_arrow_partitions


def _sum_partition(
    slices: Iterator[list[pa.Array]], function: Callable
) -> Iterator[pa.RecordBatch]:
    partition_sum = np.ravel(sum(function(*columns) for columns in slices))
    if len(nonzero_indices := np.flatnonzero(partition_sum)):
        yield pa.record_batch(
            {"cell": nonzero_indices, "amount": partition_sum[nonzero_indices]}
        )


def summed(
    df: DataFrame, function: Callable[..., np.ndarray], zeros: np.ndarray
) -> np.ndarray:
    """Apply ``function`` to each slice of rows and sum the results, which must be 64-bit arrays shaped like ``zeros``.

    Each task computes a partial sum and Spark aggregates these element-wise, so only one array is collected.
    """
    schema = f"cell long, amount {'double' if zeros.dtype.kind == 'f' else 'long'}"
    partial_sums = map_arrow_partitions(
        df, partial(_sum_partition, function=function), schema
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    result = zeros.copy()
    result.flat[totals["cell"].to_numpy()] = totals["amount"].to_numpy()
    return result
