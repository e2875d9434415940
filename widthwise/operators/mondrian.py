"""Partition weighted points by median splits into the smallest boxes that each meet a minimum weight.

This is strict Mondrian partitioning (LeFevre, DeWitt and Ramakrishnan, 2006). A split is valid if both sides meet
the minimum weight and equal values stay together. Each attribute's candidate is its valid split nearest the median,
with ties going to the lower one. A partition is split on the attribute for which it holds the largest share of
distinct values, with ties going to the first. It is final when no attribute has a valid split. Null is treated as a
value and sorts first.

Spark splits all large partitions together, using per-attribute histograms. Once a partition is small enough, a single
task applies the remaining splits by the same rule, so the result is independent of row order and task size.
"""

import sys
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, lit

from widthwise.functions.text import quoted
from widthwise.operators.lookup import LookupTable
from widthwise.settings import ROWS_PER_TASK, get_setting
from widthwise.sources.storage import materialize, materialize_with_metric

# Pickle the Arrow UDF by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _single_attribute_structs_sql(points: DataFrame) -> str:
    """Build SQL for one struct per attribute, with the rest null. All share a type and sort by their attribute."""
    names = [quoted(name) for name in points.schema["traits"].dataType.names]
    field_lists = (
        ", ".join(
            f"IF({name == selected}, traits.{name}, NULL) AS {name}" for name in names
        )
        for selected in names
    )
    return f"array({', '.join(f'struct({fields})' for fields in field_lists)})"


def _build_histograms(points: DataFrame) -> DataFrame:
    exploded = points.selectExpr(
        "part",
        "weight",
        f"posexplode({_single_attribute_structs_sql(points)}) AS (trait, value)",
    )
    return exploded.groupBy("part", "trait", "value").agg(
        F.sum("weight").alias("weight")
    )


def _find_large_partition_splits(
    points: DataFrame, least: int, spans: list[int], max_points: int
) -> DataFrame:
    # These windows are bounded by the cardinality of a single attribute.
    window_sql = "OVER (PARTITION BY part, trait)"
    candidates = _build_histograms(points).selectExpr(
        "*",
        "sum(weight) OVER (PARTITION BY part, trait ORDER BY value) AS below",
        f"sum(weight) {window_sql} AS total",
        f"count(*) {window_sql} / array({', '.join(map(str, spans))})[trait] AS width",
    )
    valid_splits = candidates.selectExpr(
        "*", "least(below, total - below) AS lighter"
    ).where(col("lighter") >= least)
    best_split = expr(
        "min_by(struct(trait, value), struct(-width, trait, -lighter, value)) AS cut"
    )
    large_partitions = points.groupBy("part").count().where(col("count") > max_points)
    return (
        valid_splits.groupBy("part")
        .agg(best_split)
        .join(large_partitions, "part", "left_semi")
    )


def _assign_boxes(
    ranks: np.ndarray, weights: np.ndarray, least: int, spans: list[int]
) -> np.ndarray:
    """Return a box ID for each point from its per-attribute ranks. Each iteration splits all non-final boxes."""
    box_ids = np.zeros(len(weights), np.int64)
    active = np.arange(len(weights))
    n_boxes = 1
    while len(active):
        partition_ids = np.unique(box_ids[active], return_inverse=True)[1]
        totals = np.bincount(partition_ids, weights[active])
        best_width = np.zeros(len(totals))
        is_above = np.zeros(len(active), bool)
        for rank, cardinality in zip(ranks[:, active], spans):
            bins, bin_ids = np.unique(partition_ids << 32 | rank, return_inverse=True)
            bin_partitions = bins >> 32
            weight_below = (
                np.cumsum(np.bincount(bin_ids, weights[active]))
                - (np.cumsum(totals) - totals)[bin_partitions]
            )
            min_side_weight = np.minimum(
                weight_below, totals[bin_partitions] - weight_below
            )
            split_bins = np.lexsort((-min_side_weight, bin_partitions))[
                np.searchsorted(bin_partitions, np.arange(len(totals)))
            ]
            width = np.where(
                min_side_weight[split_bins] >= least,
                np.bincount(bin_partitions) / cardinality,
                0,
            )
            is_above = np.where(
                (width > best_width)[partition_ids],
                bin_ids > split_bins[partition_ids],
                is_above,
            )
            best_width = np.maximum(best_width, width)
        box_ids[active[is_above]] = n_boxes + partition_ids[is_above]
        active = active[best_width[partition_ids] > 0]
        n_boxes = n_boxes + len(totals)
    return box_ids


def _assign_partition_boxes(points: pa.Table, least: int, spans: list[int]) -> pa.Table:
    attributes = points["traits"].combine_chunks().flatten()
    ranks = [
        pc.index_in(values, values.drop_null().unique().sort()).fill_null(-1).to_numpy()
        + 1
        for values in attributes
    ]
    return points.append_column(
        "box",
        [
            _assign_boxes(
                np.array(ranks, np.int64), points["weight"].to_numpy(), least, spans
            )
        ],
    )


def mondrian_partition(points: DataFrame, least: int) -> DataFrame:
    """Add a ``box`` column. Each row must have a distinct ``traits`` struct of attributes and a positive ``weight``.

    The result is empty if the total weight is below ``least``. Because a final box has no valid split, it holds
    at most ``2 * least`` points per attribute, regardless of its weight.
    """
    if least < 1:
        raise ValueError("the least weight of a box must be positive")
    points, n_points = materialize_with_metric(
        points.withColumn("part", lit("")), count("*")
    )
    attribute_stats = sorted(
        _build_histograms(points)
        .groupBy("trait")
        .agg(count("*"), F.sum("weight"))
        .collect()
    )
    if not attribute_stats or attribute_stats[0][2] < least:
        return points.withColumnRenamed("part", "box").limit(0)
    spans = [cardinality for _, cardinality, _ in attribute_stats]
    # A task sorts its partition once per attribute in every iteration.
    max_points = max(
        get_setting(points.sparkSession, ROWS_PER_TASK) // len(spans),
        2 * least * len(spans),
    )
    while n_points > max_points:
        if (
            splits := LookupTable(
                _find_large_partition_splits(points, least, spans, max_points), ["part"]
            )
        ).is_empty:
            break
        side_sql = f"IF(cut IS NULL, '', IF({_single_attribute_structs_sql(points)}[cut.trait] > cut.value, 'b', 'a'))"
        split_df = splits.join(points, ["traits"], "left").withColumn(
            "part", expr(f"concat(part, {side_sql})")
        )
        points = materialize(split_df.drop("cut"))
    assign_boxes = partial(_assign_partition_boxes, least=least, spans=spans)
    schema = points.selectExpr("*", "0L AS box").schema
    assigned = points.groupBy("part").applyInArrow(
        lambda partition: assign_boxes(partition), schema
    )
    return assigned.withColumn("box", concat("part", "box")).drop("part")
