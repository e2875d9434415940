"""Connected components by iterative graph contraction.

Each iteration shuffles the edges, contracts each task's subgraph into stars, and links stars that
share a vertex with new edges between their centres. Edges are partitioned by the endpoint with the
higher random priority, and a star's centre is its lowest-priority vertex. On average this removes a
constant fraction of the vertices per iteration (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020), so the number of iterations grows with the logarithm of the
graph's size rather than with its diameter.
"""

import sys
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr

from widthwise.operators.lookup import LookupTable
from widthwise.sources.storage import materialize, materialize_with_metric

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each task contracts its edges in chunks of about this size to bound memory usage.
EDGES_PER_CHUNK = 2_000_000


def compute_component_labels(
    size: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each vertex, indexed from 0, with the smallest index in its component."""
    root = np.arange(size)
    while (is_unmerged := root[left] != root[right]).any():
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != (compressed := root[root])).any():
            root = compressed
    return root


def _build_star_edges(edges: pa.Table) -> list[pa.RecordBatch]:
    endpoints = pa.concat_arrays(
        [*edges["high"].chunks, *edges["low"].chunks]
    ).dictionary_encode()
    vertex_indices = endpoints.indices.to_numpy()
    priority = np.empty(len(endpoints.dictionary), dtype=np.int64)
    priority[vertex_indices] = np.concatenate(
        [edges["high_priority"], edges["low_priority"]]
    )

    priority_order = np.argsort(priority)
    endpoint_ranks = np.argsort(priority_order)[vertex_indices]
    root = compute_component_labels(len(priority), *np.split(endpoint_ranks, 2))
    vertices = endpoints.dictionary.take(priority_order)
    return pa.table({"vertex": vertices, "centre": vertices.take(root)}).to_batches()


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk, num_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        num_rows += batch.num_rows
        if num_rows >= EDGES_PER_CHUNK:
            yield from _build_star_edges(pa.Table.from_batches(chunk))
            chunk, num_rows = [], 0
    if num_rows:
        yield from _build_star_edges(pa.Table.from_batches(chunk))


def _contract_edges(edges_df: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        f"struct(xxhash64({seed}, {column}) AS priority, {column} AS vertex)"
        for column in "ab"
    ]
    high, low = (
        f"{sql_function}({', '.join(endpoints)})"
        for sql_function in ("greatest", "least")
    )
    oriented_df = edges_df.selectExpr(
        f"{high}.vertex AS high",
        f"{high}.priority AS high_priority",
        f"{low}.vertex AS low",
        f"{low}.priority AS low_priority",
    )
    # Unlike a plain repartition, a rebalance handles skew by splitting a high-degree vertex's edges across tasks.
    rebalanced_df = oriented_df.hint("rebalance", "high")
    return rebalanced_df.mapInArrow(_contract_partition, "vertex string, centre string")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``vertex`` and ``component`` for every endpoint in the string edge columns ``(a, b)``.

    Each component is identified by an arbitrary one of its vertices.
    """
    levels = []
    for seed in count():
        stars_df = materialize(_contract_edges(edges_df, seed))
        centres_df = stars_df.groupBy("vertex").agg(
            expr("min(centre) AS component"),
            expr("min(centre) != max(centre) AS shared"),
        )
        level_df, shared_vertex_count = materialize_with_metric(
            centres_df, count_if("shared")
        )
        levels.append(level_df.drop("shared"))
        if not shared_vertex_count:
            break
        # A vertex belongs to at most one star per chunk, so this join has no heavily skewed keys.
        edges_df = (
            stars_df.join(level_df.where("shared"), "vertex")
            .where("centre != component")
            .selectExpr("centre AS a", "component AS b")
            .distinct()
        )

    components_df = levels.pop()
    for level_df in reversed(levels):
        component_lookup = LookupTable(
            components_df.toDF("component", "merged"), ["component"]
        )
        components_df = component_lookup.join(level_df, ["vertex"], "left").selectExpr(
            "vertex", "coalesce(merged, component) AS component"
        )
    return components_df
