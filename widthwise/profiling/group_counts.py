"""Per-bucket functions for functional dependency discovery: count groups and find violating rows.

Each row has its values in ``texts``, a ``crowded`` flag per value that marks hot keys, and the index of the ``home``
column it was bucketed by. Each group is counted exactly once, under its first column whose value is not a hot key.
"""

import sys
from collections.abc import Collection, Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The ``home`` of rows that were not bucketed by any column. Their buckets hold arbitrary subsets of the hot-key groups.
PARTIAL_GROUPS_MARKER = -1
CANDIDATE_KEY = ["first", "second", "dependent"]
METRIC_COLUMNS = ["combinations", "group_count", "exceptions"]


def _compute_value_ranks(bucket: pa.Table) -> np.ndarray:
    """Return each value's rank in code point order, indexed by column and row. Blanks have rank 0."""
    encoded = bucket["texts"].combine_chunks().flatten().dictionary_encode()
    ranks = np.append(pc.rank(encoded.dictionary).to_numpy().astype(np.int64), 0)
    return np.ascontiguousarray(
        ranks[encoded.indices.fill_null(-1).to_numpy()].reshape(bucket.num_rows, -1).T
    )


def _iter_determinants(
    bucket: pa.Table, ranks: np.ndarray
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield each determinant column pair assigned to this bucket, with the indices of the rows to count."""
    is_hot = (
        bucket["crowded"]
        .combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, len(ranks))
        .T
    )
    if (bucket_col := bucket["home"][0].as_py()) == PARTIAL_GROUPS_MARKER:
        for first, second in combinations_with_replacement(
            np.flatnonzero(is_hot.any(axis=1)).tolist(), 2
        ):
            yield first, second, np.flatnonzero(is_hot[first] & is_hot[second])
        return
    for col in range(len(ranks)):
        yield min(bucket_col, col), max(bucket_col, col), np.flatnonzero(
            is_hot[col] if col < bucket_col else ranks[col]
        )


def _split_singleton_groups(
    ranks: np.ndarray, first: int, second: int, rows: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the rows in singleton groups, the remaining rows, and the group ids of the remaining rows."""
    keys = ranks[first, rows] << 32 | ranks[second, rows]
    _, group_ids, sizes = np.unique(keys, return_inverse=True, return_counts=True)
    is_singleton = sizes[group_ids] == 1
    return rows[is_singleton], rows[~is_singleton], group_ids[~is_singleton]


def count_groups(bucket: pa.Table) -> pa.Table:
    """Compute ``METRIC_COLUMNS`` for every candidate dependency in this bucket, tagged with the bucket's ``home``."""
    ranks, results = _compute_value_ranks(bucket), []
    cols = np.arange(len(ranks))
    bucket_col = bucket["home"][0].as_py()
    for first, second, rows in _iter_determinants(bucket, ranks):
        singleton_rows, rows, group_ids = _split_singleton_groups(
            ranks, first, second, rows
        )
        values = ranks[:, rows]
        n_singletons = np.count_nonzero(ranks[:, singleton_rows], axis=1)
        keys = (group_ids * len(cols) + cols[:, None]) << 32 | values
        unique_keys, counts = np.unique(keys[values > 0], return_counts=True)
        starts = np.flatnonzero(np.diff(unique_keys >> 32, prepend=-1))
        sizes, mode_counts = np.add.reduceat(counts, starts), np.maximum.reduceat(
            counts, starts
        )
        n_rows, n_groups, n_violations = (
            np.bincount(
                (unique_keys[starts] >> 32) % len(cols), weights, len(cols)
            ).astype(np.int64)
            for weights in (sizes, None, sizes - mode_counts)
        )
        metrics = np.stack(
            np.broadcast_arrays(
                bucket_col,
                first,
                second,
                cols,
                n_singletons + n_rows,
                n_singletons + n_groups,
                n_violations,
            )
        )
        results.append(
            metrics[:, (cols != first) & (cols != second) & (n_singletons + n_rows > 0)]
        )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["home", *CANDIDATE_KEY, *METRIC_COLUMNS]
    )


def find_violating_rows(
    bucket: pa.Table, candidates: Collection[tuple[int, int, int]]
) -> pa.Table:
    """Return, per candidate, the ``texts`` of rows that differ from their group's mode (the smallest value on ties)."""
    ranks = _compute_value_ranks(bucket)
    results = [np.zeros((4, 0), np.int64)]
    for first, second, rows in _iter_determinants(bucket, ranks):
        for dependent in (
            col for col in range(len(ranks)) if (first, second, col) in candidates
        ):
            _, checked_rows, group_ids = _split_singleton_groups(
                ranks, first, second, rows[ranks[dependent, rows] > 0]
            )
            keys = group_ids << 32 | ranks[dependent, checked_rows]
            unique_keys, inverse, counts = np.unique(
                keys, return_inverse=True, return_counts=True
            )
            frequency_order = np.lexsort((-counts, unique_keys >> 32))
            is_violation = np.ones(len(unique_keys), bool)
            is_violation[
                frequency_order[np.diff(unique_keys >> 32, prepend=-1) > 0]
            ] = False
            results.append(
                np.stack(
                    np.broadcast_arrays(
                        checked_rows[is_violation[inverse]], first, second, dependent
                    )
                )
            )
    rows, *candidate_columns = np.concatenate(results, axis=1)
    return pa.table(
        [bucket["texts"].take(rows), *candidate_columns], ["texts", *CANDIDATE_KEY]
    )
