"""Tests that functional dependency discovery matches a brute-force search despite pruning candidates."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.support import LARGE_DATA_CONF, collect_sorted_rows, session_settings
from widthwise.profiling.dependencies import MAX_CROWDED_BUCKETS, DependencySearch
from widthwise.profiling.group_counts import PARTIAL_GROUPS_MARKER
from widthwise.settings import ROWS_PER_TASK

COLUMNS = ["area", "grade", "noise", "price", "region", "serial", "size"]


def generate_rows() -> list[dict]:
    """Generate rows where area determines region and (grade, size) determines price, with some noise and blanks."""
    rng, rows = random.Random(5), []
    for n in range(900):
        area = 0 if n % 3 == 0 else rng.randrange(150)
        grade = rng.randrange(4)
        size = rng.randrange(5)
        row = dict(
            zip(
                COLUMNS,
                map(
                    str,
                    (
                        area,
                        grade,
                        rng.randrange(3),
                        (grade + size) % 4,
                        area // 10,
                        n,
                        size,
                    ),
                ),
            )
        )
        for name in COLUMNS:
            row[name] = rng.choices(
                [row[name], "é", "Z", "", None], [94, 0.5, 0.5, 2, 3]
            )[0]
        rows += [row] * rng.choice([1, 1, 2])
    # Add two values that tie for most frequent in their group.
    return rows + [
        dict.fromkeys(COLUMNS) | {"area": "tie", "region": region}
        for region in ("b", "B")
    ]


def brute_force_dependencies(rows: list[dict]) -> tuple[set, set]:
    distinct_rows = [
        dict(items)
        for items in {tuple((k, v or None) for k, v in row.items()) for row in rows}
    ]
    dependencies, exceptions = {}, set()
    for determinant in (*combinations(COLUMNS, 1), *combinations(COLUMNS, 2)):
        for dependent in set(COLUMNS) - set(determinant):
            groups = defaultdict(Counter)
            for row in distinct_rows:
                if all(map(row.get, (*determinant, dependent))):
                    groups[tuple(map(row.get, determinant))][row[dependent]] += 1
            total = sum(group.total() for group in groups.values())
            violations = total - sum(max(group.values()) for group in groups.values())
            if total - len(groups) < max(10, 20 * violations) or any(
                (column, dependent) in dependencies for column in determinant
            ):
                continue
            dependencies[determinant_name := ",".join(determinant), dependent] = (
                total,
                len(groups),
                violations,
            )
            for row_id, row in enumerate(rows):
                group = groups.get(tuple(map(row.get, determinant)))
                if (
                    group
                    and row[dependent]
                    and row[dependent] != max(sorted(group), key=group.get)
                ):
                    exceptions.add((determinant_name, dependent, row_id))
    return {key + counts for key, counts in dependencies.items()}, exceptions


def create_df(spark, rows: list[dict]):
    schema = ", ".join(["id long", *(f"{name} string" for name in COLUMNS)])
    return spark.createDataFrame(
        [row | {"id": row_id} for row_id, row in enumerate(rows)], schema
    )


@pytest.mark.parametrize(
    ("settings", "most_crowded"),
    [
        ({}, MAX_CROWDED_BUCKETS),
        (LARGE_DATA_CONF, MAX_CROWDED_BUCKETS),
        ({ROWS_PER_TASK: 205 * len(COLUMNS)}, 1),
    ],
)
def test_dependencies_and_exceptions_match_brute_force(
    spark, monkeypatch, settings, most_crowded
):
    monkeypatch.setattr(
        "widthwise.profiling.dependencies.MAX_CROWDED_BUCKETS", most_crowded
    )
    rows = generate_rows()
    expected_dependencies, expected_exceptions = brute_force_dependencies(rows)
    assert {("area", "region"), ("grade,size", "price")} <= {
        dependency[:2] for dependency in expected_dependencies
    }

    with session_settings(spark, settings):
        search = DependencySearch(create_df(spark, rows), COLUMNS, "id")
        discovered = search.discover()
        assert {
            row[3:] for row in collect_sorted_rows(search.describe(discovered))
        } == expected_dependencies
        assert Counter(collect_sorted_rows(search.exceptions(discovered))) == Counter(
            expected_exceptions
        )


def test_rows_are_shuffled_at_most_once_per_column_and_bucket_size_is_bounded(spark):
    with session_settings(spark, {ROWS_PER_TASK: 100 * len(COLUMNS)}):
        search = DependencySearch(create_df(spark, generate_rows()), COLUMNS, "id")
    bucket_sizes = [
        row["count"]
        for row in search._buckets([PARTIAL_GROUPS_MARKER, *range(len(COLUMNS))])
        .count()
        .collect()
    ]
    assert (
        max(bucket_sizes) <= 100
        and sum(bucket_sizes) < len(COLUMNS) * search.distinct.count()
    )


@pytest.mark.parametrize(
    "rows", [[], [dict.fromkeys(COLUMNS), dict.fromkeys(COLUMNS, "")]]
)
def test_empty_or_blank_input_has_no_dependencies(spark, rows):
    search = DependencySearch(create_df(spark, rows), COLUMNS, "id")
    assert search.discover() == {} and search.exceptions({}).isEmpty()
