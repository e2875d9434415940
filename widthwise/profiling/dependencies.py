"""Discover approximate functional dependencies: columns or column pairs that almost always determine another.

A candidate is evaluated on the distinct rows where none of its columns is blank, grouped by determinant value.
Each row after the first in a group is a *repeat*, a chance to violate the dependency. Rows that differ from the
group's most frequent dependent value are *exceptions*. A candidate holds if it has enough repeats, both in total
and per exception, so a nearly unique column does not trivially qualify as a determinant.

Each row is shuffled once per column, to a hash bucket of that column's value. This co-locates each group of the column
and of its pairs, so one task counts every candidate on them. A bucket with too many rows for a task is skewed (flagged
as ``crowded``) and is never loaded into one task. Groups whose determinant columns are all skewed are counted with
Spark aggregations instead, level by level, and only for candidates that can still hold. Exceptions in partial groups
are a lower bound for the full group, so an arbitrary split prunes most candidates. Pruning never drops a valid
candidate, and results do not depend on task size.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    from_json,
    inline,
    lit,
)

from widthwise.functions.text import quoted
from widthwise.members import MEMBER_COLUMNS
from widthwise.operators.lookup import LookupTable
from widthwise.profiling.group_counts import (
    CANDIDATE_KEY,
    METRIC_COLUMNS,
    PARTIAL_GROUPS_MARKER,
    count_groups,
    find_violating_rows,
)
from widthwise.settings import ROWS_PER_TASK, get_setting
from widthwise.sources import storage
from widthwise.sources.constants import create_constant_table
from widthwise.sources.feed import read_feed

# Counts for all candidates are collected to the driver, and the number of candidates is cubic in the column count.
MAX_COLUMNS = 48
# Skewed bucket IDs are collected to the driver. If a column exceeds this limit, all its buckets are treated as skewed.
MAX_CROWDED_BUCKETS = 10_000
# The per-task row limit as a multiple of the average bucket size, and the minimum value of that limit.
_HEADROOM, _LEAST_BUCKET_ROWS = 4, 32

_GROUP_KEY = [*CANDIDATE_KEY, "first_value", "second_value"]
_CELL_KEY = [*_GROUP_KEY, "value"]


class DependencyCandidate(NamedTuple):
    """Column indices of a candidate dependency. For a single-column determinant, ``first`` equals ``second``."""

    first: int
    second: int
    dependent: int


class Evidence(NamedTuple):
    """Counts of a candidate's evaluated rows, groups, and rows that differ from their group's most frequent value."""

    combinations: int = 0
    group_count: int = 0
    exceptions: int = 0

    @property
    def repeats(self) -> int:
        return self.combinations - self.group_count

    def plus(self, other: "Evidence") -> "Evidence":
        return Evidence(*map(sum, zip(self, other)))


@dataclass(frozen=True)
class DependencyThresholds:
    min_repeats: int = 10
    repeats_per_exception: int = 20

    def allows(self, repeats: int, exceptions: int) -> bool:
        return repeats >= max(self.min_repeats, self.repeats_per_exception * exceptions)

    def holds(self, evidence: Evidence) -> bool:
        return self.allows(evidence.repeats, evidence.exceptions)

    def may_hold(self, complete: Evidence, partial: Evidence) -> bool:
        """Check the best case, in which all partial groups merge into one with no additional exceptions."""
        return self.allows(
            complete.repeats + partial.combinations,
            complete.exceptions + partial.exceptions,
        )


def _expand_large_groups(
    df: DataFrame, candidates: Iterable[DependencyCandidate]
) -> DataFrame:
    """Return one row per candidate and input row in its skewed groups, with the ``_CELL_KEY`` columns."""
    dependents = defaultdict(list)
    for first, second, dependent in candidates:
        dependents[first, second].append(dependent)
    candidates_json = json.dumps(
        [
            {"first": a, "second": b, "dependents": cols}
            for (a, b), cols in dependents.items()
        ]
    )
    determinants = from_json(
        lit(candidates_json),
        "array<struct<first: int, second: int, dependents: array<int>>>",
    )
    return (
        df.select("*", inline(determinants))
        .where("crowded[first] AND crowded[second]")
        .selectExpr(
            "*",
            "texts[first] AS first_value",
            "IF(first = second, '', texts[second]) AS second_value",
        )
        .selectExpr("* EXCEPT (dependents)", "explode(dependents) AS dependent")
        .selectExpr("*", "texts[dependent] AS value")
        .where("value IS NOT NULL")
    )


def _long_columns_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"{name} long" for name in names)


class DependencySearch:
    """Searches for dependencies among ``columns`` of ``df``, compared as strings. Null and empty are both blank."""

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str],
        row_id: str,
        thresholds: DependencyThresholds = DependencyThresholds(),
    ):
        if len(columns) > MAX_COLUMNS:
            raise ValueError(f"search at most {MAX_COLUMNS} columns at a time")
        self.columns = sorted(columns)
        self.row_id = row_id
        self.strictness = thresholds
        values_sql = ", ".join(
            f"nullif(string({quoted(name)}), '')" for name in self.columns
        )
        self.rows = storage.materialize(
            df.selectExpr(row_id, f"array({values_sql}) AS texts")
        )
        distinct_df, row_count = storage.materialize_with_metric(
            self.rows.select("texts").distinct(), count("*")
        )
        # Task size depends on the number of values, so divide the row limit by the column count.
        max_bucket_rows = max(
            get_setting(df.sparkSession, ROWS_PER_TASK) // len(self.columns),
            _LEAST_BUCKET_ROWS,
        )
        self._n_buckets = _HEADROOM * row_count // max_bucket_rows + 1
        self._crowded = (
            self._find_crowded(distinct_df, max_bucket_rows)
            if row_count > max_bucket_rows
            else {}
        )
        skew_flags = (
            f"texts[{i}] IS NOT NULL AND {self._crowded.get(i, 'false')}"
            for i in range(len(self.columns))
        )
        self.distinct = distinct_df.selectExpr(
            "texts", f"array({', '.join(skew_flags)}) AS crowded"
        )

    def discover(self) -> dict[DependencyCandidate, Evidence]:
        """Return the minimal dependencies that hold, excluding pairs where either column is a determinant alone."""
        (complete_counts, partial_counts), dependencies = self._count_in_buckets(), {}
        for determinant_size in (1, 2):
            candidates = [
                key
                for key in sorted(complete_counts.keys() | partial_counts.keys())
                if len({key.first, key.second}) == determinant_size
                and not any(
                    DependencyCandidate(i, i, key.dependent) in dependencies
                    for i in (key.first, key.second)
                )
                and self.strictness.may_hold(complete_counts[key], partial_counts[key])
            ]
            skewed_counts = self._count_crowded(
                [key for key in candidates if partial_counts[key].combinations]
            )
            totals = {
                key: complete_counts[key].plus(skewed_counts.get(key, Evidence()))
                for key in candidates
            }
            dependencies |= {
                key: evidence
                for key, evidence in totals.items()
                if self.strictness.holds(evidence)
            }
        return dependencies

    def describe(self, dependencies: dict[DependencyCandidate, Evidence]) -> DataFrame:
        """Return one row per dependency with its column indices, column names and counts."""
        rows = [
            (
                *key,
                ",".join(self.columns[i] for i in sorted({key.first, key.second})),
                self.columns[key.dependent],
            )
            + evidence[:3]
            for key, evidence in dependencies.items()
        ]
        schema = (
            "_first int, _second int, _dependent int, "
            "determinant string, dependent string, combinations long, group_count long, exceptions long"
        )
        return create_constant_table(self.rows.sparkSession, rows, schema)

    def exceptions(
        self, dependencies: dict[DependencyCandidate, Evidence]
    ) -> DataFrame:
        """Return the violating row IDs per dependency. Ties for the most frequent value resolve to the smallest."""
        violated = [
            key for key, evidence in dependencies.items() if evidence.exceptions
        ]
        buckets = self._buckets(
            {i for key in violated for i in (key.first, key.second)}
        )
        violated_keys = set(map(tuple, violated))
        violations_df = buckets.applyInArrow(
            lambda table: find_violating_rows(table, violated_keys),
            f"texts array<string>, {_long_columns_ddl(CANDIDATE_KEY)}",
        )
        if skewed_keys := [
            key for key in violated if {key.first, key.second} <= self._crowded.keys()
        ]:
            violations_df = violations_df.union(self._odd_crowded_rows(skewed_keys))
        key_sql = "struct(first AS _first, second AS _second, dependent AS _dependent)"
        lookup = LookupTable(
            violations_df.groupBy("texts").agg(
                expr(f"collect_list({key_sql}) AS broken")
            ),
            ["texts"],
        )
        row_ids_df = lookup.join_sparse(self.rows, [self.row_id]).select(
            self.row_id, inline("broken")
        )
        return row_ids_df.join(
            self.describe(dependencies), row_ids_df.columns[1:]
        ).select("determinant", "dependent", self.row_id)

    def _bucket_of(self, value_sql: str) -> str:
        return f"pmod(xxhash64({value_sql}), {self._n_buckets})"

    def _find_crowded(
        self, distinct_df: DataFrame, max_bucket_rows: int
    ) -> dict[int, str]:
        """Map the index of each column with skewed buckets to a SQL predicate matching the rows in them."""
        values_df = distinct_df.selectExpr("posexplode(texts) AS (home, value)").where(
            "value IS NOT NULL"
        )
        bucket_sizes_df = values_df.groupBy(
            "home", expr(f"{self._bucket_of('value')} AS bucket")
        ).count()
        skewed_df = bucket_sizes_df.where(col("count") > max_bucket_rows)
        ranked_df = skewed_df.selectExpr(
            "home",
            "bucket",
            "row_number() OVER (PARTITION BY home ORDER BY bucket) AS n",
        )
        bucket_ids_df = (
            ranked_df.where(f"n <= {MAX_CROWDED_BUCKETS + 1}")
            .groupBy("home")
            .agg(collect_list("bucket"))
        )

        def build_skew_predicate(col_index: int, buckets: list[int]) -> str:
            if len(buckets) > MAX_CROWDED_BUCKETS:
                return "true"
            return f"{self._bucket_of(f'texts[{col_index}]')} IN ({', '.join(map(str, buckets))})"

        return {
            col_index: build_skew_predicate(col_index, buckets)
            for col_index, buckets in bucket_ids_df.collect()
        }

    def _buckets(self, col_indices: Iterable[int]) -> GroupedData:
        """Replicate each row per given column where it is neither blank nor skewed, and group by column and bucket."""
        exploded_df = self.distinct.select(
            "*", explode(lit(sorted(col_indices)).cast("array<int>")).alias("home")
        )
        fits_in_task = "get(texts, home) IS NOT NULL AND NOT get(crowded, home)"
        filter_sql = f"IF(home = {PARTIAL_GROUPS_MARKER}, array_contains(crowded, true), {fits_in_task})"
        bucket_sql = f"IF(home = {PARTIAL_GROUPS_MARKER}, {self._bucket_of('texts')}, {self._bucket_of('get(texts, home)')})"
        return (
            exploded_df.where(filter_sql)
            .withColumn("bucket", expr(bucket_sql))
            .groupBy("home", "bucket")
        )

    def _count_in_buckets(self) -> list[dict[DependencyCandidate, Evidence]]:
        """Return complete counts for the groups that fit in a task and partial counts for the skewed groups."""
        buckets = self._buckets([PARTIAL_GROUPS_MARKER, *range(len(self.columns))])
        counts_df = buckets.applyInArrow(
            count_groups, _long_columns_ddl(["home", *CANDIDATE_KEY, *METRIC_COLUMNS])
        )
        evidence = [defaultdict(Evidence), defaultdict(Evidence)]
        for is_partial, *row in (
            counts_df.groupBy(col("home") == PARTIAL_GROUPS_MARKER, *CANDIDATE_KEY)
            .sum(*METRIC_COLUMNS)
            .collect()
        ):
            evidence[is_partial][DependencyCandidate(*row[:3])] = Evidence(*row[3:])
        return evidence

    def _count_crowded(
        self, candidates: Sequence[DependencyCandidate]
    ) -> dict[DependencyCandidate, Evidence]:
        if not candidates:
            return {}
        counts_df = (
            _expand_large_groups(self.distinct, candidates).groupBy(*_CELL_KEY).count()
        )
        groups_df = counts_df.groupBy(*_GROUP_KEY).agg(
            F.sum("count").alias("size"), F.max("count").alias("commonest")
        )
        totals_df = groups_df.groupBy(*CANDIDATE_KEY).agg(
            F.sum("size"), count("*"), expr("sum(size - commonest)")
        )
        return {
            DependencyCandidate(*row[:3]): Evidence(*row[3:])
            for row in totals_df.collect()
        }

    def _odd_crowded_rows(self, candidates: Sequence[DependencyCandidate]) -> DataFrame:
        expanded_df = _expand_large_groups(self.distinct, candidates)
        groups = expanded_df.groupBy(*_CELL_KEY).count().groupBy(*_GROUP_KEY)
        modes_df = groups.agg(
            expr("min(struct(-count, value)).value AS usual"),
            expr("count(*) > 1 AS is_mixed"),
        )
        joined_df = LookupTable(modes_df.where("is_mixed"), _GROUP_KEY).join_sparse(
            expanded_df, ["texts"]
        )
        return joined_df.where("value != usual").select("texts", *CANDIDATE_KEY)


def field_dependencies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the ``dependencies`` among loaded member columns; write violating lines to ``exceptions``."""
    root = output or storage.new_scratch_path(spark, "dependencies")
    with storage.releasing_steps(spark):
        search = DependencySearch(
            read_feed(spark, data_dir).records().loaded().members(),
            MEMBER_COLUMNS,
            "line_id",
        )
        dependencies = search.discover()
        storage.overwrite(search.exceptions(dependencies), f"{root}/exceptions")
    return storage.write_layer(
        search.describe(dependencies).drop("_first", "_second", "_dependent"),
        f"{root}/dependencies",
    )
