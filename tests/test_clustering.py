"""Tests that clustering a table by two columns preserves its rows and lets lookups on either skip most files."""

import math
from collections import defaultdict
from statistics import mean

import pytest

import widthwise as ww
from tests.support import (
    collect_sorted_rows,
    stopped_while_replacing,
    read_parquet_rows,
)
from widthwise.members import MEMBER_COLUMNS
from widthwise.plans.clustering import ClusteredTable, silver_clustering
from widthwise.sources.batch_table import BatchTable

# SQL expressions that generate the two clustering columns.
DISTRIBUTIONS = {
    "independent": ("id % 97", "id % 89"),
    "equal": ("id", "id"),
    "a third alike and a third null": (
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END",
        "IF(id < 700, 0, id % 40)",
    ),
}


def mean_files_per_value(rows: list, column: str) -> float:
    values_by_file = defaultdict(list)
    for row in rows:
        if row[column] is not None:
            values_by_file[row.file_no].append(row[column])
    ranges = [(min(values), max(values)) for values in values_by_file.values()]
    return mean(
        sum(low <= value <= high for low, high in ranges)
        for value in {row[column] for row in rows} - {None}
    )


def assert_clustered(rows: list, columns: list[str], tiles_per_axis: int) -> None:
    row_counts = [
        sum(row.file_no == n for row in rows)
        for n in range(1, tiles_per_axis * tiles_per_axis + 1)
    ]
    assert (
        sum(row_counts) == len(rows)
        and max(row_counts)
        == math.ceil(len(rows) / len(row_counts))
        <= min(row_counts) + 1
    )
    assert all(
        mean_files_per_value(rows, column) <= 1.5 * tiles_per_axis for column in columns
    )


def test_silver_clustering_preserves_rows_and_writes_one_file_per_tile(
    spark, sample_dir, tmp_path
):
    clustered_df = silver_clustering(spark, sample_dir, str(tmp_path))
    columns = ["line_id", "received_at", *MEMBER_COLUMNS]
    loaded_records = ww.read_feed(spark, sample_dir).records().loaded()
    assert collect_sorted_rows(clustered_df, *columns) == collect_sorted_rows(
        loaded_records.members(typed=True), *columns
    )
    assert_clustered(clustered_df.collect(), ["member_id", "received_at"], 8)
    assert len(list(tmp_path.glob("rows/*/*.parquet"))) == 64
    assert len(read_parquet_rows(tmp_path / "rows")) == clustered_df.count()


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_file_sizes_and_ranges_are_robust_to_skew_and_correlation(
    spark, as_if_large, tmp_path, shape
):
    table = ClusteredTable(BatchTable(spark, str(tmp_path)), ["a", "b"], "id")
    table.table.append(
        spark.range(2000).selectExpr(
            "id", *map("{} AS {}".format, DISTRIBUTIONS[shape], "ab")
        ),
        "load",
    )
    table.rearrange(25)
    rows = table.read().collect()
    assert sorted(row.id for row in rows) == list(range(2000))
    assert_clustered(rows, ["a", "b"], 5)


def test_lookups_are_correct_after_crash_rerun_and_append(spark, tmp_path):
    def make_df(start: int, end: int):
        return spark.range(start, end).selectExpr(
            "id", "string(id % 97) AS a", "id % 89 AS b"
        )

    def lookup_ids(column: str, value) -> list[int]:
        return sorted(row.id for row in table.between(column, value, value).collect())

    table = ClusteredTable(BatchTable(spark, str(tmp_path)), ["a", "b"], "id")
    table.table.append(make_df(0, 1000), "first")
    with stopped_while_replacing():
        table.rearrange(16)
    assert lookup_ids("a", "5") == list(range(5, 1000, 97))
    table.rearrange(16)
    files_before = set(tmp_path.glob("rows/*/*.parquet"))
    table.rearrange(16)
    assert (
        set(tmp_path.glob("rows/*/*.parquet")) == files_before
        and len(read_parquet_rows(tmp_path / "rows")) == 1000
    )
    assert sorted(row.rows for row in table.ranges().collect()) == [62] * 8 + [63] * 8
    assert (
        len(table.between("a", "5", "5").inputFiles())
        == len(table.between("b", 5, 5).inputFiles())
        == 4
    )

    table.table.append(make_df(1000, 1200), "later")
    assert lookup_ids("b", 5) == list(range(5, 1200, 89))


def test_file_numbers_are_contiguous_with_fewer_rows_than_files(spark, tmp_path):
    table = ClusteredTable(BatchTable(spark, str(tmp_path)), ["a", "b"], "id")
    table.table.append(
        spark.range(3).selectExpr("id", "string(NULL) AS a", "0 AS b"), "load"
    )
    table.rearrange(64)
    assert (
        collect_sorted_rows(table.read(), "id", "file_no") == [(0, 1), (1, 2), (2, 3)]
        and table.between("a", "", "z").isEmpty()
    )


def test_incremental_clustering_does_not_rewrite_existing_files(spark, tmp_path):
    def make_df(start: int, end: int):
        return spark.range(start, end).selectExpr(
            "id", "id % 97 AS a", "id div 10 AS b"
        )

    table = ClusteredTable(BatchTable(spark, str(tmp_path)), ["a", "b"], "id")
    table.table.append(make_df(0, 1000), "first")
    table.rearrange(16)
    files_before = set(tmp_path.glob("rows/*/*.parquet"))
    table.table.append_each(
        {"second": make_df(1000, 1200), "third": make_df(1200, 1400)}
    )
    with stopped_while_replacing():
        table.arrange_appended(5)
    assert sorted(row.id for row in table.read().collect()) == list(range(1400))
    for _ in range(2):
        table.arrange_appended(5)
    assert not table.table.append(make_df(1000, 1200), "second")

    assert (
        files_before < set(tmp_path.glob("rows/*/*.parquet"))
        and len(read_parquet_rows(tmp_path / "rows")) == 1400
    )
    assert collect_sorted_rows(
        table.read().where("id >= 1000").groupBy("file_no").count()
    ) == [(n, 100) for n in range(17, 21)]
    assert table.ranges().selectExpr("count(*)", "sum(rows)").first() == (20, 1400)
    by_a_df = table.between("a", 5, 5)
    by_b_df = table.between("b", 139, 139)
    assert (
        sorted(row.id for row in by_a_df.collect()) == list(range(5, 1400, 97))
        and len(by_a_df.inputFiles()) == 4 + 2
    )
    assert (
        sorted(row.id for row in by_b_df.collect()) == list(range(1390, 1400))
        and len(by_b_df.inputFiles()) == 1
    )
