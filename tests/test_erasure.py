"""Tests for row erasure in stored tables: which files are rewritten, and that all other rows are preserved."""

from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from tests.support import (
    collect_sorted_rows,
    stopped_while_replacing,
    read_parquet_rows,
)
from widthwise.sources.batch_table import BatchTable
from widthwise.sources.stored_table import ERASED, StoredTable


def members(spark):
    """Return three rows per group and tier. Group IDs "007" and "7" are distinct only when read as strings."""
    return spark.range(24, numPartitions=1).selectExpr(
        "id",
        "array('007', '7', '1e3', NULL)[id % 4] AS group_id",
        "IF(id < 12, 'a/b', '50%') AS tier",
    )


def marking(condition: str):
    return lambda df: df.withColumn(ERASED, expr(condition))


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*.parquet"))


def read_stored_ids(directory: Path) -> list[int]:
    return sorted(row["id"] for row in read_parquet_rows(directory))


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    members(spark).write.parquet(f"{tmp_path}/table", partitionBy=["group_id", "tier"])
    return StoredTable(spark, f"{tmp_path}/table", f"{tmp_path}/state")


def test_erase_rewrites_only_affected_partitions_and_preserves_their_names(
    spark, table, tmp_path
):
    files_before = list_data_files(tmp_path / "table")
    with stopped_while_replacing():
        table.erase(marking("id IN (0, 3)"), "first")
    table.erase(marking("id IN (0, 3)"), "first")
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        members(spark).where("id NOT IN (0, 3)")
    )
    assert read_stored_ids(tmp_path) == [1, 2, *range(4, 24)]
    rewritten_partitions = {
        path.parents[1].name
        for path in files_before - list_data_files(tmp_path / "table")
    }
    assert rewritten_partitions == {
        "group_id=007",
        "group_id=__HIVE_DEFAULT_PARTITION__",
    }

    files_before = list_data_files(tmp_path / "table")
    table.erase(marking("id IN (0, 3)"), "second")
    assert list_data_files(tmp_path / "table") == files_before


def test_erase_can_empty_nested_partition(spark, table, tmp_path):
    table.erase(marking("id IN (1, 5, 9)"), "first")
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        members(spark).where("id NOT IN (1, 5, 9)")
    )
    assert len(read_parquet_rows(tmp_path)) == 21


@pytest.mark.parametrize(
    "left_in",
    ["_temporary/0", ".spark-staging-1", "group_id=7/tier=50%25/_temporary/0"],
)
def test_erase_removes_uncommitted_rows_from_interrupted_write(
    spark, table, tmp_path, left_in
):
    spark.range(99, 100).write.parquet(f"{tmp_path}/table/{left_in}")
    table.erase(marking("id = 99"), "first")
    assert read_stored_ids(tmp_path) == list(range(24))


def test_batch_table_preserves_other_batches_and_stays_consistent_when_interrupted(
    spark, tmp_path
):
    batch_table = BatchTable(spark, str(tmp_path))
    batch_table.append_each({"early": spark.range(5), "late": spark.range(5, 9)})
    table = StoredTable(spark, str(tmp_path), "unused")
    unaffected_files = list_data_files(tmp_path / "rows/batch=early")
    with stopped_while_replacing():
        table.erase(marking("id = 8"), "erasure")
    assert collect_sorted_rows(table.read(), "id") == collect_sorted_rows(
        spark.range(8)
    )
    table.erase(marking("id = 8"), "erasure")
    assert read_stored_ids(tmp_path) == list(
        range(8)
    ) and unaffected_files <= list_data_files(tmp_path)


def test_unpartitioned_table_is_rewritten_only_when_rows_are_erased(spark, tmp_path):
    members(spark).write.parquet(f"{tmp_path}/table")
    table = StoredTable(spark, f"{tmp_path}/table", f"{tmp_path}/state")
    files_before = list_data_files(tmp_path)
    table.erase(marking("id = 99"), "first")
    assert list_data_files(tmp_path / "table") == files_before
    table.erase(marking("id >= 0"), "second")
    table.erase(marking("id >= 0"), "third")
    assert table.read().isEmpty() and read_parquet_rows(tmp_path) == []


def test_erase_aborts_if_marked_row_would_remain(table, tmp_path):
    files_before = list_data_files(tmp_path / "table")
    mark_fns = map(marking, ["id = 0", "id = 4"])
    with pytest.raises(RuntimeError, match="1 of them marked"):
        table.erase(lambda df: next(mark_fns)(df), "first")
    assert list_data_files(tmp_path / "table") == files_before
