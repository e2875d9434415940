"""Read and erase rows at a caller-supplied path holding either plain Parquet or a library-managed table."""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit
from pyspark.sql.types import StringType, StructField, StructType

from widthwise.functions.text import quoted
from widthwise.sources import storage
from widthwise.sources.batch_table import BatchTable
from widthwise.sources.rewrite import RewriteSpec, TableRewriter, partition_value

ERASED = "_erased"

# Directories where uncommitted Spark writes leave their files.
_UNCOMMITTED_GLOB = "{_temporary,.spark-staging-*}"


def _discover_partition_columns(spark: SparkSession, directory: str) -> list[str]:
    """Infer partition columns from ``column=value`` directory names, skipping directories without data files."""
    for name in storage.list_names(spark, directory):
        children = (
            storage.list_names(spark, f"{directory}/{name}") if "=" in name else ()
        )
        if any("=" in child or not child.startswith(("_", ".")) for child in children):
            return [
                unquote(name.partition("=")[0]),
                *_discover_partition_columns(spark, f"{directory}/{name}"),
            ]
    return []


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the committed rows of a ``BatchTable`` or ``FolderCollection``, or a Parquet table with schema merging.

    A Parquet table's partition columns are read as strings, because type inference would turn ``007`` into 7.
    """
    table = BatchTable(spark, path)
    if table.schema():
        return table.read()
    partition_cols = _discover_partition_columns(spark, path)
    df = spark.read.parquet(path, mergeSchema=True)
    fields = [
        StructField(field.name, StringType()) if field.name in partition_cols else field
        for field in df.schema
    ]
    return spark.read.schema(StructType(fields)).parquet(path) if partition_cols else df


class StoredTable:
    """A table that supports row erasure. ``state_dir`` holds the rewrite state unless the table manages its own."""

    def __init__(self, spark: SparkSession, path: str, state_dir: str):
        self.spark, self.path = spark, path
        table = BatchTable(spark, path)
        self._batch_table = table if table.schema() else None
        self._rewriter = (
            table.rewriter
            if self._batch_table
            else TableRewriter(spark, path, state_dir)
        )

    def read(self) -> DataFrame:
        return read_folder(self.spark, self.path)

    def erase(self, flag_rows: Callable[[DataFrame], DataFrame], name: str) -> None:
        """Physically delete the rows for which ``flag_rows`` sets ``ERASED`` to true. Applied once per ``name``.

        Only top-level partitions containing flagged rows are rewritten. The whole table is rewritten if it is
        unpartitioned, if any partition loses all its rows, or if an interrupted write left uncommitted files.
        The remaining rows are validated by recounting and reflagging them before anything is overwritten.
        """
        if not self._rewriter.needs(name):
            return
        partition_cols = _discover_partition_columns(self.spark, self._rewriter.path)
        flagged_df = flag_rows(self.read())
        counts = count_if(~col(ERASED)).alias("_kept"), count_if(ERASED).alias(
            "_removed"
        )
        top_partition = (
            partition_value(partition_cols[0]) if partition_cols else lit("")
        )
        # Collect one row per top-level partition.
        partition_stats = (
            flagged_df.groupBy(*map(quoted, partition_cols))
            .agg(*counts)
            .groupBy(top_partition.alias("name"))
            .agg(
                expr("sum(_kept) AS kept"),
                expr("sum(_removed) AS removed"),
                expr("min(_kept) = 0 AS emptied"),
            )
            .collect()
        )
        affected = [stats for stats in partition_stats if stats.removed]
        remaining_df = flagged_df.where(~col(ERASED)).drop(ERASED)
        if any(
            stats.emptied or not partition_cols for stats in affected
        ) or self._has_unseen_files(len(partition_cols)):
            affected, partitions = partition_stats, None
        else:
            partitions = sorted(stats.name for stats in affected)
            remaining_df = remaining_df.where(top_partition.isin(partitions))

        def validate(staged_df: DataFrame) -> None:
            (retained, flagged), expected = flag_rows(staged_df).agg(
                *counts
            ).first(), sum(stats.kept for stats in affected)
            if flagged or retained != expected:
                raise RuntimeError(
                    f"{self.path}: {retained} rows instead of {expected} remain, {flagged} of them marked"
                )

        self._rewriter.rewrite(
            [remaining_df], RewriteSpec(name, partition_cols, partitions), validate
        )

    def _has_unseen_files(self, depth: int) -> bool:
        if self._batch_table and self._batch_table.unfinished():
            return True
        patterns = (
            f"{self._rewriter.path}/{'*/' * level}{_UNCOMMITTED_GLOB}"
            for level in range(depth + 1)
        )
        return any(storage.glob_exists(self.spark, pattern) for pattern in patterns)
