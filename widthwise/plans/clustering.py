"""Cluster a table built from appends, so that lookups on either of two columns skip most of its files.

Rows are split into equal-sized slabs by the first column, and each slab into equal-sized tiles by the second
(sort-tile-recursive packing). A value of either column then falls in about ``sqrt(n)`` of the ``n`` files.
Unlike Z-ordering, this holds regardless of skew or correlation: the boundaries are exact ranks, and a frequent
value is split by row ID. Only the two clustering columns are sorted, and full rows are shuffled once.

Later appends can be clustered incrementally, at a cost proportional to their size rather than the table's. Each
increment of ``m`` files adds ``sqrt(m)`` files to a lookup, until the whole table is reclustered.
"""

import hashlib
import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat,
    count,
    expr,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from widthwise.functions.text import literal
from widthwise.members import MEMBER_COLUMNS
from widthwise.operators.ranking import with_row_number
from widthwise.sources import storage
from widthwise.sources.batch_table import REWRITE_MARKER, BatchTable
from widthwise.sources.feed import Feed, read_feed

# Capped because file boundaries are broadcast, and lookups collect file names to the driver.
MAX_FILES = 200_000
SILVER_FILES = 64
_TILE_PATTERN = re.compile(f"tiles.*{REWRITE_MARKER}([0-9]+)")


def _check_file_count(n_files: int) -> None:
    if not 1 <= n_files <= MAX_FILES:
        raise ValueError(f"a table can be arranged in 1 to {MAX_FILES} files")


def _compute_grid_shape(n_files: int) -> tuple[int, int]:
    """Return the number of slabs and the number of tiles per slab."""
    return math.isqrt(n_files), n_files // math.isqrt(n_files)


def _with_range_index(
    df: DataFrame, name: str, key: Column, lower_bounds: Column, max_ranges: int
) -> DataFrame:
    """Add the index of the last of the sorted ``lower_bounds`` that is <= ``key``, using binary search."""
    df = df.withColumn(name, lit(0))
    for bit in reversed(range((max_ranges - 1).bit_length())):
        candidate = col(name) + (1 << bit)
        df = df.withColumn(
            name,
            when(get(lower_bounds, candidate) <= key, candidate).otherwise(col(name)),
        )
    return df


class ClusteredTable:
    """A ``BatchTable`` clustered on two ``columns`` for data skipping. The ``row_id`` column must be unique."""

    def __init__(self, table: BatchTable, columns: Sequence[str], row_id: str):
        self.table, self.row_id, (self.first, self.second) = table, row_id, columns
        self._ranges_path = f"{table.path}/_ranges/{self.first}-{self.second}"

    def rearrange(self, n_files: int) -> None:
        """Recluster the table into at most ``n_files`` equal-sized files if needed, and save their min/max stats."""
        _check_file_count(n_files)
        scheme = (
            "tiles"
            + hashlib.sha256(
                repr((self.first, self.second, n_files)).encode()
            ).hexdigest()[:8]
        )
        self.table.rewriter.finish()
        if not all(batch.startswith(scheme) for batch in self.table.batches()):
            self._tile(f"{scheme}-{len(self.table.applied())}", n_files)
        storage.overwrite(self._measure(self.table.read()), self._ranges_path)

    def arrange_appended(self, n_files: int) -> None:
        """Rewrite only the unclustered batches into at most ``n_files`` new files, and save their min/max stats."""
        _check_file_count(n_files)
        self.table.rewriter.finish()
        tile_matches = {
            batch: _TILE_PATTERN.fullmatch(batch) for batch in self.table.batches()
        }
        unclustered = [batch for batch, match in tile_matches.items() if not match]
        if n_rows := self.table.read(unclustered).count():
            last_file_no = max(
                (int(match[1]) for match in tile_matches.values() if match), default=0
            )
            n_files = math.prod(_compute_grid_shape(min(n_files, n_rows)))
            _check_file_count(last_file_no + n_files)
            self._tile(
                f"tiles-{len(self.table.applied())}", n_files, unclustered, last_file_no
            )
        with storage.releasing_steps(self.table.spark):
            current_batches_sql = ", ".join(map(literal, self.table.batches()))
            existing_stats = storage.materialize(
                self.ranges().where(f"batch IN ({current_batches_sql or 'NULL'})")
            )
            rows_without_stats = self.table.read(
                skip={row.batch for row in existing_stats.select("batch").collect()}
            )
            storage.overwrite(
                existing_stats.unionByName(self._measure(rows_without_stats)),
                self._ranges_path,
            )

    def ranges(self) -> DataFrame:
        """Return per-file stats: ``batch``, ``rows``, and the non-null min and max of each clustering column."""
        data_types = {
            name: self.table.schema()[name].dataType.simpleString()
            for name in (self.first, self.second)
        }
        bounds_ddl = ", ".join(
            f"{name}_from {data_type}, {name}_to {data_type}"
            for name, data_type in data_types.items()
        )
        paths = [self._ranges_path] * storage.exists(
            self.table.spark, self._ranges_path
        )
        return self.table.spark.read.schema(
            f"batch string, rows long, {bounds_ddl}"
        ).parquet(*paths)

    def read(self) -> DataFrame:
        """Return all rows with their ``file_no``, which is null for rows appended since the last clustering."""
        file_no = expr(f"try_cast(split_part(batch, '{REWRITE_MARKER}', 2) AS INT)")
        return self.table.read().withColumn("file_no", file_no).drop("batch")

    def between(
        self, column: str, low: Column | object, high: Column | object
    ) -> DataFrame:
        """Return rows with ``column`` in ``[low, high]``, reading only files whose stats overlap or are missing."""
        overlaps = (col(f"{column}_from") <= high) & (col(f"{column}_to") >= low)
        skipped = {
            row.batch
            for row in self.ranges()
            .where(~overlaps.eqNullSafe(True))
            .select("batch")
            .collect()
        }
        return (
            self.table.read(skip=skipped)
            .where(col(column).between(low, high))
            .drop("batch")
        )

    def _tile(
        self,
        name: str,
        n_files: int,
        batches: list[str] | None = None,
        last_file_no: int = 0,
    ) -> None:
        """Rewrite ``batches`` (all by default) as tiles numbered from ``last_file_no + 1``."""
        prefix = name + REWRITE_MARKER
        # Mark the new folders as replaced too, so readers skip any left partially written by an interrupted run.
        replaced = batches and [
            *batches,
            *(f"{prefix}{last_file_no + n}" for n in range(1, n_files + 1)),
        ]
        with storage.releasing_steps(self.table.spark):
            df = self._with_file_no(self.table.read(batches), n_files)
            tiled = df.withColumn(
                "batch", concat(lit(prefix), col("_file_no") + last_file_no)
            ).drop("_file_no")
            self.table.rewrite(tiled, name, replaced, sort_by=[self.first, self.second])

    def _measure(self, df: DataFrame) -> DataFrame:
        bounds = [
            agg_func(name).alias(f"{name}_{suffix}")
            for name in (self.first, self.second)
            for agg_func, suffix in ((F.min, "from"), (F.max, "to"))
        ]
        return df.groupBy("batch").agg(count("*").alias("rows"), *bounds)

    def _with_file_no(self, df: DataFrame, n_files: int) -> DataFrame:
        (n_slabs, tiles_per_slab), n_rows = _compute_grid_shape(n_files), max(
            df.count(), 1
        )
        first_key, second_key = (
            struct(name, self.row_id) for name in (self.first, self.second)
        )
        keys = df.select(first_key.alias("first_key"), second_key.alias("second_key"))
        ranked = with_row_number(keys, [col("first_key")], "place")
        keys_with_slab = storage.materialize(
            ranked.withColumn("slab", expr(f"(place - 1) * {n_slabs} div {n_rows}"))
        )
        # One row per file, which bounds these windows and the broadcast below.
        tiles = (
            with_row_number(keys_with_slab, [col("slab"), col("second_key")], "place")
            .groupBy(
                "slab",
                expr(f"(place - 1) * {n_slabs * tiles_per_slab} div {n_rows} AS tile"),
            )
            .agg(
                F.min("first_key").alias("first_key"),
                F.min("second_key").alias("second_key"),
            )
            .withColumn("_slab", expr("dense_rank() OVER (ORDER BY slab) - 1"))
            .withColumn("file_no", expr("row_number() OVER (ORDER BY slab, tile)"))
        )
        tile_bounds = expr("sort_array(collect_list(second_key)) AS _starts")
        slabs = tiles.groupBy("_slab").agg(
            expr("min(first_key) AS start"), tile_bounds, expr("min(file_no) AS _base")
        )
        slabs = storage.materialize(slabs)
        slab_bounds = slabs.agg(sort_array(collect_list("start"))).scalar()
        assigned = _with_range_index(df, "_slab", first_key, slab_bounds, n_slabs)
        assigned = assigned.join(broadcast(slabs.drop("start")), "_slab", "left")
        assigned = _with_range_index(
            assigned, "_tile", second_key, col("_starts"), tiles_per_slab
        )
        return assigned.withColumn("_file_no", expr("_base + _tile")).drop(
            "_slab", "_starts", "_base", "_tile"
        )


def append_by_roster_date(feed: Feed, silver: BatchTable) -> None:
    """Append the typed member columns of the loaded records, in one batch per roster date."""
    with storage.releasing_steps(silver.spark):
        members = feed.records().loaded().members(typed=True)
        members = members.select("file_date", "line_id", "received_at", *MEMBER_COLUMNS)
        observed, get_dates = storage.observe_distinct_values(members, "file_date")
        staged = storage.write_layer(
            observed, storage.new_step_path(silver.spark), partition_by=("file_date",)
        )
        rosters = {
            str(date): staged.where(col("file_date") == date) for date in get_dates()
        } or {"nothing": staged}
        silver.append_each(
            {batch: df.drop("file_date") for batch, df in rosters.items()}
        )


def silver_clustering(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Load rosters into silver, cluster by ``member_id`` and ``received_at``, and return rows with their ``file_no``."""
    table = BatchTable(
        spark, output_path or storage.new_scratch_path(spark, "clustered-silver")
    )
    append_by_roster_date(read_feed(spark, data_dir), table)
    silver = ClusteredTable(table, ["member_id", "received_at"], "line_id")
    silver.rearrange(SILVER_FILES)
    return silver.read().select("line_id", "file_no", "received_at", *MEMBER_COLUMNS)
