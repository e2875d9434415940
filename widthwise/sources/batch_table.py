"""Plain Parquet tables that commit each named batch exactly once, even across job restarts.

Each row is stored once, under ``rows/batch=<name>``. An append writes a partition directory and then a commit
marker named after the batch; directories without a marker are uncommitted and are not read. All other changes
overwrite directories in place (see ``rewrite``), so DataFrames read before such a change must not be reused.
"""

import json
import re
import threading
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, pmod, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from widthwise.concurrency import run_concurrently
from widthwise.operators.newest import newest
from widthwise.settings import BUCKET_BYTES, TABLE_BUCKETS, get_setting
from widthwise.sources import storage
from widthwise.sources.rewrite import RewriteSpec, TableRewriter

# Appears in the names of partitions created by a rewrite, such as buckets. Not allowed in appended batch names.
REWRITE_MARKER = "@"

Rows = DataFrame | Sequence[DataFrame]

# Guards schema updates, since concurrent runs may append to the same table.
_schema_lock = threading.Lock()


def _groups(data: Rows) -> list[DataFrame]:
    return [data] if isinstance(data, DataFrame) else list(data)


class BatchTable:
    """A table with additive schema evolution. A batch may consist of several DataFrames with different columns."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: tuple[str, ...] = ()
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.rewriter = TableRewriter(spark, f"{path}/rows", path)

    def schema(self) -> StructType | None:
        """Return the merged schema of all batches, or ``None`` if nothing has been written."""
        versions = [
            name
            for name in storage.list_names(self.spark, f"{self.path}/_schema")
            if name.endswith(".json")
        ]
        if not versions:
            return None
        return StructType.fromJson(
            json.loads(
                storage.read_text(self.spark, f"{self.path}/_schema/{versions[-1]}")
            )
        )

    def applied(self) -> list[str]:
        """Return the sorted names of all applied appends and rewrites."""
        return self.rewriter.applied()

    def needs(self, change_name: str) -> bool:
        """Complete any interrupted change, then return whether ``change_name`` has yet to be applied."""
        return self.rewriter.needs(change_name)

    def batches(self) -> list[str]:
        """Return the names of the committed batches."""
        return [name for name, is_committed in self._folders().items() if is_committed]

    def unfinished(self) -> list[str]:
        """Return the names of batches whose append was interrupted and has not been retried."""
        return [
            name for name, is_committed in self._folders().items() if not is_committed
        ]

    def read(
        self,
        batch: str | Sequence[str] | None = None,
        if_new: str | None = None,
        skip: Collection[str] = (),
    ) -> DataFrame:
        """Read the table or the given batches, with a ``batch`` column. Partitions in ``skip`` are not scanned.

        If the table was never written, return an empty DataFrame with schema ``if_new``, or raise if none is given.
        """
        if (table_schema := self.schema()) is None and if_new is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        schema = StructType(
            [
                *(table_schema or StructType.fromDDL(if_new)),
                StructField("batch", StringType()),
            ]
        )
        requested = [batch] if isinstance(batch, str) else batch
        committed = (
            self.batches()
            if requested is None
            else filter(self._is_finished, requested)
        )
        batches_to_scan = [name for name in committed if name not in skip]
        if not (pending := self.rewriter.pending()):
            return self._scan(batches_to_scan, schema)
        spec, staged_df = pending
        unaffected_batches = (
            []
            if spec.partitions is None
            else sorted(set(batches_to_scan) - set(spec.partitions))
        )
        staged_df = (
            staged_df
            if requested is None
            else staged_df.where(col("batch").isin(requested))
        )
        return self._scan(unaffected_batches, schema).unionByName(
            staged_df, allowMissingColumns=True
        )

    def append(self, data: Rows, batch: str) -> bool:
        """Append a batch. Return ``False`` without evaluating ``data`` if the batch is already committed."""
        return bool(self.append_each({batch: data}))

    def append_each(self, batches: Mapping[str, Rows]) -> list[str]:
        """Append the batches not yet committed and return their names. Their files are written concurrently."""

        def write_batch(batch: str) -> StructType:
            dfs = [df.drop("batch") for df in _groups(batches[batch])]
            return storage.overwrite_groups(dfs, self._folder(batch), self.partition_by)

        pending = list(filter(self.needs, batches))
        for batch, schema in zip(
            pending,
            run_concurrently(self.spark, [partial(write_batch, b) for b in pending]),
        ):
            self._add_columns([schema])
            self.rewriter.mark_applied(batch)
        return pending

    def replace(self, data: Rows, batch: str) -> bool:
        """Like ``append``, but overwrite the whole table. ``data`` may be derived from this table."""
        if self.needs(batch) and not self.batches():
            return self.append(data, batch)
        return self.rewrite(
            [df.withColumn("batch", lit(batch)) for df in _groups(data)], batch
        )

    def rewrite(
        self,
        data: Rows,
        change_name: str,
        batches: Sequence[str] | None = None,
        sort_by: Sequence[str] = (),
        validate: Callable[[DataFrame], None] | None = None,
    ) -> bool:
        """Overwrite ``batches`` (default: all) with data partitioned by ``batch``. Call ``needs`` before reading."""
        self._add_columns([df.drop("batch").schema for df in _groups(data)])
        spec = RewriteSpec(change_name, ("batch", *self.partition_by), batches, sort_by)
        return self.rewriter.rewrite(_groups(data), spec, validate)

    def _folder(self, batch: str) -> str:
        return f"{self.rewriter.path}/batch={batch}"

    def _folders(self) -> dict[str, bool]:
        """Map batches to commit status. Only list markers if appended batches exist, as streams add one per batch."""
        entries = storage.list_names(self.spark, self.rewriter.path)
        batch_names = [
            name.removeprefix("batch=") for name in entries if name.startswith("batch=")
        ]
        applied = (
            ()
            if all(REWRITE_MARKER in name for name in batch_names)
            else set(self.applied())
        )
        return {name: REWRITE_MARKER in name or name in applied for name in batch_names}

    def _is_finished(self, batch: str) -> bool:
        is_committed = REWRITE_MARKER in batch or self.rewriter.is_applied(batch)
        return is_committed and storage.exists(self.spark, self._folder(batch))

    def _scan(self, batches: Sequence[str], schema: StructType) -> DataFrame:
        if not batches:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.rewriter.path)
        return reader.parquet(*map(self._folder, batches))

    def _add_columns(self, schemas: Sequence[StructType]) -> None:
        with _schema_lock:
            current = self.schema() or StructType()
            if len(merged := storage.merge_schemas([current, *schemas])) > len(current):
                storage.create_text_atomically(
                    self.spark,
                    f"{self.path}/_schema/{len(merged):06d}.json",
                    merged.json(),
                )


class HashBucketing:
    """Buckets a table by a hash of ``keys``, so that an update by key rewrites only the affected partitions.

    The bucket count doubles when the table or the incoming data outgrows it. It never decreases, which avoids
    repeated rebucketing near a size threshold. Bucket names include the count and ``scheme``. Any other
    partition may contain any key, so if one exists, the next change rebuckets the whole table.
    """

    def __init__(self, table: BatchTable, keys: Sequence[str], scheme: str = "keys"):
        self.table = table
        self.keys = keys
        self.scheme = scheme
        self._folders = table.batches()
        matches = (
            re.match(f"{scheme}-([0-9]+){REWRITE_MARKER}", name)
            for name in self._folders
        )
        self.count = max(
            [
                get_setting(table.spark, TABLE_BUCKETS),
                *(int(match[1]) for match in matches if match),
            ]
        )
        self._make_room(table.rewriter.path)

    @property
    def prefix(self) -> str:
        return f"{self.scheme}-{self.count}{REWRITE_MARKER}"

    def of_row(self) -> Column:
        return concat(lit(self.prefix), pmod(xxhash64(*self.keys), lit(self.count)))

    def stored(self, df: DataFrame) -> tuple[DataFrame, list[str] | None]:
        """Materialize ``df`` and return it with the affected buckets (``None`` if a full rewrite is required)."""
        observed_df, get_buckets = storage.observe_distinct_values(
            df.withColumn("batch", self.of_row()), "batch"
        )
        df = storage.write_layer(
            observed_df, step_path := storage.new_step_path(self.table.spark)
        ).drop("batch")
        self._make_room(step_path)
        is_bucketed = all(
            name.startswith(self.prefix) for name in [*self._folders, *get_buckets()]
        )
        return df, sorted(get_buckets()) if is_bucketed or not get_buckets() else None

    def rewrite(self, df: DataFrame, name: str, buckets: Sequence[str] | None) -> bool:
        return self.table.rewrite(
            df.withColumn("batch", self.of_row()).hint("rebalance", "batch"),
            name,
            buckets,
        )

    def _make_room(self, path: str) -> None:
        min_buckets = storage.folder_size(self.table.spark, path) / get_setting(
            self.table.spark, BUCKET_BYTES
        )
        while min_buckets / self.count > 1:
            self.count *= 2


def merge_by_key(
    table: BatchTable,
    keys: Sequence[str],
    updates_df: DataFrame,
    change_name: str,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> bool:
    """Overwrite the affected buckets with ``merge_fn(existing_df, updates_df)``, once per ``change_name``."""
    if not table.needs(change_name):
        return False
    with storage.releasing_steps(table.spark):
        bucketing = HashBucketing(table, keys)
        updates_df, affected_buckets = bucketing.stored(updates_df)
        existing_df = (
            table.read(affected_buckets).drop("batch")
            if table.schema()
            else updates_df.limit(0)
        )
        return bucketing.rewrite(
            merge_fn(existing_df, updates_df), change_name, affected_buckets
        )


class KeyedTable(BatchTable):
    """A table deduplicated by key, keeping the row with the greatest ``order`` values across all upserts."""

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str]
    ):
        super().__init__(spark, path)
        self.keys, self.order = keys, order

    def upsert(self, df: DataFrame, batch: str) -> bool:
        def merge_latest(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return newest(existing_df.unionByName(updates_df), self.keys, self.order)

        return merge_by_key(self, self.keys, df, batch, merge_latest)

    def current(self, if_new: str | None = None) -> DataFrame:
        return self.read(if_new=if_new).drop("batch")
