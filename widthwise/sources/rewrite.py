"""Safely overwrite a Parquet table, or some of its partitions, with rows derived from the same table.

Spark's overwrite deletes the old files before the new ones are in place, so a failure in between would lose
both. The new rows are therefore staged first, followed by a manifest. Once the manifest exists, an interrupted
rewrite can always be completed by copying the staged rows into the table again. Finally, a commit marker records
the rewrite by name and the staging directory is cleared, so no extra copy of the data is retained.
"""

import json
import re
import threading
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from widthwise.functions.text import quoted
from widthwise.sources import storage


def partition_value(column: str) -> Column:
    """Cast a partition column to string, mapping nulls to Spark's default partition name."""
    return coalesce(
        col(quoted(column)).cast("string"), lit("__HIVE_DEFAULT_PARTITION__")
    )


@dataclass(frozen=True)
class RewriteSpec:
    """Specifies how staged rows are written to a table.

    ``partitions`` lists the values of the first ``partition_by`` column to overwrite; ``None`` overwrites the
    whole table. Every subpartition of a listed partition must receive new rows. With ``sort_by``, each partition
    is written as a single sorted file.
    """

    name: str
    partition_by: Sequence[str] = ()
    partitions: Sequence[str] | None = None
    sort_by: Sequence[str] = ()


class TableRewriter:
    """Rewrites the table at ``path``, keeping state in ``state_dir``. Only one application may write at a time."""

    def __init__(self, spark: SparkSession, path: str, state_dir: str):
        self.spark, self.path = spark, path
        self._markers = f"{state_dir}/_applied"
        self._stage = f"{state_dir}/_staged"
        self._finishing = threading.Lock()

    def applied(self) -> list[str]:
        return [
            name
            for name in storage.list_names(self.spark, self._markers)
            if not name.endswith(storage.TEMP_SUFFIX)
        ]

    def is_applied(self, name: str) -> bool:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
            raise ValueError(f"{name!r} cannot name a change")
        return storage.exists(self.spark, f"{self._markers}/{name}")

    def needs(self, name: str) -> bool:
        """Complete any interrupted rewrite, then return whether the named one still needs to be applied."""
        self.finish()
        return not self.is_applied(name)

    def mark_applied(self, name: str) -> None:
        storage.create_text_atomically(self.spark, f"{self._markers}/{name}", "")

    def pending(self) -> tuple[RewriteSpec, DataFrame] | None:
        """Return the spec and rows of a staged but uncommitted rewrite, if any. It may be partially applied."""
        staged = self._staged()
        return None if not staged or self.is_applied(staged[0].name) else staged

    def rewrite(
        self,
        dfs: Sequence[DataFrame],
        spec: RewriteSpec,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> bool:
        """Stage ``dfs`` and write them to the table, unless ``validate`` raises on the staged rows.

        Returns ``False`` without evaluating ``dfs`` if the rewrite was already applied. Call ``needs`` before
        reading the table to compute them.
        """
        if not self.needs(spec.name):
            return False
        schema = storage.overwrite_groups(dfs, f"{self._stage}/rows")
        if validate:
            validate(self.spark.read.schema(schema).parquet(f"{self._stage}/rows"))
        manifest = {"change": asdict(spec), "schema": schema.jsonValue()}
        storage.create_text_atomically(
            self.spark, f"{self._stage}/ready.json", json.dumps(manifest)
        )
        self.finish()
        return True

    def finish(self) -> None:
        """Commit any staged rewrite, including an interrupted one, and clear its staged rows."""
        with self._finishing:
            if staged := self._staged():
                spec, df = staged
                if not self.is_applied(spec.name):
                    self.copy_in(spec, df)
                    self.mark_applied(spec.name)
                storage.overwrite(df.limit(0), self._stage)

    def copy_in(self, spec: RewriteSpec, df: DataFrame) -> None:
        if spec.sort_by:
            df = df.repartition(*spec.partition_by).sortWithinPartitions(
                *spec.partition_by, *spec.sort_by
            )
        if spec.partitions is None:
            storage.overwrite(df, self.path, "parquet", tuple(spec.partition_by))
        elif spec.partitions:
            column = spec.partition_by[0]
            df, get_written_partitions = storage.observe_distinct_values(
                df, partition_value(column)
            )
            storage.overwrite_partitions(df, self.path, spec.partition_by)
            for value in set(spec.partitions) - get_written_partitions():
                storage.overwrite(
                    df.limit(0), f"{self.path}/{column}={value}", "parquet", (column,)
                )

    def _staged(self) -> tuple[RewriteSpec, DataFrame] | None:
        if not storage.exists(self.spark, f"{self._stage}/ready.json"):
            return None
        manifest = json.loads(
            storage.read_text(self.spark, f"{self._stage}/ready.json")
        )
        spec = RewriteSpec(**manifest["change"])
        schema = StructType.fromJson(manifest["schema"])
        # After a rewrite is committed, its staged files may be partially deleted.
        paths = [] if self.is_applied(spec.name) else [f"{self._stage}/rows"]
        return spec, self.spark.read.schema(schema).parquet(*paths)
