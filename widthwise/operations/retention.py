"""Purge former members from every store once their retention period expires, and record them in a receipt.

The receipt is written first and serves as the manifest for resuming an interrupted purge. In each store, partitions
containing an expired member are replaced only after their retained rows are staged and validated. Other files are
left unchanged unless they contain hidden rows, such as those of uncommitted batches. Deleted rows are never written
anywhere. A folder collection keeps the markers of the exports that modified it, so replaying one of those exports
does not restore deleted documents.
"""

import hashlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from widthwise.concurrency import run_concurrently
from widthwise.functions.text import all_non_empty, quoted
from widthwise.members import MEMBER_FIELDS
from widthwise.membership.periods import OPEN_END_DATE_SQL
from widthwise.operators.documents import with_entries
from widthwise.operators.lookup import LookupTable
from widthwise.operators.records import Records
from widthwise.sources import storage
from widthwise.sources.stored_table import ERASED, StoredTable


@dataclass(frozen=True)
class _StoreSpec:
    """Purge settings for one store. ``owners`` are SQL expressions for the member ids of each ``prepared`` row."""

    receipt_column: str
    row_id: str
    owners: tuple[str, ...]
    prepared: Callable[[DataFrame], DataFrame] = lambda df: df

    def marked(self, purge_lookup: LookupTable, df: DataFrame) -> DataFrame:
        """Add the ``ERASED`` flag, which is true if any member of the row is due to be purged."""
        flagged_df = self.prepared(df).withColumn(ERASED, lit(False))
        for member_id_sql in self.owners:
            joined_df = purge_lookup.join(
                flagged_df.withColumn("_owner", expr(member_id_sql)),
                [self.row_id],
                "left",
            )
            flagged_df = joined_df.withColumn(
                ERASED, expr(f"{ERASED} OR _due IS NOT NULL")
            ).drop("_owner", "_due")
        return flagged_df.select(*map(quoted, df.columns), ERASED)


_STORE_SPECS = {
    "enrollments": _StoreSpec("enrollment_rows", "enrollment_id", ("member_id",)),
    "member_documents": _StoreSpec(
        "documents",
        "doc_id",
        (f"entries['{MEMBER_FIELDS['member_id']}']",),
        with_entries,
    ),
    "match_labels": _StoreSpec(
        "label_pairs", "pair_id", ("member_id_a", "member_id_b")
    ),
}
STORE_NAMES = list(_STORE_SPECS)


def find_members_to_purge(
    enrollments_df: DataFrame, records: Records, cutoff: date
) -> DataFrame:
    """Return the members whose coverage all ended before the cutoff and who no longer appear in the feed."""
    last_end_sql = (
        f"max(coalesce(termination_date, {OPEN_END_DATE_SQL})) AS last_termination_date"
    )
    end_dates_df = (
        enrollments_df.where(all_non_empty("member_id"))
        .groupBy("member_id")
        .agg(expr(last_end_sql))
    )
    feed_members_df = records.members("member_id").select("member_id").distinct()
    return end_dates_df.where(col("last_termination_date") < cutoff).join(
        feed_members_df, "member_id", "left_anti"
    )


class RetentionPurge:
    """A resumable purge of the stores in ``store_paths``, which maps each of ``STORE_NAMES`` to a folder.

    Each store is a Parquet table, a ``BatchTable`` or a ``FolderCollection``. ``root`` holds the receipt and
    progress state, so every new purge needs its own.
    """

    def __init__(self, spark: SparkSession, store_paths: Mapping[str, str], root: str):
        self.spark, self.root = spark, root
        self.stores = {
            name: StoredTable(spark, store_paths[name], f"{root}/{name}")
            for name in _STORE_SPECS
        }
        self._change = f"purge-{hashlib.sha256(root.encode()).hexdigest()[:16]}"

    def run(self, records: Records, cutoff: date) -> DataFrame:
        """Purge every store, or resume an interrupted purge, and return the receipt."""
        with storage.releasing_steps(self.spark):
            if not storage.exists(self.spark, marker_path := f"{self.root}/_cut_off"):
                self._write_receipt(records, cutoff)
                storage.create_text_atomically(self.spark, marker_path, str(cutoff))
            if (saved_cutoff := storage.read_text(self.spark, marker_path)) != str(
                cutoff
            ):
                raise ValueError(
                    f"{self.root} belongs to the purge with the cut-off {saved_cutoff}"
                )
            receipt_df = self.spark.read.parquet(f"{self.root}/receipt")
            purge_lookup = LookupTable(
                receipt_df.selectExpr("member_id AS _owner", "true AS _due"), ["_owner"]
            )
            flag_fns = {
                self.stores[name]: partial(spec.marked, purge_lookup)
                for name, spec in _STORE_SPECS.items()
            }
            run_concurrently(
                self.spark,
                [
                    partial(table.erase, fn, self._change)
                    for table, fn in flag_fns.items()
                ],
            )
        return receipt_df

    def _write_receipt(self, records: Records, cutoff: date) -> None:
        receipt_df = find_members_to_purge(
            self.stores["enrollments"].read(), records, cutoff
        )
        for name, spec in _STORE_SPECS.items():
            member_id = expr(
                f"explode(array_distinct(array({', '.join(spec.owners)}))) AS member_id"
            )
            by_member = (
                spec.prepared(self.stores[name].read())
                .select(member_id)
                .groupBy("member_id")
            )
            receipt_df = receipt_df.join(
                by_member.agg(count("*").alias(spec.receipt_column)),
                "member_id",
                "left",
            )
        count_cols = [spec.receipt_column for spec in _STORE_SPECS.values()]
        storage.overwrite(receipt_df.fillna(0, count_cols), f"{self.root}/receipt")
