"""Track each listed file until it reaches its declared line count or times out.

A stream-stream join would need a watermark and would drop lines that arrive weeks late. Instead, the listing and
line streams are unioned, arrival counts are stored in a table, and each micro-batch reclassifies the files it
affects. Either side can therefore arrive first, and late rows correct earlier outcomes.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from widthwise.operators.lookup import LookupTable
from widthwise.operators.ranking import with_running_total
from widthwise.sources import storage
from widthwise.sources.batch_table import BatchTable, HashBucketing, merge_by_key
from widthwise.streaming.job import Stream

COMPLETION_TIMEOUT = timedelta(hours=24)
_ARRIVAL_COLUMNS = ["file_id", "received_at", "is_listing", "declared_lines"]


def arrivals(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Union file listings and lines into arrival events. Accepts batch or streaming DataFrames."""
    listing_events = listing.selectExpr(
        "file_id", "received_at", "true AS is_listing", "declared_lines"
    )
    return listing_events.union(
        lines.selectExpr("file_id", "received_at", "false", "int(NULL)")
    )


def count_arrivals(events: DataFrame) -> DataFrame:
    return events.groupBy(*_ARRIVAL_COLUMNS).agg(
        expr("count_if(NOT is_listing) AS lines")
    )


def classify_file_outcomes(arrival_counts: DataFrame, timeout: timedelta) -> DataFrame:
    """Return each file's ``outcome``, ``closed_at`` time and ``lines`` count, assuming its deadline has passed.

    A file is ``unlisted`` if it has no listing, ``uncounted`` if its listing declares no line count, ``complete``
    once its listing and the declared number of lines arrive, and otherwise ``timed_out`` at the deadline.
    """
    # Use a global running total, because a per-file window would put all arrivals of a large file in one task.
    order_by = [col("file_id"), col("received_at")]
    totals = storage.materialize(
        with_running_total(arrival_counts, order_by, col("lines"), "total")
    )
    files = totals.groupBy("file_id").agg(
        expr(
            "min(struct(received_at, declared_lines)) FILTER (WHERE is_listing) AS listing"
        ),
        expr("sum(lines) AS lines"),
        expr("min(total - lines) AS earlier"),
    )
    files = LookupTable(files, ["file_id"])
    count_reached = files.join(totals.drop("lines"), ["received_at"]).where(
        "total - earlier >= listing.declared_lines"
    )
    completions = count_reached.groupBy("file_id").agg(
        expr("min(greatest(received_at, listing.received_at)) AS filled_at")
    )
    outcome_sql = """CASE WHEN listing IS NULL THEN 'unlisted' WHEN listing.declared_lines IS NULL THEN 'uncounted'
        WHEN filled_at <= deadline THEN 'complete' ELSE 'timed_out' END"""
    return (
        files.table.join(completions, "file_id", "left")
        .withColumn("deadline", col("listing.received_at") + timeout)
        .selectExpr(
            "file_id",
            f"{outcome_sql} AS outcome",
            "least(filled_at, deadline) AS closed_at",
            "lines",
            "listing.declared_lines",
        )
    )


class FileCompletionTracker(Stream):
    """Consumes a stream of ``arrivals`` and maintains each file's status in the ``files`` table."""

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, root: str, timeout: timedelta = COMPLETION_TIMEOUT
    ):
        super().__init__(spark, root)
        self.waiting_time = timeout
        self.counts, self.files = (
            BatchTable(spark, f"{root}/{name}") for name in ("arrivals", "files")
        )

    def write(self, batch_df: DataFrame, batch_no: int) -> bool:
        def merge_counts(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return (
                existing.unionByName(updates)
                .groupBy(*_ARRIVAL_COLUMNS)
                .agg(F.sum("lines").alias("lines"))
            )

        def reclassify_files(existing: DataFrame, file_ids: DataFrame) -> DataFrame:
            file_ids, buckets = HashBucketing(self.counts, ["file_id"]).stored(file_ids)
            affected_files = LookupTable(file_ids, ["file_id"])
            history = affected_files.join(
                self.counts.read(buckets).drop("batch"), ["received_at"], "left_semi"
            )
            return affected_files.join(existing, ["file_id"], "left_anti").unionByName(
                classify_file_outcomes(history, self.waiting_time),
                allowMissingColumns=True,
            )

        merge_by_key(
            self.counts,
            ["file_id"],
            count_arrivals(batch_df),
            str(batch_no),
            merge_counts,
        )
        merge_by_key(
            self.files,
            ["file_id"],
            batch_df.select("file_id").distinct(),
            str(batch_no),
            reclassify_files,
        )
        return True

    def read(self, as_of: datetime | None = None) -> DataFrame:
        """Return each file's status after all deadlines, or at ``as_of`` (UTC), when some may still be ``open``."""
        files = self.files.read().drop("batch")
        if as_of is None:
            return files
        is_open = expr(f"(closed_at > TIMESTAMP_NTZ '{as_of}') <=> true")
        outcome = when(is_open, "open").otherwise(col("outcome"))
        return files.withColumns(
            {"outcome": outcome, "closed_at": when(~is_open, col("closed_at"))}
        )
