"""Quarantine lines that cannot be loaded and replay those that pass under a revised layout."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from widthwise.concurrency import run_concurrently
from widthwise.functions.verdicts import REACTION_COLUMN, VIOLATIONS_COLUMN
from widthwise.layout import Catalog
from widthwise.operators.feed_layers import FeedLayers
from widthwise.operators.layers import RunStamp
from widthwise.operators.records import Records
from widthwise.sources.batch_table import BatchTable
from widthwise.sources.feed import Feed, read_feed
from widthwise.sources.storage import new_scratch_path

_REASON_COLUMNS = ["reason", "failed_fields", "reaction_codes"]


def find_unloadable_lines(feed: Feed) -> DataFrame:
    """Return the raw lines excluded from silver, with all their failure reasons."""
    lines = feed.all_lines().with_rejected()
    unloadable = lines.where(col("rejected") | ~lines.is_known())
    return unloadable.with_violations(mostly_clean=False).frame.selectExpr(
        *feed.lines.columns,
        f"IF(size({VIOLATIONS_COLUMN}) > 0, 'rejected', 'no_layout') AS reason",
        f"{VIOLATIONS_COLUMN}.field AS failed_fields",
        f"{VIOLATIONS_COLUMN}.code AS reaction_codes",
    )


class Quarantine:
    """Table of unloadable lines, partitioned so that reading one sender avoids a full scan.

    Most senders are small, so they are hashed into a fixed number of buckets and sorted within each.
    """

    BUCKETS = 16

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path, partition_by=("sender_bucket",))

    def replace(self, lines: DataFrame, version: str) -> None:
        bucketed_df = lines.withColumn("sender_bucket", self._bucket(col("sender")))
        sorted_df = bucketed_df.hint("rebalance", "sender_bucket").sortWithinPartitions(
            "sender_bucket", "sender", "file_id", "line_no"
        )
        self.table.replace(sorted_df, version)

    def read(self, sender: str | None = None) -> DataFrame:
        lines = self.table.read()
        if sender is not None:
            in_bucket = col("sender_bucket") == self._bucket(lit(sender))
            lines = lines.where(in_bucket & (col("sender") == sender))
        return lines.drop("sender_bucket", "batch")

    def _bucket(self, sender: Column) -> Column:
        return pmod(F.hash(sender), lit(self.BUCKETS))


def load_with_quarantine(
    feed: Feed, silver: BatchTable, quarantine: Quarantine, stamp: RunStamp
) -> None:
    """Overwrite silver with the feed's loaded records and the quarantine with all other lines."""
    layers = FeedLayers(feed.catalog)
    run_concurrently(
        silver.spark,
        [
            lambda: silver.replace(
                layers.typed_groups(feed.records_in_use()), stamp.run_id
            ),
            lambda: quarantine.replace(find_unloadable_lines(feed), stamp.run_id),
        ],
    )


def replay_rejects(
    catalog: Catalog, silver: BatchTable, quarantine: Quarantine
) -> DataFrame:
    """Move rejected lines that pass validation under their successor layout to silver and return them.

    Recovered rows get the successor's ``layout_id`` and a ``_replay_verdict`` column. The batch ID
    is derived from the quarantine version, so retrying an interrupted replay cannot append the
    same batch twice.
    """
    quarantine.table.rewriter.finish()
    batch_id = f"replay-{len(quarantine.table.applied())}"
    quarantined_df = quarantine.read()
    feed = Feed(quarantined_df.drop(*_REASON_COLUMNS), catalog)
    layers = FeedLayers(catalog)
    revised = feed.under_successors()

    recovered_dfs = (
        layers.typed(group.loaded().with_verdict("_replay_verdict"))
        for group in layers.split(revised)
    )
    silver.append(
        [df.withColumn("layout_id", feed.successor_id()) for df in recovered_dfs],
        batch_id,
    )

    lines = Records.from_lines(quarantined_df, revised.record_types).with_rejected()
    remaining_df = lines.where(col("rejected") | ~lines.is_known()).frame
    quarantine.replace(remaining_df.select(*quarantined_df.columns), batch_id)

    replayed_df = silver.read(batch_id)
    return replayed_df.selectExpr(
        "line_id",
        "layout_id AS successor_id",
        f"_replay_verdict AS {REACTION_COLUMN}",
        *layers.member_sql(replayed_df).values(),
    )


def reject_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the unloadable lines in ``data_dir`` so they can be returned to their senders."""
    quarantine = Quarantine(spark, output or new_scratch_path(spark, "quarantine"))
    quarantine.replace(
        find_unloadable_lines(read_feed(spark, data_dir)), RunStamp().run_id
    )
    return quarantine.read().select(
        "line_id", "sender", "file_id", "line_no", "line_text", *_REASON_COLUMNS
    )


def reject_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the feed in ``data_dir``, then replay the rejected lines that pass under revised layouts."""
    root = output or new_scratch_path(spark, "replay")
    feed = read_feed(spark, data_dir)
    silver = BatchTable(spark, f"{root}/silver")
    quarantine = Quarantine(spark, f"{root}/quarantine")
    load_with_quarantine(feed, silver, quarantine, RunStamp())
    return replay_rejects(feed.catalog, silver, quarantine)
