"""Render gold as JSON documents and export them to a collection by append or keyed upsert."""

import logging

from pyspark.sql import DataFrame, SparkSession

from widthwise.concurrency import run_concurrently
from widthwise.members import COVERAGE_KEY, MEMBER_FIELDS
from widthwise.operators.documents import extract_member_columns, format_datetimes
from widthwise.operators.feed_layers import FeedLayers
from widthwise.operators.layers import RunStamp
from widthwise.plans.enrollment_merge import split_by_coverage_key
from widthwise.plans.lake import Lake
from widthwise.sources import storage
from widthwise.sources.collection import Collection, FolderCollection
from widthwise.sources.feed import Feed, read_feed
from widthwise.sources.tables import read_table

log = logging.getLogger(__name__)


def render_documents(feed: Feed) -> DataFrame:
    """Return one document per loaded record, using its layout's field names as JSON keys."""
    return FeedLayers(feed.catalog).render(feed.records_in_use().loaded())


def export_gold(feed: Feed, lake: Lake, collection: Collection, stamp: RunStamp) -> int:
    """Load the feed through all three layers and append every gold row to the collection."""
    lake.ingest(feed, stamp)
    lake.write_silver()
    lake.write_gold()
    return lake.export(collection, stamp)


def upsert_gold(
    feed: Feed, collection: Collection, missing_key_path: str, stamp: RunStamp
) -> int:
    """Upsert the latest loaded record per member and effective date, so reruns create no duplicates.

    Loaded records with an incomplete key are written to ``missing_key_path`` instead.
    """
    latest_records, missing_key_records = split_by_coverage_key(feed)
    documents_df = FeedLayers(feed.catalog).render(
        latest_records.read_as(feed.records_in_use().record_types)
    )
    key_fields = [MEMBER_FIELDS[column] for column in COVERAGE_KEY]
    upserted_count, _ = run_concurrently(
        feed.lines.sparkSession,
        [
            lambda: collection.upsert(documents_df, key_fields, stamp),
            lambda: storage.overwrite(
                missing_key_records.frame.select(*feed.lines.columns), missing_key_path
            ),
        ],
    )
    log.info("export finished: %d documents upserted", upserted_count)
    return upserted_count


def gold_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON document for each loaded record in ``data_dir``."""
    documents_df = render_documents(read_feed(spark, data_dir))
    return documents_df.selectExpr("line_id", "json_text AS document")


def gold_document_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append gold to a ``FolderCollection`` seeded with the existing documents and return a row per document."""
    root = output or storage.new_scratch_path(spark, "gold-export")
    feed = read_feed(spark, data_dir)
    collection = FolderCollection(spark, f"{root}/collection")
    run_concurrently(
        spark,
        [
            lambda: collection.adopt(read_table(spark, data_dir, "member_documents")),
            lambda: export_gold(
                feed, Lake(spark, root, feed.catalog), collection, RunStamp()
            ),
        ],
    )
    return extract_member_columns(
        collection.read(),
        f"batch != '{collection.STANDING}' AS is_new",
        "IF(entries IS NULL, 0, size(entries)) AS key_count",
    )


def file_listing_for_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing of delivered files with dates and timestamps formatted as UTC strings."""
    return format_datetimes(read_table(spark, data_dir, "feed_files"))
