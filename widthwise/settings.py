"""Default size limits and the Spark config keys that override them."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

BROADCAST_BYTES = "spark.widthwise.broadcastBytes"
FILTER_BYTES = "spark.widthwise.filterBytes"
ROWS_PER_TASK = "spark.widthwise.rowsPerTask"
MAX_CATALOG_FIELDS = "spark.widthwise.maxCatalogFields"
TABLE_BUCKETS = "spark.widthwise.tableBuckets"
BUCKET_BYTES = "spark.widthwise.bucketBytes"

DEFAULTS = {
    # Lookup tables whose measured size exceeds this use a shuffle join instead of a broadcast join.
    BROADCAST_BYTES: 32 * 1024 * 1024,
    # Maximum size of a broadcast Bloom filter.
    FILTER_BYTES: 64 * 1024 * 1024,
    # Skew threshold: a join key with more rows than this is split across multiple tasks.
    ROWS_PER_TASK: 2_000_000,
    # Layouts are broadcast, so a catalog with more fields than this is rejected.
    MAX_CATALOG_FIELDS: 200_000,
    # Minimum bucket count for tables updated by key. A bucket is the unit of a rewrite.
    TABLE_BUCKETS: 8,
    # The bucket count doubles whenever the average bucket size exceeds this.
    BUCKET_BYTES: 1024 * 1024 * 1024,
}


def get_setting(spark: SparkSession, key: str) -> int:
    return int(spark.conf.get(key, str(DEFAULTS[key])))


def with_settings(df: DataFrame, overrides: Mapping[str, str]) -> DataFrame:
    """Return ``df`` in an isolated session with config overrides that do not affect concurrent jobs."""
    spark = df.sparkSession
    view_name = f"widthwise_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
