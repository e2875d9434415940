"""Ingest uploaded files of any layout, record type and charset, and report the outcome of each."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from widthwise.concurrency import run_concurrently
from widthwise.layout import Catalog
from widthwise.operators import layers
from widthwise.operators.layers import RunStamp
from widthwise.plans.layers_by_type import validate_lines, write_type_layers
from widthwise.sources import storage
from widthwise.sources.layout_files import read_catalog
from widthwise.sources.tables import read_table
from widthwise.sources.uploads import IS_DECODABLE, UploadRecordTypes

_OUTCOME_SQL = f"""CASE WHEN NOT {IS_DECODABLE} THEN 'undecodable'
    WHEN type_key IS NULL THEN 'no_layout' ELSE 'ingested' END"""
_COUNT_COLUMNS = ["lines", "load_count", "report_count", "reject_count", "violations"]


def ingest_uploads(
    uploads_df: DataFrame, catalog: Catalog, root: str, stamp: RunStamp
) -> DataFrame:
    """Write the layers and the quarantine under ``root`` and return one summary row per upload.

    Each record type gets ``layout-<id>/type-<number>/bronze`` and ``silver`` with its own schema.
    Files that cannot be ingested are written to ``quarantine`` in full, with the reason in ``outcome``.
    """
    upload_types = UploadRecordTypes(catalog)
    columns = [
        "type_key",
        "upload_id",
        "line_no",
        "line_text",
        "file_name AS _source_file",
    ]
    lines_df, type_keys = validate_lines(
        upload_types.lines(uploads_df).selectExpr(*columns), upload_types.record_types
    )

    resolved_df = upload_types.resolve(uploads_df).withColumn(
        "outcome", expr(_OUTCOME_SQL)
    )
    rejected_df = resolved_df.where("outcome != 'ingested'").drop("type_key")
    jobs = [partial(storage.write_layer, rejected_df, f"{root}/quarantine")]
    for key in sorted(
        type_keys, key=lambda key: -len(upload_types.record_types[key].fields)
    ):
        type_dir = "{}/layout-{}/type-{}".format(root, *upload_types.origins[key])
        jobs.append(
            partial(
                write_type_layers,
                lines_df,
                key,
                upload_types.record_types[key],
                type_dir,
                stamp,
            )
        )
    quarantined_df = run_concurrently(uploads_df.sparkSession, jobs)[0]

    counts_df = lines_df.groupBy("upload_id").agg(
        count("*").alias("lines"), *layers.verdict_counts()
    )
    return (
        uploads_df.select("upload_id")
        .join(quarantined_df.select("upload_id", "outcome"), "upload_id", "left")
        .join(counts_df, "upload_id", "left")
        .fillna({"outcome": "ingested", **dict.fromkeys(_COUNT_COLUMNS, 0)})
    )


@storage.keeps_only_result
def upload_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the uploads in ``data_dir`` and return one summary row per upload."""
    uploads_df = read_table(spark, data_dir, "raw_uploads")
    root = output or storage.new_scratch_path(spark, "uploads")
    return ingest_uploads(uploads_df, read_catalog(spark, data_dir), root, RunStamp())
