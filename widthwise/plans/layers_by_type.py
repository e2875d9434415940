"""Validate lines of multiple record types in one pass and write each type's layers with its own schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import collect_set, expr

from widthwise.functions.verdicts import (
    STATUS_COLUMN,
    REACTION_COLUMN,
    VIOLATIONS_COLUMN,
)
from widthwise.layout import RecordType
from widthwise.operators import layers
from widthwise.operators.layers import RunStamp
from widthwise.operators.records import Records
from widthwise.operators.slicing import column_names, slice_fields
from widthwise.settings import with_settings
from widthwise.sources import storage

# Maximum number of record type partitions for validated lines; additional types share partitions.
TYPE_FOLDERS = 64
# Each task keeps one file open per output partition and buffers up to this many bytes per file.
ROW_GROUP_BYTES = 4 * 1024 * 1024


def validate_lines(
    lines: DataFrame, record_types: Mapping[int, RecordType]
) -> tuple[DataFrame, list[int]]:
    """Return the lines with their validation results, and the distinct ``type_key`` values.

    The output is partitioned by record type, so each type's job reads only one partition. Concurrent
    output writers are enabled because Spark would otherwise first sort each task's lines in memory.
    """
    spark = lines.sparkSession
    observation = Observation()
    validated_df = (
        Records.from_lines(lines, record_types, "type_key").with_violations().frame
    )
    partition_column = expr(f"pmod(type_key, {TYPE_FOLDERS}) AS type_folder")
    # Add two writers: one for the null type partition, and one because Spark sorts as soon as it reaches the limit.
    writer_settings = {
        "spark.sql.maxConcurrentOutputFileWriters": str(TYPE_FOLDERS + 2),
        "parquet.block.size": str(ROW_GROUP_BYTES),
    }
    output_df = with_settings(
        validated_df.select(
            *lines.columns,
            STATUS_COLUMN,
            REACTION_COLUMN,
            VIOLATIONS_COLUMN,
            partition_column,
        ),
        writer_settings,
    )
    path = storage.new_step_path(spark)
    observed_df = output_df.observe(observation, collect_set("type_key").alias("keys"))
    storage.overwrite(observed_df, path, partition_by=("type_folder",))
    return spark.read.schema(output_df.schema).parquet(path), sorted(
        observation.get.get("keys") or []
    )


def write_type_layers(
    checked: DataFrame, key: int, record_type: RecordType, folder: str, stamp: RunStamp
) -> None:
    """Write ``bronze`` and ``silver`` under ``folder`` from the validated lines of one record type."""
    lines = checked.where(
        f"type_folder = {key % TYPE_FOLDERS} AND type_key = {key}"
    ).drop("type_folder", "type_key")
    lines_with_metadata = layers.with_ingest_metadata(
        lines, record_type, stamp, "line_text"
    )
    bronze_df = storage.write_layer(
        slice_fields(lines_with_metadata, record_type, "line_text"), f"{folder}/bronze"
    )
    columns = column_names(record_type.names)
    date_columns = [columns[name] for name in record_type.date_fields]
    storage.overwrite(layers.silver(bronze_df, date_columns), f"{folder}/silver")
