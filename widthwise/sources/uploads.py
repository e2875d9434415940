"""Decode manually uploaded files, split them into lines and parse their fixed-width fields."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from widthwise.layout import Catalog, RecordType
from widthwise.operators.slicing import cut_sql, with_slice_helper_columns, slice_fields
from widthwise.sources.constants import create_constant_table
from widthwise.sources.layout_files import read_catalog
from widthwise.sources.storage import new_scratch_path, write_layer
from widthwise.sources.tables import read_table

log = logging.getLogger(__name__)

# Number of consecutive lines per chunk when an upload is repartitioned across tasks.
LINES_PER_RUN = 1000

_CONTENT_WITHOUT_BOM = (
    "IF(substring(file_bytes, 1, 3) = X'EFBBBF', substring(file_bytes, 4), file_bytes)"
)
_IS_UTF8 = r"coalesce(charset_name, 'UTF-8') RLIKE '^(?i)utf-8\\z'"
_IS_LATIN1 = r"charset_name RLIKE '^(?i)iso-8859-1\\z'"

IS_DECODABLE = f"IF({_IS_UTF8}, is_valid_utf8(string(file_bytes)), {_IS_LATIN1})"


def undecodable(uploads: DataFrame) -> DataFrame:
    """Return uploads with an unsupported charset or bytes that are invalid for their charset."""
    return uploads.where(f"NOT {IS_DECODABLE}").select(
        "upload_id", "file_name", "charset_name"
    )


def split_lines(uploads: DataFrame) -> DataFrame:
    """Explode decodable uploads into lines, replacing ``file_bytes`` with ``line_no`` and ``line_text``.

    Lines end at LF, CRLF or CR. A trailing line terminator does not produce an extra empty line.
    """
    text_sql = f"IF({_IS_UTF8}, string({_CONTENT_WITHOUT_BOM}), decode({_CONTENT_WITHOUT_BOM}, 'ISO-8859-1'))"
    split_sql = rf"split(replace(replace({text_sql}, '\r\n', '\n'), '\r', '\n'), '\n')"
    lines_sql = "slice(pieces, 1, size(pieces) - int(element_at(pieces, -1) = ''))"
    return (
        uploads.where(IS_DECODABLE)
        .selectExpr("* EXCEPT (file_bytes)", f"{split_sql} AS pieces")
        .selectExpr(
            "* EXCEPT (pieces)", f"posexplode({lines_sql}) AS (line_no, line_text)"
        )
        .withColumn("line_no", expr("line_no + 1"))
    )


def _repartition_lines(lines: DataFrame) -> DataFrame:
    """Rebalance lines for parallel parsing and validation, since each file is decoded in a single task."""
    chunked_lines = lines.withColumn("_run", expr(f"line_no DIV {LINES_PER_RUN}"))
    return chunked_lines.hint("rebalance", "upload_id", "_run").drop("_run")


class UploadRecordTypes:
    """Lookup of the record types available to uploads, indexed by ``type_key``.

    If a layout has several record types with the same name, that name resolves to the first one.
    """

    def __init__(self, catalog: Catalog):
        self.record_types: dict[int, RecordType] = {}
        self.origins: dict[int, tuple[int, int]] = {}
        self._requests: dict[tuple[int, str | None], int] = {}
        for layout_id, layout in sorted(catalog.items()):
            for type_no, record_type in enumerate(layout.record_types, 1):
                type_key = len(self.record_types)
                self.record_types[type_key] = record_type
                self.origins[type_key] = (layout_id, type_no)
                self._requests.setdefault((layout_id, None), type_key)
                self._requests.setdefault((layout_id, record_type.name), type_key)

    def resolve(self, uploads: DataFrame) -> DataFrame:
        """Add ``type_key``, which is null if no valid layout defines the requested record type."""
        type_lookup = create_constant_table(
            uploads.sparkSession,
            [
                (*lookup_key, type_key)
                for lookup_key, type_key in self._requests.items()
            ],
            "_layout_id bigint, _record_type string, type_key bigint",
        )
        join_condition = expr("layout_id = _layout_id AND record_type <=> _record_type")
        return uploads.join(type_lookup, join_condition, "left").drop(
            "_layout_id", "_record_type"
        )

    def lines(self, uploads: DataFrame) -> DataFrame:
        """Return the lines of decodable uploads with a resolved record type, including their ``type_key``."""
        return _repartition_lines(
            split_lines(self.resolve(uploads).where("type_key IS NOT NULL"))
        )


def parse_uploads(uploads: DataFrame, catalog: Catalog) -> DataFrame:
    """Parse readable uploads into one row per line, with ``field_values`` in layout order."""
    upload_types = UploadRecordTypes(catalog)
    offsets = create_constant_table(
        uploads.sparkSession,
        [
            (
                type_key,
                record_type.name,
                [(field.position, field.length) for field in record_type.fields],
            )
            for type_key, record_type in upload_types.record_types.items()
        ],
        "type_key bigint, type_name string, offsets array<struct<start: int, size: int>>",
    )
    return (
        with_slice_helper_columns(upload_types.lines(uploads), "line_text")
        .join(offsets, "type_key")
        .selectExpr(
            "upload_id",
            "line_no",
            "layout_id",
            "type_name AS record_type",
            f"transform(offsets, f -> {cut_sql('f.start', 'f.size')}) AS field_values",
        )
    )


def record_type_table(
    uploads: DataFrame, catalog: Catalog, layout_id: int, name: str | None = None
) -> DataFrame:
    """Parse the uploads of one record type into a DataFrame with one string column per field."""
    record_type = catalog[layout_id].record_type(name)
    upload_types = UploadRecordTypes({layout_id: catalog[layout_id]})
    type_key = next(
        key
        for key, candidate in upload_types.record_types.items()
        if candidate is record_type
    )
    lines = split_lines(
        upload_types.resolve(uploads).where(col("type_key") == type_key)
    )
    return slice_fields(
        _repartition_lines(lines.select("upload_id", "line_no", "line_text")),
        record_type,
        "line_text",
    )


def upload_lines(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Return the lines of all uploads. Undecodable files are skipped and listed at ``output_path``."""
    uploads = read_table(spark, data_dir, "raw_uploads")
    output_path = output_path or new_scratch_path(spark, "undecodable-uploads")
    if skipped_count := write_layer(undecodable(uploads), output_path).count():
        log.warning(
            "%d uploads cannot be decoded; they are listed in %s",
            skipped_count,
            output_path,
        )
    return split_lines(uploads).select("upload_id", "line_no", "line_text")


def upload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field values of every uploaded line, across all layouts and record types.

    Use ``record_type_table`` to get the same values as named columns for a single record type.
    """
    return parse_uploads(
        read_table(spark, data_dir, "raw_uploads"), read_catalog(spark, data_dir)
    )
