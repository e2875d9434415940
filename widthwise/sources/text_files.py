"""Read fixed-width text files and multi-line JSON files from any Hadoop URI."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, decode
from pyspark.sql.types import StructType

from widthwise.functions.json_text import parse_json_object
from widthwise.functions.text import literal
from widthwise.layout import RecordType
from widthwise.operators.line_numbers import POSITION_COLUMNS, with_scan_positions
from widthwise.operators.slicing import slice_fields


class UnreadableFileError(ValueError):
    """Raised when a JSON file is missing, empty or does not contain exactly one JSON object."""


def scan_lines(
    spark: SparkSession,
    path: str,
    charset: str = "UTF-8",
    partition_schema: str | None = None,
    places: bool = False,
) -> DataFrame:
    """Read one row per line, including blank lines, with ``value`` and ``_source_file`` columns.

    ``charset`` may be any encoding with ASCII-compatible line terminators. ``partition_schema`` is the DDL for
    partition columns read from ``column=value`` directories under ``path``. ``places`` adds the scan position
    columns that ``line_numbers`` needs to number the lines once they are stored.
    """
    columns = [
        "value string",
        partition_schema,
        "_source_file string",
        *(f"{name} long" for name in POSITION_COLUMNS if places),
    ]
    raw_df = spark.read.text(path).withColumn(
        "_source_file", col("_metadata.file_path")
    )
    lines = (with_scan_positions(raw_df) if places else raw_df).to(
        StructType.fromDDL(", ".join(filter(None, columns)))
    )
    if charset.upper() == "UTF-8":
        return lines
    return lines.withColumn("value", decode(col("value").cast("binary"), charset))


def read_fixed_width(
    spark: SparkSession, path: str, record_type: RecordType, charset: str = "UTF-8"
) -> DataFrame:
    """Read a fixed-width file or directory into a DataFrame with one string column per field."""
    return slice_fields(scan_lines(spark, path, charset).select("value"), record_type)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-empty file as one row of ``file_path`` and ``json_text``, stripping any byte-order mark."""
    try:
        files = spark.read.text(path, wholetext=True)
    except AnalysisException as error:
        raise UnreadableFileError(
            f"{path} cannot be read: {error.getCondition()}"
        ) from error
    return files.selectExpr(
        "_metadata.file_path AS file_path",
        "trim(LEADING '\\uFEFF' FROM value) AS json_text",
    )


def read_json_documents(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read one row per JSON file using the given schema.

    Raises ``UnreadableFileError`` with the offending path if there are no documents or any is malformed.
    """
    documents = read_whole_files(spark, path).withColumn(
        "document", parse_json_object("json_text")
    )
    file_count, malformed_path = documents.selectExpr(
        "count(*)", "min(file_path) FILTER (WHERE document IS NULL)"
    ).first()
    if file_count == 0:
        raise UnreadableFileError(f"{path} is empty")
    if malformed_path:
        raise UnreadableFileError(f"{malformed_path} does not hold one JSON object")
    cast_expr = f"try_variant_get(document, '$', {literal(schema)}) AS document"
    return documents.selectExpr(cast_expr).select("document.*")
