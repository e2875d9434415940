"""Parse fixed-width lines into columns.

Offsets are in characters, and Spark locates a character by scanning from the start of the line,
once per field. Most lines are pure ASCII, with one byte per character, so they are sliced as bytes
in constant time and only non-ASCII lines are scanned.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from widthwise.functions.text import quoted
from widthwise.layout import RecordType

SLICE_HELPER_COLUMNS = ["_line", "_line_bytes", "_line_is_ascii"]

# Metadata columns that the layers store alongside the fields, in addition to underscore-prefixed ones.
RESERVED_COLUMNS = frozenset(
    "batch byte_offset config_id file_date file_id layout_id line_id line_no line_text reaction_type "
    "received_at record_no sender source_file successor_id type_key upload_id validation_status".split()
)


def column_names(field_names: Iterable[str]) -> dict[str, str]:
    """Map each field name to its column name.

    Underscores are appended where the field name could collide with a metadata column or, since
    Spark is case-insensitive, with another field.
    """
    columns, used_names = {}, set(RESERVED_COLUMNS)
    for name in dict.fromkeys(field_names):
        column = name + "_" if name.startswith("_") else name
        while column.lower() in used_names:
            column += "_"
        used_names.add(column.lower())
        columns[name] = column
    return columns


def with_slice_helper_columns(lines: DataFrame, text_column: str) -> DataFrame:
    """Add the helper columns required by ``cut_sql``."""
    line_sql = f"coalesce({quoted(text_column)}, '')"
    return lines.selectExpr(
        "*",
        f"{line_sql} AS _line",
        f"CAST({line_sql} AS BINARY) AS _line_bytes",
        f"length({line_sql}) = octet_length({line_sql}) AS _line_is_ascii",
    )


def cut_sql(position: int | str, length: int | str) -> str:
    """Build SQL for the trimmed substring at ``position``, which is empty past the end of the line."""
    byte_slice_sql = f"string(substring(_line_bytes, {position}, {length}))"
    return f"trim(IF(_line_is_ascii, {byte_slice_sql}, substring(_line, {position}, {length})))"


def slice_fields(
    lines: DataFrame, record_type: RecordType, text_column: str = "value"
) -> DataFrame:
    """Replace ``text_column`` with one string column per field; other columns follow unchanged."""
    columns = column_names(record_type.names)
    field_exprs = [
        f"{cut_sql(field.position, field.length)} AS {quoted(columns[field.name])}"
        for field in record_type.fields
    ]
    passthrough_columns = [
        quoted(name) for name in lines.columns if name != text_column
    ]
    return with_slice_helper_columns(lines, text_column).selectExpr(
        *field_exprs, *passthrough_columns
    )
