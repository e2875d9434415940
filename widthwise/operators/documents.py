"""Serialize rows to JSON documents and extract member columns from them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from widthwise.functions.dates import format_for_export_sql
from widthwise.functions.json_text import with_json_map
from widthwise.functions.text import literal, quoted
from widthwise.members import MEMBER_FIELDS


def format_datetimes(table: DataFrame) -> DataFrame:
    """Format top-level date and timestamp columns as UTC strings, leaving other columns unchanged."""
    return table.selectExpr(
        *(
            f"{format_for_export_sql(quoted(field.name), field.dataType)} AS {quoted(field.name)}"
            for field in table.schema
        )
    )


def document_sql(schema: StructType, columns: Mapping[str, str]) -> str:
    """Build the SQL expression for a flat JSON object. ``columns`` maps JSON keys to column names."""
    entries = [
        f"{literal(key)}, {format_for_export_sql(quoted(column), schema[column].dataType)}"
        for key, column in columns.items()
    ]
    return (
        f"to_json(named_struct({', '.join(entries)}), map('ignoreNullFields', 'false'))"
    )


def to_documents(
    table: DataFrame, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Serialize each row to ``json_text``, using column names as keys unless ``columns`` provides a mapping.

    Dates are formatted like 2020-05-17T00:00:00.000Z, and null fields are included.
    """
    columns = columns or {name: name for name in table.columns}
    return table.selectExpr(f"{document_sql(table.schema, columns)} AS json_text")


def with_entries(documents: DataFrame) -> DataFrame:
    """Parse ``json_text`` into an ``entries`` map, which is null if the text is not a JSON object."""
    return with_json_map(documents, "json_text", "entries")


def extract_member_columns(documents: DataFrame, *passthrough_exprs: str) -> DataFrame:
    """Select ``passthrough_exprs``, followed by the raw member columns extracted from each document."""
    member_exprs = [
        f"entries['{name}'] AS {column}" for column, name in MEMBER_FIELDS.items()
    ]
    return with_entries(documents).selectExpr(*passthrough_exprs, *member_exprs)
