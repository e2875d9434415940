"""Strict parsing of strings that must contain exactly one JSON object.

Spark's JSON parsers stop after the first value and ignore trailing content. Both functions therefore
wrap the input in an outer object with a final sentinel key, which is reached only if there is no
trailing content.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, from_json

from widthwise.functions.text import quoted

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _wrap_json_sql(column: str) -> str:
    return f"""concat('{{"body":', {quoted(column)}, ',"closed":true}}')"""


def parse_json_object(column: str) -> Column:
    """Parse a JSON object as a variant, preserving each value's JSON type. Any other input gives null."""
    wrapper = f"try_parse_json({_wrap_json_sql(column)})"
    is_object = f"{quoted(column)} RLIKE '^\\\\s*[{{]'"
    has_sentinel = f"try_variant_get({wrapper}, '$.closed', 'boolean')"
    return expr(
        f"IF({is_object} AND {has_sentinel}, try_variant_get({wrapper}, '$.body'), NULL)"
    )


def with_json_map(table: DataFrame, column: str, output_column: str) -> DataFrame:
    """Add the JSON object in ``column`` as a string map column. Any other input gives null."""
    schema = "body MAP<STRING, STRING>, closed BOOLEAN, _corrupt_record STRING"
    # Explode a single-element array so that downstream filters don't parse the JSON again.
    wrapper = explode(
        array(from_json(expr(_wrap_json_sql(column)), schema, STRICT_JSON_OPTIONS))
    )
    body = "IF(_outer.closed AND _outer._corrupt_record IS NULL, _outer.body, NULL)"
    return table.withColumn("_outer", wrapper).selectExpr(
        "* EXCEPT (_outer)", f"{body} AS {output_column}"
    )
