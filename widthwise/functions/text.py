"""String helpers for SQL quoting, empty values and case conversion."""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, sha2

# Matches one character outside printable ASCII.
NON_PRINTABLE_ASCII_PATTERN = "[^ -~]"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str | None) -> str:
    """Return a SQL string literal. ``${`` is escaped to prevent Spark's variable substitution."""
    if text is None:
        return "CAST(NULL AS STRING)"
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
    return f"'{escaped}'"


def literal_array(values: Iterable[str]) -> str:
    return f"CAST(array({', '.join(map(literal, values))}) AS ARRAY<STRING>)"


def all_non_empty(*columns: str) -> Column:
    """Return true if every column is non-null and non-empty, and false otherwise."""
    return expr(
        " AND ".join(f"({c} IS NOT NULL AND {c} != '')" for c in map(quoted, columns))
    )


def null_if_empty(column: str) -> Column:
    return expr(f"nullif({quoted(column)}, '')")


def lower_sql(value: str) -> str:
    """Return SQL for Unicode lowercasing. ASCII input bypasses ``lower``, whose case tables take seconds to load."""
    ascii_lower = (
        f"translate({value}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return f"IF(length({value}) = octet_length({value}), {ascii_lower}, lower({value}))"


def record_hash(column: str) -> Column:
    """Return the SHA-256 of the full, untrimmed line. Duplicate lines share a hash, so it is not a unique key."""
    return sha2(column, 256)


def matching_condition_names(conditions: dict[str, str]) -> Column:
    """Return an array of the names whose SQL condition is true, in input order."""
    name_arrays = [
        f"IF({condition}, array({literal(name)}), array())"
        for name, condition in conditions.items()
    ]
    return expr(f"concat({', '.join(name_arrays)})")
