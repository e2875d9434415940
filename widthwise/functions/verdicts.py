"""Record validation status and verdict, both derived from the violations array to keep them consistent."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from widthwise.layout import LOAD, REJECT, REPORT

VIOLATIONS_COLUMN = "_violations"
STATUS_COLUMN = "validation_status"
REACTION_COLUMN = "reaction_type"

EMPTY_VIOLATIONS_SQL = "CAST(array() AS ARRAY<STRUCT<field: STRING, rule: STRING, code: STRING, reaction: STRING>>)"


def violation_sql(field: str, rule: str, code: str, reaction: str) -> str:
    return f"named_struct('field', {field}, 'rule', {rule}, 'code', {code}, 'reaction', {reaction})"


def validation_status(violations_column: str = VIOLATIONS_COLUMN) -> Column:
    """Return the code of the last violation in layout order, or an empty string if there is none."""
    return expr(f"coalesce(try_element_at({violations_column}, -1).code, '')")


def reaction_reject(violations_column: str = VIOLATIONS_COLUMN) -> Column:
    """Return whether any violation excludes the record from the silver layer."""
    return expr(f"array_contains({violations_column}.reaction, '{REJECT}')")


def reaction_report(violations_column: str = VIOLATIONS_COLUMN) -> Column:
    """Return whether the record has violations but is still loaded."""
    return expr(f"size({violations_column}) > 0") & ~reaction_reject(violations_column)


def reaction(violations_column: str = VIOLATIONS_COLUMN) -> Column:
    """Return the verdict based on the most severe violation, regardless of field order and codes."""
    return (
        when(reaction_reject(violations_column), REJECT)
        .when(reaction_report(violations_column), REPORT)
        .otherwise(LOAD)
    )


def reaction_as_coded(
    failure_verdict: Column, violations_column: str = VIOLATIONS_COLUMN
) -> Column:
    """Return the legacy verdict: Load if the status is empty, otherwise the layout-wide failure verdict."""
    return when(validation_status(violations_column) == "", LOAD).otherwise(
        failure_verdict
    )
