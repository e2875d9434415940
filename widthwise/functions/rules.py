"""Validation rules. Each predicate is true on failure, and never returns null or raises an error.

Nulls fail only the required and date rules. Empty strings are validated like any other value.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from widthwise.functions.dates import parse_date_sql
from widthwise.functions.text import literal, literal_array, quoted
from widthwise.layout import DATE, LENGTH, LIST, OPTIONAL, REGEX, REQUIRED, Field, Mode


def rule_failure_sql(
    value: str,
    mode: Mode,
    list_values: str,
    min_length: str,
    max_length: str,
    pattern: str,
) -> dict[str, str]:
    """Map each rule to its SQL failure predicate for a trimmed value. Parameters may be literals or columns.

    ``regexp_instr`` is used instead of ``rlike`` because it caches the compiled pattern across
    rows when the pattern comes from a column.
    """
    return {
        REQUIRED: f"coalesce({value}, '') = ''",
        DATE: f"{parse_date_sql(value, mode)} IS NULL",
        LIST: f"array_contains({list_values}, {value}) <=> false",
        LENGTH: f"(length({value}) BETWEEN {min_length} AND {max_length}) <=> false",
        REGEX: f"regexp_instr({value}, {pattern}) <=> 0",
        OPTIONAL: "false",
    }


def field_failure_sql(value: str, field: Field, mode: Mode = Mode.DOCUMENTED) -> str:
    """Return a SQL predicate that is true when a trimmed value fails the field's rule."""
    return rule_failure_sql(
        value,
        mode,
        literal_array(field.list_values),
        str(field.min_length),
        str(field.max_length),
        literal(field.pattern),
    )[field.rule]


def _check_rule(
    column: str, rule: str, mode: Mode = Mode.DOCUMENTED, **rule_params
) -> Column:
    field = Field(column, position=1, length=1, rule=rule, **rule_params)
    return expr(field_failure_sql(f"trim({quoted(column)})", field, mode))


def check_required(column: str) -> Column:
    """Flag values that are null, or empty after trimming spaces."""
    return _check_rule(column, REQUIRED)


def check_date(column: str, mode: Mode = Mode.DOCUMENTED) -> Column:
    """Flag values that are not valid dates in yyyy-MM-dd format."""
    return _check_rule(column, DATE, mode)


def check_list(column: str, allowed_values: Iterable[str]) -> Column:
    """Flag values that are not in ``allowed_values`` (case-sensitive)."""
    return _check_rule(column, LIST, list_values=tuple(allowed_values))


def check_length(column: str, min_length: int, max_length: int) -> Column:
    """Flag values whose character count is outside the inclusive bounds."""
    return _check_rule(column, LENGTH, min_length=min_length, max_length=max_length)


def check_regex(column: str, pattern: str) -> Column:
    """Flag values that contain no match for the Java regex. The pattern is not implicitly anchored."""
    return _check_rule(column, REGEX, pattern=pattern)


def check_optional(column: str) -> Column:
    """Return a predicate that is always false, since the optional rule never fails."""
    return _check_rule(column, OPTIONAL)
