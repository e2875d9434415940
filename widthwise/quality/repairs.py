"""Suggest repairs for records that fail validation only because of formatting. No data is modified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from widthwise.functions.dates import parse_date_sql
from widthwise.functions.text import lower_sql
from widthwise.functions.verdicts import REACTION_COLUMN
from widthwise.layout import DATE, LIST, REGEX
from widthwise.operators.records import Records
from widthwise.sources.constants import create_constant_table
from widthwise.sources.feed import read_feed

MAX_SHIFT = 3

_YEAR_FIRST_PATTERN = "^([0-9]{4})[-/.]([0-9]{1,2})[-/.]([0-9]{1,2})$"
_COMPACT_DATE_PATTERN = "^([0-9]{4})([0-9]{2})([0-9]{2})$"
_YEAR_LAST_PATTERN = "^([0-9]{1,2})[-/.]([0-9]{1,2})[-/.]([0-9]{4})$"
# Alternative date formats, each with the capture group indexes of its year, month and day.
_DATE_FORMATS = [
    (_YEAR_FIRST_PATTERN, 1, 2, 3),
    (_COMPACT_DATE_PATTERN, 1, 2, 3),
    (_YEAR_LAST_PATTERN, 3, 1, 2),
    (_YEAR_LAST_PATTERN, 3, 2, 1),
]


def find_shifted_lines(records: Records, max_shift: int = MAX_SHIFT) -> DataFrame:
    """Find rejected lines that would load after adding or removing up to ``max_shift`` leading spaces.

    ``shift`` is the number of extra spaces, negative if spaces are missing. Returns the smallest
    valid shift with the corrected line and its verdict. Only leading spaces are ever removed.
    """
    shifted_sql = "IF(shift > 0, substring(line_text, shift + 1), concat(space(-shift), line_text))"
    candidates_df = (
        records.rejected()
        .frame.selectExpr("*", f"explode(sequence(-{max_shift}, {max_shift})) AS shift")
        .where("shift < 0 OR (shift > 0 AND startswith(line_text, space(shift)))")
        .selectExpr(
            "line_id", "file_id", "layout_id", "shift", f"{shifted_sql} AS line_text"
        )
    )
    loadable_df = (
        Records.from_lines(candidates_df, records.record_types)
        .loaded()
        .with_verdict()
        .frame
    )
    best_candidate = expr(
        f"min_by(struct(shift, line_text, {REACTION_COLUMN}), struct(abs(shift), -shift)) AS best"
    )
    return (
        loadable_df.groupBy("line_id", "file_id", "layout_id")
        .agg(best_candidate)
        .selectExpr(
            "* EXCEPT (best)",
            "best.shift",
            "best.line_text AS new_line",
            f"best.{REACTION_COLUMN}",
        )
    )


def _iso_date_sql(
    pattern: str, year_group: int, month_group: int, day_group: int
) -> str:
    parts = [
        f"regexp_extract(value, '{pattern}', {group})"
        for group in (year_group, month_group, day_group)
    ]
    return f"concat_ws('-', {parts[0]}, lpad({parts[1]}, 2, '0'), lpad({parts[2]}, 2, '0'))"


def suggest_value_repairs(records: Records) -> DataFrame:
    """Suggest a repair for each invalid value that has exactly one valid normalized form.

    Handles case mismatches against allowed values, common alternative date formats, and separators
    in numbers. Ambiguous dates such as 03/04/2020 get no suggestion.
    """
    rule_params_df = create_constant_table(
        records.frame.sparkSession,
        [
            (layout_id, field.name, list(field.list_values), field.pattern)
            for layout_id, record_type in records.record_types.items()
            for field in record_type.fields
        ],
        "layout_id bigint, field_name string, list_values array<string>, pattern string",
    )
    dates_sql = ", ".join(_iso_date_sql(*date_format) for date_format in _DATE_FORMATS)
    digits_sql = (
        "IF(value RLIKE '^[0-9() .-]+$', regexp_replace(value, '[^0-9]', ''), '')"
    )
    candidates_sql = f"""CASE rule
        WHEN '{LIST}' THEN filter(list_values, code -> {lower_sql("code")} = {lower_sql("value")})
        WHEN '{DATE}' THEN filter(array({dates_sql}), text -> {parse_date_sql("text")} IS NOT NULL)
        WHEN '{REGEX}' THEN filter(array({digits_sql}), text -> text != '' AND text RLIKE pattern)
        ELSE array() END"""
    return (
        records.violations()
        .where(f"rule IN ('{LIST}', '{DATE}', '{REGEX}') AND value != ''")
        .join(rule_params_df, ["layout_id", "field_name"])
        .selectExpr(
            "*", f"explode(array(array_distinct({candidates_sql}))) AS readings"
        )
        .where("size(readings) = 1")
        .selectExpr(
            "line_id",
            "field_name",
            "sender",
            "layout_id",
            "rule",
            "reaction",
            "value AS bad_value",
            "readings[0] AS proposed_value",
        )
    )


def shifted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejects in ``data_dir`` caused only by misalignment, with their corrected lines."""
    return find_shifted_lines(read_feed(spark, data_dir).records())


def repairable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values in ``data_dir`` that fail only on formatting, with their suggested repairs."""
    return suggest_value_repairs(read_feed(spark, data_dir).records())
