"""Validate member records entered through a form, which are already split into columns and may contain nulls."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct, trim

from widthwise.concurrency import spread
from widthwise.functions import rules
from widthwise.functions.dates import parse_date_sql
from widthwise.functions.text import matching_condition_names
from widthwise.functions.verdicts import (
    STATUS_COLUMN,
    REACTION_COLUMN,
    VIOLATIONS_COLUMN,
)
from widthwise.layout import Catalog, get_first_record_types
from widthwise.members import DATE_COLUMNS, MEMBER_FIELDS
from widthwise.operators.records import Records
from widthwise.sources.layout_files import read_catalog
from widthwise.sources.tables import read_table

# Form-level rules, which apply regardless of an entry's layout.
REQUIRED_COLUMNS = ["member_id", "group_id", "family_id", "address1", "plan"]
ALLOWED_CODES = {
    "relationship": ["1", "2", "X"],
    "sex_code": ["M", "F"],
    "country": ["USA", "CAN"],
}
MIN_NAME_LENGTH, MAX_NAME_LENGTH = 5, 12
PHONE_PATTERN = "^[0-9]{10}$"


def find_failing_values(entries: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Return ``entry_id``, ``column_name`` and the trimmed ``bad_value`` for every failed check."""
    results = [
        struct(
            lit(name).alias("column_name"),
            trim(name).alias("bad_value"),
            is_invalid.alias("fails"),
        )
        for name, is_invalid in checks.items()
    ]
    return (
        entries.select("entry_id", inline(array(*results))).where("fails").drop("fails")
    )


def validate_entries(entries: DataFrame, catalog: Catalog) -> DataFrame:
    """Validate each entry against the rules of its layout, ignoring field offsets."""
    records = Records.from_columns(
        entries, get_first_record_types(catalog), MEMBER_FIELDS
    )
    validated = records.known().with_violations().frame
    failed_fields_sql = f"{VIOLATIONS_COLUMN}.field AS failed_fields"
    return validated.selectExpr(
        "entry_id", "layout_id", failed_fields_sql, STATUS_COLUMN, REACTION_COLUMN
    )


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each entry's missing required values, and whether they were null or empty."""
    checks = {name: rules.check_required(name) for name in REQUIRED_COLUMNS}
    failures = find_failing_values(
        read_table(spark, data_dir, "member_entries"), checks
    )
    return failures.selectExpr(
        "entry_id", "column_name", "bad_value IS NULL AS was_null"
    )


def entry_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each entry's dates, returning null for invalid ones and listing the columns that failed to parse."""
    date_exprs = [
        f"{parse_date_sql(f'trim({name})')} AS {name}" for name in DATE_COLUMNS
    ]
    failed_columns = matching_condition_names(
        {name: f"{name} IS NULL" for name in DATE_COLUMNS}
    )
    entries = read_table(spark, data_dir, "member_entries")
    return entries.selectExpr("entry_id", *date_exprs).withColumn(
        "failed_columns", failed_columns
    )


def unlisted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that are not among their column's allowed codes."""
    checks = {
        name: rules.check_list(name, codes) for name, codes in ALLOWED_CODES.items()
    }
    return find_failing_values(read_table(spark, data_dir, "member_entries"), checks)


def name_length_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report first names that are too short or too long."""
    return (
        read_table(spark, data_dir, "member_entries")
        .where(rules.check_length("first_name", MIN_NAME_LENGTH, MAX_NAME_LENGTH))
        .selectExpr("entry_id", "length(trim(first_name)) AS name_length")
        .selectExpr(
            "*", f"IF(name_length < {MIN_NAME_LENGTH}, 'short', 'long') AS side"
        )
    )


def malformed_phone_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report phone numbers that are not exactly ten digits."""
    entries = read_table(spark, data_dir, "member_entries")
    malformed = entries.where(rules.check_regex("phone_number", PHONE_PATTERN))
    return malformed.selectExpr("entry_id", "trim(phone_number) AS bad_value")


def entry_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for every entry that references a valid layout."""
    entries = spread(read_table(spark, data_dir, "member_entries"), "entry_id")
    return validate_entries(entries, read_catalog(spark, data_dir))
