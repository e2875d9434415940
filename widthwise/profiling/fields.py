"""Exact profiles of every field, computed over all records regardless of validation status."""

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, desc, expr, length, row_number

from widthwise.functions.dates import parse_date_sql
from widthwise.functions.text import NON_PRINTABLE_ASCII_PATTERN
from widthwise.layout import DATE, LENGTH, LIST, OPTIONAL, REQUIRED
from widthwise.operators.records import Records
from widthwise.sources.feed import read_feed

_FIELD_KEY = ["layout_id", "field_name"]

# Minimum count and minimum percentage of non-blank values for a value or length to be considered common.
COMMON_COUNT, COMMON_PERCENT = 10, 1
# Percentage of the profiled values that may violate a suggested rule.
TOLERATED_PERCENT = 10


def profile_fields(records: Records) -> DataFrame:
    """Compute the blank count, distinct count, length range and most frequent value of each field."""
    value_counts = (
        records.field_values()
        .groupBy(*_FIELD_KEY, "value")
        .agg(F.count("*").alias("n"))
    )
    length_sql = "nullif(length(value), 0)"
    top_value_sql = "min(IF(value != '', struct(-n AS fewer, value), NULL))"
    return value_counts.groupBy(*_FIELD_KEY).agg(
        expr("sum(n) AS records"),
        expr("sum(IF(value = '', n, 0)) AS blanks"),
        expr("count_if(value != '') AS distinct_values"),
        expr(f"min({length_sql}) AS min_length"),
        expr(f"max({length_sql}) AS max_length"),
        expr(f"{top_value_sql}.value AS top_value"),
        expr(f"coalesce(-{top_value_sql}.fewer, 0) AS top_count"),
    )


def character_pattern_sql(value: str) -> str:
    """Build SQL that maps letters to ``A`` or ``a``, digits to ``9`` and anything outside printable ASCII to ``?``."""
    characters = string.ascii_uppercase + string.ascii_lowercase + string.digits
    classes = "A" * 26 + "a" * 26 + "9" * 10
    printable_sql = f"regexp_replace({value}, '{NON_PRINTABLE_ASCII_PATTERN}', '?')"
    return f"translate({printable_sql}, '{characters}', '{classes}')"


def profile_patterns(records: Records) -> DataFrame:
    """Count the occurrences and rule violations of each character pattern in each field."""
    return (
        records.field_values()
        .groupBy(*_FIELD_KEY, expr(f"{character_pattern_sql('value')} AS pattern"))
        .agg(F.count("*").alias("records"), count_if("violated").alias("violations"))
        .join(records.count_per_type(), "layout_id")
        .selectExpr("* EXCEPT (type_records)", "records / type_records AS share")
    )


def _is_common_sql(count: str) -> str:
    return f"{count} >= {COMMON_COUNT} AND 100 * {count} >= {COMMON_PERCENT} * filled"


def suggest_rules(values: DataFrame, field_key: list[str]) -> DataFrame:
    """Suggest, for each field, the strictest rule that nearly all of its ``value`` entries would pass."""
    value_counts = values.groupBy(*field_key, "value").agg(F.count("*").alias("n"))
    field_window = Window.partitionBy(*field_key)

    # The field width bounds the number of distinct lengths, so each window partition is small.
    summary = (
        value_counts.groupBy(*field_key, length("value").alias("length"))
        .agg(
            expr("sum(n) AS n"),
            expr(f"sum(IF({parse_date_sql('value')} IS NULL, 0, n)) AS dates"),
        )
        .withColumn("filled", expr("sum(IF(length > 0, n, 0))").over(field_window))
        .withColumn(
            "common_length",
            expr(f"IF(length > 0 AND {_is_common_sql('n')}, length, NULL)"),
        )
        .groupBy(*field_key, "filled")
        .agg(
            expr("sum(n) AS total"),
            expr("sum(dates) AS dates"),
            expr("min(common_length) AS shortest"),
            expr("max(common_length) AS longest"),
        )
    )
    # At most 100 / COMMON_PERCENT values can be common. Keep one more, as the blank value may outrank them.
    frequent_values = (
        value_counts.where(f"n >= {COMMON_COUNT}")
        .withColumn(
            "place", row_number().over(field_window.orderBy(desc("n"), "value"))
        )
        .where(f"place <= {100 // COMMON_PERCENT + 1}")
        .groupBy(*field_key)
        .agg(expr("sort_array(collect_list(struct(value, n))) AS frequent"))
    )

    threshold_sql = f"{100 - TOLERATED_PERCENT} * filled"
    rule_sql = f"""CASE
        WHEN 100 * (total - filled) > {TOLERATED_PERCENT} * total THEN '{OPTIONAL}'
        WHEN 100 * dates >= {threshold_sql} THEN '{DATE}'
        WHEN 100 * aggregate(common, 0L, (sum, v) -> sum + v.n) >= {threshold_sql} THEN '{LIST}'
        WHEN shortest IS NOT NULL THEN '{LENGTH}'
        ELSE '{REQUIRED}' END"""
    return (
        summary.join(frequent_values, field_key, "left")
        .selectExpr(
            "*",
            f"filter(frequent, v -> v.value != '' AND {_is_common_sql('v.n')}) AS common",
        )
        .selectExpr("*", f"{rule_sql} AS suggested_rule")
        .selectExpr(
            *field_key,
            "suggested_rule",
            f"IF(suggested_rule = '{LIST}', common.value, NULL) AS list_values",
            f"IF(suggested_rule = '{LENGTH}', shortest, NULL) AS min_length",
            f"IF(suggested_rule = '{LENGTH}', longest, NULL) AS max_length",
        )
    )


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field of every layout used by the feed in ``data_dir``."""
    return profile_fields(read_feed(spark, data_dir).records())


def field_pattern_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the character patterns of every field to reveal inconsistent date, phone and id formats."""
    return profile_patterns(read_feed(spark, data_dir).records())


def rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a validation rule for every field, inferred from the values that senders deliver."""
    return suggest_rules(
        read_feed(spark, data_dir).records().field_values(), _FIELD_KEY
    )
