"""Build one master record per member, taking each attribute from the latest source with a valid value.

Loaded feed records take precedence over existing enrollments, and each source is ranked newest first.
This runs as a single aggregation, so duplicate member rows are partially aggregated before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from widthwise.functions.text import all_non_empty, matching_condition_names
from widthwise.functions.verdicts import REACTION_COLUMN, VIOLATIONS_COLUMN
from widthwise.layout import REJECT
from widthwise.members import MEMBER_FIELDS
from widthwise.operators.records import Records
from widthwise.sources import storage
from widthwise.sources.feed import read_feed
from widthwise.sources.tables import read_table

_NON_EMPTY_SQL = "{0} != ''"
_NOT_REPEATED_DIGIT_SQL = "{0} != '' AND NOT (left({0}, 1) BETWEEN '0' AND '9' AND replace({0}, left({0}, 1), '') = '')"

# SQL predicate per member attribute, true when the value is neither blank nor a placeholder.
_ATTRIBUTE_CHECKS = {
    "first_name": _NON_EMPTY_SQL,
    "last_name": _NON_EMPTY_SQL,
    "sex_code": _NON_EMPTY_SQL,
    "date_of_birth": "{0} != DATE '1900-01-01'",
    "social_security_number": _NOT_REPEATED_DIGIT_SQL,
    "address1": _NON_EMPTY_SQL,
    "country": _NON_EMPTY_SQL,
    "phone_number": _NOT_REPEATED_DIGIT_SQL,
}


def _valid_value_sql(name: str, extra_condition: str = "true") -> str:
    return f"IF({_ATTRIBUTE_CHECKS[name].format(name)} AND {extra_condition}, {name}, NULL) AS {name}"


def build_master_records(records: Records, enrollments: DataFrame) -> DataFrame:
    """Merge each member's attributes, listing those filled from lower-priority records and those in conflict."""
    loaded_members = (
        records.with_violations()
        .where(col(REACTION_COLUMN) != REJECT)
        .members("member_id", *_ATTRIBUTE_CHECKS, typed=True)
    )
    feed_values = loaded_members.selectExpr(
        "member_id",
        "struct(1 AS source, file_date AS day, received_at AS time, line_id AS id) AS recency",
        *(
            _valid_value_sql(
                name,
                f"NOT array_contains({VIOLATIONS_COLUMN}.field, '{MEMBER_FIELDS[name]}')",
            )
            for name in _ATTRIBUTE_CHECKS
        ),
    )
    enrollment_values = enrollments.selectExpr(
        "member_id",
        "struct(0 AS source, date(NULL) AS day, loaded_at AS time, enrollment_id AS id) AS recency",
        *map(_valid_value_sql, _ATTRIBUTE_CHECKS),
    )
    attribute_aggs = [
        expr(f"""struct(
            max_by({name}, IF({name} IS NULL, NULL, recency)) AS value,
            max_by({name}, recency) IS NULL AS first_lacks_it,
            min({name}) != max({name}) AS disputed) AS {name}""")
        for name in _ATTRIBUTE_CHECKS
    ]
    members = (
        feed_values.union(enrollment_values)
        .where(all_non_empty("member_id"))
        .groupBy("member_id")
        .agg(*attribute_aggs)
    )
    inherited_conditions = {
        name: f"{name}.first_lacks_it AND {name}.value IS NOT NULL"
        for name in sorted(_ATTRIBUTE_CHECKS)
    }
    return members.select(
        "member_id",
        *(col(f"{name}.value").alias(name) for name in _ATTRIBUTE_CHECKS),
        matching_condition_names(inherited_conditions).alias("inherited_columns"),
        matching_condition_names(
            {name: f"{name}.disputed" for name in sorted(_ATTRIBUTE_CHECKS)}
        ).alias("conflicting_columns"),
    )


def member_master_record(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the master table for the members in ``data_dir``."""
    master_records = build_master_records(
        read_feed(spark, data_dir).records(), read_table(spark, data_dir, "enrollments")
    )
    return storage.write_layer(
        master_records, output or storage.new_scratch_path(spark, "master")
    )
