"""Cross-field and cross-record consistency checks for issues that single-field rules cannot detect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr

from widthwise.functions.text import all_non_empty, matching_condition_names
from widthwise.members import DATE_COLUMNS, MEMBER_COLUMNS, SUBSCRIBER_RELATIONSHIP
from widthwise.operators.lookup import join_lookup
from widthwise.operators.records import Records
from widthwise.sources.feed import Feed, read_feed

MAX_PLAUSIBLE_AGE = 120

# A check passes if any date it compares is null.
DATE_CONTRADICTIONS = {
    "ends_before_start": "termination_date < effective_date",
    "starts_before_birth": "effective_date < date_of_birth",
    "born_after_delivery": "date_of_birth > date(received_at)",
    "implausible_age": f"year(effective_date) - year(date_of_birth) > {MAX_PLAUSIBLE_AGE}",
}


def find_duplicate_ids(feed: Feed) -> DataFrame:
    """Find member ids that are duplicated within a file, and the columns in which their records differ.

    The first pass parses only the id. Only lines with a duplicate id are then fully parsed and validated.
    """
    key = ["file_id", "member_id"]
    lines = feed.records().members("member_id").where(all_non_empty("member_id"))
    duplicate_keys = lines.groupBy(*key).count().where("count > 1").select(*key)
    duplicate_lines = join_lookup(
        lines, duplicate_keys, key, ["line_id"], "left_semi"
    ).drop("member_id")

    versions = (
        Feed(duplicate_lines, feed.catalog)
        .all_lines()
        .with_rejected()
        .members()
        .groupBy("file_id", *MEMBER_COLUMNS)
        .agg(
            expr("count(*) AS records"),
            expr("count_if(NOT rejected) AS loaded_records"),
            expr("min(line_no) AS line_no"),
        )
    )
    # Wrap each value in an array so that min and max do not skip nulls.
    mismatch_conditions = {
        name: f"min(array({name})) != max(array({name}))"
        for name in sorted(MEMBER_COLUMNS)
        if name != "member_id"
    }
    return versions.groupBy(*key).agg(
        expr("sum(records) AS records"),
        expr("sum(loaded_records) AS loaded_records"),
        expr("min(line_no) AS first_line_no"),
        expr("count(*) AS versions"),
        matching_condition_names(mismatch_conditions).alias("differing_columns"),
    )


def find_date_contradictions(records: Records) -> DataFrame:
    """Find loaded records whose dates are individually valid but mutually inconsistent."""
    members = records.loaded().members("member_id", *DATE_COLUMNS, typed=True)
    failed_check = explode(matching_condition_names(DATE_CONTRADICTIONS)).alias(
        "check_name"
    )
    return members.select("line_id", failed_check, "sender", "member_id")


def find_invalid_families(records: Records) -> DataFrame:
    """Find families in a roster whose loaded records do not have exactly one subscriber, or span multiple groups."""
    members = records.with_rejected().members(
        "family_id", "member_id", "group_id", "relationship"
    )

    def count_distinct_loaded_sql(column: str, condition: str = "true") -> str:
        return f"count(DISTINCT IF(NOT rejected AND {condition}, nullif({column}, ''), NULL))"

    is_subscriber = f"relationship <=> '{SUBSCRIBER_RELATIONSHIP}'"
    return (
        members.where(all_non_empty("family_id"))
        .groupBy("sender", "file_date", "family_id")
        .agg(
            expr(f"{count_distinct_loaded_sql('member_id')} AS members"),
            expr(
                f"{count_distinct_loaded_sql('member_id', is_subscriber)} AS subscribers"
            ),
            expr(f"{count_distinct_loaded_sql('group_id')} AS group_count"),
            expr(f"bool_or(rejected AND {is_subscriber}) AS subscriber_rejected"),
            expr("bool_or(NOT rejected) AS is_loaded"),
        )
        .where("is_loaded AND (subscribers != 1 OR group_count > 1)")
        .drop("is_loaded")
    )


def duplicate_member_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report member ids duplicated within a file in ``data_dir``. Records are not deduplicated."""
    return find_duplicate_ids(read_feed(spark, data_dir))


def cross_field_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loaded records in ``data_dir`` whose dates contradict one another."""
    return find_date_contradictions(read_feed(spark, data_dir).records())


def family_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incomplete or inconsistent families, such as dependents orphaned by a rejected subscriber."""
    return find_invalid_families(read_feed(spark, data_dir).records())
