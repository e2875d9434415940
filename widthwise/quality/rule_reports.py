"""Validation reports: the audit trail, summary metrics and reject causes by rule."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    row_number,
    when,
)

from widthwise.functions.text import record_hash
from widthwise.functions.verdicts import REACTION_COLUMN, VIOLATIONS_COLUMN
from widthwise.layout import REJECT
from widthwise.operators.layers import verdict_counts
from widthwise.operators.records import Records
from widthwise.sources.feed import Feed, read_feed
from widthwise.sources.storage import new_scratch_path, write_layer


def audit_violations(records: Records) -> DataFrame:
    """Return one row per record and violated rule. Field values are omitted because they are PII."""
    return records.violations().select(
        "line_id",
        "field_name",
        "layout_id",
        record_hash("line_text").alias("record_hash"),
        "rule",
        "reaction_code",
        "reaction",
    )


def count_verdicts(feed: Feed) -> DataFrame:
    """Count lines by verdict per layout and roster date. Lines without a valid layout count as unread."""
    lines = feed.all_lines().with_violations()
    verdicts_df = lines.frame.withColumn(
        REACTION_COLUMN, when(lines.is_known(), col(REACTION_COLUMN))
    )
    counts_df = verdicts_df.groupBy("layout_id", "file_date").agg(
        count("*").alias("lines_read"), *verdict_counts()
    )
    return counts_df.selectExpr(
        "* EXCEPT (violations)",
        "lines_read - load_count - report_count - reject_count AS unread_count",
        "violations",
        "reject_count / lines_read AS reject_rate",
    )


def summarize_rules(records: Records) -> DataFrame:
    """Count checked and failed records per rule, including rules with no failures."""
    return (
        records.field_values()
        .groupBy("layout_id", "field_name", "rule", "reaction")
        .agg(count("*").alias("checked"), count_if("violated").alias("failed"))
        .selectExpr("*", "failed / checked AS fail_rate")
    )


def count_sole_causes(records: Records) -> DataFrame:
    """For each rejecting rule, count the records that would load if only that rule were relaxed."""
    rejected_df = (
        records.rejected().with_violations(mostly_clean=False).members("member_id")
    )
    causes_df = rejected_df.selectExpr(
        "layout_id",
        "member_id",
        f"filter({VIOLATIONS_COLUMN}, v -> v.reaction = '{REJECT}').field AS causes",
    ).selectExpr(
        "*",
        "size(causes) = 1 AS sole",
        "posexplode(causes) AS (cause_index, field_name)",
    )
    rule_counts_df = causes_df.groupBy("layout_id", "field_name").agg(
        expr("count(*) AS rejected"),
        expr("count_if(sole) AS sole_cause"),
        expr(
            "count(DISTINCT IF(sole AND member_id != '', member_id, NULL)) AS sole_cause_members"
        ),
        expr("count_if(cause_index = 0) AS first_cause"),
    )
    # Each reject has exactly one first cause, so the sum is the layout's total reject count.
    total_rejects_sql = "sum(first_cause) OVER (PARTITION BY layout_id)"
    return rule_counts_df.selectExpr(
        "* EXCEPT (first_cause)",
        f"sole_cause / {total_rejects_sql} AS share_of_rejects",
    )


def find_cofailures(records: Records) -> DataFrame:
    """Find pairs of rules that fail together and compute their lift over independent failures.

    Records are pre-aggregated by their set of violated rules, so pairs are generated once per
    distinct set, and only within a layout.
    """
    failure_sets_df = (
        records.failing()
        .with_violations(mostly_clean=False)
        .frame.groupBy("layout_id", expr(f"{VIOLATIONS_COLUMN}.field AS fields"))
        .agg(count("*").alias("records"))
    )
    # Include self-pairs to get each field's total failures in the same pass.
    pairs_df = (
        failure_sets_df.selectExpr("*", "posexplode(fields) AS (index, field_a)")
        .selectExpr("*", "explode(slice(fields, index + 1, size(fields))) AS field_b")
        .groupBy("layout_id", "field_a", "field_b")
        .agg(F.sum("records").alias("both_failed"))
    )
    field_failures = expr("max(IF(field_a = field_b, both_failed, NULL))")
    with_totals_df = pairs_df.withColumns(
        {
            "a_failed": field_failures.over(Window.partitionBy("layout_id", "field_a")),
            "b_failed": field_failures.over(Window.partitionBy("layout_id", "field_b")),
        }
    )
    lift_sql = (
        "double(both_failed) * type_records / (double(a_failed) * b_failed) AS lift"
    )
    return (
        with_totals_df.where("field_a != field_b")
        .join(records.count_per_type(), "layout_id")
        .selectExpr("* EXCEPT (type_records)", lift_sql)
    )


def rank_invalid_values(records: Records, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most frequent invalid values for each rule.

    Spark applies the rank filter in every task before the shuffle, so no task receives all the
    values of a field.
    """
    counts_df = (
        records.violations()
        .groupBy("layout_id", "field_name", col("value").alias("bad_value"))
        .agg(count("*").alias("records"), count_distinct("sender").alias("senders"))
    )
    rank_window = Window.partitionBy("layout_id", "field_name").orderBy(
        desc("records"), "bad_value"
    )
    ranked_df = counts_df.withColumn("value_rank", row_number().over(rank_window))
    return ranked_df.where(col("value_rank") <= top_n).select(
        "layout_id", "field_name", "value_rank", "bad_value", "records", "senders"
    )


def validation_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the audit trail for the feed in ``data_dir``."""
    audit_df = audit_violations(read_feed(spark, data_dir).records())
    return write_layer(audit_df, output or new_scratch_path(spark, "audit"))


def run_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return counts of lines read, loaded, reported and rejected per layout and roster date."""
    metrics_df = count_verdicts(read_feed(spark, data_dir))
    return write_layer(metrics_df, output or new_scratch_path(spark, "metrics"))


def rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return check and failure counts per rule for the feed in ``data_dir``."""
    return summarize_rules(read_feed(spark, data_dir).records())


def sole_cause_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rejects in ``data_dir`` would load if each rule were relaxed individually."""
    return count_sole_causes(read_feed(spark, data_dir).records())


def rule_cofailures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rules that fail together, which suggests shifted lines or a shared root cause at the sender."""
    return find_cofailures(read_feed(spark, data_dir).records())


def top_invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent invalid values per rule for the feed in ``data_dir``."""
    return rank_invalid_values(read_feed(spark, data_dir).records())
