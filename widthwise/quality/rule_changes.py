"""Preview the impact of changing the verdict mode, a layout or a single rule."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr

from widthwise.functions.text import null_if_empty
from widthwise.functions.verdicts import STATUS_COLUMN, REACTION_COLUMN
from widthwise.layout import (
    OPTIONAL,
    REJECT,
    REJECT_RECORD,
    REQUIRED,
    Field,
    Mode,
    get_first_record_types,
)
from widthwise.operators.records import Records
from widthwise.sources.feed import Feed, read_feed


def compare_verdict_modes(records: Records) -> DataFrame:
    """Return the records whose legacy verdict differs from their documented verdict."""
    verdicts_df = records.with_verdict("verdict").with_violations(Mode.AS_CODED).frame
    return verdicts_df.where(f"verdict != {REACTION_COLUMN}").selectExpr(
        "line_id",
        "layout_id",
        "verdict",
        f"{REACTION_COLUMN} AS legacy_verdict",
        f"{STATUS_COLUMN} AS legacy_status",
        f"'{REJECT}' IN (verdict, {REACTION_COLUMN}) AS changes_silver",
    )


def preview_successors(feed: Feed) -> DataFrame:
    """Count records and members by current and successor verdict, per layout and sender."""
    compared_records = (
        feed.under_successors()
        .with_verdict("new_verdict")
        .read_as(get_first_record_types(feed.catalog))
        .with_verdict("old_verdict")
    )
    group_keys = ["layout_id", "sender", "old_verdict", "new_verdict"]
    counts_df = (
        compared_records.members("member_id")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("records"),
            count_distinct(null_if_empty("member_id")).alias("members"),
        )
    )
    return counts_df.select(
        *group_keys, feed.successor_id().alias("successor_id"), "records", "members"
    )


def _to_enforced_field(field: Field) -> Field:
    """Return a copy of the field that rejects on failure, with ``code`` set to why it was unenforced."""
    rule, reason = (
        (REQUIRED, "optional") if field.rule == OPTIONAL else (field.rule, "ignored")
    )
    return replace(field, rule=rule, code=reason, reaction_type=REJECT_RECORD)


def preview_enforcement(records: Records) -> DataFrame:
    """Count the records that would fail if each optional or ignored field were enforced.

    Optional fields are treated as required. ``newly_rejected`` counts failing records that currently load.
    """
    enforced_types = {
        layout_id: record_type.with_fields(
            _to_enforced_field(f) for f in record_type.fields if not f.is_active()
        )
        for layout_id, record_type in records.record_types.items()
    }
    return (
        records.with_rejected()
        .read_as(enforced_types)
        .field_values()
        .groupBy("layout_id", "field_name", col("reaction_code").alias("reason"))
        .agg(
            expr("count(*) AS records"),
            expr("count_if(violated) AS would_fail"),
            expr("count_if(violated AND NOT rejected) AS newly_rejected"),
        )
    )


def verdict_mode_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records in ``data_dir`` whose verdict would change when switching from legacy mode."""
    return compare_verdict_modes(read_feed(spark, data_dir).records())


def layout_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each sender's verdicts would change under the successor layout."""
    return preview_successors(read_feed(spark, data_dir))


def unenforced_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the impact of enforcing the optional and ignored fields of the layouts in ``data_dir``."""
    return preview_enforcement(read_feed(spark, data_dir).records())
