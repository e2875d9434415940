"""Coverage over time: spans and gaps, overlaps, member months, membership changes and plan switches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from widthwise.concurrency import get_num_partitions
from widthwise.functions.dates import explode_months
from widthwise.functions.text import all_non_empty
from widthwise.members import ENROLLMENT_ORDER
from widthwise.membership.periods import merge_periods, read_periods
from widthwise.operators.lookup import LookupTable
from widthwise.operators.newest import newest
from widthwise.sources.storage import materialize

# Last day of the final reporting month. Monthly reports need a cutoff for open-ended coverage.
REPORTING_END = date(2024, 12, 31)

# Approximate block size when joining a member's periods that share a start date.
# A member with at most this many periods in total is treated as a single block.
PERIODS_PER_BLOCK = 1000

_PERIOD_STRUCT_SQL = "struct(enrollment_id AS id, first_day, last_day, plan)"


def find_coverage_spans(periods: DataFrame) -> DataFrame:
    """Return each member's continuous coverage spans, with the gap in days before each span."""
    distinct_periods = periods.select(
        "enrollment_id", "member_id", "first_day", "last_day"
    ).distinct()
    return merge_periods(distinct_periods, ["member_id"]).selectExpr(
        "* EXCEPT (previous_end)", "datediff(span_start, previous_end) - 1 AS gap_days"
    )


def _find_overlaps_by_member(periods: DataFrame, num_partitions: int) -> DataFrame:
    """Find period pairs where ``b`` starts during ``a``, for members with few periods.

    A single sorted pass filters out non-overlapping periods before the self-join.
    """
    window_spec = "PARTITION BY member_id ORDER BY first_day"
    max_previous_end = f"max(last_day) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    overlapping = materialize(
        periods.repartition(num_partitions, "member_id")
        .selectExpr(
            "*",
            f"first_day <= {max_previous_end} OR lead(first_day) OVER ({window_spec}) <= last_day AS overlapping",
        )
        .where("overlapping")
        .drop("overlapping")
        .distinct()
    ).repartition(num_partitions, "member_id")
    a, b = (
        overlapping.selectExpr("member_id", f"{_PERIOD_STRUCT_SQL} AS {side}")
        for side in "ab"
    )
    # Force a sort-merge join; otherwise Spark would choose a broadcast based on the compressed size.
    return a.join(b.hint("merge"), "member_id").where(
        "b.first_day BETWEEN a.first_day AND a.last_day"
    )


def _find_overlaps_by_block(periods: DataFrame) -> DataFrame:
    """Find period pairs where ``b`` starts during ``a``, for members with any number of periods.

    Each member's periods are assigned to numbered blocks by start date, with skewed dates salted across
    several blocks. The periods that start during a given period then form a contiguous range of blocks,
    so the join cost scales with the number of overlaps rather than the number of periods per member.
    """
    distinct_periods = periods.distinct()
    boundaries_sql = (
        "array((first_day AS day, 1 AS starts), (last_day AS day, 0 AS starts))"
    )
    boundaries = distinct_periods.selectExpr("member_id", f"inline({boundaries_sql})")
    # There is one row per start or end date, so window partition size is bounded by the number of dates.
    cumulative_window = "OVER (PARTITION BY member_id ORDER BY day)"
    block_lookup = LookupTable(
        boundaries.groupBy("member_id", "day")
        .agg(expr("sum(starts) AS starts"), expr("count_if(starts = 0) AS ends"))
        .selectExpr("*", f"ceil(starts / {PERIODS_PER_BLOCK}) AS blocks")
        .selectExpr(
            "*",
            f"sum(blocks) {cumulative_window} AS last_block",
            f"sum(starts - ends) {cumulative_window} + ends AS running",
        )
        .selectExpr("*", "max(running) OVER (PARTITION BY member_id) AS most_at_once")
        .where("most_at_once > 1")
        .select("member_id", "day", "blocks", "last_block"),
        ["member_id", "day"],
    )
    periods_with_blocks = block_lookup.join(
        distinct_periods.withColumn("day", col("first_day")), ["enrollment_id"]
    ).selectExpr(
        "member_id",
        "enrollment_id",
        "last_day AS day",
        f"{_PERIOD_STRUCT_SQL} AS period",
        "last_block - blocks + 1 AS first_block",
        "last_block - pmod(xxhash64(enrollment_id), blocks) AS own_block",
    )
    periods_with_blocks = materialize(
        block_lookup.join(periods_with_blocks, ["enrollment_id"])
    )
    active_periods = periods_with_blocks.selectExpr(
        "member_id",
        "period AS a",
        "explode(sequence(first_block, last_block)) AS block",
    )
    starting_periods = periods_with_blocks.selectExpr(
        "member_id", "period AS b", "own_block AS block"
    )
    return active_periods.join(starting_periods, ["member_id", "block"]).drop("block")


def find_overlaps(periods: DataFrame) -> DataFrame:
    """Find pairs of overlapping coverage periods for each member.

    Two periods overlap if and only if one starts during the other. Each member's periods are compared
    in one task, except for skewed members, whose periods are distributed across tasks.
    """
    periods = periods.select(
        "enrollment_id", "member_id", "first_day", "last_day", "plan"
    )
    num_partitions = get_num_partitions(periods.sparkSession, periods.count())
    skewed_members = LookupTable(
        periods.groupBy("member_id").count().where(f"count > {PERIODS_PER_BLOCK}"),
        ["member_id"],
    )
    if skewed_members.is_empty:
        pairs = _find_overlaps_by_member(periods, num_partitions)
    else:
        regular_periods, skewed_periods = (
            skewed_members.join(periods, ["enrollment_id"], how)
            for how in ("left_anti", "left_semi")
        )
        pairs = _find_overlaps_by_member(regular_periods, num_partitions).unionByName(
            _find_overlaps_by_block(materialize(skewed_periods))
        )
    return pairs.where("a.first_day < b.first_day OR a.id < b.id").selectExpr(
        "least(a.id, b.id) AS enrollment_id_a",
        "greatest(a.id, b.id) AS enrollment_id_b",
        "member_id",
        "b.first_day AS overlap_start",
        "least(a.last_day, b.last_day) AS overlap_end",
        "datediff(least(a.last_day, b.last_day), b.first_day) + 1 AS overlap_days",
        "a.plan <=> b.plan AS same_plan",
    )


def count_member_months(
    periods: DataFrame, end_date: date = REPORTING_END
) -> DataFrame:
    """Count covered members and days per month, group and plan, without double-counting days."""
    end_date_sql = f"DATE '{end_date}'"
    spans = merge_periods(
        periods.where(f"first_day <= {end_date_sql}"), ["member_id", "group_id", "plan"]
    )
    # Pre-aggregate spans with identical dates before exploding them into months. A member is not
    # counted again in a month that their previous span already extends into.
    span_counts = spans.groupBy(
        "group_id",
        "plan",
        "span_start",
        expr(f"least(span_end, {end_date_sql}) AS span_end"),
        expr("trunc(previous_end, 'month') <=> trunc(span_start, 'month') AS resumes"),
    ).agg(count("*").alias("spans"))
    covered_days = "datediff(least(span_end, last_day(cover_month)), greatest(span_start, cover_month)) + 1"
    return (
        span_counts.withColumn("cover_month", explode_months("span_start", "span_end"))
        .groupBy("cover_month", "group_id", "plan")
        .agg(
            expr("sum(IF(resumes AND cover_month <= span_start, 0, spans)) AS members"),
            expr(f"sum(spans * ({covered_days})) AS member_days"),
        )
        .selectExpr("*", "member_days / day(last_day(cover_month)) AS member_months")
    )


def count_membership_changes(
    periods: DataFrame, end_date: date = REPORTING_END
) -> DataFrame:
    """Count new, returning and departing members per month, along with month-end membership."""
    end_date_sql = f"DATE '{end_date}'"
    changes_sql = f"""stack(2,
        span_start, IF(span_no = 1, 'joined', 'returned'),
        IF(span_end < {end_date_sql}, date_add(span_end, 1), NULL), 'departed') AS (day, movement)"""
    change_types = ["joined", "returned", "departed"]
    monthly_counts = (
        merge_periods(periods.where(f"first_day <= {end_date_sql}"), ["member_id"])
        .selectExpr(changes_sql)
        .where("day IS NOT NULL")
        .groupBy(expr("trunc(day, 'month') AS month"))
        .agg(
            *(
                expr(f"count_if(movement = '{change_type}') AS {change_type}")
                for change_type in change_types
            )
        )
    )
    # An unpartitioned window is safe here because the input has only one row per month.
    month_window = "OVER (ORDER BY month)"
    return (
        monthly_counts.selectExpr(
            "*",
            f"sum(joined + returned - departed) {month_window} AS members_at_end",
            f"coalesce(add_months(lead(month) {month_window}, -1), {end_date_sql}) AS quiet_until",
        )
        .withColumn("cover_month", explode_months("month", "quiet_until"))
        .selectExpr(
            "cover_month",
            *(
                f"IF(cover_month = month, {change_type}, 0) AS {change_type}"
                for change_type in change_types
            ),
            "members_at_end",
        )
    )


def count_plan_switches(periods: DataFrame) -> DataFrame:
    """Count the members who switch between each pair of plans per year."""
    periods_with_plan = periods.where(all_non_empty("plan"))
    latest_periods = newest(
        periods_with_plan.select(
            "member_id", "first_day", "last_day", "plan", *ENROLLMENT_ORDER
        ),
        ["member_id", "first_day"],
        ENROLLMENT_ORDER,
    )
    member_window = "OVER (PARTITION BY member_id ORDER BY first_day)"
    return (
        latest_periods.selectExpr(
            "member_id",
            "year(first_day) AS switch_year",
            f"lag(plan) {member_window} AS from_plan",
            "plan AS to_plan",
            f"datediff(first_day, lag(last_day) {member_window}) > 1 AS after_gap",
        )
        .where("from_plan != to_plan")
        .groupBy("switch_year", "from_plan", "to_plan")
        .agg(
            count("*").alias("switches"),
            count_distinct("member_id").alias("members"),
            count_if("after_gap").alias("after_gap"),
        )
        .selectExpr(
            "*",
            "switches / sum(switches) OVER (PARTITION BY switch_year, from_plan) AS share",
        )
    )


def coverage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coverage spans and the gaps between them for the enrollments in ``data_dir``."""
    return find_coverage_spans(read_periods(spark, data_dir))


def coverage_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping coverage periods for the members in ``data_dir``."""
    return find_overlaps(read_periods(spark, data_dir))


def member_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute member months, used for billing and per-member rates, from the enrollments in ``data_dir``."""
    return count_member_months(read_periods(spark, data_dir))


def enrollment_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly membership changes for the enrollments in ``data_dir``, excluding renewals."""
    return count_membership_changes(read_periods(spark, data_dir))


def plan_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yearly plan switches for the enrollments in ``data_dir``."""
    return count_plan_switches(read_periods(spark, data_dir))
