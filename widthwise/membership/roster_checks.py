"""Pre-billing roster checks for retroactive changes and unexpectedly missing members.

Both checks first deduplicate to one record per member, roster date and coverage period, so downstream
work per member is bounded by the number of dates regardless of duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, first

from widthwise.functions.text import all_non_empty
from widthwise.members import COVERAGE_KEY, FEED_ORDER
from widthwise.membership.periods import OPEN_END_DATE_SQL
from widthwise.membership.rosters import ROSTER_KEY, build_roster_calendar
from widthwise.operators.lookup import join_lookup
from widthwise.operators.newest import newest
from widthwise.operators.records import Records
from widthwise.sources.feed import read_feed

_LAST_DAY_SQL = f"coalesce(termination_date, {OPEN_END_DATE_SQL}) AS last_day"

_MEMBER_KEY_SQL = "sender, member_id"


def _with_report_start_dates(periods: DataFrame) -> DataFrame:
    """Add ``horizon``, the earliest start date of any period that a member's report contains or corrects.

    Each period is emitted twice: under its own report at its start date, and under the next report at its end date.
    The next report corrects it if a period of the same plan starts by that end date and ends on or after its start.
    """
    report_entries_sql = """inline(array(
        struct(report_no AS report, first_day AS at, true AS is_own),
        struct(report_no + 1 AS report, last_day AS at, false AS is_own)))"""
    running_max_end = f"max(IF(is_own, last_day, NULL)) OVER (PARTITION BY {_MEMBER_KEY_SQL}, report, plan ORDER BY at)"
    report_start_date = f"min(IF(is_own OR reach >= first_day, first_day, NULL)) OVER (PARTITION BY {_MEMBER_KEY_SQL}, report)"
    return (
        periods.selectExpr(
            "*",
            f"dense_rank() OVER (PARTITION BY {_MEMBER_KEY_SQL} ORDER BY file_date) AS report_no",
        )
        .selectExpr("*", report_entries_sql)
        .selectExpr("*", f"{running_max_end} AS reach")
        .selectExpr("*", f"{report_start_date} AS horizon")
        .where("is_own")
    )


def _compute_coverage_at_boundaries(periods: DataFrame) -> DataFrame:
    """Compute coverage per member and boundary ``day``, as of each report (``covered``) and prior to it (``before``).

    A boundary is a period's first day or the day after it ends. Coverage is constant until the next boundary.
    """
    boundaries_sql = """inline(array(
        struct(first_day AS day, 1 AS step), struct(date_add(least(last_day, last_roster), 1) AS day, -1 AS step)))"""
    active_period_count = f"sum(steps[file_date]) OVER (PARTITION BY {_MEMBER_KEY_SQL}, file_date ORDER BY day)"
    reported_coverage = (
        f"IF(day >= horizon, int(coalesce({active_period_count}, 0) > 0), NULL)"
    )
    report_window_spec = f"PARTITION BY {_MEMBER_KEY_SQL}, day ORDER BY file_date"
    return (
        _with_report_start_dates(periods)
        .selectExpr(
            "*",
            f"collect_set(struct(file_date, horizon)) OVER (PARTITION BY {_MEMBER_KEY_SQL}) AS reports",
            f"max(file_date) OVER (PARTITION BY {_MEMBER_KEY_SQL}) AS last_roster",
        )
        .selectExpr("*", boundaries_sql)
        .where("day < last_roster")
        .groupBy("sender", "member_id", "day", "file_date")
        .agg(
            expr("sum(IF(first_day <= last_day, step, 0)) AS step"),
            first("reports").alias("reports"),
        )
        .groupBy("sender", "member_id", "day")
        .agg(
            expr("map_from_entries(collect_list((file_date, step))) AS steps"),
            first("reports").alias("reports"),
        )
        .selectExpr("sender", "member_id", "day", "steps", "inline(reports)")
        .selectExpr(
            "sender", "member_id", "day", "file_date", f"{reported_coverage} AS spoken"
        )
        .selectExpr(
            "*",
            f"coalesce(last(spoken, true) OVER ({report_window_spec}), 0) AS covered",
        )
        .selectExpr("*", f"lag(covered, 1, 0) OVER ({report_window_spec}) AS before")
    )


def find_retroactive_changes(records: Records) -> DataFrame:
    """Find date ranges for which a roster retroactively ``added``, ``extended`` or ``ended`` coverage.

    A member's covered days are compared with those the sender previously reported, so no day is
    billed twice. A period that overlaps an earlier one of the same plan is treated as a correction.
    Otherwise a roster does not affect days before its earliest period, e.g. after a renewal or plan
    switch. ``days`` is positive for days to bill and negative for days to refund. A sender's first
    roster produces no changes.
    """
    member_key = ["sender", "member_id"]
    dedup_key = ["sender", *COVERAGE_KEY, "file_date"]
    members = records.loaded().members(
        *COVERAGE_KEY, "termination_date", "plan", typed=True
    )
    valid_members = members.where(
        all_non_empty("member_id") & col("effective_date").isNotNull()
    )
    periods = newest(
        valid_members.selectExpr(
            "sender", *COVERAGE_KEY, "plan", *FEED_ORDER, _LAST_DAY_SQL
        ),
        dedup_key,
        FEED_ORDER,
    )
    day_window = f"OVER (PARTITION BY {_MEMBER_KEY_SQL}, file_date ORDER BY day)"
    # Repartition once so that all subsequent windows and aggregations reuse the same shuffle.
    boundary_coverage = _compute_coverage_at_boundaries(
        periods.withColumnRenamed("effective_date", "first_day").repartition(
            *member_key
        )
    )
    changes = (
        boundary_coverage.where("day < file_date")
        .selectExpr("*", "covered - before AS sign")
        .selectExpr(
            "*",
            f"lag(sign, 1, 0) {day_window} AS previous_sign",
            f"lag(covered) {day_window} AS eve_covered",
        )
        .where("sign != previous_sign")
        .selectExpr(
            "*", f"date_sub(coalesce(lead(day) {day_window}, file_date), 1) AS last_day"
        )
        .where("sign != 0")
        .selectExpr(
            *member_key,
            "file_date",
            "CASE WHEN sign < 0 THEN 'ended' WHEN eve_covered = 1 THEN 'extended' ELSE 'added' END AS change_type",
            "day AS first_day",
            "last_day",
            "sign * (datediff(last_day, day) + 1) AS days",
        )
    )
    subsequent_rosters = (
        build_roster_calendar(records)
        .where("previous_file_date IS NOT NULL")
        .select(*ROSTER_KEY)
    )
    return join_lookup(
        changes, subsequent_rosters, ROSTER_KEY, ["member_id"], "left_semi"
    ).select(*changes.columns)


def find_partial_rosters(
    records: Records, max_missing_percent: int = 20, min_missing: int = 5
) -> DataFrame:
    """Count each roster's ``expected`` and ``missing`` members, based on the previous roster.

    A member is expected unless their coverage has ended. Rejected records count as present. ``hold`` flags
    a roster missing so many members that it is likely incomplete and must not be used to terminate coverage.
    """
    members = records.members("member_id", "termination_date", typed=True).where(
        all_non_empty("member_id")
    )
    latest_records = newest(
        members.selectExpr("sender", "member_id", *FEED_ORDER, _LAST_DAY_SQL),
        [*ROSTER_KEY, "member_id"],
        FEED_ORDER,
    )
    next_seen = "lead(file_date) OVER (PARTITION BY sender, member_id ORDER BY file_date) AS next_seen"
    # Pre-aggregate members with identical dates so that even large rosters contribute few rows to the join.
    member_counts = (
        latest_records.selectExpr("*", next_seen)
        .groupBy(*ROSTER_KEY, "last_day", "next_seen")
        .count()
    )
    is_expected = "last_day >= next_file_date"
    return (
        member_counts.join(
            build_roster_calendar(records).where("next_file_date IS NOT NULL"),
            ROSTER_KEY,
        )
        .groupBy(*ROSTER_KEY, "next_file_date")
        .agg(
            expr(f"sum(IF({is_expected}, count, 0)) AS expected"),
            expr(
                f"sum(IF({is_expected} AND NOT next_seen <=> next_file_date, count, 0)) AS missing"
            ),
        )
        .selectExpr(
            "sender",
            "next_file_date AS file_date",
            "file_date AS previous_file_date",
            "expected",
            "missing",
            f"missing >= {min_missing} AND 100 * missing > {max_missing_percent} * expected AS hold",
        )
    )


def retroactive_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days to bill or refund retroactively for the rosters in ``data_dir``."""
    return find_retroactive_changes(read_feed(spark, data_dir).records())


def partial_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the rosters in ``data_dir`` for members dropped without a termination."""
    return find_partial_rosters(read_feed(spark, data_dir).records())
