"""Tests for retroactive change and partial roster detection, using small rosters with hand-computed results."""

import random
import time
from datetime import date, timedelta

import widthwise as ww
from tests.support import (
    assert_matches_sql,
    make_feed_line,
    make_layout_json,
    format_fixed_width_line,
    make_contiguous_fields,
    collect_sorted_rows,
    write_table,
)
from widthwise.expected import load_expected_sql
from widthwise.membership.roster_checks import (
    find_partial_rosters,
    find_retroactive_changes,
)

FIELDS = make_contiguous_fields(
    ("memberId", 6, "required"),
    ("effectiveDate", 10, "date"),
    ("terminationDate", 10, "optional"),
    ("plan", 1, "optional"),
)


def make_roster_records(spark, data_dir, entries: list[tuple]):
    """Build one sender's records from (roster month, member ID, effective date, termination date[, plan]) tuples."""
    field_names = [entry["fieldName"] for entry in FIELDS]
    lines = [
        make_feed_line(
            n,
            format_fixed_width_line(FIELDS, dict(zip(field_names, values))),
            month=month,
        )
        for n, (month, *values) in enumerate(entries)
    ]
    write_table(data_dir, "feed_lines", lines)
    write_table(
        data_dir,
        "layout_files",
        [{"layout_id": 1, "json_text": make_layout_json(FIELDS)}],
    )
    return ww.read_feed(spark, str(data_dir)).records()


def test_only_days_before_roster_date_are_billed_or_refunded(spark, tmp_path):
    entries = [
        # Present in the first roster, terminated retroactively, then partially reinstated.
        (1, "ann", "2023-01-01", ""),
        (3, "ann", "2023-01-01", "2024-01-31"),
        (4, "ann", "2023-01-01", "2024-02-10"),
        # Termination reported on time.
        (1, "bob", "2024-01-01", "2024-12-31"),
        (3, "bob", "2024-01-01", "2024-02-29"),
        # Reported late; the later of two lines in the same roster takes precedence.
        (3, "cy", "2024-02-20", "2024-02-21"),
        (3, "cy", "2024-02-20", ""),
        # No retroactive change: reported on time, inverted date range, and rejected record.
        (3, "di", "2024-03-01", ""),
        (3, "ed", "2024-02-01", "2024-01-01"),
        (3, "flo", "2024-02-30", ""),
    ]
    changes_df = find_retroactive_changes(make_roster_records(spark, tmp_path, entries))
    assert collect_sorted_rows(
        changes_df, "member_id", "change_type", "first_day", "last_day", "days"
    ) == [
        ("ann", "ended", date(2024, 2, 1), date(2024, 2, 29), -29),
        ("ann", "extended", date(2024, 2, 1), date(2024, 2, 10), 10),
        ("cy", "added", date(2024, 2, 20), date(2024, 2, 29), 10),
    ]


def test_no_double_billing_when_effective_date_or_plan_changes(spark, tmp_path):
    entries = [
        # One effective date is corrected to a later day, the other to an earlier day.
        (1, "later", "2023-01-01", "2024-12-31"),
        (2, "later", "2023-02-01", "2024-12-31"),
        (1, "sooner", "2023-02-01", "2024-12-31"),
        (2, "sooner", "2023-01-01", "2024-12-31"),
        # Mid-year plan changes: one reported with the old coverage period, one without it and later reverted.
        (1, "both", "2024-01-01", "2024-12-31", "A"),
        (4, "both", "2024-01-01", "2024-02-29", "A"),
        (4, "both", "2024-03-01", "2024-12-31", "B"),
        (1, "undone", "2024-01-01", "2024-12-31", "A"),
        (4, "undone", "2024-03-01", "2024-12-31", "B"),
        (5, "undone", "2024-01-01", "2024-12-31", "A"),
        # A renewal that is reported a month late.
        (1, "renew", "2023-01-01", "2023-12-31", "A"),
        (2, "renew", "2024-01-01", "2024-12-31", "A"),
    ]
    changes_df = find_retroactive_changes(make_roster_records(spark, tmp_path, entries))
    assert collect_sorted_rows(
        changes_df, "member_id", "change_type", "first_day", "last_day", "days"
    ) == [
        ("later", "ended", date(2023, 1, 1), date(2023, 1, 31), -31),
        ("renew", "extended", date(2024, 1, 1), date(2024, 1, 31), 31),
        ("sooner", "added", date(2023, 1, 1), date(2023, 1, 31), 31),
    ]


def test_overlapping_coverage_periods_match_reference_sql(spark, tmp_path):
    rng, entries = random.Random(6), []
    for _ in range(3000):
        start = date(2023, 11, 1) + timedelta(rng.randrange(0, 240, 5))
        end = rng.choice(
            ["", *(str(start + timedelta(days)) for days in (-40, -1, 0, 4, 29, 200))]
        )
        entries.append(
            (
                rng.randint(1, 6),
                f"m{int(rng.random() ** 2 * 300)}",
                str(start),
                end,
                rng.choice("AB"),
            )
        )
    changes_df = find_retroactive_changes(make_roster_records(spark, tmp_path, entries))
    assert (
        assert_matches_sql(
            changes_df,
            load_expected_sql("membership/retroactive_changes"),
            str(tmp_path),
        )
        > 500
    )


def test_scales_to_thousands_of_coverage_periods_per_member(spark, tmp_path):
    # Each roster extends all 2,000 past coverage periods by one day.
    start_dates = [date(1960, 1, 1) + timedelta(10 * n) for n in range(2000)]
    entries = [
        (month, "one", str(day), str(day + timedelta(month)))
        for month in range(1, 7)
        for day in start_dates
    ]
    records = make_roster_records(spark, tmp_path, entries)
    start_time = time.monotonic()
    changes = collect_sorted_rows(
        find_retroactive_changes(records),
        "file_date",
        "change_type",
        "first_day",
        "days",
    )
    assert time.monotonic() - start_time < 60
    assert sorted(changes) == [
        (date(2024, month, 1), "extended", day + timedelta(month), 1)
        for month in range(2, 7)
        for day in start_dates
    ]


def test_roster_is_held_only_for_unexpectedly_missing_members(spark, tmp_path):
    active = [(month, f"s{n}", "2024-01-01", "") for month in (1, 2) for n in range(10)]
    terminated = [(1, f"l{n}", "2024-01-01", "2024-01-31") for n in range(10)]
    # April has one valid member, plus one whose record is rejected but who still counts as present.
    april = [(4, "s0", "2024-01-01", ""), (4, "s1", "no date", "")]
    rosters_df = find_partial_rosters(
        make_roster_records(spark, tmp_path, active + terminated + active[:3] + april)
    )
    assert collect_sorted_rows(
        rosters_df, "file_date", "previous_file_date", "expected", "missing", "hold"
    ) == [
        (date(2024, 2, 1), date(2024, 1, 1), 10, 0, False),
        (date(2024, 4, 1), date(2024, 2, 1), 10, 8, True),
    ]
