"""Tests for coverage overlap detection on synthetic members with few or many periods."""

import random
from datetime import date, timedelta

from tests.support import assert_matches_sql, make_enrollment, logged_tasks, write_table
from widthwise import concurrency
from widthwise.expected import load_expected_sql
from widthwise.membership import coverage


def assert_finds_every_overlap(spark, data_dir) -> int:
    overlaps = coverage.coverage_overlaps(spark, str(data_dir))
    return assert_matches_sql(
        overlaps, load_expected_sql("membership/coverage_overlaps"), str(data_dir)
    )


def test_rows_per_task_stay_bounded_with_many_periods(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(concurrency, "SORTED_ROWS_PER_TASK", 1000, raising=False)
    # Each member has 40 consecutive weekly periods; the first overlaps the second by one day.
    rows = []
    for n in range(20_000):
        start_date = date(2020, 1, 1) + timedelta(weeks=n % 40)
        end_date = start_date + timedelta(days=6 + (n % 40 == 0))
        rows.append(
            make_enrollment(
                n, f"M{n // 40}", effective_date=start_date, termination_date=end_date
            )
        )
    write_table(tmp_path, "enrollments", rows)
    with logged_tasks(spark, tmp_path) as tasks:
        assert assert_finds_every_overlap(spark, tmp_path) == 500
    assert (
        0
        < max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 2500
    )


def test_finds_all_overlaps_for_members_above_and_below_block_size(
    spark, as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr(coverage, "PERIODS_PER_BLOCK", 6)
    rng, rows = random.Random(4), []
    for n in range(400):
        start_date = date(2020, 1, 1) + timedelta(days=5 * rng.randrange(12))
        end_date = rng.choice(
            [
                None,
                *(
                    start_date + timedelta(days=days)
                    for days in (-1, 0, 0, 4, 4, 5, 30)
                ),
            ]
        )
        member_id = "many" if n % 3 == 0 else f"M{rng.randrange(50)}"
        plan = rng.choice([None, "A", "B"])
        rows.append(
            make_enrollment(
                n,
                member_id,
                effective_date=start_date,
                termination_date=end_date,
                plan=plan,
            )
        )
    write_table(tmp_path, "enrollments", rows + rows[::7])
    assert assert_finds_every_overlap(spark, tmp_path) > 0
