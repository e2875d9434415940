"""Tests that streaming jobs match batch results for any micro-batch split and are idempotent on replay."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.odd_tables import ROSTER_FIELDS
from tests.support import (
    make_feed_line,
    format_fixed_width_line,
    collect_sorted_rows,
    session_settings,
    stopped_while_replacing,
    write_table,
)
from widthwise import FolderCollection, read_feed
from widthwise.members import FEED_ORDER, MEMBER_COLUMNS
from widthwise.sources.rewrite import TableRewriter
from widthwise.sources.tables import SCHEMAS
from widthwise.streaming.alerts import RejectRateWindows, RejectStreaks
from widthwise.streaming.completion import FileCompletionTracker, arrivals
from widthwise.streaming.job import (
    STATE_STORE_PROVIDER_KEY,
    read_line_stream,
    read_table_stream,
)
from widthwise.streaming.layers import StreamingLayers
from widthwise.streaming.monitor import FeedMonitor
from widthwise.streaming.serving import CurrentMembers, DistinctRecords


@pytest.fixture(scope="module")
def feed(spark, odd_dir):
    return read_feed(spark, odd_dir)


@pytest.fixture(scope="module")
def records(feed):
    return feed.records().with_verdict().members(typed=True).collect()


@pytest.fixture
def follow(spark, odd_dir, tmp_path, monkeypatch):
    """Run a job over three shuffled micro-batches, failing and restarting it just after the second is first written."""

    def run_with_restart(make_job):
        lines = pq.read_table(f"{odd_dir}/feed_lines.parquet")
        shuffled_indices = random.Random(3).sample(range(len(lines)), len(lines))
        (landing_dir := tmp_path / "landing").mkdir()
        for part in range(3):
            pq.write_table(
                lines.take(shuffled_indices[part::3]), landing_dir / f"{part}.parquet"
            )

        original_mark_applied = TableRewriter.mark_applied

        def mark_applied_then_fail(rewriter, batch_id):
            original_mark_applied(rewriter, batch_id)
            if batch_id.endswith("1"):
                raise InterruptedError("made-up stop")

        settings = {
            "spark.sql.shuffle.partitions": 2,
            "spark.sql.session.timeZone": "America/New_York",
        }
        with session_settings(spark, settings):
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="made-up stop"
            ):
                patch.setattr(TableRewriter, "mark_applied", mark_applied_then_fail)
                make_job(f"{tmp_path}/job").catch_up(
                    read_line_stream(spark, str(landing_dir), 1)
                )
            job = make_job(f"{tmp_path}/job")
            job.catch_up(read_line_stream(spark, str(landing_dir), 1))
        return job

    return run_with_restart


def test_layers_store_each_line_exactly_once(spark, feed, records, follow, tmp_path):
    collection = FolderCollection(spark, f"{tmp_path}/collection")
    job = follow(lambda root: StreamingLayers(spark, root, feed.catalog, collection))
    lineage_df = job.trace_lines(collection.read()).drop(
        "layout_id", "member_id", "validation_status"
    )
    expected = [
        (r.line_id, r.reaction_type, *[int(r.reaction_type != "Reject")] * 3)
        for r in records
    ]
    assert sorted(collect_sorted_rows(lineage_df)) == sorted(expected)
    assert collect_sorted_rows(job.unread.read(), "line_id") == collect_sorted_rows(
        feed.unread(), "line_id"
    )
    violations = collect_sorted_rows(
        feed.records().violations(), "line_id", "field_name"
    )
    assert collect_sorted_rows(job.audit.read(), "line_id", "field") == violations


def test_two_streams_write_all_documents_to_shared_collection(
    spark, feed, records, odd_dir, tmp_path
):
    collection = FolderCollection(spark, f"{tmp_path}/collection")
    for name in ("first", "second", "first"):
        job = StreamingLayers(spark, f"{tmp_path}/{name}", feed.catalog, collection)
        job.catch_up(read_line_stream(spark, f"{odd_dir}/feed_lines*"))
    assert collection.read().count() == 2 * sum(
        r.reaction_type != "Reject" for r in records
    )


@pytest.mark.parametrize("chosen", ["", "HDFSBackedStateStoreProvider"])
@pytest.mark.parametrize("job", [DistinctRecords, RejectStreaks])
def test_long_lived_state_uses_rocksdb_unless_provider_is_configured(
    spark, feed, odd_dir, tmp_path, job, chosen
):
    settings = (
        {
            STATE_STORE_PROVIDER_KEY: f"org.apache.spark.sql.execution.streaming.state.{chosen}"
        }
        if chosen
        else {}
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": 1, **settings}):
        job(spark, str(tmp_path), feed.catalog).catch_up(
            read_line_stream(spark, f"{odd_dir}/feed_lines*")
        )
        assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) == settings.get(
            STATE_STORE_PROVIDER_KEY
        )
    assert (chosen or "RocksDBStateStoreProvider") in (
        tmp_path / "_checkpoint/offsets/0"
    ).read_text()


def test_distinct_records_deduplicates_lines(spark, feed, records, follow):
    output_rows = (
        follow(lambda root: DistinctRecords(spark, root, feed.catalog)).read().collect()
    )
    values_by_line_id = {
        r.line_id: (
            r.sender,
            r.file_date,
            r.layout_id,
            r.line_text,
            r.member_id,
            r.plan,
        )
        for r in records
        if r.reaction_type != "Reject"
    }
    assert (
        len(output_rows)
        == len(set(values_by_line_id.values()))
        < len(values_by_line_id)
    )
    assert {values_by_line_id[row.line_id] for row in output_rows} == set(
        values_by_line_id.values()
    )
    assert all(
        values_by_line_id[row.line_id][4:] == (row.member_id, row.plan)
        for row in output_rows
    )


def test_current_members_keeps_latest_loaded_record_per_member(
    spark, feed, records, follow
):
    actual = (
        follow(lambda root: CurrentMembers(spark, root, feed.catalog)).read().collect()
    )
    loaded_records = [r for r in records if r.member_id and r.reaction_type != "Reject"]
    sorted_records = sorted(
        loaded_records, key=lambda r: [r[name] for name in FEED_ORDER]
    )
    columns = [*MEMBER_COLUMNS, "line_id", "sender", "file_date"]
    latest_by_member = {
        r.member_id: tuple(r[name] for name in columns) for r in sorted_records
    }
    assert (
        len(actual) == len(latest_by_member)
        and {row.member_id: tuple(row) for row in actual} == latest_by_member
    )


def test_each_record_is_counted_in_four_sliding_windows(spark, feed, records, follow):
    windows = (
        follow(lambda root: RejectRateWindows(spark, root, feed.catalog))
        .read()
        .collect()
    )
    assert sum(window.records for window in windows) == 4 * len(records)
    for window in windows:
        verdicts = [
            r.reaction_type
            for r in records
            if r.layout_id == window.layout_id
            and (r.received_at - window.window_start).days == 0
        ]
        counts = (len(verdicts), verdicts.count("Report"), verdicts.count("Reject"))
        assert window[2:] == (*counts, counts[0] >= 20 and counts[2] > counts[0] / 5)
        assert window.window_start.hour % 6 == window.window_start.minute == 0


def test_reject_streaks_match_reference_implementation(spark, feed, records, follow):
    alerts_df = follow(lambda root: RejectStreaks(spark, root, feed.catalog)).read()
    history_by_member = defaultdict(dict)
    for r in filter(lambda r: r.member_id, records):
        rejected_by_date = history_by_member[r.sender, r.member_id]
        rejected_by_date[r.file_date] = (
            rejected_by_date.get(r.file_date, True) and r.reaction_type == "Reject"
        )
    expected = set()
    for member_key, rejected_by_date in history_by_member.items():
        streak = [
            day
            for day in rejected_by_date
            if all(
                rejected_by_date[later] for later in rejected_by_date if later >= day
            )
        ]
        if len(streak) >= 3:
            expected.add((*member_key, len(streak), min(streak), max(streak)))
    assert set(collect_sorted_rows(alerts_df)) == expected != set()


def test_late_correction_retracts_alert(spark, feed, tmp_path: Path):
    # A synthetic member whose plan is missing until a correction for March arrives.
    member = {
        **dict.fromkeys(("effectiveDate", "terminationDate"), "2024-01-01"),
        **dict.fromkeys(
            ("memberId", "groupId", "familyId", "firstName", "address1"), "Ann"
        ),
        "country": "USA",
    }
    invalid_line = format_fixed_width_line(ROSTER_FIELDS, member)
    valid_line = format_fixed_width_line(ROSTER_FIELDS, member | {"plan": "GOLD"})
    job = RejectStreaks(spark, f"{tmp_path}/job", feed.catalog)
    streak_lengths = []
    for lines in (
        [make_feed_line(month, invalid_line, month=month) for month in (2, 3, 4)],
        [make_feed_line(5, invalid_line, month=1)],
        [make_feed_line(6, valid_line, month=3)],
    ):
        spark.createDataFrame(lines, SCHEMAS["feed_lines"]).write.mode(
            "append"
        ).parquet(f"{tmp_path}/in")
        with session_settings(spark, {"spark.sql.shuffle.partitions": 1}):
            job.catch_up(read_line_stream(spark, f"{tmp_path}/in"))
        streak_lengths.append(collect_sorted_rows(job.read(), "streak_length"))
    assert streak_lengths == [[(3,)], [(4,)], []]


def test_file_completion_handles_out_of_order_rows_and_restart(
    spark, as_if_large, tmp_path
):
    # Daylight saving time begins in the session time zone just after this timestamp.
    start = datetime(2024, 3, 10, 1)

    def at_hour(hours: float) -> datetime:
        return start + timedelta(hours=hours)

    def write_batch(
        batch_name: str,
        declared_counts: dict[int, int | None],
        lines: list[tuple[int, float]],
    ) -> None:
        (batch_dir := tmp_path / "landing" / batch_name).mkdir(parents=True)
        file_rows = [
            {"file_id": key, "declared_lines": n, "received_at": start}
            for key, n in declared_counts.items()
        ]
        write_table(batch_dir, "feed_files", file_rows)
        write_table(
            batch_dir,
            "feed_lines",
            [
                make_feed_line(1, "", file_id=key, received_at=at_hour(h))
                for key, h in lines
            ],
        )

    def run_tracker() -> FileCompletionTracker:
        job = FileCompletionTracker(spark, f"{tmp_path}/job", timedelta(hours=6))
        tables = ("feed_files", "feed_lines")
        job.catch_up(
            arrivals(
                *(
                    read_table_stream(spark, name, f"{tmp_path}/landing/*/{name}*")
                    for name in tables
                )
            )
        )
        return job

    write_batch(
        "first",
        {1: 2, 3: None, 4: 0, 5: 1},
        [(1, 5), (1, 900), (2, -50), (2, -50), (5, 4)],
    )
    assert collect_sorted_rows(run_tracker().read()) == [
        (1, "timed_out", at_hour(6), 2, 2),
        (2, "unlisted", None, 2, None),
        (3, "uncounted", at_hour(6), 0, None),
        (4, "complete", at_hour(0), 0, 0),
        (5, "complete", at_hour(4), 1, 1),
    ]
    write_batch("second", {2: 2, 6: 1}, [(1, 6), (5, 1.5), (6, 6.001)])
    with stopped_while_replacing(f"{tmp_path}/job/files"):
        run_tracker()
    job = run_tracker()
    assert collect_sorted_rows(job.read()) == [
        (1, "complete", at_hour(6), 3, 2),
        (2, "complete", at_hour(0), 2, 2),
        (3, "uncounted", at_hour(6), 0, None),
        (4, "complete", at_hour(0), 0, 0),
        (5, "complete", at_hour(1.5), 2, 1),
        (6, "timed_out", at_hour(6), 1, 1),
    ]
    open_files_df = job.read(as_of=at_hour(2)).where(
        "outcome = 'open' AND closed_at IS NULL"
    )
    assert collect_sorted_rows(open_files_df, "file_id") == [(1,), (3,), (6,)]


def test_monitor_records_verdict_counts_and_lateness_per_batch(
    spark, feed, records, odd_dir, tmp_path
):
    lines = pq.read_table(f"{odd_dir}/feed_lines.parquet")
    verdict_by_line_id = {r.line_id: r.reaction_type for r in records}
    (landing_dir := tmp_path / "landing").mkdir()
    monitor = FeedMonitor(spark, f"{tmp_path}/job", feed.catalog)
    expected = []
    seen_times = []
    assert monitor.read().isEmpty()
    for batch_no, batch in enumerate((lines.slice(0, 3), lines.slice(3))):
        pq.write_table(batch, landing_dir / f"{batch_no}.parquet")
        for _ in range(2):
            monitor.catch_up(read_line_stream(spark, str(landing_dir)))
        verdicts = list(map(verdict_by_line_id.get, batch["line_id"].to_pylist()))
        event_times = batch["received_at"].to_pylist()
        late_seconds = int(
            (
                max(seen_times, default=min(event_times)) - min(event_times)
            ).total_seconds()
        )
        expected.append(
            (
                batch_no,
                *map(verdicts.count, (None, "Load", "Report", "Reject")),
                min(event_times),
                late_seconds,
            )
        )
        seen_times += event_times
    count_columns = ["unread_count", "load_count", "report_count", "reject_count"]
    assert (
        collect_sorted_rows(
            monitor.read(), "batch_no", *count_columns, "oldest", "late_seconds"
        )
        == expected
    )
    assert (
        monitor.read().where("lag_seconds > late_seconds AND duration_ms > 0").count()
        == 2
    )


def test_monitor_keeps_batch_when_listener_misses_progress_event(
    spark, feed, odd_dir, tmp_path, monkeypatch
):
    # Simulate a crash between the commit and the listener callback.
    monkeypatch.setattr(
        "widthwise.streaming.monitor._Recorder.onQueryProgress",
        lambda self, event: None,
    )
    monitor = FeedMonitor(spark, str(tmp_path), feed.catalog)
    monitor.catch_up(read_line_stream(spark, f"{odd_dir}/feed_lines.*"))
    # Spark replays a batch that was written but not committed.
    monitor.write(monitor.transform(feed), 0)
    assert collect_sorted_rows(monitor.read(), "batch_no", "lines", "duration_ms") == [
        (0, feed.lines.count(), None)
    ]
