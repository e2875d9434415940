"""Tests that synthetic lines are written separately per record type without being buffered in memory."""

from tests.support import (
    make_feed_line,
    field,
    make_layout_json,
    logged_tasks,
    collect_sorted_rows,
    write_table,
)
from widthwise.plans import layers_by_type
from widthwise.plans.lenient_run import lenient_layout_run
from widthwise.settings import with_settings

MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_write_task_does_not_buffer_lines_when_record_types_share_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layers_by_type, "TYPE_FOLDERS", 2, raising=False)
    layout_ids = [-1, 1, 2, 3]
    line_count = 2000
    line_width = 20_000
    layout_json = make_layout_json([field("code", 1, 2, "required")])
    write_table(
        tmp_path,
        "layout_files",
        [
            {"layout_id": layout_id, "json_text": layout_json}
            for layout_id in layout_ids
        ],
    )
    line_layout_ids = layout_ids * (line_count // len(layout_ids))
    write_table(
        tmp_path,
        "feed_lines",
        [
            make_feed_line(n, str(layout_id).ljust(line_width), layout_id)
            for n, layout_id in enumerate(line_layout_ids)
        ],
    )
    with logged_tasks(spark, tmp_path) as tasks:
        report = collect_sorted_rows(
            lenient_layout_run(spark, str(tmp_path), f"{tmp_path}/out"),
            "layout_id",
            "load_count",
        )
    assert report == [(layout_id, 500) for layout_id in layout_ids]
    write_tasks = [
        task
        for task in tasks
        if task["Output Metrics"]["Records Written"] == line_count
    ]
    assert (
        len(write_tasks) == 1
        and write_tasks[0]["Peak Execution Memory"] < line_count * line_width / 4
    )
    for layout_id in layout_ids:
        silver_df = spark.read.parquet(f"{tmp_path}/out/layout-{layout_id}/silver")
        assert silver_df.columns == ["code", "line_id", "file_id"]
        assert collect_sorted_rows(silver_df, "code") == [(str(layout_id),)] * 500


def test_with_settings_inherits_other_conf_and_drops_temp_view(spark, as_if_large):
    reconfigured_df = with_settings(spark.range(3), {MAX_WRITERS_KEY: "5"})
    assert collect_sorted_rows(reconfigured_df) == [(0,), (1,), (2,)]
    assert (
        reconfigured_df.sparkSession.conf.get(MAX_WRITERS_KEY) == "5"
        and spark.conf.get(MAX_WRITERS_KEY) == "0"
    )
    assert (
        reconfigured_df.sparkSession.conf.get("spark.sql.session.timeZone")
        == "America/New_York"
    )
    assert spark.sql("SHOW VIEWS IN global_temp LIKE 'widthwise_*'").isEmpty()
