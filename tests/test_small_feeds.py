"""Tests for reports on small synthetic feeds with hand-computed results."""

import json
import logging
from datetime import date, datetime

import pytest

import widthwise as ww
from tests.support import (
    make_enrollment,
    make_feed_line,
    field,
    make_layout_json,
    format_fixed_width_line,
    make_contiguous_fields,
    collect_sorted_rows,
    write_table,
)
from widthwise.membership.master_record import member_master_record
from widthwise.plans.lenient_run import lenient_layout_run
from widthwise.profiling.layout_detection import mislabelled_files
from widthwise.profiling.layout_inference import find_overflow, infer_layouts
from widthwise.quality.repairs import repairable_values, shifted_lines
from widthwise.quality.rule_changes import unenforced_rules
from widthwise.sources.tables import SCHEMAS

FIELDS = make_contiguous_fields(
    ("code", 2, "list", ["AB", "CD"]),
    ("day", 10, "date"),
    ("phone", 8, "regex", "^[0-9]{7}$"),
)


@pytest.fixture
def folder_with(tmp_path):
    def write_feed(layouts: list, lines: list) -> str:
        """Write the feed tables and return their directory. Layout IDs start at 1; string lines use layout 1."""
        texts = [
            layout if isinstance(layout, str) else make_layout_json(layout)
            for layout in layouts
        ]
        write_table(
            tmp_path,
            "layout_files",
            [{"layout_id": n, "json_text": text} for n, text in enumerate(texts, 1)],
        )
        rows = [
            make_feed_line(n, line) if isinstance(line, str) else line
            for n, line in enumerate(lines)
        ]
        write_table(tmp_path, "feed_lines", rows)
        return str(tmp_path)

    return write_feed


def test_detects_mislabelled_file_even_if_declared_layout_has_fewer_violations(
    spark, folder_with
):
    declared_layout = [
        field("id", 1, 1, "list", ["Z"]),
        *(field(f"filler{n}", 1, 1, "required") for n in range(9)),
    ]
    matching_layout = [
        field("id", 1, 1, "required"),
        field("note", 2, 1, "required", reaction="report"),
    ]
    lines = [
        *["A"] * 4,
        *(make_feed_line(n, text, month=2) for n, text in enumerate("ZZAA", 4)),
    ]
    assert collect_sorted_rows(
        mislabelled_files(spark, folder_with([declared_layout, matching_layout], lines))
    ) == [(1, 1, 2, 4, 0, 4)]


def test_realigns_only_lines_shifted_by_a_few_spaces(spark, folder_with):
    valid_line = "AB2024-01-315550000"
    data_dir = folder_with(
        [FIELDS], [valid_line, f"  {valid_line}", f"x{valid_line}", f"    {valid_line}"]
    )
    assert collect_sorted_rows(
        shifted_lines(spark, data_dir), "line_id", "shift", "new_line"
    ) == [(1, 2, valid_line)]


def test_repairs_only_unambiguous_values(spark, folder_with):
    data_dir = folder_with([FIELDS], ["ab31/01/2024555-0000", "XY03/04/2024555-00"])
    assert collect_sorted_rows(
        repairable_values(spark, data_dir), "line_id", "bad_value", "proposed_value"
    ) == [
        (0, "31/01/2024", "2024-01-31"),
        (0, "555-0000", "5550000"),
        (0, "ab", "AB"),
    ]


def test_new_rejects_from_enforcing_a_rule_exclude_already_rejected_records(
    spark, folder_with
):
    fields = make_contiguous_fields(
        ("id", 1, "required"),
        ("note", 1, "optional"),
        ("kind", 1, "list", ["A"], "Ignore"),
    )
    data_dir = folder_with([fields], ["1xA", "2 A", "3 B", "  B"])
    assert collect_sorted_rows(unenforced_rules(spark, data_dir)) == [
        (1, "kind", "ignored", 4, 2, 1),
        (1, "note", "optional", 4, 3, 2),
    ]


@pytest.mark.parametrize("sent", [str, str.rstrip])
def test_infers_sparse_last_field_and_marks_field_with_blank_dates_optional(
    spark, sent
):
    lines = [
        make_feed_line(
            n,
            sent(
                f"{n:04d} {'' if n % 4 == 1 else '2024-01-31':10} {'NOTE' if n == 0 else '':>8}"
            ),
            None,
        )
        for n in range(300)
    ]
    inferred_df = infer_layouts(spark.createDataFrame(lines, SCHEMAS["feed_lines"]))
    assert sorted(
        collect_sorted_rows(
            inferred_df, "start_position", "field_length", "suggested_rule"
        )
    )[1:] == [
        (6, 15, "optional"),
        (21, 4, "optional"),
    ]


def test_infers_sparse_field_appended_after_padding(spark):
    lines = [
        make_feed_line(
            n, f"{n:04d} 2024-01-31 {'AB':6}{'NOTE' if n == 0 else ''}", None
        )
        for n in range(300)
    ]
    inferred_df = infer_layouts(spark.createDataFrame(lines, SCHEMAS["feed_lines"]))
    *_, padded_field, appended_field = sorted(
        collect_sorted_rows(
            inferred_df, "start_position", "field_length", "suggested_rule"
        )
    )
    assert padded_field[:2] == (17, 6) and appended_field == (23, 4, "optional")


def test_infers_appended_field_only_for_files_that_contain_it(spark):
    texts = [
        f"{n:04d} 2024-01-31 {'AB':6}{'NOTE' if n == 0 else ''}" for n in range(300)
    ]
    lines = [
        make_feed_line(n, text, None, month=1 + n % 3) for n, text in enumerate(texts)
    ]
    inferred_df = infer_layouts(spark.createDataFrame(lines, SCHEMAS["feed_lines"]))
    first, second, third = sorted(
        inferred_df.groupBy("file_id", "draft_id").count().collect()
    )
    assert (
        second[1:] == third[1:]
        and first.draft_id != second.draft_id
        and first["count"] == second["count"] + 1
    )


@pytest.mark.parametrize("sent", [str, str.rstrip])
def test_overlong_and_shifted_lines_add_no_fields_and_are_reported_as_overflow(
    spark, sent
):
    texts = [sent(f"{n:04d} 2024-01-31 {'AB':6}") for n in range(300)]
    # Synthetic corruption: forty records on one line, very long trailing filler, and a right-shifted line.
    corrupt_texts = [texts[0] * 40, texts[1] + "x" * 5000, " " * 9 + texts[2]]
    clean_df, lines_df = (
        spark.createDataFrame(
            [make_feed_line(n, text, None) for n, text in enumerate(line_texts)],
            SCHEMAS["feed_lines"],
        )
        for line_texts in (texts, texts + corrupt_texts)
    )
    inferred_df = infer_layouts(lines_df)
    offset_columns = ("start_position", "field_length")
    width = len(texts[0])
    assert collect_sorted_rows(inferred_df, *offset_columns) == collect_sorted_rows(
        infer_layouts(clean_df), *offset_columns
    )
    assert collect_sorted_rows(
        find_overflow(lines_df, inferred_df),
        "line_id",
        "start_position",
        "overflow_text",
    ) == [(n, width + 1, text[width:]) for n, text in enumerate(corrupt_texts, 300)]


def test_lenient_run_skips_unparseable_rules_and_rejects_unusable_layouts(
    spark, folder_with, tmp_path, caplog
):
    length_rule = "checkStringLengthBounds"
    malformed_fields = [
        field("a", 1, 1, "list", json.dumps(["A", "B"])),
        field("A", 2, 3, length_rule, {"min": "2", "max": 10**12}, reaction="shrug"),
        field(None, 1, 1, "list", "A,B"),
        field("c", 1, 1, "list", ["A", 1]),
        field("d", 1, 1, length_rule, {"min": 1.5, "max": 2}),
        field("e", 1, 1, "luhn"),
        field("f", 1, 1, length_rule, json.dumps({"min": "1"})),
    ]
    layouts = [
        make_layout_json(malformed_fields, [field("later", 0, 0)]),
        [field("a", 1, 1, length_rule, json.dumps({"min": 3, "max": 1}))],
        [field("a", 1, 1, "regex", "(")],
        [field("a", "1", 1)],
        "{",
        [],
    ]
    lines = [
        "Axx",
        "Ax",
        "Ax",
        "C",
        make_feed_line(9, "Bxxx", None),
        make_feed_line(10, "A", 3),
        make_feed_line(11, "A", 77),
    ]
    data_dir = folder_with(layouts, lines)
    with caplog.at_level(logging.WARNING):
        report = collect_sorted_rows(
            lenient_layout_run(spark, data_dir, f"{tmp_path}/out")
        )
    assert report == [
        (1, False, [3, 4, 5, 6, 7], 2, 2, 1, 4),
        (2, False, [], 0, 0, 1, 1),
        *((layout_id, True, [], 0, 0, 0, 0) for layout_id in range(3, 7)),
    ]
    assert (
        "layout 1: the rule of field 6 (e) is skipped" in caplog.text
        and "layout 5 is refused" in caplog.text
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/layout-1/silver"), "a", "A_2", "field_3"
    ) == [
        ("A", "x", "A"),
        ("A", "x", "A"),
        ("A", "xx", "A"),
        ("B", "xxx", "B"),
    ]
    assert not ww.read_feed(spark, data_dir).catalog


def test_master_record_takes_each_attribute_from_latest_valid_source(
    spark, folder_with, tmp_path
):
    fields = make_contiguous_fields(
        ("memberId", 3, "required"),
        ("firstName", 5),
        ("country", 3, "list", ["USA"], "report"),
    )
    fields.append(field("phoneNumber", 12, 7))
    values = [("ann", "Anne", "USA", "5550001"), ("ann", "Ann", "XXX", "9999999")]
    field_names = [entry["fieldName"] for entry in fields]
    data_dir = folder_with(
        [fields],
        [
            format_fixed_width_line(fields, dict(zip(field_names, row)))
            for row in values
        ],
    )
    enrollment_attrs = {
        "last_name": "Lee",
        "date_of_birth": date(1900, 1, 1),
        "loaded_at": datetime(2030, 1, 1),
    }
    write_table(
        tmp_path,
        "enrollments",
        [
            make_enrollment(1, "ann", **enrollment_attrs),
            make_enrollment(2, "bob"),
            make_enrollment(3, ""),
        ],
    )
    assert collect_sorted_rows(member_master_record(spark, data_dir)) == [
        (
            "ann",
            "Ann",
            "Lee",
            *[None] * 4,
            "USA",
            "5550001",
            ["country", "last_name", "phone_number"],
            ["first_name"],
        ),
        ("bob", *[None] * 8, [], []),
    ]
