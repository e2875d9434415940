"""Tests for validation rule boundary cases and how violations determine a record's status and verdict."""

from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import widthwise as ww
from tests.support import collect_sorted_rows, session_settings
from widthwise import Field, Mode, RecordType
from widthwise.operators.records import Records

RULE_CASES = {
    "required": (
        lambda: ww.check_required("v"),
        ["x", " x ", "\t", " "],
        ["", "  ", None],
    ),
    "date": (
        lambda: ww.check_date("v"),
        ["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31", " 2024-01-01 "],
        [
            *(
                "2023-02-29",
                "2021-13-01",
                "2021-3-4",
                "21-03-04",
                "2021/03/04",
                "0000-06-15",
            ),
            *(
                "2024-01-01 00:00",
                "2024-01-01\n",
                "2024-01-01\t",
                "+024-01-01",
                "",
                None,
            ),
        ],
    ),
    "legacy date": (
        lambda: ww.check_date("v", Mode.AS_CODED),
        ["0000-02-29"],
        ["0000-02-30"],
    ),
    "list": (
        lambda: ww.check_list("v", ["USA", "it's"]),
        [" USA", "it's", None],
        ["usa", "USA\t", ""],
    ),
    "empty list": (lambda: ww.check_list("v", []), [None], ["", "x"]),
    "length": (
        lambda: ww.check_length("v", 5, 12),
        ["a" * 5, "😀" * 12, "a   b", None],
        ["abcd", "a" * 13, " abcd ", ""],
    ),
    "regex": (lambda: ww.check_regex("v", r"\d{2}"), ["a12", None], ["1a2", "", "١٢"]),
    "anchored regex": (lambda: ww.check_regex("v", "^[0-9]*$"), ["", "007"], ["7a"]),
    "optional": (lambda: ww.check_optional("v"), ["", "x", None], []),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("name", RULE_CASES)
def test_rule_boundaries(spark, name, ansi):
    check, valid_values, invalid_values = RULE_CASES[name]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = spark.createDataFrame(
            [(value,) for value in valid_values + invalid_values], "v string"
        )
        actual = dict(df.select("v", check()).collect())
    assert actual == {
        **dict.fromkeys(valid_values, False),
        **dict.fromkeys(invalid_values, True),
    }


ID_FIELD = Field("id", 1, 1, "required", "no id")
CODE_FIELD = Field(
    "code", 2, 1, "list", "odd code", "reportAndLoad", list_values=("A",)
)
PLAN_FIELD = Field("plan", 3, 1, "required", "no plan")
NOTE = Field("note", 4, 1, "optional", "never shown")
LINES = ["1AP", " AP", "1?P", " ?P", "1? "]


def get_validation_results(spark, fields, mode) -> list[tuple[str, str]]:
    """Return (status, verdict) for each of ``LINES``, asserting that single- and multi-layout validation agree."""
    record_type = RecordType(tuple(fields))
    rows = [(n, 7, line) for n, line in enumerate(LINES)]
    lines_df = spark.createDataFrame(rows, "n int, layout_id long, line_text string")
    columns = ("n", "validation_status", "reaction_type", "_violations")
    single_layout_df = ww.validate(
        ww.slice_fields(lines_df, record_type, "line_text"), record_type, mode
    )
    multi_layout_df = (
        Records.from_lines(lines_df, {7: record_type}).with_violations(mode).frame
    )
    assert collect_sorted_rows(single_layout_df, *columns) == collect_sorted_rows(
        multi_layout_df, *columns
    )
    return [row[1:3] for row in collect_sorted_rows(single_layout_df, *columns)]


def test_most_severe_violation_sets_verdict_and_last_violation_sets_status(spark):
    assert get_validation_results(
        spark, [ID_FIELD, CODE_FIELD, PLAN_FIELD], Mode.DOCUMENTED
    ) == [
        ("", "Load"),
        ("no id", "Reject"),
        ("odd code", "Report"),
        ("odd code", "Reject"),
        ("no plan", "Reject"),
    ]


@pytest.mark.parametrize(
    ("fields", "documented", "legacy"),
    [
        ([ID_FIELD, CODE_FIELD, PLAN_FIELD], "LXRXX", "LXXXX"),
        ([PLAN_FIELD, CODE_FIELD, ID_FIELD], "LXRXX", "LXXXX"),
        ([ID_FIELD, CODE_FIELD, PLAN_FIELD, NOTE], "LXRXX", "LRRRR"),
        (
            [ID_FIELD, CODE_FIELD, replace(PLAN_FIELD, reaction_type="reject record")],
            "LXRXX",
            "LRRRR",
        ),
        (
            [ID_FIELD, replace(CODE_FIELD, reaction_type="Ignore"), PLAN_FIELD],
            "LXLXX",
            "LXXXX",
        ),
        (
            [ID_FIELD, replace(CODE_FIELD, rule="optional"), PLAN_FIELD],
            "LXLXX",
            "LXLXX",
        ),
        ([ID_FIELD, replace(CODE_FIELD, code=""), PLAN_FIELD], "LXRXX", "LXLLX"),
        ([NOTE], "LLLLL", "LLLLL"),
    ],
)
def test_verdicts_in_both_modes(spark, fields, documented, legacy):
    verdict_codes = {"Load": "L", "Report": "R", "Reject": "X"}
    for mode, expected in ((Mode.DOCUMENTED, documented), (Mode.AS_CODED, legacy)):
        assert (
            "".join(
                verdict_codes[verdict]
                for _, verdict in get_validation_results(spark, fields, mode)
            )
            == expected
        )


@settings(max_examples=12, deadline=None, database=None)
@given(
    offsets=st.lists(
        st.tuples(st.integers(1, 14), st.integers(1, 6)), min_size=1, max_size=5
    ),
    lines=st.lists(
        st.text(alphabet="ab1 \té😀 ", max_size=16), min_size=1, max_size=12
    ),
)
def test_slicing_counts_characters_and_trims_only_spaces(spark, offsets, lines):
    record_type = RecordType(
        tuple(Field(f"f.{n}", *pair) for n, pair in enumerate(offsets))
    )
    df = spark.createDataFrame(list(enumerate(lines)), "n int, value string")
    sliced_df = ww.slice_fields(df, record_type)
    assert sliced_df.columns == [*record_type.names, "n"]
    assert [tuple(row) for row in sliced_df.orderBy("n").collect()] == [
        (
            *(
                line[start - 1 : start - 1 + length].strip(" ")
                for start, length in offsets
            ),
            n,
        )
        for n, line in enumerate(lines)
    ]
