"""End-to-end pipeline tests, from a config file to the layers, audit trail, run log and exported documents."""

import json
from datetime import date
from pathlib import Path

import pytest

import widthwise as ww
from tests.support import (
    field,
    make_layout_json,
    format_fixed_width_line,
    make_contiguous_fields,
    collect_sorted_rows,
    session_settings,
)
from widthwise.__main__ import main
from widthwise.operations.run_logs import compute_run_timings
from widthwise.plans.configured_run import run_configs
from widthwise.settings import MAX_CATALOG_FIELDS
from widthwise.sources.text_files import UnreadableFileError

FIELDS = make_contiguous_fields(
    ("memberId", 5, "required"),
    ("groupId", 3, "required"),
    ("firstName", 13, "checkStringLengthBounds", {"min": 5, "max": 12}),
    ("relationship", 1, "list", ["1", "2", "X"], "reportAndLoad"),
    ("dateOfBirth", 10, "date", None, "report"),
    ("phoneNumber", 10, "regex", "^[0-9]{10}$"),
    ("terminationDate", 10, "DATE"),
    ("plan", 4, "Required"),
)
# A synthetic member record, followed by overrides that inject errors into copies of it.
VALID_RECORD = {
    "memberId": "007",
    "groupId": "G1",
    "firstName": "Zoëlle",
    "relationship": "1",
    "dateOfBirth": "1980-05-17",
    "phoneNumber": "5550000000",
    "terminationDate": "2024-12-31",
    "plan": "GOLD",
}
INVALID_OVERRIDES = [
    {},
    {},
    {"groupId": ""},
    {"groupId": "", "phoneNumber": "55500000xx"},
    {"relationship": "9"},
    {"dateOfBirth": "1980-22-17"},
    {"terminationDate": "0000-06-15"},
]


@pytest.fixture
def base(tmp_path) -> Path:
    """Create a base directory with a config, a layout and an input file that has a BOM, CRLF and a blank line."""
    lines = [
        format_fixed_width_line(FIELDS, VALID_RECORD | overrides)
        for overrides in INVALID_OVERRIDES
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/members.txt").write_text(
        "\r\n".join([lines[0], "", *lines[1:]]), "utf-8-sig"
    )
    (tmp_path / "layout.json").write_text(make_layout_json(FIELDS, FIELDS[:1]))
    write_config(tmp_path)
    return tmp_path


def write_config(base: Path, **overrides) -> None:
    output_paths = {layer: f"lake/{layer}" for layer in ("bronze", "silver", "gold")}
    config = {
        "input_file_path": "in",
        "file_layout_path": "layout.json",
        "output_paths": output_paths,
    }
    (base / "config.json").write_text(
        json.dumps({**config, "log_path": "logs", **overrides}, indent=2)
    )


def run(spark, base: Path, collection=None, **options) -> ww.RunResult:
    return ww.run_pipeline(
        spark, f"{base}/config.json", collection, ww.RunOptions(str(base), **options)
    )


def test_pipeline_writes_layers_audit_and_documents(spark, base):
    collection = ww.FolderCollection(spark, f"{base}/collection")
    result = run(spark, base, collection)
    assert (result.load_count, result.report_count, result.reject_count) == (2, 2, 4)
    assert result.documents == 4

    bronze_df = spark.read.parquet(f"{base}/lake/bronze")
    assert bronze_df.columns[: len(VALID_RECORD)] == list(VALID_RECORD)
    assert sorted(row.validation_status for row in bronze_df.collect()) == [
        *("", "", "bad dateOfBirth", "bad groupId", "bad phoneNumber", "bad plan"),
        *("bad relationship", "bad terminationDate"),
    ]
    lineage = (
        bronze_df.select("_source_file", "_run_id", "_client", "_record_type")
        .distinct()
        .collect()
    )
    assert lineage == [
        (f"file:{base}/in/members.txt", result.run_id, "TEST CLIENT", "main")
    ]

    silver_df = spark.read.parquet(f"{base}/lake/silver")
    assert silver_df.columns == list(VALID_RECORD)
    assert collect_sorted_rows(silver_df, "memberId", "dateOfBirth") == [
        ("007", None),
        *[("007", date(1980, 5, 17))] * 3,
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{base}/lake/gold")
    ) == collect_sorted_rows(silver_df)

    audit_df = spark.read.parquet(f"{base}/lake/bronze_audit")
    assert audit_df.count() == result.violations == 14
    assert audit_df.columns == [
        "_source_file",
        "_run_id",
        "_record_hash",
        "field",
        "rule",
        "code",
        "reaction",
    ]

    documents = [json.loads(row.json_text) for row in collection.read().collect()]
    iso_dates = {
        name: f"{VALID_RECORD[name]}T00:00:00.000Z"
        for name in ("dateOfBirth", "terminationDate")
    }
    assert documents.count(VALID_RECORD | iso_dates) == 2
    assert documents.count(VALID_RECORD | iso_dates | {"dateOfBirth": None}) == 1


def test_line_numbers_are_written_to_audit_but_not_silver(spark, base):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 100}):
        assert (
            main(["run", f"{base}/config.json", "--base", str(base), "--line-numbers"])
            == 0
        )
    assert collect_sorted_rows(
        spark.read.parquet(f"{base}/lake/bronze_audit").where("line_no != 2"),
        "line_no",
        "field",
    ) == [
        (4, "groupId"),
        (5, "groupId"),
        (5, "phoneNumber"),
        (6, "relationship"),
        (7, "dateOfBirth"),
        (8, "terminationDate"),
    ]
    assert spark.read.parquet(f"{base}/lake/silver").columns == list(VALID_RECORD)


def test_legacy_mode_rejects_reported_records_and_accepts_year_zero(spark, base):
    collection = ww.FolderCollection(spark, f"{base}/collection")
    result = run(spark, base, collection, mode=ww.Mode.AS_CODED)
    assert (result.load_count, result.report_count, result.reject_count) == (3, 0, 5)
    termination_dates = [
        json.loads(row.json_text)["terminationDate"]
        for row in collection.read().collect()
    ]
    assert "0000-06-15T00:00:00.000Z" in termination_dates


def test_rerun_overwrites_layers_and_appends_to_collection(spark, base):
    collection = ww.FolderCollection(spark, f"{base}/collection")
    run(spark, base, collection)
    run(spark, base, collection)
    assert spark.read.parquet(f"{base}/lake/gold").count() == 4
    (base / "in/members.txt").write_text("")
    assert run(spark, base, collection).documents == 0
    gold_df = spark.read.parquet(f"{base}/lake/gold")
    assert (gold_df.count(), gold_df.columns, collection.read().count()) == (
        0,
        list(VALID_RECORD),
        8,
    )


def test_date_columns_record_type_and_charset_are_configurable(spark, base):
    write_config(base, date_columns=["terminationDate", "absent"])
    (base / "in/members.txt").write_text(
        format_fixed_width_line(FIELDS, VALID_RECORD), "latin-1"
    )
    run(spark, base, charset="ISO-8859-1")
    silver_df = spark.read.parquet(f"{base}/lake/silver")
    assert collect_sorted_rows(
        silver_df, "firstName", "dateOfBirth", "terminationDate"
    ) == [("Zoëlle", "1980-05-17", date(2024, 12, 31))]
    assert run(spark, base, record_type="extra").record_type.names == ["memberId"]


def test_run_log_is_parseable_and_records_failed_export(spark, base):
    class FailingCollection:
        def append(self, documents, stamp):
            raise ConnectionError("made-up outage")

    run(spark, base, ww.FolderCollection(spark, f"{base}/collection"))
    with pytest.raises(ConnectionError):
        run(spark, base, FailingCollection())
    log_rows = [
        (run_id, line_no, text)
        for run_id, path in enumerate(sorted((base / "logs").glob("*.log")))
        for line_no, text in enumerate(path.read_text().splitlines())
    ]
    timings_df = compute_run_timings(
        spark.createDataFrame(log_rows, "run_id long, line_no int, log_text string")
    )
    outcomes_df = timings_df.selectExpr(
        "run_id", "outcome", "gold_ms > 0", "export_ms IS NOT NULL"
    )
    assert collect_sorted_rows(outcomes_df) == [
        (0, "finished", True, True),
        (1, "failed", True, False),
    ]


@pytest.mark.parametrize(
    ("changes", "complaint"),
    [
        ({"input_file_path": ""}, "lacks input_file_path"),
        ({"file_layout_path": "lost.json"}, "lost.json cannot be read"),
        (
            {"output_paths": {"bronze": "b", "silver": "s", "gold": "in"}},
            "would replace",
        ),
        (
            {"output_paths": {"bronze": "b", "silver": "b/s", "gold": "g"}},
            "would replace",
        ),
        (
            {"output_paths": {"bronze": "../b", "silver": "s", "gold": "g"}},
            "below the base",
        ),
        (
            {"output_paths": {"bronze": ".", "silver": "s", "gold": "g"}},
            "below the base",
        ),
    ],
)
def test_invalid_config_raises_with_file_name_and_writes_nothing(
    spark, base, changes, complaint
):
    write_config(base, **changes)
    paths_before = sorted(base.rglob("*"))
    with pytest.raises(ww.ConfigError, match=f"config.json is unusable: .*{complaint}"):
        run(spark, base)
    assert sorted(base.rglob("*")) == paths_before


def test_uris_resolve_under_base_dir_and_configs_sharing_outputs_run_sequentially(
    spark, base
):
    output_paths = {
        layer: f"gs://made-up-bucket/{layer}" for layer in ("bronze", "silver", "gold")
    }
    write_config(base, output_paths=output_paths, input_file_path="/in")
    (base / "first.json").write_text((base / "config.json").read_text())
    write_config(base, output_paths=output_paths, date_columns=[])
    config_paths = [f"{base}/first.json", f"{base}/config.json"]
    results = ww.run_configs(spark, config_paths, options=ww.RunOptions(str(base)))
    assert [result.load_count for result in results.values()] == [2, 2]
    gold_df = spark.read.parquet(f"{base}/made-up-bucket/gold")
    assert (gold_df.count(), dict(gold_df.dtypes)["dateOfBirth"]) == (4, "string")


def test_log_write_failure_does_not_fail_run(spark, base, caplog):
    write_config(base, log_path="layout.json/logs")
    assert run(spark, base).load_count == 2
    assert "the log cannot be saved" in caplog.text


@pytest.mark.parametrize("text", ["", " ", "[{}]", '{"a": 1', '{"a": 1} x'])
def test_malformed_json_raises_with_file_name(spark, tmp_path, text):
    (tmp_path / "broken.json").write_text(text)
    with pytest.raises(UnreadableFileError, match="broken.json"):
        ww.read_json_documents(spark, f"{tmp_path}/broken.json", "STRUCT<a: INT>")


def test_unknown_rules_and_reactions_require_lenient_mode(spark, base):
    fields = [
        field("a", 1, 1, "lsit"),
        field("b", 90, 1, "required", reaction="Drop Record"),
    ]
    (base / "layout.json").write_text(make_layout_json(fields))
    with pytest.raises(ww.ConfigError, match="bad_reaction, bad_rule"):
        run(spark, base)
    result = run(spark, base, mode=ww.Mode.AS_CODED, lenient=True)
    assert (result.report_count, result.violations) == (8, 8)


def test_lenient_mode_skips_malformed_parameters_and_parses_quoted_bounds(spark, base):
    bounds = {"min": "1", "max": "9"}
    fields = [
        field("id", 1, 5, "list", "1,2"),
        field("name", 9, 13, "checkStringLengthBounds", bounds),
    ]
    (base / "layout.json").write_text(make_layout_json(fields))
    with pytest.raises(ww.ConfigError, match="bad_values"):
        run(spark, base)
    result = run(spark, base, lenient=True)
    assert (result.load_count, result.reject_count) == (7, 1)


def test_failing_config_does_not_block_other_configs(spark, base, capsys):
    (base / "short").mkdir()
    (base / "short/members.txt").write_text(
        format_fixed_width_line(FIELDS, VALID_RECORD)
    )
    overrides_by_name = {
        "lost": {"input_file_path": "nowhere"},
        "bad_log": {"log_path": "../logs"},
        "short": {"input_file_path": "short"},
    }
    for name, overrides in overrides_by_name.items():
        write_config(base, **overrides)
        (base / f"{name}.json").write_text((base / "config.json").read_text())
    config_paths = [f"{base}/{name}.json" for name in overrides_by_name]
    bronze_counts = []

    def record_bronze_count(result):
        bronze_counts.append(spark.read.parquet(result.config.bronze_path).count())
        return result

    # All three configs share the same output directories, so they run sequentially.
    missing_input, bad_log, short_input = run_configs(
        spark, config_paths, None, ww.RunOptions(str(base)), record_bronze_count
    ).values()
    assert (
        "nowhere" in str(missing_input)
        and bad_log.config.log_path is None
        and short_input.load_count == 1
    )
    assert bronze_counts == [8, 1]
    assert main(["run", *config_paths, "--base", str(base)]) == 1
    assert "lost.json did not finish" in capsys.readouterr().err


def test_wide_layout_with_only_list_rules(spark, base):
    fields = make_contiguous_fields(
        *((f"flag {n}", 1, "list", ["Y", "N"]) for n in range(500))
    )
    (base / "layout.json").write_text(make_layout_json(fields))
    (base / "in/members.txt").write_text("Y" * 500 + "\n" + "N" * 498 + "\n")
    result = run(spark, base)
    assert (result.load_count, result.reject_count, result.violations) == (1, 1, 2)
    record_type = ww.load_layout(spark, f"{base}/layout.json").record_type()
    assert (
        ww.read_fixed_width(spark, f"{base}/in", record_type).columns
        == record_type.names
    )

    with session_settings(spark, {MAX_CATALOG_FIELDS: 499}), pytest.raises(
        ww.LayoutError
    ):
        ww.load_layout(spark, f"{base}/layout.json")


def test_cli_runs_valid_configs_and_reports_invalid_ones(spark, base, caplog, odd_dir):
    (base / "empty.json").write_text("")
    config_paths = [f"{base}/empty.json", f"{base}/config.json"]
    assert (
        main(
            [
                "run",
                *config_paths,
                "--base",
                str(base),
                "--collection-folder",
                f"{base}/c",
            ]
        )
        == 1
    )
    assert "empty.json is unusable" in caplog.text
    assert ww.FolderCollection(spark, f"{base}/c").read().count() == 4

    assert main(["check-layout", f"{base}/layout.json"]) == 0
    assert main(["check-layout", f"{base}/config.json"]) == 1
    assert (
        main(["job", "quality.rule_reports.rule_summary", odd_dir, f"{base}/summary"])
        == 0
    )
    assert "fail_rate" in spark.read.parquet(f"{base}/summary").columns
