"""Tests that records are traced to their exact position in the source file, regardless of input splits."""

import random

import pytest

import widthwise as ww
from tests.support import collect_sorted_rows, session_settings
from widthwise.layout import DATE, REQUIRED
from widthwise.plans.block_ingest import BlockIngest
from widthwise.plans.lake import Lake
from widthwise.sources.fixed_blocks import read_fixed_blocks

DATED_FIELDS = (
    ww.Field("id", 1, 3, REQUIRED, "no id"),
    ww.Field("effectiveDate", 4, 10, DATE, "bad date", "report"),
)
# The second layout's field name collides with a metadata column added during ingestion.
CONFLICTING_FIELDS = (ww.Field("record_no", 2, 2),)
CATALOG = {
    key: ww.Layout((ww.RecordType(fields),))
    for key, fields in {1: DATED_FIELDS, 2: CONFLICTING_FIELDS}.items()
}


@pytest.mark.parametrize("split_bytes", [None, 1000, 1001])
def test_fixed_block_records_are_independent_of_split_size_and_delimiters(
    spark, tmp_path, split_bytes
):
    rng = random.Random(1)
    input_dir = tmp_path / "a b%20c"
    sizes = {"x": 7000, "y/z": 703, "short": 2, "none": 0}
    files = {input_dir / name: rng.randbytes(size) for name, size in sizes.items()}
    for path, content in (
        files | {input_dir / "_hidden": b"1234567", input_dir / ".y/z": b"1234567"}
    ).items():
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    blocks = [
        (str(path), offset // 7 + 1, offset, data[offset : offset + 7])
        for path, data in files.items()
        for offset in range(0, len(data), 7)
    ]

    complete_df = read_fixed_blocks(spark, {str(input_dir): 7}, split_bytes=split_bytes)
    assert sorted(map(tuple, complete_df.collect())) == sorted(
        block for block in blocks if len(block[3]) == 7
    )
    assert complete_df.rdd.getNumPartitions() == (8 if split_bytes else 1)
    remainders_df = read_fixed_blocks(
        spark.newSession(), {str(input_dir): 7}, remainders=True
    )
    assert sorted(map(tuple, remainders_df.collect())) == sorted(
        block for block in blocks if len(block[3]) < 7
    )
    assert (
        spark.read.format("fixed_blocks")
        .option("width", 70)
        .load(str(input_dir / "x"))
        .count()
        == 100
    )


def test_block_ingest_writes_layers_audit_positions_and_incomplete_records(
    spark, tmp_path, caplog
):
    # Synthetic records, including one with embedded line terminators, and a truncated file.
    content_by_layout = {
        1: b"Zo\xeb2024-01-31" + b"   2024-01-31" + b"\r\n\x002024-13-01" + b"cut",
        2: b".ab.c ",
        9: b"???",
    }
    for layout_id, content in content_by_layout.items():
        (layout_dir := tmp_path / f"landing/layout_id={layout_id}").mkdir(parents=True)
        (layout_dir / "day.dat").write_bytes(content)
    ingest = BlockIngest(spark, f"{tmp_path}/lake", CATALOG)
    first_file = f"{tmp_path}/landing/layout_id=1/day.dat"
    ingest.run(f"{tmp_path}/landing", ww.RunStamp())

    assert collect_sorted_rows(ingest.records().drop("source_file")) == [
        (1, 1, 0, ["Zoë", "2024-01-31"], "", "Load"),
        (1, 2, 13, ["", "2024-01-31"], "no id", "Reject"),
        (1, 3, 26, ["\r\n\x00", "2024-13-01"], "bad date", "Report"),
        (2, 1, 0, ["ab"], "", "Load"),
        (2, 2, 3, ["c"], "", "Load"),
    ]
    assert collect_sorted_rows(
        ingest.lake.read("silver").where("layout_id = 1"), "record_no"
    ) == [(1,), (3,)]
    audit, incomplete = (
        spark.read.parquet(f"{tmp_path}/lake/{name}")
        for name in ("audit", "incomplete")
    )
    assert collect_sorted_rows(audit, "source_file", "record_no", "code") == [
        (first_file, 2, "no id"),
        (first_file, 3, "bad date"),
    ]
    assert collect_sorted_rows(incomplete, "source_file", "byte_offset", "record") == [
        (first_file, 39, b"cut")
    ]
    assert "layout_id=9 is not read" in caplog.text


@pytest.mark.parametrize("split_bytes", [500, 10**6])
def test_audit_has_exact_line_numbers_for_split_and_packed_files(
    spark, tmp_path, split_bytes
):
    rng, expected = random.Random(2), []
    (layout_dir := tmp_path / "landing/layout_id=1").mkdir(parents=True)
    for name, line_ending in (("unix", "\n"), ("windows", "\r\n"), ("old", "\r")):
        lines = rng.choices(
            ["abc2024-01-31", "abc2024-01-31" + "é" * 600, "abc"], [20, 0.3, 4], k=200
        )
        (layout_dir / name).write_bytes(line_ending.join(lines).encode())
        expected += [(name, n) for n, line in enumerate(lines, 1) if line == "abc"]

    lake = Lake(spark, f"{tmp_path}/lake", CATALOG)
    settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": 1,
    }
    with session_settings(spark, settings):
        feed = ww.read_text_feed(spark, f"{tmp_path}/landing", CATALOG, places=True)
        lake.write_bronze(feed.records(), ww.RunStamp())
    audit = lake.numbered_audit().selectExpr(
        "split_part(_source_file, '/', -1)", "line_no"
    )
    assert sorted(map(tuple, audit.collect())) == sorted(expected)
