"""Tests for job outputs and idempotency: interrupted or repeated runs must not lose or duplicate rows."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests import odd_tables
from tests.support import connect_duckdb, collect_sorted_rows
from widthwise import FolderCollection, RunStamp, read_feed, read_text_feed
from widthwise.members import MEMBER_COLUMNS
from widthwise.operators.records import Records
from widthwise.plans.document_export import upsert_gold
from widthwise.plans.enrollment_merge import (
    merge_feed,
    merge_members,
    split_by_coverage_key,
)
from widthwise.plans.incremental_ingest import IncrementalIngest
from widthwise.plans.lake import Lake
from widthwise.plans.layout_migration import layout_migration
from widthwise.plans.quality_gate import file_quality_gate
from widthwise.plans.quarantine import Quarantine, load_with_quarantine, replay_rejects
from widthwise.plans.resumable_run import resume_run
from widthwise.plans.upload_ingest import upload_ingest
from widthwise.sources.batch_table import BatchTable
from widthwise.sources.tables import read_table
from widthwise.sources.uploads import record_type_table, upload_lines


@pytest.fixture(scope="module")
def feed(spark, odd_dir):
    return read_feed(spark, odd_dir)


@pytest.fixture(scope="module")
def loaded_ids(feed):
    return collect_sorted_rows(feed.records().loaded().frame, "line_id")


def snapshot_mtimes(directory: Path) -> dict:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def stop(*_):
    raise InterruptedError


@pytest.mark.parametrize("stage", ["write_silver", "write_gold", "export"])
def test_interrupted_run_resumes_from_stored_layers(
    spark, feed, loaded_ids, tmp_path, monkeypatch, stage
):
    lake = Lake(spark, str(tmp_path), feed.catalog)
    stamp = RunStamp()
    collection = FolderCollection(spark, f"{tmp_path}/collection")
    original_stage = getattr(Lake, stage)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        # Interrupt the run after the stage finishes but before its completion is recorded.
        patch.setattr(Lake, stage, lambda *args: stop(original_stage(*args)))
        resume_run(lake, lambda: feed, collection, stamp)

    assert resume_run(lake, stop, collection, stamp)[0] == stage.removeprefix("write_")
    assert (
        collect_sorted_rows(lake.read("gold"), "line_id")
        == collect_sorted_rows(collection.read(), "line_id")
        == loaded_ids
    )
    mtimes_before = snapshot_mtimes(tmp_path)
    assert resume_run(lake, stop, collection, stamp) == []
    assert snapshot_mtimes(tmp_path) == mtimes_before

    unparsed_df = spark.read.parquet(f"{tmp_path}/unread")
    assert lake.read("bronze").count() + unparsed_df.count() == feed.lines.count()


def test_empty_reload_leaves_empty_table_per_layout(spark, feed, loaded_ids, tmp_path):
    lake = Lake(spark, str(tmp_path), feed.catalog)
    records = feed.records_in_use()
    collections_by_layout = {
        n: FolderCollection(spark, f"{tmp_path}/c{n}") for n in records.record_types
    }
    lake.reload(records, collections_by_layout.get, RunStamp())
    lake.reload(records.where("false"), collections_by_layout.get, RunStamp())
    for layer in ("bronze", "silver", "gold"):
        layer_df = spark.read.parquet(f"{tmp_path}/{layer}/layout_id=3")
        assert layer_df.count() == 0 and "tier.code" in layer_df.columns
    assert sum(
        collection.read().count() for collection in collections_by_layout.values()
    ) == len(loaded_ids)


def test_text_ingest_matches_table_ingest_without_scanning_for_layouts(
    spark, feed, tmp_path, monkeypatch
):
    feed.lines.select("layout_id", "line_text").write.partitionBy("layout_id").text(
        f"{tmp_path}/landing"
    )
    table_lake, text_lake = (
        Lake(spark, f"{tmp_path}/{name}", feed.catalog) for name in ("table", "text")
    )
    table_lake.ingest(feed, RunStamp())
    monkeypatch.setattr(Records, "in_use", stop)
    text_lake.ingest(
        read_text_feed(spark, f"{tmp_path}/landing", feed.catalog), RunStamp()
    )

    assert text_lake.layout_ids() == table_lake.layout_ids()
    assert collect_sorted_rows(text_lake.bronze_members()) == collect_sorted_rows(
        table_lake.bronze_members()
    )
    unparsed_df = spark.read.parquet(f"{tmp_path}/text/unread")
    assert collect_sorted_rows(
        unparsed_df, "layout_id", "line_text"
    ) == collect_sorted_rows(feed.unread(), "layout_id", "line_text")


def test_incremental_ingest_processes_each_file_exactly_once(
    spark, feed, odd_dir, tmp_path, monkeypatch
):
    listing = read_table(spark, odd_dir, "feed_files")
    ingest = IncrementalIngest(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(IncrementalIngest, "append_silver", stop)
        ingest.run(feed, listing.where("file_id < 50"), 1)
    ingest.run(feed, listing, 2)

    listed_records = feed.records().transform(
        lambda lines: lines.join(listing, "file_id", "left_semi")
    )
    assert collect_sorted_rows(ingest.bronze.read(), "line_id") == collect_sorted_rows(
        listed_records.frame, "line_id"
    )
    assert collect_sorted_rows(ingest.silver.read(), "line_id") == collect_sorted_rows(
        listed_records.loaded().frame, "line_id"
    )
    assert ingest.stored_files().where("run_no != IF(file_id < 50, 1, 2)").isEmpty()
    mtimes_before = snapshot_mtimes(tmp_path)
    ingest.run(feed, listing, 3)
    assert snapshot_mtimes(tmp_path) == mtimes_before


def test_replay_moves_lines_from_quarantine_to_silver_exactly_once(
    spark, feed, loaded_ids, tmp_path, monkeypatch
):
    silver = BatchTable(spark, f"{tmp_path}/silver")
    quarantine = Quarantine(spark, f"{tmp_path}/held")
    load_with_quarantine(feed, silver, quarantine, RunStamp())
    for sender in ("large", "", "ünï/=%"):
        assert collect_sorted_rows(quarantine.read(sender)) == collect_sorted_rows(
            quarantine.read().where(col("sender") == sender)
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Quarantine, "replace", stop)
        replay_rejects(feed.catalog, silver, quarantine)
    recovered_count = replay_rejects(feed.catalog, silver, quarantine).count()
    assert (
        recovered_count > 0
        and replay_rejects(feed.catalog, silver, quarantine).isEmpty()
    )

    assert silver.read().count() == len(loaded_ids) + recovered_count
    all_line_ids = (
        silver.read().select("line_id").union(quarantine.read().select("line_id"))
    )
    assert collect_sorted_rows(all_line_ids) == collect_sorted_rows(
        feed.lines, "line_id"
    )


def test_document_upsert_is_idempotent(spark, feed, odd_dir, tmp_path):
    collection = FolderCollection(spark, f"{tmp_path}/collection")
    collection.adopt(read_table(spark, odd_dir, "member_documents"))
    upserted_count = upsert_gold(feed, collection, f"{tmp_path}/keyless", RunStamp())
    exported_df = collection.read().where("doc_id IS NULL").select("json_text")
    bodies = [json.loads(text) for (text,) in exported_df.collect()]
    assert (
        len({(body["memberId"], body["effectiveDate"]) for body in bodies})
        == len(bodies)
        == upserted_count
    )

    documents = collect_sorted_rows(collection.read(), "doc_id", "json_text")
    mtimes_before = snapshot_mtimes(tmp_path / "collection")
    assert upsert_gold(feed, collection, f"{tmp_path}/keyless", RunStamp()) == 0
    assert snapshot_mtimes(tmp_path / "collection") == mtimes_before

    collection.append(exported_df.orderBy("json_text").limit(2), RunStamp())
    assert upsert_gold(feed, collection, f"{tmp_path}/keyless", RunStamp()) == 2
    assert collect_sorted_rows(collection.read(), "doc_id", "json_text") == documents
    assert spark.read.parquet(f"{tmp_path}/keyless").count() > 0


def test_member_merge_is_idempotent(spark, feed, odd_dir, tmp_path):
    merged_df = merge_feed(
        feed, read_table(spark, odd_dir, "enrollments"), str(tmp_path)
    )
    source_df = split_by_coverage_key(feed)[0].members(typed=True)
    remerged_df = merge_members(merged_df.drop("action"), source_df)
    assert collect_sorted_rows(remerged_df, *MEMBER_COLUMNS) == collect_sorted_rows(
        merged_df, *MEMBER_COLUMNS
    )
    assert {row.action for row in remerged_df.collect()} == {"kept", "unchanged"}
    missing_key_df = spark.read.parquet(f"{tmp_path}/keyless")
    assert (
        min(missing_key_df.selectExpr("count(line_id)", "count(enrollment_id)").first())
        > 0
    )


def test_quality_gate_publishes_only_passing_files(spark, odd_dir, tmp_path):
    decisions = file_quality_gate(spark, odd_dir, str(tmp_path))
    published_counts = (
        spark.read.parquet(f"{tmp_path}/silver").groupBy("file_id").count()
    )
    assert collect_sorted_rows(published_counts) == collect_sorted_rows(
        decisions.where("published_rows > 0"), "file_id", "published_rows"
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/held")
    ) == collect_sorted_rows(decisions.where("decision != 'pass'"))


def test_migration_writes_text_files_partitioned_by_successor(spark, odd_dir, tmp_path):
    migrated_df = layout_migration(spark, odd_dir, str(tmp_path))
    assert collect_sorted_rows(
        spark.read.text(f"{tmp_path}/text")
    ) == collect_sorted_rows(migrated_df, "new_line", "successor_id")


def test_upload_ingest_writes_tables_with_record_type_schema(
    spark, feed, odd_dir, tmp_path
):
    receipts = upload_ingest(spark, odd_dir, str(tmp_path))
    field_names = [field["fieldName"] for field in odd_tables.ROSTER_FIELDS]
    bronze, silver = (
        spark.read.parquet(f"{tmp_path}/layout-1/type-1/{n}")
        for n in ("bronze", "silver")
    )
    assert silver.columns == [*field_names, "upload_id", "line_no"]
    assert dict(silver.dtypes)["dateOfBirth"] == "date"

    record_type_df = record_type_table(
        read_table(spark, odd_dir, "raw_uploads"), feed.catalog, 1
    )
    assert (
        collect_sorted_rows(record_type_df)
        == collect_sorted_rows(bronze, *record_type_df.columns)
        != []
    )
    rejected_uploads = collect_sorted_rows(
        receipts.where("outcome != 'ingested'"), "upload_id", "outcome"
    )
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/quarantine"), "upload_id", "outcome"
        )
        == rejected_uploads
    )

    upload_lines(spark, odd_dir, f"{tmp_path}/undecodable.parquet")
    undecodable_ids = connect_duckdb(odd_dir).sql(
        f"SELECT upload_id FROM '{tmp_path}/undecodable.parquet/*.parquet'"
    )
    assert sorted(undecodable_ids.fetchall()) == sorted(
        (upload_id,)
        for upload_id, outcome in rejected_uploads
        if outcome == "undecodable"
    )
