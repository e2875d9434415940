"""Tests that table maintenance jobs give the same result when interrupted, rerun or run incrementally."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

import widthwise as ww
from tests.support import (
    connect_duckdb,
    collect_sorted_rows,
    stopped_while_replacing,
    read_parquet_rows,
)
from widthwise.identity.clusters import member_identity_clusters
from widthwise.members import MEMBER_COLUMNS
from widthwise.operations.collection_restore import restore_collection
from widthwise.operations.retention import STORE_NAMES, RetentionPurge
from widthwise.operators.documents import extract_member_columns
from widthwise.plans.document_export import render_documents
from widthwise.plans.rollback import RevocableLoads
from widthwise.plans.schema_evolution import EvolvingSilverTable
from widthwise.plans.star_schema import MEMBER_ATTRIBUTES, StarSchema
from widthwise.sources import storage
from widthwise.sources.batch_table import BatchTable, KeyedTable
from widthwise.sources.tables import read_table


@pytest.fixture(scope="module")
def feed(spark, odd_dir) -> ww.Feed:
    return ww.read_feed(spark, odd_dir)


def stop(*_):
    raise InterruptedError("made-up stop")


def test_late_arriving_file_for_loaded_month_is_appended_once(spark, feed, tmp_path):
    silver = EvolvingSilverTable(spark, str(tmp_path), feed.catalog)
    silver.append(ww.Feed(feed.lines.where("file_id % 2 = 0"), feed.catalog))
    for _ in range(2):
        silver.append(feed)
        assert collect_sorted_rows(
            silver.table.read(), "line_id"
        ) == collect_sorted_rows(feed.records().loaded().frame, "line_id")
    batch_dates = [batch_id[:10] for batch_id in silver.table.applied()]
    assert len(set(batch_dates)) < len(batch_dates)


def test_rollback_matches_baseline_without_withdrawn_files(
    spark, feed, tmp_path, monkeypatch
):
    splits = [feed.lines.where(f"file_id % 3 = {n}") for n in range(3)]
    loads, baseline = (
        RevocableLoads(spark, f"{tmp_path}/{name}", feed.catalog)
        for name in ("loads", "never")
    )
    for n, lines_df in enumerate(splits):
        loads.load(ww.Feed(lines_df, feed.catalog), ww.RunStamp(str(n)))
    baseline.load(ww.Feed(splits[1], feed.catalog), ww.RunStamp())

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "rewrite", stop)
        loads.withdraw(splits[2])
    with stopped_while_replacing(f"{tmp_path}/loads/silver"):
        loads.withdraw(splits[0])
    for lines_df in (splits[0], splits[2]):
        RevocableLoads(spark, f"{tmp_path}/loads", feed.catalog).withdraw(lines_df)
    assert collect_sorted_rows(loads.bronze.read(), "line_id") == collect_sorted_rows(
        feed.records().frame, "line_id"
    )
    loads.load(ww.Feed(splits[0], feed.catalog), ww.RunStamp("resent"))

    assert collect_sorted_rows(loads.silver.read(), "line_id") == collect_sorted_rows(
        baseline.silver.read(), "line_id"
    )
    assert (
        collect_sorted_rows(loads.serving.current())
        == collect_sorted_rows(baseline.serving.current())
        != []
    )
    assert len(loads.withdrawn.applied()) == 2


def test_star_schema_keeps_surrogate_keys_stable_and_loads_each_period_once(
    spark, odd_dir, as_if_large, tmp_path
):
    enrollments_df = read_table(spark, odd_dir, "enrollments")
    star = StarSchema(spark, str(tmp_path))
    key_columns = {
        "member_id": "member_key",
        "group_id": "group_key",
        "plan": "plan_key",
    }
    star.load(enrollments_df.where("enrollment_id % 2 = 0"), 1)
    initial_rows = star.flattened().collect()
    for _ in range(2):
        star.load(enrollments_df, 2)
    flattened_df = star.flattened()
    rows = flattened_df.collect()

    for natural_key_col, surrogate_key_col in key_columns.items():
        key_pairs = {(row[natural_key_col], row[surrogate_key_col]) for row in rows}
        assert key_pairs >= {
            (row[natural_key_col], row[surrogate_key_col]) for row in initial_rows
        }
        assert (
            len(key_pairs)
            == len(dict(key_pairs))
            == len({surrogate_key for _, surrogate_key in key_pairs})
        )
        assert all(
            (natural_key is None) == (surrogate_key == 0) and surrogate_key >= 0
            for natural_key, surrogate_key in key_pairs
        )
    initial_member_ids = {row.member_id for row in initial_rows}
    assert all(
        row.member_run == 2 - (row.member_id in initial_member_ids) for row in rows
    )

    latest_attrs_sql = ", ".join(
        f"first_value({name}) OVER by_age" for name in MEMBER_ATTRIBUTES
    )
    expected = connect_duckdb(odd_dir).sql(
        f"""
        SELECT DISTINCT enrollment_id, member_id, nullif(group_id, ''), nullif(plan, ''), {latest_attrs_sql}, termination_date
        FROM enrollments WHERE member_id != '' AND effective_date <= coalesce(termination_date, DATE '9999-12-31')
        WINDOW by_age AS (PARTITION BY member_id ORDER BY loaded_at DESC, enrollment_id DESC)"""
    )
    columns = ["enrollment_id", *key_columns, *MEMBER_ATTRIBUTES, "termination_date"]
    assert sorted(collect_sorted_rows(flattened_df, *columns)) == sorted(
        expected.fetchall()
    )
    assert star.set_aside.read("run-2").select("enrollment_id").distinct().count() == (
        enrollments_df.select("enrollment_id").distinct().count() - len(rows)
    )


def test_interrupted_purge_resumes_for_all_stores_and_is_idempotent(
    spark, sample_dir, tmp_path, monkeypatch
):
    original_dfs = {name: read_table(spark, sample_dir, name) for name in STORE_NAMES}
    store_paths = {name: f"{tmp_path}/{name}" for name in STORE_NAMES}
    for name, df in original_dfs.items():
        df.write.parquet(store_paths[name])
    records = ww.read_feed(spark, sample_dir).records()
    cutoff = date(2023, 7, 1)
    original_overwrite = storage.overwrite

    def overwrite_partially_then_fail(df, path, *options):
        if path == store_paths["match_labels"]:
            stop(original_overwrite(df.limit(1), path))
        original_overwrite(df, path, *options)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "overwrite", overwrite_partially_then_fail)
        RetentionPurge(spark, store_paths, f"{tmp_path}/first").run(records, cutoff)
    purge_report = (
        RetentionPurge(spark, store_paths, f"{tmp_path}/first")
        .run(records, cutoff)
        .collect()
    )
    assert (
        RetentionPurge(spark, store_paths, f"{tmp_path}/second")
        .run(records, cutoff)
        .isEmpty()
    )

    purged_ids = [row.member_id for row in purge_report]
    purged_documents_df = extract_member_columns(
        original_dfs["member_documents"], "doc_id"
    ).where(col("member_id").isin(purged_ids))
    purge_conditions = {
        "enrollments": col("member_id").isin(purged_ids),
        "member_documents": col("doc_id").isin(
            [row.doc_id for row in purged_documents_df.collect()]
        ),
        "match_labels": col("member_id_a").isin(purged_ids)
        | col("member_id_b").isin(purged_ids),
    }
    for name, df in original_dfs.items():
        assert collect_sorted_rows(
            spark.read.parquet(store_paths[name])
        ) == collect_sorted_rows(df.where(~purge_conditions[name].eqNullSafe(True)))
        assert read_parquet_rows(tmp_path / "first" / name) == []
    assert sum(row.documents for row in purge_report) == purged_documents_df.count() > 0


def test_purge_deletes_from_all_collection_files_and_keeps_stores_usable(
    spark, sample_dir, tmp_path
):
    store_paths = {name: f"{tmp_path}/{name}" for name in STORE_NAMES}
    enrollments = BatchTable(
        spark, store_paths["enrollments"], partition_by=("sex_code",)
    )
    enrollments.append(read_table(spark, sample_dir, "enrollments"), "load")
    read_table(spark, sample_dir, "match_labels").write.parquet(
        store_paths["match_labels"], partitionBy="same_person"
    )
    existing_df = read_table(spark, sample_dir, "member_documents")
    collection = ww.FolderCollection(spark, store_paths["member_documents"])
    members_df = (
        extract_member_columns(existing_df)
        .selectExpr("member_id AS memberId")
        .dropna()
        .distinct()
    )
    collection.adopt(existing_df)
    collection.append(existing_df.select("json_text"), ww.RunStamp("before"))
    collection.upsert(
        ww.to_documents(members_df.where("crc32(memberId) % 2 = 0")),
        ["memberId"],
        ww.RunStamp(),
    )
    collection.append(existing_df.select("json_text"), ww.RunStamp("after"))
    existing_df.write.parquet(
        f"{store_paths['member_documents']}/rows/batch=unfinished"
    )
    original_rows = collection.read().collect()
    member_ids = [
        row.member_id for row in extract_member_columns(collection.read()).collect()
    ]

    records = ww.read_feed(spark, sample_dir).records()
    cutoff = date(2023, 7, 1)
    with stopped_while_replacing(store_paths["member_documents"]):
        RetentionPurge(spark, store_paths, f"{tmp_path}/purge").run(records, cutoff)
    with pytest.raises(ValueError, match="cut-off 2023-07-01"):
        RetentionPurge(spark, store_paths, f"{tmp_path}/purge").run(
            records, date(2024, 1, 1)
        )
    purge_report = (
        RetentionPurge(spark, store_paths, f"{tmp_path}/purge")
        .run(records, cutoff)
        .collect()
    )

    purged_ids = {row.member_id for row in purge_report}
    retained_rows = [
        row
        for row, member_id in zip(original_rows, member_ids)
        if member_id not in purged_ids
    ]
    assert sorted(collection.read().collect(), key=repr) == sorted(
        retained_rows, key=repr
    )
    assert (
        sum(row.documents for row in purge_report)
        == len(original_rows) - len(retained_rows)
        > 0
    )
    documents_on_disk = [
        row["json_text"] for row in read_parquet_rows(tmp_path) if "json_text" in row
    ]
    assert sorted(documents_on_disk) == sorted(row.json_text for row in retained_rows)
    retained_enrollments = read_parquet_rows(tmp_path / "enrollments")
    assert enrollments.read("load").count() == len(
        retained_enrollments
    ) > 0 and not purged_ids & {row["member_id"] for row in retained_enrollments}
    assert (tmp_path / "enrollments/rows/batch=load/sex_code=F").exists()
    assert (tmp_path / "match_labels/same_person=true").exists()

    assert collection.append(existing_df.select("json_text"), ww.RunStamp("after")) == 0
    retained_id = next(
        member_id
        for member_id in member_ids
        if member_id and member_id not in purged_ids
    )
    update_df = spark.range(1).select(
        lit(json.dumps({"memberId": retained_id, "plan": "new"})).alias("json_text")
    )
    assert collection.upsert(update_df, ["memberId"], ww.RunStamp()) == 1
    assert (
        collection.read().count()
        == len(retained_rows) - member_ids.count(retained_id) + 1
    )


def test_restore_preserves_types_and_extra_fields_of_exported_feed(
    spark, feed, as_if_large, tmp_path
):
    collection = ww.FolderCollection(spark, f"{tmp_path}/collection")
    collection.append(render_documents(feed), ww.RunStamp())
    # Synthetic corrupt documents, mapped to their expected quarantine outcome.
    corrupt_documents = {
        "{}": "no_keys",
        '{"a": "1", "a": "1", "dateOfBirth": "2020-05-17T01:00:00.000Z"}': "bad_date",
    }
    collection.append(
        spark.createDataFrame(
            [(text,) for text in corrupt_documents], "json_text string"
        ),
        ww.RunStamp(),
    )

    members_df = feed.records().loaded().members(typed=True)
    tiers_df = feed.records().loaded().fields({"tier": "tier.code"}).select("tier")
    for _ in range(2):
        restore_collection(spark, f"{tmp_path}/collection", str(tmp_path))
        gold_df, quarantine_df = (
            spark.read.parquet(f"{tmp_path}/{name}") for name in ("gold", "quarantine")
        )
        assert collect_sorted_rows(gold_df, *MEMBER_COLUMNS) == collect_sorted_rows(
            members_df, *MEMBER_COLUMNS
        )
        assert collect_sorted_rows(
            gold_df.selectExpr("extra_values['tier.code']")
        ) == collect_sorted_rows(tiers_df)
        assert (
            dict(quarantine_df.select("json_text", "outcome").collect())
            == corrupt_documents
        )


def test_completed_job_leaves_only_its_result_in_checkpoint_dir(spark, odd_dir):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    clusters_df = member_identity_clusters(spark, odd_dir)
    (result_dir,) = set(checkpoint_dir.iterdir()) - existing_paths
    assert spark.read.parquet(str(result_dir)).columns == clusters_df.columns

    with pytest.raises(InterruptedError), storage.releasing_steps(spark):
        stop(storage.materialize(read_table(spark, odd_dir, "enrollments")))
    assert set(checkpoint_dir.iterdir()) - existing_paths == {result_dir}
