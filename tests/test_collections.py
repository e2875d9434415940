"""Tests for document export to a database client or a folder, and for the tables that make writes idempotent."""

import json
import sys
import uuid
from contextlib import contextmanager
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

import widthwise as ww
from tests.support import (
    collect_sorted_rows,
    session_settings,
    stopped_while_replacing,
    read_parquet_rows,
)
from widthwise.concurrency import run_concurrently
from widthwise.settings import BUCKET_BYTES, TABLE_BUCKETS
from widthwise.sources.batch_table import BatchTable, KeyedTable

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RecordingClient:
    """Fake database client that records its calls, which ``open_recording`` saves to one file per client."""

    def __init__(self):
        self.calls = []

    def insert_many(self, documents):
        if any(doc.get("id") == "poison" for doc in documents):
            raise ConnectionError("made-up outage")
        self.calls.append(["insert", documents])

    def delete_many(self, condition):
        self.calls.append(["delete", condition])


@contextmanager
def open_recording(folder: str):
    client = RecordingClient()
    try:
        yield client
    finally:
        (Path(folder) / f"{uuid.uuid4().hex}.json").write_text(json.dumps(client.calls))


def read_sessions(folder: Path) -> list[list]:
    return [json.loads(path.read_text()) for path in folder.glob("*.json")]


def list_data_files(folder: Path) -> set[Path]:
    return set(folder.glob("rows/*/*.parquet"))


def test_each_task_opens_one_client_and_sends_bounded_batches(spark, tmp_path):
    df = (
        spark.range(50, numPartitions=3)
        .where("id < 25")
        .selectExpr("id", "date(NULL) AS day")
    )
    assert (
        ww.write_documents(df, partial(open_recording, str(tmp_path)), batch_size=10)
        == 25
    )
    assert sorted(
        [len(batch) for _, batch in calls] for calls in read_sessions(tmp_path)
    ) == [[9], [10, 6]]
    inserted_docs = [
        doc for calls in read_sessions(tmp_path) for _, batch in calls for doc in batch
    ]
    assert sorted(inserted_docs, key=lambda doc: doc["id"]) == [
        {"id": n, "day": None} for n in range(25)
    ]


def test_empty_input_opens_no_client_and_errors_propagate(spark, tmp_path):
    open_client = partial(open_recording, str(tmp_path))
    assert ww.write_documents(spark.range(0), open_client) == 0
    assert read_sessions(tmp_path) == []
    with pytest.raises(PythonException, match="made-up outage"):
        ww.write_documents(spark.range(1).selectExpr("'poison' AS id"), open_client)


def test_client_upsert_inserts_before_deleting_old_versions(spark, tmp_path):
    collection = ww.ClientCollection(partial(open_recording, str(tmp_path)))
    collection.upsert(
        ww.to_documents(spark.range(1).selectExpr("'a' AS id", "'x' AS v")), ["id"]
    )
    (((first_op, (doc,)), second_call),) = read_sessions(tmp_path)
    assert (first_op, doc) == ("insert", {"id": "a", "v": "x", "_id": doc["_id"]})
    assert second_call == [
        "delete",
        {"$or": [{"id": "a"}], "_id": {"$nin": [doc["_id"]]}},
    ]


def test_client_upsert_deletes_nothing_on_permanent_failure(spark, tmp_path):
    collection = ww.ClientCollection(partial(open_recording, str(tmp_path)))
    with pytest.raises(PythonException, match="made-up outage"):
        collection.upsert(
            ww.to_documents(spark.range(1).selectExpr("'poison' AS id")), ["id"]
        )
    assert read_sessions(tmp_path) and not any(read_sessions(tmp_path))


def test_single_key_upsert_rewrites_only_one_bucket(spark, tmp_path):
    def make_documents(predicate: str, version: int):
        return ww.to_documents(
            spark.range(200).where(predicate).withColumn("version", lit(version))
        )

    collection = ww.FolderCollection(spark, str(tmp_path))
    for _ in range(2):
        collection.append(make_documents("id < 100", 0), ww.RunStamp())
    assert (
        collection.upsert(make_documents("id >= 50", 1), ["id"], ww.RunStamp()) == 150
    )
    files_before = list_data_files(tmp_path)
    assert (
        collection.upsert(
            make_documents("id = 7", 2).union(make_documents("id = 60", 1)),
            ["id"],
            ww.RunStamp(),
        )
        == 1
    )
    assert len(files_before - list_data_files(tmp_path)) == 1 < len(files_before)

    stored_rows = [
        tuple(json.loads(row.json_text).values()) for row in collection.read().collect()
    ]
    unchanged_rows = [(n, 0) for n in range(50) if n != 7] * 2
    assert sorted(stored_rows) == sorted(
        [*unchanged_rows, (7, 2), *((n, 1) for n in range(50, 200))]
    )
    # Bucket pruning does not apply when the upsert uses different key fields.
    assert (
        collection.upsert(make_documents("id = 0", 1), ["version"], ww.RunStamp()) == 1
    )
    assert collection.read().count() == len(stored_rows) - 149


def test_folder_append_is_idempotent_per_run(spark, tmp_path):
    collection = ww.FolderCollection(spark, str(tmp_path))
    stamp = ww.RunStamp()
    documents_df = ww.to_documents(spark.range(3))
    assert collection.read().count() == 0
    assert [
        collection.append(documents_df, s) for s in (stamp, stamp, ww.RunStamp())
    ] == [3, 0, 3]
    assert collection.read().count() == 6


def test_concurrent_appends_keep_all_rows_and_merge_schemas(spark, tmp_path):
    collection = ww.FolderCollection(spark, str(tmp_path))
    documents_df = ww.to_documents(spark.range(3))
    export_dfs = [documents_df.withColumn(f"from_{n}", lit(n)) for n in range(6)]
    assert (
        run_concurrently(
            spark, [partial(collection.append, df, ww.RunStamp()) for df in export_dfs]
        )
        == [3] * 6
    )
    assert (
        collection.read().selectExpr(*(f"count(from_{n})" for n in range(6))).first()
        == (3,) * 6
    )


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_exported_datetimes_are_independent_of_session_time_zone(spark, zone):
    row = (
        date(2020, 5, 17),
        datetime(1969, 12, 31, 23, 59, 59, 999900, UTC),
        "2024-03-10 02:30:00",
        7,
    )
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        df = spark.createDataFrame(
            [row], "`a.day` date, instant timestamp, local string, n int"
        )
        formatted_df = ww.format_datetimes(
            df.withColumn("local", col("local").cast("timestamp_ntz"))
        )
        assert collect_sorted_rows(formatted_df) == [
            (
                "2020-05-17T00:00:00.000Z",
                "1969-12-31T23:59:59.999Z",
                "2024-03-10T02:30:00.000Z",
                7,
            )
        ]


def test_failed_batch_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    table.append(spark.range(2), "first")
    failing_df = spark.range(9).selectExpr(
        "IF(id < 8, id, raise_error('made-up failure')) AS id"
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.append(failing_df, "second")
    spark.range(100).write.mode("overwrite").parquet(f"{tmp_path}/rows/batch=second")
    assert table.read().count() == 2

    assert table.append(
        spark.range(1).selectExpr("id AS ID", "'new' AS note"), "second"
    )
    assert not table.append(spark.range(5), "second")
    assert collect_sorted_rows(table.read()) == [
        (0, None, "first"),
        (0, "new", "second"),
        (1, None, "first"),
    ]
    with pytest.raises(ValueError, match="stored as bigint"):
        table.append(spark.range(1).selectExpr("'text' AS id"), "third")


def make_versioned_df(spark, num_rows: int, version: int):
    return spark.range(num_rows).withColumn("version", lit(version))


def test_keyed_table_is_plain_parquet_with_one_row_per_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], ["version"])
    for batch_id, (num_rows, version) in enumerate(
        [(0, 0), (3, 5), (4, 1), (1, 9), (2, 7)]
    ):
        table.upsert(make_versioned_df(spark, num_rows, version), str(batch_id))
    assert not table.upsert(make_versioned_df(spark, 9, 99), "0")
    expected = [(0, 9), (1, 7), (2, 5), (3, 1)]
    assert (
        collect_sorted_rows(table.current())
        == collect_sorted_rows(spark.read.parquet(str(tmp_path)), "id", "version")
        == expected
    )
    assert len(read_parquet_rows(tmp_path)) == 4
    assert BatchTable(spark, str(tmp_path)).applied() == ["0", "1", "2", "3", "4"]


def test_upsert_rewrites_only_affected_buckets_and_bucket_count_scales_with_size(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["id"], ["version"])
    with session_settings(spark, {TABLE_BUCKETS: 3}):
        table.upsert(make_versioned_df(spark, 100, 0), "first")
        files_before = list_data_files(tmp_path)
        table.upsert(make_versioned_df(spark, 1, 1), "second")
        assert (
            len(files_before - list_data_files(tmp_path)) == 1
            and len(files_before) == len(table.batches()) == 3
        )
        with session_settings(
            spark,
            {
                BUCKET_BYTES: sum(
                    path.stat().st_size for path in list_data_files(tmp_path)
                )
                // 5
            },
        ):
            table.upsert(make_versioned_df(spark, 1, 2), "third")
    assert len(table.batches()) == 6
    assert sorted(collect_sorted_rows(table.current())) == [
        (0, 2),
        *((n, 0) for n in range(1, 100)),
    ]


def test_bucket_count_fits_large_initial_load_and_never_decreases(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], ["version"])
    with session_settings(spark, {TABLE_BUCKETS: 1, BUCKET_BYTES: 10_000}):
        table.upsert(make_versioned_df(spark, 10_000, 0), "first")
    files_before = list_data_files(tmp_path)
    with session_settings(spark, {TABLE_BUCKETS: 1}):
        table.upsert(make_versioned_df(spark, 1, 1), "second")
    assert (
        len(files_before - list_data_files(tmp_path)) == 1
        and len(table.batches()) == len(files_before) >= 4
    )
    assert table.current().selectExpr(
        "count(DISTINCT id)", "count(*)", "sum(version)"
    ).first() == (10_000, 10_000, 1)


@pytest.mark.parametrize("next_batch", ["stopped", "another"])
def test_crash_during_bucket_rewrite_loses_no_rows(spark, tmp_path, next_batch):
    table = KeyedTable(spark, str(tmp_path), ["id"], ["version"])
    table.upsert(make_versioned_df(spark, 50, 0), "first")
    with stopped_while_replacing():
        table.upsert(make_versioned_df(spark, 3, 1), "stopped")
    expected = [(n, int(n < 3)) for n in range(50)]
    assert sorted(collect_sorted_rows(table.current())) == expected

    assert table.upsert(make_versioned_df(spark, 1, 1), next_batch) == (
        next_batch == "another"
    )
    assert (
        sorted((row["id"], row["version"]) for row in read_parquet_rows(tmp_path))
        == expected
    )
