"""Tests that results are unchanged when tasks fail midway, as on executor loss, and are retried."""

import json
import sys
import uuid
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pytest
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

import widthwise as ww
from tests.support import collect_sorted_rows
from widthwise.identity.clusters import PERSON_IDENTIFIERS, cluster_members
from widthwise.plans.document_export import export_gold, render_documents
from widthwise.plans.lake import Lake
from widthwise.quality.deliveries import find_resent_files
from widthwise.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fail_on_first_attempt() -> None:
    if TaskContext.get().attemptNumber() == 0:
        raise OSError("made-up loss of an executor")


def unreliable(table: DataFrame) -> DataFrame:
    """Return the same rows, but make each task's first attempt fail after emitting partial output."""

    def yield_with_failure(batches):
        for batch in batches:
            midpoint = batch.num_rows // 2
            yield batch.slice(0, midpoint)
            fail_on_first_attempt()
            yield batch.slice(midpoint)

    return table.mapInArrow(yield_with_failure, table.schema)


class FlakyDatabase:
    """Fake database that stores one file per document and fails after inserting on a task's first attempt."""

    def __init__(self, folder: Path):
        self.folder = folder

    def insert_many(self, documents):
        for document in documents:
            (
                self.folder
                / f"{document['id']}-{document.get('_id', uuid.uuid4().hex)}"
            ).write_text(json.dumps(document))
        fail_on_first_attempt()

    def delete_many(self, query):
        for key in query["$or"]:
            for path in self.folder.glob(f"{key['id']}-*"):
                if path.name.split("-")[1] not in query["_id"]["$nin"]:
                    path.unlink()


@contextmanager
def open_database(folder: Path):
    yield FlakyDatabase(folder)


def test_load_writes_and_counts_each_record_exactly_once(spark, odd_dir, tmp_path):
    feed = ww.read_feed(spark, odd_dir)
    lake = Lake(spark, str(tmp_path), feed.catalog)
    collection = ww.FolderCollection(spark, f"{tmp_path}/c")
    exported_count = export_gold(
        ww.Feed(unreliable(feed.lines), feed.catalog), lake, collection, ww.RunStamp()
    )

    expected = collect_sorted_rows(render_documents(feed), "line_id", "json_text")
    assert collect_sorted_rows(lake.read("bronze"), "line_id") == collect_sorted_rows(
        feed.records().frame, "line_id"
    )
    assert collect_sorted_rows(
        collection.read(), "line_id", "json_text"
    ) == expected and exported_count == len(expected)


def test_export_count_excludes_documents_from_failed_attempts(spark, tmp_path):
    collection = ww.FolderCollection(spark, str(tmp_path))
    documents_df = unreliable(ww.to_documents(spark.range(100, numPartitions=2)))
    assert (
        collection.append(documents_df, ww.RunStamp())
        == collection.read().count()
        == 100
    )


@pytest.mark.parametrize(
    ("table", "job"),
    [
        ("feed_lines", find_resent_files),
        ("enrollments", lambda df: cluster_members(df, PERSON_IDENTIFIERS)),
    ],
)
def test_jobs_with_materialized_steps_return_same_rows_after_retry(
    spark, odd_dir, as_if_large, table, job
):
    df = read_table(spark, odd_dir, table)
    assert (
        collect_sorted_rows(job(unreliable(df))) == collect_sorted_rows(job(df)) != []
    )


@pytest.mark.parametrize(("keyed", "copies"), [(True, 0), (False, 2 * 5)])
def test_retry_creates_duplicates_on_client_append_but_not_upsert(
    spark, tmp_path, keyed, copies
):
    collection = ww.ClientCollection(partial(open_database, tmp_path), batch_size=5)
    documents_df = ww.to_documents(spark.range(40, numPartitions=2))
    assert (
        collection.upsert(documents_df, ["id"])
        if keyed
        else collection.append(documents_df)
    ) == 40
    stored_ids = [json.loads(path.read_text())["id"] for path in tmp_path.iterdir()]
    assert set(stored_ids) == set(range(40)) and len(stored_ids) == 40 + copies


def test_write_runs_in_final_stage_so_completed_tasks_are_not_recomputed(
    spark, tmp_path
):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        ww.write_documents(
            spark.range(8, numPartitions=2), partial(open_database, tmp_path)
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(tmp_path.name))
    assert [len(job.stageIds) for job in jobs] == [1]


def test_client_upsert_raises_when_speculation_is_enabled(spark, tmp_path, monkeypatch):
    documents_df = ww.to_documents(spark.range(1))
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: "true")
    with pytest.raises(RuntimeError, match="spark.speculation"):
        ww.ClientCollection(partial(open_database, tmp_path)).upsert(
            documents_df, ["id"]
        )
    assert list(tmp_path.iterdir()) == []
