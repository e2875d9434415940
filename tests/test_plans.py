"""Tests for query plan properties that matter at scale but are not visible in the results."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, spark_partition_id

import widthwise as ww
from tests.support import collect_sorted_rows, session_settings
from widthwise.concurrency import spread
from widthwise.layout import Field, Layout, RecordType
from widthwise.operators.bloom import BloomFilter
from widthwise.operators.feed_layers import FeedLayers
from widthwise.operators.lookup import LookupTable
from widthwise.operators.neighbours import with_previous_row
from widthwise.operators.ranking import with_running_total
from widthwise.plans.document_export import export_gold, render_documents
from widthwise.plans.incremental_ingest import IncrementalIngest
from widthwise.plans.lake import Lake
from widthwise.plans.quality_gate import publish_passing_files
from widthwise.plans.quarantine import Quarantine, load_with_quarantine
from widthwise.plans.rollback import RevocableLoads
from widthwise.profiling.layout_detection import detect_layouts
from widthwise.quality.rule_changes import preview_successors
from widthwise.quality.rule_reports import rank_invalid_values
from widthwise.settings import BROADCAST_BYTES, FILTER_BYTES, ROWS_PER_TASK
from widthwise.sources import storage
from widthwise.sources.batch_table import BatchTable
from widthwise.sources.layout_files import read_catalog
from widthwise.sources.tables import read_table
from widthwise.streaming.layers import StreamingLayers

# HotSpot does not JIT-compile methods above this size, and interpreting them is several times slower.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture(scope="module")
def feed(spark, sample_dir) -> ww.Feed:
    return ww.Feed(
        read_table(spark, sample_dir, "feed_lines"), read_catalog(spark, sample_dir)
    )


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            df.select("*").explain(mode=mode)
        return capsys.readouterr().out

    return explain


def feed_to_documents(feed: ww.Feed) -> DataFrame:
    layers = FeedLayers(feed.catalog)
    return layers.documents(
        layers.silver(layers.bronze(feed.records_in_use(), ww.RunStamp()))
    )


def text_to_bronze(feed: ww.Feed) -> DataFrame:
    lines = feed.lines.selectExpr("line_text AS value")
    return ww.bronze(lines, feed.catalog[1].record_type(), ww.RunStamp())


@pytest.mark.parametrize("build", [feed_to_documents, text_to_bronze, render_documents])
def test_layers_use_single_scan_without_shuffle_or_python_udfs(feed, plan_of, build):
    plan = plan_of(build(feed))
    assert plan.count("FileScan") == 1
    assert not re.search(
        r"(?<!Broadcast)Exchange \w*[pP]artition|NestedLoop|Cartesian|Python|Arrow",
        plan,
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda feed: feed.records().loaded().members(typed=True),
        lambda feed: feed.records().with_verdict().members("member_id"),
        lambda feed: feed.records().violations(),
        preview_successors,
        text_to_bronze,
        render_documents,
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(feed, plan_of, build):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(build(feed), "codegen")
    )
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


@pytest.fixture(scope="module")
def mixed(feed) -> ww.Feed:
    """Return a feed with a typical layout for most lines and a 500-field layout for about a tenth."""
    wide_layout = Layout(
        (RecordType(tuple(Field(f"flag{n}", n + 1, 1) for n in range(500))),)
    )
    lines = feed.lines.where("line_id % 20 = 0").withColumn(
        "layout_id", expr("IF(line_id % 200 = 0, 999, 1)")
    )
    return ww.Feed(lines, {1: feed.catalog[1], 999: wide_layout})


def test_wide_layout_adds_no_columns_to_narrow_layouts(spark, mixed, plan_of, tmp_path):
    lines = mixed.lines
    narrow_columns = mixed.catalog[1].record_type().names
    layers = FeedLayers(mixed.catalog)
    narrow_records, _ = layers.split(mixed.records_in_use())
    plan = plan_of(layers.bronze(narrow_records, ww.RunStamp()), "formatted")
    assert (
        f"_position_{len(narrow_columns) - 1}#" in plan
        and f"_position_{len(narrow_columns)}#" not in plan
        and "flag" not in plan
    )

    lake = Lake(spark, str(tmp_path), mixed.catalog)
    collection = ww.FolderCollection(spark, f"{tmp_path}/c")
    export_gold(mixed, lake, collection, ww.RunStamp())
    assert (
        spark.read.parquet(f"{tmp_path}/gold/layout_id=1").columns[
            -len(narrow_columns) :
        ]
        == narrow_columns
    )
    assert (
        lake.read("gold").where("flag499 IS NOT NULL").count()
        == lines.where("layout_id = 999").count()
        > 0
    )
    expected_df = layers.documents(layers.typed(mixed.records().loaded()))
    assert (
        collect_sorted_rows(collection.read(), *expected_df.columns)
        == collect_sorted_rows(render_documents(mixed))
        == collect_sorted_rows(expected_df)
    )


def test_feed_is_read_once_for_multiple_layout_groups(spark, tmp_path):
    catalog = {
        n: Layout(
            (RecordType(tuple(Field(f"f{n}_{pos}", pos, 1) for pos in range(1, 41))),)
        )
        for n in range(5)
    }
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    lines = spark.range(50, numPartitions=2).selectExpr(
        "id AS line_id", "id % 5 AS layout_id", "hex(id) AS line_text"
    )
    lake = Lake(spark, str(tmp_path), catalog)
    lake.write_bronze(
        ww.Feed(lines.mapInArrow(count_rows, lines.schema), catalog).records(),
        ww.RunStamp(),
    )
    assert rows_read.value == 50 and len(lake.layers.groups(catalog)) == 5
    first_fields = lake.read("bronze").selectExpr(
        "line_id", "array(f0_1, f1_1, f2_1, f3_1, f4_1)[int(layout_id)]"
    )
    assert dict(first_fields.collect()) == {n: f"{n:X}"[0] for n in range(50)}


def make_file_listing(feed: ww.Feed) -> DataFrame:
    return feed.lines.selectExpr("file_id", "int(NULL) AS declared_lines").distinct()


def load_incrementally(spark, feed: ww.Feed, root: str) -> DataFrame:
    ingest = IncrementalIngest(spark, root)
    ingest.run(feed, make_file_listing(feed), 1)
    return ingest.silver.read()


def load_stream_batch(spark, feed: ww.Feed, root: str) -> DataFrame:
    job = StreamingLayers(
        spark, root, feed.catalog, ww.FolderCollection(spark, f"{root}/collection")
    )
    job.lasting_id = lambda: "test"
    job.write(feed.lines, 0)
    assert (
        job.collection.read().where("json_text IS NOT NULL").count()
        == job.gold.read().count()
    )
    return job.gold.read()


def load_revocably(spark, feed: ww.Feed, root: str) -> DataFrame:
    loads = RevocableLoads(spark, root, feed.catalog)
    loads.load(feed, ww.RunStamp())
    return loads.silver.read()


def load_through_gate(spark, feed: ww.Feed, root: str) -> DataFrame:
    clean_feed = ww.Feed(
        feed.records().loaded().frame.select(*feed.lines.columns), feed.catalog
    )
    publish_passing_files(clean_feed, make_file_listing(feed), root)
    return Lake(spark, root, feed.catalog).read("silver")


def load_beside_quarantine(spark, feed: ww.Feed, root: str) -> DataFrame:
    silver = BatchTable(spark, f"{root}/silver")
    load_with_quarantine(
        feed, silver, Quarantine(spark, f"{root}/quarantine"), ww.RunStamp()
    )
    return silver.read()


@pytest.mark.parametrize(
    "load",
    [
        load_incrementally,
        load_stream_batch,
        load_revocably,
        load_through_gate,
        load_beside_quarantine,
    ],
)
def test_every_load_parses_and_stores_wide_layout_separately(
    spark, mixed, plan_of, tmp_path, monkeypatch, load
):
    written_dfs = []
    original_overwrite = storage.overwrite
    narrow_columns = mixed.catalog[1].record_type().names

    def spy_overwrite(df, *args, **kwargs):
        written_dfs.append(df)
        original_overwrite(df, *args, **kwargs)

    monkeypatch.setattr(storage, "overwrite", spy_overwrite)
    stored_df = load(spark, mixed, str(tmp_path))

    plans = [
        plan_of(df, "formatted")
        for df in written_dfs
        if narrow_columns[0] in df.columns
    ]
    assert plans and not any(
        "flag" in plan or f"_position_{len(narrow_columns)}#" in plan for plan in plans
    )
    columns_per_file = [
        set(pq.read_schema(path).names) for path in tmp_path.rglob("part-*.parquet")
    ]
    assert not any({narrow_columns[0], "flag0"} <= names for names in columns_per_file)
    compared_columns = ["line_id", *narrow_columns, "flag0", "flag499"]
    expected_df = FeedLayers(mixed.catalog).typed(mixed.records().loaded())
    assert collect_sorted_rows(stored_df, *compared_columns) == collect_sorted_rows(
        expected_df, *compared_columns
    )


def test_running_total_continues_across_range_partitions(spark, as_if_large):
    totals = with_running_total(spark.range(100), [desc("id")], col("id"), "total")
    assert dict(totals.collect()) == {n: sum(range(n, 100)) for n in range(100)}


def test_invalid_value_ranking_pushes_down_filters_columns_and_limit(feed, plan_of):
    plan = plan_of(rank_invalid_values(feed.records()), "formatted")
    assert "In(layout_id" in re.search(r"PushedFilters: .*", plan)[0]
    assert "ReadSchema: struct<sender:string,layout_id:bigint,line_text:string>" in plan
    assert re.search(r"row_number\(\), 10, Partial", plan)


@pytest.mark.parametrize(
    ("rows", "files", "is_spread"), [(10**5, 1, True), (10**5, 8, False), (9, 1, False)]
)
def test_repartitions_large_input_with_few_splits(
    spark, tmp_path, monkeypatch, rows, files, is_spread
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    df = spark.range(rows, numPartitions=files).selectExpr(
        "id", "sha1(string(id)) AS text"
    )
    scan_df = storage.write_layer(df, f"{tmp_path}/a b%20c")
    with session_settings(spark, {"spark.sql.files.minPartitionNum": files}):
        assert (spread(scan_df, "id") is not scan_df) == is_spread


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_splits_skewed_keys_and_matches_plain_join(
    spark, as_if_large, how
):
    df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(0, 3000, 7).selectExpr("id AS key", "-id AS found")
    with session_settings(
        spark, {ROWS_PER_TASK: 20, "spark.sql.shuffle.partitions": 16}
    ):
        joined_df = LookupTable(lookup_df, ["key"]).join(df, ["id"], how)
        rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )
    assert collect_sorted_rows(
        LookupTable(lookup_df, ["key"]).join_sparse(df, ["id"], how)
    ) == collect_sorted_rows(joined_df)
    assert (
        max(sum(row.task == partition_id for row in rows) for partition_id in range(16))
        < 400
    )


@pytest.mark.parametrize(("limit", "most_strangers"), [(10**6, 0.01), (4096, 0.12)])
def test_bloom_filter_has_no_false_negatives_few_false_positives_and_no_shuffle(
    spark, plan_of, limit, most_strangers
):
    with session_settings(spark, {FILTER_BYTES: limit}):
        bloom = BloomFilter(spark.range(5000).selectExpr("int(id) AS id"), 5000)
    marked_df = bloom.mark(spark.range(105_000), "passes")
    true_positives, false_positives = marked_df.selectExpr(
        "count_if(passes AND id < 5000)", "count_if(passes AND id >= 5000)"
    ).first()
    assert (
        true_positives == 5000
        and false_positives < most_strangers * 100_000
        and 8 * bloom.n_words <= limit
    )
    assert "hashpartitioning" not in plan_of(marked_df)


@pytest.mark.parametrize(
    ("how", "limit"),
    [("inner", 0), ("left", 200), ("left_semi", 200), ("left_anti", 200)],
)
def test_dense_lookup_broadcasts_most_frequent_keys_and_matches_plain_join(
    spark, as_if_large, how, limit
):
    df = spark.range(900).selectExpr(
        "id", "CASE WHEN id % 3 > 0 THEN id % 4 WHEN id > 30 THEN id END AS key"
    )
    lookup_df = spark.range(600).selectExpr("id AS key", "repeat('x', 18) AS payload")
    with session_settings(spark, {BROADCAST_BYTES: limit}):
        lookup = LookupTable(lookup_df, ["key"])
        joined_df = lookup.join_dense(df, ["id"], how)
        expected_df = df.join(lookup_df, "key", how)
        assert joined_df.columns == expected_df.columns and collect_sorted_rows(
            joined_df
        ) == collect_sorted_rows(expected_df)
        # Each lookup row has a measured size of 50 bytes.
        assert collect_sorted_rows(lookup._most_used(df), "key") == [
            (key,) for key in range(limit // 50)
        ]


def test_lookup_is_broadcast_only_when_measured_size_fits_threshold(spark):
    lookup_df = spark.range(100).selectExpr("id", "array(repeat('x', 1000)) AS payload")
    for threshold, expected in ((200_000, True), (50_000, False)):
        with session_settings(spark, {BROADCAST_BYTES: threshold}):
            assert LookupTable(lookup_df, ["id"]).fits_broadcast == expected


def test_previous_row_matches_lag_across_partitions(spark, as_if_large):
    df = spark.range(500).selectExpr(
        "IF(id % 10 = 0, id % 30, 15) AS key", "id AS step"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": 9}):
        actual_df = with_previous_row(df, ["key"], ["step"]).select(
            "key", "step", "previous.step"
        )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        df.selectExpr("*", "lag(step) OVER (PARTITION BY key ORDER BY step)")
    )


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(
    spark, monkeypatch
):
    assert storage.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(spark, "x")


def test_layout_detection_scans_once_and_shuffles_once_per_grouping(feed, plan_of):
    plan = plan_of(detect_layouts(feed))
    assert plan.count("FileScan") == 1 and plan.count("Exchange hashpartitioning") == 2
    assert not re.search("NestedLoop|Cartesian|SortMergeJoin", plan)
