"""Roll back bad deliveries after loading and restore each member's previous record in the serving table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, count

from widthwise.concurrency import run_concurrently
from widthwise.functions.text import all_non_empty
from widthwise.layout import Catalog
from widthwise.members import FEED_ORDER
from widthwise.operators.feed_layers import FeedLayers
from widthwise.operators.layers import RunStamp
from widthwise.operators.lookup import LookupTable, join_lookup
from widthwise.operators.newest import newest
from widthwise.sources import storage
from widthwise.sources.batch_table import BatchTable, KeyedTable, merge_by_key
from widthwise.sources.feed import Feed, read_feed
from widthwise.sources.tables import read_table

_COVERAGE_COLUMNS = ["group_id", "plan", "effective_date", "termination_date"]


class RevocableLoads:
    """Manages bronze, silver, a serving table of each member's latest record, and a persistent withdrawal log.

    Bronze retains withdrawn records. A withdrawal logs its files first, then reconciles silver and
    the serving table with the log, so an interrupted withdrawal is completed by the next one.
    """

    def __init__(self, spark: SparkSession, root: str, catalog: Catalog):
        self.spark = spark
        self.layers = FeedLayers(catalog)
        self.bronze, self.silver, self.withdrawn = (
            BatchTable(spark, f"{root}/{name}")
            for name in ("bronze", "silver", "withdrawn")
        )
        self.serving = KeyedTable(spark, f"{root}/serving", ["member_id"], FEED_ORDER)

    def load(self, feed: Feed, stamp: RunStamp) -> None:
        """Append a delivery. Previously withdrawn files are written to bronze only."""
        batch_id = f"load-{stamp.run_id}"
        self.bronze.append(
            self.layers.bronze_groups(feed.records_in_use(), stamp), batch_id
        )
        with storage.releasing_steps(self.spark):
            bronze_df = self.bronze.read(batch_id)
            if self.withdrawn.applied():
                bronze_df = join_lookup(
                    bronze_df,
                    self._withdrawn_files(),
                    ["file_id"],
                    ["line_id"],
                    "left_anti",
                )
            latest_df = newest(
                self.members(self.layers.silver(bronze_df)), ["member_id"], FEED_ORDER
            )
            run_concurrently(
                self.spark,
                [
                    lambda: self.silver.append(
                        self.layers.silver_groups(bronze_df), batch_id
                    ),
                    lambda: self.serving.upsert(latest_df, batch_id),
                ],
            )

    def withdraw(self, files_df: DataFrame) -> None:
        """Roll back silver and the serving table as if these ``file_id`` values had never been loaded."""
        with storage.releasing_steps(self.spark):
            new_files_df = (
                files_df.select("file_id")
                .distinct()
                .join(self._withdrawn_files(), "file_id", "left_anti")
            )
            new_files_df, file_count = storage.materialize_with_metric(
                new_files_df.dropna(), count("*")
            )
            if file_count:
                self.withdrawn.append(
                    new_files_df, f"withdrawal-{len(self.withdrawn.applied())}"
                )
            applied_batches = self.serving.applied()
            for batch_id in self.withdrawn.applied():
                if batch_id not in applied_batches:
                    self._take_back(
                        LookupTable(
                            self.withdrawn.read(batch_id).select("file_id"), ["file_id"]
                        ),
                        batch_id,
                    )

    def members(self, silver_df: DataFrame) -> DataFrame:
        """Return the rows with a non-empty ``member_id``, with typed member columns."""
        member_exprs = self.layers.member_sql(silver_df).values()
        return silver_df.selectExpr(*member_exprs, "file_id", *FEED_ORDER).where(
            all_non_empty("member_id")
        )

    def _withdrawn_files(self) -> DataFrame:
        return self.withdrawn.read(if_new="file_id bigint").select("file_id")

    def _take_back(self, withdrawn_files: LookupTable, batch_id: str) -> None:
        """Rewrite the silver batches containing these files and the serving buckets of the affected members."""
        if not self.silver.schema():
            return
        if self.silver.needs(batch_id):
            withdrawn_df = withdrawn_files.join(
                self.silver.read(), ["line_id"], "left_semi"
            )
            affected_batches = sorted(withdrawn_df.agg(collect_set("batch")).first()[0])
            retained_df = withdrawn_files.join(
                self.silver.read(affected_batches), ["line_id"], "left_anti"
            )
            self.silver.rewrite(
                self.layers.apart(retained_df), batch_id, affected_batches
            )

        def restore_previous_records(
            serving_df: DataFrame, members_df: DataFrame
        ) -> DataFrame:
            affected_members = LookupTable(members_df, ["member_id"])
            remaining_df = affected_members.join(
                self.members(self.silver.read()), ["line_id"], "left_semi"
            )
            unaffected_df = affected_members.join(serving_df, ["line_id"], "left_anti")
            return unaffected_df.unionByName(
                newest(remaining_df, ["member_id"], FEED_ORDER)
            )

        if self.serving.needs(batch_id) and self.serving.schema():
            affected_df = withdrawn_files.join(
                self.serving.current(), ["line_id"], "left_semi"
            ).select("member_id")
            merge_by_key(
                self.serving,
                ["member_id"],
                affected_df,
                batch_id,
                restore_previous_records,
            )


def find_line_count_mismatches(
    manifest_df: DataFrame, lines_df: DataFrame
) -> DataFrame:
    """Return the manifest files whose declared line count differs from the number of lines received."""
    counts_df = manifest_df.join(lines_df.groupBy("file_id").count(), "file_id", "left")
    return counts_df.where("declared_lines != coalesce(count, 0)").select("file_id")


def compare_serving(snapshot_df: DataFrame, loads: RevocableLoads) -> DataFrame:
    """Compare each member in an earlier snapshot with the serving table and count their remaining silver rows."""
    silver_counts_df = (
        loads.members(loads.silver.read())
        .groupBy("member_id")
        .agg(count("*").alias("silver_rows"))
    )
    return (
        snapshot_df.selectExpr("member_id", "line_id AS old_line_id")
        .join(
            loads.serving.current().select("member_id", "line_id", *_COVERAGE_COLUMNS),
            "member_id",
            "left",
        )
        .join(silver_counts_df, "member_id", "left")
        .selectExpr(
            "* EXCEPT (silver_rows)",
            "CASE WHEN line_id IS NULL THEN 'removed' WHEN line_id = old_line_id THEN 'kept' "
            "ELSE 'restored' END AS action",
            "coalesce(silver_rows, 0) AS silver_rows",
        )
    )


@storage.keeps_only_result
def load_rollback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the feed in ``data_dir``, roll back files with line count mismatches, and report the effect per member."""
    feed = read_feed(spark, data_dir)
    loads = RevocableLoads(
        spark, output or storage.new_scratch_path(spark, "rollback"), feed.catalog
    )
    loads.load(feed, RunStamp("feed"))
    snapshot_df = storage.materialize(
        loads.serving.current().select("member_id", "line_id")
    )
    loads.withdraw(
        find_line_count_mismatches(
            read_table(spark, data_dir, "feed_files"), feed.lines
        )
    )
    return compare_serving(snapshot_df, loads)
