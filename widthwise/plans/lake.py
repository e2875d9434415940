"""Full loads of a feed with mixed layouts. Each load overwrites the existing layers."""

import json
import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from widthwise.concurrency import run_concurrently
from widthwise.functions.verdicts import (
    STATUS_COLUMN,
    REACTION_COLUMN,
    VIOLATIONS_COLUMN,
)
from widthwise.layout import Catalog
from widthwise.operators import layers
from widthwise.operators.feed_layers import FeedLayers
from widthwise.operators.layers import RunStamp
from widthwise.operators.records import Records
from widthwise.operators.slicing import SLICE_HELPER_COLUMNS
from widthwise.sources import storage
from widthwise.sources.collection import Collection
from widthwise.sources.feed import Feed, read_feed

log = logging.getLogger(__name__)

# Writing the lines partitioned by layout costs about as much as scanning them this many times.
MIN_SCANS_FOR_ROUTING = 3
_LAYOUT_PARTITION_COLUMNS = ("layout_id",)


class Lake:
    """Bronze, silver and gold layers under one root, each partitioned by ``layout_id``.

    A layer's ``_layer.json`` manifest records its schema and layouts. It is written last, so a layer
    without one is incomplete and cannot be read. Layouts of very different widths are written in
    separate groups, each with only its own columns.
    """

    def __init__(self, spark: SparkSession, root: str, catalog: Catalog):
        self.spark, self.root = spark, root
        self.layers = FeedLayers(catalog)

    def read(self, layer: str) -> DataFrame:
        schema = StructType.fromJson(self._description(layer)["schema"])
        return self.spark.read.schema(schema).parquet(f"{self.root}/{layer}")

    def layout_ids(self) -> list[int]:
        """Return the IDs of the layouts in the latest load."""
        return self._description("bronze")["layout_ids"]

    def ingest(self, feed: Feed, stamp: RunStamp) -> None:
        """Write bronze for the layouts in use and quarantine lines without a valid layout in ``unread``."""
        run_concurrently(
            self.spark,
            [
                lambda: self.write_bronze(feed.records_in_use(), stamp),
                lambda: storage.overwrite(feed.unread(), f"{self.root}/unread"),
            ],
        )

    def write_bronze(self, records: Records, stamp: RunStamp) -> None:
        """Write bronze with a partition for every record type in ``records``, even those with no rows."""
        with storage.releasing_steps(self.spark):
            self._write(
                "bronze",
                self.layers.bronze_groups(self._routed(records), stamp),
                list(records.record_types),
            )

    def write_silver(self) -> None:
        self._write(
            "silver",
            [self.layers.silver(df) for df in self._groups("bronze")],
            self.layout_ids(),
        )

    def write_silver_from(self, records: Records) -> None:
        """Write silver directly from records, for jobs that do not persist bronze."""
        with storage.releasing_steps(self.spark):
            self._write(
                "silver",
                self.layers.typed_groups(self._routed(records)),
                list(records.record_types),
            )

    def write_gold(self) -> None:
        self._write(
            "gold",
            [layers.gold(df) for df in self._groups("silver")],
            self.layout_ids(),
        )

    def export(
        self, collection: Collection, stamp: RunStamp, layout_id: int | None = None
    ) -> int:
        """Append gold to a collection, optionally filtered to one layout."""
        gold_dfs = self._groups("gold", None if layout_id is None else [layout_id])
        exported_count = collection.append(
            reduce(DataFrame.union, map(self.layers.documents, gold_dfs)), stamp
        )
        log.info("export finished: %d documents sent", exported_count)
        return exported_count

    def reload(
        self,
        records: Records,
        get_collection: Callable[[int], Collection],
        stamp: RunStamp,
    ) -> None:
        """Overwrite all three layers and append each layout's gold rows to its own collection."""
        self.write_bronze(records, stamp)
        self.write_silver()
        self.write_gold()
        run_concurrently(
            self.spark,
            [
                lambda layout_id=layout_id: self.export(
                    get_collection(layout_id), stamp, layout_id
                )
                for layout_id in records.record_types
            ],
        )

    def bronze_members(self) -> DataFrame:
        """Return the lineage columns, member columns and validation results from bronze."""
        bronze_df = self.read("bronze")
        return bronze_df.selectExpr(
            "layout_id",
            "_client AS client_name",
            "_record_type AS record_type",
            "_record_hash AS record_hash",
            *self.layers.member_sql(bronze_df, typed=False).values(),
            STATUS_COLUMN,
            REACTION_COLUMN,
            f"size({VIOLATIONS_COLUMN}) AS violation_count",
        )

    def numbered_audit(self) -> DataFrame:
        """Return each violation with its source file and line number. Requires input read with ``places``."""
        return layers.audit_trail_with_line_numbers(self.read("bronze"), "layout_id")

    def members(self, layer: str) -> DataFrame:
        """Return the ID columns and typed member columns from silver or gold."""
        df = self.read(layer)
        return df.selectExpr(
            "line_id", "layout_id", *self.layers.member_sql(df).values()
        )

    def _routed(self, records: Records) -> Records:
        """Stage lines partitioned by layout if there are many layout groups, so each scans only its own."""
        if len(self.layers.groups(records.record_types)) <= MIN_SCANS_FOR_ROUTING:
            return records
        lines = records.frame.drop(*SLICE_HELPER_COLUMNS)
        partitioned_df = storage.write_layer(
            lines,
            storage.new_step_path(self.spark),
            partition_by=_LAYOUT_PARTITION_COLUMNS,
        )
        return Records.from_lines(partitioned_df, records.record_types)

    def _description(self, layer: str) -> dict:
        path = f"{self.root}/{layer}/_layer.json"
        if not storage.exists(self.spark, path):
            raise FileNotFoundError(f"{self.root}/{layer} is missing or unfinished")
        return json.loads(storage.read_text(self.spark, path))

    def _groups(
        self, layer: str, layout_ids: list[int] | None = None
    ) -> list[DataFrame]:
        df = self.read(layer)
        groups = self.layers.groups(layout_ids or self.layout_ids())
        return [self.layers.narrowed(df, group) for group in groups]

    def _write(
        self, layer: str, group_dfs: list[DataFrame], layout_ids: list[int]
    ) -> None:
        path = f"{self.root}/{layer}"
        # The first group overwrites the layer. The rest write disjoint partitions, so they can run concurrently.
        storage.overwrite(group_dfs[0], path, partition_by=_LAYOUT_PARTITION_COLUMNS)
        run_concurrently(
            self.spark,
            [
                partial(
                    storage.overwrite_partitions, df, path, _LAYOUT_PARTITION_COLUMNS
                )
                for df in group_dfs[1:]
            ],
        )
        existing_names = storage.list_names(self.spark, path)
        for df, group in zip(group_dfs, self.layers.groups(layout_ids)):
            for layout_id in group:
                if (partition_dir := f"layout_id={layout_id}") not in existing_names:
                    storage.overwrite(
                        df.drop("layout_id").limit(0), f"{path}/{partition_dir}"
                    )
        schema = storage.merge_schemas(df.schema for df in group_dfs)
        manifest = {"schema": schema.jsonValue(), "layout_ids": layout_ids}
        storage.create_text_atomically(
            self.spark, f"{path}/_layer.json", json.dumps(manifest)
        )
        log.info("%s written: %s", layer, path)


def silver_layer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the feed into bronze, build silver from the persisted bronze layer and return its member columns."""
    feed = read_feed(spark, data_dir)
    lake = Lake(spark, output or storage.new_scratch_path(spark, "lake"), feed.catalog)
    lake.ingest(feed, RunStamp())
    lake.write_silver()
    return lake.members("silver")
