"""Ingest files of fixed-length records without line terminators, tracking each record's source file and offset."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, decode, expr, lit, regexp_extract, when

from widthwise.concurrency import run_concurrently
from widthwise.functions.text import quoted
from widthwise.functions.verdicts import STATUS_COLUMN, REACTION_COLUMN
from widthwise.layout import Catalog
from widthwise.operators.layers import RunStamp, audit_trail
from widthwise.plans.lake import Lake
from widthwise.sources import storage
from widthwise.sources.feed import Feed, list_layout_folders
from widthwise.sources.fixed_blocks import read_fixed_blocks

log = logging.getLogger(__name__)

RECORD_LOCATION_COLUMNS = ["layout_id", "source_file", "record_no", "byte_offset"]
# A single-byte encoding, so a layout's width in characters equals the record length in bytes.
CHARSET = "ISO-8859-1"


class BlockIngest:
    """Writes a ``Lake``'s bronze and silver layers, the ``audit`` trail and any ``incomplete`` trailing records."""

    def __init__(self, spark: SparkSession, root: str, catalog: Catalog):
        self.spark = spark
        self.root = root
        self.catalog = catalog
        self.lake = Lake(spark, root, catalog)

    def run(self, landing_dir: str, stamp: RunStamp) -> None:
        """Overwrite all four tables from the files under the ``layout_id=<id>`` folders of ``landing_dir``.

        A folder without a valid layout cannot be split into records, so it is logged and left in place.
        """
        folders = list_layout_folders(self.spark, landing_dir)
        for layout_id in folders.keys() - self.catalog.keys():
            log.warning(
                "%s is not read, because it has no sound layout", folders[layout_id]
            )
        catalog = {
            key: layout for key, layout in self.catalog.items() if key in folders
        }
        record_lengths = {
            folders[key]: layout.record_type().width for key, layout in catalog.items()
        }
        layout_id = regexp_extract("source_file", ".*/layout_id=(-?[0-9]+)/", 1).cast(
            "long"
        )
        complete, incomplete = (
            read_fixed_blocks(self.spark, record_lengths, remainders).withColumn(
                "layout_id", layout_id
            )
            for remainders in (False, True)
        )
        lines = complete.select(
            *RECORD_LOCATION_COLUMNS, decode("record", CHARSET).alias("line_text")
        )
        self.lake.write_bronze(Feed(lines, catalog).records(), stamp)
        run_concurrently(
            self.spark,
            [
                self.lake.write_silver,
                lambda: storage.overwrite(
                    audit_trail(self.lake.read("bronze"), *RECORD_LOCATION_COLUMNS),
                    f"{self.root}/audit",
                ),
                lambda: storage.overwrite(incomplete, f"{self.root}/incomplete"),
            ],
        )

    def records(self) -> DataFrame:
        """Return each bronze record's source location, ``field_values`` in layout order, and verdict."""
        bronze = self.lake.read("bronze")
        layers = self.lake.layers

        def select_layout_group(layout_ids: list[int]) -> DataFrame:
            values = lit(None).cast("array<string>")
            for layout_id in layout_ids:
                columns = (
                    quoted(layers.columns[name])
                    for name in layers.record_types[layout_id].names
                )
                values = when(
                    col("layout_id") == layout_id, expr(f"array({', '.join(columns)})")
                ).otherwise(values)
            return layers.narrowed(bronze, layout_ids).select(
                *RECORD_LOCATION_COLUMNS,
                values.alias("field_values"),
                STATUS_COLUMN,
                REACTION_COLUMN,
            )

        return reduce(
            DataFrame.union,
            map(select_layout_group, layers.groups(self.lake.layout_ids())),
        )
