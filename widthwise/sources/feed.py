"""The input feed: raw lines tagged with a layout ID, and the layout catalog used to parse them."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from widthwise.concurrency import spread
from widthwise.layout import Catalog, get_first_record_types, get_successor_ids
from widthwise.operators.records import Records
from widthwise.sources import storage
from widthwise.sources.layout_files import read_catalog
from widthwise.sources.tables import read_table
from widthwise.sources.text_files import scan_lines


@dataclass(frozen=True)
class Feed:
    """``lines`` is a batch or streaming DataFrame with at least ``layout_id`` and ``line_text``.

    ``all_in_use`` indicates that the catalog is already filtered to the layouts used by these lines.
    """

    lines: DataFrame
    catalog: Catalog
    all_in_use: bool = False

    def all_lines(self) -> Records:
        """Return all lines, including those without a valid layout."""
        return Records.from_lines(self.lines, get_first_record_types(self.catalog))

    def records(self) -> Records:
        """Return the lines with a valid layout, parsed using its first record type."""
        return self.all_lines().known()

    def records_in_use(self) -> Records:
        """Return the records with unused record types pruned."""
        return self.records() if self.all_in_use else self.records().in_use()

    def unread(self) -> DataFrame:
        """Return the lines whose layout is missing, unknown or invalid."""
        return self.lines.where(~self.all_lines().is_known())

    def under_successors(self) -> Records:
        """Return the lines whose layout has a valid successor, using the successor's fields and rules.

        Values are still extracted at the old layout's offsets and are mapped by field name.
        """
        current_types = get_first_record_types(self.catalog)
        successor_types = {
            old_id: current_types[new_id].at_offsets_of(current_types[old_id])
            for old_id, new_id in get_successor_ids(self.catalog).items()
        }
        return Records.from_lines(self.lines, successor_types).known()

    def successor_id(self) -> Column:
        """Return the ID of the valid successor to each line's layout, or null if there is none."""
        entries_sql = ", ".join(
            f"{old_id}L, {new_id}L"
            for old_id, new_id in get_successor_ids(self.catalog).items()
        )
        return expr(
            f"try_element_at(CAST(map({entries_sql}) AS MAP<BIGINT, BIGINT>), layout_id)"
        )


def read_feed(spark: SparkSession, data_dir: str, num_chunks: int = 1) -> Feed:
    """Read the feed in ``data_dir`` for processing in ``num_chunks`` sequential chunks."""
    lines_df = spread(
        read_table(spark, data_dir, "feed_lines"), "line_id", parts=num_chunks
    )
    return Feed(lines_df, read_catalog(spark, data_dir))


def list_layout_folders(spark: SparkSession, path: str) -> dict[int, str]:
    """Map layout IDs to their ``layout_id=<id>`` partition directories directly under ``path``."""
    matches = (
        re.fullmatch(r"layout_id=(-?[0-9]+)", name)
        for name in storage.list_names(spark, path)
    )
    return {int(match[1]): f"{path}/{match[0]}" for match in matches if match}


def read_text_feed(
    spark: SparkSession,
    path: str,
    catalog: Catalog,
    charset: str = "UTF-8",
    places: bool = False,
) -> Feed:
    """Read a feed from the text files in the ``layout_id=<id>`` directories directly under ``path``.

    The layouts in use are inferred from the directory names, so the files are scanned only once.
    """
    layout_dirs = list_layout_folders(spark, path)
    lines_df = scan_lines(
        spark, path, charset, "layout_id bigint", places
    ).withColumnRenamed("value", "line_text")
    return Feed(
        lines_df,
        {key: layout for key, layout in catalog.items() if key in layout_dirs},
        all_in_use=True,
    )
