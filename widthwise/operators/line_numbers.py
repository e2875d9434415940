"""Compute exact line numbers for text files read in splits.

A task knows only the order of its own lines, so each line records its split's starting byte offset and its
position within the task. Once the lines are stored, the line counts per split give each split's line offset.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from widthwise.operators.lookup import join_lookup

POSITION_COLUMNS = ["_split", "_place"]


def with_scan_positions(scan_df: DataFrame) -> DataFrame:
    """Add ``POSITION_COLUMNS`` to a file scan. Must be called before any rows are filtered out."""
    return scan_df.withColumns(
        {
            "_split": col("_metadata.file_block_start"),
            "_place": monotonically_increasing_id(),
        }
    )


def with_line_numbers(df: DataFrame, stored_lines_df: DataFrame) -> DataFrame:
    """Replace ``POSITION_COLUMNS`` with each row's 1-based ``line_no`` in ``_source_file``.

    ``stored_lines_df`` must hold every line of those files from the same scan, as splits can differ between scans.
    """
    # The window stays small because it has only one row per split.
    offset_sql = "sum(lines) OVER (PARTITION BY _source_file ORDER BY _split) - lines"
    split_keys = ["_source_file", "_split"]
    splits_df = stored_lines_df.groupBy(*split_keys).agg(
        expr("count(*) AS lines"), expr("min(_place) AS first")
    )
    joined_df = join_lookup(
        df,
        splits_df.selectExpr(*split_keys, f"{offset_sql} + 1 - first AS _shift"),
        split_keys,
        ["_place"],
    )
    return joined_df.withColumn("line_no", expr("_place + _shift")).drop(
        *POSITION_COLUMNS, "_shift"
    )
