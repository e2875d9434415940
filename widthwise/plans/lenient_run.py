"""Load lines with malformed legacy layouts, logging and skipping unparseable rules.

All other jobs reject such layouts. This job is for migrating legacy feeds and reports what each layout
would load. Lines without a layout ID are validated against every accepted layout.
"""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from widthwise.concurrency import run_concurrently, spread
from widthwise.operators.layers import RunStamp, verdict_counts
from widthwise.plans.layers_by_type import validate_lines, write_type_layers
from widthwise.sources import storage
from widthwise.sources.constants import create_constant_table
from widthwise.sources.layout_files import LenientParseResult, load_lenient_catalog
from widthwise.sources.tables import read_table

log = logging.getLogger(__name__)


def run_leniently(
    lines: DataFrame,
    parse_results: Mapping[int, LenientParseResult],
    root: str,
    stamp: RunStamp,
) -> DataFrame:
    """Write ``layout-<id>/bronze`` and ``silver`` for each accepted layout and return a summary of all layouts."""
    spark, record_types = lines.sparkSession, {}
    for layout_id, result in parse_results.items():
        if result.refusal:
            log.error("layout %d is refused: %s", layout_id, result.refusal)
        else:
            record_types[layout_id] = result.record_type

    accepted_ids_sql = (
        f"CAST(array({', '.join(map(str, record_types))}) AS ARRAY<BIGINT>)"
    )
    candidates_df = lines.where(
        f"layout_id IS NULL OR array_contains({accepted_ids_sql}, layout_id)"
    ).selectExpr(
        "line_id",
        "file_id",
        "line_text",
        f"explode(IF(layout_id IS NULL, {accepted_ids_sql}, array(layout_id))) AS type_key",
    )
    validated_df, _ = validate_lines(candidates_df, record_types)
    widest_first = sorted(record_types.items(), key=lambda item: -len(item[1].fields))
    write_layers = partial(write_type_layers, validated_df, stamp=stamp)
    run_concurrently(
        spark,
        [
            partial(write_layers, key, record_type, f"{root}/layout-{key}")
            for key, record_type in widest_first
        ],
    )

    layout_status_df = create_constant_table(
        spark,
        [
            (key, bool(result.refusal), list(result.skipped_fields))
            for key, result in parse_results.items()
        ],
        "layout_id bigint, refused boolean, skipped_fields array<int>",
    )
    counts_df = validated_df.groupBy(col("type_key").alias("layout_id")).agg(
        *verdict_counts()
    )
    return layout_status_df.join(broadcast(counts_df), "layout_id", "left").fillna(
        0, counts_df.columns[1:]
    )


@storage.keeps_only_result
def lenient_layout_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the rejection status, skipped rules and validation counts for each layout in ``data_dir``."""
    parse_results = load_lenient_catalog(read_table(spark, data_dir, "layout_files"))
    lines = spread(read_table(spark, data_dir, "feed_lines"), "line_id")
    return run_leniently(
        lines,
        parse_results,
        output or storage.new_scratch_path(spark, "lenient"),
        RunStamp(),
    )
