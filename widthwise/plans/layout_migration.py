"""Rewrite archived lines into the fixed-width format of their layout's successor."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from widthwise.layout import RecordType, get_first_record_types, get_successor_ids
from widthwise.operators.slicing import cut_sql
from widthwise.sources import storage
from widthwise.sources.constants import create_constant_table
from widthwise.sources.feed import Feed, read_feed

_MIGRATION_PLAN_SCHEMA = """layout_id bigint, successor_id bigint,
    pieces array<struct<start: int, size: int, skip: int, width: int>>,
    narrowed array<struct<start: int, size: int, width: int, name: string>>"""


def _plan_line_segments(
    source_type: RecordType, target_type: RecordType
) -> list[tuple[int, int, int, int]]:
    """Return the segments of the migrated line from left to right.

    Each segment is (source position, source length, characters to skip, output width). Where fields
    overlap, the first one listed takes precedence. Gaps become segments with a source length of zero.
    """
    field_pairs = list(
        zip(target_type.fields, target_type.at_offsets_of(source_type).fields)
    )
    boundaries = sorted(
        {
            1,
            *(f.position for f in target_type.fields),
            *(f.end + 1 for f in target_type.fields),
        }
    )
    segments = []
    for start, stop in pairwise(boundaries):
        candidates = (
            (source.position, source.length, start - target.position)
            for target, source in field_pairs
            if target.position <= start <= target.end
        )
        segments.append((*next(candidates, (1, 0, 0)), stop - start))
    return segments


def _find_narrowed_fields(
    source_type: RecordType, target_type: RecordType
) -> list[tuple[int, int, int, str]]:
    return [
        (source.position, source.length, target.length, target.name)
        for target, source in zip(
            target_type.fields, target_type.at_offsets_of(source_type).fields
        )
        if target.length < source.length
    ]


def migrate_lines(feed: Feed) -> DataFrame:
    """Return the migrated ``new_line`` and truncated field names for each line whose layout has a successor."""
    record_types = get_first_record_types(feed.catalog)
    migration_plans = [
        (
            old_id,
            new_id,
            _plan_line_segments(record_types[old_id], record_types[new_id]),
            _find_narrowed_fields(record_types[old_id], record_types[new_id]),
        )
        for old_id, new_id in get_successor_ids(feed.catalog).items()
    ]
    plans_df = create_constant_table(
        feed.lines.sparkSession, migration_plans, _MIGRATION_PLAN_SCHEMA
    )
    value_sql = cut_sql("p.start", "p.size")
    segment_sql = f"rpad(substring({value_sql}, p.skip + 1), p.width, ' ')"
    return (
        feed.under_successors()
        .frame.join(plans_df, "layout_id")
        .selectExpr(
            "line_id",
            "successor_id",
            f"array_join(transform(pieces, p -> {segment_sql}), '') AS new_line",
            f"filter(narrowed, p -> length({value_sql}) > p.width).name AS truncated_fields",
        )
    )


def layout_migration(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate the lines in ``data_dir``, writing ``lines`` keyed by ID and ``text`` partitioned by successor."""
    root = output or storage.new_scratch_path(spark, "migration")
    migrated_df = storage.write_layer(
        migrate_lines(read_feed(spark, data_dir)), f"{root}/lines"
    )
    text_df = migrated_df.select("successor_id", "new_line")
    storage.overwrite(text_df, f"{root}/text", "text", partition_by=("successor_id",))
    return migrated_df
