"""A single silver table for all layouts and their revisions, with additive schema evolution."""

from collections import defaultdict
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from widthwise.functions.text import literal, quoted
from widthwise.layout import Catalog, get_first_record_types
from widthwise.members import DATE_FIELDS
from widthwise.operators.layers import cast_dates
from widthwise.operators.lookup import join_lookup
from widthwise.operators.records import Records
from widthwise.operators.slicing import column_names
from widthwise.sources import storage
from widthwise.sources.batch_table import BatchTable
from widthwise.sources.feed import Feed, read_feed

_COLUMN_COUNTS_SCHEMA = (
    "STRUCT<column_name: STRING, first_file_date: DATE, known: LONG, empty: LONG>"
)


class EvolvingSilverTable:
    """Table of loaded records, appended in batches by roster date. Field names are stored in lower case."""

    def __init__(self, spark: SparkSession, path: str, catalog: Catalog):
        self.table = BatchTable(spark, path)
        self.record_types = {
            layout_id: record_type.with_fields(
                replace(f, name=f.name.lower()) for f in record_type.fields
            )
            for layout_id, record_type in get_first_record_types(catalog).items()
        }
        self.columns = column_names(
            name
            for record_type in self.record_types.values()
            for name in record_type.names
        )

    def append(self, feed: Feed) -> None:
        """Append the files that are not yet in the table, in roster date order.

        The stored ``file_id`` values act as the checkpoint, so an interruption cannot leave it out of sync with
        the data. Late-arriving files for a stored month are loaded and replayed files skipped. The feed is read once.
        """
        spark = self.table.spark
        table_version = len(self.table.applied())
        with storage.releasing_steps(spark):
            loaded_df, observation = (
                feed.records().loaded().frame.select(*feed.lines.columns),
                Observation(),
            )
            if table_version:
                stored_files_df = (
                    self.table.read().select("file_date", "file_id").distinct()
                )
                loaded_df = join_lookup(
                    loaded_df,
                    stored_files_df,
                    ["file_date", "file_id"],
                    ["line_id"],
                    "left_anti",
                )
            # Safe to collect: the set is bounded by the number of dates and catalog layouts.
            observed_df = loaded_df.observe(
                observation,
                expr("collect_set(struct(file_date, layout_id)) AS layouts"),
            )
            staged_df = storage.write_layer(
                observed_df, storage.new_step_path(spark), partition_by=("file_date",)
            )
            layouts_by_date = defaultdict(list)
            for day, layout_id in sorted(observation.get.get("layouts") or []):
                layouts_by_date[day].append(layout_id)
            self.table.append_each(
                {
                    f"{day}-{table_version}": self._roster(
                        staged_df.where(f"file_date = DATE '{day}'"), layout_ids
                    )
                    for day, layout_ids in layouts_by_date.items()
                }
            )

    def _roster(self, lines_df: DataFrame, layout_ids: list[int]) -> DataFrame:
        """Parse one roster date's loaded lines into the columns of only the layouts used on that date."""
        record_types = {
            layout_id: self.record_types[layout_id] for layout_id in layout_ids
        }
        records = Records.from_lines(lines_df, record_types)
        fields = {
            self.columns[name]: name
            for record_type in record_types.values()
            for name in record_type.names
        }
        date_columns = [name.lower() for name in DATE_FIELDS]
        return cast_dates(records.fields(fields), date_columns).drop("line_text")

    def column_history(self) -> DataFrame:
        """Return each data column's first file date and its null, empty and populated row counts."""
        silver_df = self.table.read(if_new="layout_id bigint, file_date date")
        existing_columns = set(silver_df.columns)
        agg_exprs = ["count(*) AS all_rows"]
        struct_exprs = []
        for i, (name, column) in enumerate(self.columns.items()):
            if column in existing_columns:
                layout_ids = [
                    str(key)
                    for key, record_type in self.record_types.items()
                    if name in record_type.names
                ]
                agg_exprs += [
                    f"min(IF(layout_id IN ({', '.join(layout_ids)}), file_date, NULL)) AS first_{i}",
                    f"count({quoted(column)}) AS known_{i}",
                    (
                        f"count_if({quoted(column)} <=> '') AS empty_{i}"
                        if silver_df.schema[column].dataType.typeName() == "string"
                        else f"0L AS empty_{i}"
                    ),
                ]
                struct_sql = f"struct({literal(name)}, first_{i}, known_{i}, empty_{i})"
                struct_exprs.append(f"CAST({struct_sql} AS {_COLUMN_COUNTS_SCHEMA})")
        column_stats_sql = (
            f"CAST(array({', '.join(struct_exprs)}) AS ARRAY<{_COLUMN_COUNTS_SCHEMA}>)"
        )
        return (
            silver_df.selectExpr(*agg_exprs)
            .selectExpr("all_rows", f"inline({column_stats_sql})")
            .where("first_file_date IS NOT NULL")
            .selectExpr(
                "column_name",
                "first_file_date",
                "all_rows - known AS null_rows",
                "empty AS empty_rows",
                "known - empty AS filled_rows",
            )
        )


def silver_schema_evolution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the rosters in ``data_dir`` to a single silver table and return its column history."""
    feed = read_feed(spark, data_dir)
    silver = EvolvingSilverTable(
        spark, output or storage.new_scratch_path(spark, "silver"), feed.catalog
    )
    silver.append(feed)
    return silver.column_history()
