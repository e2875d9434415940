"""Medallion layers for a feed with mixed layouts: one table per layer, with one column per field name."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from widthwise.functions.text import quoted
from widthwise.layout import Catalog, get_first_record_types
from widthwise.members import DATE_FIELDS, MEMBER_FIELDS
from widthwise.operators import layers
from widthwise.operators.documents import document_sql
from widthwise.operators.records import Records
from widthwise.operators.slicing import column_names

# Layouts are sliced together up to this many distinct fields. Including the columns that a layer
# adds, this stays below Spark's 100-field limit for whole-stage code generation.
FIELD_SLICE_BATCH_SIZE = 64


class FeedLayers:
    """Builds layer DataFrames for the layouts of one catalog.

    Columns that are not in a row's layout are null. Columns are created only for the record types of
    the given records, so prune those with ``Records.in_use`` first.
    """

    def __init__(self, catalog: Catalog):
        self.record_types = get_first_record_types(catalog)
        self.columns = column_names(
            name
            for record_type in self.record_types.values()
            for name in record_type.names
        )
        self.date_columns = [
            self.columns[name] for name in DATE_FIELDS if name in self.columns
        ]

    def groups(self, layout_ids: Iterable[int]) -> list[list[int]]:
        """Group similar layouts so that a wide layout does not widen the rows of the others.

        Always returns at least one group, which may be empty. Revisions of a wide layout share a group.
        """
        groups: list[tuple[set[str], list[int]]] = []
        for layout_id in sorted(
            layout_ids, key=lambda key: (len(self.record_types[key].fields), key)
        ):
            names = set(self.record_types[layout_id].names)
            candidates = (
                group
                for group in groups
                if len(group[0] | names) <= max(FIELD_SLICE_BATCH_SIZE, len(names))
            )
            if len(names) > FIELD_SLICE_BATCH_SIZE:
                candidates = (
                    group for group in candidates if 2 * len(group[0]) > len(names)
                )
            if (group := next(candidates, None)) is None:
                groups.append(group := (set(), []))
            group[0].update(names)
            group[1].append(layout_id)
        return [sorted(group_layout_ids) for _, group_layout_ids in groups] or [[]]

    def split(self, records: Records) -> list[Records]:
        """Split records by layout group, restricting each group to its own record types."""
        groups = self.groups(records.record_types)
        if len(groups) == 1:
            return [records]
        return [
            records.read_as({key: records.record_types[key] for key in group}).known()
            for group in groups
        ]

    def narrowed(self, df: DataFrame, layout_ids: list[int]) -> DataFrame:
        """Filter a layer to the given layouts and drop the columns used only by other layouts."""
        layout_cols = {
            self.columns[name]
            for key in layout_ids
            for name in self.record_types[key].names
        }
        unused_cols = set(self.columns.values()) - layout_cols
        pruned_df = df.select(
            *(quoted(name) for name in df.columns if name not in unused_cols)
        )
        return pruned_df.where(pruned_df["layout_id"].isin(layout_ids))

    def apart(self, df: DataFrame) -> list[DataFrame]:
        """Split a stored layer by layout group using ``narrowed``, inferring the possible layouts from its columns."""
        existing_cols = set(df.columns)
        groups = self.groups(
            key
            for key, layout in self.record_types.items()
            if existing_cols.issuperset(map(self.columns.get, layout.names))
        )
        return (
            [df] if len(groups) == 1 else [self.narrowed(df, group) for group in groups]
        )

    def bronze_groups(
        self, records: Records, stamp: layers.RunStamp
    ) -> list[DataFrame]:
        return [self.bronze(group, stamp) for group in self.split(records)]

    def silver_groups(self, bronze_df: DataFrame) -> list[DataFrame]:
        return [self.silver(group) for group in self.apart(bronze_df)]

    def typed_groups(self, records: Records) -> list[DataFrame]:
        """Apply ``typed`` to the loaded records of each layout group."""
        return [self.typed(group.loaded()) for group in self.split(records)]

    def render(self, records: Records) -> DataFrame:
        """Serialize records directly to JSON documents, for jobs that do not persist any layers."""
        return reduce(
            DataFrame.union,
            (self.documents(self.typed(group)) for group in self.split(records)),
        )

    def bronze(self, records: Records, stamp: layers.RunStamp) -> DataFrame:
        metadata = layers.metadata_columns(
            "line_text",
            records.per_type(lambda record_type: record_type.client),
            records.per_type(lambda record_type: record_type.name),
            stamp,
        )
        return (
            self._cut(records.with_violations()).withColumns(metadata).drop("line_text")
        )

    def silver(self, bronze_df: DataFrame) -> DataFrame:
        return layers.silver(bronze_df, self.date_columns)

    def typed(self, records: Records) -> DataFrame:
        """Parse records directly into the silver schema, for jobs that do not persist bronze."""
        return layers.cast_dates(
            self._cut(records).drop("line_text"), self.date_columns
        )

    def documents(self, gold_rows: DataFrame) -> DataFrame:
        """Return each row's ids and a ``json_text`` containing exactly the fields of its layout."""
        schema = gold_rows.schema
        existing_cols = set(gold_rows.columns)
        branches = ["WHEN NULL THEN CAST(NULL AS STRING)"]
        for layout_id, record_type in self.record_types.items():
            columns = {name: self.columns[name] for name in record_type.names}
            if existing_cols.issuperset(columns.values()):
                branches.append(
                    f"WHEN {layout_id} THEN {document_sql(schema, columns)}"
                )
        json_sql = f"CASE layout_id {' '.join(branches)} END AS json_text"
        ids_sql = ", ".join(
            name for name in ("line_id", "layout_id") if name in existing_cols
        )
        # Using a generator makes Spark compile serialization separately from field slicing. A single
        # generated method for both would be too large for the JVM to optimise.
        return gold_rows.selectExpr(f"inline(array(struct({ids_sql}, {json_sql})))")

    def member_sql(self, df: DataFrame, typed: bool = True) -> dict[str, str]:
        """Map each member column to the SQL that selects it from a layer. Pass ``typed=False`` for bronze."""
        existing_cols, select_exprs = set(df.columns), {}
        for member_column, name in MEMBER_FIELDS.items():
            column = self.columns.get(name)
            null_sql = "date(NULL)" if typed and name in DATE_FIELDS else "string(NULL)"
            value_sql = quoted(column) if column in existing_cols else null_sql
            select_exprs[member_column] = f"{value_sql} AS {member_column}"
        return select_exprs

    def _cut(self, records: Records) -> DataFrame:
        names = (
            name
            for record_type in records.record_types.values()
            for name in record_type.names
        )
        return records.fields({self.columns[name]: name for name in names})
