"""Parse and validate lines of many layouts in one pass, without a shuffle.

The rules are broadcast as a table and each query is a join against it: the loaded records are an
anti join with the Reject rules, and the audit trail is an inner join. The generated code is
therefore independent of the number of layouts and fields, and stays small enough for the JVM
to compile.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, collect_set, count, expr, lit, when

from widthwise.functions import verdicts
from widthwise.functions.dates import parse_date
from widthwise.functions.rules import rule_failure_sql
from widthwise.functions.text import literal, quoted
from widthwise.functions.verdicts import (
    EMPTY_VIOLATIONS_SQL,
    STATUS_COLUMN,
    REACTION_COLUMN,
    VIOLATIONS_COLUMN,
)
from widthwise.layout import LOAD, REJECT, REPORT, Field, Mode, RecordType
from widthwise.members import DATE_COLUMNS, MEMBER_COLUMNS, MEMBER_FIELDS
from widthwise.operators.slicing import (
    SLICE_HELPER_COLUMNS,
    cut_sql,
    with_slice_helper_columns,
)
from widthwise.sources.constants import create_constant_table

_RULE_COLUMNS = {
    "_field_no": "int",
    "_field_name": "string",
    "_position": "int",
    "_length": "int",
    "_rule": "string",
    "_list_values": "array<string>",
    "_min_length": "int",
    "_max_length": "int",
    "_pattern": "string",
    "_code": "string",
    "_reaction": "string",
    "_active": "boolean",
}
_RULE_SCHEMA = ", ".join(
    f"{name} {data_type} NOT NULL" for name, data_type in _RULE_COLUMNS.items()
)


def _build_rule_rows(
    record_type: RecordType, mode: Mode, predicate: Callable[[Field], bool]
) -> list[tuple]:
    return [
        (
            field_no,
            field.name,
            field.position,
            field.length,
            field.rule,
            list(field.list_values),
            field.min_length,
            field.max_length,
            field.pattern,
            field.code,
            field.reaction,
            field.is_active(mode),
        )
        for field_no, field in enumerate(record_type.fields, 1)
        if predicate(field)
    ]


def _column_value_sql(position: str, _length: str) -> str:
    return f"trim(get(_values, {position}))"


@dataclass(frozen=True)
class Records:
    """A DataFrame paired with the record types used to parse it.

    The ``key`` column identifies each row's record type. Rows with an unknown key have no fields
    and no violations. Methods that return ``Records`` can be chained; the others end the chain
    with a DataFrame that still has all of the original columns.
    """

    frame: DataFrame
    record_types: Mapping[int, RecordType]
    key: str = "layout_id"
    value_sql: Callable[[str, str], str] = cut_sql

    @classmethod
    def from_lines(
        cls,
        lines: DataFrame,
        record_types: Mapping[int, RecordType],
        key: str = "layout_id",
        text_column: str = "line_text",
    ) -> Records:
        """Create records whose field values are sliced from ``text_column``."""
        return cls(with_slice_helper_columns(lines, text_column), record_types, key)

    @classmethod
    def from_columns(
        cls,
        table: DataFrame,
        record_types: Mapping[int, RecordType],
        columns: Mapping[str, str],
        key: str = "layout_id",
    ) -> Records:
        """Create records from parsed data. ``columns`` maps columns to field names; other fields are null."""
        field_indexes = {name: index for index, name in enumerate(columns.values())}
        indexed_types = {
            type_key: record_type.with_fields(
                replace(field, position=field_indexes.get(field.name, -1))
                for field in record_type.fields
            )
            for type_key, record_type in record_types.items()
        }
        values_df = table.withColumn(
            "_values", expr(f"array({', '.join(map(quoted, columns))})")
        )
        return cls(values_df, indexed_types, key, _column_value_sql)

    def is_known(self) -> Column:
        """Return a condition that is true where a row's key matches one of the record types."""
        if not self.record_types:
            return lit(False)
        keys = ", ".join(map(str, self.record_types))
        return expr(f"{self.key} IS NOT NULL AND {self.key} IN ({keys})")

    def known(self) -> Records:
        """Filter to the rows with a known record type."""
        return self.where(self.is_known())

    def in_use(self) -> Records:
        """Drop the record types that no row references. This triggers a job over the key column."""
        keys = self.known().frame.agg(collect_set(self.key)).first()[0]
        return self.read_as({key: self.record_types[key] for key in sorted(keys)})

    def read_as(self, record_types: Mapping[int, RecordType]) -> Records:
        return replace(self, record_types=record_types)

    def where(self, condition: Column | str) -> Records:
        return self.transform(lambda df: df.where(condition))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Records:
        return replace(self, frame=func(self.frame))

    def per_type(self, get_value: Callable[[RecordType], str | None]) -> Column:
        """Return a string column with the result of ``get_value`` for each row's record type."""
        entries = [
            f"{key}L, {literal(get_value(record_type))}"
            for key, record_type in self.record_types.items()
        ]
        map_sql = f"CAST(map({', '.join(entries)}) AS MAP<BIGINT, STRING>)"
        return expr(f"try_element_at({map_sql}, bigint({self.key}))")

    def loaded(self) -> Records:
        """Filter to the records whose verdict is Load or Report."""
        return self._join_broken(self._rules(REJECT), "left_anti")

    def rejected(self) -> Records:
        return self._join_broken(self._rules(REJECT), "left_semi")

    def failing(self) -> Records:
        """Filter to the records with at least one violation."""
        return self._join_broken(self._rules(), "left_semi")

    def with_rejected(self) -> Records:
        """Add a ``rejected`` flag, at half the cost of computing the full verdict."""
        return self._with_column("rejected", self._breaks_any(self._rules(REJECT)))

    def with_verdict(self, output_column: str = REACTION_COLUMN) -> Records:
        """Add the verdict without building the list of violations."""
        verdict = (
            when(self._breaks_any(self._rules(REJECT)), REJECT)
            .when(self._breaks_any(self._rules(REPORT)), REPORT)
            .otherwise(LOAD)
        )
        return self._with_column(output_column, verdict)

    def with_violations(
        self, mode: Mode = Mode.DOCUMENTED, mostly_clean: bool = True
    ) -> Records:
        """Add ``_violations`` in layout order, ``validation_status`` and ``reaction_type``.

        Building the list is expensive, so it is done only for records that a join has flagged as
        failing. Disable ``mostly_clean`` to skip that pre-check when all records are expected to fail.
        """
        is_failing = (
            self._breaks_any(self._rules(mode=mode), mode)
            if mostly_clean
            else lit(True)
        )
        violation_struct = verdicts.violation_sql(
            "r._field_name", "r._rule", "r._code", "r._reaction"
        )
        violations_sql = f"transform(filter(_rules, r -> {self._fails_sql(mode, 'r.')}), r -> {violation_struct})"
        if mode == Mode.AS_CODED:
            verdict = verdicts.reaction_as_coded(
                self.per_type(lambda t: t.legacy_failure_verdict)
            )
        else:
            verdict = verdicts.reaction()
        return self.transform(
            lambda df: df.withColumn("_failing", is_failing)
            .join(
                self._rule_lists(mode), expr(f"{self.key} = _key AND _failing"), "left"
            )
            # Exploding a one-element array prevents downstream filters from re-evaluating the rules.
            .withColumn(
                VIOLATIONS_COLUMN,
                expr(
                    f"explode(array(coalesce({violations_sql}, {EMPTY_VIOLATIONS_SQL})))"
                ),
            )
            .withColumns(
                {STATUS_COLUMN: verdicts.validation_status(), REACTION_COLUMN: verdict}
            )
            .drop("_failing", "_key", "_rules")
        )

    def violations(self) -> DataFrame:
        """Return one row per record and violated rule, with the same columns as ``field_values``."""
        return self._describe_field(
            self._join_broken(self._rules(), "inner").frame, "true"
        )

    def violation_counts(self, *group_by: str) -> DataFrame:
        """Count ``lines``, ``loadable_lines`` and ``violations`` per group in a single pass.

        In addition to the rules it violates, each record joins one marker row so that it is counted once.
        """
        rules = self._rules()
        markers = create_constant_table(
            rules.sparkSession,
            [(key,) for key in self.record_types],
            "_key bigint NOT NULL",
        )
        rules_and_markers = rules.unionByName(markers, allowMissingColumns=True)
        join_condition = f"{self.key} = _key AND (_rule IS NULL OR {self._fails_sql(Mode.DOCUMENTED)})"
        joined = self.with_rejected().frame.join(
            broadcast(rules_and_markers), expr(join_condition)
        )
        return joined.groupBy(*group_by).agg(
            expr("count_if(_rule IS NULL) AS lines"),
            expr("count_if(_rule IS NULL AND NOT rejected) AS loadable_lines"),
            expr("count(_rule) AS violations"),
        )

    def field_values(self) -> DataFrame:
        """Return one row per record and field.

        Adds ``field_no``, ``field_name``, ``value``, ``rule``, ``reaction_code``, ``reaction`` and
        a ``violated`` flag, which is only evaluated if it is selected.
        """
        fields = self._field_table(Mode.DOCUMENTED, lambda field: True)
        joined = self.frame.join(fields, expr(f"{self.key} = _key"))
        return self._describe_field(
            joined, f"_active AND {self._fails_sql(Mode.DOCUMENTED)}"
        )

    def fields(self, columns: Mapping[str, str]) -> DataFrame:
        """Add a column for each given field name, null where the record type lacks the field."""
        rows = []
        for key, record_type in self.record_types.items():
            fields_by_name = record_type.by_name()
            fields = [fields_by_name.get(name) for name in columns.values()]
            positions = [field and field.position for field in fields]
            rows.append(
                [key, *positions, *(field and field.length for field in fields)]
            )
        indexes = range(len(columns))
        offset_columns = [
            f"_{prefix}_{index} int"
            for prefix in ("position", "length")
            for index in indexes
        ]
        offsets = create_constant_table(
            self.frame.sparkSession, rows, ", ".join(["_key bigint", *offset_columns])
        )
        value_exprs = [
            f"{self.value_sql(f'_position_{index}', f'_length_{index}')} AS {quoted(column)}"
            for index, column in enumerate(columns)
        ]
        passthrough_columns = [
            quoted(name)
            for name in self.frame.columns
            if name not in SLICE_HELPER_COLUMNS
        ]
        joined = self.frame.join(offsets, expr(f"{self.key} = _key"), "left")
        return joined.selectExpr(*passthrough_columns, *value_exprs)

    def members(self, *columns: str, typed: bool = False) -> DataFrame:
        """Add the given member columns (all by default), parsing date columns if ``typed`` is set."""
        columns = columns or tuple(MEMBER_COLUMNS)
        df = self.fields({column: MEMBER_FIELDS[column] for column in columns})
        parsed_dates = {
            name: parse_date(name) for name in columns if typed and name in DATE_COLUMNS
        }
        return df.withColumns(parsed_dates) if parsed_dates else df

    def count_per_type(self) -> DataFrame:
        """Count ``type_records`` per key, with a broadcast hint since there is at most one row per record type."""
        counts = (
            self.known().frame.groupBy(self.key).agg(count("*").alias("type_records"))
        )
        return broadcast(counts)

    def _with_column(self, name: str, column: Column) -> Records:
        return self.transform(lambda df: df.withColumn(name, column))

    def _field_table(self, mode: Mode, predicate: Callable[[Field], bool]) -> DataFrame:
        rows = [
            (key, *row)
            for key, record_type in self.record_types.items()
            for row in _build_rule_rows(record_type, mode, predicate)
        ]
        return create_constant_table(
            self.frame.sparkSession, rows, f"_key bigint NOT NULL, {_RULE_SCHEMA}"
        )

    def _rules(
        self, reaction: str | None = None, mode: Mode = Mode.DOCUMENTED
    ) -> DataFrame:
        return self._field_table(
            mode,
            lambda field: field.is_active(mode) and reaction in (None, field.reaction),
        )

    def _rule_lists(self, mode: Mode) -> DataFrame:
        rows = [
            (
                key,
                _build_rule_rows(
                    record_type, mode, lambda field: field.is_active(mode)
                ),
            )
            for key, record_type in self.record_types.items()
        ]
        schema = f"_key bigint, _rules array<struct<{_RULE_SCHEMA}>>"
        return create_constant_table(self.frame.sparkSession, rows, schema)

    def _fails_sql(self, mode: Mode, prefix: str = "") -> str:
        failure_conditions = rule_failure_sql(
            self.value_sql(f"{prefix}_position", f"{prefix}_length"),
            mode,
            f"{prefix}_list_values",
            f"{prefix}_min_length",
            f"{prefix}_max_length",
            f"{prefix}_pattern",
        )
        branches = " ".join(
            f"WHEN '{name}' THEN {condition}"
            for name, condition in failure_conditions.items()
        )
        return f"CASE {prefix}_rule {branches} ELSE false END"

    def _join_broken(self, rules: DataFrame, how: str) -> Records:
        is_violated = expr(f"{self.key} = _key AND {self._fails_sql(Mode.DOCUMENTED)}")
        return self.transform(lambda df: df.join(rules, is_violated, how))

    def _breaks_any(self, rules: DataFrame, mode: Mode = Mode.DOCUMENTED) -> Column:
        key_matches = col("_key") == col(self.key).outer()
        return rules.where(key_matches & expr(self._fails_sql(mode))).exists()

    def _describe_field(self, joined: DataFrame, violated_sql: str) -> DataFrame:
        return joined.selectExpr(
            *(
                quoted(name)
                for name in self.frame.columns
                if name not in SLICE_HELPER_COLUMNS
            ),
            "_field_no AS field_no",
            "_field_name AS field_name",
            f"{self.value_sql('_position', '_length')} AS value",
            "_rule AS rule",
            "_code AS reaction_code",
            "_reaction AS reaction",
            f"{violated_sql} AS violated",
        )
