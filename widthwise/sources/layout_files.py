"""Parse and validate layout files. The strict loaders accept exactly the layouts that pass validation."""

import logging
from collections import defaultdict
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, try_variant_get

from widthwise.functions.json_text import parse_json_object
from widthwise.functions.text import literal_array, lower_sql, matching_condition_names
from widthwise.layout import (
    LENGTH,
    LIST,
    REACTIONS,
    REGEX,
    RULES,
    Catalog,
    Field,
    Layout,
    LayoutError,
    RecordType,
)
from widthwise.settings import MAX_CATALOG_FIELDS, get_setting
from widthwise.sources.tables import read_table
from widthwise.sources.text_files import read_whole_files

log = logging.getLogger(__name__)

# Use VARIANT where the JSON type matters: "17" is not a valid position and "A,B" is not a list.
_LAYOUT_SCHEMA = """STRUCT<clientName: STRING, memberFileLayout: ARRAY<STRUCT<
    recordType: STRING,
    fields: ARRAY<STRUCT<fieldName: STRING, position: VARIANT, length: VARIANT,
        validationType: STRING, validationValues: VARIANT,
        reactionCode: STRING, reactionType: STRING>>>>>"""


def _int_sql(value: str) -> str:
    return f"try_cast(to_json({value}) AS INT)"


def _is_string_sql(value: str) -> str:
    return f"schema_of_variant({value}) <=> 'STRING'"


def _int_or_digits_sql(value: str) -> str:
    """Build SQL to parse an integer or digit string, clamped to a range that covers every possible length."""
    digits = f"""nullif(regexp_extract(to_json({value}), '^(?:-?[0-9]+|"[0-9]+")$', 0), '')"""
    number = f"""double(replace({digits}, '"', ''))"""
    return (
        f"IF({number} IS NULL, NULL, int(greatest(least({number}, {2**31 - 1}), -1)))"
    )


def _is_valid_regex_sql(pattern: str) -> str:
    return f"try_reflect('java.util.regex.Pattern', 'compile', {pattern}) IS NOT NULL"


def _field_sql(lenient: bool) -> str:
    raw = "f.validationValues"
    parsed = f"try_variant_get(try_parse_json(concat('[', string({raw}), ',0]')), '$', 'ARRAY<VARIANT>')"
    values = (
        f"IF({_is_string_sql(raw)}, IF(size({parsed}) = 2, {parsed}[0], NULL), {raw})"
        if lenient
        else raw
    )
    to_int_sql = _int_or_digits_sql if lenient else _int_sql
    return f"""named_struct(
    'name', f.fieldName,
    'position', {_int_sql("f.position")},
    'length', {_int_sql("f.length")},
    'rule', {lower_sql("f.validationType")},
    'code', coalesce(f.reactionCode, ''),
    'reaction_type', f.reactionType,
    'reaction', CASE {lower_sql("f.reactionType")}
        {" ".join(f"WHEN '{name}' THEN '{reaction}'" for name, reaction in REACTIONS.items())} END,
    'list_values', IF(
        forall(try_variant_get({values}, '$', 'ARRAY<VARIANT>'), v -> {_is_string_sql("v")}),
        try_variant_get({values}, '$', 'ARRAY<STRING>'), NULL),
    'min_length', {to_int_sql(f"try_variant_get({values}, '$.min')")},
    'max_length', {to_int_sql(f"try_variant_get({values}, '$.max')")},
    'pattern', IF({_is_string_sql(raw)}, string({raw}), NULL))"""


def _record_types_sql(lenient: bool) -> str:
    return f"""transform(coalesce(document.memberFileLayout, array()), t -> named_struct(
    'name', t.recordType, 'fields', transform(coalesce(t.fields, array()), f -> {_field_sql(lenient)})))"""


def _any_field_sql(predicate: str) -> str:
    return f"exists(flatten(record_types.fields), f -> coalesce({predicate}, true))"


_PROBLEM_CONDITIONS = {
    "bad_name": _any_field_sql("f.name = ''")
    + f""" OR exists(record_types, t ->
        size(array_distinct(transform(t.fields, f -> {lower_sql("f.name")}))) < size(t.fields))""",
    "bad_offset": _any_field_sql("f.position < 1 OR f.length < 1"),
    "bad_reaction": _any_field_sql("f.reaction IS NULL"),
    "bad_rule": _any_field_sql(f"NOT array_contains({literal_array(RULES)}, f.rule)"),
    "bad_values": _any_field_sql(f"""CASE f.rule
        WHEN '{LIST}' THEN f.list_values IS NULL
        WHEN '{LENGTH}' THEN f.min_length > f.max_length
        WHEN '{REGEX}' THEN NOT {_is_valid_regex_sql("f.pattern")}
        ELSE false END"""),
    "no_fields": "document IS NOT NULL AND coalesce(array_min("
    "transform(record_types, t -> size(t.fields))), 0) = 0",
    "unreadable": "document IS NULL",
}


def parse_layouts(layout_files: DataFrame, lenient: bool = False) -> DataFrame:
    """Replace ``json_text`` with ``client_name``, ``record_types`` and a sorted ``problems`` array.

    If ``lenient``, also accept JSON-encoded strings as rule parameters and digit strings as length bounds.
    """
    document = try_variant_get(parse_json_object("json_text"), "$", _LAYOUT_SCHEMA)
    return (
        layout_files.withColumn("document", document)
        .selectExpr(
            "*",
            "document.clientName AS client_name",
            f"{_record_types_sql(lenient)} AS record_types",
        )
        .withColumn("problems", matching_condition_names(_PROBLEM_CONDITIONS))
        .drop("json_text", "document")
    )


def _explode_fields(layouts: DataFrame) -> DataFrame:
    """Explode to one row per ``field``. Layouts without fields keep a row so their problems are still reported."""
    return layouts.selectExpr(
        "* EXCEPT (record_types)",
        "posexplode_outer(record_types) AS (type_index, record_type)",
    ).selectExpr(
        "* EXCEPT (record_type)",
        "record_type.name AS record_type",
        "posexplode_outer(record_type.fields) AS (field_index, field)",
    )


def check_layouts(layout_files: DataFrame) -> DataFrame:
    """Validate each layout and report its problems before it is used to read data."""
    return parse_layouts(layout_files).selectExpr(
        "layout_id", "size(problems) = 0 AS sound", "problems"
    )


def list_fields(layout_files: DataFrame) -> DataFrame:
    """Return one row per field of every valid layout, with its offsets, rule, parameters and reaction."""
    valid_layouts = parse_layouts(layout_files).where("size(problems) = 0")
    return _explode_fields(valid_layouts).selectExpr(
        "layout_id",
        "type_index + 1 AS record_type_no",
        "field_index + 1 AS field_no",
        "client_name",
        "record_type",
        "field.name AS field_name",
        "field.position AS start_position",
        "field.length AS field_length",
        "field.rule",
        f"IF(field.rule = '{LIST}', field.list_values, NULL) AS list_values",
        f"IF(field.rule = '{LENGTH}', field.min_length, NULL) AS min_length",
        f"IF(field.rule = '{LENGTH}', field.max_length, NULL) AS max_length",
        f"IF(field.rule = '{REGEX}', field.pattern, NULL) AS pattern",
        "field.code AS reaction_code",
        "field.reaction",
    )


def _collect_fields(layout_files: DataFrame, lenient: bool = False) -> list[Row]:
    max_fields = get_setting(layout_files.sparkSession, MAX_CATALOG_FIELDS)
    fields = _explode_fields(parse_layouts(layout_files, lenient))
    if lenient:
        fields = fields.withColumn(
            "compiles",
            expr(
                f"field.pattern IS NOT NULL AND {_is_valid_regex_sql('field.pattern')}"
            ),
        )
    rows = fields.take(max_fields + 1)
    if len(rows) > max_fields:
        raise LayoutError(
            f"the layouts have over {max_fields} fields; see {MAX_CATALOG_FIELDS}"
        )
    return rows


def _to_field(row: Row) -> Field:
    return Field(
        row.name,
        row.position,
        row.length,
        rule=row.rule or "",
        code=row.code,
        reaction_type=row.reaction_type or "",
        list_values=tuple(row.list_values or ()),
        min_length=row.min_length or 0,
        max_length=row.max_length or 0,
        pattern=row.pattern or "",
    )


def _to_layout(rows: list[Row], successor_id: int | None = None) -> Layout:
    fields_by_type = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.type_index, row.field_index)):
        fields_by_type[row.type_index, row.record_type, row.client_name].append(
            _to_field(row.field)
        )
    record_types = (
        RecordType(tuple(fields), name, client)
        for (_, name, client), fields in fields_by_type.items()
    )
    return Layout(tuple(record_types), successor_id)


def load_catalog(layout_files: DataFrame) -> Catalog:
    """Load the valid layouts from a table of layout files, keyed by layout ID."""
    rows_by_layout = defaultdict(list)
    for row in _collect_fields(
        layout_files.select("layout_id", "successor_id", "json_text")
    ):
        if not row.problems:
            rows_by_layout[row.layout_id].append(row)
    return {
        layout_id: _to_layout(rows, rows[0].successor_id)
        for layout_id, rows in rows_by_layout.items()
    }


def _collect_file_fields(
    spark: SparkSession, path: str, lenient: bool = False
) -> list[Row]:
    rows = _collect_fields(read_whole_files(spark, path), lenient)
    if len({row.file_path for row in rows}) > 1:
        raise LayoutError(f"{path} names more than one layout file")
    return rows


def load_layout(spark: SparkSession, path: str) -> Layout:
    """Read one layout file. Raises ``LayoutError`` on any problem."""
    rows = _collect_file_fields(spark, path)
    if problems := rows[0].problems if rows else ["unreadable"]:
        raise LayoutError(f"{path} is not a sound layout: {', '.join(problems)}")
    return _to_layout(rows)


@dataclass(frozen=True)
class LenientParseResult:
    """The usable part of a leniently parsed record type, or only the reason (``refusal``) if it was rejected."""

    record_type: RecordType | None = None
    skipped_fields: tuple[int, ...] = ()
    refusal: str | None = None


def _has_supported_rule(field: Row) -> bool:
    if field.rule == LENGTH:
        return field.min_length is not None and field.max_length is not None
    return field.list_values is not None if field.rule == LIST else field.rule in RULES


def _parse_lenient_type(
    rows: list[Row], layout_label: object, name: str | None = None
) -> LenientParseResult:
    """Parse the first record type matching ``name``. Missing or duplicate field names get a generated name."""
    type_index = min(
        (row.type_index or 0 for row in rows if name in (None, row.record_type)),
        default=0,
    )
    rows = [
        row
        for row in rows
        if row.type_index == type_index
        and name in (None, row.record_type)
        and row.field
    ]
    rows.sort(key=lambda row: row.field_index)
    if not rows:
        return LenientParseResult(refusal="it cannot be parsed or has no fields")
    if any(min(row.field.position or 0, row.field.length or 0) < 1 for row in rows):
        return LenientParseResult(
            refusal="a position or length is no whole number from 1"
        )
    if any(row.field.rule == REGEX and not row.compiles for row in rows):
        return LenientParseResult(refusal="a regex rule has no valid pattern")

    fields, skipped, seen_names = [], [], {""}
    for field_no, row in enumerate(rows, 1):
        field = replace(_to_field(row.field), name=row.field.name or "")
        while field.name.lower() in seen_names:
            field = replace(field, name=f"{field.name or 'field'}_{field_no}")
        seen_names.add(field.name.lower())
        if not _has_supported_rule(row.field):
            log.warning(
                "layout %s: the rule of field %d (%s) is skipped",
                layout_label,
                field_no,
                field.name,
            )
            field = replace(field, rule="")
            skipped.append(field_no)
        fields.append(field)
    return LenientParseResult(
        RecordType(tuple(fields), rows[0].record_type, rows[0].client_name),
        tuple(skipped),
    )


def load_lenient_type(
    spark: SparkSession, path: str, name: str | None = None
) -> RecordType:
    """Load one record type from a layout file, logging and skipping rules that cannot be parsed."""
    result = _parse_lenient_type(
        _collect_file_fields(spark, path, lenient=True), path, name
    )
    if result.refusal:
        raise LayoutError(f"{path} is refused: {result.refusal}")
    return result.record_type


def load_lenient_catalog(layout_files: DataFrame) -> dict[int, LenientParseResult]:
    """Leniently parse the first record type of every layout, valid or not, keyed by layout ID."""
    rows_by_layout = defaultdict(list)
    for row in _collect_fields(
        layout_files.select("layout_id", "json_text"), lenient=True
    ):
        rows_by_layout[row.layout_id].append(row)
    return {
        layout_id: _parse_lenient_type(rows, layout_id)
        for layout_id, rows in sorted(rows_by_layout.items())
    }


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    return load_catalog(read_table(spark, data_dir, "layout_files"))


def layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for every layout in the data directory."""
    return check_layouts(read_table(spark, data_dir, "layout_files"))


def layout_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field catalog for the valid layouts in the data directory."""
    return list_fields(read_table(spark, data_dir, "layout_files"))
