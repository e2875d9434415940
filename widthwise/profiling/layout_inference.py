"""Infer a draft layout, with field boundaries and rules, for lines that arrived without one.

Most files have too few lines for reliable inference, so files are grouped by shape: the positions
of the dates in their lines. Boundaries are inferred from per-position character statistics across
a group, and rules from the values of all lines in its files, regardless of shape. Adjacent fields
that are never padded and share a character class, such as a numeric code before a phone number,
cannot be distinguished and are inferred as one field.

Extra text at the end of a few lines of the dominant shape becomes a sparse trailing field, for their files only, if
it is shorter than the record. A line of twice the width or more is malformed (e.g. lost line terminators), and a line
of another shape is misaligned. Neither adds a field; their text past the draft is reported as *overflow* instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, greatest, rtrim, struct

from widthwise.layout import LENGTH, LIST
from widthwise.operators.lookup import LookupTable, join_lookup
from widthwise.profiling.fields import character_pattern_sql, suggest_rules
from widthwise.sources import storage
from widthwise.sources.tables import read_table

DATE_PATTERN = "9999-99-99"

# Each threshold applies to the fraction of a draft's lines that have the named feature at a given position.
_FIELD_START_CONDITION = """position = 1
    OR date_edge >= 0.9
    OR filled_after_gap >= 0.9
    OR letter_after_digit >= 0.5
    OR (filled_after_padding >= 0.03 AND filled_after_padding >= 0.5 * least(after_padding, filled))"""
# Beyond the usually populated positions, the first value with a clear left boundary starts a sparse field.
_SPARSE_TAIL_START_CONDITION = """position > usual_width AND filled > 0
    AND (filled_after_padding > 0 OR filled_before = 0 OR filled_before >= 0.9)"""


def _with_shape(lines: DataFrame) -> DataFrame:
    """Drop blank lines and add each line's character ``pattern``, with dates marked, and its ``shape``."""
    date_marker = "D" + "d" * (len(DATE_PATTERN) - 2) + "E"
    pattern_sql = f"replace({character_pattern_sql('line_text')}, '{DATE_PATTERN}', '{date_marker}')"
    gaps_sql = "transform(slice(pieces, 1, size(pieces) - 1), piece -> length(piece))"
    shape_sql = f"IF(size(pieces) > 1, concat('dates:', array_join({gaps_sql}, ',')), 'no dates')"
    return (
        lines.where("trim(line_text) != ''")
        .selectExpr("line_id", "file_id", "line_text", f"{pattern_sql} AS pattern")
        .selectExpr("*", "split(pattern, 'D') AS pieces")
        .selectExpr("* EXCEPT (pieces)", f"{shape_sql} AS shape")
    )


def _assign_file_drafts(lines: DataFrame) -> DataFrame:
    """Find each file's most frequent shape and assign a ``draft_id`` shared by all files of that shape.

    A file without dates cannot be grouped by shape, so it gets its own draft.
    """
    return (
        lines.groupBy("file_id", "shape")
        .count()
        .groupBy("file_id")
        .agg(expr("max_by(shape, struct(count, length(shape), shape)) AS file_shape"))
        .selectExpr(
            "*",
            "xxhash64(file_shape, IF(file_shape = 'no dates', file_id, 0)) AS draft_id",
        )
    )


def _infer_field_offsets(draft_lines: DataFrame) -> DataFrame:
    """Infer field ``offsets`` per ``draft_id``, with ``evidence_lines``, ``width`` and ``longest`` valid length."""
    # Exclude lines whose shape differs from their file's, as they may be misaligned.
    # The pattern is ASCII, so byte indexing reads each position and the two before it in constant time.
    trigram_counts = (
        draft_lines.where("shape = file_shape")
        .groupBy("draft_id", rtrim("pattern").alias("pattern"))
        .agg(count("*").alias("n"))
        .selectExpr("*", "binary(concat('  ', pattern)) AS bytes")
        .selectExpr("*", "explode(sequence(1, octet_length(pattern))) AS position")
        .groupBy(
            "draft_id",
            "position",
            expr("string(substring(bytes, position, 3)) AS window"),
        )
        .agg(F.sum("n").alias("n"))
    )
    features = {
        "filled": "window NOT LIKE '__ '",
        "after_padding": "window LIKE '  _'",
        "filled_after_padding": "window RLIKE '^  [^ ]'",
        "filled_after_gap": "window RLIKE '^. [^ ]'",
        "letter_after_digit": "window RLIKE '^.9[Aa]'",
        "date_edge": "window RLIKE 'D$|E[^ ]$'",
    }
    # Each window partition below holds one draft's positions, so the longest line bounds its size.
    line_count_sql = "max(reaching) OVER (PARTITION BY draft_id)"
    position_stats = (
        trigram_counts.groupBy("draft_id", "position")
        .agg(
            F.sum("n").alias("reaching"),
            *(
                expr(f"sum(IF({condition}, n, 0)) AS {name}")
                for name, condition in features.items()
            ),
        )
        .selectExpr(
            "draft_id",
            "position",
            f"{line_count_sql} AS evidence_lines",
            *(f"{name} / {line_count_sql} AS {name}" for name in features),
        )
    )
    offsets_sql = """transform(starts, (start, i) ->
        named_struct('start', start, 'size', coalesce(get(starts, i + 1), longest + 1) - start))"""
    starts_sql = f"collect_list(IF({_FIELD_START_CONDITION}, position, NULL))"
    sparse_tail_start_sql = f"min(IF({_SPARSE_TAIL_START_CONDITION}, position, NULL))"
    width_stats = draft_lines.groupBy("draft_id").agg(
        expr("avg(int(endswith(line_text, ' '))) >= 0.5 AS is_padded"),
        expr("mode(length(line_text), true) AS commonest"),
        expr(
            "collect_set(IF(shape = file_shape, length(rtrim(line_text)), NULL)) AS lengths"
        ),
    )
    return (
        position_stats.selectExpr(
            "*",
            "max(IF(filled >= 0.01, position, 1)) OVER (PARTITION BY draft_id) AS usual_width",
            "lag(filled) OVER (PARTITION BY draft_id ORDER BY position) AS filled_before",
        )
        .groupBy("draft_id", "evidence_lines")
        .agg(
            expr(
                f"sort_array(array_union({starts_sql}, array({sparse_tail_start_sql}))) AS starts"
            ),
            expr("max(usual_width) AS usual_width"),
        )
        .join(width_stats, "draft_id")
        .withColumn("width", greatest("commonest", "usual_width"))
        .withColumn("longest", expr("array_max(filter(lengths, n -> n < 2 * width))"))
        # Padded lines give the record width directly. Unpadded lines may be trimmed, so use the longest.
        .withColumn(
            "width", expr("IF(is_padded, width, greatest(longest, usual_width))")
        )
        .withColumn("starts", expr("filter(starts, start -> start <= width)"))
        # Add a trailing field if some lines extend past the record width.
        .withColumn(
            "starts",
            expr("IF(longest > width, array_append(starts, width + 1), starts)"),
        )
        .withColumn("longest", greatest("width", "longest"))
        .selectExpr(
            "draft_id",
            "evidence_lines",
            "width",
            "longest",
            f"{offsets_sql} AS offsets",
        )
    )


def infer_layouts(lines: DataFrame) -> DataFrame:
    """Return one row per file and inferred field. Files with the same ``draft_id`` have the same fields.

    The fields cover the full record width, and their rules are inferred from all non-blank lines.
    """
    lines_with_shape = storage.materialize(_with_shape(lines))
    file_drafts = LookupTable(_assign_file_drafts(lines_with_shape), ["file_id"])
    draft_lines = file_drafts.join(lines_with_shape, ["line_id"])
    lines_with_offsets = join_lookup(
        draft_lines, _infer_field_offsets(draft_lines), ["draft_id"], ["line_id"]
    )
    lines_with_tail = lines_with_offsets.where(
        "shape = file_shape AND length(rtrim(line_text)) BETWEEN width + 1 AND longest"
    )

    values = lines_with_offsets.selectExpr(
        "draft_id",
        "width",
        "evidence_lines",
        "line_text",
        "posexplode(offsets) AS (i, field)",
    ).selectExpr(
        "draft_id",
        "width",
        "evidence_lines",
        "i + 1 AS field_no",
        "field.start AS start_position",
        "field.size AS field_length",
        "trim(substring(line_text, field.start, field.size)) AS value",
    )
    field_key = [name for name in values.columns if name != "value"]
    fields = suggest_rules(values, field_key)
    drafts = fields.groupBy("draft_id").agg(
        collect_list(struct(*fields.columns[1:])).alias("fields")
    )
    file_layouts = join_lookup(
        file_drafts.table.drop("file_shape"), drafts, ["draft_id"], ["file_id"]
    )
    return (
        file_layouts.join(
            lines_with_tail.selectExpr("file_id", "true AS appends").distinct(),
            "file_id",
            "left",
        )
        .selectExpr(
            "file_id",
            "IF(appends, xxhash64(draft_id), draft_id) AS draft_id",
            "appends",
            "inline(fields)",
        )
        .where("appends OR start_position <= width")
        .drop("appends", "width")
    )


def find_overflow(lines: DataFrame, inferred_fields: DataFrame) -> DataFrame:
    """Find lines with text past the last field of their file's draft, returning that text and its start position."""
    record_ends = inferred_fields.groupBy("file_id").agg(
        expr("max(start_position + field_length) AS start_position")
    )
    return (
        join_lookup(lines, record_ends, ["file_id"], ["line_id"])
        .where("length(rtrim(line_text)) >= start_position")
        .selectExpr(
            "file_id",
            "line_id",
            "start_position",
            "substring(line_text, start_position) AS overflow_text",
        )
    )


def drafts_to_layout_files(inferred_fields: DataFrame) -> DataFrame:
    """Serialize each draft as layout JSON, with placeholder names and report-only rules to be refined later."""
    rule_params_sql = f"""CASE suggested_rule
        WHEN '{LIST}' THEN parse_json(to_json(list_values))
        WHEN '{LENGTH}' THEN parse_json(to_json(named_struct('min', min_length, 'max', max_length)))
        END"""
    field_sql = f"""named_struct(
        'fieldName', concat('field', field_no), 'position', start_position, 'length', field_length,
        'validationType', suggested_rule, 'validationValues', {rule_params_sql},
        'reactionCode', concat('FIELD ', field_no, ' UNUSUAL'), 'reactionType', 'report')"""
    layout_sql = f"""to_json(named_struct('clientName', 'draft', 'memberFileLayout', array(
        named_struct('recordType', 'draft', 'fields', transform(fields, f -> f.field)))))"""
    sorted_fields_sql = "array_sort(collect_list(struct(field_no, field)), (a, b) -> a.field_no - b.field_no)"
    return (
        inferred_fields.drop("file_id")
        .distinct()
        .selectExpr("draft_id", "field_no", f"{field_sql} AS field")
        .groupBy("draft_id")
        .agg(expr(f"{sorted_fields_sql} AS fields"))
        .selectExpr("draft_id AS layout_id", f"{layout_sql} AS json_text")
    )


def layout_inference(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer draft layouts for files in ``data_dir`` that declare none, with each file's ``overflow_lines`` count.

    Also writes the drafts as JSON to ``layouts``, and any text not covered by a field to ``overflow``.
    """
    root = output or storage.new_scratch_path(spark, "layout-drafts")
    lines = read_table(spark, data_dir, "feed_lines").where("layout_id IS NULL")
    with storage.releasing_steps(spark):
        fields = storage.write_layer(infer_layouts(lines), f"{root}/fields")
        overflow = storage.write_layer(find_overflow(lines, fields), f"{root}/overflow")
    storage.overwrite(drafts_to_layout_files(fields), f"{root}/layouts")
    overflow_counts = overflow.groupBy("file_id").agg(
        count("*").alias("overflow_lines")
    )
    return fields.join(overflow_counts, "file_id", "left").fillna(0, ["overflow_lines"])
