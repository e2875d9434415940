"""Apply one layout's validation rules to a table that has a column per field."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from widthwise.functions import verdicts
from widthwise.functions.rules import field_failure_sql
from widthwise.functions.text import literal, quoted
from widthwise.functions.verdicts import (
    EMPTY_VIOLATIONS_SQL,
    STATUS_COLUMN,
    REACTION_COLUMN,
    VIOLATIONS_COLUMN,
)
from widthwise.layout import Mode, RecordType
from widthwise.operators.slicing import column_names


def validate(
    table: DataFrame, record_type: RecordType, mode: Mode = Mode.DOCUMENTED
) -> DataFrame:
    """Keep every row and add ``validation_status``, ``reaction_type`` and ``_violations``.

    Rules are checked against trimmed values. All rules are evaluated in a single projection,
    regardless of the number of fields.
    """
    columns = column_names(record_type.names)
    checks = [EMPTY_VIOLATIONS_SQL]
    for field in record_type.fields:
        if field.is_active(mode):
            failure_sql = field_failure_sql(
                f"trim(string({quoted(columns[field.name])}))", field, mode
            )
            details = map(literal, (field.name, field.rule, field.code, field.reaction))
            checks.append(
                f"IF({failure_sql}, array({verdicts.violation_sql(*details)}), array())"
            )

    if mode == Mode.AS_CODED:
        verdict = verdicts.reaction_as_coded(lit(record_type.legacy_failure_verdict))
    else:
        verdict = verdicts.reaction()
    return table.withColumn(
        VIOLATIONS_COLUMN, expr(f"concat({', '.join(checks)})")
    ).select(
        *map(quoted, table.columns),
        verdicts.validation_status().alias(STATUS_COLUMN),
        verdict.alias(REACTION_COLUMN),
        VIOLATIONS_COLUMN,
    )
