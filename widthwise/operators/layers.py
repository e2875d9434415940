"""Bronze, silver and gold layer transformations. None of the layers shuffles or deduplicates records.

Bronze keeps every line with its validation result, silver keeps the accepted records with parsed
dates, and gold is the serving copy.
"""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from widthwise.functions.dates import parse_date
from widthwise.functions.text import literal, record_hash
from widthwise.functions.verdicts import (
    STATUS_COLUMN,
    REACTION_COLUMN,
    VIOLATIONS_COLUMN,
)
from widthwise.layout import LOAD, REJECT, REPORT, Mode, RecordType
from widthwise.operators.line_numbers import POSITION_COLUMNS, with_line_numbers
from widthwise.operators.slicing import slice_fields
from widthwise.operators.validation import validate

METADATA_COLUMNS = [
    "_source_file",
    "_record_hash",
    "_client",
    "_record_type",
    "_run_id",
    "_ingested_at",
    *POSITION_COLUMNS,
]


@dataclass(frozen=True)
class RunStamp:
    """The id and start time of a run. Pass them explicitly to make reruns write identical rows."""

    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))


def metadata_columns(
    line_col: str, client: Column, record_type: Column, stamp: RunStamp
) -> dict[str, Column]:
    return {
        "_record_hash": record_hash(line_col),
        "_client": client,
        "_record_type": record_type,
        "_run_id": lit(stamp.run_id),
        "_ingested_at": lit(stamp.started_at),
    }


def with_ingest_metadata(
    lines_df: DataFrame,
    record_type: RecordType,
    stamp: RunStamp,
    line_col: str = "value",
) -> DataFrame:
    """Add the record hash, client, record type, run id and ingestion time to raw lines."""
    client, type_name = (
        expr(literal(text)) for text in (record_type.client, record_type.name)
    )
    return lines_df.withColumns(metadata_columns(line_col, client, type_name, stamp))


def bronze(
    lines_df: DataFrame,
    record_type: RecordType,
    stamp: RunStamp,
    mode: Mode = Mode.DOCUMENTED,
    line_col: str = "value",
) -> DataFrame:
    """Slice every line into string fields and add its validation result, violations and metadata."""
    enriched_df = with_ingest_metadata(lines_df, record_type, stamp, line_col)
    return validate(slice_fields(enriched_df, record_type, line_col), record_type, mode)


def drop_rejected(bronze_df: DataFrame) -> DataFrame:
    return bronze_df.where(col(REACTION_COLUMN) != REJECT)


def drop_verdict_columns(bronze_df: DataFrame) -> DataFrame:
    return bronze_df.drop(
        STATUS_COLUMN, REACTION_COLUMN, VIOLATIONS_COLUMN, *METADATA_COLUMNS
    )


def cast_dates(
    table: DataFrame, columns: Iterable[str], mode: Mode = Mode.DOCUMENTED
) -> DataFrame:
    """Parse the given columns as dates. Invalid values become null, and missing columns are ignored."""
    existing_cols = set(table.columns)
    dates = {name: parse_date(name, mode) for name in columns if name in existing_cols}
    return table.withColumns(dates) if dates else table


def silver(
    bronze_df: DataFrame, date_columns: Iterable[str], mode: Mode = Mode.DOCUMENTED
) -> DataFrame:
    """Filter out rejected records, drop the validation and metadata columns, and parse dates."""
    return cast_dates(
        drop_verdict_columns(drop_rejected(bronze_df)), date_columns, mode
    )


def gold(silver_df: DataFrame) -> DataFrame:
    """Return the serving layer, a one-to-one copy of silver."""
    return silver_df.select("*")


def audit_trail(bronze_df: DataFrame, *id_cols: str) -> DataFrame:
    """Return one row per record and violated rule. Field values are omitted because they are personal data."""
    return bronze_df.selectExpr(
        *id_cols, "_record_hash", f"inline({VIOLATIONS_COLUMN})"
    )


def audit_trail_with_line_numbers(
    stored_bronze_df: DataFrame, *id_cols: str
) -> DataFrame:
    """Return ``audit_trail`` with each record's source file and ``line_no``. Requires the scan position columns."""
    return with_line_numbers(
        audit_trail(stored_bronze_df, "_source_file", *POSITION_COLUMNS, *id_cols),
        stored_bronze_df,
    )


def verdict_counts() -> list[Column]:
    """Return aggregate expressions that count records per validation result, and total violations."""
    aliases = {LOAD: "load_count", REPORT: "report_count", REJECT: "reject_count"}
    counts = [
        expr(f"count_if({REACTION_COLUMN} = '{reaction}') AS {alias}")
        for reaction, alias in aliases.items()
    ]
    return [*counts, expr(f"coalesce(sum(size({VIOLATIONS_COLUMN})), 0) AS violations")]
