"""Helpers that build small inputs and compare results."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from widthwise.members import DATE_COLUMNS, MEMBER_COLUMNS
from widthwise.settings import BROADCAST_BYTES, ROWS_PER_TASK
from widthwise.sources.rewrite import TableRewriter
from widthwise.sources.tables import SCHEMAS

# Force small tables through the large-data code paths, in a time zone far from UTC.
LARGE_DATA_CONF = {
    BROADCAST_BYTES: 0,
    ROWS_PER_TASK: 5,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.session.timeZone": "America/New_York",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}


def write_table(data_dir: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write a source table as Parquet using its schema in ``SCHEMAS``. Missing columns are null."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), data_dir / f"{table_name}.parquet"
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    selected_df = df.select(*columns) if columns else df
    return _sort_rows(map(tuple, selected_df.collect()))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def get_non_float_values(row: tuple) -> list:
        return [(v is not None, v) for v in row if not isinstance(v, float)]

    return sorted(rows, key=lambda row: repr(get_non_float_values(row)))


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that ``df`` has the same columns and rows as the DuckDB query, and return the row count."""
    relation = connect_duckdb(data_dir).sql(sql)
    assert df.columns == relation.columns
    actual = collect_sorted_rows(df)
    expected = _sort_rows(relation.fetchall())
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)
    return len(actual)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def logged_tasks(spark: SparkSession, log_dir: Path) -> Iterator[list[dict]]:
    """Write the block's Spark event log to ``log_dir``, and fill the yielded list with task metrics on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    task_metrics = []
    settings = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        settings,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield task_metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "tasks").read_bytes().splitlines())
    task_metrics.extend(
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )


@contextmanager
def stopped_while_replacing(path_prefix: str = "") -> Iterator[None]:
    """Inject and expect a worst-case crash: a rewrite under ``path_prefix`` fails after copying in only one row."""
    original_copy_in = TableRewriter.copy_in

    def failing_copy_in(rewriter, change, df):
        if not rewriter.path.startswith(path_prefix):
            return original_copy_in(rewriter, change, df)
        original_copy_in(rewriter, change, df.limit(1))
        raise InterruptedError("made-up stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up stop"
    ):
        patch.setattr(TableRewriter, "copy_in", failing_copy_in)
        yield


def read_parquet_rows(root_dir: Path) -> list[dict]:
    """Read the rows of every Parquet part file under ``root_dir``, including files not visible to table readers."""
    return [
        row
        for path in root_dir.rglob("part-*.parquet")
        for row in pq.ParquetFile(path).read().to_pylist()
    ]


def field(
    name,
    position,
    length,
    rule="optional",
    values=None,
    reaction="Reject Record",
    code=None,
):
    """Build a field definition for a layout file."""
    field_def = {
        "fieldName": name,
        "position": position,
        "length": length,
        "validationType": rule,
        "reactionCode": f"bad {name}" if code is None else code,
        "reactionType": reaction,
    }
    return field_def if values is None else {**field_def, "validationValues": values}


def make_contiguous_fields(*specs: tuple) -> list[dict]:
    """Build contiguous field definitions from (name, length, ...) tuples."""
    fields, position = [], 1
    for name, length, *rest in specs:
        fields.append(field(name, position, length, *rest))
        position += length
    return fields


def make_layout_json(
    *record_types: Sequence[dict], names: Sequence[str] = ("main", "extra")
) -> str:
    record_layouts = [
        {"recordType": name, "fields": list(f)} for name, f in zip(names, record_types)
    ]
    return json.dumps(
        {"clientName": "TEST CLIENT", "memberFileLayout": record_layouts}, indent=2
    )


def format_fixed_width_line(fields: Sequence[dict], values: Mapping[str, str]) -> str:
    """Format ``values`` as a fixed-width line. Where fields overlap, the one listed first takes precedence."""
    chars = [" "] * max(
        field_def["position"] + field_def["length"] - 1 for field_def in fields
    )
    for field_def in reversed(fields):
        start = field_def["position"] - 1
        length = field_def["length"]
        chars[start : start + length] = values.get(field_def["fieldName"], "")[
            :length
        ].ljust(length)
    return "".join(chars)


def make_feed_line(
    line_id: int, text: str, layout_id: int | None = 1, month: int = 1, **overrides
) -> dict:
    return {
        "line_id": line_id,
        "file_id": month,
        "line_no": line_id,
        "sender": "sender",
        "layout_id": layout_id,
        "file_date": date(2024, month, 1),
        "received_at": datetime(2024, month, 2),
        "line_text": text,
        **overrides,
    }


def make_enrollment(enrollment_id: int, member_id: str | None, **overrides) -> dict:
    string_defaults = {name: "" for name in MEMBER_COLUMNS if name not in DATE_COLUMNS}
    date_defaults = {
        "effective_date": date(2023, 1, 1),
        "loaded_at": datetime(2023, 1, 1),
    }
    return {
        **string_defaults,
        **date_defaults,
        "enrollment_id": enrollment_id,
        "member_id": member_id,
        **overrides,
    }
