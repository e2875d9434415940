"""File-level checks: delivery timeliness, duplicate files and line widths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, min_by, struct

from widthwise.functions.dates import explode_months
from widthwise.functions.text import NON_PRINTABLE_ASCII_PATTERN
from widthwise.operators.lookup import join_lookup
from widthwise.operators.neighbours import with_previous_row
from widthwise.operators.records import Records
from widthwise.sources.constants import create_constant_table
from widthwise.sources.feed import read_feed
from widthwise.sources.storage import materialize
from widthwise.sources.tables import read_table

LINE_SHAPES = ["blank", "short", "exact", "padded", "overflow"]


def classify_timeliness(files: DataFrame) -> DataFrame:
    """Classify each month, from a sender's first to the latest across all senders, as on time, late or missing."""
    last_month = files.agg(expr("trunc(max(file_date), 'month')")).scalar()
    next_month_sql = "lead(month) OVER (PARTITION BY sender ORDER BY month)"
    return (
        files.groupBy("sender", expr("trunc(file_date, 'month') AS month"))
        .agg(count("*").alias("files"), F.min("received_at").alias("first_received_at"))
        .withColumn(
            "quiet_until",
            coalesce(expr(f"add_months({next_month_sql}, -1)"), last_month),
        )
        .withColumn("roster_month", explode_months("month", "quiet_until"))
        .selectExpr(
            "sender",
            "roster_month",
            "IF(roster_month = month, files, 0) AS files",
            "IF(roster_month = month, first_received_at, NULL) AS first_received_at",
        )
        .selectExpr(
            "*",
            "datediff(date(first_received_at), roster_month) AS delay_days",
            """CASE WHEN files = 0 THEN 'missing'
                WHEN date(first_received_at) > last_day(roster_month) THEN 'late'
                ELSE 'on_time' END AS outcome""",
        )
    )


def find_resent_files(lines: DataFrame) -> DataFrame:
    """Find files that contain the same lines, in any order, as an earlier file from the same sender.

    A file's fingerprint is its line count and two sums of independent 64-bit line hashes.
    Sums are order-independent and support partial aggregation, so no file needs to be collected or sorted.
    """
    hash_sums = [
        expr(f"sum(CAST(xxhash64({seed}, line_text) AS DECIMAL(20, 0))) AS sum_{seed}")
        for seed in (1, 2)
    ]
    files = materialize(
        lines.groupBy("sender", "file_id").agg(
            F.min("received_at").alias("received_at"),
            F.min("file_date").alias("file_date"),
            count("*").alias("lines"),
            *hash_sums,
        )
    )
    fingerprint_key = ["sender", "lines", "sum_1", "sum_2"]
    order_by = ["received_at", "file_id"]
    duplicate_fingerprints = (
        files.groupBy(*fingerprint_key)
        .agg(
            min_by("file_id", struct(*order_by)).alias("first_file_id"),
            count("*").alias("n"),
        )
        .where("n > 1")
    )
    duplicate_files = join_lookup(
        files, duplicate_fingerprints, fingerprint_key, ["file_id"]
    )
    return (
        with_previous_row(
            duplicate_files, ["sender", "first_file_id"], order_by, ["file_date"]
        )
        .where("previous IS NOT NULL")
        .selectExpr(
            "sender",
            "file_id",
            "previous.file_id AS previous_file_id",
            "first_file_id",
            "lines",
            "file_date = previous.file_date AS same_file_date",
        )
    )


def measure_line_shapes(records: Records) -> DataFrame:
    """Compare line lengths with the layout width, aggregated per file and layout."""
    layout_widths = create_constant_table(
        records.frame.sparkSession,
        [
            (layout_id, record_type.width)
            for layout_id, record_type in records.record_types.items()
        ],
        "layout_id bigint, layout_width bigint",
    )
    # Spaces are one byte each, so octet_length counts them without a second scan of the line.
    trailing_spaces_sql = "octet_length(line_text) - octet_length(rtrim(line_text))"
    shape_sql = """CASE WHEN trailing_spaces = length THEN 'blank'
        WHEN length < layout_width THEN 'short'
        WHEN length = layout_width THEN 'exact'
        WHEN length - trailing_spaces <= layout_width THEN 'padded'
        ELSE 'overflow' END"""
    return (
        records.frame.join(layout_widths, "layout_id")
        .selectExpr(
            "*",
            "length(line_text) AS length",
            f"{trailing_spaces_sql} AS trailing_spaces",
        )
        .selectExpr(
            "*", f"{shape_sql} AS shape", "try_cast(layout_width AS INT) AS width"
        )
        .groupBy("file_id", "layout_id", col("width").alias("layout_width"))
        .agg(
            *(
                expr(f"count_if(shape = '{name}') AS {name}_lines")
                for name in LINE_SHAPES
            ),
            expr(
                f"count_if(line_text RLIKE '{NON_PRINTABLE_ASCII_PATTERN}') AS unusual_lines"
            ),
            F.min("length").alias("min_length"),
            F.max("length").alias("max_length"),
        )
    )


def delivery_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each sender's monthly roster was on time, late or missing."""
    return classify_timeliness(read_table(spark, data_dir, "feed_files"))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files that were resent, or delivered unchanged for a new month."""
    return find_resent_files(read_table(spark, data_dir, "feed_lines"))


def line_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line lengths per file to reveal truncation, misalignment and bad padding that field rules can miss."""
    return measure_line_shapes(read_feed(spark, data_dir).records())
