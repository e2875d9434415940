"""Parse run logs into stage timings and error summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from widthwise.functions.dates import parse_date_sql
from widthwise.operators.lookup import join_lookup
from widthwise.sources.tables import read_table

# Log entry format: "yyyy-MM-dd HH:mm:ss,SSS - LEVEL - message".
_ENTRY_PREFIX_PATTERN = (
    "^.{10} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9],[0-9]{3} - [A-Z]+ - "
)
_DATE_LENGTH = 10
_TIME_LENGTH = 23
_SEPARATOR = " - "

# The log messages that mark the start and end of each stage.
STAGES = {
    "bronze_ms": ("layout read", "bronze written"),
    "silver_ms": ("bronze written", "silver written"),
    "gold_ms": ("silver written", "gold written"),
    "export_ms": ("gold written", "export finished"),
}


def parse_entries(logs_df: DataFrame) -> DataFrame:
    """Add ``logged_at``, ``log_level`` and ``message``, all null for lines that are not valid log entries."""
    has_date = f"{parse_date_sql(f'left(log_text, {_DATE_LENGTH})')} IS NOT NULL"
    remainder_sql = f"substring(entry, {_TIME_LENGTH + len(_SEPARATOR) + 1})"
    level_sql = f"substring_index({remainder_sql}, '{_SEPARATOR}', 1)"
    return logs_df.selectExpr(
        "*",
        f"IF(log_text RLIKE '{_ENTRY_PREFIX_PATTERN}' AND {has_date}, log_text, NULL) AS entry",
    ).selectExpr(
        *logs_df.columns,
        f"CAST(replace(left(entry, {_TIME_LENGTH}), ',', '.') AS TIMESTAMP_NTZ) AS logged_at",
        f"{level_sql} AS log_level",
        f"substring({remainder_sql}, length({level_sql}) + {len(_SEPARATOR) + 1}) AS message",
    )


def _first_logged_at_sql(prefix: str) -> str:
    return f"min_by(logged_at, IF(startswith(message, '{prefix}'), line_no, NULL))"


def compute_run_timings(logs_df: DataFrame) -> DataFrame:
    """Return one row per run with its start time, stage durations in milliseconds and outcome."""
    # Unlike timestampdiff, subtraction does not depend on the session time zone.
    duration_exprs = [
        f"({_first_logged_at_sql(end)} - {_first_logged_at_sql(start)}) DIV INTERVAL '0.001' SECOND AS {name}"
        for name, (start, end) in STAGES.items()
    ]
    outcome_sql = """CASE WHEN bool_or(log_level = 'ERROR') THEN 'failed'
        WHEN bool_or(startswith(message, 'run ended')) THEN 'finished'
        ELSE 'broken_off' END AS outcome"""
    agg_exprs = [
        f"{_first_logged_at_sql('run started')} AS started_at",
        *duration_exprs,
        outcome_sql,
    ]
    return parse_entries(logs_df).groupBy("run_id").agg(*map(expr, agg_exprs))


def summarize_log_errors(logs_df: DataFrame) -> DataFrame:
    """Group warnings and errors by message, with numbers masked, and count the affected runs that ended normally."""

    def parse_matching_entries(pattern: str) -> DataFrame:
        return parse_entries(logs_df.where(f"log_text RLIKE ' - ({pattern})'"))

    end_entries_df = parse_matching_entries("run ended").where(
        "startswith(message, 'run ended')"
    )
    per_run_df = (
        parse_matching_entries("WARNING|ERROR")
        .where("log_level IN ('WARNING', 'ERROR')")
        .groupBy(
            "log_level",
            expr("regexp_replace(message, '[0-9]+', '#') AS template"),
            "run_id",
        )
        .agg(
            count_distinct("line_no").alias("entries"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
        )
    )
    completed_runs_df = end_entries_df.selectExpr("run_id", "true AS ended").distinct()
    return (
        join_lookup(per_run_df, completed_runs_df, ["run_id"], ["template"], "left")
        .groupBy("log_level", "template")
        .agg(
            F.sum("entries").alias("entries"),
            count("*").alias("runs"),
            count("ended").alias("runs_ended"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )


def run_log_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stage durations and outcome of every run logged in ``data_dir``."""
    return compute_run_timings(read_table(spark, data_dir, "run_logs"))


def run_log_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the warnings and errors logged in ``data_dir``, including those from runs that ended normally."""
    return summarize_log_errors(read_table(spark, data_dir, "run_logs"))
