"""Source tables in the data directory, each stored as ``<name>.parquet``.

Schemas are declared explicitly to avoid a schema inference job on every read.
"""

from pyspark.sql import DataFrame, SparkSession

from widthwise.members import DATE_COLUMNS, MEMBER_COLUMNS

_MEMBER_STRING_SCHEMA = ", ".join(f"{column} string" for column in MEMBER_COLUMNS)
_MEMBER_TYPED_SCHEMA = ", ".join(
    f"{column} {'date' if column in DATE_COLUMNS else 'string'}"
    for column in MEMBER_COLUMNS
)

SCHEMAS = {
    "layout_files": "layout_id bigint, file_path string, successor_id bigint, json_text string",
    "run_configs": "config_id bigint, file_path string, json_text string",
    "feed_lines": (
        "line_id bigint, file_id bigint, line_no int, sender string, layout_id bigint, "
        "file_date date, received_at timestamp_ntz, line_text string"
    ),
    "feed_files": (
        "file_id bigint, sender string, folder string, file_name string, file_date date, "
        "sent_at timestamp_ltz, received_at timestamp_ntz, declared_lines int"
    ),
    "raw_uploads": (
        "upload_id bigint, file_name string, layout_id bigint, record_type string, "
        "charset_name string, file_bytes binary"
    ),
    "member_entries": f"entry_id bigint, layout_id bigint, {_MEMBER_STRING_SCHEMA}",
    "enrollments": f"enrollment_id bigint, {_MEMBER_TYPED_SCHEMA}, loaded_at timestamp_ntz",
    "member_documents": "doc_id bigint, inserted_at timestamp_ntz, json_text string",
    "match_labels": "pair_id bigint, member_id_a string, member_id_b string, same_person boolean",
    "run_logs": "run_id bigint, line_no int, log_text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
