"""Schemas and reader for the corpus tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from widthwise.concurrency import spread

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using the column types stored in its files, since ids may be of any integer type."""
    columns = [field.split()[0] for field in SCHEMAS[name].split(", ")]
    table = spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns)
    return spread(table, columns[0]) if name in ("documents", "pages") else table
