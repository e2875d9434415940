"""Restore a typed gold table from the document collection, the only store that persists across reruns of the load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from widthwise.concurrency import run_concurrently, spread
from widthwise.functions.dates import parse_date_sql
from widthwise.functions.text import literal, literal_array
from widthwise.members import DATE_COLUMNS, MEMBER_COLUMNS, MEMBER_FIELDS
from widthwise.operators.documents import extract_member_columns
from widthwise.sources import storage
from widthwise.sources.stored_table import read_folder

RESTORED = "restored"
_MIDNIGHT_SUFFIX_PATTERN = literal(r"T00:00:00\.000Z\z")


def parse_exported_documents(documents_df: DataFrame) -> DataFrame:
    """Return each document's ``outcome``, typed member columns, ``missing_keys``, ``extra_values`` and raw JSON.

    Dates may include the midnight UTC suffix written by the export. The outcome is ``no_keys`` if the document
    is an empty object or not a JSON object, and ``bad_date`` if a non-blank date fails to parse.
    """
    expected_keys = literal_array(sorted(MEMBER_FIELDS.values()))
    dates = {
        name: parse_date_sql(f"regexp_replace({name}, {_MIDNIGHT_SUFFIX_PATTERN}, '')")
        for name in DATE_COLUMNS
    }
    has_bad_date = " OR ".join(
        f"({name} != '' AND {date_sql} IS NULL)" for name, date_sql in dates.items()
    )
    keys = "coalesce(map_keys(entries), array())"
    extra_keys = f"sort_array(array_except({keys}, {expected_keys}))"
    return extract_member_columns(
        documents_df, "doc_id", "json_text", "entries"
    ).selectExpr(
        "doc_id",
        f"CASE WHEN size({keys}) = 0 THEN 'no_keys' WHEN {has_bad_date} THEN 'bad_date' ELSE '{RESTORED}' END AS outcome",
        *(f"{dates.get(name, name)} AS {name}" for name in MEMBER_COLUMNS),
        f"array_except({expected_keys}, {keys}) AS missing_keys",
        f"map_from_entries(transform({extra_keys}, key -> (key, entries[key]))) AS extra_values",
        "json_text",
    )


def restore_collection(
    spark: SparkSession, collection_path: str, output_dir: str
) -> DataFrame:
    """Overwrite the ``gold`` and ``quarantine`` tables from a document collection and return their union.

    The source is a ``FolderCollection`` or a Parquet dump of a database. Documents are parsed once, without a
    shuffle. Only the quarantine keeps the raw JSON. Raises if the combined row count differs from the source count.
    """
    documents_df = read_folder(spark, collection_path).select("doc_id", "json_text")
    is_restored = col("outcome") == RESTORED
    with storage.releasing_steps(spark):
        df = parse_exported_documents(spread(documents_df, "doc_id", "json_text"))
        df = storage.materialize(
            df.withColumn("json_text", when(~is_restored, col("json_text")))
        )
        gold_df, quarantine_df, source_count = run_concurrently(
            spark,
            [
                lambda: storage.write_layer(
                    df.where(is_restored).drop("outcome", "json_text"),
                    f"{output_dir}/gold",
                ),
                lambda: storage.write_layer(
                    df.where(~is_restored), f"{output_dir}/quarantine"
                ),
                documents_df.count,
            ],
        )
    combined_df = quarantine_df.drop("json_text").unionByName(
        gold_df.withColumn("outcome", lit(RESTORED))
    )
    if (written_count := combined_df.count()) != source_count:
        raise RuntimeError(
            f"{collection_path} has {source_count} documents, but {written_count} were restored or quarantined"
        )
    return combined_df


def collection_restore(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore the collection in ``data_dir`` and return the outcome for each document."""
    output_dir = output or storage.new_scratch_path(spark, "restore")
    result_df = restore_collection(
        spark, f"{data_dir}/member_documents.parquet", output_dir
    )
    return result_df.selectExpr(
        "* EXCEPT (extra_values)", "map_keys(extra_values) AS extra_keys"
    )
